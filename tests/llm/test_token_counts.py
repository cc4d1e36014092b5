"""Token counts against the tokenizer library run text by text."""

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from strata.llm.token_counts import count_tokens, read_tokenizer, split_text


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


# made up: special strings, scripts and white space that tokenizers treat in their own way
ODD = [None, "", " ", "  \n\n x", "it's we'll 's ''s don't", "Ünï çödé 東京 ١٢٣ ½ ՘೜", "a" * 3000, "!!!??? ...", "\x1c\x85 tabs\t\t ", "emoji 👩‍💻 ok",
       "one<|endoftext|>two <|endoftext|> <|endoftext|><|endof", "the the the the"]


def test_counts_match_the_library(spark, tokenizer):
    texts = ODD + [f"row {i} of some text, number {i * 7919}" for i in range(200)] + ODD
    rows = [(i // 2 if i else None, t, 1) for i, t in enumerate(texts)]  # ids repeat, one is null
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int").selectExpr("*", "'x' AS part").repartition(3)
    got = sorted(((r["doc_id"], r["n_bytes"], r["n_tokens"]) for r in count_tokens(docs, tokenizer, block_bytes=500).collect()), key=str)
    library = Tokenizer.from_file(tokenizer)
    want = [(i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False))) for i, t, _ in rows]
    assert got == sorted(want, key=str)


def test_empty_table(spark, tokenizer):
    assert count_tokens(spark.createDataFrame([], "doc_id long, text string"), tokenizer).count() == 0


@settings(max_examples=300, deadline=None)
@given(st.lists(st.one_of(st.text(max_size=8), st.sampled_from(["<|endoftext|>", "'s", " ", "\n"])), max_size=8).map("".join))
def test_pieces_count_alone_as_in_the_text(tokenizer, text):
    library = read_tokenizer(tokenizer)[0]
    alone = sum(len(library.encode(word, add_special_tokens=False)) for word in split_text(text, tokenizer))
    assert alone == len(library.encode(text, add_special_tokens=False))


def test_both_splitters_agree_on_common_scripts(tokenizer):
    library = read_tokenizer(tokenizer)[0].pre_tokenizer
    for start in [*range(0, 0x0558, 8), *range(0x0900, 0x0C00, 8), *range(0x0E00, 0x2070, 8), *range(0x3040, 0xA000, 8)]:
        text = "".join(f"a{chr(c)}a 1{chr(c)}1 !{chr(c)}!" for c in range(start, start + 8))
        assert split_text(text, tokenizer) == [text[a:b] for _, (a, b) in library.pre_tokenize_str(text)]
