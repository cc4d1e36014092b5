"""Token counts of whole tables, without making token ids.

A text's token count is the sum over its pre-tokens, and a corpus repeats those.
Documents are taken in blocks. A block keeps how often each document uses each
pre-token, and lists its distinct pre-tokens. The lists of all blocks are
shuffled together, each distinct pre-token is counted once, and the counts
return to the blocks, where they meet the frequencies.
"""

from __future__ import annotations

from collections import Counter
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from tokenizers import Tokenizer

from strata.llm.common import stored
from strata.llm.tokens import SPLIT_PATTERN, pack_numbers, unpack_numbers

_split = regex.compile(SPLIT_PATTERN).findall
# Outside these scripts the tokenizer library may know other letters than the regex library does.
_unsure = regex.compile(r"[^\u0000-\u0557\u0900-\u0BFF\u0E00-\u206F\u3040-\u9FFF\uAC00-\uD7A3]").search


@lru_cache(maxsize=2)
def read_tokenizer(path: str) -> tuple[Tokenizer, regex.Pattern | None]:
    """The tokenizer of a ``.json`` file, and a pattern that finds its special strings."""
    tokenizer = Tokenizer.from_file(path)
    special = sorted((t.content for t in tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
    return tokenizer, regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None


def split_text(text: str, path: str) -> list[str]:
    """The pre-tokens of a text in order; a special string is one of them."""
    tokenizer, special = read_tokenizer(path)
    if special and special.search(text):
        parts = special.split(text)
        return [p for i, part in enumerate(parts) for p in ([part] if i % 2 else _split_plain(part, tokenizer))]
    return _split_plain(text, tokenizer)


def _split_plain(text: str, tokenizer: Tokenizer) -> list[str]:
    if _unsure(text):
        return [text[a:b] for _, (a, b) in tokenizer.pre_tokenizer.pre_tokenize_str(text)]
    return _split(text)


def count_tokens(
    docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text: str = "text", block_bytes: int = 8 << 20, word_groups: int = 1024
) -> DataFrame:
    """(id, n_bytes, n_tokens) of every whole text.

    ``tokenizer`` is the path of a byte-level BPE ``.json`` file that every
    executor can open. The count is that of the tokenizer library without
    begin or end tokens; a special string inside a text is one token. Null and
    empty texts have no tokens. Every row gets one row, also where ids repeat
    or are null.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    id_type, kind = to_arrow_type(rows.schema["id"].dataType), rows.schema["id"].dataType.simpleString()

    def block_rows(block: int, found: list[tuple], numbers: dict[str, int]) -> list[pa.RecordBatch]:
        """The documents of a block, followed by its distinct pre-tokens in groups by hash."""
        words = [word.encode() for word in numbers]
        group = np.fromiter(map(crc32, words), np.uint32, len(words)) % word_groups
        order = np.argsort(group, kind="stable")
        filled, starts = np.unique(group[order], return_index=True)
        parts = np.split(order, starts[1:]) if len(order) else []
        ids, sizes, used, times = zip(*found)
        none = lambda n, kind: pa.nulls(n, kind)
        docs = pa.RecordBatch.from_pydict(
            {"block": pa.array([block] * len(ids), pa.int64()), "part": none(len(ids), pa.int32()), "id": pa.array(ids, id_type), "n_bytes": pa.array(sizes, pa.int64()),
             "numbers": pa.array(used, pa.binary()), "times": pa.array(times, pa.binary()), "words": none(len(ids), pa.binary())}
        )
        # 0xFF is in no UTF-8 text
        packed = [zstandard.compress(b"\xff".join([words[i] for i in p.tolist()]), 3) for p in parts]
        lists = pa.RecordBatch.from_pydict(
            {"block": pa.array([block] * len(parts), pa.int64()), "part": pa.array(filled, pa.int32()), "id": none(len(parts), id_type), "n_bytes": none(len(parts), pa.int64()),
             "numbers": pa.array([pack_numbers(np.diff(p, prepend=0)) for p in parts], pa.binary()), "times": none(len(parts), pa.binary()), "words": pa.array(packed, pa.binary())}
        )
        return [docs, lists]

    def split_texts(batches):
        block, found, numbers, size = TaskContext.get().partitionId() << 32, [], {}, 0
        for batch in batches:
            for doc, content in zip(batch["id"].to_pylist(), batch["text"]):
                content = content.as_py() or ""
                times = Counter(split_text(content, tokenizer))
                used = np.fromiter((numbers.setdefault(word, len(numbers)) for word in times), np.int64, len(times))
                order = np.argsort(used)
                found.append((doc, len(content.encode()), pack_numbers(np.diff(used[order], prepend=0)), pack_numbers(np.fromiter(times.values(), np.int64, len(times))[order])))
                size += len(content)
                if size >= block_bytes:
                    yield from block_rows(block, found, numbers)
                    block, found, numbers, size = block + 1, [], {}, 0
        if found:
            yield from block_rows(block, found, numbers)

    def count_words(batches):
        encode = read_tokenizer(tokenizer)[0].encode
        part, known = None, {}
        for batch in batches:
            counts = []
            for here, packed in zip(batch["part"].to_pylist(), batch["words"].to_pylist()):
                if here != part:  # sorted, so a group's rows follow each other
                    part, known = here, {}
                words = [word.decode() for word in zstandard.decompress(packed).split(b"\xff")]
                for word in words:
                    if word not in known:
                        known[word] = len(encode(word, add_special_tokens=False))
                counts.append(pack_numbers(np.fromiter(map(known.__getitem__, words), np.int64, len(words))))
            yield pa.RecordBatch.from_pydict({"block": batch["block"], "numbers": batch["numbers"], "counts": pa.array(counts, pa.binary())})

    def add_up(texts: pa.Table, words: pa.Table) -> pa.Table:
        numbers, found = (
            np.concatenate([np.empty(0, np.int64), *(change(unpack_numbers(x)) for x in words[c].to_pylist())]) for c, change in (("numbers", np.cumsum), ("counts", np.asarray))
        )
        counts = np.empty_like(found)
        counts[numbers] = found
        totals = [int(counts[np.cumsum(unpack_numbers(n.as_py()))] @ unpack_numbers(t.as_py())) for n, t in zip(texts["numbers"], texts["times"])]
        return pa.table({"id": texts["id"].combine_chunks(), "n_bytes": texts["n_bytes"].combine_chunks(), "n_tokens": pa.array(totals, pa.int64())})

    blocks = stored(rows.mapInArrow(split_texts, f"block long, part int, id {kind}, n_bytes long, numbers binary, times binary, words binary"), "word-frequencies")
    words = (
        blocks.where("part is not null").select("block", "part", "numbers", "words")
        .repartition("part").sortWithinPartitions("part")
        .mapInArrow(count_words, "block long, numbers binary, counts binary")
    )
    texts = blocks.where("part is null").select("block", "id", "n_bytes", "numbers", "times")
    return (
        texts.groupBy("block").cogroup(words.groupBy("block")).applyInArrow(add_up, f"id {kind}, n_bytes long, n_tokens long").withColumnRenamed("id", id_column)
    )
