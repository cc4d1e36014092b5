"""Token ids against the tokenizer library run text by text, and the round trip."""

from hypothesis import given, settings
from hypothesis import strategies as st

from strata.llm.tokens import decode_texts, encode_texts, encoding

ODD = [None, "", " ", "  \n\n x", "it's we'll 's ''s don't", "Ünï çödé 東京 ١٢٣ ½", "a" * 3000, "!!!??? ...", "\t\ttabs  end  ", "emoji 👩‍💻 ok", "the the the the"]


def test_ids_and_round_trip(spark, ranks):
    texts = ODD + [f"row {i} of some text, number {i * 7919}" for i in range(200)] + ODD
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "0 AS ids", "'x' AS block").repartition(3).cache()
    got = decode_texts(encode_texts(docs, ranks, block_bytes=500), ranks).collect()
    assert len(got) == len(texts)
    for row in got:
        text = texts[row["doc_id"]] or ""
        assert row["ids"] == encoding(ranks).encode_ordinary(text)
        assert bytes(row["decoded"]) == text.encode()


def test_empty_table(spark, ranks):
    assert decode_texts(encode_texts(spark.createDataFrame([], "doc_id long, text string"), ranks), ranks).count() == 0


@settings(max_examples=200, deadline=None)
@given(st.text(max_size=40))
def test_words_encode_alone_as_in_the_text(ranks, text):
    from strata.llm.tokens import _split

    alone = [i for word in _split(text) for i in encoding(ranks).encode_ordinary(word)]
    assert alone == encoding(ranks).encode_ordinary(text)
