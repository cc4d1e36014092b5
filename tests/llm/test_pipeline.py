"""The whole corpus pipeline over the stored tables, and its decisions on made-up documents."""

import os
import random

import corpus_pipeline


def test_run_over_stored_documents(spark, data_dir):
    for scale in ("sf0.001", "odd"):
        folder = os.path.join(data_dir, scale)
        docs = {r["doc_id"] for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
        packed = [d for r in corpus_pipeline.run(spark, folder).collect() for d in r["doc_ids"]]
        assert set(packed) <= docs and len(set(packed)) > 0.8 * len(docs)


def test_decisions_take_effect(spark):
    draw = random.Random(2)
    text = lambda n: " ".join("".join(draw.choices("etaoinsh", k=5)) for _ in range(n))
    passage, whole = text(70), text(200)
    texts = [whole, whole, text(90) + " " + passage, passage + " " + text(90), "12 34", None, text(60)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)], schema)
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept[name] = {r["doc_id"]: r for r in docs.collect()}
    assert set(kept["language"]) == {0, 1, 2, 3, 6}
    assert set(kept["near_duplicates"]) == {0, 2, 3, 6}
    last = kept["repeated_passages"]
    assert last[2]["text"] == texts[2] and last[3]["text"] == texts[3][len(passage) + 1 :]
    assert all(r["n_chars"] == len(r["text"]) for r in last.values())


def test_texts_too_short_for_a_language_stay(spark):
    """Made-up texts: one has no n-gram at all, one only n-grams that no language knows."""
    texts = ["the cat sat on the mat and looked at the dog " * 5, "Re.", "xqzjvwkq", "12 34", None]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    assert {r["doc_id"] for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()} == {0, 1, 2}


def test_documents_without_id_or_length(spark):
    """Made-up documents: one copy of each text stays, whether or not its rows have ids of their own."""
    draw = random.Random(3)
    first, second, third = (" ".join("".join(draw.choices("etaoinsh", k=5)) for _ in range(80)) for _ in range(3))
    rows = [(None, first), (4, second), (None, second), (5, third), (5, third), (None, "words of its own")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for _, stage in corpus_pipeline.STAGES[1:3]:
        docs = stage(spark, docs, "")
    assert sorted(map(tuple, docs.collect()), key=str) == sorted({(None, first), (4, second), (5, third), rows[-1]}, key=str)
