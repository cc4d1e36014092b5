"""Held-out accuracy of language identification, and odd texts."""

import os

from pyspark.sql import functions as F

from strata.llm.language import identify_language, learn_filters


def test_held_out_accuracy(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    found = identify_language("text", learn_filters(docs.where(~held_out), sample_rows=100))
    rows = docs.where(held_out).select("lang", found.alias("found")).collect()
    assert sum(r["lang"] == r["found"]["lang"] for r in rows) > 0.98 * len(rows) > 0
    assert all(0 <= r["found"]["score"] <= 1 for r in rows)


def test_more_languages_than_a_slot_has_bits(spark):
    # 150 made-up languages, each with words of its own
    words = lambda i, n: " ".join(f"{chr(0x4E00 + 40 * i + k % 40)}{chr(0x4E00 + 40 * i + 7 * k % 40)}{chr(0x4E00 + 40 * i + 3 * k % 40)}" for k in range(n, n + 60))
    known = spark.createDataFrame([(words(i, 0), f"l{i}") for i in range(150)], "text string, lang string")
    asked = spark.createDataFrame([(words(i, 20), f"l{i}") for i in range(150)], "text string, lang string")
    rows = asked.select("lang", identify_language("text", learn_filters(known)).alias("found")).collect()
    assert [r["lang"] for r in rows] == [r["found"]["lang"] for r in rows]


def test_odd_texts(spark):
    known = [("the cat sat on the mat", "en"), ("the dog and the bird", "en"), ("le chat est sur la table", "fr"), (None, "en"), ("x", None), ("", "fr")]
    filters = learn_filters(spark.createDataFrame(known, "text string, lang string"))
    texts = [None, "", "123 !?", "東京", "the cat", "le chat", "a", "the cat sat " * 200_000]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(identify_language("text", filters).alias("f")).collect()
    assert [r["f"]["lang"] for r in rows] == ["und", "und", "und", "en", "en", "fr", "en", "en"]
    assert rows[3]["f"]["score"] == 0


def test_nothing_to_learn_from(spark):
    filters = learn_filters(spark.createDataFrame([(None, None)], "text string, lang string"))
    assert spark.createDataFrame([("hello",)], "text string").select(identify_language("text", filters)["lang"]).first()[0] == "und"
