"""Turn raw documents into training sequences.

Each stage reads what the one before it kept. Between stages the documents are
written as Parquet under the session's shared folder, so a stage that fails
repeats only its own work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import stored
from strata.llm.language import UNDETERMINED, identify_language, learn_filters
from strata.llm.packing import pack_sequences
from strata.llm.passages import drop_repeats
from strata.llm.simhash import near_duplicates
from strata.sources.tables import read_raw


def keep_known_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents without a letter; short or unusual texts stay, though little tells their language."""
    found = identify_language("text", learn_filters(docs))
    judged = docs.select(F.struct(*docs.columns).alias("doc"), found.alias("found"))
    return judged.where(F.col("found.lang") != UNDETERMINED).select("doc.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: the one with the smallest id.

    Different texts under one id count as documents of their own, and of rows
    that share id and text one stays, the first by its JSON text. A document
    without an id stays if no other one of its group has an id.
    """
    # two hashes of 64 bits tell texts apart, so no text has to be stored or compared again
    hashes = F.xxhash64("text").alias("hash_a"), F.xxhash64(F.lit(1), "text").alias("hash_b")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", *hashes)
    found = near_duplicates(docs.select(place.alias("place"), "text"), "place", shingle_words=3, max_bits=2)
    chosen = found.where("place = component_id").groupBy("place").agg((F.count(F.lit(1)) > 1).alias("repeated"))
    kept = docs.select(F.struct(*docs.columns).alias("doc"), place.alias("place")).join(chosen, "place")
    one_each = kept.where("repeated").groupBy("place").agg(F.min_by("doc", F.to_json("doc")).alias("doc"))
    return kept.where("NOT repeated").select("doc.*").unionAll(one_each.select("doc.*"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document holds; drop documents left without text."""
    cut = drop_repeats(docs).where("text <> ''")
    return cut.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cut


def pack_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Pack the remaining texts into training sequences."""
    return pack_sequences(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_documents),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the documents of ``source_dir``; returns the training sequences."""
    docs = read_raw(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name)
    return docs
