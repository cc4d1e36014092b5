"""The corpus operators applied to the stored tables of a folder.

Each job takes a session and the folder that holds ``<name>.parquet`` and
returns one DataFrame. Where a consumer compares results between systems, the
job adds digests of the operator's output.
"""

from __future__ import annotations

import os
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.language import identify_language, learn_filters
from strata.llm.nearest import nearest_neighbours
from strata.llm.packing import pack_sequences
from strata.llm.passages import repeated_passages
from strata.llm.sharding import assign_shards
from strata.llm.similar_vectors import near_duplicate_vectors
from strata.llm.simhash import near_duplicates
from strata.llm.token_counts import count_tokens
from strata.llm.tokens import decode_ids, encode_texts
from strata.llm.urls import judge_urls
from strata.llm.whitening import whiten
from strata.sources.tables import read_raw

URL_RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint (16 hex digits) and group of near-duplicates."""
    found = near_duplicates(read_raw(spark, source_dir, "documents"), shingle_words=3, max_bits=2)
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def document_tokens(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of each document, with digests of its token ids and of the text decoded from them."""
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")

    # digests are made next to the decoding, so that no text travels back
    @F.arrow_udf("struct<ids:string,decoded:string>")
    def digests(column: pa.Array) -> pa.Array:
        tokens = [x.values.to_numpy() for x in column]
        ids = [sha256(t.astype("<u4").tobytes()).hexdigest() for t in tokens]
        decoded = [sha256(decode_ids(t, ranks)).hexdigest() for t in tokens]
        return pa.StructArray.from_arrays([pa.array(ids, pa.string()), pa.array(decoded, pa.string())], ["ids", "decoded"])

    encoded = encode_texts(read_raw(spark, source_dir, "documents"), ranks)
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), digests("ids").alias("digests")).select(
        "doc_id", "n_tokens", F.col("digests.ids").alias("ids_sha256"), F.col("digests.decoded").alias("decoded_sha256")
    )


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 10 nearest vectors to every hundredth embedding."""
    return nearest_neighbours(read_raw(spark, source_dir, "embeddings"), "vec_id % 100 = 0", k=10)


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents packed into training sequences."""
    return pack_sequences(read_raw(spark, source_dir, "documents"))


def repeated_document_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that share passages of 50 words or more, with the passages' places."""
    return repeated_passages(read_raw(spark, source_dir, "documents"))


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents in 24 equal shards, and their shard if one more joined."""
    return assign_shards(read_raw(spark, source_dir, "documents")).withColumn("law", F.lit("key"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's predicted language; a fixed quarter of the documents is held out from learning."""
    docs = read_raw(spark, source_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    found = identify_language("text", learn_filters(docs.where(~held_out)))
    return docs.select("doc_id", held_out.alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"
    )


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allow or block for every page's URL."""
    return judge_urls(read_raw(spark, source_dir, "pages"), URL_RULES)


def near_duplicate_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of 0.98 or more."""
    return near_duplicate_vectors(read_raw(spark, source_dir, "embeddings"), threshold=0.98)


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every embedding's coordinates on the 8 leading components, whitened."""
    return whiten(read_raw(spark, source_dir, "embeddings"), components=8, scale=1024, offset=100_000)


def document_token_counts(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of each document, and whether it has more than ``limit`` tokens."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(read_raw(spark, source_dir, "documents"), tokenizer).withColumn("over_limit", F.col("n_tokens") > limit)
