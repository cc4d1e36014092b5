"""Jobs over the stored tables: every document once, digests as computed text by text."""

import os
from hashlib import sha256

import numpy as np

from strata.llm import jobs
from strata.llm.tokens import encoding


def test_token_digests(spark, data_dir, ranks):
    folder = os.path.join(data_dir, "sf0.001")
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = jobs.document_tokens(spark, folder).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = encoding(ranks).encode_ordinary(texts[r["doc_id"]])
        assert r["n_tokens"] == len(ids)
        assert r["ids_sha256"] == sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert r["decoded_sha256"] == sha256(texts[r["doc_id"]].encode()).hexdigest()


def test_jobs_over_tables_with_odd_rows(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet").count()
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").count()
    assert jobs.near_duplicate_documents(spark, folder).count() == docs
    assert jobs.document_shards(spark, folder).count() == docs
    assert jobs.document_languages(spark, folder).count() == docs
    assert jobs.near_duplicate_embeddings(spark, folder).count() == vectors
    assert jobs.page_verdicts(spark, folder).count() == spark.read.parquet(f"{folder}/pages.parquet").count()
    assert jobs.nearest_embeddings(spark, folder).count() > 0
    assert jobs.packed_documents(spark, folder).count() > 0
    assert jobs.repeated_document_passages(spark, folder).count() > 0
