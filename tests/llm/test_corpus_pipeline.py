"""The stages from documents to tokens, each on made-up odd rows, and the whole run."""

import pytest

import corpus_pipeline
from tests.llm import brute


def rows(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=str)


def test_run_keeps_clean_documents_and_their_text(spark, data_root):
    folder = f"{data_root}/sf0.001"
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    assert 0 < len(found) < docs.count()
    kept = corpus_pipeline.keep_good_documents(spark, docs, folder)
    text = {r.doc_id: r.text for r in corpus_pipeline.drop_shared_lines(spark, kept, folder).collect()}
    assert all(r.decoded_sha256 == brute.sha256(text[i]) and r.n_tokens * 4 == len(r.tokens) for i, r in found.items())
