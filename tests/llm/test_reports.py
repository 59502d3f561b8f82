"""The reports and the pipeline over the odd rows and a small table folder."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from toxlens.llm import reports

NAMES = ["repeated_passages", "document_languages", "boilerplate_free_documents", "benchmark_contamination",
         "near_duplicate_embeddings", "token_ids", "near_duplicate_documents", "document_toxicity"]


@pytest.mark.parametrize("name", NAMES)
def test_reports_cover_every_row(spark, odd_dir, name):
    source = "embeddings" if name == "near_duplicate_embeddings" else "documents"
    assert getattr(reports, name)(spark, odd_dir).count() == reports.table(spark, odd_dir, source).count()


def test_pipeline(spark):
    small = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = reports.table(spark, small, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = corpus_pipeline.stored(stage(spark, docs, small), "stage")
        assert left.columns == docs.columns
        assert left.join(docs, "doc_id", "left_anti").count() == 0 and left.count() > docs.count() / 2
        docs = left
    tokens = corpus_pipeline.run(spark, small)
    assert tokens.count() == docs.count() and tokens.where(F.size("ids") > 0).count() > 0
