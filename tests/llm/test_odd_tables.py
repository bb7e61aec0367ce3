"""Every text-corpus job, and every stage of the pipeline, over odd and over empty tables.

The odd tables hold nulls, repeated rows and repeated keys; some columns are
added whose names the operators use themselves.
"""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tickframe.llm import jobs

TABLES = {"documents": "doc_id", "embeddings": "vec_id", "pages": "page_id", "labels": "doc_id"}
CLASHING = ["id", "n", "node", "group", "prefix", "score", "token", "position", "epoch", "kind", "ids", "held_out",
            "component_id", "payload", "digest", "host"]
# Jobs that return each row of their table once.
ROW_BY_ROW = {
    jobs.document_languages: "documents", jobs.personal_data: "documents", jobs.document_edits: "documents",
    jobs.document_quality: "documents", jobs.similar_documents: "documents", jobs.document_pieces: "documents",
    jobs.page_text: "pages", jobs.page_archives: "pages",
}


def _copy(spark, source: str, target: str, change) -> str:
    for table in TABLES:
        change(spark.read.parquet(os.path.join(source, f"{table}.parquet"))).write.parquet(
            os.path.join(target, f"{table}.parquet"))
    return target


@pytest.fixture(scope="module")
def odd_tables(spark, odd_dir, tmp_path_factory) -> str:
    def widen(df):
        return df.select("*", *(F.lit("x").alias(c) for c in CLASHING if c not in df.columns))
    return _copy(spark, odd_dir, str(tmp_path_factory.mktemp("odd")), widen)


@pytest.fixture(scope="module")
def empty_tables(spark, odd_dir, tmp_path_factory) -> str:
    return _copy(spark, odd_dir, str(tmp_path_factory.mktemp("empty")), lambda df: df.limit(0))


@pytest.mark.parametrize("job", ROW_BY_ROW, ids=lambda job: job.__name__)
def test_odd_rows_all_come_back(spark, odd_tables, job):
    table = ROW_BY_ROW[job]
    key = TABLES[table]
    given = Counter(r[0] for r in spark.read.parquet(os.path.join(odd_tables, f"{table}.parquet")).select(key).collect())
    assert Counter(r[0] for r in job(spark, odd_tables).select(key).collect()) == given


@pytest.mark.parametrize("job", [*ROW_BY_ROW, jobs.nearest_vectors, jobs.source_mix], ids=lambda job: job.__name__)
def test_empty_tables_give_no_rows(spark, empty_tables, job):
    assert job(spark, empty_tables).collect() == []


def test_pipeline_stages_keep_columns_of_odd_documents(spark, odd_tables, scratch):
    docs = spark.read.parquet(os.path.join(odd_tables, "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES:
        path = os.path.join(scratch, name.replace(" ", "-"))
        stage(spark, docs, odd_tables).write.parquet(path)
        left = spark.read.parquet(path)
        if name == corpus_pipeline.STAGES[-1][0]:
            assert left.count() == docs.count()
        else:
            assert left.schema == docs.schema and left.count() > 0
            docs = left
