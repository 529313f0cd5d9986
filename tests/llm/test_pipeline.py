import os

import pytest

import corpus_pipeline
from tests.llm.rows import SCHEMA, odd_documents


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = odd_documents()
    spark.createDataFrame(rows, SCHEMA).write.parquet(os.path.join(path, "documents.parquet"))
    passage = " ".join(rows[5][1].split()[:30])
    items = [(1, passage), (2, None)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(os.path.join(path, "benchmark.parquet"))
    return path


def test_every_stage_keeps_columns_and_takes_effect(spark, folder):
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = corpus_pipeline.stored(stage(spark, docs, folder), "test")
        assert after.columns == docs.columns and after.dtypes == docs.dtypes
        counts.append(after.count())
        docs = after
    assert counts[0] > counts[1] == counts[2] > counts[3] > counts[4] > 10


def test_result_holds_each_document_once_and_decodes(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    assert rows and all(r.decodes_to_text for r in rows)
    assert len({r.doc_id for r in rows}) == len(rows)


def test_columns_that_operators_also_name_pass_unchanged(spark, folder):
    names = ["kept", "n_words", "hits", "_key", "n_dropped", "fingerprint", "group", "_rest", "line"]
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet")).where("doc_id is not null").dropDuplicates(["doc_id"])
    docs = docs.selectExpr("*", *[f"doc_id * 10 + {i} as {name}" for i, name in enumerate(names)])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder)
        assert after.dtypes == docs.dtypes
        found = after.select("doc_id", *names).collect()
        assert found and all(list(r[1:]) == [r.doc_id * 10 + i for i in range(len(names))] for r in found)
    assert corpus_pipeline.encode(spark, docs, folder).count() == docs.count()


def test_an_empty_table_stays_empty(spark, folder):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0
