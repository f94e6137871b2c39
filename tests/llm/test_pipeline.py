"""Each stage's decision takes effect, and clean documents reach the end. The personal data is made up for the test."""

import pytest

import corpus_pipeline
from adtally.folders import materialize
from adtally.llm.corpus import deduplicate_by_id
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    replace_random_words,
    prose,
    add_dirty_data,
)

QUESTION = prose(1, 30)
CLEAN_DOCS = {doc_id: prose(100 + doc_id, 200) for doc_id in range(20)} | {
    20: prose(2, 30_000)
}
EDGE_CASE_DOCS = dict(enumerate(EDGE_CASE_TEXTS, 50))
DIRTY_DOCS = {
    30: prose(3, 200).replace(" ", " | "),
    31: CLEAN_DOCS[0],
    32: replace_random_words(CLEAN_DOCS[1], 0, 2),
    33: f"{prose(4, 100)} {QUESTION}",
    34: f"{prose(5, 100)} 4111111111111111",
}


@pytest.fixture
def data_dir(spark, tmp_path):
    spark.createDataFrame([(1, QUESTION)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_deduplicate_keeps_one_row_per_id(spark):
    rows = [
        (1, "a", 0),
        (1, "b", 2),
        (1, "b", 1),
        (1, None, 3),
        (2, None, 4),
        (None, "c", 5),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, `Place` int")
    assert sorted(deduplicate_by_id(docs).collect()) == [(1, "b", 1), (2, None, 4)]


@pytest.mark.parametrize(
    "number, dropped", list(enumerate([{30, *EDGE_CASE_DOCS}, {31, 32}, {33}, set()]))
)
def test_stage_drops_expected_documents_and_preserves_schema(
    spark, data_dir, number, dropped
):
    texts, (name, stage) = (
        CLEAN_DOCS | DIRTY_DOCS | EDGE_CASE_DOCS,
        corpus_pipeline.STAGES[number],
    )
    docs = materialize(add_dirty_data(documents(spark, texts)), "documents")
    result = stage(spark, docs, data_dir)
    rows_by_id = collect_by_id(
        result.dropna(subset="doc_id").distinct() if name == "pii" else result
    )
    assert result.dtypes == docs.dtypes and rows_by_id.keys() == texts.keys() - dropped
    assert [
        doc_id for doc_id, row in rows_by_id.items() if row.text != texts[doc_id]
    ] == ([34] if name == "pii" else [])


@pytest.mark.slow
@pytest.mark.parametrize(
    "texts, packed",
    [(CLEAN_DOCS | DIRTY_DOCS | EDGE_CASE_DOCS, {*CLEAN_DOCS, 34}), ({}, set())],
    ids=["mixed", "empty"],
)
def test_pipeline_end_to_end(spark, data_dir, texts, packed):
    documents(spark, texts).write.parquet(f"{data_dir}/documents.parquet")
    assert {
        row.doc_id for row in corpus_pipeline.run(spark, data_dir).collect()
    } == packed
