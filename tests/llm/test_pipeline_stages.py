"""The corpus pipeline's stages on documents with repeated rows, shared ids and nulls."""

import pytest

import corpus_pipeline
from tests.llm.test_corpus_operators import _prose

# Made-up documents: row 2 repeats row 1, and id 5 belongs to a copy of document 1 and to a text of its own.
ROWS = [(1, _prose(1, 90)), (1, _prose(1, 90)), (5, _prose(1, 90)), (5, _prose(2, 90)), (7, _prose(3, 90)), (7, _prose(3, 90)),
        (None, _prose(4, 90)), (None, _prose(5, 90)), (8, None), (9, "")]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(key, text, "en" if key != 8 else None, "made-up", len(text or "")) for key, text in ROWS]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")


def test_one_document_of_each_text_stays(spark, docs):
    left = corpus_pipeline.one_of_each(spark, docs, "").collect()
    assert sorted(r.text or "" for r in left) == sorted({text or "" for _, text in ROWS})
    assert {r.doc_id for r in left if r.text == _prose(2, 90)} == {5}
    assert sum(r.doc_id is None for r in left) == 2


def test_stages_take_odd_and_empty_tables(spark, docs, tmp_path):
    spark.createDataFrame([(1, 1, 0), (5, 0, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    for table in (docs, docs.limit(0)):
        for name, stage in corpus_pipeline.STAGES:
            out = stage(spark, table, str(tmp_path))
            assert name == "packing" or out.columns == docs.columns
            assert out.count() <= 10 * table.count()
