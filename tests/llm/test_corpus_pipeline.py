"""The corpus pipeline: its decisions take effect, and odd rows pass every stage."""

import pytest

import corpus_pipeline
from tests.conftest import sf_dir


def test_pipeline_keeps_clean_documents_once(spark):
    docs = {r.doc_id: r for r in spark.read.parquet(f"{sf_dir('sf0.01')}/documents.parquet").collect()}
    result = corpus_pipeline.run(spark, sf_dir("sf0.01")).collect()
    ids = [r.doc_id for r in result]
    assert len(ids) == len(set(ids)) and set(ids) <= set(docs)
    assert len(ids) > len(docs) / 2
    assert all(r.copies in (1, 2) and r.text for r in result)
    items = [r.text for r in spark.read.parquet(f"{sf_dir('sf0.01')}/benchmark.parquet").collect()]
    assert not [r.doc_id for r in result if any(f" {item} " in f" {r.text} " for item in items)]


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES, ids=[name for name, _ in corpus_pipeline.STAGES])
def test_stages_take_odd_rows_clashing_columns_and_empty_tables(spark, name, stage):
    long = " ".join(f"the word{i} of" for i in range(9000))
    rows = [(1, None, None, None, "x"), (2, "", "en", "", "x"), (3, long, "en", "a", None), (3, long, "en", "a", None), (4, long, None, "b", "y")]
    schema = "doc_id long, text string, lang string, source string, {} string"
    for clash in ("row", "doc", "copies", "gone"):
        docs = spark.createDataFrame(rows, schema.format(clash))
        kept = stage(spark, docs, sf_dir("sf0.001"))
        extra = ["copies"] if name == "source mix" else []
        assert [c for c in kept.columns if c != "copies"] == [c for c in docs.columns if c != "copies"]
        assert set(extra) <= set(kept.columns)
        assert 3 in {r.doc_id for r in kept.collect()}
    assert stage(spark, docs.limit(0), sf_dir("sf0.001")).count() == 0
