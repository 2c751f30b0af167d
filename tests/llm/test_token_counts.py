"""Token counts per section: totals, the rule at borders and odd texts."""

import numpy as np
from pyspark.sql import functions as F

from shelfstat.llm.token_counts import (
    TokenSpans,
    allocate,
    count_section_tokens,
    document_token_counts,
    read_vocabulary,
)
from tests.conftest import sf_dir


def test_border_tokens_go_where_most_bytes_lie():
    tokens = np.array([2, 6, 8, 12, 13])
    starts, ends = np.array([0, 3, 7]), np.array([3, 7, 10])
    # [2,6) holds one byte of the first section and three of the second; [6,8) ties.
    assert allocate(tokens, starts, ends).tolist() == [0, 1, 1, 2, -1]
    assert allocate(tokens[:0], starts, ends).tolist() == []
    assert allocate(tokens, starts[:0], ends[:0]).tolist() == [-1] * 5


def test_counts_add_up_to_the_whole_encoding(spark):
    spans = TokenSpans(read_vocabulary())
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{sf_dir('sf0.001')}/documents.parquet").collect()}
    rows = document_token_counts(spark, sf_dir("sf0.001")).collect()
    totals = {}
    for r in rows:
        totals[r.doc_id] = totals.get(r.doc_id, 0) + r.n_tokens
        line = docs[r.doc_id][r.start : r.end]
        assert "\n" not in line[:-1] and line
    assert totals == {k: len(spans.encoding.encode_ordinary(t)) for k, t in docs.items() if t}


def test_given_sections_and_clashing_columns(spark):
    text = "Zoë said: hello world"
    docs = spark.createDataFrame([(1, text, "k"), (1, text, "k")], "doc_id long, text string, key string")
    docs = docs.withColumn(
        "fields", F.expr("array(struct(0 as start, 4 as end), struct(10 as start, 21 as end))")
    )
    rows = count_section_tokens(docs, read_vocabulary(), sections="fields").collect()
    assert len(rows) == 6
    spans = TokenSpans(read_vocabulary())
    assert sum(r.n_tokens for r in rows) == 2 * len(spans.ends(text))
    assert {(r.section, text[r.start : r.end]) for r in rows if r.section >= 0} == {(0, "Zoë "), (1, "hello world")}


def test_null_empty_and_very_long_texts(spark):
    rows = [(1, None), (2, ""), (3, "a" * 200_000), (4, "\n\n\nx"), (None, "<|endoftext|> 😀")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = count_section_tokens(docs, read_vocabulary()).groupBy("doc_id").agg(F.sum("n_tokens").alias("n")).collect()
    spans = TokenSpans(read_vocabulary())
    assert {r.doc_id: r.n for r in got} == {k: len(spans.ends(t)) for k, t in rows if t}
    assert count_section_tokens(docs.limit(0), read_vocabulary()).count() == 0


def test_long_white_space_has_the_tokens_of_the_split_pattern(spark):
    spans = TokenSpans(read_vocabulary())
    for space in (" ", "\n", " \n\t", "\x85 "):
        for text in (f"a{space * 6000}b c", f"a b{space * 6000}", f"{space * 6000}\x1c", f"{space * 6000}x{space * 6000}."):
            assert spans.ids(text) == spans.encoding.encode_ordinary(text)
    docs = spark.createDataFrame([(1, "a" + " " * 1_000_000 + "b"), (2, "\n" * 1_000_000)], "doc_id long, text string")
    assert count_section_tokens(docs, read_vocabulary()).where("doc_id = 1").first().n_tokens > 1000
