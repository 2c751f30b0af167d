"""Removal of repeated passages against a count of every 200-byte string."""

import hashlib
import random
from collections import Counter

import pytest

from shelfstat.llm import repeated_passages
from shelfstat.llm.repeated_passages import document_repeats, remove_repeats
from tests.conftest import sf_dir


def expected(texts, width=200):
    """Size, spans and digest of what is kept of every text."""
    raw = {k: (t or "").encode() for k, t in texts.items()}
    seen = Counter(r[i : i + width] for r in raw.values() for i in range(len(r) - width + 1))
    result = {}
    for key, r in raw.items():
        spans = []
        for i in range(len(r) - width + 1):
            if seen[r[i : i + width]] > 1:
                if spans and i <= spans[-1][1]:
                    spans[-1][1] = i + width
                else:
                    spans.append([i, i + width])
        kept, at = b"", 0
        for a, b in spans:
            kept, at = kept + r[at:a], b
        kept += r[at:]
        result[key] = (len(r), len(r) - len(kept), len(spans), hashlib.sha256(kept).hexdigest())
    return result


def results(frame):
    return {
        r.doc_id: (r.n_bytes, sum(s.end - s.begin for s in r.spans), len(r.spans), hashlib.sha256(r.kept).hexdigest())
        for r in frame.collect()
    }


def made_up_texts():
    rng = random.Random(2)
    letters = lambda n: "".join(rng.choices("abcdeé \n", k=n))
    passages = [letters(rng.choice([150, 190, 205, 260, 500, 900])) for _ in range(25)]
    texts = {}
    for doc in range(160):
        parts = []
        for _ in range(rng.randrange(5)):
            passage = list(rng.choice(passages))
            for _ in range(rng.choice([0, 0, 1, 3])):
                passage[rng.randrange(len(passage))] = rng.choice("xyzü")
            parts += [letters(rng.randrange(60)), "".join(passage)]
        texts[doc] = "".join(parts)
    return texts | {
        900: None,
        901: "",
        902: "a" * 200,
        903: "b" * 201,
        904: "xy" * 300,
        905: "long " * 60_000,
        906: "abc" * 66 + "ab",
    }


@pytest.mark.parametrize("most_runs", [20_000, 3])
def test_made_up_texts_equal_counting_every_string(spark, monkeypatch, most_runs):
    monkeypatch.setattr(repeated_passages, "_MOST_RUNS", most_runs)
    texts = made_up_texts()
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    assert results(remove_repeats(docs)) == expected(texts)


def test_table_equals_counting_every_string(spark):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf_dir('sf0.001')}/documents.parquet").collect()}
    got = {r.doc_id: tuple(r)[1:] for r in document_repeats(spark, sf_dir("sf0.001")).collect()}
    assert got == expected(texts)


def test_clashing_columns_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "q" * 150, 5, "x")], "doc_id long, text string, doc int, anchor string")
    assert [tuple(r)[:3] for r in remove_repeats(docs).collect()] == [(1, 150, [])]
    assert remove_repeats(docs.limit(0)).count() == 0
