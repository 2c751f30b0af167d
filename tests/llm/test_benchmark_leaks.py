"""Benchmark passages in documents, against the edit distance to every stretch of words."""

import random

import numpy as np
import pyarrow as pa

from shelfstat.llm import benchmark_leaks
from shelfstat.llm.benchmark_leaks import Search, document_leaks, drop_leaking_documents, edit_distance, find_leaks
from shelfstat.llm.text_hashing import word_hashes
from tests.conftest import sf_dir

WORDS = [f"w{i}" for i in range(3000)]


def plain_distance(item, words):
    row = [0] * (len(words) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(words, 1):
            new.append(min(row[j - 1] + (a != b), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def test_edit_distance_equals_the_plain_table():
    rng = random.Random(1)
    for _ in range(200):
        item, words = (rng.choices("abc", k=rng.randrange(1, n)) for n in (8, 15))
        codes = [np.array([ord(c) for c in w], np.uint64) for w in (item, words)]
        assert edit_distance(*codes) == plain_distance(item, words)


def test_stretches_that_lack_too_many_words_are_not_measured(monkeypatch):
    measured = []

    def counted(item, words):
        measured.append(len(item))
        return edit_distance(item, words)

    monkeypatch.setattr(benchmark_leaks, "edit_distance", counted)
    item = WORDS[:20]
    texts = [" ".join(item[:n] + WORDS[100 : 120 - n]) for n in (15, 16, 20)]
    items = benchmark_leaks.Items([" ".join(item)], Search())
    words, first = word_hashes(pa.array([f"{text} {' '.join(WORDS[200:240])}" for text in texts]))
    found = items._confirm(words, first, np.array([[0, 0], [60, 0], [120, 0]]))
    assert list(zip(found["row"], found["distance"])) == [(1, 4), (2, 0)]
    assert len(measured) == 2


def edited(words, edits, rng):
    words = list(words)
    for _ in range(edits):
        at = rng.randrange(len(words))
        rng.choice([lambda: words.pop(at), lambda: words.insert(at, "new"), lambda: words.__setitem__(at, "other")])()
    return words


def test_recall_of_edited_passages_and_no_false_finds(spark):
    rng = random.Random(5)
    items = [rng.choices(WORDS, k=rng.randrange(10, 70)) for _ in range(80)]
    docs, expected = [], set()
    for number in range(600):
        words = rng.choices(WORDS, k=rng.randrange(0, 300))
        if number % 2:
            item = rng.randrange(len(items))
            passage = edited(items[item], Search().edits(len(items[item])), rng)
            at = rng.randrange(len(words) + 1)
            words[at:at] = passage
            expected.add((number, item))
        docs.append((number, " ".join(words)))
    found = find_leaks(
        spark.createDataFrame(docs, "doc_id long, text string"),
        spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id long, text string"),
    ).collect()
    pairs = {(r.doc_id, r.item_id) for r in found}
    assert pairs <= expected
    assert len(pairs) >= 0.97 * len(expected)
    texts = dict(docs)
    for r in found[:50]:
        assert r.distance >= plain_distance(items[r.item_id], texts[r.doc_id].split())


def test_verbatim_items_in_the_table_are_found(spark):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{sf_dir('sf0.01')}/documents.parquet").collect()}
    items = {r.item_id: r.text for r in spark.read.parquet(f"{sf_dir('sf0.01')}/benchmark.parquet").collect()}
    verbatim = {(d, i) for d, text in docs.items() for i, item in items.items() if f" {item} " in f" {text} "}
    found = {(r.doc_id, r.item_id): r.distance for r in document_leaks(spark, sf_dir("sf0.01")).collect()}
    assert verbatim and verbatim <= set(found)
    assert all(found[pair] == 0 for pair in verbatim)


def test_filter_keeps_columns_clean_rows_and_odd_texts(spark):
    item = " ".join(f"q{i}" for i in range(20))
    rows = [(1, f"so {item} end", "x"), (2, None, "x"), (3, "", None), (4, "clean text", "x"), (4, "clean text", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, ""), (9, "clean text")], "item_id long, text string")
    kept = drop_leaking_documents(docs, benchmark)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(rows[1:3], key=str)
    found = find_leaks(docs, benchmark).select("doc_id", "item_id", "distance").collect()
    assert sorted(map(tuple, found)) == [(1, 7, 0), (4, 9, 0), (4, 9, 0)]
    assert find_leaks(docs.limit(0), benchmark).count() == 0
    assert find_leaks(docs, benchmark.limit(0)).count() == 0
    assert drop_leaking_documents(docs, benchmark.limit(0)).count() == 5


def test_short_items_are_found_word_for_word_and_drop_documents(spark):
    rows = [(1, "so who wrote the old song then"), (2, "who wrote the"), (3, "old song of course"), (4, "of course")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    benchmark = spark.createDataFrame([(7, "who wrote the old song"), (8, "of course")], "item_id long, text string")
    found = find_leaks(docs, benchmark).collect()
    assert sorted(map(tuple, found)) == [(1, 7, 0, 1), (3, 8, 0, 2), (4, 8, 0, 0)]
    assert sorted(r.doc_id for r in drop_leaking_documents(docs, benchmark).collect()) == [2]


def test_few_leaking_documents_among_many_are_dropped(spark):
    rows = [(i, "who wrote the old song" if i in (3, 77) else f"document number {i}") for i in range(500)]
    benchmark = spark.createDataFrame([(7, "who wrote the old song")], "item_id long, text string")
    kept = drop_leaking_documents(spark.createDataFrame(rows, "doc_id long, text string"), benchmark)
    assert {r.doc_id for r in kept.collect()} == set(range(500)) - {3, 77}


def test_passages_do_not_cross_documents_and_very_long_texts_are_read_whole(spark):
    words = [f"q{i}" for i in range(20)]
    rows = [(1, " ".join(words[:10])), (2, " ".join(words[10:])), (3, "z " * 300_000 + " ".join(words))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    benchmark = spark.createDataFrame([(0, " ".join(words))], "item_id long, text string")
    assert [r.doc_id for r in find_leaks(docs, benchmark).collect()] == [3]
