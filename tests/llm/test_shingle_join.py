"""Similar documents against a comparison of all pairs."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from shelfstat.llm import shingle_join, text_hashing
from shelfstat.llm.components import connected_components
from shelfstat.llm.shingle_join import document_similarity_groups, link_similar
from shelfstat.llm.text_hashing import shingle_sets
from tests.conftest import sf_dir


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return frozenset()
    return frozenset(tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1)))


def grouped(texts, width, similarity):
    """Expected size and component of every document, by comparing all pairs."""
    sets = {k: shingles(t, width) for k, t in texts.items()}
    component = {k: k for k in texts}

    def root(k):
        while component[k] != k:
            k = component[k]
        return k

    keys = sorted(k for k in sets if sets[k])
    for i, a in enumerate(keys):
        for b in keys[i + 1 :]:
            common = len(sets[a] & sets[b])
            if common and 100 * common >= similarity * (len(sets[a]) + len(sets[b]) - common):
                low, high = sorted((root(a), root(b)))
                component[high] = low
    return {k: (len(sets[k]), root(k)) for k in texts}


def made_up_corpus(seed):
    """Random texts of all lengths, with chains of ever more edited copies."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    texts = []
    for _ in range(60):
        text = rng.choices(words, k=rng.choice([1, 2, 3, 5, 8, 12, 20, 40, 80, 200]))
        for _ in range(rng.choice([1, 1, 2, 6])):
            texts.append(" ".join(text))
            text = list(text)
            for _ in range(rng.choice([0, 1, 1, 2])):
                text[rng.randrange(len(text))] = rng.choice(words)
    rng.shuffle(texts)
    return dict(enumerate(texts)) | {9000: None, 9001: "", 9002: " \t\n", 9003: None, 9004: "A b C", 9005: "a B\x0bc"}


@pytest.mark.parametrize("width,similarity", [(4, 85), (2, 60)])
def test_made_up_corpus_equals_comparing_all_pairs(spark, width, similarity):
    texts = made_up_corpus(width)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in link_similar(docs, width, similarity).collect()}
    assert got == grouped(texts, width, similarity)


def test_table_equals_comparing_all_pairs(spark):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf_dir('sf0.01')}/documents.parquet").collect()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in document_similarity_groups(spark, sf_dir("sf0.01")).collect()}
    assert got == grouped(texts, 4, 85)


def test_only_long_texts_that_can_be_similar_are_compared_in_full(spark, monkeypatch):
    rng = random.Random(3)
    draw = lambda n: [str(rng.randrange(10**9)) for _ in range(n)]
    passage = draw(1200)
    texts = {i: " ".join(passage + draw(1800)) for i in range(5)}
    for i, n in enumerate((505, 530, 1000, 1050, 2100), 1):
        words = draw(n)
        texts |= {10 * i: " ".join(words), 10 * i + 1: " ".join(words[: n * 9 // 10]), 10 * i + 2: " ".join(words + draw(n // 10))}
    compared, confirm = set(), shingle_join._confirmed

    def confirmed(pairs, *args):
        compared.update(x for r in pairs.collect() for x in (r.a, r.b))
        return confirm(pairs, *args)

    monkeypatch.setattr(shingle_join, "_confirmed", confirmed)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in link_similar(docs).collect()}
    assert got == grouped(texts, 5, 80)
    assert compared == {i for i in texts if i >= 10}


def test_repeated_keys_clashing_columns_and_empty_table(spark):
    rows = [(1, "a b c d e f", 1), (2, "q r", 1), (2, "a b c d e f", 1), (2, "a b c d e f", 1), (None, "a b c d e f", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, doc int")
    assert sorted(map(tuple, link_similar(docs).collect())) == [(1, 2, 1), (2, 2, 1)]
    assert link_similar(docs.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(8, 60)] + [(200, 200), (301, 300), (300, 301)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    expected = {i: 100 for i in range(100, 141)} | {i: 7 for i in range(7, 60)} | {300: 300, 301: 300}
    assert got == expected


def test_hashed_sets_have_the_right_sizes():
    texts = [None, "x", "The the THE the", "a  b\tc\nd e", "é ü é ü é ü"]
    sliced = pa.array(["zz", *texts, "zz"]).slice(1, len(texts))
    for width in (1, 2, 4):
        assert [len(s) for s in shingle_sets(sliced, width)] == [len(shingles(t, width)) for t in texts]
    assert np.array_equal(*shingle_sets(pa.array(["A b c", " a\x0bB\fC"]), 4))


def test_long_columns_are_hashed_in_slices(monkeypatch):
    texts = pa.array(["a b c d e " * n for n in (1, 40, 0, 3, 500, 2)] + [None])
    whole = shingle_sets(texts, 3)
    monkeypatch.setattr(text_hashing, "SLICE_BYTES", 50)
    assert len(list(text_hashing.slices(texts))) > 3
    assert all(np.array_equal(a, b) for a, b in zip(whole, shingle_sets(texts, 3), strict=True))
