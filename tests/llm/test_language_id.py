"""Language identification: counting, odd texts and accuracy on held-out documents."""

from collections import Counter

from shelfstat.llm import language_id
from shelfstat.llm.language_id import count_ngrams, document_languages, identify_language, learn_profiles
from tests.conftest import sf_dir


def plain_counts(text):
    words = "".join(c if c.isalpha() else " " for c in text.lower()).split()
    number = lambda gram: sum(ord(c) << 21 * (len(gram) - 1 - i) for i, c in enumerate(gram))
    found = Counter()
    for word in words:
        padded = f" {word} "
        found.update(number(c) for c in word)
        found.update(number(padded[i : i + 2]) for i in range(len(padded) - 1))
        found.update(number(padded[i : i + 3]) for i in range(len(padded) - 2))
    return dict(found)


def test_ngrams_equal_a_plain_count(monkeypatch):
    text = "Straße, l'été 2024! ÑÑ x 😀 zz"
    assert dict(zip(*map(list, count_ngrams(text)))) == plain_counts(text)
    monkeypatch.setattr(language_id, "_CHUNK", 4)
    chunked = dict(zip(*map(list, count_ngrams("ab  cd  ab  "))))
    assert chunked == plain_counts("ab  cd  ab  ")


def test_held_out_accuracy(spark):
    langs = {r.doc_id: r.lang for r in spark.read.parquet(f"{sf_dir('sf0.01')}/documents.parquet").collect()}
    rows = document_languages(spark, sf_dir("sf0.01")).collect()
    assert len(rows) == len(langs)
    held = [r for r in rows if r.held_out and langs[r.doc_id]]
    assert len(held) > 100
    assert sum(r.lang_pred == langs[r.doc_id] for r in held) / len(held) > 0.95
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_texts_ties_and_clashing_columns(spark):
    train = spark.createDataFrame(
        [("aa ab", "x"), ("aa ab", "y"), (None, "z"), ("qq", None)], "text string, lang string"
    )
    profiles = learn_profiles(train)
    assert sorted(profiles) == ["x", "y"]
    rows = [(1, None, "k"), (2, "", "k"), (3, "12 !", "k"), (4, "ab", "k"), (4, "ab", "k"), (None, "é" * 100_000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string")
    got = [(r.doc_id, r.lang_pred) for r in identify_language(docs, profiles).collect()]
    assert sorted(got, key=str) == sorted(
        [(1, "und"), (2, "und"), (3, "und"), (4, "x"), (4, "x"), (None, "x")], key=str
    )


def test_nothing_learned_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "abc")], "doc_id long, text string")
    assert learn_profiles(spark.createDataFrame([], "text string, lang string")) == {}
    assert [tuple(r) for r in identify_language(docs, {}).collect()] == [(1, "und", 0.0)]
    assert identify_language(docs.limit(0), {}).count() == 0
