"""Quality rules against a plain Python count of the same measures."""

import re

from pyspark.sql import functions as F

from shelfstat.llm.quality_rules import RULES, Rule, document_quality, keep_good_documents, score_quality
from tests.conftest import sf_dir

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def counted(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = list(zip(words, words[1:], words[2:]))
    seen, covered = {}, set()
    for i, window in enumerate(windows):
        seen.setdefault(window, []).append(i)
    for starts in seen.values():
        if len(starts) > 1:
            covered.update(s + k for s in starts for k in range(3))
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(covered),
    )


ODD_TEXTS = [
    None,
    "",
    " \t\r\n",
    "a",
    "a b",
    "a a a a",
    "x y z x y z",
    "one\n\n \none\none ",
    "é 😀 # | < b",
    "a b c d a b c e a b c\x0bq",
    "the cat sat " * 4000,
]


def test_measures_equal_a_plain_count(spark):
    rows = [(i, t) for i, t in enumerate(ODD_TEXTS)]
    got = score_quality(spark.createDataFrame(rows, "doc_id long, text string")).select("row.doc_id", *MEASURES)
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == {i: counted(t) for i, t in rows}


def test_every_document_of_the_table_is_measured(spark):
    docs = spark.read.parquet(f"{sf_dir('sf0.001')}/documents.parquet").select("doc_id", "text").collect()
    result = document_quality(spark, sf_dir("sf0.001")).collect()
    assert {r.doc_id: tuple(r[m] for m in MEASURES) for r in result} == {d: counted(t) for d, t in docs}
    for r in result:
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert not (r.base_failed and r.kept)


def test_labelled_good_documents_are_kept_and_most_junk_goes(spark):
    labels = spark.read.parquet(f"{sf_dir('sf0.01')}/labels.parquet")
    verdicts = document_quality(spark, sf_dir("sf0.01")).join(labels, "doc_id").where("not base_failed")
    kept = {r.quality: r.share for r in verdicts.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert kept[1] > 0.98
    assert kept[0] < 0.2


def test_filter_keeps_columns_with_clashing_names_and_repeated_rows(spark):
    good = "the cat and the dog went to see what was in the box " * 1 + " ".join(f"word{i} of it" for i in range(20))
    rows = [(1, good, 5, "x"), (1, good, 5, "x"), (2, "short", 6, None), (None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words int, row string")
    kept = keep_good_documents(docs)
    assert kept.columns == docs.columns
    assert [tuple(r) for r in kept.collect()] == rows[:2]


def test_empty_table_and_empty_rule_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert keep_good_documents(docs).count() == 0
    one = spark.createDataFrame([(1, None)], "doc_id long, text string")
    assert keep_good_documents(one, rules=()).count() == 1
    assert keep_good_documents(one, rules=(Rule("long", "n_words", high=3),)).count() == 1


def test_ordinary_prose_in_other_languages_is_kept(spark):
    # Made-up prose. Finnish has no list of stop words, so only its language tells that it needs none.
    russian = "Утром он вышел из дома и пошёл по улице, но не знал, что на площади уже собрались люди. "
    italian = "La mattina il vecchio pescatore usciva con la barca per vedere il sole che nasceva sul mare. "
    finnish = "Aamulla vanha kalastaja lähti veneellään järvelle katsomaan auringonnousua kylän yllä hiljaa. "
    more = " ".join(f"{word}{i}" for i in range(8) for word in ("слово", "parola", "sana"))
    texts = [(russian, None), (italian, "it"), (finnish, "fi"), (finnish, None)]
    rows = [(i, " ".join(f"{text} {n}" for n in range(4)) + more, lang) for i, (text, lang) in enumerate(texts)]
    rules = [rule for rule in RULES if rule.name == "few_stop_words"]
    kept = keep_good_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string"), rules)
    assert [r.doc_id for r in kept.collect()] == [0, 1, 2]
