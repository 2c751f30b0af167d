"""Repeated lines against a comparison of all pairs of lines."""

import hashlib
import random
import re

from shelfstat.llm.line_dedup import document_repeated_lines, drop_repeated_lines, repeated_lines
from tests.conftest import sf_dir


def expected_repeats(texts, similarity=80):
    """Places of lines that resemble an earlier one, with all lines each resembles."""
    lines, holders = [], {}
    found = {}
    for doc in sorted(texts):
        for number, line in enumerate((texts[doc] or "").split("\n")):
            words = frozenset(re.findall(r"[^\x20\x09-\x0D]+", line))
            if not words:
                continue
            common = {}
            for word in words:
                for other in holders.get(word, ()):
                    common[other] = common.get(other, 0) + 1
            match = {
                lines[o][0]
                for o, n in common.items()
                if 100 * n >= similarity * (len(words) + len(lines[o][1]) - n)
            }
            if match:
                found[(doc, number)] = match
            for word in words:
                holders.setdefault(word, []).append(len(lines))
            lines.append(((doc, number), words))
    return found


def check(rows, texts):
    expected = expected_repeats(texts)
    got = {(r[0], r[1]): (r[2], r[3]) for r in rows}
    assert len(got) == len(rows)
    assert set(got) == set(expected)
    assert all(earlier in expected[later] for later, earlier in got.items())


def flat(found):
    return [(r.later.doc, r.later.line, r.earlier.doc, r.earlier.line) for r in found.collect()]


def test_made_up_lines_equal_comparing_all_pairs(spark):
    rng = random.Random(11)
    words = [f"w{int(rng.paretovariate(0.7))}" for _ in range(4000)]
    lines = [rng.choices(words, k=rng.choice([3, 5, 8, 12, 30])) for _ in range(150)]
    texts = {}
    for doc in range(200):
        part = []
        for _ in range(rng.randrange(6)):
            line = list(rng.choice(lines))
            for _ in range(rng.choice([0, 0, 1, 2])):
                line[rng.randrange(len(line))] = rng.choice(words)
            part.append(" ".join(line))
        texts[doc] = "\n".join(part)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    check(flat(repeated_lines(docs)), texts)


def test_table_equals_comparing_all_pairs(spark):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf_dir('sf0.01')}/documents.parquet").collect()}
    rows = document_repeated_lines(spark, sf_dir("sf0.01")).collect()
    check([(r.doc_id, *place) for r in rows for place in r.repeats or ()], texts)
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for r in rows:
        gone = {place.line for place in r.repeats or ()}
        left = "\n".join(x for i, x in enumerate((texts[r.doc_id] or "").split("\n")) if i not in gone)
        empty = texts[r.doc_id] is None or gone and not re.search(r"[^\x20\x09-\x0D]", left)
        assert r.text_digest == (None if empty else hashlib.md5(left.encode()).hexdigest())


def test_one_changed_word_of_twelve_is_a_repeat(spark):
    words = [f"w{i}" for i in range(12)]
    rows = [(1, " ".join(words)), (2, " ".join([*words[:5], "new", *words[6:]]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert flat(repeated_lines(docs)) == [(2, 0, 1, 0)]


def test_short_lines_and_lines_without_spaces_repeat_too(spark):
    lines = ["Read more", "no no no no no no", "春眠不觉晓处处闻啼鸟", "one two three four", " ", ""]
    rows = [(1, "\n".join(lines)), (2, "\n".join([*lines[:3], "one two three four five", *lines[4:]]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(flat(repeated_lines(docs))) == [(2, i, 1, i) for i in range(4)]


def test_texts_lose_their_repeated_lines_only(spark):
    rows = [
        (1, "a b c d e f\nshort\na b c d e f\n", "x", 1),
        (2, "short\nf e d c b a\n\nq r s t u v", None, 2),
        (3, None, "x", None),
        (4, "", "x", 4),
        (5, "w " * 100_000 + "\nq r s t u v", "x", 5),
        (6, "a b c d e f\nq r s t u v\nend", "x", 6),
        (7, "a b c d e f\n\nend", "x", 7),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, place string, `line` int")
    kept = drop_repeated_lines(docs)
    assert kept.columns == docs.columns
    texts = {1: "a b c d e f\nshort\n", 2: "\nq r s t u v", 3: None, 4: "", 5: "w " * 100_000, 6: "end"}
    assert sorted(map(tuple, kept.collect())) == [(r[0], texts[r[0]], *r[2:]) for r in rows[:6]]
    assert drop_repeated_lines(docs.limit(0)).count() == 0
