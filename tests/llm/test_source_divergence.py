"""The source audit against a plain computation of its definition."""

import re
from collections import Counter, defaultdict

import numpy as np

from shelfstat.llm import source_divergence
from shelfstat.llm.source_divergence import audit_sources, joint_divergence, terms_of

WHOLE = 10**9
SCHEMA = "text string, lang string, source string, term string"


def _apart(p, q):
    return (p - q) * (p - q) // (p + q)


def _plain(rows, least_docs, ranks):
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source, _ in rows:
        lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        counts[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    found = []

    def weights(counted, kept):
        total = sum(counted[t] for t in kept) + 2 * len(kept)
        return {t: 1 + WHOLE * (counted[t] + 2) // total for t in kept}

    for lang, known in docs.items():
        kept = [t for t, n in known.items() if n >= least_docs]
        of_source = {s: weights(c, kept) for (l, s), c in counts.items() if l == lang}
        whole = weights(sum((c for (l, _), c in counts.items() if l == lang), Counter()), kept)
        for source, p in of_source.items():
            pairs = [(o, sum(_apart(p[t], q[t]) for t in kept)) for o, q in of_source.items() if o != source]
            used = counts[lang, source]
            terms = [(t, _apart(p[t], whole[t])) for t in kept if used[t] and p[t] > whole[t]]
            for part, items, last in (("pair", pairs, None), ("term", terms, ranks)):
                ordered = sorted(items, key=lambda x: (-x[1], x[0].encode()))[:last]
                found += [(lang, source, part, item, value, i) for i, (item, value) in enumerate(ordered, 1)]
    return sorted(found)


def test_audit_equals_a_plain_computation(spark):
    words = ["The", "the", "naïve", "ÉTÉ", "été", "x-y", "日本", "zebra", "k9", "odd space"]
    random = np.random.default_rng(5)
    rows = [
        (" ".join(random.choice(words, 12, p=[0.3, 0.2, 0.1, 0.1, 0.1, 0.05, 0.05, 0.04, 0.03, 0.03])), lang, source, "t")
        for lang in ("en", "fr", None)
        for source in ("a", "b", "B", "é", None)
        for _ in range(4)
    ]
    rows += [(None, "en", "silent", "t"), ("", "de", "a", None), ("123 !", "de", "b", "t"), rows[0]]
    got = audit_sources(spark.createDataFrame(rows, SCHEMA), least_docs=5, ranks=3)
    assert sorted(map(tuple, got.collect())) == _plain(rows, 5, 3)
    assert audit_sources(spark.createDataFrame([], SCHEMA)).count() == 0


def test_level_products_in_tiles_equal_sums_over_terms(monkeypatch):
    weights = np.random.default_rng(1).integers(1, 40, (300, 7)) * 10**7
    monkeypatch.setattr(source_divergence, "LEVELS_AT_ONCE", 90)
    expected = [[int(_apart(weights[:, i], weights[:, j]).sum()) for j in range(7)] for i in range(7)]
    assert joint_divergence(weights).tolist() == expected


def test_long_texts_are_split_between_terms(monkeypatch):
    text = "One two THREE, four-five " * 50 + "x" * 300
    (expected,) = terms_of(text)
    assert expected[:5] == ["one", "two", "three", "four", "five"] and expected[-1] == "x" * 300
    monkeypatch.setattr(source_divergence, "STRETCH", 7)
    stretches = list(terms_of(text))
    assert len(stretches) > 50 and sum(stretches, []) == expected
