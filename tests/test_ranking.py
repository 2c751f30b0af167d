"""The distributed rank against a brute-force rank on built rows."""

from __future__ import annotations

import random

import pytest

from shelfstat.operators.ranking import rank_within_groups


def _brute_force(rows):
    ranks = {}
    for i, (g, v) in enumerate(rows):
        same = [w for h, w in rows if h == g]
        if v is None:
            ranks[i] = 1 + sum(w is not None for w in same)
        else:
            ranks[i] = 1 + sum(w is not None and w > v for w in same)
    return ranks


@pytest.mark.parametrize("buckets", [1, 4, 16])
def test_rank_matches_brute_force(spark, buckets):
    rnd = random.Random(buckets)
    rows = []
    for _ in range(1500):
        g = rnd.choice(["A", "B", None])
        roll = rnd.random()
        # NULL values, a flood of one tied value, and a spread of other values.
        v = None if roll < 0.1 else 500.0 if roll < 0.45 else float(rnd.randint(-50, 1000))
        rows.append((g, v))
    df = spark.createDataFrame([(i, g, v) for i, (g, v) in enumerate(rows)], "id int, grp string, value double")
    got = {r.id: r.rank for r in rank_within_groups(df, ["grp"], "value", "rank", buckets=buckets).collect()}
    assert got == _brute_force(rows)
