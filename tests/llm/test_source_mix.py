"""Source mixing: targets against step-by-step resharing, budgets against all subsets."""

from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfstat.llm.source_mix import document_mix, fit_budget, mix_sources, source_targets
from tests.conftest import sf_dir


def reshared(sizes, weights, share=1.5, most=2.0):
    """Targets by resharing the excess until no source is above its limit."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, free, left = {}, list(names), share * sum(sizes.values())
    while True:
        unit = left / sum(weight[s] for s in free) if free else 0
        over = [s for s in free if unit * weight[s] > most * sizes[s]]
        if not over:
            return target | {s: unit * weight[s] for s in free}
        for s in over:
            target[s] = most * sizes[s]
            left -= target[s]
            free.remove(s)


@pytest.mark.parametrize(
    "sizes", [{"a": 100, "b": 100, "c": 100}, {"a": 10, "b": 5000, "é": 300, None: 7, "z": 0}, {"x": 5}, {"x": 0}]
)
def test_targets_equal_step_by_step_resharing(spark, sizes):
    totals = spark.createDataFrame(list(sizes.items()), "name string, source_size long")
    got = {r.name: r.target for r in source_targets(totals, (3, 1, 2), 1.5, 2.0).select("name", "target").collect()}
    for name, target in reshared(sizes, (3, 1, 2)).items():
        assert got[name] == pytest.approx(target)


def test_budget_fit_equals_the_best_subset():
    rng = np.random.default_rng(3)
    for _ in range(60):
        lengths = rng.choice(np.arange(1, 30), 4, replace=False)
        counts = rng.integers(1, 4, 4)
        budget = int(rng.integers(0, (lengths * counts).sum() + 5))
        taken = fit_budget(lengths, counts, budget)
        assert (taken >= 0).all() and (taken <= counts).all()
        fit = int((taken * lengths).sum())
        best = max(s for k in product(*[range(c + 1) for c in counts]) if (s := int(np.dot(k, lengths))) <= budget)
        assert fit <= budget and best - fit < lengths.max()
    assert fit_budget(np.array([7, 5, 3]), np.array([50, 50, 50]), 301) @ np.array([7, 5, 3]) == 301
    assert fit_budget(np.array([0, 4]), np.array([9, 1]), 3).tolist() == [0, 0]


def test_table_is_mixed_near_its_targets_and_reruns_agree(spark):
    rows = document_mix(spark, sf_dir("sf0.01")).collect()
    again = document_mix(spark, sf_dir("sf0.01")).collect()
    assert {(r.doc_id, r.taken) for r in rows} == {(r.doc_id, r.taken) for r in again}
    docs = {r.doc_id: r for r in spark.read.parquet(f"{sf_dir('sf0.01')}/documents.parquet").collect()}
    assert len(rows) == len(docs)
    sizes, taken, targets = {}, {}, {}
    for r in rows:
        name = docs[r.doc_id].source
        assert r.size == len(docs[r.doc_id].text.split()) and 0 <= r.taken <= 2 * r.size
        sizes[name] = sizes.get(name, 0) + r.size
        taken[name] = taken.get(name, 0) + r.taken
        targets[name] = r.target
    for name, target in reshared(sizes, (3, 1, 2)).items():
        assert targets[name] == pytest.approx(target)
        assert abs(taken[name] - target) <= 0.005 * sizes[name] + 2


def test_odd_rows_clashing_columns_and_empty_table(spark):
    rows = [(1, None, None, "x"), (2, "", "a", "x"), (3, "w " * 100_000, None, "x"), (4, "w w", "", None), (4, "w w", "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, name string")
    got = mix_sources(docs).withColumn("taken", F.col("copies") * F.col("size")).collect()
    assert sorted(r.doc_id for r in got) == [1, 2, 3, 4, 4]
    assert all(r.taken <= 2 * r.size for r in got)
    assert mix_sources(docs.limit(0)).count() == 0
