"""Statistics at sizes and label counts where shortcuts would show, on made-up rows."""

import math
import random
from collections import Counter

import pytest

from tessera.functions.chi2 import chi2_sf
from tessera.operators.stats import array_moments, best_split_gains
from tessera.plans import cover, music, network


@pytest.mark.parametrize("statistic,dof,want", [
    (3.841458820694124, 1, 0.05), (5.991464547107979, 2, 0.05), (18.307038053275146, 10, 0.05), (2.0, 4, 0.7357588823428847),
    (1e8 - math.sqrt(2e8), 1e8, 0.84134), (1e8 + math.sqrt(2e8), 1e8, 0.15866), (1e5, 3, 0.0), (0.0, 5, 1.0)])
def test_chi_square_tail(statistic, dof, want):
    assert math.isclose(chi2_sf(statistic, dof), want, rel_tol=1e-4, abs_tol=1e-12)


def _gini(counts: Counter) -> float:
    n = sum(counts.values())
    return 1 - sum(c * c for c in counts.values()) / n ** 2


def test_split_gain_with_many_labels(spark):
    rnd = random.Random(5)
    rows = [(rnd.randint(0, 12), rnd.choice([None, 1, 2, 3]), 7, f"label {i % 1500}") for i in range(4000)]
    got = {r.feature: r for r in best_split_gains(
        spark.createDataFrame(rows, "a int, b int, same int, label string"), ["a", "b", "same"]).collect()}
    assert set(got) == {"a", "b"}
    for at, name in enumerate("ab"):
        known = [(r[at], r[3]) for r in rows if r[at] is not None]
        best = (-1.0, None)
        for t in sorted({v for v, _ in known})[:-1]:
            left, right = Counter(y for v, y in known if v <= t), Counter(y for v, y in known if v > t)
            nl, nr = sum(left.values()), sum(right.values())
            gain = _gini(left + right) - (nl * _gini(left) + nr * _gini(right)) / (nl + nr)
            best = max(best, (gain, -t))
        assert math.isclose(got[name].gain, best[0], abs_tol=1e-9) and got[name].threshold == -best[1]
        assert got[name].n_left + got[name].n_right == len(known)


def test_moments_of_few_rows(spark):
    rows = spark.createDataFrame([([1.0, 0.0],), ([3.0, 0.0],)], "v array<double>")
    assert [tuple(r) for r in array_moments(rows, "v").collect()] == [(0, 2, 2.0, 1.0, 3.0, 2.0, 2), (1, 2, 0.0, 0.0, 0.0, 0.0, 0)]
    assert array_moments(rows.limit(0), "v").count() == 0


def test_goodness_of_fit_of_cover_classes(spark, data01):
    row = cover.cover_chi2_goodness(spark, data01).first()
    counts = Counter(r.label for r in cover.parse_cover_lines(spark, data01).select("label").collect())
    expected = sum(counts.values()) / 7
    assert math.isclose(row.statistic, sum((counts[k] - expected) ** 2 / expected for k in range(7)), rel_tol=1e-9)
    assert row.dof == 6 and 0 <= row.p_value <= 1


def test_approximate_listeners(spark, data01):
    plays = music.canonical_plays(spark, data01)
    exact = {r.artist_id: r["count"] for r in plays.select("artist_id", "user_id").distinct().groupBy("artist_id").count().collect()}
    got = {r.artist_id: r.approx_listeners for r in music.approx_listeners_per_artist(spark, data01).collect()}
    assert set(got) == set(exact)
    assert all(got[a] == n for a, n in exact.items() if n < 100)
    assert sum(abs(got[a] - n) <= 0.05 * n for a, n in exact.items()) >= 0.95 * len(exact)


def test_label_index_counts_down(spark):
    train = spark.createDataFrame([([0.0], "b."), ([0.0], "b."), ([0.0], "c."), ([0.0], "a.")], "features array<double>, label string")
    rows = train.unionByName(spark.createDataFrame([([1.0], "new.")], train.schema))
    assert {r.label: r.label_index for r in network.label_index(rows, train).collect()} == {
        "b.": 0.0, "a.": 1.0, "c.": 2.0, "new.": -1.0}
