"""Operators checked against brute force on small made-up rows."""

import itertools
import math
import os
import random
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from tessera.operators.evaluation import auc_rank_sum, mean_per_user_auc, roc_points
from tessera.operators.ranking import with_rank, with_row_number


def test_row_number_matches_window(spark):
    rnd = random.Random(1)
    rows = [(rnd.randint(0, 20), i) for i in range(500)]
    df = spark.createDataFrame(rows, "v INT, id INT")
    got = {r.id: r.row_no for r in with_row_number(df, [F.col("v").desc(), F.col("id")]).collect()}
    want = {r.id: r.rn for r in df.select("id", F.row_number().over(
        Window.orderBy(F.col("v").desc(), "id")).alias("rn")).collect()}
    assert got == want


def test_rank_with_ties_and_nulls(spark):
    rows = [(1.0,), (3.0,), (3.0,), (None,), (2.0,), (3.0,), (1.0,)]
    df = spark.createDataFrame(rows, "v DOUBLE")
    got = sorted((r.v if r.v is not None else -1, r.rank) for r in with_rank(df, "v", True).collect())
    assert got == [(-1, 7), (1.0, 5), (1.0, 5), (2.0, 4), (3.0, 1), (3.0, 1), (3.0, 1)]


def _brute_auc(pos, neg, tie):
    pairs = [(p, n) for p in pos for n in neg]
    return sum(1.0 if p > n else (tie if p == n else 0.0) for p, n in pairs) / len(pairs)


def test_auc_and_roc(spark):
    rnd = random.Random(2)
    rows = [(float(rnd.randint(0, 10)), float(rnd.random() < 0.4)) for _ in range(300)]
    df = spark.createDataFrame(rows, "score DOUBLE, label DOUBLE")
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    r = auc_rank_sum(df, "score", "label").first()
    assert r.n_pos == len(pos) and math.isclose(r.auc, _brute_auc(pos, neg, 0.5), rel_tol=1e-12)
    pts = sorted((p.fpr, p.tpr) for p in roc_points(df, "score", "label").collect())
    area = sum((x2 - x1) * (y1 + y2) / 2 for (x1, y1), (x2, y2) in zip(pts, pts[1:]))
    assert math.isclose(area, r.auc, rel_tol=1e-9) and pts[0] == (0.0, 0.0) and pts[-1] == (1.0, 1.0)


def test_mean_per_user_auc_with_hot_user(spark):
    rnd = random.Random(3)
    rows = []
    for u in range(30):
        n = 400 if u == 0 else rnd.randint(1, 12)  # user 0 holds most rows
        rows += [(u, float(rnd.randint(0, 5)), float(rnd.random() < 0.5)) for _ in range(n)]
    df = spark.createDataFrame(rows, "u INT, s DOUBLE, y DOUBLE")
    aucs = []
    for u, grp in itertools.groupby(sorted(rows), key=lambda r: r[0]):
        g = list(grp)
        pos = [s for _, s, y in g if y == 1]
        neg = [s for _, s, y in g if y == 0]
        if pos and neg:
            aucs.append(_brute_auc(pos, neg, 0.0))
    r = mean_per_user_auc(df, "u", "s", "y").first()
    assert r.n_users == len(aucs) and math.isclose(r.mean_auc, sum(aucs) / len(aucs), rel_tol=1e-12)


def _alias_table(spark, lines):
    d = tempfile.mkdtemp(prefix="alias-")
    spark.createDataFrame([(x,) for x in lines], "line STRING").write.parquet(os.path.join(d, "artist_alias_lines.parquet"))
    return d


def test_alias_chain_closure_brute_force(spark):
    from tessera.plans import music
    # Made-up alias lines: a chain 1->2->3, a cycle 10->11->12->10 entered from 9, a self map,
    # a conflict resolved to the smaller id, and malformed lines.
    lines = ["1\t2", "2\t3", "9\t11", "10\t11", "11\t12", "12\t10", "5\t5", "20\t31", "20\t30",
             "x\t4", "7", "8\t\t9", "+21\t22\t", " 23\t24"]
    d = _alias_table(spark, lines)
    amap = {r.alias_id: r.canonical_id for r in music.ingest_artist_aliases(spark, d, d + "/out").collect()}
    assert amap == {1: 2, 2: 3, 9: 11, 10: 11, 11: 12, 12: 10, 20: 30, 21: 22}
    got = {r.alias_id: (r.final_id, r.hops) for r in music.alias_chain_closure(spark, d).collect()}
    want = {}
    for a in amap:
        path = [a]
        while path[-1] in amap and amap[path[-1]] not in path:
            path.append(amap[path[-1]])
        nxt = amap.get(path[-1])
        if nxt is None:
            want[a] = (path[-1], len(path) - 1)
        else:
            cycle = path[path.index(nxt):]
            m = min(cycle)
            i = path.index(m)
            want[a] = (m, i if i >= 1 else len(path))
    assert got == want


def _gini_best(points):
    """Brute-force best split of (value, label) points: (threshold, gain, n_left, n_right)."""
    def gini(labels):
        n = len(labels)
        return 1.0 - sum((labels.count(c) / n) ** 2 for c in set(labels))

    ys = [y for _, y in points]
    best = None
    for t in sorted({v for v, _ in points})[:-1]:
        left = [y for v, y in points if v <= t]
        right = [y for v, y in points if v > t]
        gain = gini(ys) - (len(left) * gini(left) + len(right) * gini(right)) / len(ys)
        if best is None or gain > best[1] + 1e-12:
            best = (t, gain, len(left), len(right))
    return best


def test_best_split_gains_brute_force(spark):
    from tessera.operators.stats import best_split_gains

    rng = random.Random(3)
    rows = [(float(rng.randint(0, 9)), float(rng.choice([1, 2, 2, 3])), rng.choice([0.0, 1.0, 2.0]))
            for _ in range(200)]
    rows += [(None, 5.0, 1.0), (4.0, None, 0.0), (4.0, 2.0, None)] + [rows[0]] * 5
    rows += [(7.0, 3.0, 2.0)]
    df = spark.createDataFrame(rows, "a DOUBLE, b DOUBLE, label DOUBLE")
    df = df.withColumn("flat", F.lit(1.0))
    got = {r.feature: r for r in best_split_gains(df, ["a", "b", "flat"]).collect()}
    assert set(got) == {"a", "b"}
    for f, i in (("a", 0), ("b", 1)):
        pts = [(r[i], r[2]) for r in rows if r[i] is not None and r[2] is not None]
        t, gain, nl, nr = _gini_best(pts)
        assert got[f].threshold == t
        assert math.isclose(got[f].gain, gain, rel_tol=1e-9, abs_tol=1e-12)
        assert (got[f].n_left, got[f].n_right) == (nl, nr)
    ranks = sorted(got.values(), key=lambda r: r.gain_rank)
    assert [r.gain_rank for r in ranks] == [1, 2] and ranks[0].gain >= ranks[1].gain
