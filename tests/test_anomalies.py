import math
import random
from collections import defaultdict

import numpy as np

from tessera.plans import anomalies, network, network_models


def test_distances_from_the_mean_of_the_group(spark, data01, tmp_path):
    rows = anomalies.connection_anomaly_job(spark, data01, str(tmp_path)).collect()
    parsed = network.parsed_frame(spark, data01).collect()
    assert sorted((r.features, r.label) for r in rows) == sorted((r.features, r.label) for r in parsed)
    x = np.array([r.features for r in rows])
    spread = x.std(axis=0, ddof=1)
    z = np.where(spread > 0, (x - x.mean(axis=0)) / np.where(spread > 0, spread, 1), 0)
    members = defaultdict(list)
    for i, r in enumerate(rows):
        members[r.cluster].append(i)
    for ids in members.values():
        assert np.allclose(np.linalg.norm(z[ids] - z[ids].mean(axis=0), axis=1), [rows[i].distance for i in ids], atol=1e-6)
    assert len(members) > 1 and sum(r.distance ** 2 for r in rows) < (z ** 2).sum()
    bound = sorted(r.distance for r in rows)[math.ceil(0.999 * len(rows)) - 1]
    assert all(r.anomaly == (r.distance > bound) for r in rows)
    assert len({(tuple(r.features), r.cluster, r.distance) for r in rows}) == len({tuple(r.features) for r in rows})


def test_share_bound(spark):
    rng = random.Random(2)
    for n in (1, 7, 1000, 1001):
        values = [float(rng.randint(0, 300)) for _ in range(n)]
        got = anomalies.share_bound(spark.createDataFrame([(v,) for v in values], "x double"), "x", "0.999")
        assert got == min(v for v in values if 1000 * sum(w <= v for w in values) >= 999 * n)


def test_equal_one_and_no_records(spark, tmp_path):
    record = ",".join(["0", "tcp", "http", "SF", *["1"] * 37, "normal."])
    for n in (0, 1, 5):
        spark.createDataFrame([(record,)] * n, "line STRING").write.parquet(f"{tmp_path}/{n}/connection_lines.parquet")
        rows = anomalies.connection_anomaly_job(spark, f"{tmp_path}/{n}", f"{tmp_path}/out{n}").collect()
        assert [(r.distance, r.anomaly) for r in rows] == [(0.0, False)] * n


def test_recall_of_rare_labels(spark, data01):
    rows = {r.label: r for r in network_models.connection_label_rare_recall(spark, data01).collect()}
    indexed = network.indexed_frame(spark, data01).where("label_index >= 0")
    counts = {r.label: r["count"] for r in indexed.groupBy("label").count().collect()}
    assert {label: r.n for label, r in rows.items()} == counts
    total = sum(counts.values())
    assert all(r.rare == (label != "normal." and r.n < 0.01 * total) and r.recall == r.n_correct / r.n for label, r in rows.items())
    folds = network_models.connection_forest_kfold(spark, data01).where("fold > 0").collect()
    assert math.isclose(sum(r.n_correct for r in rows.values()), sum(f.n_test * f.accuracy for f in folds))
