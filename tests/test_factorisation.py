import time

from tessera.operators.models import BestModel, als, als_blocks, fit_als_grid


def test_blocks_follow_memory_and_old_shuffle_files_can_go(spark):
    assert als_blocks(spark.range(5_000_000)) == 2
    assert als_blocks(spark.range(60_000_000)) == 3
    assert als(2, 1, 0.1).getCheckpointInterval() == 2


def test_only_the_best_model_stays():
    best = BestModel()
    for place, (name, error) in enumerate([("none", None), ("far", 2.0), ("near", 1.0), ("as near", 1.0)]):
        best.offer(name, error, place)
    assert best.model == "near"


def test_later_fits_free_what_earlier_ones_held(spark):
    ratings = spark.createDataFrame([(u, i, float(u % 3 + i % 2)) for u in range(12) for i in range(6)],
                                    "_uid int, _iid int, rating double").repartition(2)
    held = lambda: set(spark.sparkContext._jsc.getPersistentRDDs().keySet())
    before = held()
    counts = fit_als_grid(lambda rank: als(rank, 2, 0.1, blocks=2).fit(ratings).userFactors.count(), [1, 2, 3] * 4)
    assert counts == [12] * 12
    for _ in range(5):
        time.sleep(1)
        fit_als_grid(lambda _: None, [0])
    assert len(held() - before) < 12  # each fit holds its users' and its items' factors at least
