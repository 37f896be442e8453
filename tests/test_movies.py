import os
import shutil
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.plans import rating_merge


def test_deliveries_in_any_order_and_twice(spark, tmp_path):
    # Made-up events: (user, movie, rating, time); the last delivery holds only an invalid one.
    schema = "user_id long, movie_id long, rating double, rated_at long"
    given = [[(1, 1, 3.0, 10), (1, 1, 2.0, 9), (2, 1, 1.0, 5)], [(1, 1, 4.0, 25), (1, 2, 5.0, 11)], [(3, 3, 9.0, 1)]]
    want = [(1, 1, 4.0, 25, 5, 3), (1, 2, 5.0, 11, 1, 1), (2, 1, 1.0, 5, 5, 1)]
    for order in ((0, 1, 2), (2, 1, 0)):
        folder = f"{tmp_path}/{order[0]}"
        for k in order * 2:
            rating_merge.merge_delivery(spark.createDataFrame(given[k], schema), k, folder)
        # A stop before the delivery was recorded: it is merged once more, and counts as before.
        again = f"{tmp_path}/again{order[0]}"
        shutil.copytree(f"{folder}/current", f"{again}/current")
        rating_merge.merge_delivery(spark.createDataFrame(given[1], schema), 1, again)
        assert sorted(map(tuple, rating_merge.current_table(spark, folder).collect())) == want
        assert sorted(map(tuple, rating_merge.current_table(spark, again).collect())) == want
        assert rating_merge.merged_deliveries(spark, again).first().n_updated == 1
        assert rating_merge.merged_deliveries(spark, folder).agg(F.sum("n_new"), F.max("n_current")).first() == (3, 3)


def test_only_parts_of_the_delivery_are_replaced(spark, tmp_path):
    schema = "user_id long, movie_id long, rating double, rated_at long"
    rating_merge.merge_delivery(spark.createDataFrame([(u, 1, 3.0, 1) for u in range(100)], schema), 0, str(tmp_path))
    before = {str(f): f.stat().st_mtime_ns for f in tmp_path.glob("current/part=*/*.parquet")}
    rating_merge.merge_delivery(spark.createDataFrame([(7, 1, 4.0, 2)], schema), 1, str(tmp_path))
    after = {str(f): f.stat().st_mtime_ns for f in tmp_path.glob("current/part=*/*.parquet")}
    assert len(before.keys() - after.keys()) == 1 and len(before.items() & after.items()) == len(before) - 1
