"""Rows, seeds and sizes that must not change or stop a result."""

from pyspark.sql import functions as F

from tessera.functions.text import strip_tags
from tessera.operators.models import IdMapping
from tessera.operators.stats import chi2_independence
from tessera.plans import music


def test_long_tag_is_stripped(spark):
    # A made-up mail with one endless tag name, closed and open.
    rows = spark.createDataFrame([("a<" + "b" * 100_000 + ">c",), ("<" + "b" * 100_000,)], "t string")
    assert [len(r.t) for r in rows.select(strip_tags(F.col("t")).alias("t")).collect()] == [3, 100_001]


def test_split_does_not_depend_on_file_partitions(spark, data01):
    split = lambda: {tuple(r) for r in music.plays_split_three_way(spark, data01).groupBy("part_name").agg(
        F.count("*"), F.sum(F.xxhash64("user_id", "artist_id") % 1_000_003)).collect()}
    whole = split()
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        assert split() == whole and len(whole) == 3
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_id_beyond_32_bits_is_unknown(spark):
    ids = IdMapping(spark.createDataFrame([(1, 2)], "user_id long, artist_id long"), "user_id", "artist_id")
    assert ids.encode(spark.createDataFrame([(2**40, 2)], "user_id long, artist_id long")).first()["_uid"] is None


def test_independence_of_a_small_table(spark):
    rows = spark.createDataFrame([("a", "x")] * 10 + [("a", "y")] * 20 + [("b", "x")] * 30 + [("b", "y")] * 5, "r string, c string")
    assert abs(chi2_independence(rows, "r", "c").first().statistic - 18.7262) < 1e-3
