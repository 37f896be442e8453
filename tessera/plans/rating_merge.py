"""The current-ratings table, kept up to date one delivery of events at a time.

The table is cut into parts by user; a merge reads and replaces only parts
whose users are in the delivery.  Every (user, movie) keeps the number of its
events from each delivery.  So a delivery that is merged again, after a stop in
the middle or by mistake, changes nothing, and the order of deliveries does not
matter.  A folder holds the table (``current``), what each delivery changed
(``merged``) and its invalid events (``rejected``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.io import path_exists, result_path, write_table
from tessera.plans.movies import validate
from tessera.session import cut_lineage, new_output_path
from tessera.sources.tables import read_table

PARTS = 32
PERIOD_SECONDS = 365 * 86_400

_CURRENT = "user_id BIGINT, movie_id BIGINT, latest STRUCT<rated_at: BIGINT, rating: DOUBLE>, events ARRAY<STRUCT<delivery: BIGINT, n: BIGINT>>, part INT"
_MERGED = "n_rows BIGINT, n_rejected BIGINT, n_new BIGINT, n_updated BIGINT, n_current BIGINT, delivery BIGINT"


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``, empty if nothing was written yet."""
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def merged_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """One row per merged delivery: its rows and what it changed."""
    return _read(spark, f"{folder}/merged", _MERGED).select("delivery", "n_rows", "n_rejected", "n_new", "n_updated", "n_current")


def current_table(spark: SparkSession, folder: str) -> DataFrame:
    """The latest valid rating of every (user, movie), with its time bucket and number of events."""
    n_events = F.aggregate("events", F.lit(0).cast("bigint"), lambda total, e: total + e["n"])
    return _read(spark, f"{folder}/current", _CURRENT).select(
        "user_id", "movie_id", "latest.rating", "latest.rated_at",
        F.pmod("latest.rated_at", F.lit(10)).cast("int").alias("bucket"), n_events.alias("n_events"))


def merge_delivery(events: DataFrame, delivery: int, folder: str) -> None:
    """Merge rating events into the table of ``folder``, unless their delivery is recorded there already."""
    spark = events.sparkSession
    done = merged_deliveries(spark, folder)
    if not done.where(F.col("delivery") == delivery).isEmpty():
        return
    checked = validate(events)
    write_table(checked.where(F.col("reason").isNotNull()), f"{folder}/rejected/delivery={delivery}")
    valid = F.col("reason").isNull()
    pairs = cut_lineage(checked.groupBy("user_id", "movie_id").agg(
        F.count("*").alias("rows"), F.count_if(valid).alias("n"), F.max(F.when(valid, F.struct("rated_at", "rating"))).alias("latest")))
    brought = pairs.where("n > 0").select(
        "user_id", "movie_id", "latest", F.array(F.struct(F.lit(delivery).cast("bigint").alias("delivery"), "n")).alias("events"),
        F.pmod(F.xxhash64("user_id"), F.lit(PARTS)).cast("int").alias("part"))
    touched = [r.part for r in brought.select("part").distinct().collect()]
    others = F.filter("events", lambda e: e["delivery"] != delivery)
    stored = _read(spark, f"{folder}/current", _CURRENT).where(F.col("part").isin(touched)).withColumn("events", others)
    # A pair has one row in the table and one in the delivery at most.
    merged = cut_lineage(stored.unionByName(brought).groupBy("user_id", "movie_id", "part").agg(
        F.max("latest").alias("latest"), F.flatten(F.collect_list("events")).alias("events")))
    merged.hint("rebalance", "part").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("part").parquet(
        f"{folder}/current")

    new = F.exists("events", lambda e: e["delivery"] == delivery)
    old = F.exists("events", lambda e: e["delivery"] != delivery)
    changed = merged.agg(F.count_if(new & ~old).alias("n_new"), F.count_if(new & old).alias("n_updated"))
    before = done.agg(F.coalesce(F.sum("n_new"), F.lit(0)).alias("before"))
    rows = pairs.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("n_rows"), F.coalesce(F.sum(F.col("rows") - F.col("n")), F.lit(0)).alias("n_rejected"))
    (n_rows, n_rejected), (n_new, n_updated), (n_before,) = rows.first(), changed.first(), before.first()
    record = spark.createDataFrame([(n_rows, n_rejected, n_new, n_updated, n_before + n_new)], _MERGED.removesuffix(", delivery BIGINT"))
    write_table(record, f"{folder}/merged/delivery={delivery}")


def rating_delivery_merge_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole job: merge the events year by year into the current-ratings table; what each year changed.

    A year has 365 days, counted from the epoch.  With an ``out_dir`` that has
    a table, only years not merged yet are read.
    """
    folder = result_path(spark, out_dir, "rating_deliveries") if out_dir else new_output_path(spark, "rating_deliveries")
    events = read_table(spark, data_dir, "movie_ratings")
    start = F.col("rated_at") - F.pmod("rated_at", F.lit(PERIOD_SECONDS))
    for (at,) in sorted(events.select(start).distinct().collect()):
        year = events.where((F.col("rated_at") >= at) & (F.col("rated_at") < at + PERIOD_SECONDS))
        merge_delivery(year, at // PERIOD_SECONDS, folder)
    return merged_deliveries(spark, folder)


RATING_DELIVERIES_SQL = """
WITH e AS (SELECT *, CAST(floor(rated_at / 31536000) AS BIGINT) AS delivery,
                  coalesce(rating BETWEEN 0.5 AND 5.0 AND floor(rating * 2) = rating * 2, false) AS valid FROM movie_ratings),
d AS (SELECT DISTINCT delivery, user_id, movie_id FROM e WHERE valid),
p AS (SELECT delivery, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY delivery) AS k FROM d),
c AS (SELECT delivery, count(*) FILTER (WHERE k = 1) AS n_new, count(*) FILTER (WHERE k > 1) AS n_updated FROM p GROUP BY delivery),
r AS (SELECT delivery, count(*) AS n_rows, count(*) FILTER (WHERE NOT valid) AS n_rejected FROM e GROUP BY delivery)
SELECT delivery, n_rows, n_rejected, coalesce(n_new, 0) AS n_new, coalesce(n_updated, 0) AS n_updated,
       CAST(sum(coalesce(n_new, 0)) OVER (ORDER BY delivery) AS BIGINT) AS n_current
FROM r LEFT JOIN c USING (delivery)
"""
