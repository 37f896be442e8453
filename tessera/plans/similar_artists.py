"""Artists who share listeners.

Two artists are as similar as the share of their listeners who hear both.  A
listener with many artists brings many pairs, so the artists of such a listener
are dealt into slices, and every two slices meet in a group of their own: no
group grows with the listener, and pairs are counted inside each task before
they are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.io import result_path, write_and_reload
from tessera.plans import music
from tessera.session import cut_lineage

SLICE = 256


def common_listeners(heard: DataFrame, min_common: int = 2, slice_size: int = SLICE) -> DataFrame:
    """Pairs of artists (a, b, common) with a.artist_id < b.artist_id and at least ``min_common`` common listeners.

    ``heard`` has one row per user_id and artist_id.  a and b also hold
    ``n``, all listeners of the artist.  An artist with fewer than
    ``min_common`` listeners is in no such pair and leaves before any is made.
    """
    artists = heard.groupBy("artist_id").agg(F.count("*").alias("n")).where(F.col("n") >= min_common)
    shared = cut_lineage(heard.join(artists, "artist_id").select("user_id", F.struct("artist_id", "n").alias("artist")))
    busy = shared.groupBy("user_id").agg(F.ceil(F.count("*") / slice_size).alias("slices")).where("slices > 1")
    sliced = shared.join(busy, "user_id", "left").withColumn("slices", F.coalesce("slices", F.lit(1))).withColumn(
        "own", F.pmod(F.xxhash64("artist.artist_id"), F.col("slices")))
    meetings = sliced.withColumn("other", F.explode(F.expr("sequence(0, slices - 1)"))).withColumns(
        {"low": F.least("own", "other"), "high": F.greatest("own", "other")})
    met = meetings.groupBy("user_id", "low", "high").agg(
        F.collect_list(F.when(F.col("own") == F.col("low"), F.col("artist"))).alias("left"),
        F.collect_list(F.when(F.col("own") == F.col("high"), F.col("artist"))).alias("right"))
    one_side = met.select("low", "high", "right", F.explode("left").alias("x"))
    partners = F.filter("right", lambda y: (F.col("low") < F.col("high")) | (y["artist_id"] > F.col("x.artist_id")))
    pairs = one_side.select("x", F.explode(partners).alias("y"))
    return pairs.groupBy(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).agg(
        F.count("*").alias("common")).where(F.col("common") >= min_common)


def most_similar(pairs: DataFrame, n: int) -> DataFrame:
    """The ``n`` most similar artists of every artist; each task passes on at most ``n`` rows per artist."""
    both = pairs.select("common", F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("p"))
    rows = both.select(F.col("p.a.artist_id").alias("artist_id"), F.col("p.b.artist_id").alias("similar_id"), "common",
                       (F.col("common") / (F.col("p.a.n") + F.col("p.b.n") - F.col("common"))).alias("similarity"))
    order = Window.partitionBy("artist_id").orderBy(F.col("similarity").desc(), "similar_id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n).select(
        "artist_id", "rank", "similar_id", "common", "similarity")


def similar_artists_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, min_common: int = 2, n: int = 10) -> DataFrame:
    """Whole job: plays and aliases to the ``n`` most similar artists of every artist, by the listeners they share."""
    heard = music.user_artist_totals_frame(spark, data_dir).select("user_id", "artist_id").dropna()
    return write_and_reload(most_similar(common_listeners(heard, min_common), n), result_path(spark, out_dir, "similar_artists"))


SIMILAR_ARTISTS_SQL = f"""
WITH t AS (SELECT user_id, artist_id FROM ({music.USER_ARTIST_TOTALS_SQL}) WHERE user_id IS NOT NULL AND artist_id IS NOT NULL),
n AS (SELECT artist_id, count(*) AS n FROM t GROUP BY artist_id),
c AS (SELECT x.artist_id, y.artist_id AS similar_id, count(*) AS common
      FROM t x JOIN t y ON x.user_id = y.user_id AND x.artist_id <> y.artist_id GROUP BY ALL HAVING count(*) >= 2),
s AS (SELECT c.*, common / (a.n + b.n - common) AS similarity
      FROM c JOIN n a ON c.artist_id = a.artist_id JOIN n b ON similar_id = b.artist_id)
SELECT artist_id, CAST(row_number() OVER (PARTITION BY artist_id ORDER BY similarity DESC, similar_id) AS INTEGER) AS rank,
       similar_id, common, similarity FROM s QUALIFY rank <= 10
"""
