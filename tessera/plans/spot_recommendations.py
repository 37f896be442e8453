"""Spots to visit next, from spots that are visited together.

Two spots belong together when enough daily logs hold both, and more than
chance would give.  Only spots that are frequent enough themselves can be part
of such a pair, so pairs are made of those alone, and counted inside each task
before any shuffle: a spot on every log costs no more than another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.io import result_path, write_and_reload
from tessera.plans.visits import baskets
from tessera.session import cut_lineage
from tessera.sources.tables import read_table

SHARE_OF_LINES = 1000


def lifted_pairs(lines: DataFrame, least: int = SHARE_OF_LINES) -> DataFrame:
    """Pairs (a, b, n, lift) with a < b that at least one in ``least`` lines hold, and more lines than by chance.

    ``lines`` have an array ``spots`` of different spots; empty ones count as
    lines too.  lift = n lines / (lines with a * lines with b), to 6 decimals.
    """
    total = lines.count()
    single = lines.select(F.explode("spots").alias("spot")).groupBy("spot").agg(F.count("*").alias("n"))
    # At most ``least`` times the mean number of spots on a line.
    frequent = cut_lineage(single.where(F.col("n") * least >= total))
    numbered = lines.select("spots").withColumn("line", F.monotonically_increasing_id())
    kept = numbered.select("line", F.explode("spots").alias("spot")).join(frequent.select("spot"), "spot", "left_semi")
    sets = kept.groupBy("line").agg(F.array_sort(F.collect_list("spot")).alias("spots"))
    first = sets.select("spots", F.posexplode("spots").alias("at", "a"))
    pairs = first.select("a", F.explode(F.slice("spots", F.col("at") + 2, F.size("spots"))).alias("b"))
    counted = pairs.groupBy("a", "b").agg(F.count("*").alias("n")).where(F.col("n") * least >= total)
    sides = [frequent.select(F.col("spot").alias(c), F.col("n").alias(f"n_{c}")) for c in ("a", "b")]
    lift = F.round(F.col("n").cast("double") * total / (F.col("n_a") * F.col("n_b")), 6)
    return counted.join(sides[0], "a").join(sides[1], "b").select("a", "b", "n", lift.alias("lift")).where("lift > 1")


def unvisited_by_lift(visited: DataFrame, pairs: DataFrame, n: int) -> DataFrame:
    """The ``n`` spots of highest lift that each user has not visited, with the visited spot that speaks for them most.

    ``visited`` has one row per user and spot.
    """
    partners = pairs.select(F.col("a").alias("spot"), F.col("b").alias("other"), "lift").unionByName(
        pairs.select(F.col("b").alias("spot"), F.col("a").alias("other"), "lift"))
    # The best pair of each candidate: the highest lift, then the first spot by code point.
    best = F.min(F.struct((-F.col("lift")).alias("down"), F.col("spot").alias("because"), "lift")).alias("best")
    open_spots = visited.join(partners, "spot").groupBy("user_code", F.col("other").alias("spot")).agg(best).join(
        visited, ["user_code", "spot"], "left_anti")
    order = Window.partitionBy("user_code").orderBy(F.col("best.lift").desc(), F.col("spot"))
    return open_spots.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n).select(
        "user_code", "rank", "spot", "best.because", "best.lift")


def spot_recommendation_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, n: int = 5) -> DataFrame:
    """Whole job: spots visited together, and for each user up to ``n`` unvisited ones by their lift with visited ones."""
    lines = baskets(read_table(spark, data_dir, "visit_lines"))
    pairs = write_and_reload(lifted_pairs(lines), result_path(spark, out_dir, "spot_pairs"))
    visited = cut_lineage(lines.select("user_code", F.explode("spots").alias("spot")).distinct())
    return write_and_reload(unvisited_by_lift(visited, pairs, n), result_path(spark, out_dir, "spot_recommendations"))


SPOT_RECOMMENDATIONS_SQL = r"""
WITH p AS (
  SELECT list_filter(list_transform(regexp_split_to_array(line, '[!-/:-@\[-`{-~]'),
                                    lambda x: regexp_replace(x, '^[ \t]+|[ \t]+$', '', 'g')),
                     lambda x: x <> '') AS p, row_number() OVER () AS id FROM visit_lines
), t AS (SELECT count(*) AS total FROM visit_lines),
v AS (SELECT DISTINCT id, p[1] AS user_code, unnest(p[2:]) AS spot FROM p),
s AS (SELECT spot, count(*) AS n FROM v GROUP BY spot),
c AS (SELECT x.spot AS a, y.spot AS b, count(*) AS n FROM v x JOIN v y ON x.id = y.id AND x.spot <> y.spot GROUP BY ALL),
l AS (SELECT a, b, round(c.n * CAST(total AS DOUBLE) / (sa.n * sb.n), 6) AS lift
      FROM c JOIN s sa ON a = sa.spot JOIN s sb ON b = sb.spot, t WHERE c.n * 1000 >= total),
u AS (SELECT DISTINCT user_code, spot FROM v),
r AS (SELECT user_code, b AS spot, a AS because, lift, row_number() OVER (PARTITION BY user_code, b ORDER BY lift DESC, a) AS k
      FROM u JOIN l ON u.spot = l.a WHERE lift > 1 AND NOT EXISTS (FROM u w WHERE w.user_code = u.user_code AND w.spot = l.b)),
o AS (SELECT user_code, CAST(row_number() OVER (PARTITION BY user_code ORDER BY lift DESC, spot) AS INTEGER) AS rank, spot, because, lift
      FROM r WHERE k = 1)
SELECT * FROM o WHERE rank <= 5
"""
