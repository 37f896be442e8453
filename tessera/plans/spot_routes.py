"""Routes that many daily logs share: spots visited one right after the other.

A route cannot be more frequent than a shorter one inside it.  So routes are
counted in rounds of doubling length: a route of up to twice the length is only
counted where it begins and ends with a frequent one.  The number of rounds is
the logarithm of the longest shared route, and no route length is left out.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.io import result_path, write_and_reload
from tessera.plans.visits import pieces
from tessera.session import cut_lineage
from tessera.sources.tables import read_table

SHARE_OF_LINES = 1000


def visit_orders(lines: DataFrame) -> DataFrame:
    """The array ``spots`` of every line in visit order; staying at a spot is one visit."""
    visits = lines.select(F.slice(pieces(F.col("line")), 2, F.length("line") + 1).alias("visits"))
    return visits.select(F.filter("visits", lambda spot, i: (i == 0) | (spot != F.get("visits", i - 1))).alias("spots"))


def _joined(spots: Column | str) -> Column:
    # Spots hold no punctuation, so a comma on either side marks where one ends.
    return F.concat(F.lit(","), F.concat_ws(",", spots), F.lit(","))


def frequent_routes(lines: DataFrame, least: int = SHARE_OF_LINES) -> DataFrame:
    """Routes (n, route, n_lines) of n spots on at least two lines and at least one in ``least``.

    ``lines`` have an array ``spots``; empty ones count as lines too.  A route
    is text, with a comma before and after every spot.
    """
    total = lines.count()
    placed = cut_lineage(lines.where(F.size("spots") > 0).select(
        F.monotonically_increasing_id().alias("line"), "spots", F.expr("sequence(1, size(spots))").alias("starts")))
    found, size, longest = [], 0, 1
    while True:
        # ``starts`` are the places where a frequent route of ``size`` spots begins.
        tried = placed.withColumn("at", F.explode("starts")).withColumn(
            "n", F.explode(F.sequence(F.lit(size + 1), F.lit(longest))))
        if size:
            tried = tried.where(F.expr(f"array_contains(starts, at + n - {size})"))
        routes = tried.select("line", "at", "n", "spots", _joined(F.expr("slice(spots, at, n)")).alias("route"))
        # A line counts once for a route: where the route stands first.
        here = F.length(F.concat_ws(",", F.expr("slice(spots, 1, at)"))) - F.length(F.expr("spots[at - 1]")) + 1
        first = routes.where(F.instr(_joined("spots"), F.col("route")) == here)
        counts = first.groupBy("n", "route").agg(F.count("*").alias("n_lines"))
        found.append(cut_lineage(counts.where((F.col("n_lines") >= 2) & (F.col("n_lines") * least >= total))))
        whole = found[-1].where(F.col("n") == longest).select("route")
        if whole.isEmpty():
            break
        starts = routes.where(F.col("n") == longest).join(whole, "route", "left_semi").groupBy("line").agg(
            F.collect_set("at").alias("starts"))
        placed = cut_lineage(placed.drop("starts").join(starts, "line"))
        size, longest = longest, 2 * longest
    return reduce(DataFrame.unionByName, found)


def following_shares(routes: DataFrame) -> DataFrame:
    """Routes of two spots or more, and how many of the lines with all but the last spot go on to it."""
    before = routes.select(F.col("route").alias("before"), F.col("n_lines").alias("n_before"))
    longer = routes.where("n > 1").withColumn("before", F.regexp_replace("route", r"[^,]+,\z", ""))
    return longer.join(before, "before").select(
        F.split(F.expr("substring(route, 2, length(route) - 2)"), ",").alias("route"), "n_lines",
        (F.col("n_lines") / F.col("n_before")).alias("next_share"))


def spot_route_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole job: daily logs to the routes that at least one in a thousand shares, and how often the last spot follows."""
    routes = frequent_routes(visit_orders(read_table(spark, data_dir, "visit_lines")))
    return write_and_reload(following_shares(routes), result_path(spark, out_dir, "spot_routes"))


SPOT_ROUTES_SQL = r"""
WITH p AS (
  SELECT row_number() OVER () AS id,
         list_filter(list_transform(regexp_split_to_array(line, '[!-/:-@\[-`{-~]'),
                                    lambda x: regexp_replace(x, '^[ \t]+|[ \t]+$', '', 'g')),
                     lambda x: x <> '')[2:] AS p FROM visit_lines
), v AS (SELECT id, list_filter(p, lambda x, i: i = 1 OR x <> p[i - 1]) AS s FROM p),
b AS (SELECT id, s, unnest(range(1, len(s) + 1)) AS b FROM v),
e AS (SELECT id, s, b, unnest(range(b, len(s) + 1)) AS e FROM b),
r AS (SELECT s[b:e] AS route, count(DISTINCT id) AS n_lines FROM e GROUP BY route),
t AS (SELECT count(*) AS total FROM visit_lines)
SELECT r.route, r.n_lines, r.n_lines / q.n_lines AS next_share
FROM r JOIN r q ON q.route = r.route[:-2], t
WHERE len(r.route) > 1 AND r.n_lines >= 2 AND r.n_lines * 1000 >= total
"""
