"""A join that no frequent key can slow down."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Keys that are matched apart.  No other key can then hold more than this share of the rows.
COMMON_KEYS = 1000


def look_up(rows: DataFrame, table: DataFrame, weight: str, spread: str) -> DataFrame:
    """Left join of ``rows`` with ``table``, which has one row for each 128-bit key (a, b).

    ``weight`` is the table's column that says how many rows have the key.  The
    ``COMMON_KEYS`` heaviest keys are matched in a broadcast join; their rows
    are dealt out by the column ``spread`` in the shuffle that matches the
    others.  The table's other columns follow those of ``rows``.
    """
    values = [c for c in table.columns if c not in ("a", "b", weight)]
    found = table.select("a", "b", weight, F.struct(*values).alias("_found"))
    common = found.orderBy(F.desc(weight)).limit(COMMON_KEYS).select("a", "b", F.col("_found").alias("_common"))
    marked = rows.join(F.broadcast(common), ["a", "b"], "left")
    rare = F.col("_common").isNull()
    dealt = marked.select(*rows.columns, "_common", F.when(rare, F.col("a")).otherwise(F.xxhash64(spread)).alias("_a"),
                          F.when(rare, F.col("b")).alias("_b"))
    rest = found.select(F.col("a").alias("_a"), F.col("b").alias("_b"), "_found")
    value = F.coalesce("_common", "_found")
    return dealt.join(rest, ["_a", "_b"], "left").select(*rows.columns, *[value[v].alias(v) for v in values])
