"""Global ordering operators that do not funnel data into one task.

A window with no PARTITION BY moves every row into a single task.  These
operators instead range-partition the rows on the ordering keys, compute
per-partition running values, and add the totals of all earlier partitions,
which form a table with one row per partition (a size bound known up front,
so broadcasting it is safe).  The range-partitioned frame is checkpointed in
the shared folder so that both passes see the same partition assignment.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import cut_lineage

_PART = "_range_part"


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def running_totals(df: DataFrame, order: Sequence[Column], values: dict[str, Column],
                   inclusive: bool = True) -> DataFrame:
    """Add running sums of ``values`` over the global order ``order``.

    ``values`` maps output column names to numeric expressions.  With
    ``inclusive`` the current row is counted, otherwise only earlier rows.
    The order should be total (add a unique tie-breaker) when rows can tie.
    """
    tmp = {name: f"_v_{name}" for name in values}
    base = df.select("*", *[expr.alias(tmp[name]) for name, expr in values.items()])
    tagged = cut_lineage(base.repartitionByRange(_partitions(df), *order)
                         .withColumn(_PART, F.spark_partition_id()))
    frame = Window.partitionBy(_PART).orderBy(*order)
    frame = frame.rowsBetween(Window.unboundedPreceding,
                              Window.currentRow if inclusive else -1)
    local = tagged.select("*", *[F.coalesce(F.sum(tmp[n]).over(frame), F.lit(0)).alias(f"_l_{n}")
                                 for n in values])
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (tagged.groupBy(_PART).agg(*[F.sum(tmp[n]).alias(f"_t_{n}") for n in values])
               .select(_PART, *[F.coalesce(F.sum(f"_t_{n}").over(before), F.lit(0)).alias(f"_o_{n}")
                                for n in values]))
    joined = local.join(F.broadcast(offsets), _PART)
    return joined.select(*df.columns, *[(F.col(f"_o_{n}") + F.col(f"_l_{n}")).alias(n) for n in values])


def with_row_number(df: DataFrame, order: Sequence[Column], name: str = "row_no") -> DataFrame:
    """Number rows 1, 2, 3 ... in the global order ``order`` (a total order)."""
    return running_totals(df, order, {name: F.lit(1).cast("bigint")})


def with_rank(df: DataFrame, value: str, descending: bool, name: str = "rank") -> DataFrame:
    """SQL ``rank()`` over the whole frame: equal values share the smallest rank, with gaps.

    The rank of a value is one plus the number of rows with a strictly better
    value.  Rows are counted per distinct value (a partial aggregate), and the
    counts are turned into ranks by a running total over distinct values.
    """
    key = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_last()
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    ranked = running_totals(counts, [key], {"_before": F.col("_n")}, inclusive=False)
    ranks = ranked.select(F.col(value).alias("_rank_value"), (F.col("_before") + 1).cast("int").alias(name))
    return (df.join(ranks, df[value].eqNullSafe(ranks["_rank_value"]), "left")
            .drop("_rank_value"))
