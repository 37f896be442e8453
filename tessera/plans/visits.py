"""Spot visits: basket parsing, visit histogram, frequent spot sets and lift.

Each raw line is a listener's daily log: a user code, then spot codes,
separated by any ASCII punctuation.  Frequent sets are mined with Spark
ML's parallel FP-growth; the lift of a set compares its frequency with the
product of its spots' single frequencies.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.parsing import PUNCT_PATTERN
from tessera.operators.io import result_path, write_table
from tessera.operators.ranking import with_row_number
from tessera.operators.stats import equal_width_histogram
from tessera.session import cut_lineage
from tessera.sources.tables import read_table


def pieces(line):
    """Blank-trimmed, non-empty pieces of a line split at ASCII punctuation."""
    parts = F.transform(F.split(line, PUNCT_PATTERN, -1), lambda p: F.regexp_replace(p, r"^[ \t]+|[ \t]+\z", ""))
    return F.filter(parts, lambda p: p != "")


def baskets(lines: DataFrame) -> DataFrame:
    """Per line: user code, visit count and distinct spots (null user code for a blank line)."""
    p = pieces(F.col("line"))
    rest = F.slice(p, 2, F.greatest(F.size(p) - 1, F.lit(0)))
    return lines.select(F.try_element_at(p, F.lit(1)).alias("user_code"),
                        F.when(F.size(p) > 0, F.size(rest)).otherwise(F.lit(0)).cast("int").alias("n_visits"),
                        F.when(F.size(p) > 0, F.array_distinct(rest)).otherwise(
                            F.array().cast("array<string>")).alias("spots"))


def parse_visit_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """User code, number of visits and distinct spots of every non-blank line."""
    return baskets(read_table(spark, data_dir, "visit_lines")).where(F.col("user_code").isNotNull())


PARSE_VISIT_BASKETS_SQL = r"""
WITH p AS (
  SELECT list_filter(list_transform(regexp_split_to_array(line, '[!-/:-@\[-`{-~]'),
                                    lambda x: regexp_replace(x, '^[ \t]+|[ \t]+$', '', 'g')),
                     lambda x: x <> '') AS p FROM visit_lines
)
SELECT p[1] AS user_code, CAST(len(p) - 1 AS INTEGER) AS n_visits,
       list_filter(p[2:], lambda x, i: list_position(p[2:], x) = i) AS spots
FROM p WHERE len(p) > 0
"""


def visit_count_histogram(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Equal-width histogram of visits per line over all lines (blank lines count 0)."""
    return equal_width_histogram(baskets(read_table(spark, data_dir, "visit_lines")), "n_visits", k,
                                 count_name="n_lines")


def transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One transaction per line, blank lines as empty sets."""
    return baskets(read_table(spark, data_dir, "visit_lines")).select(F.col("spots").alias("items"))


def frequent_sets(tx: DataFrame, min_support: float) -> DataFrame:
    """Every set contained in at least ceil(min_support * T) transactions, items sorted."""
    # Conditional trees are mined in as many tasks as the session shuffles
    # into; by default FP-growth would keep the input's partition count.
    parts = int(tx.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=1.0,
                     numPartitions=parts).fit(tx)
    return model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").cast("bigint"))


def frequent_spot_sets(spark: SparkSession, data_dir: str, min_support: float = 0.001) -> DataFrame:
    """Sets of spots visited together on at least ``min_support`` of lines."""
    return frequent_sets(transactions(spark, data_dir), min_support)


def set_lift(sets: DataFrame, n_tx: int) -> DataFrame:
    """Lift of every multi-item set: P(set) / product of P(item), ranked highest first.

    Each set gets an id and the sets are hash-partitioned on it once.  Their
    items are exploded and matched with the single-item probabilities, a
    table of at most (mean set length / min support) rows that is broadcast
    behind a size check; the explode and the broadcast join keep the id
    partitioning, so the per-set product and the join back to the sets run
    without another shuffle.  The product is taken in item order, so equal
    sets give equal bits.
    """
    parts = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    singles = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("item"),
                                                     (F.col("freq") / F.lit(n_tx)).alias("p"))
    multi = (sets.where(F.size("items") >= 2)
             .withColumn("set_id", F.monotonically_increasing_id())
             .repartition(parts, "set_id"))
    exploded = multi.select("set_id", F.posexplode("items").alias("pos", "item"))
    matched = exploded.join(singles, "item", "left")
    probs = (matched.groupBy("set_id")
             .agg(F.array_sort(F.collect_list(F.struct("pos", F.coalesce("p", F.lit(1.0)).alias("p")))).alias("ps")))
    ind = F.aggregate("ps", F.lit(1.0), lambda acc, x: acc * x["p"])
    lifted = multi.join(probs.select("set_id", ind.alias("ind_prob")), "set_id").select(
        "items", "freq", F.lit(n_tx).cast("bigint").alias("tx_count"), "ind_prob",
        (F.col("freq") / F.lit(n_tx)).alias("set_prob"))
    lifted = lifted.withColumn("lift", F.col("set_prob") / F.col("ind_prob"))
    ranked = with_row_number(lifted, [F.col("lift").desc(), F.col("items")], "lift_rank")
    return ranked.select("items", "freq", "tx_count", "ind_prob", "set_prob", "lift", "lift_rank")


def spot_set_lift(spark: SparkSession, data_dir: str, min_support: float = 0.001) -> DataFrame:
    """Lift of every frequent multi-spot set, highest first."""
    tx = transactions(spark, data_dir)
    n_tx = tx.count()
    # The lift plan reads the sets twice and its global sort samples them once
    # more; a reliable checkpoint mines them once.
    return set_lift(cut_lineage(frequent_sets(tx, min_support)), n_tx)


def spot_itemset_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     min_support: float = 0.001) -> DataFrame:
    """Whole job: visit histogram, frequent spot sets and the lift ranking, each written."""
    write_table(visit_count_histogram(spark, data_dir), result_path(spark, out_dir, "visit_histogram"))
    tx = transactions(spark, data_dir)
    n_tx = tx.count()
    sets_path = result_path(spark, out_dir, "frequent_spot_sets")
    write_table(frequent_sets(tx, min_support), sets_path)
    lift_path = result_path(spark, out_dir, "spot_set_lift")
    write_table(set_lift(cut_lineage(spark.read.parquet(sets_path)), n_tx), lift_path)
    return spark.read.parquet(lift_path)
