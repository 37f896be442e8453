"""Random splits, folds and samples.

A row read from a file draws from a hash of the seed, the file's name and the
row's place in it: the same seed and input give the same assignment, however
the files are cut into partitions.  Exact repeats of a row draw independently,
so a group of copies cannot push a whole part off its share.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNIFORM = "_u"


def with_uniform(df: DataFrame, seed: int, name: str = UNIFORM) -> DataFrame:
    """Attach a uniform draw in [0, 1) to every row.

    Rows of joins, aggregates and in-memory data have no place in a file; they
    draw by their partition.
    """
    try:
        place = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
        return df.withColumn(name, F.pmod(place, F.lit(1 << 52)).cast("double") / float(1 << 52))
    except AnalysisException:
        return df.withColumn(name, F.rand(seed))


def weighted_part(u: Column, weights: Sequence[float], names: Sequence[str]) -> Column:
    """Name of the part whose cumulative weight interval holds ``u``."""
    total = float(sum(weights))
    expr = None
    edge = 0.0
    for w, name in zip(weights, names):
        edge += w / total
        cond = u < F.lit(edge)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(names[-1]))


def split_parts(df: DataFrame, weights: Sequence[float], names: Sequence[str], seed: int,
                part_col: str = "part_name") -> DataFrame:
    """Assign each row to one named part with the given weights."""
    if UNIFORM not in df.columns:
        df = with_uniform(df, seed)
    return df.withColumn(part_col, weighted_part(F.col(UNIFORM), weights, names)).drop(UNIFORM)


def assign_folds(df: DataFrame, k: int, seed: int, fold_col: str = "fold") -> DataFrame:
    """Fold 0..k-1 for every row, uniformly at random."""
    if UNIFORM not in df.columns:
        df = with_uniform(df, seed)
    return df.withColumn(fold_col, F.least(F.floor(F.col(UNIFORM) * k), F.lit(k - 1)).cast("int")).drop(UNIFORM)
