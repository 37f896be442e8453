"""Statistics as single-pass aggregations with map-side partial aggregation.

Column profiles, Pearson correlation matrices, chi-square tests, equal-width
histograms and least-squares lines.  Every operator aggregates on the
executors; only fixed-size results (one row per column, per pair of columns
or per bucket) ever exist, never a data-sized frame on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.chi2 import chi2_p_value
from tessera.operators.ranking import running_totals


def _unpivot_struct_rows(row_df: DataFrame, entries: list[Column]) -> DataFrame:
    """Turn a one-row frame into one row per struct in ``entries``."""
    return row_df.select(F.inline(F.array(*entries)))


def numeric_profile(df: DataFrame, columns: Sequence[str], name_col: str = "column_name") -> DataFrame:
    """Per column: n (non-null), n_missing, mean, sample stddev, min and max as doubles."""
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"n{i}"), F.count_if(x.isNull()).alias(f"m{i}"),
                 F.avg(x).alias(f"a{i}"), F.stddev_samp(x).alias(f"s{i}"),
                 F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}")]
    row = df.agg(*aggs)
    entries = [F.struct(F.lit(c).alias(name_col), F.col(f"n{i}").alias("n"),
                        F.col(f"m{i}").cast("bigint").alias("n_missing"), F.col(f"a{i}").alias("mean"),
                        F.when(F.col(f"n{i}") >= 2, F.col(f"s{i}")).alias("stddev"),
                        F.col(f"lo{i}").alias("min"), F.col(f"hi{i}").alias("max"))
               for i, c in enumerate(columns)]
    return _unpivot_struct_rows(row, entries)


def array_nan_profile(df: DataFrame, array_col: str, size: int) -> DataFrame:
    """Per array position: n (not NaN), n_nan, mean, sample stddev, min, max over non-NaN values.

    One aggregate over whole rows: each task hands on a single row, whatever
    the number of rows and positions.  No rows give no result.
    """
    aggs = []
    for i in range(size):
        x = F.when(~F.isnan(F.col(array_col)[i]), F.col(array_col)[i])
        aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"a{i}"), F.stddev_samp(x).alias(f"s{i}"),
                 F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}")]
    row = df.agg(F.count(array_col).alias("n_rows"), *aggs).where("n_rows > 0")
    return _unpivot_struct_rows(row, [
        F.struct(F.lit(i).alias("feature"), F.col(f"n{i}").alias("n"), (F.col("n_rows") - F.col(f"n{i}")).alias("n_nan"),
                 F.col(f"a{i}").alias("mean"), F.when(F.col(f"n{i}") >= 2, F.col(f"s{i}")).alias("stddev"),
                 F.col(f"lo{i}").alias("min"), F.col(f"hi{i}").alias("max")) for i in range(size)])


def array_moments(df: DataFrame, array_col: str) -> DataFrame:
    """Per array position: n, mean, min, max, sample variance and number of non-zero values.

    One pass over whole vectors; each task hands on one summary.
    """
    from pyspark.ml.functions import array_to_vector, vector_to_array
    from pyspark.ml.stat import Summarizer

    names = {"mean": "mean", "min": "min", "max": "max", "variance": "variance", "numNonZeros": "n_nonzero"}
    # The constant key gives an empty frame no group, and so no rows.
    summary = df.select(array_to_vector(array_col).alias("v")).groupBy(F.lit(1)).agg(
        Summarizer.metrics("count", *names).summary(F.col("v")).alias("s"))
    arrays = summary.select(F.col("s.count").alias("n"), *[vector_to_array(f"s.{k}").alias(v) for k, v in names.items()])
    return arrays.select("n", F.posexplode(F.arrays_zip(*names.values())).alias("feature", "x")).select(
        "feature", "n", "x.mean", "x.min", "x.max", F.when(F.col("n") >= 2, F.col("x.variance")).alias("variance"),
        F.col("x.n_nonzero").cast("bigint").alias("n_nonzero"))


def pearson_matrix(df: DataFrame, array_col: str, size: int) -> DataFrame:
    """Pearson r for every ordered pair (i, j) of the ``size`` array positions, in long form.

    Spark ML's correlation aggregates the mean-centred Gramian of the rows in
    one tree aggregation (k x k numbers per task, whatever the row count).
    The diagonal is 1.0; off it, a position with fewer than two different
    values gives NaN.  Values are taken relative to the first row, which leaves
    r as it is and makes a constant position exactly zero.  The k x k result is
    the only thing on the driver.
    """
    from pyspark.ml.functions import array_to_vector
    from pyspark.ml.stat import Correlation

    head = df.select(array_col).head(2)
    matrix = None
    if len(head) == 2:
        origin = F.array(*[F.lit(x) for x in head[0][0]])
        shifted = df.select(array_to_vector(F.zip_with(array_col, origin, lambda x, x0: x - x0)).alias("v"))
        matrix = Correlation.corr(shifted, "v", "pearson").first()[0].toArray()
    rows = [(i, j, 1.0 if i == j else float("nan") if matrix is None else float(matrix[i, j]))
            for i in range(size) for j in range(size)]
    return df.sparkSession.createDataFrame(rows, "i INT, j INT, r DOUBLE")


def pearson_pair(df: DataFrame, x: str, y: str) -> DataFrame:
    """One row: n and Pearson r of two columns, NaN when either is constant."""
    row = df.agg(F.count(F.lit(1)).alias("n"), F.covar_pop(x, y).alias("c"),
                 F.var_pop(x).alias("vx"), F.var_pop(y).alias("vy"))
    r = F.when((F.col("vx") == 0) | (F.col("vy") == 0), F.lit(float("nan"))).otherwise(
        F.col("c") / F.sqrt(F.col("vx") * F.col("vy")))
    return row.select(F.lit(x).alias("x"), F.lit(y).alias("y"), F.col("n"), r.alias("r"))


def chi2_independence(df: DataFrame, row_col: str, col_col: str) -> DataFrame:
    """Chi-square test of independence over the values that occur.

    Counts per cell are a partial aggregate; row and column totals come from
    the cell counts.  Cells that never occur have observed 0, so the sum
    over all cells of (o - e)^2 / e equals sum over occurring cells of
    o^2 / e, minus n.  One row: n, statistic, dof, p_value.
    """
    cells = df.groupBy(row_col, col_col).agg(F.count(F.lit(1)).alias("o"))
    rows = cells.groupBy(row_col).agg(F.sum("o").alias("rt"))
    cols = cells.groupBy(col_col).agg(F.sum("o").alias("ct"))
    joined = cells.join(rows, row_col).join(cols, col_col)
    totals = joined.agg(F.sum("o").alias("n"),
                        F.sum(F.col("o").cast("double") / F.col("rt") * F.col("o") / F.col("ct")).alias("q"),
                        F.count_distinct(row_col).alias("r"), F.count_distinct(col_col).alias("c"))
    stat = F.col("q") * F.col("n") - F.col("n")
    dof = ((F.col("r") - 1) * (F.col("c") - 1)).cast("int")
    out = totals.select(F.col("n").cast("bigint").alias("n"), stat.alias("statistic"), dof.alias("dof"))
    return out.withColumn("p_value", chi2_p_value(F.col("statistic"), F.col("dof")))


def chi2_goodness(df: DataFrame, label_col: str, weights: dict[float, float]) -> DataFrame:
    """Goodness of fit of label counts against weights rescaled to the row total."""
    labels = list(weights)
    total_w = float(sum(weights.values()))
    counts = df.groupBy(label_col).agg(F.count(F.lit(1)).alias("o"))
    row = counts.agg(*[F.coalesce(F.sum(F.when(F.col(label_col) == lab, F.col("o"))), F.lit(0)).alias(f"o{k}")
                       for k, lab in enumerate(labels)], F.sum("o").alias("n"))
    terms = []
    for k, lab in enumerate(labels):
        e = F.col("n") * F.lit(weights[lab] / total_w)
        terms.append((F.col(f"o{k}") - e) * (F.col(f"o{k}") - e) / e)
    stat = terms[0]
    for t in terms[1:]:
        stat = stat + t
    out = row.select(stat.alias("statistic"), F.lit(len(labels) - 1).alias("dof"))
    return out.withColumn("p_value", chi2_p_value(F.col("statistic"), F.col("dof")))


def equal_width_histogram(df: DataFrame, value_col: str, k: int, count_name: str = "n") -> DataFrame:
    """k equal-width buckets between min and max; the last bucket includes max.

    A value's bucket is floor((x - min) * k / (max - min)), capped at k - 1.
    Empty buckets are kept.  When every value is equal there is one bucket.
    The bounds are one aggregated row, read on the driver as two numbers.
    """
    spark = df.sparkSession
    v = F.col(value_col).cast("double")
    lo, hi = df.agg(F.min(v), F.max(v)).first()
    if lo is None:
        return spark.createDataFrame([], f"bucket INT, lower DOUBLE, upper DOUBLE, {count_name} BIGINT")
    n_buckets = 1 if hi == lo else k
    if hi == lo:
        bucket_of = F.lit(0)
    else:
        bucket_of = F.least(F.floor((v - F.lit(lo)) * F.lit(k) / F.lit(hi - lo)), F.lit(k - 1)).cast("int")
    counted = (df.where(v.isNotNull()).groupBy(bucket_of.alias("bucket"))
               .agg(F.count(F.lit(1)).alias(count_name)))
    width = (hi - lo) / k
    b = F.col("bucket")
    lower = F.lit(lo) + b * F.lit(width)
    upper = F.when(b == n_buckets - 1, F.lit(hi)).otherwise(F.lit(lo) + (b + 1) * F.lit(width))
    buckets = spark.range(n_buckets).select(F.col("id").cast("int").alias("bucket"))
    return (buckets.join(counted, "bucket", "left")
            .select("bucket", lower.cast("double").alias("lower"), upper.cast("double").alias("upper"),
                    F.coalesce(F.col(count_name), F.lit(0)).cast("bigint").alias(count_name)))


def least_squares_line(df: DataFrame, y: str, x: str) -> DataFrame:
    """One row: n, slope, intercept and r2 of y on x with an intercept."""
    return df.agg(F.count(F.lit(1)).alias("n"), F.regr_slope(y, x).alias("slope"),
                  F.regr_intercept(y, x).alias("intercept"), F.regr_r2(y, x).alias("r2"))


def _running_within(df: DataFrame, group: Sequence[str], order: Sequence[str], values: Sequence[str],
                    inclusive: bool) -> DataFrame:
    """``df`` with running sums ``run_<v>`` and whole sums ``all_<v>`` of ``values`` inside each ``group``.

    The sums run over one global order, so a large group is spread over many
    tasks; what stood before the group is then taken off.
    """
    keys = [F.col(c) for c in (*group, *order)]
    run = running_totals(df, keys, {f"run_{v}": F.col(v) for v in values}, inclusive=inclusive)
    before = {v: F.col(f"run_{v}") - F.col(v) if inclusive else F.col(f"run_{v}") for v in values}
    ends = run.groupBy(*group).agg(F.min_by(F.struct(*[before[v].alias(v) for v in values]),
                                            F.struct(*order)).alias("_first"),
                                   *[F.sum(v).alias(f"all_{v}") for v in values])
    return run.join(ends, list(group)).select(
        *df.columns, *[(F.col(f"run_{v}") - F.col(f"_first.{v}")).alias(f"run_{v}") for v in values],
        *[f"all_{v}" for v in values])


def best_split_gains(rows: DataFrame, features: Sequence[str], label: str = "label") -> DataFrame:
    """Best single split ``feature <= threshold`` of every feature by Gini gain.

    Candidate thresholds are the distinct non-null values of a feature except
    its largest.  For a split with left class counts l_i and right counts r_i,

        gain = (1 - sum t_i^2 / n^2) - (L (1 - sum l_i^2 / L^2) + R (1 - sum r_i^2 / R^2)) / n

    where t_i = l_i + r_i, L = sum l_i, R = sum r_i and n = L + R.  Rows are
    counted per (feature, value, label).  Moving m rows of a class to the left
    changes its l^2 by m (2l + m) and its r^2 by -m (2r - m); running totals of
    these changes give both sums of squares at every threshold, for any number
    of labels.  Ties of gain go to the smaller threshold.  One row per feature
    with at least two distinct values: feature, threshold, gain, n_left,
    n_right, and gain_rank (1 = largest gain, ties by feature name).
    """
    long = rows.where(F.col(label).isNotNull()).select(F.col(label).alias("y"), F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features])).alias("kv"))
    counts = long.select("y", "kv.*").where(F.col("value").isNotNull()).groupBy("feature", "y", "value").agg(
        F.count("*").cast("double").alias("m"))
    moved = _running_within(counts, ["feature", "y"], ["value"], ["m"], inclusive=False)
    m, left, right = F.col("m"), F.col("run_m"), F.col("all_m") - F.col("run_m")
    steps = moved.groupBy("feature", "value").agg(
        F.sum("m").alias("n"), F.sum(m * (2 * left + m)).alias("l2"), F.sum(m * (2 * right - m)).alias("r2"))
    at = _running_within(steps, ["feature"], ["value"], ["n", "l2", "r2"], inclusive=True)
    # Both sums of squares run from 0 to the same total, that of the whole feature.
    n, total = F.col("all_n"), F.col("all_l2")
    nl, nr = F.col("run_n"), F.col("all_n") - F.col("run_n")
    gain = (1 - total / (n * n)) - (nl * (1 - F.col("run_l2") / (nl * nl))
                                    + nr * (1 - (total - F.col("run_r2")) / (nr * nr))) / n
    scored = at.where(nr > 0).select("feature", F.col("value").alias("threshold"), gain.alias("gain"),
                                     nl.cast("bigint").alias("n_left"), nr.cast("bigint").alias("n_right"))
    best = (scored.groupBy("feature")
            .agg(F.min_by(F.struct("threshold", "gain", "n_left", "n_right"),
                          F.struct((-F.col("gain")).alias("g"), F.col("threshold").alias("t"))).alias("b"))
            .select("feature", "b.*"))
    # One row per feature: ranking the whole (tiny) result in one window is cheap.
    order = Window.orderBy(F.col("gain").desc(), F.col("feature"))
    return best.select("*", F.row_number().over(order).cast("int").alias("gain_rank"))
