"""Housing areas: which of 13 measurements tell the home price.

Lines are parsed strictly.  Linear models with and without a penalty weigh the
scaled measurements; a forest, in which one measurement at a time is exchanged
among the rows, shows what each is worth to a model that is free in its form.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.feature import StandardScaler
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.parsing import PLAIN_NUMBER_PATTERN, all_match, whitespace_fields
from tessera.operators.io import quarantine, result_path, write_and_reload, write_table
from tessera.operators.models import fit_grid, forest_split_gains
from tessera.operators.ranking import with_row_number
from tessera.operators.sampling import assign_folds
from tessera.session import cut_lineage
from tessera.sources.tables import read_table

N_FEATURES = 13
FOLDS = 4
# Name, penalty on the coefficients' absolute values, penalty on half their squares.
MODELS = [("ols", 0.0, 0.0), ("lasso_0.3", 0.3, 0.0), ("lasso_0.6", 0.6, 0.0), ("ridge_0.1", 0.0, 0.1)]


def parse_lines(lines: DataFrame) -> DataFrame:
    """Annotate lines with 13 features and the target, or a rejection reason."""
    fields = whitespace_fields(F.col("line"))
    reason = (F.when(F.size(fields) != N_FEATURES + 1, F.lit("field_count"))
              .when(~all_match(fields, PLAIN_NUMBER_PATTERN), F.lit("not_a_number")))
    values = F.when(reason.isNull(), F.transform(fields, lambda x: x.cast("double")))
    return lines.select("line", F.slice(values, 1, N_FEATURES).alias("features"), F.get(values, F.lit(N_FEATURES)).alias("target"),
                        reason.alias("reason"))


def parsed_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_lines(read_table(spark, data_dir, "housing_lines")).where(F.col("reason").isNull()).select("features", "target")


def parse_housing_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """13 measurements and the home price of every valid line; rejected lines are kept apart."""
    rejected = parse_lines(read_table(spark, data_dir, "housing_lines")).where(F.col("reason").isNotNull())
    quarantine(rejected.select("line", "reason"), spark, "housing_lines", out_dir)
    return parsed_frame(spark, data_dir)


PARSE_HOUSING_LINES_SQL = r"""
WITH f AS (SELECT regexp_split_to_array(trim(line, E' \t\n\x0b\f\r'), '[ \t\n\x0b\f\r]+') AS f FROM housing_lines)
SELECT list_transform(f[1:13], lambda x: CAST(x AS DOUBLE)) AS features, CAST(f[14] AS DOUBLE) AS target FROM f
WHERE len(f) = 14 AND len(list_filter(f, lambda x: NOT regexp_full_match(x, '-?[0-9]+(\.[0-9]+)?'))) = 0
"""


def linear_coefficients(rows: DataFrame, l1: float, l2: float) -> list[float]:
    """Coefficients b of the scaled features z that minimise

        (1 / 2n) sum (y - b0 - b.z)^2 + l1 sum |b| + (l2 / 2) sum b^2

    with z of mean 0 and sample deviation 1, and y as it is.  A constant
    feature gets 0, and so do all features of fewer than two rows.
    """
    stats = rows.agg(F.count("*").alias("n"), F.stddev_pop("target").alias("spread")).first()
    if stats.n < 2 or not stats.spread:
        return [0.0] * N_FEATURES
    vectors = rows.select(array_to_vector("features").alias("raw"), "target")
    scaled = StandardScaler(inputCol="raw", outputCol="z", withMean=True, withStd=True).fit(vectors).transform(vectors)
    # Spark ML fits y / spread and divides the penalty by the spread once.  That suits the
    # absolute values; the squares shrink by the spread once more, so their penalty is raised.
    penalty = l1 or l2 * stats.spread
    model = LinearRegression(featuresCol="z", labelCol="target", regParam=penalty, elasticNetParam=1.0 if l1 else 0.0,
                             standardization=False, solver="normal", maxIter=1000, tol=1e-12).fit(scaled)
    return [float(b) for b in model.coefficients]


def forest_gains(rows: DataFrame, model_path: str, seed: int) -> DataFrame:
    """Split count and mean gain of every feature in a regression forest of the price."""
    schema = "feature INT, n_splits BIGINT, mean_gain DOUBLE"
    if rows.isEmpty():
        return rows.sparkSession.createDataFrame([(f, 0, 0.0) for f in range(N_FEATURES)], schema)
    data = rows.select(array_to_vector("features").alias("x"), "target")
    RandomForestRegressor(featuresCol="x", labelCol="target", numTrees=20, seed=seed).fit(data).write().overwrite().save(model_path)
    gains = forest_split_gains(rows.sparkSession, model_path).groupBy("feature").agg(
        F.count("*").alias("n_splits"), F.avg("gain").alias("mean_gain"))
    positions = rows.sparkSession.range(N_FEATURES).select(F.col("id").cast("int").alias("feature"))
    return positions.join(gains, "feature", "left").fillna(0)


def housing_feature_selection_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = 42) -> DataFrame:
    """Whole job: the weight of each scaled measurement in least-squares, lasso and ridge fits of the home price.

    Rejected lines, and what a regression forest makes of each measurement, are
    written beside the result.
    """
    rows = write_and_reload(parse_housing_lines(spark, data_dir, out_dir), result_path(spark, out_dir, "housing_rows"))
    write_table(forest_gains(rows, result_path(spark, out_dir, "housing_forest"), seed),
                result_path(spark, out_dir, "housing_forest_gain"))
    fits = fit_grid(lambda m: (m[0], linear_coefficients(rows, *m[1:])), MODELS)
    table = spark.createDataFrame([(name, i, b) for name, found in fits for i, b in enumerate(found)],
                                  "model STRING, feature INT, coefficient DOUBLE")
    order = Window.partitionBy("model").orderBy(F.abs("coefficient").desc(), F.col("feature"))
    ranked = table.withColumn("abs_rank", F.row_number().over(order).cast("int"))
    return write_and_reload(ranked, result_path(spark, out_dir, "housing_coefficients"))


def exchanged(rows: DataFrame, seed: int) -> DataFrame:
    """``rows`` with the features of another row of the same fold, as ``other``.

    Within a fold the pairing is random, and every row lends its features to
    exactly one.  The rows are numbered in two random orders by fold and joined
    on the number, so that the exchange runs in many tasks.
    """
    placed = cut_lineage(rows.select("*", F.monotonically_increasing_id().alias("_row")))
    takers, lenders = (with_row_number(placed, [F.col("fold"), F.xxhash64(F.lit(seed + k), F.col("_row")), F.col("_row")], "_place")
                       for k in range(2))
    return takers.drop("_row").join(lenders.select("_place", F.col("features").alias("other")), "_place").drop("_place")


def measure_impact(rows: DataFrame, seed: int = 42) -> DataFrame:
    """Per feature, the r2 of held-out forest predictions with and without the feature's values exchanged.

    ``rows`` have features, target and fold.  Rows of a fold are skipped if no
    other fold has any.
    """
    mixed = cut_lineage(exchanged(rows, seed))

    def predicted(fold: int) -> DataFrame | None:
        fit_on = mixed.where(F.col("fold") != fold)
        if fit_on.isEmpty():
            return None
        model = RandomForestRegressor(featuresCol="x", labelCol="target", numTrees=10, maxDepth=4, maxBins=100, seed=seed).fit(
            fit_on.select(array_to_vector("features").alias("x"), "target"))
        held = model.transform(mixed.where(F.col("fold") == fold).withColumn("x", array_to_vector("features")))
        plain = held.select("features", "other", "target", F.col("prediction").alias("plain"))
        variants = F.transform(F.sequence(F.lit(0), F.lit(N_FEATURES - 1)), lambda f: F.transform(
            "features", lambda value, i: F.when(i == f, F.get("other", i)).otherwise(value)))
        changed = plain.select("target", "plain", F.posexplode(variants).alias("feature", "values"))
        return model.transform(changed.withColumn("x", array_to_vector("values"))).select("feature", "target", "plain", "prediction")

    pooled = rows.sparkSession.createDataFrame([], "feature INT, target DOUBLE, plain DOUBLE, prediction DOUBLE")
    for part in fit_grid(predicted, range(FOLDS)):
        pooled = pooled if part is None else pooled.unionByName(part)
    plain, after = F.pow(F.col("plain") - F.col("target"), 2), F.pow(F.col("prediction") - F.col("target"), 2)
    errors = pooled.groupBy("feature").agg(F.sum(plain).alias("error"), F.sum(after - plain).alias("more"),
                                           (F.var_pop("target") * F.count("*")).alias("total"))
    errors = cut_lineage(rows.sparkSession.range(N_FEATURES).select(F.col("id").cast("int").alias("feature")).join(errors, "feature", "left"))
    # Every feature sums the same errors; one value serves all, whatever the order of addition.
    error, total = errors.agg(F.min("error"), F.max("total")).first()
    spread = mixed.agg(F.min("target") < F.max("target")).first()[0]
    r2 = F.lit(1 - error / total if spread and total else None).cast("double")
    shuffled = F.when(r2.isNotNull(), r2 - F.col("more") / F.lit(total))
    table = errors.select("feature", r2.alias("r2"), shuffled.alias("r2_shuffled"), (r2 - shuffled).alias("impact"))
    # One row per feature, a fixed number.
    order = Window.orderBy(F.col("impact").desc(), F.col("feature"))
    return table.withColumn("impact_rank", F.row_number().over(order).cast("int"))


def housing_measure_impact(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """How much worse a forest predicts home prices when one measurement is shuffled, on held-out rows."""
    return measure_impact(assign_folds(parsed_frame(spark, data_dir), FOLDS, seed), seed)
