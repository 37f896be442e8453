"""Connection records: four-fold cross-validated forests, confusion counts,
forest split gains and gain-based feature selection.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.evaluation import multiclass_confusion
from tessera.operators.io import result_path, write_and_reload, write_table
from tessera.operators.models import fit_grid, forest_split_gains
from tessera.operators.sampling import assign_folds
from tessera.plans import network
from tessera.session import cut_lineage

FOLDS = 4
KEEP_SHARE = 0.25


def forest(seed: int = 42) -> RandomForestClassifier:
    """5 trees, entropy, depth 10, 100 bins, automatic feature subsets."""
    return RandomForestClassifier(labelCol="class", featuresCol="fv", numTrees=5, impurity="entropy",
                                  maxDepth=10, maxBins=100, featureSubsetStrategy="auto", seed=seed)


def labelled_rows(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Indexed records with a known label, a fold, and the features as a vector."""
    rows = network.indexed_frame(spark, data_dir).where(F.col("label_index") >= 0)
    rows = rows.select("features", F.col("label_index").alias("class"))
    return cut_lineage(assign_folds(rows, FOLDS, seed))


def kfold(rows: DataFrame, positions: list[int] | None = None, seed: int = 42):
    """Fit on three folds, predict the fourth; returns (per-fold rows, pooled predictions)."""
    feats = F.col("features") if positions is None else F.array(*[F.col("features")[i] for i in positions])
    data = rows.select(array_to_vector(feats).alias("fv"), "class", "fold")

    def fit_one(k):
        model = forest(seed).fit(data.where(F.col("fold") != k))
        return model.transform(data.where(F.col("fold") == k)).select("fold", "class", "prediction")

    preds = fit_grid(fit_one, list(range(FOLDS)), parallelism=FOLDS)
    pooled = preds[0]
    for p in preds[1:]:
        pooled = pooled.unionByName(p)
    pooled = cut_lineage(pooled)
    per_fold = pooled.groupBy((F.col("fold") + 1).alias("fold")).agg(
        F.count(F.lit(1)).alias("n_test"),
        F.avg((F.col("prediction") == F.col("class")).cast("double")).alias("accuracy"))
    return per_fold, pooled


def fold_table(per_fold: DataFrame) -> DataFrame:
    avg = per_fold.agg(F.lit(0).alias("fold"), F.sum("n_test").alias("n_test"), F.avg("accuracy").alias("accuracy"))
    return per_fold.unionByName(avg).select(F.col("fold").cast("int"), F.col("n_test").cast("bigint"), "accuracy")


def connection_forest_kfold(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Accuracy of a four-fold cross-validated forest per fold, and their average as fold 0."""
    per_fold, _ = kfold(labelled_rows(spark, data_dir, seed), seed=seed)
    return fold_table(per_fold)


def connection_confusion_matrix(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Confusion counts with per-class precision and recall of the pooled held-out predictions."""
    _, pooled = kfold(labelled_rows(spark, data_dir, seed), seed=seed)
    return multiclass_confusion(pooled, "class", "prediction")


def connection_label_rare_recall(spark: SparkSession, data_dir: str, seed: int = 42, rare_share: float = 0.01) -> DataFrame:
    """Recall of the cross-validated forest per label; attack kinds below ``rare_share`` of the records are marked rare."""
    _, pooled = kfold(labelled_rows(spark, data_dir, seed), seed=seed)
    counts = pooled.groupBy(F.col("class").alias("label_index")).agg(
        F.count("*").alias("n"), F.count_if(F.col("prediction") == F.col("class")).alias("n_correct"))
    names = network.indexed_frame(spark, data_dir).where("label_index >= 0").select("label_index", "label").distinct()
    rare = (F.col("label") != "normal.") & (F.col("n") < rare_share * pooled.count())
    return counts.join(names, "label_index").select("label", "n", rare.alias("rare"), "n_correct",
                                                    (F.col("n_correct") / F.col("n")).alias("recall"))


def feature_gain(spark: SparkSession, rows: DataFrame, seed: int, model_path: str) -> DataFrame:
    """Per feature position: split count and mean gain of a forest fit on all rows, ranked."""
    data = rows.select(array_to_vector("features").alias("fv"), "class")
    forest(seed).fit(data).write().overwrite().save(model_path)
    gains = forest_split_gains(spark, model_path).groupBy("feature").agg(
        F.count(F.lit(1)).alias("n_splits"), F.avg("gain").alias("mean_gain"))
    positions = spark.range(network.N_FEATURES).select(F.col("id").cast("int").alias("feature"))
    table = positions.join(gains, "feature", "left").select(
        "feature", F.coalesce("n_splits", F.lit(0)).cast("bigint").alias("n_splits"),
        F.coalesce("mean_gain", F.lit(0.0)).alias("mean_gain"))
    # A fixed number of positions (38): one ordered window is bounded.
    order = Window.orderBy(F.col("mean_gain").desc(), F.col("n_splits").desc(), F.col("feature"))
    return table.select("feature", "n_splits", "mean_gain", F.row_number().over(order).cast("int").alias("gain_rank"))


def connection_feature_gain(spark: SparkSession, data_dir: str, seed: int = 42, out_dir: str | None = None) -> DataFrame:
    """Features ranked by how often and how usefully the forest splits on them."""
    return feature_gain(spark, labelled_rows(spark, data_dir, seed), seed,
                        result_path(spark, out_dir, "connection_gain_forest"))


def selection(spark: SparkSession, rows: DataFrame, gains: DataFrame, full: DataFrame, seed: int) -> DataFrame:
    """The kept features, and the accuracy with them alone next to ``full``, the folds with all features."""
    keep_n = math.ceil(KEEP_SHARE * network.N_FEATURES)
    kept = sorted(r.feature for r in gains.where(F.col("gain_rank") <= keep_n).select("feature").collect())
    reduced, _ = kfold(rows, kept, seed=seed)
    full_avg = full.agg(F.avg("accuracy")).first()[0]
    red_avg = reduced.agg(F.avg("accuracy")).first()[0]
    out = [(i, i in kept, red_avg, full_avg) for i in range(network.N_FEATURES)]
    return spark.createDataFrame(out, "feature INT, selected BOOLEAN, avg_accuracy DOUBLE, full_avg_accuracy DOUBLE")


def connection_feature_selection(spark: SparkSession, data_dir: str, seed: int = 42,
                                 out_dir: str | None = None) -> DataFrame:
    """Keep the best quarter of features by gain and rerun the four-fold forest on them."""
    rows = labelled_rows(spark, data_dir, seed)
    gains = feature_gain(spark, rows, seed, result_path(spark, out_dir, "connection_gain_forest"))
    return selection(spark, rows, gains, kfold(rows, seed=seed)[0], seed)


def network_feature_selection_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                  seed: int = 42) -> DataFrame:
    """Whole job: parse (rejects quarantined), label counts, correlations, folds, gains, selection."""
    network.parse_connection_lines(spark, data_dir, out_dir)
    write_table(network.connection_label_counts(spark, data_dir), result_path(spark, out_dir, "connection_label_counts"))
    write_table(network.connection_corr_matrix(spark, data_dir), result_path(spark, out_dir, "connection_corr_matrix"))
    rows = labelled_rows(spark, data_dir, seed)
    per_fold, _ = kfold(rows, seed=seed)
    write_table(fold_table(per_fold), result_path(spark, out_dir, "connection_fold_accuracy"))
    gains = write_and_reload(feature_gain(spark, rows, seed, result_path(spark, out_dir, "connection_gain_forest")),
                             result_path(spark, out_dir, "connection_feature_gain"))
    return write_and_reload(selection(spark, rows, gains, per_fold, seed), result_path(spark, out_dir, "connection_selection"))
