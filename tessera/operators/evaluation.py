"""Model evaluation on (score, label) and (prediction, label) frames.

Confusion counts are conditional sums.  ROC points and the area under the
curve come from counts per distinct score and running totals over the
distinct scores (see ``ranking.running_totals``), so no pairing of positives
with negatives is ever materialised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.ranking import running_totals


def _pct(num, den):
    return F.when(den != 0, num * F.lit(100.0) / den)


def binary_confusion(df: DataFrame, predicted_col: str, label_col: str) -> DataFrame:
    """One row: tp, fp, tn, fn (label 1 = positive), accuracy/precision/recall in percent, hard AUC."""
    p = F.col(predicted_col) == 1
    y = F.col(label_col) == 1
    c = df.agg(F.count_if(p & y).alias("tp"), F.count_if(p & ~y).alias("fp"),
               F.count_if(~p & ~y).alias("tn"), F.count_if(~p & y).alias("fn"))
    tp, fp, tn, fn = (F.col(k) for k in ("tp", "fp", "tn", "fn"))
    n = tp + fp + tn + fn
    tpr = F.when(tp + fn != 0, tp / (tp + fn))
    tnr = F.when(tn + fp != 0, tn / (tn + fp))
    return c.select(tp.cast("bigint").alias("tp"), fp.cast("bigint").alias("fp"),
                    tn.cast("bigint").alias("tn"), fn.cast("bigint").alias("fn"),
                    _pct(tp + tn, n).alias("accuracy"), _pct(tp, tp + fp).alias("precision"),
                    _pct(tp, tp + fn).alias("recall"), ((tpr + tnr) / 2).alias("hard_auc"))


def _score_counts(df: DataFrame, score_col: str, label_col: str) -> DataFrame:
    y = F.col(label_col) == 1
    return (df.groupBy(F.col(score_col).cast("double").alias("score"))
            .agg(F.count_if(y).cast("bigint").alias("pos"), F.count_if(~y).cast("bigint").alias("neg")))


def roc_points(df: DataFrame, score_col: str, label_col: str) -> DataFrame:
    """ROC curve: for each distinct score s (descending), rows with score >= s are positive.

    Adds (0, 0) at threshold +infinity and ensures (1, 1) is present.  With
    no positives or no negatives the rates are NaN.
    """
    spark = df.sparkSession
    counts = _score_counts(df, score_col, label_col)
    cum = running_totals(counts, [F.col("score").desc()], {"tp": F.col("pos"), "fp": F.col("neg")})
    totals = counts.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    n_pos, n_neg = totals.first()
    n_pos, n_neg = n_pos or 0, n_neg or 0

    def rate(c, total):
        return F.lit(float("nan")) if total == 0 else c / F.lit(float(total))

    points = cum.select(F.col("score").alias("threshold"), rate(F.col("fp"), n_neg).alias("fpr"),
                        rate(F.col("tp"), n_pos).alias("tpr"))
    start = spark.createDataFrame([(float("inf"), 0.0, 0.0)], "threshold DOUBLE, fpr DOUBLE, tpr DOUBLE")
    if n_pos == 0 or n_neg == 0:
        start = spark.createDataFrame([(float("inf"), float("nan"), float("nan"))],
                                      "threshold DOUBLE, fpr DOUBLE, tpr DOUBLE")
    # Every row is counted at the lowest score, so the last point is (1, 1).
    return start.unionByName(points)


def auc_rank_sum(df: DataFrame, score_col: str, label_col: str) -> DataFrame:
    """Area under ROC as the share of (positive, negative) pairs ordered right, ties one half.

    Equals the trapezoid area under ``roc_points``.  One row: n_pos, n_neg, auc.
    """
    counts = _score_counts(df, score_col, label_col)
    below = running_totals(counts, [F.col("score").asc()], {"neg_below": F.col("neg")}, inclusive=False)
    agg = below.agg(F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"),
                    F.sum(F.col("pos").cast("double") * (F.col("neg_below") + F.col("neg") * 0.5)).alias("wins"))
    ok = (F.col("n_pos") > 0) & (F.col("n_neg") > 0)
    return agg.select(F.coalesce(F.col("n_pos"), F.lit(0)).cast("bigint").alias("n_pos"),
                      F.coalesce(F.col("n_neg"), F.lit(0)).cast("bigint").alias("n_neg"),
                      F.when(ok, F.col("wins") / F.col("n_pos") / F.col("n_neg")).alias("auc"))


def threshold_confusion(df: DataFrame, prob_col: str, label_col: str, thresholds: list[float]) -> DataFrame:
    """Confusion counts at each threshold (positive when prob > threshold), one row each."""
    y = F.col(label_col) == 1
    aggs = []
    for k, t in enumerate(thresholds):
        p = F.col(prob_col) > F.lit(t)
        aggs += [F.count_if(p & y).alias(f"tp{k}"), F.count_if(p & ~y).alias(f"fp{k}"),
                 F.count_if(~p & ~y).alias(f"tn{k}"), F.count_if(~p & y).alias(f"fn{k}")]
    row = df.agg(*aggs)
    entries = [F.struct(F.lit(float(t)).alias("threshold"),
                        *[F.col(f"{m}{k}").cast("bigint").alias(m) for m in ("tp", "fp", "tn", "fn")])
               for k, t in enumerate(thresholds)]
    return row.select(F.inline(F.array(*entries)))


def multiclass_confusion(df: DataFrame, label_col: str, prediction_col: str) -> DataFrame:
    """Counts per (actual, predicted) with the predicted class's precision and actual class's recall."""
    cells = df.groupBy(F.col(label_col).cast("double").alias("actual"),
                       F.col(prediction_col).cast("double").alias("predicted")).agg(
        F.count(F.lit(1)).alias("n"))
    diag = cells.where(F.col("actual") == F.col("predicted"))
    pred_tot = cells.groupBy("predicted").agg(F.sum("n").alias("pt"))
    act_tot = cells.groupBy("actual").agg(F.sum("n").alias("at"))
    pred_ok = diag.select(F.col("predicted"), F.col("n").alias("pc"))
    act_ok = diag.select(F.col("actual"), F.col("n").alias("ac"))
    out = (cells.join(pred_tot, "predicted").join(act_tot, "actual")
           .join(pred_ok, "predicted", "left").join(act_ok, "actual", "left"))
    return out.select("actual", "predicted", F.col("n").cast("bigint").alias("n"),
                      F.coalesce(F.col("pc") / F.col("pt"), F.lit(0.0)).alias("precision_pred"),
                      F.coalesce(F.col("ac") / F.col("at"), F.lit(0.0)).alias("recall_actual"))


def accuracy(df: DataFrame, label_col: str, prediction_col: str) -> DataFrame:
    """One row: n and the share of rows whose prediction equals the label."""
    return df.agg(F.count(F.lit(1)).alias("n"),
                  F.avg((F.col(label_col) == F.col(prediction_col)).cast("double")).alias("accuracy"))


def rmse(df: DataFrame, label_col: str, prediction_col: str, n: int | None = None) -> DataFrame:
    """One row: RMSE over rows with a usable prediction; with ``n`` the squared
    errors are divided by that count instead of the number of scored rows."""
    p = F.col(prediction_col)
    scored = df.where(p.isNotNull() & ~F.isnan(p))
    err = (F.col(label_col) - p) * (F.col(label_col) - p)
    if n is None:
        return scored.agg(F.count(F.lit(1)).alias("n_scored"), F.sqrt(F.avg(err)).alias("rmse"))
    return scored.agg(F.count(F.lit(1)).alias("n_scored"), F.sqrt(F.sum(err) / F.lit(float(n))).alias("rmse"))


def mean_per_user_auc(df: DataFrame, user_col: str, score_col: str, label_col: str) -> DataFrame:
    """Mean over users of the share of (positive, negative) pairs where the positive scores higher.

    Ties count 0.  Rows are counted per (user, score); a running total of
    negatives over the global (user, score) order, less its value where the
    user's block starts, gives each score the user's negatives below it.
    No per-user window or pair list is formed, so a user with a third of all
    rows is spread over many tasks.  Users lacking positives or negatives are
    skipped.  One row: mean_auc, n_users.
    """
    y = F.col(label_col) == 1
    groups = (df.groupBy(user_col, F.col(score_col).cast("double").alias("_s"))
              .agg(F.count_if(y).alias("pos"), F.count_if(~y).alias("neg")))
    cum = running_totals(groups, [F.col(user_col), F.col("_s")], {"neg_before": F.col("neg")}, inclusive=False)
    base = cum.groupBy(user_col).agg(F.min("neg_before").alias("base"), F.sum("pos").alias("P"),
                                     F.sum("neg").alias("N"))
    wins = (cum.join(base, user_col)
            .groupBy(user_col, "P", "N").agg(F.sum(F.col("pos") * (F.col("neg_before") - F.col("base"))).alias("w")))
    per_user = wins.where((F.col("P") > 0) & (F.col("N") > 0)).select(
        (F.col("w") / (F.col("P") * F.col("N"))).alias("auc"))
    return per_user.agg(F.avg("auc").alias("mean_auc"), F.count(F.lit(1)).alias("n_users"))
