"""Spam filtering: logistic regression on hashed term counts, a
cross-validated tokenise-hash-logistic pipeline, decision trees on TF-IDF
vectors, threshold sweeps and word vectors.
"""

from __future__ import annotations

import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF, IDF, RegexTokenizer, Word2Vec
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.text import UNICODE_SPACE_PATTERN, clean_mail_text
from tessera.operators.evaluation import auc_rank_sum, binary_confusion, roc_points, threshold_confusion
from tessera.operators.io import quarantine, result_path, write_and_reload, write_table, write_text_files
from tessera.operators.models import fit_grid
from tessera.operators.sampling import split_parts, with_uniform
from tessera.plans import mail
from tessera.session import cut_lineage, new_output_path
from tessera.sources.text import read_whole_files

SWEEP = [round(0.05 * k, 2) for k in range(1, 20)]


def _spam_prob(pred: DataFrame) -> DataFrame:
    return pred.withColumn("p_spam", vector_to_array("probability")[1])


def logistic_holdout(spark: SparkSession, data_dir: str, seed: int = 42, width: int = 100):
    """Logistic regression (no penalty) on hashed counts, fit on 80 %, spam probabilities on the other 20 %."""
    tf = mail.hashed_tf(mail.clean_frame(spark, data_dir), width)
    parts = cut_lineage(split_parts(with_uniform(tf, seed), [0.8, 0.2], ["train", "test"], seed))
    data = parts.select(array_to_vector("counts").alias("features"), "label", "part_name")
    model = LogisticRegression(regParam=0.0, maxIter=100).fit(data.where(F.col("part_name") == "train"))
    return _spam_prob(model.transform(data.where(F.col("part_name") == "test"))).select("p_spam", "label")


def holdout_report(held: DataFrame) -> DataFrame:
    """Confusion counts and AUC of scored mail at thresholds 0.5 and 0.17."""
    auc = auc_rank_sum(held, "p_spam", "label").first().auc
    rows = []
    for t in (0.5, 0.17):
        c = binary_confusion(held.withColumn("predicted", (F.col("p_spam") > t).cast("double")),
                             "predicted", "label")
        rows.append(c.select(F.lit(t).alias("threshold"), "tp", "fp", "tn", "fn", "accuracy", "precision",
                             "recall", F.lit(auc).cast("double").alias("auc")))
    return rows[0].unionByName(rows[1])


def mail_spam_logistic(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Held-out confusion counts and AUC of the logistic filter at thresholds 0.5 and 0.17."""
    return holdout_report(cut_lineage(logistic_holdout(spark, data_dir, seed)))


def mail_threshold_sweep(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Confusion counts of the logistic filter at thresholds 0.05 to 0.95."""
    return threshold_confusion(logistic_holdout(spark, data_dir, seed), "p_spam", "label", SWEEP)


def spam_pipeline() -> Pipeline:
    tok = RegexTokenizer(inputCol="clean_text", outputCol="terms", pattern=UNICODE_SPACE_PATTERN,
                         gaps=True, toLowercase=True, minTokenLength=1)
    tf = HashingTF(inputCol="terms", outputCol="features")
    return Pipeline(stages=[tok, tf, LogisticRegression()])


def logistic_cv(clean: DataFrame, seed: int = 42, folds: int = 3, parallelism: int = 4):
    pipe = spam_pipeline()
    tf, lr = pipe.getStages()[1], pipe.getStages()[2]
    grid = (ParamGridBuilder().addGrid(tf.numFeatures, [100, 1000]).addGrid(lr.maxIter, [10, 20])
            .addGrid(lr.regParam, [0.1, 0.01]).addGrid(lr.threshold, [0.55, 0.65]).build())
    cv = CrossValidator(estimator=pipe, estimatorParamMaps=grid, numFolds=folds, seed=seed,
                        evaluator=BinaryClassificationEvaluator(metricName="areaUnderROC"),
                        parallelism=parallelism)
    model = cv.fit(clean)
    metrics = model.avgMetrics
    best_i = max(range(len(metrics)), key=lambda i: metrics[i])
    rows = [(pm[tf.numFeatures], pm[lr.maxIter], pm[lr.regParam], pm[lr.threshold], float(m), i == best_i)
            for i, (pm, m) in enumerate(zip(grid, metrics))]
    return rows, model.bestModel


CV_SCHEMA = "num_features INT, max_iter INT, reg_param DOUBLE, threshold DOUBLE, avg_auc DOUBLE, best BOOLEAN"


def mail_spam_logistic_cv(spark: SparkSession, data_dir: str, seed: int = 42, out_dir: str | None = None) -> DataFrame:
    """Three-fold cross-validated tokenise, hash and logistic pipeline; the best refit and saved."""
    rows, best = logistic_cv(cut_lineage(mail.clean_frame(spark, data_dir)), seed)
    best.write().overwrite().save(result_path(spark, out_dir, "spam_pipeline"))
    return spark.createDataFrame(rows, CV_SCHEMA)


def score_mail(files: DataFrame, model: PipelineModel | str) -> DataFrame:
    """Length, spam probability and prediction of mail files (path, text) by a fitted pipeline or the folder it was saved in."""
    fitted = PipelineModel.load(model) if isinstance(model, str) else model
    text = F.coalesce("text", F.lit(""))
    clean = files.select("path", F.length(text).cast("bigint").alias("n_chars"), clean_mail_text(text).alias("clean_text"))
    return _spam_prob(fitted.transform(clean)).select("path", "n_chars", "p_spam", "prediction")


TREE_GRID = [{"impurity": i, "depth": d, "bins": b} for i in ("gini", "entropy") for d in (10, 20, 30)
             for b in (10, 300)]


def mail_spam_tree(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Decision-tree grid on TF-IDF vectors by validation AUC; test ROC points of the refit best tree."""
    clean = mail.clean_frame(spark, data_dir)
    tf = mail.hashed_tf(clean, 1000).select(array_to_vector("counts").alias("tf"), "label")
    # The inverse document frequency is fitted over all files, as for the TF-IDF table.
    vectors = IDF(inputCol="tf", outputCol="features").fit(tf).transform(tf)
    parts = cut_lineage(split_parts(with_uniform(vectors, seed), [0.8, 0.1, 0.1],
                                    ["train", "validation", "test"], seed))

    def tree(p):
        return DecisionTreeClassifier(impurity=p["impurity"], maxDepth=p["depth"], maxBins=p["bins"], seed=seed)

    def fit_one(p):
        pred = _spam_prob(tree(p).fit(parts.where(F.col("part_name") == "train"))
                          .transform(parts.where(F.col("part_name") == "validation")))
        return p, auc_rank_sum(pred, "p_spam", "label").first().auc

    results = fit_grid(fit_one, TREE_GRID)
    best = max(results, key=lambda t: -1.0 if t[1] is None else t[1])[0]
    model = tree(best).fit(parts.where(F.col("part_name") != "test"))
    test = _spam_prob(model.transform(parts.where(F.col("part_name") == "test")))
    return roc_points(test, "p_spam", "label")


def default_queries(files: DataFrame, n: int = 2) -> list[str]:
    """The ``n`` most frequent words of the mail text (a data-derived default)."""
    words = files.select(F.explode(F.split("text", UNICODE_SPACE_PATTERN)).alias("w")).where(F.col("w") != "")
    return [r.w for r in words.groupBy("w").count().orderBy(F.col("count").desc(), "w").limit(n).collect()]


class UnknownWord(KeyError):
    """A query word is not in the learned vocabulary."""


def mail_word_synonyms(spark: SparkSession, data_dir: str, queries: list[str] | None = None, k: int = 5,
                       seed: int = 42) -> DataFrame:
    """Nearest vocabulary words (cosine) to each query word, from word vectors learned on mail text."""
    files = mail.mail_frame(spark, data_dir)
    words = files.select(F.filter(F.split("text", UNICODE_SPACE_PATTERN), lambda w: w != "").alias("words"))
    # Each partition trains on its own share of the text, and the vectors are averaged after every pass.
    model = Word2Vec(vectorSize=100, minCount=5, inputCol="words", outputCol="v", seed=seed, maxIter=3,
                     numPartitions=int(spark.conf.get("spark.sql.shuffle.partitions"))).fit(words)
    qs = queries if queries is not None else default_queries(files)
    vocab = model.getVectors().select("word")
    out = None
    for q in qs:
        if vocab.where(F.col("word") == q).isEmpty():
            raise UnknownWord(f"query word not in vocabulary: {q!r}")
        syn = model.findSynonyms(q, k)
        order = Window.orderBy(F.col("similarity").desc(), F.col("word"))
        part = syn.select(F.lit(q).alias("query"), F.row_number().over(order).cast("int").alias("rank"),
                          "word", "similarity")
        out = part if out is None else out.unionByName(part)
    return out


def spam_filter_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = 42) -> DataFrame:
    """Whole job: labelled and cleaned mail written, cross-validated pipeline saved, test mail scored."""
    labelled = mail.label_files(mail.read_table(spark, data_dir, "mail_files"))
    quarantine(labelled.where(F.col("reason").isNotNull()).select("path", "reason"), spark, "mail_files", out_dir)
    flagged = mail.flag_files(labelled.where(F.col("reason").isNull()).drop("reason"))
    write_table(flagged.select("path", "label", "is_empty", "in_both"), result_path(spark, out_dir, "mail_flags"))
    clean = write_and_reload(mail.cleaned(flagged), result_path(spark, out_dir, "clean_mail"))
    rows, best = logistic_cv(clean, seed)
    best.write().overwrite().save(result_path(spark, out_dir, "spam_pipeline"))
    write_table(score_mail(labelled.select("path", "text"), best), result_path(spark, out_dir, "scored_mail"))
    held = cut_lineage(logistic_holdout(spark, data_dir, seed))
    write_table(holdout_report(held), result_path(spark, out_dir, "spam_logistic_holdout"))
    write_table(threshold_confusion(held, "p_spam", "label", SWEEP), result_path(spark, out_dir, "spam_threshold_sweep"))
    return write_and_reload(spark.createDataFrame(rows, CV_SCHEMA), result_path(spark, out_dir, "spam_cv"))


def mail_folder_scoring_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, mail_folder: str | None = None,
                            pipeline: str | None = None, seed: int = 42) -> DataFrame:
    """Whole job: every file of a mail folder, read whole and scored by a saved pipeline without fitting it again.

    Without ``mail_folder`` the mail of ``data_dir`` is first written as one
    file each, and keeps its paths.  Without ``pipeline``, the folder of a saved
    one, a pipeline is first trained on that mail and saved.
    """
    if pipeline is None:
        pipeline = result_path(spark, out_dir, "spam_pipeline")
        _, best = logistic_cv(cut_lineage(mail.clean_frame(spark, data_dir)), seed)
        best.write().overwrite().save(pipeline)
    if mail_folder is None:
        inbox = new_output_path(spark, "inbox") if out_dir is None else f"{result_path(spark, out_dir, 'inbox')}/{uuid.uuid4().hex[:12]}"
        index = write_and_reload(write_text_files(mail.read_table(spark, data_dir, "mail_files"), inbox),
                                 result_path(spark, out_dir, "inbox_index"))
        files = read_whole_files(spark, inbox).withColumn("file", F.regexp_extract("path", "[^/]+/[^/]+$", 0)).drop("path").join(
            index, "file")
    else:
        files = read_whole_files(spark, mail_folder)
    scored = score_mail(files, pipeline).withColumnRenamed("p_spam", "probability")
    return write_and_reload(scored, result_path(spark, out_dir, "scored_folder"))
