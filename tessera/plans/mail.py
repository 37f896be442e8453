"""Mail: ingestion of whole files, cleaning, term statistics, hashed term
vectors, and the evaluation of a fixed length rule.

A file's folder gives its label: ``/spam/`` is 1.0 and ``/ham/`` 0.0.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import clean_mail_text, terms
from tessera.operators.evaluation import auc_rank_sum, binary_confusion, roc_points
from tessera.operators.io import quarantine
from tessera.operators.sampling import with_uniform
from tessera.session import cut_lineage
from tessera.sources.tables import read_table


def label_files(files: DataFrame) -> DataFrame:
    """Add the folder label and a rejection reason for paths in neither folder."""
    label = (F.when(F.col("path").contains("/spam/"), F.lit(1.0))
             .when(F.col("path").contains("/ham/"), F.lit(0.0)))
    return files.withColumn("label", label).withColumn(
        "reason", F.when(label.isNull(), F.lit("no_label_folder")))


def flag_files(labelled: DataFrame) -> DataFrame:
    """Flag blank files and texts filed under both labels.

    Texts are grouped by their digest with map-side combining, so a text
    repeated many times collapses before the shuffle, and no text is a key.
    """
    files = labelled.withColumn("_digest", F.unhex(F.sha2("text", 256)))
    shared = files.groupBy("_digest").agg((F.min("label") != F.max("label")).alias("in_both"))
    return (files.join(shared, "_digest", "left")
            .select("path", "label", "text", F.col("text").rlike(r"^(?U)\s*\z").alias("is_empty"), "in_both"))


def mail_frame(spark: SparkSession, data_dir: str, seed: int | None = None) -> DataFrame:
    files = read_table(spark, data_dir, "mail_files")
    if seed is not None:
        files = with_uniform(files, seed)
    return label_files(files).where(F.col("reason").isNull()).drop("reason")


def ingest_mail_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Labelled mail files with empty and both-folder flags; other paths kept apart."""
    labelled = label_files(read_table(spark, data_dir, "mail_files"))
    quarantine(labelled.where(F.col("reason").isNotNull()).select("path", "reason"), spark,
               "mail_files", out_dir)
    return flag_files(labelled.where(F.col("reason").isNull()).drop("reason"))


INGEST_MAIL_FILES_SQL = r"""
WITH l AS (
  SELECT path, CASE WHEN contains(path, '/spam/') THEN 1.0 WHEN contains(path, '/ham/') THEN 0.0 END AS label, text
  FROM mail_files
), v AS (SELECT * FROM l WHERE label IS NOT NULL),
b AS (SELECT text, min(label) <> max(label) AS in_both FROM v GROUP BY text)
SELECT path, label, text, regexp_full_match(text, '\s*') AS is_empty, in_both FROM v JOIN b USING (text)
"""


def cleaned(files: DataFrame) -> DataFrame:
    return files.select("path", "label", clean_mail_text(F.col("text")).alias("clean_text"))


def clean_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaned(mail_frame(spark, data_dir))


def clean_mail_html(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each mail reduced to lower-case body words."""
    return clean_frame(spark, data_dir)


CLEAN_MAIL_HTML_SQL = r"""
WITH v AS (
  SELECT path, CASE WHEN contains(path, '/spam/') THEN 1.0 WHEN contains(path, '/ham/') THEN 0.0 END AS label,
         replace(text, chr(10), '') AS t FROM mail_files
), b AS (
  SELECT path, label,
         CASE WHEN regexp_matches(lower(t), '<body>[^\r\x{85}\x{2028}\x{2029}]*</body>')
              THEN regexp_extract(lower(t), '<body>[^\r\x{85}\x{2028}\x{2029}]*</body>') ELSE t END AS t
  FROM v WHERE label IS NOT NULL
)
SELECT path, label,
       regexp_replace(regexp_replace(regexp_replace(t, '<(?:!--|/?[A-Za-z])[^>]*>', ' ', 'g'),
                                     '[-=]', '', 'g'), '[!-/:-@\[-`{-~]', '', 'g') AS clean_text
FROM b
"""


def term_counts(clean: DataFrame) -> DataFrame:
    words = clean.select("path", F.explode(terms(F.col("clean_text"))).alias("term"))
    return words.groupBy("path", "term").agg(F.count(F.lit(1)).alias("n"))


def mail_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each lower-case word in each cleaned mail."""
    return term_counts(clean_frame(spark, data_dir))


def tfidf(clean: DataFrame) -> DataFrame:
    """n x ln((N + 1) / (df + 1)) per (path, term), N counting every file."""
    # Written once: the counts are read for the terms' frequencies and for the result.
    counts = cut_lineage(term_counts(clean))
    n_docs = clean.count()
    df_terms = counts.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    idf = F.log((F.lit(n_docs) + 1) / (F.col("df") + 1))
    return (counts.join(df_terms, "term")
            .select("path", "term", "n", "df", idf.alias("idf"), (F.col("n") * idf).alias("tf_idf")))


def mail_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Term frequency times smoothed inverse document frequency over all mails."""
    return tfidf(clean_frame(spark, data_dir))


def hashed_tf(clean: DataFrame, width: int = 1000) -> DataFrame:
    """Term counts hashed into ``width`` buckets (Spark ML's murmur3 term hashing)."""
    words = clean.select("path", "label", terms(F.col("clean_text")).alias("terms"))
    tf = HashingTF(inputCol="terms", outputCol="tf", numFeatures=width).transform(words)
    return tf.select("path", "label", F.size("terms").cast("bigint").alias("n_terms"),
                     vector_to_array("tf").alias("counts"))


def mail_hashed_tf(spark: SparkSession, data_dir: str, width: int = 1000) -> DataFrame:
    """Each cleaned mail as a fixed-width vector of hashed term counts."""
    return hashed_tf(clean_frame(spark, data_dir), width)


def length_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stand-in score of a mail: the length of its cleaned text."""
    return clean_frame(spark, data_dir).select(F.length("clean_text").cast("double").alias("score"), "label")


def mail_length_binary_confusion(spark: SparkSession, data_dir: str, threshold: float = 500) -> DataFrame:
    """Confusion counts and percentages of the rule 'spam when cleaned length > threshold'."""
    scores = length_scores(spark, data_dir)
    return binary_confusion(scores.withColumn("predicted", (F.col("score") > threshold).cast("double")),
                            "predicted", "label")


def mail_length_roc_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points of the cleaned-length score against spam labels."""
    return roc_points(length_scores(spark, data_dir), "score", "label")


def mail_length_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under ROC of the cleaned-length score, ties counting one half."""
    return auc_rank_sum(length_scores(spark, data_dir), "score", "label")


def mail_bernoulli_sample(spark: SparkSession, data_dir: str, train_fraction: float = 0.85,
                          test_fraction: float = 0.15, seed: int = 17) -> DataFrame:
    """Disjoint Bernoulli samples: each file lands in train, test or neither, by one uniform draw."""
    files = mail_frame(spark, data_dir, seed=seed)
    u = F.col("_u")
    name = (F.when(u < train_fraction, F.lit("train"))
            .when(u < train_fraction + test_fraction, F.lit("test")))
    return files.select("path", "label", name.alias("sample_name")).where(F.col("sample_name").isNotNull())


MAIL_TERM_COUNTS_SQL = f"""
WITH c AS ({CLEAN_MAIL_HTML_SQL}),
w AS (SELECT path, unnest(regexp_split_to_array(lower(clean_text), '[\\t\\n\\x0B\\f\\r\\x{{85}}\\p{{Z}}]+')) AS term FROM c)
SELECT path, term, count(*) AS n FROM w WHERE term <> '' GROUP BY path, term
"""

MAIL_TFIDF_SQL = f"""
WITH t AS ({MAIL_TERM_COUNTS_SQL}), c AS ({CLEAN_MAIL_HTML_SQL}),
d AS (SELECT term, count(*) AS df FROM t GROUP BY term), n AS (SELECT count(*) AS n FROM c)
SELECT path, term, t.n, d.df, ln((n.n + 1) / (d.df + 1)) AS idf, t.n * ln((n.n + 1) / (d.df + 1)) AS tf_idf
FROM t JOIN d USING (term), n
"""

MAIL_LENGTH_BINARY_CONFUSION_SQL = f"""
WITH c AS ({CLEAN_MAIL_HTML_SQL}), s AS (SELECT CAST(length(clean_text) AS DOUBLE) AS score, label FROM c),
k AS (SELECT count(*) FILTER (WHERE score > 500 AND label = 1) AS tp, count(*) FILTER (WHERE score > 500 AND label = 0) AS fp,
             count(*) FILTER (WHERE score <= 500 AND label = 0) AS tn, count(*) FILTER (WHERE score <= 500 AND label = 1) AS fn FROM s)
SELECT tp, fp, tn, fn,
       CASE WHEN tp + fp + tn + fn > 0 THEN (tp + tn) * 100.0 / (tp + fp + tn + fn) END AS accuracy,
       CASE WHEN tp + fp > 0 THEN tp * 100.0 / (tp + fp) END AS precision,
       CASE WHEN tp + fn > 0 THEN tp * 100.0 / (tp + fn) END AS recall,
       (CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END + CASE WHEN tn + fp > 0 THEN tn / (tn + fp) END) / 2 AS hard_auc
FROM k
"""

MAIL_LENGTH_AUC_SQL = f"""
WITH c AS ({CLEAN_MAIL_HTML_SQL}), s AS (SELECT CAST(length(clean_text) AS DOUBLE) AS score, label FROM c),
p AS (SELECT score FROM s WHERE label = 1), q AS (SELECT score FROM s WHERE label = 0),
w AS (SELECT sum(CASE WHEN p.score > q.score THEN 1.0 WHEN p.score = q.score THEN 0.5 ELSE 0.0 END) AS wins FROM p, q)
SELECT (SELECT count(*) FROM p) AS n_pos, (SELECT count(*) FROM q) AS n_neg,
       CASE WHEN (SELECT count(*) FROM p) > 0 AND (SELECT count(*) FROM q) > 0
            THEN wins / ((SELECT count(*) FROM p) * (SELECT count(*) FROM q)) END AS auc FROM w
"""

MAIL_LENGTH_ROC_POINTS_SQL = f"""
WITH c AS ({CLEAN_MAIL_HTML_SQL}), s AS (SELECT CAST(length(clean_text) AS DOUBLE) AS score, label FROM c),
t AS (SELECT count(*) FILTER (WHERE label = 1) AS P, count(*) FILTER (WHERE label = 0) AS N FROM s),
d AS (SELECT DISTINCT score FROM s)
SELECT 'Infinity'::DOUBLE AS threshold, 0.0 AS fpr, 0.0 AS tpr
UNION ALL
SELECT d.score, (SELECT count(*) FROM s WHERE s.score >= d.score AND label = 0) / t.N,
       (SELECT count(*) FROM s WHERE s.score >= d.score AND label = 1) / t.P FROM d, t
"""
