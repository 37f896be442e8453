"""Network connection records: parsing, label profile and index, correlations.

A record has 42 comma-separated fields: duration, three text fields
(protocol, service, flag), 37 numbers and a label ending in '.'.  Parsing
keeps the 38 numeric fields as an array and the label as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.parsing import DECIMAL_PATTERN, all_match
from tessera.operators.io import quarantine
from tessera.operators.ranking import with_row_number
from tessera.operators.stats import array_nan_profile, pearson_matrix
from tessera.sources.tables import read_table

N_FIELDS = 42
N_FEATURES = 38


def parse_lines(lines: DataFrame) -> DataFrame:
    """Annotate records with features (fields 1 and 5..41), label and a rejection reason."""
    fields = F.split(F.col("line"), ",", -1)
    numeric = F.concat(F.slice(fields, 1, 1), F.slice(fields, 5, 37))
    label = F.element_at(fields, N_FIELDS)
    reason = (F.when(F.size(fields) != N_FIELDS, F.lit("field_count"))
              .when(~all_match(numeric, DECIMAL_PATTERN), F.lit("not_a_number"))
              .when(label == "", F.lit("empty_label")))
    return lines.select("line",
                        F.when(reason.isNull(), F.transform(numeric, lambda x: x.cast("double"))).alias("features"),
                        F.when(reason.isNull(), label).alias("label"), reason.alias("reason"))


def parsed_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return (parse_lines(read_table(spark, data_dir, "connection_lines"))
            .where(F.col("reason").isNull()).select("features", "label"))


def parse_connection_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """38 numeric features and the label of each valid record; rejected lines kept apart."""
    parsed = parse_lines(read_table(spark, data_dir, "connection_lines"))
    quarantine(parsed.where(F.col("reason").isNotNull()).select("line", "reason"), spark,
               "connection_lines", out_dir)
    return parsed.where(F.col("reason").isNull()).select("features", "label")


PARSE_CONNECTION_LINES_SQL = r"""
WITH s AS (SELECT string_split(line, ',') AS p FROM connection_lines),
v AS (SELECT p[1:1] || p[5:41] AS num, p[42] AS label FROM s WHERE len(p) = 42)
SELECT list_transform(num, lambda x: CAST(x AS DOUBLE)) AS features, label FROM v
WHERE label <> '' AND len(list_filter(num, lambda x: NOT regexp_full_match(x, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))) = 0
"""


def label_counts(parsed: DataFrame) -> DataFrame:
    counts = parsed.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    return counts.select("label", "n", (F.col("n") / total).alias("share")).orderBy(F.col("n").desc(), "label")


def connection_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per label, most frequent first."""
    return label_counts(parsed_frame(spark, data_dir))


CONNECTION_LABEL_COUNTS_SQL = f"""
WITH p AS ({PARSE_CONNECTION_LINES_SQL})
SELECT label, count(*) AS n, count(*) / sum(count(*)) OVER () AS share FROM p GROUP BY label
"""


def label_index(parsed: DataFrame, train: DataFrame) -> DataFrame:
    """Index labels by descending training frequency (ties by code point); unseen labels -1.

    Labels are free text, so their number has no bound: they are numbered in
    many tasks, and the join is left to adaptive execution.
    """
    counts = train.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    index = with_row_number(counts, [F.col("n").desc(), F.col("label")], "_row").select(
        "label", (F.col("_row") - 1).cast("double").alias("label_index"))
    return (parsed.join(index, "label", "left")
            .select("features", "label", F.coalesce("label_index", F.lit(-1.0)).alias("label_index")))


def indexed_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = parsed_frame(spark, data_dir)
    train = parsed.where(F.pmod(F.col("features")[0], F.lit(2.0)) == 0)
    return label_index(parsed, train)


def connection_label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record with its label index, fitted on records of even duration."""
    return indexed_frame(spark, data_dir)


CONNECTION_LABEL_INDEX_SQL = f"""
WITH p AS ({PARSE_CONNECTION_LINES_SQL}),
c AS (SELECT label, count(*) AS n FROM p WHERE features[1] % 2 = 0 GROUP BY label),
i AS (SELECT label, CAST(row_number() OVER (ORDER BY n DESC, label) - 1 AS DOUBLE) AS label_index FROM c)
SELECT p.features, p.label, coalesce(i.label_index, -1.0) AS label_index FROM p LEFT JOIN i USING (label)
"""


def connection_corr_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r for all 1444 ordered feature pairs; NaN off the diagonal for constant features."""
    return pearson_matrix(parsed_frame(spark, data_dir), "features", N_FEATURES)


CONNECTION_CORR_MATRIX_SQL = f"""
WITH p AS ({PARSE_CONNECTION_LINES_SQL}),
e AS (SELECT CAST(i.i - 1 AS INTEGER) AS i, CAST(j.j - 1 AS INTEGER) AS j, features[i.i] AS x, features[j.j] AS y
      FROM p, (SELECT range AS i FROM range(1, 39)) i, (SELECT range AS j FROM range(1, 39)) j)
SELECT i, j, CASE WHEN i = j THEN 1.0 WHEN var_pop(x) = 0 OR var_pop(y) = 0 THEN 'NaN'::DOUBLE
                  ELSE covar_pop(x, y) / sqrt(var_pop(x) * var_pop(y)) END AS r
FROM e GROUP BY i, j
"""


def corr_pairs_ranked(matrix: DataFrame) -> DataFrame:
    """Pairs i < j ranked by |r| descending, NaN last, ties by (i, j); r printed as '+0.259'.

    The pair table has a fixed size (k(k-1)/2 rows), so one ordered window suffices.
    """
    pairs = matrix.where(F.col("i") < F.col("j"))
    strength = F.when(F.isnan("r"), F.lit(None)).otherwise(F.abs("r"))
    order = Window.orderBy(strength.desc_nulls_last(), F.col("i"), F.col("j"))
    label = F.when(F.isnan("r"), F.lit("NaN")).otherwise(F.format_string("%+.3f", F.col("r")))
    return pairs.select(F.row_number().over(order).cast("int").alias("pair_rank"), "i", "j", "r",
                        label.alias("label"))


def connection_corr_pairs_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature pairs ordered by strength of correlation."""
    return corr_pairs_ranked(connection_corr_matrix(spark, data_dir))


def connection_column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, NaN count, mean, sample deviation, min and max of each feature."""
    return array_nan_profile(parsed_frame(spark, data_dir), "features", N_FEATURES)


CONNECTION_COLUMN_STATS_SQL = f"""
WITH p AS ({PARSE_CONNECTION_LINES_SQL}),
e AS (SELECT CAST(g.i - 1 AS INTEGER) AS feature, features[g.i] AS x FROM p, (SELECT range AS i FROM range(1, 39)) g)
SELECT feature, count(*) FILTER (WHERE NOT isnan(x)) AS n, count(*) FILTER (WHERE isnan(x)) AS n_nan,
       avg(x) FILTER (WHERE NOT isnan(x)) AS mean,
       CASE WHEN count(*) FILTER (WHERE NOT isnan(x)) >= 2 THEN stddev_samp(x) FILTER (WHERE NOT isnan(x)) END AS stddev,
       min(x) FILTER (WHERE NOT isnan(x)) AS min, max(x) FILTER (WHERE NOT isnan(x)) AS max
FROM e GROUP BY feature
"""
