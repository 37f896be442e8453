"""State statistics: lines of numbers with stray characters, and how the measures move together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.parsing import PLAIN_NUMBER_PATTERN, all_match, number_characters, whitespace_fields
from tessera.operators.io import quarantine, result_path, write_and_reload
from tessera.operators.stats import pearson_matrix
from tessera.sources.tables import read_table

N_MEASURES = 9


def parse_lines(lines: DataFrame) -> DataFrame:
    """Annotate lines with their nine measures or a rejection reason.

    Currency signs, thousands commas and footnote marks are taken off each
    field; minus signs stay.
    """
    fields = number_characters(whitespace_fields(F.col("line")))
    reason = (F.when(F.size(fields) != N_MEASURES, F.lit("field_count"))
              .when(~all_match(fields, PLAIN_NUMBER_PATTERN), F.lit("not_a_number")))
    return lines.select("line", F.when(reason.isNull(), F.transform(fields, lambda x: x.cast("double"))).alias("measures"),
                        reason.alias("reason"))


def state_correlation_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole job: clean numbers and rejected lines written apart; Pearson r of every two measures, numbered from 1."""
    parsed = parse_lines(read_table(spark, data_dir, "state_stat_lines"))
    quarantine(parsed.where(F.col("reason").isNotNull()).select("line", "reason"), spark, "state_stat_lines", out_dir)
    clean = write_and_reload(parsed.where(F.col("reason").isNull()).select("measures"),
                             result_path(spark, out_dir, "state_measures"))
    pairs = pearson_matrix(clean, "measures", N_MEASURES).select((F.col("i") + 1).alias("i"), (F.col("j") + 1).alias("j"),
                                                                 F.lit(clean.count()).cast("bigint").alias("n"), "r")
    return write_and_reload(pairs, result_path(spark, out_dir, "state_correlations"))


STATE_CORRELATIONS_SQL = r"""
WITH f AS (SELECT list_transform(regexp_split_to_array(trim(line, E' \t\n\x0b\f\r'), '[ \t\n\x0b\f\r]+'),
                                 lambda x: regexp_replace(x, '[^0-9.\-]', '', 'g')) AS f FROM state_stat_lines),
v AS (SELECT list_transform(f, lambda x: CAST(x AS DOUBLE)) AS m FROM f
      WHERE len(f) = 9 AND len(list_filter(f, lambda x: NOT regexp_full_match(x, '-?[0-9]+(\.[0-9]+)?'))) = 0),
e AS (SELECT i.i, j.i AS j, m[i.i] AS x, m[j.i] AS y FROM range(1, 10) i(i), range(1, 10) j(i) LEFT JOIN v ON true)
SELECT CAST(i AS INTEGER) AS i, CAST(j AS INTEGER) AS j, count(x) AS n,
       CASE WHEN i = j THEN 1.0 WHEN count(DISTINCT x) < 2 OR count(DISTINCT y) < 2 THEN 'NaN'::DOUBLE
            ELSE covar_pop(x, y) / sqrt(var_pop(x) * var_pop(y)) END AS r
FROM e GROUP BY i, j
"""
