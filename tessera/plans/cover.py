"""Land cover: parsing raw cover lines, one-hot decoding, statistics and scaling.

A cover line holds 10 measurements, a 4-wide wilderness one-hot block, a
40-wide soil one-hot block and the cover class 1..7.  Parsing is a narrow
projection; statistics are single aggregation passes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.parsing import PADDED_DECIMAL_PATTERN, all_match, to_doubles
from tessera.operators.io import quarantine, result_path
from tessera.operators.sampling import assign_folds, split_parts, with_uniform
from tessera.operators.stats import (array_moments, best_split_gains, chi2_goodness, chi2_independence,
                                     equal_width_histogram, least_squares_line, pearson_pair)
from tessera.sources.tables import read_table

N_FIELDS = 55
N_FEATURES = 54
# The ten leading measurements of a cover line, in line order.
MEASUREMENTS = ["elevation", "aspect", "slope", "h_dist_water", "v_dist_water", "h_dist_road",
                "hillshade_9am", "hillshade_noon", "hillshade_3pm", "h_dist_fire"]
N_WILDERNESS = 4
N_SOIL = 40
N_CLASSES = 7


def parse_lines(lines: DataFrame) -> DataFrame:
    """Annotate cover lines with features, label and a rejection reason (null if valid)."""
    fields = F.split(F.col("line"), ",", -1)
    reason = (F.when(F.size(fields) != N_FIELDS, F.lit("field_count"))
              .when(~all_match(fields, PADDED_DECIMAL_PATTERN), F.lit("not_a_number")))
    values = to_doubles(fields)
    return lines.select("line",
                        F.when(reason.isNull(), F.slice(values, 1, N_FEATURES)).alias("features"),
                        F.when(reason.isNull(), F.element_at(values, N_FIELDS) - 1).alias("label"),
                        reason.alias("reason"))


def parsed_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return (parse_lines(read_table(spark, data_dir, "cover_lines"))
            .where(F.col("reason").isNull()).select("features", "label"))


def parse_cover_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Labelled feature rows (label 0..6) from raw cover lines; rejected lines kept apart."""
    parsed = parse_lines(read_table(spark, data_dir, "cover_lines"))
    quarantine(parsed.where(F.col("reason").isNotNull()).select("line", "reason"), spark,
               "cover_lines", out_dir)
    return parsed.where(F.col("reason").isNull()).select("features", "label")


PARSE_COVER_LINES_SQL = r"""
WITH s AS (SELECT string_split(line, ',') AS p FROM cover_lines),
v AS (SELECT p FROM s WHERE len(p) = 55 AND
      len(list_filter(p, lambda x: NOT regexp_full_match(x, '[ \t]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)[ \t]*'))) = 0)
SELECT list_transform(p[1:54], lambda x: CAST(trim(x) AS DOUBLE)) AS features,
       CAST(trim(p[55]) AS DOUBLE) - 1 AS label FROM v
"""


def unencode(parsed: DataFrame) -> DataFrame:
    """Named measurements plus wilderness and soil indices (-1 when no bit is set)."""
    f = F.col("features")
    wild = F.array_position(F.slice(f, 11, N_WILDERNESS), 1.0) - 1
    soil = F.array_position(F.slice(f, 11 + N_WILDERNESS, N_SOIL), 1.0) - 1
    return parsed.select(*[f[i].alias(n) for i, n in enumerate(MEASUREMENTS)],
                         wild.cast("double").alias("wilderness"), soil.cast("double").alias("soil"),
                         F.col("label"))


def unencoded_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return unencode(parsed_frame(spark, data_dir))


def cover_unencode_onehot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed cover rows with the one-hot blocks turned back into category indices."""
    return unencoded_frame(spark, data_dir)


COVER_UNENCODE_ONEHOT_SQL = f"""
WITH p AS ({PARSE_COVER_LINES_SQL})
SELECT {", ".join(f"features[{i + 1}] AS {n}" for i, n in enumerate(MEASUREMENTS))},
       coalesce(CAST(list_position(features[11:14], 1.0) AS DOUBLE), 0) - 1 AS wilderness,
       coalesce(CAST(list_position(features[15:54], 1.0) AS DOUBLE), 0) - 1 AS soil, label FROM p
"""


def class_priors(parsed: DataFrame) -> DataFrame:
    counts = parsed.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    # One row per class: the total over the whole (tiny) aggregate is cheap.
    total = F.sum("n").over(Window.partitionBy())
    return counts.select("label", "n", (F.col("n") / total).alias("prior")).orderBy("label")


def cover_class_priors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each cover class among parsed rows."""
    return class_priors(parsed_frame(spark, data_dir))


COVER_CLASS_PRIORS_SQL = f"""
WITH p AS ({PARSE_COVER_LINES_SQL})
SELECT label, count(*) AS n, count(*) / sum(count(*)) OVER () AS prior FROM p GROUP BY label ORDER BY label
"""


def random_baseline(train: DataFrame, val: DataFrame, label: str = "label") -> DataFrame:
    """Accuracy of guessing by training priors: sum over classes of p_train(c) * p_val(c)."""
    pt = class_priors(train.select(label)).select(label, F.col("prior").alias("pt"))
    pv = class_priors(val.select(label)).select(label, F.col("prior").alias("pv"))
    return pt.join(pv, label).agg(F.coalesce(F.sum(F.col("pt") * F.col("pv")), F.lit(0.0)).alias("baseline"))


def cover_random_baseline(spark: SparkSession, data_dir: str, seed: int = 11) -> DataFrame:
    """Random-guess accuracy by training priors on a validation split, next to the all-rows value."""
    parts = split_parts(with_uniform(parsed_frame(spark, data_dir), seed), [0.8, 0.1, 0.1],
                        ["train", "validation", "test"], seed)
    base = random_baseline(parts.where(F.col("part_name") == "train"),
                           parts.where(F.col("part_name") == "validation"))
    full = class_priors(parsed_frame(spark, data_dir)).agg(
        F.sum(F.col("prior") * F.col("prior"))).first()[0]
    return base.select("baseline", F.lit(full).cast("double").alias("full_rows_value"))


def cover_kfold_assign(spark: SparkSession, data_dir: str, k: int = 3, seed: int = 5) -> DataFrame:
    """Each parsed cover row gets a fold 0..k-1 at random, reproducibly by seed."""
    return assign_folds(with_uniform(parsed_frame(spark, data_dir), seed), k, seed)


def labeled_lines(parsed: DataFrame) -> DataFrame:
    """Comma text with the features first and the label last."""
    return parsed.select(F.concat_ws(",", F.transform(F.concat("features", F.array("label")),
                                                      lambda x: x.cast("string"))).alias("value"))


def reload_labeled(lines: DataFrame) -> DataFrame:
    fields = F.transform(F.split(F.col("value"), ",", -1), lambda x: x.cast("double"))
    return lines.select(F.slice(fields, 1, F.size(fields) - 1).alias("features"),
                        F.element_at(fields, -1).alias("label"))


def cover_labeled_csv_roundtrip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write parsed rows as comma text (label last) and read them back unchanged."""
    path = result_path(spark, out_dir, "cover_labeled_text")
    labeled_lines(parsed_frame(spark, data_dir)).write.mode("overwrite").text(path)
    return reload_labeled(spark.read.text(path))


def cover_column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, min, max, sample variance and non-zero count of each of the 54 features."""
    return array_moments(parsed_frame(spark, data_dir), "features")


COVER_COLUMN_STATS_SQL = f"""
WITH p AS ({PARSE_COVER_LINES_SQL}), e AS (
  SELECT CAST(g.i - 1 AS INTEGER) AS feature, p.features[g.i] AS x
  FROM p, range(1, 55) AS g(i)
)
SELECT feature, count(*) AS n, avg(x) AS mean, min(x) AS min, max(x) AS max, var_samp(x) AS variance,
       count(*) FILTER (WHERE x <> 0) AS n_nonzero FROM e GROUP BY feature
"""


def standardize(rows: DataFrame, center: bool) -> DataFrame:
    """z of the ten measurements by sample deviation (centred or not); constant columns give 0."""
    aggs = []
    for c in MEASUREMENTS:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_samp(c).alias(f"s_{c}")]
    stats = rows.agg(*aggs).first()
    zs = []
    for c in MEASUREMENTS:
        mean, sd = stats[f"m_{c}"], stats[f"s_{c}"]
        x = F.col(c) - F.lit(mean) if center else F.col(c)
        zs.append(F.lit(0.0) if not sd else x / F.lit(sd))
    return rows.select(F.array(*zs).alias("z"), "wilderness", "soil", "label")


def cover_standardize_centered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements to zero mean and unit sample deviation."""
    return standardize(unencoded_frame(spark, data_dir), center=True)


def cover_standardize_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements scaled to unit sample deviation, not centred."""
    return standardize(unencoded_frame(spark, data_dir), center=False)


def _standardize_sql(center: bool) -> str:
    stats = ", ".join(f"avg({c}) AS m_{c}, stddev_samp({c}) AS s_{c}" for c in MEASUREMENTS)
    zs = ", ".join(
        f"CASE WHEN coalesce(s_{c}, 0) = 0 THEN 0.0 ELSE ({c}{' - m_' + c if center else ''}) / s_{c} END"
        for c in MEASUREMENTS)
    return f"""
WITH u AS ({COVER_UNENCODE_ONEHOT_SQL}), s AS (SELECT {stats} FROM u)
SELECT [{zs}] AS z, wilderness, soil, label FROM u, s
"""


COVER_STANDARDIZE_CENTERED_SQL = _standardize_sql(True)
COVER_STANDARDIZE_UNIT_SQL = _standardize_sql(False)


def cover_chi2_per_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square independence of wilderness and of soil against the cover class."""
    rows = unencoded_frame(spark, data_dir)
    parts = [chi2_independence(rows, f, "label").select(F.lit(f).alias("feature"), "statistic", "dof", "p_value")
             for f in ("wilderness", "soil")]
    return parts[0].unionByName(parts[1])


def cover_stump_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best one-split rule "measurement <= threshold" of each measurement by Gini gain on the class.

    The exact core of the split search of the tree models: how well each
    measurement alone separates the cover classes, ranked.
    """
    return best_split_gains(unencoded_frame(spark, data_dir), MEASUREMENTS, "label")


def _stump_gain_sql(source_sql: str, features: list[str]) -> str:
    long = " UNION ALL ".join(f"SELECT '{f}' AS feature, CAST({f} AS DOUBLE) AS value, label FROM u"
                              for f in features)
    return f"""
WITH u AS ({source_sql}),
long AS ({long}),
counts AS (SELECT feature, value, label, count(*) AS n FROM long
           WHERE value IS NOT NULL AND label IS NOT NULL GROUP BY ALL),
cum AS (SELECT feature, value, label, sum(n) OVER (PARTITION BY feature, label ORDER BY value) AS c,
               sum(n) OVER (PARTITION BY feature, label) AS tot FROM counts),
th AS (SELECT DISTINCT feature, value AS threshold FROM counts),
cls AS (SELECT DISTINCT feature, label, tot FROM cum),
lc AS (SELECT g.feature, g.threshold, g.tot, coalesce(c.c, 0) AS l
       FROM (SELECT th.feature, th.threshold, cls.label, cls.tot FROM th JOIN cls USING (feature)) g
       ASOF LEFT JOIN cum c ON g.feature = c.feature AND g.label = c.label AND g.threshold >= c.value),
sp AS (SELECT feature, threshold, sum(l) AS nl, sum(tot - l) AS nr, CAST(sum(l * l) AS DOUBLE) AS sl,
              CAST(sum((tot - l) * (tot - l)) AS DOUBLE) AS sr, CAST(sum(tot * tot) AS DOUBLE) AS st
       FROM lc GROUP BY ALL),
g AS (SELECT feature, threshold, nl, nr,
             (1.0 - st / (CAST(nl + nr AS DOUBLE) * CAST(nl + nr AS DOUBLE)))
             - (CAST(nl AS DOUBLE) * (1.0 - sl / (CAST(nl AS DOUBLE) * CAST(nl AS DOUBLE)))
                + CAST(nr AS DOUBLE) * (1.0 - sr / (CAST(nr AS DOUBLE) * CAST(nr AS DOUBLE))))
               / CAST(nl + nr AS DOUBLE) AS gain
      FROM sp WHERE nr > 0),
best AS (SELECT * FROM g QUALIFY row_number() OVER (PARTITION BY feature ORDER BY gain DESC, threshold) = 1)
SELECT feature, threshold, gain, nl AS n_left, nr AS n_right,
       CAST(row_number() OVER (ORDER BY gain DESC, feature) AS INTEGER) AS gain_rank FROM best
"""


COVER_STUMP_GAIN_SQL = _stump_gain_sql(COVER_UNENCODE_ONEHOT_SQL, MEASUREMENTS)


def _chi2_sql(table_sql: str, r: str, c: str, extra: str = "") -> str:
    return f"""
WITH t AS ({table_sql}),
cells AS (SELECT {r} AS r, {c} AS c, count(*) AS o FROM t GROUP BY 1, 2),
rt AS (SELECT r, sum(o) AS rt FROM cells GROUP BY r),
ct AS (SELECT c, sum(o) AS ct FROM cells GROUP BY c),
n AS (SELECT sum(o) AS n FROM cells),
full_grid AS (SELECT rt.r, ct.c, rt.rt, ct.ct FROM rt, ct)
SELECT {extra} sum(power(coalesce(cells.o, 0) - g.rt * g.ct / n.n, 2) / (g.rt * g.ct / n.n)) AS statistic,
       CAST(((SELECT count(*) FROM rt) - 1) * ((SELECT count(*) FROM ct) - 1) AS INTEGER) AS dof
FROM full_grid g LEFT JOIN cells ON g.r = cells.r AND g.c = cells.c, n
GROUP BY n.n
"""


def cover_chi2_goodness(spark: SparkSession, data_dir: str, weights: dict | None = None) -> DataFrame:
    """Goodness of fit of class counts against weights (uniform by default)."""
    w = weights or {float(c): 1.0 for c in range(N_CLASSES)}
    return chi2_goodness(parsed_frame(spark, data_dir), "label", w)


def cover_corr_pair(spark: SparkSession, data_dir: str, x: str = "elevation", y: str = "h_dist_road") -> DataFrame:
    """Pearson correlation between two measurements."""
    return pearson_pair(unencoded_frame(spark, data_dir), x, y)


COVER_CORR_PAIR_SQL = f"""
WITH u AS ({COVER_UNENCODE_ONEHOT_SQL})
SELECT 'elevation' AS x, 'h_dist_road' AS y, count(*) AS n,
       CASE WHEN var_pop(elevation) = 0 OR var_pop(h_dist_road) = 0 THEN 'NaN'::DOUBLE
            ELSE covar_pop(elevation, h_dist_road) / sqrt(var_pop(elevation) * var_pop(h_dist_road)) END AS r
FROM u
"""


def cover_elevation_histogram(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Equal-width histogram of elevation."""
    return equal_width_histogram(unencoded_frame(spark, data_dir), "elevation", k)


def _histogram_sql(source_sql: str, v: str, count_name: str, k: int = 10) -> str:
    return f"""
WITH s AS ({source_sql}), b AS (SELECT min({v}) AS lo, max({v}) AS hi FROM s),
nb AS (SELECT CASE WHEN hi = lo THEN 1 ELSE {k} END AS nb, lo, hi FROM b),
c AS (
  SELECT CAST(CASE WHEN hi = lo THEN 0 ELSE least(floor(({v} - lo) * {k} / (hi - lo)), {k - 1}) END AS INTEGER) AS bucket,
         count(*) AS n FROM s, b GROUP BY 1
),
g AS (SELECT CAST(range AS INTEGER) AS bucket FROM range(0, {k}))
SELECT g.bucket, CAST(lo + g.bucket * (hi - lo) / {k} AS DOUBLE) AS lower,
       CAST(CASE WHEN g.bucket = nb - 1 THEN hi ELSE lo + (g.bucket + 1) * (hi - lo) / {k} END AS DOUBLE) AS upper,
       CAST(coalesce(c.n, 0) AS BIGINT) AS {count_name}
FROM g JOIN nb ON g.bucket < nb.nb LEFT JOIN c ON c.bucket = g.bucket
"""


COVER_ELEVATION_HISTOGRAM_SQL = _histogram_sql(COVER_UNENCODE_ONEHOT_SQL, "elevation", "n")


def cover_ols_single(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of elevation on horizontal distance to water, with r2."""
    return least_squares_line(unencoded_frame(spark, data_dir), "elevation", "h_dist_water")


COVER_OLS_SINGLE_SQL = f"""
WITH u AS ({COVER_UNENCODE_ONEHOT_SQL})
SELECT count(*) AS n, regr_slope(elevation, h_dist_water) AS slope,
       regr_intercept(elevation, h_dist_water) AS intercept, regr_r2(elevation, h_dist_water) AS r2 FROM u
"""


# Statistic and degrees of freedom of the per-feature tests (the p-value is
# the chi-square upper tail of these two numbers).
COVER_CHI2_PER_FEATURE_STATISTIC_SQL = (
    "SELECT * FROM (" + _chi2_sql(COVER_UNENCODE_ONEHOT_SQL, "wilderness", "label", "'wilderness' AS feature,")
    + ")\nUNION ALL\nSELECT * FROM ("
    + _chi2_sql(COVER_UNENCODE_ONEHOT_SQL, "soil", "label", "'soil' AS feature,") + ")")
