import math

import pytest
from pyspark.sql import functions as F

from tessera.functions.chi2 import chi2_sf
from tessera.plans import cover
from tests.conftest import assert_same_rows, duck

CASES = [
    (cover.parse_cover_lines, cover.PARSE_COVER_LINES_SQL),
    (cover.cover_unencode_onehot, cover.COVER_UNENCODE_ONEHOT_SQL),
    (cover.cover_class_priors, cover.COVER_CLASS_PRIORS_SQL),
    (cover.cover_column_stats, cover.COVER_COLUMN_STATS_SQL),
    (cover.cover_standardize_centered, cover.COVER_STANDARDIZE_CENTERED_SQL),
    (cover.cover_standardize_unit, cover.COVER_STANDARDIZE_UNIT_SQL),
    (cover.cover_corr_pair, cover.COVER_CORR_PAIR_SQL),
    (cover.cover_elevation_histogram, cover.COVER_ELEVATION_HISTOGRAM_SQL),
    (cover.cover_ols_single, cover.COVER_OLS_SINGLE_SQL),
    (cover.cover_stump_gain, cover.COVER_STUMP_GAIN_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data01, odd, query, sql):
    for d in (data01, odd):
        assert_same_rows(query(spark, d), sql, d)


def test_chi2_per_feature(spark, data01):
    got = {r.feature: r for r in cover.cover_chi2_per_feature(spark, data01).collect()}
    con = duck(data01)
    for feature, stat, dof in con.execute(cover.COVER_CHI2_PER_FEATURE_STATISTIC_SQL).fetchall():
        assert math.isclose(got[feature].statistic, stat, rel_tol=1e-9)
        assert got[feature].dof == dof
        assert math.isclose(got[feature].p_value, chi2_sf(stat, dof), rel_tol=1e-9, abs_tol=1e-300)


def _label_rows(spark, counts):
    rows = [(float(c),) for c, k in enumerate(counts) for _ in range(k)]
    return spark.createDataFrame(rows, "label DOUBLE")


def test_chi2_goodness_goldens(spark):
    from tessera.operators.stats import chi2_goodness
    # Observed 19, 28, 34, 21, 25 against uniform: statistic 5.559055118110236, p 0.23458705070741892.
    r = chi2_goodness(_label_rows(spark, [19, 28, 34, 21, 25]), "label", {float(c): 1.0 for c in range(5)}).first()
    assert math.isclose(r.statistic, 5.559055118110236, rel_tol=1e-12)
    assert r.dof == 4
    assert math.isclose(r.p_value, 0.23458705070741892, rel_tol=1e-9)
    # Observed 100, 110, 80, 55, 14 against weights 29, 21, 17, 17, 16: 55.39549501483428.
    weights = dict(zip([float(c) for c in range(5)], [29.0, 21.0, 17.0, 17.0, 16.0]))
    r = chi2_goodness(_label_rows(spark, [100, 110, 80, 55, 14]), "label", weights).first()
    assert math.isclose(r.statistic, 55.39549501483428, rel_tol=1e-12)
    assert math.isclose(r.p_value, 2.6845303757738748e-11, rel_tol=1e-5)


def test_roundtrip_exact(spark, data01):
    back = cover.cover_labeled_csv_roundtrip(spark, data01)
    orig = cover.parse_cover_lines(spark, data01)
    assert back.exceptAll(orig).count() == 0 and orig.exceptAll(back).count() == 0


def test_kfold_complete_and_stable(spark, data01):
    a = cover.cover_kfold_assign(spark, data01, k=3, seed=3)
    b = cover.cover_kfold_assign(spark, data01, k=3, seed=3)
    assert a.count() == cover.parse_cover_lines(spark, data01).count()
    assert a.exceptAll(b).count() == 0
    assert {r.fold for r in a.select("fold").distinct().collect()} == {0, 1, 2}


def test_random_baseline(spark, data01):
    r = cover.cover_random_baseline(spark, data01).first()
    assert 0 < r.baseline <= 1 and 0 < r.full_rows_value <= 1


def test_standardized_moments(spark, data01):
    z = cover.cover_standardize_centered(spark, data01)
    row = z.agg(F.avg(F.col("z")[0]).alias("m"), F.stddev_samp(F.col("z")[0]).alias("s")).first()
    assert abs(row.m) < 1e-9 and abs(row.s - 1) < 1e-9
