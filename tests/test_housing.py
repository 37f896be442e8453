import numpy as np
from pyspark.sql import functions as F

from tessera.plans import housing
from tests.conftest import assert_same_rows


def test_parsing_matches_sql(spark, data01, odd):
    for d in (data01, odd):
        assert_same_rows(housing.parse_housing_lines(spark, d), housing.PARSE_HOUSING_LINES_SQL, d)


def _coefficients(spark, data, out):
    rows = housing.housing_feature_selection_job(spark, data, out).collect()
    found = {m[0]: np.zeros(13) for m in housing.MODELS}
    for r in rows:
        found[r.model][r.feature] = r.coefficient
    for name, b in found.items():
        assert [r.feature for r in sorted(rows, key=lambda r: r.abs_rank) if r.model == name] == sorted(range(13), key=lambda i: (-abs(b[i]), i))
    return found


def test_coefficients_minimise_the_stated_formula(spark, data01, tmp_path):
    found = _coefficients(spark, data01, f"{tmp_path}/out")
    rows = housing.parsed_frame(spark, data01).collect()
    x, y = np.array([r.features for r in rows]), np.array([r.target for r in rows])
    z, n = (x - x.mean(axis=0)) / x.std(axis=0, ddof=1), len(rows)
    gram, cross = z.T @ z / n, z.T @ (y - y.mean()) / n
    assert np.allclose(found["ols"], np.linalg.solve(gram, cross), atol=1e-6)
    assert np.allclose(found["ridge_0.1"], np.linalg.solve(gram + 0.1 * np.eye(13), cross), atol=1e-6)
    for weight in (0.3, 0.6):
        b = found[f"lasso_{weight}"]
        pull = cross - gram @ b
        assert np.allclose(pull[b != 0], weight * np.sign(b[b != 0]), atol=1e-4) and (np.abs(pull) <= weight + 1e-4).all()
        assert (b == 0).any()
    assert spark.read.parquet(f"{tmp_path}/out/housing_forest_gain").count() == 13
    assert spark.read.parquet(f"{tmp_path}/out/rejected/housing_lines").where("reason is null").count() == 0


def _areas(spark, path, n, price):
    """Made-up areas: the first measurement runs, the second is noise, the others never change."""
    rng = np.random.default_rng(0)
    lines = [" ".join(map(str, [i, round(rng.random(), 3), *[2] * 11, price(i)])) for i in range(n)]
    spark.createDataFrame([(x,) for x in lines], "line STRING").write.parquet(f"{path}/housing_lines.parquet")
    return str(path)


def test_impact_of_measurements(spark, data01, tmp_path):
    rows = housing.housing_measure_impact(spark, _areas(spark, tmp_path / "a", 300, lambda i: 3 * i)).orderBy("impact_rank").collect()
    assert [r.impact_rank for r in rows] == list(range(1, 14)) and len({r.r2 for r in rows}) == 1
    assert rows[0].feature == 0 and rows[0].impact > 0.1
    assert {r.impact for r in rows if r.feature > 1} == {0.0}
    real = housing.housing_measure_impact(spark, data01).collect()
    assert len(real) == 13 and all(r.impact == r.r2 - r.r2_shuffled and r.r2 > 0 for r in real)


def test_values_are_exchanged_within_folds(spark):
    rows = spark.createDataFrame([([float(i)], i % 3) for i in range(200)], "features array<double>, fold int")
    mixed = housing.exchanged(rows, 1).collect()
    assert sorted(r.other[0] for r in mixed) == sorted(r.features[0] for r in mixed) == list(map(float, range(200)))
    assert all(r.other[0] % 3 == r.fold for r in mixed) and any(r.other != r.features for r in mixed)


def test_few_or_equal_areas(spark, tmp_path):
    for n in (0, 1, 40):
        data = _areas(spark, tmp_path / f"n{n}", n, lambda i: 5)
        rows = housing.housing_measure_impact(spark, data).collect()
        assert len(rows) == 13 and all(r.r2 is None and r.impact is None and r.impact_rank == r.feature + 1 for r in rows)
        assert all((b == 0).all() for b in _coefficients(spark, data, f"{tmp_path}/o{n}").values())
