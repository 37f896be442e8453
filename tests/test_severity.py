import math

from tessera.plans import severity
from tests.conftest import assert_same_rows


def test_feature_values_match_sql(spark, data01, odd):
    for d in (data01, odd):
        assert_same_rows(severity.incident_feature_values(spark, d), severity.INCIDENT_FEATURE_VALUES_SQL, d)


def test_severities_of_unlabelled_incidents(spark, data01, tmp_path):
    rows = severity.incident_severity_job(spark, data01, str(tmp_path)).collect()
    unlabelled = {r.incident_id for r in spark.read.parquet(f"{data01}/incidents.parquet").where("fault_severity is null").collect()}
    assert {r.incident_id for r in rows} == unlabelled and len(rows) == len(unlabelled)
    for r in rows:
        p = [r.p0, r.p1, r.p2]
        assert math.isclose(sum(p), 1) and min(p) >= 0 and r.severity == p.index(max(p))
    held = spark.read.parquet(f"{tmp_path}/severity_held_out").first()
    assert held.n > 0 and held.model_log_loss < held.shares_log_loss
    assert (tmp_path / "severity_model").is_dir()


def _tables(spark, path, incidents, events=()):
    # Made-up incidents.
    for name, rows, schema in (("incidents", incidents, "incident_id long, location string, fault_severity int"),
                               ("severity_types", [], "incident_id long, severity_type string"),
                               ("event_types", events, "incident_id long, event_type string"),
                               ("log_features", [], "incident_id long, log_feature string, volume double")):
        spark.createDataFrame(list(rows), schema).write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_few_severities_and_unseen_details(spark, tmp_path):
    one = _tables(spark, tmp_path / "one", [(i, "here", 2) for i in range(5)] + [(9, "there", None), (8, "here", 7)], [(9, "new")])
    assert list(map(tuple, severity.incident_severity_job(spark, one, f"{tmp_path}/o1").collect())) == [(9, 0.0, 0.0, 1.0, 2)]
    none = _tables(spark, tmp_path / "none", [(9, "there", None)])
    assert severity.incident_severity_job(spark, none, f"{tmp_path}/o2").first().severity == 0
    two = _tables(spark, tmp_path / "two", [(i, f"place {i % 2}", i % 2) for i in range(60)] + [(90, "place 1", None), (91, "nowhere", None)])
    got = {r.incident_id: r for r in severity.incident_severity_job(spark, two, f"{tmp_path}/o3").collect()}
    assert got[90].severity == 1 and got[90].p2 == 0 and abs(got[91].p0 - 0.5) < 0.01
    empty = _tables(spark, tmp_path / "empty", [])
    assert severity.incident_severity_job(spark, empty, f"{tmp_path}/o4").count() == 0
