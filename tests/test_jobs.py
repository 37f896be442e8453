import os
import tempfile

from tessera import jobs
from tessera.plans import incidents
from tests.conftest import sf_dir


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_incident_job_writes_each_table_and_replaces_on_rerun(spark):
    data = sf_dir("sf0.001")
    out = tempfile.mkdtemp(prefix="job-")
    for _ in range(2):
        profile = incidents.incident_profile_job(spark, data, out)
        assert _rows(profile) == _rows(incidents.incident_cardinality_profile(spark, data))
        star = spark.read.parquet(os.path.join(out, "incident_star_join"))
        assert _rows(star) == _rows(incidents.incident_star_join(spark, data))
    assert sorted(os.listdir(out)) == ["incident_cardinality", "incident_chi2", "incident_star_join",
                                       "incident_type_counts"]


def test_cli_runs_a_job(spark):
    out = tempfile.mkdtemp(prefix="cli-")
    assert jobs.main(["incident_profile", "--data", sf_dir("sf0.001"), "--out", out]) == 0
    assert "incident_type_counts" in os.listdir(out)


def test_cli_stops_on_missing_table(spark, capsys):
    empty = tempfile.mkdtemp(prefix="cli-empty-")
    out = tempfile.mkdtemp(prefix="cli-")
    assert jobs.main(["spot_itemset", "--data", empty, "--out", out]) == 2
    assert "visit_lines" in capsys.readouterr().err
    assert os.listdir(out) == []
