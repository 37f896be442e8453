import math

from tessera.plans import network, states
from tests.conftest import assert_same_rows


def test_matches_sql(spark, data01, odd, tmp_path):
    for d in (data01, odd):
        assert_same_rows(states.state_correlation_job(spark, d, str(tmp_path)), states.STATE_CORRELATIONS_SQL, d)


def _lines(spark, path, table, lines):
    spark.createDataFrame([(x,) for x in lines], "line STRING").write.parquet(f"{path}/{table}.parquet")
    return str(path)


def test_signs_marks_and_rejects(spark, tmp_path):
    # Made-up lines: the second measure falls by one as the first rises by one; the rest never changes.
    good = [f" {k}% $-{k + 1},000(e)\t" + " ".join("5.5*" for _ in range(7)) for k in range(4)]
    bad = ["", "poverty infant", "1 2 3 4 5 6 7 8 n/a", "1 2 3 4 5 6 7 8 1-2", "1 2 3 4 5 6 7 8 .5", "1 2 3 4 5 6 7 8"]
    data = _lines(spark, tmp_path / "in", "state_stat_lines", good + bad)
    rows = {(r.i, r.j): r for r in states.state_correlation_job(spark, data, str(tmp_path / "out")).collect()}
    assert len(rows) == 81 and {r.n for r in rows.values()} == {4}
    assert math.isclose(rows[1, 2].r, -1) and math.isclose(rows[2, 1].r, -1)
    assert all(r.r == 1 if i == j else math.isnan(r.r) for (i, j), r in rows.items() if max(i, j) > 2)
    assert spark.read.parquet(f"{tmp_path}/out/rejected/state_stat_lines").count() == len(bad)


def test_correlations_of_no_or_one_row(spark, tmp_path):
    for n in (0, 1):
        data = _lines(spark, tmp_path / f"s{n}", "state_stat_lines", ["1 2 3 4 5 6 7 8 9"] * n)
        rows = states.state_correlation_job(spark, data, f"{tmp_path}/out{n}").collect()
        assert len(rows) == 81 and all(r.n == n and (r.r == 1 if r.i == r.j else math.isnan(r.r)) for r in rows)
        record = ",".join(["0", "tcp", "http", "SF", *["1"] * 37, "normal."])
        data = _lines(spark, tmp_path / f"c{n}", "connection_lines", [record] * n)
        assert network.connection_corr_matrix(spark, data).where("i = j and r = 1.0").count() == 38
        assert network.connection_corr_pairs_ranked(spark, data).count() == 703
        assert network.connection_column_stats(spark, data).count() == 38 * n
