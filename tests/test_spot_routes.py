from tessera.plans import spot_routes
from tests.conftest import assert_same_rows


def test_matches_sql(spark, data01, odd, tmp_path):
    for d in (data01, odd):
        assert_same_rows(spot_routes.spot_route_job(spark, d, str(tmp_path)), spot_routes.SPOT_ROUTES_SQL, d)


def test_long_loops_and_stays(spark, tmp_path):
    # Made-up logs: two share a route of seven visits that passes B twice; staying at a spot is one visit.
    lines = ["1,A,B,C,B,D,E,F", "2;A;A;B; C ;B;D;E;F;F", "3,C,B", "", "4"]
    spark.createDataFrame([(x,) for x in lines], "line STRING").write.parquet(f"{tmp_path}/visit_lines.parquet")
    rows = {"".join(r.route): (r.n_lines, round(r.next_share, 3))
            for r in spot_routes.spot_route_job(spark, str(tmp_path), f"{tmp_path}/out").collect()}
    whole = "ABCBDEF"
    assert set(rows) == {whole[i:j] for i in range(7) for j in range(i + 2, 8)}
    assert rows[whole] == (2, 1.0) and rows["CB"] == (3, 1.0) and rows["BD"] == (2, 0.667)
