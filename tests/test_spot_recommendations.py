from tessera.plans import spot_recommendations
from tests.conftest import assert_same_rows


def test_matches_sql(spark, data01, odd, tmp_path):
    for d in (data01, odd):
        assert_same_rows(spot_recommendations.spot_recommendation_job(spark, d, str(tmp_path)),
                         spot_recommendations.SPOT_RECOMMENDATIONS_SQL, d)


def test_lift_and_reason(spark, tmp_path):
    # Made-up logs: HS1 goes with HS2 and HS3; HS4 stands alone; one user has seen everything.
    lines = ["0000000001,HS1", "0000000002;HS1;HS2", "0000000003|HS1|HS3|HS2", "0000000004,HS4", "0000000004,HS4", "", "0000000005"]
    spark.createDataFrame([(x,) for x in lines], "line STRING").write.parquet(f"{tmp_path}/visit_lines.parquet")
    rows = spot_recommendations.spot_recommendation_job(spark, str(tmp_path), f"{tmp_path}/out")
    assert sorted(map(tuple, rows.collect())) == [
        ("0000000001", 1, "HS2", "HS1", 2.333333), ("0000000001", 2, "HS3", "HS1", 2.333333), ("0000000002", 1, "HS3", "HS2", 3.5)]
    assert spark.read.parquet(f"{tmp_path}/out/spot_pairs").count() == 3
