from pyspark.ml import PipelineModel

from tessera.plans.network import parse_lines, parsed_frame
from tessera.sources.tables import read_table
from tessera.streaming import connection_alerts


def test_stops_and_batches_change_nothing(spark, odd, tmp_path):
    whole = connection_alerts.connection_stream_alert_job(spark, odd, f"{tmp_path}/whole")
    labeller = PipelineModel.load(f"{tmp_path}/whole/forest")
    want = sorted(connection_alerts.labelled(parsed_frame(spark, odd), labeller).collect(), key=str)
    assert sorted(whole.collect(), key=str) == want
    lines = read_table(spark, odd, "connection_lines")
    # The same lines in five files: three arrive first, two after the stream has stopped; the last batch runs twice.
    source, folder = f"{tmp_path}/arriving", f"{tmp_path}/parts"
    for part in lines.randomSplit([3.0, 2.0], 1):
        part.repartition(3).write.mode("append").parquet(source)
        connection_alerts.start_alerts(spark, source, f"{tmp_path}/whole/forest", folder, max_files_per_trigger=1).awaitTermination()
    last = max((tmp_path / "parts/_checkpoint/commits").glob("[0-9]*"), key=lambda p: int(p.name))
    last.unlink()
    last.with_name(f".{last.name}.crc").unlink()
    connection_alerts.start_alerts(spark, source, f"{tmp_path}/whole/forest", folder, max_files_per_trigger=1).awaitTermination()
    rows = spark.read.parquet(f"{folder}/records").drop("batch").collect()
    assert sorted(rows, key=str) == want
    assert sorted(spark.read.parquet(f"{folder}/alerts").drop("batch").collect(), key=str) == [r for r in want if r.alert]
    assert spark.read.parquet(f"{folder}/rejected").count() == parse_lines(lines).where("reason IS NOT NULL").count() > 0
