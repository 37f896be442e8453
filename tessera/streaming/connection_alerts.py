"""Connection records labelled by a saved forest as they arrive, with an alert for each likely attack.

Every micro-batch writes folders of its own, named by its number.  The stream's
checkpoint records which files a batch read, so a batch that runs again after a
stop replaces its own folders: no record is lost or doubled.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import IndexToString
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.operators.io import path_exists, source_tag, write_and_reload, write_table
from tessera.plans.network import indexed_frame, parse_lines
from tessera.plans.network_models import forest
from tessera.session import cut_lineage, output_path
from tessera.sources.tables import SCHEMAS, table_path

NORMAL = "normal."
RECORD = "features ARRAY<DOUBLE>, label STRING, prediction STRING, alert BOOLEAN"


def save_labeller(rows: DataFrame, path: str, seed: int = 42) -> None:
    """Fit the forest to ``rows`` (features, label, label_index) and save it with the names of its labels."""
    model = forest(seed).fit(rows.select(array_to_vector("features").alias("fv"), F.col("label_index").alias("class")))
    # A forest keeps a weight for every label in each node, so there are few.
    names = [r.label for r in rows.select("label_index", "label").distinct().orderBy("label_index").collect()]
    PipelineModel([model, IndexToString(inputCol="prediction", outputCol="name", labels=names)]).write().overwrite().save(path)


def labelled(records: DataFrame, labeller: PipelineModel) -> DataFrame:
    """``records`` (features, label) with the forest's ``prediction``, and ``alert`` where that is not normal traffic."""
    named = labeller.transform(records.select("features", "label", array_to_vector("features").alias("fv")))
    return named.select("features", "label", F.col("name").alias("prediction"), (F.col("name") != NORMAL).alias("alert"))


def start_alerts(spark: SparkSession, source_path: str, forest_path: str, folder: str, max_files_per_trigger: int | None = None,
                 available_now: bool = True) -> StreamingQuery:
    """Start labelling the lines of parquet files under ``source_path``; records, alerts and rejected lines go to ``folder``."""
    labeller = PipelineModel.load(forest_path)

    def write_batch(lines: DataFrame, batch: int) -> None:
        parsed = parse_lines(lines)
        write_table(parsed.where("reason IS NOT NULL").select("line", "reason"), f"{folder}/rejected/batch={batch}")
        records = write_and_reload(labelled(parsed.where("reason IS NULL"), labeller), f"{folder}/records/batch={batch}")
        write_table(records.where("alert"), f"{folder}/alerts/batch={batch}")

    reader = spark.readStream.schema(SCHEMAS["connection_lines"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = reader.parquet(source_path).writeStream.option("checkpointLocation", f"{folder}/_checkpoint").foreachBatch(write_batch)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def connection_stream_alert_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, forest_path: str | None = None,
                                seed: int = 42) -> DataFrame:
    """Whole job: label all connection lines as a stream and return every valid record once the stream has caught up.

    ``forest_path`` names a forest written by ``save_labeller``.  Without it,
    one is fitted to the records of even duration before the stream first
    starts; later runs go on with that forest.
    """
    source = table_path(data_dir, "connection_lines[.]parquet").removesuffix(".parquet")
    folder = out_dir.rstrip("/") if out_dir else output_path(spark, "connection_alerts", source_tag(source))
    if forest_path is None:
        forest_path = f"{folder}/forest"
        if not path_exists(spark, f"{folder}/_checkpoint"):
            training = indexed_frame(spark, data_dir).where((F.col("label_index") >= 0) & (F.col("features")[0] % 2 == 0))
            save_labeller(cut_lineage(training), forest_path, seed)
    start_alerts(spark, source, forest_path, folder).awaitTermination()
    return spark.read.schema(RECORD).parquet(f"{folder}/records").select("features", "label", "prediction", "alert")
