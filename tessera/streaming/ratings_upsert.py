"""Keep the current-ratings table up to date from a stream of rating events.

Every micro-batch is merged as a delivery of its own.  The stream's checkpoint
records which files each batch read; a batch that is run again after a stop has
the same number and the same files, and merging it again changes nothing.  So a
restart neither loses an event nor counts one twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tessera.operators.io import source_tag
from tessera.plans.rating_merge import current_table, merge_delivery
from tessera.session import output_path
from tessera.sources.tables import SCHEMAS, table_path


def start_merge(spark: SparkSession, source_path: str, folder: str, max_files_per_trigger: int | None = None,
                available_now: bool = True) -> StreamingQuery:
    """Start merging the events of parquet files under ``source_path`` into the table of ``folder``."""
    reader = spark.readStream.schema(SCHEMAS["movie_ratings"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = reader.parquet(source_path).writeStream.option("checkpointLocation", f"{folder}/_checkpoint").foreachBatch(
        lambda events, batch: merge_delivery(events, batch, folder))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def movie_ratings_stream_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the rating events into the current-ratings table and return the table when caught up."""
    # A stream reads folders and patterns only; the pattern also names a table that is a single file.
    source = table_path(data_dir, "movie_ratings[.]parquet").removesuffix(".parquet")
    # One checkpoint per source: a stream's progress belongs to the files it reads.
    folder = out_dir.rstrip("/") if out_dir else output_path(spark, "ratings_stream", source_tag(source))
    start_merge(spark, source, folder).awaitTermination()
    return current_table(spark, folder)
