"""Reader of the text tables: documents, pages, benchmark, labels, conversations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.sources.tables import table_path


def read_text_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``name`` from ``data_dir`` with all its columns; a plan reads only those it selects."""
    return spark.read.parquet(table_path(data_dir, name))
