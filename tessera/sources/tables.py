"""Declared schemas of the input tables and a reader that enforces them.

Every job reads its sources with an explicit schema: nothing is inferred,
and a column of an unexpected type fails at read time instead of deep inside
a plan.  Only the columns a query selects reach the parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


_LINE = _schema(("line", StringType()))

SCHEMAS: dict[str, StructType] = {
    # music listening
    "user_plays": _schema(("user_id", LongType()), ("artist_id", LongType()),
                          ("play_count", LongType())),
    "artist_alias_lines": _LINE,
    "artist_name_lines": _LINE,
    # movie ratings
    "movie_ratings": _schema(("user_id", LongType()), ("movie_id", LongType()),
                             ("rating", DoubleType()), ("rated_at", LongType())),
    # land cover, network traffic, spot visits: raw lines
    "cover_lines": _LINE,
    "connection_lines": _LINE,
    "visit_lines": _LINE,
    # housing areas and state statistics: raw lines of numbers
    "housing_lines": _LINE,
    "state_stat_lines": _LINE,
    # mail: one whole file per row
    "mail_files": _schema(("path", StringType()), ("text", StringType())),
    # network incidents
    "incidents": _schema(("incident_id", LongType()), ("location", StringType()),
                         ("fault_severity", IntegerType())),
    "severity_types": _schema(("incident_id", LongType()), ("severity_type", StringType())),
    "event_types": _schema(("incident_id", LongType()), ("event_type", StringType())),
    "log_features": _schema(("incident_id", LongType()), ("log_feature", StringType()),
                            ("volume", DoubleType())),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
