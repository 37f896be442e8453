"""Raw text sources: line files and whole files (one row per file)."""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per text line, in a column named ``line``."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def read_whole_files(spark: SparkSession, path: str, recursive: bool = True) -> DataFrame:
    """One row per file: ``path`` and the whole ``text``, byte for byte.

    Files are dealt to tasks by Spark; each file is one record.  Spark's reader
    passes over files without any bytes, so they are taken from the list of
    files that it keeps on the driver, and have an empty text.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", recursive).load(path)
    listed = [(re.sub(r"^(\w+):///", r"\1:/", unquote(url)),) for url in files.inputFiles()]
    return spark.createDataFrame(listed, "path STRING").join(files.select("path", "content"), "path", "left").select(
        "path", F.coalesce(F.col("content").cast("string"), F.lit("")).alias("text"))
