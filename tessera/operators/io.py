"""Writing results: tables that replace earlier runs and quarantined rows.

Writes use overwrite mode on stable paths, so a rerun after a stop replaces
what an earlier attempt left and never appends to it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from tessera.session import output_path


def write_table(df: DataFrame, path: str) -> str:
    df.write.mode("overwrite").parquet(path)
    return path


def write_and_reload(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as parquet and return the written table (a lineage cut)."""
    write_table(df, path)
    return df.sparkSession.read.parquet(path)


def write_text_files(texts: DataFrame, folder: str) -> DataFrame:
    """Write every row (path, text) as a file of its own; return the rows (path, file) that say which is which.

    A file holds the text's bytes and nothing else.  Its name is a digest of
    the path, so a task that runs again writes the same file again.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target, root = FileSystem.from_uri(folder)
        for batch in batches:
            names = []
            for path, text in zip(*batch.columns):
                digest = hashlib.sha256(path.as_py().encode()).hexdigest()
                names.append(f"{digest[:2]}/{digest}.txt")
                target.create_dir(f"{root}/{digest[:2]}")
                with target.open_output_stream(f"{root}/{names[-1]}") as out:
                    out.write((text.as_py() or "").encode())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string())], ["path", "file"])

    return texts.select("path", "text").mapInArrow(write, "path string, file string")


def quarantine(rejected: DataFrame, spark: SparkSession, name: str, out_dir: str | None = None) -> str:
    """Keep rejected rows, with their reason, apart from the good ones."""
    path = f"{out_dir.rstrip('/')}/rejected/{name}" if out_dir else output_path(spark, "rejected", name)
    return write_table(rejected, path)


def result_path(spark: SparkSession, out_dir: str | None, *parts: str) -> str:
    if out_dir:
        return "/".join([out_dir.rstrip("/")] + list(parts))
    return output_path(spark, *parts)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, on any file system that Spark can read."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def source_tag(path: str) -> str:
    """A short name for the source at ``path``, to keep apart what each source brought."""
    return hashlib.sha1(path.encode()).hexdigest()[:12]
