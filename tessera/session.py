"""Session defaults and the shared work folder.

Outputs of jobs (tables, saved models, quarantined rows) and lineage cuts go
under the folder the cluster names in ``spark.checkpoint.dir``.  That setting
is read from the session; only in local mode, when it is unset, is a fresh
folder created for the run.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_CONF = "spark.tessera.output.dir"

# Settings a job on this library expects.  AQE re-plans joins at run time:
# a side whose measured size is under spark.sql.autoBroadcastJoinThreshold is
# broadcast, anything larger stays a sort-merge join, and skewed partitions
# of a hot key are split.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Target size of a shuffle partition after AQE coalescing.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "tessera",
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Return a session with the library's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir`` (or a folder set on the context).  When
    neither is set and the master is local, a new folder is made for this run;
    on a cluster an unset folder is an error, since a machine-local folder is
    not visible to the executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if not conf:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        conf = tempfile.mkdtemp(prefix="tessera-ckpt-")
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir() or conf


def output_root(spark: SparkSession) -> str:
    """Root folder for job outputs: ``spark.tessera.output.dir`` or one under the checkpoint folder."""
    root = spark.conf.get(OUTPUT_CONF, None)
    if root:
        return root.rstrip("/")
    base = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    return base.rstrip("/") + "/tessera-output"


def output_path(spark: SparkSession, *parts: str) -> str:
    """A stable path under the output root; writes there overwrite earlier runs."""
    return "/".join([output_root(spark)] + [p.strip("/") for p in parts])


def new_output_path(spark: SparkSession, name: str) -> str:
    """A path under the output root that no other run uses."""
    return output_path(spark, name, uuid.uuid4().hex[:12])


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return the reloaded frame.

    A reliable checkpoint survives the loss of executors, unlike a local
    checkpoint or a cache, and keeps later plans short.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
