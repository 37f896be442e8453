"""Connection records that are unlike the others, found without labels.

Records are grouped by k-means on scaled features; the few that lie furthest
from the mean of their group are marked.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.io import result_path, write_and_reload
from tessera.operators.ranking import running_totals
from tessera.plans.network import parse_connection_lines
from tessera.session import cut_lineage

GROUPS = 8
USUAL_SHARE = "0.999"


def share_bound(df: DataFrame, col: str, share: str) -> float | None:
    """The smallest value that at least ``share`` of the rows do not exceed; exact, and null without rows.

    Equal values are counted first and their counts summed up in order over
    many tasks.
    """
    part = Fraction(share)
    counts = df.groupBy(col).agg(F.count("*").alias("_n"))
    total = df.count()
    reached = running_totals(counts, [F.col(col)], {"_up_to": F.col("_n")})
    return reached.where(F.col("_up_to") * part.denominator >= F.lit(total * part.numerator)).agg(F.min(col)).first()[0]


def grouped(rows: DataFrame, groups: int, seed: int, model_path: str) -> DataFrame:
    """``rows`` with the number of their k-means group and the distance of their scaled ``features`` from its mean.

    Each feature is scaled to mean 0 and sample deviation 1; a constant one is
    0.  The scaler and the groups are saved under ``model_path``.
    """
    vectors = rows.withColumn("_raw", array_to_vector("features"))
    scaler = StandardScaler(inputCol="_raw", outputCol="_z", withMean=True, withStd=True).fit(vectors)
    scaled = cut_lineage(scaler.transform(vectors).drop("_raw"))
    # The block solver fails on fewer different rows than groups.
    model = KMeans(featuresCol="_z", predictionCol="cluster", k=groups, seed=seed, solver="row").fit(scaled)
    for part, name in ((scaler, "scaler"), (model, "groups")):
        part.write().overwrite().save(f"{model_path}/{name}")
    placed = model.transform(scaled)
    # K-means stops before its centres are the exact means, so they are taken once more.
    means = placed.groupBy("cluster").agg(Summarizer.mean(F.col("_z")).alias("mean"), F.count("*").alias("n")).select(
        "cluster", "n", vector_to_array("mean").alias("mean"))
    means = write_and_reload(means, f"{model_path}/means")
    steps = F.zip_with(vector_to_array("_z"), "mean", lambda x, m: (x - m) * (x - m))
    distance = F.sqrt(F.aggregate(steps, F.lit(0.0), lambda total, x: total + x))
    # One row per group, so the means are always small enough to broadcast.
    return placed.join(F.broadcast(means.drop("n")), "cluster").select(*rows.columns, "cluster", distance.alias("distance"))


def connection_anomaly_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = 42,
                           groups: int = GROUPS) -> DataFrame:
    """Whole job: every connection record with its group, its distance from the group's mean, and a mark on the furthest.

    At least 99.9 % of the records are unmarked.
    """
    rows = parse_connection_lines(spark, data_dir, out_dir)
    path = result_path(spark, out_dir, "connection_anomalies")
    if rows.isEmpty():
        return write_and_reload(rows.select("*", F.lit(0).alias("cluster"), F.lit(0.0).alias("distance"), F.lit(False).alias("anomaly")), path)
    found = cut_lineage(grouped(rows, groups, seed, result_path(spark, out_dir, "connection_groups")))
    bound = share_bound(found, "distance", USUAL_SHARE)
    return write_and_reload(found.withColumn("anomaly", F.col("distance") > bound), path)
