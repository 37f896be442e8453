"""Fault severity of incidents, learned from their details.

Every detail of an incident is one value in a long table, so a new source or a
new kind of event needs no new column.  The table becomes one sparse vector per
incident, with a position for each feature that labelled incidents have.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.io import result_path, write_and_reload, write_table
from tessera.operators.ranking import with_row_number
from tessera.operators.sampling import weighted_part
from tessera.session import cut_lineage
from tessera.sources.tables import read_table

SEVERITIES = (0, 1, 2)


def incident_feature_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """One value per incident, source and feature.

    A location, severity type or event type counts 1.0 however often it is
    repeated; a log feature has its summed volume, 0.0 if none is known.
    Details of unknown incidents are left out.
    """
    incidents = read_table(spark, data_dir, "incidents")

    def known(table: str) -> DataFrame:
        return read_table(spark, data_dir, table).join(incidents, "incident_id", "left_semi")

    out = incidents.select("incident_id", F.lit("location").alias("source"), F.col("location").alias("feature"))
    for table, column in (("severity_types", "severity_type"), ("event_types", "event_type")):
        out = out.unionByName(known(table).select("incident_id", F.lit(column).alias("source"), F.col(column).alias("feature")).distinct())
    volumes = known("log_features").groupBy("incident_id", F.lit("log_feature").alias("source"), F.col("log_feature").alias("feature")).agg(
        F.coalesce(F.sum("volume"), F.lit(0.0)).alias("value"))
    return out.withColumn("value", F.lit(1.0)).unionByName(volumes)


INCIDENT_FEATURE_VALUES_SQL = """
SELECT incident_id, 'location' AS source, location AS feature, CAST(1 AS DOUBLE) AS value FROM incidents
UNION ALL SELECT DISTINCT incident_id, 'severity_type', severity_type, 1 FROM severity_types SEMI JOIN incidents USING (incident_id)
UNION ALL SELECT DISTINCT incident_id, 'event_type', event_type, 1 FROM event_types SEMI JOIN incidents USING (incident_id)
UNION ALL SELECT incident_id, 'log_feature', log_feature, coalesce(sum(volume), 0)
FROM log_features SEMI JOIN incidents USING (incident_id) GROUP BY incident_id, log_feature
"""


def feature_index(values: DataFrame) -> DataFrame:
    """A position from 0 for every (source, feature) that occurs."""
    numbered = with_row_number(values.select("source", "feature").distinct(), [F.col("source"), F.col("feature")])
    return numbered.select("source", "feature", (F.col("row_no") - 1).cast("int").alias("position"))


def sparse_vectors(incidents: DataFrame, values: DataFrame, index: DataFrame) -> DataFrame:
    """``incidents`` with a sparse vector ``features``; features without a position are left out.

    Values are taken by their logarithm, as volumes run over many magnitudes.
    """
    size = index.count()
    # Spark has no built-in function that makes a sparse vector; this runs once per incident.
    vector = F.udf(lambda found: Vectors.sparse(size, [(x.position, x.value) for x in found or ()]), VectorUDT())
    scaled = (F.signum("value") * F.log1p(F.abs("value"))).alias("value")
    found = values.join(index, ["source", "feature"]).groupBy("incident_id").agg(
        F.array_sort(F.collect_list(F.struct("position", scaled))).alias("found"))
    return incidents.join(found, "incident_id", "left").withColumn("features", vector("found")).drop("found")


class SeverityModel:
    """Multinomial logistic regression; the shares of the severities where fewer than two were seen."""

    def __init__(self, rows: DataFrame, reg: float):
        counts = {r.fault_severity: r["count"] for r in rows.groupBy("fault_severity").count().collect()}
        total = sum(counts.values())
        self.shares = [counts.get(s, 0) / total if total else 1 / len(SEVERITIES) for s in SEVERITIES]
        self.fitted = None
        if len(counts) > 1:
            self.fitted = LogisticRegression(labelCol="fault_severity", family="multinomial", regParam=reg, maxIter=200).fit(rows)

    def probabilities(self, rows: DataFrame) -> DataFrame:
        """``rows`` with an array ``p`` of the probability of each severity."""
        if self.fitted is None:
            return rows.withColumn("p", F.array(*map(F.lit, self.shares)))
        # A severity above all that were seen has no entry of its own.
        padded = F.concat(vector_to_array("probability"), F.array_repeat(F.lit(0.0), len(SEVERITIES)))
        scored = self.fitted.transform(rows).withColumn("p", F.slice(padded, 1, len(SEVERITIES)))
        return scored.drop("rawPrediction", "probability", "prediction")

    def save(self, path: str) -> None:
        if self.fitted is not None:
            self.fitted.write().overwrite().save(path)


def log_loss(p: Column, severity: Column) -> Column:
    """Mean of -ln of the probability given to the true severity."""
    return F.avg(-F.log(F.greatest(F.get(p, severity), F.lit(1e-15))))


def incident_severity_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = 42,
                          reg: float = 0.05) -> DataFrame:
    """Whole job: severity probabilities of every unlabelled incident, from a model of the labelled ones.

    A fifth of the labelled incidents is held out to compare the model's log
    loss with that of the severities' shares; then all are used.  Details that
    no labelled incident has say nothing about a severity and are ignored.
    """
    values = write_and_reload(incident_feature_values(spark, data_dir), result_path(spark, out_dir, "incident_feature_values"))
    severity = F.col("fault_severity")
    incidents = read_table(spark, data_dir, "incidents").where(severity.isNull() | severity.isin(*SEVERITIES)).select(
        "incident_id", "fault_severity")
    labelled = incidents.where(severity.isNotNull())
    index = write_and_reload(feature_index(values.join(labelled, "incident_id", "left_semi")),
                             result_path(spark, out_dir, "severity_feature_index"))
    rows = cut_lineage(sparse_vectors(incidents, values, index))
    known = rows.where(severity.isNotNull())

    draw = F.pmod(F.xxhash64(F.lit(seed), F.col("incident_id")), F.lit(1 << 20)) / float(1 << 20)
    parts = known.withColumn("part", weighted_part(draw, [0.8, 0.2], ["fit", "held"]))
    trial = SeverityModel(parts.where("part = 'fit'"), reg)
    losses = trial.probabilities(parts.where("part = 'held'")).agg(
        F.count("*").alias("n"), log_loss(F.col("p"), severity).alias("model_log_loss"),
        log_loss(F.array(*map(F.lit, trial.shares)), severity).alias("shares_log_loss"))
    write_table(losses, result_path(spark, out_dir, "severity_held_out"))

    model = SeverityModel(known, reg)
    model.save(result_path(spark, out_dir, "severity_model"))
    p = F.col("p")
    # The position of the largest probability; of equal ones the first.
    best = (F.array_position(p, F.array_max(p)) - 1).cast("int")
    scored = model.probabilities(rows.where(severity.isNull())).select(
        "incident_id", *[p[s].alias(f"p{s}") for s in SEVERITIES], best.alias("severity"))
    return write_and_reload(scored, result_path(spark, out_dir, "incident_severity"))
