"""Network incidents: cardinality of the detail tables, type counts, the
star join and the independence of fault severity and severity type.

Incident ids are unique in ``incidents``; the detail tables may repeat ids,
miss incidents, or name incidents that do not exist.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.io import result_path, write_and_reload, write_table
from tessera.operators.stats import chi2_independence
from tessera.sources.tables import read_table

# Detail table -> its type column.
DETAILS = {"severity_types": "severity_type", "event_types": "event_type", "log_features": "log_feature"}


def cardinality(incidents: DataFrame, detail: DataFrame, table: str, type_col: str) -> DataFrame:
    """One row of counts telling whether ``detail`` is one-to-one with incidents."""
    ids = incidents.select("incident_id").distinct().withColumn("_known", F.lit(True))
    rows = detail.join(ids, "incident_id", "left")
    joined = rows.where(F.col("_known"))
    per_incident = joined.groupBy("incident_id").agg(F.count(F.lit(1)).alias("k"))
    totals = rows.agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct(type_col).alias("n_types"),
                      F.count_if(F.col("_known").isNotNull()).alias("n_joined"),
                      F.count_if(F.col("_known").isNull()).alias("n_orphan"))
    inc = per_incident.agg(F.count(F.lit(1)).alias("n_incidents"), F.count_if(F.col("k") > 1).alias("n_multi"))
    missing = incidents.join(detail.select("incident_id"), "incident_id", "left_anti").agg(
        F.count(F.lit(1)).alias("n_missing"))
    t, i, m = totals.first(), inc.first(), missing.first()
    row = (table, t.n_rows, t.n_types, t.n_joined, i.n_incidents, i.n_multi, t.n_orphan, m.n_missing,
           i.n_multi == 0)
    return incidents.sparkSession.createDataFrame(
        [row], "table_name STRING, n_rows BIGINT, n_types BIGINT, n_joined BIGINT, n_incidents BIGINT, "
               "n_multi BIGINT, n_orphan BIGINT, n_missing BIGINT, one_to_one BOOLEAN")


def incident_cardinality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each detail table is one-to-one or one-to-many with incidents."""
    incidents = read_table(spark, data_dir, "incidents")
    parts = [cardinality(incidents, read_table(spark, data_dir, t), t, c) for t, c in DETAILS.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


INCIDENT_CARDINALITY_PROFILE_SQL = "\nUNION ALL\n".join(f"""SELECT * FROM (
WITH d AS (SELECT d.*, i.incident_id IS NOT NULL AS known FROM {t} d LEFT JOIN incidents i USING (incident_id)),
k AS (SELECT incident_id, count(*) AS k FROM d WHERE known GROUP BY 1)
SELECT '{t}' AS table_name, (SELECT count(*) FROM d) AS n_rows, (SELECT count(DISTINCT {c}) FROM d) AS n_types,
       (SELECT count(*) FROM d WHERE known) AS n_joined, (SELECT count(*) FROM k) AS n_incidents,
       (SELECT count(*) FROM k WHERE k > 1) AS n_multi, (SELECT count(*) FROM d WHERE NOT known) AS n_orphan,
       (SELECT count(*) FROM incidents WHERE incident_id NOT IN (SELECT incident_id FROM {t})) AS n_missing,
       (SELECT count(*) FROM k WHERE k > 1) = 0 AS one_to_one)""" for t, c in DETAILS.items())


def incident_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct incidents per value of each detail type."""
    parts = [read_table(spark, data_dir, t).groupBy(F.col(c).alias("type_value"))
             .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("incident_id").alias("n_incidents"))
             .select(F.lit(t).alias("table_name"), "type_value", "n_rows", "n_incidents")
             for t, c in DETAILS.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


INCIDENT_TYPE_COUNTS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, {c} AS type_value, count(*) AS n_rows, count(DISTINCT incident_id) AS n_incidents
FROM {t} GROUP BY {c}""" for t, c in DETAILS.items())


def incident_star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents joined to severity type, events and log features: one row per combination."""
    inc = read_table(spark, data_dir, "incidents")
    out = (inc.join(read_table(spark, data_dir, "severity_types"), "incident_id")
           .join(read_table(spark, data_dir, "event_types"), "incident_id")
           .join(read_table(spark, data_dir, "log_features"), "incident_id"))
    return out.select("incident_id", "location", "fault_severity", "severity_type", "event_type",
                      "log_feature", "volume")


INCIDENT_STAR_JOIN_SQL = """
SELECT i.incident_id, i.location, i.fault_severity, s.severity_type, e.event_type, l.log_feature, l.volume
FROM incidents i JOIN severity_types s USING (incident_id) JOIN event_types e USING (incident_id)
JOIN log_features l USING (incident_id)
"""


def incident_chi2_independence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square independence of fault severity and severity type over labelled incidents."""
    labelled = read_table(spark, data_dir, "incidents").where(F.col("fault_severity").isNotNull())
    rows = labelled.join(read_table(spark, data_dir, "severity_types"), "incident_id")
    return chi2_independence(rows, "fault_severity", "severity_type")


def incident_profile_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole job: cardinality checks, type counts, star join and independence test, each written."""
    profile = write_and_reload(incident_cardinality_profile(spark, data_dir),
                               result_path(spark, out_dir, "incident_cardinality"))
    write_table(incident_type_counts(spark, data_dir), result_path(spark, out_dir, "incident_type_counts"))
    write_table(incident_star_join(spark, data_dir), result_path(spark, out_dir, "incident_star_join"))
    write_table(incident_chi2_independence(spark, data_dir), result_path(spark, out_dir, "incident_chi2"))
    return profile
