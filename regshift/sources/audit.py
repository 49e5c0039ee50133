"""The audit of people left out of the target: one table that every job appends to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regshift.session import output_root

AUDIT_SCHEMA = "rut string, fecha_ini date, fecha_fin date, role bigint, reason string"


def audit_path(spark: SparkSession) -> str:
    return f"{output_root(spark)}/rejected-users-audit"


def from_legacy(users: DataFrame, reason: str) -> DataFrame:
    """Legacy user rows as audit rows."""
    return users.select("rut", "fecha_ini", "fecha_fin", F.col("id_tipo_us").alias("role"), F.lit(reason).alias("reason"))


def from_target(removed: DataFrame) -> DataFrame:
    """Removed target users, with their ``reason``, as audit rows."""
    return removed.select(F.col("rut").cast("string").alias("rut"), F.col("fechainicio").alias("fecha_ini"),
                          F.col("fechatermino").alias("fecha_fin"), F.col("idtipousuario").alias("role"), "reason")


def append_audit(rows: DataFrame) -> None:
    """Add audit rows to the table under the session's output folder; earlier rows stay."""
    rows.write.mode("append").parquet(audit_path(rows.sparkSession))


def read_audit(spark: SparkSession) -> DataFrame:
    return spark.read.schema(AUDIT_SCHEMA).parquet(audit_path(spark))
