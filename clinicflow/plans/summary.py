"""The stored monthly billing summary.

A refresh writes the whole summary to a new version folder and only then
adds the version's name to a small version log; readers take the latest
logged version.  Readers therefore see either the previous summary or the
new one, never a mix, and keep seeing old numbers until a refresh finishes.

A program that refreshes again and again removes the versions that it wrote itself,
but for the last few, which readers may still hold.  Versions of other
programs are left alone; :func:`expired_versions` lists what may be removed.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.operators.reports import monthly_billing
from clinicflow.sources.tables import ClinicTables

SUMMARY_SCHEMA = ("insurer_id bigint, insurer string, month date, billed_appointments bigint, "
                  "billed_total decimal(18,2)")


KEPT_VERSIONS = 3
"""Versions that stay readable: the current one and those a slow reader may still hold."""

_written: dict[str, list[str]] = {}
"""Versions that this program wrote and has not removed, by store."""


def _log_path(store: str, version: str = "*") -> str:
    return f"{store}/_versions/{version}"


def _versions(spark: SparkSession, store: str) -> list[str]:
    """All logged versions, the current one first."""
    try:
        log = spark.read.schema("version string, written_at bigint").parquet(_log_path(store))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return [r.version for r in log.orderBy(F.col("written_at").desc(), F.col("version").desc()).collect()]


def current_version(spark: SparkSession, store: str) -> str | None:
    return next(iter(_versions(spark, store)), None)


def expired_versions(spark: SparkSession, store: str) -> list[str]:
    """Versions that no reader needs any more, whoever wrote them."""
    return _versions(spark, store)[KEPT_VERSIONS:]


def _remove(spark: SparkSession, path: str) -> None:
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


def read_summary(spark: SparkSession, store: str) -> DataFrame:
    version = current_version(spark, store)
    if version is None:
        return spark.createDataFrame([], SUMMARY_SCHEMA)
    return spark.read.schema(SUMMARY_SCHEMA).parquet(f"{store}/{version}")


def write_summary(spark: SparkSession, summary: DataFrame, store: str) -> str:
    """Write ``summary`` as a new version of ``store`` and make it current."""
    version = f"v-{time.time_ns()}-{uuid.uuid4().hex[:8]}"
    summary.select(*[c.split()[0] for c in SUMMARY_SCHEMA.split(", ")]).write.parquet(f"{store}/{version}")
    (spark.createDataFrame([(version, time.time_ns())], "version string, written_at bigint")
     .coalesce(1).write.parquet(_log_path(store, version)))
    written = _written.setdefault(store, [])
    written.append(version)
    while len(written) > KEPT_VERSIONS:
        old = written.pop(0)
        _remove(spark, _log_path(store, old))
        _remove(spark, f"{store}/{old}")
    return version


def refresh_summary(spark: SparkSession, t: ClinicTables, store: str) -> DataFrame:
    """Rebuild the summary from ``t`` in full, store it, and return the stored rows read back."""
    write_summary(spark, monthly_billing(t), store)
    return read_summary(spark, store)
