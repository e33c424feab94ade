"""Fixed-schema readers.

Tables are stored one Parquet dataset per name under a root folder
(``<root>/<name>.parquet``).  Reading with an explicit schema means nothing is
inferred, and a projection or filter placed on the result reaches the scan
(column pruning and pushed filters).
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.schema import COVERAGE_START, FEED_KEYS, FEEDS, LOGIN_SESSION, TABLES, VISIT_EXPORT
from clinicflow.sources.exports import by_header, read_lines


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One clinic table in its fixed layout."""
    return spark.read.schema(TABLES[name].schema).parquet(table_path(root, name))


def read_feed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A request feed or log as delivered, redeliveries included."""
    return spark.read.schema(FEEDS[name]).parquet(table_path(root, name))


def read_coverage_starts(spark: SparkSession, root: str) -> DataFrame:
    """The first valid day of each insurance card."""
    return spark.read.schema(COVERAGE_START).parquet(table_path(root, "coverage_start"))


def read_visit_exports(spark: SparkSession, root: str) -> DataFrame:
    """The lines of the text files in which branch offices export visits."""
    return spark.read.schema(VISIT_EXPORT).parquet(table_path(root, "visit_export"))


def read_login_sessions(spark: SparkSession, root: str) -> DataFrame:
    """When staff accounts were logged in, and from where."""
    return spark.read.schema(LOGIN_SESSION).parquet(table_path(root, "login_session"))


def distinct_feed(feed: DataFrame, name: str) -> DataFrame:
    """Collapse redeliveries: rows equal in the feed's event column are copies, keep one."""
    return feed.dropDuplicates([FEED_KEYS[name]])


@dataclass(frozen=True)
class ClinicTables:
    """The nine clinic tables as DataFrames; operators return new bundles instead of mutating."""

    patient: DataFrame
    doctor: DataFrame
    insurer: DataFrame
    coverage: DataFrame
    appointment: DataFrame
    price_list: DataFrame
    appointment_procedure: DataFrame
    invoice: DataFrame
    invoice_item: DataFrame

    def with_tables(self, **tables: DataFrame) -> "ClinicTables":
        return replace(self, **tables)

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in TABLES}


def read_clinic(spark: SparkSession, root: str) -> ClinicTables:
    return ClinicTables(**{name: read_table(spark, root, name) for name in TABLES})


def coerce_to_layout(rows: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """Cast text columns to a table's fixed layout; returns ``(typed, rejected)``.

    Every column of the layout is cast with ``try_cast``: a value that is
    present but does not parse (a malformed date, timestamp, number or an
    overflowing amount) rejects its row, which is returned with the names of
    the failing columns in ``bad_columns``.  A missing column is added as
    nulls, so defaults can be applied afterwards.
    """
    spec = TABLES[name]
    cols, failures = [], []
    for f in spec.schema.fields:
        if f.name in rows.columns:
            raw = F.col(f.name)
            value = raw.try_cast(f.dataType)
            failures.append(F.when(raw.isNotNull() & value.isNull(), F.lit(f.name)))
        else:
            value = F.lit(None).cast(f.dataType)
        cols.append(value.alias(f.name))
    checked = rows.select(*cols, F.array_compact(F.array(*failures)).alias("bad_columns")) if failures else \
        rows.select(*cols, F.array().cast("array<string>").alias("bad_columns"))
    typed = checked.where(F.size("bad_columns") == 0).drop("bad_columns")
    rejected = checked.where(F.size("bad_columns") > 0)
    return typed, rejected


def read_text_export(spark: SparkSession, path: str, name: str, fmt: str = "csv") -> tuple[DataFrame, DataFrame]:
    """Read CSV or JSON exports of a clinic table as text and coerce them to the fixed layout.

    CSV columns are found by each file's own header.  A line that can't be split like its header
    is rejected with ``line`` as its failing column.
    """
    if fmt == "csv":
        rows = by_header(read_lines(spark, path), TABLES[name].columns)
        typed, rejected = coerce_to_layout(rows.where("not broken"), name)
        broken = spark.createDataFrame([], rejected.schema).unionByName(
            rows.where("broken").select(F.array(F.lit("line")).alias("bad_columns")), allowMissingColumns=True)
        return typed, rejected.unionByName(broken)
    rows = spark.read.json(path)
    return coerce_to_layout(rows.select(*[F.col(c).cast("string").alias(c) for c in rows.columns]), name)
