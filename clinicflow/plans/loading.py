"""Validated load of the nine raw clinic tables.

Rules are judged on the raw tables in one pass (``validate_clinic_tables``);
a row whose table and key text appear among the violations is quarantined
with its rules, all other rows are written in the fixed layout with money
narrowed to decimal(10,2).  Invoice totals are then recomputed over the
loaded invoices and items and the monthly summary is refreshed from the
loaded tables.  The output is a function of the input alone, so a rerun
writes the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.functions.keys import row_key
from clinicflow.operators.quality import validate_clinic_tables
from clinicflow.operators.reports import recompute_invoice_totals
from clinicflow.plans.summary import refresh_summary
from clinicflow.schema import MONEY, TABLES
from clinicflow.sources.tables import ClinicTables, read_clinic
from clinicflow.session import materialize

LOADED_MONEY = {"price_list": ["price"], "invoice_item": ["amount"]}


def _narrow(name: str, df: DataFrame) -> DataFrame:
    cols = [F.col(c).cast(MONEY).alias(c) if c in LOADED_MONEY.get(name, []) else F.col(c) for c in df.columns]
    return df.select(*cols)


def load_clinic_tables(spark: SparkSession, raw_root: str, out_root: str) -> DataFrame:
    """Load, quarantine and write; returns ``(table_name, rows_read, rows_loaded, rows_quarantined)``.

    Each table is scanned by two writes (clean rows, quarantined rows with
    their rules), both joining the table to its small set of violating keys;
    the counts come from the Parquet footers of the raw and written files.
    """
    raw = read_clinic(spark, raw_root)
    violations = materialize(validate_clinic_tables(raw))
    violations.write.parquet(f"{out_root}/violations.parquet")
    bad_keys = violations.select("table_name", "row_key").distinct()
    stats = []
    for name, spec in TABLES.items():
        rows = raw.as_dict()[name].withColumn("row_key", row_key(spec.key))
        # Violations grow with the tables, and broadcasts of them, table after table, would pile up in the driver.
        bad = bad_keys.where(F.col("table_name") == name).select("row_key").hint("merge")
        rules = violations.where(F.col("table_name") == name).select("row_key", "rule").hint("merge")
        rows.join(rules, "row_key").write.parquet(f"{out_root}/quarantine/{name}.parquet")
        clean_path = f"{out_root}/{'staged' if name == 'invoice' else 'tables'}/{name}.parquet"
        _narrow(name, rows.join(bad, "row_key", "left_anti").drop("row_key")).write.parquet(clean_path)
        read = raw.as_dict()[name].count()
        loaded = spark.read.parquet(clean_path).count()
        stats.append((name, read, loaded, read - loaded))
    clean_tables = ClinicTables(**{n: spark.read.parquet(
        f"{out_root}/{'staged' if n == 'invoice' else 'tables'}/{n}.parquet") for n in TABLES})
    recompute_invoice_totals(clean_tables).write.parquet(f"{out_root}/tables/invoice.parquet")
    final = clean_tables.with_tables(invoice=spark.read.parquet(f"{out_root}/tables/invoice.parquet"))
    refresh_summary(spark, final, f"{out_root}/monthly_billing_summary")
    # Nine rows of counts, one per table.
    return spark.createDataFrame(stats, "table_name string, rows_read bigint, rows_loaded bigint, "
                                        "rows_quarantined bigint")
