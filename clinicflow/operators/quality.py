"""Data-quality checks over the clinic tables.

Each check returns violations as rows ``(table_name, rule, row_key)`` instead
of refusing a write, so a load can quarantine bad rows and keep the rest.
Row rules take one scan per table.  Keys are compared in slices of the key
values, more of them the larger the table, so that the memory of a task stays
the same; rows that share a key stream past it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicflow.schema import APPOINTMENT_STATUSES, INVOICE_STATUSES, MONEY_LIMIT, TABLES, TableSpec
from clinicflow.functions.keys import row_key
from clinicflow.sources.tables import ClinicTables

VIOLATION_COLUMNS = ["table_name", "rule", "row_key"]

ROWS_PER_SLICE = 500_000
"""Rows whose keys one task compares, about; fewer only make more tasks."""

SCHEDULED_SLOT_RULE = "unique:doctor_id,starts_at where scheduled"


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def slices(df: DataFrame) -> int:
    """How many tasks share the key values of a stored table; its rows are counted from the files' footers."""
    return 1 + df.count() // ROWS_PER_SLICE


def _rules_per_row(df: DataFrame, spec: TableSpec, rules: list[tuple[str, Column]]) -> DataFrame:
    """One output row per (row, failing rule) from a single scan of ``df``."""
    failing = F.array_compact(F.array(*[F.when(pred, F.lit(name)) for name, pred in rules]))
    return (df.select(row_key(spec.key).alias("row_key"), failing.alias("_failing"))
              .where(F.size("_failing") > 0)
              .select(F.lit(spec.name).alias("table_name"), F.explode("_failing").alias("rule"), "row_key"))


def not_null_rules(spec: TableSpec) -> list[tuple[str, Column]]:
    required = list(dict.fromkeys([*spec.key, *spec.required]))
    return [(f"not_null:{c}", F.col(c).isNull()) for c in required]


def not_null_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    return _rules_per_row(df, spec, not_null_rules(spec))


def check_not_null(t: ClinicTables) -> DataFrame:
    """Rows with a null in a required column; every primary-key column is required."""
    return _union([not_null_violations(t.as_dict()[name], spec) for name, spec in TABLES.items()])


DOMAIN_RULES = {
    "appointment_status": lambda c: ~c.isin(APPOINTMENT_STATUSES),
    "invoice_status": lambda c: ~c.isin(INVOICE_STATUSES),
    "non_negative": lambda c: c < 0,
    "positive": lambda c: c <= 0,
}
"""Domain predicates that mark a bad value; a null value passes every rule (null is not true)."""


def domain_rules(spec: TableSpec) -> list[tuple[str, Column]]:
    return [(f"domain:{c}", F.coalesce(DOMAIN_RULES[kind](F.col(c)), F.lit(False)))
            for c, kind in spec.domains.items()]


def domain_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    return _rules_per_row(df, spec, domain_rules(spec))


def check_domains(t: ClinicTables) -> DataFrame:
    """Statuses outside their lists, negative money and non-positive quantities."""
    return _union([domain_violations(t.as_dict()[name], spec)
                   for name, spec in TABLES.items() if spec.domains])


def width_rules(spec: TableSpec) -> list[tuple[str, Column]]:
    """Strings over their limit (trailing spaces do not count) and money that overflows decimal(10,2)."""
    rules = [(f"width:{c}", F.coalesce(F.length(F.rtrim(F.col(c))) > n, F.lit(False)))
             for c, n in spec.widths.items()]
    rules += [(f"width:{c}", F.coalesce(F.abs(F.col(c)) > F.lit(MONEY_LIMIT).cast("decimal(10,2)"),
                                        F.lit(False)))
              for c in spec.money]
    return rules


def width_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    return _rules_per_row(df, spec, width_rules(spec))


def check_widths(t: ClinicTables) -> DataFrame:
    return _union([width_violations(t.as_dict()[name], spec)
                   for name, spec in TABLES.items() if spec.widths or spec.money])


def repeated_keys(df: DataFrame, key: list[str], parts: int) -> tuple[DataFrame, DataFrame]:
    """The rows in ``parts`` slices of their key values, and the keys of two or more rows with their ``clash_count``."""
    sliced = df.repartition(parts, *key)
    repeated = sliced.groupBy(*key).agg(F.count(F.lit(1)).alias("clash_count")).where(F.col("clash_count") > 1)
    # A hash join holds the repeated keys alone and leaves the rows unsorted.
    return sliced, repeated.hint("shuffle_hash")


def duplicate_key_rows(df: DataFrame, key: list[str], parts: int) -> DataFrame:
    """Rows whose key value occurs in two or more rows; a key with a null part never clashes."""
    present = df.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in key]))
    rows, repeated = repeated_keys(present, key, parts)
    return rows.join(repeated, key).select(*df.columns)


def unique_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    frames, parts = [], slices(df)
    for key in (spec.key, *spec.unique):
        rule = "unique:" + ",".join(key)
        frames.append(duplicate_key_rows(df, list(key), parts)
                      .select(F.lit(spec.name).alias("table_name"), F.lit(rule).alias("rule"),
                              row_key(spec.key).alias("row_key")))
    return _union(frames)


def check_unique(t: ClinicTables) -> DataFrame:
    """Primary keys and unique keys compared exactly as stored."""
    return _union([unique_violations(t.as_dict()[name], spec) for name, spec in TABLES.items()])


def check_scheduled_slots(appointment: DataFrame) -> DataFrame:
    """Scheduled visits sharing a doctor and exact start time with another scheduled visit."""
    scheduled = appointment.where((F.col("status") == "SCHEDULED") & F.col("starts_at").isNotNull())
    rows, clashes = repeated_keys(scheduled, ["doctor_id", "starts_at"], slices(appointment))
    return (rows.join(clashes, ["doctor_id", "starts_at"], "inner")
                .select("appointment_id", "doctor_id", "starts_at", "clash_count"))


def foreign_key_violations(t: ClinicTables) -> DataFrame:
    tables = t.as_dict()
    parts = {name: slices(df) for name, df in tables.items()}
    frames = []
    for name, spec in TABLES.items():
        for fk in spec.foreign_keys:
            child = tables[name].where(F.col(fk.column).isNotNull())
            parent_ids = tables[fk.parent].select(F.col(fk.parent_column).alias(fk.column), F.lit(True).alias("_known"))
            if parts[fk.parent] > 1:  # few parents have many children each, which slices would not part
                both = parts[name] + parts[fk.parent]
                child, parent_ids = child.repartition(both, fk.column), parent_ids.repartition(both, fk.column)
            # An anti join would be moved before the slicing.
            frames.append(child.join(parent_ids, fk.column, "left").where(F.col("_known").isNull())
                               .select(F.lit(name).alias("table_name"), F.lit(f"fk:{fk.column}").alias("rule"),
                                       row_key(spec.key).alias("row_key"),
                                       F.col(fk.column).cast("bigint").alias("missing_id")))
    return _union(frames)


def check_foreign_keys(t: ClinicTables) -> DataFrame:
    """Child rows whose non-null reference has no parent row; nothing cascades."""
    return foreign_key_violations(t)


def check_billable(invoice_item: DataFrame, appointment: DataFrame) -> DataFrame:
    """Items whose visit is missing or not exactly 'COMPLETED' (the guard on every new item)."""
    visits = appointment.select("appointment_id", F.col("status").alias("visit_status"))
    return (invoice_item.select("item_id", "appointment_id")
                        .join(visits, "appointment_id", "left")
                        .where(F.coalesce(F.col("visit_status") != "COMPLETED", F.lit(True)))
                        .select("item_id", "appointment_id", "visit_status"))


def validate_clinic_tables(t: ClinicTables) -> DataFrame:
    """Every violation across the nine tables, as one multiset of ``(table_name, rule, row_key)``."""
    slots = (check_scheduled_slots(t.appointment)
             .select(F.lit("appointment").alias("table_name"), F.lit(SCHEDULED_SLOT_RULE).alias("rule"),
                     F.col("appointment_id").cast("string").alias("row_key")))
    tables = t.as_dict()
    # Row rules of a table (required columns, domains, widths) are evaluated in one scan of it.
    row_rules = [_rules_per_row(tables[name], spec, not_null_rules(spec) + domain_rules(spec) + width_rules(spec))
                 for name, spec in TABLES.items()]
    return _union([*row_rules, check_unique(t), check_foreign_keys(t).select(*VIOLATION_COLUMNS), slots])
