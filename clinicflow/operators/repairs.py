"""Repair of values that miss their fixed form only by spelling.

Jobs compare statuses and tax ids exactly, so a row with ``' completed'`` is passed over until it is repaired.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicflow.schema import APPOINTMENT_STATUSES, INVOICE_STATUSES, TABLES
from clinicflow.sources.tables import ClinicTables

PATIENT_TAX_ID = ("^(...)(...)(...)(..)$", "$1.$2.$3-$4")
INSURER_TAX_ID = ("^(..)(...)(...)(....)(..)$", "$1.$2.$3/$4-$5")
"""How the digits of a tax id are grouped, and its fixed form."""


def repaired_word(value: Column, words: list[str]) -> Column:
    """The allowed word that ``value`` is but for outer spaces and the case of A-Z; else ``value``."""
    return F.coalesce(*[F.when(value.rlike(rf"(?i)^ *{word} *\z"), F.lit(word)) for word in words], value)


def repaired_number(value: Column, digits: str, form: str) -> Column:
    """The digits of ``value`` put into ``form`` where they match the pattern ``digits``; else ``value``."""
    found = F.regexp_replace(value, "[^0-9]", "")
    return F.when(found.rlike(digits), F.regexp_replace(found, digits, form)).otherwise(value)


REPAIRS = {
    "appointment": ("status", lambda c: repaired_word(c, APPOINTMENT_STATUSES)),
    "invoice": ("status", lambda c: repaired_word(c, INVOICE_STATUSES)),
    "patient": ("tax_id", lambda c: repaired_number(c, *PATIENT_TAX_ID)),
    "insurer": ("tax_id", lambda c: repaired_number(c, *INSURER_TAX_ID)),
}
"""table -> the column repaired and how."""


def repair_clinic_tables(t: ClinicTables) -> tuple[DataFrame, ClinicTables]:
    """The changed values, one row each, and the tables with them; all other values stay.

    ``clashes`` tells that the repair uncovered a conflict: another row now has the same
    tax id, or another scheduled visit the same doctor and time.
    """
    tables = t.with_tables(**{name: getattr(t, name).withColumn(column, repair(F.col(column))) for name, (column, repair) in REPAIRS.items()})
    shared = {
        "appointment": tables.appointment.where("status = 'SCHEDULED' and starts_at is not null").groupBy("doctor_id", "starts_at").count().where("count > 1"),
        **{name: getattr(tables, name).groupBy(F.col("tax_id").alias("new_value")).count().where("count > 1") for name in ("patient", "insurer")},
    }
    changes = []
    for name, (column, repair) in REPAIRS.items():
        changed = (getattr(t, name).withColumn("new_value", repair(F.col(column))).where(F.col(column) != F.col("new_value")))
        clashes = F.lit(False)
        if name in shared:
            on = [c for c in shared[name].columns if c != "count"]
            changed = changed.join(shared[name], on, "left")
            clashes = F.col("count").isNotNull() & ((F.col("new_value") == "SCHEDULED") | F.lit(column == "tax_id"))
        changes.append(changed.select(F.lit(name).alias("table_name"), F.col(TABLES[name].key[0]).cast("string").alias("row_key"),
                                      F.lit(column).alias("column_name"), F.col(column).alias("old_value"), "new_value", clashes.alias("clashes")))
    return reduce(DataFrame.unionByName, changes), tables
