"""Itemised invoices, from which insurers and auditors can check every amount."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.operators.changes import number_rows
from clinicflow.operators.coverage import with_coverage
from clinicflow.sources.tables import ClinicTables

LINE = ["procedure_id", "description", "quantity", "price"]


def recorded_procedures(t: ClinicTables) -> DataFrame:
    """Per visit, its recorded procedures with their list prices, by procedure and quantity (1 where missing)."""
    lines = (t.appointment_procedure.withColumn("quantity", F.coalesce("quantity", F.lit(1)))
             .join(t.price_list.select("procedure_id", "description", "price"), "procedure_id", "left"))
    ordered = F.sort_array(F.collect_list(F.struct("procedure_id", "quantity", "description", "price")))
    return lines.groupBy("appointment_id").agg(F.transform(ordered, lambda p: F.struct(*[p[c].alias(c) for c in LINE])).alias("procedures"))


def itemise_invoices(t: ClinicTables) -> DataFrame:
    """Every item of every invoice with visit, patient, doctor, the card of the billed insurer, and the recorded procedures.

    ``line_no`` counts an invoice's items by visit time, undated ones last, then
    by item id.  Rows that point to a missing visit, patient, doctor or insurer show
    nulls for it; items without their invoice are left out.

    All items are numbered at once, by ranges, and an invoice's first number is
    taken off, so an invoice that holds most items is not sorted by one task.
    """
    visits = t.appointment.select("appointment_id", "patient_id", "doctor_id", "starts_at")
    items = (t.invoice_item.join(t.invoice.select("invoice_id", "insurer_id"), "invoice_id").join(visits, "appointment_id", "left")
             .withColumn("undated", F.col("starts_at").isNull()))
    numbered = number_rows(items, ["invoice_id", "undated", "starts_at", "item_id"], "place")
    first = numbered.groupBy("invoice_id").agg(F.min("place").alias("first"))
    names = lambda table, key: getattr(t, table).select(key, F.col("name").alias(table))
    return (with_coverage(numbered, t.coverage, ("patient_id", "insurer_id"), "card_no").join(first, "invoice_id")
            .join(names("insurer", "insurer_id"), "insurer_id", "left").join(names("patient", "patient_id"), "patient_id", "left")
            .join(names("doctor", "doctor_id"), "doctor_id", "left").join(recorded_procedures(t), "appointment_id", "left")
            .select("insurer_id", "invoice_id", (F.col("place") - F.col("first") + 1).alias("line_no"), "item_id", "insurer", "appointment_id",
                    "starts_at", "patient", "card_no", "doctor", "amount", F.coalesce("procedures", F.array()).alias("procedures")))
