"""Agenda, visit listings and billing roll-ups."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.operators.coverage import resolve_coverage, visits_without_coverage
from clinicflow.schema import TOTAL
from clinicflow.sources.tables import ClinicTables

COMPLETED = "COMPLETED"
SCHEDULED = "SCHEDULED"
SKETCH_BITS = 14
"""Size of the sketches that estimate distinct visits: 16,384 registers, an error of about 1%."""


def _names(t: ClinicTables):
    patients = t.patient.select("patient_id", F.col("name").alias("patient"))
    doctors = t.doctor.select("doctor_id", F.col("name").alias("doctor"))
    return patients, doctors


def daily_agenda(t: ClinicTables) -> DataFrame:
    """Every visit with its date, 24-hour 'HH:mm' time, doctor, patient and status.

    Visits whose patient or doctor is missing are dropped (inner joins).
    """
    patients, doctors = _names(t)
    return (t.appointment.join(patients, "patient_id").join(doctors, "doctor_id")
            .select("appointment_id", F.to_date("starts_at").alias("day"),
                    F.date_format("starts_at", "HH:mm").alias("time_of_day"),
                    "doctor", "patient", "status"))


def completed_by_insurer(t: ClinicTables, insurer_id: int) -> DataFrame:
    """Completed visits of patients holding a card of ``insurer_id``; one row per matching card.

    Card expiry and who was billed are not looked at, so a patient with two
    cards of the insurer lists each visit twice.
    """
    patients, doctors = _names(t)
    cards = t.coverage.where(F.col("insurer_id") == insurer_id).select("patient_id")
    return (t.appointment.where(F.col("status") == COMPLETED)
            .join(patients, "patient_id").join(doctors, "doctor_id").join(cards, "patient_id")
            .select("appointment_id", "patient", "doctor", "starts_at", "note"))


def appointments_on_date(t: ClinicTables, day: dt.date | str, status: str | None = None) -> DataFrame:
    """Visits starting on ``day`` (any status unless ``status`` is given) with patient and doctor names."""
    start = F.lit(str(day)).cast("date").cast("timestamp_ntz")
    end = F.date_add(F.lit(str(day)).cast("date"), 1).cast("timestamp_ntz")
    visits = t.appointment.where((F.col("starts_at") >= start) & (F.col("starts_at") < end))
    if status is not None:
        visits = visits.where(F.col("status") == status)
    patients, doctors = _names(t)
    return visits.join(patients, "patient_id").join(doctors, "doctor_id").select("patient", "doctor", "starts_at")


def unbilled_completed_visits(t: ClinicTables) -> DataFrame:
    billed = t.invoice_item.select("appointment_id")
    return (t.appointment.where(F.col("status") == COMPLETED).join(billed, "appointment_id", "left_anti")
            .select("appointment_id", "patient_id", "doctor_id", "starts_at"))


def scheduled_without_coverage(t: ClinicTables) -> DataFrame:
    """Scheduled visits that no card would pay for on the visit date, so billing them would fail."""
    scheduled = t.appointment.where(F.col("status") == SCHEDULED)
    return visits_without_coverage(scheduled, t.coverage).select(
        "appointment_id", "patient_id", "doctor_id", "starts_at")


def coverage_by_visit(t: ClinicTables) -> DataFrame:
    return resolve_coverage(t.appointment, t.coverage)


def item_sums(invoice_item: DataFrame) -> DataFrame:
    """Per invoice: sum of non-null amounts (0.00 when none) and number of item rows."""
    return (invoice_item.groupBy("invoice_id")
            .agg(F.coalesce(F.sum("amount"), F.lit(0)).cast(TOTAL).alias("item_total"),
                 F.count(F.lit(1)).alias("item_count")))


def recompute_invoice_totals(t: ClinicTables) -> DataFrame:
    """Every invoice with total reset to the sum of its items (0.00 without items)."""
    sums = item_sums(t.invoice_item)
    return (t.invoice.join(sums, "invoice_id", "left")
            .select("invoice_id", "insurer_id", "issued_on",
                    F.coalesce("item_total", F.lit(0).cast(TOTAL)).cast(TOTAL).alias("total"), "status"))


def invoice_total_drift(t: ClinicTables) -> DataFrame:
    """Invoices whose stored total differs from their item sum; a null stored total always differs."""
    sums = item_sums(t.invoice_item)
    return (t.invoice.join(sums, "invoice_id", "left")
            .select("invoice_id", F.col("total").cast(TOTAL).alias("stored_total"),
                    F.coalesce("item_total", F.lit(0).cast(TOTAL)).cast(TOTAL).alias("item_total"),
                    F.coalesce("item_count", F.lit(0)).cast("bigint").alias("item_count"))
            .where(~F.col("stored_total").eqNullSafe(F.col("item_total"))))


def monthly_billing(t: ClinicTables, approximate: bool = False, by_status: bool = False) -> DataFrame:
    """Visits billed and amount billed per insurer and invoice-issue month.

    Every insurer appears; one without invoices gets a single row with a null
    month and zeros.  Invoices of every status count; invoices or items that
    point to missing parents are left out; stored totals are not used.  With
    ``approximate`` the distinct visit count is a HyperLogLog estimate, exact for
    small groups, which aggregates map-side without the distinct shuffle.  With ``by_status`` the
    rows are also split by invoice status (as stored), so paid, pending and
    cancelled revenue can be told apart.
    """
    insurers = t.insurer.select("insurer_id", F.col("name").alias("insurer"))
    extra = ["status"] if by_status else []
    invoices = (t.invoice.select("invoice_id", "insurer_id", F.trunc("issued_on", "month").alias("month"), *extra)
                .join(insurers.select("insurer_id"), "insurer_id", "left_semi"))
    items = t.invoice_item.select("invoice_id", "appointment_id", "amount")
    if approximate:
        visits = F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("appointment_id", SKETCH_BITS)), F.lit(0))
    else:
        visits = F.count_distinct("appointment_id")
    month = ["insurer_id", "month", *extra]
    billed = invoices.join(items, "invoice_id").groupBy(*month).agg(visits.alias("visits"), F.sum("amount").alias("amount"))
    # Months whose invoices hold no items; an outer join could not split an invoice with very many items.
    issued = invoices.select(*month).distinct().select(*month, F.lit(0).cast("bigint").alias("visits"), F.lit(None).alias("amount"))
    per_month = billed.unionByName(issued).groupBy(*month).agg(
        F.sum("visits").alias("billed_appointments"), F.sum("amount").alias("_amount"))
    return (insurers.join(per_month, "insurer_id", "left")
            .select("insurer_id", "insurer", "month", *extra,
                    F.coalesce("billed_appointments", F.lit(0)).cast("bigint").alias("billed_appointments"),
                    F.coalesce("_amount", F.lit(0)).cast(TOTAL).alias("billed_total")))
