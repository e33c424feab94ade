"""How doctors' time is used, what slots are free, and what each patient's visits came to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.functions.calendar import CLOSING_HOUR, OPENING_HOUR, calendar_failure
from clinicflow.sources.tables import ClinicTables

SLOTS_A_DAY = 2 * (CLOSING_HOUR - OPENING_HOUR)


def doctor_utilisation(t: ClinicTables) -> DataFrame:
    """Scheduled and completed visits per doctor and week, and the share of the week's half hours in which one starts.

    Visits at other times than the clinic's hours count as visits but use no slot.
    """
    starts = F.col("starts_at")
    open_then = (F.weekday(starts) < 5) & (F.hour(starts) >= OPENING_HOUR) & (F.hour(starts) < CLOSING_HOUR)
    slot = F.when(open_then, (F.weekday(starts) * 24 + F.hour(starts)) * 2 + F.when(F.minute(starts) >= 30, 1).otherwise(0))
    week = F.date_sub(F.next_day(F.to_date(starts), "Mon"), 7)
    used = (t.appointment.where(F.col("status").isin("SCHEDULED", "COMPLETED") & starts.isNotNull())
            .select("doctor_id", week.alias("week"), "status", slot.alias("slot")).groupBy("doctor_id", "week").agg(
                F.count_if(F.col("status") == "SCHEDULED").alias("scheduled"),
                F.count_if(F.col("status") == "COMPLETED").alias("completed"), F.count_distinct("slot").alias("used_slots")))
    return used.join(t.doctor.select("doctor_id", F.col("name").alias("doctor")), "doctor_id").select(
        "doctor_id", "week", "doctor", "scheduled", "completed", "used_slots",
        (F.col("used_slots") / (5 * SLOTS_A_DAY)).alias("utilisation"))


def patient_visit_history(t: ClinicTables) -> DataFrame:
    """Visits per patient and status, with first and last date and, in ``billed``, who was billed for which visit.

    ``paid`` tells whether one of the insurer's invoices for the visit is paid.
    """
    invoices = t.invoice.select("invoice_id", "insurer_id", F.col("status").eqNullSafe("PAID").alias("paid"))
    bills = (t.invoice_item.select("invoice_id", "appointment_id").join(invoices, "invoice_id")
             .groupBy("appointment_id", "insurer_id").agg(F.max("paid").alias("paid"))
             .groupBy("appointment_id").agg(F.collect_list(F.struct("appointment_id", "insurer_id", "paid")).alias("bills")))
    day = F.to_date("starts_at")
    history = (t.appointment.select("appointment_id", "patient_id", "status", "starts_at").join(bills, "appointment_id", "left")
               .groupBy("patient_id", "status").agg(
                   F.count("*").alias("visits"), F.min(day).alias("first_visit"), F.max(day).alias("last_visit"),
                   F.array_sort(F.flatten(F.collect_list("bills"))).alias("billed")))
    return history.join(t.patient.select("patient_id", F.col("name").alias("patient")), "patient_id").select(
        "patient_id", "status", "patient", "visits", "first_visit", "last_visit", "billed")


def free_slots(t: ClinicTables, as_of: str, days: int) -> DataFrame:
    """Each doctor's bookable times after ``as_of`` that no scheduled visit holds, up to ``days`` days later."""
    now = F.lit(as_of).cast("timestamp_ntz")
    midnight = F.to_date(now).cast("timestamp_ntz")
    end = F.date_add(F.to_date(now), days + 1).cast("timestamp_ntz")
    times = F.filter(F.sequence(midnight, end, F.expr("INTERVAL 30 MINUTES")),
                     lambda at: calendar_failure(at, as_of).isNull() & (at < end))
    held = t.appointment.where((F.col("status") == "SCHEDULED") & (F.col("starts_at") > now) & (F.col("starts_at") < end))
    return (t.doctor.select("doctor_id", F.explode(times).alias("starts_at"), F.col("name").alias("doctor"), "specialty")
            .join(held.select("doctor_id", "starts_at"), ["doctor_id", "starts_at"], "left_anti"))
