"""Batch booking of visit requests.

A request ``(seq, patient_id, doctor_id, starts_at, note)`` is accepted or
rejected with the first failing check, in this order: MISSING_FIELD,
UNKNOWN_PATIENT, UNKNOWN_DOCTOR, NOT_IN_FUTURE, WEEKEND, OUTSIDE_HOURS,
OFF_GRID, SLOT_TAKEN.  A slot is taken when a visit with status exactly
'SCHEDULED' has the same doctor and exact start time, or when a lower seq
that passed every earlier check asks for it.  The batch gives the same
outcomes as serving requests one at a time in seq order, and accepted
requests get new visit ids above the current maximum in seq order.

Checks 1 to 7 depend only on the starting tables (``decide``); the slot rule
depends on what earlier requests won (``settle``), which lets a replay in
arrival batches evaluate the static checks once and carry only the visit
table from batch to batch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.functions.calendar import calendar_failure
from clinicflow.operators.changes import next_id_base, number_rows
from clinicflow.sources.tables import ClinicTables
from clinicflow.session import materialize

SLOT = ["doctor_id", "starts_at"]
OUTCOME_COLUMNS = ["seq", "outcome", "appointment_id"]


def check_calendar(requests: DataFrame, as_of: str) -> DataFrame:
    """Calendar rules alone: MISSING_FIELD (no time), NOT_IN_FUTURE, WEEKEND, OUTSIDE_HOURS, OFF_GRID or OK."""
    ts = F.col("starts_at")
    outcome = F.when(ts.isNull(), F.lit("MISSING_FIELD")).otherwise(
        F.coalesce(calendar_failure(ts, as_of), F.lit("OK")))
    return requests.select("seq", outcome.alias("calendar_outcome"))


def scheduled_slots(appointment: DataFrame) -> DataFrame:
    """Distinct (doctor_id, starts_at) held by visits whose status is exactly 'SCHEDULED'."""
    return (appointment.where((F.col("status") == "SCHEDULED") & F.col("doctor_id").isNotNull()
                              & F.col("starts_at").isNotNull())
            .select(*SLOT).distinct())


def resolve_slots(requests: DataFrame, appointment: DataFrame) -> DataFrame:
    """HELD by a scheduled visit, else LOST to a lower seq asking for the same slot, else WON.

    Only requests with a doctor and a time take part; winner_seq is the lowest
    seq asking for the slot (null when HELD).
    """
    asking = requests.where(F.col("doctor_id").isNotNull() & F.col("starts_at").isNotNull())
    held = scheduled_slots(appointment).withColumn("_held", F.lit(True))
    first = asking.groupBy(*SLOT).agg(F.min("seq").alias("_first_seq"))
    judged = asking.join(held, SLOT, "left").join(first, SLOT, "left")
    return judged.select(
        "seq",
        F.when(F.col("_held"), F.lit("HELD"))
         .when(F.col("seq") > F.col("_first_seq"), F.lit("LOST"))
         .otherwise(F.lit("WON")).alias("slot_outcome"),
        F.when(F.col("_held").isNull(), F.col("_first_seq")).alias("winner_seq"))


def assign_booking_ids(requests: DataFrame, appointment: DataFrame) -> DataFrame:
    """Every distinct seq numbered above the current largest visit id, dense and in seq order."""
    base = next_id_base(appointment, "appointment_id")
    return number_rows(requests.select("seq").distinct(), ["seq"], "new_id", base + 1)


def check_requests(t: ClinicTables, requests: DataFrame, as_of: str) -> DataFrame:
    """Requests with ``failure``: the first failing check of 1 to 7, which no booking can change (null if none)."""
    patients = t.patient.select("patient_id").distinct().withColumn("_patient", F.lit(True))
    doctors = t.doctor.select("doctor_id").distinct().withColumn("_doctor", F.lit(True))
    missing = F.col("patient_id").isNull() | F.col("doctor_id").isNull() | F.col("starts_at").isNull()
    failure = (F.when(missing, F.lit("MISSING_FIELD"))
               .when(F.col("_patient").isNull(), F.lit("UNKNOWN_PATIENT"))
               .when(F.col("_doctor").isNull(), F.lit("UNKNOWN_DOCTOR"))
               .otherwise(calendar_failure(F.col("starts_at"), as_of)))
    return (requests.join(patients, "patient_id", "left").join(doctors, "doctor_id", "left")
            .withColumn("failure", failure).drop("_patient", "_doctor"))


def future_visits(appointment: DataFrame, as_of: str) -> DataFrame:
    """Visits after ``as_of``: requests for an earlier time have failed already, so the scan can skip all others."""
    return appointment.where(F.col("starts_at") > F.lit(as_of).cast("timestamp_ntz"))


def decide(t: ClinicTables, requests: DataFrame, as_of: str) -> DataFrame:
    """Requests with ``failure``: the first failing check against the starting tables (null if none).

    This covers checks 1 to 7 and a slot held by a scheduled visit of the
    starting table; only slots won by other requests are left to ``settle``.
    """
    held = scheduled_slots(future_visits(t.appointment, as_of)).withColumn("_held", F.lit(True))
    return (check_requests(t, requests, as_of).join(held, SLOT, "left")
            .withColumn("failure", F.coalesce("failure", F.when(F.col("_held"), F.lit("SLOT_TAKEN")))).drop("_held"))


def settle(decided: DataFrame, won: DataFrame | None = None) -> DataFrame:
    """Apply the slot rule among requests: ``decided`` with its final ``outcome``.

    ``won`` lists the (doctor_id, starts_at) booked since the starting tables
    were read (by earlier batches).  ``decided`` is read twice.  Both joins are
    shuffled: broadcasts of all slots won so far, batch after batch, would pile up in the driver.
    """
    flagged = decided
    if won is not None:
        flagged = flagged.join(won.select(*SLOT).distinct().withColumn("_held", F.lit(True)).hint("merge"), SLOT, "left")
        failure = F.coalesce(F.col("failure"), F.when(F.col("_held"), F.lit("SLOT_TAKEN")))
        flagged = flagged.withColumn("failure", failure).drop("_held")
    winners = (flagged.where(F.col("failure").isNull())
               .groupBy(*SLOT).agg(F.min("seq").alias("_winner")))
    return (flagged.join(winners.hint("merge"), SLOT, "left")
            .withColumn("outcome", F.coalesce(
                F.col("failure"),
                F.when(F.col("seq") == F.col("_winner"), F.lit("ACCEPTED")).otherwise(F.lit("SLOT_TAKEN"))))
            .drop("_winner"))


def number_visits(judged: DataFrame, base: int, order: list[str]) -> tuple[DataFrame, DataFrame]:
    """``(requests, new_visits)`` of a materialised ``judged``: every request with the
    ``appointment_id`` it got, and one scheduled visit per accepted request, ids ``base+1, ...`` in
    the order of the columns ``order``."""
    accepted = number_rows(judged.where(F.col("outcome") == "ACCEPTED"), order, "appointment_id", base + 1)
    rejected = judged.where(F.col("outcome") != "ACCEPTED").withColumn("appointment_id", F.lit(None).cast("bigint"))
    new_visits = accepted.select("appointment_id", "patient_id", "doctor_id", "starts_at",
                                 F.lit("SCHEDULED").alias("status"), "note")
    return rejected.unionByName(accepted), new_visits


@dataclass(frozen=True)
class BookingRun:
    outcomes: DataFrame
    """One ``(seq, outcome, appointment_id)`` per distinct request."""
    new_visits: DataFrame
    tables: ClinicTables
    """The tables after the run: accepted visits appended to ``appointment``."""


def book_appointments(t: ClinicTables, requests: DataFrame, as_of: str) -> BookingRun:
    """Book a batch of distinct requests against the starting tables."""
    base = next_id_base(t.appointment, "appointment_id")
    judged = materialize(settle(materialize(decide(t, requests, as_of))))
    served, new_visits = number_visits(judged, base, ["seq"])
    appointment = t.appointment.unionByName(new_visits)
    return BookingRun(served.select(*OUTCOME_COLUMNS), new_visits, t.with_tables(appointment=appointment))


def outcome_counts(outcomes: DataFrame) -> DataFrame:
    return outcomes.groupBy("outcome").agg(F.count(F.lit(1)).alias("requests"))
