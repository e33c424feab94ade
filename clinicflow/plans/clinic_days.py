"""The clinic's days one after the other: book the day's requests, bill its visits, refresh the summary.

Both feeds share one state.  A visit booked on one day can be billed later,
and a visit billed early frees its slot for later requests.  Checks that no day can
change are made once for each feed; from day to day travel only the visits that hold
requested slots, the visits booked and the visits completed.  Items, lines and invoices
follow from the accepted requests and are written together after the last day.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinicflow.functions.calendar import as_of_date
from clinicflow.operators import billing, booking, reports
from clinicflow.operators.changes import next_id_base, number_rows
from clinicflow.plans import summary
from clinicflow.plans.arrival import BY_DAY, Batches, batch_days, carried, staged_by_day, union_all
from clinicflow.schema import TOTAL
from clinicflow.session import materialize, stored
from clinicflow.sources.tables import ClinicTables

SUM = "decimal(28,2)"
STRETCH_BITS = 16
"""A day's accepted requests are numbered in stretches of two to this power places."""
STATUS_LOG = T.StructType([
    T.StructField("feed", T.StringType()), T.StructField("seq", T.LongType()), T.StructField("day", T.DateType()),
    T.StructField("appointment_id", T.LongType()), T.StructField("old_status", T.StringType()), T.StructField("new_status", T.StringType())])


@dataclass(frozen=True)
class ClinicDays:
    figures: DataFrame
    """One row per day with its closing figures."""
    outcomes: DataFrame
    """``(feed, seq, day, outcome, appointment_id)`` for each request of both feeds."""
    status_log: DataFrame
    """Every change of a visit's status, as stored day by day."""
    tables: ClinicTables
    """The tables after the last day."""


def _holders(t: ClinicTables, requests: DataFrame, as_of: str) -> DataFrame:
    """The scheduled visits that hold a slot some request asks for."""
    asked = requests.where("failure is null").select(*booking.SLOT).distinct()
    held = booking.future_visits(t.appointment, as_of).where("status = 'SCHEDULED'")
    return materialize(held.join(asked, booking.SLOT, "left_semi").select("appointment_id", *booking.SLOT))


def _visits(t: ClinicTables, booked: Batches) -> DataFrame:
    """The visits booked so far, as they were booked."""
    return booked.rows().where("outcome = 'ACCEPTED'").withColumn("status", F.lit("SCHEDULED")).select(*t.appointment.columns)


def _numbered(judged: DataFrame, base: int) -> DataFrame:
    """``judged`` with an ``appointment_id`` for each accepted request, ``base + 1``, ... in the order of ``place``.

    Places are known, so requests fall into stretches of them without sorting the day anew.
    """
    accepted = judged.where("outcome = 'ACCEPTED'").withColumn("stretch", F.shiftright("place", STRETCH_BITS))
    counts = accepted.groupBy("stretch").agg(F.count(F.lit(1)).alias("rows"))
    before = counts.select("stretch", (F.sum("rows").over(Window.orderBy("stretch")) - F.col("rows")).alias("before"))
    within = F.row_number().over(Window.partitionBy("stretch").orderBy("place"))
    numbered = (accepted.withColumn("within", within).join(F.broadcast(before), "stretch")  # one row for each stretch
                .withColumn("appointment_id", (F.lit(base) + F.col("before") + F.col("within")).cast("bigint")))
    return numbered.select(*judged.columns, "appointment_id").unionByName(
        judged.where("outcome != 'ACCEPTED'"), allowMissingColumns=True)


def _summary_after(before: DataFrame, bare: DataFrame, t: ClinicTables, items: DataFrame, as_of: str) -> DataFrame:
    """The monthly summary ``before`` with the accepted requests ``items`` added, each billed in the month of ``as_of``.

    ``bare`` are the insurers that started without any invoice; such an insurer's empty row goes with its first item.
    """
    added = (items.groupBy("insurer_id").agg(F.count(F.lit(1)).alias("billed_appointments"), F.sum("amount").cast(TOTAL).alias("billed_total"))
             .join(t.insurer.select("insurer_id", F.col("name").alias("insurer")), "insurer_id")
             .withColumn("month", F.trunc(as_of_date(as_of), "month")))
    filled = bare.join(added, "insurer_id", "left_semi").withColumn("filled", F.lit(True))
    kept = before.join(filled, "insurer_id", "left").where("month is not null or filled is null").drop("filled")
    return kept.unionByName(added).groupBy("insurer_id", "insurer", "month").agg(
        F.sum("billed_appointments").alias("billed_appointments"), F.sum("billed_total").cast(TOTAL).alias("billed_total"))


def _figures(t: ClinicTables, days: DataFrame, booked: DataFrame, billed: DataFrame, chosen: DataFrame) -> DataFrame:
    """Closing figures: the starting tables' counts and sums with each day's changes added up."""
    visits = t.appointment.agg(F.count_if(F.col("status") == "SCHEDULED").alias("s"), F.count_if(F.col("status") == "COMPLETED").alias("c")).first()
    pending = t.invoice.where("status = 'PENDING'").agg(F.coalesce(F.sum("total"), F.lit(0)).cast(SUM)).first()[0]
    # An invoice's stored total may be stale; its first new item sets it to the sum of all its items.
    first_items = billed.groupBy("insurer_id").agg(F.min("batch_day").alias("batch_day")).join(chosen.where("not is_new"), "insurer_id")
    earlier = t.invoice_item.join(first_items.select("invoice_id"), "invoice_id", "left_semi").groupBy("invoice_id").agg(F.sum("amount").alias("summed"))
    mended = (first_items.join(t.invoice.select("invoice_id", "total"), "invoice_id").join(earlier, "invoice_id", "left")
              .groupBy("batch_day").agg(F.sum(F.coalesce("summed", F.lit(0)) - F.coalesce("total", F.lit(0))).alias("mended")))
    by_day = (days.join(booked.groupBy("batch_day").agg(F.count(F.lit(1)).alias("booked")), "batch_day", "left")
              .join(billed.groupBy("batch_day").agg(F.count(F.lit(1)).alias("billed"), F.sum("amount").alias("billed_amount"),
                                                    F.count_if(F.col("status") == "SCHEDULED").alias("left_schedule")), "batch_day", "left")
              .join(mended, "batch_day", "left").na.fill(0))
    so_far = Window.orderBy("batch_day")  # one row a day
    return by_day.select(
        F.col("batch_day").alias("day"), "booked", "billed", F.col("billed_amount").cast(SUM).alias("billed_amount"),
        (visits.s + F.sum(F.col("booked") - F.col("left_schedule")).over(so_far)).alias("scheduled_visits"),
        (visits.c + F.sum("billed").over(so_far)).alias("completed_visits"),
        (F.lit(pending) + F.sum(F.col("billed_amount") + F.col("mended")).over(so_far)).cast(SUM).alias("open_total"))


def run_clinic_days(t: ClinicTables, booking_requests: DataFrame, billing_requests: DataFrame, as_of: str, out: str) -> ClinicDays:
    """Serve both feeds (one row for each ``seq``) day by day, by the date of ``received_at``.

    Each day's status changes are added to ``out/status_log`` and the monthly summary in
    ``out/monthly_billing_summary`` is replaced.
    """
    spark, store = booking_requests.sparkSession, f"{out}/monthly_billing_summary"
    dated = [r.withColumn("batch_day", F.to_date("received_at")) for r in (booking_requests, billing_requests)]
    bookings = staged_by_day(number_rows(booking.check_requests(t, dated[0], as_of), list(BY_DAY), "place"))
    top = base = next_id_base(t.appointment, "appointment_id")
    # These may name a visit that is booked before their day. They are decided again then, so only they keep their payload.
    early = F.coalesce((F.col("failure") == "UNKNOWN_APPOINTMENT") & (F.col("appointment_id") > top), F.lit(False))
    billings = staged_by_day(billing.decide(t, dated[1]).withColumn("payload", F.when(early, F.col("payload"))))
    days = sorted({*batch_days(bookings), *batch_days(billings)})
    if not days:
        raise ValueError("neither feed has a request")
    early_days = set(batch_days(billings.where(early)))

    holders = _holders(t, bookings, as_of)
    bare = materialize(t.insurer.select("insurer_id").join(t.invoice, "insurer_id", "left_anti"))
    summary.write_summary(spark, reports.monthly_billing(t), store)
    booked, billed = Batches(spark, "booked"), Batches(spark, "billed")
    accepted = F.col("outcome") == "ACCEPTED"
    for day in days:
        done, won = billed.accepted("appointment_id"), booked.accepted(*holders.columns)
        held = holders if won is None else carried([holders, won])
        held = held if done is None else held.join(done, "appointment_id", "left_anti")
        judged = stored(booking.settle(bookings.where(F.col("batch_day") == F.lit(day)), held))
        booked_now = booked.add(_numbered(judged, base))
        base = booked_now.agg(F.max("appointment_id")).first()[0] or base

        batch = billings.where(F.col("batch_day") == F.lit(day))
        if day in early_days:
            again = batch.where(early).select(*dated[1].columns)
            there = t.with_tables(appointment=_visits(t, booked), invoice_item=t.invoice_item.limit(0))
            batch = stored(batch.where(~early).unionByName(billing.decide(there, again)))
        billed_now = billed.add(billing.settle(batch, done))

        changes = [b.where(accepted).select(F.lit(feed).alias("feed"), "seq", F.lit(day).alias("day"), "appointment_id",
                                            old.cast("string").alias("old_status"), F.lit(new).alias("new_status"))
                   for feed, b, old, new in (("booking", booked_now, F.lit(None), "SCHEDULED"), ("billing", billed_now, F.col("status"), "COMPLETED"))]
        union_all(changes).write.mode("append").parquet(f"{out}/status_log")
        summary.write_summary(spark, _summary_after(summary.read_summary(spark, store), bare, t, billed_now.where(accepted), as_of), store)

    all_booked, all_billed = booked.rows(), billed.rows()
    after_booking = t.with_tables(appointment=t.appointment.unionByName(_visits(t, booked)))
    chosen, _, after = billing.apply_accepted(after_booking, all_billed, as_of, order=BY_DAY)
    figures = _figures(t, spark.createDataFrame([(d,) for d in days], "batch_day date"), all_booked.where(accepted), all_billed.where(accepted), chosen)
    columns = ["seq", F.col("batch_day").alias("day"), "outcome", "appointment_id"]
    outcomes = all_booked.select(F.lit("booking").alias("feed"), *columns).unionByName(all_billed.select(F.lit("billing").alias("feed"), *columns))
    return ClinicDays(figures, outcomes, spark.read.schema(STATUS_LOG).parquet(f"{out}/status_log"), after)
