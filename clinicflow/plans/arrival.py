"""Replays of the request feeds in arrival batches.

Requests are grouped by the calendar date on which the client sent them and
the batches run in date order, each against the tables left by the batches
before it.  The checks that depend only on the starting tables are
evaluated once for the whole feed; each batch then applies the rules that
depend on earlier batches (slots already won, visits already completed) to
its own rows, read from a staging table partitioned by receive date.  What a
batch decides is stored by column, so lineage stays one batch deep and later
batches read only the keys they compare.  Ids follow the order of dates and, within a date, of ``seq``, whatever
the batches decide, so new visits, invoices and items are numbered once, after
the last batch.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.operators import billing, booking
from clinicflow.operators.changes import next_id_base
from clinicflow.session import fresh_dir
from clinicflow.sources.tables import ClinicTables

BY_DAY = ("batch_day", "seq")


def staged_by_day(decided: DataFrame) -> DataFrame:
    """Write the decisions to the shared folder partitioned by receive date and read them back, so
    each batch scans only its own day's files (partition pruning) instead of the whole feed."""
    spark = decided.sparkSession
    path = fresh_dir(spark, "decisions")
    decided.write.partitionBy("batch_day").parquet(path)
    return spark.read.schema(decided.schema).parquet(path)


def batch_days(decided: DataFrame) -> list[date]:
    """The calendar days of the feed in order: a short list whatever the volume."""
    return sorted(r[0] for r in decided.select("batch_day").distinct().collect())


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def carried(frames: list[DataFrame]) -> DataFrame:
    """The rows of all batches so far, read by as many tasks as run at once.

    A plain union has the partitions of all its frames, so each batch would start more tasks than the one before.
    """
    return union_all(frames).coalesce(frames[0].sparkSession.sparkContext.defaultParallelism)


class Batches:
    """What each batch decides, stored in a folder of its own; one scan reads all batches so far.

    A union of them would make the plan, and the time to prepare it, grow with every batch.
    """

    def __init__(self, spark: SparkSession, name: str) -> None:
        self._spark, self._path = spark, fresh_dir(spark, name)
        self._folders: list[str] = []

    def add(self, rows: DataFrame) -> DataFrame:
        """Store a batch, whose columns are those of every other, and return its rows as read back."""
        folder, self._schema = f"{self._path}/{len(self._folders)}", rows.schema
        rows.write.parquet(folder)
        self._folders.append(folder)
        return self._spark.read.schema(rows.schema).parquet(folder)

    def rows(self) -> DataFrame | None:
        """The rows of all batches so far, or None before the first."""
        return self._spark.read.schema(self._schema).parquet(*self._folders) if self._folders else None

    def accepted(self, *columns: str) -> DataFrame | None:
        """These columns of the requests accepted so far, or None before the first batch."""
        return self.rows().where("outcome = 'ACCEPTED'").select(*columns) if self._folders else None


def book_in_arrival_batches(t: ClinicTables, requests: DataFrame, as_of: str) -> tuple[DataFrame, ClinicTables]:
    """Outcomes ``(seq, batch_day, outcome, appointment_id)`` and the tables after the last batch.

    A request failing a check against the starting tables keeps that outcome
    whatever earlier batches did, so only the others go through the batches.
    """
    dated = requests.withColumn("batch_day", F.to_date("received_at"))
    decided = staged_by_day(booking.decide(t, dated, as_of))
    rejected = decided.where(F.col("failure").isNotNull()).withColumn("outcome", F.col("failure"))
    contenders = decided.where(F.col("failure").isNull())
    judged = Batches(requests.sparkSession, "booked")
    for day in batch_days(contenders):
        batch = contenders.where(F.col("batch_day") == F.lit(day))
        judged.add(booking.settle(batch, judged.accepted(*booking.SLOT)))
    served, new_visits = booking.number_visits(union_all([f for f in (rejected, judged.rows()) if f is not None]), next_id_base(t.appointment, "appointment_id"), list(BY_DAY))
    return (served.select("seq", "batch_day", "outcome", "appointment_id"),
            t.with_tables(appointment=t.appointment.unionByName(new_visits)))


def bill_in_arrival_batches(t: ClinicTables, requests: DataFrame, as_of: str) -> tuple[DataFrame, ClinicTables]:
    """Outcomes ``(seq, batch_day, appointment_id, outcome)`` and the tables after the last batch."""
    dated = requests.withColumn("batch_day", F.to_date("received_at"))
    decided = staged_by_day(billing.decide(t, dated).drop("payload"))
    # A request whose visit cannot be completed at the start keeps that outcome in every batch; the
    # others can still lose their visit to an earlier request, so they go through the batches.
    visit_final = F.coalesce(F.col("failure").isin(
        "MISSING_FIELD", "UNKNOWN_APPOINTMENT", "ALREADY_COMPLETED", "CANCELLED", "ALREADY_BILLED"), F.lit(False))
    rejected = decided.where(visit_final).withColumn("outcome", F.col("failure"))
    contenders = decided.where(~visit_final)
    judged = Batches(requests.sparkSession, "billed")
    for day in batch_days(contenders):
        batch = contenders.where(F.col("batch_day") == F.lit(day))
        judged.add(billing.settle(batch, judged.accepted("appointment_id")))
    served = union_all([f for f in (rejected, judged.rows()) if f is not None])
    # Invoices that a batch opens are pending in the month of as_of, so later batches add to them: each
    # insurer's items go to one invoice, the one chosen for its first item.
    _, _, after = billing.apply_accepted(t, served, as_of, order=BY_DAY)
    return served.select("seq", "batch_day", "appointment_id", "outcome"), after
