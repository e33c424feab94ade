"""Offers of other slots to booking requests that lost theirs.

Requests are served in the order of ``seq``; each is offered its doctor's next free slot.
Doctors are independent of each other.  What a doctor's task holds and reads is bounded by the
calendar, not by the number of requests: of the requests for one time no more can be
served than there are slots in the days on offer, and those are the first ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLOTS_A_DAY = 24
"""Half hours from 07:00 to 18:30."""
OFFERED_DAYS = 30
MONDAY = "1970-01-05"


def slot_number(at: Column) -> Column:
    """Working-hour slots since a Monday in 1970, up to the one that begins at or before ``at``, a time within
    working hours; on a weekend the last slot before it."""
    days = F.datediff(at, F.lit(MONDAY))
    weeks, weekday = F.floor(days / 7), F.pmod(days, F.lit(7))
    within = F.when(weekday < 5, weekday * SLOTS_A_DAY + (F.hour(at) - 7) * 2 + F.floor(F.minute(at) / 30)).otherwise(5 * SLOTS_A_DAY - 1)
    return (weeks * 5 * SLOTS_A_DAY + within).cast("long")


def slot_time(number: Column) -> Column:
    """When a slot begins."""
    day, half_hours = F.floor(number / SLOTS_A_DAY), F.pmod(number, F.lit(SLOTS_A_DAY))
    days = (F.floor(day / 5) * 7 + F.pmod(day, F.lit(5))).cast("int")
    return F.lit(MONDAY).cast("timestamp_ntz") + F.make_dt_interval(days, F.lit(7), (half_hours * 30).cast("int"))


def _offer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Offer slots; rows come by doctor, first the slots taken and then the requests by ``seq``."""
    doctor, after = None, {}

    def free_from(slot: int) -> int:
        """The first free slot from this one on; ``after`` leads from taken slots towards it."""
        passed = []
        while slot in after:
            passed.append(slot)
            slot = after[slot]
        after.update(dict.fromkeys(passed, slot))
        return slot

    for batch in batches:
        served, offered = [], []
        for number, seq, slot, last in zip(*(batch[c].to_pylist() for c in ("doctor_id", "seq", "slot", "last")), strict=True):
            if number != doctor:
                doctor, after = number, {}
            if seq is None:
                after[slot] = slot + 1
            elif (found := free_from(slot + 1)) <= last:
                after[found] = found + 1
                served.append(seq)
                offered.append(found)
        yield pa.RecordBatch.from_arrays([pa.array(served, pa.int64()), pa.array(offered, pa.int64())], ["seq", "offered"])


def offer_next_slots(requests: DataFrame, taken: DataFrame) -> DataFrame:
    """Each request (seq, patient_id, doctor_id, starts_at) with ``asked_at`` and ``offered_at``.

    The offer is the doctor's first slot after the time asked for that is neither in ``taken``
    (doctor_id, starts_at) nor offered to a lower ``seq``, at most 30 days on; null if there is none.  The
    times asked for must lie in working hours.
    """
    on_grid = (F.minute("starts_at") % 30 == 0) & (F.date_part(F.lit("SECOND"), "starts_at") == 0) & F.hour("starts_at").between(7, 18)
    held = taken.where(on_grid & (F.weekday("starts_at") < 5)).select("doctor_id", slot_number(F.col("starts_at")).alias("slot"))
    first_ones = F.row_number().over(Window.partitionBy("doctor_id", "starts_at").orderBy("seq"))
    asking = requests.withColumn("place", first_ones).where(F.col("place") <= OFFERED_DAYS * SLOTS_A_DAY).select(
        "doctor_id", "seq", slot_number(F.col("starts_at")).alias("slot"),
        slot_number(F.col("starts_at") + F.make_dt_interval(F.lit(OFFERED_DAYS))).alias("last"))
    offers = (asking.unionByName(held, allowMissingColumns=True).repartition("doctor_id")
              .sortWithinPartitions("doctor_id", F.col("seq").asc_nulls_first()).mapInArrow(_offer, "seq long, offered long"))
    return requests.join(offers, "seq", "left").select(
        "seq", "patient_id", "doctor_id", F.col("starts_at").alias("asked_at"), slot_time(F.col("offered")).alias("offered_at"))
