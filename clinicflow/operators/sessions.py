"""Which login session each logged access came from.

Of the sessions open at an access, the one opened last counts.  Time is cut into
hours.  Sessions open for whole hours are found by blocks of 1, 2, 4, ... hours:
a session is filed under the few blocks that make up its time, each block keeps the
session opened last, and an hour looks into the blocks around it.  Sessions that open or
close within an hour are swept together with that hour's accesses in order of time.  So
no account's accesses are paired with its sessions, and a busy account's work is
spread by hour.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEVELS = 22
"""Blocks reach up to 2**21 hours, which takes open sessions to the year 2209."""
NEVER = 1 << 62

SWEPT = "user_name string, logged_at timestamp_ntz, denied boolean, session_id long"


def _hour(at: Column) -> Column:
    """Hours since 1970 of a time without a zone."""
    return (F.datediff(at, F.lit("1970-01-01")) * 24 + F.hour(at)).cast("long")


def _blocks(begin: Column, end: Column) -> Column:
    """The fewest blocks (level, block) that make up the hours from ``begin`` to before ``end``."""
    found = []
    for level in range(LEVELS):
        low, high = F.shiftright(begin + ((1 << level) - 1), level), F.shiftright(end, level)
        found += [F.when((low < high) & (low % 2 == 1), F.struct(F.lit(level).alias("level"), low.alias("block"))),
                  F.when((low < high) & (high % 2 == 1), F.struct(F.lit(level).alias("level"), (high - 1).alias("block")))]
    return F.array_compact(F.array(*found))


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Give each access the session opened last of those still open; rows come by account, hour and time."""
    place, opened = None, []
    for batch in batches:
        found, rows = [], []
        columns = (batch["user_name"], batch["hour"], batch["at"].cast(pa.int64()), batch["opened_at"].cast(pa.int64()),
                   batch["closed_at"].cast(pa.int64()), batch["session_id"])
        for row, (user, hour, at, since, until, session) in enumerate(zip(*(c.to_pylist() for c in columns), strict=True)):
            if place != (user, hour):
                place, opened = (user, hour), []
            if session is not None:
                heapq.heappush(opened, (-since, -session, NEVER if until is None else until))
                continue
            while opened and opened[0][2] < at:
                heapq.heappop(opened)
            found.append(-opened[0][1] if opened else None)
            rows.append(row)
        taken = batch.take(pa.array(rows, pa.int64()))
        yield pa.RecordBatch.from_arrays([taken["user_name"], taken["at"], taken["denied"], pa.array(found, pa.int64())],
                                         ["user_name", "logged_at", "denied", "session_id"])


def trace_accesses(accesses: DataFrame, sessions: DataFrame) -> DataFrame:
    """Each access (user_name, logged_at, denied) with its ``session_id``, null outside any session."""
    known = sessions.where("user_name is not null and (closed_at is null or closed_at >= opened_at)").select(
        "user_name", "opened_at", "closed_at", "session_id", _hour(F.col("opened_at")).alias("first"), _hour(F.col("closed_at")).alias("last"))
    placed = accesses.where("user_name is not null").withColumn("hour", _hour(F.col("logged_at")))

    end = F.coalesce("last", F.lit((1 << LEVELS - 1) - 1))
    latest = F.max(F.struct("opened_at", "session_id")).alias("latest")
    filed = known.select("user_name", "opened_at", "session_id", F.inline(_blocks(F.col("first") + 1, end))).groupBy(
        "user_name", "level", "block").agg(latest)
    around = F.transform(F.sequence(F.lit(0), F.lit(LEVELS - 1)), lambda level: F.struct(
        level.alias("level"), F.call_function("shiftright", F.col("hour"), level).alias("block")))
    whole = (placed.select("user_name", "hour").distinct().select("user_name", "hour", F.inline(around))
             .join(filed, ["user_name", "level", "block"]).groupBy("user_name", "hour").agg(F.max("latest").alias("latest"))
             .select("user_name", "hour", "latest.*", F.lit(None).cast("timestamp_ntz").alias("closed_at")))

    hours = F.array_distinct(F.array_compact(F.array("first", "last")))
    partly = known.select("user_name", F.explode(hours).alias("hour"), "opened_at", "closed_at", "session_id")
    rows = (whole.unionByName(partly).withColumn("at", F.col("opened_at"))
            .unionByName(placed.withColumnRenamed("logged_at", "at"), allowMissingColumns=True)
            .repartition("user_name", "hour").sortWithinPartitions("user_name", "hour", "at", F.col("session_id").asc_nulls_last()))
    swept = rows.select("user_name", "hour", "at", "opened_at", "closed_at", "session_id", "denied").mapInArrow(_sweep, SWEPT)
    return swept.unionByName(accesses.where("user_name is null").select("user_name", "logged_at", "denied"), allowMissingColumns=True)


def audit_sessions(accesses: DataFrame, sessions: DataFrame) -> DataFrame:
    """Accesses and denials of each session, and of each account outside its sessions (``session_id`` null)."""
    counted = trace_accesses(accesses, sessions).groupBy("session_id", "user_name").agg(
        F.count(F.lit(1)).alias("events"), F.count_if("denied").alias("denied"),
        F.min("logged_at").alias("first_access"), F.max("logged_at").alias("last_access"))
    return counted.join(sessions.select("session_id", "client_address"), "session_id", "left").select(
        "session_id", "user_name", "client_address", "events", "denied", "first_access", "last_access")
