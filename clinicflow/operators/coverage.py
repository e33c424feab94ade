"""Choosing the insurance card that pays for a visit.

A card qualifies when it belongs to the visit's patient and its expiry is
null (open-ended) or on or after the visit date.  The latest expiry wins, an
open-ended card ranks below every dated one, and ties go to the lowest
coverage id.  Whenever any dated card qualifies, the one that expires last
does, so two cards per patient decide all of the patient's visits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def card_qualifies(visit_date: Column, valid_until: Column) -> Column:
    return valid_until.isNull() | (valid_until >= visit_date)


def best_cards(coverage: DataFrame, by: tuple[str, ...] = ("patient_id",), kept: str = "insurer_id") -> DataFrame:
    """One row per patient: ``dated``, the card that expires last, and ``open_ended``, the first without expiry.

    ``by`` may split a patient's cards further; ``kept`` is the column kept of them besides the id.
    """
    expires = F.col("valid_until")
    dated = F.when(expires.isNotNull(), F.struct((-F.unix_date(expires)).alias("order"), "coverage_id", kept, "valid_until"))
    open_ended = F.when(expires.isNull(), F.struct("coverage_id", kept))
    return (coverage.where(F.col("patient_id").isNotNull()).groupBy(*by)
            .agg(F.min(dated).alias("dated"), F.min(open_ended).alias("open_ended")))


def with_coverage(visits: DataFrame, coverage: DataFrame, by: tuple[str, ...] = ("patient_id",), kept: str = "insurer_id") -> DataFrame:
    """``visits`` with ``coverage_id`` and ``insurer_id`` of the card that pays, both null without one.

    Rows need ``patient_id`` and ``starts_at`` and may repeat a visit.  Insurer existence is not checked.
    With ``insurer_id`` in ``by``, only cards of the insurer named in the row can pay.
    """
    in_force = F.col("dated.valid_until") >= F.to_date("starts_at")
    chosen = lambda c: F.when(in_force, F.col(f"dated.{c}")).otherwise(F.col(f"open_ended.{c}")).alias(c)
    return (visits.join(best_cards(coverage, by, kept), list(by), "left")
            .select(*visits.columns, chosen("coverage_id"), chosen(kept)))


def resolve_coverage(visits: DataFrame, coverage: DataFrame) -> DataFrame:
    """``(appointment_id, coverage_id, insurer_id)`` for every row of ``visits``."""
    return (with_coverage(visits.select("appointment_id", "patient_id", "starts_at"), coverage)
            .select("appointment_id", "coverage_id", "insurer_id"))


def visits_without_coverage(visits: DataFrame, coverage: DataFrame) -> DataFrame:
    """Visits whose patient holds no card valid on the visit date (an anti join, no ranking)."""
    cards = coverage.where(F.col("patient_id").isNotNull()).select(
        F.col("patient_id").alias("_card_patient"), "valid_until")
    return visits.join(cards, (visits.patient_id == cards._card_patient)
                       & card_qualifies(F.to_date(visits.starts_at), cards.valid_until), "left_anti")


OPEN_START, OPEN_END = -2**40, 2**40
"""Day numbers that stand for a missing bound; no calendar date comes near them."""


def coverage_periods(coverage: DataFrame, starts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each patient's history with each insurer as periods at least one uncovered day apart, and the cards set aside.

    A card is valid from its start to its expiry, both days included; a missing
    bound is open.  Cards without a patient, or that start after they expire, are set aside.

    Cards that start on the same day are put together first, so the window that
    looks for gaps never sees more rows of a patient and insurer than there are days.
    """
    cards = coverage.join(starts, "coverage_id", "left")
    usable = F.col("patient_id").isNotNull() & F.coalesce(F.col("valid_from") <= F.col("valid_until"), F.lit(True))
    day = lambda c, missing: F.coalesce(F.unix_date(c).cast("bigint"), F.lit(missing))
    owner = ["patient_id", "insurer_id"]
    by_start = (cards.where(usable).groupBy(*owner, day("valid_from", OPEN_START).alias("first"))
                .agg(F.max(day("valid_until", OPEN_END)).alias("last"), F.collect_list("coverage_id").alias("ids")))
    ordered = Window.partitionBy(*owner).orderBy("first")
    covered_until = F.max("last").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(covered_until.isNull() | (F.col("first") > covered_until + 1), F.col("first"))
    date = lambda c, missing: F.when(F.col(c) != missing, F.date_from_unix_date(F.col(c).cast("int"))).alias
    periods = (by_start.withColumn("opens", opens).withColumn("period", F.max("opens").over(ordered))
               .groupBy(*owner, "period").agg(F.max("last").alias("last"), F.sort_array(F.flatten(F.collect_list("ids"))).alias("coverage_ids"))
               .select(*owner, date("period", OPEN_START)("valid_from"), date("last", OPEN_END)("valid_until"), "coverage_ids"))
    return periods, cards.where(~usable)
