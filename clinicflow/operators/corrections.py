"""Catching up on billing: visits that were never billed, and visits billed to the wrong insurer.

Both put items on the insurer's open invoice of the month, opening one where there is none, and
sum the invoices concerned anew.  Run again over the tables they return, they find nothing more to do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.operators.billing import add_items, find_or_open_invoices, opened_invoices, refresh_touched_totals
from clinicflow.operators.coverage import with_coverage
from clinicflow.operators.receivables import judge_billed_insurers
from clinicflow.operators.reports import unbilled_completed_visits
from clinicflow.functions.payload import MAX_PROCEDURES
from clinicflow.schema import MONEY, MONEY_LIMIT
from clinicflow.session import materialize
from clinicflow.sources.tables import ClinicTables


def price_recorded_procedures(t: ClinicTables, visits: DataFrame) -> DataFrame:
    """``visits`` with ``failure``, why their recorded procedures can't be billed (null if they can), and ``price``, their sum.

    Lines of one visit and procedure are put together first, so a visit with very many lines stays cheap.
    """
    quantity = F.coalesce("quantity", F.lit(1))
    lines = (t.appointment_procedure.join(visits.select("appointment_id"), "appointment_id", "left_semi")
             .groupBy("appointment_id", "procedure_id").agg(F.count("*").alias("lines"), F.min(quantity).alias("quantity"))
             .join(t.price_list.select("procedure_id", "price"), "procedure_id", "left"))
    in_range = lambda c: F.col(c).between(F.lit(0), F.lit(MONEY_LIMIT).cast(MONEY))
    recorded = lines.groupBy("appointment_id").agg(
        F.sum("lines").alias("lines"), F.max("lines").alias("repeats"), F.min("quantity").alias("least"),
        F.bool_or(F.col("price").isNull()).alias("unpriced"), F.bool_and(in_range("price")).alias("payable"),
        F.sum(F.col("price") * F.col("quantity")).alias("price"))
    shape = (F.when(F.col("lines").isNull(), "NO_PROCEDURES").when(F.col("repeats") > 1, "REPEATED_PROCEDURE")
             .when(F.col("lines") > MAX_PROCEDURES, "TOO_MANY_PROCEDURES").when(F.col("coverage_id").isNull(), "NO_COVERAGE"))
    value = (F.when(F.col("least") <= 0, "BAD_QUANTITY").when(F.col("unpriced"), "UNKNOWN_PROCEDURE")
             .when(~F.col("payable") | ~in_range("price"), "BAD_AMOUNT"))
    return visits.join(recorded, "appointment_id", "left").select(*visits.columns, F.coalesce(shape, value).alias("failure"), "price")


def bill_backlog(t: ClinicTables, as_of: str) -> tuple[DataFrame, ClinicTables]:
    """Bill every completed visit that no item bills yet, from the procedures recorded on it.

    Returns one row per such visit and the tables after the run.  ``outcome`` is
    BILLED or the first that applies: NO_PROCEDURES, REPEATED_PROCEDURE,
    TOO_MANY_PROCEDURES (over 3 lines), NO_COVERAGE, BAD_QUANTITY,
    UNKNOWN_PROCEDURE (or one without a price), BAD_AMOUNT (a price or the sum is
    negative or too large).  New items and invoices are numbered in the order of the visits' ids.
    """
    backlog = with_coverage(unbilled_completed_visits(t), t.coverage)
    judged = materialize(price_recorded_procedures(t, backlog).select(
        "appointment_id", F.coalesce("failure", F.lit("BILLED")).alias("outcome"),
        *[F.when(F.col("failure").isNull(), F.col(c)).cast(kind).alias(name)
          for c, name, kind in (("insurer_id", "insurer_id", "bigint"), ("price", "amount", MONEY))]))
    billable = judged.where("outcome = 'BILLED'").withColumn("seq", F.col("appointment_id"))
    chosen, _, tables = add_items(t, billable, as_of)
    outcomes = judged.join(chosen.select("insurer_id", "invoice_id"), "insurer_id", "left")
    return outcomes.select("appointment_id", "outcome", "insurer_id", "invoice_id", "amount"), tables


def correct_billed_insurers(t: ClinicTables, starts: DataFrame, as_of: str) -> tuple[DataFrame, ClinicTables]:
    """Move items billed to an insurer that did not cover the patient to the insurer that did; amounts stay.

    Returns one row per wrongly billed item and the tables after the run.
    ``outcome`` is MOVED or the first that applies: NO_PAYER (no card was in force),
    CLOSED (the item's invoice is no longer pending), REPEATED (another item bills the same visit).
    """
    wrong = judge_billed_insurers(t, starts).where(~F.col("verdict").isin("COVERED", "UNDATED"))
    repeated = t.invoice_item.groupBy("appointment_id").count().where("count > 1").select("appointment_id", F.lit(True).alias("repeated"))
    outcome = (F.when(F.col("due_insurer_id").isNull(), "NO_PAYER").when(~F.col("status").eqNullSafe("PENDING"), "CLOSED")
               .when(F.col("repeated"), "REPEATED").otherwise("MOVED"))
    judged = materialize(wrong.join(t.invoice.select("invoice_id", "status"), "invoice_id").join(repeated, "appointment_id", "left")
                         .select("item_id", outcome.alias("outcome"), "due_insurer_id", F.col("invoice_id").alias("old_invoice_id")))
    moved = judged.where("outcome = 'MOVED'").withColumnRenamed("due_insurer_id", "insurer_id")
    chosen = find_or_open_invoices(t.invoice, moved, as_of, order=("item_id",))
    moves = moved.join(chosen.select("insurer_id", F.col("invoice_id").alias("new_invoice_id")), "insurer_id").select(
        "item_id", "old_invoice_id", "new_invoice_id")
    items = (t.invoice_item.join(moves.select("item_id", "new_invoice_id"), "item_id", "left")
             .withColumn("invoice_id", F.coalesce("new_invoice_id", "invoice_id")).select(*t.invoice_item.columns))
    touched = moves.select(F.explode(F.array("old_invoice_id", "new_invoice_id")).alias("invoice_id")).distinct()
    # An invoice that lost its last item needs a row here to be summed to zero.
    amounts = items.select("invoice_id", "amount").unionByName(touched.withColumn("amount", F.lit(0)))
    invoice = refresh_touched_totals(t.invoice.unionByName(opened_invoices(chosen, as_of)), amounts, touched)
    return (judged.join(moves.select("item_id", "new_invoice_id"), "item_id", "left"),
            t.with_tables(invoice=invoice, invoice_item=items))
