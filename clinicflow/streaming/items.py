"""Admission of invoice items as they arrive, with invoice totals and the monthly summary kept current.

Items arrive in item_id order into an empty items table.  Each gets the
first failing check: NOT_COMPLETED (no visit, or its status is not exactly
'COMPLETED'), BAD_AMOUNT (null, negative or beyond decimal(10,2)),
ALREADY_BILLED (a lower admitted item has the visit), UNKNOWN_INVOICE, else
ADMITTED; rejected items block nothing.  The outcome is the same for any
split into micro-batches.

Because admitted items never share a visit, a group's distinct visit count
is its admitted item count, so the monthly summary is updated by adding each
batch's per-group counts and sums instead of being rebuilt.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinicflow.operators.reports import monthly_billing
from clinicflow.schema import INVOICE_ITEM, MONEY_LIMIT, TOTAL
from clinicflow.sources.tables import ClinicTables
from clinicflow.streaming.state import State, all_batches, one_dataset, read_landing, run_until_drained, write_batch
from clinicflow.session import materialize

ITEM_OUTCOME = T.StructType([T.StructField("item_id", T.LongType()), T.StructField("outcome", T.StringType())])
ADMITTED = T.StructType([T.StructField("item_id", T.LongType()), T.StructField("invoice_id", T.LongType()),
                         T.StructField("appointment_id", T.LongType()), T.StructField("amount", T.DecimalType(12, 2))])
VISIT = T.StructType([T.StructField("appointment_id", T.LongType())])
RECEIVED = T.StructType([T.StructField("invoice_id", T.LongType()), T.StructField("total", TOTAL), T.StructField("received", T.LongType())])
"""Sum and number of the items admitted to an invoice."""
MONTH = T.StructType([T.StructField("insurer_id", T.LongType()), T.StructField("month", T.DateType()),
                      T.StructField("billed_appointments", T.LongType()), T.StructField("billed_total", TOTAL)])


def judge_items(t: ClinicTables, items: DataFrame, admitted_before: DataFrame) -> DataFrame:
    """``(item_id, invoice_id, appointment_id, amount, outcome)`` for one batch of distinct items."""
    visits = t.appointment.select("appointment_id", F.col("status").alias("_status"))
    invoices = t.invoice.select("invoice_id").distinct().withColumn("_known", F.lit(True))
    billed = admitted_before.select("appointment_id").distinct().withColumn("_billed", F.lit(True))
    limit = F.lit(MONEY_LIMIT).cast("decimal(10,2)")
    first = (F.when(F.coalesce(F.col("_status") != "COMPLETED", F.lit(True)), F.lit("NOT_COMPLETED"))
             .when(F.col("amount").isNull() | (F.col("amount") < 0) | (F.col("amount") > limit), F.lit("BAD_AMOUNT"))
             .when(F.col("_billed"), F.lit("ALREADY_BILLED")))
    j = (items.join(visits, "appointment_id", "left").join(billed, "appointment_id", "left")
         .join(invoices, "invoice_id", "left").withColumn("_first", first))
    # The lowest admissible item per visit wins; any other item of that visit that got past the
    # first checks is ALREADY_BILLED, including one whose invoice is unknown.
    winners = (j.where(F.col("_first").isNull() & F.col("_known"))
               .groupBy("appointment_id").agg(F.min("item_id").alias("_winner")))
    outcome = F.coalesce(
        F.col("_first"),
        F.when(F.col("item_id") > F.col("_winner"), F.lit("ALREADY_BILLED")),
        F.when(F.col("_known").isNull(), F.lit("UNKNOWN_INVOICE")),
        F.lit("ADMITTED"))
    return (j.join(winners, "appointment_id", "left").withColumn("outcome", outcome)
            .select("item_id", "invoice_id", "appointment_id", "amount", "outcome"))


def item_stream(spark: SparkSession, source: str, file_glob: str | None = None,
                files_per_trigger: int | None = None) -> DataFrame:
    return read_landing(spark, source, INVOICE_ITEM.schema, file_glob or one_dataset("invoice_item"), files_per_trigger)


def received_totals(spark: SparkSession, out: str) -> State:
    """Sum and number of admitted items for each invoice that has one."""
    return State(spark, out, "invoice_total", RECEIVED, ("invoice_id",))


def billed_months(spark: SparkSession, out: str) -> State:
    """Visits and amounts for each insurer and month with an admitted item."""
    return State(spark, out, "monthly_billing", MONTH, ("insurer_id", "month"))


def stream_invoice_items(spark: SparkSession, t: ClinicTables, source: str, out: str,
                         file_glob: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """Admit the item feed under ``source``; returns one outcome per item_id.

    Every micro-batch writes the items it admits and the new totals of their invoices
    and of their insurers' months; :func:`invoice_totals` and :func:`monthly_summary` give
    the whole tables.
    """
    months = t.invoice.select("invoice_id", "insurer_id", F.trunc("issued_on", "month").alias("month"))
    visits, totals, billed = State(spark, out, "billed_visit", VISIT), received_totals(spark, out), billed_months(spark, out)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = materialize(batch)  # each further use would run the deduplication again
        judged = materialize(judge_items(t, batch, visits.before(batch_id)))
        admitted = judged.where(F.col("outcome") == "ADMITTED").drop("outcome")
        write_batch(admitted, out, "admitted", batch_id)
        write_batch(judged.select("item_id", "outcome"), out, "item_outcome", batch_id)
        got = admitted.groupBy("invoice_id").agg(F.sum("amount").cast(TOTAL).alias("total"), F.count(F.lit(1)).alias("received"))
        totals.change(_added(totals.before(batch_id), got, ["invoice_id"], ["total", "received"]), batch_id)
        delta = (admitted.join(months, "invoice_id").groupBy("insurer_id", "month")
                 .agg(F.count(F.lit(1)).alias("billed_appointments"), F.sum("amount").cast(TOTAL).alias("billed_total")))
        billed.change(_added(billed.before(batch_id), delta, ["insurer_id", "month"], ["billed_appointments", "billed_total"]), batch_id)
        visits.change(admitted, batch_id)

    query = (item_stream(spark, source, file_glob, files_per_trigger).dropDuplicates(["item_id"])
             .writeStream.foreachBatch(handle).option("checkpointLocation", f"{out}/_checkpoint")
             .trigger(availableNow=True).start())
    run_until_drained(query)
    return all_batches(spark, out, "item_outcome", ITEM_OUTCOME)


def _same(left: DataFrame, right: DataFrame, key: list[str]) -> Column:
    """Equal keys, null being a value like any other."""
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in key])


def _added(before: DataFrame, delta: DataFrame, key: list[str], sums: list[str]) -> DataFrame:
    """``delta`` with what stood before under the same key added to it."""
    return delta.join(before, _same(delta, before, key), "left").select(
        *[delta[c] for c in key], *[(delta[c] + F.coalesce(before[c], F.lit(0))).cast(delta.schema[c].dataType).alias(c) for c in sums])


def invoice_totals(spark: SparkSession, t: ClinicTables, out: str) -> DataFrame:
    """Every invoice with its total after an item stream: the sum of its admitted items, else the stored total."""
    totals = received_totals(spark, out).latest().withColumnRenamed("total", "_sum")
    return t.invoice.join(totals, "invoice_id", "left").select(
        "invoice_id", F.coalesce("_sum", "total").cast(TOTAL).alias("total"), F.coalesce("received", F.lit(0)).cast("long").alias("received"))


def monthly_summary(spark: SparkSession, t: ClinicTables, out: str) -> DataFrame:
    """The monthly billing summary over the items that an item stream has admitted."""
    empty = monthly_billing(t.with_tables(invoice_item=t.invoice_item.limit(0)))
    billed = billed_months(spark, out).latest()
    return empty.join(billed, _same(empty, billed, ["insurer_id", "month"]), "left").select(
        empty["insurer_id"], "insurer", empty["month"],
        *[F.coalesce(billed[c], empty[c]).cast(kind).alias(c) for c, kind in (("billed_appointments", "long"), ("billed_total", TOTAL))])
