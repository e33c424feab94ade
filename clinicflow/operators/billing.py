"""Batch completion and billing of visits.

A request ``(seq, appointment_id, payload)`` asks to complete a visit and
bill the procedures in its JSON payload.  The first failing check gives the
outcome, in this order:

1. MISSING_FIELD, no appointment id
2. UNKNOWN_APPOINTMENT, no such visit or its status is null
3. ALREADY_COMPLETED, status exactly 'COMPLETED'
4. CANCELLED, status exactly 'CANCELLED'
5. ALREADY_BILLED, an invoice item already bills the visit
6. NOT_AN_ARRAY, 7. NO_PROCEDURES, 8. TOO_MANY_PROCEDURES (over 3, repeats count)
9. NO_COVERAGE, no card valid on the visit date
10. per element, in array order: BAD_NUMBER, MISSING_PROCEDURE_ID, BAD_QUANTITY,
    UNKNOWN_PROCEDURE, AMOUNT_OVERFLOW (price or running total out of decimal(10,2))

Among passing requests the lowest seq per visit is ACCEPTED and every later
request for that visit becomes ALREADY_COMPLETED, as if requests were served
one at a time in seq order.  An accepted request completes the visit,
upserts its procedure lines (last quantity per procedure), adds one invoice
item to the insurer's open invoice of the month (opening one if needed) and
re-sums that invoice.  A rejected request changes nothing.

Every lookup is one join per batch; the price list is a broadcast lookup for
each of the at most three elements, so pricing needs no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicflow.functions.calendar import as_of_date
from clinicflow.functions.payload import MAX_PROCEDURES, elements, parsed_elements
from clinicflow.operators.changes import next_id_base, number_rows, update_where, upsert
from clinicflow.operators.coverage import with_coverage
from clinicflow.schema import MONEY, MONEY_LIMIT, TOTAL
from clinicflow.session import materialize, stored
from clinicflow.sources.tables import ClinicTables

AMOUNT_CEILING = "100000000"
"""A running total reaching this absolute value no longer fits decimal(10,2)."""

OUTCOME_COLUMNS = ["seq", "appointment_id", "outcome"]


def visit_failure() -> Column:
    """Checks 1 to 5 over the joined visit columns ``status`` and ``_billed``."""
    status = F.col("status")
    return (F.when(F.col("appointment_id").isNull(), F.lit("MISSING_FIELD"))
            .when(status.isNull(), F.lit("UNKNOWN_APPOINTMENT"))
            .when(status == "COMPLETED", F.lit("ALREADY_COMPLETED"))
            .when(status == "CANCELLED", F.lit("CANCELLED"))
            .when(F.col("_billed"), F.lit("ALREADY_BILLED")))


def payload_failure(found: Column) -> Column:
    """Checks 6 to 8 on the shape of the payload, given its elements."""
    return (F.when(found.isNull(), F.lit("NOT_AN_ARRAY"))
            .when(F.size(found) == 0, F.lit("NO_PROCEDURES"))
            .when(F.size(found) > MAX_PROCEDURES, F.lit("TOO_MANY_PROCEDURES")))


def _with_visits(t: ClinicTables, requests: DataFrame) -> DataFrame:
    visits = t.appointment.select("appointment_id", "patient_id", "starts_at", "status")
    billed = (t.invoice_item.join(requests.select("appointment_id"), "appointment_id", "left_semi")
              .groupBy("appointment_id").agg(F.lit(True).alias("_billed")))
    return requests.join(visits, "appointment_id", "left").join(billed, "appointment_id", "left")


def check_completable(t: ClinicTables, requests: DataFrame) -> DataFrame:
    """Whether each request names a visit that can still be completed and billed (checks 1 to 5)."""
    return (_with_visits(t, requests)
            .select("seq", "appointment_id", F.coalesce(visit_failure(), F.lit("OK")).alias("visit_outcome")))


def parse_procedures(requests: DataFrame) -> DataFrame:
    """One row per element of every payload that is an array of 1 to 3 elements, with its verdict."""
    return (requests.select("seq", F.explode(parsed_elements(F.col("payload"))).alias("e"))
            .select("seq", F.col("e.position").cast("int").alias("position"),
                    F.col("e.procedure_id").alias("procedure_id"), F.col("e.quantity").alias("quantity"),
                    F.col("e.outcome").alias("element_outcome")))


def _priced(df: DataFrame, price_list: DataFrame, with_parse_checks: bool) -> DataFrame:
    """Add ``_element_failure`` and ``_amount`` from the parsed ``_els`` column.

    Each element position is one broadcast lookup in the price list.  The walk
    keeps a running total in exact decimals; the first element that fails gives
    the failure.
    """
    prices = price_list.select("procedure_id", "price")
    out = df
    running = None
    failures = []
    n = F.coalesce(F.size("_els"), F.lit(0))
    limit = F.lit(MONEY_LIMIT).cast(MONEY)
    ceiling = F.lit(AMOUNT_CEILING).cast("decimal(10,0)")
    for i in range(MAX_PROCEDURES):
        element = F.try_element_at("_els", F.lit(i + 1))
        out = out.withColumn(f"_pid{i}", element.getField("procedure_id").cast("bigint"))
        out = out.join(prices.select(F.col("procedure_id").alias(f"_pid{i}"), F.col("price").alias(f"_price{i}")),
                       f"_pid{i}", "left")
        price = F.col(f"_price{i}")
        term = price * element.getField("quantity")
        running = term if running is None else running + term
        verdict = element.getField("outcome")
        check = F.when(n <= i, F.lit(None))
        if with_parse_checks:
            check = check.when(verdict != "OK", verdict)
        check = (check.when(price.isNull(), F.lit("UNKNOWN_PROCEDURE"))
                 .when((F.abs(price) > limit) | (F.abs(running) >= ceiling), F.lit("AMOUNT_OVERFLOW")))
        failures.append(check)
        out = out.withColumn(f"_run{i}", running)
        running = F.col(f"_run{i}")
    amount = F.coalesce(*[F.when(n == i + 1, F.col(f"_run{i}")) for i in range(MAX_PROCEDURES)])
    out = out.withColumn("_element_failure", F.coalesce(*failures)).withColumn("_amount", amount)
    return out.drop(*[f"_{c}{i}" for c in ("pid", "price", "run") for i in range(MAX_PROCEDURES)])


def price_procedures(requests: DataFrame, price_list: DataFrame) -> DataFrame:
    """Price payloads whose elements all parse: UNKNOWN_PROCEDURE, AMOUNT_OVERFLOW or OK with the amount."""
    parsed = requests.select("seq", parsed_elements(F.col("payload")).alias("_els")).where(
        F.forall("_els", lambda e: e.getField("outcome") == "OK"))
    priced = _priced(parsed, price_list, with_parse_checks=False)
    outcome = F.coalesce(F.col("_element_failure"), F.lit("OK"))
    return priced.select("seq", outcome.alias("price_outcome"),
                         F.when(outcome == "OK", F.col("_amount")).cast(MONEY).alias("amount"))


def decide(t: ClinicTables, requests: DataFrame) -> DataFrame:
    """Requests with ``failure``, the first failing check against the starting tables (null if none).

    Also carries what an accepted request needs: ``insurer_id`` of the chosen
    card, the parsed elements ``_els`` and the priced ``amount``.
    """
    # A payload's elements are found once, for its shape and for their fields.
    parsed = (requests.withColumn("_found", elements(F.col("payload")))
              .withColumn("_els", parsed_elements(F.col("payload"), F.col("_found")))
              .withColumn("_shape_failure", payload_failure(F.col("_found"))).drop("_found"))
    r = _priced(with_coverage(_with_visits(t, parsed), t.coverage), t.price_list, with_parse_checks=True)
    failure = F.coalesce(visit_failure(), F.col("_shape_failure"),
                         F.when(F.col("coverage_id").isNull(), F.lit("NO_COVERAGE")),
                         F.col("_element_failure"))
    return (r.withColumn("failure", failure)
            .withColumn("amount", F.when(F.col("failure").isNull(), F.col("_amount").cast(MONEY)))
            .drop("_billed", "_shape_failure", "_element_failure", "_amount"))


def settle(decided: DataFrame, completed_before: DataFrame | None = None) -> DataFrame:
    """Apply the winner rule: lowest passing seq per visit, later ones ALREADY_COMPLETED.

    ``completed_before`` lists visit ids completed by earlier batches; their
    requests fail with ALREADY_COMPLETED unless the visit is missing.
    """
    judged = decided
    if completed_before is not None:
        done = completed_before.select("appointment_id").distinct().withColumn("_done", F.lit(True))
        judged = (judged.join(done, "appointment_id", "left")
                  .withColumn("failure", F.when(
                      F.col("_done") & ~F.coalesce(F.col("failure").isin("MISSING_FIELD", "UNKNOWN_APPOINTMENT"),
                                                   F.lit(False)),
                      F.lit("ALREADY_COMPLETED")).otherwise(F.col("failure")))
                  .drop("_done"))
    winners = (judged.where(F.col("failure").isNull() & F.col("appointment_id").isNotNull())
               .groupBy("appointment_id").agg(F.min("seq").alias("_winner")))
    outcome = (F.when(F.col("seq") > F.col("_winner"), F.lit("ALREADY_COMPLETED"))
               .when(F.col("failure").isNotNull(), F.col("failure"))
               .otherwise(F.lit("ACCEPTED")))
    return judged.join(winners, "appointment_id", "left").withColumn("outcome", outcome).drop("_winner")


def open_invoices(invoice: DataFrame, as_of: str) -> DataFrame:
    """The invoices that can receive new items: pending and issued in the month of ``as_of``."""
    month = F.trunc(as_of_date(as_of), "month")
    return invoice.where((F.col("status") == "PENDING") & (F.trunc("issued_on", "month") == month))


def find_or_open_invoices(invoice: DataFrame, accepted: DataFrame, as_of: str, base: int | None = None,
                          order: tuple[str, ...] = ("seq",)) -> DataFrame:
    """Per insurer billed by ``accepted``: the highest pending invoice issued in the month of
    ``as_of`` (``is_new`` false), or a new invoice numbered above the largest id, ordered by
    the insurer's first accepted request in the order of the columns ``order``.  ``invoice`` may be
    the whole table or any part of it that holds its open invoices; ``base`` is then required."""
    billed = accepted.groupBy("insurer_id").agg(F.min(F.struct(*order)).alias("_first"))
    open_now = open_invoices(invoice, as_of).groupBy("insurer_id").agg(F.max("invoice_id").alias("_open_id"))
    chosen = materialize(billed.join(open_now, "insurer_id", "left"))
    if base is None:
        base = next_id_base(invoice, "invoice_id")
    fresh = number_rows(chosen.where(F.col("_open_id").isNull()), ["_first"], "invoice_id", base + 1)
    return (chosen.where(F.col("_open_id").isNotNull())
            .select("insurer_id", F.col("_open_id").alias("invoice_id"), F.lit(False).alias("is_new"))
            .unionByName(fresh.select("insurer_id", "invoice_id", F.lit(True).alias("is_new"))))


def billed_lines(accepted: DataFrame) -> DataFrame:
    """``(appointment_id, procedure_id, quantity)`` per accepted visit and procedure: the last
    element with that procedure in array order decides the quantity."""
    return (accepted.select("appointment_id", F.explode("_els").alias("e"))
            .groupBy("appointment_id", F.col("e.procedure_id").cast("bigint").alias("procedure_id"))
            .agg(F.max_by(F.col("e.quantity"), F.col("e.position")).cast("int").alias("quantity")))


def refresh_touched_totals(invoice: DataFrame, all_items: DataFrame, new_items: DataFrame) -> DataFrame:
    """Invoices that received a new item get total = sum of all their non-null item amounts;
    every other invoice keeps its stored total.

    ``all_items`` holds ``(invoice_id, amount)`` rows: item rows, or per-invoice
    partial sums of them, since a sum of partial sums is the sum.
    """
    touched = new_items.select("invoice_id").distinct()
    sums = (all_items.select("invoice_id", "amount").join(touched, "invoice_id", "left_semi")
            .groupBy("invoice_id").agg(F.coalesce(F.sum("amount"), F.lit(0)).cast(TOTAL).alias("_new_total")))
    return (invoice.join(sums, "invoice_id", "left")
            .withColumn("total", F.coalesce("_new_total", F.col("total")).cast(TOTAL))
            .drop("_new_total").select(*invoice.columns))


@dataclass(frozen=True)
class BillingRun:
    judged: DataFrame
    """Every distinct request with its outcome and the decision columns (stored)."""
    invoices_chosen: DataFrame
    """``(insurer_id, invoice_id, is_new)`` per insurer that received an item."""
    new_items: DataFrame
    """``(item_id, invoice_id, appointment_id, amount)`` per accepted request."""
    tables: ClinicTables
    """The tables after the run."""

    @property
    def outcomes(self) -> DataFrame:
        return self.judged.select(*OUTCOME_COLUMNS)

    def results(self) -> DataFrame:
        """One row per request; accepted ones with insurer, invoice, item, amount and new invoice total."""
        items = self.new_items.select("appointment_id", "invoice_id", "item_id", "amount")
        totals = self.tables.invoice.select("invoice_id", F.col("total").alias("invoice_total"))
        accepted = (self.judged.where(F.col("outcome") == "ACCEPTED").select("seq", "appointment_id", "insurer_id")
                    .join(items, "appointment_id").join(totals, "invoice_id", "left"))
        return (self.judged.select(*OUTCOME_COLUMNS).join(accepted.drop("appointment_id"), "seq", "left")
                .select("seq", "appointment_id", "outcome", "insurer_id", "invoice_id", "item_id",
                        F.col("amount").cast(MONEY).alias("amount"),
                        F.col("invoice_total").cast(TOTAL).alias("invoice_total")))


def number_items(accepted: DataFrame, chosen: DataFrame, item_base: int, order: tuple[str, ...] = ("seq",)) -> DataFrame:
    """One new item per accepted request, ids above ``item_base`` in the given order, on the chosen invoice."""
    return (number_rows(accepted.select(*order, "appointment_id", "insurer_id", "amount"), list(order), "item_id", item_base + 1)
            .join(chosen.select("insurer_id", "invoice_id"), "insurer_id")
            .select("item_id", "invoice_id", "appointment_id", F.col("amount").cast(MONEY).alias("amount")))


def opened_invoices(chosen: DataFrame, as_of: str) -> DataFrame:
    """Invoice rows for the invoices a run opens: pending, issued on the reference date, zero total."""
    return chosen.where(F.col("is_new")).select(
        "invoice_id", "insurer_id", as_of_date(as_of).alias("issued_on"), F.lit(0).cast(TOTAL).alias("total"),
        F.lit("PENDING").alias("status"))


def add_items(t: ClinicTables, accepted: DataFrame, as_of: str, invoice_base: int | None = None, item_base: int | None = None,
              order: tuple[str, ...] = ("seq",)) -> tuple[DataFrame, DataFrame, ClinicTables]:
    """Bill each row ``(*order, appointment_id, insurer_id, amount)`` of a materialised frame, numbered in the given order.

    Returns the invoices chosen, the new items, and the tables with both and with fresh totals.
    """
    chosen = find_or_open_invoices(t.invoice, accepted, as_of, invoice_base, order)
    if item_base is None:
        item_base = next_id_base(t.invoice_item, "item_id")
    items = number_items(accepted, chosen, item_base, order)
    all_items = t.invoice_item.unionByName(items.select(*t.invoice_item.columns))
    invoice = refresh_touched_totals(t.invoice.unionByName(opened_invoices(chosen, as_of)), all_items, items)
    return chosen, items, t.with_tables(invoice=invoice, invoice_item=all_items)


def apply_accepted(t: ClinicTables, judged: DataFrame, as_of: str, invoice_base: int | None = None,
                   item_base: int | None = None, order: tuple[str, ...] = ("seq",)) -> tuple[DataFrame, DataFrame, ClinicTables]:
    """The five effects of the accepted requests in ``judged`` (a materialised frame), numbered in the given order."""
    accepted = judged.where(F.col("outcome") == "ACCEPTED")
    chosen, items, billed = add_items(t, accepted, as_of, invoice_base, item_base, order)
    appointment = update_where(t.appointment, accepted, ["appointment_id"], {"status": F.lit("COMPLETED")})
    lines = upsert(t.appointment_procedure, billed_lines(accepted), ["appointment_id", "procedure_id"], ["quantity"])
    return chosen, items, billed.with_tables(appointment=appointment, appointment_procedure=lines)


def complete_and_bill(t: ClinicTables, requests: DataFrame, as_of: str) -> BillingRun:
    """Bill a batch of distinct requests against the starting tables."""
    # The decisions feed both the winner rule and every output, so they are computed once.
    judged = stored(settle(stored(decide(t, requests).drop("payload"))))
    chosen, items, tables = apply_accepted(t, judged, as_of)
    return BillingRun(judged, chosen, items, tables)
