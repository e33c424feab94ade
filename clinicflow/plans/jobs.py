"""One job per report or run, each reading the clinic tables under ``root``.

The parameters of the standard runs are module constants: the reference
instant, the insurer of the completed-visits listing, the days of the
agenda listings and the purge cutoff.  Jobs that store results write below
the shared folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow import AS_OF
from clinicflow.operators import (access, billing, booking, changes, corrections, coverage, imports, quality, rebooking, receivables, repairs,
                                  reports, sessions, statements, visits)
from clinicflow.plans import arrival, clinic_days, loading, summary
from clinicflow.schema import APPOINTMENT, APPOINTMENT_PROCEDURE, INVOICE
from clinicflow.session import fresh_dir, materialize, shared_root
from clinicflow.sources.tables import (ClinicTables, distinct_feed, read_clinic, read_coverage_starts, read_feed, read_login_sessions,
                                       read_visit_exports)
from clinicflow.streaming import access as access_stream
from clinicflow.streaming import items as item_stream
from clinicflow.streaming import requests as request_stream

LISTED_INSURER = 1
LISTED_DAY = "2025-06-16"
SCHEDULED_DAY = "2026-04-15"
PURGE_CUTOFF = "2024-07-01 00:00:00"
AGING_DAY = "2026-03-25"
OFFERED_DAYS = 14
SUMMARY_STORE = "monthly_billing_summary"
"""Folder below the shared root that holds the current summary and its earlier versions."""


def _t(spark: SparkSession, root: str) -> ClinicTables:
    return read_clinic(spark, root)


BILLED_TABLES = ("appointment", "appointment_procedure", "invoice", "invoice_item")
"""The tables that billing changes."""


def write_tables(t: ClinicTables, out: str, *names: str) -> None:
    for name in names:
        getattr(t, name).write.parquet(f"{out}/{name}.parquet")


def _requests(spark: SparkSession, root: str, name: str) -> DataFrame:
    return distinct_feed(read_feed(spark, root, name), name)


# Reports

def daily_agenda(spark, root):
    return reports.daily_agenda(_t(spark, root))


def completed_by_insurer(spark, root):
    return reports.completed_by_insurer(_t(spark, root), LISTED_INSURER)


def appointments_on_date(spark, root):
    return reports.appointments_on_date(_t(spark, root), LISTED_DAY)


def scheduled_on_date(spark, root):
    return reports.appointments_on_date(_t(spark, root), SCHEDULED_DAY, status="SCHEDULED")


def monthly_billing(spark, root):
    return reports.monthly_billing(_t(spark, root))


def monthly_billing_by_status(spark, root):
    return reports.monthly_billing(_t(spark, root), by_status=True)


def monthly_billing_approx(spark, root):
    return reports.monthly_billing(_t(spark, root), approximate=True)


def unbilled_completed_visits(spark, root):
    return reports.unbilled_completed_visits(_t(spark, root))


def scheduled_without_coverage(spark, root):
    return reports.scheduled_without_coverage(_t(spark, root))


def resolve_coverage(spark, root):
    return reports.coverage_by_visit(_t(spark, root))


def resolve_coverage_by_request(spark, root):
    t = _t(spark, root)
    reqs = _requests(spark, root, "billing_request").select("seq", "appointment_id")
    visits = t.appointment.join(reqs.select("appointment_id").distinct(), "appointment_id", "left_semi")
    cover = reports.resolve_coverage(visits, t.coverage)
    return (reqs.join(t.appointment.select("appointment_id"), "appointment_id")
            .join(cover, "appointment_id", "left")
            .select("seq", "appointment_id", "coverage_id", "insurer_id"))


def recompute_invoice_totals(spark, root):
    t = _t(spark, root)
    fixed = reports.recompute_invoice_totals(t)
    path = fresh_dir(spark, "invoice") + "/invoice.parquet"
    fixed.write.parquet(path)
    return spark.read.schema(INVOICE.schema).parquet(path)


def invoice_total_drift(spark, root):
    return reports.invoice_total_drift(_t(spark, root))


def refresh_billing_summary(spark, root):
    return summary.refresh_summary(spark, _t(spark, root), f"{shared_root(spark)}/{SUMMARY_STORE}")


def purge_appointments(spark, root):
    t = _t(spark, root)
    old = t.appointment.where(F.col("starts_at") < F.lit(PURGE_CUTOFF).cast("timestamp_ntz"))
    outcomes, remaining = changes.guarded_delete(t.appointment, old, t.appointment_procedure, t.invoice_item)
    outcomes = materialize(outcomes)
    remaining.write.parquet(fresh_dir(spark, "appointment") + "/appointment.parquet")
    return outcomes


def insert_ignore_invoice_items(spark, root):
    t = _t(spark, root)
    empty = t.invoice_item.limit(0)
    return changes.insert_ignore(empty, t.invoice_item, [["item_id"], ["appointment_id"]], "item_id")


def invoice_aging(spark, root):
    return receivables.invoice_aging(_t(spark, root), AGING_DAY)


def audit_billed_amounts(spark, root):
    return receivables.audit_billed_amounts(_t(spark, root))


def audit_billed_coverage(spark, root):
    return receivables.audit_billed_coverage(_t(spark, root), read_coverage_starts(spark, root))


def merge_coverage_periods(spark, root):
    """Write each patient's coverage history and the cards that can't be part of one."""
    out = fresh_dir(spark, "coverage_periods")
    periods, set_aside = coverage.coverage_periods(_t(spark, root).coverage, read_coverage_starts(spark, root))
    periods.write.parquet(f"{out}/coverage_period.parquet")
    set_aside.write.parquet(f"{out}/set_aside.parquet")
    return spark.read.parquet(f"{out}/coverage_period.parquet")


def itemise_invoices(spark, root):
    """Write the itemised invoices, one folder per insurer, and the procedures behind each item as a table of their own."""
    out = fresh_dir(spark, "statements")
    lines = statements.itemise_invoices(_t(spark, root))
    # Rows of one insurer go to few files; adaptive execution splits the largest insurers.
    lines.hint("rebalance", "insurer_id").write.partitionBy("insurer_id").parquet(f"{out}/statement.parquet")
    written = spark.read.schema(lines.schema).parquet(f"{out}/statement.parquet")
    written.select("item_id", F.inline("procedures")).write.parquet(f"{out}/statement_procedure.parquet")
    return written.drop("insurer_id")


def doctor_utilisation(spark, root):
    return visits.doctor_utilisation(_t(spark, root))


def patient_visit_history(spark, root):
    return visits.patient_visit_history(_t(spark, root))


def free_slots(spark, root):
    return visits.free_slots(_t(spark, root), AS_OF, OFFERED_DAYS)


# Data quality

def check_not_null(spark, root):
    return quality.check_not_null(_t(spark, root))


def check_domains(spark, root):
    return quality.check_domains(_t(spark, root))


def check_widths(spark, root):
    return quality.check_widths(_t(spark, root))


def check_unique(spark, root):
    return quality.check_unique(_t(spark, root))


def check_scheduled_slots(spark, root):
    return quality.check_scheduled_slots(_t(spark, root).appointment)


def check_foreign_keys(spark, root):
    return quality.check_foreign_keys(_t(spark, root))


def check_billable(spark, root):
    t = _t(spark, root)
    return quality.check_billable(t.invoice_item, t.appointment)


def validate_clinic_tables(spark, root):
    report = quality.validate_clinic_tables(_t(spark, root))
    path = fresh_dir(spark, "violations") + "/violations.parquet"
    report.write.parquet(path)
    return spark.read.parquet(path)


def load_clinic_tables(spark, root):
    return loading.load_clinic_tables(spark, root, fresh_dir(spark, "clinic"))


def repair_clinic_tables(spark, root):
    """Write the tables with their misspelt statuses and tax ids repaired, and report every change."""
    out = fresh_dir(spark, "repair")
    changed, tables = repairs.repair_clinic_tables(_t(spark, root))
    write_tables(tables, out, *repairs.REPAIRS)
    changed.write.parquet(f"{out}/changes.parquet")
    return spark.read.parquet(f"{out}/changes.parquet")


def import_visit_exports(spark, root):
    """Add exported visits to the appointment table and set the other lines aside, with what is wrong with them."""
    t, out = _t(spark, root), fresh_dir(spark, "visit_import")
    imports.import_visits(read_visit_exports(spark, root), t.appointment).write.parquet(f"{out}/lines.parquet")
    lines = spark.read.parquet(f"{out}/lines.parquet")
    loaded = lines.where("outcome = 'LOADED'").select(*t.appointment.columns)
    t.appointment.unionByName(loaded).write.parquet(f"{out}/appointment.parquet")
    lines.where("outcome != 'LOADED'").select("file_name", "line_id", "outcome", "line").write.parquet(f"{out}/set_aside.parquet")
    return lines.select("line_id", "outcome", *t.appointment.columns)


# Booking

def check_calendar(spark, root):
    return booking.check_calendar(_requests(spark, root, "booking_request"), AS_OF)


def resolve_slots(spark, root):
    return booking.resolve_slots(_requests(spark, root, "booking_request"), _t(spark, root).appointment)


def assign_booking_ids(spark, root):
    return booking.assign_booking_ids(_requests(spark, root, "booking_request"), _t(spark, root).appointment)


def _booking_run(spark, root) -> booking.BookingRun:
    return booking.book_appointments(_t(spark, root), _requests(spark, root, "booking_request"), AS_OF)


def book_appointments(spark, root):
    run = _booking_run(spark, root)
    out = fresh_dir(spark, "booking")
    run.tables.appointment.write.parquet(f"{out}/appointment.parquet")
    run.outcomes.write.parquet(f"{out}/booking_outcome.parquet")
    return spark.read.parquet(f"{out}/booking_outcome.parquet")


def booking_outcome_counts(spark, root):
    return booking.outcome_counts(_booking_run(spark, root).outcomes)


def appointments_after_booking(spark, root):
    return _booking_run(spark, root).tables.appointment


def agenda_after_booking(spark, root):
    return reports.daily_agenda(_booking_run(spark, root).tables)


def book_in_arrival_batches(spark, root):
    outcomes, after = arrival.book_in_arrival_batches(_t(spark, root), _requests(spark, root, "booking_request"), AS_OF)
    write_tables(after, fresh_dir(spark, "booking_by_day"), "appointment")
    return outcomes


def rebook_taken_slots(spark, root):
    """Offer each request that lost its slot the doctor's next free one."""
    requests = materialize(_requests(spark, root, "booking_request").select("seq", "patient_id", "doctor_id", "starts_at", "note"))
    run = booking.book_appointments(_t(spark, root), requests, AS_OF)
    lost = requests.join(run.outcomes.where("outcome = 'SLOT_TAKEN'").select("seq"), "seq")
    taken = booking.scheduled_slots(booking.future_visits(run.tables.appointment, AS_OF))
    return rebooking.offer_next_slots(lost, taken)


# Billing

def check_completable(spark, root):
    return billing.check_completable(_t(spark, root), _requests(spark, root, "billing_request"))


def parse_procedures(spark, root):
    return billing.parse_procedures(_requests(spark, root, "billing_request"))


def price_procedures(spark, root):
    return billing.price_procedures(_requests(spark, root, "billing_request"), _t(spark, root).price_list)


def _billing_run(spark, root) -> billing.BillingRun:
    return billing.complete_and_bill(_t(spark, root), _requests(spark, root, "billing_request"), AS_OF)


def complete_and_bill(spark, root):
    run = _billing_run(spark, root)
    out = fresh_dir(spark, "billing")
    run.tables.appointment.write.parquet(f"{out}/appointment.parquet")
    run.tables.appointment_procedure.write.parquet(f"{out}/appointment_procedure.parquet")
    run.tables.invoice.write.parquet(f"{out}/invoice.parquet")
    t = _t(spark, root)
    t.invoice_item.write.parquet(f"{out}/invoice_item.parquet")
    run.new_items.write.mode("append").parquet(f"{out}/invoice_item.parquet")
    run.outcomes.write.parquet(f"{out}/billing_outcome.parquet")
    return spark.read.parquet(f"{out}/billing_outcome.parquet")


def billing_outcome_counts(spark, root):
    return booking.outcome_counts(_billing_run(spark, root).outcomes)


def find_or_open_invoices(spark, root):
    return _billing_run(spark, root).invoices_chosen


def appointments_after_billing(spark, root):
    return _billing_run(spark, root).tables.appointment


def upsert_billed_lines(spark, root):
    return _billing_run(spark, root).tables.appointment_procedure


def items_after_billing(spark, root):
    return _billing_run(spark, root).new_items


def invoices_after_billing(spark, root):
    return _billing_run(spark, root).tables.invoice


def monthly_billing_after_billing(spark, root):
    return reports.monthly_billing(_billing_run(spark, root).tables)


def billing_request_results(spark, root):
    return _billing_run(spark, root).results()


def bill_in_arrival_batches(spark, root):
    outcomes, after = arrival.bill_in_arrival_batches(_t(spark, root), _requests(spark, root, "billing_request"), AS_OF)
    write_tables(after, fresh_dir(spark, "billing_by_day"), *BILLED_TABLES)
    return outcomes


def bill_backlog(spark, root):
    """Bill the completed visits that were never billed and write the tables."""
    outcomes, after = corrections.bill_backlog(_t(spark, root), AS_OF)
    write_tables(after, fresh_dir(spark, "backlog"), "invoice", "invoice_item")
    return outcomes


def correct_billed_insurers(spark, root):
    """Move wrongly billed visits to the insurer that covered the patient and write the tables."""
    outcomes, after = corrections.correct_billed_insurers(_t(spark, root), read_coverage_starts(spark, root), AS_OF)
    write_tables(after, fresh_dir(spark, "insurer_correction"), "invoice", "invoice_item")
    return outcomes


# Access

def audit_access(spark, root):
    return access.audit_access(read_feed(spark, root, "access_log"))


def access_denials_by_user(spark, root):
    return access.denials_by_user(access.audit_access(read_feed(spark, root, "access_log")))


def review_user_roles(spark, root):
    return access.review_user_roles(read_feed(spark, root, "access_log"))


def audit_login_sessions(spark, root):
    """Accesses and denials of each login session, and of each account outside its sessions."""
    log = distinct_feed(read_feed(spark, root, "access_log"), "access_log")
    return sessions.audit_sessions(log.select("user_name", "logged_at", (~access.access_allowed()).alias("denied")),
                                   read_login_sessions(spark, root))


# Days

def _clinic_days(spark, root) -> clinic_days.ClinicDays:
    out = fresh_dir(spark, "clinic_days")
    run = clinic_days.run_clinic_days(_t(spark, root), _requests(spark, root, "booking_request"),
                                      _requests(spark, root, "billing_request"), AS_OF, out)
    write_tables(run.tables, out, *BILLED_TABLES)
    run.outcomes.write.parquet(f"{out}/outcomes.parquet")
    return run


def run_clinic_days(spark, root):
    """Book and bill day by day, keeping the monthly summary current; returns each day's closing figures."""
    return _clinic_days(spark, root).figures


def log_status_changes(spark, root):
    """Every change of a visit's status while the clinic runs day by day, with the request that caused it."""
    return _clinic_days(spark, root).status_log


# Streams (the feed files under ``root`` are read as they land)

def stream_bookings(spark, root):
    return request_stream.stream_bookings(spark, _t(spark, root), root, fresh_dir(spark, "stream_bookings"), AS_OF)


def stream_billing_requests(spark, root):
    t, out = _t(spark, root), fresh_dir(spark, "stream_billing")
    outcomes = request_stream.stream_billing_requests(spark, t, root, out, AS_OF)
    write_tables(request_stream.billed_tables(spark, t, out), f"{out}/tables", *BILLED_TABLES)
    return outcomes


def stream_invoice_items(spark, root):
    return item_stream.stream_invoice_items(spark, _t(spark, root), root, fresh_dir(spark, "stream_items"))


def invoice_totals_after_item_stream(spark, root):
    t, out = _t(spark, root), fresh_dir(spark, "stream_items")
    item_stream.stream_invoice_items(spark, t, root, out)
    return item_stream.invoice_totals(spark, t, out)


def stream_monthly_billing(spark, root):
    t, out = _t(spark, root), fresh_dir(spark, "stream_items")
    item_stream.stream_invoice_items(spark, t, root, out)
    return item_stream.monthly_summary(spark, t, out)


def stream_access_audit(spark, root):
    return access_stream.stream_access_audit(spark, root, fresh_dir(spark, "stream_access"))


def apply_defaults_to(rows: DataFrame, table: str, as_of: str = AS_OF) -> DataFrame:
    spec = {"appointment": APPOINTMENT, "appointment_procedure": APPOINTMENT_PROCEDURE, "invoice": INVOICE}[table]
    return changes.apply_defaults(rows, spec, as_of)
