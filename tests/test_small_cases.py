"""Checks, the agenda, slots and the access audit on small made-up rows, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from clinicflow.operators import access, booking, quality, reports
from tests.small_clinic import bookings, clinic, rows, ts


def found(df) -> set[tuple]:
    listed = [tuple(r) for r in df.collect()]
    assert len(listed) == len(set(listed))
    return set(listed)


def test_widths_count_letters_and_spare_trailing_spaces(spark):
    t = clinic(spark, patient=[(1, "é" * 100, "t" * 14, None, "1" * 21, None), (2, "x" * 100 + "   ", "t" * 15, None, None, "e" * 101)],
               price_list=[(61, "d" * 101, Decimal("99999999.99")), (62, None, Decimal("100000000.00")), (63, "", Decimal("-100000000.00"))],
               invoice_item=[(81, 71, 51, Decimal("123456789.00")), (82, 71, 52, None)])
    assert {(table, key) for table, _, key in found(quality.check_widths(t))} == {
        ("patient", "1"), ("patient", "2"), ("price_list", "61"), ("price_list", "62"), ("price_list", "63"), ("invoice_item", "81")}
    assert quality.check_widths(t).where("table_name = 'patient'").count() == 3


def test_rows_without_a_parent(spark):
    t = clinic(spark, coverage=[(41, 11, 32, None, None), (42, 99, 98, None, None), (43, None, 31, None, None)],
               appointment=[(51, 12, 21, None, None, None), (52, 12, 99, None, None, None)],
               appointment_procedure=[(51, 61, 1), (51, 99, 1), (98, 61, 1)], invoice=[(71, 97, None, None, None)],
               invoice_item=[(81, 71, 51, None), (82, 99, 52, None), (83, 71, 97, None)])
    orphans = quality.check_foreign_keys(t)
    assert sorted((r.table_name, r.row_key) for r in orphans.collect()) == [("appointment", "52"), ("appointment_procedure", "51/99"), ("appointment_procedure", "98/61"), ("coverage", "42"),
                     ("coverage", "42"), ("invoice", "71"), ("invoice_item", "82"), ("invoice_item", "83")]


def test_items_on_visits_that_are_not_completed(spark):
    visits = [(k, 11, 21, None, status, None) for k, status in enumerate(["COMPLETED", "completed", "SCHEDULED", None, "COMPLETED "])]
    t = clinic(spark, appointment=visits, invoice_item=[(80 + k, 71, k, None) for k in range(6)])
    assert found(quality.check_billable(t.invoice_item, t.appointment)) == {
        (81, 1, "completed"), (82, 2, "SCHEDULED"), (83, 3, None), (84, 4, "COMPLETED "), (85, 5, None)}


def test_agenda_lists_every_visit_of_known_people(spark):
    t = clinic(spark, appointment=[*rows()["appointment"][:2], (60, 11, 21, ts("2026-03-20 00:05:59"), None, "x"), (61, 99, 21, ts("2026-03-20 10:00:00"), "SCHEDULED", None),
                                   (62, 11, 99, ts("2026-03-20 10:00:00"), "SCHEDULED", None), (63, 11, 21, None, "SCHEDULED", None)])
    assert found(reports.daily_agenda(t).select("appointment_id", "day", "time_of_day", "doctor", "patient", "status")) == {
        (51, dt.date(2026, 2, 10), "14:30", "Ear", "Otto", "COMPLETED"), (52, dt.date(2026, 3, 20), "07:30", "Bone", "Mira", "SCHEDULED"),
        (60, dt.date(2026, 3, 20), "00:05", "Ear", "Mira", None), (63, None, None, "Ear", "Mira", "SCHEDULED")}


def test_slots_go_to_visits_and_then_to_the_lowest_request(spark):
    taken, free = "2026-04-02 16:00:00", "2026-04-02 16:30:00"
    asking = bookings(spark, [(1, 11, 23, taken), (2, 11, 23, free), (3, None, 23, free), (4, 11, 22, taken), (5, 11, None, free), (6, 11, 23, None), (0, 11, 23, free)])
    assert found(booking.resolve_slots(asking, clinic(spark).appointment)) == {
        (1, "HELD", None), (0, "WON", 0), (2, "LOST", 0), (3, "LOST", 0), (4, "WON", 4)}


def test_accesses_follow_the_roles(spark):
    logged = [("ana", ["front_desk"], "patient", "update", True), ("ana", ["front_desk"], " Patient ", " SELECT", True), ("ana", ["front_desk"], "patient", "DELETE", False),
              ("ana", ["front_desk"], "invoice", "SELECT", False), ("ana", ["front_desk", "billing"], "invoice", "SELECT", True),
              ("bob", ["billing"], "coverage", "SELECT", False), ("bob", ["billing"], "complete_and_bill", "EXECUTE", True),
              ("eve", ["clinic_admin"], "invoice", "TRUNCATE", True), ("eve", ["clinic_admin"], "unknown", "SELECT", False), ("eve", [], "patient", "SELECT", False),
              ("eve", None, "patient", "SELECT", False), (None, ["clinic_admin"], "patient", "SELECT", False), ("eve", ["clinic_admin"], None, "SELECT", False),
              ("eve", ["clinic_admin"], "patient", None, False), ("eve", ["owner"], "patient", "SELECT", False)]
    log = spark.createDataFrame([(k, ts("2026-03-01 08:00:00"), *row[:4]) for k, row in enumerate([*logged, logged[0]])],
                                "event_id long, logged_at timestamp_ntz, user_name string, role_names array<string>, object_name string, action string")
    log = log.unionByName(log.where("event_id = 0"))
    assert sorted((r.event_id, r.allowed) for r in access.audit_access(log).collect()) == [(k, row[4]) for k, row in enumerate([*logged, logged[0]])]
