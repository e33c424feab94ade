"""Batch billing equals serving the requests one at a time in seq order."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clinicflow import AS_OF
from clinicflow.operators import billing
from clinicflow.plans import arrival
from clinicflow.sources.tables import distinct_feed, read_clinic, read_feed
from tests.serial_model import bill_serially

AS_OF_TS = dt.datetime.fromisoformat(AS_OF)


def _plain(df):
    return [r.asDict() for r in df.collect()]


@pytest.fixture(scope="module")
def small_run(spark, sf_small):
    t = read_clinic(spark, sf_small)
    reqs = distinct_feed(read_feed(spark, sf_small, "billing_request"), "billing_request")
    tables = {n: _plain(df) for n, df in t.as_dict().items()}
    requests = sorted(_plain(reqs), key=lambda r: r["seq"])
    return t, reqs, tables, requests


def test_outcomes_match_serial_model(small_run):
    t, reqs, tables, requests = small_run
    expected, _, _, _ = bill_serially(tables, requests, AS_OF_TS)
    run = billing.complete_and_bill(t, reqs, AS_OF)
    got = {r.seq: r.outcome for r in run.outcomes.collect()}
    assert got == expected
    assert len(set(got.values())) >= 14


def test_effects_match_serial_model(small_run):
    t, reqs, tables, requests = small_run
    _, items, invoices, lines = bill_serially(tables, requests, AS_OF_TS)
    run = billing.complete_and_bill(t, reqs, AS_OF)
    got_items = sorted((r.item_id, r.invoice_id, r.appointment_id, r.amount) for r in run.new_items.collect())
    assert got_items == sorted(items)
    got_invoices = {r.invoice_id: (r.insurer_id, r.issued_on, r.total, r.status) for r in run.tables.invoice.collect()}
    assert got_invoices == {k: (v["insurer_id"], v["issued_on"], v["total"], v["status"]) for k, v in invoices.items()}
    got_lines = sorted((r.appointment_id, r.procedure_id, r.quantity) for r in run.tables.appointment_procedure.collect())
    want_lines = sorted((a, p, q) for (a, p), qs in lines.items() for q in qs)
    assert got_lines == want_lines
    accepted = {r.appointment_id for r in run.outcomes.where(F.col("outcome") == "ACCEPTED").collect()}
    statuses = {r.appointment_id: r.status for r in run.tables.appointment.collect()}
    assert all(statuses[a] == "COMPLETED" for a in accepted)
    assert sum(1 for r in tables["appointment"] if statuses[r["appointment_id"]] != r["status"]) == len(
        [a for a in accepted if next(x for x in tables["appointment"] if x["appointment_id"] == a)["status"]
         != "COMPLETED"])


def test_arrival_batches_match_serial_model_by_day(small_run):
    t, reqs, tables, requests = small_run
    by_day = sorted(requests, key=lambda r: (r["received_at"].date(), r["seq"]))
    expected, items, invoices, lines = bill_serially(tables, by_day, AS_OF_TS)
    outcomes, after = arrival.bill_in_arrival_batches(t, reqs, AS_OF)
    assert {r.seq: r.outcome for r in outcomes.collect()} == expected
    before = {r["item_id"] for r in tables["invoice_item"]}
    assert sorted((r.item_id, r.invoice_id, r.appointment_id, r.amount) for r in after.invoice_item.collect()
                  if r.item_id not in before) == sorted(items)
    assert {r.invoice_id: (r.insurer_id, r.issued_on, r.total, r.status) for r in after.invoice.collect()} == {
        k: (v["insurer_id"], v["issued_on"], v["total"], v["status"]) for k, v in invoices.items()}
    assert sorted((r.appointment_id, r.procedure_id, r.quantity) for r in after.appointment_procedure.collect()) == sorted(
        (a, p, q) for (a, p), quantities in lines.items() for q in quantities)
    completed = {r["appointment_id"] for r in requests if expected[r["seq"]] == "ACCEPTED"}
    assert {r.appointment_id: r.status for r in after.appointment.collect()} == {
        r["appointment_id"]: "COMPLETED" if r["appointment_id"] in completed else r["status"] for r in tables["appointment"]}
