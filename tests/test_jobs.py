"""Jobs without their own reference SQL, checked against SQL of their parts or a serial model."""

from __future__ import annotations

import datetime as dt

from clinicflow import AS_OF
from clinicflow.plans import arrival, jobs, reference
from clinicflow.schema import TABLES
from clinicflow.sources.tables import distinct_feed, read_clinic, read_feed
from tests.conftest import duck_over
from tests.serial_model import bill_serially, book_serially


def test_load_quarantines_rows_named_by_violations(spark, sf_small):
    con = duck_over(sf_small)
    bad = con.execute(f"SELECT DISTINCT table_name, row_key FROM ({reference.sql('validate_clinic_tables')})").fetchall()
    keys = {}
    for table, key in bad:
        keys.setdefault(table, set()).add(key)
    got = {r.table_name: (r.rows_read, r.rows_loaded, r.rows_quarantined)
           for r in jobs.load_clinic_tables(spark, sf_small).collect()}
    assert set(got) == set(TABLES)
    for name, spec in TABLES.items():
        cols = " || '/' || ".join(f"COALESCE(CAST({c} AS VARCHAR), 'null')" for c in spec.key)
        rows = con.execute(f"SELECT {cols} FROM {name}").fetchall()
        quarantined = sum(1 for (k,) in rows if k in keys.get(name, set()))
        assert got[name] == (len(rows), len(rows) - quarantined, quarantined), name


def test_approximate_summary_within_five_percent(spark, sf_small):
    exact = {(r.insurer_id, r.month): r for r in jobs.monthly_billing(spark, sf_small).collect()}
    approx = {(r.insurer_id, r.month): r for r in jobs.monthly_billing_approx(spark, sf_small).collect()}
    assert exact.keys() == approx.keys()
    for k, e in exact.items():
        a = approx[k]
        assert (a.insurer, a.billed_total) == (e.insurer, e.billed_total)
        if e.billed_appointments == 0:
            assert a.billed_appointments == 0
        else:
            assert abs(a.billed_appointments - e.billed_appointments) <= 0.05 * e.billed_appointments


def _plain(df):
    return [r.asDict() for r in df.collect()]


def test_booking_matches_serial_model(spark, sf_small):
    t = read_clinic(spark, sf_small)
    reqs = distinct_feed(read_feed(spark, sf_small, "booking_request"), "booking_request")
    tables = {n: _plain(df) for n, df in t.as_dict().items()}
    expected = book_serially(tables, sorted(_plain(reqs), key=lambda r: r["seq"]), dt.datetime.fromisoformat(AS_OF))
    got = {r.seq: (r.outcome, r.appointment_id) for r in jobs.book_appointments(spark, sf_small).collect()}
    assert got == expected
    assert len({o for o, _ in got.values()}) == 9


def test_booking_by_day_matches_serial_model(spark, sf_small):
    t = read_clinic(spark, sf_small)
    reqs = distinct_feed(read_feed(spark, sf_small, "booking_request"), "booking_request")
    tables = {n: _plain(df) for n, df in t.as_dict().items()}
    requests = sorted(_plain(reqs), key=lambda r: (r["received_at"].date(), r["seq"]))
    expected = book_serially(tables, requests, dt.datetime.fromisoformat(AS_OF))
    outcomes, after = arrival.book_in_arrival_batches(t, reqs, AS_OF)
    assert {r.seq: (r.outcome, r.appointment_id) for r in outcomes.collect()} == expected
    booked = {expected[r["seq"]][1]: (r["patient_id"], r["doctor_id"], r["starts_at"], "SCHEDULED", r["note"])
              for r in requests if expected[r["seq"]][0] == "ACCEPTED"}
    columns = ("patient_id", "doctor_id", "starts_at", "status", "note")
    assert {r["appointment_id"]: tuple(r[c] for c in columns) for r in _plain(after.appointment)} == booked | {
        r["appointment_id"]: tuple(r[c] for c in columns) for r in tables["appointment"]}


def test_billing_results_carry_item_and_new_total(spark, sf_small):
    t = read_clinic(spark, sf_small)
    reqs = distinct_feed(read_feed(spark, sf_small, "billing_request"), "billing_request")
    tables = {n: _plain(df) for n, df in t.as_dict().items()}
    requests = sorted(_plain(reqs), key=lambda r: r["seq"])
    outcomes, items, invoices, _ = bill_serially(tables, requests, dt.datetime.fromisoformat(AS_OF))
    by_visit = {aid: (item, inv, amount) for item, inv, aid, amount in items}
    for r in jobs.billing_request_results(spark, sf_small).collect():
        assert r.outcome == outcomes[r.seq]
        if r.outcome == "ACCEPTED":
            item, inv, amount = by_visit[r.appointment_id]
            assert (r.item_id, r.invoice_id, r.amount) == (item, inv, amount)
            assert r.insurer_id == invoices[inv]["insurer_id"]
            assert r.invoice_total == invoices[inv]["total"]
        else:
            assert (r.insurer_id, r.invoice_id, r.item_id, r.amount, r.invoice_total) == (None,) * 5
