"""The clinic day by day equals serving each request on its own, in plain Python."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal
from itertools import groupby

from clinicflow import AS_OF
from clinicflow.operators.reports import monthly_billing
from clinicflow.plans import arrival, clinic_days, summary
from clinicflow.session import fresh_dir
from clinicflow.sources.tables import distinct_feed, read_clinic, read_feed
from tests.serial_model import bill_serially, book_serially

AS_OF_TS = dt.datetime.fromisoformat(AS_OF)


def plain(df) -> list[dict]:
    return [r.asDict() for r in df.collect()]


def serve_days(tables: dict, bookings: list[dict], billings: list[dict]) -> tuple[list[tuple], dict, list[tuple]]:
    """Closing figures, outcomes and status changes; ``tables`` is left as after the last day."""
    figures, outcomes, log = [], {}, []
    by_day = lambda rows: {d: list(g) for d, g in groupby(sorted(rows, key=lambda r: (r["received_at"].date(), r["seq"])), lambda r: r["received_at"].date())}
    bookings, billings = by_day(bookings), by_day(billings)
    for day in sorted({*bookings, *billings}):
        booked = book_serially(tables, bookings.get(day, []), AS_OF_TS)
        for r in bookings.get(day, []):
            outcomes["booking", r["seq"]] = booked[r["seq"]]
            if booked[r["seq"]][0] == "ACCEPTED":
                visit = {"appointment_id": booked[r["seq"]][1], "status": "SCHEDULED"} | {c: r[c] for c in ("patient_id", "doctor_id", "starts_at", "note")}
                tables["appointment"].append(visit)
                log.append(("booking", r["seq"], day, visit["appointment_id"], None, "SCHEDULED"))
        billed, items, invoices, lines = bill_serially(tables, billings.get(day, []), AS_OF_TS)
        visits = {v["appointment_id"]: v for v in tables["appointment"]}
        for r in billings.get(day, []):
            outcomes["billing", r["seq"]] = (billed[r["seq"]], r["appointment_id"])
            if billed[r["seq"]] == "ACCEPTED":
                log.append(("billing", r["seq"], day, r["appointment_id"], visits[r["appointment_id"]]["status"], "COMPLETED"))
                visits[r["appointment_id"]]["status"] = "COMPLETED"
        tables["invoice_item"] += [dict(zip(("item_id", "invoice_id", "appointment_id", "amount"), i)) for i in items]
        tables["invoice"] = list(invoices.values())
        tables["appointment_procedure"] = [{"appointment_id": a, "procedure_id": p, "quantity": q} for (a, p), found in lines.items() for q in found]
        statuses = [v["status"] for v in tables["appointment"]]
        figures.append((day, sum(o == "ACCEPTED" for o, _ in booked.values()), len(items), sum((i[3] for i in items), Decimal(0)),
                        statuses.count("SCHEDULED"), statuses.count("COMPLETED"),
                        sum((i["total"] for i in invoices.values() if i["status"] == "PENDING" and i["total"] is not None), Decimal(0))))
    return figures, outcomes, log


def test_days_equal_serving_one_request_at_a_time(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    t = read_clinic(spark, folder)
    # The days before March hold few requests; three days of many keep the test short.
    feeds = [distinct_feed(read_feed(spark, folder, f), f).where("received_at < '2026-02-28' or received_at between '2026-03-09' and '2026-03-12'")
             for f in ("booking_request", "billing_request")]
    # Made-up requests: a visit billed early frees its slot, and a booked visit is billed later.
    top = t.appointment.selectExpr("max(appointment_id)").first()[0]
    held = t.appointment.where("status = 'SCHEDULED' and starts_at > '2026-03-26' and minute(starts_at) % 30 = 0 and second(starts_at) = 0 "
                               "and hour(starts_at) between 7 and 18 and weekday(starts_at) < 5 and doctor_id is not null").orderBy("appointment_id").limit(40).collect()
    at = lambda day, minute: dt.datetime(2026, 3, day, 12, minute)
    payload = '[{"procedure_id": 1}]'
    more_bookings = [(10**18 + k, at(day, k), v.patient_id, v.doctor_id, v.starts_at, None) for k, v in enumerate(held) for day in (9 + k % 3,)]
    more_billings = [(10**18 + k, at(9, k), v.appointment_id, payload) for k, v in enumerate(held)] + [
        (10**18 + 100 + k, at(11, k), top + 1 + k, payload) for k in range(20)]
    feeds[0] = feeds[0].unionByName(spark.createDataFrame(more_bookings, feeds[0].schema))
    feeds[1] = feeds[1].unionByName(spark.createDataFrame(more_billings, feeds[1].schema))

    tables = {n: plain(df) for n, df in t.as_dict().items()}
    figures, outcomes, log = serve_days(tables, *map(plain, feeds))
    out = fresh_dir(spark, "clinic-days")
    run = clinic_days.run_clinic_days(t, *feeds, AS_OF, out)
    assert sorted(tuple(r) for r in run.figures.collect()) == figures
    assert {(r.feed, r.seq): (r.outcome, r.appointment_id) for r in run.outcomes.collect()} == outcomes
    assert sorted((tuple(r) for r in run.status_log.collect()), key=repr) == sorted(log, key=repr)
    assert any(feed == "billing" and visit > top for feed, _, _, visit, _, _ in log)
    for name in ("appointment", "appointment_procedure", "invoice", "invoice_item"):
        columns = getattr(t, name).columns
        want = sorted((tuple(r[c] for c in columns) for r in tables[name]), key=repr)
        assert sorted((tuple(r) for r in getattr(run.tables, name).collect()), key=repr) == want, name
    stored = summary.read_summary(spark, f"{out}/monthly_billing_summary")
    assert sorted(stored.collect(), key=repr) == sorted(monthly_billing(run.tables).collect(), key=repr)


def test_later_days_start_no_more_tasks_than_earlier_ones(spark):
    days = [spark.range(100 * k, 100 * k + 100, numPartitions=6) for k in range(20)]
    so_far = arrival.carried(days)
    assert so_far.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism
    assert sorted(r.id for r in so_far.collect()) == list(range(2000))


def test_the_plan_of_later_days_is_no_longer_than_that_of_earlier_ones(spark):
    judged = arrival.Batches(spark, "judged")
    assert judged.accepted("seq") is None
    plans = []
    for day in range(6):
        judged.add(spark.createDataFrame([(2 * day, "ACCEPTED"), (2 * day + 1, "SLOT_TAKEN")], "seq long, outcome string"))
        plans.append(judged.rows()._jdf.queryExecution().optimizedPlan().toString().count("Relation"))
    assert plans == [1] * 6
    assert sorted(r.seq for r in judged.accepted("seq").collect()) == [0, 2, 4, 6, 8, 10]
