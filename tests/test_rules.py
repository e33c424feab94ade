"""Rule boundaries, booking and billing on a small made-up clinic."""

from __future__ import annotations

import datetime as dt
import json
import os
import random
from decimal import Decimal

from pyspark.sql import functions as F

from clinicflow.functions.payload import MAX_PROCEDURES, parsed_elements
from clinicflow.operators import billing, booking, changes, coverage, quality, reports, visits
from clinicflow.plans import summary
from clinicflow.schema import APPOINTMENT, INVOICE
from tests.serial_model import element_verdict, parse_payload
from tests.small_clinic import AS_OF, billings, bookings, clinic, ts


def outcomes(run, key="seq", col="outcome"):
    return {r[key]: r[col] for r in run.collect()}


def test_recompute_totals(spark):
    t = clinic(spark)
    got = {r.invoice_id: r.total for r in reports.recompute_invoice_totals(t).collect()}
    assert got == {71: Decimal("264.50"), 72: Decimal("0.00")}


def test_completed_by_insurer_repeats_per_card(spark):
    t = clinic(spark)
    assert [r.appointment_id for r in reports.completed_by_insurer(t, 31).collect()] == [51]
    t2 = clinic(spark, coverage=[*t.coverage.collect(), (44, 12, 31, "k-4", None)])
    assert [r.appointment_id for r in reports.completed_by_insurer(t2, 31).collect()] == [51, 51]


def test_appointments_on_date_all_statuses(spark):
    t = clinic(spark)
    assert reports.appointments_on_date(t, "2026-02-10").count() == 2
    assert reports.appointments_on_date(t, "2026-02-10", "COMPLETED").count() == 1


def test_calendar_boundaries(spark):
    reqs = bookings(spark, [(1, 1, 2, "2026-03-26 07:00:00"), (2, 1, 2, "2026-03-26 18:30:00"),
                            (3, 1, 2, "2026-03-26 10:30:45"), (4, 1, 2, "2026-03-26 06:30:00"),
                            (5, 1, 2, "2026-03-26 19:00:00"), (6, 1, 2, "2026-03-26 18:45:00"),
                            (7, 1, 2, AS_OF), (8, 1, 2, "2026-03-28 06:15:00"), (9, 1, 2, None)])
    got = outcomes(booking.check_calendar(reqs, AS_OF), col="calendar_outcome")
    assert got == {1: "OK", 2: "OK", 3: "OK", 4: "OUTSIDE_HOURS", 5: "OUTSIDE_HOURS", 6: "OFF_GRID",
                   7: "NOT_IN_FUTURE", 8: "WEEKEND", 9: "MISSING_FIELD"}


def test_bookings_take_free_slots_in_order(spark):
    slot = "2026-04-07 08:30:00"
    requests = bookings(spark, [(5, 14, 23, "2026-05-04 15:00:00"), (6, 77, 21, slot), (7, 11, 21, slot), (8, 12, 21, slot),
                                (9, 12, 22, slot), (12, 13, 28, slot), (13, 13, 22, "2026-03-20 07:30:00"),
                                (14, 12, 23, "2026-04-02 16:00:00")])
    run = booking.book_appointments(clinic(spark), requests, AS_OF)
    assert {r.seq: (r.outcome, r.appointment_id) for r in run.outcomes.collect()} == {
        5: ("ACCEPTED", 55), 6: ("UNKNOWN_PATIENT", None), 7: ("ACCEPTED", 56), 8: ("SLOT_TAKEN", None),
        9: ("ACCEPTED", 57), 12: ("UNKNOWN_DOCTOR", None), 13: ("NOT_IN_FUTURE", None), 14: ("SLOT_TAKEN", None)}
    assert run.tables.appointment.count() == 7


def test_first_id_on_empty_table_is_two(spark):
    t = clinic(spark, appointment=[])
    run = booking.book_appointments(t, bookings(spark, [(1, 11, 21, "2026-03-26 08:00:00")]), AS_OF)
    assert [r.appointment_id for r in run.outcomes.collect()] == [2]


def test_rows_are_numbered_across_many_tasks(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 100003).alias("seq"))
    df = df.unionByName(spark.createDataFrame([(None,)], "seq long"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbered = changes.number_rows(df, ["seq"], "new_id", 101)
        assert numbered.groupBy(F.spark_partition_id()).count().count() > 1
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert [(r.new_id, r.seq is None) for r in numbered.orderBy("seq").collect()] == [(k, k == 101) for k in range(101, 5102)]


def test_payloads_read_like_the_serial_model(spark):
    # Made-up payloads, many of them not quite JSON.
    pick = random.Random(4)
    values = ["1", "2", '"3"', "-1", "0", "1.5", "1e2", "true", "null", '"x"', '"+4"', "NaN", "[1]", '{"a": "\\\\"}', "99999999999"]

    def element() -> str:
        fields = ", ".join(f'"{pick.choice(["procedure_id", "quantity", "other"])}": {pick.choice(values)}' for _ in range(pick.randrange(4)))
        return pick.choice([f"{{{fields}}}"] * 4 + [json.dumps(f"{{{fields}}}"), pick.choice(values), f"{{{fields}".replace('"', "'")])

    payloads = ["[" + ", ".join(element() for _ in range(pick.randrange(5))) + "]" + pick.choice([""] * 9 + ["x"]) for _ in range(1500)]
    got: dict = {}
    for r in billing.parse_procedures(billings(spark, [(k, 2, p) for k, p in enumerate(payloads)])).orderBy("seq", "position").collect():
        got.setdefault(r.seq, []).append(r.element_outcome)
    want = {k: parse_payload(p) for k, p in enumerate(payloads)}
    assert got == {k: [element_verdict(e)[0] for e in found] for k, found in want.items() if found and len(found) <= 3}
    assert len({o for outcomes in got.values() for o in outcomes}) == 4


def test_a_payload_is_read_once_and_so_is_each_element(spark):
    assert str(parsed_elements(F.col("payload"))).count("from_json") == 1 + MAX_PROCEDURES
    assert "json_object_keys" not in str(parsed_elements(F.col("payload")))


def test_billing_reads_a_payload_once_for_its_shape_and_its_fields(spark):
    decided = billing.decide(clinic(spark), billings(spark, [(1, 52, '[{"procedure_id": 1}]')]))
    plan = decided._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("array<array<string>>") + plan.count("ArrayType(ArrayType(StringType") == 1


def test_parse_and_price_edges(spark):
    reqs = billings(spark, [(1, 2, "{}"), (2, 2, "[]"), (3, 2, "[1,2,3,4]"), (4, 2, "[7]"),
                            (5, 2, '[{"procedure_id": 1.5}]'), (6, 2, '[{"procedure_id": "2"}]'),
                            (7, 2, '[{"procedure_id": 1, "quantity": 0}]'),
                            (8, 2, '[{"procedure_id": 1, "procedure_id": 3, "quantity": "2"}]'),
                            (9, 2, '[{"procedure_id": true}]'), (10, 2, '[{"quantity": 99999999999}]'),
                            (11, 2, '[{"procedure_id": 1, "quantity": 3'), (12, 2, "[{'procedure_id': 1}]"),
                            (13, 2, '[{"procedure_id": 1}] x'), (14, 2, '[{"procedure_id": "12\\n"}]'),
                            (15, 2, '[{"procedure_id": 1}], [{"procedure_id": 1}]'),
                            (16, 2, "[NaN]"), (17, 2, '[{"procedure_id": -Infinity}]'),
                            (18, 2, '["{\\"procedure_id\\": 1}", {"procedure_id": "\\u0031"}]')])
    parsed = {(r.seq, r.position): (r.procedure_id, r.quantity, r.element_outcome)
              for r in billing.parse_procedures(reqs).collect()}
    assert parsed == {(4, 1): (None, 1, "MISSING_PROCEDURE_ID"), (5, 1): (None, 1, "BAD_NUMBER"),
                      (6, 1): (2, 1, "OK"), (7, 1): (1, 0, "BAD_QUANTITY"), (8, 1): (3, 2, "OK"),
                      (9, 1): (None, 1, "BAD_NUMBER"), (10, 1): (None, None, "BAD_NUMBER"),
                      (14, 1): (None, 1, "BAD_NUMBER"), (18, 1): (None, 1, "MISSING_PROCEDURE_ID"), (18, 2): (1, 1, "OK")}
    t = clinic(spark, price_list=[(1, "a", Decimal("100.00")), (2, "b", None), (3, "c", Decimal("99999999.00")),
                                  (4, "big", Decimal("123456789.00"))])
    priced = billing.price_procedures(
        billings(spark, [(1, 2, '[{"procedure_id": 1, "quantity": 2}, {"procedure_id": 1, "quantity": 3}]'),
                         (2, 2, '[{"procedure_id": 2}]'), (3, 2, '[{"procedure_id": 3}, {"procedure_id": 1}]'),
                         (4, 2, '[{"procedure_id": 4}]'), (5, 2, '[{"procedure_id": 9}]')]), t.price_list)
    assert {r.seq: (r.price_outcome, r.amount) for r in priced.collect()} == {
        1: ("OK", Decimal("500.00")), 2: ("UNKNOWN_PROCEDURE", None), 3: ("AMOUNT_OVERFLOW", None),
        4: ("AMOUNT_OVERFLOW", None), 5: ("UNKNOWN_PROCEDURE", None)}


def test_coverage_choice(spark):
    visits = spark.createDataFrame([(1, 1, ts("2026-06-30 10:00:00")), (2, 2, ts("2026-07-01 10:00:00")),
                                    (3, 3, ts("2026-07-01 10:00:00")), (4, 4, None)],
                                   "appointment_id bigint, patient_id bigint, starts_at timestamp_ntz")
    cards = spark.createDataFrame([(10, 1, 5, dt.date(2026, 6, 30)), (11, 2, 5, dt.date(2026, 6, 30)),
                                   (12, 3, 5, None), (13, 3, 6, dt.date(2027, 1, 1)), (14, 3, 7, dt.date(2027, 1, 1)),
                                   (15, 4, 8, None), (16, 4, 9, dt.date(2030, 1, 1))],
                                  "coverage_id bigint, patient_id bigint, insurer_id bigint, valid_until date")
    got = {r.appointment_id: r.coverage_id for r in coverage.resolve_coverage(visits, cards).collect()}
    assert got == {1: 10, 2: None, 3: 13, 4: 15}


def test_billing_completes_visits_and_opens_invoices(spark):
    requests = billings(spark, [(3, 52, '[{"procedure_id": 61, "quantity": 2}, {"procedure_id": 63}]'),
                                (4, 52, '[{"procedure_id": 61}]'), (5, 53, '[{"procedure_id": 62}]'),
                                (6, 51, '[{"procedure_id": 62}]'), (7, None, "[]"), (8, 500, "[]")])
    run = billing.complete_and_bill(clinic(spark), requests, AS_OF)
    assert outcomes(run.outcomes) == {3: "ACCEPTED", 4: "ALREADY_COMPLETED", 5: "ACCEPTED", 6: "ALREADY_COMPLETED",
                                      7: "MISSING_FIELD", 8: "UNKNOWN_APPOINTMENT"}
    assert sorted((r.item_id, r.invoice_id, r.appointment_id, r.amount) for r in run.new_items.collect()) == [
        (82, 72, 52, Decimal("118.00")), (83, 73, 53, Decimal("132.25"))]
    assert {r.invoice_id: r.total for r in run.tables.invoice.collect()} == {
        71: Decimal("0.00"), 72: Decimal("118.00"), 73: Decimal("132.25")}
    assert {r.appointment_id: r.status for r in run.tables.appointment.collect()} == {
        51: "COMPLETED", 52: "COMPLETED", 53: "COMPLETED", 54: "CANCELLED"}
    assert sorted(tuple(r) for r in run.tables.appointment_procedure.collect()) == [
        (51, 62, 2), (52, 61, 2), (52, 63, 1), (53, 62, 1)]
    assert {(r.insurer_id, r.month.month): (r.billed_appointments, r.billed_total)
            for r in reports.monthly_billing(run.tables).collect()} == {
        (31, 2): (1, Decimal("264.50")), (31, 3): (1, Decimal("132.25")), (32, 3): (1, Decimal("118.00"))}


def test_invoice_choice_and_repeated_procedure(spark):
    day = dt.date(2026, 3, 2)
    t = clinic(spark, invoice=[(5, 31, day, Decimal("0"), "PENDING"), (7, 31, day, Decimal("0"), "PENDING"),
                               (8, 32, day, Decimal("0"), "PAID")],
               appointment=[(2, 12, 22, ts("2026-03-25 09:00:00"), "SCHEDULED", None),
                            (3, 11, 21, ts("2026-03-25 10:00:00"), "SCHEDULED", None),
                            (4, 11, 21, ts("2026-03-25 11:00:00"), None, None)],
               invoice_item=[], appointment_procedure=[(2, 61, 9)])
    run = billing.complete_and_bill(t, billings(spark, [
        (1, 2, '[{"procedure_id": 61, "quantity": 2}, {"procedure_id": 61, "quantity": 3}]'),
        (2, 3, '[{"procedure_id": 63}]'), (3, 4, '[{"procedure_id": 63}]')]), AS_OF)
    assert outcomes(run.outcomes) == {1: "ACCEPTED", 2: "ACCEPTED", 3: "UNKNOWN_APPOINTMENT"}
    assert {r.insurer_id: (r.invoice_id, r.is_new) for r in run.invoices_chosen.collect()} == {31: (7, False),
                                                                                              32: (9, True)}
    assert {r.appointment_id: r.amount for r in run.new_items.collect()} == {2: Decimal("227.50"),
                                                                            3: Decimal("27.00")}
    assert sorted((r.appointment_id, r.procedure_id, r.quantity)
                  for r in run.tables.appointment_procedure.collect()) == [(2, 61, 3), (3, 63, 1)]


def test_rejected_payload_changes_nothing(spark):
    t = clinic(spark)
    run = billing.complete_and_bill(t, billings(spark, [(1, 52, '[{"procedure_id": 61}, {"procedure_id": 42}]')]),
                                    AS_OF)
    assert outcomes(run.outcomes) == {1: "UNKNOWN_PROCEDURE"}
    assert run.new_items.count() == 0
    assert sorted(run.tables.appointment.collect()) == sorted(t.appointment.collect())


def test_guarded_delete(spark):
    t = clinic(spark)
    judged, remaining = changes.guarded_delete(t.appointment, t.appointment, t.appointment_procedure,
                                               t.invoice_item)
    assert outcomes(judged, "appointment_id") == {51: "PROTECTED", 52: "DELETED", 53: "DELETED", 54: "DELETED"}
    assert [r.appointment_id for r in remaining.collect()] == [51]
    t2 = clinic(spark, appointment_procedure=[(53, 61, 1)])
    judged2, _ = changes.guarded_delete(t2.appointment, t2.appointment, t2.appointment_procedure, t2.invoice_item)
    assert outcomes(judged2, "appointment_id")[53] == "REFERENCED"


def test_quality_nulls_pass_and_faults_are_found(spark):
    t = clinic(spark, insurer=[(31, "North", None, None), (32, "South", None, None), (3, None, "T", None)], invoice_item=[],
               appointment=[(1, 11, 21, ts("2026-03-25 08:00:00"), None, None),
                            (2, 12, 22, ts("2026-03-25 09:00:00"), "done", None),
                            (3, 11, 21, ts("2026-03-25 09:00:00"), "SCHEDULED", None),
                            (4, 11, 21, ts("2026-03-25 09:00:00"), "SCHEDULED", None)],
               appointment_procedure=[(1, 61, 1), (1, 61, 0)])
    got = sorted(tuple(r) for r in quality.validate_clinic_tables(t).collect())
    assert got == sorted([
        ("insurer", "not_null:name", "3"),
        ("appointment", "domain:status", "2"),
        ("appointment_procedure", "domain:quantity", "1/61"),
        ("appointment_procedure", "unique:appointment_id,procedure_id", "1/61"),
        ("appointment_procedure", "unique:appointment_id,procedure_id", "1/61"),
        ("appointment", "unique:doctor_id,starts_at where scheduled", "3"),
        ("appointment", "unique:doctor_id,starts_at where scheduled", "4"),
    ])


def test_insert_ignore_is_idempotent(spark):
    t = clinic(spark)
    items = spark.createDataFrame([(3, 1, 5, Decimal("1.00")), (2, 1, 5, Decimal("2.00")), (4, 2, 6, None)],
                                  t.invoice_item.schema)
    once = changes.insert_ignore(t.invoice_item.limit(0), items, [["item_id"], ["appointment_id"]], "item_id")
    assert sorted(r.item_id for r in once.collect()) == [2, 4]
    twice = changes.insert_ignore(once, items, [["item_id"], ["appointment_id"]], "item_id")
    assert sorted(twice.collect()) == sorted(once.collect())


def test_defaults_fill_only_omitted(spark):
    rows = spark.createDataFrame([(1, 1, 1, ts("2026-04-01 10:00:00"), None)],
                                 "appointment_id bigint, patient_id bigint, doctor_id bigint, starts_at timestamp_ntz, note string")
    got = changes.apply_defaults(rows, APPOINTMENT, AS_OF).collect()[0]
    assert got.status == "SCHEDULED"
    inv = spark.createDataFrame([(1, 1, None)], "invoice_id bigint, insurer_id bigint, status string")
    got = changes.apply_defaults(inv, INVOICE, AS_OF).collect()[0]
    assert (got.issued_on, got.total, got.status) == (dt.date(2026, 3, 25), Decimal("0.00"), None)


def test_text_export_is_coerced_and_bad_casts_rejected(spark, tmp_path):
    from clinicflow.sources.tables import read_text_export
    # Made-up export rows: the second has a malformed time, the third a non-numeric id.
    path = tmp_path / "appointment.csv"
    path.write_text("appointment_id,patient_id,doctor_id,starts_at,status,note\n"
                    "1,1,1,2026-03-26 10:00:00,SCHEDULED,\n"
                    "2,1,1,26/03/2026 10h,SCHEDULED,late\n"
                    "x3,1,1,2026-03-26 11:00:00,,\n")
    typed, rejected = read_text_export(spark, str(path), "appointment")
    assert [(r.appointment_id, r.starts_at) for r in typed.collect()] == [(1, ts("2026-03-26 10:00:00"))]
    assert sorted(tuple(r.bad_columns) for r in rejected.collect()) == [("appointment_id",), ("starts_at",)]


def test_summary_readers_see_the_old_rows_until_a_refresh_ends(spark):
    store = spark.sparkContext.getCheckpointDir() + "/summary-" + os.urandom(6).hex()
    first = summary.refresh_summary(spark, clinic(spark), store)
    before = first.collect()
    changed = clinic(spark, invoice_item=[(81, 71, 51, Decimal("10.00"))])
    assert summary.read_summary(spark, store).collect() == before
    second = summary.refresh_summary(spark, changed, store)
    assert {r.insurer_id: r.billed_total for r in second.collect()} == {31: Decimal("10.00"), 32: Decimal("0.00")}
    assert first.collect() == before


def test_patient_history_lists_who_was_billed(spark):
    # Visit 51 is billed twice to insurer 31, once on a paid invoice, and once to insurer 32.
    march = dt.date(2026, 3, 2)
    t = clinic(spark, invoice=[(71, 31, march, None, "PENDING"), (72, 32, march, None, None), (73, 31, march, None, "PAID")],
               invoice_item=[(81, 71, 51, None), (82, 72, 51, None), (83, 73, 51, None), (84, 99, 52, None)])
    got = {(r.patient_id, r.status): (r.visits, r.first_visit, [tuple(b) for b in r.billed])
           for r in visits.patient_visit_history(t).collect()}
    assert got == {(12, "COMPLETED"): (1, dt.date(2026, 2, 10), [(51, 31, True), (51, 32, False)]),
                   (11, "SCHEDULED"): (1, dt.date(2026, 3, 20), []), (14, "SCHEDULED"): (1, dt.date(2026, 4, 2), []),
                   (13, "CANCELLED"): (1, dt.date(2026, 2, 10), [])}


def test_upsert_keeps_unmatched_rows_and_other_columns(spark):
    target = spark.createDataFrame([(1, 1, "a"), (1, 1, "b"), (2, 5, "c")], "k int, v int, note string")
    rows = spark.createDataFrame([(1, None), (3, 9)], "k int, v int")
    got = sorted(map(tuple, changes.upsert(target, rows, ["k"], ["v"]).collect()), key=repr)
    assert got == [(1, None, "a"), (1, None, "b"), (2, 5, "c"), (3, 9, None)]


def test_slots_won_by_earlier_batches_are_not_broadcast(spark):
    decided = bookings(spark, [(1, 11, 23, "2026-04-02 16:30:00"), (2, 11, 23, "2026-04-02 17:00:00")]).withColumn("failure", F.lit(None).cast("string"))
    judged = booking.settle(decided, decided.where("seq = 1"))
    assert outcomes(judged) == {1: "SLOT_TAKEN", 2: "ACCEPTED"}
    assert "Broadcast" not in judged._jdf.queryExecution().executedPlan().toString()


def test_larger_tables_compare_keys_in_more_slices(spark, monkeypatch):
    monkeypatch.setattr(quality, "ROWS_PER_SLICE", 10)
    ids = [*range(100), 7, 7, 55, None, None]
    patients = spark.createDataFrame([(i, None if i == 3 else f"t-{i}") for i in ids], "patient_id long, tax_id string")
    assert quality.slices(patients) == 11
    rows, repeated = quality.repeated_keys(patients, ["patient_id"], quality.slices(patients))
    assert rows.rdd.getNumPartitions() == 11
    assert {tuple(r) for r in repeated.collect()} == {(7, 3), (55, 2), (None, 2)}
    clashing = quality.duplicate_key_rows(patients, ["patient_id"], 11)
    assert sorted(r.patient_id for r in clashing.collect()) == [7, 7, 7, 55, 55]


def test_orphans_are_found_among_parents_in_slices(spark, monkeypatch):
    monkeypatch.setattr(quality, "ROWS_PER_SLICE", 2)
    patients = [(i, f"P{i}", f"t-{i}", None, None, None) for i in (11, 11, 12, 13, 14, None)]
    cards = [(41, 11, 32, None, None), (42, 99, 31, None, None), (43, None, 31, None, None), (44, 99, 31, None, None)]
    orphans = quality.check_foreign_keys(clinic(spark, patient=patients, coverage=cards))
    assert sorted(tuple(r) for r in orphans.collect()) == [("coverage", "fk:patient_id", "42", 99), ("coverage", "fk:patient_id", "44", 99)]
