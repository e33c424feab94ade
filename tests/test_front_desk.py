"""Imports, rebooking and the session audit against plain Python that takes one row at a time."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest

from clinicflow import AS_OF
from clinicflow.operators import imports, sessions
from clinicflow.operators.rebooking import offer_next_slots
from clinicflow.plans import jobs, summary
from clinicflow.sources.tables import (distinct_feed, read_clinic, read_feed, read_login_sessions, read_text_export,
                                       read_visit_exports)
from tests.serial_model import book_serially
from tests.small_clinic import clinic, ts


def fields(line: str) -> list[str | None] | None:
    """A line's fields, read letter by letter; None if its quoting is broken or it is blank."""
    found, at = [], 0
    while line.strip() and at <= len(line):
        if line[at:at + 1] == '"':
            value, at = "", at + 1
            while line[at:at + 1] not in ("", '"') or line[at:at + 2] == '""':
                value, at = value + line[at], at + (2 if line[at] == '"' else 1)
            if at >= len(line) or line[at + 1:at + 2] not in ("", ","):
                return None
            found.append(value)
            at += 2
        else:
            value = line[at:].split(",", 1)[0]
            if '"' in value:
                return None
            found.append(value or None)
            at += len(value) + 1
    return found or None


def judge(value: dict) -> str | tuple:
    ids = [value["appointment_id"], value["patient_id"], value["doctor_id"]]
    try:
        bad = [v for v in ids if v is not None and not (v.isascii() and v.isdigit() and int(v) < 2**63)]
        at = value["starts_at"] and dt.datetime.strptime(value["starts_at"], "%Y-%m-%d %H:%M:%S")
        if bad or value["starts_at"] == "" or at and len(value["starts_at"]) != 19:
            return "BAD_VALUE"
    except ValueError:
        return "BAD_VALUE"
    if None in ids or at is None:
        return "MISSING_FIELD"
    return (*map(int, ids), at, value["status"], value["note"])


def import_serially(lines: list[dict], known: set[int]) -> dict[int, tuple]:
    headers: dict = {}
    out = {}
    for r in sorted(lines, key=lambda r: r["line_id"]):
        found = fields(r["line"])
        if r["file_name"] not in headers:
            headers[r["file_name"]] = [(name or "").strip().lower() for name in found]
            continue
        names = headers[r["file_name"]]
        if found is None or len(found) != len(names):
            out[r["line_id"]] = ("BAD_LINE",)
            continue
        visit = judge(dict.fromkeys(("appointment_id", "patient_id", "doctor_id", "starts_at", "note")) | {"status": "SCHEDULED"} | dict(zip(names, found)))
        if isinstance(visit, str):
            out[r["line_id"]] = (visit,)
        elif visit[0] in known:
            out[r["line_id"]] = ("EXISTS",)
        else:
            out[r["line_id"]] = ("REPEATED",) if visit in out.values() or any(v[1:2] == visit[:1] for v in out.values()) else ("LOADED", *visit)
    return out


def outcome_rows(judged) -> dict[int, tuple]:
    return {r.line_id: tuple(r)[3:] if r.outcome == "LOADED" else (r.outcome,) for r in judged.collect()}


def test_exports_load_by_their_headers(spark, sf_small):
    lines = read_visit_exports(spark, sf_small)
    appointment = read_clinic(spark, sf_small).appointment
    judged = imports.import_visits(lines, appointment).persist()
    want = import_serially([r.asDict() for r in lines.collect()], {r[0] for r in appointment.select("appointment_id").collect()})
    assert outcome_rows(judged) == want
    assert {v[0] for v in want.values()} == {"BAD_LINE", "BAD_VALUE", "MISSING_FIELD", "EXISTS", "REPEATED", "LOADED"}
    grown = appointment.unionByName(judged.where("outcome = 'LOADED'").select(*appointment.columns))
    assert imports.import_visits(lines, grown).where("outcome = 'LOADED'").count() == 0


def test_odd_lines(spark):
    # Made-up lines of two files.
    texts = {"a": [' Note ,"APPOINTMENT_ID",patient_id,doctor_id,starts_at', '"say ""hi"", now",1,2,3,2026-03-26 10:00:00', '"",4,2,3,2026-03-26 10:00:00',
                   ",5,2,3,2026-02-30 10:00:00", ",6,2,3,2026-03-26 24:00:00", '"open,7,2,3,2026-03-26 10:00:00', 'a"b,8,2,3,2026-03-26 10:00:00', "   ",
                   ",1,2,3,2026-03-26 10:00:00", ",,2,3,2026-03-26 10:00:00", ',"",2,3,2026-03-26 10:00:00', "x," * 5000, '"' * 9001, '""' * 5000],
             "b": ["status,appointment_id", "gone,9", "gone"]}
    rows = [(100 * f + k, name, line) for f, (name, lines) in enumerate(texts.items()) for k, line in enumerate(lines)]
    lines = spark.createDataFrame(rows, "line_id long, file_name string, line string")
    got = outcome_rows(imports.import_visits(lines, clinic(spark).appointment))
    assert got == import_serially([r.asDict() for r in lines.collect()], set())
    assert got[1] == ("LOADED", 1, 2, 3, ts("2026-03-26 10:00:00"), "SCHEDULED", 'say "hi", now') and got[8] == ("REPEATED",)


def test_text_files_with_other_column_orders(spark, tmp_path):
    # Made-up exports: the second file orders its columns otherwise and has a line with a field too many.
    (tmp_path / "a.csv").write_text("appointment_id,patient_id,doctor_id,starts_at,status,note\n1,11,21,2026-03-26 10:00:00,SCHEDULED,\n")
    (tmp_path / "b.csv").write_text('Note, STARTS_AT,doctor_id,patient_id,appointment_id\n"a, b",2026-03-27 10:00:00,22,12,2\n,,,,,\n')
    typed, rejected = read_text_export(spark, str(tmp_path), "appointment")
    assert sorted(tuple(r) for r in typed.collect()) == [(1, 11, 21, ts("2026-03-26 10:00:00"), "SCHEDULED", None), (2, 12, 22, ts("2026-03-27 10:00:00"), None, "a, b")]
    assert [r.bad_columns for r in rejected.collect()] == [["line"]]


def rebook_serially(requests: list, taken: set) -> dict:
    offers, taken = {}, set(taken)
    for seq, doctor, asked in sorted(requests):
        at = asked.replace(minute=0, second=0)
        while (at := at + dt.timedelta(minutes=30)) <= asked + dt.timedelta(hours=720):
            if at > asked and at.weekday() < 5 and 7 <= at.hour < 19 and (doctor, at) not in taken:
                break
        offers[seq] = at if at <= asked + dt.timedelta(hours=720) else None
        taken.add((doctor, offers[seq]))
    return offers


def test_lost_requests_get_the_next_free_slot(spark, sf_small):
    t = read_clinic(spark, sf_small)
    tables = {n: [r.asDict() for r in df.collect()] for n, df in t.as_dict().items()}
    requests = sorted((r.asDict() for r in distinct_feed(read_feed(spark, sf_small, "booking_request"), "booking_request").collect()), key=lambda r: r["seq"])
    booked = book_serially(tables, requests, dt.datetime.fromisoformat(AS_OF))
    taken = {(v["doctor_id"], v["starts_at"]) for v in tables["appointment"] if v["status"] == "SCHEDULED"}
    taken |= {(r["doctor_id"], r["starts_at"]) for r in requests if booked[r["seq"]][0] == "ACCEPTED"}
    lost = [(r["seq"], r["doctor_id"], r["starts_at"]) for r in requests if booked[r["seq"]][0] == "SLOT_TAKEN"]
    assert {r.seq: r.offered_at for r in jobs.rebook_taken_slots(spark, sf_small).collect()} == rebook_serially(lost, taken)


def test_more_requests_than_slots(spark):
    # Made-up requests: one time asked for by more than its 30 days can serve, one on a Friday evening with seconds.
    rows = [(k, 1, 7, ts("2026-04-01 09:00:00")) for k in range(900)] + [(1000, 1, 7, ts("2026-04-03 18:30:59")), (1001, 1, 8, ts("2026-04-03 18:30:59"))]
    requests = spark.createDataFrame(rows, "seq long, patient_id long, doctor_id long, starts_at timestamp_ntz")
    taken = spark.createDataFrame([(7, ts("2026-04-01 09:30:00")), (8, ts("2026-04-06 07:00:30")), (8, ts("2026-04-06 07:00:00"))], "doctor_id long, starts_at timestamp_ntz")
    got = {r.seq: r.offered_at for r in offer_next_slots(requests, taken).collect()}
    assert got == rebook_serially([(s, d, at) for s, _, d, at in rows], {tuple(r) for r in taken.collect()})
    assert list(got.values()).count(None) > 300


@pytest.mark.parametrize("zone", ["UTC", "America/Sao_Paulo"])
def test_accesses_belong_to_the_session_opened_last(spark, sf_small, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        log = distinct_feed(read_feed(spark, sf_small, "access_log"), "access_log").selectExpr("user_name", "logged_at", "event_id % 3 = 0 as denied")
        opened = read_login_sessions(spark, sf_small)
        got = Counter(tuple(r) for r in sessions.trace_accesses(log, opened).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    by_user: dict = {}
    for s in opened.collect():
        by_user.setdefault(s.user_name, []).append((s.opened_at, s.session_id, s.closed_at or dt.datetime.max))
    session = lambda user, at: max(((since, number) for since, number, until in by_user.get(user, []) if user is not None and since <= at <= until), default=(None, None))[1]
    assert got == Counter((r.user_name, r.logged_at, r.denied, session(r.user_name, r.logged_at)) for r in log.collect())


def test_session_audit_counts_every_access(spark, sf_small):
    found = jobs.audit_login_sessions(spark, sf_small).collect()
    denials = {r.user_name: (r.events, r.denied) for r in jobs.access_denials_by_user(spark, sf_small).collect()}
    assert {u: (sum(r.events for r in found if r.user_name == u), sum(r.denied for r in found if r.user_name == u)) for u in denials} == denials
    assert all((r.session_id is None) <= (r.client_address is None) for r in found)


def test_refreshes_leave_few_versions(spark):
    store = spark.sparkContext.getCheckpointDir() + "/summary-" + os.urandom(6).hex()
    for _ in range(6):
        held = summary.refresh_summary(spark, clinic(spark), store)
    again = summary.refresh_summary(spark, clinic(spark), store)
    assert held.collect() == again.collect()
    folder = store.removeprefix("file:")
    assert len(os.listdir(folder)) == summary.KEPT_VERSIONS + 1 and summary.expired_versions(spark, store) == []
