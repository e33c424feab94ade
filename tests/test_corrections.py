"""Backlog billing, corrected insurers, repairs, statements, coverage history and role review, against plain Python."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from clinicflow import AS_OF
from clinicflow.operators import access, corrections, coverage, receivables, repairs, statements
from clinicflow.plans import jobs
from clinicflow.sources.tables import read_clinic, read_coverage_starts, read_feed
from tests.small_clinic import clinic, ts

ISSUED = dt.date.fromisoformat(AS_OF[:10])
LIMIT = Decimal("99999999.99")
STARTS = "coverage_id long, valid_from date"


def plain(df) -> list[dict]:
    return [r.asDict(recursive=True) for r in df.collect()]


def paying_card(cards: list[dict], day: dt.date | None) -> dict | None:
    """The card that expires last of those still valid; open-ended ones after all dated ones."""
    valid = [c for c in cards if c["valid_until"] is None or day is not None and c["valid_until"] >= day]
    return min(valid, key=lambda c: (c["valid_until"] is None, -(c["valid_until"] or ISSUED).toordinal() if c["valid_until"] else 0, c["coverage_id"]), default=None)


def choose_invoices(invoices: list[dict], billed: list[tuple[int, int]]) -> dict[int, int]:
    """insurer -> invoice for ``(order, insurer)`` pairs, opening invoices one after another."""
    top, chosen = max(i["invoice_id"] for i in invoices), {}
    for _, insurer in sorted(billed):
        if insurer not in chosen:
            pending = [i["invoice_id"] for i in invoices if i["insurer_id"] == insurer and i["status"] == "PENDING"
                       and i["issued_on"] and (i["issued_on"].year, i["issued_on"].month) == (ISSUED.year, ISSUED.month)]
            top += not pending
            chosen[insurer] = max(pending, default=top)
    return chosen


def check_tables(before, after, touched: set[int], opened: dict[int, int]) -> None:
    """Touched invoices hold the sum of their items, the others are unchanged, and only ``opened`` ones are new."""
    sums = defaultdict(Decimal)
    for item in plain(after.invoice_item):
        sums[item["invoice_id"]] += item["amount"] or 0
    want = {i["invoice_id"]: i for i in plain(before.invoice)}
    want |= {number: dict(invoice_id=number, insurer_id=insurer, issued_on=ISSUED, total=None, status="PENDING")
             for insurer, number in opened.items() if number not in want}
    for number in touched:
        want[number]["total"] = sums[number]
    assert {i["invoice_id"]: i for i in plain(after.invoice)} == want


def backlog_outcome(lines: list[dict], card: dict | None, prices: dict) -> tuple[str, Decimal | None]:
    ids = [p["procedure_id"] for p in lines]
    amounts = [1 if p["quantity"] is None else p["quantity"] for p in lines]
    if not lines:
        return "NO_PROCEDURES", None
    if len(set(ids)) < len(ids):
        return "REPEATED_PROCEDURE", None
    if len(ids) > 3:
        return "TOO_MANY_PROCEDURES", None
    if card is None:
        return "NO_COVERAGE", None
    if min(amounts) <= 0:
        return "BAD_QUANTITY", None
    if any(prices.get(p) is None for p in ids):
        return "UNKNOWN_PROCEDURE", None
    total = sum(prices[p] * n for p, n in zip(ids, amounts))
    if not all(0 <= v <= LIMIT for v in [total, *(prices[p] for p in ids)]):
        return "BAD_AMOUNT", None
    return "BILLED", total


def check_backlog(t) -> Counter:
    by_visit, by_patient = defaultdict(list), defaultdict(list)
    for line in plain(t.appointment_procedure):
        by_visit[line["appointment_id"]].append(line)
    for card in plain(t.coverage):
        by_patient[card["patient_id"]].append(card)
    prices = {p["procedure_id"]: p["price"] for p in plain(t.price_list)}
    billed = {i["appointment_id"] for i in plain(t.invoice_item)}
    want = {}
    for v in plain(t.appointment):
        if v["status"] == "COMPLETED" and v["appointment_id"] not in billed:
            card = paying_card(by_patient[v["patient_id"]] if v["patient_id"] is not None else [], v["starts_at"] and v["starts_at"].date())
            outcome, amount = backlog_outcome(by_visit[v["appointment_id"]], card, prices)
            want[v["appointment_id"]] = (outcome, card["insurer_id"] if amount is not None else None, amount)
    chosen = choose_invoices(plain(t.invoice), [(v, insurer) for v, (outcome, insurer, _) in want.items() if outcome == "BILLED"])
    outcomes, after = corrections.bill_backlog(t, AS_OF)
    assert {r.appointment_id: (r.outcome, r.insurer_id, r.amount, r.invoice_id) for r in outcomes.collect()} == {
        v: (*found, chosen.get(found[1])) for v, found in want.items()}
    new = [i for i in plain(after.invoice_item) if i["appointment_id"] in want]
    assert {i["appointment_id"]: (i["invoice_id"], i["amount"]) for i in new} == {
        v: (chosen[insurer], amount) for v, (outcome, insurer, amount) in want.items() if outcome == "BILLED"}
    assert len({i["item_id"] for i in plain(after.invoice_item)}) == after.invoice_item.count()
    check_tables(t, after, set(chosen.values()), chosen)
    assert corrections.bill_backlog(after, AS_OF)[0].where("outcome = 'BILLED'").count() == 0
    return Counter(outcome for outcome, *_ in want.values())


def test_backlog_is_billed_once(spark, sf_small):
    assert check_backlog(read_clinic(spark, sf_small))["BILLED"] > 0


def test_backlog_names_what_is_wrong(spark):
    # Made-up visits, one for each outcome and some for the limits.
    recorded = {1: [], 2: [(61, 1), (61, 2)], 3: [(61, 1), (62, 1), (63, 1), (64, 1)], 4: [(61, 1)], 5: [(61, 0)], 6: [(60, 1)], 7: [(64, 1)],
                8: [(65, 2)], 9: [(65, 1)], 10: [(66, 1)], 11: [(61, None), (62, 3)], 12: [(61, 1)] * 5}
    visits = [(k, 13 if k == 4 else 11 + k % 2, 21, ts("2026-03-02 10:00:00") if k % 3 else None, "COMPLETED", None) for k in recorded]
    prices = [(61, "a", Decimal("45.50")), (62, "b", Decimal("0.00")), (63, "c", Decimal("1.00")), (64, "d", Decimal("-1.00")), (65, "e", LIMIT), (66, "f", None)]
    t = clinic(spark, appointment=visits, price_list=prices, appointment_procedure=[(v, *line) for v, lines in recorded.items() for line in lines])
    assert len(check_backlog(t)) == 8


def judge_item(cards: list[dict], insurer: int, day: dt.date | None) -> tuple[str, int | None]:
    if day is None:
        return "UNDATED", None
    started = [c for c in cards if c["valid_from"] is None or c["valid_from"] <= day]
    due = paying_card(started, day)
    own = [c for c in cards if c["insurer_id"] == insurer]
    if paying_card([c for c in started if c["insurer_id"] == insurer], day):
        return "COVERED", due["insurer_id"]
    if due:
        return "OTHER_INSURER", due["insurer_id"]
    return ("NOT_STARTED" if any(c["valid_from"] and c["valid_from"] > day for c in own) else "EXPIRED" if own else "NO_CARD"), None


def test_wrongly_billed_items_move(spark, sf_small):
    t, starts = read_clinic(spark, sf_small), read_coverage_starts(spark, sf_small)
    since, cards = {r.coverage_id: r.valid_from for r in starts.collect()}, defaultdict(list)
    for card in plain(t.coverage):
        cards[card["patient_id"]].append(card | {"valid_from": since.get(card["coverage_id"])})
    visits = {v["appointment_id"]: v for v in plain(t.appointment)}
    invoices = {i["invoice_id"]: i for i in plain(t.invoice)}
    items = plain(t.invoice_item)
    times = Counter(i["appointment_id"] for i in items)
    verdicts, want = {}, {}
    for i in items:
        visit, invoice = visits.get(i["appointment_id"]), invoices.get(i["invoice_id"])
        if visit and invoice:
            own = cards[visit["patient_id"]] if visit["patient_id"] is not None else []
            verdicts[i["item_id"]] = verdict, due = judge_item(own, invoice["insurer_id"], visit["starts_at"] and visit["starts_at"].date())
            if verdict not in ("COVERED", "UNDATED"):
                want[i["item_id"]] = ("NO_PAYER" if due is None else "CLOSED" if invoice["status"] != "PENDING" else
                                      "REPEATED" if times[i["appointment_id"]] > 1 else "MOVED", due, i["invoice_id"])
    assert {r.item_id: (r.verdict, r.due_insurer_id) for r in receivables.audit_billed_coverage(t, starts).collect()} == verdicts
    chosen = choose_invoices(list(invoices.values()), [(item, due) for item, (outcome, due, _) in want.items() if outcome == "MOVED"])
    outcomes, after = corrections.correct_billed_insurers(t, starts, AS_OF)
    assert {r.item_id: tuple(r)[1:] for r in outcomes.select("item_id", "outcome", "due_insurer_id", "old_invoice_id", "new_invoice_id").collect()} == {
        item: (*found, chosen[found[1]] if found[0] == "MOVED" else None) for item, found in want.items()}
    moved = {item: chosen[due] for item, (outcome, due, _) in want.items() if outcome == "MOVED"}
    assert moved
    assert {i["item_id"]: i for i in plain(after.invoice_item)} == {i["item_id"]: i | {"invoice_id": moved.get(i["item_id"], i["invoice_id"])} for i in items}
    check_tables(t, after, {want[item][2] for item in moved} | set(moved.values()), chosen)
    again = {r.item_id: r.verdict for r in receivables.audit_billed_coverage(after, starts).collect()}
    assert {again[item] for item in moved} == {"COVERED"}
    assert corrections.correct_billed_insurers(after, starts, AS_OF)[0].where("outcome = 'MOVED'").count() == 0


def test_an_invoice_that_loses_its_last_item_sums_to_zero(spark):
    t = clinic(spark, invoice_item=[(81, 72, 51, Decimal("264.50"))])
    outcomes, after = corrections.correct_billed_insurers(t, spark.createDataFrame([], STARTS), AS_OF)
    assert [tuple(r) for r in outcomes.select("outcome", "due_insurer_id", "new_invoice_id").collect()] == [("MOVED", 31, 73)]
    assert {r.invoice_id: r.total for r in after.invoice.collect()} == {71: 0, 72: 0, 73: Decimal("264.50")}


def check_repairs(t) -> set:
    words = {"appointment": ("SCHEDULED", "COMPLETED", "CANCELLED"), "invoice": ("PENDING", "PAID", "CANCELLED")}

    def repaired(table: str, value: str | None) -> str | None:
        if table in words:
            upper = "".join(c.upper() if c.isascii() else c for c in (value or "").strip(" "))
            return upper if upper in words[table] else value
        d = re.sub("[^0-9]", "", value or "")
        if len(d) == (11 if table == "patient" else 14):
            return f"{d[:3]}.{d[3:6]}.{d[6:9]}-{d[9:]}" if table == "patient" else f"{d[:2]}.{d[2:5]}.{d[5:8]}/{d[8:12]}-{d[12:]}"
        return value

    changed, after = repairs.repair_clinic_tables(t)
    want = set()
    for name, (column, _) in repairs.REPAIRS.items():
        old = plain(getattr(t, name))
        new = [r | {column: repaired(name, r[column])} for r in old]
        assert sorted(map(repr, plain(getattr(after, name)))) == sorted(map(repr, new))
        slot = lambda r: (r["doctor_id"], r["starts_at"]) if name == "appointment" and r["status"] == "SCHEDULED" and r["starts_at"] else None
        held = Counter(r["tax_id"] if column == "tax_id" else slot(r) for r in new)
        for a, b in zip(old, new):
            key = b["tax_id"] if column == "tax_id" else slot(b)
            if a != b:
                want.add((name, str(next(iter(a.values()))), column, a[column], b[column], key is not None and held[key] > 1))
    assert {tuple(r) for r in changed.collect()} == want
    assert repairs.repair_clinic_tables(after)[0].count() == 0
    return want


def test_repairs_change_spelling_only(spark, sf_small):
    assert {r[0] for r in check_repairs(read_clinic(spark, sf_small))} >= {"appointment", "invoice", "patient"}


def test_odd_spellings(spark):
    # Made-up values: other white space, a dotless i, a line break, digits of other scripts, two ids that become equal.
    at = ts("2026-04-02 16:00:00")
    statuses = [" scheduled ", "SCHEDULED", "\tcompleted", "completed\n", "cancelled", "", None, "scheduledx", "Scheduled"]
    found = check_repairs(clinic(
        spark, appointment=[(k, 11, 21, None if k == 8 else at, s, None) for k, s in enumerate(statuses)],
        invoice=[(k, 31, None, None, s) for k, s in enumerate(["pendıng", "paid", " Pending"])],
        patient=[(k, "x", s, None, None, None) for k, s in enumerate(["12345678901", "no 123.456.789-01", "١" * 11, "123", None])],
        insurer=[(31, "x", "12345678000199", None), (32, "y", "12.345.678/0001-9", None)]))
    assert {r[1:2] + r[5:] for r in found if r[0] == "appointment"} == {("0", True), ("4", False), ("8", False)}
    assert {r[1:2] + r[5:] for r in found if r[0] == "patient"} == {("0", True), ("1", True)}


def test_statements_list_every_item(spark, sf_small):
    t = read_clinic(spark, sf_small)
    index = lambda df: {next(iter(r.values())): r for r in plain(df)}
    visits, patients, doctors, insurers, prices, invoices = map(index, (t.appointment, t.patient, t.doctor, t.insurer, t.price_list, t.invoice))
    recorded, cards, by_invoice = defaultdict(list), defaultdict(list), defaultdict(list)
    for p in plain(t.appointment_procedure):
        price = prices.get(p["procedure_id"], {})
        recorded[p["appointment_id"]].append((p["procedure_id"], 1 if p["quantity"] is None else p["quantity"], price.get("description"), price.get("price")))
    for c in plain(t.coverage):
        cards[c["patient_id"], c["insurer_id"]].append(c)
    for i in plain(t.invoice_item):
        if i["invoice_id"] in invoices:
            by_invoice[i["invoice_id"]].append((visits.get(i["appointment_id"], {}), i))
    want = {}
    for number, items in by_invoice.items():
        insurer = invoices[number]["insurer_id"]
        items.sort(key=lambda vi: (vi[0].get("starts_at") is None, vi[0].get("starts_at") or dt.datetime.min, vi[1]["item_id"]))
        for line, (v, i) in enumerate(items, 1):
            at, patient = v.get("starts_at"), v.get("patient_id")
            card = paying_card(cards[patient, insurer] if patient is not None else [], at and at.date())
            want[number, line] = (i["item_id"], insurers.get(insurer, {}).get("name"), i["appointment_id"], at, patients.get(patient, {}).get("name"),
                                  card and card["card_no"], doctors.get(v.get("doctor_id"), {}).get("name"), i["amount"],
                                  [(p, d, n, c) for p, n, d, c in sorted(recorded[i["appointment_id"]], key=lambda r: r[:2])])
    got = jobs.itemise_invoices(spark, sf_small).select("invoice_id", "line_no", "item_id", "insurer", "appointment_id", "starts_at", "patient", "card_no",
                                                        "doctor", "amount", "procedures").collect()
    assert {(r.invoice_id, r.line_no): (*tuple(r)[2:10], [tuple(p) for p in r.procedures]) for r in got} == want
    assert len(got) == len(want)


def test_statements_without_procedures(spark):
    assert [r.procedures for r in statements.itemise_invoices(clinic(spark, appointment_procedure=[])).collect()] == [[]]


def merge_serially(cards: list[dict]) -> dict:
    """Days as numbers, cards taken in order of their start; a period ends where the next card leaves a day free."""
    merged = defaultdict(list)
    for c in sorted(cards, key=lambda c: c["valid_from"] or dt.date.min):
        first, last = (c["valid_from"] or dt.date.min).toordinal(), (c["valid_until"] or dt.date.max).toordinal()
        if c["patient_id"] is None or first > last:
            continue
        periods = merged[c["patient_id"], c["insurer_id"]]
        if periods and first <= periods[-1][1] + 1:
            periods[-1] = (periods[-1][0], max(last, periods[-1][1]), periods[-1][2] + [c["coverage_id"]])
        else:
            periods.append((first, last, [c["coverage_id"]]))
    day = lambda number, missing: None if number == missing.toordinal() else dt.date.fromordinal(number)
    return {(*owner, day(first, dt.date.min)): (day(last, dt.date.max), sorted(ids)) for owner, periods in merged.items() for first, last, ids in periods}


@pytest.mark.parametrize("made_up", [False, True])
def test_coverage_history(spark, sf_small, made_up):
    cards, starts = read_clinic(spark, sf_small).coverage, read_coverage_starts(spark, sf_small)
    if made_up:
        # Cards of two patients on few days, so that chains, gaps of one day and open bounds all occur.
        day = lambda k: dt.date(2026, 1, 1) + dt.timedelta(k % 40) if k % 11 else None
        cards = spark.createDataFrame([(k, k % 3 or None, 1 + k % 7, None, day(k * k + k % 5)) for k in range(120)], cards.schema)
        starts = spark.createDataFrame([(k, day(k * k)) for k in range(0, 120) if k % 13], STARTS)
    since = {r.coverage_id: r.valid_from for r in starts.collect()}
    rows = [c | {"valid_from": since.get(c["coverage_id"])} for c in plain(cards)]
    periods, set_aside = coverage.coverage_periods(cards, starts)
    got = periods.collect()
    want = merge_serially(rows)
    assert {tuple(r)[:3]: (r.valid_until, r.coverage_ids) for r in got} == want and len(got) == len(want)
    assert {r.coverage_id for r in set_aside.collect()} == {r["coverage_id"] for r in rows} - {c for _, ids in want.values() for c in ids}


def test_role_review_counts_what_a_withdrawal_would_deny(spark, sf_small):
    log = read_feed(spark, sf_small, "access_log")
    events = {r.event_id: r for r in log.where("user_name is not null").collect()}
    grants = set(access.grants())
    held = defaultdict(list)
    for e in events.values():
        roles = {r.strip(" ").lower() for r in e.role_names or [] if r} - {""}
        obj, act = (None if v is None else v.strip(" ").lower() for v in (e.object_name, e.action))
        allowing = {r for r in roles if None not in (obj, act) and {(r, obj, act), (r, obj, access.ANY_ACTION)} & grants}
        for r in roles:
            held[e.user_name, r].append((r in allowing, allowing == {r}, e.logged_at))
    want = {key: (len(found), sum(f[0] for f in found), sum(f[1] for f in found), max((f[2] for f in found if f[0]), default=None)) for key, found in held.items()}
    assert {tuple(r)[:2]: tuple(r)[2:] for r in jobs.review_user_roles(spark, sf_small).collect()} == want


def test_role_review_of_odd_roles(spark):
    # Made-up accesses: a repeated role, blank and missing roles, an unknown one, a repeated delivery.
    rows = [(1, ts(AS_OF), "ana", ["billing", " Billing ", "", None, "guest"], "invoice", "select"), (1, ts(AS_OF), "ana", ["billing", " Billing ", "", None, "guest"], "invoice", "select"),
            (2, ts(AS_OF), "ana", ["billing", "front_desk"], "patient", "SELECT"), (3, ts(AS_OF), None, ["billing"], "invoice", "SELECT"), (4, ts(AS_OF), "ben", None, "invoice", "SELECT")]
    log = spark.createDataFrame(rows, "event_id long, logged_at timestamp_ntz, user_name string, role_names array<string>, object_name string, action string")
    assert {tuple(r)[:5] for r in access.review_user_roles(log).collect()} == {("ana", "billing", 2, 2, 1), ("ana", "front_desk", 1, 1, 0), ("ana", "guest", 1, 0, 0)}
