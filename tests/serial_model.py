"""A one-request-at-a-time model of booking and billing, in plain Python.

It follows the rules literally, mutating dictionaries as each request is
served, so it is slow but obviously serial; the set-based Spark operators
must agree with it.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import Decimal

INT_TEXT = re.compile(r"^[+-]?[0-9]+\Z")
LIMIT = Decimal("99999999.99")
CEILING = Decimal("100000000")
INT_MIN, INT_MAX = -2**31, 2**31 - 1


def _reject_constant(name):
    raise ValueError(name)


def _good_int(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v if INT_MIN <= v <= INT_MAX else None
    if isinstance(v, str) and INT_TEXT.match(v):
        n = int(v)
        return n if INT_MIN <= n <= INT_MAX else None
    return None


def element_verdict(e):
    """(outcome, procedure_id, quantity) of one payload element."""
    if not isinstance(e, dict):
        return "MISSING_PROCEDURE_ID", None, None
    pid_raw, qty_raw = e.get("procedure_id"), e.get("quantity")
    pid = _good_int(pid_raw) if pid_raw is not None else None
    qty = _good_int(qty_raw) if qty_raw is not None else 1
    if (pid_raw is not None and pid is None) or (qty_raw is not None and qty is None):
        return "BAD_NUMBER", None, None
    if pid is None:
        return "MISSING_PROCEDURE_ID", None, qty
    if qty <= 0:
        return "BAD_QUANTITY", pid, qty
    return "OK", pid, qty


def parse_payload(payload):
    if payload is None:
        return None
    try:
        value = json.loads(payload, parse_constant=_reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, list) else None


def best_card(cards, starts_at):
    day = starts_at.date() if starts_at is not None else None
    ok = [c for c in cards if c["valid_until"] is None or (day is not None and c["valid_until"] >= day)]
    if not ok:
        return None
    return min(ok, key=lambda c: (c["valid_until"] is None,
                                  -(c["valid_until"].toordinal()) if c["valid_until"] else 0, c["coverage_id"]))


def bill_serially(tables, requests, as_of: dt.datetime):
    """Serve billing requests in the given order; returns (outcomes, items, invoices, lines)."""
    visits = {r["appointment_id"]: dict(r) for r in tables["appointment"]}
    billed = {r["appointment_id"] for r in tables["invoice_item"]}
    cards = {}
    for c in tables["coverage"]:
        cards.setdefault(c["patient_id"], []).append(c)
    prices = {p["procedure_id"]: p["price"] for p in tables["price_list"]}
    invoices = {i["invoice_id"]: dict(i) for i in tables["invoice"]}
    item_sum = {}
    for it in tables["invoice_item"]:
        if it["amount"] is not None:
            item_sum[it["invoice_id"]] = item_sum.get(it["invoice_id"], Decimal(0)) + it["amount"]
    lines = {}
    for ln in tables["appointment_procedure"]:
        lines.setdefault((ln["appointment_id"], ln["procedure_id"]), []).append(ln["quantity"])
    next_item = max([r["item_id"] for r in tables["invoice_item"]], default=1)
    next_invoice = max(invoices, default=1)
    month = as_of.date().replace(day=1)
    outcomes, items = {}, []
    for r in requests:
        seq, aid = r["seq"], r["appointment_id"]

        def reject(code):
            outcomes[seq] = code

        if aid is None:
            reject("MISSING_FIELD"); continue
        v = visits.get(aid)
        if v is None or v["status"] is None:
            reject("UNKNOWN_APPOINTMENT"); continue
        if v["status"] == "COMPLETED":
            reject("ALREADY_COMPLETED"); continue
        if v["status"] == "CANCELLED":
            reject("CANCELLED"); continue
        if aid in billed:
            reject("ALREADY_BILLED"); continue
        els = parse_payload(r["payload"])
        if els is None:
            reject("NOT_AN_ARRAY"); continue
        if not els:
            reject("NO_PROCEDURES"); continue
        if len(els) > 3:
            reject("TOO_MANY_PROCEDURES"); continue
        card = best_card(cards.get(v["patient_id"], []), v["starts_at"])
        if card is None:
            reject("NO_COVERAGE"); continue
        running, failure, parsed = Decimal(0), None, []
        for e in els:
            code, pid, qty = element_verdict(e)
            if code == "OK":
                price = prices.get(pid)
                if price is None:
                    code = "UNKNOWN_PROCEDURE"
                elif abs(price) > LIMIT:
                    code = "AMOUNT_OVERFLOW"
                else:
                    running += price * qty
                    if abs(running) >= CEILING:
                        code = "AMOUNT_OVERFLOW"
            if code != "OK":
                failure = code
                break
            parsed.append((pid, qty))
        if failure:
            reject(failure); continue
        outcomes[seq] = "ACCEPTED"
        v["status"] = "COMPLETED"
        billed.add(aid)
        for pid, qty in parsed:
            key = (aid, pid)
            lines[key] = [qty] * len(lines[key]) if key in lines else [qty]
        ins = card["insurer_id"]
        pending = [i for i in invoices.values() if i["insurer_id"] == ins and i["status"] == "PENDING"
                   and i["issued_on"] is not None and i["issued_on"].replace(day=1) == month]
        if pending:
            inv = max(i["invoice_id"] for i in pending)
        else:
            next_invoice += 1
            inv = next_invoice
            invoices[inv] = {"invoice_id": inv, "insurer_id": ins, "issued_on": as_of.date(),
                             "total": Decimal(0), "status": "PENDING"}
        next_item += 1
        items.append((next_item, inv, aid, running))
        item_sum[inv] = item_sum.get(inv, Decimal(0)) + running
        invoices[inv]["total"] = item_sum[inv]
    return outcomes, items, invoices, lines


def book_serially(tables, requests, as_of: dt.datetime):
    """Serve booking requests in the given order; returns {seq: (outcome, appointment_id)}."""
    patients = {p["patient_id"] for p in tables["patient"]}
    doctors = {d["doctor_id"] for d in tables["doctor"]}
    held = {(a["doctor_id"], a["starts_at"]) for a in tables["appointment"] if a["status"] == "SCHEDULED"}
    next_id = max([a["appointment_id"] for a in tables["appointment"]], default=1)
    out = {}
    for r in requests:
        ts = r["starts_at"]
        if r["patient_id"] is None or r["doctor_id"] is None or ts is None:
            code = "MISSING_FIELD"
        elif r["patient_id"] not in patients:
            code = "UNKNOWN_PATIENT"
        elif r["doctor_id"] not in doctors:
            code = "UNKNOWN_DOCTOR"
        elif ts <= as_of:
            code = "NOT_IN_FUTURE"
        elif ts.weekday() >= 5:
            code = "WEEKEND"
        elif ts.hour < 7 or ts.hour >= 19:
            code = "OUTSIDE_HOURS"
        elif ts.minute not in (0, 30):
            code = "OFF_GRID"
        elif (r["doctor_id"], ts) in held:
            code = "SLOT_TAKEN"
        else:
            code = "ACCEPTED"
        if code == "ACCEPTED":
            next_id += 1
            held.add((r["doctor_id"], ts))
            out[r["seq"]] = (code, next_id)
        else:
            out[r["seq"]] = (code, None)
    return out
