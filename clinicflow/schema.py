"""Fixed table layouts and the rules attached to them.

One ``TableSpec`` per clinic table drives loading, defaults and every data
quality check, so a rule is written once and used by all jobs.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

LONG = T.LongType()
INT = T.IntegerType()
STR = T.StringType()
DATE = T.DateType()
NTZ = T.TimestampNTZType()

MONEY = T.DecimalType(10, 2)
"""Precision of a stored price or item amount."""
RAW_MONEY = T.DecimalType(12, 2)
"""Precision of money as exported, before the width rule is applied."""
TOTAL = T.DecimalType(18, 2)
"""Precision of invoice totals and monthly roll-ups (wider than an item amount)."""
MONEY_LIMIT = "99999999.99"
"""Largest absolute value that fits ``MONEY``."""

APPOINTMENT_STATUSES = ["SCHEDULED", "COMPLETED", "CANCELLED"]
INVOICE_STATUSES = ["PENDING", "PAID", "CANCELLED"]


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    key: tuple[str, ...]
    required: tuple[str, ...] = ()
    widths: dict[str, int] = field(default_factory=dict)
    money: tuple[str, ...] = ()
    unique: tuple[tuple[str, ...], ...] = ()
    domains: dict[str, str] = field(default_factory=dict)
    foreign_keys: tuple[ForeignKey, ...] = ()
    defaults: dict[str, object] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


PATIENT = TableSpec(
    "patient",
    _struct(("patient_id", LONG), ("name", STR), ("tax_id", STR), ("birth_date", DATE),
            ("phone", STR), ("email", STR)),
    key=("patient_id",),
    required=("name", "tax_id"),
    widths={"name": 100, "tax_id": 14, "phone": 20, "email": 100},
    unique=(("tax_id",),),
)

DOCTOR = TableSpec(
    "doctor",
    _struct(("doctor_id", LONG), ("name", STR), ("license_no", STR), ("specialty", STR)),
    key=("doctor_id",),
    required=("name", "license_no"),
    widths={"name": 100, "license_no": 20, "specialty": 50},
    unique=(("license_no",),),
)

INSURER = TableSpec(
    "insurer",
    _struct(("insurer_id", LONG), ("name", STR), ("tax_id", STR), ("phone", STR)),
    key=("insurer_id",),
    required=("name",),
    widths={"name": 100, "tax_id": 18, "phone": 20},
    unique=(("tax_id",),),
)

COVERAGE = TableSpec(
    "coverage",
    _struct(("coverage_id", LONG), ("patient_id", LONG), ("insurer_id", LONG), ("card_no", STR),
            ("valid_until", DATE)),
    key=("coverage_id",),
    required=("patient_id", "insurer_id"),
    widths={"card_no": 50},
    foreign_keys=(ForeignKey("patient_id", "patient", "patient_id"),
                  ForeignKey("insurer_id", "insurer", "insurer_id")),
)

APPOINTMENT = TableSpec(
    "appointment",
    _struct(("appointment_id", LONG), ("patient_id", LONG), ("doctor_id", LONG), ("starts_at", NTZ),
            ("status", STR), ("note", STR)),
    key=("appointment_id",),
    required=("patient_id", "doctor_id", "starts_at"),
    widths={"status": 20},
    domains={"status": "appointment_status"},
    foreign_keys=(ForeignKey("patient_id", "patient", "patient_id"),
                  ForeignKey("doctor_id", "doctor", "doctor_id")),
    defaults={"status": "SCHEDULED"},
)

PRICE_LIST = TableSpec(
    "price_list",
    _struct(("procedure_id", LONG), ("description", STR), ("price", RAW_MONEY)),
    key=("procedure_id",),
    required=("description", "price"),
    widths={"description": 100},
    money=("price",),
    domains={"price": "non_negative"},
)

APPOINTMENT_PROCEDURE = TableSpec(
    "appointment_procedure",
    _struct(("appointment_id", LONG), ("procedure_id", LONG), ("quantity", INT)),
    key=("appointment_id", "procedure_id"),
    domains={"quantity": "positive"},
    foreign_keys=(ForeignKey("appointment_id", "appointment", "appointment_id"),
                  ForeignKey("procedure_id", "price_list", "procedure_id")),
    defaults={"quantity": 1},
)

INVOICE = TableSpec(
    "invoice",
    _struct(("invoice_id", LONG), ("insurer_id", LONG), ("issued_on", DATE), ("total", TOTAL),
            ("status", STR)),
    key=("invoice_id",),
    required=("insurer_id",),
    widths={"status": 20},
    domains={"status": "invoice_status"},
    foreign_keys=(ForeignKey("insurer_id", "insurer", "insurer_id"),),
    defaults={"status": "PENDING", "issued_on": "as_of_date", "total": 0},
)

INVOICE_ITEM = TableSpec(
    "invoice_item",
    _struct(("item_id", LONG), ("invoice_id", LONG), ("appointment_id", LONG), ("amount", RAW_MONEY)),
    key=("item_id",),
    required=("invoice_id", "appointment_id", "amount"),
    money=("amount",),
    unique=(("appointment_id",),),
    domains={"amount": "non_negative"},
    foreign_keys=(ForeignKey("invoice_id", "invoice", "invoice_id"),
                  ForeignKey("appointment_id", "appointment", "appointment_id")),
)

TABLES: dict[str, TableSpec] = {s.name: s for s in (
    PATIENT, DOCTOR, INSURER, COVERAGE, APPOINTMENT, PRICE_LIST, APPOINTMENT_PROCEDURE, INVOICE,
    INVOICE_ITEM)}
"""The nine clinic tables, in dependency order (parents first)."""

COVERAGE_START = _struct(("coverage_id", LONG), ("valid_from", DATE))
"""First valid day of a card, kept apart from ``coverage``; a card without a row has no known start."""

LOGIN_SESSION = _struct(("session_id", LONG), ("user_name", STR), ("client_address", STR), ("opened_at", NTZ), ("closed_at", NTZ))
VISIT_EXPORT = _struct(("line_id", LONG), ("file_name", STR), ("line", STR))

BOOKING_REQUEST = _struct(("seq", LONG), ("received_at", NTZ), ("patient_id", LONG),
                          ("doctor_id", LONG), ("starts_at", NTZ), ("note", STR))
BILLING_REQUEST = _struct(("seq", LONG), ("received_at", NTZ), ("appointment_id", LONG),
                          ("payload", STR))
ACCESS_LOG = _struct(("event_id", LONG), ("logged_at", NTZ), ("user_name", STR),
                     ("role_names", T.ArrayType(STR)), ("object_name", STR), ("action", STR))

FEEDS: dict[str, T.StructType] = {
    "booking_request": BOOKING_REQUEST,
    "billing_request": BILLING_REQUEST,
    "access_log": ACCESS_LOG,
}
"""Request feeds and logs; each has a unique event column whose repeats are redeliveries."""

FEED_KEYS = {"booking_request": "seq", "billing_request": "seq", "access_log": "event_id"}
