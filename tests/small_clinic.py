"""A small clinic made up for the rule tests: four patients, three doctors, two insurers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from clinicflow.schema import TABLES
from clinicflow.sources.tables import ClinicTables

AS_OF = "2026-03-25 12:00:00"


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def rows() -> dict[str, list[tuple]]:
    february, march = dt.date(2026, 2, 12), dt.date(2026, 3, 2)
    return {
        "patient": [(11, "Mira", "t-11", None, None, None), (12, "Otto", "t-12", None, None, None),
                    (13, "Lin", "t-13", None, None, None), (14, "Sam", "t-14", None, None, None)],
        "doctor": [(21, "Ear", "e-21", None), (22, "Bone", "b-22", None), (23, "Skin", "s-23", None)],
        "insurer": [(31, "North", "n-31", None), (32, "South", None, None)],
        "coverage": [(41, 11, 32, "k-1", None), (42, 12, 31, "k-2", dt.date(2026, 9, 15)),
                     (43, 14, 31, "k-3", dt.date(2026, 4, 30))],
        "appointment": [(51, 12, 21, ts("2026-02-10 14:30:00"), "COMPLETED", None),
                        (52, 11, 22, ts("2026-03-20 07:30:00"), "SCHEDULED", None),
                        (53, 14, 23, ts("2026-04-02 16:00:00"), "SCHEDULED", None),
                        (54, 13, 21, ts("2026-02-10 09:00:00"), "CANCELLED", None)],
        "price_list": [(61, "Hearing test", Decimal("45.50")), (62, "X-ray", Decimal("132.25")),
                       (63, "Vaccination", Decimal("27.00"))],
        "appointment_procedure": [(51, 62, 2)],
        "invoice": [(71, 31, february, Decimal("0.00"), "PENDING"), (72, 32, march, Decimal("0.00"), "PENDING")],
        "invoice_item": [(81, 71, 51, Decimal("264.50"))],
    }


def clinic(spark, **changes: list[tuple]) -> ClinicTables:
    data = {**rows(), **changes}
    return ClinicTables(**{n: spark.createDataFrame(data[n], TABLES[n].schema) for n in TABLES})


BOOKING = "seq bigint, received_at timestamp_ntz, patient_id bigint, doctor_id bigint, starts_at timestamp_ntz, note string"
BILLING = "seq bigint, received_at timestamp_ntz, appointment_id bigint, payload string"


def bookings(spark, reqs: list[tuple]):
    """``(seq, patient_id, doctor_id, starts_at)`` rows as a request feed received at AS_OF."""
    return spark.createDataFrame([(s, ts(AS_OF), p, d, ts(t) if t else None, None) for s, p, d, t in reqs], BOOKING)


def billings(spark, reqs: list[tuple]):
    return spark.createDataFrame([(s, ts(AS_OF), a, p) for s, a, p in reqs], BILLING)
