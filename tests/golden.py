"""A small hand-made warehouse whose report results were derived by hand.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from clinicflow.schema import TABLES
from clinicflow.warehouse import Warehouse

CALENDAR = [(1, 20, 12, 2023), (2, 1, 1, 2024), (3, 8, 1, 2024), (4, 9, 1, 2024), (5, 31, 1, 2024),
            (6, 1, 3, 2024), (7, 10, 1, 2023), (8, None, 3, 2024)]
SPECIALTY = [(1, "Cardio"), (2, "Cardio"), (3, "Derma"), (4, "Neuro")]
DOCTOR_SPECIALTY = [(1, 100, 1), (2, 100, 2), (3, 200, 2), (4, None, 3)]
PATIENT = [(10, None, None, None, None, True), (20, None, None, None, None, False),
           (30, None, None, None, None, None)]
FACILITY = [(1, None, "North"), (2, None, "South")]
REASON = [(1, "Weather"), (2, "Illness")]
MEDICATION = [(1, None, 150), (2, None, 40)]
PRESCRIPTION = [(1, 3), (2, 6), (3, 1), (4, 5)]
LINES = [(1, 1, 1, 100), (2, 1, 2, 50), (3, 2, 1, 120), (4, 2, None, 30), (5, 3, 2, 20)]
PAYMENT = [(1, 1, 5, 60), (2, 1, 6, 40), (3, 3, 7, 20)]
# (id, patient, bridge, facility, requested, scheduled, status, reason, prescription)
BOOKINGS = [
    (1, 10, 1, 1, 2, 3, "Atendido", None, 1),
    (2, 10, 4, 1, 2, 4, "Atendido", None, 1),
    (3, 10, 2, 2, 5, 6, "Atendido", None, 2),
    (4, 10, 3, 1, 2, 1, "Atendido", None, 3),
    (5, 10, 1, 1, 2, 2, "Ausente", None, None),
    (6, 20, 1, 1, 2, 6, "AUSENTE", None, None),
    (7, 30, 3, 2, 2, 8, "ausente", None, None),
    (8, 20, 1, 2, 7, 7, "Cancelado", 1, None),
    (9, 20, 4, 2, 2, 3, "Cancelado", None, None),
    (10, 20, 1, 1, None, 6, "Cancelado", 2, None),
    (11, 20, 1, 2, 2, 99, "Cancelado", 1, None),
    (12, 20, 1, 2, 2, 5, "atendido", None, None),
]
RECORDED = dt.datetime(2024, 6, 1, 12, 0, 0)


def appointments():
    return [(i, p, b, f, s, None, r, reason, rx, status, None, None, RECORDED)
            for i, p, b, f, r, s, status, reason, rx in BOOKINGS]


def golden_warehouse(spark, empty_facts: bool = False) -> Warehouse:
    rows = {
        "calendar_day": [(i, d, m, y) for i, d, m, y in CALENDAR],
        "specialty": SPECIALTY, "doctor_specialty": DOCTOR_SPECIALTY, "patient": PATIENT,
        "facility": FACILITY, "cancellation_reason": REASON, "medication": MEDICATION,
        "prescription": PRESCRIPTION, "prescription_line": LINES, "payment": PAYMENT,
        "appointment": appointments(), "locality": [],
    }
    if empty_facts:
        for t in ("appointment", "prescription_line", "payment"):
            rows[t] = []
    frames = {t: spark.createDataFrame(r, TABLES[t].struct) for t, r in rows.items()}
    return Warehouse.from_frames(spark, frames)
