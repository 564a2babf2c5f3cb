"""The thirteen reports on the hand-made warehouse, row order included."""

import datetime as dt

import pytest

from clinicflow.plans import reports
from tests.golden import golden_warehouse

D = dt.date

EXPECTED = {
    "no_shows_by_coverage": [("Cardio", False, 1, 33.33), ("Cardio", True, 1, 33.33), ("Cardio", None, 1, 33.33)],
    "monthly_demand": [(1, "Cardio", 4, None), (3, "Cardio", 4, 4), (12, "Cardio", 1, 4),
                       (1, "Derma", 2, None), (3, "Derma", 0, 2), (12, "Derma", 0, 0),
                       (1, "Neuro", 0, None), (3, "Neuro", 0, 0), (12, "Neuro", 0, 0)],
    "insured_appointments": [(5,)],
    "attendance_by_wait": [("0-7 días", 4, 1, 25.0), ("15-30 días", 2, 1, 50.0), ("8-14 días", 1, 1, 100.0),
                           (">30 días", 2, 0, 0.0), ("Error registro", 1, 1, 100.0)],
    "specialty_workload": [("Derma", 2, 1, 0, None), ("Cardio", 10, 3, 2, 5.0)],
    "insured_patient_spend": [(10, 2023, 12, 20, 20, 20.0), (10, 2024, 1, 300, 300, 300.0),
                              (10, 2024, 3, 150, 450, 225.0)],
    "specialty_prescribing": [("Cardio", 4, 320, 68.085), ("Derma", 2, 150, 31.915)],
    "reimbursement_ledger": [(1, 150, 40, D(2024, 1, 8), D(2024, 3, 1), 53),
                             (1, 150, 60, D(2024, 1, 8), D(2024, 1, 31), 23),
                             (2, 150, None, D(2024, 3, 1), None, None),
                             (3, 20, 20, D(2023, 12, 20), D(2023, 1, 10), -344)],
    "monthly_cost_recovery": [(D(2023, 1, 1), 20, 40, 20, -20, -100.0, 440, 570, -130, -29.55),
                              (D(2024, 1, 1), 150, 190, 60, -40, -26.67, 440, 570, -130, -29.55),
                              (D(2024, 3, 1), 150, 190, 40, -40, -26.67, 440, 570, -130, -29.55),
                              (None, 120, 150, None, -30, -25.0, 440, 570, -130, -29.55)],
    "specialty_spend_ytd": [("Cardio", 2023, 12, 20, 20), ("Cardio", 2024, 1, 150, 150),
                            ("Cardio", 2024, 3, 150, 300), ("Derma", 2024, 1, 150, 150)],
    "cancellation_reasons": [("Weather", 2, 66.67), ("Illness", 1, 33.33)],
    "monthly_cancellations": [(1, 2023, 1, 33.33, 1), (1, 2024, 1, 33.33, 2), (3, 2024, 1, 33.33, 2)],
    "facility_attendance": [("North", 3), ("South", 1)],
}


@pytest.fixture(scope="module")
def wh(spark):
    return golden_warehouse(spark)


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_report_rows_in_order(wh, name):
    got = [tuple(r) for r in getattr(reports, name)(wh).collect()]
    assert got == EXPECTED[name]


def test_reports_on_empty_facts(spark):
    wh = golden_warehouse(spark, empty_facts=True)
    assert [tuple(r) for r in reports.insured_appointments(wh).collect()] == [(0,)]
    grid = reports.monthly_demand(wh).collect()
    assert len(grid) == 9 and all(r["demand"] == 0 for r in grid)
    for name in ("no_shows_by_coverage", "attendance_by_wait", "specialty_workload",
                 "insured_patient_spend", "specialty_prescribing", "reimbursement_ledger",
                 "specialty_spend_ytd", "cancellation_reasons", "monthly_cancellations",
                 "facility_attendance"):
        assert getattr(reports, name)(wh).count() == 0, name


def test_referenced_impossible_date_is_an_error(spark):
    from clinicflow.schema import TABLES
    from clinicflow.warehouse import Warehouse
    base = golden_warehouse(spark)
    frames = {t: base.table(t) for t in TABLES}
    # Calendar row 3 becomes 30 February, a date that does not exist.
    frames["calendar_day"] = spark.createDataFrame(
        [(i, 30 if i == 3 else d, 2 if i == 3 else m, y) for i, d, m, y in
         [(r[0], r[1], r[2], r[3]) for r in base.calendar_day.collect()]], TABLES["calendar_day"].struct)
    wh = Warehouse.from_frames(spark, frames)
    with pytest.raises(Exception):
        reports.attendance_by_wait(wh).collect()
    with pytest.raises(Exception):
        reports.reimbursement_ledger(wh).collect()


def test_results_do_not_depend_on_partitioning(spark, wh):
    from clinicflow.schema import TABLES
    from clinicflow.warehouse import Warehouse
    frames = {t: wh.table(t).repartition(5) for t in TABLES}
    wh5 = Warehouse.from_frames(spark, frames)
    for name in EXPECTED:
        assert [tuple(r) for r in getattr(reports, name)(wh5).collect()] == EXPECTED[name], name


def test_golden_links_hold_except_one_undeclared_date(wh):
    from clinicflow.plans import audits
    rows = [tuple(r) for r in audits.foreign_key_violations(wh).collect()]
    assert rows == [("appointment", "scheduled_date_id", 99, 1, "warning")]


def test_primary_key_repeats_are_listed_with_versions(spark, wh):
    from clinicflow.plans import audits
    from clinicflow.schema import TABLES
    from clinicflow.warehouse import Warehouse
    frames = {t: wh.table(t) for t in TABLES}
    # Line 2 loaded twice as an exact copy, line 3 loaded again with another price.
    extra = spark.createDataFrame([(2, 1, 2, 50), (3, 2, 1, 999)], TABLES["prescription_line"].struct)
    frames["prescription_line"] = wh.prescription_line.unionByName(extra)
    got = sorted(tuple(r) for r in audits.primary_key_violations(Warehouse.from_frames(spark, frames)).collect())
    assert got == [("prescription_line", 2, 2, 1), ("prescription_line", 3, 2, 2)]


def test_rows_missing_key(spark):
    from clinicflow.plans.audits import rows_missing_key
    from clinicflow.schema import TABLES
    df = spark.createDataFrame([(None, 1, 1, 1), (5, 1, 1, 1)], TABLES["payment"].struct)
    assert [tuple(r) for r in rows_missing_key(df, "payment").collect()] == [(None, 1, 1, 1)]
