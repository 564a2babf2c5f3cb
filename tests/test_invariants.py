"""Invariants of the reports on the test tables."""

import os

import pytest
from pyspark.sql import functions as F

from clinicflow.plans import operations, reports
from clinicflow.warehouse import Warehouse


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def wh(request, spark, data_root):
    return Warehouse.open(spark, os.path.join(data_root, request.param))


def test_no_show_shares_add_up_per_specialty(wh):
    sums = reports.no_shows_by_coverage(wh).groupBy("specialty").agg(F.sum("pct_of_specialty").alias("s")).collect()
    assert sums and all(abs(r["s"] - 100.0) <= 0.01 * 3 for r in sums)


def test_monthly_demand_is_a_full_grid(wh):
    months = wh.calendar_day.select("month").distinct().count()
    names = wh.specialty.select("specialty").distinct().count()
    out = reports.monthly_demand(wh)
    assert out.count() == months * names
    assert out.filter(F.col("demand") < 0).count() == 0


def test_last_running_total_equals_the_year(wh):
    out = reports.specialty_spend_ytd(wh, ordered=False)
    last = out.groupBy("specialty", "year").agg(
        F.max_by("ytd_spend", F.coalesce(F.col("month"), F.lit(99))).alias("last"),
        F.sum("spend").alias("total"))
    assert last.filter(~F.col("last").eqNullSafe(F.col("total"))).count() == 0


def test_cancellation_shares_cover_all_known_reasons(wh):
    total = reports.cancellation_reasons(wh).agg(F.sum("pct")).first()[0]
    assert total is None or abs(total - 100.0) <= 0.01 * wh.cancellation_reason.count()


def test_partition_count_does_not_change_results(spark, wh):
    from clinicflow.schema import TABLES
    shuffled = Warehouse.from_frames(spark, {t: wh.table(t).repartition(7) for t in TABLES})
    for report in (reports.monthly_cost_recovery, reports.attendance_by_wait, reports.specialty_workload):
        assert [tuple(r) for r in report(wh).collect()] == [tuple(r) for r in report(shuffled).collect()]


def test_cube_of_no_bookings_has_its_grand_total(spark, data_root):
    tables = Warehouse.open(spark, os.path.join(data_root, "sf0.001"))
    empty = Warehouse.from_frames(spark, {n: tables.table(n).limit(0) if n == "appointment" else tables.table(n)
                                          for n in ("appointment", "doctor_specialty", "calendar_day")})
    assert [tuple(r) for r in operations.attendance_cube(empty).collect()] == [(7, None, None, None, 0, 0)]
