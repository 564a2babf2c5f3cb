"""Plan shape: no row-at-a-time Python, no cartesian products, pruned and filtered scans."""

import contextlib
import io
import os

import pytest
from clinicflow.warehouse import Warehouse

# Queries that run their work (writes, streams, model fits) when called.
EAGER = {"warehouse_load", "appointment_current_state", "report_suite_refresh",
         "appointment_stream_ingest", "payment_stream_ingest", "stream_daily_status_counts",
         "no_show_risk_model"}
# The only step evaluated in Python: Unicode decomposition of names (Arrow batches).
NAME_FOLDING = {"dimension_name_collisions", "duplicate_patient_candidates"}


def _plan(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def _plan_simple(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


@pytest.fixture(scope="module")
def wh(spark, data_root):
    return Warehouse.open(spark, os.path.join(data_root, "sf0.01"))


def test_report_scans_are_pruned_and_filtered(wh):
    from clinicflow.plans import reports
    plan = _plan(reports.facility_attendance(wh))
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,Atendido)" in plan
    assert "ReadSchema: struct<facility_id:bigint,status:string>" in plan
