"""Load jobs: declared schemas, type checks, identity numbering, checked appends,
the clean warehouse build, the current-state merge and partitioned extracts."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from clinicflow.operators.identity import assign_identity
from clinicflow.operators.merge import read_latest, upsert_latest
from clinicflow.plans import audits, load
from clinicflow.schema import TABLES
from clinicflow.sources.append import append_checked
from clinicflow.sources.tables import SchemaMismatch, load_table
from clinicflow.warehouse import Warehouse


def test_load_table_rejects_a_drifted_file(spark, scratch_dir):
    path = os.path.join(scratch_dir, "payment.parquet")
    spark.createDataFrame([(1, 2, 3, "4")], "payment_id long, prescription_id long, paid_date_id long, amount string") \
        .write.parquet(path)
    with pytest.raises(SchemaMismatch):
        load_table(spark, scratch_dir, "payment")


def test_load_table_accepts_export_column_names(spark, scratch_dir):
    path = os.path.join(scratch_dir, "payment.parquet")
    spark.createDataFrame([(1, 2, 3, 4)], "Id_Pago long, Id_Receta long, Id_FechaPago long, Monto long") \
        .write.parquet(path)
    df = load_table(spark, scratch_dir, "payment")
    assert df.columns == TABLES["payment"].column_names
    assert [tuple(r) for r in df.collect()] == [(1, 2, 3, 4)]


def test_conform_types_rejects_exactly_the_bad_prices(spark, data_root):
    lines = load_table(spark, os.path.join(data_root, "sf0.01"), "prescription_line")
    # Prices exported as text, with a placeholder where the value was not known.
    texty = lines.withColumn("price", F.when(F.col("line_id") % 89 == 0, F.lit("n/a"))
                             .otherwise(F.col("price").cast("string")))
    valid, rejected = load.conform_types(texty, "prescription_line")
    expected = lines.filter(F.col("line_id") % 89 == 0).count()
    assert rejected.count() == expected
    assert rejected.filter(F.col("bad_column") != "price").count() == 0
    assert valid.count() + rejected.count() == lines.count()
    assert dict(valid.dtypes)["price"] == "bigint"


def test_write_conformed_splits_outputs(spark, data_root, scratch_dir):
    wh = Warehouse.open(spark, os.path.join(data_root, "odd"))
    ok, bad = os.path.join(scratch_dir, "ok"), os.path.join(scratch_dir, "bad")
    load.write_conformed(wh, "appointment", ok, bad)
    n_ok, n_bad = spark.read.parquet(ok).count(), spark.read.parquet(bad).count()
    assert n_ok + n_bad == wh.appointment.count() and n_bad > 0


@pytest.mark.parametrize("parts", [1, 3, 16])
def test_assign_identity_is_dense_and_partition_independent(spark, parts):
    rows = [(k, None if k % 3 == 0 else k * 10) for k in range(1, 400)]
    df = spark.createDataFrame(rows, "k long, id long").repartition(parts)
    out = {r["k"]: r["id"] for r in assign_identity(df, "id", "k").collect()}
    kept_max = max(k * 10 for k in range(1, 400) if k % 3)
    assert all(out[k] == k * 10 for k in range(1, 400) if k % 3)
    new = [out[k] for k in sorted(k for k in range(1, 400) if k % 3 == 0)]
    assert new == list(range(kept_max + 1, kept_max + 1 + len(new)))


def test_append_checked_refuses_and_accepts(spark, scratch_dir):
    stored = os.path.join(scratch_dir, "payments")
    parents = spark.createDataFrame([(1,), (2,)], "prescription_id long")
    schema = TABLES["payment"].struct
    good = spark.createDataFrame([(10, 1, None, 5), (11, 2, None, 6)], schema)
    clash = spark.createDataFrame([(10, 1, None, 5)], schema)
    orphan = spark.createDataFrame([(12, 9, None, 5), (None, 1, None, 1)], schema)
    r1 = append_checked(spark, stored, good, "payment_id", {"prescription_id": parents}, 1).first()
    assert r1["accepted"] and spark.read.parquet(stored).count() == 2
    r2 = append_checked(spark, stored, clash, "payment_id", {"prescription_id": parents}, 2).first()
    assert not r2["accepted"] and r2["repeated_keys"] == 1
    r3 = append_checked(spark, stored, orphan, "payment_id", {"prescription_id": parents}, 3).first()
    assert not r3["accepted"] and r3["orphans"] == 1 and r3["null_keys"] == 1
    assert spark.read.parquet(stored).count() == 2


def test_foreign_key_violations_report_removed_parents(spark, data_root):
    wh = Warehouse.open(spark, os.path.join(data_root, "sf0.01"))
    frames = {t: wh.table(t) for t in TABLES}
    frames["patient"] = wh.patient.filter(F.col("patient_id") % 50 != 0)
    cut = Warehouse.from_frames(spark, frames)
    got = audits.foreign_key_violations(cut).filter("child_table = 'appointment' AND child_column = 'patient_id'")
    before = audits.foreign_key_violations(wh).filter("child_table = 'appointment' AND child_column = 'patient_id'")
    removed = (wh.appointment.join(wh.patient.filter(F.col("patient_id") % 50 == 0).select("patient_id").distinct(),
                                   "patient_id", "left_semi").select("patient_id").distinct().count())
    assert got.count() == before.count() + removed
    assert audits.foreign_key_violations(cut).filter(F.col("missing_value").isNull()).count() == 0


def test_null_key_violations_count_removed_keys(spark, data_root):
    wh = Warehouse.open(spark, os.path.join(data_root, "sf0.01"))
    frames = {t: wh.table(t) for t in TABLES}
    frames["appointment"] = wh.appointment.withColumn(
        "appointment_id", F.when(F.col("appointment_id") % 97 != 0, F.col("appointment_id")))
    got = {r["table"]: r["null_keys"] for r in audits.null_key_violations(Warehouse.from_frames(spark, frames)).collect()}
    assert got["appointment"] == wh.appointment.filter(F.col("appointment_id") % 97 == 0).count()
    assert sum(v for k, v in got.items() if k != "appointment") == 0


def test_warehouse_load_balances_and_is_clean(spark, data_root, scratch_dir):
    wh = Warehouse.open(spark, os.path.join(data_root, "odd"))
    target = os.path.join(scratch_dir, "clean")
    summary = {r["table"]: r for r in load.load_warehouse(wh, target).collect()}
    assert set(summary) == set(TABLES)
    for t, r in summary.items():
        assert r["rows_read"] == r["rows_written"] + r["rows_collapsed"] + r["rows_quarantined"], t
        clean = spark.read.parquet(f"{target}/{t}.parquet")
        key = TABLES[t].key
        assert clean.groupBy(key).count().filter("count > 1").count() == 0, t
    appt = spark.read.parquet(f"{target}/appointment.parquet")
    assert dict(appt.dtypes)["scheduled_time"].startswith("struct")
    # A second run replaces the first.
    again = {r["table"]: r["rows_written"] for r in load.load_warehouse(wh, target).collect()}
    assert again == {t: r["rows_written"] for t, r in summary.items()}
    assert spark.read.parquet(f"{target}/appointment.parquet").count() == summary["appointment"]["rows_written"]


def test_clean_warehouse_names_each_fault_and_feeds_the_reports(spark, scratch_dir):
    from clinicflow.plans.reports import REPORTS

    # Rows made up for the test, some with one fault each.
    at = dt.datetime(2024, 1, 1)
    good = (1, 1, 1, 1, 10, 11, 10, None, 1, "Atendido", "08:30:00-03", "08:40:00.5+05:30", at)
    rows = {
        "locality": [(1, "Norte", "1000")],
        "calendar_day": [(10, 1, 1, 2024), (11, 2, 1, 2024)],
        "specialty": [(1, "CARDIOLOGIA")],
        "cancellation_reason": [(1, "Lluvia")],
        "medication": [(1, "A", 100), (2, "B", 5), (2, "C", 5)],
        "facility": [(1, 1, "Hospital")],
        "doctor_specialty": [(1, 1, 1)],
        "patient": [(1, 1, "Ana", "Paz", 10, True)],
        "prescription": [(1, 10)],
        "prescription_line": [(1, 1, 1, 90), (2, 1, 2, 5)],
        "payment": [(1, 1, 11, 50)],
        "appointment": [good, (2, *good[1:4], 999, *good[5:]), (3, *good[1:10], "99:00:00-03", *good[11:]), (4, 77, *good[2:])],
    }
    raw = Warehouse.from_frames(spark, {t: spark.createDataFrame(r, TABLES[t].struct) for t, r in rows.items()})
    target = os.path.join(scratch_dir, "clean")
    load.load_warehouse(raw, target)

    held = {}
    for t in TABLES:
        for r in spark.read.parquet(f"{target}/_quarantine/{t}").collect():
            held.setdefault((r["table"], r["quarantine_reason"]), []).append(r[0])
    assert held == {("medication", "key_conflict"): [2, 2], ("prescription_line", "orphan"): [2],
                    ("appointment", "bad_value"): [3], ("appointment", "orphan"): [4]}
    assert [tuple(r) for r in spark.read.parquet(f"{target}/_warnings/unknown_dates").collect()] == [(2, "scheduled_date_id", 999)]
    assert not os.path.exists(f"{target}/_staging")

    clean = Warehouse.open(spark, target)
    first = clean.appointment.filter("appointment_id = 1").first()
    assert (first["scheduled_time"], first["attended_time"]) == ("08:30:00.000000-03:00", "08:40:00.500000+05:30")
    for report in REPORTS:
        report(clean).collect()
    assert clean.appointment.count() == 2


@pytest.mark.parametrize("limit", [0, 1000])
def test_whole_rows_are_not_moved_to_find_their_parents(spark, scratch_dir, monkeypatch, limit):
    monkeypatch.setattr(load, "BROADCAST_ROW_LIMIT", limit)
    payments = [(1, 1, 10, 50), (2, 7, 10, 5), (3, None, 10, 5), (3, None, 10, 5), (4, 1, 10, 5), (4, 1, 10, 6), (None, 1, 99, 5), (None, 1, 99, 5), (None, 1, None, 1)]
    rows = {"payment": payments, "prescription": [(1, 10)], "calendar_day": [(10, 1, 1, 2024)]}
    wh = Warehouse.from_frames(spark, {t: spark.createDataFrame(r, TABLES[t].struct) for t, r in rows.items()})
    for t in ("prescription", "calendar_day"):
        wh.table(t).write.parquet(f"{scratch_dir}/{t}.parquet")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with tables too large to be sent to every task
    try:
        stored = []
        tagged = load._tagged(wh, "payment", scratch_dir, {"prescription": 1, "calendar_day": 1}, stored)
        found = sorted(map(tuple, tagged.collect()), key=str)
        plan = tagged._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
        for df in stored:
            df.unpersist()
    faults = [None, "orphan", None, "key_conflict", "key_conflict", "orphan", None]
    assert found == sorted([(*r, f) for r, f in zip(dict.fromkeys(payments), faults, strict=True)], key=str)
    if limit:
        joins = [line for line in plan.splitlines() if "Join" in line and "LeftOuter" in line]
        # Only rows with a repeated key are joined by moving them.
        assert [line for line in joins if "SortMergeJoin" in line and "payment_id" not in line] == [] and len(joins) >= 3


def test_current_state_merge_is_idempotent_and_keeps_newest(spark, scratch_dir):
    t = dt.datetime(2024, 1, 1)
    cols = TABLES["appointment"].column_names
    schema = TABLES["appointment"].struct

    def row(i, status, days):
        return (i, None, None, None, None, None, None, None, None, status, None, None, t + dt.timedelta(days=days))

    path = os.path.join(scratch_dir, "state")
    first = spark.createDataFrame([row(1, "Pendiente", 0), row(2, "Pendiente", 0)], schema)
    newer = spark.createDataFrame([row(1, "Atendido", 5)], schema)
    older = spark.createDataFrame([row(2, "Cancelado", -3)], schema)
    for batch in (first, newer, older, newer, first):
        upsert_latest(batch, path, "appointment_id", "recorded_at", buckets=4, columns=cols)
    got = {r["appointment_id"]: r["status"] for r in read_latest(spark, path, cols).collect()}
    assert got == {1: "Atendido", 2: "Pendiente"}


def test_a_merge_that_dies_before_the_switch_loses_nothing(spark, scratch_dir, monkeypatch):
    from clinicflow.operators import merge

    path = os.path.join(scratch_dir, "state")
    rows = spark.range(200).selectExpr("id", "id % 7 as at", "'old' as status")
    newer = spark.range(50).selectExpr("id", "100L as at", "'new' as status")
    upsert_latest(rows, path, "id", "at", buckets=4)

    def die(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as broken:
        broken.setattr(merge, "_publish", die)
        try:
            upsert_latest(newer, path, "id", "at", buckets=4)
        except RuntimeError:
            pass
    assert read_latest(spark, path, ["status"]).filter("status = 'old'").count() == 200
    upsert_latest(newer, path, "id", "at", buckets=4)
    assert {r[0]: r[1] for r in read_latest(spark, path, ["status"]).groupBy("status").count().collect()} == {"old": 150, "new": 50}


def test_enriched_writes_replace_only_their_partitions(spark, data_root, scratch_dir):
    wh = Warehouse.open(spark, os.path.join(data_root, "sf0.01"))
    path = os.path.join(scratch_dir, "lines")
    load.write_prescription_line_enriched(wh, path)
    total = spark.read.parquet(path).count()
    assert total == wh.prescription_line.distinct().count()
    some = load.prescription_line_enriched(wh).filter("prescribed_year = 2024")
    from clinicflow.sources.storage import write_partitions
    write_partitions(some.limit(5), path, ["prescribed_year", "prescribed_month"])
    after = spark.read.parquet(path)
    assert after.filter("prescribed_year <> 2024 OR prescribed_year IS NULL").count() == \
        load.prescription_line_enriched(wh).filter("prescribed_year <> 2024 OR prescribed_year IS NULL").count()


def test_build_calendar_covers_every_day_once(spark):
    from clinicflow.functions.dates import is_valid_date
    cal = load.build_calendar(spark, dt.date(1940, 1, 1), dt.date(2001, 12, 31))
    assert cal.count() == 22646
    assert cal.select("date_id").distinct().count() == 22646
    assert cal.filter(~is_valid_date(F.col("year"), F.col("month"), F.col("day"))).count() == 0
    assert cal.filter("date_id = 20000229").count() == 1
    assert [f.dataType.simpleString() for f in cal.schema.fields] == ["bigint", "int", "int", "int"]


def test_queries_read_the_stored_current_state(spark, data_root, scratch_dir):
    from clinicflow.plans import operations
    root = os.path.join(data_root, "odd")
    derived = Warehouse(spark, root)
    path = os.path.join(scratch_dir, "current")
    load.appointment_current_state(derived, state_path=path, buckets=8).count()
    stored = Warehouse(spark, root).use_current_state(path)
    a = sorted(tuple(r) for r in operations.patient_no_show_history(derived).collect())
    b = sorted(tuple(r) for r in operations.patient_no_show_history(stored).collect())
    assert a == b and len(a) > 0


def test_enriched_appointments_written_by_scheduled_month(spark, data_root, scratch_dir):
    wh = Warehouse.open(spark, os.path.join(data_root, "odd"))
    path = os.path.join(scratch_dir, "appointments")
    df = load.appointment_enriched(wh, path=path)
    stored = spark.read.parquet(path)
    assert stored.count() == df.count() == wh.appointment.select("appointment_id").distinct().count()
    assert {"scheduled_year", "scheduled_month"} <= set(stored.columns)
    ok, bad = os.path.join(scratch_dir, "ok"), os.path.join(scratch_dir, "bad")
    flags = load.conform_appointments(wh, valid_path=ok, rejected_path=bad)
    assert spark.read.parquet(bad).count() == flags.filter("NOT valid").count()
