"""Approximate queries stay inside their stated error; name matching agrees with plain Python."""

import os
import unicodedata

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from clinicflow.operators.ranking import top_n
from clinicflow.plans import audits, operations
from clinicflow.warehouse import Warehouse


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1", "odd"])
def wh(request, spark, data_root):
    return Warehouse.open(spark, os.path.join(data_root, request.param))


def test_wait_quantiles_within_rank_error(wh):
    waits = operations._waits(wh).filter(F.col("specialty_id").isNotNull()).select("specialty_id", "wait")
    got = operations.wait_time_quantiles(wh)
    j = waits.join(got, "specialty_id")
    stats = j.groupBy("specialty_id", "appointments", "p50_wait", "p90_wait").agg(
        F.count_if(F.col("wait") < F.col("p50_wait")).alias("b50"),
        F.count_if(F.col("wait") <= F.col("p50_wait")).alias("a50"),
        F.count_if(F.col("wait") < F.col("p90_wait")).alias("b90"),
        F.count_if(F.col("wait") <= F.col("p90_wait")).alias("a90"),
        F.count(F.lit(1)).alias("n")).collect()
    assert stats
    for r in stats:
        n = r["n"]
        assert r["appointments"] == n
        for q, below, at in ((0.5, r["b50"], r["a50"]), (0.9, r["b90"], r["a90"])):
            assert below <= q * n + 0.01 * n and at >= q * n - 0.01 * n, r


def test_distinct_patients_within_five_percent(wh):
    got = operations.distinct_patients_by_facility_month(wh)
    a = wh.current_appointments(["appointment_id", "facility_id", "patient_id", "scheduled_date_id"])
    cal = wh.calendar_day.filter("year IS NOT NULL AND month IS NOT NULL").select(
        F.col("date_id").alias("scheduled_date_id"),
        F.when(F.col("month").between(1, 12), F.make_date("year", "month", F.lit(1))).alias("month"))
    exact = (a.filter("facility_id IS NOT NULL AND patient_id IS NOT NULL").join(cal, "scheduled_date_id")
             .groupBy("facility_id", "month").agg(F.count(F.lit(1)).alias("n"),
                                                  F.count_distinct("patient_id").alias("exact")))
    j = got.join(exact, ["facility_id", "month"], "full").collect()
    assert j
    for r in j:
        assert r["appointments"] == r["n"]
        assert abs(r["patients"] - r["exact"]) <= 0.05 * r["exact"], r


def _fold(s):
    d = unicodedata.normalize("NFKD", s)
    d = "".join(c for c in d if not unicodedata.combining(c)).lower()
    return " ".join(d.split())


def test_name_collisions_match_python(wh):
    expected = {}
    for table, key, name in audits.NAMED_DIMENSIONS:
        groups = {}
        for r in wh.table(table).select(key, name).collect():
            if r[name] is not None:
                groups.setdefault(_fold(r[name]), []).append((r[key], r[name]))
        for norm, members in groups.items():
            ids = sorted({m[0] for m in members})
            if len(ids) >= 2:
                names = sorted({m[1] for m in members}, key=lambda s: s.encode("utf-8"))
                expected[(table, norm)] = (ids, names)
    got = {(r["dimension"], r["normalized_name"]): (list(r["ids"]), list(r["names"]))
           for r in audits.dimension_name_collisions(wh).collect()}
    assert got == expected


def test_duplicate_patients_match_python(wh):
    import datetime as dt
    cal = {r["date_id"]: r for r in wh.calendar_day.collect()}
    groups = {}
    for r in wh.patient.collect():
        if r["first_name"] is None or r["last_name"] is None or r["patient_id"] == 99999999:
            continue
        c = cal.get(r["birth_date_id"])
        if c is None or None in (c["year"], c["month"], c["day"]):
            continue
        try:
            born = dt.date(c["year"], c["month"], c["day"])
        except ValueError:
            continue
        key = f"{_fold(r['first_name'])}|{_fold(r['last_name'])}|{born.isoformat()}"
        groups.setdefault(key, set()).add(r["patient_id"])
    expected = {k: sorted(v) for k, v in groups.items() if len(v) >= 2}
    got = {r["match_key"]: list(r["patient_ids"]) for r in operations.duplicate_patient_candidates(wh).collect()}
    assert got == expected


@pytest.mark.parametrize("buckets", [1, 4, 64])
def test_top_n_equals_plain_ranking(spark, buckets):
    df = spark.range(0, 3000).select((F.col("id") % 7).alias("g"), F.col("id"),
                                     (F.hash("id") % 100).alias("v"))
    order = [F.col("v").desc(), F.col("id").asc()]
    got = sorted(tuple(r) for r in top_n(df, ["g"], order, 10, buckets=buckets, bucket_of="id")
                 .select("g", "rank", "id").collect())
    w = Window.partitionBy("g").orderBy(*order)
    expected = sorted(tuple(r) for r in df.withColumn("rank", F.row_number().over(w))
                      .filter("rank <= 10").select("g", "rank", "id").collect())
    assert got == expected
