"""Column functions and operators on small made-up inputs, edge cases included."""

import pytest
from pyspark.sql import functions as F

from clinicflow.functions.bands import wait_band
from clinicflow.functions.dates import is_valid_date, lenient_date
from clinicflow.functions.ratios import percent, safe_ratio
from clinicflow.functions.status import status_class
from clinicflow.functions.text import normalize_name
from clinicflow.functions.times import with_zoned_time
from clinicflow.operators.periods import period_to_date


def test_exact_percent_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(201, 20000), (-201, 20000), (23, 160), (5, 0), (None, 3), (1, 8), (-1, 8)],
                               "n long, d long")
    got = [r[0] for r in df.select(percent(F.col("n"), F.col("d"))).collect()]
    assert got == [1.01, -1.01, 14.38, None, None, 12.5, -12.5]
    got3 = [r[0] for r in df.select(safe_ratio(F.col("n"), F.col("d"), scale=3, factor=100)).collect()]
    assert got3[:3] == [1.005, -1.005, 14.375]


def test_exact_percent_matches_fractions(spark):
    from fractions import Fraction
    rows = [(n, d) for d in range(1, 60) for n in range(-60, 61)]
    df = spark.createDataFrame(rows, "n long, d long")
    got = [r[0] for r in df.select(percent(F.col("n"), F.col("d"))).collect()]
    for (n, d), g in zip(rows, got):
        q = Fraction(100 * n, d) * 100
        whole = (abs(q) * 2 + 1) // 2
        expect = float((1 if q >= 0 else -1) * whole) / 100
        assert g == expect, (n, d, g, expect)


def test_wait_bands_edges(spark):
    df = spark.createDataFrame([(v,) for v in [-1, 0, 7, 8, 14, 15, 30, 31, None]], "v int")
    got = [r[0] for r in df.select(wait_band(F.col("v"))).collect()]
    assert got == ["Error registro", "0-7 días", "0-7 días", "8-14 días", "8-14 días", "15-30 días",
                   "15-30 días", ">30 días", ">30 días"]


def test_running_sum_and_mean_skip_nulls(spark):
    df = spark.createDataFrame([("a", 1, 10), ("a", 2, None), ("a", 3, 20)], "g string, m int, v long")
    out = period_to_date(df, "v", ["g"], ["m"], stats=("sum", "avg")).orderBy("m").collect()
    assert [r["ytd_v"] for r in out] == [10, 10, 30]
    assert [r["ytd_avg_v"] for r in out] == [10.0, 10.0, 15.0]


def test_dates_validity(spark):
    df = spark.createDataFrame([(2024, 2, 29), (2023, 2, 29), (2023, 13, 1), (2023, 1, 0), (None, 1, 1),
                                (2023, 4, 31), (2023, 12, 31)], "y int, m int, d int")
    got = [tuple(r) for r in df.select(is_valid_date(F.col("y"), F.col("m"), F.col("d")),
                                       lenient_date(F.col("y"), F.col("m"), F.col("d"))).collect()]
    assert [g[0] for g in got] == [True, False, False, False, False, False, True]
    assert got[0][1].isoformat() == "2024-02-29" and got[1][1] is None


def test_zoned_time_parsing(spark):
    texts = ["08:30:00-03", "23:59:59.5+05:30", None, " 10:05:07.5+00:00 ", "8.30", "24:10:00-03",
             "sin dato", "", "10:47:12.250000-03", "12:00:60-03", "12:60:00+00"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in with_zoned_time(df, "t", "parsed").select("parsed").collect()]
    assert (got[0]["micros_of_day"], got[0]["utc_offset_seconds"]) == (30600000000, -10800)
    assert (got[1]["micros_of_day"], got[1]["utc_offset_seconds"]) == (86399500000, 19800)
    assert got[2] is None
    assert (got[3]["micros_of_day"], got[3]["utc_offset_seconds"]) == (36307500000, 0)
    assert [g["valid"] for g in got[4:8]] == [False] * 4
    assert got[8]["micros_of_day"] == 38832250000 and got[8]["hour"] == 10
    assert not got[9]["valid"] and not got[10]["valid"]


def test_status_classes(spark):
    df = spark.createDataFrame([(s,) for s in [" Atendido", "AUSENTE ", "cancelado", "Pendiente",
                                               "REPROGRAMADO", "otro", None]], "s string")
    got = [r[0] for r in df.select(status_class("s")).collect()]
    assert got == ["attended", "no_show", "cancelled", "pending", "rescheduled", "other", "unknown"]


def test_name_normalisation(spark):
    # Names made up for the test, in composed and decomposed accent forms.
    names = ["Clínica  Médica ", "Clı́nica Médica", "CLINICA MEDICA", "Ｃｌｉｎｉｃａ", None]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r[0] for r in df.select(normalize_name("n")).collect()]
    assert got[0] == "clinica medica" and got[2] == "clinica medica"
    assert got[3] == "clinica" and got[4] is None


@pytest.mark.parametrize("parts", [1, 7])
def test_latest_versions_keeps_newest(spark, parts):
    import datetime as dt
    from clinicflow.operators.versions import latest_versions
    t = dt.datetime(2024, 1, 1)
    rows = [(1, "old", t), (1, "new", t + dt.timedelta(days=2)), (1, "mid", t + dt.timedelta(days=1)),
            (2, "only", t), (2, "only", t)]
    df = spark.createDataFrame(rows, "id long, v string, ts timestamp").repartition(parts)
    got = sorted(tuple(r) for r in latest_versions(df, "id", "ts", ["id", "v", "ts"]).collect())
    assert [(g[0], g[1]) for g in got] == [(1, "new"), (2, "only")]
