"""Operators against plain-Python versions on generated inputs."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from clinicflow.operators.identity import assign_identity
from clinicflow.operators.islands import gap_islands
from clinicflow.operators.versions import latest_versions

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
BASE = dt.date(2024, 1, 1)


@SETTINGS
@given(st.lists(st.tuples(st.integers(1, 6), st.integers(0, 40), st.sampled_from(["a", "b", None])),
                min_size=1, max_size=40), st.integers(1, 5))
def test_latest_versions_matches_python(spark, rows, parts):
    stamped = {}
    for key, t, v in rows:
        stamped.setdefault((key, t), v)  # one value per (key, time): ties are copies
    data = [(k, stamped[(k, t)], dt.datetime(2024, 1, 1) + dt.timedelta(hours=t)) for k, t, _ in rows]
    df = spark.createDataFrame(data, "k long, v string, ts timestamp").repartition(parts)
    got = sorted((r["k"], r["v"], r["ts"]) for r in latest_versions(df, "k", "ts", ["k", "v", "ts"]).collect())
    best = {}
    for k, v, ts in data:
        if k not in best or ts > best[k][1]:
            best[k] = (v, ts)
    assert got == sorted((k, v, ts) for k, (v, ts) in best.items())


@SETTINGS
@given(st.lists(st.tuples(st.integers(1, 3), st.integers(0, 200)), min_size=1, max_size=50))
def test_gap_islands_match_python(spark, rows):
    data = [(g, BASE + dt.timedelta(days=d)) for g, d in rows]
    df = spark.createDataFrame(data, "g long, day date")
    got = sorted((r["g"], r["island_no"], r["first"], r["last"], r["events"])
                 for r in gap_islands(df, ["g"], "day", 30).collect())
    expected = []
    for g in sorted({g for g, _ in data}):
        days = sorted(d for gg, d in data if gg == g)
        islands = []
        for d in days:
            if islands and (d - islands[-1][1]).days <= 30:
                islands[-1][1] = d
                islands[-1][2] += 1
            else:
                islands.append([d, d, 1])
        expected += [(g, i + 1, a, b, n) for i, (a, b, n) in enumerate(islands)]
    assert got == sorted(expected)


@SETTINGS
@given(st.sets(st.integers(1, 500), min_size=1, max_size=60), st.integers(1, 6), st.integers(2, 9))
def test_assign_identity_matches_python(spark, keys, parts, buckets):
    rows = [(k, None if k % 3 == 0 else 1000 + k) for k in sorted(keys)]
    df = spark.createDataFrame(rows, "k long, id long").repartition(parts)
    got = dict((r["k"], r["id"]) for r in assign_identity(df, "id", "k", buckets=buckets).collect())
    kept = [i for _, i in rows if i is not None]
    nxt = (max(kept) if kept else 0) + 1
    expected = {}
    for k, i in rows:
        if i is None:
            expected[k] = nxt
            nxt += 1
        else:
            expected[k] = i
    assert got == expected
