"""Stream jobs over feeds split into many files, with stops, restarts and late versions."""

import os

from pyspark.sql import functions as F

from clinicflow.operators.merge import read_latest, upsert_latest
from clinicflow.operators.versions import latest_versions
from clinicflow.schema import TABLES
from clinicflow.sources.tables import load_table
from clinicflow.streaming import ingest

COLS = TABLES["appointment"].column_names


def _split_feed(spark, df, folder, parts):
    """Write ``df`` as ``parts`` files in a shuffled arrival order."""
    staged = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    for p in range(parts):
        staged.filter(F.col("_part") == p).drop("_part").coalesce(1).write.mode("append").parquet(folder)


def _rows(df, cols):
    rows = [tuple(r) for r in df.select(*cols).collect()]
    return sorted(rows, key=lambda r: tuple((v is None, str(v)) for v in r))


def test_appointment_stream_survives_restart_and_late_versions(spark, data_root, scratch_dir):
    feed = load_table(spark, os.path.join(data_root, "odd"), "appointment")
    src = os.path.join(scratch_dir, "feed")
    _split_feed(spark, feed, src, 6)
    state, ck = os.path.join(scratch_dir, "state"), os.path.join(scratch_dir, "ck")
    q = ingest.ingest_appointments(spark, src, state, ck, buckets=8, max_files=2)
    q.awaitTermination()
    # More versions arrive after a stop; some are older than what is stored.
    late = feed.withColumn("recorded_at", F.col("recorded_at") - F.expr("INTERVAL 400 DAYS")) \
        .withColumn("status", F.lit("stale"))
    late.limit(500).coalesce(1).write.mode("append").parquet(src)
    q = ingest.ingest_appointments(spark, src, state, ck, buckets=8, max_files=2)
    q.awaitTermination()
    expected = latest_versions(feed.unionByName(late.limit(500)), "appointment_id", "recorded_at", COLS)
    got = read_latest(spark, state, COLS)
    assert _rows(got, COLS) == _rows(expected, COLS)


def test_payment_stream_appends_each_id_once(spark, data_root, scratch_dir):
    pay = load_table(spark, os.path.join(data_root, "odd"), "payment")
    src = os.path.join(scratch_dir, "feed")
    _split_feed(spark, pay, src, 4)
    table, ck = os.path.join(scratch_dir, "payments"), os.path.join(scratch_dir, "ck")
    ingest.ingest_payments(spark, src, table, ck, buckets=8, max_files=1).awaitTermination()
    # Replaying the same files under a fresh checkpoint must add nothing.
    pay.coalesce(1).write.mode("append").parquet(src)
    ingest.ingest_payments(spark, src, table, ck + "2", buckets=8).awaitTermination()
    got = spark.read.parquet(table).select(*TABLES["payment"].column_names)
    expected = pay.filter(F.col("payment_id").isNotNull()).distinct()
    assert got.count() == expected.count()
    assert _rows(got, got.columns) == _rows(expected, got.columns)


def test_daily_counts_match_batch_recount(spark, data_root, scratch_dir):
    root = os.path.join(data_root, "odd")
    feed = load_table(spark, root, "appointment")
    cal = load_table(spark, root, "calendar_day")
    src = os.path.join(scratch_dir, "feed")
    _split_feed(spark, feed, src, 5)
    state, counts, ck = (os.path.join(scratch_dir, n) for n in ("state", "counts", "ck"))
    q = ingest.daily_status_counts(spark, src, cal, state, counts, ck, buckets=8, max_files=2)
    q.awaitTermination()
    q = ingest.daily_status_counts(spark, src, cal, state, counts, ck, buckets=8, max_files=2)
    q.awaitTermination()
    got = ingest.latest_counts(spark, counts)
    current = latest_versions(feed, "appointment_id", "recorded_at", COLS)
    expected = ingest._class_counts(current, cal, 1)
    assert _rows(got, ["scheduled_on", "status_class", "appointments"]) == \
        _rows(expected, ["scheduled_on", "status_class", "appointments"])


def test_a_table_keeps_its_buckets(spark, scratch_dir):
    """Another number of buckets in a later merge leaves no older version of a booking behind."""
    path = os.path.join(scratch_dir, "state")
    first = spark.range(20).select("id", F.lit(1).alias("at"), F.lit("old").alias("v"))
    upsert_latest(first, path, "id", "at", buckets=4)
    upsert_latest(first.filter("id < 7 OR id = 19").withColumns({"at": F.lit(2), "v": F.lit("new")}), path, "id", "at", buckets=16)
    found = {r["id"]: r["v"] for r in read_latest(spark, path, ["id", "v"]).collect()}
    assert read_latest(spark, path, ["id"]).count() == 20
    assert found == {i: "new" if i < 7 or i == 19 else "old" for i in range(20)}
