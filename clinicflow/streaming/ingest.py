"""Structured Streaming jobs over the booking and reimbursement feeds.

Each job reads the feed folder as a file stream under the declared schema and
applies every micro-batch with ``foreachBatch`` to stored tables.  Progress is
checkpointed, and every batch is applied idempotently, so a query that is
stopped and restarted (or a micro-batch that is replayed after a failure)
neither loses nor repeats anything.  Late versions are never dropped: the
current state keeps the newest ``recorded_at`` per booking, whatever the
arrival order, so no watermark is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.functions.dates import lenient_date
from clinicflow.functions.status import status_class
from clinicflow.operators.merge import BUCKET, read_latest, upsert_latest
from clinicflow.operators.versions import latest_versions
from clinicflow.schema import TABLES
from clinicflow.sources.storage import bucket_of, scratch_path, try_read
from clinicflow.sources.tables import read_declared
from clinicflow.warehouse import BROADCAST_ROW_LIMIT

APPOINTMENT_COLUMNS = tuple(TABLES["appointment"].column_names)
PAYMENT_COLUMNS = tuple(TABLES["payment"].column_names)


# A backlog is taken in batches of so many files, so that no micro-batch holds all of it.
MAX_FILES = 1000


def feed_stream(spark: SparkSession, source: str, table: str, max_files: int = MAX_FILES) -> DataFrame:
    """A file stream of ``table`` rows landing at ``source`` (a folder or a glob).

    When files are already present their stored schema is checked against the
    declaration first, so a drifted feed fails at start instead of mid-stream.
    """
    if try_read(spark, source) is not None:
        read_declared(spark, source, table)
    reader = spark.readStream.schema(TABLES[table].struct).format("parquet")
    reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.load(source)


def _run(stream: DataFrame, handler, checkpoint: str, available_now: bool = True):
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def ingest_appointments(spark: SparkSession, source: str, state_path: str, checkpoint: str,
                        buckets: int = 64, max_files: int = MAX_FILES, available_now: bool = True):
    """Keep the current-state table at ``state_path`` up to date from the appointment feed.

    Returns the started streaming query; with ``available_now`` it stops once
    every file present has been merged.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        upsert_latest(batch, state_path, "appointment_id", "recorded_at",
                      buckets=buckets, columns=APPOINTMENT_COLUMNS)

    return _run(feed_stream(spark, source, "appointment", max_files), apply, checkpoint, available_now)


def ingest_payments(spark: SparkSession, source: str, table_path: str, checkpoint: str,
                    buckets: int = 64, max_files: int = MAX_FILES, available_now: bool = True):
    """Append each payment of the feed exactly once to the table at ``table_path``.

    Payment ids already stored (from earlier batches or runs) are skipped, so a
    replayed batch adds nothing.  The table is partitioned by a hash bucket of
    the id, so a batch only reads the stored ids of the buckets it touches.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        cached = (batch.dropDuplicates(["payment_id"]).filter(F.col("payment_id").isNotNull())
                 .withColumn(BUCKET, bucket_of("payment_id", buckets))).persist()
        try:
            touched = [r[0] for r in cached.select(BUCKET).distinct().collect()]
            if not touched:
                return
            fresh, stored = cached, try_read(batch.sparkSession, table_path)
            if stored is not None:
                known = stored.filter(F.col(BUCKET).isin(touched)).select("payment_id")
                fresh = fresh.join(known, "payment_id", "left_anti")
            (fresh.select(*PAYMENT_COLUMNS, BUCKET).repartition(BUCKET).write.mode("append")
             .partitionBy(BUCKET).parquet(table_path))
        finally:
            cached.unpersist()

    return _run(feed_stream(spark, source, "payment", max_files), apply, checkpoint, available_now)


def _class_counts(rows: DataFrame, calendar: DataFrame, sign: int) -> DataFrame:
    """Signed counts per scheduled day and status class; ``calendar`` may carry a broadcast hint."""
    cal = calendar.select(F.col("date_id").alias("scheduled_date_id"),
                          lenient_date(F.col("year"), F.col("month"), F.col("day")).alias("scheduled_on"))
    return (rows.join(cal, "scheduled_date_id", "left")
            .groupBy("scheduled_on", status_class("status").alias("status_class"))
            .agg((F.count(F.lit(1)) * sign).alias("appointments")))


def daily_status_counts(spark: SparkSession, source: str, calendar: DataFrame, state_path: str,
                        counts_path: str, checkpoint: str, buckets: int = 64,
                        max_files: int = MAX_FILES, available_now: bool = True):
    """Maintain current appointments per scheduled day and outcome class from the feed.

    Each micro-batch merges into the current-state table and turns the change
    of the touched bookings (old version out, new version in) into a count
    delta.  The counts table is small (days x classes) and is stored as one
    snapshot per batch id; a replayed batch finds its snapshot and only redoes
    the idempotent state merge, so nothing is counted twice.
    """
    known = try_read(spark, f"{checkpoint}/metadata", fmt="text") is not None
    if not known and try_read(spark, counts_path) is not None:
        raise ValueError(f"{counts_path} holds counts of a stream whose progress isn't at {checkpoint}")
    if calendar.count() <= BROADCAST_ROW_LIMIT:
        calendar = F.broadcast(calendar)

    def snapshot(batch_id: int) -> str:
        return f"{counts_path}/batch={batch_id}"

    def apply(batch: DataFrame, batch_id: int) -> None:
        # The batch feeds the count delta and the state merge; read it once.
        batch = batch.persist()
        try:
            _apply(batch, batch_id)
        finally:
            batch.unpersist()

    def _apply(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        done = try_read(s, snapshot(batch_id))
        if done is None:
            incoming = latest_versions(batch, "appointment_id", "recorded_at", APPOINTMENT_COLUMNS)
            ids = incoming.select("appointment_id", bucket_of("appointment_id", buckets).alias(BUCKET))
            touched = [r[0] for r in ids.select(BUCKET).distinct().collect()]
            stored = read_latest(s, state_path, APPOINTMENT_COLUMNS, touched)
            if stored is not None:
                old = stored.join(ids.select("appointment_id"), "appointment_id", "left_semi").select(*APPOINTMENT_COLUMNS)
            else:
                old = incoming.limit(0)
            new = latest_versions(old.unionByName(incoming), "appointment_id", "recorded_at",
                                  APPOINTMENT_COLUMNS)
            delta = _class_counts(new, calendar, 1).unionByName(_class_counts(old, calendar, -1))
            previous = try_read(s, snapshot(batch_id - 1)) if batch_id > 0 else None
            if batch_id > 0 and previous is None:
                raise ValueError(f"the counts before batch {batch_id} are missing from {counts_path}")
            parts = [delta] if previous is None else [delta, previous]
            total = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
            (total.groupBy("scheduled_on", "status_class")
             .agg(F.sum("appointments").alias("appointments"))
             .filter(F.col("appointments") > 0)
             .coalesce(1)  # a single file is there whole or not at all
             .write.mode("overwrite").parquet(snapshot(batch_id)))
        upsert_latest(batch, state_path, "appointment_id", "recorded_at",
                      buckets=buckets, columns=APPOINTMENT_COLUMNS)

    return _run(feed_stream(spark, source, "appointment", max_files), apply, checkpoint, available_now)


def latest_counts(spark: SparkSession, counts_path: str) -> DataFrame | None:
    """The newest counts snapshot written by :func:`daily_status_counts`."""
    stored = try_read(spark, counts_path)
    if stored is None:
        return None
    last = stored.agg(F.max("batch")).first()[0]
    return stored.filter(F.col("batch") == last).select("scheduled_on", "status_class", "appointments")


def _feed_glob(root: str, table: str) -> str:
    """The feed location of ``table`` in folder ``root`` (a file or a folder of files)."""
    return f"{root.rstrip('/')}/{table}.parquet*"


def appointment_stream_ingest(spark: SparkSession, root: str, workdir: str | None = None) -> DataFrame:
    """Run the appointment stream over the feed in ``root`` until caught up; return the state table."""
    work = workdir or scratch_path(spark, "appointment_stream")
    q = ingest_appointments(spark, _feed_glob(root, "appointment"), f"{work}/state", f"{work}/checkpoint")
    q.awaitTermination()
    return read_latest(spark, f"{work}/state", APPOINTMENT_COLUMNS)


def payment_stream_ingest(spark: SparkSession, root: str, workdir: str | None = None) -> DataFrame:
    """Run the payment stream over the feed in ``root`` until caught up; return the payment table."""
    work = workdir or scratch_path(spark, "payment_stream")
    q = ingest_payments(spark, _feed_glob(root, "payment"), f"{work}/payments", f"{work}/checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{work}/payments").select(*PAYMENT_COLUMNS)


def stream_daily_status_counts(spark: SparkSession, root: str, workdir: str | None = None) -> DataFrame:
    """Run the daily counts stream over the feed in ``root`` until caught up; return the counts."""
    from clinicflow.sources.tables import load_table

    work = workdir or scratch_path(spark, "daily_status_counts")
    calendar = load_table(spark, root, "calendar_day")
    q = daily_status_counts(spark, _feed_glob(root, "appointment"), calendar, f"{work}/state",
                            f"{work}/counts", f"{work}/checkpoint")
    q.awaitTermination()
    return latest_counts(spark, f"{work}/counts")
