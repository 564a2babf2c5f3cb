"""Data that comes from and goes to others: booking files of the facilities, and an extract without identities."""

from __future__ import annotations

import hmac
import secrets

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinicflow.functions.dates import utc_day, valid_dates
from clinicflow.functions.status import status_class
from clinicflow.functions.times import is_valid_time
from clinicflow.schema import LINKS, PLACEHOLDER_PATIENT
from clinicflow.sources.live import append_whole, read_live
from clinicflow.sources.storage import scratch_path
from clinicflow.warehouse import Warehouse, query

FILE = ["facility_id", "day"]  # what a booking file is known by
KEY = ["appointment_id", "recorded_at"]


def _orphan_keys(wh: Warehouse, feed: DataFrame, path: str) -> DataFrame:
    """``column`` and ``key`` of every declared link of the feed that leads nowhere, stored at ``path``.

    Keys are made distinct before they are compared, so a key on a third of all rows costs no more than others.
    """
    found = None
    for link in (link for link in LINKS if link.child_table == "appointment" and link.declared):
        keys = feed.select(F.lit(link.child_column).alias("column"), F.col(link.child_column).alias("key")).filter("key IS NOT NULL").distinct()
        parents = wh.table(link.parent_table).select(F.col(link.parent_column).alias("key"))
        orphans = keys.join(parents, "key", "left_anti").select("column", "key")
        found = orphans if found is None else found.unionByName(orphans)
    found.write.parquet(path)
    return feed.sparkSession.read.parquet(path)


@query
def facility_file_intake(wh: Warehouse, target: str | None = None) -> DataFrame:
    """Take in each facility's daily booking file whole or not at all, and say why files were refused.

    A file is all rows of the feed with one facility and one UTC day of recording.  It is refused if
    any row has text that is no time, a key that occurs on another row (of any file, or taken in
    earlier), or a link that leads nowhere.  The rows of all accepted files are written together
    and become part of the table at ``target`` (by default below the checkpoint folder) in one
    step, so running the job again after a failure is safe; read it with
    :func:`clinicflow.sources.live.read_live`.
    """
    path = target or scratch_path(wh.spark, "facility_files")
    work = scratch_path(wh.spark, "facility_file_checks")
    feed = wh.appointment.withColumn("day", utc_day("recorded_at"))
    orphans = _orphan_keys(wh, feed, f"{work}/orphans")
    few = orphans.count() <= wh.broadcast_row_limit

    bad_type = F.lit(False)
    for column in ("scheduled_time", "attended_time"):
        bad_type = bad_type | ~F.coalesce(is_valid_time(column), F.lit(True))
    links = [link.child_column for link in LINKS if link.child_table == "appointment" and link.declared]
    rows = feed.select(*{*KEY, *FILE, *links}, bad_type.alias("bad_type"), F.lit(False).alias("orphan"))
    for column in links:
        lost = orphans.filter(F.col("column") == column).select(F.col("key").alias("_key"))
        rows = rows.join(F.broadcast(lost) if few else lost, F.col(column) == F.col("_key"), "left").withColumn(
            "orphan", F.col("orphan") | F.col("_key").isNotNull()).drop("_key")
    rows = rows.select(*KEY, *FILE, "bad_type", "orphan", F.lit(True).alias("new"))
    stored = read_live(wh.spark, path)
    if stored is not None:
        rows = rows.unionByName(stored.select(*KEY).withColumn("new", F.lit(False)), allowMissingColumns=True)
    repeated = F.count("*").over(Window.partitionBy(*KEY)) > 1
    files = rows.withColumn("repeated", repeated).filter("new").groupBy(*FILE).agg(
        F.count("*").alias("rows"), F.count_if("bad_type").alias("bad_types"),
        F.count_if("repeated").alias("repeated_keys"), F.count_if("orphan").alias("orphans"))
    files.withColumn("accepted", F.expr("bad_types + repeated_keys + orphans = 0")).write.parquet(f"{work}/files")

    files = wh.spark.read.parquet(f"{work}/files")
    accepted = files.filter("accepted").select(F.col("facility_id").alias("_facility"), F.col("day").alias("_day"))
    same_file = F.col("facility_id").eqNullSafe(F.col("_facility")) & (F.col("day") == F.col("_day"))
    append_whole(feed.join(accepted, same_file, "left_semi").drop("day"), path)
    return files


def pseudonym(value: Column, secret: bytes) -> Column:
    """A keyed hash (HMAC-SHA256) of each value.

    Done in Python so that the secret is no literal of the query plan, which Spark writes to its logs.
    """
    def keyed(values: pd.Series) -> pd.Series:
        return values.map(lambda v: hmac.digest(secret, str(v).encode(), "sha256").hex())

    return F.pandas_udf(keyed, "string")(value)


def _shared(column: str) -> Column:
    """The value that all rows of a group have, else NULL."""
    same = (F.count(column) == F.count("*")) & (F.min(column) == F.max(column))
    return F.when(same, F.min(column))


def _rare(people: DataFrame, traits: list[str], least: int) -> DataFrame:
    """The combinations of traits shared by fewer than ``least`` people; NULL equals NULL."""
    return people.groupBy(*traits).count().filter(F.col("count") < least).select(*[F.col(t).alias(f"_{t}") for t in traits])


@query
def deidentified_extract(wh: Warehouse, secret: bytes | None = None, target: str | None = None, least: int = 5) -> DataFrame:
    """Write current bookings for others to analyse, without identities and with nobody who stands out.

    ``person`` is a keyed pseudonym: the same secret gives the same one again, so extracts can be linked by
    whoever holds it; without one, a new secret is drawn and forgotten.  Birth decade and home
    locality are kept only where all of a patient's registrations agree.  If fewer than ``least``
    patients share the two, the locality goes; patients who are then still too few are left out.
    The extract is written to ``target`` (by default below the checkpoint folder).
    """
    path = target or scratch_path(wh.spark, "deidentified_extract")
    secret = secret or secrets.token_bytes(32)
    bookings = wh.current_appointments(["appointment_id", "patient_id", "doctor_specialty_id", "scheduled_date_id", "status"])
    bookings = bookings.filter(F.col("patient_id") != PLACEHOLDER_PATIENT)
    dates = valid_dates(wh.dim("calendar_day"))

    registered = wh.patient.groupBy("patient_id").agg(_shared("locality_id").alias("locality_id"), _shared("birth_date_id").alias("date_id"))
    decade = (F.floor(F.year("date") / 10) * 10).cast("int").alias("birth_decade")
    people = bookings.select("patient_id").distinct().join(registered, "patient_id", "left").join(dates, "date_id", "left")
    people = people.select("patient_id", decade, "locality_id").persist()
    try:
        traits = ["birth_decade", "locality_id"]
        alike = F.col("birth_decade").eqNullSafe(F.col("_birth_decade")) & F.col("locality_id").eqNullSafe(F.col("_locality_id"))
        # Only rare combinations are joined, never the large groups.
        rare = _rare(people, traits, least).withColumn("_rare", F.lit(True))
        coarser = people.join(rare, alike, "left").select(
            "patient_id", "birth_decade", F.when(F.col("_rare").isNull(), F.col("locality_id")).alias("locality_id"))
        kept = coarser.join(_rare(coarser, traits, least), alike, "left_anti").withColumn("person", pseudonym(F.col("patient_id"), secret))

        roster = wh.dim("doctor_specialty").select("doctor_specialty_id", "specialty_id")
        outcome = status_class("status")
        rows = bookings.join(kept, "patient_id").join(roster, "doctor_specialty_id", "left").join(
            dates.withColumnRenamed("date_id", "scheduled_date_id"), "scheduled_date_id", "left")
        rows.select(
            "person", "birth_decade", "locality_id", "specialty_id", F.trunc("date", "month").alias("scheduled_month"),
            F.when(outcome.isin("attended", "no_show", "cancelled"), outcome).otherwise("other").alias("status_class")).write.parquet(path)
    finally:
        people.unpersist()
    return wh.spark.read.parquet(path)


EXCHANGE = (facility_file_intake, deidentified_extract)
