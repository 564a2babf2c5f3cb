"""How things stood at past moments, and what follows what: balances, restated figures, care paths, double bookings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinicflow.functions.bands import band
from clinicflow.functions.dates import first_of_month, month_number, utc_day, valid_dates
from clinicflow.functions.status import is_class
from clinicflow.functions.times import with_zoned_time
from clinicflow.operators.grid import densify
from clinicflow.operators.sweep import changes_of, levels_over_time
from clinicflow.schema import PLACEHOLDER_PATIENT
from clinicflow.sources.storage import scratch_path
from clinicflow.warehouse import Warehouse, query

# Ages in days, both ends included, by which open prescriptions are grouped.
AGE_LIMITS = (30, 60, 90)
AGE_LABELS = ("0-30", "31-60", "61-90", "over 90")


def _dated(rows: DataFrame, wh: Warehouse, key: str, name: str) -> DataFrame:
    """``rows`` whose date key leads to a valid date, with that date as ``name``."""
    return rows.join(valid_dates(wh.dim("calendar_day"), name).withColumnRenamed("date_id", key), key)


@query
def receivables_ageing(wh: Warehouse) -> DataFrame:
    """Cost of prescriptions not reimbursed yet at every month end, by age of the prescription.

    A prescription's state changes only when it is written, when it enters the next age band and
    when a payment arrives.  These few changes, not one row per prescription and month end, are
    summed along time.  Payments dated before the prescription count from its start; undated ones
    never count, and a prescription without a price or a valid date is left out.
    """
    cost = wh.prescription_line.distinct().groupBy("prescription_id").agg(F.sum("price").alias("cost")).filter("cost IS NOT NULL")
    written = _dated(wh.prescription, wh, "prescribed_date_id", "day").join(cost, "prescription_id")
    bands = [F.struct(month_number(F.date_add("day", limit + 1)).alias("month"), F.lit(0).cast("long").alias("change")) for limit in AGE_LIMITS]
    start = F.struct(month_number("day").alias("month"), F.col("cost").alias("change"))
    paid = _dated(wh.payment.distinct(), wh, "paid_date_id", "day").select(
        "prescription_id", F.lit(None).cast("date").alias("day"), month_number("day").alias("month"), (-F.col("amount")).alias("change"))
    changes = written.select("prescription_id", "day", F.inline(F.array(start, *bands))).unionByName(paid)

    months = changes.groupBy("prescription_id", "month").agg(F.sum("change").alias("change"), F.max("day").alias("day"))
    own = Window.partitionBy("prescription_id").orderBy("month")
    states = months.select(
        "month", F.max("day").over(Window.partitionBy("prescription_id")).alias("day"),
        F.sum("change").over(own).alias("balance"), F.lead("month").over(own).alias("next"))
    is_open = (F.col("month") >= month_number("day")) & (F.col("balance") > 0)
    age = F.datediff(F.last_day(first_of_month("month")), F.col("day"))
    moves = states.filter(is_open).select(
        band(age, AGE_LIMITS, AGE_LABELS).alias("age_band"),
        F.inline(changes_of(F.col("month"), F.col("next"), prescriptions=F.lit(1).cast("long"), outstanding=F.col("balance"))))
    levels = levels_over_time(moves, ["age_band"], ["prescriptions", "outstanding"], written.agg(F.max(month_number("day"))))
    return levels.filter("prescriptions > 0").select(
        F.last_day(first_of_month("time")).alias("month_end"), "age_band", "prescriptions", "outstanding")


def booking_history(feed: DataFrame) -> DataFrame:
    """Every version of every booking with ``valid_from`` and ``valid_until`` (NULL for the newest).

    Versions sent twice count once.  Both steps work on the same sorted partitions.
    """
    own = Window.partitionBy("appointment_id").orderBy("recorded_at")
    once = feed.withColumn("_before", F.lag("recorded_at").over(own)).filter("_before IS NULL OR _before < recorded_at").drop("_before")
    return once.withColumns({"valid_from": F.col("recorded_at"), "valid_until": F.lead("recorded_at").over(own)})


def bookings_known_at(history: DataFrame, moment: dt.datetime) -> DataFrame:
    """Each booking as it was known just before ``moment``."""
    at = F.lit(moment)
    return history.filter((F.col("valid_from") < at) & (F.col("valid_until").isNull() | (F.col("valid_until") >= at)))


@query
def restated_monthly_outcomes(wh: Warehouse, history_path: str | None = None) -> DataFrame:
    """Outcomes of each scheduled month as they were known at every later month end.

    Stores the history of all bookings (at ``history_path``, or below the checkpoint folder), from
    which :func:`bookings_known_at` gives the state at any past moment, and adds up the months
    in which versions came and went.
    """
    path = history_path or scratch_path(wh.spark, "booking_history")
    booking_history(wh.appointment).write.parquet(path)
    history = wh.spark.read.parquet(path)
    known, replaced = month_number(utc_day("valid_from")), month_number(utc_day("valid_until"))
    # Versions replaced within their month are never seen at a month end.
    seen = _dated(history.filter(replaced.isNull() | (known < replaced)), wh, "scheduled_date_id", "day")
    counts = {"appointments": F.lit(1), **{name: is_class(word).cast("int") for name, word in (
        ("attended", "atendido"), ("no_shows", "ausente"), ("cancelled", "cancelado"))}}
    moves = seen.select(F.trunc("day", "month").alias("month"), F.inline(changes_of(known, replaced, **{n: c.cast("long") for n, c in counts.items()})))
    levels = levels_over_time(moves, ["month"], list(counts), history.agg(F.max(month_number(utc_day("valid_from")))))
    return levels.filter("appointments > 0").select("month", F.last_day(first_of_month("time")).alias("known_at"), *counts)


@query
def next_specialty_flow(wh: Warehouse, within_days: int = 90) -> DataFrame:
    """Which specialties patients attend next, within ``within_days``, after each specialty.

    Visits are distinct by patient, specialty and date.  Each visit leads to all visits on the
    patient's next date.  One row per patient and date holds that day's specialties, so the next
    date is found without joining visits to each other.
    """
    visits = wh.current_appointments(["appointment_id", "patient_id", "doctor_specialty_id", "scheduled_date_id", "status"])
    visits = visits.filter(is_class("atendido") & (F.col("patient_id") != PLACEHOLDER_PATIENT))
    roster = wh.dim("doctor_specialty").filter("specialty_id IS NOT NULL").select("doctor_specialty_id", "specialty_id")
    days = _dated(visits.join(roster, "doctor_specialty_id"), wh, "scheduled_date_id", "day").groupBy("patient_id", "day").agg(
        F.collect_set("specialty_id").alias("here"))
    own = Window.partitionBy("patient_id").orderBy("day")
    pairs = days.withColumns({"next": F.lead("here").over(own), "next_day": F.lead("day").over(own)}).filter(
        F.datediff("next_day", "day") <= within_days)
    pairs = pairs.select("patient_id", F.explode("here").alias("from_specialty_id"), "next").select(
        "patient_id", "from_specialty_id", F.explode("next").alias("to_specialty_id"))
    ends = ["from_specialty_id", "to_specialty_id"]
    flow = pairs.groupBy(*ends, "patient_id").agg(F.count("*").alias("moves")).groupBy(*ends).agg(
        F.sum("moves").alias("moves"), F.count("*").alias("patients"))
    return flow.withColumn("share", F.col("moves") / F.sum("moves").over(Window.partitionBy("from_specialty_id")))


@query
def double_booked_doctors(wh: Warehouse) -> DataFrame:
    """Doctors with several bookings that start at the same instant, in whatever enrolment or facility.

    The instant is built from the scheduled date, the local time and its offset.  Cancelled and
    rescheduled bookings don't count.
    """
    bookings = wh.current_appointments(["appointment_id", "doctor_specialty_id", "facility_id", "scheduled_date_id", "scheduled_time", "status"])
    roster = wh.dim("doctor_specialty").filter("doctor_id IS NOT NULL").select("doctor_specialty_id", "doctor_id")
    bookings = _dated(bookings.filter(~is_class("cancelado") & ~is_class("reprogramado")).join(roster, "doctor_specialty_id"), wh, "scheduled_date_id", "day")
    timed = with_zoned_time(bookings, "scheduled_time", "_time").filter("_time.valid")
    offset = F.col("_time.utc_offset_seconds").cast("long") * 1_000_000
    starts = F.timestamp_micros(F.unix_date("day").cast("long") * 86_400_000_000 + F.col("_time.micros_of_day") - offset)
    return timed.groupBy("doctor_id", starts.alias("starts_at")).agg(
        F.sort_array(F.collect_list("appointment_id")).alias("appointment_ids"),
        F.count_distinct("facility_id").alias("facilities")).filter(F.size("appointment_ids") > 1)


@query
def unusual_facility_months(wh: Warehouse, limit: float = 3.0) -> DataFrame:
    """Months in which a facility's bookings depart from its own trend and season.

    The trend is the median of the 13 months around each month, the season the median of what
    remains in the same calendar month of all years.  Medians are not moved by the very months that
    are looked for.  ``unusual`` marks counts further from their sum than ``limit`` times the usual
    distance.  Months without bookings count as 0, from the first to the last month of all facilities.
    """
    bookings = wh.current_appointments(["appointment_id", "facility_id", "scheduled_date_id"])
    bookings = _dated(bookings.filter(F.col("facility_id").isNotNull()), wh, "scheduled_date_id", "day")
    known = wh.dim("facility").select("facility_id")
    counts = bookings.join(known, "facility_id", "left_semi").groupBy("facility_id", F.trunc("day", "month").alias("month")).agg(F.count("*").alias("appointments"))
    span = counts.agg(F.min("month").alias("first"), F.max("month").alias("last")).filter("first IS NOT NULL")
    months = span.select(F.explode(F.expr("sequence(first, last, INTERVAL 1 MONTH)")).alias("month"))
    series = densify(counts, [counts.select("facility_id").distinct(), months], ["facility_id", "month"], {"appointments": 0})

    own = Window.partitionBy("facility_id")
    around = F.expr("percentile(appointments, 0.5) OVER (PARTITION BY facility_id ORDER BY month ROWS BETWEEN 6 PRECEDING AND 6 FOLLOWING)")
    series = series.withColumn("trend", around)
    season = F.median(F.col("appointments") - F.col("trend")).over(Window.partitionBy("facility_id", F.month("month")))
    series = series.withColumn("expected", F.greatest(F.col("trend") + season, F.lit(0.0)))
    distance = F.abs(F.col("appointments") - F.col("expected"))
    series = series.withColumn("spread", 1.4826 * F.median(distance).over(own))
    unusual = distance > limit * F.greatest("spread", F.sqrt("expected"), F.lit(1.0))
    return series.select("facility_id", "month", "appointments", "expected", "spread", unusual.alias("unusual"))


TIMELINES = (receivables_ageing, restated_monthly_outcomes, next_specialty_flow, double_booked_doctors,
             unusual_facility_months)
