"""Operational analyses over bookings in their current state.

The appointment feed holds every recorded version of a booking; these
analyses first reduce it to the latest version per appointment id
(:meth:`Warehouse.current_appointments`) and classify the free-text status
case-insensitively after trimming.  Dimensions are broadcast; fact-to-fact
steps aggregate to the join key first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinicflow.functions.bands import wait_band
from clinicflow.functions.dates import month_start, valid_dates
from clinicflow.functions.ratios import percent, plain_ratio
from clinicflow.functions.status import is_class
from clinicflow.functions.text import normalize_name
from clinicflow.functions.times import with_zoned_time
from clinicflow.operators.grid import densify, month_grid
from clinicflow.operators.islands import gap_islands
from clinicflow.operators.periods import previous_period
from clinicflow.schema import PLACEHOLDER_PATIENT
from clinicflow.warehouse import Warehouse, query


def _counts(prefix: str = "") -> list[Column]:
    """Rows and the three outcome classes, for ``agg``."""
    return [
        F.count(F.lit(1)).alias(f"{prefix}appointments"),
        F.count_if(is_class("atendido")).alias(f"{prefix}attended"),
        F.count_if(is_class("ausente")).alias(f"{prefix}no_shows"),
        F.count_if(is_class("cancelado")).alias(f"{prefix}cancelled"),
    ]


def _dated(df: DataFrame, wh: Warehouse, key: str, name: str, how: str = "inner") -> DataFrame:
    """Attach the valid date of date key ``key`` as ``name`` (inner drops unknown dates)."""
    dates = valid_dates(wh.dim("calendar_day"), name).withColumnRenamed("date_id", key)
    return df.join(dates, key, how)


def _with_specialty(df: DataFrame, wh: Warehouse, how: str = "inner") -> DataFrame:
    ds = wh.dim("doctor_specialty").select("doctor_specialty_id", "specialty_id")
    return df.join(ds, "doctor_specialty_id", how)


@query
def attendance_cube(wh: Warehouse) -> DataFrame:
    """Appointments and attendances for every subtotal of specialty x facility x year.

    ``level`` is the rollup bit mask: 4 specialty, 2 facility, 1 year rolled up.
    """
    a = wh.current_appointments(["appointment_id", "doctor_specialty_id", "facility_id",
                                 "scheduled_date_id", "status"])
    cal = wh.dim("calendar_day").select(F.col("date_id").alias("scheduled_date_id"), "year")
    a = _with_specialty(a, wh, "left").join(cal, "scheduled_date_id", "left")
    # The cube repeats its input for every subtotal, so it is built from counts, not from bookings.
    counts = a.groupBy("specialty_id", "facility_id", "year").agg(
        F.count(F.lit(1)).alias("_booked"), F.count_if(is_class("atendido")).alias("_attended"))
    cube = (counts.cube("specialty_id", "facility_id", "year")
            .agg(F.grouping_id().cast("int").alias("level"),
                 F.sum("_booked").alias("appointments"), F.sum("_attended").alias("attended"))
            .select("level", "specialty_id", "facility_id", "year", "appointments", "attended"))
    # A cube of no rows has no grand total, so that row is made by itself.
    total = counts.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(n) for c, n in (("_booked", "appointments"), ("_attended", "attended"))])
    return cube.filter("level < 7").unionByName(total.withColumn("level", F.lit(7)), allowMissingColumns=True)


def _waits(wh: Warehouse) -> DataFrame:
    a = wh.current_appointments(["appointment_id", "doctor_specialty_id", "requested_date_id",
                                 "scheduled_date_id", "status"])
    a = _dated(_dated(a, wh, "requested_date_id", "req_on"), wh, "scheduled_date_id", "sch_on")
    return _with_specialty(a, wh).withColumn("wait", F.datediff("sch_on", "req_on"))


@query
def wait_time_quantiles(wh: Warehouse, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of waiting days per specialty.

    Uses Spark's mergeable quantile sketch; ``accuracy`` 10 000 bounds the rank
    error by n / 10 000, well inside one percent of n.
    """
    w = _waits(wh).filter(F.col("specialty_id").isNotNull())
    q = F.percentile_approx("wait", [0.5, 0.9], accuracy)
    return (w.groupBy("specialty_id").agg(F.count(F.lit(1)).alias("appointments"), q.alias("_q"))
            .select("specialty_id", "appointments",
                    F.col("_q")[0].cast("int").alias("p50_wait"),
                    F.col("_q")[1].cast("int").alias("p90_wait")))


@query
def wait_band_by_specialty(wh: Warehouse) -> DataFrame:
    """Attendance rate per specialty id and waiting-time band (a NULL specialty id is one group)."""
    w = _waits(wh).withColumn("wait_band", wait_band(F.col("wait")))
    return (w.groupBy("specialty_id", "wait_band")
            .agg(F.count(F.lit(1)).alias("appointments"),
                 F.count_if(is_class("atendido")).alias("attended"))
            .withColumn("attendance_pct", percent(F.col("attended"), F.col("appointments"))))


@query
def distinct_patients_by_facility_month(wh: Warehouse, lg_config_k: int = 16) -> DataFrame:
    """Appointments and approximate distinct patients per facility and scheduled month.

    Distinct patients come from a mergeable HLL sketch (``hll_sketch_agg``),
    combined map-side so no patient list is shuffled.  Small groups stay in
    the sketch's exact coupon list; large ones use 2^``lg_config_k`` registers,
    a relative standard error of about 0.4 percent at the default.
    """
    a = wh.current_appointments(["appointment_id", "facility_id", "patient_id", "scheduled_date_id"])
    a = a.filter(F.col("facility_id").isNotNull() & F.col("patient_id").isNotNull())
    cal = (wh.dim("calendar_day").filter(F.col("year").isNotNull() & F.col("month").isNotNull())
           .select(F.col("date_id").alias("scheduled_date_id"),
                   month_start(F.col("year"), F.col("month")).alias("month")))
    return (a.join(cal, "scheduled_date_id").groupBy("facility_id", "month")
            .agg(F.count(F.lit(1)).alias("appointments"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("patient_id", lg_config_k)).alias("patients")))


def _specialty_month_demand(wh: Warehouse) -> DataFrame:
    """Zero-filled demand per specialty id of ``specialty`` and every month of the span."""
    a = wh.current_appointments(["appointment_id", "doctor_specialty_id", "scheduled_date_id"])
    a = _dated(_with_specialty(a, wh).filter(F.col("specialty_id").isNotNull()),
               wh, "scheduled_date_id", "sch_on")
    kept = a.select("specialty_id", F.trunc("sch_on", "month").alias("month"))
    counts = kept.groupBy("specialty_id", "month").agg(F.count(F.lit(1)).alias("demand"))
    months = month_grid(counts.select("month"))
    ids = wh.dim("specialty").select("specialty_id").distinct()
    return densify(counts, [ids, months], ["specialty_id", "month"], {"demand": 0})


@query
def monthly_demand_by_year(wh: Warehouse) -> DataFrame:
    """Zero-filled demand per specialty and calendar month, years apart, beside the previous month."""
    grid = _specialty_month_demand(wh)
    return previous_period(grid, "demand", by=["specialty_id"], order=["month"]).select(
        "specialty_id", "month", "demand", "prev_demand")


@query
def demand_year_over_year(wh: Warehouse) -> DataFrame:
    """Zero-filled monthly demand per specialty beside the same month a year earlier."""
    grid = _specialty_month_demand(wh)
    out = previous_period(grid, "demand", by=["specialty_id"], order=["month"], offset=12,
                          name="prior_year_demand")
    change = percent(F.col("demand") - F.col("prior_year_demand"), F.col("prior_year_demand"))
    return out.select("specialty_id", "month", "demand", "prior_year_demand",
                      change.alias("change_pct"))


@query
def patient_no_show_history(wh: Warehouse) -> DataFrame:
    """Per patient: current appointments by outcome and the first and last known scheduled dates."""
    a = wh.current_appointments(["appointment_id", "patient_id", "scheduled_date_id", "status"])
    a = _dated(a.filter(F.col("patient_id").isNotNull()), wh, "scheduled_date_id", "sch_on", "left")
    return a.groupBy("patient_id").agg(
        *_counts(), F.min("sch_on").alias("first_on"), F.max("sch_on").alias("last_on"))


def _attended_visits(wh: Warehouse, extra: list[str] = ()) -> DataFrame:
    a = wh.current_appointments(["appointment_id", "patient_id", "scheduled_date_id", "status", *extra])
    a = a.filter(is_class("atendido") & F.col("patient_id").isNotNull())
    return _dated(a, wh, "scheduled_date_id", "visit_on")


@query
def care_episodes(wh: Warehouse, max_gap_days: int = 30) -> DataFrame:
    """Episodes of attended visits per patient and specialty, split by gaps over ``max_gap_days``."""
    v = _with_specialty(_attended_visits(wh, ["doctor_specialty_id"]), wh)
    v = v.filter(F.col("specialty_id").isNotNull())
    return gap_islands(v, ["patient_id", "specialty_id"], "visit_on", max_gap_days,
                       island="episode_no").select(
        "patient_id", "specialty_id", "episode_no", F.col("first").alias("first_visit"),
        F.col("last").alias("last_visit"), F.col("events").alias("visits"))


@query
def cohort_return_rate(wh: Warehouse, window_days: int = 90) -> DataFrame:
    """Share of patients, by month of first attended visit, back within ``window_days``."""
    v = (_attended_visits(wh).filter(F.col("patient_id") != PLACEHOLDER_PATIENT)
         .select("patient_id", "visit_on").distinct())
    first = v.groupBy("patient_id").agg(F.min("visit_on").alias("first_on"))
    gap = F.datediff("visit_on", "first_on")
    per_patient = (v.join(first, "patient_id").groupBy("patient_id", "first_on")
                   .agg(F.max(gap.between(1, window_days).cast("int")).alias("returned")))
    return (per_patient.groupBy(F.trunc("first_on", "month").alias("cohort_month"))
            .agg(F.count(F.lit(1)).alias("patients"), F.sum("returned").cast("long").alias("returned"))
            .withColumn("return_rate", plain_ratio(F.col("returned"), F.col("patients"))))


# Age bands of the demand analyses: lower bounds in years and their labels.
AGE_BANDS = ((0, "0-14"), (15, "15-29"), (30, "30-44"), (45, "45-64"), (65, "65+"))


def age_in_years(birth: Column, on: Column) -> Column:
    """Whole years completed between ``birth`` and ``on``."""
    before_birthday = (F.month(on) < F.month(birth)) | (
        (F.month(on) == F.month(birth)) & (F.dayofmonth(on) < F.dayofmonth(birth)))
    return F.year(on) - F.year(birth) - before_birthday.cast("int")


def _single_value(col: str) -> Column:
    """The column's value when every registration agrees and none is NULL, else NULL."""
    return F.when((F.min(col) == F.max(col)) & (F.count(col) == F.count(F.lit(1))), F.min(col))


@query
def age_band_demand(wh: Warehouse) -> DataFrame:
    """Appointments and no-show rate per scheduled year and patient age band."""
    a = wh.current_appointments(["appointment_id", "patient_id", "scheduled_date_id", "status"])
    a = _dated(a, wh, "scheduled_date_id", "sch_on")
    per_day = a.groupBy("patient_id", "sch_on").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(is_class("atendido")).alias("att"),
        F.count_if(is_class("ausente")).alias("ns"))
    births = wh.patient.groupBy("patient_id").agg(_single_value("birth_date_id").alias("birth_date_id"))
    births = _dated(births, wh, "birth_date_id", "born_on").select("patient_id", "born_on")
    age = age_in_years(F.col("born_on"), F.col("sch_on"))
    expr = F.when(F.col("born_on").isNull() | (age < 0), F.lit("unknown"))
    for low, label in reversed(AGE_BANDS):
        expr = expr.when(age >= low, F.lit(label))
    rows = per_day.join(births, "patient_id", "left").select(
        F.year("sch_on").alias("year"), expr.alias("band"), "n", "att", "ns")
    return (rows.groupBy("year", "band")
            .agg(F.sum("n").alias("appointments"), F.sum("att").alias("attended"),
                 F.sum("ns").alias("no_shows"))
            .withColumn("no_show_rate",
                        plain_ratio(F.col("no_shows"), F.col("attended") + F.col("no_shows"))))


@query
def insured_share_by_locality(wh: Warehouse) -> DataFrame:
    """Registered patients per locality and insured flag, with the share of the locality."""
    p = wh.patient.select("patient_id", "locality_id", "insured").distinct()
    pairs = p.groupBy("locality_id", "insured").agg(F.count_distinct("patient_id").alias("patients"))
    per_loc = (p.select("patient_id", "locality_id").distinct().groupBy("locality_id")
               .agg(F.count(F.lit(1)).alias("_all")).withColumnRenamed("locality_id", "_loc"))
    j = pairs.join(per_loc, pairs["locality_id"].eqNullSafe(per_loc["_loc"]))
    return j.select("locality_id", "insured", "patients",
                    plain_ratio(F.col("patients"), F.col("_all")).alias("share"))


@query
def cross_locality_care(wh: Warehouse) -> DataFrame:
    """Attended visits per facility from patients of its own locality, of others, or unknown."""
    v = wh.current_appointments(["appointment_id", "patient_id", "facility_id", "status"])
    v = v.filter(is_class("atendido"))
    fac = (wh.dim("facility").filter(F.col("locality_id").isNotNull())
           .select("facility_id", F.col("locality_id").alias("fac_loc")))
    per_patient = v.join(fac, "facility_id").groupBy("facility_id", "fac_loc", "patient_id").agg(
        F.count(F.lit(1)).alias("n"))
    home = wh.patient.groupBy("patient_id").agg(_single_value("locality_id").alias("home"))
    j = per_patient.join(home, "patient_id", "left")
    return j.groupBy("facility_id").agg(
        F.sum("n").alias("visits"),
        F.sum(F.when(F.col("home") == F.col("fac_loc"), F.col("n")).otherwise(0)).alias("same_locality"),
        F.sum(F.when(F.col("home") != F.col("fac_loc"), F.col("n")).otherwise(0)).alias("other_locality"),
        F.sum(F.when(F.col("home").isNull(), F.col("n")).otherwise(0)).alias("unknown_locality"))


@query
def appointments_per_patient_histogram(wh: Warehouse) -> DataFrame:
    """How many patients have 1, 2, 3, ... current appointments."""
    a = wh.current_appointments(["appointment_id", "patient_id"]).filter(F.col("patient_id").isNotNull())
    return (a.groupBy("patient_id").agg(F.count(F.lit(1)).alias("appointments_per_patient"))
            .groupBy("appointments_per_patient").agg(F.count(F.lit(1)).alias("patients")))


@query
def duplicate_patient_candidates(wh: Warehouse) -> DataFrame:
    """People likely registered under several documents: same normalized names and birth date."""
    p = wh.patient.filter(F.col("first_name").isNotNull() & F.col("last_name").isNotNull()
                          & (F.col("patient_id") != PLACEHOLDER_PATIENT))
    p = _dated(p, wh, "birth_date_id", "born_on")
    key = F.concat_ws("|", normalize_name(F.col("first_name")), normalize_name(F.col("last_name")),
                      F.date_format("born_on", "yyyy-MM-dd"))
    return (p.select(key.alias("match_key"), "patient_id").distinct().groupBy("match_key")
            .agg(F.sort_array(F.collect_list("patient_id")).alias("patient_ids"),
                 F.count(F.lit(1)).alias("patients"))
            .filter(F.col("patients") >= 2))


@query
def rolling_no_show_rate(wh: Warehouse, window_days: int = 90) -> DataFrame:
    """Per facility and day with bookings, the no-show rate over the trailing ``window_days``.

    Bookings are first counted per facility and day, so each window runs over
    at most one row per day however busy the facility is.
    """
    a = wh.current_appointments(["appointment_id", "facility_id", "scheduled_date_id", "status"])
    a = a.filter(F.col("facility_id").isNotNull() & (is_class("atendido") | is_class("ausente")))
    daily = (_dated(a, wh, "scheduled_date_id", "day").groupBy("facility_id", "day")
             .agg(F.count_if(is_class("atendido")).alias("a"), F.count_if(is_class("ausente")).alias("n")))
    w = (Window.partitionBy("facility_id").orderBy(F.unix_date("day"))
         .rangeBetween(-(window_days - 1), 0))
    out = daily.select("facility_id", "day", F.sum("a").over(w).alias("attended"),
                       F.sum("n").over(w).alias("no_shows"))
    return out.withColumn("no_show_rate",
                          plain_ratio(F.col("no_shows"), F.col("attended") + F.col("no_shows")))


@query
def monthly_operations_summary(wh: Warehouse) -> DataFrame:
    """Per scheduled month: bookings by outcome, prescriptions at attended visits, cost and refunds."""
    a = wh.current_appointments(["appointment_id", "scheduled_date_id", "status", "prescription_id"])
    a = _dated(a, wh, "scheduled_date_id", "sch_on").withColumn("month", F.trunc("sch_on", "month"))
    outcomes = a.groupBy("month").agg(*_counts())
    rx = (a.filter(is_class("atendido") & F.col("prescription_id").isNotNull())
          .select("month", "prescription_id").distinct())
    cost = wh.prescription_line.distinct().groupBy("prescription_id").agg(F.sum("price").alias("cost"))
    paid = (wh.payment.distinct().groupBy("prescription_id")
            .agg(F.sum("amount").alias("refunded")))
    money = (rx.join(cost, "prescription_id", "left").join(paid, "prescription_id", "left")
             .groupBy("month").agg(F.count(F.lit(1)).alias("prescriptions"),
                                   F.sum("cost").alias("cost"), F.sum("refunded").alias("refunded")))
    return (outcomes.join(money, "month", "left")
            .select("month", "appointments", "attended", "no_shows", "cancelled",
                    F.coalesce("prescriptions", F.lit(0)).alias("prescriptions"), "cost", "refunded"))


@query
def no_show_rate_by_specialty_month(wh: Warehouse) -> DataFrame:
    """No-show rate per specialty id and scheduled year and month."""
    a = wh.current_appointments(["appointment_id", "doctor_specialty_id", "scheduled_date_id", "status"])
    cal = wh.dim("calendar_day").select(F.col("date_id").alias("scheduled_date_id"), "year", "month")
    a = (_with_specialty(a, wh).join(cal, "scheduled_date_id")
         .filter(F.col("specialty_id").isNotNull() & F.col("year").isNotNull() & F.col("month").isNotNull())
         .filter(is_class("atendido") | is_class("ausente")))
    return (a.groupBy("specialty_id", "year", "month")
            .agg(F.count_if(is_class("atendido")).alias("attended"),
                 F.count_if(is_class("ausente")).alias("no_shows"))
            .withColumn("no_show_rate",
                        plain_ratio(F.col("no_shows"), F.col("attended") + F.col("no_shows"))))


@query
def doctor_workload(wh: Warehouse) -> DataFrame:
    """Per doctor, across enrolments: appointments, outcomes, distinct patients and specialties."""
    a = wh.current_appointments(["appointment_id", "doctor_specialty_id", "patient_id", "status"])
    ds = wh.dim("doctor_specialty").filter(F.col("doctor_id").isNotNull())
    a = a.join(ds.select("doctor_specialty_id", "doctor_id", "specialty_id"), "doctor_specialty_id")
    return a.groupBy("doctor_id").agg(
        *_counts(), F.count_distinct("patient_id").alias("patients"),
        F.count_distinct("specialty_id").alias("specialties"))


@query
def facility_monthly_attendance(wh: Warehouse) -> DataFrame:
    """Zero-filled monthly appointments and attendance rate for every facility over the whole span."""
    a = wh.current_appointments(["appointment_id", "facility_id", "scheduled_date_id", "status"])
    cal = (wh.dim("calendar_day")
           .filter(F.col("year").isNotNull() & F.col("month").isNotNull() & F.col("day").isNotNull())
           .select(F.col("date_id").alias("scheduled_date_id"),
                   month_start(F.col("year"), F.col("month")).alias("month")))
    fac = wh.dim("facility").select("facility_id")
    kept = a.join(cal, "scheduled_date_id").join(fac, "facility_id")
    counts = kept.groupBy("facility_id", "month").agg(
        F.count(F.lit(1)).alias("appointments"), F.count_if(is_class("atendido")).alias("attended"))
    grid = densify(counts, [fac.distinct(), month_grid(counts.select("month"))],
                   ["facility_id", "month"], {"appointments": 0, "attended": 0})
    return grid.withColumn("attendance_rate", plain_ratio(F.col("attended"), F.col("appointments")))


@query
def cancellation_rate_by_facility(wh: Warehouse) -> DataFrame:
    """Per facility id (NULL one group): appointments, cancellations, with a known reason, and the rate."""
    a = wh.current_appointments(["appointment_id", "facility_id", "status", "reason_id"])
    reasons = wh.dim("cancellation_reason").select("reason_id", F.lit(True).alias("_known"))
    a = a.join(reasons, "reason_id", "left")
    cancelled = is_class("cancelado")
    return (a.groupBy("facility_id")
            .agg(F.count(F.lit(1)).alias("appointments"), F.count_if(cancelled).alias("cancelled"),
                 F.count_if(cancelled & F.col("_known").isNotNull()).alias("with_reason"))
            .withColumn("cancellation_rate", plain_ratio(F.col("cancelled"), F.col("appointments"))))


@query
def attendance_by_hour(wh: Warehouse) -> DataFrame:
    """Attendance and no-show rate per scheduled local hour, parsed from the time text."""
    a = wh.current_appointments(["appointment_id", "scheduled_time", "status"])
    a = with_zoned_time(a, "scheduled_time", "t").withColumn("hour", F.col("t.hour"))
    return (a.groupBy("hour")
            .agg(F.count(F.lit(1)).alias("appointments"),
                 F.count_if(is_class("atendido")).alias("attended"),
                 F.count_if(is_class("ausente")).alias("no_shows"))
            .withColumn("no_show_rate",
                        plain_ratio(F.col("no_shows"), F.col("attended") + F.col("no_shows"))))


@query
def punctuality_by_facility(wh: Warehouse, late_minutes: int = 15) -> DataFrame:
    """Per facility: attended same-day visits, mean start delay in minutes and the share over 15."""
    a = wh.current_appointments(["appointment_id", "facility_id", "scheduled_date_id",
                                 "attended_date_id", "scheduled_time", "attended_time", "status"])
    cal = wh.dim("calendar_day").filter(
        F.col("year").isNotNull() & F.col("month").isNotNull() & F.col("day").isNotNull())
    sch = cal.select(F.col("date_id").alias("scheduled_date_id"),
                     F.struct("year", "month", "day").alias("_sd"))
    att = cal.select(F.col("date_id").alias("attended_date_id"),
                     F.struct("year", "month", "day").alias("_ad"))
    a = a.filter(is_class("atendido")).join(sch, "scheduled_date_id").join(att, "attended_date_id")
    a = a.filter(F.col("_sd") == F.col("_ad"))
    a = with_zoned_time(with_zoned_time(a, "scheduled_time", "_st"), "attended_time", "_at")
    st, at = F.col("_st"), F.col("_at")

    def utc_micros(t: Column) -> Column:
        return t["micros_of_day"] - t["utc_offset_seconds"].cast("long") * 1_000_000

    # Whole microseconds keep the sum exact, so the mean does not depend on the
    # order in which partitions are added.
    a = a.filter(st["valid"] & at["valid"]).withColumn("delay", utc_micros(at) - utc_micros(st))
    minute = 60_000_000
    return a.groupBy("facility_id").agg(
        F.count(F.lit(1)).alias("visits"),
        (F.sum("delay").cast("double") / F.count(F.lit(1)) / F.lit(float(minute))).alias("mean_delay_minutes"),
        (F.count_if(F.col("delay") > late_minutes * minute).cast("double") / F.count(F.lit(1))).alias("late_share"))


OPERATIONS = (
    attendance_cube, wait_time_quantiles, wait_band_by_specialty,
    distinct_patients_by_facility_month, monthly_demand_by_year, demand_year_over_year,
    patient_no_show_history, care_episodes, cohort_return_rate, age_band_demand,
    insured_share_by_locality, cross_locality_care, appointments_per_patient_histogram,
    duplicate_patient_candidates, rolling_no_show_rate, monthly_operations_summary,
    no_show_rate_by_specialty_month, doctor_workload, facility_monthly_attendance,
    cancellation_rate_by_facility, attendance_by_hour, punctuality_by_facility,
)
