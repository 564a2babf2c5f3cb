"""Further operational indicators built on the current bookings and reimbursements."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.functions.dates import valid_dates
from clinicflow.functions.status import is_class
from clinicflow.schema import PLACEHOLDER_PATIENT
from clinicflow.warehouse import Warehouse, query


@query
def doctor_monthly_load(wh: Warehouse, overload_factor: float = 1.5) -> DataFrame:
    """Per doctor and scheduled month: bookings against the doctor's usual month.

    ``median_month`` is the exact median of the doctor's monthly booking counts
    (months with bookings only); ``overloaded`` marks months above
    ``overload_factor`` times it.  The median runs over one row per doctor and
    month, so a busy doctor adds months, not bookings, to its state.
    """
    a = wh.current_appointments(["appointment_id", "doctor_specialty_id", "scheduled_date_id", "status"])
    ds = wh.dim("doctor_specialty").filter(F.col("doctor_id").isNotNull()).select(
        "doctor_specialty_id", "doctor_id")
    dates = valid_dates(wh.dim("calendar_day"), "sch_on").withColumnRenamed("date_id", "scheduled_date_id")
    monthly = (a.join(ds, "doctor_specialty_id").join(dates, "scheduled_date_id")
               .groupBy("doctor_id", F.trunc("sch_on", "month").alias("month"))
               .agg(F.count(F.lit(1)).alias("appointments"),
                    F.count_if(is_class("atendido")).alias("attended")))
    usual = monthly.groupBy("doctor_id").agg(F.median("appointments").alias("median_month"))
    return (monthly.join(usual, "doctor_id")
            .withColumn("load_ratio", F.col("appointments") / F.col("median_month"))
            .withColumn("overloaded", F.col("appointments") > F.col("median_month") * overload_factor))


@query
def refund_lag_by_facility(wh: Warehouse) -> DataFrame:
    """Per facility: prescriptions written at attended visits and the days until first reimbursement.

    A prescription belongs to every facility whose attended current booking
    carries it.  ``reimbursed`` counts those with a dated payment;
    ``median_lag_days`` and ``max_lag_days`` measure prescription date to the
    earliest known payment date (negative lags, payments dated before the
    prescription, are kept as recorded).
    """
    a = wh.current_appointments(["appointment_id", "facility_id", "prescription_id", "status"])
    links = (a.filter(is_class("atendido") & F.col("prescription_id").isNotNull()
                      & F.col("facility_id").isNotNull())
             .select("facility_id", "prescription_id").distinct())
    dates = valid_dates(wh.dim("calendar_day"))
    rx = wh.prescription.join(dates.withColumnRenamed("date_id", "prescribed_date_id")
                              .withColumnRenamed("date", "rx_on"), "prescribed_date_id", "left")
    first_paid = (wh.payment.join(dates.withColumnRenamed("date_id", "paid_date_id"), "paid_date_id")
                  .groupBy("prescription_id").agg(F.min("date").alias("paid_on")))
    lag = F.datediff("paid_on", "rx_on")
    j = (links.join(rx.select("prescription_id", "rx_on"), "prescription_id", "left")
         .join(first_paid, "prescription_id", "left").withColumn("lag", lag))
    return j.groupBy("facility_id").agg(
        F.count(F.lit(1)).alias("prescriptions"),
        F.count("lag").alias("reimbursed"),
        F.median("lag").alias("median_lag_days"),
        F.max("lag").alias("max_lag_days"))


@query
def repeat_no_show_patients(wh: Warehouse, threshold: int = 3) -> DataFrame:
    """Per specialty and scheduled year: identified patients with ``threshold`` or more no-shows there."""
    a = wh.current_appointments(["appointment_id", "patient_id", "doctor_specialty_id",
                                 "scheduled_date_id", "status"])
    a = a.filter(is_class("ausente") & F.col("patient_id").isNotNull()
                 & (F.col("patient_id") != PLACEHOLDER_PATIENT))
    ds = wh.dim("doctor_specialty").filter(F.col("specialty_id").isNotNull()).select(
        "doctor_specialty_id", "specialty_id")
    dates = valid_dates(wh.dim("calendar_day"), "sch_on").withColumnRenamed("date_id", "scheduled_date_id")
    per_patient = (a.join(ds, "doctor_specialty_id").join(dates, "scheduled_date_id")
                   .groupBy("specialty_id", F.year("sch_on").alias("year"), "patient_id")
                   .agg(F.count(F.lit(1)).alias("no_shows"))
                   .filter(F.col("no_shows") >= threshold))
    return per_patient.groupBy("specialty_id", "year").agg(
        F.count(F.lit(1)).alias("patients"), F.sum("no_shows").alias("no_shows"))


@query
def specialty_wait_trend(wh: Warehouse, long_wait_days: int = 30) -> DataFrame:
    """Per specialty and scheduled year: bookings with a known wait, the exact median wait,
    and the share waiting longer than ``long_wait_days``.

    Waits come from current bookings whose request and scheduled dates are
    valid calendar dates; negative waits (entry errors) are left out.  The
    median's state holds one counter per distinct wait, not per booking.
    """
    a = wh.current_appointments(["appointment_id", "doctor_specialty_id", "requested_date_id",
                                 "scheduled_date_id"])
    dates = valid_dates(wh.dim("calendar_day"))
    a = (a.join(dates.select(F.col("date_id").alias("requested_date_id"), F.col("date").alias("req_on")),
                "requested_date_id")
         .join(dates.select(F.col("date_id").alias("scheduled_date_id"), F.col("date").alias("sch_on")),
               "scheduled_date_id"))
    ds = wh.dim("doctor_specialty").filter(F.col("specialty_id").isNotNull()).select(
        "doctor_specialty_id", "specialty_id")
    waits = (a.join(ds, "doctor_specialty_id")
             .select("specialty_id", F.year("sch_on").alias("year"),
                     F.datediff("sch_on", "req_on").alias("wait"))
             .filter(F.col("wait") >= 0))
    return waits.groupBy("specialty_id", "year").agg(
        F.count(F.lit(1)).alias("appointments"),
        F.median("wait").alias("median_wait"),
        (F.count_if(F.col("wait") > long_wait_days) / F.count(F.lit(1))).alias("long_wait_share"))


@query
def facility_specialty_mix(wh: Warehouse) -> DataFrame:
    """Per facility: current bookings per specialty and each specialty's share of the facility.

    Shares are exact percentages with two decimals of the facility's bookings
    that have a known specialty.
    """
    from clinicflow.operators.shares import share_of_total

    a = wh.current_appointments(["appointment_id", "facility_id", "doctor_specialty_id"])
    ds = wh.dim("doctor_specialty").filter(F.col("specialty_id").isNotNull()).select(
        "doctor_specialty_id", "specialty_id")
    counts = (a.filter(F.col("facility_id").isNotNull()).join(ds, "doctor_specialty_id")
              .groupBy("facility_id", "specialty_id").agg(F.count(F.lit(1)).alias("appointments")))
    return share_of_total(counts, "appointments", within=["facility_id"], name="pct_of_facility")


@query
def waitlist_backlog_by_specialty(wh: Warehouse) -> DataFrame:
    """Bookings still waiting for a visit, per specialty and week of request.

    Waiting means no outcome yet (pending, or no status) and no attended date, even if the scheduled
    day has passed.  ``unscheduled`` counts those without a scheduled date.  Unknown specialties and
    request dates form groups of their own.
    """
    a = wh.current_appointments(["appointment_id", "doctor_specialty_id", "requested_date_id",
                                 "scheduled_date_id", "attended_date_id", "status"])
    a = a.filter(F.col("attended_date_id").isNull() & (F.col("status").isNull() | is_class("pendiente")))
    ds = wh.dim("doctor_specialty").select("doctor_specialty_id", "specialty_id")
    dates = valid_dates(wh.dim("calendar_day")).withColumnRenamed("date_id", "requested_date_id")
    return (a.join(ds, "doctor_specialty_id", "left").join(dates, "requested_date_id", "left")
            .groupBy("specialty_id", F.trunc("date", "week").alias("request_week"))
            .agg(F.count(F.lit(1)).alias("waiting"),
                 F.count_if(F.col("scheduled_date_id").isNull()).alias("unscheduled")))


INSIGHTS = (doctor_monthly_load, refund_lag_by_facility, repeat_no_show_patients,
            specialty_wait_trend, facility_specialty_mix, waitlist_backlog_by_specialty)
