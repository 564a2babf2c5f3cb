"""The thirteen operational reports.

They keep the exact semantics of the warehouse's standing SQL reports, quirks
included, because those are the figures already published:

* specialties, reasons and facilities are grouped by name, so ids sharing a
  name merge and spelling variants stay apart;
* inner joins drop rows whose key is NULL or unknown, and a key matching
  several rows counts once per match (repeated rows, booking versions and
  double registrations all count);
* status matches are exact (``'Atendido'``, ``'Cancelado'``), except the
  no-show match, which is case-insensitive;
* NULLs sort last ascending and first descending.

Every report works on the raw tables.  Where a fact is joined to another fact
it is first aggregated to one row per join key with a multiplicity, which keeps
the reports' fan-out while shuffling far fewer rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.functions.bands import wait_band
from clinicflow.functions.dates import with_date_role
from clinicflow.functions.ratios import percent
from clinicflow.functions.status import ATTENDED, CANCELLED, NO_SHOW
from clinicflow.operators.grid import densify
from clinicflow.operators.money import reconcile, revalue
from clinicflow.operators.periods import period_to_date, previous_period
from clinicflow.operators.rates import conditional_rate, load_per_resource
from clinicflow.operators.shares import attach_totals, share_of_total
from clinicflow.warehouse import Warehouse, query


def _asc(*cols):
    return [F.col(c).asc_nulls_last() for c in cols]


def _sorted(df: DataFrame, *order) -> DataFrame:
    """Sort a result after its last aggregation, which stays spread over all tasks."""
    return df.orderBy(*order)


def _specialty_names(wh: Warehouse) -> DataFrame:
    """doctor_specialty_id -> specialty name.

    Both inputs are size-checked dimensions and the lookup has at most one row
    per enrolment, so the lookup itself is broadcast when the enrolments are.
    """
    ds = wh.dim("doctor_specialty").select("doctor_specialty_id", "specialty_id")
    sp = wh.dim("specialty").select("specialty_id", "specialty")
    names = ds.join(sp, "specialty_id").select("doctor_specialty_id", "specialty")
    small = wh.rows("doctor_specialty") <= wh.broadcast_row_limit
    return F.broadcast(names) if small else names


def _line_totals(wh: Warehouse) -> DataFrame:
    """Per prescription with lines: medications (non-NULL ids) and summed price."""
    return wh.prescription_line.groupBy("prescription_id").agg(
        F.count("medication_id").alias("medications"), F.sum("price").alias("spend"))


@query
def no_shows_by_coverage(wh: Warehouse, ordered: bool = True) -> DataFrame:
    """No-shows per specialty name and insured flag, with the share of the specialty.

    The share is of that specialty's no-shows (not a no-show rate); a NULL
    insured flag is a group of its own.
    """
    no_shows = wh.appointment.filter(F.upper("status") == NO_SHOW).select(
        "doctor_specialty_id", "patient_id")
    per_patient = (no_shows.join(_specialty_names(wh), "doctor_specialty_id")
                   .groupBy("specialty", "patient_id").agg(F.count(F.lit(1)).alias("n")))
    patients = wh.patient.select("patient_id", "insured")
    counts = (per_patient.join(patients, "patient_id")
              .groupBy("specialty", "insured").agg(F.sum("n").alias("no_shows")))
    out = share_of_total(counts, "no_shows", within=["specialty"], name="pct_of_specialty")
    out = out.select("specialty", "insured", "no_shows", "pct_of_specialty")
    return _sorted(out, *_asc("specialty", "insured")) if ordered else out


@query
def monthly_demand(wh: Warehouse, ordered: bool = True) -> DataFrame:
    """Appointments per month number and specialty name, zero-filled, beside the previous month.

    Years are pooled (month number only), every status counts, and the grid is
    every calendar month value times every specialty name, used or not.  The
    previous month is the previous grid row, so the first month has NULL.
    """
    cal = wh.dim("calendar_day").select(F.col("date_id").alias("scheduled_date_id"), "month")
    counts = (wh.appointment.select("scheduled_date_id", "doctor_specialty_id")
              .join(cal, "scheduled_date_id").join(_specialty_names(wh), "doctor_specialty_id")
              .groupBy("month", "specialty").agg(F.count(F.lit(1)).alias("demand")))
    months = wh.dim("calendar_day").select("month").distinct()
    names = wh.dim("specialty").select("specialty").distinct()
    grid = densify(counts, [months, names], ["month", "specialty"], {"demand": 0})
    out = previous_period(grid, "demand", by=["specialty"], order=["month"])
    out = out.select("month", "specialty", "demand", "prev_demand")
    return _sorted(out, *_asc("specialty", "month")) if ordered else out


@query
def insured_appointments(wh: Warehouse) -> DataFrame:
    """Appointment rows (any status, no distinct) whose patient is registered as insured."""
    per_patient = wh.appointment.groupBy("patient_id").agg(F.count(F.lit(1)).alias("n"))
    insured = wh.patient.filter(F.col("insured")).select("patient_id")
    return per_patient.join(insured, "patient_id").agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("insured_appointments"))


@query
def attendance_by_wait(wh: Warehouse, ordered: bool = True) -> DataFrame:
    """Appointments, attendances and attendance rate per waiting-time band.

    The wait is scheduled minus requested date.  A NULL date part gives a NULL
    wait, which falls into the longest band; an impossible referenced date is
    an error.  The rate divides by every status, cancellations included.
    """
    cal = wh.dim("calendar_day")
    a = wh.appointment.select("requested_date_id", "scheduled_date_id", "status")
    a = with_date_role(a, cal, "requested_date_id", "req_", with_date=True, strict=True)
    a = with_date_role(a, cal, "scheduled_date_id", "sch_", with_date=True, strict=True)
    banded = a.select(wait_band(F.datediff("sch_date", "req_date")).alias("wait_band"), "status")
    out = conditional_rate(banded, ["wait_band"], F.col("status") == ATTENDED,
                           total="appointments", matched="attended", rate="attendance_pct")
    return _sorted(out, *_asc("wait_band")) if ordered else out


@query
def specialty_workload(wh: Warehouse, ordered: bool = True) -> DataFrame:
    """Per specialty name: appointments, attendances, enrolled doctors and appointments per doctor.

    Doctors are the distinct doctor ids enrolled under the name, with or without
    appointments; the ratio uses every appointment and is NULL with no doctors.
    """
    facts = (wh.appointment.select("doctor_specialty_id", "status")
             .join(_specialty_names(wh), "doctor_specialty_id")
             .filter(F.col("specialty").isNotNull()))
    roster = (wh.dim("doctor_specialty").select("specialty_id", "doctor_id")
              .join(wh.dim("specialty"), "specialty_id"))
    out = load_per_resource(
        facts, roster, by="specialty", resource="doctor_id", volume="appointments",
        resources="doctors", ratio="appointments_per_doctor",
        extra=[F.count_if(F.col("status") == ATTENDED).alias("attended")])
    out = out.select("specialty", "appointments", "attended", "doctors", "appointments_per_doctor")
    if not ordered:
        return out
    return _sorted(out, F.col("appointments_per_doctor").desc_nulls_first(), *_asc("specialty"))


@query
def insured_patient_spend(wh: Warehouse, ordered: bool = True) -> DataFrame:
    """Monthly medication spend per insured patient, with year-to-date sum and mean.

    Appointments of insured patients that carry a prescription count whatever
    their status, and a prescription on n such appointment rows counts n times,
    as in the published report.  The month is the prescription's.  The running
    mean covers months with non-NULL spend only.
    """
    pairs = (wh.appointment.filter(F.col("prescription_id").isNotNull())
             .groupBy("patient_id", "prescription_id").agg(F.count(F.lit(1)).alias("n")))
    insured = wh.patient.filter(F.col("insured")).select("patient_id")
    cal = wh.dim("calendar_day").select(
        F.col("date_id").alias("prescribed_date_id"), "year", "month")
    rows = (pairs.join(insured, "patient_id")
            .join(wh.prescription, "prescription_id")
            .join(cal, "prescribed_date_id")
            .join(_line_totals(wh), "prescription_id"))
    monthly = rows.groupBy("patient_id", "year", "month").agg(
        F.sum(F.col("n") * F.col("spend")).alias("spend"))
    out = period_to_date(monthly, "spend", by=["patient_id", "year"], order=["month"],
                         stats=("sum", "avg"))
    out = out.select("patient_id", "year", "month", "spend", "ytd_spend", "ytd_avg_spend")
    return out.orderBy(*_asc("patient_id", "year", "month")) if ordered else out


@query
def specialty_prescribing(wh: Warehouse, ordered: bool = True) -> DataFrame:
    """Medications prescribed and their spend per specialty name, with the share of all spend.

    Lines are matched to appointments on the prescription id directly, once per
    appointment row; the count skips lines without a medication, the spend
    keeps them.  The share has three decimals.
    """
    per_spec = (wh.appointment.filter(F.col("prescription_id").isNotNull())
                .select("doctor_specialty_id", "prescription_id")
                .join(_specialty_names(wh), "doctor_specialty_id")
                .groupBy("specialty", "prescription_id").agg(F.count(F.lit(1)).alias("n")))
    totals = (per_spec.join(_line_totals(wh), "prescription_id")
              .groupBy("specialty")
              .agg(F.sum(F.col("n") * F.col("medications")).alias("medications"),
                   F.sum(F.col("n") * F.col("spend")).alias("spend")))
    out = share_of_total(totals, "spend", scale=3, name="pct_of_spend")
    out = out.select("specialty", "medications", "spend", "pct_of_spend")
    if not ordered:
        return out
    return _sorted(out, F.col("medications").desc_nulls_first(), *_asc("specialty"))


@query
def reimbursement_ledger(wh: Warehouse, ordered: bool = True) -> DataFrame:
    """One row per prescription and payment: cost, refund, both dates and the delay.

    Prescriptions without lines or without a known date are absent; an unpaid
    prescription keeps one row with NULL payment columns.  Negative delays stay.
    """
    cal = wh.dim("calendar_day")
    pay = wh.payment.select("prescription_id", "paid_date_id", F.col("amount").alias("refunded"))
    ledger = reconcile(wh.prescription_line, pay, "prescription_id").join(
        wh.prescription, "prescription_id")
    ledger = with_date_role(ledger, cal, "prescribed_date_id", "rx_", with_date=True, strict=True)
    rows = with_date_role(ledger, cal, "paid_date_id", "pay_", how="left", with_date=True, strict=True)
    out = rows.select(
        "prescription_id", "cost", "refunded",
        F.col("rx_date").alias("prescribed_on"), F.col("pay_date").alias("paid_on"),
        F.datediff("pay_date", "rx_date").alias("delay_days"))
    if not ordered:
        return out
    return out.orderBy(*_asc("prescription_id", "cost", "refunded", "prescribed_on", "paid_on",
                             "delay_days"))


@query
def monthly_cost_recovery(wh: Warehouse, ordered: bool = True) -> DataFrame:
    """Per payment month: historical cost, current value, refunds and their gap, with grand totals.

    Lines without a known medication are left out.  A prescription with n
    payments adds its cost n times (totals too), and unpaid prescriptions and
    undated payments share one NULL-month row.
    """
    lines = wh.prescription_line.join(wh.prescription.select("prescription_id"), "prescription_id")
    per_rx = revalue(lines, wh.dim("medication"), item="medication_id", by="prescription_id")
    pay = wh.payment.select("prescription_id", "paid_date_id", "amount")
    cal = wh.dim("calendar_day").select(F.col("date_id").alias("paid_date_id"), "year", "month")
    monthly = (per_rx.join(pay, "prescription_id", "left").join(cal, "paid_date_id", "left")
               .groupBy("year", "month")
               .agg(F.sum("cost").alias("cost"), F.sum("current_value").alias("current_value"),
                    F.sum("amount").alias("refunded")))
    with_totals = attach_totals(monthly, ["cost", "current_value"])
    total_diff = F.col("total_cost") - F.col("total_current_value")
    out = with_totals.select(
        "year", "month",
        F.make_date("year", "month", F.lit(1)).alias("paid_month"),
        "cost", "current_value", "refunded",
        (F.col("cost") - F.col("current_value")).alias("diff"),
        percent(F.col("cost") - F.col("current_value"), F.col("cost")).alias("diff_pct"),
        "total_cost", "total_current_value",
        total_diff.alias("total_diff"),
        percent(total_diff, F.col("total_cost")).alias("total_diff_pct"))
    if ordered:
        out = _sorted(out, *_asc("year", "month"))
    return out.drop("year", "month")


@query
def specialty_spend_ytd(wh: Warehouse, ordered: bool = True) -> DataFrame:
    """Monthly medication spend per specialty name by prescription month, with the year-to-date sum.

    Every appointment row carrying a prescription repeats its lines, as in the
    published report; months without spend are absent.
    """
    per_spec = (wh.appointment.filter(F.col("prescription_id").isNotNull())
                .select("doctor_specialty_id", "prescription_id")
                .join(_specialty_names(wh), "doctor_specialty_id")
                .groupBy("specialty", "prescription_id").agg(F.count(F.lit(1)).alias("n")))
    cal = wh.dim("calendar_day").select(
        F.col("date_id").alias("prescribed_date_id"), "year", "month")
    rows = (per_spec.join(_line_totals(wh), "prescription_id")
            .join(wh.prescription, "prescription_id")
            .join(cal, "prescribed_date_id"))
    monthly = rows.groupBy("specialty", "year", "month").agg(
        F.sum(F.col("n") * F.col("spend")).alias("spend"))
    out = period_to_date(monthly, "spend", by=["specialty", "year"], order=["month"])
    out = out.select("specialty", "year", "month", "spend", "ytd_spend")
    return _sorted(out, *_asc("specialty", "year", "month")) if ordered else out


@query
def cancellation_reasons(wh: Warehouse, ordered: bool = True) -> DataFrame:
    """Cancellations per reason text, with the share of all cancellations that have a known reason."""
    reasons = wh.dim("cancellation_reason")
    counts = (wh.appointment.filter(F.col("status") == CANCELLED).select("reason_id")
              .join(reasons, "reason_id").groupBy("reason")
              .agg(F.count(F.lit(1)).alias("cancellations")))
    out = share_of_total(counts, "cancellations", name="pct").select("reason", "cancellations", "pct")
    if not ordered:
        return out
    return _sorted(out, F.col("cancellations").desc_nulls_first(), *_asc("reason"))


@query
def monthly_cancellations(wh: Warehouse, ordered: bool = True) -> DataFrame:
    """Cancellations per scheduled month and year, with the share of all years and the year's total.

    The share divides by cancellations of every year (it is not a cancellation
    rate), while the total beside it is per year.
    """
    cal = wh.dim("calendar_day").select(F.col("date_id").alias("scheduled_date_id"), "month", "year")
    counts = (wh.appointment.filter(F.col("status") == CANCELLED).select("scheduled_date_id")
              .join(cal, "scheduled_date_id").groupBy("month", "year")
              .agg(F.count(F.lit(1)).alias("cancellations")))
    out = share_of_total(counts, "cancellations", name="pct_of_all")
    out = attach_totals(out, ["cancellations"], within=["year"], prefix="year_total_")
    out = out.select("month", "year", "cancellations", "pct_of_all",
                     F.col("year_total_cancellations").alias("year_total"))
    return _sorted(out, *_asc("year", "month")) if ordered else out


@query
def facility_attendance(wh: Warehouse, ordered: bool = True) -> DataFrame:
    """Attended appointment rows per facility name, the volume facilities are ranked by."""
    out = (wh.appointment.filter(F.col("status") == ATTENDED).select("facility_id")
           .join(wh.dim("facility").select("facility_id", "facility"), "facility_id")
           .groupBy("facility").agg(F.count(F.lit(1)).alias("attended")))
    if not ordered:
        return out
    return _sorted(out, F.col("attended").desc_nulls_first(), *_asc("facility"))


REPORTS = (
    no_shows_by_coverage, monthly_demand, insured_appointments, attendance_by_wait,
    specialty_workload, insured_patient_spend, specialty_prescribing, reimbursement_ledger,
    monthly_cost_recovery, specialty_spend_ytd, cancellation_reasons, monthly_cancellations,
    facility_attendance,
)
