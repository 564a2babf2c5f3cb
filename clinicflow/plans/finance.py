"""Medication spend, prices and reimbursement of prescriptions.

Lines and payments are deduplicated (identical repeats were loaded twice)
before they are totalled; each prescription's lines and payments are reduced
to one row per prescription before meeting any other fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.functions.dates import valid_dates
from clinicflow.functions.ratios import percent
from clinicflow.functions.text import normalize_name
from clinicflow.operators.hot_keys import left_join_hot
from clinicflow.operators.ranking import top_n
from clinicflow.schema import PLACEHOLDER_PATIENT
from clinicflow.warehouse import Warehouse, query


def _lines(wh: Warehouse) -> DataFrame:
    return wh.prescription_line.distinct()


def _payments(wh: Warehouse) -> DataFrame:
    return wh.payment.distinct()


def _rx_cost(wh: Warehouse) -> DataFrame:
    """Per prescription with lines: lines and summed price (NULL if all prices are NULL)."""
    return _lines(wh).groupBy("prescription_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("price").alias("cost"))


def _rx_paid(wh: Warehouse) -> DataFrame:
    """Per prescription with payments: payments, refunded (non-NULL amounts) and amount count."""
    return _payments(wh).groupBy("prescription_id").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("refunded"),
        F.count("amount").alias("_amounts"))


@query
def top_medications_by_spend(wh: Warehouse, n: int = 20) -> DataFrame:
    """The ``n`` medications with the highest prescribed spend at historical prices."""
    per_med = (_lines(wh).filter(F.col("medication_id").isNotNull()).groupBy("medication_id")
               .agg(F.count(F.lit(1)).alias("lines"),
                    F.coalesce(F.sum("price"), F.lit(0)).alias("spend")))
    ranked = top_n(per_med, [], [F.col("spend").desc(), F.col("medication_id").asc()], n,
                   bucket_of="medication_id")
    names = wh.dim("medication").select("medication_id", "medication")
    return (ranked.join(names, "medication_id", "left")
            .select(F.col("rank").cast("int").alias("rank"), "medication_id", "medication",
                    "lines", "spend"))


@query
def medication_price_drift(wh: Warehouse) -> DataFrame:
    """Per medication: prescribed lines at historical and at current price, and the gap."""
    meds = (wh.dim("medication").filter(F.col("current_price").isNotNull())
            .select("medication_id", "current_price"))
    per_med = (_lines(wh).filter(F.col("price").isNotNull()).groupBy("medication_id")
               .agg(F.count(F.lit(1)).alias("lines"), F.sum("price").alias("historical")))
    out = per_med.join(meds, "medication_id").select(
        "medication_id", "lines", "historical",
        (F.col("current_price") * F.col("lines")).alias("current"))
    gap = F.col("current") - F.col("historical")
    return out.select("medication_id", "lines", "historical", "current", gap.alias("gap"),
                      percent(gap, F.col("historical")).alias("gap_pct"))


@query
def unpaid_prescriptions(wh: Warehouse) -> DataFrame:
    """Prescriptions with medication lines and no payment row at all."""
    paid = wh.payment.select("prescription_id").filter(F.col("prescription_id").isNotNull()).distinct()
    dates = valid_dates(wh.dim("calendar_day"), "prescribed_on").withColumnRenamed(
        "date_id", "prescribed_date_id")
    return (wh.prescription.join(_rx_cost(wh), "prescription_id")
            .join(paid, "prescription_id", "left_anti")
            .join(dates, "prescribed_date_id", "left")
            .select("prescription_id", "lines", "cost", "prescribed_on"))


@query
def over_refunded_prescriptions(wh: Warehouse) -> DataFrame:
    """Prescriptions whose reimbursements add up to more than their historical cost."""
    cost = _rx_cost(wh).select("prescription_id", "cost")
    out = (wh.prescription.select("prescription_id")
           .join(_rx_paid(wh).filter(F.col("_amounts") > 0), "prescription_id")
           .join(cost, "prescription_id", "left")
           .select("prescription_id", F.coalesce("cost", F.lit(0)).alias("cost"), "refunded", "payments"))
    return out.filter(F.col("refunded") > F.col("cost"))


# Payment delay bands in days, by inclusive upper bound.
DELAY_BANDS = ((-1, "negative"), (30, "0-30"), (60, "31-60"), (90, "61-90"))
DELAY_OVER = "over 90"
DELAY_UNKNOWN = "unknown"


@query
def payment_delay_bands(wh: Warehouse) -> DataFrame:
    """Payments and amounts per band of days between prescription and reimbursement."""
    dates = valid_dates(wh.dim("calendar_day"))
    paid = dates.select(F.col("date_id").alias("paid_date_id"), F.col("date").alias("paid_on"))
    rx_on = dates.select(F.col("date_id").alias("prescribed_date_id"), F.col("date").alias("rx_on"))
    rx = wh.prescription.join(rx_on, "prescribed_date_id").select("prescription_id", "rx_on")
    p = _payments(wh).join(paid, "paid_date_id", "left").join(rx, "prescription_id", "left")
    delay = F.datediff("paid_on", "rx_on")
    band = F.when(delay.isNull(), F.lit(DELAY_UNKNOWN))
    for bound, label in DELAY_BANDS:
        band = band.when(delay <= bound, F.lit(label))
    band = band.otherwise(F.lit(DELAY_OVER))
    return p.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("amount"))


@query
def prescription_cost_summary(wh: Warehouse) -> DataFrame:
    """Per prescription: lines, historical and current cost, payments, refunds, appointments, balance."""
    meds = wh.dim("medication").select("medication_id", "current_price")
    lines = (_lines(wh).join(meds, "medication_id", "left").groupBy("prescription_id")
             .agg(F.count(F.lit(1)).alias("lines"), F.sum("price").alias("cost"),
                  F.sum("current_price").alias("current_value")))
    appts = (wh.current_appointments(["appointment_id", "prescription_id"])
             .filter(F.col("prescription_id").isNotNull())
             .groupBy("prescription_id").agg(F.count(F.lit(1)).alias("appointments")))
    out = (wh.prescription.select("prescription_id")
           .join(lines, "prescription_id", "left").join(_rx_paid(wh), "prescription_id", "left")
           .join(appts, "prescription_id", "left"))

    def z(c: str):
        return F.coalesce(F.col(c), F.lit(0)).cast("long")

    return out.select(
        "prescription_id", z("lines").alias("lines"), z("cost").alias("cost"),
        z("current_value").alias("current_value"), z("payments").alias("payments"),
        z("refunded").alias("refunded"), z("appointments").alias("appointments"),
        (z("cost") - z("refunded")).alias("balance"))


@query
def specialty_cost_recovery(wh: Warehouse) -> DataFrame:
    """Per specialty id: prescriptions written at its appointments, their cost and what was refunded.

    A prescription counts once per specialty however many appointments link it.
    """
    ds = wh.dim("doctor_specialty").filter(F.col("specialty_id").isNotNull()).select(
        "doctor_specialty_id", "specialty_id")
    links = (wh.current_appointments(["appointment_id", "doctor_specialty_id", "prescription_id"])
             .filter(F.col("prescription_id").isNotNull()).join(ds, "doctor_specialty_id")
             .select("specialty_id", "prescription_id").distinct())
    cost = _rx_cost(wh).select("prescription_id", "cost")
    paid = _rx_paid(wh).select("prescription_id", "refunded")
    out = (links.join(cost, "prescription_id", "left").join(paid, "prescription_id", "left")
           .groupBy("specialty_id")
           .agg(F.count(F.lit(1)).alias("prescriptions"), F.sum("cost").alias("cost"),
                F.sum("refunded").alias("refunded")))
    return out.withColumn("recovery_pct", percent(F.col("refunded"), F.col("cost")))


@query
def top_patients_by_spend(wh: Warehouse, n: int = 10) -> DataFrame:
    """The ``n`` identified patients with the highest medication spend in each prescription year."""
    pairs = (wh.current_appointments(["appointment_id", "patient_id", "prescription_id"])
             .filter(F.col("prescription_id").isNotNull() & F.col("patient_id").isNotNull()
                     & (F.col("patient_id") != PLACEHOLDER_PATIENT))
             .select("patient_id", "prescription_id").distinct())
    cal = wh.dim("calendar_day").filter(F.col("year").isNotNull()).select(
        F.col("date_id").alias("prescribed_date_id"), "year")
    rx = wh.prescription.join(cal, "prescribed_date_id").select("prescription_id", "year")
    cost = _rx_cost(wh).select("prescription_id", "cost")
    spend = (pairs.join(rx, "prescription_id").join(cost, "prescription_id", "left")
             .groupBy("year", "patient_id").agg(F.sum("cost").alias("spend")))
    ranked = top_n(spend, ["year"], [F.col("spend").desc_nulls_last(), F.col("patient_id").asc()], n,
                   bucket_of="patient_id")
    return ranked.select("year", F.col("rank").cast("int").alias("rank"), "patient_id", "spend")


@query
def price_outlier_lines(wh: Warehouse, factor: float = 3.0) -> DataFrame:
    """Lines priced over ``factor`` times, or under 1/``factor`` of, their medication's median price.

    The median is exact (``percentile``), whose state is one counter per
    distinct price, so a medication with very many lines stays small.
    """
    lines = _lines(wh).filter(F.col("medication_id").isNotNull() & F.col("price").isNotNull())
    medians = lines.groupBy("medication_id").agg(F.median("price").alias("median_price"))
    j = left_join_hot(lines, medians, "medication_id")
    far = (F.col("price") > F.col("median_price") * factor) | (F.col("price") < F.col("median_price") / factor)
    return j.filter(far).select("line_id", "prescription_id", "medication_id", "price", "median_price")


# A medication's name up to its strength, the strength's number and its unit, as in "ibuprofeno 2,5 mg tabletas".
STRENGTH = r"^(.*?)(\d+(?:[.,]\d+)?) ?(mg|mcg|g|ml|%)(?!\p{L})"


@query
def medication_substitution_savings(wh: Warehouse) -> DataFrame:
    """What prescribing the cheapest medication of the same name and strength would have saved, at current prices.

    Medications are alternatives if their names agree up to the first strength, whatever their form
    or pack.  Lines are counted per medication before they meet the catalogue.
    """
    name = normalize_name("medication")
    catalogue = wh.medication.filter("current_price IS NOT NULL").select("medication_id", "current_price", name.alias("name"))
    stem, number, unit = (F.regexp_extract("name", STRENGTH, i) for i in (1, 2, 3))
    kinds = catalogue.select("medication_id", "current_price", F.trim(stem).alias("stem"), F.concat(F.translate(number, ",", "."), unit).alias("strength"))
    kinds = kinds.filter("stem != '' AND strength != ''")
    best = kinds.groupBy("stem", "strength").agg(F.min(F.struct("current_price", "medication_id")).alias("best"))
    dearer = kinds.join(best, ["stem", "strength"]).filter(F.col("best.current_price") < F.col("current_price"))
    lines = _lines(wh).groupBy("medication_id").agg(F.count(F.lit(1)).alias("lines"))
    return lines.join(dearer, "medication_id").select(
        "medication_id", F.col("best.medication_id").alias("substitute_id"), "lines",
        (F.col("lines") * F.col("current_price")).alias("spend"),
        (F.col("lines") * (F.col("current_price") - F.col("best.current_price"))).alias("saving"))


FINANCE = (
    top_medications_by_spend, medication_price_drift, unpaid_prescriptions,
    over_refunded_prescriptions, payment_delay_bands, prescription_cost_summary,
    specialty_cost_recovery, top_patients_by_spend, price_outlier_lines,
    medication_substitution_savings,
)
