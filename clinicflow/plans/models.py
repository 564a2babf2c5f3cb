"""Predictive jobs: no-show risk at booking time, reimbursement of prescriptions and monthly demand forecasts.

All learn only from information available before the period they score:
the risk model from bookings scheduled before the cut-off date, using fields
known when the booking is made; the forecast from months before the forecast
year.  Training and scoring run as distributed Spark jobs (Spark ML for the
classifier, aggregations for the forecast).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinicflow.functions.dates import valid_dates
from clinicflow.functions.status import status_word
from clinicflow.functions.times import with_zoned_time
from clinicflow.operators.grid import densify
from clinicflow.operators.hot_keys import left_join_hot
from clinicflow.schema import PLACEHOLDER_PATIENT
from clinicflow.warehouse import Warehouse, query

CATEGORICAL = ("specialty", "facility", "weekday", "month", "hour", "insured_flag", "age_band")
NUMERIC = ("wait_days", "wait_log", "placeholder", "registrations", "unknown_request")


def booking_features(wh: Warehouse) -> DataFrame:
    """Labelled current bookings (attended 0, no-show 1) with fields known at booking time."""
    a = wh.current_appointments(["appointment_id", "patient_id", "doctor_specialty_id", "facility_id",
                                 "requested_date_id", "scheduled_date_id", "scheduled_time", "status"])
    word = status_word("status")
    a = a.filter(word.isin("atendido", "ausente")).withColumn(
        "label", (word == "ausente").cast("double"))
    dates = valid_dates(wh.dim("calendar_day"))
    a = a.join(dates.select(F.col("date_id").alias("scheduled_date_id"), F.col("date").alias("sch_on")),
               "scheduled_date_id")
    a = a.join(dates.select(F.col("date_id").alias("requested_date_id"), F.col("date").alias("req_on")),
               "requested_date_id", "left")
    ds = wh.dim("doctor_specialty").select("doctor_specialty_id", "specialty_id")
    a = a.join(ds, "doctor_specialty_id", "left")
    reg = wh.patient.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("registrations"),
        F.when(F.min(F.col("insured").cast("int")) == F.max(F.col("insured").cast("int")),
               F.min(F.col("insured").cast("int"))).alias("insured_agreed"),
        F.min("birth_date_id").alias("birth_date_id"))
    born = dates.select(F.col("date_id").alias("birth_date_id"), F.col("date").alias("born_on"))
    reg = reg.join(born, "birth_date_id", "left").drop("birth_date_id")
    a = with_zoned_time(left_join_hot(a, reg, "patient_id"), "scheduled_time", "_time")
    wait = F.datediff("sch_on", "req_on")
    age = F.floor(F.datediff("sch_on", "born_on") / F.lit(365.25))
    return a.select(
        "appointment_id", "label", "sch_on",
        F.coalesce(F.col("specialty_id").cast("string"), F.lit("none")).alias("specialty"),
        F.coalesce(F.col("facility_id").cast("string"), F.lit("none")).alias("facility"),
        F.dayofweek("sch_on").cast("string").alias("weekday"),
        F.month("sch_on").cast("string").alias("month"),
        F.coalesce(F.col("_time.hour").cast("string"), F.lit("none")).alias("hour"),
        F.coalesce(F.col("insured_agreed").cast("string"), F.lit("none")).alias("insured_flag"),
        F.coalesce(F.least(F.floor(age / 10), F.lit(9)).cast("string"), F.lit("none")).alias("age_band"),
        F.coalesce(F.greatest(wait, F.lit(0)), F.lit(0)).cast("double").alias("wait_days"),
        F.log1p(F.coalesce(F.greatest(wait, F.lit(0)), F.lit(0))).alias("wait_log"),
        (F.col("patient_id") == PLACEHOLDER_PATIENT).cast("double").alias("placeholder"),
        F.coalesce(F.col("registrations"), F.lit(0)).cast("double").alias("registrations"),
        wait.isNull().cast("double").alias("unknown_request"),
    ).fillna({"placeholder": 0.0})


@query
def no_show_risk_model(wh: Warehouse, cutoff: dt.date = dt.date(2024, 1, 1),
                       score_year: int = 2024) -> DataFrame:
    """Probability of a no-show for each booking scheduled in ``score_year``.

    A regularised logistic regression on one-hot booking attributes (specialty,
    facility, weekday, month, hour, insured flag, age band) and the waiting
    time, trained on bookings scheduled before ``cutoff``.
    """
    # The features feed several passes (indexing, every optimiser iteration,
    # scoring); a reliable checkpoint in the shared folder computes them once
    # and cuts the lineage.
    feats = booking_features(wh).checkpoint()
    train = feats.filter(F.col("sch_on") < F.lit(cutoff))
    score = feats.filter(F.year("sch_on") == score_year)
    scored = _fit_and_score(train, score, CATEGORICAL, NUMERIC)
    return scored.select("appointment_id",
                         vector_to_array("probability")[1].alias("p_no_show"))


def _fit_and_score(train: DataFrame, score: DataFrame, categorical: Sequence[str], numeric: Sequence[str]) -> DataFrame:
    """``score`` with the probabilities of a regularised logistic regression learned from ``train``."""
    indexer = StringIndexer(inputCols=list(categorical), outputCols=[f"{c}_ix" for c in categorical],
                            handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in categorical],
                            outputCols=[f"{c}_oh" for c in categorical], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_oh" for c in categorical] + list(numeric),
                                outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=25, regParam=0.001,
                            elasticNetParam=0.0)
    return Pipeline(stages=[indexer, encoder, assembler, lr]).fit(train).transform(score)


RX_CATEGORICAL = ("specialty", "facility", "month", "insured_flag")
RX_NUMERIC = ("lines", "cost_log", "identified", "earlier_log", "earlier_paid_share")


def _track_record(written: DataFrame, paid: DataFrame) -> DataFrame:
    """``written`` with the patient's prescriptions of earlier days, and how many of them a payment had reached by then.

    A payment adds to the record on its own day, so what is paid later never shows in an earlier row.
    """
    first = paid.groupBy("prescription_id").agg(F.min("paid_on").alias("paid_on"))
    events = written.select("patient_id", "prescription_id", "written_on").join(first, "prescription_id", "left")
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    entry = F.struct(F.col("written_on").alias("day"), one.alias("earlier"), none.alias("earlier_paid"))
    settled = F.struct(F.greatest("written_on", "paid_on").alias("day"), none.alias("earlier"), one.alias("earlier_paid"))
    daily = events.select("patient_id", F.inline(F.when(F.col("paid_on").isNull(), F.array(entry)).otherwise(F.array(entry, settled)))).groupBy(
        "patient_id", "day").agg(F.sum("earlier").alias("earlier"), F.sum("earlier_paid").alias("earlier_paid"))
    before = Window.partitionBy("patient_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    known = daily.select("patient_id", F.col("day").alias("written_on"), *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(c) for c in ("earlier", "earlier_paid")])
    return written.join(known, ["patient_id", "written_on"], "left")


def prescription_features(wh: Warehouse) -> DataFrame:
    """Prescriptions with lines and a valid date: whether any payment reimburses them, and what was known when they were written.

    A prescription takes patient, specialty and facility from the first booking that carries it.
    """
    dates = valid_dates(wh.dim("calendar_day"))
    lines = wh.prescription_line.distinct().groupBy("prescription_id").agg(
        F.count(F.lit(1)).cast("double").alias("lines"), F.log1p(F.greatest(F.coalesce(F.sum("price"), F.lit(0)), F.lit(0))).alias("cost_log"))
    carrier = wh.current_appointments(["appointment_id", "prescription_id", "patient_id", "doctor_specialty_id", "facility_id"])
    carrier = carrier.filter("prescription_id IS NOT NULL").groupBy("prescription_id").agg(
        F.min(F.struct("appointment_id", "patient_id", "doctor_specialty_id", "facility_id")).alias("_by")).select("prescription_id", "_by.*")
    rx = (wh.prescription.join(dates.toDF("prescribed_date_id", "written_on"), "prescribed_date_id")
          .join(lines, "prescription_id").join(carrier, "prescription_id", "left")
          .join(wh.dim("doctor_specialty").select("doctor_specialty_id", "specialty_id"), "doctor_specialty_id", "left"))
    payments = wh.payment.filter("prescription_id IS NOT NULL")
    rx = rx.join(payments.select("prescription_id", F.lit(1.0).alias("label")).distinct(), "prescription_id", "left")

    # The placeholder patient has no record of their own, and would put a tenth of all rows into one task.
    is_known = F.coalesce(F.col("patient_id") != PLACEHOLDER_PATIENT, F.lit(False))
    insured = F.col("insured").cast("int")
    registered = wh.patient.groupBy("patient_id").agg(F.when(F.min(insured) == F.max(insured), F.min(insured)).alias("insured"))
    paid = payments.join(dates.toDF("paid_date_id", "paid_on"), "paid_date_id").select("prescription_id", "paid_on")
    known = _track_record(rx.filter(is_known), paid).join(registered, "patient_id", "left")
    both = known.unionByName(rx.filter(~is_known), allowMissingColumns=True)

    def name(c: str) -> Column:
        return F.coalesce(F.col(c).cast("string"), F.lit("none"))

    earlier, earlier_paid = (F.coalesce(c, F.lit(0)) for c in ("earlier", "earlier_paid"))
    return both.select(
        "prescription_id", "written_on", F.coalesce("label", F.lit(0.0)).alias("label"), "lines", "cost_log",
        name("specialty_id").alias("specialty"), name("facility_id").alias("facility"), name("insured").alias("insured_flag"),
        F.month("written_on").cast("string").alias("month"), is_known.cast("double").alias("identified"),
        F.log1p(earlier).alias("earlier_log"), ((earlier_paid + 1) / (earlier + 2)).alias("earlier_paid_share"))


@query
def reimbursement_likelihood(wh: Warehouse, score_year: int = 2024) -> DataFrame:
    """Probability that each prescription of ``score_year`` gets reimbursed, from what was known when it was written.

    Learned from all earlier prescriptions.  The patient's record counts only payments that had
    arrived before the prescription's day.
    """
    rows = prescription_features(wh).checkpoint()
    train, score = rows.filter(F.year("written_on") < score_year), rows.filter(F.year("written_on") == score_year)
    scored = _fit_and_score(train, score, RX_CATEGORICAL, RX_NUMERIC)
    return scored.select("prescription_id", vector_to_array("probability")[1].alias("p_reimbursed"))


def _monthly_demand(wh: Warehouse) -> DataFrame:
    a = wh.current_appointments(["appointment_id", "doctor_specialty_id", "scheduled_date_id"])
    ds = wh.dim("doctor_specialty").filter(F.col("specialty_id").isNotNull()).select(
        "doctor_specialty_id", "specialty_id")
    dates = valid_dates(wh.dim("calendar_day")).withColumnRenamed("date_id", "scheduled_date_id")
    return (a.join(ds, "doctor_specialty_id").join(dates, "scheduled_date_id")
            .groupBy("specialty_id", F.year("date").alias("year"), F.month("date").alias("month"))
            .agg(F.count(F.lit(1)).alias("demand")))


@query
def demand_forecast(wh: Warehouse, year: int = 2024, decay: float = 0.7) -> DataFrame:
    """Forecast each month of ``year`` per specialty from the same month of earlier years.

    The forecast is a mean of the same calendar month over all earlier years, each weighing
    ``decay`` times as much as the next and first scaled to the forecast year by the yearly
    growth of total demand: the median ratio of one year to the year before.  Averaging
    several years damps the noise of a single month; the growth term removes
    the trend bias of a plain same-month-last-year forecast.
    """
    hist = _monthly_demand(wh).filter(F.col("year") < year)
    yearly = hist.groupBy("year").agg(F.sum("demand").alias("total"))
    before = yearly.select((F.col("year") + 1).alias("year"), F.col("total").alias("_before"))
    growth = yearly.join(before, "year").agg(
        F.coalesce(F.median(F.col("total") / F.col("_before")), F.lit(1.0)).alias("g"))
    active = (hist.filter(F.col("year") == year - 1).select("specialty_id").distinct())
    months = wh.spark.range(1, 13).select(F.col("id").cast("int").alias("month"))
    years = yearly.select("year")
    grid = densify(hist.select("specialty_id", "year", "month", "demand"),
                   [active, years, months], ["specialty_id", "year", "month"], {"demand": 0})
    weight = F.pow(F.lit(decay), F.lit(year) - F.col("year"))
    scaled = grid.crossJoin(F.broadcast(growth)).withColumn(
        "adj", F.col("demand") * F.pow(F.col("g"), F.lit(year) - F.col("year")))
    return (scaled.groupBy("specialty_id", "month")
            .agg((F.sum(F.col("adj") * weight) / F.sum(weight)).alias("forecast"))
            .select("specialty_id", F.make_date(F.lit(year), F.col("month"), F.lit(1)).alias("month"),
                    F.greatest(F.col("forecast"), F.lit(0.0)).alias("forecast")))


MODELS = (no_show_risk_model, demand_forecast, reimbursement_likelihood)
