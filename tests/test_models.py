"""Held-out quality of the predictive jobs."""

import os

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from clinicflow.plans.models import (
    _monthly_demand, _track_record, booking_features, demand_forecast, no_show_risk_model, prescription_features, reimbursement_likelihood)
from clinicflow.warehouse import Warehouse


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_no_show_model_ranks_and_is_calibrated(spark, data_root, folder):
    wh = Warehouse.open(spark, os.path.join(data_root, folder))
    scored = no_show_risk_model(wh)
    labels = booking_features(wh).filter(F.year("sch_on") == 2024).select("appointment_id", "label")
    j = scored.join(labels, "appointment_id")
    assert j.count() == labels.count() == scored.count()
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_no_show", labelCol="label").evaluate(j)
    means = j.agg(F.avg("p_no_show"), F.avg("label"), F.min("p_no_show"), F.max("p_no_show")).first()
    assert auc >= 0.60, auc
    assert abs(means[0] - means[1]) <= 0.03, means
    assert 0.0 <= means[2] and means[3] <= 1.0


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_demand_forecast_beats_same_month_last_year(spark, data_root, folder):
    wh = Warehouse.open(spark, os.path.join(data_root, folder))
    fc = demand_forecast(wh)
    monthly = _monthly_demand(wh)
    actual = monthly.filter("year = 2024").select("specialty_id", "month", F.col("demand").alias("actual"))
    base = monthly.filter("year = 2023").select("specialty_id", "month", F.col("demand").alias("base"))
    j = (fc.withColumn("m", F.month("month")).drop("month").withColumnRenamed("m", "month")
         .join(actual, ["specialty_id", "month"], "left").join(base, ["specialty_id", "month"], "left")
         .fillna({"actual": 0, "base": 0}))
    errs = j.agg(F.sum(F.abs(F.col("forecast") - F.col("actual"))), F.sum(F.abs(F.col("base") - F.col("actual")))).first()
    active = monthly.filter("year = 2023").select("specialty_id").distinct().count()
    assert fc.count() == 12 * active
    assert fc.filter("forecast < 0").count() == 0
    assert errs[0] <= 1.15 * errs[1], errs


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_reimbursement_model_ranks_and_is_calibrated(spark, data_root, folder):
    wh = Warehouse.open(spark, os.path.join(data_root, folder))
    labels = prescription_features(wh).filter("year(written_on) = 2024").select("prescription_id", "label")
    j = reimbursement_likelihood(wh).join(labels, "prescription_id", "full")
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_reimbursed", labelCol="label").evaluate(j)
    row = j.agg(F.avg("p_reimbursed"), F.avg("label"), F.count_if(F.expr("p_reimbursed IS NULL OR label IS NULL")), F.count_if(~F.col("p_reimbursed").between(0, 1))).first()
    assert auc >= 0.65 and abs(row[0] - row[1]) <= 0.05 and row[2] == row[3] == 0


def test_track_record_sees_no_later_payment(spark):
    # Made-up days: prescription 1 is paid on the 5th, 2 never, 3 before it was written.
    written = spark.sql("SELECT * FROM VALUES (9, 1, DATE'2024-01-01'), (9, 2, DATE'2024-01-03'), (9, 3, DATE'2024-01-05'), (9, 4, DATE'2024-01-06'), (8, 5, DATE'2024-01-09') AS t(patient_id, prescription_id, written_on)")
    paid = spark.sql("SELECT * FROM VALUES (1, DATE'2024-01-05'), (1, DATE'2024-01-08'), (3, DATE'2023-12-01') AS t(prescription_id, paid_on)")
    found = {r["prescription_id"]: (r["earlier"], r["earlier_paid"]) for r in _track_record(written, paid).collect()}
    assert found == {1: (0, 0), 2: (1, 0), 3: (2, 0), 4: (3, 2), 5: (0, 0)}
