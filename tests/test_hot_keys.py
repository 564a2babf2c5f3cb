"""Queries keyed by patient or facility stay exact when one key holds a third of the feed."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from clinicflow.plans import check_sql
from clinicflow.plans.catalog import QUERIES
from clinicflow.schema import TABLES
from clinicflow.sources.tables import load_table
from tests.oracle import assert_same_rows, duckdb_connection, rows_of_duckdb, rows_of_spark

HOT = [
    "no_shows_by_coverage", "insured_appointments", "insured_patient_spend", "facility_attendance",
    "patient_no_show_history", "care_episodes", "age_band_demand", "cross_locality_care",
    "appointments_per_patient_histogram", "rolling_no_show_rate", "doctor_workload",
    "cancellation_rate_by_facility", "punctuality_by_facility", "top_patients_by_spend",
    "cohort_return_rate", "facility_specialty_mix",
]


@pytest.fixture(scope="module")
def skewed_root(spark, data_root):
    src = os.path.join(data_root, "odd")
    root = tempfile.mkdtemp(prefix="clinicflow-skewed-")
    for t in TABLES:
        df = load_table(spark, src, t)
        if t == "appointment":
            # A third of the bookings moved onto one patient and one facility.
            hot = F.pmod(F.xxhash64("appointment_id"), F.lit(3)) == 0
            df = (df.withColumn("patient_id", F.when(hot, F.lit(4242)).otherwise(F.col("patient_id")))
                  .withColumn("facility_id", F.when(hot, F.lit(1)).otherwise(F.col("facility_id"))))
        df.write.parquet(os.path.join(root, f"{t}.parquet"))
    return root


@pytest.mark.parametrize("name", HOT)
def test_hot_key_results_match_sql(spark, skewed_root, name):
    con = duckdb_connection(skewed_root)
    assert_same_rows(rows_of_spark(QUERIES[name](spark, skewed_root)), rows_of_duckdb(con, check_sql(name)))
