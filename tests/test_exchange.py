"""Booking files taken in whole or not at all, and the extract without identities."""

import hmac
import os

import pytest
from pyspark.sql import functions as F

from clinicflow.functions.dates import utc_day
from clinicflow.plans import check_sql
from clinicflow.plans.exchange import deidentified_extract, facility_file_intake
from clinicflow.sources.live import read_live
from clinicflow.warehouse import Warehouse
from tests.oracle import assert_same_rows, duckdb_connection, rows_of_duckdb, rows_of_spark


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stored_bookings_are_those_of_accepted_files(spark, data_root, scratch_dir, folder):
    wh = Warehouse.open(spark, os.path.join(data_root, folder))
    target = os.path.join(scratch_dir, "bookings")
    files = facility_file_intake(wh, target)
    accepted = {(r["facility_id"], r["day"]) for r in files.filter("accepted").collect()}
    assert accepted and files.filter("NOT accepted").count()
    feed = wh.appointment.withColumn("day", utc_day("recorded_at")).collect()
    expected = [tuple(r)[:-1] for r in feed if (r["facility_id"], r["day"]) in accepted]
    stored = read_live(spark, target)
    assert sorted(map(tuple, stored.collect()), key=str) == sorted(expected, key=str)

    # The same files again hold keys that are stored by now, and are refused.
    again = facility_file_intake(wh, target)
    assert again.filter("accepted").count() == 0 and read_live(spark, target).count() == len(expected)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_extract_has_the_right_rows_under_pseudonyms(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    secret = b"made up for this test"
    expected = [(hmac.digest(secret, str(r[0]).encode(), "sha256").hex(), *r[1:])
                for r in rows_of_duckdb(duckdb_connection(root), check_sql("deidentified_rows"))]
    extract = deidentified_extract(spark, root, secret)
    assert_same_rows(rows_of_spark(extract), expected)
    groups = extract.groupBy("birth_decade", "locality_id").agg(F.count_distinct("person").alias("n"))
    assert groups.filter("n < 5").count() == 0


def test_extract_draws_a_new_secret_each_time(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    first, second = (deidentified_extract(spark, root) for _ in range(2))
    assert first.count() == second.count() > 0
    assert first.join(second, "person", "left_semi").count() == 0
