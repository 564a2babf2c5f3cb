"""Session helpers and the shared warehouse handle."""

import os

from clinicflow.session import RECOMMENDED_CONF, checkpoint_dir
from clinicflow.warehouse import Warehouse


def test_open_sees_rows_added_since_the_last_call(spark, scratch_dir):
    path = f"{scratch_dir}/specialty.parquet"
    rows = spark.range(5).selectExpr("id as specialty_id", "'x' as specialty")
    for expected in (5, 10):
        rows.write.mode("append").parquet(path)
        assert Warehouse.open(spark, scratch_dir).specialty.count() == expected


def test_checkpoint_folder_comes_from_the_session(spark):
    path = checkpoint_dir(spark)
    assert path and path == checkpoint_dir(spark)


def test_recommended_settings_keep_ansi_and_adaptive_execution():
    assert RECOMMENDED_CONF["spark.sql.ansi.enabled"] == "true"
    assert RECOMMENDED_CONF["spark.sql.adaptive.enabled"] == "true"
    assert RECOMMENDED_CONF["spark.ui.enabled"] == "false"
