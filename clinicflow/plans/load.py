"""Load jobs: declared-schema scans, type checks, time parsing, the checked
warehouse build, the current-state merge and the denormalised extracts.

The relational schema the data comes from enforced types, keys and links on
every write.  A Parquet lake enforces none of them, so each rule runs here as
a batch job over whole tables, and the jobs that keep state (the current
booking table, the clean warehouse) write it to shared storage.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.functions.dates import lenient_date
from clinicflow.functions.status import status_class
from clinicflow.functions.times import is_valid_time, with_zoned_time
from clinicflow.operators.hot_keys import left_join_hot
from clinicflow.operators.merge import read_latest, upsert_latest
from clinicflow.operators.versions import latest_versions
from clinicflow.schema import LINKS, TABLES
from clinicflow.sources.storage import scratch_path, write_partitions
from clinicflow.sources.tables import table_path
from clinicflow.warehouse import BROADCAST_ROW_LIMIT, Warehouse, query

# Columns holding zoned time-of-day text, per table.
TIME_COLUMNS: dict[str, tuple[str, ...]] = {"appointment": ("scheduled_time", "attended_time")}


@query
def appointment_feed(wh: Warehouse) -> DataFrame:
    """The raw appointment feed under its declared schema, every row and version as stored."""
    return wh.appointment


def conform_types(df: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """Split rows into those that fit the declared types and those that do not.

    A column stored under another type is converted with ``try_cast``; a row
    is rejected when a non-NULL value does not convert.  Zoned time text must
    parse as a time.  Both outputs carry ``valid`` and ``bad_column`` (the first
    failing column in declared order).
    """
    flagged = flag_types(df, table)
    return flagged.filter(F.col("valid")), flagged.filter(~F.col("valid"))


def flag_types(df: DataFrame, table: str) -> DataFrame:
    """Every row, converted where possible, with ``valid`` and ``bad_column``."""
    spec = TABLES[table]
    times = TIME_COLUMNS.get(table, ())
    out: list[Column] = []
    bad: list[tuple[str, Column]] = []
    for name, dtype in spec.columns:
        src = F.col(name)
        if name in times:
            bad.append((name, src.isNotNull() & ~F.coalesce(is_valid_time(src), F.lit(False))))
            out.append(src)
        elif df.schema[name].dataType != dtype:
            converted = src.try_cast(dtype)
            bad.append((name, src.isNotNull() & converted.isNull()))
            out.append(converted.alias(name))
        else:
            out.append(src)
    first_bad = F.lit(None).cast("string")
    for name, cond in reversed(bad):
        first_bad = F.when(cond, F.lit(name)).otherwise(first_bad)
    return df.select(*out, first_bad.alias("bad_column")).withColumn(
        "valid", F.col("bad_column").isNull())


@query
def conform_appointments(wh: Warehouse, valid_path: str | None = None,
                         rejected_path: str | None = None) -> DataFrame:
    """Each appointment row with whether its types fit and, if not, the first bad column.

    The fitting and the rejected rows are written to folders of their own (below the shared
    checkpoint folder unless given), and the result is read from there.
    """
    base = scratch_path(wh.spark, "conformed")
    valid_path, rejected_path = valid_path or f"{base}/valid", rejected_path or f"{base}/rejected"
    write_conformed(wh, "appointment", valid_path, rejected_path)
    fitting = wh.spark.read.parquet(valid_path).select(
        "appointment_id", "recorded_at", F.lit(True).alias("valid"), F.lit(None).cast("string").alias("bad_column"))
    return fitting.unionByName(wh.spark.read.parquet(rejected_path).select(
        "appointment_id", "recorded_at", F.lit(False).alias("valid"), "bad_column"))


def write_conformed(wh: Warehouse, table: str, valid_path: str, rejected_path: str) -> None:
    """Write the rows of ``table`` that fit and those that do not to separate folders."""
    flagged = flag_types(wh.table(table), table)
    staged = flagged.withColumn("_ok", F.col("valid"))
    staged.filter("_ok").drop("_ok", "valid", "bad_column").write.mode("overwrite").parquet(valid_path)
    staged.filter(~F.col("_ok")).drop("_ok").write.mode("overwrite").parquet(rejected_path)


def normalize_times(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace zoned time text columns by ``struct(micros_of_day, utc_offset_seconds)``.

    Invalid text becomes a struct of NULLs; NULL stays NULL.
    """
    out = df
    for c in columns:
        out = with_zoned_time(out, c, "_parsed")
        out = out.withColumn(c, F.when(F.col(c).isNotNull(), F.struct(
            F.col("_parsed.micros_of_day").alias("micros_of_day"),
            F.col("_parsed.utc_offset_seconds").alias("utc_offset_seconds")))).drop("_parsed")
    return out


@query
def time_text_profile(wh: Warehouse) -> DataFrame:
    """Every distinct raw time text of the feed, parsed: validity, micros of day and UTC offset."""
    a = wh.appointment
    texts = (a.select(F.col("scheduled_time").alias("raw")).distinct()
             .unionByName(a.select(F.col("attended_time").alias("raw")).distinct())
             .filter(F.col("raw").isNotNull()).distinct())
    return with_zoned_time(texts, "raw", "t").select(
        "raw", F.col("t.valid").alias("valid"), F.col("t.micros_of_day").alias("micros_of_day"),
        F.col("t.utc_offset_seconds").alias("utc_offset_seconds"))


# Tables grouped so that every parent lies in an earlier group than its children.
LOAD_WAVES = (
    ("locality", "calendar_day", "specialty", "cancellation_reason", "medication"),
    ("facility", "doctor_specialty", "patient", "prescription"),
    ("prescription_line", "payment", "appointment"),
)
LOAD_ORDER = tuple(t for wave in LOAD_WAVES for t in wave)


FAULT = "quarantine_reason"


def _few(keys: DataFrame, stored: list[DataFrame]) -> DataFrame:
    """``keys``, found once and added to ``stored``; broadcast unless there are very many."""
    stored.append(keys.persist(StorageLevel.DISK_ONLY))
    return F.broadcast(keys) if keys.count() <= BROADCAST_ROW_LIMIT else keys


def _without_parent(rows: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    """The distinct values of ``column`` that are not among ``parents``."""
    return rows.select(column).filter(F.col(column).isNotNull()).distinct().join(parents.toDF(column), column, "left_anti")


def _collapsed(rows: DataFrame, key: str, stored: list[DataFrame]) -> DataFrame:
    """Distinct rows, with ``_clash`` true where several have the same ``key``.

    Only rows whose key occurs more than once are compared; the others stay where they are.
    """
    count = F.count(F.lit(1)).alias("_n")
    repeated = _few(rows.groupBy(F.col(key).alias("_key")).agg(count).filter("_n > 1").select("_key"), stored)
    same = F.col(key).eqNullSafe(F.col("_key"))
    again = rows.join(repeated, same, "left_semi").dropDuplicates()
    clashing = again.groupBy(key).agg(count).filter("_n > 1").select(key, F.lit(True).alias("_clash"))
    return rows.join(repeated, same, "left_anti").withColumn("_clash", F.lit(None).cast("boolean")).unionByName(again.join(clashing, key, "left"))


def _tagged(wh: Warehouse, table: str, target: str, written: dict[str, int], stored: list[DataFrame]) -> DataFrame:
    """Every row that survives collapsing, with ``quarantine_reason`` NULL (clean) or why it is held back.

    Whole rows are not moved to look up their parents: small parent tables are broadcast, and of large
    ones the few values that miss there.
    """
    spec = TABLES[table]
    key = spec.key
    rows = wh.table(table)
    bad = F.lit(False)
    for c in TIME_COLUMNS.get(table, ()):
        bad = bad | (F.col(c).isNotNull() & ~F.coalesce(is_valid_time(c), F.lit(False)))
    # Rows with unparseable values are held back one by one, before collapsing.
    held = rows.filter(bad).withColumn(FAULT, F.lit("bad_value"))
    rows = rows.filter(~bad)
    if table == "appointment":
        # Rows tied on (id, recorded_at) are identical, so keeping the latest
        # version per id also collapses repeats and leaves no key on two rows.
        rows = latest_versions(rows, key, "recorded_at", spec.column_names)
        reason = F.when(F.lit(False), F.lit("key_conflict"))
    else:
        rows = _collapsed(rows, key, stored)
        reason = F.when(F.col("_clash"), F.lit("key_conflict"))
    links = [lk for lk in LINKS if lk.child_table == table and lk.declared]
    for i, lk in enumerate(links):
        flag, column = f"_link{i}", lk.child_column
        parents = wh.spark.read.parquet(table_path(target, lk.parent_table)).select(lk.parent_column)
        small = not TABLES[lk.parent_table].fact and written[lk.parent_table] <= BROADCAST_ROW_LIMIT
        known = F.broadcast(parents.toDF(column)) if small else _few(_without_parent(wh.table(table), column, parents), stored)
        rows = rows.join(known.withColumn(flag, F.lit(True)), column, "left")
        orphan = F.col(flag).isNull() if small else F.col(flag).isNotNull()
        reason = reason.when(F.col(column).isNotNull() & orphan, F.lit("orphan"))
    rows = rows.withColumn(FAULT, reason).select(*spec.column_names, FAULT)
    return held.unionByName(rows)


def load_warehouse(wh: Warehouse, target: str) -> DataFrame:
    """Validate every table and write the clean warehouse, quarantine and warnings to ``target``.

    Per table, in parent-first order: appointments with unparseable time text
    are quarantined as ``bad_value``; exact repeats collapse; only the latest
    version of each appointment stays (older ones count as collapsed); every
    row of a key still on several rows is quarantined as ``key_conflict``; rows
    whose non-NULL foreign key has no kept parent are quarantined as
    ``orphan``.  Appointment times are stored as micros of day and offset.
    Unknown scheduled or attended dates are listed as warnings, not removed.
    Rerunning replaces the previous output.  Returns one summary row per table.
    ``Warehouse.open(spark, target)`` opens the clean tables, for the reports too.

    Each table's rows are tagged once and kept on the executors' disks until the
    clean table and the quarantine are written.
    """
    spark = wh.spark
    results: dict[str, tuple] = {}
    written: dict[str, int] = {}

    def one(table: str) -> tuple:
        held_back = f"{target}/_quarantine/{table}"
        stored: list[DataFrame] = []
        try:
            tagged = _tagged(wh, table, target, written, stored).persist(StorageLevel.DISK_ONLY)
            stored.append(tagged)
            clean = normalize_times(tagged.filter(F.col(FAULT).isNull()).drop(FAULT),
                                    TIME_COLUMNS.get(table, ()))
            clean.write.mode("overwrite").parquet(table_path(target, table))
            (tagged.filter(F.col(FAULT).isNotNull()).withColumn("table", F.lit(table))
             .write.mode("overwrite").parquet(held_back))
        finally:
            for df in stored:
                df.unpersist()
        read, ok = wh.rows(table), spark.read.parquet(table_path(target, table)).count()
        held = spark.read.parquet(held_back).count()
        return table, read, ok, read - ok - held, held

    # Tables of one wave only depend on earlier waves, so their jobs run side by side.
    with ThreadPoolExecutor(max_workers=4) as pool:
        for wave in LOAD_WAVES:
            for row in pool.map(one, wave):
                results[row[0]] = row
                written[row[0]] = row[2]
    summary = [results[t] for t in LOAD_ORDER]
    _write_date_warnings(spark, target)
    return spark.createDataFrame(
        summary, "table string, rows_read bigint, rows_written bigint, rows_collapsed bigint, "
                 "rows_quarantined bigint")


def _write_date_warnings(spark: SparkSession, target: str) -> None:
    appts = spark.read.parquet(table_path(target, "appointment"))
    days = spark.read.parquet(table_path(target, "calendar_day")).select("date_id")
    frames, stored = [], []
    for c in ("scheduled_date_id", "attended_date_id"):
        unknown = _few(_without_parent(appts, c, days), stored)
        frames.append(appts.join(unknown, c, "left_semi").select("appointment_id", F.lit(c).alias("column"), F.col(c).alias("value")))
    frames[0].unionByName(frames[1]).write.mode("overwrite").parquet(f"{target}/_warnings/unknown_dates")
    for df in stored:
        df.unpersist()


@query
def warehouse_load(wh: Warehouse, target: str | None = None) -> DataFrame:
    """Build the clean warehouse (below the shared checkpoint folder unless ``target`` is given)."""
    return load_warehouse(wh, target or scratch_path(wh.spark, "warehouse"))


APPOINTMENT_COLUMNS = tuple(TABLES["appointment"].column_names)


@query
def appointment_current_state(wh: Warehouse, state_path: str | None = None,
                              buckets: int = 64) -> DataFrame:
    """Merge the feed into the stored current-state table and return that table.

    The table keeps the latest recorded version of each booking; merging the
    same rows again changes nothing, and an older version never replaces a
    newer one (see :func:`clinicflow.operators.merge.upsert_latest`).
    """
    path = state_path or scratch_path(wh.spark, "appointment_current")
    upsert_latest(wh.appointment, path, "appointment_id", "recorded_at",
                  buckets=buckets, columns=APPOINTMENT_COLUMNS)
    return read_latest(wh.spark, path, APPOINTMENT_COLUMNS)


def _single_flag(col: str) -> Column:
    return F.when((F.min(col) == F.max(col)) & (F.count(col) == F.count(F.lit(1))), F.min(col))


@query
def appointment_enriched(wh: Warehouse, path: str | None = None) -> DataFrame:
    """Current appointments with dates, specialty, doctor, facility, reason and insured flag resolved.

    The result is written to ``path`` (a new folder below the shared checkpoint folder unless
    given) partitioned by scheduled year and month, replacing only the partitions it holds, and
    is read from there.
    """
    a = wh.current_appointments(["appointment_id", "patient_id", "doctor_specialty_id", "facility_id",
                                 "scheduled_date_id", "reason_id", "prescription_id", "status"])
    cal = wh.dim("calendar_day").select(
        F.col("date_id").alias("scheduled_date_id"),
        lenient_date(F.col("year"), F.col("month"), F.col("day")).alias("scheduled_on"),
        F.col("year").alias("scheduled_year"), F.col("month").alias("scheduled_month"))
    ds = wh.dim("doctor_specialty")
    sp = wh.dim("specialty")
    fac = wh.dim("facility").select("facility_id", "facility")
    rsn = wh.dim("cancellation_reason")
    insured = wh.patient.groupBy("patient_id").agg(_single_flag("insured").alias("insured"))
    j = (a.join(cal, "scheduled_date_id", "left").join(ds, "doctor_specialty_id", "left")
         .join(sp, "specialty_id", "left").join(fac, "facility_id", "left")
         .join(rsn, "reason_id", "left"))
    j = left_join_hot(j, insured, "patient_id")
    out = j.select(
        "appointment_id", "patient_id", "status", status_class("status").alias("status_class"),
        "scheduled_on", "scheduled_year", "scheduled_month", "specialty_id", "specialty",
        "doctor_id", "facility_id", "facility", "reason", "prescription_id", "insured")
    return _stored(out, path or scratch_path(wh.spark, "appointment_enriched"), ["scheduled_year", "scheduled_month"])


def _stored(df: DataFrame, path: str, partition_by: list[str]) -> DataFrame:
    """Write ``df`` to ``path``, one task for each partition's rows, and read the folder back."""
    write_partitions(df.repartition(*partition_by), path, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


@query
def prescription_line_enriched(wh: Warehouse, path: str | None = None) -> DataFrame:
    """Distinct prescription lines with the prescription's date and the medication resolved.

    The result is written to ``path`` (a new folder below the shared checkpoint folder unless
    given) partitioned by prescription year and month, replacing only the partitions it holds,
    and is read from there.
    """
    cal = wh.dim("calendar_day").select(
        F.col("date_id").alias("prescribed_date_id"),
        lenient_date(F.col("year"), F.col("month"), F.col("day")).alias("prescribed_on"),
        F.col("year").alias("prescribed_year"), F.col("month").alias("prescribed_month"))
    rx = wh.prescription.join(cal, "prescribed_date_id", "left").drop("prescribed_date_id")
    meds = wh.dim("medication")
    j = wh.prescription_line.distinct().join(rx, "prescription_id", "left").join(
        meds, "medication_id", "left")
    out = j.select("line_id", "prescription_id", "medication_id", "price", "prescribed_on",
                   "prescribed_year", "prescribed_month", "medication", "current_price",
                   (F.col("current_price") - F.col("price")).alias("price_gap"))
    return _stored(out, path or scratch_path(wh.spark, "prescription_line_enriched"), ["prescribed_year", "prescribed_month"])


def write_appointment_enriched(wh: Warehouse, path: str) -> None:
    """Write the enriched appointments partitioned by scheduled year and month.

    Only the partitions present in this result are replaced.
    """
    appointment_enriched(wh, path=path)


def write_prescription_line_enriched(wh: Warehouse, path: str) -> None:
    """Write the enriched lines partitioned by prescription year and month (only those replaced)."""
    prescription_line_enriched(wh, path=path)


def refresh_reports(wh: Warehouse, target: str) -> DataFrame:
    """Run the thirteen reports and write each to ``target/<report>``; one summary row per report.

    The two reports whose size grows with the facts are written unsorted.
    """
    from clinicflow.plans.reports import REPORTS

    growing = {"insured_patient_spend", "reimbursement_ledger"}

    def one(report) -> tuple:
        name = report.__name__
        df = report(wh) if name == "insured_appointments" else report(wh, ordered=name not in growing)
        path = f"{target}/{name}"
        df.write.mode("overwrite").parquet(path)
        return name, wh.spark.read.parquet(path).count(), path

    # The reports are independent, so their jobs are submitted side by side.
    with ThreadPoolExecutor(max_workers=4) as pool:
        summary = list(pool.map(one, REPORTS))
    return wh.spark.createDataFrame(summary, "report string, rows bigint, path string")


@query
def report_suite_refresh(wh: Warehouse, target: str | None = None) -> DataFrame:
    """Refresh every report into ``target`` (by default below the shared checkpoint folder)."""
    return refresh_reports(wh, target or scratch_path(wh.spark, "reports"))


LOAD_JOBS = (
    appointment_feed, conform_appointments, time_text_profile, warehouse_load,
    appointment_current_state, appointment_enriched, prescription_line_enriched,
    report_suite_refresh,
)


def build_calendar(spark: SparkSession, first, last) -> DataFrame:
    """The day dimension from ``first`` to ``last`` (dates, inclusive), one row per day.

    ``date_id`` is the day written as the number yyyymmdd; the rows are made
    by ``spark.range`` on the executors, so any span costs one narrow stage.
    """
    days = (last - first).days + 1
    d = F.date_add(F.lit(first), F.col("id").cast("int"))
    return spark.range(0, days).select(
        (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("long").alias("date_id"),
        F.dayofmonth(d).alias("day"), F.month(d).alias("month"), F.year(d).alias("year"))
