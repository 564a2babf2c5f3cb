"""Data-quality audits: keys, links, repeats, NULLs, calendar faults and rule breaks.

The relational schema the warehouse comes from declared keys and links but
the raw feed enforces none of them, so these jobs measure every rule instead.
Multi-table audits are unions of one small aggregate per table or rule; each
fact column is aggregated to one row per distinct value before it meets a
parent table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicflow.functions.dates import is_valid_date, valid_dates
from clinicflow.functions.status import is_class
from clinicflow.functions.text import normalize_name
from clinicflow.schema import DATE_COLUMNS, LINKS, TABLE_NAMES, TABLES
from clinicflow.warehouse import Warehouse, query


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _rule_rows(df: DataFrame, key: str, rules: list[tuple[str, Column]]) -> DataFrame:
    """One row per (key, rule) whose condition holds, via a narrow explode."""
    tags = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules])
    return df.select(key, F.explode(F.filter(tags, lambda t: t.isNotNull())).alias("rule"))


def distinct_with_counts(df: DataFrame) -> DataFrame:
    """Distinct rows (NULL equal to NULL) with ``_copies``, their number of occurrences."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))


def rows_missing_key(df: DataFrame, table: str) -> DataFrame:
    """Rows of ``table`` whose primary key is NULL."""
    return df.filter(F.col(TABLES[table].key).isNull())


def repeated_keys(df: DataFrame, table: str) -> DataFrame:
    """Primary key values of ``table`` on several rows: ``rows`` and distinct ``versions``.

    Rows are first reduced to distinct rows with their copy count, so a key
    with very many identical copies is combined map-side.
    """
    key = TABLES[table].key
    d = distinct_with_counts(df.filter(F.col(key).isNotNull()))
    return (d.groupBy(key).agg(F.sum("_copies").alias("rows"), F.count(F.lit(1)).alias("versions"))
            .filter(F.col("rows") > 1))


@query
def null_key_violations(wh: Warehouse) -> DataFrame:
    """Rows and rows missing their primary key, for each of the twelve tables."""
    return _union([
        wh.table(t).agg(F.count(F.lit(1)).alias("rows"),
                        F.count_if(F.col(TABLES[t].key).isNull()).alias("null_keys"))
        .select(F.lit(t).alias("table"), "rows", "null_keys")
        for t in TABLE_NAMES])


@query
def primary_key_violations(wh: Warehouse) -> DataFrame:
    """Key values on several rows, with how many rows and how many distinct versions.

    ``versions`` = 1 means the rows are pure repeats of one another.
    """
    return _union([
        repeated_keys(wh.table(t), t).select(
            F.lit(t).alias("table"), F.col(TABLES[t].key).alias("key_value"), "rows", "versions")
        for t in TABLE_NAMES])


@query
def foreign_key_violations(wh: Warehouse) -> DataFrame:
    """Non-NULL child key values with no parent row, per link, with the rows carrying them.

    Declared links are errors; the scheduled and attended dates, which the
    schema never declared as links, are warnings.
    """
    frames = []
    for link in LINKS:
        child = (wh.table(link.child_table).select(F.col(link.child_column).alias("value"))
                 .filter(F.col("value").isNotNull())
                 .groupBy("value").agg(F.count(F.lit(1)).alias("rows")))
        parent_df = (wh.dim(link.parent_table) if not TABLES[link.parent_table].fact
                     else wh.table(link.parent_table))
        parent = parent_df.select(F.col(link.parent_column).alias("value"))
        frames.append(
            child.join(parent, "value", "left_anti").select(
                F.lit(link.child_table).alias("child_table"),
                F.lit(link.child_column).alias("child_column"),
                F.col("value").alias("missing_value"), "rows",
                F.lit(link.severity).alias("severity")))
    return _union(frames)


@query
def duplicate_row_audit(wh: Warehouse) -> DataFrame:
    """Rows, distinct rows and fully repeated rows, for each table."""
    frames = []
    for t in TABLE_NAMES:
        d = distinct_with_counts(wh.table(t))
        frames.append(d.agg(F.coalesce(F.sum("_copies"), F.lit(0)).cast("long").alias("rows"),
                            F.count(F.lit(1)).alias("distinct_rows"))
                      .select(F.lit(t).alias("table"), "rows", "distinct_rows",
                              (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows")))
    return _union(frames)


@query
def column_null_profile(wh: Warehouse) -> DataFrame:
    """NULL count and share of every column of every table (blank text is not NULL)."""
    frames = []
    for t in TABLE_NAMES:
        cols = TABLES[t].column_names
        counts = wh.table(t).agg(
            F.count(F.lit(1)).alias("rows"),
            *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        long = counts.unpivot("rows", cols, "column", "nulls")
        frames.append(long.select(
            F.lit(t).alias("table"), "column", "rows", "nulls",
            F.when(F.col("rows") > 0, F.col("nulls") / F.col("rows")).alias("null_share")))
    return _union(frames)


@query
def calendar_validity(wh: Warehouse) -> DataFrame:
    """Calendar rows that are incomplete, impossible or repeat another row's date, with their uses.

    Uses count fact rows referencing the row in any date column.
    """
    cal = wh.dim("calendar_day")
    y, m, d = F.col("year"), F.col("month"), F.col("day")
    complete = y.isNotNull() & m.isNotNull() & d.isNotNull()
    repeated = (cal.filter(complete).groupBy("year", "month", "day")
                .agg(F.count(F.lit(1)).alias("_same")).filter(F.col("_same") > 1))
    # Both helpers are subsets of the calendar, so they are as small as it is.
    small = wh.rows("calendar_day") <= wh.broadcast_row_limit
    hint = F.broadcast if small else (lambda df: df)
    classified = (cal.join(hint(repeated), ["year", "month", "day"], "left")
                  .withColumn("problem",
                              F.when(~complete, F.lit("missing_part"))
                              .when(~is_valid_date(y, m, d), F.lit("impossible"))
                              .when(F.col("_same").isNotNull(), F.lit("repeated_date")))
                  .filter(F.col("problem").isNotNull())
                  .select("date_id", "day", "month", "year", "problem"))
    ids = classified.select("date_id")
    uses = _union([
        wh.table(t).select(F.col(c).alias("date_id")).join(hint(ids), "date_id", "left_semi")
        .groupBy("date_id").agg(F.count(F.lit(1)).alias("uses"))
        for t, c in DATE_COLUMNS]).groupBy("date_id").agg(F.sum("uses").alias("uses"))
    return (classified.join(uses, "date_id", "left")
            .withColumn("uses", F.coalesce("uses", F.lit(0)).cast("long")))


# Dimensions whose names should be unique once spelling noise is ignored.
NAMED_DIMENSIONS = (
    ("specialty", "specialty_id", "specialty"),
    ("facility", "facility_id", "facility"),
    ("locality", "locality_id", "locality"),
    ("medication", "medication_id", "medication"),
    ("cancellation_reason", "reason_id", "reason"),
)


@query
def dimension_name_collisions(wh: Warehouse) -> DataFrame:
    """Ids of one dimension whose names coincide once case, accents, spacing and Unicode form are ignored."""
    frames = []
    for table, key, name in NAMED_DIMENSIONS:
        named = wh.table(table).filter(F.col(name).isNotNull()).select(
            F.col(key).alias("id"), F.col(name).alias("name"),
            normalize_name(F.col(name)).alias("normalized_name"))
        frames.append(
            named.groupBy("normalized_name")
            .agg(F.sort_array(F.collect_set("id")).alias("ids"),
                 F.sort_array(F.collect_set("name")).alias("names"))
            .filter(F.size("ids") >= 2)
            .select(F.lit(table).alias("dimension"), "normalized_name", "ids", "names"))
    return _union(frames)


@query
def doctor_multi_specialty(wh: Warehouse) -> DataFrame:
    """Doctors enrolled in two or more distinct specialties."""
    return (wh.doctor_specialty.filter(F.col("doctor_id").isNotNull())
            .groupBy("doctor_id")
            .agg(F.count_distinct("specialty_id").alias("specialties"),
                 F.sort_array(F.collect_set("specialty_id")).alias("specialty_ids"),
                 F.count(F.lit(1)).alias("enrolments"))
            .filter(F.col("specialties") >= 2)
            .select("doctor_id", "specialties", "specialty_ids", "enrolments"))


PATIENT_DETAILS = ("locality_id", "first_name", "last_name", "birth_date_id", "insured")


@query
def patient_registration_conflicts(wh: Warehouse) -> DataFrame:
    """Documents registered more than once with differing details, naming the details that differ."""
    versions = distinct_with_counts(wh.patient)

    def n_values(c: str) -> Column:
        return F.count_distinct(c) + F.max(F.col(c).isNull().cast("int"))

    per_doc = versions.groupBy("patient_id").agg(
        F.sum("_copies").alias("registrations"), F.count(F.lit(1)).alias("versions"),
        *[n_values(c).alias(f"_n_{c}") for c in PATIENT_DETAILS])
    differing = F.filter(
        F.array(*[F.when(F.col(f"_n_{c}") > 1, F.lit(c)) for c in PATIENT_DETAILS]),
        lambda x: x.isNotNull())
    return (per_doc.filter(F.col("versions") > 1)
            .select("patient_id", "registrations", "versions", differing.alias("differing")))


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))


@query
def late_record_audit(wh: Warehouse) -> DataFrame:
    """Appointment versions recorded more than 30 days after the scheduled day (every copy listed)."""
    dates = valid_dates(wh.dim("calendar_day"), "scheduled_on").withColumnRenamed(
        "date_id", "scheduled_date_id")
    a = wh.appointment.select("appointment_id", "scheduled_date_id", "recorded_at", "status")
    lateness = F.datediff(utc_date("recorded_at"), F.col("scheduled_on"))
    return (a.join(dates, "scheduled_date_id")
            .select("appointment_id", "recorded_at", "scheduled_on",
                    lateness.alias("lateness_days"), "status")
            .filter(F.col("lateness_days") > 30))


@query
def appointment_status_profile(wh: Warehouse) -> DataFrame:
    """Each raw status spelling: rows, rows in current state (tied copies each count) and its class."""
    from clinicflow.functions.status import status_class

    copies = wh.appointment.groupBy("appointment_id", "recorded_at", "status").agg(
        F.count(F.lit(1)).alias("n"))
    all_rows = copies.groupBy("status").agg(F.sum("n").alias("rows"))
    current = (copies.groupBy("appointment_id")
               .agg(F.max_by(F.struct("status", "n"), "recorded_at").alias("c"))
               .groupBy(F.col("c.status").alias("status")).agg(F.sum("c.n").alias("current_rows")))
    # NULL is a status value here, so the join must match NULL with NULL.
    joined = all_rows.join(current, all_rows["status"].eqNullSafe(current["status"]), "left")
    return joined.select(
        all_rows["status"], "rows",
        F.coalesce("current_rows", F.lit(0)).cast("long").alias("current_rows"),
        status_class(all_rows["status"]).alias("status_class"))


@query
def prescription_fanout_audit(wh: Warehouse) -> DataFrame:
    """Prescriptions carried by several current appointments or paid by several payments."""
    appts = (wh.current_appointments(["appointment_id", "prescription_id", "recorded_at"])
             .filter(F.col("prescription_id").isNotNull())
             .groupBy("prescription_id").agg(F.count(F.lit(1)).alias("appointments")))
    pays = (wh.payment.distinct().filter(F.col("prescription_id").isNotNull())
            .groupBy("prescription_id").agg(F.count(F.lit(1)).alias("payments")))
    out = (wh.prescription.select("prescription_id")
           .join(appts, "prescription_id", "left").join(pays, "prescription_id", "left")
           .select("prescription_id",
                   F.coalesce("appointments", F.lit(0)).alias("appointments"),
                   F.coalesce("payments", F.lit(0)).alias("payments")))
    return out.filter((F.col("appointments") > 1) | (F.col("payments") > 1))


@query
def appointment_consistency_audit(wh: Warehouse) -> DataFrame:
    """Current appointments whose outcome, dates, reason and prescription contradict each other."""
    a = wh.current_appointments()
    dates = valid_dates(wh.dim("calendar_day"))
    req = dates.select(F.col("date_id").alias("requested_date_id"), F.col("date").alias("req_on"))
    sch = dates.select(F.col("date_id").alias("scheduled_date_id"), F.col("date").alias("sch_on"))
    a = a.join(req, "requested_date_id", "left").join(sch, "scheduled_date_id", "left")
    attended, cancelled = is_class("atendido"), is_class("cancelado")
    rules = [
        ("attended_without_date", attended & F.col("attended_date_id").isNull()),
        ("date_without_attendance", F.col("attended_date_id").isNotNull() & ~attended),
        ("request_after_schedule", F.col("req_on") > F.col("sch_on")),
        ("cancelled_without_reason", cancelled & F.col("reason_id").isNull()),
        ("reason_without_cancellation", F.col("reason_id").isNotNull() & ~cancelled),
        ("prescription_without_attendance", F.col("prescription_id").isNotNull() & ~attended),
    ]
    return _rule_rows(a, "appointment_id", rules)


@query
def payment_anomalies(wh: Warehouse) -> DataFrame:
    """Reimbursements with missing, negative, zero or implausible values, one row per broken rule."""
    dates = valid_dates(wh.dim("calendar_day"))
    paid = dates.select(F.col("date_id").alias("paid_date_id"), F.col("date").alias("paid_on"))
    rx_on = dates.select(F.col("date_id").alias("prescribed_date_id"), F.col("date").alias("rx_on"))
    rx = (wh.prescription.join(rx_on, "prescribed_date_id", "left")
          .select("prescription_id", "rx_on", F.lit(True).alias("_known")))
    p = (wh.payment.distinct().join(paid, "paid_date_id", "left")
         .join(rx, "prescription_id", "left"))
    rules = [
        ("null_amount", F.col("amount").isNull()),
        ("negative_amount", F.col("amount") < 0),
        ("zero_amount", F.col("amount") == 0),
        ("no_date", F.col("paid_on").isNull()),
        ("unknown_prescription", F.col("_known").isNull()),
        ("before_prescription", F.col("paid_on") < F.col("rx_on")),
    ]
    return _rule_rows(p, "payment_id", rules)


@query
def unresolved_bookings(wh: Warehouse) -> DataFrame:
    """Bookings still without an outcome more than 30 days after their scheduled day.

    The reference day is the UTC date of the newest record in the feed.
    """
    ref = wh.appointment.agg(utc_date(F.max("recorded_at")).alias("_ref"))
    dates = valid_dates(wh.dim("calendar_day"), "scheduled_on").withColumnRenamed(
        "date_id", "scheduled_date_id")
    a = wh.current_appointments(
        ["appointment_id", "patient_id", "facility_id", "scheduled_date_id", "status", "recorded_at"])
    open_ = a.filter(F.col("status").isNull() | is_class("pendiente"))
    return (open_.join(dates, "scheduled_date_id").crossJoin(F.broadcast(ref))
            .withColumn("days_overdue", F.datediff("_ref", "scheduled_on"))
            .filter(F.col("days_overdue") > 30)
            .select("appointment_id", "patient_id", "facility_id", "scheduled_on",
                    "recorded_at", "days_overdue"))


@query
def idle_roster(wh: Warehouse) -> DataFrame:
    """Doctor enrolments that no current appointment uses."""
    used = wh.current_appointments(["appointment_id", "doctor_specialty_id", "recorded_at"]).select(
        "doctor_specialty_id").filter(F.col("doctor_specialty_id").isNotNull()).distinct()
    return wh.doctor_specialty.join(used, "doctor_specialty_id", "left_anti")


@query
def unprescribed_medications(wh: Warehouse) -> DataFrame:
    """Catalogue medications that no prescription line uses."""
    used = wh.prescription_line.select("medication_id").filter(
        F.col("medication_id").isNotNull()).distinct()
    return wh.medication.join(used, "medication_id", "left_anti")


AUDITS = (
    null_key_violations, primary_key_violations, foreign_key_violations, duplicate_row_audit,
    column_null_profile, calendar_validity, dimension_name_collisions, doctor_multi_specialty,
    patient_registration_conflicts, late_record_audit, appointment_status_profile,
    prescription_fanout_audit, appointment_consistency_audit, payment_anomalies,
    unresolved_bookings, idle_roster, unprescribed_medications,
)

