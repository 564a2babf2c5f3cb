"""Whom the patient documents stand for: likely repeats of one person, and erasing those long gone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinicflow.functions.dates import valid_dates
from clinicflow.functions.text import normalize_name
from clinicflow.operators.components import linked_groups
from clinicflow.schema import PLACEHOLDER_PATIENT
from clinicflow.sources.storage import scratch_path
from clinicflow.sources.tables import table_path
from clinicflow.warehouse import Warehouse, query

EDITS = 2  # typing errors allowed between two names


def _piece(length: Column, i: int) -> tuple[Column, Column]:
    """Where the ``i``-th of three pieces of a name of this length starts, and how long it is."""
    start, end = (F.floor(length * k / (EDITS + 1)).cast("int") for k in (i, i + 1))
    return start, end - start


def near_names(names: DataFrame, within: str) -> DataFrame:
    """Pairs ``a``, ``b`` of rows (``id``, ``name``) that agree in ``within`` and whose names are 1 or 2 edits apart.

    Two edits leave one of a name's three pieces whole, shifted by no more than the edits beside it.
    So names are compared only if a piece of the shorter one stands at such a place in the
    other, instead of each with each.
    """
    length = F.length("name")
    own, other = [], []
    for i in range(EDITS + 1):
        start, size = _piece(length, i)
        own.append(F.struct(length.alias("length"), F.lit(i).alias("piece"), F.substr("name", start + 1, size).alias("part")))
        for longer in range(EDITS + 1):
            start, size = _piece(length - longer, i)
            for shift in range(max(-i, longer - (EDITS - i)), min(i, longer + EDITS - i) + 1):
                part = F.when(start + shift >= 0, F.substr("name", start + shift + 1, size))
                other.append(F.struct((length - longer).alias("length"), F.lit(i).alias("piece"), part.alias("part")))
    shorter = names.select(within, F.col("id").alias("a"), F.col("name").alias("_a"), F.inline(F.array(*own)))
    longer = names.select(within, F.col("id").alias("b"), F.col("name").alias("_b"), F.inline(F.array(*other)))
    pairs = shorter.join(longer, [within, "length", "piece", "part"]).filter("_a != _b")
    return pairs.filter(F.levenshtein("_a", "_b", EDITS) >= 0).select("a", "b").distinct()


@query
def patient_identity_groups(wh: Warehouse) -> DataFrame:
    """Patient documents that likely belong to one person despite typing errors.

    Documents are linked if their birth dates are equal and their names at most two edits apart, or if
    their names are equal and two of day, month and year agree.  Case, accents and spacing don't
    count.  Links reach on: whoever is linked through others is in the same group.
    """
    people = wh.patient.filter(F.col("patient_id") != PLACEHOLDER_PATIENT).join(
        valid_dates(wh.dim("calendar_day"), "born").withColumnRenamed("date_id", "birth_date_id"), "birth_date_id")
    people = people.select("patient_id", "born", normalize_name("first_name").alias("first"), normalize_name("last_name").alias("last"))
    people = people.filter("first != '' AND last != ''").select(
        "patient_id", "born", F.concat_ws(" ", "first", "last").alias("name")).distinct().checkpoint()

    # All who share a name and two parts of the date are linked to the lowest of them.
    parts = F.array(*[F.date_format("born", f) for f in ("'d'MM-dd", "'m'yyyy-dd", "'y'yyyy-MM")])
    shared = people.select("patient_id", "name", F.explode(parts).alias("part"))
    same = shared.select(F.min("patient_id").over(Window.partitionBy("name", "part")).alias("a"), F.col("patient_id").alias("b")).filter("a != b")
    names = people.groupBy("born", "name").agg(F.min("patient_id").alias("id"))
    groups = linked_groups(same.union(near_names(names, "born")))
    sizes = groups.groupBy("group_id").agg(F.count("*").alias("documents"))
    return groups.join(sizes, "group_id").select(F.col("member").alias("patient_id"), "group_id", "documents")


@query
def inactive_patient_erasure(wh: Warehouse, target: str | None = None, years: int = 5) -> DataFrame:
    """Erase the identity of patients without any booking recorded in the last ``years`` years.

    Time is counted back from the newest record.  Writes two tables to ``target`` (by default below
    the checkpoint folder): all bookings, with the placeholder in the place of inactive patients, and
    the patients without them.  Nothing else that names an erased patient is stored.
    """
    path = target or scratch_path(wh.spark, "patient_erasure")
    feed, someone = wh.appointment, F.coalesce(F.col("patient_id") != PLACEHOLDER_PATIENT, F.lit(False))
    last = feed.agg(F.max("recorded_at").alias("_newest"))
    seen = feed.filter(someone).groupBy("patient_id").agg(F.max("recorded_at").alias("_seen"))
    inactive = seen.crossJoin(F.broadcast(last)).filter(F.col("_seen") < F.col("_newest") - F.expr(f"INTERVAL {years} YEARS"))
    inactive = inactive.select("patient_id", F.lit(True).alias("_gone"))

    # The placeholder holds a large share of the rows and is never erased, so it takes no part in the join.
    erased = feed.filter(someone).join(inactive, "patient_id", "left").withColumn(
        "patient_id", F.when(F.col("_gone"), F.lit(PLACEHOLDER_PATIENT).cast("long")).otherwise(F.col("patient_id")))
    erased.select(feed.columns).unionByName(feed.filter(~someone)).write.parquet(table_path(path, "appointment"))
    wh.patient.join(inactive, "patient_id", "left_anti").select(wh.patient.columns).write.parquet(table_path(path, "patient"))
    return wh.spark.read.parquet(table_path(path, "appointment"))


IDENTITIES = (patient_identity_groups, inactive_patient_erasure)
