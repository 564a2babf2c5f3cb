"""Groups of documents of one person, against comparing all with all; and erased patients."""

import os
import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from clinicflow.functions.dates import valid_dates
from clinicflow.functions.text import normalize_name
from clinicflow.operators.components import linked_groups
from clinicflow.plans.identities import inactive_patient_erasure, near_names, patient_identity_groups
from clinicflow.schema import PLACEHOLDER_PATIENT
from clinicflow.warehouse import Warehouse


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def grouped(links, members):
    lowest = {m: m for m in members}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(lowest[a], lowest[b])
            changed |= lowest[a] != low or lowest[b] != low
            lowest[a] = lowest[b] = low
    return lowest


def test_near_names_match_all_pairs(spark):
    rng = random.Random(4)
    names = {"".join(rng.choice("abñ ") for _ in range(rng.randint(3, 9))) for _ in range(250)}
    rows = [(i, n, i % 2) for i, n in enumerate(sorted(names))]
    found = {(min(r), max(r)) for r in near_names(spark.createDataFrame(rows, "id long, name string, day int"), "day").collect()}
    assert found == {(a[0], b[0]) for a, b in combinations(rows, 2) if a[2] == b[2] and edits(a[1], b[1]) <= 2}


@pytest.mark.parametrize("links", [
    [], [(i, i + 1) for i in range(60)], [(0, i) for i in range(1, 50)] + [(99, i) for i in range(40, 60)] + [(5, 5)],
    [(random.Random(i).randrange(300), random.Random(-i - 1).randrange(300)) for i in range(200)]])
def test_linked_groups_reach_to_the_end(spark, links):
    found = {r["member"]: r["group_id"] for r in linked_groups(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == grouped([link for link in links if link[0] != link[1]], {x for a, b in links if a != b for x in (a, b)})


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_identity_groups_match_all_pairs(spark, data_root, folder):
    wh = Warehouse.open(spark, os.path.join(data_root, folder))
    people = wh.patient.filter(F.col("patient_id") != PLACEHOLDER_PATIENT).join(
        valid_dates(wh.calendar_day, "born").withColumnRenamed("date_id", "birth_date_id"), "birth_date_id").select(
        "patient_id", normalize_name("first_name").alias("f"), normalize_name("last_name").alias("l"), "born").filter("f != '' AND l != ''").collect()
    rows = {(r["patient_id"], f"{r['f']} {r['l']}", r["born"]) for r in people}
    by_day, by_name = {}, {}
    for r in rows:
        by_day.setdefault(r[2], []).append(r)
        by_name.setdefault(r[1], []).append(r)
    links = [(a[0], b[0]) for same in by_day.values() for a, b in combinations(same, 2) if abs(len(a[1]) - len(b[1])) < 3 and edits(a[1], b[1]) <= 2]
    links += [(a[0], b[0]) for same in by_name.values() for a, b in combinations(same, 2)
              if (a[2].day == b[2].day) + (a[2].month == b[2].month) + (a[2].year == b[2].year) == 2]
    lowest = grouped(links, {x for link in links for x in link})
    sizes = {g: sum(v == g for v in lowest.values()) for g in set(lowest.values())}
    found = {r["patient_id"]: (r["group_id"], r["documents"]) for r in patient_identity_groups(wh).collect()}
    assert found == {m: (g, sizes[g]) for m, g in lowest.items() if sizes[g] > 1}


def test_no_erased_patient_remains(spark, data_root, scratch_dir):
    wh = Warehouse.open(spark, os.path.join(data_root, "sf0.01"))
    target = os.path.join(scratch_dir, "erased")
    bookings = inactive_patient_erasure(wh, target)
    before = {r[0] for r in wh.appointment.select("patient_id").distinct().collect()}
    erased = before - {r[0] for r in bookings.select("patient_id").distinct().collect()}
    patients = spark.read.parquet(f"{target}/patient.parquet")
    assert erased and bookings.count() == wh.appointment.count()
    assert patients.filter(F.col("patient_id").isin(list(erased))).count() == 0
    assert patients.count() == wh.patient.filter(~F.col("patient_id").isin(list(erased))).count()
