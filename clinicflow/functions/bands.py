"""Labelling numbers by inclusive upper bounds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Waiting-time bands of the attendance reports, as labelled there: below 0
# (entry error), up to 7, 14 and 30 days, and longer (which also takes NULL).
WAIT_BOUNDS = (-1, 7, 14, 30)
WAIT_LABELS = ("Error registro", "0-7 días", "8-14 días", "15-30 días", ">30 días")


def band(value, bounds: Sequence[int], labels: Sequence[str]) -> Column:
    """The first label whose bound the value does not exceed; NULL takes the last label.

    ``labels`` has one more entry than ``bounds``; bounds are inclusive and ascending.
    """
    if len(labels) != len(bounds) + 1:
        raise ValueError("need one label more than bounds")
    v = F.col(value) if isinstance(value, str) else value
    expr = None
    for bound, label in zip(bounds, labels):
        cond = v <= F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def wait_band(days) -> Column:
    return band(days, WAIT_BOUNDS, WAIT_LABELS)
