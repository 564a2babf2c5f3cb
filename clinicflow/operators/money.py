"""Reconciling charges with payments, and revaluing at current prices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def reconcile(charges: DataFrame, payments: DataFrame, key: str, amount: str = "price",
              cost: str = "cost") -> DataFrame:
    """Total the charge lines per ``key``, then attach every payment with that key.

    One row per (key, payment); a key without payments keeps one row with
    NULL payment columns.  Lines are totalled before the join, so the join
    sees one row per key on the charge side.
    """
    totals = charges.groupBy(key).agg(F.sum(amount).alias(cost))
    return totals.join(payments, key, "left")


def revalue(lines: DataFrame, prices: DataFrame, item: str, by: str, price: str = "price",
            current_price: str = "current_price") -> DataFrame:
    """Per ``by``: the lines at their historical price and at the item's current price.

    Lines whose item is NULL or unknown in ``prices`` drop.  Adds ``cost``,
    ``current_value`` and ``diff`` = cost - current_value.
    """
    priced = lines.join(prices.select(item, current_price), item, "inner")
    return (priced.groupBy(by)
            .agg(F.sum(price).alias("cost"), F.sum(current_price).alias("current_value"))
            .withColumn("diff", F.col("cost") - F.col("current_value")))
