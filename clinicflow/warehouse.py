"""The warehouse: the twelve tables of one folder, read lazily.

Every query in :mod:`clinicflow.plans` takes a :class:`Warehouse`.  Wrapped
with :func:`query`, it can also be called as ``fn(spark, folder)``.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.schema import TABLES
from clinicflow.sources.tables import load_table

# Dimensions at or below this many rows are broadcast to every task; larger
# ones are left to the planner, which shuffles or (with adaptive execution)
# broadcasts them once their real size is known.
BROADCAST_ROW_LIMIT = 2_000_000


class Warehouse:
    """Lazy access to the tables stored as ``<root>/<table>.<fmt>``."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet",
                 broadcast_row_limit: int = BROADCAST_ROW_LIMIT,
                 tables: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root.rstrip("/") if root else root
        self.fmt = fmt
        self.broadcast_row_limit = broadcast_row_limit
        self._tables: dict[str, DataFrame] = dict(tables or {})
        self._rows: dict[str, int] = {}
        self.current_state_path: str | None = None

    @classmethod
    def open(cls, spark: SparkSession, root: str, fmt: str = "parquet") -> "Warehouse":
        """The tables as they are now: files that were added since the last call are seen."""
        return cls(spark, root, fmt)

    @classmethod
    def from_frames(cls, spark: SparkSession, tables: dict[str, DataFrame]) -> "Warehouse":
        """A warehouse over DataFrames already in hand (tests, derived inputs)."""
        return cls(spark, "", tables=tables)

    def table(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise KeyError(name)
        if name not in self._tables:
            self._tables[name] = load_table(self.spark, self.root, name, self.fmt)
        return self._tables[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return self.table(name)
        raise AttributeError(name)

    def rows(self, name: str) -> int:
        if name not in self._rows:
            self._rows[name] = self.table(name).count()
        return self._rows[name]

    def dim(self, name: str) -> DataFrame:
        """A dimension, marked for broadcast when its row count is within the limit."""
        df = self.table(name)
        if self.rows(name) <= self.broadcast_row_limit:
            return F.broadcast(df)
        return df

    def use_current_state(self, path: str) -> "Warehouse":
        """Read bookings in their current state from the table kept by the current-state merge.

        Without it, every query derives the current state from the whole feed;
        with it, the feed is reduced once by the merge job and queries read the
        result.
        """
        self.current_state_path = path
        return self

    def current_appointments(self, columns: Iterable[str] | None = None) -> DataFrame:
        """Each booking in its current state: the version with the latest recorded_at."""
        from clinicflow.operators.merge import read_latest
        from clinicflow.operators.versions import latest_versions

        cols = list(columns) if columns else TABLES["appointment"].column_names
        if self.current_state_path:
            stored = read_latest(self.spark, self.current_state_path, cols)
            if stored is None:
                raise ValueError(f"no current state is stored at {self.current_state_path}")
            return stored
        return latest_versions(self.table("appointment"), "appointment_id", "recorded_at", cols)


def query(fn: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let ``fn(wh, ...)`` also be called as ``fn(spark, folder, ...)``."""

    @functools.wraps(fn)
    def run(source, *args, **kwargs):
        if isinstance(source, SparkSession):
            root, *rest = args
            return fn(Warehouse.open(source, root), *rest, **kwargs)
        return fn(source, *args, **kwargs)

    return run
