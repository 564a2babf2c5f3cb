"""Scan a table under its declared schema.

The file's own schema is compared with the declaration before any row is
read, so a renamed, missing, extra or retyped column fails the load instead of
turning into silent NULLs.  Files written under the relational export's column
names are accepted and renamed, and times that the clean warehouse stores as
numbers are read as text again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinicflow.functions.times import STORED_TIME, zoned_time_text
from clinicflow.schema import TABLES, TableSpec


class SchemaMismatch(ValueError):
    """The stored columns or types differ from the declared schema."""


def table_path(root: str, table: str, fmt: str = "parquet") -> str:
    return f"{root.rstrip('/')}/{table}.{fmt}"


def _is_stored_time(stored: T.DataType, declared: T.DataType) -> bool:
    return declared == T.StringType() and stored.simpleString() == STORED_TIME


def _check(spec: TableSpec, stored: T.StructType) -> list[tuple[str, str]]:
    """Pairs of (stored name, declared name), or SchemaMismatch."""
    declared = dict(spec.columns)
    pairs, problems = [], []
    for f in stored.fields:
        ours = spec.aliases.get(f.name, f.name)
        if ours not in declared:
            problems.append(f"unexpected column {f.name!r}")
        elif f.dataType != declared[ours] and not _is_stored_time(f.dataType, declared[ours]):
            problems.append(f"{f.name!r} is {f.dataType.simpleString()}, "
                            f"declared {declared[ours].simpleString()}")
        else:
            pairs.append((f.name, ours))
    missing = set(declared) - {ours for _, ours in pairs} - {
        spec.aliases.get(f.name, f.name) for f in stored.fields}
    problems += [f"missing column {c!r}" for c in sorted(missing)]
    if problems:
        raise SchemaMismatch(f"{spec.name}: " + "; ".join(problems))
    return pairs


def read_declared(spark: SparkSession, path: str, table: str, fmt: str = "parquet",
                  stream: bool = False) -> DataFrame:
    """Read ``table`` at ``path`` under its declared schema, batch or stream."""
    spec = TABLES[table]
    stored = spark.read.format(fmt).load(path).schema
    pairs = dict(_check(spec, stored))
    by_ours = {ours: stored_name for stored_name, ours in pairs.items()}
    read_schema = T.StructType([T.StructField(by_ours[c], stored[by_ours[c]].dataType, True) for c in spec.column_names])
    reader = spark.readStream if stream else spark.read
    df = reader.schema(read_schema).format(fmt).load(path)
    return df.select([(zoned_time_text(F.col(by_ours[c])) if _is_stored_time(df.schema[by_ours[c]].dataType, t)
                       else F.col(by_ours[c])).alias(c) for c, t in spec.columns])


def load_table(spark: SparkSession, root: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Scan one warehouse table from folder ``root``, every row as stored."""
    return read_declared(spark, table_path(root, table, fmt), table, fmt)
