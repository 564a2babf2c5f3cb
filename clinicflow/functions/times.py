"""Zoned time-of-day text, such as ``08:30:00-03`` or ``10:47:12.25+00:00``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# HH:MM:SS, an optional fraction of 1-6 digits, then an offset +HH or +HH:MM.
TIME_PATTERN = r"^\d{2}:\d{2}:\d{2}(\.\d{1,6})?[+-]\d{2}(:\d{2})?$"

# Characters removed around the text before it is parsed.
WHITESPACE = " \t\n\r\f\u000b"


# How the clean warehouse stores a time.
STORED_TIME = "struct<micros_of_day:bigint,utc_offset_seconds:int>"


def zoned_time_text(time: Column) -> Column:
    """A stored time as text again, such as ``08:30:00.000000-03:00`` (NULL stays NULL)."""
    micros, offset = time["micros_of_day"], time["utc_offset_seconds"]
    second, minutes = F.floor(micros / 1_000_000), F.floor(F.abs(offset) / 60)
    text = F.format_string("%02d:%02d:%02d.%06d%s%02d:%02d", F.floor(second / 3600), F.floor(second / 60) % 60, second % 60,
                           micros % 1_000_000, F.when(offset < 0, "-").otherwise("+"), F.floor(minutes / 60), minutes % 60)
    return F.when(micros.isNotNull(), text)


def is_valid_time(text) -> Column:
    """True for valid time text, False for invalid text, NULL for NULL."""
    raw = F.col(text) if isinstance(text, str) else text
    t = F.trim(raw, F.lit(WHITESPACE))
    ok = (t.rlike(TIME_PATTERN) & (F.substring(t, 1, 2).cast("int") <= 23)
          & (F.substring(t, 4, 2).cast("int") <= 59) & (F.substring(t, 7, 2).cast("int") <= 59))
    return F.when(raw.isNotNull(), F.coalesce(ok, F.lit(False)))


def with_zoned_time(df, column: str, name: str):
    """Add ``name`` = struct ``(valid, hour, micros_of_day, utc_offset_seconds)`` of ``column``.

    ``micros_of_day`` is the local time as written; the offset is separate.
    The numbers are NULL unless the text is valid; NULL text gives a NULL struct.
    The trimmed text and its digit runs are computed in projections of their
    own, so every field of the struct reads them instead of re-running the
    pattern; on large feeds this is several times cheaper than the single
    expression.
    """
    t, d = f"_{name}_text", f"_{name}_digits"
    staged = df.withColumn(t, F.trim(F.col(column), F.lit(WHITESPACE)))
    staged = staged.withColumn(d, F.when(F.col(t).rlike(TIME_PATTERN),
                                         F.regexp_extract_all(F.col(t), F.lit(r"(\d+)"), 1)))
    digits, text = F.col(d), F.col(t)
    hh = F.try_element_at(digits, F.lit(1)).cast("int")
    mm = F.try_element_at(digits, F.lit(2)).cast("int")
    ss = F.try_element_at(digits, F.lit(3)).cast("int")
    has_frac = F.substring(text, 9, 1) == F.lit(".")
    frac = F.when(has_frac, F.try_element_at(digits, F.lit(4)))
    first_offset = F.when(has_frac, F.lit(5)).otherwise(F.lit(4))
    off_h = F.try_element_at(digits, first_offset).cast("int")
    off_m = F.coalesce(F.try_element_at(digits, first_offset + 1).cast("int"), F.lit(0))
    sign_at = F.when(has_frac, F.length(frac) + 10).otherwise(F.lit(9))
    sign = F.when(F.substr(text, sign_at, F.lit(1)) == "-", F.lit(-1)).otherwise(F.lit(1))
    valid = F.coalesce(digits.isNotNull() & (hh <= 23) & (mm <= 59) & (ss <= 59), F.lit(False))
    micros = (((hh * 60 + mm) * 60 + ss).cast("long") * 1_000_000
              + F.coalesce(F.rpad(frac, 6, "0").cast("long"), F.lit(0)))
    parsed = F.when(F.col(column).isNull(), F.lit(None)).otherwise(F.struct(
        valid.alias("valid"),
        F.when(valid, hh).alias("hour"),
        F.when(valid, micros).alias("micros_of_day"),
        F.when(valid, sign * (off_h * 3600 + off_m * 60)).cast("int").alias("utc_offset_seconds"),
    ))
    return staged.withColumn(name, parsed).drop(t, d)
