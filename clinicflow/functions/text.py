"""Name normalisation that ignores case, accents, spacing and Unicode form."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _fold(s: str | None) -> str | None:
    if s is None:
        return None
    decomposed = unicodedata.normalize("NFKD", s)
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch))


@F.pandas_udf(T.StringType())
def _strip_marks(names: pd.Series) -> pd.Series:
    return names.map(_fold, na_action="ignore")


def normalize_name(c) -> Column:
    """NFKD-decompose, drop combining marks, lower-case, collapse white space, trim.

    Spark has no Unicode decomposition built in, so that single step runs as an
    Arrow-batched pandas function; the rest stays in the JVM.
    """
    col = F.col(c) if isinstance(c, str) else c
    folded = F.lower(_strip_marks(col))
    return F.regexp_replace(F.regexp_replace(folded, r"\s+", " "), r"^ | $", "")
