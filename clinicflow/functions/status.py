"""Outcome classes of the free-text booking status."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Raw status values as recorded by the booking system: attended, no-show,
# cancelled, exactly as the standing reports match them.
ATTENDED = "Atendido"
NO_SHOW = "AUSENTE"
CANCELLED = "Cancelado"

# Trimmed, lower-cased status words and the outcome class each stands for.
STATUS_CLASSES: dict[str, str] = {
    "atendido": "attended",
    "ausente": "no_show",
    "cancelado": "cancelled",
    "pendiente": "pending",
    "reprogramado": "rescheduled",
}


# White space removed around status text: blank, tab, line feed, carriage return,
# form feed and vertical tab.
WHITESPACE = " \t\n\r\f\u000b"


def trim_ws(c: Column) -> Column:
    """Remove surrounding white space (any kind, not only blanks)."""
    return F.trim(c, F.lit(WHITESPACE))


def status_word(status) -> Column:
    c = F.col(status) if isinstance(status, str) else status
    return F.lower(trim_ws(c))


def status_class(status="status") -> Column:
    """'attended', 'no_show', 'cancelled', 'pending', 'rescheduled', 'other' or 'unknown' (NULL)."""
    w = status_word(status)
    expr = F.when(w.isNull(), F.lit("unknown"))
    for word, cls in STATUS_CLASSES.items():
        expr = expr.when(w == word, F.lit(cls))
    return expr.otherwise(F.lit("other"))


def is_class(word: str, status="status") -> Column:
    """Whether the trimmed, case-folded status equals ``word`` (False for NULL)."""
    return F.coalesce(status_word(status) == F.lit(word), F.lit(False))
