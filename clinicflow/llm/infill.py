"""Fill-in-the-middle samples: each text cut into prefix, middle and suffix between whole lines.

``regexp_count`` gives a text's number of lines; two of the gaps between them
are drawn from a hash of the document's id.  A pattern made for the row, with
the two counts as possessive quantifiers, then finds all three parts in a single
match, whose replacement puts them in their new order.  Possessive groups are
matched in a loop without going back, so a text may have any number of lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LINE = r"[^\n]*+\n|[^\n]++"
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKERS = f"{PREFIX}|{SUFFIX}|{MIDDLE}"


def _draw(doc_id: Column, seed: int, i: int) -> Column:
    """The ``i``-th whole number below 2^32 drawn for a document."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * i - 7, 8), 16, 10).cast("long")


def fill_in_middle(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", seed: int = 7,
                   percent: int = 100, suffix_first: int = 50) -> DataFrame:
    """One row per document: ``doc_id, text, n, form, prefix_chars, middle_chars, output``.

    ``n`` is the number of lines.  ``percent`` of the documents are rearranged, and of these
    ``suffix_first`` percent begin with the suffix (``form`` is ``spm``), the others with the prefix
    (``psm``).  A text that is null, empty or holds one of the markers stays as it is (``plain``, with
    null lengths; a null counts as empty).  Any part may be empty.  Documents that share an id share
    the draws, as do all without an id.
    """
    key = F.col("doc_id")
    rows = documents.select(F.col(doc_id).alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))
    rows = rows.withColumn("n", F.regexp_count("text", F.lit(LINE)).cast("long"))
    one, two = (_draw(key, seed, i) % (F.col("n") + 1) for i in (1, 2))
    plain = (F.col("text") == "") | F.col("text").rlike(MARKERS) | (_draw(key, seed, 3) % 100 >= percent)
    rows = rows.withColumns({
        "_first": F.least(one, two), "_second": F.greatest(one, two),
        "form": F.when(plain, "plain").when(_draw(key, seed, 4) % 100 < suffix_first, "spm").otherwise("psm")})

    units = "((?:" + LINE + "){%s}+)"
    pattern = F.format_string(rf"(?s)\A{units}{units}(.*+)\z".replace("%s", "%d"), "_first", F.col("_second") - F.col("_first"))
    order = F.when(F.col("form") == "spm", f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2").otherwise(f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2")
    rows = rows.withColumn("output", F.when(F.col("form") == "plain", F.col("text")).otherwise(F.regexp_replace("text", pattern, order)))

    at = {m: F.instr("output", m) for m in (PREFIX, SUFFIX, MIDDLE)}
    after_prefix = F.when(F.col("form") == "spm", at[MIDDLE]).otherwise(at[SUFFIX])
    moved = F.col("form") != "plain"
    return rows.select(
        "doc_id", "text", "n", "form",
        F.when(moved, after_prefix - at[PREFIX] - len(PREFIX)).cast("long").alias("prefix_chars"),
        F.when(moved, F.length("output") - at[MIDDLE] - len(MIDDLE) + 1).cast("long").alias("middle_chars"),
        "output")


def restored(output: Column, form: Column) -> Column:
    """The text from which ``output`` was made."""
    parts = F.split(output, MARKERS)  # the first one is empty
    return F.when(form == "plain", output).when(
        form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(F.concat(parts[1], parts[3], parts[2]))
