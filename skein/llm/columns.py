"""Columns that several text jobs share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The six ASCII white-space characters: space, tab, line feed, vertical tab, form feed, return.
SPACE = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def document_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """A join key that tells rows apart by id and text.

    A null id equals another null id, and repeated rows share one key, so a
    table grouped by it joins back to every row once.
    """
    return F.struct(F.col(doc_id).alias("id"), F.hash(text).alias("version"))


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z only.  Spark's faster ``lower`` does the same to plain ASCII."""
    return (F.when(F.octet_length(text) == F.char_length(text), F.lower(text))
            .otherwise(F.translate(text, UPPER, LOWER)))


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """True for the share of documents whose labels no model may learn from (crc32 of the id)."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == 0, F.lit(False))


def packed(docs: DataFrame, without: tuple[str, ...] = ()) -> tuple[Column, list[Column]]:
    """All columns of ``docs`` but ``without`` as one column ``row``, and the columns to take out of it again.

    Beside ``row``, a job may use any names for its own columns.
    """
    names = [c for c in docs.columns if c.lower() not in without]
    return F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"), [F.col(f"row.`{c}`") for c in names]
