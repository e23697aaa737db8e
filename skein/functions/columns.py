"""Scalar column functions shared by the loaders and the analyst queries.

Every function returns a ``Column`` built from Spark's own expressions, so the
work stays in the JVM inside whole-stage code generation.  None of them
evaluates Python per row.
"""

from __future__ import annotations

import calendar

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prefixes that tell a submission id ("t3_") from a comment id ("t1_").
SUBMISSION_PREFIX = "t3_"
COMMENT_PREFIX = "t1_"

_INT_TEXT = r"^\s*[+-]?\d+(\.\d*)?\s*$"
_FLOAT_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def prefix_id(c: Column | str, prefix: str) -> Column:
    """Prepend a kind prefix to a bare id; NULL stays NULL."""
    return F.concat(F.lit(prefix), _col(c))


def community_from_path(path: Column | str) -> Column:
    """Community of an archive: its base name up to the last underscore.

    ``/d/The_Donald_comments.zst`` gives ``The_Donald`` and ``_x_comments.zst``
    gives ``_x``; a name without an underscore is kept whole.
    """
    base = F.substring_index(_col(path), "/", -1)
    return F.when(base.contains("_"), F.regexp_extract(base, r"^(.*)_[^_]*$", 1)).otherwise(base)


def archive_kind(path: Column | str) -> Column:
    """``comments`` or ``submissions`` from an archive's suffix, else NULL."""
    p = _col(path)
    return (F.when(p.endswith("_comments.zst"), F.lit("comments"))
             .when(p.endswith("_submissions.zst"), F.lit("submissions")))


def epoch_to_timestamp(c: Column | str) -> Column:
    return F.timestamp_seconds(_col(c))


def format_epoch(c: Column | str, fmt: str) -> Column:
    """Format epoch seconds with a datetime pattern, in UTC.

    The result does not depend on the session time zone: the instant is moved
    by the session zone's offset first, which ``date_format`` then undoes.
    """
    ts = F.timestamp_seconds(_col(c))
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), fmt)


def utc_year(c: Column | str) -> Column:
    return format_epoch(c, "yyyy")


def utc_month(c: Column | str) -> Column:
    return format_epoch(c, "yyyy-MM")


def utc_day(c: Column | str) -> Column:
    return format_epoch(c, "yyyy-MM-dd")


def month_bounds(year: int, month: int) -> tuple[int, int]:
    """Epoch seconds of the first second of a UTC month and of the next month.

    December rolls into January of the next year.
    """
    lo = calendar.timegm((year, month, 1, 0, 0, 0))
    ny, nm = (year + 1, 1) if month == 12 else (year, month + 1)
    hi = calendar.timegm((ny, nm, 1, 0, 0, 0))
    return lo, hi


def loose_bigint(text: Column | str) -> Column:
    """Convert the text of a JSON value to an integer, truncating toward zero.

    Accepts JSON integers, other numbers and numeric strings (``"12"``,
    ``12.0`` and ``12.7`` all give 12); ``true``/``false`` give 1/0; anything
    else, or a value outside the 64-bit range, gives NULL.
    """
    t = _col(text)
    whole = F.regexp_extract(t, r"^\s*([+-]?\d+)", 1)
    return (F.when(t == "true", F.lit(1).cast("bigint"))
             .when(t == "false", F.lit(0).cast("bigint"))
             .when(t.rlike(_INT_TEXT), whole.try_cast("bigint"))
             .when(t.rlike(_FLOAT_TEXT), t.try_cast("double").try_cast("bigint")))


def loose_boolean(text: Column | str) -> Column:
    """``true``/``false`` or ``1``/``0`` as a boolean, anything else NULL."""
    t = _col(text)
    return (F.when(t.isin("true", "1"), F.lit(True))
             .when(t.isin("false", "0"), F.lit(False)))
