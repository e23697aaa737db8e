"""Numbers and running sums over ordered rows, however many there are of one key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skein.session import write_and_read

_PLACE_BITS = 33    # monotonically_increasing_id keeps a row's place within its task in the lower 33 bits


def _placed(df: DataFrame, order: list[Column | str]) -> DataFrame:
    """``df`` sorted over many tasks and written once, with each row's ``_task`` and ``_at``, which follow the order."""
    placed = write_and_read(df.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()), "placed")
    return placed.withColumn("_task", F.shiftright("_at", _PLACE_BITS))


def number_rows(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """``df`` with ``name``: 1, 2, 3 ... over all rows in the given order, which must leave no ties.

    A window without partitions would bring all rows into one task.  Here the
    rows are sorted over many tasks and written once; a row's number is its
    place within its task plus the rows of the tasks before it.
    """
    placed = _placed(df, order)
    # One row for each task.
    before = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy("_task").agg(F.count(F.lit(1)).alias("_n"))
               .select("_task", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")))
    place = F.col("_at") - F.shiftleft("_task", _PLACE_BITS)
    return (placed.join(F.broadcast(offsets), "_task")
            .select((F.col("_offset") + place + 1).alias(name), *df.columns))


def sums_before(df: DataFrame, group: str, order: list[Column | str], value: str, name: str) -> DataFrame:
    """``df`` with ``name``: the sum of ``value`` over the rows of the same group that come before, 0 for the first.

    ``order`` must leave no ties within a group, and no group may be NULL.  A
    window over the group would bring all its rows into one task.  Here a large
    group is spread over the tasks of the sort: sums start anew in each task and
    what earlier tasks hold of the group is added.
    """
    placed = _placed(df, [group, *order])
    here = Window.partitionBy(group, "_task").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(group).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    # Only the first group of a task can have begun in an earlier one, so this has at most one row for each task.
    carried = (placed.groupBy(group, "_task").agg(F.sum(value).alias("_sum"))
               .select(group, "_task", F.sum("_sum").over(earlier).alias("_carried")).where("_carried IS NOT NULL"))
    return (placed.withColumn("_here", F.sum(value).over(here))
            .join(F.broadcast(carried), [group, "_task"], "left")
            .select(*df.columns, (F.coalesce("_here", F.lit(0)) + F.coalesce("_carried", F.lit(0))).alias(name)))
