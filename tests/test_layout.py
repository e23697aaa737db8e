"""What lookups read of a table that is laid out for them."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_root
from skein import session
from skein.plans.curve import cluster_on_curve, interleave, layout_coverage
from skein.plans.layout import cluster_table
from skein.session import work_dir
from skein.sources.tables import Tables

FILE_BYTES = 30_000


def rows_read(df) -> int:
    """Rows that the scans of ``df`` handed on: those of the row groups that the reader could not skip."""
    df.collect()
    todo, rows = [df._jdf.queryExecution().executedPlan()], 0
    while todo:
        plan = todo.pop()
        if plan.getClass().getSimpleName() == "AdaptiveSparkPlanExec":
            todo.append(plan.executedPlan())
        elif "FileSourceScan" in plan.getClass().getSimpleName():
            rows += plan.metrics().apply("numOutputRows").value()
        else:
            children = plan.children().iterator()
            while children.hasNext():
                todo.append(children.next())
    return rows


@pytest.fixture(scope="module")
def comments(spark):
    return Tables(spark, os.path.join(data_root(), "sf0.01")).comments.cache()


@pytest.fixture(scope="module")
def by_community(spark, comments):
    path = work_dir(spark, "test-sorted")
    cluster_table(Tables(spark, os.path.join(data_root(), "sf0.01")).comments, path, FILE_BYTES)
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def on_curve(spark, comments):
    path = work_dir(spark, "test-curve")
    cluster_on_curve(Tables(spark, os.path.join(data_root(), "sf0.01")).comments, path, ["author", "created_utc"], FILE_BYTES)
    return spark.read.parquet(path)


def some_values(comments, column: str, n: int = 5) -> list:
    values = comments.where(F.col(column).isNotNull()).select(column).distinct()
    return [r[0] for r in values.orderBy(F.xxhash64(column)).limit(n).collect()]


@pytest.mark.parametrize("column", ["id", "link_id", "parent_id"])
def test_lookups_by_id_read_few_row_groups(comments, by_community, column):
    total = comments.count()
    for value in some_values(comments, column):
        found = by_community.where(F.col(column) == value)
        assert found.count() == comments.where(F.col(column) == value).count()
        assert rows_read(found) < 0.15 * total


def test_the_curve_serves_lookups_by_author_and_by_time(comments, by_community, on_curve):
    total = comments.count()
    assert on_curve.exceptAll(comments).count() == 0 and on_curve.count() == total
    people = [F.col("author") == a for a in some_values(comments, "author", 8)]
    weeks = [F.col("created_utc").between(s, s + 7 * 86400) for s in (1650000000, 1680000000, 1710000000)]
    for lookups in (people, weeks):
        read = [[rows_read(table.where(w)) for w in lookups] for table in (by_community, on_curve)]
        assert max(read[1]) < 0.5 * total
        assert sum(read[1]) < sum(read[0])


def test_curve_keeps_odd_rows(spark):
    rows = [(None, None, "x"), ("a", 1, None), ("a", 1, None), ("z", None, "y"), (None, 5, "x")] + [("hot", i, "") for i in range(500)]
    df = spark.createDataFrame(rows, "author string, created_utc long, _place string").drop("_place")
    path = work_dir(spark, "test-odd-curve")
    cluster_on_curve(df, path, ["author", "created_utc"], 500)
    assert sorted(map(repr, spark.read.parquet(path).collect())) == sorted(map(repr, df.collect()))
    files = layout_coverage(spark, path, ["author", "created_utc"]).collect()
    assert sum(f.rows for f in files) == len(rows)
    cluster_on_curve(df.limit(0), path + "-none", ["author"])
    assert spark.read.parquet(path + "-none").count() == 0


def test_places_on_the_curve():
    x, y = np.array([0, 0, 1, 1, 2]), np.array([0, 1, 0, 1, 0])
    assert interleave([x, y], 2).tolist() == [0, 1, 2, 3, 8]


def test_no_task_sorts_hundreds_of_megabytes(spark, monkeypatch):
    monkeypatch.setattr(session, "estimated_bytes", lambda df: 250 * 1024 * 1024)
    path = work_dir(spark, "test-file-size")
    cluster_table(spark.range(1000).selectExpr("'a' AS subreddit", "id AS created_utc"), path)
    assert len(spark.read.parquet(path).inputFiles()) == 4
