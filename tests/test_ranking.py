"""Running sums of groups that are spread over tasks, and tables that joins don't shuffle."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import functions as F

from skein.operators.ranking import sums_before
from skein.session import in_buckets


def test_sums_of_a_group_larger_than_a_task(spark):
    rows = [("hot", i, i % 7) for i in range(4000)] + [(f"g{i % 50:02}", i, 1) for i in range(500)]
    df = spark.createDataFrame(rows, "g string, at bigint, v bigint").repartition(8)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = sums_before(df, "g", [F.desc("at")], "v", "before").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    want = {}
    for group in {r[0] for r in rows}:
        mine = sorted((r for r in rows if r[0] == group), key=lambda r: -r[1])
        want |= {(group, at): total for (_, at, _), total in zip(mine, accumulate([0] + [r[2] for r in mine]))}
    assert len(got) == len(rows) and {(r.g, r.at): r.before for r in got} == want


def test_joins_on_the_bucket_key_shuffle_the_other_side_only(spark):
    links = spark.range(1000).select((F.col("id") % 90).cast("string").alias("src"), "id")
    ranks = spark.range(90).select(F.col("id").cast("string").alias("src"), F.rand(1).alias("rank"))
    before = {t.name for t in spark.catalog.listTables()}
    with in_buckets(links, ["src"], 8) as table:
        joined = table.join(ranks.hint("merge"), "src")
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange") == 1 and joined.count() == 1000
    assert {t.name for t in spark.catalog.listTables()} == before
