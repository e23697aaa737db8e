"""Physical plans: filters reach the scan, columns are pruned, parsing stays in the JVM once."""

from __future__ import annotations

import re

import pytest

from skein.operators import activity, lookups
from skein.plans import jobs
from skein.plans.incremental import lines_from_table
from skein.sources.tables import Tables


def _plan(df) -> str:
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    utils = df.sparkSession._jvm.org.apache.spark.sql.api.python.PythonSQLUtils
    return utils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("fn,pushed", [
    (lookups.run_comments_in_month, ["EqualTo(subreddit,home_bakers)", "GreaterThan(created_utc,1701388800)",
                                     "LessThan(created_utc,1704067200)"]),
    (lookups.run_submissions_in_month, ["EqualTo(subreddit,home_bakers)", "LessThan(created_utc,1709251200)"]),
    (lookups.run_lookup_by_id, ["In(id,"]),
    (lookups.run_lookup_by_author, ["EqualTo(author,quiet_otter)", "GreaterThanOrEqual(created_utc,1672531200)"]),
    (lookups.run_lookup_by_community_author, ["EqualTo(author,quiet_otter)", "LessThanOrEqual(score,10)"]),
    (lookups.run_lookup_by_time_range, ["LessThan(created_utc,1709510400)"]),
    (lookups.run_lookup_thread_comments, ["EqualTo(link_id,t3_100000)"]),
    (lookups.run_lookup_direct_replies, ["In(parent_id,"]),
])
def test_filters_reach_the_scan(spark, data_dir, fn, pushed):
    plan = _plan(fn(spark, data_dir))
    for p in pushed:
        assert p in plan, p


def test_columns_are_pruned(spark, data_dir):
    plan = _plan(activity.run_top_authors(spark, data_dir))
    assert "ReadSchema: struct<subreddit:string,author:string>" in plan


def test_parsing_runs_once_in_the_jvm(spark, data_dir):
    plan = _plan(jobs.run_project_comments_wide(spark, data_dir))
    # Only lines that could mislead the first parse are parsed again, each under a condition.
    assert re.sub(r"CASE WHEN RLIKE\(.*? END", "", plan).count("from_json(") == 1, plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_lines_of_chosen_archives_are_not_shuffled(spark, data_dir):
    chosen = spark.createDataFrame([("/d/a_comments.zst", 1)], "path string, size_bytes bigint")
    plan = _plan(lines_from_table(Tables(spark, data_dir).lines)(chosen))
    assert "BroadcastHashJoin" in plan and not re.search(r"(?<!Broadcast)Exchange", plan), plan
