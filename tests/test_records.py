"""Line parsing and loading against the brute-force rules in ``brute_force_parse``."""

from __future__ import annotations

import json
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

import brute_force_parse as ref
from conftest import assert_same_rows, spark_rows
from skein.functions import columns as C
from skein.functions.specs import (COMMENTS_FULL, COMMENTS_THIN, COMMENTS_WIDE, SUBMISSIONS_FULL,
                                   SUBMISSIONS_THIN, SUBMISSIONS_WIDE)
from skein.plans import audit, jobs
from skein.plans.dataset import Dataset
from skein.plans.loads import LoadRefused, load_archives
from skein.session import work_dir
from skein.sources import records
from skein.sources.archives import parse_slice, select_from_lists


def _lines(data_dir, kind):
    df = pd.read_parquet(os.path.join(data_dir, "archive_lines.parquet"))
    return df[df["file"].str.endswith(f"_{kind}.zst")]


def _cols(spec):
    return [(c.name, c.dtype) for c in spec.columns]


@pytest.mark.parametrize("kind,spec,prefix,required", [
    ("submissions", SUBMISSIONS_WIDE, None, False),
    ("comments", COMMENTS_WIDE, None, False),
    ("submissions", SUBMISSIONS_FULL, "t3_", True),
    ("comments", COMMENTS_FULL, "t1_", True),
    ("submissions", SUBMISSIONS_THIN, "t3_", True),
    ("comments", COMMENTS_THIN, "t1_", True),
])
def test_profiles_match_brute_force(spark, data_dir, kind, spec, prefix, required):
    pdf = _lines(data_dir, kind)
    want = ref.project(pdf["line"].tolist(), _cols(spec), prefix, required)
    lines = spark.read.parquet(os.path.join(data_dir, "archive_lines.parquet"))
    got = records.project(records.lines_of_kind(lines, kind), spec)
    assert got.columns == spec.names
    assert_same_rows(spark_rows(got), want)


def test_loads_append_and_refuse(spark, data_dir):
    lines = spark.read.parquet(os.path.join(data_dir, "archive_lines.parquet"))
    files = spark.read.parquet(os.path.join(data_dir, "archive_files.parquet"))
    root = work_dir(spark, "test-load")
    first = load_archives(spark, root, lines, files, "comments", "full")
    n = Dataset(spark, root).table("comments").count()
    load_archives(spark, root, lines, files, "comments", "full")
    assert Dataset(spark, root).table("comments").count() == 2 * n
    with pytest.raises(LoadRefused):
        load_archives(spark, root, lines, files, "comments", "thin")
    with pytest.raises(LoadRefused):
        load_archives(spark, root, lines, files, "comments", "full", paths=["/nowhere/x_comments.zst"])
    with pytest.raises(LoadRefused):
        load_archives(spark, root, lines, files, "comments", "full", paths=["/a/x_submissions.zst"])
    ds = Dataset(spark, root)
    assert ds.table("history").count() == 5
    q = ds.table("quarantine")
    t = first.totals
    assert t["lines"] == n + q.count() // 2
    assert q.where(F.col("reason").isNull()).count() == 0
    rep = first.report.toPandas()
    assert rep["byte_share"].sum() == pytest.approx(1.0)


def test_filter_by_value_type_matches_brute_force(spark, data_dir):
    pdf = _lines(data_dir, "comments")
    want = []
    for f, n, line in pdf[["file", "line_no", "line"]].itertuples(index=False):
        obj = ref.parse_object(line)
        if obj is not None and type(obj.get("score")) is int:
            want.append((f, n))
    got = jobs.run_filter_by_value_type(spark, data_dir)
    assert_same_rows(spark_rows(got), want)


def test_raw_json_field_query_matches_brute_force(spark, data_dir):
    pdf = _lines(data_dir, "comments")
    want = []
    for f, n, line in pdf[["file", "line_no", "line"]].itertuples(index=False):
        obj = ref.parse_object(line)
        if obj is None:
            continue
        edited = json.dumps(obj["edited"], separators=(",", ":"), ensure_ascii=False) if "edited" in obj else None
        want.append((f, n, edited, ref.to_int(obj.get("retrieved_on"))))
    got = jobs.run_raw_json_field_query(spark, data_dir)
    assert_same_rows(spark_rows(got), want)


def test_raw_json_fields_tell_null_from_missing(spark):
    rows = [("f", 0, '{"edited": null}'), ("f", 1, '{"x": 1}'), ("f", 2, '{"edited": {"a": [1, "b"]}}'),
            ("f", 3, '{"edited": "yes", "retrieved_on": "12.5"}')]
    df = spark.createDataFrame(rows, "file string, line_no bigint, line string")
    got = [tuple(r) for r in records.raw_json_fields(df, ["edited"], ["retrieved_on"]).orderBy("line_no").collect()]
    assert got == [("f", 0, "null", None), ("f", 1, None, None), ("f", 2, '{"a":[1,"b"]}', None),
                   ("f", 3, '"yes"', 12)]


def test_validate_archives_counts(spark, data_dir):
    pdf = pd.read_parquet(os.path.join(data_dir, "archive_lines.parquet"))
    files = pd.read_parquet(os.path.join(data_dir, "archive_files.parquet"))
    arch = files[files["path"].str.endswith("_comments.zst") | files["path"].str.endswith("_submissions.zst")]
    total = arch["size_bytes"].sum()
    want = []
    for path, size in arch[["path", "size_bytes"]].itertuples(index=False):
        ls = pdf[pdf["file"] == path]["line"].tolist()
        bad = sum(1 for x in ls if not isinstance((ref.parse_object(x) or {}).get("id"), str))
        want.append((path, "comments" if path.endswith("_comments.zst") else "submissions",
                     len(ls), bad, int(size), round(size / total, 9)))
    lines = spark.read.parquet(os.path.join(data_dir, "archive_lines.parquet"))
    fdf = spark.read.parquet(os.path.join(data_dir, "archive_files.parquet"))
    report, bad, totals = audit.validate_archives(lines, fdf, work_dir(spark, "test-validate"))
    assert_same_rows(spark_rows(report), want)
    assert bad.count() == sum(w[3] for w in want)
    assert tuple(totals.first()) == (len(want), sum(w[2] for w in want), sum(w[3] for w in want), total)


def test_selection_follows_python_slices(spark):
    lists = spark.createDataFrame([("a", "x  y\tz\r\nw v\n"), ("b", "  \n"), ("c", "one")],
                                  "list_name string, body string")
    listing = spark.createDataFrame([("/d/x_comments.zst",), ("/d/w_comments.zst",)], "path string")
    for text in ["[1::2]", "[5:]", "[::2]", "[12:20]", "[-2:]", "[::-1]", "[3:0:-2]", "[:-1]"]:
        start, stop, step = parse_slice(text)
        got = select_from_lists(lists, "/d", "comments", (start, stop, step), listing)
        rows = sorted((r.list_name, r.position, r.community, r.path, r.listed) for r in got.collect())
        want = []
        for name, body in [("a", "x  y\tz\r\nw v\n"), ("b", "  \n"), ("c", "one")]:
            names = body.split()[slice(start, stop, step)]
            for i, n in enumerate(names):
                p = f"/d/{n}_comments.zst"
                want.append((name, i, n, p, p in ("/d/x_comments.zst", "/d/w_comments.zst")))
        assert rows == sorted(want), text


def test_command_audit_reads_arrays_of_strings(spark):
    rows = [
        ('["load_archives", "db", "a_comments.zst", "--comments", "--sub-list", "l.txt[0:5]"]',),
        ('["load_archives", "db", "--thin", "--index"]',),
        ('["load_archives", 3]',),  # made-up malformed entries for the test
        ('{"a": 1}',),
        ('[]',),
        ('["p", "--sub-list"]',),
    ]
    df = spark.createDataFrame([(None, r[0]) for r in rows], "time timestamp, command string")
    out = [tuple(r)[1:] for r in audit.load_command_audit(df).collect()]
    assert out == [
        ("load_archives", True, False, False, "l.txt[0:5]"),
        ("load_archives", False, True, True, None),
        (None, None, None, None, None),
        (None, None, None, None, None),
        (None, False, False, False, None),
        ("p", False, False, False, None),
    ]


def test_loose_values_and_bounds(spark):
    df = spark.createDataFrame([("12",), ("12.0",), ("12.7",), ("-12.7",), ("true",), ("n/a",), (None,),
                                ("1e3",), ("99999999999999999999",)], "t string")
    got = [r[0] for r in df.select(C.loose_bigint("t")).collect()]
    assert got == [12, 12, 12, -12, 1, None, None, 1000, None]
    assert C.month_bounds(2023, 12) == (1701388800, 1704067200)
    assert C.month_bounds(2024, 2) == (1706745600, 1709251200)
    paths = spark.createDataFrame([("/d/_x_comments.zst",), ("/d/The_Donald_comments.zst",),
                                   ("/d/cook's_corner_submissions.zst",), ("/d/README.txt",)], "p string")
    assert [r[0] for r in paths.select(C.community_from_path("p")).collect()] == \
        ["_x", "The_Donald", "cook's_corner", "README.txt"]


def test_utc_formatting_ignores_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame([(1701388800,)], "t bigint")
        assert df.select(C.utc_day("t"), C.utc_month("t")).first() == ("2023-12-01", "2023-12")
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_raw_load_matches_brute_force(spark, data_dir):
    pdf = pd.read_parquet(os.path.join(data_dir, "archive_lines.parquet"))
    want = []
    for f, line in pdf[["file", "line"]].itertuples(index=False):
        kind = "comments" if f.endswith("_comments.zst") else "submissions" if f.endswith("_submissions.zst") else None
        obj = ref.parse_object(line)
        if kind is None or obj is None:
            continue
        sub = f.rsplit("/", 1)[-1].rsplit("_", 1)[0]
        want.append((kind, sub, ref.to_int(obj.get("created_utc")), ref.to_str(obj.get("author")), line))
    got = jobs.run_load_raw_archives(spark, data_dir)
    assert got.columns == ["kind", "sub", "time", "author", "body"]
    assert_same_rows(spark_rows(got), want)


def test_thin_load_is_full_load_projected(spark, data_dir):
    full = jobs.run_load_typed_comments(spark, data_dir)
    thin = jobs.run_load_thin_comments(spark, data_dir)
    proj = full.select(*thin.columns)
    assert proj.exceptAll(thin).count() == 0 and thin.exceptAll(proj).count() == 0


def test_keyword_matching_ignores_case_and_composition(spark):
    from skein.operators.activity import keyword_mentions_monthly

    bodies = ["Le CAFÉ ouvre", "café noir", "un cafe", "CAFÉ!", "café", "KAFÉ"]
    rows = [("s", 1704067200 + i, body, f"t1_{i}") for i, body in enumerate(bodies)]
    df = spark.createDataFrame(rows, "subreddit string, created_utc bigint, body string, id string")
    got = keyword_mentions_monthly(df, "café").collect()
    assert [(r.subreddit, r.month, r.mentions) for r in got] == [("s", "2024-01", 4)]


def test_quarantine_matches_brute_force(spark, data_dir):
    pdf = pd.read_parquet(os.path.join(data_dir, "archive_lines.parquet"))
    want = [(f, n, line) for f, n, line in pdf[["file", "line_no", "line"]].itertuples(index=False)
            if (f.endswith("_comments.zst") or f.endswith("_submissions.zst")) and ref.parse_object(line) is None]
    got = jobs.run_quarantine_bad_lines(spark, data_dir)
    assert got.columns == ["file", "line_no", "line", "reason"]
    assert got.where("reason IS NULL").count() == 0
    assert_same_rows(spark_rows(got.select("file", "line_no", "line")), want)


def test_wide_ids_can_carry_prefixes(spark):
    from skein.functions.specs import wide_profile

    df = spark.createDataFrame([("a_comments.zst", 0, '{"id": "c1", "link_id": "t3_s"}')],
                               "file string, line_no bigint, line string")
    bare = records.project(df, wide_profile("comments")).first()
    joined = records.project(df, wide_profile("comments", prefix_ids=True)).first()
    assert (bare.id, joined.id, joined.link_id) == ("c1", "t1_c1", "t3_s")


def test_lines_that_close_the_array_and_ids_that_are_no_strings(spark):
    """Deliberately broken lines, made up for this test."""
    from skein.sources import records

    good = ['{"id":"a"}', '{"id":"55"}', '{"id":"true"}', '{"id":"1e5","x":[{"a":1}]}']
    bad = ['{"id":"a"}] garbage', '{"id":"c"}],[{"id":"d"}', '{"id":"x"}  ]', '{"id":5}', '{"id":true}', '{"id":{"a":1}}']
    lines = spark.createDataFrame([("f", i, x) for i, x in enumerate(good + bad)], "file string, line_no long, line string")
    status = {r.line: r._status for r in records.classify_status(lines).collect()}
    assert {x for x, s in status.items() if s is None} == set(good)


def test_raw_fields_keep_the_text_of_their_values(spark):
    from skein.sources import records

    values = ["1389820806.0", '{"b":1,"a":2}', '"t\\"x"', "null", "1" * 45, "-2.5e3", "false"]
    lines = spark.createDataFrame([("f", i, '{"id":"q","edited":%s}' % v) for i, v in enumerate(values)],
                                  "file string, line_no long, line string")
    assert [r.edited_json for r in records.raw_json_fields(lines, ["edited"], []).orderBy("line_no").collect()] == values
    assert [r.line_no for r in records.filter_by_value_type(lines, "edited", "integer").collect()] == [4]
