"""Declared columns over archive lines against a row-at-a-time reading."""

from __future__ import annotations

import os

import pandas as pd

import brute_force_parse as ref
from conftest import assert_same_rows, spark_rows
from skein.sources import typed


def text_of(value):
    if isinstance(value, bool):
        return "true" if value else "false"
    return str(value) if isinstance(value, int) else value if isinstance(value, str) else None


def test_both_kinds_in_one_table(spark, data_dir):
    lines = pd.read_parquet(os.path.join(data_dir, "archive_lines.parquet"))
    lines = lines[lines["file"].str.endswith(("_comments.zst", "_submissions.zst"))]["line"]
    columns = [c.split() for c in typed.POST_COLUMNS.split(", ")]
    convert = ref.CONVERT | {"string": text_of}
    want = [tuple(convert[t](o.get(c)) for c, t in columns) for o in map(ref.parse_object, lines) if o is not None]
    got = typed.run_scan_typed_ndjson(spark, data_dir)
    assert got.dtypes == [tuple(c) for c in columns]
    assert_same_rows(spark_rows(got), want)


LINES = [
    '{"a": 1.9, "A": "x", "list": [1, 2], "b": "true", "t": "[not a list]"}', '{"b": true, "a": "12", "t": {"deep": 1}}',
    '{"a": 1, "a": "7", "t": 5, "list": "no"}', '{}', 'nonsense', '{"a": true, "b": 1, "d": 1.5, "t": [3], "when": "2024-01-02"}',
    '{"a": "true", "d": "2.25", "b": 2}', '{"a": 99999999999999999999, "d": true}',
]


def test_any_names_and_types(spark):
    lines = spark.createDataFrame([(line, "x") for line in LINES], "line string, a string")
    declared = {"a": "int", "A": "string", "b": "boolean", "d": "double", "t": "string", "list": "array<int>", "when": "date", "none": "string"}
    rows = typed.read_declared(lines, ", ".join(f"`{n}` {t}" for n, t in declared.items())).collect()
    found = [tuple(str(v) if hasattr(v, "year") else v for v in r) for r in rows]
    assert found == [
        (1, "x", None, None, "[not a list]", [1, 2], None, None), (12, None, True, None, None, None, None, None),
        (7, None, None, None, "5", None, None, None), (None,) * 8, (1, None, True, 1.5, None, None, "2024-01-02", None),
        (None, None, None, 2.25, None, None, None, None), (None, None, None, 1.0, None, None, None, None)]
    for i, (name, dtype) in enumerate(declared.items()):  # alone, each column is the same
        alone = typed.read_declared(lines, f"`{name}` {dtype}")
        assert [r[0] for r in alone.collect()] == [r[i] for r in rows]


def test_only_declared_keys_are_parsed(spark):
    lines = spark.createDataFrame([('{"id": "a", "body": "long"}',)], "line string")
    plan = typed.read_declared(lines, "id string")._jdf.queryExecution().optimizedPlan().toString()
    assert "id,StringType" in plan and "body" not in plan
