"""Column statistics kept with each batch: right after several batches, and without reading data again."""

from __future__ import annotations

import pytest

from skein.plans import statistics
from skein.plans.dataset import Dataset
from skein.plans.incremental import IncrementalLoad, lines_from_table
from skein.session import work_dir
from skein.sources.tables import Tables


def _expected(rows: list, name: str) -> tuple:
    values = [r[name] for r in rows if r[name] is not None]
    ends = (str(min(values)), str(max(values))) if values else (None, None)
    return len(rows), len(rows) - len(values), len(set(values)), *ends


def _check(stats, df):
    rows = df.collect()
    got = {r.column_name: r for r in stats.collect()}
    assert list(got) == df.columns
    for name, r in got.items():
        n, nulls, distinct, lo, hi = _expected(rows, name)
        assert (r.row_count or 0, r.null_count or 0, r.min_value, r.max_value) == (n, nulls, lo, hi)
        assert r.approx_distinct_count == pytest.approx(distinct, rel=0.06)


def test_batches_merge_without_reading_them_again(spark, data_dir, monkeypatch):
    comments = Tables(spark, data_dir).comments
    ds = Dataset(spark, work_dir(spark, "test-statistics"))
    high = comments.score > 3
    pieces = {"high": comments.where(high), "rest": comments.where(~high | high.isNull()),
              "none": comments.where("id IS NULL AND id IS NOT NULL")}
    for name, piece in pieces.items():
        ds.write_batch("comments", piece, name, observed=True)
        ds.commit(appends={"comments": name}, schemas={"comments": comments.schema})
    assert ds.table("comments").count() == comments.count()
    with monkeypatch.context() as patched:
        patched.setattr(statistics, "gather", None)         # a pass over the data would fail
        _check(ds.statistics("comments"), comments)
        ds.commit(replaces={"comments": "high"})
        _check(ds.statistics("comments"), pieces["high"])
    ds.write_batch("comments", pieces["rest"], "bare")
    ds.commit(appends={"comments": "bare"})
    _check(ds.statistics("comments"), comments)


def test_tables_without_rows_or_batches(spark):
    ds = Dataset(spark, work_dir(spark, "test-statistics-empty"))
    empty = spark.createDataFrame([], "`a.b` string, n bigint, flag boolean, x double")
    ds.commit(schemas={"t": empty.schema})
    _check(ds.statistics("t"), empty)
    ds.write_batch("t", empty, "b", observed=True)
    ds.commit(appends={"t": "b"})
    _check(ds.statistics("t"), empty)


def test_statistics_of_a_load_in_growing_batches(spark):
    names = [f"/d/{i}_comments.zst" for i in range(5)]
    lines = spark.createDataFrame([(f, 1, f'{{"id":"c{i}","score":{i}}}') for i, f in enumerate(names)],
                                  "file string, line_no bigint, line string")
    listing = spark.createDataFrame([(f, 1) for f in names], "path string, size_bytes bigint")
    root = work_dir(spark, "test-statistics-load")
    IncrementalLoad(spark, root, lines_from_table(lines), listing, batch_size=1).run()
    ds = Dataset(spark, root)
    assert len(ds.batches("comments")) == 4         # of 1, 1, 2 and the last archive
    _check(ds.statistics("comments"), ds.table("comments"))
