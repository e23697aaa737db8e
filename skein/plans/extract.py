"""Export every community-month to its own folder.

Researchers often work one community and one month at a time, so each
``(subreddit, month)`` gets ``<out>/<subreddit>/<YYYY-MM>/comments/`` and
``.../submissions/`` folders of Parquet files.  Spark's ``partitionBy`` would
escape characters such as quotes in folder names and hide names starting
with ``_``; the folder names here keep community names exactly.

The rows are range-partitioned by ``(subreddit, month, created_utc)``, so a
busy community-month is split over several tasks while small ones share a
task, and each task streams its sorted rows into one file per group it
holds, through Arrow.  Months are half-open UTC months.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.functions.columns import utc_month
from skein.session import HadoopFS, partitions_for, ship_package, write_and_read
from skein.operators.lookups import COMMENTS_IN_MONTH_COLUMNS, SUBMISSIONS_IN_MONTH_COLUMNS

# Input bytes per export task (from the size estimate of the rows to export).
BYTES_PER_TASK = 256 * 1024 * 1024

_WRITTEN = "subreddit string, month string, kind string, rows bigint, path string"


def _writer(out_root: str, kind: str, columns: list[str]):
    def write(batches):
        import pyarrow as pa
        import pyarrow.parquet as pq
        from pyarrow import fs as pafs

        filesystem, base = pafs.FileSystem.from_uri(out_root) if "://" in out_root \
            else (pafs.LocalFileSystem(), out_root)
        from pyspark import TaskContext

        # One file per task and group, named by the partition.  It is written
        # under a hidden name of this attempt and moved when complete, so attempts
        # of one task never write to the same file and leave one copy.
        token = f"{TaskContext.get().partitionId():05d}"
        attempt = TaskContext.get().taskAttemptId()
        current, writer, count, path, hidden, sink = None, None, 0, None, None, None

        def finish():
            if writer is not None:
                writer.close()
                sink.close()
                filesystem.move(hidden, path)
                yield pa.RecordBatch.from_pydict({
                    "subreddit": [current[0]], "month": [current[1]], "kind": [kind],
                    "rows": [count], "path": [path]})

        for batch in batches:
            subs = batch.column("subreddit").to_pylist()
            months = batch.column("month").to_pylist()
            start = 0
            n = batch.num_rows
            while start < n:
                key = (subs[start], months[start])
                end = start
                while end < n and (subs[end], months[end]) == key:
                    end += 1
                if key != current:
                    yield from finish()
                    current, count = key, 0
                    folder = f"{base}/{key[0]}/{key[1]}/{kind}"
                    filesystem.create_dir(folder, recursive=True)
                    path = f"{folder}/part-{token}.parquet"
                    piece = batch.slice(start, end - start).select(columns)
                    hidden = f"{folder}/.part-{token}-{attempt}"
                    sink = filesystem.open_output_stream(hidden)
                    writer = pq.ParquetWriter(sink, piece.schema)
                piece = batch.slice(start, end - start).select(columns)
                writer.write_batch(piece)
                count += end - start
                start = end
        yield from finish()

    return write


def export_kind(df: DataFrame, out_root: str, kind: str, columns: list[str],
                bytes_per_task: int = BYTES_PER_TASK) -> DataFrame:
    ship_package(df.sparkSession)
    rows = (df.where(F.col("subreddit").isNotNull() & F.col("created_utc").isNotNull())
            .withColumn("month", utc_month("created_utc")))
    parts = partitions_for(rows, bytes_per_task)
    ordered = (rows.repartitionByRange(parts, "subreddit", "month", "created_utc")
               .sortWithinPartitions("subreddit", "month", "created_utc")
               .select("subreddit", "month", *[c for c in columns if c not in ("subreddit",)]))
    return ordered.mapInArrow(_writer(out_root, kind, columns), _WRITTEN)


def export_monthly(submissions: DataFrame, comments: DataFrame, out_root: str) -> DataFrame:
    """Write every community-month's comments and submissions; count what was written.

    ``out_root`` must not exist yet.  It appears when every file is complete.
    """
    spark = submissions.sparkSession
    fs = HadoopFS(spark, out_root)
    out = fs.qualified(out_root)
    if fs.exists(out):
        raise FileExistsError(out)
    partial = f"{out}.{uuid.uuid4().hex[:12]}.partial"
    fs.mkdirs(partial)
    written = (export_kind(comments, partial, "comments", COMMENTS_IN_MONTH_COLUMNS)
               .unionByName(export_kind(submissions, partial, "submissions", SUBMISSIONS_IN_MONTH_COLUMNS)))
    written = write_and_read(written.select("subreddit", "month", "kind", "rows"), "exported")
    if not fs.rename(partial, out):
        raise OSError(f"could not move {partial} to {out}")
    return (written.groupBy("subreddit", "month")
            .agg(F.sum(F.when(F.col("kind") == "comments", F.col("rows")).otherwise(0)).alias("comments"),
                 F.sum(F.when(F.col("kind") == "submissions", F.col("rows")).otherwise(0)).alias("submissions")))
