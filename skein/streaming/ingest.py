"""Continuous ingestion and running counts with Structured Streaming.

``ingest_comment_lines`` reads new files of archive lines
(``file, line_no, line``) as they appear in a folder and appends parsed
comments and quarantined lines to a dataset.  Each micro-batch is written as
a dataset batch of its own and committed through the dataset manifest
(``skein.plans.dataset``).  Spark's checkpoint records which files each epoch
read; an epoch replayed after a stop or crash gets the same batch name, so
every line is loaded exactly once.  ``ingest_comment_archives`` does the same for
whole ``.zst`` archives announced by small arrival records.

``community_day_counts`` keeps a running count of comments per community and
UTC day.  It has no watermark on purpose: rows dated long before the others
still update their day's count instead of being dropped.  The state holds
one small row per (community, day), so it stays bounded by the number of
communities times days, not by the number of comments.
"""

from __future__ import annotations

from concurrent.futures import Future

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skein.functions.columns import utc_day
from skein.functions.specs import COMMENTS_FULL
from skein.plans.dataset import Dataset
from skein.plans.loads import append_parsed, parse_once
from skein.session import HadoopFS, work_dir
from skein.sources.archives import read_archive_lines
from skein.sources.records import lines_of_kind
from skein.sources.tables import FORUM_COMMENTS, read_table, table_path

LINE_SCHEMA = T.StructType([T.StructField("file", T.StringType()),
                            T.StructField("line_no", T.LongType()),
                            T.StructField("line", T.StringType())])


def _start(stream: DataFrame, write_epoch, checkpoint: str, available_now: bool):
    writer = stream.writeStream.foreachBatch(write_epoch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def _load_comments(stream: DataFrame, lines_of, root: str, checkpoint: str, available_now: bool):
    """Append the comments in ``lines_of(micro-batch)`` to a dataset, one dataset batch an epoch.

    A batch is named by the stream's id, which its checkpoint keeps over
    restarts, and the epoch.  So streams never touch each other's batches, and
    an epoch that was committed before a crash is skipped when replayed.
    """
    ds = Dataset(stream.sparkSession, root)
    ds.check_profile("comments", "full")
    stream_id = Future()

    def write_epoch(batch: DataFrame, epoch_id: int) -> None:
        bid = f"s{stream_id.result()}-{epoch_id:012d}"
        if bid in ds.batches("comments"):
            return
        parsed = parse_once(lines_of(batch), COMMENTS_FULL)
        try:
            append_parsed(ds, "comments", "full", parsed, bid)
        finally:
            parsed.unpersist()

    query = _start(stream, write_epoch, checkpoint, available_now)
    stream_id.set_result(query.id)
    return query


def ingest_comment_lines(spark: SparkSession, source_dir: str, root: str, checkpoint: str,
                         files_per_trigger: int = 100, available_now: bool = True):
    """Start the ingestion stream; returns the ``StreamingQuery``.

    With ``available_now`` the query processes what is there and stops, which
    suits scheduled runs; otherwise it keeps polling for new files.
    """
    stream = (spark.readStream.schema(LINE_SCHEMA)
              .option("maxFilesPerTrigger", files_per_trigger)
              .parquet(source_dir))
    return _load_comments(stream, lambda batch: lines_of_kind(batch, "comments"), root, checkpoint, available_now)


ARRIVAL_SCHEMA = T.StructType([T.StructField("path", T.StringType()),
                               T.StructField("size_bytes", T.LongType())])


def ingest_comment_archives(spark: SparkSession, arrivals_dir: str, root: str, checkpoint: str,
                            files_per_trigger: int = 100, available_now: bool = True):
    """Stream of arriving comment archives: each record names one new ``.zst`` file.

    Spark's binary-file stream would hold whole archives in memory and skip
    names starting with ``_``, so the stream carries small arrival records
    (JSON lines ``{"path": ..., "size_bytes": ...}``, written by whatever
    delivers the dumps) and each micro-batch reads the archives it names with
    the zstd reader of ``skein.sources.archives``.
    """
    stream = (spark.readStream.schema(ARRIVAL_SCHEMA).option("maxFilesPerTrigger", files_per_trigger)
              .json(arrivals_dir))

    def lines_of(batch: DataFrame) -> DataFrame:
        return read_archive_lines(batch.where(F.col("path").endswith("_comments.zst")).dropDuplicates(["path"]))

    return _load_comments(stream, lines_of, root, checkpoint, available_now)


def ingested_comments(spark: SparkSession, root: str) -> DataFrame:
    return Dataset(spark, root).table("comments", COMMENTS_FULL.schema())


def community_day_counts(spark: SparkSession, comments_stream: DataFrame, out_dir: str, checkpoint: str,
                         available_now: bool = True):
    """Start the running count stream; each epoch writes the counts it changed."""
    counts = (comments_stream.where(F.col("subreddit").isNotNull() & F.col("created_utc").isNotNull())
              .groupBy("subreddit", utc_day("created_utc").alias("day"))
              .agg(F.count(F.lit(1)).alias("comments")))

    def write_epoch(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/e{epoch_id:012d}")

    writer = (counts.writeStream.outputMode("update").foreachBatch(write_epoch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def latest_day_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current count per (subreddit, day): counts only grow, so the latest is the largest."""
    schema = "subreddit string, day string, comments bigint"
    parts = [p for p, _s, is_dir, _m in HadoopFS(spark, out_dir).list(out_dir) if is_dir]
    if not parts:
        return spark.createDataFrame([], schema)
    return (spark.read.schema(schema).parquet(*parts).groupBy("subreddit", "day")
            .agg(F.max("comments").alias("comments")))


def comments_stream(spark: SparkSession, data_dir: str, bytes_per_trigger: int = 256 * 1024 * 1024) -> DataFrame:
    """The ``forum_comments`` table of a data folder read as a stream of files.

    Every micro-batch goes through all partitions of a running count, so it takes
    files by their size: many small ones make no more micro-batches than a few large ones.
    """
    path = table_path(spark, data_dir, FORUM_COMMENTS)
    reader = (spark.readStream.schema(read_table(spark, data_dir, FORUM_COMMENTS).schema)
              .option("maxBytesPerTrigger", bytes_per_trigger))
    if HadoopFS(spark, path).is_dir(path):
        return reader.parquet(path)
    folder, name = path.rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(folder)


def run_stream_community_day_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the comments table through the running count and read the final counts."""
    work = work_dir(spark, "day-counts")
    q = community_day_counts(spark, comments_stream(spark, data_dir), f"{work}/counts", f"{work}/checkpoint")
    q.awaitTermination()
    return latest_day_counts(spark, f"{work}/counts")
