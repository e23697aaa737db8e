"""Reading the tables of a data folder.

A data folder holds one Parquet table per name, either as ``<name>.parquet``
or as a directory ``<name>/``.  Reads are lazy, so the filters and column
choices of a query reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skein.session import HadoopFS

FORUM_SUBMISSIONS = "forum_submissions"
FORUM_COMMENTS = "forum_comments"
ARCHIVE_LINES = "archive_lines"
ARCHIVE_FILES = "archive_files"
LOAD_LEDGER = "load_ledger"
LOAD_HISTORY = "load_history"
COMMUNITY_LISTS = "community_lists"


def table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Where table ``name`` of ``data_dir`` lies; a file or a folder of files."""
    base = data_dir.rstrip("/")
    path = f"{base}/{name}.parquet"
    return path if HadoopFS(spark, base).exists(path) else f"{base}/{name}"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of ``data_dir``."""
    return spark.read.parquet(table_path(spark, data_dir, name))


class Tables:
    """The forum tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)

    @property
    def submissions(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, FORUM_SUBMISSIONS)

    @property
    def comments(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, FORUM_COMMENTS)

    @property
    def lines(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, ARCHIVE_LINES)

    @property
    def files(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, ARCHIVE_FILES)

    @property
    def ledger(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, LOAD_LEDGER)

    @property
    def history(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, LOAD_HISTORY)

    @property
    def community_lists(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, COMMUNITY_LISTS)
