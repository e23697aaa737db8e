"""Incremental load: load only archives not yet in the ledger, batch by batch.

Pending archives are the listed ``.zst`` paths with no ledger row of exactly
the same path string (a left anti-join).  They are cut into batches in path
order, which grow as the run goes on, so that many archives don't take many
batches (see ``cut_batches``).  Each batch writes both wide tables, its line
counts and its ledger rows into folders of its own, then commits all of them in
one manifest version: the ledger row is the commit, and data without ledger rows
is never visible, such as what a crashed run left.  A second run over the same
inputs finds nothing pending and writes nothing.

Several runs may go on at once.  A commit looks at the ledger rows that others
have added since the run was planned.  If they name archives of its batch, the
batch is written again without those.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skein.functions.specs import COMMENTS_WIDE, SUBMISSIONS_WIDE, wide_profile
from skein.plans.dataset import Dataset, LoadRefused, fresh_batch_id
from skein.plans.loads import record_command
from skein.sources.records import STATUS, classify

LEDGER = "loaded_files"
LEDGER_SCHEMA = T.StructType([T.StructField("file", T.StringType()),
                              T.StructField("time", T.LongType()),
                              T.StructField("batch_id", T.StringType())])
#: Good and bad lines of every loaded archive.
COUNTS = "loaded_lines"
COUNTS_SCHEMA = T.StructType([T.StructField("file", T.StringType()), T.StructField("kind", T.StringType()),
                              T.StructField("rows_loaded", T.LongType()), T.StructField("lines_bad", T.LongType())])
WIDE = {"comments": COMMENTS_WIDE, "submissions": SUBMISSIONS_WIDE}


def pending_archives(candidates: DataFrame, ledger: DataFrame) -> DataFrame:
    """Candidate paths with no ledger row of exactly the same string."""
    return candidates.join(ledger.select(F.col("file").alias("path")), "path", "left_anti")


def kind_of_path(path: Column | str) -> Column:
    """'comments' or 'submissions' from how a path ends, else NULL."""
    p = F.col(path) if isinstance(path, str) else path
    return (F.when(p.endswith("comments.zst"), F.lit("comments"))
             .when(p.endswith("submissions.zst"), F.lit("submissions")))


class LoadedMeanwhile(Exception):
    """Another run has committed some archives of the batch: ``paths``."""

    def __init__(self, paths: set[str]):
        super().__init__(", ".join(sorted(paths)[:5]))
        self.paths = paths


@dataclass
class Batch:
    archives: list[tuple[str, int | None]]     # path and compressed size
    batch_id: str = field(default_factory=fresh_batch_id)

    def without(self, paths: set[str]) -> Batch:
        return Batch([a for a in self.archives if a[0] not in paths])


def cut_batches(archives: list[tuple[str, int | None]], first: int) -> list[Batch]:
    """Cut archives into batches: ``first`` in the first one, then as many as all before it together.

    Every batch takes some jobs of its own, and one that reads a table of lines
    goes through the whole table.  Batches that double keep their number to the
    logarithm of the archives, and a run that stops loses no more than it has
    committed, or its first batch.
    """
    batches, done = [], 0
    while done < len(archives):
        size = max(first, done)
        batches.append(Batch(archives[done:done + size]))
        done += size
    return batches


def lines_from_table(lines: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """A reader for ``IncrementalLoad`` that takes the lines of archives from a table of lines.

    The list of archives goes to every task, so that lines are never shuffled.
    """
    return lambda archives: lines.join(F.broadcast(archives.select(F.col("path").alias("file"))), "file", "left_semi")


class IncrementalLoad:
    """One incremental run over a dataset root; ``run()`` does all the steps.

    ``read(archives)`` gives the lines of the archives named by a table
    ``(path, size_bytes)``: ``skein.sources.archives.read_archive_lines`` for
    files, ``lines_from_table`` for lines already in a table.  It is called
    once for each batch and kind, so every archive is opened and parsed once.
    ``batch_size`` is the number of archives in the first batch.
    """

    def __init__(self, spark: SparkSession, root: str, read: Callable[[DataFrame], DataFrame],
                 manifest: DataFrame, batch_size: int = 1000, external_ledger: DataFrame | None = None,
                 paths: Sequence[str] | None = None, prefix_ids: bool = False):
        self.spark = spark
        self.specs = {k: wide_profile(k, prefix_ids) for k in WIDE}
        self.profile = "wide with prefixes" if prefix_ids else "wide"
        self.ds = Dataset(spark, root)
        self.read = read
        self.manifest = manifest
        self.batch_size = batch_size
        self.external_ledger = external_ledger
        self.paths = paths
        self.seen: set[str] = set()     # ledger batches that the plan knew, and its own

    def ledger(self) -> DataFrame:
        self.seen = set(self.ds.batches(LEDGER))
        own = self.ds.table(LEDGER, LEDGER_SCHEMA).select("file")
        if self.external_ledger is not None:
            own = own.unionByName(self.external_ledger.select("file"))
        return own

    def candidates(self) -> DataFrame:
        listed = self.manifest.where(F.col("path").endswith(".zst")).select("path", "size_bytes")
        if self.paths is not None:
            wanted = self.spark.createDataFrame([(p,) for p in dict.fromkeys(self.paths)], "path string")
            listed = listed.join(wanted, "path", "left_semi")
        return listed.dropDuplicates(["path"])

    def plan(self) -> tuple[list[Batch], int]:
        """Batches of pending archives, and the number of candidates skipped as loaded.

        The pending list is materialised once on the driver (paths and sizes
        only), since it is computed from the ledger that the run itself appends to.
        """
        for kind in self.specs:
            self.ds.check_profile(kind, self.profile)
        cands = self.candidates()
        pend = pending_archives(cands, self.ledger())
        rows = pend.select("path", "size_bytes", kind_of_path("path").alias("kind")).orderBy("path").collect()
        bad = [r.path for r in rows if r.kind is None]
        if bad:
            raise LoadRefused("unknown archive kind: " + ", ".join(bad[:5]))
        skipped = cands.count() - len(rows)
        return cut_batches([(r.path, r.size_bytes) for r in rows], self.batch_size), skipped

    def write(self, batch: Batch) -> None:
        """Write a batch's wide rows, line counts and ledger rows, without committing them."""
        archives = self.spark.createDataFrame(batch.archives, "path string, size_bytes bigint")
        counts = []
        parses = []
        try:
            for kind, spec in self.specs.items():
                lines = self.read(archives.where(F.col("path").endswith(f"{kind}.zst")))
                parsed = classify(lines, spec, keep=("file",)).persist(StorageLevel.DISK_ONLY)
                parses.append(parsed)
                good = F.col(STATUS).isNull()
                self.ds.write_batch(kind, parsed.where(good).select(*spec.names), batch.batch_id, observed=True)
                counts.append(parsed.groupBy(F.col("file").alias("path"))
                              .agg(F.count_if(good).alias("rows_loaded"), F.count_if(~good).alias("lines_bad")))
            report = archives.join(counts[0].unionByName(counts[1]), "path", "left").select(
                F.col("path").alias("file"), kind_of_path("path").alias("kind"),
                F.coalesce("rows_loaded", F.lit(0)).cast("bigint").alias("rows_loaded"),
                F.coalesce("lines_bad", F.lit(0)).cast("bigint").alias("lines_bad"))
            self.ds.write_batch(COUNTS, report, batch.batch_id)
        finally:
            for parsed in parses:
                parsed.unpersist()
        ledger = archives.select(F.col("path").alias("file"), F.unix_timestamp(F.current_timestamp()).alias("time"),
                                 F.lit(batch.batch_id).alias("batch_id"))
        self.ds.write_batch(LEDGER, ledger, batch.batch_id)

    def check_ledger(self, batch: Batch, tables: dict) -> None:
        """Raise ``LoadedMeanwhile`` if other runs have committed archives of ``batch`` since the plan."""
        new = set(tables.get(LEDGER, {}).get("batches", [])) - self.seen
        if new:
            ledger = self.spark.read.schema(LEDGER_SCHEMA).parquet(*[self.ds.batch_path(LEDGER, b) for b in new])
            mine = self.spark.createDataFrame(batch.archives, "file string, size_bytes bigint")
            taken = {r.file for r in mine.join(ledger, "file", "left_semi").collect()}
            if taken:
                raise LoadedMeanwhile(taken)

    def commit(self, batch: Batch) -> None:
        schemas = {kind: spec.schema() for kind, spec in self.specs.items()}
        self.ds.commit(appends={name: batch.batch_id for name in (*self.specs, COUNTS, LEDGER)},
                       schemas=schemas | {COUNTS: COUNTS_SCHEMA, LEDGER: LEDGER_SCHEMA},
                       profiles={kind: self.profile for kind in self.specs},
                       check=lambda tables: self.check_ledger(batch, tables))
        self.seen.add(batch.batch_id)

    def load(self, batch: Batch) -> Batch:
        """Write and commit what no other run has loaded of a batch."""
        while batch.archives:
            self.write(batch)
            try:
                self.commit(batch)
                break
            except LoadedMeanwhile as taken:
                batch = batch.without(taken.paths)
        return batch

    def run(self, max_batches: int | None = None, argv: Sequence[str] | None = None) -> LoadedArchives:
        """Load pending batches, at most ``max_batches`` of them."""
        record_command(self.ds, list(argv) if argv is not None else ["load_incremental", self.ds.root])
        batches, skipped = self.plan()
        loaded = [self.load(batch) for batch in batches[:max_batches]]
        done = [batch for batch in loaded if batch.archives]
        skipped += sum(len(b.archives) for b in batches[:max_batches]) - sum(len(b.archives) for b in done)
        reader = self.spark.read.schema(COUNTS_SCHEMA)
        report = (reader.parquet(*[self.ds.batch_path(COUNTS, b.batch_id) for b in done]) if done
                  else self.spark.createDataFrame([], COUNTS_SCHEMA))
        return LoadedArchives(report, skipped)


@dataclass
class LoadedArchives:
    """What an incremental run did."""

    report: DataFrame          # per loaded archive: file, kind, rows_loaded, lines_bad
    skipped: int               # candidates that the ledger already had


def load_incremental(spark: SparkSession, root: str, read: Callable[[DataFrame], DataFrame], manifest: DataFrame,
                     batch_size: int = 1000, external_ledger: DataFrame | None = None) -> LoadedArchives:
    """Load every listed archive that no ledger has; see ``IncrementalLoad``."""
    return IncrementalLoad(spark, root, read, manifest, batch_size, external_ledger).run()
