"""From a choice of communities or files to a loaded table in one call."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.plans.dataset import Dataset, LoadRefused, fresh_batch_id
from skein.plans.loads import append_parsed, parse_once, record_command
from skein.functions.specs import profile
from skein.session import work_dir
from skein.sources.archives import expand_patterns, parse_slice, select_from_lists
from skein.sources.records import STATUS
from skein.sources.tables import Tables


def choose_archives(listing: DataFrame, kind: str, names: DataFrame | None = None, base: str = "",
                    patterns: Sequence[str] = (), cut: str = "[:]") -> DataFrame:
    """The archives ``(path, size_bytes)`` that a community list or file patterns name.

    ``names(list_name, body)`` holds the list: ``base/<name>_<kind>.zst`` for each
    of its names, of which the slice ``cut`` is kept, repeats included.  With
    ``patterns`` the listed files that match are taken.  If the listing lacks
    any file that is named, even one outside the slice, ``LoadRefused`` is raised.
    With neither, all archives directly in ``base`` are taken, if there are any.
    """
    if patterns:
        try:
            found = expand_patterns(listing, patterns)
        except FileNotFoundError as missing:
            raise LoadRefused(str(missing)) from missing
        return found.where(F.col("path").endswith(f"_{kind}.zst")).select("path", "size_bytes")
    if names is None:
        inside = F.substring_index("path", "/", base.rstrip("/").count("/") + 1) == base.rstrip("/")
        direct = F.size(F.split("path", "/")) == base.rstrip("/").count("/") + 2
        return listing.where(inside & direct & F.col("path").endswith(f"_{kind}.zst")).select("path", "size_bytes")
    missing = select_from_lists(names, base, kind, listing=listing).where(~F.col("listed")).select("path").take(5)
    if missing:
        raise LoadRefused("archives not found: " + ", ".join(r.path for r in missing))
    sizes = listing.select("path", "size_bytes").dropDuplicates(["path"])
    return select_from_lists(names, base, kind, parse_slice(cut)).select("path").join(sizes, "path")


def load_chosen(spark: SparkSession, root: str, read: Callable[[DataFrame], DataFrame], chosen: DataFrame,
                kind: str, profile_name: str = "full", argv: Sequence[str] = ("load_chosen",)) -> tuple[int, int, int]:
    """Append the chosen archives to table ``kind`` of ``root``: (archives, rows loaded, bad lines).

    ``read`` gives the lines of a table of archives (see
    ``skein.plans.incremental``).  Each archive is read once; one chosen twice
    is loaded twice.
    """
    ds = Dataset(spark, root)
    record_command(ds, list(argv))
    ds.check_profile(kind, profile_name)
    times = chosen.groupBy("path").agg(F.count(F.lit(1)).alias("_times"), F.first("size_bytes").alias("size_bytes"))
    lines = (read(times.select("path", "size_bytes")).join(times.select(F.col("path").alias("file"), "_times"), "file")
             .withColumn("_copy", F.explode(F.sequence(F.lit(1), "_times"))).drop("_times", "_copy"))
    parsed = parse_once(lines, profile(kind, profile_name))
    try:
        append_parsed(ds, kind, profile_name, parsed, fresh_batch_id())
        good = F.col(STATUS).isNull()
        loaded, bad = parsed.agg(F.count_if(good), F.count_if(~good)).first()
    finally:
        parsed.unpersist()
    return chosen.count(), loaded, bad


def run_load_selected_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every second archive of each community list, and all archives of their folder.

    One row for each list and one, ``*``, for the folder.  Each has a dataset of its own.
    """
    from skein.plans.incremental import lines_from_table

    t = Tables(spark, data_dir)
    first = t.files.agg(F.min("path")).first()[0] or ""
    base = first.rsplit("/", 1)[0]
    root = work_dir(spark, "selected")
    # One load for each list, as a user would start them.
    runs = [(r.list_name, "[1::2]", {"names": t.community_lists.where(F.col("list_name") == r.list_name), "base": base})
            for r in t.community_lists.select("list_name").distinct().orderBy("list_name").toLocalIterator()]
    runs.append(("*", "[:]", {"base": base}))
    results = []
    for number, (name, cut, choice) in enumerate(runs):
        try:
            chosen = choose_archives(t.files, "comments", cut=cut, **choice)
            counts = load_chosen(spark, f"{root}/{number}", lines_from_table(t.lines), chosen, "comments",
                                 argv=["load_chosen", name, cut])
            results.append((name, False, *counts))
        except LoadRefused:
            results.append((name, True, 0, 0, 0))
    return spark.createDataFrame(results, "selection string, refused boolean, archives bigint, "
                                          "rows_loaded bigint, lines_bad bigint")
