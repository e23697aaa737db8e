"""Ready-made jobs over a data folder of forum tables.

Each ``run_*`` function takes a session and a folder holding the tables
(``archive_lines``, ``archive_files``, ``load_ledger``, ``load_history``,
``community_lists``, ``forum_submissions``, ``forum_comments``), runs one job
with its usual example parameters, and returns the result as a DataFrame.
Jobs that write (loads, layouts, exports) write into a fresh folder under
the session's checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.functions.columns import utc_day
from skein.functions.specs import (COMMENTS_FULL, SUBMISSIONS_FULL, SUBMISSIONS_WIDE, COMMENTS_WIDE,
                                   TableSpec, column, computed, profile)
from skein.operators.quality import dedupe_rows, upsert_by_id
from skein.plans.dataset import Dataset, fresh_batch_id
from skein.plans.extract import export_monthly
from skein.plans.incremental import lines_from_table, load_incremental
from skein.plans.layout import index_tables
from skein.plans.loads import (QUARANTINE, QUARANTINE_SCHEMA, bad_lines, load_archives, load_raw, parse_once,
                               read_raw)
from skein.plans.queries import only_reads
from skein.plans.publish import build_and_publish, current_version, open_published, published_summary
from skein.session import checkpoint_root, work_dir
from skein.sources.archives import parse_slice, select_from_lists
from skein.sources.records import STATUS, filter_by_value_type, lines_of_kind, project, raw_json_fields
from skein.sources.tables import FORUM_COMMENTS, FORUM_SUBMISSIONS, Tables


# --- parsing --------------------------------------------------------------------------

def run_project_submissions_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    return project(lines_of_kind(Tables(spark, data_dir).lines, "submissions"), SUBMISSIONS_WIDE)


def run_project_comments_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    return project(lines_of_kind(Tables(spark, data_dir).lines, "comments"), COMMENTS_WIDE)


def run_filter_by_value_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comment lines whose ``score`` is a true JSON integer."""
    return filter_by_value_type(lines_of_kind(Tables(spark, data_dir).lines, "comments"), "score", "integer")


def run_raw_json_field_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """``edited`` as JSON text and ``retrieved_on`` as an integer, from raw comment lines."""
    lines = lines_of_kind(Tables(spark, data_dir).lines, "comments")
    return raw_json_fields(lines, ["edited"], ["retrieved_on"])


# An example of a table defined by the user: two columns read by name and
# three computed from the whole record.
COMMENT_ACTIVITY_SPEC = TableSpec("comment_activity", (
    computed("id", "string", lambda r: F.concat(F.lit("t1_"), r["id"]), ["id"]),
    column("subreddit"),
    computed("day", "string", lambda r: utc_day(r["created_utc"].try_cast("bigint")), ["created_utc"]),
    computed("body_chars", "bigint", lambda r: F.length(r["body"]), ["body"]),
    computed("replies_to_comment", "boolean", lambda r: r["parent_id"].startswith("t1_"), ["parent_id"]),
), required=("id",))


def run_custom_column_spec(spark: SparkSession, data_dir: str) -> DataFrame:
    return project(lines_of_kind(Tables(spark, data_dir).lines, "comments"), COMMENT_ACTIVITY_SPEC)


def run_scan_selected_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every second comment archive (slice ``[1::2]``) of each community list.

    The base folder is the folder of the first listed path in code-point order.
    """
    t = Tables(spark, data_dir)
    files = t.files
    first = files.agg(F.min("path")).first()[0]
    base = first.rsplit("/", 1)[0] if first else ""
    return select_from_lists(t.community_lists, base, "comments", parse_slice("[1::2]"), listing=files)


# --- loads ----------------------------------------------------------------------------

def _load(spark: SparkSession, data_dir: str, kind: str, profile_name: str) -> DataFrame:
    t = Tables(spark, data_dir)
    root = work_dir(spark, f"load-{kind}-{profile_name}")
    load_archives(spark, root, t.lines, t.files, kind, profile_name)
    return Dataset(spark, root).table(kind)


def run_load_typed_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load(spark, data_dir, "submissions", "full")


def run_load_typed_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load(spark, data_dir, "comments", "full")


def run_load_thin_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load(spark, data_dir, "submissions", "thin")


def run_load_thin_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load(spark, data_dir, "comments", "thin")


def run_load_raw_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    root = work_dir(spark, "load-raw")
    load_raw(spark, root, Tables(spark, data_dir).lines)
    return read_raw(spark, root)


def run_load_incremental_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incremental wide load of every listed archive not in the given ledger."""
    t = Tables(spark, data_dir)
    root = work_dir(spark, "load-incremental")
    return load_incremental(spark, root, lines_from_table(t.lines), t.files, external_ledger=t.ledger).report


# --- layout and publishing ----------------------------------------------------------------

def run_index_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    out = work_dir(spark, "layout")
    database = out.rsplit("/", 1)[-1].replace("-", "_")
    return index_tables(spark, {FORUM_SUBMISSIONS: t.submissions, FORUM_COMMENTS: t.comments}, out, database=database)


def run_build_and_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    root = work_dir(spark, "published")
    build_and_publish(spark, root, t.lines, t.files, ledger=t.ledger)
    return published_summary(spark, root)


def replace_table(spark: SparkSession, root: str, name: str, df: DataFrame) -> DataFrame:
    """Write ``df`` as the whole of table ``name``; readers switch in one commit."""
    ds = Dataset(spark, root)
    bid = fresh_batch_id()
    ds.write_batch(name, df, bid)
    ds.commit(replaces={name: bid}, schemas={name: df.schema})
    return ds.table(name)


def run_dedupe_typed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    root = work_dir(spark, "dedupe")
    return replace_table(spark, root, "comments", dedupe_rows(Tables(spark, data_dir).comments))


def merge_lines(spark: SparkSession, root: str, base: DataFrame, lines: DataFrame, kind: str) -> DataFrame:
    """Replace table ``kind`` of ``root`` by ``base`` merged with newer ``lines``, one row for each id.

    The lines are parsed once.  The merged table and the bad lines, which join
    the quarantine, become visible in one commit.
    """
    spec = profile(kind, "full")
    ds = Dataset(spark, root)
    ds.check_profile(kind, "full")
    parsed = parse_once(lines, spec)
    try:
        bid = fresh_batch_id()
        ds.write_batch(kind, upsert_by_id(base, parsed.where(F.col(STATUS).isNull()), spec), bid, observed=True)
        ds.write_batch(QUARANTINE, bad_lines(parsed), bid)
        ds.commit(replaces={kind: bid}, appends={QUARANTINE: bid},
                  schemas={kind: spec.schema(), QUARANTINE: QUARANTINE_SCHEMA}, profiles={kind: "full"})
    finally:
        parsed.unpersist()
    return ds.table(kind)


def _upsert(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    t = Tables(spark, data_dir)
    base = t.comments if kind == "comments" else t.submissions
    return merge_lines(spark, work_dir(spark, f"upsert-{kind}"), base, lines_of_kind(t.lines, kind), kind)


def run_upsert_comments_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return _upsert(spark, data_dir, "comments")


def run_upsert_submissions_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return _upsert(spark, data_dir, "submissions")


def run_monthly_extract_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    checkpoint_root(spark)
    return export_monthly(t.submissions, t.comments, work_dir(spark, "monthly"))


# --- SQL over a dataset ---------------------------------------------------------------------

def open_dataset(spark: SparkSession, path: str) -> list[str]:
    """Register the tables at ``path`` as temporary views under their names.

    ``path`` is a dataset that a load wrote, the root of published versions, or
    a folder of forum tables.
    """
    loaded = Dataset(spark, path)
    if loaded.tables():
        found = {name: loaded.table(name) for name in loaded.tables()}
    elif current_version(spark, path):
        found = open_published(spark, path)
    else:
        t = Tables(spark, path)
        found = {FORUM_SUBMISSIONS: t.submissions, FORUM_COMMENTS: t.comments}
    for name, table in found.items():
        table.createOrReplaceTempView(name)
    return list(found)


def sql_over_dataset(spark: SparkSession, path: str, sql: str, args: dict | None = None) -> DataFrame:
    """Run the caller's query with bound named parameters over an opened dataset.

    Only queries run: a statement that writes or changes anything can't stand
    in the place of a table, and raises ``ParseException``.  A query that would
    start a program or call Java methods by name raises ``PermissionError``.
    """
    open_dataset(spark, path)
    return only_reads(spark.sql(f"SELECT * FROM (\n{sql}\n)", args=args or {}))


ACTIVE_COMMUNITIES_SQL = """
SELECT subreddit, count(*) AS comments, count(DISTINCT author) AS authors
FROM forum_comments WHERE created_utc >= :start AND created_utc < :end
GROUP BY subreddit
"""


def run_sql_over_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments and authors per community during 2024, through bound parameters."""
    return sql_over_dataset(spark, data_dir, ACTIVE_COMMUNITIES_SQL,
                            {"start": 1704067200, "end": 1735689600})


YEARLY_POSTS_SQL = """
SELECT table_name, date_format(to_utc_timestamp(timestamp_seconds(created_utc), current_timezone()), :period) AS year,
       subreddit, count(*) AS posts, count(DISTINCT author) AS authors
FROM (SELECT 'submissions' AS table_name, created_utc, subreddit, author FROM submissions
      UNION ALL SELECT 'comments', created_utc, subreddit, author FROM comments)
GROUP BY ALL
"""


def run_archives_to_yearly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """From raw archives to an answer: publish both tables, then ask in SQL what each community wrote per year."""
    t = Tables(spark, data_dir)
    root = work_dir(spark, "yearly-report")
    build_and_publish(spark, root, t.lines, t.files)
    return sql_over_dataset(spark, root, YEARLY_POSTS_SQL, {"period": "yyyy"})


# --- single steps of the loaders, as queries over the lines and listing -------------------

def run_project_submissions_full(spark: SparkSession, data_dir: str) -> DataFrame:
    return project(lines_of_kind(Tables(spark, data_dir).lines, "submissions"), SUBMISSIONS_FULL)


def run_project_submissions_thin(spark: SparkSession, data_dir: str) -> DataFrame:
    from skein.functions.specs import SUBMISSIONS_THIN

    return project(lines_of_kind(Tables(spark, data_dir).lines, "submissions"), SUBMISSIONS_THIN)


def run_project_comments_full(spark: SparkSession, data_dir: str) -> DataFrame:
    return project(lines_of_kind(Tables(spark, data_dir).lines, "comments"), COMMENTS_FULL)


def run_project_comments_thin(spark: SparkSession, data_dir: str) -> DataFrame:
    from skein.functions.specs import COMMENTS_THIN

    return project(lines_of_kind(Tables(spark, data_dir).lines, "comments"), COMMENTS_THIN)


def run_quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of archives of either kind that are not one strict JSON object, with the reason."""
    from skein.functions.columns import archive_kind
    from skein.sources.records import quarantine

    lines = Tables(spark, data_dir).lines
    return quarantine(lines.where(archive_kind("file").isNotNull()))


def run_pending_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed archives whose exact path has no ledger row."""
    from skein.plans.incremental import pending_archives

    t = Tables(spark, data_dir)
    cands = t.files.where(F.col("path").endswith(".zst")).select("path", "size_bytes")
    return pending_archives(cands, t.ledger)


PENDING_ARCHIVES_SQL = """
SELECT path, size_bytes FROM archive_files f
WHERE ends_with(path, '.zst') AND NOT EXISTS (SELECT 1 FROM load_ledger l WHERE l.file = f.path)
"""


def run_route_archives_by_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listed file with the table its archive loads into (NULL when it is no archive)."""
    from skein.functions.columns import archive_kind, community_from_path

    files = Tables(spark, data_dir).files
    kind = archive_kind("path")
    return files.select("path", kind.alias("kind"),
                        F.when(kind.isNotNull(), community_from_path("path")).alias("community"))


ROUTE_ARCHIVES_BY_KIND_SQL = """
SELECT path,
       CASE WHEN ends_with(path, '_comments.zst') THEN 'comments'
            WHEN ends_with(path, '_submissions.zst') THEN 'submissions' END AS kind,
       CASE WHEN ends_with(path, '_comments.zst') OR ends_with(path, '_submissions.zst')
            THEN regexp_extract(regexp_extract(path, '[^/]*$', 0), '^(.*)_[^_]*$', 1) END AS community
FROM archive_files
"""


def run_table_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, NULLs, exact distinct values, minimum and maximum of every column of both tables."""
    from skein.plans.layout import column_statistics

    t = Tables(spark, data_dir)
    return (column_statistics(t.submissions, FORUM_SUBMISSIONS)
            .unionByName(column_statistics(t.comments, FORUM_COMMENTS)))


def run_loaded_column_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column statistics of both wide tables after an incremental load, merged from what each batch observed."""
    t = Tables(spark, data_dir)
    root = work_dir(spark, "loaded-statistics")
    load_incremental(spark, root, lines_from_table(t.lines), t.files, external_ledger=t.ledger)
    ds = Dataset(spark, root)
    submissions, comments = (ds.statistics(kind).select(F.lit(kind).alias("table_name"), "*")
                             for kind in ("submissions", "comments"))
    return submissions.unionByName(comments)
