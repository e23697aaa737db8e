"""Table definitions as lists of columns.

A table is a list of ``ColumnSpec``: each column is either read from the
record's key of the same name and converted to its type, or computed from the
whole parsed record by a function that returns a Spark ``Column``.  The list
compiles into a single ``select``, so a custom column costs no more than a
built-in one.

The record handed to a compute function is a struct whose fields hold the text
of the JSON values of the keys listed in ``reads`` (strings unquoted, numbers
and booleans as written, nested values as compact JSON, missing keys NULL).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import types as T

from skein.functions.columns import (COMMENT_PREFIX, SUBMISSION_PREFIX,
                                     loose_bigint, loose_boolean, prefix_id)

_TYPES = {
    "string": T.StringType(),
    "bigint": T.LongType(),
    "boolean": T.BooleanType(),
}


@dataclass(frozen=True)
class ColumnSpec:
    """One output column: ``name``, Spark type name, and how to fill it."""

    name: str
    dtype: str = "string"
    compute: Callable[[Column], Column] | None = None
    reads: tuple[str, ...] = ()

    @property
    def keys(self) -> tuple[str, ...]:
        return self.reads if self.compute is not None else (self.name,)

    def expr(self, record: Column) -> Column:
        if self.compute is not None:
            value = self.compute(record)
            return value.cast(_TYPES[self.dtype]).alias(self.name)
        text = record[self.name]
        if self.dtype == "bigint":
            value = loose_bigint(text)
        elif self.dtype == "boolean":
            value = loose_boolean(text)
        else:
            value = text
        return value.cast(_TYPES[self.dtype]).alias(self.name)


@dataclass(frozen=True)
class TableSpec:
    """A table profile: its columns and the keys a good record must carry."""

    name: str
    columns: tuple[ColumnSpec, ...]
    required: tuple[str, ...] = field(default=())

    @property
    def keys(self) -> list[str]:
        seen: dict[str, None] = {}
        for c in self.columns:
            for k in c.keys:
                seen[k] = None
        for k in self.required:
            seen[k] = None
        return list(seen)

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, _TYPES[c.dtype]) for c in self.columns])

    def select_exprs(self, record: Column) -> list[Column]:
        return [c.expr(record) for c in self.columns]

    def thin(self, n: int, name: str) -> "TableSpec":
        return TableSpec(name, self.columns[:n], self.required)


def column(name: str, dtype: str = "string") -> ColumnSpec:
    return ColumnSpec(name, dtype)


def computed(name: str, dtype: str, fn: Callable[[Column], Column],
             reads: Sequence[str]) -> ColumnSpec:
    return ColumnSpec(name, dtype, fn, tuple(reads))


def _prefixed(prefix: str) -> ColumnSpec:
    return computed("id", "string", lambda r: prefix_id(r["id"], prefix), ["id"])


SUBMISSIONS_FULL = TableSpec("submissions", (
    column("subreddit"),
    _prefixed(SUBMISSION_PREFIX),
    column("created_utc", "bigint"),
    column("author"),
    column("is_self", "boolean"),
    column("title"),
    column("score", "bigint"),
    column("num_comments", "bigint"),
    column("hidden", "boolean"),
    column("over_18", "boolean"),
    column("url"),
    column("selftext"),
    column("author_flair_text"),
), required=("id",))

SUBMISSIONS_THIN = SUBMISSIONS_FULL.thin(8, "submissions")

COMMENTS_FULL = TableSpec("comments", (
    column("subreddit"),
    column("author"),
    _prefixed(COMMENT_PREFIX),
    column("link_id"),
    column("created_utc", "bigint"),
    column("score", "bigint"),
    column("parent_id"),
    column("controversiality", "bigint"),
    column("distinguished"),
    column("gilded", "bigint"),
    column("body"),
    column("author_flair_text"),
), required=("id",))

COMMENTS_THIN = COMMENTS_FULL.thin(6, "comments")

SUBMISSIONS_WIDE = TableSpec("submissions", (
    column("subreddit"),
    column("id"),
    column("created_utc", "bigint"),
    column("author"),
    column("hidden", "boolean"),
    column("is_self", "boolean"),
    column("domain"),
    column("num_comments", "bigint"),
    column("over_18", "boolean"),
    column("score", "bigint"),
    column("subreddit_id"),
    column("title"),
    column("url"),
    column("selftext"),
))

COMMENTS_WIDE = TableSpec("comments", (
    column("subreddit"),
    column("author"),
    column("id"),
    column("link_id"),
    column("parent_id"),
    column("controversiality", "bigint"),
    column("created_utc", "bigint"),
    column("distinguished"),
    column("downs", "bigint"),
    column("gilded", "bigint"),
    column("score", "bigint"),
    column("score_hidden", "boolean"),
    column("subreddit_id"),
    column("name"),
    column("body"),
    column("moderator"),
))

PROFILES: dict[tuple[str, str], TableSpec] = {
    ("submissions", "full"): SUBMISSIONS_FULL,
    ("submissions", "thin"): SUBMISSIONS_THIN,
    ("submissions", "wide"): SUBMISSIONS_WIDE,
    ("comments", "full"): COMMENTS_FULL,
    ("comments", "thin"): COMMENTS_THIN,
    ("comments", "wide"): COMMENTS_WIDE,
}


def profile(kind: str, name: str = "full") -> TableSpec:
    try:
        return PROFILES[(kind, name)]
    except KeyError:
        raise ValueError(f"unknown table profile {name!r} for {kind!r}") from None


def wide_profile(kind: str, prefix_ids: bool = False) -> TableSpec:
    """The wide profile of a kind; ``prefix_ids`` adds the kind prefix to ``id``.

    Wide ids are bare by default, so they do not match ``link_id`` or
    ``parent_id``; prefixed ids make the wide tables joinable like the full ones.
    """
    spec = PROFILES[(kind, "wide")]
    if not prefix_ids:
        return spec
    prefix = COMMENT_PREFIX if kind == "comments" else SUBMISSION_PREFIX
    cols = tuple(_prefixed(prefix) if c.name == "id" else c for c in spec.columns)
    return TableSpec(spec.name, cols, spec.required)


def raw_spec() -> TableSpec:
    """The raw profile's parsed fields; ``sub`` and ``body`` come from the file and line."""
    return TableSpec("raw", (
        computed("time", "bigint", lambda r: loose_bigint(r["created_utc"]), ["created_utc"]),
        column("author"),
    ))


__all__ = [
    "ColumnSpec", "TableSpec", "column", "computed", "profile", "raw_spec", "wide_profile", "PROFILES",
    "SUBMISSIONS_FULL", "SUBMISSIONS_THIN", "SUBMISSIONS_WIDE",
    "COMMENTS_FULL", "COMMENTS_THIN", "COMMENTS_WIDE",
]
