"""A loaded dataset: Parquet tables written in batches, made visible by a commit.

Layout under the dataset root::

    <table>/<batch_id>/part-*.parquet   data of one batch of one table
    <table>/<batch_id>/_statistics/     what its write observed, where that was asked for
    _manifest/<version>.json            which batches of which tables are visible

Each batch is written by an ordinary Spark job (``mode("overwrite")`` on its
own folder, so a retried batch replaces a half-written one).  It becomes
visible only when a new manifest version naming it is created.  A version
file appears whole or not at all and is never replaced, so two writers cannot
both commit the same version; the later one adds its batches to the next.  Several tables (for example data, quarantine and ledger
rows of one load) are committed together by one version, and replacing a
table swaps its batch list in one version, so readers see the old or the new
table whole.  Folders of batches that never got committed stay invisible.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from skein.plans import statistics
from skein.session import HadoopFS

MANIFEST_DIR = "_manifest"
#: Times a commit is tried again because other writers took its version.
COMMIT_ATTEMPTS = 50


class LoadRefused(ValueError):
    """The load was refused before any data became visible."""


def _same_profile(name: str, existing: str | None, wanted: str) -> None:
    if existing not in (None, wanted):
        raise LoadRefused(f"table {name} was created with the {existing} profile, not {wanted}")


def fresh_batch_id() -> str:
    return f"b{uuid.uuid4().hex[:20]}"


class Dataset:
    """Tables of one dataset root; see the module docstring for the layout."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fs = HadoopFS(spark, self.root)

    # -- manifest -------------------------------------------------------------

    def _versions(self) -> list[int]:
        out = []
        for path, _size, is_dir, _mt in self.fs.list(f"{self.root}/{MANIFEST_DIR}"):
            name = path.rsplit("/", 1)[-1]
            if not is_dir and name.endswith(".json") and name[:-5].isdigit():
                out.append(int(name[:-5]))
        return sorted(out)

    def state(self) -> tuple[int, dict]:
        versions = self._versions()
        if not versions:
            return 0, {"tables": {}}
        v = versions[-1]
        text = self.fs.read_text(f"{self.root}/{MANIFEST_DIR}/{v:010d}.json")
        return v, json.loads(text)

    def commit(self, appends: Mapping[str, str] | None = None,
               replaces: Mapping[str, str] | None = None,
               schemas: Mapping[str, T.StructType] | None = None,
               profiles: Mapping[str, str] | None = None,
               check: Callable[[dict], None] | None = None) -> int:
        """Make written batches visible in one new manifest version.

        A table keeps the profile that it was created with: rows of another
        profile are refused.  ``check`` sees the tables that the new version
        follows, and stops the commit by raising an error.
        """
        for _ in range(COMMIT_ATTEMPTS):
            v, st = self.state()
            if check is not None:
                check(st["tables"])
            self._apply(st, appends, replaces, schemas, profiles)
            self.fs.mkdirs(f"{self.root}/{MANIFEST_DIR}")
            try:
                self.fs.create_text(f"{self.root}/{MANIFEST_DIR}/{v + 1:010d}.json", json.dumps(st, sort_keys=True))
                return v + 1
            except FileExistsError:
                continue
        raise RuntimeError(f"other writers keep committing to {self.root}")

    def check_profile(self, name: str, wanted: str) -> None:
        """Refuse rows of profile ``wanted`` for a table that was created with another."""
        _same_profile(name, self.profile(name), wanted)

    @staticmethod
    def _apply(st: dict, appends, replaces, schemas, profiles) -> None:
        tables = st.setdefault("tables", {})
        for name, bid in (appends or {}).items():
            entry = tables.setdefault(name, {"batches": []})
            if bid not in entry["batches"]:
                entry["batches"].append(bid)
        for name, bid in (replaces or {}).items():
            entry = tables.setdefault(name, {"batches": []})
            entry["batches"] = [bid]
        for name, schema in (schemas or {}).items():
            tables.setdefault(name, {"batches": []})["schema"] = schema.json()
        for name, prof in (profiles or {}).items():
            entry = tables.setdefault(name, {"batches": []})
            _same_profile(name, entry.get("profile"), prof)
            entry["profile"] = prof

    # -- data -----------------------------------------------------------------

    def batch_path(self, table: str, batch_id: str) -> str:
        return f"{self.root}/{table}/{batch_id}"

    def write_batch(self, table: str, df: DataFrame, batch_id: str, observed: bool = False) -> str:
        """Write (or rewrite) one batch folder; invisible until committed.

        With ``observed`` the write also gathers the batch's column statistics.
        """
        path = self.batch_path(table, batch_id)
        if observed:
            statistics.write_observed(df, path)
        else:
            df.write.mode("overwrite").parquet(path)
        return path

    def tables(self) -> list[str]:
        return sorted(self.state()[1]["tables"])

    def has_table(self, name: str) -> bool:
        return name in self.state()[1]["tables"]

    def profile(self, name: str) -> str | None:
        return self.state()[1]["tables"].get(name, {}).get("profile")

    def batches(self, name: str) -> list[str]:
        return list(self.state()[1]["tables"].get(name, {}).get("batches", []))

    def table(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """The visible rows of a table (empty with its schema if it has no batch)."""
        entry = self.state()[1]["tables"].get(name)
        if entry is None and schema is None:
            raise KeyError(f"no table {name!r} in {self.root}")
        if entry is not None and entry.get("schema"):
            schema = T.StructType.fromJson(json.loads(entry["schema"]))
        paths = [self.batch_path(name, b) for b in (entry or {}).get("batches", [])]
        if not paths:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(*paths)

    def statistics(self, name: str) -> DataFrame:
        """One row for each column of a table, merged from what its batches keep; see ``skein.plans.statistics``.

        Only batches that were written without statistics are read.
        """
        schema = self.table(name).schema
        kept, bare = [], []
        for batch in self.batches(name):
            path = self.batch_path(name, batch)
            (kept if self.fs.exists(f"{path}/{statistics.FOLDER}/_SUCCESS") else bare).append(path)
        parts = []
        if kept:
            reader = self.spark.read.schema(statistics.statistics_schema(schema))
            parts.append(reader.parquet(*[f"{path}/{statistics.FOLDER}" for path in kept]))
        if bare or not kept:
            rows = self.spark.read.schema(schema).parquet(*bare) if bare else self.spark.createDataFrame([], schema)
            parts.append(statistics.gather(rows))
        return statistics.merge(parts, schema)
