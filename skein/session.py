"""Session settings, work folders and file-system calls through Hadoop.

File operations go through Hadoop's ``FileSystem`` so the same code works on a
local disk, HDFS or an object store.  They only touch metadata on the driver;
data always moves through Spark jobs.
"""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and work tables.

    It is the session's ``spark.checkpoint.dir``.  Only a local session may
    leave it unset; a new temporary folder is then created and set.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="skein-checkpoints-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/skein-work/{name}-{uuid.uuid4().hex[:12]}"


class HadoopFS:
    """Small wrapper over Hadoop's FileSystem for driver-side metadata calls."""

    def __init__(self, spark: SparkSession, path: str):
        self._gateway = spark.sparkContext._gateway
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._path(path).getFileSystem(self._conf)

    def _path(self, p: str):
        return self._jvm.org.apache.hadoop.fs.Path(p)

    def qualified(self, p: str) -> str:
        """The path with its scheme; a local one without, as ordinary file calls take it."""
        full = self._fs.makeQualified(self._path(p)).toString()
        return full[len("file:"):] if full.startswith("file:") else full

    def exists(self, p: str) -> bool:
        return bool(self._fs.exists(self._path(p)))

    def is_dir(self, p: str) -> bool:
        return self.exists(p) and bool(self._fs.getFileStatus(self._path(p)).isDirectory())

    def mkdirs(self, p: str) -> None:
        self._fs.mkdirs(self._path(p))

    def list(self, p: str) -> list[tuple[str, int, bool, int]]:
        """(path, size, is_dir, modified_ms) of the entries of a folder, sorted by path."""
        if not self.exists(p):
            return []
        out = []
        for st in self._fs.listStatus(self._path(p)):
            out.append((st.getPath().toString(), int(st.getLen()), bool(st.isDirectory()),
                        int(st.getModificationTime())))
        return sorted(out)

    def rename(self, src: str, dst: str) -> bool:
        return bool(self._fs.rename(self._path(src), self._path(dst)))

    def delete(self, p: str, recursive: bool = True) -> bool:
        return bool(self._fs.delete(self._path(p), recursive))

    def write_bytes(self, p: str, data: bytes, overwrite: bool = True) -> None:
        """Write a small file; with ``overwrite=False`` creation fails if it exists."""
        out = self._fs.create(self._path(p), overwrite)
        try:
            out.write(bytearray(data))
        finally:
            out.close()

    def write_text(self, p: str, text: str, overwrite: bool = True) -> None:
        self.write_bytes(p, text.encode("utf-8"), overwrite)

    def read_text(self, p: str) -> str | None:
        if not self.exists(p):
            return None
        stream = self._fs.open(self._path(p))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def _write_whole(self, p: str, text: str, mode: str) -> None:
        """Write under another name, then move into place in one step (``mode``: NONE or OVERWRITE)."""
        tmp = self._path(f"{p}.{uuid.uuid4().hex}.tmp")
        self.write_text(tmp.toString(), text)
        kinds = getattr(self._jvm.org.apache.hadoop.fs, "Options$Rename")
        options = self._gateway.new_array(kinds, 1)
        options[0] = getattr(kinds, mode)
        context = self._jvm.org.apache.hadoop.fs.FileContext.getFileContext(
            self._fs.makeQualified(tmp).toUri(), self._conf)
        try:
            context.rename(self._fs.makeQualified(tmp), self._fs.makeQualified(self._path(p)), options)
        except Exception:
            self._fs.delete(tmp, False)
            raise

    def replace_text(self, p: str, text: str) -> None:
        """Write a small file so that readers see the old or the new content whole."""
        self._write_whole(p, text, "OVERWRITE")

    def create_text(self, p: str, text: str) -> None:
        """Write a small new file that readers see whole; ``FileExistsError`` if there is one already."""
        try:
            self._write_whole(p, text, "NONE")
        except Exception as exc:
            if self.exists(p):
                raise FileExistsError(p) from exc
            raise


def ship_package(spark: SparkSession) -> None:
    """Make ``skein`` importable in Python workers, like ``--py-files``.

    Only needed for jobs that run Python code in tasks (the archive reader and
    the folder export).  The package is zipped once per session into the
    checkpoint folder and added with ``addPyFile``; a package installed on
    the executors makes this a no-op in effect.
    """
    import io
    import os
    import zipfile

    flag = "spark.skein.pyfile"
    if spark.conf.get(flag, None):
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _dirs, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    target = f"{work_dir(spark, 'pyfiles')}/skein.zip"
    fs = HadoopFS(spark, target)
    fs.write_bytes(target, buf.getvalue())
    spark.sparkContext.addPyFile(target)
    spark.conf.set(flag, target)


def write_and_read(df, name: str = "table"):
    """Write ``df`` once as a Parquet table under the checkpoint folder and read it back.

    Cuts the lineage like ``checkpoint()`` and also resets the planner's size
    estimate to the real file size (a checkpoint keeps the estimate of the
    plan it replaced, which self-joins square round after round).
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/skein-tables/{name}-{uuid.uuid4().hex[:16]}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def in_buckets(df, keys: list[str], buckets: int):
    """``df`` written once in one sorted file for each bucket of ``keys``; joins on them don't shuffle this table.

    Spark keeps the buckets of a table in the catalog, so it is entered there, under a name of its own,
    until the block ends.
    """
    spark = df.sparkSession
    table = f"skein_{uuid.uuid4().hex[:16]}"
    (df.repartition(buckets, *keys).write.bucketBy(buckets, *keys).sortBy(*keys)
     .option("path", f"{checkpoint_root(spark)}/skein-tables/{table}").saveAsTable(table))
    try:
        yield spark.table(table)
    finally:
        spark.sql(f"DROP TABLE {table}")


def estimated_bytes(df) -> int:
    """The optimizer's size estimate of ``df`` in bytes (from file sizes; no job runs)."""
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return size if isinstance(size, int) else int(size.toString())


def partitions_for(df, target_bytes: int) -> int:
    """Number of partitions that gives about ``target_bytes`` of input each.

    When the optimizer has no real estimate (it then reports about 2**63),
    the session's ``spark.sql.shuffle.partitions`` is used.
    """
    size = estimated_bytes(df)
    if size >= 2 ** 62:
        return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return int(max(1, -(-size // target_bytes)))
