"""A folder of named, versioned tables with atomic replace and atomic append.

Every write goes to a hidden pending folder first (Spark's file index skips
names starting with ``_``), and becomes visible through one directory rename:

* ``replace`` commits the pending folder as ``<table>/v=<n>``; readers see the
  highest committed version, so a failed run leaves the previous version
  readable and a job may read a table it is replacing.
* ``append`` commits the pending folder as ``<table>/batch=<n>``; readers see
  all committed batches. A batch may carry side tables (for example the names
  of the files it loaded) that commit in the same rename.

The store never deletes anything; old versions are kept for readers that
started before a switch, and retention is left to the operator.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

STORE_DIR_CONF = "spark.jobsight.store.dir"

_VERSION = re.compile(r"^v=(\d+)$")
_BATCH = re.compile(r"^batch=(\d+)$")


def store_root(spark: SparkSession) -> str:
    """The store folder: ``spark.jobsight.store.dir`` if set, else a folder in the SQL warehouse."""
    root = spark.conf.get(STORE_DIR_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/jobsight"
    return root.rstrip("/")


class TableStore:
    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt

    @classmethod
    def for_session(cls, spark: SparkSession) -> TableStore:
        return cls(spark, store_root(spark))

    # -- file system -----------------------------------------------------
    def _path(self, p: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(p)

    def _fs(self, p: str):
        return self._path(p).getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _children(self, folder: str, pattern: re.Pattern) -> list[tuple[int, str]]:
        fs = self._fs(folder)
        path = self._path(folder)
        if not fs.exists(path):
            return []
        out = []
        for status in fs.listStatus(path):
            m = pattern.match(status.getPath().getName())
            if m and status.isDirectory():
                out.append((int(m.group(1)), status.getPath().toString()))
        return sorted(out)

    def _rename(self, source: str, target: str) -> None:
        if not self._fs(source).rename(self._path(source), self._path(target)):
            raise RuntimeError(f"could not move {source} to {target}")

    def _commit(self, pending: str, table: str, prefix: str, pattern: re.Pattern) -> str:
        fs = self._fs(pending)
        folder = f"{self.root}/{table}"
        for _ in range(100):
            existing = self._children(folder, pattern)
            n = existing[-1][0] + 1 if existing else 1
            target = f"{folder}/{prefix}={n:08d}"
            # Renaming onto an existing folder would nest the pending folder
            # inside it on some file systems, so a taken number is skipped.
            if not fs.exists(self._path(target)) and fs.rename(self._path(pending), self._path(target)):
                return target
        raise RuntimeError(f"could not commit {pending} into {folder}")

    def _pending(self, table: str) -> str:
        return f"{self.root}/{table}/_pending-{uuid.uuid4().hex}"

    # -- tables ----------------------------------------------------------
    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def exists(self, table: str) -> bool:
        folder = self.path(table)
        return bool(self._children(folder, _VERSION) or self._children(folder, _BATCH))

    def current_version(self, table: str) -> str | None:
        versions = self._children(self.path(table), _VERSION)
        return versions[-1][1] if versions else None

    def replace(self, table: str, df: DataFrame, marks: dict[str, object] | None = None, **side: DataFrame) -> DataFrame:
        """Write ``df`` as the table's new version and switch to it; returns that version, also if others follow.

        Side tables and marks (small named values, such as how much input the
        version covers) are kept inside the version under hidden names and
        switch with it.
        """
        pending = self._pending(table)
        df.write.format(self.fmt).save(pending)
        for name, side_df in side.items():
            side_df.write.format(self.fmt).save(f"{pending}/_{name}")
        fs = self._fs(pending)
        for name, value in (marks or {}).items():
            fs.mkdirs(self._path(f"{pending}/_mark-{name}={value}"))
        version = self._commit(pending, table, "v", _VERSION)
        return self.spark.read.format(self.fmt).schema(df.schema).load(version)

    def batch_marks(self, table: str, name: str) -> list[str]:
        """The values of a mark over all committed batches of an appended table."""
        prefix = f"_mark-{name}="
        out = []
        for _, batch in self._children(self.path(table), _BATCH):
            for status in self._fs(batch).listStatus(self._path(batch)):
                entry = status.getPath().getName()
                if entry.startswith(prefix):
                    out.append(entry[len(prefix):])
        return out

    def read_mark(self, table: str, name: str) -> str | None:
        """A mark of the current version, or None; a directory listing, no Spark job."""
        version = self.current_version(table)
        if version is None:
            return None
        prefix = f"_mark-{name}="
        for status in self._fs(version).listStatus(self._path(version)):
            entry = status.getPath().getName()
            if entry.startswith(prefix):
                return entry[len(prefix):]
        return None

    def read_side(self, table: str, name: str) -> DataFrame | None:
        """A side table of the current version, or None."""
        version = self.current_version(table)
        if version is None:
            return None
        path = f"{version}/_{name}"
        if not self._fs(path).exists(self._path(path)):
            return None
        return self.spark.read.format(self.fmt).load(path)

    def append(
        self, table: str, df: DataFrame, batch_no: int | None = None, marks: dict[str, object] | None = None, **side: DataFrame
    ) -> str | None:
        """Commit ``df`` (and optional side tables) as one new batch of the table.

        With ``batch_no`` the batch takes that number, and a batch already
        committed under it is left alone (returns None): replaying the same
        numbered batch appends nothing.
        """
        if batch_no is not None:
            target = f"{self.path(table)}/batch={batch_no:08d}"
            if self._fs(target).exists(self._path(target)):
                return None
        pending = self._pending(table)
        df.write.format(self.fmt).save(f"{pending}/rows")
        for name, side_df in side.items():
            side_df.write.format(self.fmt).save(f"{pending}/{name}")
        for name, value in (marks or {}).items():
            self._fs(pending).mkdirs(self._path(f"{pending}/_mark-{name}={value}"))
        if batch_no is None:
            return self._commit(pending, table, "batch", _BATCH)
        self._fs(pending).mkdirs(self._path(self.path(table)))
        if self._fs(pending).rename(self._path(pending), self._path(target)):
            return target
        if self._fs(target).exists(self._path(target)):
            return None  # another attempt at this batch was faster
        raise RuntimeError(f"could not commit {pending} as {target}")

    def stage(self, table: str, df: DataFrame, part_by: str, split_by: str) -> str:
        """Write the rows of several batches into a hidden folder, in one pass.

        ``part_by`` names the part of a batch that a row belongs to, ``split_by``
        its batch. ``commit_split`` then publishes one batch at a time, so a long
        load can stop and resume between batches.
        """
        staged = self._pending(table)
        df.write.format(self.fmt).partitionBy(split_by, part_by).save(staged)
        return staged

    def commit_split(self, table: str, staged: str, part_by: str, split_by: str, value) -> str:
        """Publish the rows of one ``split_by`` value of a staged write as one new batch."""
        folder = f"{staged}/{split_by}={value}"
        for status in self._fs(folder).listStatus(self._path(folder)):
            part = status.getPath().getName()
            self._rename(f"{folder}/{part}", f"{folder}/{part.removeprefix(f'{part_by}=')}")
        return self._commit(folder, table, "batch", _BATCH)

    def batches(self, table: str, after: int = -1) -> list[int]:
        """The numbers above ``after`` of an appended table's batches."""
        return [n for n, _ in self._children(self.path(table), _BATCH) if n > after]

    def read(self, table: str, schema: T.StructType | None = None, part: str = "rows", after: int = -1) -> DataFrame | None:
        """The current contents: latest version of a replaced table, or all batches (numbered above ``after``) of an appended one."""
        folder = self.path(table)
        versions = self._children(folder, _VERSION)
        if versions:
            paths = [versions[-1][1]]
        else:
            paths = [f"{p}/{part}" for n, p in self._children(folder, _BATCH) if n > after]
            paths = [p for p in paths if self._fs(p).exists(self._path(p))]
        if not paths:
            if schema is None:
                return None
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.format(self.fmt)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.load(paths)


def checkpoint_dir(spark: SparkSession) -> str:
    """The folder shared by the cluster that the session names in ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder:
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def durable(df: DataFrame) -> DataFrame:
    """Cut a long lineage by checkpointing into the cluster's shared checkpoint folder.

    A reliable checkpoint survives the loss of the executors that computed it.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame) -> DataFrame:
    """Cut a long lineage by writing ``df`` as a table into the checkpoint folder and reading it back.

    For loops: a checkpoint keeps the size that Spark had guessed for its plan,
    and guesses multiply with every join of every round. A table's size is known.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
