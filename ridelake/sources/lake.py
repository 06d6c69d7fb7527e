"""A folder of tables published together through a commit log.

Each table is a list of immutable segments (Parquet folders or files). A job
writes new segments into fresh folders and then publishes them, for one or
several tables at once, by writing a single commit record. Readers resolve
the latest commit, so a job that stops before its commit leaves every table
as it was, and a rerun simply writes new folders. Nothing is ever
overwritten or deleted, which also makes the layout safe on object stores
and with executors lost mid-write.

Layout::

    <root>/_commits/<commit id>/part-*.json   one record per commit
    <root>/<table>/<uuid>/...                 segment data

A segment is ``{"path": ..., "key": ..., "exclude_files": [...]}``. ``key``
names the partition a segment holds (for example one pickup date), so a
job can replace single partitions; ``exclude_files`` hides rows of given
``source_file`` values (used to drop rows of landings that never finished).

One writer per lake is assumed: two jobs committing at once fail the
second commit instead of losing the first.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("commit", T.LongType(), False),
        T.StructField("committed_at", T.StringType(), False),
        T.StructField("tables", T.StringType(), False),
        T.StructField("meta", T.StringType(), False),
    ]
)

PARTITION_COLUMN = "_segment_key"


@dataclass
class Change:
    """How a commit changes one table."""

    mode: str  # "replace", "append" or "replace_keys"
    segments: list[dict]
    schema: T.StructType | None = None
    # For "replace_keys": keys whose old segments go even if no new segment has them.
    keys: list[str] = field(default_factory=list)
    # Makes the table a view over the segments: a row filter and output columns.
    where: str | None = None
    columns: list[str] | None = None


@dataclass
class LakeState:
    commit: int = -1
    tables: dict = field(default_factory=dict)
    meta: dict = field(default_factory=dict)


class Lake:
    """Tables under ``root`` published atomically through a commit log."""

    def __init__(self, spark: SparkSession, root: str, new: bool = False):
        """Open the lake at ``root``; ``new=True`` states the folder has no commits yet."""
        self.spark = spark
        self.root = root.rstrip("/")
        self._state: LakeState | None = LakeState() if new else None

    # ------------------------------------------------------------ state

    @property
    def commits_path(self) -> str:
        return f"{self.root}/_commits"

    def refresh(self) -> LakeState:
        """Read the latest finished commit record, and only that one, unless it is the one last seen."""
        latest = self._latest_finished()
        if latest is not None and self._state is not None and int(latest) == self._state.commit:
            return self._state
        if latest is not None:
            r = self.spark.read.schema(COMMIT_SCHEMA).json(f"{self.commits_path}/{latest}").first()
            self._state = LakeState(r["commit"], json.loads(r["tables"]), json.loads(r["meta"]))
        else:
            self._state = LakeState()
        return self._state

    def _latest_finished(self) -> str | None:
        """Folder name of the newest commit that was written to its end."""
        for name in sorted(subfolders(self.spark, self.commits_path), reverse=True):
            if path_exists(self.spark, f"{self.commits_path}/{name}/_SUCCESS"):
                return name
        return None

    @property
    def state(self) -> LakeState:
        return self._state if self._state is not None else self.refresh()

    def has_table(self, name: str) -> bool:
        return name in self.state.tables

    def meta(self, key: str, default=None):
        return self.state.meta.get(key, default)

    # ------------------------------------------------------------- read

    def schema(self, name: str) -> T.StructType:
        return T.StructType.fromJson(json.loads(self.state.tables[name]["schema"]))

    def segments(self, name: str) -> list[dict]:
        return list(self.state.tables[name]["segments"])

    def read(self, name: str, keys=None) -> DataFrame:
        """The table's current rows; with ``keys``, only segments of those keys.

        A table may be a view over stored segments: its entry then carries
        the stored schema, a row filter and the columns to return.
        """
        entry = self.state.tables[name]
        schema = self.schema(name)
        segs = self.segments(name)
        if keys is not None:
            wanted = {str(k) for k in keys}
            segs = [s for s in segs if s.get("key") in wanted]
        df = read_segments(self.spark, segs, schema)
        if entry.get("where"):
            df = df.where(entry["where"])
        if entry.get("columns"):
            df = df.select(*entry["columns"])
        return df

    # ------------------------------------------------------------ write

    def new_path(self, name: str) -> str:
        """A fresh folder for new data of table ``name``."""
        return f"{self.root}/{name}/{dt.datetime.now(dt.UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"

    def write(self, name: str, df: DataFrame, key_column: str | None = None,
              rebalance: bool = True) -> Change:
        """Write ``df`` to a fresh folder and describe it as segments (not yet published).

        With ``key_column`` the rows are split into one segment per value of
        that column, so later commits can replace single keys. ``rebalance``
        shuffles rows by key first so each key lands in few files; leave it
        off for keys with very few values, where every task writing its own
        share is cheaper than a shuffle.
        """
        path = self.new_path(name)
        if key_column is None:
            df.write.parquet(path)
            return Change("replace", [{"path": path}], df.schema)
        # Rebalancing on the key keeps each key in few files, while adaptive
        # execution still splits a key too large for one task.
        out = df.withColumn(PARTITION_COLUMN, F.col(key_column).cast("string"))
        if rebalance:
            out = out.hint("rebalance", PARTITION_COLUMN)
        out.write.partitionBy(PARTITION_COLUMN).parquet(path)
        keys = sorted(
            name.split("=", 1)[1] for name in subfolders(self.spark, path) if name.startswith(PARTITION_COLUMN + "=")
        )
        segs = [{"path": f"{path}/{PARTITION_COLUMN}={k}", "key": k} for k in keys]
        return Change("replace_keys", segs, df.schema)

    def commit(self, changes: dict[str, Change], meta: dict | None = None) -> LakeState:
        """Publish all ``changes`` (and merged ``meta``) as one commit.

        If another writer committed since this lake object last read the
        state, the commit fails instead of losing that one. Folders of commits
        that a stopped job left unfinished are passed over.
        """
        current = self.state
        latest = self._latest_finished()
        if latest is not None and int(latest) > current.commit:
            raise RuntimeError(f"commit {int(latest)} was published meanwhile; refresh the lake and try again")
        tables = json.loads(json.dumps(current.tables))
        for name, ch in changes.items():
            entry = tables.get(name)
            if entry is None:
                if ch.schema is None:
                    raise ValueError(f"new table {name!r} needs a schema")
                entry = {"schema": ch.schema.json(), "segments": []}
            elif ch.schema is not None:
                entry["schema"] = ch.schema.json()
            if ch.where is not None:
                entry["where"] = ch.where
                entry["columns"] = list(ch.columns or [])
            if ch.mode == "replace":
                entry["segments"] = list(ch.segments)
            elif ch.mode == "append":
                entry["segments"] = entry["segments"] + list(ch.segments)
            elif ch.mode == "replace_keys":
                new_keys = {s["key"] for s in ch.segments} | {str(k) for k in ch.keys}
                entry["segments"] = [
                    s for s in entry["segments"] if s.get("key") not in new_keys
                ] + list(ch.segments)
            else:
                raise ValueError(f"unknown change mode {ch.mode!r}")
            tables[name] = entry
        new_meta = dict(current.meta)
        new_meta.update(meta or {})
        number = max([current.commit, *map(int, subfolders(self.spark, self.commits_path))]) + 1
        record = [(number, dt.datetime.now(dt.UTC).isoformat(), json.dumps(tables), json.dumps(new_meta))]
        (
            self.spark.createDataFrame(record, COMMIT_SCHEMA)
            .coalesce(1)
            .write.mode("errorifexists")
            .json(f"{self.commits_path}/{number:020d}")
        )
        self._state = LakeState(number, tables, new_meta)
        return self._state


def _file_system(spark: SparkSession, path: str):
    """Hadoop's file system and path object for ``path``."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop = _file_system(spark, path)
    return fs.exists(hadoop)


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly below ``path``, without working folders; none if it does not exist."""
    fs, hadoop = _file_system(spark, path)
    if not fs.exists(hadoop):
        return []
    names = [x.getPath().getName() for x in fs.listStatus(hadoop) if x.isDirectory()]
    return [x for x in names if not x.startswith(("_temporary", "."))]


def read_segments(spark: SparkSession, segments: list[dict], schema: T.StructType) -> DataFrame:
    """Union of segments read with ``schema``, in one scan per list of hidden files."""
    paths: dict[tuple, list[str]] = {}
    for s in segments:
        paths.setdefault(tuple(s.get("exclude_files", ())), []).append(s["path"])
    if not paths:
        return spark.createDataFrame([], schema)
    parts = []
    for hidden, group in paths.items():
        df = spark.read.schema(schema).parquet(*group)
        parts.append(df.where(~F.col("source_file").isin(*hidden)) if hidden else df)
    return reduce(DataFrame.unionByName, parts)


def external_table(spark: SparkSession, path: str, exclude_files=None) -> Change:
    """Describe an existing Parquet dataset as a table (no data is copied)."""
    seg = {"path": path}
    if exclude_files:
        seg["exclude_files"] = sorted(exclude_files)
    return Change("replace", [seg], spark.read.parquet(path).schema)
