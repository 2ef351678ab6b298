"""Warehouse storage: versioned Parquet tables published through an append-only commit log.

Plain Parquet has no atomic overwrite, and overwriting a table in place destroys
the old data before the new data exists. Each refresh therefore writes a table
to a new version folder (``<root>/<layer>/<table>/v=<run>-<attempt>``, never an
existing one, so nothing is deleted) and publishes it by appending one small
commit file that names the new versions. Readers always
resolve a table through the commit log, so they see either the previous version
or the complete new one, never a partial write. Several tables committed in one
commit file are published together. Works on any file system Spark can write,
because appending a new file is the only step that has to be atomic.
"""

from __future__ import annotations

import datetime as dt
import os
import threading
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from brickyard.schemas import schema_of

COMMIT_SCHEMA = schema_of(
    "layer string, table_name string, version string, rows bigint, run_id string, committed_at timestamp_ntz, "
    "seq bigint"
)

AUDIT_SCHEMA = schema_of(
    "run_id string, layer string, table_name string, rows_written bigint, status string, error string, "
    "started_at timestamp_ntz, ended_at timestamp_ntz, seconds bigint"
)


def _join(root: str, *parts: str) -> str:
    if "://" in root:
        return "/".join([root.rstrip("/"), *parts])
    return os.path.join(root, *parts)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on the local disk or any Hadoop-compatible file system."""
    if "://" not in path or path.startswith("file:"):
        return os.path.exists(path.removeprefix("file://").removeprefix("file:"))
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jvm_path)


@dataclass
class Written:
    layer: str
    table_name: str
    version: str
    rows: int


class Warehouse:
    """Tables of the bronze, silver, gold (and quarantine, quality) layers under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._entries: list[tuple] | None = None
        self._lock = threading.Lock()

    # -- paths -------------------------------------------------------------------------------
    def version_path(self, layer: str, name: str, version: str) -> str:
        return _join(self.root, layer, name, f"v={version}")

    @property
    def commit_path(self) -> str:
        return _join(self.root, "_commits")

    @property
    def audit_path(self) -> str:
        return _join(self.root, "_audit")

    # -- commit log ----------------------------------------------------------------------------
    def _read_log(self, path: str, schema: T.StructType) -> DataFrame:
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(path)

    def _append_log(self, path: str, schema: T.StructType, rows: list[tuple], tag: str) -> None:
        # Each entry goes to a folder of its own: concurrent writers never share a staging folder.
        target = _join(path, f"{tag}-{uuid.uuid4().hex}")
        self.spark.createDataFrame(rows, schema).coalesce(1).write.mode("errorifexists").parquet(target)

    def commits(self) -> DataFrame:
        return self._read_log(self.commit_path, COMMIT_SCHEMA)

    def _log(self) -> list[tuple]:
        # The commit log is metadata (one small row per published table version): it is read
        # once per Warehouse object and kept in step with the commits this object makes.
        with self._lock:
            if self._entries is None:
                self._entries = [tuple(r) for r in self.commits().collect()]
            return list(self._entries)

    def _latest(self, layer: str, name: str, run_id: str | None = None) -> tuple | None:
        hits = [e for e in self._log() if e[0] == layer and e[1] == name and (run_id is None or e[4] == run_id)]
        return max(hits, key=lambda e: (e[6], e[5])) if hits else None

    def current(self) -> DataFrame:
        """The published version of every table: the latest commit per (layer, table)."""
        latest = {}
        for e in self._log():
            key = (e[0], e[1])
            if key not in latest or (e[6], e[5]) > (latest[key][6], latest[key][5]):
                latest[key] = e
        rows = [(e[0], e[1], e[2], e[3], e[4], e[5]) for e in latest.values()]
        return self.spark.createDataFrame(
            rows, "layer string, table_name string, version string, rows bigint, run_id string, "
                  "committed_at timestamp_ntz")

    def committed(self, layer: str, name: str, run_id: str) -> Written | None:
        """The commit of ``layer.name`` made by ``run_id``, if any (used to resume a stopped run)."""
        e = self._latest(layer, name, run_id)
        return Written(layer, name, e[2], e[3]) if e else None

    def commit(self, written: list[Written], run_id: str) -> None:
        """Publish several written versions together with one appended commit file."""
        if not written:
            return
        now = dt.datetime.now()
        seq = int(now.timestamp() * 1_000_000)
        entries = [(w.layer, w.table_name, w.version, int(w.rows), run_id, now, seq) for w in written]
        self._log()  # load earlier commits first, so the new entries are added exactly once
        self._append_log(self.commit_path, COMMIT_SCHEMA, entries, str(seq))
        with self._lock:
            self._entries.extend(entries)

    # -- tables ----------------------------------------------------------------------------------
    def write(self, df: DataFrame, layer: str, name: str, run_id: str) -> Written:
        """Write one table version for ``run_id`` (not yet visible to readers) into a new folder.

        Each attempt gets a folder of its own, so an attempt stopped half-way never
        has to be deleted: it is simply never committed. Rows are counted from the
        written files' footers, which needs no pass over the data.
        """
        version = f"{run_id}-{uuid.uuid4().hex[:12]}"
        path = self.version_path(layer, name, version)
        df.write.mode("errorifexists").parquet(path)
        return Written(layer, name, version, int(self.spark.read.parquet(path).count()))

    def append(self, df: DataFrame, layer: str, name: str, run_id: str) -> Written:
        """Write rows to add to the published table, which is not read or rewritten; a commit makes both one version."""
        part, before = self.write(df, layer, name, run_id), self._latest(layer, name)
        return part if before is None else Written(layer, name, f"{before[2]},{part.version}", before[3] + part.rows)

    def read_added(self, written: Written, schema: T.StructType) -> DataFrame:
        """The rows that :meth:`append` has just written, which readers see only after the commit."""
        return self.spark.read.schema(schema).parquet(self.version_path(written.layer, written.table_name, written.version.split(",")[-1]))

    def replace_parts(self, df: DataFrame, layer: str, name: str, run_id: str, part_col: str) -> Written | None:
        """Write new contents for those parts of a table that ``df`` has rows of; other parts are neither read nor rewritten.

        ``part_col`` numbers the parts, whose count the caller bounds: a version lists the folder of each. None without rows.
        """
        version, before = f"{run_id}-{uuid.uuid4().hex[:12]}", self._latest(layer, name)
        path = self.version_path(layer, name, version)
        df.write.partitionBy(part_col).mode("errorifexists").parquet(path)
        written = self.spark.read.schema(df.schema).parquet(path).groupBy(part_col).count().collect()
        if not written:
            return None
        new = {f"{part_col}={row[0]}" for row in written}
        old = before[2].split(",") if before else []
        kept = [part for part in old if part.rsplit("/", 1)[-1] not in new]
        gone = [self.version_path(layer, name, part) for part in old if part not in kept]
        rows = (before[3] if before else 0) - (self.spark.read.parquet(*gone).count() if gone else 0) + sum(row[1] for row in written)
        return Written(layer, name, ",".join([*kept, *(f"{version}/{part}" for part in sorted(new))]), rows)

    def read_parts(self, layer: str, name: str, schema: T.StructType, part_col: str, parts: list[int] | None = None) -> DataFrame:
        """The published rows of a table written by :meth:`replace_parts`, of all parts or of those listed."""
        paths = self._paths(layer, name) if self.exists(layer, name) else []
        wanted = None if parts is None else {f"{part_col}={part}" for part in parts}
        paths = [path for path in paths if wanted is None or path.rsplit("/", 1)[-1] in wanted]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def read_layer(self, layer: str, schema: T.StructType) -> DataFrame:
        """The published rows of all tables of a layer, which have the same columns."""
        names = sorted({entry[1] for entry in self._log() if entry[0] == layer})
        paths = [path for name in names for path in self._paths(layer, name)]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def _paths(self, layer: str, name: str) -> list[str]:
        e = self._latest(layer, name)
        if e is None:
            raise KeyError(f"table {layer}.{name} has not been published under {self.root}")
        return [self.version_path(layer, name, part) for part in e[2].split(",")]

    def read(self, layer: str, name: str, schema: T.StructType | None = None) -> DataFrame:
        """The published version of a table, by default with the columns it was first written with."""
        paths = self._paths(layer, name)
        return self.spark.read.schema(schema or self.spark.read.parquet(paths[0]).schema).parquet(*paths)

    def exists(self, layer: str, name: str) -> bool:
        return self._latest(layer, name) is not None

    def create_namespace(self, db: str) -> None:
        """Create a catalog namespace stored under this warehouse's root (not the working directory)."""
        location = _join(self.root, "_catalog", f"{db}.db")
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{location}'")

    def register(self, layer: str, name: str, prefix: str = "") -> None:
        """Expose the published version as ``<prefix><layer>.<name>`` in the session catalog."""
        db = f"{prefix}{layer}"
        self.create_namespace(db)
        paths, table, catalog = self._paths(layer, name), f"{db}.{name}", self.spark.catalog
        is_view = catalog.tableExists(table) and catalog.getTable(table).tableType == "VIEW"
        self.spark.sql(f"DROP {'VIEW' if is_view else 'TABLE'} IF EXISTS {table}")
        if len(paths) == 1:
            catalog.createTable(table, path=paths[0], source="parquet")
        else:
            columns = ", ".join(self.read(layer, name).columns)
            self.spark.sql(f"CREATE VIEW {table} AS " + " UNION ALL ".join(f"SELECT {columns} FROM parquet.`{path}`" for path in paths))

    # -- audit -----------------------------------------------------------------------------------
    def append_audit(self, rows: list[tuple]) -> None:
        if rows:
            self._append_log(self.audit_path, AUDIT_SCHEMA, rows, dt.datetime.now().strftime("%Y%m%dT%H%M%S%f"))

    def audit(self) -> DataFrame:
        return self._read_log(self.audit_path, AUDIT_SCHEMA)


def full_refresh(df: DataFrame, warehouse: Warehouse, layer: str, name: str, run_id: str) -> Written:
    """Replace a table: write a new version, then publish it. A rerun never appends copies."""
    written = warehouse.write(df, layer, name, run_id)
    warehouse.commit([written], run_id)
    return written


def define_table(warehouse: Warehouse, layer: str, name: str, schema: T.StructType,
                 version: str = "definition") -> Written:
    """Replace a table with an empty one of the declared schema and expose it in the catalog."""
    empty = warehouse.spark.createDataFrame([], schema)
    written = warehouse.write(empty, layer, name, version)
    warehouse.commit([written], version)
    warehouse.register(layer, name)
    return written


def publish_view(warehouse: Warehouse, namespace: str, name: str, query: str) -> None:
    """Store a query under a name. It reads its tables by name, so whatever a later load registers shows in it at once."""
    warehouse.create_namespace(namespace)
    warehouse.spark.sql(f"CREATE OR REPLACE VIEW {namespace}.{name} AS {query}")
