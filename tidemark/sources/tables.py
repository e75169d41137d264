"""Cleaned-zone tables on any Hadoop-compatible file system, with safe writes.

A table is a folder of versions, and its current version is the one with the highest number. A version is a folder of
segments, one per write. Every write goes to a hidden staging folder first and becomes visible by one rename, once Spark's
job commit has finished:

* a rebuild becomes a new version ``<table>/v-...``; older ones stay as they are, so a reader that
  started before keeps reading its version;
* an append becomes a new segment of the current version.

A write stopped part way, even by a killed process, is therefore never seen, and needs no repair. What it leaves, and versions that were
replaced, take up storage until they are pruned (:meth:`TableStore.unused`, :meth:`TableStore.prune`).

Renames are atomic on HDFS and POSIX file systems; on object stores use a table format with its own commit protocol instead. Several
processes may append to a table at the same time; only one may rebuild it.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.sources.names import PublishedNames

# Hidden file in a segment with what its writer has to remember about it.
NOTE_FILE = "_note.json"
STAGING = "_staging-"


class SchemaMismatch(ValueError):
    """An append does not match the target table's columns and types."""


class TableStore:
    """A namespace of tables under one root folder.

    With ``names``, every write also brings the table's name in the session's catalog up to date.
    """

    def __init__(self, spark: SparkSession, root: str, names: PublishedNames | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.names = names
        self._made: set[str] = set()
        self._Path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    # ------------------------------------------------------------------ folders
    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def staging_path(self, name: str) -> str:
        """A fresh hidden folder for a whole new version of ``name``."""
        return self._own(f"{self.path(name)}/{STAGING}{uuid.uuid4().hex}")

    def _own(self, path: str) -> str:
        self._made.add(path)
        return path

    def _folders(self, path: str) -> list[str]:
        """Names of the folders in ``path``, in order; none when it does not exist."""
        if not self._fs.exists(self._Path(path)):
            return []
        return sorted(s.getPath().getName() for s in self._fs.listStatus(self._Path(path)) if s.isDirectory())

    def version(self, name: str) -> str | None:
        """Folder of the current version of ``name``, or None when there is no such table."""
        versions = [v for v in self._folders(self.path(name)) if v.startswith("v-")]
        return f"{self.path(name)}/{versions[-1]}" if versions else None

    def exists(self, name: str) -> bool:
        return self.version(name) is not None

    def segments(self, name: str) -> list[str]:
        """Names of the segments of ``name``."""
        version = self.version(name)
        return [s for s in self._folders(version) if s.startswith("seg-")] if version else []

    # ------------------------------------------------------------------ reads
    def read(self, name: str, schema: StructType | None = None, segments: list[str] | None = None) -> DataFrame:
        """The rows of ``name``, or of some segments; pass ``schema`` when known to skip schema inference."""
        version = self.version(name)
        if version is None:
            raise FileNotFoundError(f"table {name} does not exist under {self.root}")
        reader = self.spark.read.option("recursiveFileLookup", "true")
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(*([version] if segments is None else [f"{version}/{s}" for s in segments]))

    def note(self, name: str, segment: str) -> dict | None:
        """What the writer of a segment noted about it."""
        path = self._Path(f"{self.version(name)}/{segment}/{NOTE_FILE}")
        if not self._fs.exists(path):
            return None
        stream = self._fs.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()).decode("utf-8"))
        finally:
            stream.close()

    # ------------------------------------------------------------------ writes
    def _write_counted(self, df: DataFrame, path: str, note: dict | None = None) -> int:
        """Write ``df`` to ``path`` and count its rows in the same pass."""
        obs = Observation(f"rows_{uuid.uuid4().hex}")
        df.observe(obs, F.count(F.lit(1)).alias("rows")).write.parquet(path)
        if note is not None:
            out = self._fs.create(self._Path(f"{path}/{NOTE_FILE}"), True)
            try:
                out.write(bytearray(json.dumps(note).encode("utf-8")))
            finally:
                out.close()
        return int(obs.get["rows"])

    def _rename(self, src: str, dst: str) -> None:
        if not self._fs.rename(self._Path(src), self._Path(dst)):
            raise OSError(f"could not rename {src} to {dst}")

    def _delete_own(self, path: str) -> None:
        """Remove a folder that this store made."""
        if path in self._made and self._fs.delete(self._Path(path), True):
            self._made.discard(path)

    def _published(self, name: str) -> None:
        if self.names is not None:
            version = self.version(name)
            self.names.follow(name, version, lambda: self.read(name).schema)

    def replace(self, name: str, df: DataFrame, tag: str = "", note: dict | None = None) -> int:
        """Make ``df`` the whole content of ``name``; returns the rows written.

        The old version stays readable. A failed write leaves no trace.
        """
        stage = self.staging_path(name)
        try:
            rows = self._write_counted(df, f"{stage}/seg-{tag or 'full'}-{uuid.uuid4().hex}", note)
        except BaseException:
            self._delete_own(stage)
            raise
        current = self.version(name)
        number = int(current.rsplit("/v-", 1)[1].split("-")[0]) + 1 if current else 1
        self._rename(stage, self._own(f"{self.path(name)}/v-{number:08d}-{uuid.uuid4().hex}"))
        self._published(name)
        return rows

    def create_empty(self, name: str, schema: StructType) -> None:
        """Create ``name`` with ``schema`` and no rows, unless it already exists.

        Processes that do so at the same time create the same version, so none hides what another one appends.
        """
        if not self.exists(name):
            first = f"{self.path(name)}/v-{0:08d}"
            self._fs.mkdirs(self._Path(first))
            self._append_to(first, self.spark.createDataFrame([], schema), "empty", None, keep_empty=True)
            self._published(name)

    def conform(self, name: str, df: DataFrame) -> DataFrame:
        """``df`` with the target's column order; fails unless names and types match."""
        target = self.read(name).schema
        have = {f.name.upper(): f for f in df.schema.fields}
        want = {f.name.upper(): f for f in target.fields}
        if set(have) != set(want):
            raise SchemaMismatch(f"{name}: columns differ: missing {sorted(set(want) - set(have))}, "
                                 f"extra {sorted(set(have) - set(want))}")
        bad = [f.name for f in target.fields if have[f.name.upper()].dataType != f.dataType]
        if bad:
            raise SchemaMismatch(f"{name}: types differ for {bad}")
        return df.select(*[df[have[f.name.upper()].name].alias(f.name) for f in target.fields])

    def append(self, name: str, df: DataFrame, tag: str = "", conform: bool = True, note: dict | None = None,
               keep_empty: bool = False) -> int:
        """Append ``df`` (matched by column name) to an existing table; returns rows appended.

        An append with no rows publishes nothing, so repeated runs without new
        data leave no empty files behind (``keep_empty`` publishes it anyway, for
        callers whose note must be kept).

        ``conform=False`` skips the schema comparison for callers that build ``df``
        with the table's exact schema.
        """
        if conform:
            df = self.conform(name, df)
        rows = self._append_to(self.version(name), df, tag, note, keep_empty)
        if rows:
            self._published(name)
        return rows

    def _append_to(self, version: str, df: DataFrame, tag: str, note: dict | None, keep_empty: bool) -> int:
        stage = self._own(f"{version}/{STAGING}{uuid.uuid4().hex}")
        try:
            rows = self._write_counted(df, stage, note)
        except BaseException:
            self._delete_own(stage)
            raise
        if rows == 0 and not keep_empty:
            self._delete_own(stage)
        else:
            self._rename(stage, f"{version}/seg-{tag or 'append'}-{uuid.uuid4().hex}")
            self._made.discard(stage)
        return rows

    # ------------------------------------------------------------------ storage
    def unused(self, name: str) -> list[str]:
        """Folders that no reader of ``name`` starts from any more: replaced versions and writes that were not finished.

        Call it while nothing writes the table, since a write under way looks like one that was stopped.
        """
        current = self.version(name)
        stale = [f"{self.path(name)}/{f}" for f in self._folders(self.path(name))]
        stale = [f for f in stale if f != current]
        return stale + [f"{current}/{f}" for f in (self._folders(current) if current else []) if f.startswith(STAGING)]

    def prune(self, name: str) -> list[str]:
        """Delete the unused folders of ``name`` that this store made; returns those left, which other processes made.

        What others made is for whoever runs the storage to delete, by the paths returned.
        """
        for folder in self.unused(name):
            self._delete_own(folder)
        return self.unused(name)
