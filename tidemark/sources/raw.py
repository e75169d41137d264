"""The raw zone: where the cleaning job reads source tables from.

A raw zone is a folder holding one Parquet dataset per table, named
``<table>.parquet`` (a file or a folder of part files). Raw tables are only ever
read; nothing here writes to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def input_bytes(df: DataFrame) -> int:
    """Bytes of the files that a DataFrame reads, from the listing its plan already holds; 0 where it reads no files."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    leaves = [leaves.apply(k) for k in range(leaves.size())]
    return sum(leaf.relation().sizeInBytes() for leaf in leaves if leaf.nodeName().startswith("LogicalRelation"))


class RawZone:
    """Read-only access to the raw tables under one folder."""

    def __init__(self, spark: SparkSession, root: str, suffix: str = ".parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.suffix = suffix

    def path(self, table: str) -> str:
        return f"{self.root}/{table}{self.suffix}"

    def table(self, table: str) -> DataFrame:
        return self.spark.read.parquet(self.path(table))

    def schema(self, table: str) -> StructType:
        return self.table(table).schema

    def is_folder(self, table: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.path(table))
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return bool(fs.exists(path) and fs.getFileStatus(path).isDirectory())

    def stream(self, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
        """The table as a stream source: every file that lands in it later is new input.

        A table stored as a folder is watched as a folder; a table stored as one
        file is picked out of the zone folder by name.
        """
        reader = self.spark.readStream.schema(self.schema(table))
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        if self.is_folder(table):
            return reader.parquet(self.path(table))
        return reader.option("pathGlobFilter", f"{table}{self.suffix}").parquet(self.root)
