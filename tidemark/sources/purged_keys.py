"""Keys that were purged from the cleaned tables and must not come back with a later load.

Raw tables keep what they once received, so a rebuild, a repair or a late append would restore purged rows. Every load therefore passes its
cleaned rows through :meth:`PurgedKeys.leave_out`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.sources.tables import TableStore
from tidemark.spec import Referential, TableSpec

RECORD = "PURGED_KEY string, ROWS_REMOVED bigint, REFERENCES_CLEARED bigint, BATCH_ID string"


class PurgedKeys:
    """One append-only table of purged keys for each table that has any."""

    def __init__(self, store: TableStore):
        self.store = store

    def record(self, table_name: str, purged: DataFrame, tag: str) -> int:
        """Add rows of the ``RECORD`` columns; returns how many."""
        if not self.store.exists(table_name):
            self.store.create_empty(table_name, self.store.spark.createDataFrame([], RECORD).schema)
        return self.store.append(table_name, purged, tag)

    def read(self, table_name: str) -> DataFrame:
        return self.store.read(table_name)

    def _keys(self, table_name: str) -> DataFrame | None:
        if not self.store.exists(table_name):
            return None
        return self.read(table_name).select(F.col("PURGED_KEY").alias("_purged")).distinct()

    def leave_out(self, df: DataFrame, spec: TableSpec) -> DataFrame:
        """Cleaned rows of ``spec`` without purged ones, and without references to purged rows of other tables.

        A table's key is its first column. Its references are those that its referential checks name.
        """
        columns = df.columns
        gone = self._keys(spec.table_name)
        if gone is not None:
            df = df.join(gone, F.col(spec.target_columns[0]).cast("string") == F.col("_purged"), "left_anti")
        for check in spec.checks:
            gone = self._keys(check.ref_table) if isinstance(check, Referential) else None
            if gone is not None:
                kept = F.when(F.col("_purged").isNull(), F.col(check.column)).alias(check.column)
                df = df.join(gone, F.col(check.column).cast("string") == F.col("_purged"), "left").select(
                    *(kept if c == check.column else c for c in columns))
        return df
