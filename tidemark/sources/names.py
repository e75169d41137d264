"""Catalog names for stored tables, so that they can be queried in SQL by anyone who shares the catalog.

A table's rows lie in versions, each in a folder of its own. Its name is an external table that is pointed at
the current version after each rebuild, and refreshed after each append. Sessions that have already read a name see later
appends after ``REFRESH TABLE``, as with any external table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType


class NameTaken(RuntimeError):
    """A name belongs to a table or view that lies elsewhere."""


def quoted(text: str) -> str:
    return text.replace("\\", "\\\\").replace("'", "\\'")


class PublishedNames:
    """Names in one database for the tables under one root folder."""

    def __init__(self, spark: SparkSession, database: str, root: str):
        self.spark, self.database, self.root = spark, database, root.rstrip("/")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{quoted(self.root)}/_catalog'")

    def _plain(self, path: str) -> str:
        """A path without its scheme and host, which the catalog adds."""
        return self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path).toUri().getPath() if path else ""

    def full(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def _location(self, name: str) -> str | None:
        """Where the table of that name lies; None when there is none, and empty for a view."""
        if not self.spark.catalog.tableExists(self.full(name)):
            return None
        said = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.full(name)}").where("col_name = 'Location'").first()
        return self._plain(said["data_type"]) if said else ""

    def follow(self, name: str, folder: str, schema: Callable[[], StructType]) -> None:
        """Make ``name`` show the rows in ``folder``, a version of the table."""
        at = self._location(name)
        if at is not None and not at.startswith(f"{self._plain(self.root)}/"):
            raise NameTaken(f"{self.database}.{name} is not a table of {self.root}")
        if at == self._plain(folder):
            self.spark.catalog.refreshTable(self.full(name))
            return
        columns = schema()
        if at is not None and [(f.name, f.dataType) for f in self.spark.table(self.full(name)).schema] == [(f.name, f.dataType) for f in columns]:
            self.spark.sql(f"ALTER TABLE {self.full(name)} SET LOCATION '{quoted(folder)}'")
            self.spark.catalog.refreshTable(self.full(name))
            return
        if at is not None:  # an external table: dropping it removes the name and leaves the files
            self.spark.sql(f"DROP TABLE {self.full(name)}")
        fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in columns)
        self.spark.sql(f"CREATE TABLE {self.full(name)} ({fields}) USING parquet OPTIONS (recursiveFileLookup 'true') LOCATION '{quoted(folder)}'")

    def view(self, name: str, query: str) -> None:
        """A view of that name, unless it is there already."""
        self.spark.sql(f"CREATE VIEW IF NOT EXISTS {self.full(name)} AS {query}")
