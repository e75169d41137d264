"""Small pieces that the corpus jobs share: words, bound expressions, written intermediate tables."""

from __future__ import annotations

import string
import tempfile
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import tidemark
from tidemark.session import scratch_root

#: A word is a run of anything but space, tab, line feed, vertical tab, form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of a text in order; none for a null text."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case, every other character as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body uses it.

    The optimizer may copy a column's expression into each place that uses it, also
    into functions that run per array element. A lambda variable is never copied.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


_passing: list[list[str]] = []


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[None]:
    """What ``written`` stores within this block is deleted at its end, unless it is to be kept."""
    folders: list[str] = []
    _passing.append(folders)
    try:
        yield
    finally:
        _passing.remove(folders)
        for folder in folders:
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def written(spark: SparkSession, table: DataFrame, label: str, keep: bool = False) -> DataFrame:
    """``table`` as written to the shared folder and read back.

    Later steps read files that every executor reaches instead of recomputing the
    rows, so a lost executor costs one task and not the whole lineage.
    """
    path = scratch_root(spark, label)
    if _passing and not keep:
        _passing[-1].append(path)
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)


def distinct_draw(rows: DataFrame, column: str, n: int) -> DataFrame:
    """``column`` of at most ``n`` rows that differ in it, chosen by its hash, so alike however rows are spread.

    Only hashes are sorted. The values of those drawn are then fetched where they lie.
    """
    hashed = F.xxhash64(column)
    drawn = rows.select(hashed.alias("_drawn")).distinct().orderBy("_drawn").limit(n)
    return (rows.select(column).join(F.broadcast(drawn), hashed == F.col("_drawn"))
            .groupBy("_drawn").agg(F.first(column).alias(column)).select(column))


_caches: dict[str, dict] = {}


def worker_cache(owner: str) -> dict:
    """The one cache of a worker process. Workers outlive jobs, so a job that asks for its own frees the one before."""
    if owner not in _caches:
        _caches.clear()
        _caches[owner] = {}
    return _caches[owner]


_shipped: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Send this package's code to the Python workers, once per application.

    Workers import the functions they run. The driver may have found the package on a path that
    the machines of the cluster do not have.
    """
    sc = spark.sparkContext
    if sc.applicationId in _shipped:
        return
    root = Path(tidemark.__file__).parent
    archive = Path(tempfile.mkdtemp(prefix="tidemark-code-")) / "tidemark-code.zip"
    with zipfile.ZipFile(archive, "w") as z:
        for f in sorted(root.rglob("*.py")):
            z.write(f, f.relative_to(root.parent))
    sc.addPyFile(str(archive))
    _shipped.add(sc.applicationId)
