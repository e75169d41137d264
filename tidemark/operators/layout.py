"""Physical layout of a table before it is written.

A spec may name a cluster column. Every output file of a full rebuild covers a narrow
range of that column and is sorted by it, so Parquet min/max statistics let later
filters skip files and row groups. The ranges come from approximate percentiles, found in
one pass that reads the cluster column alone; the rows themselves are cleaned once and
then go straight to their range. A value that fills several ranges (one market, one busy
day) is dealt over all of them by a hash of the row's id, so no task gets a hot value whole.

The number of files follows from the input's bytes and rows, so files stay near
``TARGET_FILE_BYTES``, or ``MOST_FILE_ROWS`` where rows are short or repetitive, whatever
the table's size, and so does the memory that sorting one takes. Appends need no ranges: they rebalance on
the cluster column, and adaptive execution sizes the partitions (splitting a hot value's
partition) before each is sorted, so every appended file is still sorted by the column.
"""

from __future__ import annotations

import math
from collections import Counter
from os.path import commonprefix

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType


# Bytes of input per output file of a full rebuild.
TARGET_FILE_BYTES = 256 * 1024 * 1024
# Rows per output file of a full rebuild. Repetitive values take next to no room in a file, but all of it in a sort.
MOST_FILE_ROWS = 1_000_000
# Ranges of the cluster column that are told apart. Tables of more files deal each range over several files.
MOST_RANGES = 1000


def partitions_for(input_bytes: int | None, rows: int = 0) -> int | None:
    """Output partitions for input of that many bytes and rows, or None, where the size is unknown, to let the session decide."""
    return max(math.ceil(input_bytes / TARGET_FILE_BYTES), math.ceil(rows / MOST_FILE_ROWS)) if input_bytes else None


def _position(df: DataFrame, column: str) -> Column:
    """The column as a double in the same order; a null comes first. Text counts by the six bytes after what all values begin with."""
    kind, value = df.schema[column].dataType, F.col(column)
    if isinstance(kind, StringType):
        shared = len(commonprefix([x or "" for x in df.agg(F.min(column), F.max(column)).first()]).encode())
        code = F.hex(F.substring(F.encode(value, "UTF-8"), shared + 1, 6))
        value = F.conv(F.rpad(code, 12, "0"), 16, 10)
    elif not isinstance(kind, NumericType):
        value = value.cast("timestamp")
    # NaN counts as the greatest value.
    return F.when(value.isNull(), -math.inf).otherwise(F.least(value.cast("double"), F.lit(1e308)))


def _to_ranges(df: DataFrame, column: str, spread_by: str, partitions: int) -> DataFrame:
    """``df`` with partition ``k`` holding the ``k``-th range of ``column``."""
    if partitions == 1:
        return df.repartition(1)
    ranges = min(partitions, MOST_RANGES)
    files = math.ceil(partitions / ranges)
    position = _position(df, column)
    shares = [k / ranges for k in range(1, ranges)]
    bounds = df.select(position.alias("at")).agg(F.percentile_approx("at", shares, 10 * ranges)).first()[0]
    if not bounds:
        return df
    # Cuts of the column, and for each slice between two cuts its first range and how many ranges it fills.
    cuts, first, fills = [-math.inf], [0], [1]
    for bound, times in sorted(Counter(bounds).items()):
        before = first[-1] + fills[-1] - 1
        if times > 1:
            # A value of its own slice: it shares its outer ranges with its neighbours.
            cuts, first, fills = [*cuts, bound], [*first, before], [*fills, times + 1]
            bound = math.nextafter(bound, math.inf)
        cuts, first, fills = [*cuts, bound], [*first, before + times], [*fills, 1]
    if cuts[1] == -math.inf:
        cuts, first, fills = cuts[1:], first[1:], fills[1:]
    sliced = Bucketizer(splits=[*cuts, math.inf], inputCol="_position", outputCol="_slice").transform(df.withColumn("_position", position))
    slice_ = F.col("_slice").cast("int")
    chosen = F.xxhash64(spread_by)
    k = F.get(F.lit(first), slice_) + F.pmod(chosen, F.get(F.lit(fills), slice_))
    file = k * files + F.pmod(F.shiftright(chosen, 32), F.lit(files))
    return sliced.repartitionById(ranges * files, file.cast("int")).drop("_position", "_slice")


def clustered(df: DataFrame, column: str | None, spread_by: str | None = None,
              partitions: int | None = None) -> DataFrame:
    """Give each partition a range of ``column``, split hot values by a hash of ``spread_by``, and sort within partitions.

    ``spread_by`` defaults to the first column, the table's id in every spec here.
    ``partitions`` fixes the partition count (full rebuilds); None rebalances on
    ``column`` and lets adaptive execution size the partitions (appends).
    """
    if not column:
        return df if partitions is None else df.repartition(partitions)
    # Appends: adaptive execution merges small partitions and splits skewed ones (a hot cluster value) to its advisory size.
    placed = df.hint("rebalance", column) if partitions is None else _to_ranges(df, column, spread_by or df.columns[0], partitions)
    return placed.sortWithinPartitions(F.col(column).asc_nulls_first())
