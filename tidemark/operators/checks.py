"""Data-quality checks, the fused quality report and the quality gate.

Each check yields one failure count per result over the whole table; checks
never drop or quarantine rows. The report runs every result of every selected
table in one pass:

* each table is scanned once, reading only the checked columns; every row turns
  into a few "events" (result number, key text, child rows, parent flag): one
  per key role (a unique key; a referential child key; a parent key another
  table refers to) and one per row-level check it fails (not_null, range,
  regex, accepted_values);
* one group-by on (result, key) counts all events. Map-side partial
  aggregation collapses repeated keys and failing rows before the shuffle, so a
  key that holds a third of all rows is one row per task, and there is no join
  and nothing data-sized to broadcast;
* a second, result-sized aggregation turns the groups into counts: failing rows,
  keys seen more than once, or child rows whose key no parent carried.

Keys travel as exact text (a text column itself, otherwise JSON with explicit
NULLs). Floating-point keys, whose text does not group like the numbers, fall
back to a per-check aggregation, as do referential keys of different types.
"""

from __future__ import annotations

import warnings
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tidemark.spec import (
    AcceptedValues,
    Check,
    NotNull,
    Range,
    Referential,
    Regex,
    TableSpec,
    Unique,
    select_tables,
)

REPORT_SCHEMA = StructType([
    StructField("ordinal", LongType()),
    StructField("table_name", StringType()),
    StructField("check_type", StringType()),
    StructField("detail", StringType()),
    StructField("severity", StringType()),
    StructField("fail_count", LongType()),
    StructField("status", StringType()),
])
REPORT_COLUMNS = [f.name for f in REPORT_SCHEMA.fields]
MAX_SUMMARY = 4000


@dataclass(frozen=True)
class CheckResult:
    """Where one result of one check sits in a report."""

    ordinal: int
    table_name: str
    check: Check
    detail: str
    column: str  # the checked column, or the key columns joined by ', '


def _bound(v) -> str:
    return "None" if v is None else str(v)


def result_details(check: Check) -> list[tuple[str, str]]:
    """(detail, column) of every result ``check`` produces, in order."""
    if isinstance(check, NotNull):
        return [(c, c) for c in check.columns]
    if isinstance(check, Unique):
        keys = ", ".join(check.columns)
        return [(keys, keys)]
    if isinstance(check, Range):
        if check.min is None and check.max is None:
            return []
        return [(f"{check.column} [{_bound(check.min)},{_bound(check.max)}]", check.column)]
    if isinstance(check, Referential):
        return [(f"{check.column} -> {check.ref_table}.{check.ref_column}", check.column)]
    return [(check.column, check.column)]


def plan_results(entries: Sequence[tuple[str, Check]]) -> list[CheckResult]:
    """Number the results of ``entries`` (table name, check) from 1 in order."""
    out: list[CheckResult] = []
    for table_name, check in entries:
        for detail, column in result_details(check):
            out.append(CheckResult(len(out) + 1, table_name, check, detail, column))
    return out


# --------------------------------------------------------------------------- row-level counts


def full_match(pattern: str) -> str:
    """A Java pattern that must match the whole value: no partial match, no final newline."""
    return r"\A(?:" + pattern + r")\z"


def failure_condition(result: CheckResult) -> Column:
    """The per-row failure condition of a row-level result (NULL counts as not failing)."""
    check = result.check
    if isinstance(check, NotNull):
        return F.col(result.column).isNull()
    if isinstance(check, Range):
        value = F.col(check.column)
        cond = None
        if check.min is not None:
            cond = value < F.lit(check.min)
        if check.max is not None:
            above = value > F.lit(check.max)
            cond = above if cond is None else (cond | above)
        return cond
    if isinstance(check, Regex):
        return ~F.col(check.column).cast("string").rlike(full_match(check.pattern))
    if isinstance(check, AcceptedValues):
        return ~F.col(check.column).cast("string").isin(list(check.values))
    raise TypeError(f"{check.check_type} is not a row-level check")


def is_row_level(check: Check) -> bool:
    return isinstance(check, (NotNull, Range, Regex, AcceptedValues))


def duplicate_key_count(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row, ``fail_count``: key values (NULL included) that occur in more than one row."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
            .where(F.col("_rows") > 1)
            .agg(F.count(F.lit(1)).alias("fail_count")))


def orphan_key_counts(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Distinct non-NULL child keys (``_key``) with no parent key, with their child row counts ``n``.

    Child and parent keys are stacked and grouped by key in one aggregation, so
    there is no join and nothing to broadcast: map-side partial aggregation turns
    a hot key into one row per task, and only distinct keys cross the network,
    however large either side is. A key is an orphan when no parent row carried it.
    """
    key_type = child.schema[column].dataType
    child_keys = child.where(F.col(column).isNotNull()).select(
        F.col(column).alias("_key"), F.lit(1).cast("bigint").alias("_child"), F.lit(False).alias("_parent"))
    parent_keys = parent.where(F.col(parent_column).isNotNull()).select(
        F.col(parent_column).cast(key_type).alias("_key"), F.lit(0).cast("bigint").alias("_child"),
        F.lit(True).alias("_parent"))
    grouped = child_keys.unionByName(parent_keys).groupBy("_key").agg(
        F.sum("_child").alias("n"), F.max("_parent").alias("_has_parent"))
    return grouped.where(~F.col("_has_parent") & (F.col("n") > 0)).select("_key", "n")


def orphan_count(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """One row, ``fail_count``: child rows whose non-NULL key matches no parent key."""
    return (orphan_key_counts(child, column, parent, parent_column)
            .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("fail_count")))


# --------------------------------------------------------------------------- report


def _labelled(rows: DataFrame, results: Sequence[CheckResult]) -> DataFrame:
    """Attach ordinal, table, type, detail and severity to single-row ``fail_count`` frames."""
    first = results[0]
    return rows.select(
        F.lit(first.ordinal).cast("bigint").alias("ordinal"),
        F.lit(first.table_name).alias("table_name"),
        F.lit(first.check.check_type).alias("check_type"),
        F.lit(first.detail).alias("detail"),
        F.lit(first.check.severity).alias("severity"),
        F.col("fail_count").cast("bigint").alias("fail_count"),
    )


class MissingParent(UserWarning):
    """A referential check's parent table does not exist; every child key counts as an orphan."""


def _parent_or_empty(table: Callable[[str], DataFrame], check: Referential, child: DataFrame) -> DataFrame:
    try:
        return table(check.ref_table)
    except FileNotFoundError:
        warnings.warn(f"parent table {check.ref_table} does not exist; all {check.column} values are orphans",
                      MissingParent, stacklevel=3)
        key_type = child.schema[check.column].dataType
        return child.sparkSession.createDataFrame([], StructType([StructField(check.ref_column, key_type)]))


def _exact_text_key(df: DataFrame, columns: Sequence[str]) -> Column | None:
    """A text column equal for two rows exactly when their ``columns`` values are equal (NULL = NULL).

    A single text column is used as it is; other keys become JSON with explicit
    NULLs. Floating-point keys return None: their text does not group like the
    numbers do (0.0 and -0.0), so those checks run on their own.
    """
    types = [df.schema[c].dataType for c in columns]
    if any(isinstance(t, (FloatType, DoubleType)) for t in types):
        return None
    if len(columns) == 1 and isinstance(types[0], StringType):
        return F.col(columns[0])
    # JSON would cut times to milliseconds. Instants are told apart by number, since their text repeats when clocks go back.
    exact = {TimestampType: F.unix_micros, TimestampNTZType: lambda c: c.cast("string")}
    values = [exact.get(type(t), lambda c: c)(F.col(c)).alias(c) for c, t in zip(columns, types)]
    return F.to_json(F.struct(*values), {"ignoreNullFields": "false"})


def fused_checks(results: Sequence[CheckResult], table: Callable[[str], DataFrame],
                 parent: Callable[[CheckResult], DataFrame]) -> tuple[DataFrame | None, list[CheckResult]]:
    """All results computed by one aggregation; returns (rows, results left over).

    Every result contributes (ordinal, key text, child rows, parent flag) events,
    and all events of one table come from one column-pruned scan: a row failing a
    row-level check emits (ordinal, NULL); unique emits each row's key; a
    referential result emits each non-NULL child key and each non-NULL parent key.
    One group-by on (ordinal, key) with map-side partial aggregation serves every
    result, and a second small aggregation turns the groups into counts: failing
    rows, repeated keys, or orphan child rows.
    """
    roles: dict[int, tuple[DataFrame, list[Column]]] = {}  # per scanned DataFrame: its key events

    def emit(df: DataFrame, ordinal: int, key: Column, child: int, keep: Column | None = None) -> None:
        event = F.struct(F.lit(ordinal).alias("_o"), key.alias("_key"),
                         F.lit(child).cast("bigint").alias("_child"), F.lit(child == 0).alias("_parent"))
        roles.setdefault(id(df), (df, []))[1].append(event if keep is None else F.when(keep, event))

    fused, left = [], []
    for r in results:
        check = r.check
        df = table(r.table_name)
        if is_row_level(check):
            emit(df, r.ordinal, F.lit(None).cast("string"), 1, failure_condition(r))
        elif isinstance(check, Unique):
            key = _exact_text_key(df, check.columns)
            if key is None:
                left.append(r)
                continue
            emit(df, r.ordinal, key, 1)
        else:
            parent_df = parent(r)
            child_key = _exact_text_key(df, [check.column])
            if child_key is None or df.schema[check.column].dataType != parent_df.schema[check.ref_column].dataType:
                left.append(r)
                continue
            emit(df, r.ordinal, child_key, 1, F.col(check.column).isNotNull())
            emit(parent_df, r.ordinal, _exact_text_key(parent_df, [check.ref_column]), 0,
                 F.col(check.ref_column).isNotNull())
        fused.append(r)
    if not fused:
        return None, left
    # One scan per table: every key role of the table becomes one array element, dropped when its filter fails.
    scans = [df.select(F.explode(F.array_compact(F.array(*events))).alias("_e")).select("_e.*")
             for df, events in roles.values()]
    events = scans[0]
    for part in scans[1:]:
        events = events.unionByName(part)
    groups = events.groupBy("_o", "_key").agg(F.sum("_child").alias("_rows"), F.max("_parent").alias("_has_parent"))
    def of_kind(kind) -> Column:
        ordinals = [r.ordinal for r in fused if isinstance(r.check, kind)]
        return F.col("_o").isin(ordinals) if ordinals else F.lit(False)

    failing = (F.when(of_kind(Unique), F.when(F.col("_rows") > 1, F.lit(1)).otherwise(F.lit(0)))
               .when(of_kind(Referential), F.when(~F.col("_has_parent"), F.col("_rows")).otherwise(F.lit(0)))
               .otherwise(F.col("_rows")))
    per_check = groups.groupBy("_o").agg(F.sum(failing).cast("bigint").alias("fail_count"))
    meta = F.array(*[F.struct(F.lit(r.ordinal).cast("bigint").alias("ordinal"),
                              F.lit(r.table_name).alias("table_name"),
                              F.lit(r.check.check_type).alias("check_type"),
                              F.lit(r.detail).alias("detail"),
                              F.lit(r.check.severity).alias("severity")) for r in fused])
    # Results with no events (nothing failed, or an empty table) still report a zero.
    zeros = per_check.sparkSession.range(1).select(F.inline(meta)).withColumn("_zero", F.lit(0).cast("bigint"))
    counted = zeros.join(per_check, zeros["ordinal"] == per_check["_o"], "left").select(
        "ordinal", "table_name", "check_type", "detail", "severity",
        F.coalesce(F.col("fail_count"), F.col("_zero")).alias("fail_count"))
    return counted, left


def check_results(
    entries: Sequence[tuple[str, Check]],
    table: Callable[[str], DataFrame],
    spark: SparkSession | None = None,
) -> DataFrame:
    """Run ``entries`` (table name, check) and return the report, one row per result.

    ``table(name)`` returns the DataFrame of a checked or referenced table.
    """
    results = plan_results(entries)
    parts: list[DataFrame] = []

    def parent_of(r: CheckResult) -> DataFrame:
        return _parent_or_empty(table, r.check, table(r.table_name))

    fused, left = fused_checks(results, table, parent_of) if results else (None, [])
    if fused is not None:
        parts.append(fused)
    for r in left:
        if isinstance(r.check, Unique):
            parts.append(_labelled(duplicate_key_count(table(r.table_name), r.check.columns), [r]))
        else:
            parts.append(_labelled(orphan_count(table(r.table_name), r.check.column, parent_of(r),
                                                r.check.ref_column), [r]))
    if not parts:
        if spark is None:
            raise ValueError("no check results and no session to build an empty report")
        return spark.createDataFrame([], REPORT_SCHEMA)
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    status = (F.when(F.col("fail_count") == 0, F.lit("OK"))
              .when(F.col("severity") == "error", F.lit("FAIL"))
              .otherwise(F.lit("WARN")))
    return report.select(*REPORT_COLUMNS[:-1], status.alias("status"))


def quality_report(
    specs: Sequence[TableSpec],
    table: Callable[[str], DataFrame],
    tables=None,
    spark: SparkSession | None = None,
) -> DataFrame:
    """Every check of the selected specs, numbered 1.. in spec order.

    Referenced parent tables are read through ``table`` as they stand, whether or
    not they are selected.
    """
    entries = [(s.table_name, c) for s in select_tables(specs, tables) for c in s.checks]
    return check_results(entries, table, spark)


def checked_column(check_type: Column, detail: Column) -> Column:
    """The column a report row is about: the detail without range bounds or reference."""
    return (F.when(check_type == "range", F.regexp_replace(detail, r" \[[^\[]*\]$", ""))
            .when(check_type == "referential", F.substring_index(detail, " -> ", 1))
            .otherwise(detail))


def quality_gate(report: DataFrame) -> DataFrame:
    """Tables that failed an error-severity result, each with the run's one summary.

    The summary is 'QC: ' then TABLE:check_type:COLUMN for every failing error
    result in ordinal order, joined by ', ' and cut to 4000 characters. The
    failing results are bounded by the number of configured checks, so they are
    gathered into one row to build the summary.
    """
    failing = report.where((F.col("severity") == "error") & (F.col("fail_count") > 0))
    label = F.concat_ws(":", "table_name", "check_type", checked_column(F.col("check_type"), F.col("detail")))
    items = failing.agg(F.array_sort(F.collect_list(F.struct("ordinal", "table_name", label.alias("label"))))
                        .alias("items"))
    summary = F.substring(F.concat(F.lit("QC: "), F.array_join(F.transform("items", lambda x: x["label"]), ", ")),
                          1, MAX_SUMMARY)
    return items.select(F.explode(F.array_distinct(F.transform("items", lambda x: x["table_name"])))
                        .alias("TABLE_NAME"), summary.alias("ERROR_MESSAGE"))
