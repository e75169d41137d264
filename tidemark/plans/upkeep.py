"""Named jobs that look after loaded tables: sharing, publishing, onboarding, repairing and comparing them.

Like the jobs in :mod:`tidemark.plans.jobs`, each takes ``(spark, raw_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark import InheritableThread
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.clean import LINEAGE_COLUMNS, clean
from tidemark.operators.failing_rows import failing_rows
from tidemark.operators.failure_history import failure_history
from tidemark.operators.missing import surplus_rows
from tidemark.operators.portfolio import departed_residents, inspection_follow_up, occupancy_trend, property_history
from tidemark.plans.domain import INSPECTION, LEASE, PROPERTY, RESIDENT, SPECS, WORK_ORDER
from tidemark.plans.jobs import FIRST_LOAD_CUTOFF, NEXT_NIGHT_CLOCK, audit_rows, nightly, warehouse
from tidemark.plans.load import Warehouse, load_table
from tidemark.plans.pipeline import QualityGateError, run, run_loads
from tidemark.plans.repair import repair_table
from tidemark.plans.retention import purge
from tidemark.session import enable_adaptive, scratch_root
from tidemark.sources.raw import RawZone
from tidemark.spec import Derived, Mapped, TableSpec, specs_from_yaml
from tidemark.streaming.loads import stream_load


def _landed_early(raw: DataFrame) -> DataFrame:
    return raw.where(F.col("INGESTED_AT") < F.lit(FIRST_LOAD_CUTOFF).cast("timestamp_ntz"))


# --------------------------------------------------------------------------- sharing and publishing


def overlapping_runs_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Two selective runs at the same time share the audit log; the log after both have ended."""
    wh = warehouse(spark, raw_dir, "overlapping")
    run_loads(wh, SPECS, nightly())
    errors = []

    def start(batch_id: str, tables: list[str]) -> InheritableThread:
        def work() -> None:
            try:
                run(wh, SPECS, nightly(batch_id, NEXT_NIGHT_CLOCK), tables)
            except QualityGateError:
                pass  # the failed tables are marked in the log
            except Exception as exc:
                errors.append(exc)
        thread = InheritableThread(target=work)
        thread.start()
        return thread
    for thread in [start("b-0002", ["PROPERTY", "RESIDENT"]), start("b-0003", ["WORK_ORDER", "INSPECTION"])]:
        thread.join()
    if errors:
        raise errors[0]
    return wh.audit.read().select("BATCH_ID", "TABLE_NAME", "LOAD_STRATEGY", "ROWS_LOADED", "PIPELINE_STATUS", "ERROR_MESSAGE")


def publish_tables_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rows behind each published name after two loads, asked for in SQL."""
    enable_adaptive(spark)
    database = f"property_management_{uuid.uuid4().hex[:12]}"
    wh = Warehouse.at(spark, raw_dir, scratch_root(spark, "published"), database)
    run_loads(wh, SPECS, nightly(), sources={s.table_name: _landed_early(wh.raw.table(s.source)) for s in SPECS})
    run_loads(wh, SPECS, nightly("b-0002", NEXT_NIGHT_CLOCK))
    names = [*(s.table_name for s in SPECS), "AUDIT_SUMMARY"]
    return spark.sql("\nUNION ALL\n".join(
        f"SELECT '{n}' AS NAME, count(*) AS ROW_COUNT, count_if(BATCH_ID = 'b-0002') AS LAST_BATCH_ROWS FROM {database}.{n.lower()}" for n in names))


# --------------------------------------------------------------------------- onboarding

#: All that it takes to clean, load and check one more raw table.
SALES_ORDER_YAML = """
tables:
  - table_name: SALES_ORDER
    enabled: true
    source_table: orders
    load_strategy: incremental
    watermark_col: o_orderdate
    cluster_by: ORDERED_AT
    transforms:
      - {source_col: o_orderkey, target_col: ORDER_ID, cast: VARCHAR}
      - {source_col: o_custkey, target_col: CUSTOMER_REF, cast: VARCHAR, pii_mask: SHA256}
      - {source_col: o_orderstatus, target_col: ORDER_STATUS}
      - {source_col: o_orderpriority, target_col: ORDER_PRIORITY}
      - {source_col: o_totalprice, target_col: TOTAL_USD, cast: DOUBLE}
      - {source_col: o_orderdate, target_col: ORDERED_AT, cast: TIMESTAMP_NTZ}
      - {target_col: IS_OPEN, derived: true, expression: "ORDER_STATUS <=> 'O'"}
    quality_checks:
      - {type: unique, columns: [ORDER_ID], severity: error}
      - {type: accepted_values, column: ORDER_STATUS, values: [O, F, P], severity: warn}
"""


def onboard_table_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Load, check and gate a table that only its configuration describes; returns the cleaned table."""
    wh = warehouse(spark, raw_dir, "onboard")
    specs = specs_from_yaml(SALES_ORDER_YAML)
    try:
        run(wh, specs, nightly())
    except QualityGateError:
        pass
    return wh.cleaned.read(specs[0].table_name)


def add_mapped_column_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """A column joins the configuration of a loaded table: appends fail until a rebuild has given all rows the new shape."""
    wh = warehouse(spark, raw_dir, "new-column")
    wh.audit.ensure()
    wider = PROPERTY.with_changes(transforms=(*PROPERTY.transforms, Mapped("INGESTED_AT", "LANDED_AT", "TIMESTAMP_NTZ")))
    loads = [(PROPERTY, _landed_early(wh.raw.table(PROPERTY.source))), (wider, None), (wider.with_changes(load_strategy="full_refresh"), None), (wider, None)]
    counts = []
    for number, (spec, raw) in enumerate(loads, 1):
        try:
            load_table(wh, spec, nightly(f"b-{number:04d}"), raw=raw)
        except Exception:
            pass  # its audit row says so
        target = wh.cleaned.read("PROPERTY")
        landed = F.count("LANDED_AT") if "LANDED_AT" in target.columns else F.lit(0)
        counts.append((number, f"b-{number:04d}", *target.agg(F.count("*"), landed).first()))
    known = spark.createDataFrame(counts, "LOAD_NO bigint, BATCH_ID string, TARGET_ROWS bigint, LANDED_ROWS bigint")
    return known.join(wh.audit.read(), "BATCH_ID").select("LOAD_NO", "PIPELINE_STATUS", "ROWS_LOADED", "TARGET_ROWS", "LANDED_ROWS")


# --------------------------------------------------------------------------- worklists, repairs, comparisons


def quality_failing_rows_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every cleaned row that fails a check, with the value found."""
    wh = warehouse(spark, raw_dir, "failing-rows")
    run_loads(wh, SPECS, nightly())
    return failing_rows(SPECS, wh.cleaned.read, spark)


def repair_missed_rows_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Append the rows that incremental and continuous loads have skipped; rows before, appended and after per table."""
    wh = warehouse(spark, raw_dir, "repair")
    root = wh.cleaned.root.rsplit("/", 1)[0]
    wh.audit.ensure()
    for spec in (PROPERTY, LEASE):
        load_table(wh, spec, nightly(), raw=_landed_early(wh.raw.table(spec.source)))
        load_table(wh, spec, nightly("b-0002"))
    for spec in (WORK_ORDER, INSPECTION):
        stream_load(wh, spec, nightly("stream"), f"{root}/checkpoints/{spec.table_name}").awaitTermination()
    repairs = [repair_table(wh, spec, nightly("b-0003")) for spec in (PROPERTY, WORK_ORDER, LEASE, INSPECTION)]
    return spark.createDataFrame(
        [(r.table_name, r.rows_before, r.late_rows, r.null_watermark_rows, r.rows_after) for r in repairs],
        "TABLE_NAME string, ROWS_BEFORE bigint, LATE_ROWS bigint, NULL_WATERMARK_ROWS bigint, ROWS_AFTER bigint")


def quality_per_load_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Inspections loaded month by month, and the failures that each load brought."""
    wh = warehouse(spark, raw_dir, "quality-per-load")
    run_loads(wh, SPECS, nightly(), ["PROPERTY"])
    raw = wh.raw.table(INSPECTION.source)
    landed = F.col("INGESTED_AT")
    months = [r[0] for r in raw.select(F.trunc(landed, "month").alias("m")).where("m IS NOT NULL").distinct().orderBy("m").collect()]
    batches = {f"inspections-{month:%Y-%m}": month for month in months}
    for batch_id, month in batches.items():
        following = (month + dt.timedelta(days=31)).replace(day=1)
        # Plain bounds on the arrival time reach the scan.
        of_month = (landed >= F.lit(month).cast("timestamp_ntz")) & (landed < F.lit(following).cast("timestamp_ntz"))
        load_table(wh, INSPECTION, nightly(batch_id), raw=raw.where(of_month))
    history = failure_history(INSPECTION, wh.cleaned.read, list(batches))
    month = F.to_date(F.concat(F.substring("BATCH_ID", -7, 7), F.lit("-01")))
    return history.select(month.alias("LOAD_MONTH"), "check_type", "detail", "fail_count", "NEW_FAILURES")


#: Residents whose last lease ended before this day are purged.
RETENTION_LIMIT = dt.date(2023, 1, 15)


def purge_former_residents_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Purge residents who left long ago from RESIDENT and LEASE; the loads of the next night keep them out."""
    wh = warehouse(spark, raw_dir, "retention")
    run_loads(wh, SPECS, nightly(), ["RESIDENT", "LEASE"])
    due = departed_residents(wh.cleaned.read("RESIDENT"), wh.cleaned.read("LEASE"), RETENTION_LIMIT)
    purged = purge(wh, RESIDENT, due, [LEASE], nightly())
    run_loads(wh, SPECS, nightly("b-0002", NEXT_NIGHT_CLOCK), ["RESIDENT", "LEASE"])
    return purged.select(F.col("PURGED_KEY").alias("RESIDENT_ID"), "ROWS_REMOVED", F.col("REFERENCES_CLEARED").alias("LEASES_CLEARED"))


def _tidy_status(spec: TableSpec) -> TableSpec:
    """``spec`` with statuses trimmed and CLOSED as COMPLETED."""
    tidy = Derived("WORK_ORDER_STATUS", "CASE WHEN trim(BOTH ' ' FROM WO_STATUS) = 'CLOSED' THEN 'COMPLETED' ELSE trim(BOTH ' ' FROM WO_STATUS) END")
    return spec.with_changes(transforms=tuple(tidy if t.target_col == tidy.target_col else t for t in spec.transforms))


def compare_environments_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """What a changed configuration would change: rows that one environment's WORK_ORDER holds more often than the other's."""
    held = {}
    for name, spec in {"PROD": WORK_ORDER, "DEV": _tidy_status(WORK_ORDER)}.items():
        wh = warehouse(spark, raw_dir, f"environment-{name.lower()}")
        load_table(wh, spec, nightly())
        held[name] = wh.cleaned.read(spec.table_name).drop(*LINEAGE_COLUMNS)
    found = [surplus_rows(held[a], held[b], held[a].columns).select(F.lit(a).alias("ENVIRONMENT"), "row", "surplus")
             for a, b in (("DEV", "PROD"), ("PROD", "DEV"))]
    return found[0].unionAll(found[1]).select(
        "ENVIRONMENT", "row.WORK_ORDER_ID", "row.LAST_UPDATED_AT", "row.WORK_ORDER_STATUS", F.col("surplus").alias("SURPLUS"))


# --------------------------------------------------------------------------- histories and trends


def _cleaned(spark: SparkSession, raw_dir: str, *specs: TableSpec) -> list[DataFrame]:
    enable_adaptive(spark)
    zone = RawZone(spark, raw_dir)
    return [clean(zone.table(spec.source), spec, nightly(), lineage=False) for spec in specs]


def property_history_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Price and status of every property at any past time."""
    return property_history(*_cleaned(spark, raw_dir, PROPERTY)).select(
        "PROPERTY_ID", "VALID_FROM", "VALID_TO", "MARKET_CODE", "LIST_PRICE_USD", "PROPERTY_STATUS")


def inspection_follow_up_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Maintenance tickets in the 30 days after each failed inspection."""
    return inspection_follow_up(*_cleaned(spark, raw_dir, INSPECTION, WORK_ORDER))


def occupancy_trend_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Monthly occupancy per market from 2023 to 2025."""
    return occupancy_trend(*_cleaned(spark, raw_dir, PROPERTY, LEASE), dt.date(2023, 1, 1), dt.date(2025, 12, 1))
