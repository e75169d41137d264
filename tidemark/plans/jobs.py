"""Named jobs over a raw zone folder: each takes ``(spark, raw_dir)`` and returns a DataFrame.

``raw_dir`` holds the raw tables (``raw_property.parquet`` ...) and the audit
history ``pipeline_audit_log.parquet``. Jobs that load tables write into a new
scratch warehouse under the session's shared folder (``spark.checkpoint.dir``)
and return what they wrote, read back. Runs use the nightly example context:
batch 'b-0001', source system 'PMS', run clock 2026-01-15 06:00 UTC.
"""

from __future__ import annotations

import datetime as dt
import functools
import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import audit as audit_ops
from tidemark.operators.checks import check_results, quality_gate
from tidemark.operators.clean import clean
from tidemark.operators.keys import duplicate_key_groups, orphan_rows
from tidemark.operators.portfolio import rent_roll, vendor_scorecard
from tidemark.operators.versions import current_versions
from tidemark.operators.watermark import WATERMARK_FLOOR, high_water_mark, watermark_filter
from tidemark.plans.domain import INSPECTION, LEASE, PROPERTY, RESIDENT, SPECS, WORK_ORDER
from tidemark.plans.load import UnresolvedWatermark, Warehouse, load_table
from tidemark.plans.pipeline import (
    QualityGateError,
    apply_gate,
    check_and_gate,
    materialize_report,
    report_frame,
    run,
    run_loads,
)
from tidemark.sources.audit_log import AuditLog
from tidemark.sources.raw import RawZone
from tidemark.session import enable_adaptive, scratch_root
from tidemark.streaming.audit_health import HEALTH_TABLE, stream_audit_health
from tidemark.streaming.loads import stream_load
from tidemark.spec import (
    AcceptedValues,
    Mapped,
    NotNull,
    Range,
    Referential,
    Regex,
    RunContext,
    TableSpec,
    Unique,
)

UTC = dt.timezone.utc
NIGHTLY_CLOCK = dt.datetime(2026, 1, 15, 6, 0, 0, tzinfo=UTC)
NEXT_NIGHT_CLOCK = dt.datetime(2026, 1, 16, 6, 0, 0, tzinfo=UTC)
# Raw rows landed before this instant make up the first of two incremental loads.
FIRST_LOAD_CUTOFF = "2025-01-01 00:00:00"
AUDIT_SOURCE = "pipeline_audit_log"

OUTCOME_COLUMNS = ["BATCH_ID", "TABLE_NAME", "LOAD_STRATEGY", "ROWS_LOADED", "PIPELINE_STATUS", "ERROR_MESSAGE"]


def nightly(batch_id: str = "b-0001", clock: dt.datetime = NIGHTLY_CLOCK) -> RunContext:
    return RunContext(batch_id=batch_id, source_system="PMS", clock=clock)


def warehouse(spark: SparkSession, raw_dir: str, label: str) -> Warehouse:
    enable_adaptive(spark)
    return Warehouse.at(spark, raw_dir, scratch_root(spark, label))


def audit_rows(wh: Warehouse, batch_id: str, columns=OUTCOME_COLUMNS) -> DataFrame:
    return wh.audit.read().where(F.col("BATCH_ID") == batch_id).select(*columns)


def _raw(spark: SparkSession, raw_dir: str, table: str) -> DataFrame:
    return RawZone(spark, raw_dir).table(table)


# --------------------------------------------------------------------------- checks on raw tables


def _raw_checks(spark: SparkSession, raw_dir: str, entries) -> DataFrame:
    zone = RawZone(spark, raw_dir)
    # One DataFrame per table, so that its checks share one scan.
    report = check_results(entries, functools.lru_cache(maxsize=None)(zone.table), spark)
    return report.select("table_name", "check_type", "detail", "fail_count")


def check_not_null_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """NULL counts per column of raw inspections and leases."""
    return _raw_checks(spark, raw_dir, [
        ("raw_inspection", NotNull(("INSP_ID", "PROP_ID", "INSP_DT", "OVERALL_SCORE"))),
        ("raw_lease", NotNull(("LEASE_ID", "START_DT", "END_DT"))),
    ])


def check_unique_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Repeated key groups of single and composite raw keys."""
    return _raw_checks(spark, raw_dir, [
        ("raw_inspection", Unique(("INSP_ID",))),
        ("raw_inspection", Unique(("PROP_ID", "INSP_DT"))),
        ("raw_work_order", Unique(("WO_ID",))),
        ("raw_property", Unique(("PROP_ID",))),
    ])


def check_range_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Out-of-range counts with one or both bounds."""
    return _raw_checks(spark, raw_dir, [
        ("raw_inspection", Range("OVERALL_SCORE", 0, 100)),
        ("raw_lease", Range("MTH_RENT_AMT", 500, 50000)),
        ("raw_property", Range("SQFT", 100, None)),
        ("raw_property", Range("LIST_PRICE", None, 5000000)),
    ])


def check_regex_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Whole-value pattern mismatches of resident e-mail addresses and phone numbers."""
    return _raw_checks(spark, raw_dir, [
        ("raw_resident", Regex("EMAIL_ADDR", r"[a-z0-9._]+@[a-z0-9.]+")),
        ("raw_resident", Regex("PHONE_NUM", r"\([0-9]{3}\) 555-[0-9]{4}")),
    ])


def check_accepted_values_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Values outside the accepted code lists (case and spaces matter)."""
    return _raw_checks(spark, raw_dir, [
        ("raw_work_order", AcceptedValues("WO_STATUS", ("OPEN", "IN_PROGRESS", "COMPLETED", "CANCELLED", "ON_HOLD"))),
        ("raw_work_order", AcceptedValues("PRIORITY_CD", ("P1", "P2", "P3", "P4"))),
        ("raw_lease", AcceptedValues("LEASE_STAT", ("ACTIVE", "EXPIRED", "TERMINATED", "PENDING", "RENEWED"))),
        ("raw_inspection", AcceptedValues("PASS_FAIL_IND", ("PASS", "FAIL", "N/A"))),
    ])


def check_referential_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Child rows whose reference matches no parent key."""
    return _raw_checks(spark, raw_dir, [
        ("raw_inspection", Referential("PROP_ID", "raw_property", "PROP_ID")),
        ("raw_lease", Referential("PROP_ID", "raw_property", "PROP_ID")),
        ("raw_lease", Referential("PRIMARY_RES_ID", "raw_resident", "RES_ID")),
        ("raw_resident", Referential("PROP_ID", "raw_property", "PROP_ID")),
    ])


def duplicate_key_groups_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Inspection ids that occur more than once, with row and distinct-version counts."""
    return duplicate_key_groups(_raw(spark, raw_dir, "raw_inspection"), "INSP_ID")


def orphan_rows_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Inspection rows whose property reference matches no property."""
    enable_adaptive(spark)
    child = _raw(spark, raw_dir, "raw_inspection")
    rows = orphan_rows(child, "PROP_ID", _raw(spark, raw_dir, "raw_property"), "PROP_ID")
    return rows.select("INSP_ID", "PROP_ID", "INSP_TS")


def inspection_grade_counts_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cleaned inspections per letter grade."""
    cleaned = clean(_raw(spark, raw_dir, INSPECTION.source), INSPECTION, nightly())
    return cleaned.groupBy("INSPECTION_GRADE").agg(F.count(F.lit(1)).alias("ROW_COUNT"))


# --------------------------------------------------------------------------- first loads


def _first_load(spark: SparkSession, raw_dir: str, spec: TableSpec) -> DataFrame:
    wh = warehouse(spark, raw_dir, f"clean-{spec.table_name.lower()}")
    wh.audit.ensure()
    load_table(wh, spec, nightly())
    return wh.cleaned.read(spec.table_name)


def clean_property_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """First (initial) load of PROPERTY, audited; returns the cleaned table."""
    return _first_load(spark, raw_dir, PROPERTY)


def clean_resident_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Full rebuild of RESIDENT with hashed personal fields, audited; returns the cleaned table."""
    return _first_load(spark, raw_dir, RESIDENT)


def clean_work_order_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """First load of WORK_ORDER with days to complete and cost variance; returns the cleaned table."""
    return _first_load(spark, raw_dir, WORK_ORDER)


def clean_lease_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """First load of LEASE with term months and the active flag; returns the cleaned table."""
    return _first_load(spark, raw_dir, LEASE)


def clean_inspection_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """First load of INSPECTION with letter grades; returns the cleaned table."""
    return _first_load(spark, raw_dir, INSPECTION)


# --------------------------------------------------------------------------- runs


def work_order_batch_health_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Did a batch of work orders load cleanly? Load, check, gate and summarise WORK_ORDER."""
    wh = warehouse(spark, raw_dir, "work-order-health")
    try:
        run(wh, SPECS, nightly(), ["WORK_ORDER"])
    except QualityGateError:
        pass
    summary = audit_ops.audit_summary(wh.audit.read())
    return summary.select("TABLE_NAME", "LOAD_STRATEGY", "ROWS_LOADED", "PIPELINE_STATUS", "ERROR_MESSAGE",
                          "HEALTH_STATUS", "RECENCY_RANK")


def full_batch_run_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Nightly run of all five tables; returns this batch's audit rows after the gate."""
    wh = warehouse(spark, raw_dir, "full-run")
    try:
        run(wh, SPECS, nightly())
    except QualityGateError:
        pass
    return audit_rows(wh, "b-0001")


def quality_report_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Load all five tables, then run their 24 checks (35 results)."""
    wh = warehouse(spark, raw_dir, "quality-report")
    run_loads(wh, SPECS, nightly())
    return materialize_report(wh, report_frame(wh, SPECS))


def quality_gate_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The tables failing an error-severity check and the run summary that marks them."""
    wh = warehouse(spark, raw_dir, "quality-gate")
    run_loads(wh, SPECS, nightly())
    report = materialize_report(wh, report_frame(wh, SPECS))
    try:
        apply_gate(wh, report, nightly())
    except QualityGateError:
        pass
    return quality_gate(report)


def quality_report_selected_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Checks of LEASE and INSPECTION only; their parents are read as they stand."""
    wh = warehouse(spark, raw_dir, "quality-selected")
    run_loads(wh, SPECS, nightly(), ["PROPERTY", "RESIDENT", "LEASE", "INSPECTION"])
    return materialize_report(wh, report_frame(wh, SPECS, ["inspection", "LEASE"]))


def standalone_quality_run_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Checks and gate under a batch id with no audit rows: nothing is marked."""
    wh = warehouse(spark, raw_dir, "standalone-checks")
    run_loads(wh, SPECS, nightly())
    try:
        check_and_gate(wh, SPECS, nightly("b-0777"))
    except QualityGateError:
        pass
    return audit_rows(wh, "b-0001")


def load_selected_tables_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Load only the named tables (case-insensitive, unknown names ignored), in spec order."""
    wh = warehouse(spark, raw_dir, "load-selected")
    run_loads(wh, SPECS, nightly(), ["lease", "Property", "nope"])
    return audit_rows(wh, "b-0001")


def rerun_without_new_data_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """A second run with no new raw data: appends nothing, rebuilds RESIDENT."""
    wh = warehouse(spark, raw_dir, "rerun-no-data")
    run_loads(wh, SPECS, nightly())
    run_loads(wh, SPECS, nightly("b-0002", NEXT_NIGHT_CLOCK))
    return audit_rows(wh, "b-0002")


def rerun_failed_tables_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """After a failed nightly run, rerun only the tables that failed, as a new batch."""
    wh = warehouse(spark, raw_dir, "rerun-failed")
    try:
        run(wh, SPECS, nightly())
    except QualityGateError:
        pass
    failed = [r["TABLE_NAME"] for r in audit_ops.latest_batch_failures(wh.audit.read()).collect()]
    if failed:
        try:
            run(wh, SPECS, nightly("b-0002", NEXT_NIGHT_CLOCK), failed)
        except QualityGateError:
            pass
    return audit_rows(wh, "b-0002")


def watermark_fallback_rebuild_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """An incremental spec whose watermark is unmapped is rebuilt on every run."""
    wh = warehouse(spark, raw_dir, "fallback")
    spec = PROPERTY.with_changes(watermark_col="INGESTED_AT")
    wh.audit.ensure()
    with warnings.catch_warnings():
        warnings.simplefilter("ignore", UnresolvedWatermark)
        load_table(wh, spec, nightly("b-0001"))
        load_table(wh, spec, nightly("b-0002", NEXT_NIGHT_CLOCK))
    return wh.audit.read().select(*OUTCOME_COLUMNS)


def append_to_empty_target_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Load into an existing but empty WORK_ORDER: the append path from the 1900 floor."""
    wh = warehouse(spark, raw_dir, "empty-target")
    raw = wh.raw.table(WORK_ORDER.source)
    wh.cleaned.create_empty(WORK_ORDER.table_name, clean(raw, WORK_ORDER, nightly()).schema)
    wh.audit.ensure()
    result = load_table(wh, WORK_ORDER, nightly())
    return raw.agg(F.lit(result.rows_loaded).cast("bigint").alias("ROWS_APPENDED"),
                   F.count_if(F.col(WORK_ORDER.watermark_col).isNull()).alias("NULL_WATERMARK_ROWS_SKIPPED"))


# --------------------------------------------------------------------------- incremental loads


def incremental_loads(spark: SparkSession, raw_dir: str, spec: TableSpec) -> DataFrame:
    """Three loads of ``spec``: rows landed before the cutoff, then the full raw table twice.

    One row per load: rows appended, the high-water mark and the target's rows after it.
    """
    wh = warehouse(spark, raw_dir, f"incremental-{spec.table_name.lower()}")
    wh.audit.ensure()
    raw = wh.raw.table(spec.source)
    first = raw.where(F.col("INGESTED_AT") < F.lit(FIRST_LOAD_CUTOFF).cast("timestamp_ntz"))
    stats = []
    for load_no, (batch_id, source) in enumerate([("b-0001", first), ("b-0002", raw), ("b-0003", raw)], 1):
        result = load_table(wh, spec, nightly(batch_id), raw=source)
        target = wh.cleaned.read(spec.table_name)
        mark, rows = target.agg(
            F.coalesce(F.max(spec.target_watermark).cast("timestamp_ntz"),
                       F.lit(WATERMARK_FLOOR).cast("timestamp_ntz")),
            F.count(F.lit(1))).first()
        stats.append((load_no, result.rows_loaded, mark, rows))
    return spark.createDataFrame(
        stats, "LOAD_NO bigint, ROWS_APPENDED bigint, HIGH_WATER_MARK timestamp_ntz, TARGET_ROWS bigint")


def incremental_property_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Split incremental loads of PROPERTY."""
    return incremental_loads(spark, raw_dir, PROPERTY)


def incremental_work_order_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Split incremental loads of WORK_ORDER."""
    return incremental_loads(spark, raw_dir, WORK_ORDER)


def incremental_lease_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Split incremental loads of LEASE."""
    return incremental_loads(spark, raw_dir, LEASE)


def incremental_inspection_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Split incremental loads of INSPECTION."""
    return incremental_loads(spark, raw_dir, INSPECTION)


def high_water_mark_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each incremental target's mark after an initial load of the rows landed before the cutoff."""
    wh = warehouse(spark, raw_dir, "marks")
    wh.audit.ensure()
    marks = None
    for spec in (PROPERTY, WORK_ORDER, LEASE, INSPECTION):
        raw = wh.raw.table(spec.source)
        load_table(wh, spec, nightly(),
                   raw=raw.where(F.col("INGESTED_AT") < F.lit(FIRST_LOAD_CUTOFF).cast("timestamp_ntz")))
        one = high_water_mark(wh.cleaned.read(spec.table_name), spec.target_watermark).select(
            F.lit(spec.table_name).alias("TABLE_NAME"), "HIGH_WATER_MARK")
        marks = one if marks is None else marks.unionByName(one)
    return marks


def watermark_filter_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw work orders strictly newer than a given mark, the delta an append would load."""
    return watermark_filter(_raw(spark, raw_dir, WORK_ORDER.source), "UPDATED_AT", "2025-06-30 12:00:00.123456")


# --------------------------------------------------------------------------- projections


RENAME_ONLY = TableSpec(
    table_name="LEASE_RENAMED",
    source_table="raw_lease",
    transforms=(
        Mapped("LEASE_ID", "LEASE_ID"),
        Mapped("PROP_ID", "PROPERTY_ID"),
        Mapped("PRIMARY_RES_ID", "PRIMARY_RESIDENT_ID"),
        Mapped("MTH_RENT_AMT", "MONTHLY_RENT_RAW"),
        Mapped("MODIFIED_TS", "MODIFIED_TIMESTAMP"),
    ),
)

HASH_CONTACTS = TableSpec(
    table_name="RESIDENT_CONTACT_HASHES",
    source_table="raw_resident",
    transforms=(
        Mapped("RES_ID", "RES_ID"),
        Mapped("EMAIL_ADDR", "EMAIL_HASH", pii_mask="SHA256"),
        Mapped("PHONE_NUM", "PHONE_HASH", pii_mask="SHA256"),
    ),
)


def project_rename_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """A rename-only spec keeps raw types and values and drops unmapped columns."""
    return clean(_raw(spark, raw_dir, RENAME_ONLY.source), RENAME_ONLY, nightly(), lineage=False)


def mask_sha256_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """SHA-256 of raw contact fields exactly as stored, with no cast."""
    return clean(_raw(spark, raw_dir, HASH_CONTACTS.source), HASH_CONTACTS, nightly(), lineage=False)


# --------------------------------------------------------------------------- audit log views


def _audit_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _raw(spark, raw_dir, AUDIT_SOURCE)


def audit_summary_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every audit row with health, load date, load hour and recency rank."""
    return audit_ops.audit_summary(_audit_history(spark, raw_dir))


def latest_load_per_table_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each table's most recent load(s) for a status dashboard."""
    enable_adaptive(spark)
    return audit_ops.latest_loads(_audit_history(spark, raw_dir)).select(
        "AUDIT_ID", "TABLE_NAME", "BATCH_ID", "STARTED_AT", "PIPELINE_STATUS", "ROWS_LOADED", "HEALTH_STATUS")


def table_health_counts_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Loads per table and health status."""
    return audit_ops.table_health_counts(_audit_history(spark, raw_dir))


def daily_load_health_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Daily loads, failures, empty loads and rows per table."""
    return audit_ops.daily_load_health(_audit_history(spark, raw_dir))


def batch_outcome_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per batch id: runs, tables, loads, failures, rows and time range."""
    return audit_ops.batch_outcome(_audit_history(spark, raw_dir))


STALE_AS_OF = dt.datetime(2026, 1, 1, 0, 0, 0)


def stale_tables_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Tables with no healthy load in the 30 days before 2026-01-01."""
    return audit_ops.stale_tables(_audit_history(spark, raw_dir), STALE_AS_OF, 30)


def failed_check_frequency_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """How many runs each check named in failure messages failed."""
    return audit_ops.failed_check_frequency(_audit_history(spark, raw_dir))


def failed_tables_last_batch_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Tables that failed in the latest batch, for a selective rerun."""
    return audit_ops.latest_batch_failures(_audit_history(spark, raw_dir))


def _imported_log(spark: SparkSession, raw_dir: str, label: str) -> AuditLog:
    wh = warehouse(spark, raw_dir, label)
    wh.audit.import_rows(_audit_history(spark, raw_dir))
    return wh.audit


def audit_log_create_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Create-if-missing on an existing log, twice: its rows stay exactly as they were."""
    log = _imported_log(spark, raw_dir, "audit-create")
    log.ensure()
    log.ensure()
    return log.read()


MARK_SUMMARY = "QC: PROPERTY:unique:PROPERTY_ID, LEASE:not_null:LEASE_END_DATE"


def audit_mark_failed_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Mark batch 'manual' of PROPERTY and LEASE as failed with a run summary; the whole log after."""
    log = _imported_log(spark, raw_dir, "audit-mark")
    log.mark_failed("manual", ["PROPERTY", "LEASE"], MARK_SUMMARY)
    return log.read()


# --------------------------------------------------------------------------- streams


def _stream_load(spark: SparkSession, raw_dir: str, spec: TableSpec, columns) -> DataFrame:
    wh = warehouse(spark, raw_dir, f"stream-{spec.table_name.lower()}")
    root = wh.cleaned.root.rsplit("/", 1)[0]
    query = stream_load(wh, spec, nightly("stream"), f"{root}/checkpoints/{spec.table_name}")
    query.awaitTermination()
    return wh.cleaned.read(spec.table_name).select(*columns)


def stream_work_order_loads_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Continuous WORK_ORDER load from the raw stream, day by day past the high-water mark."""
    return _stream_load(spark, raw_dir, WORK_ORDER,
                        ["WORK_ORDER_ID", "WORK_ORDER_STATUS", "LAST_UPDATED_AT", "BATCH_ID"])


def stream_inspection_loads_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Continuous INSPECTION load from the raw stream, day by day past the high-water mark."""
    return _stream_load(spark, raw_dir, INSPECTION,
                        ["INSPECTION_ID", "PROPERTY_ID", "INSPECTION_TIMESTAMP", "INSPECTION_GRADE", "BATCH_ID"])


def stream_audit_health_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Running per-table health over the audit history read as a stream."""
    wh = warehouse(spark, raw_dir, "stream-audit-health")
    root = wh.cleaned.root.rsplit("/", 1)[0]
    query = stream_audit_health(wh.raw.stream(AUDIT_SOURCE), wh.cleaned, f"{root}/checkpoints/audit_health")
    query.awaitTermination()
    return wh.cleaned.read(HEALTH_TABLE)


# --------------------------------------------------------------------------- further views


def work_order_current_state_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The current version of each work order after a first load of the ticket change feed."""
    cleaned = clean_work_order_job(spark, raw_dir)
    return current_versions(cleaned, "WORK_ORDER_ID", "LAST_UPDATED_AT").select(
        "WORK_ORDER_ID", "PROPERTY_ID", "WORK_ORDER_STATUS", "PRIORITY_CODE", "CREATED_DATE", "COMPLETED_DATE",
        "ACTUAL_COST_USD", "LAST_UPDATED_AT")


def failed_check_trend_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per month and failing check: how many runs and loads it failed."""
    return audit_ops.failed_check_trend(_audit_history(spark, raw_dir))


def load_duration_trend_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Median and 95th percentile of load durations per table and week, to spot loads that slow down."""
    return audit_ops.load_duration_trend(_raw(spark, raw_dir, "timed_load_log"))


def rent_roll_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Active leases and monthly rent per property as of the run date, vacant properties included."""
    enable_adaptive(spark)
    return rent_roll(*(clean(_raw(spark, raw_dir, spec.source), spec, nightly()) for spec in (PROPERTY, LEASE)))


def vendor_scorecard_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Maintenance vendors compared by tickets, completions, time to complete and cost against estimate."""
    enable_adaptive(spark)
    return vendor_scorecard(clean(_raw(spark, raw_dir, WORK_ORDER.source), WORK_ORDER, nightly()))
