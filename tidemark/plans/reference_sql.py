"""Reference SQL (DuckDB dialect) stating what the named jobs return, used to test them.

Each constant computes one job's result directly from the raw tables, registered
as views under their names (``raw_property`` ... ``pipeline_audit_log``). Numbers
go through text before a decimal cast so that rounding starts from the double's
shortest decimal form, as the cleaning casts do.
"""

from __future__ import annotations

# Run parameters of the nightly example jobs.
_CLOCK = "TIMESTAMP '2026-01-15 06:00:00'"
_LOAD_DATE = "DATE '2026-01-15'"


def _lineage(table: str, batch: str = "b-0001", clock: str = _CLOCK, load_date: str = _LOAD_DATE) -> str:
    return (f"'PMS' AS SOURCE_SYSTEM, '{table}' AS SOURCE_TABLE_NAME, '{batch}' AS BATCH_ID, "
            f"{clock} AS PIPELINE_INSERTED_AT, {load_date} AS PIPELINE_LOAD_DATE")


def _dec(col: str, p: int, s: int) -> str:
    return f"CAST(CAST({col} AS VARCHAR) AS DECIMAL({p},{s}))"


def _int(col: str) -> str:
    return f"CAST(CAST(CAST({col} AS VARCHAR) AS DECIMAL(38,0)) AS BIGINT)"


# Cleaned columns of each table, without lineage.
PROPERTY_COLUMNS_SQL = f"""
  CAST(PROP_ID AS VARCHAR) AS PROPERTY_ID,
  CAST(MKT_CD AS VARCHAR) AS MARKET_CODE,
  {_int('SQFT')} AS SQUARE_FOOTAGE,
  {_int('BED_CNT')} AS BEDROOM_COUNT,
  CAST(BATH_CNT AS DOUBLE) AS BATHROOM_COUNT,
  {_dec('LIST_PRICE', 12, 2)} AS LIST_PRICE_USD,
  CAST(PROP_STATUS AS VARCHAR) AS PROPERTY_STATUS,
  CAST(CREATED_DT AS TIMESTAMP) AS CREATED_AT,
  CAST(UPDATED_DT AS TIMESTAMP) AS UPDATED_AT"""

RESIDENT_COLUMNS_SQL = f"""
  CAST(RES_ID AS VARCHAR) AS RESIDENT_ID,
  CAST(PROP_ID AS VARCHAR) AS PROPERTY_ID,
  sha256(CAST(FIRST_NM AS VARCHAR)) AS FIRST_NAME,
  sha256(CAST(LAST_NM AS VARCHAR)) AS LAST_NAME,
  sha256(CAST(EMAIL_ADDR AS VARCHAR)) AS EMAIL_ADDRESS,
  sha256(CAST(PHONE_NUM AS VARCHAR)) AS PHONE_NUMBER,
  CAST(LEASE_START_DT AS DATE) AS LEASE_START_DATE,
  CAST(LEASE_END_DT AS DATE) AS LEASE_END_DATE,
  {_dec('MONTHLY_RENT', 10, 2)} AS MONTHLY_RENT_USD"""

WORK_ORDER_COLUMNS_SQL = f"""
  CAST(WO_ID AS VARCHAR) AS WORK_ORDER_ID,
  CAST(PROP_ID AS VARCHAR) AS PROPERTY_ID,
  CAST(WO_TYPE AS VARCHAR) AS WORK_ORDER_TYPE,
  CAST(WO_STATUS AS VARCHAR) AS WORK_ORDER_STATUS,
  CAST(PRIORITY_CD AS VARCHAR) AS PRIORITY_CODE,
  CAST(CREATED_DT AS DATE) AS CREATED_DATE,
  CAST(COMPLETED_DT AS DATE) AS COMPLETED_DATE,
  {_dec('ESTIMATED_COST', 10, 2)} AS ESTIMATED_COST_USD,
  {_dec('ACTUAL_COST', 10, 2)} AS ACTUAL_COST_USD,
  CAST(VENDOR_ID AS VARCHAR) AS VENDOR_ID,
  CAST(UPDATED_AT AS TIMESTAMP) AS LAST_UPDATED_AT,
  CAST(date_diff('day', CAST(CREATED_DT AS DATE), CAST(COMPLETED_DT AS DATE)) AS BIGINT) AS DAYS_TO_COMPLETE,
  {_dec('ACTUAL_COST', 10, 2)} - {_dec('ESTIMATED_COST', 10, 2)} AS COST_VARIANCE_USD"""

LEASE_COLUMNS_SQL = f"""
  CAST(LEASE_ID AS VARCHAR) AS LEASE_ID,
  CAST(PROP_ID AS VARCHAR) AS PROPERTY_ID,
  CAST(PRIMARY_RES_ID AS VARCHAR) AS PRIMARY_RESIDENT_ID,
  CAST(LEASE_TYPE AS VARCHAR) AS LEASE_TYPE,
  CAST(LEASE_STAT AS VARCHAR) AS LEASE_STATUS,
  CAST(START_DT AS DATE) AS LEASE_START_DATE,
  CAST(END_DT AS DATE) AS LEASE_END_DATE,
  {_dec('MTH_RENT_AMT', 10, 2)} AS MONTHLY_RENT_USD,
  {_dec('SECURITY_DEP', 10, 2)} AS SECURITY_DEPOSIT_USD,
  CAST(MODIFIED_TS AS TIMESTAMP) AS MODIFIED_TIMESTAMP,
  CAST((year(END_DT) - year(START_DT)) * 12 + month(END_DT) - month(START_DT) AS BIGINT) AS LEASE_TERM_MONTHS,
  CASE WHEN LEASE_STAT = 'ACTIVE' AND {_LOAD_DATE} BETWEEN START_DT AND END_DT THEN TRUE ELSE FALSE END
    AS IS_ACTIVE_LEASE"""

_GRADE = """CASE WHEN OVERALL_SCORE >= 90 THEN 'A' WHEN OVERALL_SCORE >= 80 THEN 'B'
    WHEN OVERALL_SCORE >= 70 THEN 'C' WHEN OVERALL_SCORE >= 60 THEN 'D' ELSE 'F' END"""

INSPECTION_COLUMNS_SQL = f"""
  CAST(INSP_ID AS VARCHAR) AS INSPECTION_ID,
  CAST(PROP_ID AS VARCHAR) AS PROPERTY_ID,
  CAST(INSP_TYPE AS VARCHAR) AS INSPECTION_TYPE,
  CAST(INSP_DT AS DATE) AS INSPECTION_DATE,
  CAST(INSP_TS AS TIMESTAMP) AS INSPECTION_TIMESTAMP,
  CAST(INSPECTOR_ID AS VARCHAR) AS INSPECTOR_ID,
  {_dec('OVERALL_SCORE', 5, 2)} AS OVERALL_SCORE,
  {_dec('INTERIOR_SCORE', 5, 2)} AS INTERIOR_SCORE,
  {_dec('EXTERIOR_SCORE', 5, 2)} AS EXTERIOR_SCORE,
  CAST(PASS_FAIL_IND AS VARCHAR) AS PASS_FAIL_INDICATOR,
  CAST(NOTES_TXT AS VARCHAR) AS INSPECTION_NOTES,
  {_GRADE} AS INSPECTION_GRADE"""

_COLUMNS = {
    "PROPERTY": (PROPERTY_COLUMNS_SQL, "raw_property"),
    "RESIDENT": (RESIDENT_COLUMNS_SQL, "raw_resident"),
    "WORK_ORDER": (WORK_ORDER_COLUMNS_SQL, "raw_work_order"),
    "LEASE": (LEASE_COLUMNS_SQL, "raw_lease"),
    "INSPECTION": (INSPECTION_COLUMNS_SQL, "raw_inspection"),
}


def cleaned_sql(table: str, where: str = "TRUE", batch: str = "b-0001") -> str:
    cols, raw = _COLUMNS[table]
    return f"SELECT {cols},\n  {_lineage(table, batch)}\nFROM {raw} WHERE {where}"


CLEANED_PROPERTY_SQL = cleaned_sql("PROPERTY")
CLEANED_RESIDENT_SQL = cleaned_sql("RESIDENT")
CLEANED_WORK_ORDER_SQL = cleaned_sql("WORK_ORDER")
CLEANED_LEASE_SQL = cleaned_sql("LEASE")
CLEANED_INSPECTION_SQL = cleaned_sql("INSPECTION")

CLEANED_TABLES_CTE = ",\n".join(f"{t} AS ({cleaned_sql(t)})" for t in _COLUMNS)

# --------------------------------------------------------------------------- raw-table checks


def _count(table: str, kind: str, detail: str, cond: str) -> str:
    return (f"SELECT '{table}' AS table_name, '{kind}' AS check_type, '{detail}' AS detail, "
            f"CAST(count(*) FILTER (WHERE {cond}) AS BIGINT) AS fail_count FROM {table}")


def _dupes(table: str, keys: str) -> str:
    return (f"SELECT '{table}' AS table_name, 'unique' AS check_type, '{keys}' AS detail, "
            f"CAST((SELECT count(*) FROM (SELECT 1 FROM {table} GROUP BY {keys} HAVING count(*) > 1)) AS BIGINT)"
            f" AS fail_count")


def _orphans(child: str, col: str, parent: str, pcol: str, detail_table: str | None = None) -> str:
    return (f"SELECT '{child}' AS table_name, 'referential' AS check_type, "
            f"'{col} -> {detail_table or parent}.{pcol}' AS detail, "
            f"CAST(count(*) AS BIGINT) AS fail_count FROM {child} c WHERE c.{col} IS NOT NULL AND NOT EXISTS "
            f"(SELECT 1 FROM {parent} p WHERE p.{pcol} = c.{col})")


NULL_COUNTS_SQL = "\nUNION ALL\n".join([
    _count("raw_inspection", "not_null", c, f"{c} IS NULL") for c in ("INSP_ID", "PROP_ID", "INSP_DT", "OVERALL_SCORE")
] + [_count("raw_lease", "not_null", c, f"{c} IS NULL") for c in ("LEASE_ID", "START_DT", "END_DT")])

REPEATED_KEY_COUNTS_SQL = "\nUNION ALL\n".join([
    _dupes("raw_inspection", "INSP_ID"), _dupes("raw_inspection", "PROP_ID, INSP_DT"),
    _dupes("raw_work_order", "WO_ID"), _dupes("raw_property", "PROP_ID")])

OUT_OF_RANGE_COUNTS_SQL = "\nUNION ALL\n".join([
    _count("raw_inspection", "range", "OVERALL_SCORE [0,100]", "OVERALL_SCORE < 0 OR OVERALL_SCORE > 100"),
    _count("raw_lease", "range", "MTH_RENT_AMT [500,50000]", "MTH_RENT_AMT < 500 OR MTH_RENT_AMT > 50000"),
    _count("raw_property", "range", "SQFT [100,None]", "SQFT < 100"),
    _count("raw_property", "range", "LIST_PRICE [None,5000000]", "LIST_PRICE > 5000000")])

PATTERN_MISMATCH_COUNTS_SQL = "\nUNION ALL\n".join([
    _count("raw_resident", "regex", "EMAIL_ADDR", "NOT regexp_full_match(EMAIL_ADDR, '[a-z0-9._]+@[a-z0-9.]+')"),
    _count("raw_resident", "regex", "PHONE_NUM", "NOT regexp_full_match(PHONE_NUM, '\\([0-9]{3}\\) 555-[0-9]{4}')")])

UNACCEPTED_VALUE_COUNTS_SQL = "\nUNION ALL\n".join([
    _count("raw_work_order", "accepted_values", "WO_STATUS",
           "WO_STATUS NOT IN ('OPEN', 'IN_PROGRESS', 'COMPLETED', 'CANCELLED', 'ON_HOLD')"),
    _count("raw_work_order", "accepted_values", "PRIORITY_CD", "PRIORITY_CD NOT IN ('P1', 'P2', 'P3', 'P4')"),
    _count("raw_lease", "accepted_values", "LEASE_STAT",
           "LEASE_STAT NOT IN ('ACTIVE', 'EXPIRED', 'TERMINATED', 'PENDING', 'RENEWED')"),
    _count("raw_inspection", "accepted_values", "PASS_FAIL_IND", "PASS_FAIL_IND NOT IN ('PASS', 'FAIL', 'N/A')")])

ORPHAN_COUNTS_SQL = "\nUNION ALL\n".join([
    _orphans("raw_inspection", "PROP_ID", "raw_property", "PROP_ID"),
    _orphans("raw_lease", "PROP_ID", "raw_property", "PROP_ID"),
    _orphans("raw_lease", "PRIMARY_RES_ID", "raw_resident", "RES_ID"),
    _orphans("raw_resident", "PROP_ID", "raw_property", "PROP_ID")])

REPEATED_INSPECTION_IDS_SQL = """
WITH counted AS (SELECT INSP_ID, count(*) AS ROW_COUNT FROM raw_inspection GROUP BY INSP_ID HAVING count(*) > 1),
versions AS (SELECT INSP_ID, count(*) AS DISTINCT_VERSIONS FROM (SELECT DISTINCT * FROM raw_inspection) GROUP BY INSP_ID)
SELECT INSP_ID, CAST(ROW_COUNT AS BIGINT) AS ROW_COUNT, CAST(DISTINCT_VERSIONS AS BIGINT) AS DISTINCT_VERSIONS
FROM counted JOIN versions USING (INSP_ID)"""

ORPHAN_INSPECTIONS_SQL = """
SELECT INSP_ID, PROP_ID, INSP_TS FROM raw_inspection c
WHERE PROP_ID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_property p WHERE p.PROP_ID = c.PROP_ID)"""

GRADE_COUNTS_SQL = f"""
SELECT {_GRADE} AS INSPECTION_GRADE, CAST(count(*) AS BIGINT) AS ROW_COUNT FROM raw_inspection GROUP BY 1"""

# --------------------------------------------------------------------------- the quality report

# (table, check type, detail, severity, failure SQL over the cleaned tables) in spec order.
_REPORT_ENTRIES = [
    ("PROPERTY", "not_null", "PROPERTY_ID", "error", "SELECT count(*) FROM PROPERTY WHERE PROPERTY_ID IS NULL"),
    ("PROPERTY", "not_null", "MARKET_CODE", "error", "SELECT count(*) FROM PROPERTY WHERE MARKET_CODE IS NULL"),
    ("PROPERTY", "not_null", "PROPERTY_STATUS", "error",
     "SELECT count(*) FROM PROPERTY WHERE PROPERTY_STATUS IS NULL"),
    ("PROPERTY", "unique", "PROPERTY_ID", "error",
     "SELECT count(*) FROM (SELECT 1 FROM PROPERTY GROUP BY PROPERTY_ID HAVING count(*) > 1)"),
    ("PROPERTY", "range", "SQUARE_FOOTAGE [100,20000]", "warn",
     "SELECT count(*) FROM PROPERTY WHERE SQUARE_FOOTAGE < 100 OR SQUARE_FOOTAGE > 20000"),
    ("PROPERTY", "range", "LIST_PRICE_USD [0,5000000]", "warn",
     "SELECT count(*) FROM PROPERTY WHERE LIST_PRICE_USD < 0 OR LIST_PRICE_USD > 5000000"),
    ("RESIDENT", "not_null", "RESIDENT_ID", "error", "SELECT count(*) FROM RESIDENT WHERE RESIDENT_ID IS NULL"),
    ("RESIDENT", "not_null", "PROPERTY_ID", "error", "SELECT count(*) FROM RESIDENT WHERE PROPERTY_ID IS NULL"),
    ("RESIDENT", "not_null", "LEASE_START_DATE", "error",
     "SELECT count(*) FROM RESIDENT WHERE LEASE_START_DATE IS NULL"),
    ("RESIDENT", "unique", "RESIDENT_ID", "error",
     "SELECT count(*) FROM (SELECT 1 FROM RESIDENT GROUP BY RESIDENT_ID HAVING count(*) > 1)"),
    ("RESIDENT", "referential", "PROPERTY_ID -> PROPERTY.PROPERTY_ID", "warn",
     "SELECT count(*) FROM RESIDENT c WHERE c.PROPERTY_ID IS NOT NULL AND NOT EXISTS "
     "(SELECT 1 FROM PROPERTY p WHERE p.PROPERTY_ID = c.PROPERTY_ID)"),
    ("RESIDENT", "range", "MONTHLY_RENT_USD [0,50000]", "warn",
     "SELECT count(*) FROM RESIDENT WHERE MONTHLY_RENT_USD < 0 OR MONTHLY_RENT_USD > 50000"),
    ("WORK_ORDER", "not_null", "WORK_ORDER_ID", "error",
     "SELECT count(*) FROM WORK_ORDER WHERE WORK_ORDER_ID IS NULL"),
    ("WORK_ORDER", "not_null", "PROPERTY_ID", "error", "SELECT count(*) FROM WORK_ORDER WHERE PROPERTY_ID IS NULL"),
    ("WORK_ORDER", "not_null", "WORK_ORDER_STATUS", "error",
     "SELECT count(*) FROM WORK_ORDER WHERE WORK_ORDER_STATUS IS NULL"),
    ("WORK_ORDER", "unique", "WORK_ORDER_ID", "error",
     "SELECT count(*) FROM (SELECT 1 FROM WORK_ORDER GROUP BY WORK_ORDER_ID HAVING count(*) > 1)"),
    ("WORK_ORDER", "accepted_values", "WORK_ORDER_STATUS", "warn",
     "SELECT count(*) FROM WORK_ORDER WHERE WORK_ORDER_STATUS NOT IN "
     "('OPEN', 'IN_PROGRESS', 'COMPLETED', 'CANCELLED', 'ON_HOLD')"),
    ("WORK_ORDER", "accepted_values", "PRIORITY_CODE", "warn",
     "SELECT count(*) FROM WORK_ORDER WHERE PRIORITY_CODE NOT IN ('P1', 'P2', 'P3', 'P4')"),
    ("WORK_ORDER", "range", "ACTUAL_COST_USD [0,500000]", "warn",
     "SELECT count(*) FROM WORK_ORDER WHERE ACTUAL_COST_USD < 0 OR ACTUAL_COST_USD > 500000"),
    ("LEASE", "not_null", "LEASE_ID", "error", "SELECT count(*) FROM LEASE WHERE LEASE_ID IS NULL"),
    ("LEASE", "not_null", "PROPERTY_ID", "error", "SELECT count(*) FROM LEASE WHERE PROPERTY_ID IS NULL"),
    ("LEASE", "not_null", "LEASE_START_DATE", "error", "SELECT count(*) FROM LEASE WHERE LEASE_START_DATE IS NULL"),
    ("LEASE", "not_null", "LEASE_END_DATE", "error", "SELECT count(*) FROM LEASE WHERE LEASE_END_DATE IS NULL"),
    ("LEASE", "unique", "LEASE_ID", "error",
     "SELECT count(*) FROM (SELECT 1 FROM LEASE GROUP BY LEASE_ID HAVING count(*) > 1)"),
    ("LEASE", "accepted_values", "LEASE_STATUS", "warn",
     "SELECT count(*) FROM LEASE WHERE LEASE_STATUS NOT IN ('ACTIVE', 'EXPIRED', 'TERMINATED', 'PENDING', 'RENEWED')"),
    ("LEASE", "referential", "PROPERTY_ID -> PROPERTY.PROPERTY_ID", "warn",
     "SELECT count(*) FROM LEASE c WHERE c.PROPERTY_ID IS NOT NULL AND NOT EXISTS "
     "(SELECT 1 FROM PROPERTY p WHERE p.PROPERTY_ID = c.PROPERTY_ID)"),
    ("LEASE", "referential", "PRIMARY_RESIDENT_ID -> RESIDENT.RESIDENT_ID", "warn",
     "SELECT count(*) FROM LEASE c WHERE c.PRIMARY_RESIDENT_ID IS NOT NULL AND NOT EXISTS "
     "(SELECT 1 FROM RESIDENT p WHERE p.RESIDENT_ID = c.PRIMARY_RESIDENT_ID)"),
    ("LEASE", "range", "MONTHLY_RENT_USD [500,50000]", "warn",
     "SELECT count(*) FROM LEASE WHERE MONTHLY_RENT_USD < 500 OR MONTHLY_RENT_USD > 50000"),
    ("INSPECTION", "not_null", "INSPECTION_ID", "error",
     "SELECT count(*) FROM INSPECTION WHERE INSPECTION_ID IS NULL"),
    ("INSPECTION", "not_null", "PROPERTY_ID", "error", "SELECT count(*) FROM INSPECTION WHERE PROPERTY_ID IS NULL"),
    ("INSPECTION", "not_null", "INSPECTION_DATE", "error",
     "SELECT count(*) FROM INSPECTION WHERE INSPECTION_DATE IS NULL"),
    ("INSPECTION", "unique", "INSPECTION_ID", "error",
     "SELECT count(*) FROM (SELECT 1 FROM INSPECTION GROUP BY INSPECTION_ID HAVING count(*) > 1)"),
    ("INSPECTION", "accepted_values", "PASS_FAIL_INDICATOR", "warn",
     "SELECT count(*) FROM INSPECTION WHERE PASS_FAIL_INDICATOR NOT IN ('PASS', 'FAIL', 'N/A')"),
    ("INSPECTION", "range", "OVERALL_SCORE [0,100]", "warn",
     "SELECT count(*) FROM INSPECTION WHERE OVERALL_SCORE < 0 OR OVERALL_SCORE > 100"),
    ("INSPECTION", "referential", "PROPERTY_ID -> PROPERTY.PROPERTY_ID", "warn",
     "SELECT count(*) FROM INSPECTION c WHERE c.PROPERTY_ID IS NOT NULL AND NOT EXISTS "
     "(SELECT 1 FROM PROPERTY p WHERE p.PROPERTY_ID = c.PROPERTY_ID)"),
]


def report_sql(tables: tuple[str, ...] | None = None) -> str:
    """The quality report of ``tables`` (all five when None), numbered in spec order."""
    chosen = [e for e in _REPORT_ENTRIES if tables is None or e[0] in tables]
    rows = "\nUNION ALL\n".join(
        f"SELECT {i} AS ordinal, '{t}' AS table_name, '{k}' AS check_type, '{d}' AS detail, '{s}' AS severity, "
        f"CAST(({q}) AS BIGINT) AS fail_count"
        for i, (t, k, d, s, q) in enumerate(chosen, 1))
    return f"""WITH {CLEANED_TABLES_CTE},
results AS ({rows})
SELECT CAST(ordinal AS BIGINT) AS ordinal, table_name, check_type, detail, severity, fail_count,
  CASE WHEN fail_count = 0 THEN 'OK' WHEN severity = 'error' THEN 'FAIL' ELSE 'WARN' END AS status
FROM results"""


QUALITY_REPORT_SQL = report_sql()
SELECTED_QUALITY_REPORT_SQL = report_sql(("LEASE", "INSPECTION"))


def gate_sql(tables: tuple[str, ...] | None = None) -> str:
    """Failed tables and the one run summary, from the report of ``tables``."""
    return f"""WITH report AS ({report_sql(tables)}),
failing AS (
  SELECT ordinal, table_name,
    table_name || ':' || check_type || ':' || CASE
      WHEN check_type = 'range' THEN regexp_replace(detail, ' \\[[^\\[]*\\]$', '')
      WHEN check_type = 'referential' THEN split_part(detail, ' -> ', 1)
      ELSE detail END AS label
  FROM report WHERE severity = 'error' AND fail_count > 0),
summary AS (SELECT substring('QC: ' || string_agg(label, ', ' ORDER BY ordinal), 1, 4000) AS msg FROM failing)
SELECT DISTINCT f.table_name AS TABLE_NAME, s.msg AS ERROR_MESSAGE FROM failing f, summary s"""


QUALITY_GATE_SQL = gate_sql()

# --------------------------------------------------------------------------- loads and marks

_FLOOR = "TIMESTAMP '1900-01-01 00:00:00'"
_CUTOFF = "TIMESTAMP '2025-01-01 00:00:00'"

# table -> (raw table, raw watermark column)
_WATERMARKS = {
    "PROPERTY": ("raw_property", "UPDATED_DT"),
    "WORK_ORDER": ("raw_work_order", "UPDATED_AT"),
    "LEASE": ("raw_lease", "MODIFIED_TS"),
    "INSPECTION": ("raw_inspection", "INSP_TS"),
}


def incremental_sql(table: str) -> str:
    """Three loads: rows landed before the cutoff, then twice the rows past the mark."""
    raw, wm = _WATERMARKS[table]
    return f"""WITH
l1 AS (SELECT count(*) AS n, max({wm}) AS m FROM {raw} WHERE INGESTED_AT < {_CUTOFF}),
m1 AS (SELECT coalesce(m, {_FLOOR}) AS m FROM l1),
l2 AS (SELECT count(*) AS n, max({wm}) AS m FROM {raw} WHERE {wm} > (SELECT m FROM m1)),
m2 AS (SELECT greatest((SELECT m FROM m1), coalesce((SELECT m FROM l2), (SELECT m FROM m1))) AS m),
l3 AS (SELECT count(*) AS n FROM {raw} WHERE {wm} > (SELECT m FROM m2))
SELECT CAST(1 AS BIGINT) AS LOAD_NO, CAST(l1.n AS BIGINT) AS ROWS_APPENDED, (SELECT m FROM m1) AS HIGH_WATER_MARK,
  CAST(l1.n AS BIGINT) AS TARGET_ROWS FROM l1
UNION ALL SELECT 2, (SELECT n FROM l2), (SELECT m FROM m2), (SELECT n FROM l1) + (SELECT n FROM l2)
UNION ALL SELECT 3, (SELECT n FROM l3), (SELECT m FROM m2), (SELECT n FROM l1) + (SELECT n FROM l2) + (SELECT n FROM l3)"""


INCREMENTAL_PROPERTY_SQL = incremental_sql("PROPERTY")
INCREMENTAL_WORK_ORDER_SQL = incremental_sql("WORK_ORDER")
INCREMENTAL_LEASE_SQL = incremental_sql("LEASE")
INCREMENTAL_INSPECTION_SQL = incremental_sql("INSPECTION")

FIRST_LOAD_MARKS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS TABLE_NAME, coalesce(max({wm}), {_FLOOR}) AS HIGH_WATER_MARK FROM {raw} "
    f"WHERE INGESTED_AT < {_CUTOFF}" for t, (raw, wm) in _WATERMARKS.items())

NEWER_WORK_ORDERS_SQL = "SELECT * FROM raw_work_order WHERE UPDATED_AT > TIMESTAMP '2025-06-30 12:00:00.123456'"

RENAMED_LEASE_COLUMNS_SQL = """
SELECT LEASE_ID, PROP_ID AS PROPERTY_ID, PRIMARY_RES_ID AS PRIMARY_RESIDENT_ID, MTH_RENT_AMT AS MONTHLY_RENT_RAW,
  MODIFIED_TS AS MODIFIED_TIMESTAMP FROM raw_lease"""

CONTACT_HASHES_SQL = "SELECT RES_ID, sha256(EMAIL_ADDR) AS EMAIL_HASH, sha256(PHONE_NUM) AS PHONE_HASH FROM raw_resident"

_RAW_OF = {"PROPERTY": "raw_property", "RESIDENT": "raw_resident", "WORK_ORDER": "raw_work_order",
           "LEASE": "raw_lease", "INSPECTION": "raw_inspection"}
_STRATEGY = {"PROPERTY": "incremental", "RESIDENT": "full_refresh", "WORK_ORDER": "incremental",
             "LEASE": "incremental", "INSPECTION": "incremental"}


def _outcome(table: str, batch: str, rows: str, status: str = "'SUCCESS'", message: str = "NULL") -> str:
    return (f"SELECT '{batch}' AS BATCH_ID, '{table}' AS TABLE_NAME, '{_STRATEGY[table]}' AS LOAD_STRATEGY, "
            f"CAST(({rows}) AS BIGINT) AS ROWS_LOADED, {status} AS PIPELINE_STATUS, "
            f"CAST({message} AS VARCHAR) AS ERROR_MESSAGE")


def _raw_count(table: str) -> str:
    return f"SELECT count(*) FROM {_RAW_OF[table]}"


LOADED_PROPERTY_AND_LEASE_SQL = "\nUNION ALL\n".join(
    _outcome(t, "b-0001", _raw_count(t)) for t in ("PROPERTY", "LEASE"))

SECOND_RUN_OUTCOMES_SQL = "\nUNION ALL\n".join(
    _outcome(t, "b-0002", _raw_count(t) if t == "RESIDENT" else "0") for t in _RAW_OF)

FIRST_RUN_OUTCOMES_SQL = "\nUNION ALL\n".join(_outcome(t, "b-0001", _raw_count(t)) for t in _RAW_OF)

FALLBACK_REBUILD_OUTCOMES_SQL = "\nUNION ALL\n".join(
    _outcome("PROPERTY", b, _raw_count("PROPERTY")) for b in ("b-0001", "b-0002"))

EMPTY_TARGET_APPEND_SQL = """
SELECT CAST(count(*) FILTER (WHERE UPDATED_AT > TIMESTAMP '1900-01-01 00:00:00') AS BIGINT) AS ROWS_APPENDED,
  CAST(count(*) FILTER (WHERE UPDATED_AT IS NULL) AS BIGINT) AS NULL_WATERMARK_ROWS_SKIPPED FROM raw_work_order"""


def _gated_outcomes(tables: tuple[str, ...], batch: str, rows_of) -> str:
    """Audit outcomes of a run of ``tables`` after the gate over their own report."""
    gate = gate_sql(tables)
    parts = "\nUNION ALL\n".join(
        f"SELECT '{t}' AS TABLE_NAME, '{_STRATEGY[t]}' AS LOAD_STRATEGY, CAST(({rows_of(t)}) AS BIGINT) AS ROWS_LOADED"
        for t in tables)
    return f"""WITH gate AS ({gate}), loads AS ({parts})
SELECT '{batch}' AS BATCH_ID, l.TABLE_NAME, l.LOAD_STRATEGY, l.ROWS_LOADED,
  CASE WHEN g.TABLE_NAME IS NULL THEN 'SUCCESS' ELSE 'FAILED' END AS PIPELINE_STATUS,
  g.ERROR_MESSAGE FROM loads l LEFT JOIN gate g ON g.TABLE_NAME = l.TABLE_NAME"""


FULL_RUN_OUTCOMES_SQL = _gated_outcomes(tuple(_RAW_OF), "b-0001", _raw_count)

WORK_ORDER_HEALTH_SQL = f"""WITH o AS ({_gated_outcomes(("WORK_ORDER",), "b-0001", _raw_count)})
SELECT TABLE_NAME, LOAD_STRATEGY, ROWS_LOADED, PIPELINE_STATUS, ERROR_MESSAGE,
  CASE WHEN PIPELINE_STATUS = 'FAILED' THEN 'FAILED' WHEN ROWS_LOADED = 0 THEN 'EMPTY_LOAD' ELSE 'HEALTHY' END
    AS HEALTH_STATUS, CAST(1 AS BIGINT) AS RECENCY_RANK FROM o"""

RERUN_OUTCOMES_SQL = f"""WITH gate AS ({QUALITY_GATE_SQL})
SELECT 'b-0002' AS BATCH_ID, g.TABLE_NAME,
  CASE WHEN g.TABLE_NAME = 'RESIDENT' THEN 'full_refresh' ELSE 'incremental' END AS LOAD_STRATEGY,
  CAST(CASE WHEN g.TABLE_NAME = 'RESIDENT' THEN ({_raw_count('RESIDENT')}) ELSE 0 END AS BIGINT) AS ROWS_LOADED,
  'FAILED' AS PIPELINE_STATUS, g.ERROR_MESSAGE
FROM gate g"""

# --------------------------------------------------------------------------- audit log views

_HEALTH = ("CASE WHEN PIPELINE_STATUS = 'FAILED' THEN 'FAILED' WHEN ROWS_LOADED = 0 THEN 'EMPTY_LOAD' "
           "ELSE 'HEALTHY' END")

AUDIT_SUMMARY_SQL = f"""
SELECT *, {_HEALTH} AS HEALTH_STATUS, CAST(STARTED_AT AS DATE) AS LOAD_DATE,
  date_trunc('hour', STARTED_AT) AS LOAD_HOUR,
  CAST(rank() OVER (PARTITION BY TABLE_NAME ORDER BY STARTED_AT DESC NULLS FIRST) AS BIGINT) AS RECENCY_RANK
FROM pipeline_audit_log"""

LATEST_LOADS_SQL = f"""
SELECT AUDIT_ID, TABLE_NAME, BATCH_ID, STARTED_AT, PIPELINE_STATUS, ROWS_LOADED, HEALTH_STATUS FROM (
  SELECT *, {_HEALTH} AS HEALTH_STATUS,
    rank() OVER (PARTITION BY TABLE_NAME ORDER BY STARTED_AT DESC NULLS FIRST) AS r FROM pipeline_audit_log)
WHERE r = 1"""

HEALTH_COUNTS_SQL = f"""
SELECT TABLE_NAME, {_HEALTH} AS HEALTH_STATUS, CAST(count(*) AS BIGINT) AS LOADS FROM pipeline_audit_log GROUP BY 1, 2"""

DAILY_HEALTH_SQL = f"""
SELECT CAST(STARTED_AT AS DATE) AS LOAD_DATE, TABLE_NAME, CAST(count(*) AS BIGINT) AS LOADS,
  CAST(count(*) FILTER (WHERE {_HEALTH} = 'FAILED') AS BIGINT) AS FAILED_LOADS,
  CAST(count(*) FILTER (WHERE {_HEALTH} = 'EMPTY_LOAD') AS BIGINT) AS EMPTY_LOADS,
  CAST(sum(ROWS_LOADED) AS BIGINT) AS ROWS_LOADED_TOTAL
FROM pipeline_audit_log GROUP BY 1, 2"""

BATCH_OUTCOMES_SQL = """
SELECT BATCH_ID, CAST(count(DISTINCT INVOCATION_ID) AS BIGINT) AS RUNS, CAST(count(DISTINCT TABLE_NAME) AS BIGINT) AS TABLES,
  CAST(count(*) AS BIGINT) AS LOADS, CAST(count(*) FILTER (WHERE PIPELINE_STATUS = 'FAILED') AS BIGINT) AS FAILED_LOADS,
  CAST(sum(ROWS_LOADED) AS BIGINT) AS ROWS_LOADED_TOTAL, min(STARTED_AT) AS FIRST_STARTED_AT,
  max(COMPLETED_AT) AS LAST_COMPLETED_AT
FROM pipeline_audit_log GROUP BY BATCH_ID"""

STALE_TABLES_SQL = f"""
SELECT TABLE_NAME, LAST_HEALTHY_AT FROM (
  SELECT TABLE_NAME, max(STARTED_AT) FILTER (WHERE {_HEALTH} = 'HEALTHY' AND STARTED_AT IS NOT NULL
    AND STARTED_AT <= TIMESTAMP '2026-01-01 00:00:00') AS LAST_HEALTHY_AT
  FROM pipeline_audit_log GROUP BY TABLE_NAME)
WHERE LAST_HEALTHY_AT IS NULL OR LAST_HEALTHY_AT < TIMESTAMP '2025-12-02 00:00:00'"""

LAST_BATCH_FAILURES_SQL = """
WITH timed AS (SELECT * FROM pipeline_audit_log WHERE STARTED_AT IS NOT NULL),
latest AS (SELECT BATCH_ID FROM timed ORDER BY STARTED_AT DESC, BATCH_ID DESC LIMIT 1),
rows AS (SELECT t.* FROM timed t JOIN latest USING (BATCH_ID)),
newest AS (SELECT *, rank() OVER (PARTITION BY TABLE_NAME ORDER BY STARTED_AT DESC) AS r FROM rows)
SELECT DISTINCT BATCH_ID, TABLE_NAME FROM newest WHERE r = 1 AND PIPELINE_STATUS = 'FAILED'"""

def failed_check_sql(by_month: bool = False) -> str:
    """Failing check labels parsed from 'QC: ' messages, counted per label (and month)."""
    month = "date_trunc('month', STARTED_AT) AS MONTH, " if by_month else ""
    carry = "MONTH, " if by_month else ""
    if by_month:
        final = """SELECT CAST(MONTH AS DATE) AS MONTH, LABEL_TABLE, CHECK_TYPE, COLUMN_NAME,
  CAST(count(DISTINCT INVOCATION_ID) AS BIGINT) AS RUNS, CAST(count(*) AS BIGINT) AS FAILED_LOADS
FROM labels GROUP BY 1, 2, 3, 4"""
    else:
        final = """SELECT LABEL_TABLE, CHECK_TYPE, COLUMN_NAME, CAST(count(DISTINCT INVOCATION_ID) AS BIGINT) AS RUNS
FROM labels GROUP BY 1, 2, 3"""
    return f"""
WITH msgs AS (
  SELECT AUDIT_ID, INVOCATION_ID, {month}string_split(substring(ERROR_MESSAGE, 5), ', ') AS pieces
  FROM pipeline_audit_log WHERE PIPELINE_STATUS = 'FAILED' AND starts_with(ERROR_MESSAGE, 'QC: ')),
pieces AS (
  SELECT AUDIT_ID, INVOCATION_ID, {carry}p, i FROM msgs, unnest(pieces) WITH ORDINALITY AS u(p, i)),
marked AS (
  SELECT *, length(p) - length(replace(p, ':', '')) AS colons,
    sum(CASE WHEN length(p) - length(replace(p, ':', '')) >= 2 THEN 1 ELSE 0 END)
      OVER (PARTITION BY AUDIT_ID ORDER BY i) AS label_no
  FROM pieces),
heads AS (
  SELECT AUDIT_ID, INVOCATION_ID, {carry}label_no,
    split_part(p, ':', 1) AS LABEL_TABLE, split_part(p, ':', 2) AS CHECK_TYPE,
    substring(p, length(split_part(p, ':', 1)) + length(split_part(p, ':', 2)) + 3) AS head_col
  FROM marked WHERE colons >= 2),
tails AS (
  SELECT m.AUDIT_ID, m.label_no, string_agg(m.p, ', ' ORDER BY m.i) AS tail
  FROM marked m JOIN heads h ON h.AUDIT_ID = m.AUDIT_ID AND h.label_no = m.label_no
  WHERE m.colons = 0 AND m.label_no > 0
  GROUP BY 1, 2),
labels AS (
  SELECT h.INVOCATION_ID, {"h.MONTH, " if by_month else ""}h.LABEL_TABLE, h.CHECK_TYPE,
    CASE WHEN t.tail IS NULL THEN h.head_col ELSE h.head_col || ', ' || t.tail END AS COLUMN_NAME
  FROM heads h LEFT JOIN tails t ON t.AUDIT_ID = h.AUDIT_ID AND t.label_no = h.label_no)
{final}"""


FAILED_CHECK_RUNS_SQL = failed_check_sql()
FAILED_CHECK_TREND_SQL = failed_check_sql(by_month=True)

AUDIT_LOG_AS_IS_SQL = "SELECT * FROM pipeline_audit_log"

MARKED_AUDIT_LOG_SQL = """
SELECT AUDIT_ID, BATCH_ID, TABLE_NAME, LOAD_STRATEGY, ROWS_LOADED,
  CASE WHEN BATCH_ID = 'manual' AND TABLE_NAME IN ('PROPERTY', 'LEASE') THEN 'FAILED' ELSE PIPELINE_STATUS END
    AS PIPELINE_STATUS,
  CASE WHEN BATCH_ID = 'manual' AND TABLE_NAME IN ('PROPERTY', 'LEASE')
    THEN 'QC: PROPERTY:unique:PROPERTY_ID, LEASE:not_null:LEASE_END_DATE' ELSE ERROR_MESSAGE END AS ERROR_MESSAGE,
  STARTED_AT, COMPLETED_AT, DURATION_SECONDS, LOADED_BY, INVOCATION_ID
FROM pipeline_audit_log"""

RUNNING_HEALTH_SQL = f"""
SELECT TABLE_NAME, CAST(count(*) AS BIGINT) AS LOADS,
  CAST(count(*) FILTER (WHERE {_HEALTH} = 'FAILED') AS BIGINT) AS FAILED_LOADS,
  CAST(count(*) FILTER (WHERE {_HEALTH} = 'EMPTY_LOAD') AS BIGINT) AS EMPTY_LOADS,
  CAST(count(*) FILTER (WHERE {_HEALTH} = 'HEALTHY') AS BIGINT) AS HEALTHY_LOADS,
  max(STARTED_AT) AS LAST_STARTED_AT
FROM pipeline_audit_log GROUP BY TABLE_NAME"""


def daily_stream_sql(table: str, columns: str) -> str:
    """Rows kept when each arrival day is a micro-batch appended past the mark, in day order."""
    raw, wm = _WATERMARKS[table]
    cols, _ = _COLUMNS[table]
    return f"""WITH rows AS (SELECT *, CAST(INGESTED_AT AS DATE) AS day_ FROM {raw}),
days AS (SELECT day_, max({wm}) AS day_max FROM rows GROUP BY day_),
marks AS (SELECT day_, row_number() OVER (ORDER BY day_) = 1 AS first_,
  greatest({_FLOOR}, coalesce(max(day_max) OVER (ORDER BY day_ ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
    {_FLOOR})) AS mark_ FROM days),
kept AS (SELECT r.* FROM rows r JOIN marks m USING (day_) WHERE m.first_ OR r.{wm} > m.mark_),
cleaned AS (SELECT {cols}, 'd-' || strftime(day_, '%Y-%m-%d') AS BATCH_ID FROM kept)
SELECT {columns} FROM cleaned"""


STREAMED_WORK_ORDERS_SQL = daily_stream_sql("WORK_ORDER", "WORK_ORDER_ID, WORK_ORDER_STATUS, LAST_UPDATED_AT, BATCH_ID")
STREAMED_INSPECTIONS_SQL = daily_stream_sql(
    "INSPECTION", "INSPECTION_ID, PROPERTY_ID, INSPECTION_TIMESTAMP, INSPECTION_GRADE, BATCH_ID")

CURRENT_WORK_ORDERS_SQL = f"""
WITH cleaned AS (SELECT DISTINCT {WORK_ORDER_COLUMNS_SQL} FROM raw_work_order),
newest AS (SELECT WORK_ORDER_ID, max(LAST_UPDATED_AT) AS m FROM cleaned GROUP BY WORK_ORDER_ID)
SELECT c.WORK_ORDER_ID, PROPERTY_ID, WORK_ORDER_STATUS, PRIORITY_CODE, CREATED_DATE, COMPLETED_DATE,
  ACTUAL_COST_USD, LAST_UPDATED_AT
FROM cleaned c JOIN newest n ON n.WORK_ORDER_ID IS NOT DISTINCT FROM c.WORK_ORDER_ID
WHERE n.m IS NULL OR c.LAST_UPDATED_AT = n.m"""

# Query name -> reference SQL.
LOAD_DURATION_TREND_SQL = """
SELECT TABLE_NAME, CAST(date_trunc('week', STARTED_AT) AS DATE) AS WEEK_START, count(*) AS TIMED_LOADS,
       quantile_cont(CAST(DURATION_SECONDS AS DOUBLE), 0.5) AS MEDIAN_SECONDS,
       quantile_cont(CAST(DURATION_SECONDS AS DOUBLE), 0.95) AS P95_SECONDS
FROM timed_load_log
WHERE STARTED_AT IS NOT NULL AND DURATION_SECONDS IS NOT NULL
GROUP BY ALL
"""


def _current(table: str, key: str, instant: str) -> str:
    return (f"SELECT DISTINCT * FROM ({cleaned_sql(table)}) "
            f"QUALIFY {instant} IS NOT DISTINCT FROM max({instant}) OVER (PARTITION BY {key})")


RENT_ROLL_SQL = f"""
WITH home AS ({_current("PROPERTY", "PROPERTY_ID", "UPDATED_AT")}),
lease AS ({_current("LEASE", "LEASE_ID", "MODIFIED_TIMESTAMP")}),
let AS (SELECT LEASE_ID, PROPERTY_ID, max(MONTHLY_RENT_USD) AS rent FROM lease WHERE IS_ACTIVE_LEASE GROUP BY ALL),
market AS (SELECT PROPERTY_ID, min(MARKET_CODE) AS code FROM home GROUP BY ALL),
roll AS (SELECT PROPERTY_ID, count(*) AS n, sum(rent) AS rent FROM let GROUP BY ALL),
ids AS (SELECT PROPERTY_ID FROM market UNION SELECT PROPERTY_ID FROM roll)
SELECT ids.PROPERTY_ID, market.code AS MARKET_CODE, coalesce(roll.n, 0) AS ACTIVE_LEASES,
       CAST(coalesce(roll.rent, 0) AS DECIMAL(20,2)) AS MONTHLY_RENT_TOTAL
FROM ids LEFT JOIN market ON market.PROPERTY_ID IS NOT DISTINCT FROM ids.PROPERTY_ID
LEFT JOIN roll ON roll.PROPERTY_ID IS NOT DISTINCT FROM ids.PROPERTY_ID"""

VENDOR_SCORECARD_SQL = f"""
SELECT VENDOR_ID, count(DISTINCT WORK_ORDER_ID) AS TICKETS,
       count(DISTINCT WORK_ORDER_ID) FILTER (WORK_ORDER_STATUS = 'COMPLETED') AS COMPLETED_TICKETS,
       avg(DAYS_TO_COMPLETE) FILTER (WORK_ORDER_STATUS = 'COMPLETED') AS AVG_DAYS_TO_COMPLETE,
       CAST(sum(COST_VARIANCE_USD) FILTER (WORK_ORDER_STATUS = 'COMPLETED') AS DECIMAL(21,2)) AS COST_VARIANCE_TOTAL
FROM ({_current("WORK_ORDER", "WORK_ORDER_ID", "LAST_UPDATED_AT")}) GROUP BY VENDOR_ID"""

ORACLE_SQL = {
    "check_not_null": NULL_COUNTS_SQL,
    "check_unique": REPEATED_KEY_COUNTS_SQL,
    "check_range": OUT_OF_RANGE_COUNTS_SQL,
    "check_regex": PATTERN_MISMATCH_COUNTS_SQL,
    "check_accepted_values": UNACCEPTED_VALUE_COUNTS_SQL,
    "check_referential": ORPHAN_COUNTS_SQL,
    "duplicate_key_groups": REPEATED_INSPECTION_IDS_SQL,
    "orphan_rows": ORPHAN_INSPECTIONS_SQL,
    "inspection_grade_counts": GRADE_COUNTS_SQL,
    "clean_property": CLEANED_PROPERTY_SQL,
    "clean_resident": CLEANED_RESIDENT_SQL,
    "clean_work_order": CLEANED_WORK_ORDER_SQL,
    "clean_lease": CLEANED_LEASE_SQL,
    "clean_inspection": CLEANED_INSPECTION_SQL,
    "quality_report": QUALITY_REPORT_SQL,
    "quality_report_selected": SELECTED_QUALITY_REPORT_SQL,
    "quality_gate": QUALITY_GATE_SQL,
    "incremental_property": INCREMENTAL_PROPERTY_SQL,
    "incremental_work_order": INCREMENTAL_WORK_ORDER_SQL,
    "incremental_lease": INCREMENTAL_LEASE_SQL,
    "incremental_inspection": INCREMENTAL_INSPECTION_SQL,
    "high_water_mark": FIRST_LOAD_MARKS_SQL,
    "watermark_filter": NEWER_WORK_ORDERS_SQL,
    "project_rename": RENAMED_LEASE_COLUMNS_SQL,
    "mask_sha256": CONTACT_HASHES_SQL,
    "load_selected_tables": LOADED_PROPERTY_AND_LEASE_SQL,
    "rerun_without_new_data": SECOND_RUN_OUTCOMES_SQL,
    "standalone_quality_run": FIRST_RUN_OUTCOMES_SQL,
    "watermark_fallback_rebuild": FALLBACK_REBUILD_OUTCOMES_SQL,
    "append_to_empty_target": EMPTY_TARGET_APPEND_SQL,
    "full_batch_run": FULL_RUN_OUTCOMES_SQL,
    "work_order_batch_health": WORK_ORDER_HEALTH_SQL,
    "rerun_failed_tables": RERUN_OUTCOMES_SQL,
    "audit_summary": AUDIT_SUMMARY_SQL,
    "latest_load_per_table": LATEST_LOADS_SQL,
    "table_health_counts": HEALTH_COUNTS_SQL,
    "daily_load_health": DAILY_HEALTH_SQL,
    "batch_outcome": BATCH_OUTCOMES_SQL,
    "stale_tables": STALE_TABLES_SQL,
    "failed_tables_last_batch": LAST_BATCH_FAILURES_SQL,
    "failed_check_frequency": FAILED_CHECK_RUNS_SQL,
    "audit_log_create": AUDIT_LOG_AS_IS_SQL,
    "audit_mark_failed": MARKED_AUDIT_LOG_SQL,
    "stream_audit_health": RUNNING_HEALTH_SQL,
    "stream_work_order_loads": STREAMED_WORK_ORDERS_SQL,
    "stream_inspection_loads": STREAMED_INSPECTIONS_SQL,
    "work_order_current_state": CURRENT_WORK_ORDERS_SQL,
    "failed_check_trend": FAILED_CHECK_TREND_SQL,
    "load_duration_trend": LOAD_DURATION_TREND_SQL,
    "rent_roll": RENT_ROLL_SQL,
    "vendor_scorecard": VENDOR_SCORECARD_SQL,
}
