"""Reference SQL (DuckDB) for the jobs in :mod:`tidemark.plans.upkeep`, over the same raw tables."""

from __future__ import annotations

from tidemark.plans.reference_sql import (
    _CUTOFF,
    _FLOOR,
    _REPORT_ENTRIES,
    _WATERMARKS,
    CLEANED_TABLES_CTE,
    FIRST_RUN_OUTCOMES_SQL,
    _current,
    _gated_outcomes,
    _lineage,
    _raw_count,
    cleaned_sql,
    daily_stream_sql,
    incremental_sql,
)

_LATER_ROWS = lambda t: _raw_count(t) if t == "RESIDENT" else "SELECT 0"

OVERLAPPING_OUTCOMES_SQL = "\nUNION ALL\n".join([
    FIRST_RUN_OUTCOMES_SQL,
    f"SELECT * FROM ({_gated_outcomes(('PROPERTY', 'RESIDENT'), 'b-0002', _LATER_ROWS)})",
    f"SELECT * FROM ({_gated_outcomes(('WORK_ORDER', 'INSPECTION'), 'b-0003', _LATER_ROWS)})"])

PUBLISHED_ROWS_SQL = "\nUNION ALL\n".join([
    *(f"SELECT '{t}' AS NAME, TARGET_ROWS AS ROW_COUNT, ROWS_APPENDED AS LAST_BATCH_ROWS FROM ({incremental_sql(t)}) WHERE LOAD_NO = 2"
      for t in _WATERMARKS),
    "SELECT 'RESIDENT', count(*), count(*) FROM raw_resident", "SELECT 'AUDIT_SUMMARY', 10, 5"])

SALES_ORDER_SQL = f"""
SELECT CAST(o_orderkey AS VARCHAR) AS ORDER_ID, sha256(CAST(o_custkey AS VARCHAR)) AS CUSTOMER_REF, o_orderstatus AS ORDER_STATUS,
  o_orderpriority AS ORDER_PRIORITY, CAST(o_totalprice AS DOUBLE) AS TOTAL_USD, CAST(o_orderdate AS TIMESTAMP) AS ORDERED_AT,
  o_orderstatus IS NOT DISTINCT FROM 'O' AS IS_OPEN, {_lineage("SALES_ORDER")} FROM orders"""

WIDENED_PROPERTY_LOADS_SQL = f"""
WITH early AS (SELECT count(*) AS n FROM raw_property WHERE INGESTED_AT < {_CUTOFF}), whole AS (SELECT count(*) AS n FROM raw_property)
SELECT 1 AS LOAD_NO, 'SUCCESS' AS PIPELINE_STATUS, n AS ROWS_LOADED, n AS TARGET_ROWS, 0 AS LANDED_ROWS FROM early
UNION ALL SELECT 2, 'FAILED', 0, n, 0 FROM early
UNION ALL SELECT 3, 'SUCCESS', n, n, n FROM whole
UNION ALL SELECT 4, 'SUCCESS', 0, n, n FROM whole"""


def _failing(table: str, kind: str, detail: str, severity: str, count: str) -> str:
    column = detail.split(" [")[0].split(" -> ")[0]
    found = f"CAST({column} AS VARCHAR)"
    return count.replace("SELECT count(*)", f"SELECT '{table}' AS table_name, CAST({table}_ID AS VARCHAR) AS row_key, '{kind}' AS check_type, "
                         f"'{detail}' AS detail, '{severity}' AS severity, {found} AS found_value", 1)


FAILING_ROWS_SQL = f"WITH {CLEANED_TABLES_CTE}\n" + "\nUNION ALL\n".join(_failing(*e) for e in _REPORT_ENTRIES if e[1] != "unique")


def _repair(table: str, before: str, unmarked: str) -> str:
    raw = _WATERMARKS[table][0]
    return (f"SELECT '{table}' AS TABLE_NAME, b.n AS ROWS_BEFORE, r.n - b.n - u.n AS LATE_ROWS, u.n AS NULL_WATERMARK_ROWS, r.n AS ROWS_AFTER "
            f"FROM ({before}) b, (SELECT count(*) AS n FROM {raw} WHERE {_WATERMARKS[table][1]} IS NULL AND {unmarked}) u, (SELECT count(*) AS n FROM {raw}) r")


REPAIRED_ROWS_SQL = "\nUNION ALL\n".join(
    [_repair(t, f"SELECT TARGET_ROWS AS n FROM ({incremental_sql(t)}) WHERE LOAD_NO = 2", f"INGESTED_AT >= {_CUTOFF}") for t in ("PROPERTY", "LEASE")]
    + [_repair(t, f"SELECT count(*) AS n FROM ({daily_stream_sql(t, 'BATCH_ID')})",
               f"CAST(INGESTED_AT AS DATE) > (SELECT min(CAST(INGESTED_AT AS DATE)) FROM {_WATERMARKS[t][0]})") for t in ("WORK_ORDER", "INSPECTION")])

_PLAIN = "* EXCLUDE (SOURCE_SYSTEM, SOURCE_TABLE_NAME, BATCH_ID, PIPELINE_INSERTED_AT, PIPELINE_LOAD_DATE)"
_TIDY_WORK_ORDERS = cleaned_sql("WORK_ORDER").replace("FROM raw_work_order", """FROM (SELECT * REPLACE (
  CASE WHEN trim(WO_STATUS, ' ') = 'CLOSED' THEN 'COMPLETED' ELSE trim(WO_STATUS, ' ') END AS WO_STATUS) FROM raw_work_order)""")

ENVIRONMENT_SURPLUS_SQL = f"""
WITH prod AS (SELECT {_PLAIN} FROM ({cleaned_sql("WORK_ORDER")})), dev AS (SELECT {_PLAIN} FROM ({_TIDY_WORK_ORDERS})),
more AS (SELECT 'DEV' AS ENVIRONMENT, * FROM (SELECT * FROM dev EXCEPT ALL SELECT * FROM prod)
  UNION ALL SELECT 'PROD', * FROM (SELECT * FROM prod EXCEPT ALL SELECT * FROM dev)),
counted AS (SELECT *, count(*) AS SURPLUS FROM more GROUP BY ALL)
SELECT ENVIRONMENT, WORK_ORDER_ID, LAST_UPDATED_AT, WORK_ORDER_STATUS, SURPLUS FROM counted"""

PROPERTY_HISTORY_SQL = f"""
WITH v AS (SELECT DISTINCT {_PLAIN}, coalesce(UPDATED_AT, CREATED_AT) AS VALID_FROM FROM ({cleaned_sql("PROPERTY")}))
SELECT PROPERTY_ID, VALID_FROM, (SELECT min(w.VALID_FROM) FROM v w WHERE w.PROPERTY_ID = v.PROPERTY_ID AND w.VALID_FROM > v.VALID_FROM) AS VALID_TO,
  MARKET_CODE, LIST_PRICE_USD, PROPERTY_STATUS FROM v"""

INSPECTION_FOLLOW_UP_SQL = f"""
WITH failed AS (SELECT DISTINCT INSPECTION_ID, PROPERTY_ID, INSPECTION_DATE FROM ({cleaned_sql("INSPECTION")}) WHERE PASS_FAIL_INDICATOR = 'FAIL'),
ticket AS ({cleaned_sql("WORK_ORDER")})
SELECT f.INSPECTION_ID, f.PROPERTY_ID, f.INSPECTION_DATE, count(DISTINCT t.WORK_ORDER_ID) AS TICKETS, min(t.CREATED_DATE) AS FIRST_TICKET_DATE
FROM failed f LEFT JOIN ticket t ON t.PROPERTY_ID = f.PROPERTY_ID AND t.CREATED_DATE BETWEEN f.INSPECTION_DATE AND f.INSPECTION_DATE + 30
GROUP BY ALL"""

OCCUPANCY_TREND_SQL = f"""
WITH home AS (SELECT PROPERTY_ID, min(MARKET_CODE) AS MARKET_CODE FROM ({_current("PROPERTY", "PROPERTY_ID", "UPDATED_AT")}) GROUP BY ALL),
lease AS (SELECT * FROM ({_current("LEASE", "LEASE_ID", "MODIFIED_TIMESTAMP")}) WHERE LEASE_STATUS IS DISTINCT FROM 'PENDING'),
days AS (SELECT CAST(unnest(generate_series(DATE '2023-01-01', DATE '2025-12-31', INTERVAL 1 DAY)) AS DATE) AS day),
taken AS (SELECT DISTINCT h.PROPERTY_ID, h.MARKET_CODE, d.day FROM home h JOIN lease l ON l.PROPERTY_ID = h.PROPERTY_ID
  JOIN days d ON d.day BETWEEN l.LEASE_START_DATE AND l.LEASE_END_DATE),
monthly AS (SELECT MARKET_CODE, CAST(date_trunc('month', day) AS DATE) AS MONTH, count(*) AS n FROM taken GROUP BY ALL),
market AS (SELECT MARKET_CODE, count(*) AS PROPERTIES FROM home GROUP BY ALL),
months AS (SELECT DISTINCT CAST(date_trunc('month', day) AS DATE) AS MONTH FROM days)
SELECT k.MARKET_CODE, m.MONTH, k.PROPERTIES, coalesce(o.n, 0) AS OCCUPIED_DAYS,
  coalesce(o.n, 0) / (k.PROPERTIES * day(last_day(m.MONTH))) AS OCCUPANCY
FROM market k CROSS JOIN months m LEFT JOIN monthly o ON o.MARKET_CODE IS NOT DISTINCT FROM k.MARKET_CODE AND o.MONTH = m.MONTH"""

_INSPECTIONS_TAKEN = """(SELECT *, CAST(date_trunc('month', INGESTED_AT) AS DATE) AS LOAD_MONTH,
  max(INSP_TS) OVER (ORDER BY date_trunc('month', INGESTED_AT) RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING) AS mark,
  min(date_trunc('month', INGESTED_AT)) OVER () AS first_month FROM raw_inspection)"""


def _failures_after_load(kind: str, detail: str, count: str) -> str:
    so_far = "(SELECT * FROM taken WHERE taken.LOAD_MONTH <= m.LOAD_MONTH)"
    return (f"SELECT m.LOAD_MONTH, '{kind}' AS check_type, '{detail}' AS detail, "
            f"({count.replace('FROM INSPECTION', 'FROM ' + so_far)}) AS fail_count FROM months m")


FAILURES_PER_LOAD_SQL = f"""
WITH PROPERTY AS ({cleaned_sql("PROPERTY")}),
taken AS ({cleaned_sql("INSPECTION", f"LOAD_MONTH = first_month OR INSP_TS > coalesce(mark, {_FLOOR})").replace(
    "FROM raw_inspection", ", LOAD_MONTH FROM " + _INSPECTIONS_TAKEN)}),
months AS (SELECT DISTINCT CAST(date_trunc('month', INGESTED_AT) AS DATE) AS LOAD_MONTH FROM raw_inspection),
counted AS ({" UNION ALL ".join(_failures_after_load(e[1], e[2], e[4]) for e in _REPORT_ENTRIES if e[0] == "INSPECTION")})
SELECT *, fail_count - lag(fail_count, 1, 0) OVER (PARTITION BY check_type, detail ORDER BY LOAD_MONTH) AS NEW_FAILURES FROM counted"""

PURGED_RESIDENTS_SQL = """
SELECT RES_ID AS RESIDENT_ID, count(*) AS ROWS_REMOVED, (SELECT count(*) FROM raw_lease WHERE PRIMARY_RES_ID = RES_ID) AS LEASES_CLEARED
FROM raw_resident WHERE RES_ID NOT IN (
  SELECT PRIMARY_RES_ID FROM raw_lease WHERE PRIMARY_RES_ID IS NOT NULL AND (END_DT IS NULL OR CAST(END_DT AS DATE) >= DATE '2023-01-15'))
GROUP BY RES_ID HAVING bool_and(coalesce(CAST(LEASE_END_DT AS DATE) < DATE '2023-01-15', false))"""

ORACLE_SQL = {
    "quality_per_load": FAILURES_PER_LOAD_SQL,
    "purge_former_residents": PURGED_RESIDENTS_SQL,
    "overlapping_runs": OVERLAPPING_OUTCOMES_SQL,
    "publish_tables": PUBLISHED_ROWS_SQL,
    "onboard_table": SALES_ORDER_SQL,
    "add_mapped_column": WIDENED_PROPERTY_LOADS_SQL,
    "quality_failing_rows": FAILING_ROWS_SQL,
    "repair_missed_rows": REPAIRED_ROWS_SQL,
    "compare_environments": ENVIRONMENT_SURPLUS_SQL,
    "property_history": PROPERTY_HISTORY_SQL,
    "inspection_follow_up": INSPECTION_FOLLOW_UP_SQL,
    "occupancy_trend": OCCUPANCY_TREND_SQL,
}
