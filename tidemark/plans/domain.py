"""The five property-management tables: how each is cleaned, loaded and checked.

Raw tables come from the source systems as ``raw_<table>``; cleaned tables take
the spec's table name. Four tables append past a business-time watermark, the
resident snapshot is rebuilt in full with its personal fields hashed.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from tidemark.functions.dates import days_between, month_boundaries_between
from tidemark.functions.labels import is_active, letter_grade
from tidemark.spec import (
    AcceptedValues,
    Derived,
    Mapped,
    NotNull,
    Range,
    Referential,
    TableSpec,
    Unique,
)

PROPERTY = TableSpec(
    table_name="PROPERTY",
    source_table="raw_property",
    load_strategy="incremental",
    watermark_col="UPDATED_DT",
    cluster_by="MARKET_CODE",
    transforms=(
        Mapped("PROP_ID", "PROPERTY_ID", "VARCHAR(20)"),
        Mapped("MKT_CD", "MARKET_CODE", "VARCHAR(10)"),
        Mapped("SQFT", "SQUARE_FOOTAGE", "INTEGER"),
        Mapped("BED_CNT", "BEDROOM_COUNT", "INTEGER"),
        Mapped("BATH_CNT", "BATHROOM_COUNT", "FLOAT"),
        Mapped("LIST_PRICE", "LIST_PRICE_USD", "NUMBER(12,2)"),
        Mapped("PROP_STATUS", "PROPERTY_STATUS", "VARCHAR(50)"),
        Mapped("CREATED_DT", "CREATED_AT", "TIMESTAMP_NTZ"),
        Mapped("UPDATED_DT", "UPDATED_AT", "TIMESTAMP_NTZ"),
    ),
    checks=(
        NotNull(("PROPERTY_ID", "MARKET_CODE", "PROPERTY_STATUS"), "error"),
        Unique(("PROPERTY_ID",), "error"),
        Range("SQUARE_FOOTAGE", 100, 20000, "warn"),
        Range("LIST_PRICE_USD", 0, 5000000, "warn"),
    ),
)

RESIDENT = TableSpec(
    table_name="RESIDENT",
    source_table="raw_resident",
    load_strategy="full_refresh",
    cluster_by="LEASE_START_DATE",
    transforms=(
        Mapped("RES_ID", "RESIDENT_ID", "VARCHAR(20)"),
        Mapped("PROP_ID", "PROPERTY_ID", "VARCHAR(20)"),
        Mapped("FIRST_NM", "FIRST_NAME", "VARCHAR(100)", "SHA256"),
        Mapped("LAST_NM", "LAST_NAME", "VARCHAR(100)", "SHA256"),
        Mapped("EMAIL_ADDR", "EMAIL_ADDRESS", "VARCHAR(255)", "SHA256"),
        Mapped("PHONE_NUM", "PHONE_NUMBER", "VARCHAR(20)", "SHA256"),
        Mapped("LEASE_START_DT", "LEASE_START_DATE", "DATE"),
        Mapped("LEASE_END_DT", "LEASE_END_DATE", "DATE"),
        Mapped("MONTHLY_RENT", "MONTHLY_RENT_USD", "NUMBER(10,2)"),
    ),
    checks=(
        NotNull(("RESIDENT_ID", "PROPERTY_ID", "LEASE_START_DATE"), "error"),
        Unique(("RESIDENT_ID",), "error"),
        Referential("PROPERTY_ID", "PROPERTY", "PROPERTY_ID", "warn"),
        Range("MONTHLY_RENT_USD", 0, 50000, "warn"),
    ),
)

WORK_ORDER = TableSpec(
    table_name="WORK_ORDER",
    source_table="raw_work_order",
    load_strategy="incremental",
    watermark_col="UPDATED_AT",
    cluster_by="CREATED_DATE",
    transforms=(
        Mapped("WO_ID", "WORK_ORDER_ID", "VARCHAR(30)"),
        Mapped("PROP_ID", "PROPERTY_ID", "VARCHAR(20)"),
        Mapped("WO_TYPE", "WORK_ORDER_TYPE", "VARCHAR(50)"),
        Mapped("WO_STATUS", "WORK_ORDER_STATUS", "VARCHAR(30)"),
        Mapped("PRIORITY_CD", "PRIORITY_CODE", "VARCHAR(10)"),
        Mapped("CREATED_DT", "CREATED_DATE", "DATE"),
        Mapped("COMPLETED_DT", "COMPLETED_DATE", "DATE"),
        Mapped("ESTIMATED_COST", "ESTIMATED_COST_USD", "NUMBER(10,2)"),
        Mapped("ACTUAL_COST", "ACTUAL_COST_USD", "NUMBER(10,2)"),
        Mapped("VENDOR_ID", "VENDOR_ID", "VARCHAR(20)"),
        Mapped("UPDATED_AT", "LAST_UPDATED_AT", "TIMESTAMP_NTZ"),
        Derived("DAYS_TO_COMPLETE", lambda col, ctx: days_between(col("CREATED_DATE"), col("COMPLETED_DATE"))),
        Derived("COST_VARIANCE_USD", lambda col, ctx: col("ACTUAL_COST_USD") - col("ESTIMATED_COST_USD")),
    ),
    checks=(
        NotNull(("WORK_ORDER_ID", "PROPERTY_ID", "WORK_ORDER_STATUS"), "error"),
        Unique(("WORK_ORDER_ID",), "error"),
        AcceptedValues("WORK_ORDER_STATUS", ("OPEN", "IN_PROGRESS", "COMPLETED", "CANCELLED", "ON_HOLD"), "warn"),
        AcceptedValues("PRIORITY_CODE", ("P1", "P2", "P3", "P4"), "warn"),
        Range("ACTUAL_COST_USD", 0, 500000, "warn"),
    ),
)

LEASE = TableSpec(
    table_name="LEASE",
    source_table="raw_lease",
    load_strategy="incremental",
    watermark_col="MODIFIED_TS",
    cluster_by="LEASE_START_DATE",
    transforms=(
        Mapped("LEASE_ID", "LEASE_ID", "VARCHAR(30)"),
        Mapped("PROP_ID", "PROPERTY_ID", "VARCHAR(20)"),
        Mapped("PRIMARY_RES_ID", "PRIMARY_RESIDENT_ID", "VARCHAR(20)"),
        Mapped("LEASE_TYPE", "LEASE_TYPE", "VARCHAR(30)"),
        Mapped("LEASE_STAT", "LEASE_STATUS", "VARCHAR(20)"),
        Mapped("START_DT", "LEASE_START_DATE", "DATE"),
        Mapped("END_DT", "LEASE_END_DATE", "DATE"),
        Mapped("MTH_RENT_AMT", "MONTHLY_RENT_USD", "NUMBER(10,2)"),
        Mapped("SECURITY_DEP", "SECURITY_DEPOSIT_USD", "NUMBER(10,2)"),
        Mapped("MODIFIED_TS", "MODIFIED_TIMESTAMP", "TIMESTAMP_NTZ"),
        Derived("LEASE_TERM_MONTHS",
                lambda col, ctx: month_boundaries_between(col("LEASE_START_DATE"), col("LEASE_END_DATE"))),
        Derived("IS_ACTIVE_LEASE",
                lambda col, ctx: is_active(col("LEASE_STATUS"), col("LEASE_START_DATE"), col("LEASE_END_DATE"),
                                           F.lit(ctx.load_date))),
    ),
    checks=(
        NotNull(("LEASE_ID", "PROPERTY_ID", "LEASE_START_DATE", "LEASE_END_DATE"), "error"),
        Unique(("LEASE_ID",), "error"),
        AcceptedValues("LEASE_STATUS", ("ACTIVE", "EXPIRED", "TERMINATED", "PENDING", "RENEWED"), "warn"),
        Referential("PROPERTY_ID", "PROPERTY", "PROPERTY_ID", "warn"),
        Referential("PRIMARY_RESIDENT_ID", "RESIDENT", "RESIDENT_ID", "warn"),
        Range("MONTHLY_RENT_USD", 500, 50000, "warn"),
    ),
)

INSPECTION = TableSpec(
    table_name="INSPECTION",
    source_table="raw_inspection",
    load_strategy="incremental",
    watermark_col="INSP_TS",
    cluster_by="INSPECTION_DATE",
    transforms=(
        Mapped("INSP_ID", "INSPECTION_ID", "VARCHAR(30)"),
        Mapped("PROP_ID", "PROPERTY_ID", "VARCHAR(20)"),
        Mapped("INSP_TYPE", "INSPECTION_TYPE", "VARCHAR(50)"),
        Mapped("INSP_DT", "INSPECTION_DATE", "DATE"),
        Mapped("INSP_TS", "INSPECTION_TIMESTAMP", "TIMESTAMP_NTZ"),
        Mapped("INSPECTOR_ID", "INSPECTOR_ID", "VARCHAR(20)"),
        Mapped("OVERALL_SCORE", "OVERALL_SCORE", "NUMBER(5,2)"),
        Mapped("INTERIOR_SCORE", "INTERIOR_SCORE", "NUMBER(5,2)"),
        Mapped("EXTERIOR_SCORE", "EXTERIOR_SCORE", "NUMBER(5,2)"),
        Mapped("PASS_FAIL_IND", "PASS_FAIL_INDICATOR", "VARCHAR(4)"),
        Mapped("NOTES_TXT", "INSPECTION_NOTES", "VARCHAR(4000)"),
        # OVERALL_SCORE names the raw (unrounded) score here, so 89.996 grades B.
        Derived("INSPECTION_GRADE", lambda col, ctx: letter_grade(col("OVERALL_SCORE"))),
    ),
    checks=(
        NotNull(("INSPECTION_ID", "PROPERTY_ID", "INSPECTION_DATE"), "error"),
        Unique(("INSPECTION_ID",), "error"),
        AcceptedValues("PASS_FAIL_INDICATOR", ("PASS", "FAIL", "N/A"), "warn"),
        Range("OVERALL_SCORE", 0, 100, "warn"),
        Referential("PROPERTY_ID", "PROPERTY", "PROPERTY_ID", "warn"),
    ),
)

SPECS: tuple[TableSpec, ...] = (PROPERTY, RESIDENT, WORK_ORDER, LEASE, INSPECTION)
BY_NAME = {s.table_name: s for s in SPECS}
