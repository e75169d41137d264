"""Figures on properties, leases, inspections and work orders.

Cleaned tables hold every version of a record, so most figures start from the current ones.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.operators.versions import current_versions


def rent_roll(properties: DataFrame, leases: DataFrame) -> DataFrame:
    """Active leases and monthly rent per property, properties without a lease included.

    A lease counts once per property, with its greatest rent. Properties that only a lease names
    have no market code. Both tables go into one aggregate, so they are never joined.
    """
    homes = current_versions(properties.select("PROPERTY_ID", "UPDATED_AT", "MARKET_CODE"), "PROPERTY_ID", "UPDATED_AT")
    current = current_versions(leases.select("LEASE_ID", "PROPERTY_ID", "MODIFIED_TIMESTAMP", "IS_ACTIVE_LEASE", "MONTHLY_RENT_USD"),
                               "LEASE_ID", "MODIFIED_TIMESTAMP")
    let = current.where("IS_ACTIVE_LEASE").groupBy("LEASE_ID", "PROPERTY_ID").agg(F.max("MONTHLY_RENT_USD").alias("rent"))
    rows = homes.select("PROPERTY_ID", "MARKET_CODE", F.lit(0).alias("leases")).unionByName(
        let.select("PROPERTY_ID", "rent", F.lit(1).alias("leases")), allowMissingColumns=True)
    return rows.groupBy("PROPERTY_ID").agg(
        F.min("MARKET_CODE").alias("MARKET_CODE"),
        F.sum("leases").alias("ACTIVE_LEASES"),
        F.coalesce(F.sum("rent"), F.lit(0)).cast("decimal(20,2)").alias("MONTHLY_RENT_TOTAL"))


def vendor_scorecard(work_orders: DataFrame) -> DataFrame:
    """Tickets, completions, mean days to complete and cost against estimate per vendor.

    Tickets without a vendor form a row of their own. Rows are summed per ticket first, which counts
    distinct tickets and spreads a vendor with very many of them.
    """
    current = current_versions(work_orders, "WORK_ORDER_ID", "LAST_UPDATED_AT")
    done = F.col("WORK_ORDER_STATUS") == "COMPLETED"
    tickets = current.groupBy("VENDOR_ID", "WORK_ORDER_ID").agg(
        F.max(F.when(done, F.col("WORK_ORDER_ID"))).alias("completed"),
        F.sum(F.when(done, F.col("DAYS_TO_COMPLETE"))).alias("days"),
        F.count(F.when(done, F.col("DAYS_TO_COMPLETE"))).alias("timed"),
        F.sum(F.when(done, F.col("COST_VARIANCE_USD"))).alias("variance"))
    return tickets.groupBy("VENDOR_ID").agg(
        F.count("WORK_ORDER_ID").alias("TICKETS"),
        F.count("completed").alias("COMPLETED_TICKETS"),
        F.try_divide(F.sum("days").cast("double"), F.sum("timed")).alias("AVG_DAYS_TO_COMPLETE"),
        F.sum("variance").cast("decimal(21,2)").alias("COST_VARIANCE_TOTAL"))


def property_history(properties: DataFrame) -> DataFrame:
    """Every version of a property with its period of validity, from VALID_FROM up to the next version's.

    Exact copies count once. Different versions of the same instant share their period, and the latest ones have no end.
    """
    versions = properties.distinct().withColumn("VALID_FROM", F.coalesce("UPDATED_AT", "CREATED_AT"))
    # One row per property and instant, so that copies and ties do not weigh on the window.
    order = Window.partitionBy("PROPERTY_ID").orderBy("VALID_FROM")
    periods = versions.select("PROPERTY_ID", "VALID_FROM").distinct().withColumn("VALID_TO", F.lead("VALID_FROM").over(order))
    same = versions["PROPERTY_ID"].eqNullSafe(periods["PROPERTY_ID"]) & versions["VALID_FROM"].eqNullSafe(periods["VALID_FROM"])
    return versions.join(periods, same).select(versions["*"], periods["VALID_TO"])


def inspection_follow_up(inspections: DataFrame, work_orders: DataFrame, days: int = 30) -> DataFrame:
    """Tickets opened on the property within ``days`` of each failed inspection, and the first one's date.

    Every ticket is offered to the dates on which an inspection can lead to it, so a ticket meets at most ``days`` + 1 of them
    however many inspections and tickets a property has.
    """
    failed = inspections.where(F.col("PASS_FAIL_INDICATOR") == "FAIL").select("INSPECTION_ID", "PROPERTY_ID", "INSPECTION_DATE").distinct()
    asked = failed.select("PROPERTY_ID", "INSPECTION_DATE").where("PROPERTY_ID IS NOT NULL AND INSPECTION_DATE IS NOT NULL").distinct()
    tickets = work_orders.select("PROPERTY_ID", "CREATED_DATE", "WORK_ORDER_ID").where("CREATED_DATE IS NOT NULL").distinct()
    earlier = F.sequence(F.date_sub("CREATED_DATE", days), "CREATED_DATE")
    followed = (tickets.withColumn("INSPECTION_DATE", F.explode(earlier)).join(asked, ["PROPERTY_ID", "INSPECTION_DATE"])
                .groupBy("PROPERTY_ID", "INSPECTION_DATE")
                .agg(F.count_distinct("WORK_ORDER_ID").alias("TICKETS"), F.min("CREATED_DATE").alias("FIRST_TICKET_DATE")))
    return failed.join(followed, ["PROPERTY_ID", "INSPECTION_DATE"], "left").select(
        "INSPECTION_ID", "PROPERTY_ID", "INSPECTION_DATE", F.coalesce("TICKETS", F.lit(0)).alias("TICKETS"), "FIRST_TICKET_DATE")


def occupancy_trend(properties: DataFrame, leases: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Per market and month from ``first`` to ``last`` (first days of months): the share of property days under a lease.

    Pending leases do not count. A lease marks its days of each month in a bit mask; the masks of a property's leases are
    merged, so overlapping leases count a day once and no day becomes a row.
    """
    homes = current_versions(properties.select("PROPERTY_ID", "UPDATED_AT", "MARKET_CODE"), "PROPERTY_ID", "UPDATED_AT")
    homes = homes.groupBy("PROPERTY_ID").agg(F.min("MARKET_CODE").alias("MARKET_CODE"))
    current = current_versions(leases.select("LEASE_ID", "PROPERTY_ID", "MODIFIED_TIMESTAMP", "LEASE_STATUS", "LEASE_START_DATE", "LEASE_END_DATE"),
                               "LEASE_ID", "MODIFIED_TIMESTAMP")
    start, end = F.greatest("LEASE_START_DATE", F.lit(first)), F.least("LEASE_END_DATE", F.last_day(F.lit(last)))
    valid = F.col("LEASE_START_DATE").isNotNull() & F.col("LEASE_END_DATE").isNotNull() & (F.col("LEASE_START_DATE") <= F.col("LEASE_END_DATE"))
    terms = current.where(~F.coalesce(F.col("LEASE_STATUS") == "PENDING", F.lit(False)) & valid).select("PROPERTY_ID", start.alias("a"), end.alias("b")).where("a <= b")
    months = terms.withColumn("MONTH", F.explode(F.expr("sequence(trunc(a, 'month'), trunc(b, 'month'), interval 1 month)")))
    # Day d of a month is bit d.
    days = F.expr("shiftleft(2L, day(least(b, last_day(MONTH)))) - shiftleft(1L, day(greatest(a, MONTH)))")
    occupied = (months.groupBy("PROPERTY_ID", "MONTH").agg(F.bit_or(days).alias("days"))
                .join(homes, "PROPERTY_ID").groupBy("MARKET_CODE", "MONTH").agg(F.sum(F.bit_count("days")).alias("OCCUPIED_DAYS")))
    every = F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("interval 1 month"))).alias("MONTH")
    markets = homes.groupBy("MARKET_CODE").agg(F.count("*").alias("PROPERTIES")).select("MARKET_CODE", "PROPERTIES", every)
    same = markets["MARKET_CODE"].eqNullSafe(occupied["MARKET_CODE"]) & (markets["MONTH"] == occupied["MONTH"])
    found = markets.join(occupied, same, "left").select(markets["*"], F.coalesce("OCCUPIED_DAYS", F.lit(0)).cast("bigint").alias("OCCUPIED_DAYS"))
    return found.select("MARKET_CODE", "MONTH", "PROPERTIES", "OCCUPIED_DAYS",
                        (F.col("OCCUPIED_DAYS") / (F.col("PROPERTIES") * F.day(F.last_day("MONTH")))).alias("OCCUPANCY"))


def departed_residents(residents: DataFrame, leases: DataFrame, limit: dt.date) -> DataFrame:
    """``RESIDENT_ID`` of those whose every known lease ended before ``limit``; an open end keeps a resident."""
    over = F.coalesce(F.col("LEASE_END_DATE") < F.lit(limit), F.lit(False))
    gone = residents.groupBy("RESIDENT_ID").agg(F.bool_and(over).alias("_gone")).where("_gone").select("RESIDENT_ID")
    staying = leases.where(~over).select(F.col("PRIMARY_RESIDENT_ID").alias("RESIDENT_ID")).distinct()
    return gone.join(staying, "RESIDENT_ID", "left_anti")
