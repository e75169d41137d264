"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``folder`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v.to_integral_value() else v.quantize(decimal.Decimal("0.000001"))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def rows_of(tuples) -> Counter:
    return Counter(tuple(_norm(v) for v in t) for t in tuples)


def compare(spark_df, con, sql: str) -> tuple[bool, str]:
    """Order-insensitive comparison of a Spark DataFrame with DuckDB's answer to ``sql``."""
    spark_rows = [tuple(r) for r in spark_df.collect()]
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    duck_rows = rel.fetchall()
    if [n.upper() for n in names] != [c.upper() for c in spark_df.columns]:
        return False, f"columns differ: spark {spark_df.columns} duckdb {names}"
    a, b = rows_of(spark_rows), rows_of(duck_rows)
    if a == b:
        return True, f"{len(spark_rows)} rows match"
    only_s = list((a - b).elements())[:3]
    only_d = list((b - a).elements())[:3]
    return False, (f"spark {len(spark_rows)} rows, duckdb {len(duck_rows)} rows; "
                   f"only in spark {only_s}; only in duckdb {only_d}")
