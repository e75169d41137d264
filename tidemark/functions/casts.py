"""Strict casts from spec type names to Spark columns.

A spec names its target types with SQL type names (``VARCHAR(20)``, ``INTEGER``,
``NUMBER(12,2)``, ``TIMESTAMP_NTZ`` ...). Every cast here is strict: a value that
does not fit fails the whole load with an error naming the column and type, never
the value itself. Strictness comes from ``try_cast`` plus ``raise_error``, so it
does not depend on the session's ANSI setting, and everything stays a built-in
expression inside whole-stage code generation.

Rounding: integers round half away from zero, decimals round to their scale
half away from zero starting from the double's shortest decimal form (Spark's
double-to-decimal cast already does exactly that).
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

_TEXT = re.compile(r"^(VARCHAR|CHAR|CHARACTER|STRING|TEXT|NVARCHAR)\s*(?:\(\s*(\d+)\s*\))?$")
_NUMBER = re.compile(r"^(NUMBER|DECIMAL|NUMERIC)\s*(?:\(\s*(\d+)\s*(?:,\s*(\d+)\s*)?\))?$")
_INTEGER = {"INTEGER", "INT", "BIGINT", "SMALLINT", "TINYINT", "BYTEINT", "LONG"}
_FLOAT = {"FLOAT", "FLOAT4", "FLOAT8", "DOUBLE", "DOUBLE PRECISION", "REAL"}
_TS_NTZ = {"TIMESTAMP_NTZ", "DATETIME", "TIMESTAMP WITHOUT TIME ZONE"}
_TS_LTZ = {"TIMESTAMP_LTZ", "TIMESTAMP_TZ", "TIMESTAMP"}


class CastSpec:
    """A parsed spec type: the Spark type plus an optional maximum text length."""

    def __init__(self, spark_type: DataType | None, max_length: int | None = None, integral: bool = False,
                 ddl: str | None = None):
        self.spark_type = spark_type
        self.max_length = max_length
        self.integral = integral
        self.ddl = ddl

    def __repr__(self) -> str:
        return f"CastSpec({self.spark_type.simpleString()}, max_length={self.max_length})"


def parse_cast(type_text: str) -> CastSpec:
    """Map a spec type name to a Spark type; unknown names pass through as Spark DDL."""
    t = " ".join(type_text.strip().upper().split())
    m = _TEXT.match(t)
    if m:
        return CastSpec(StringType(), int(m.group(2)) if m.group(2) else None)
    if t in _INTEGER:
        return CastSpec(LongType(), integral=True)
    m = _NUMBER.match(t)
    if m:
        precision = int(m.group(2)) if m.group(2) else 38
        scale = int(m.group(3)) if m.group(3) else 0
        if scale == 0 and not m.group(2):
            return CastSpec(LongType(), integral=True)
        return CastSpec(DecimalType(precision, scale))
    if t in _FLOAT:
        return CastSpec(DoubleType())
    if t == "DATE":
        return CastSpec(DateType())
    if t in _TS_NTZ:
        return CastSpec(TimestampNTZType())
    if t in _TS_LTZ:
        return CastSpec(TimestampType())
    if t == "BOOLEAN":
        return CastSpec(BooleanType())
    return CastSpec(None, ddl=type_text)


#: What the casts below say about a value that does not fit: the type and the column, never the value.
CAST_ERROR = re.compile(r"value (?:longer than \d+ characters|does not fit [\w(), ]+) for \w+")


def _fail(message: str) -> Column:
    return F.raise_error(F.lit(message))


def text_with_limit(value: Column, max_length: int | None, column_name: str) -> Column:
    """Text of ``value``; a value longer than ``max_length`` characters fails the load."""
    text = value.cast("string")
    if max_length is None:
        return text
    return F.when(F.length(text) > max_length,
                  _fail(f"value longer than {max_length} characters for {column_name}")).otherwise(text)


def strict_cast(value: Column, type_text: str, column_name: str) -> Column:
    """Cast ``value`` to the spec type ``type_text``; a value that does not fit fails the load."""
    spec = parse_cast(type_text)
    if spec.ddl is not None:
        return value.cast(spec.ddl)
    if isinstance(spec.spark_type, StringType):
        return text_with_limit(value, spec.max_length, column_name)
    if spec.integral:
        # Through decimal(38,0) so that 2.5 becomes 3 and -2.5 becomes -3, and '2.5' parses.
        converted = value.try_cast(DecimalType(38, 0)).try_cast(LongType())
    else:
        converted = value.try_cast(spec.spark_type)
    message = f"value does not fit {type_text.strip()} for {column_name}"
    return F.when(value.isNotNull() & converted.isNull(), _fail(message)).otherwise(converted)


def sha256_hex(value: Column) -> Column:
    """64 lower-case hex characters of the SHA-256 of the UTF-8 text; NULL stays NULL.

    No trim, case folding or salt: this pseudonymises, it does not anonymise.
    """
    return F.sha2(value.cast("string"), 256)
