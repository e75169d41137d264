import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tidemark.functions import (
    health_status,
    hour_start,
    is_active,
    letter_grade,
    month_boundaries_between,
    parse_cast,
    sha256_hex,
    strict_cast,
)


def one(spark, col, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(col).collect()]


def test_integer_cast_rounds_half_away_from_zero(spark):
    out = one(spark, strict_cast(F.col("x"), "INTEGER", "X"), [(2.5,), (-2.5,), (2.4,), (None,)], "x double")
    assert out == [3, -3, 2, None]


def test_integer_cast_parses_decimal_text(spark):
    assert one(spark, strict_cast(F.col("x"), "INTEGER", "X"), [("2.5",)], "x string") == [3]


def test_text_longer_than_limit_fails_without_showing_value(spark):
    df = spark.createDataFrame([("abcde",)], "x string").select(strict_cast(F.col("x"), "VARCHAR(4)", "CODE"))
    with pytest.raises(Exception) as err:
        df.collect()
    assert "abcde" not in str(err.value) and "CODE" in str(err.value)


def test_text_length_counts_characters_not_bytes(spark):
    assert one(spark, strict_cast(F.col("x"), "VARCHAR(4)", "X"), [("éééé",)], "x string") == ["éééé"]


def test_decimal_overflow_fails(spark):
    df = spark.createDataFrame([(1000.0,)], "x double").select(strict_cast(F.col("x"), "NUMBER(5,2)", "SCORE"))
    with pytest.raises(Exception):
        df.collect()


def test_decimal_rounds_from_shortest_form(spark):
    out = one(spark, strict_cast(F.col("x"), "NUMBER(5,2)", "X"), [(1.005,), (89.996,), (999.994,)], "x double")
    assert out == [Decimal("1.01"), Decimal("90.00"), Decimal("999.99")]


def test_bad_date_text_fails(spark):
    df = spark.createDataFrame([("2024-13-45",)], "x string").select(strict_cast(F.col("x"), "DATE", "D"))
    with pytest.raises(Exception):
        df.collect()


def test_parse_cast_types():
    assert parse_cast("VARCHAR(20)").max_length == 20
    assert parse_cast("NUMBER(12,2)").spark_type.simpleString() == "decimal(12,2)"
    assert parse_cast("TIMESTAMP_NTZ").spark_type.simpleString() == "timestamp_ntz"
    assert parse_cast("FLOAT").spark_type.simpleString() == "double"
    assert parse_cast("decimal(7,3)").spark_type.simpleString() == "decimal(7,3)"


def test_sha256_mask(spark):
    out = one(spark, sha256_hex(F.col("x")), [("abc",), ("",), (None,)], "x string")
    assert out[0] == "ba7816bf8f01cfea414140de5dae2223b00361a396177a9cb410ff61f20015ad"
    assert out[1] == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
    assert out[2] is None


def test_month_boundaries(spark):
    rows = [(dt.date(2024, 1, 31), dt.date(2024, 2, 1)), (dt.date(2024, 1, 1), dt.date(2024, 12, 31)),
            (dt.date(2024, 5, 1), dt.date(2024, 3, 31)), (None, dt.date(2024, 1, 1))]
    out = one(spark, month_boundaries_between(F.col("s"), F.col("e")), rows, "s date, e date")
    assert out == [1, 11, -2, None]


def test_active_lease(spark):
    today = F.lit(dt.date(2026, 1, 15))
    rows = [("ACTIVE", dt.date(2025, 1, 15), dt.date(2026, 1, 15)), ("ACTIVE", dt.date(2025, 1, 1), None),
            ("Active", dt.date(2025, 1, 1), dt.date(2027, 1, 1)), (None, dt.date(2025, 1, 1), dt.date(2027, 1, 1))]
    out = one(spark, is_active(F.col("st"), F.col("s"), F.col("e"), today), rows, "st string, s date, e date")
    assert out == [True, False, False, False]


def test_letter_grade(spark):
    out = one(spark, letter_grade(F.col("x")), [(90.0,), (89.99,), (60.0,), (59.99,), (None,), (89.996,)], "x double")
    assert out == ["A", "B", "D", "F", "F", "B"]


def test_health_status(spark):
    rows = [("FAILED", 0), ("SUCCESS", 0), ("SUCCESS", None), ("SUCCESS", 5)]
    out = one(spark, health_status(F.col("s"), F.col("n")), rows, "s string, n bigint")
    assert out == ["FAILED", "EMPTY_LOAD", "HEALTHY", "HEALTHY"]


def test_hour_start_keeps_wall_clock(spark):
    rows = [(dt.datetime(2024, 3, 10, 2, 30, 15, 123456),), (None,)]
    out = one(spark, hour_start(F.col("t")), rows, "t timestamp_ntz")
    assert out == [dt.datetime(2024, 3, 10, 2, 0), None]
