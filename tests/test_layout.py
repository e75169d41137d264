import pytest
from pyspark.sql import functions as F

from tidemark.operators.layout import clustered


def _partitions(df):
    return df.rdd.glom().map(lambda rows: [r["day"] for r in rows]).collect()


def test_range_layout_keeps_rows_and_orders_partitions(spark):
    # One hot value holds a third of the rows.
    rows = [(f"id{i}", 7 if i % 3 == 0 else i % 50) for i in range(3000)]
    df = spark.createDataFrame(rows, "id string, day int")
    out = clustered(df, "day", partitions=6)
    parts = [p for p in _partitions(out) if p]
    assert sorted(v for p in parts for v in p) == sorted(d for _, d in rows)
    assert all(p == sorted(p) for p in parts)
    for left, right in zip(parts, parts[1:]):
        assert max(left) <= min(right)
    hot = [p for p in parts if 7 in p]
    assert len(hot) > 1, "the hot value should be split over several partitions"
    assert out.agg(F.countDistinct("id")).first()[0] == 3000


@pytest.mark.parametrize("kind", ["string", "date", "timestamp_ntz", "decimal(9,2)", "double"])
def test_ranges_of_every_type_keep_odd_rows_and_even_sizes(spark, kind):
    value = {"string": "concat('MARKET-', lpad(n, 5, '0'))", "date": "date_add(DATE'2020-01-01', n)",
             "timestamp_ntz": "cast(timestamp_seconds(n * 3601) as timestamp_ntz)"}.get(kind, f"cast(n as {kind})")
    numbers = "case when id % 3 = 0 then 100 when id % 11 = 0 then null else id % 700 end"
    df = spark.range(6000).selectExpr("id", f"cast({numbers} as int) n").selectExpr("id", f"{value} as day")
    parts = _partitions(clustered(df, "day", partitions=12))
    assert sum(map(len, parts)) == 6000 and max(map(len, parts)) < 2 * 6000 / 12
    order = [[(v is not None, v) for v in p] for p in parts if p]
    assert all(p == sorted(p) for p in order)
    assert all(left[-1] <= right[0] for left, right in zip(order, order[1:]))


@pytest.mark.parametrize("value", ["null", "5", "double('nan')"])
def test_a_column_of_one_value_is_dealt_over_all_ranges(spark, value):
    df = spark.range(4000).selectExpr("id", f"cast({value} as double) as day")
    sizes = [len(p) for p in _partitions(clustered(df, "day", partitions=8))]
    assert sum(sizes) == 4000 and max(sizes) < 1000
    assert clustered(df.limit(0), "day", partitions=8).count() == 0


def test_tables_of_very_many_files_deal_each_range_over_several(spark, monkeypatch):
    monkeypatch.setattr("tidemark.operators.layout.MOST_RANGES", 4)
    df = spark.range(4000).selectExpr("id", "cast(id % 400 as int) as day")
    parts = _partitions(clustered(df, "day", partitions=10))
    assert sum(map(len, parts)) == 4000 and len(parts) == 12 and max(map(len, parts)) < 500
    ranges = [sum(parts[k:k + 3], []) for k in range(0, 12, 3)]
    assert all(max(left) <= min(right) for left, right in zip(ranges, ranges[1:]))


def test_ranges_are_found_from_the_cluster_column_alone(spark, scratch):
    from tidemark.sources.raw import input_bytes

    spark.range(1000).selectExpr("id", "id % 10 as day", "repeat('x', 100) as text").write.parquet(scratch)
    raw = spark.read.parquet(scratch)
    assert input_bytes(raw) > 0 and input_bytes(spark.range(5)) == 0
    # A text that fails its check stops whoever reads it; finding the ranges must not.
    out = clustered(raw.withColumn("text", F.expr("assert_true(day < 0)")), "day", partitions=4)
    plan = out._jdf.queryExecution().executedPlan().toString().lower()
    assert "rangepartitioning" not in plan and plan.count("exchange") == 1


def test_a_rebuild_splits_many_rows_that_take_few_bytes(spark, small, scratch, monkeypatch):
    from tidemark.plans.domain import INSPECTION
    from tidemark.plans.jobs import nightly
    from tidemark.plans.load import Warehouse, load_table

    monkeypatch.setattr("tidemark.operators.layout.MOST_FILE_ROWS", 300, raising=False)
    wh = Warehouse.at(spark, small, scratch)
    wh.audit.ensure()
    rows = load_table(wh, INSPECTION, nightly()).rows_loaded
    sizes = [r["count"] for r in wh.cleaned.read("INSPECTION").groupBy(F.input_file_name()).count().collect()]
    assert sum(sizes) == rows == wh.raw.table(INSPECTION.source).count() > 900 and max(sizes) < 600


def test_append_layout_rebalances_and_sorts_each_file(spark):
    df = spark.createDataFrame([(i, i % 5) for i in range(50)], "id int, day int").repartition(3)
    out = clustered(df, "day")
    plan = out._jdf.queryExecution().executedPlan().toString().lower()
    assert "rebalance" in plan and "rangepartitioning" not in plan
    parts = [p for p in _partitions(out) if p]
    assert all(p == sorted(p) for p in parts) and sum(len(p) for p in parts) == 50


def test_a_small_input_becomes_one_sorted_file(spark):
    df = spark.createDataFrame([(i, (i * 7) % 10) for i in range(100)], "id int, day int").repartition(4)
    out = clustered(df, "day", partitions=1)
    (part,) = [p for p in _partitions(out) if p]
    assert part == sorted(part) and len(part) == 100


def test_enable_adaptive_keeps_an_initial_partition_count_the_session_set(spark):
    from tidemark.session import INITIAL_PARTITIONS, enable_adaptive

    before = spark.conf.get(INITIAL_PARTITIONS, None)
    try:
        spark.conf.set(INITIAL_PARTITIONS, "77")
        enable_adaptive(spark)
        assert spark.conf.get(INITIAL_PARTITIONS) == "77"
        spark.conf.unset(INITIAL_PARTITIONS)
        enable_adaptive(spark)
        assert int(spark.conf.get(INITIAL_PARTITIONS)) >= 4 * spark.sparkContext.defaultParallelism
    finally:
        if before is None:
            spark.conf.unset(INITIAL_PARTITIONS)
        else:
            spark.conf.set(INITIAL_PARTITIONS, before)
