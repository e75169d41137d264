"""Split loads against one full load on generated rows."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidemark.plans.load import Warehouse, load_table
from tidemark.session import scratch_root
from tidemark.spec import Mapped, RunContext, TableSpec

SPEC = TableSpec(
    table_name="EVENTS",
    source_table="raw_events",
    load_strategy="incremental",
    watermark_col="TS",
    cluster_by="TS_NTZ",
    transforms=(Mapped("ID", "ID", "VARCHAR(10)"), Mapped("TS", "TS_NTZ", "TIMESTAMP_NTZ")),
)
BASE = dt.datetime(2024, 1, 1)
CLOCK = dt.datetime(2026, 1, 15, tzinfo=dt.timezone.utc)

offsets = st.lists(st.integers(min_value=0, max_value=10_000_000), min_size=1, max_size=30)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(micros=offsets, cut=st.integers(min_value=0, max_value=30), nulls=st.integers(min_value=0, max_value=3))
def test_split_loads_equal_one_full_load(spark, micros, cut, nulls):
    stamps = sorted(BASE + dt.timedelta(microseconds=m) for m in micros)
    rows = [(f"r{i}", t) for i, t in enumerate(stamps)] + [(f"n{i}", None) for i in range(nulls)]
    cut = min(cut, len(stamps))
    # Watermarks strictly increase between the two batches: move rows equal to the boundary to the first.
    while 0 < cut < len(stamps) and stamps[cut] == stamps[cut - 1]:
        cut += 1
    first = rows[:cut] + rows[len(stamps):]
    second = rows[cut:len(stamps)]
    root = scratch_root(spark, "prop")
    split = Warehouse.at(spark, root + "/raw", root + "/split")
    whole = Warehouse.at(spark, root + "/raw", root + "/whole")

    def frame(part):
        return spark.createDataFrame(part, "ID string, TS timestamp_ntz")

    load_table(split, SPEC, RunContext(batch_id="b1", clock=CLOCK), frame(first))
    load_table(split, SPEC, RunContext(batch_id="b2", clock=CLOCK), frame(second))
    load_table(whole, SPEC, RunContext(batch_id="b1", clock=CLOCK), frame(rows))
    rerun = load_table(split, SPEC, RunContext(batch_id="b3", clock=CLOCK), frame(rows))

    def ids(wh):
        return sorted(r.ID for r in wh.cleaned.read("EVENTS").collect())

    assert ids(split) == ids(whole)
    assert rerun.rows_loaded == 0
