import pytest

from tidemark.plans.domain import SPECS
from tidemark.spec import (
    AcceptedValues,
    Mapped,
    Range,
    SpecError,
    TableSpec,
    select_tables,
    table_spec_from_dict,
)


def test_unknown_strategy_severity_mask_and_check_are_rejected():
    base = {"table_name": "T", "enabled": True, "transforms": [{"source_col": "A", "target_col": "A"}]}
    with pytest.raises(SpecError):
        table_spec_from_dict({**base, "load_strategy": "incremntal"})
    with pytest.raises(SpecError):
        table_spec_from_dict({**base, "quality_checks": [{"type": "not_null", "columns": ["A"], "severity": "err"}]})
    with pytest.raises(SpecError):
        table_spec_from_dict({**base, "quality_checks": [{"type": "not_nul", "columns": ["A"]}]})
    with pytest.raises(SpecError):
        table_spec_from_dict({**base, "transforms": [{"source_col": "A", "target_col": "A", "pii_mask": "MD5"}]})
    with pytest.raises(SpecError):
        table_spec_from_dict({**base, "transforms": [{"derived": True, "target_col": "B", "expression": "1",
                                                      "pii_mask": "SHA256"}]})


def test_empty_accepted_values_rejected():
    with pytest.raises(SpecError):
        AcceptedValues("A", ())


def test_range_without_bounds_is_allowed():
    assert Range("A").min is None


def test_spec_from_dict_defaults_to_disabled_and_full_refresh():
    spec = table_spec_from_dict({"table_name": "T", "transforms": [{"source_col": "A", "target_col": "B"}]})
    assert spec.enabled is False and spec.load_strategy == "full_refresh"


def test_watermark_resolution():
    spec = TableSpec("T", (Mapped("UPD", "UPDATED_AT", "TIMESTAMP_NTZ"),), load_strategy="incremental",
                     watermark_col="upd")
    assert spec.target_watermark == "UPDATED_AT"
    assert spec.with_changes(watermark_col="OTHER").target_watermark is None


def test_table_selection():
    def names(selection):
        return [s.table_name for s in select_tables(SPECS, selection)]

    assert names([]) == [s.table_name for s in SPECS]
    assert names(None) == [s.table_name for s in SPECS]
    assert names(["lease", "property"]) == ["PROPERTY", "LEASE"]
    assert names(["nope"]) == []
    assert names("lease") == ["LEASE"]


def test_domain_specs_give_35_results():
    from tidemark.operators.checks import plan_results

    results = plan_results([(s.table_name, c) for s in SPECS for c in s.checks])
    assert len(results) == 35 and [r.ordinal for r in results] == list(range(1, 36))


METER_YAML = """
tables:
  - table_name: METER_READING
    enabled: true
    load_strategy: incremental
    watermark_col: read_at
    transforms:
      - {source_col: meter, target_col: METER_ID, cast: VARCHAR(8)}
      - {source_col: read_at, target_col: READ_AT}
      - {source_col: kwh, target_col: KWH}
      - {derived: true, target_col: WH, expression: KWH * 1000}
    quality_checks:
      - {type: not_null, columns: [METER_ID]}
      - {type: range, column: KWH, min: 0, severity: error}
"""


def test_yaml_spec_of_an_invented_table(spark):
    from tidemark.operators.clean import clean
    from tidemark.spec import NotNull, Range, RunContext, specs_from_yaml

    (spec,) = specs_from_yaml(METER_YAML)
    assert spec.checks == (NotNull(("METER_ID",), "warn"), Range("KWH", 0, None, "error"))
    raw = spark.createDataFrame([("m1", 5, 7)], "meter string, read_at int, kwh int")
    (row,) = clean(raw, spec, RunContext()).collect()
    assert (row.METER_ID, row.READ_AT, row.KWH, row.WH) == ("m1", 5, 7, 7000)


def test_bare_strings_are_rejected_and_severity_defaults_to_warn():
    from tidemark.spec import AcceptedValues, NotNull, SpecError, Unique

    assert NotNull(("a",)).severity == Unique(("a",)).severity == "warn"
    for make in (lambda: AcceptedValues("x", "PASS"), lambda: NotNull("id"), lambda: Unique("id")):
        with pytest.raises(SpecError):
            make()
