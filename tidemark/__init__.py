"""tidemark: declarative clean, load, check and audit of raw tables on Spark.

From a spec per table it renames, casts, hashes and derives columns, stamps each
row with its lineage, loads the result by full rebuild or by appending the rows
past a high-water mark, runs data-quality checks over the cleaned tables, and
records every load in an audit log with views of each table's health.
"""

from tidemark.spec import (
    AcceptedValues,
    Derived,
    Mapped,
    NotNull,
    Range,
    Referential,
    Regex,
    RunContext,
    SpecError,
    TableSpec,
    Unique,
    select_tables,
    specs_from_yaml,
    table_spec_from_dict,
)

__all__ = [
    "AcceptedValues",
    "Derived",
    "Mapped",
    "NotNull",
    "Range",
    "Referential",
    "Regex",
    "RunContext",
    "SpecError",
    "TableSpec",
    "Unique",
    "select_tables",
    "specs_from_yaml",
    "table_spec_from_dict",
]
