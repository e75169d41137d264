"""Declarative table specs and the run context.

A :class:`TableSpec` says how one raw table becomes one cleaned table: which raw
columns are renamed, cast, masked or derived (in output order), how the target is
loaded (full rebuild or append past a high-water mark), how its files are laid
out, and which data-quality checks run over it afterwards.

Specs are plain, frozen data and are validated when they are built, so a typo in
a strategy, severity, check type or mask fails at once instead of silently
skipping a check or leaving personal data in plain text.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any, Union

from pyspark.sql import Column

STRATEGIES = ("incremental", "full_refresh")
SEVERITIES = ("error", "warn")
MASKS = ("SHA256",)
CHECK_TYPES = ("not_null", "unique", "range", "regex", "accepted_values", "referential")


class SpecError(ValueError):
    """A table spec or check is malformed."""


# --------------------------------------------------------------------------- transforms


@dataclass(frozen=True)
class Mapped:
    """Copy a raw column into the target, optionally cast and optionally hashed."""

    source_col: str
    target_col: str
    cast: str | None = None
    pii_mask: str | None = None

    def __post_init__(self) -> None:
        if not self.source_col or not self.target_col:
            raise SpecError("a mapped column needs source_col and target_col")
        if self.pii_mask is not None and self.pii_mask not in MASKS:
            raise SpecError(f"unknown pii_mask {self.pii_mask!r} on {self.target_col}; known: {MASKS}")


# A derived expression is Spark SQL text (it may name raw columns and earlier target
# columns) or a function ``f(col, ctx) -> Column`` where ``col(name)`` resolves a name
# the same way: a raw column of that name wins over a target column.
DerivedExpr = Union[str, Callable[[Callable[[str], Column], "RunContext"], Column]]


@dataclass(frozen=True)
class Derived:
    """Add a computed column to the target."""

    target_col: str
    expression: DerivedExpr

    def __post_init__(self) -> None:
        if not self.target_col:
            raise SpecError("a derived column needs target_col")
        if not (isinstance(self.expression, str) or callable(self.expression)):
            raise SpecError(f"derived column {self.target_col} needs SQL text or a function")


Transform = Union[Mapped, Derived]


# --------------------------------------------------------------------------- checks


def _check_severity(severity: str) -> None:
    if severity not in SEVERITIES:
        raise SpecError(f"unknown severity {severity!r}; known: {SEVERITIES}")


def _names(values: Any) -> tuple:
    """A list as a tuple; a bare string is rejected, since it would fall apart into letters."""
    if isinstance(values, str):
        raise SpecError(f"expected a list, got the string {values!r}")
    return tuple(values)


@dataclass(frozen=True)
class NotNull:
    """Count NULLs; one result per column."""

    columns: tuple[str, ...]
    severity: str = "warn"
    check_type = "not_null"

    def __post_init__(self) -> None:
        object.__setattr__(self, "columns", _names(self.columns))
        if not self.columns:
            raise SpecError("not_null needs at least one column")
        _check_severity(self.severity)


@dataclass(frozen=True)
class Unique:
    """Count key values (tuples) that occur in more than one row; NULL is a value."""

    columns: tuple[str, ...]
    severity: str = "warn"
    check_type = "unique"

    def __post_init__(self) -> None:
        object.__setattr__(self, "columns", _names(self.columns))
        if not self.columns:
            raise SpecError("unique needs at least one column")
        _check_severity(self.severity)


@dataclass(frozen=True)
class Range:
    """Count non-NULL values below ``min`` or above ``max`` (bounds inclusive, each optional)."""

    column: str
    min: Any = None
    max: Any = None
    severity: str = "warn"
    check_type = "range"

    def __post_init__(self) -> None:
        _check_severity(self.severity)


@dataclass(frozen=True)
class Regex:
    """Count non-NULL values that the (Java) pattern does not match over their whole length."""

    column: str
    pattern: str
    severity: str = "warn"
    check_type = "regex"

    def __post_init__(self) -> None:
        if not self.pattern:
            raise SpecError("regex needs a pattern")
        _check_severity(self.severity)


@dataclass(frozen=True)
class AcceptedValues:
    """Count non-NULL values whose text is not exactly one of ``values``."""

    column: str
    values: tuple[str, ...]
    severity: str = "warn"
    check_type = "accepted_values"

    def __post_init__(self) -> None:
        object.__setattr__(self, "values", tuple(str(v) for v in _names(self.values)))
        if not self.values:
            raise SpecError(f"accepted_values on {self.column} needs a non-empty list")
        _check_severity(self.severity)


@dataclass(frozen=True)
class Referential:
    """Count child rows with a non-NULL key that matches no key of the parent table."""

    column: str
    ref_table: str
    ref_column: str
    severity: str = "warn"
    check_type = "referential"

    def __post_init__(self) -> None:
        _check_severity(self.severity)


Check = Union[NotNull, Unique, Range, Regex, AcceptedValues, Referential]


# --------------------------------------------------------------------------- tables


@dataclass(frozen=True)
class TableSpec:
    """How one raw table is cleaned, loaded and checked."""

    table_name: str
    transforms: tuple[Transform, ...]
    source_table: str | None = None
    load_strategy: str = "full_refresh"
    watermark_col: str | None = None
    cluster_by: str | None = None
    checks: tuple[Check, ...] = ()
    enabled: bool = True

    def __post_init__(self) -> None:
        object.__setattr__(self, "transforms", tuple(self.transforms))
        object.__setattr__(self, "checks", tuple(self.checks))
        if not self.table_name:
            raise SpecError("a table spec needs table_name")
        if self.load_strategy not in STRATEGIES:
            raise SpecError(f"unknown load_strategy {self.load_strategy!r}; known: {STRATEGIES}")
        targets = [t.target_col.upper() for t in self.transforms]
        if len(set(targets)) != len(targets):
            raise SpecError(f"{self.table_name}: repeated target column")
        if self.cluster_by is not None and self.cluster_by.upper() not in targets:
            raise SpecError(f"{self.table_name}: cluster_by {self.cluster_by} is not a target column")

    @property
    def source(self) -> str:
        """Name of the raw table this spec reads."""
        return self.source_table or self.table_name

    @property
    def target_columns(self) -> list[str]:
        return [t.target_col for t in self.transforms]

    @property
    def target_watermark(self) -> str | None:
        """The target column the source watermark maps to; None when unset or unmapped."""
        if not self.watermark_col:
            return None
        for t in self.transforms:
            if isinstance(t, Mapped) and t.source_col.upper() == self.watermark_col.upper():
                return t.target_col
        return None

    def with_changes(self, **changes: Any) -> "TableSpec":
        return replace(self, **changes)


def select_tables(specs: Sequence[TableSpec], tables: str | Iterable[str] | None) -> list[TableSpec]:
    """Enabled specs in spec order, limited to ``tables`` (names match ignoring case).

    ``None`` or an empty list selects every enabled spec; unknown names are ignored; a
    bare string counts as one name.
    """
    enabled = [s for s in specs if s.enabled]
    if tables is None:
        return enabled
    if isinstance(tables, str):
        tables = [tables]
    wanted = {str(t).strip().upper() for t in tables}
    if not wanted:
        return enabled
    return [s for s in enabled if s.table_name.upper() in wanted]


# --------------------------------------------------------------------------- from plain data


def check_from_dict(d: Mapping[str, Any]) -> Check:
    """Build a check from a mapping such as one YAML entry; unknown types are rejected."""
    kind = d.get("type")
    sev = d.get("severity", "warn")
    if kind == "not_null":
        return NotNull(d["columns"], sev)
    if kind == "unique":
        return Unique(d["columns"], sev)
    if kind == "range":
        return Range(d["column"], d.get("min"), d.get("max"), sev)
    if kind == "regex":
        return Regex(d["column"], d["pattern"], sev)
    if kind == "accepted_values":
        return AcceptedValues(d["column"], d.get("values") or (), sev)
    if kind == "referential":
        return Referential(d["column"], d["ref_table"], d["ref_column"], sev)
    raise SpecError(f"unknown check type {kind!r}; known: {CHECK_TYPES}")


def transform_from_dict(d: Mapping[str, Any]) -> Transform:
    if d.get("derived"):
        if d.get("pii_mask") or d.get("cast"):
            raise SpecError(f"derived column {d.get('target_col')} cannot carry a cast or mask")
        return Derived(d["target_col"], d["expression"])
    return Mapped(d["source_col"], d["target_col"], d.get("cast") or None, d.get("pii_mask") or None)


def table_spec_from_dict(d: Mapping[str, Any]) -> TableSpec:
    """Build and validate a table spec from plain data (for example parsed YAML)."""
    return TableSpec(
        table_name=d["table_name"],
        transforms=tuple(transform_from_dict(t) for t in d.get("transforms", ())),
        source_table=d.get("source_table"),
        load_strategy=d.get("load_strategy", "full_refresh"),
        watermark_col=d.get("watermark_col"),
        cluster_by=d.get("cluster_by"),
        checks=tuple(check_from_dict(c) for c in d.get("quality_checks", ())),
        enabled=bool(d.get("enabled", False)),
    )


# --------------------------------------------------------------------------- run context


def _utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


@dataclass(frozen=True)
class RunContext:
    """Everything a run stamps on rows and audit records.

    ``clock`` is the run's load time (an aware datetime); it becomes
    ``PIPELINE_INSERTED_AT`` and, through ``time_zone``, the load date that also
    serves as "today" for derived columns, so a run is reproducible.
    """

    batch_id: str = "manual"
    source_system: str = "PMS"
    clock: dt.datetime = field(default_factory=_utc_now)
    time_zone: dt.tzinfo = dt.timezone.utc
    invocation_id: str = field(default_factory=lambda: str(uuid.uuid4()))
    user: str | None = None

    def __post_init__(self) -> None:
        if not self.batch_id:
            raise SpecError("a run needs a batch id")
        if self.clock.tzinfo is None:
            object.__setattr__(self, "clock", self.clock.replace(tzinfo=self.time_zone))

    @property
    def load_date(self) -> dt.date:
        return self.clock.astimezone(self.time_zone).date()

    def with_changes(self, **changes: Any) -> "RunContext":
        return replace(self, **changes)


def specs_from_yaml(text: str) -> list[TableSpec]:
    """Table specs from YAML text with a top-level ``tables:`` list (needs PyYAML).

    Each entry has the keys of :func:`table_spec_from_dict`; derived expressions
    are Spark SQL text. Entries without ``enabled: true`` are kept but disabled.
    """
    try:
        import yaml
    except ImportError as exc:
        raise SpecError("reading specs from YAML needs PyYAML") from exc
    doc = yaml.safe_load(text) or {}
    return [table_spec_from_dict(t) for t in doc.get("tables", [])]
