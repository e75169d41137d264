"""Business labels computed from cleaned or audit columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Letter grades and the lowest score that earns each; anything lower (or NULL) is F.
GRADE_FLOORS = (("A", 90), ("B", 80), ("C", 70), ("D", 60))

# Health of one load as shown on the audit summary.
FAILED, EMPTY_LOAD, HEALTHY = "FAILED", "EMPTY_LOAD", "HEALTHY"


def letter_grade(score: Column) -> Column:
    """'A' from 90, 'B' from 80, 'C' from 70, 'D' from 60, else 'F'; a NULL score is 'F'."""
    graded = None
    for letter, floor in GRADE_FLOORS:
        graded = (F.when(score >= floor, letter) if graded is None
                  else graded.when(score >= floor, letter))
    return graded.otherwise("F")


def health_status(pipeline_status: Column, rows_loaded: Column) -> Column:
    """'FAILED' for a failed load, else 'EMPTY_LOAD' at zero rows, else 'HEALTHY'.

    A NULL row count is healthy.
    """
    return (F.when(pipeline_status == "FAILED", F.lit(FAILED))
            .when(rows_loaded == 0, F.lit(EMPTY_LOAD))
            .otherwise(F.lit(HEALTHY)))


def is_active(status: Column, start: Column, end: Column, as_of: Column, active_value: str = "ACTIVE") -> Column:
    """True when ``status`` equals ``active_value`` exactly and ``as_of`` is within the term."""
    return F.when((status == active_value) & as_of.between(start, end), F.lit(True)).otherwise(F.lit(False))
