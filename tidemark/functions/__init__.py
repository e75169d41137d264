"""Column functions: strict casts, masks, date arithmetic and labels."""

from tidemark.functions.casts import parse_cast, sha256_hex, strict_cast, text_with_limit
from tidemark.functions.dates import (
    calendar_date,
    days_between,
    hour_start,
    month_boundaries_between,
    within,
)
from tidemark.functions.labels import health_status, is_active, letter_grade

__all__ = [
    "calendar_date",
    "days_between",
    "health_status",
    "hour_start",
    "is_active",
    "letter_grade",
    "month_boundaries_between",
    "parse_cast",
    "sha256_hex",
    "strict_cast",
    "text_with_limit",
    "within",
]
