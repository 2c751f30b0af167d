"""Column expressions shared by the readers, reports and analyses."""

from shelfstat.functions.arithmetic import exact_double, exact_mean, row_total, safe_ratio
from shelfstat.functions.calendar import (
    date_day,
    date_from_text,
    date_month,
    date_year,
    days_since_epoch,
    received_on_or_after_day,
)
from shelfstat.functions.text import (
    decimal_from_text,
    double_from_text,
    normalise_store_type,
    strip_one_trailing_cr,
    trim_space,
)

__all__ = [
    "date_day",
    "date_from_text",
    "date_month",
    "date_year",
    "days_since_epoch",
    "decimal_from_text",
    "double_from_text",
    "exact_double",
    "exact_mean",
    "normalise_store_type",
    "received_on_or_after_day",
    "row_total",
    "safe_ratio",
    "strip_one_trailing_cr",
    "trim_space",
]
