"""Column rules: ``Column -> Column`` expressions built from Spark's own
functions, so they stay inside whole-stage code generation."""

from .numbers import exact_sum, non_negative_double, non_negative_whole, parse_double, whole_number
from .temporal import (
    as_date,
    as_timestamp,
    epoch_seconds,
    iso_date,
    iso_timestamp_utc,
    iso_year_week,
    month_start,
    week_start,
    year_month,
)
from .text import clean_text, digits_and_plus, lower_text, strip, title_case, valid_email

__all__ = [
    "as_date",
    "as_timestamp",
    "clean_text",
    "digits_and_plus",
    "epoch_seconds",
    "exact_sum",
    "iso_date",
    "iso_timestamp_utc",
    "iso_year_week",
    "lower_text",
    "month_start",
    "non_negative_double",
    "non_negative_whole",
    "parse_double",
    "strip",
    "title_case",
    "valid_email",
    "week_start",
    "whole_number",
    "year_month",
]
