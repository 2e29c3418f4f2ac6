"""Column-level building blocks shared by every job."""

from jobgrid.functions.columns import (
    ANNUAL_FACTORS,
    annual_salary,
    clean_title,
    days_between,
    epoch_to_timestamp,
    is_boolean_text,
    is_decimal_text,
    label_key,
    month_start,
    null_placeholder,
    numeric_flag,
    strip_brackets,
    to_boolean,
    to_integer,
    words,
)

__all__ = [
    "ANNUAL_FACTORS",
    "annual_salary",
    "clean_title",
    "days_between",
    "epoch_to_timestamp",
    "is_boolean_text",
    "is_decimal_text",
    "label_key",
    "month_start",
    "null_placeholder",
    "numeric_flag",
    "strip_brackets",
    "to_boolean",
    "to_integer",
    "words",
]
