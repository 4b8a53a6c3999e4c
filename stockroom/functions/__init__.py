"""Column expressions shared by the operators; all built from Spark's built-in functions."""

from stockroom.functions.columns import (
    EMAIL_PATTERN,
    date_key,
    digits_only,
    is_blank,
    mask_email,
    mask_name,
    padded_code,
    text,
    title_case,
    utc_date,
)

__all__ = [
    "EMAIL_PATTERN", "date_key", "digits_only", "is_blank", "mask_email", "mask_name",
    "padded_code", "text", "title_case", "utc_date",
]
