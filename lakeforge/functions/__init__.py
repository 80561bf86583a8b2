"""Column expressions shared by the operators (JVM-side, codegen-friendly)."""

from lakeforge.functions.columns import (
    exact_in,
    null_safe_differs,
    parse_utc_timestamp,
    row_hash,
    safe_ratio,
    unix_micros_of,
    whole_seconds,
)

__all__ = [
    "exact_in",
    "null_safe_differs",
    "parse_utc_timestamp",
    "row_hash",
    "safe_ratio",
    "unix_micros_of",
    "whole_seconds",
]
