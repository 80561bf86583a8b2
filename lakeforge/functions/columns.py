"""Column expressions used across the jobs.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation and never move rows through Python.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A UTC date-time as event producers write it: date, 'T' or a space, time,
# an optional fraction and an optional trailing 'Z'. ``\z`` is the text's very
# end; ``$`` would also accept a line break after it.
UTC_DATETIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?Z?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_utc_timestamp(text: Column | str, pattern: str = UTC_DATETIME_PATTERN) -> Column:
    """Read date-time text as a UTC timestamp; anything else becomes NULL.

    The pattern guard keeps the lenient cast from accepting other shapes
    (bare dates, one-digit months); impossible dates such as Feb 30 still
    come out NULL through ``try_to_timestamp``.
    """
    t = _col(text)
    return F.when(t.rlike(pattern), F.try_to_timestamp(t))


def unix_micros_of(ts: Column | str) -> Column:
    return F.unix_micros(_col(ts).cast("timestamp"))


def whole_seconds(ts: Column | str) -> Column:
    """Seconds since the epoch with the fraction dropped."""
    return F.unix_seconds(_col(ts).cast("timestamp"))


def exact_in(c: Column | str, values: Iterable[str]) -> Column:
    """Membership without trimming or case folding; NULL is never a member."""
    return F.coalesce(_col(c).isin(list(values)), F.lit(False))


def null_safe_differs(cols: Iterable[str], left: str, right: str) -> Column:
    """True when any listed column differs between two aliases (NULL equals NULL)."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | ~F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return cond


def row_hash(cols: Iterable[Column | str]) -> Column:
    """NULL-safe content hash of several columns.

    The values are serialised as one JSON object keyed by position, so a NULL
    (key absent) differs from the text 'null' or '' and field boundaries
    cannot blur the way they do with plain concatenation.
    """
    fields = [_col(c).alias(f"f{i}") for i, c in enumerate(cols)]
    return F.sha2(F.to_json(F.struct(*fields)), 256)


def safe_ratio(numerator: Column, denominator: Column, default: float | None = 0.0) -> Column:
    """numerator / denominator as a double, ``default`` when the denominator is 0 or NULL."""
    value = F.try_divide(numerator.cast("double"), denominator.cast("double"))
    if default is None:
        return value
    return F.coalesce(value, F.lit(float(default)))
