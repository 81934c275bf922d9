"""Scalar rules of the allocation domain as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockline.spec import OPEN_STATUS

# Accepted instant text: date, 'T', time with optional fraction, then 'Z' or a
# numeric offset.
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})\z"

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_open(status: str | Column = "status") -> Column:
    """Open means the status equals the open value exactly; null is not open."""
    return col(status) == F.lit(OPEN_STATUS)


def is_short(requested: str | Column = "requestedQty", allocated: str | Column = "allocatedQty") -> Column:
    """A line is short when more was requested than allocated (null compares false)."""
    return col(requested) > col(allocated)


def shortage(requested: str | Column = "requestedQty", allocated: str | Column = "allocatedQty") -> Column:
    """Unfloored shortage, as the report states it."""
    return col(requested) - col(allocated)


def floored_shortage(requested: str | Column = "requestedQty", allocated: str | Column = "allocatedQty") -> Column:
    """Requested minus allocated, floored at zero; null when either input is null.

    ``greatest`` skips nulls, so it must be guarded or a missing quantity
    would read as a zero shortage.
    """
    r, a = col(requested), col(allocated)
    return F.when(r.isNotNull() & a.isNotNull(), F.greatest(r - a, F.lit(0).cast("bigint")))


def padded_id(prefix: str, n: Column, width: int) -> Column:
    """Prefix plus a zero-padded number; the padding widens, never truncates."""
    return F.format_string(f"{prefix}%0{width}d", n.cast("bigint"))


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of an instant, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def iso_instant_valid(text: str | Column) -> Column:
    """True when the text is a well-formed ISO-8601 instant that denotes a real time.

    Null text gives null; empty or malformed text gives false.
    """
    t = col(text)
    return F.when(t.isNull(), F.lit(None).cast("boolean")).otherwise(
        t.rlike(ISO_INSTANT_PATTERN) & F.try_to_timestamp(t).isNotNull()
    )


def iso_instant(text: str | Column) -> Column:
    """The UTC instant an ISO-8601 text denotes, or null when it is not valid.

    The offset is applied by the string-to-timestamp cast, which is zone-aware
    and independent of the session time zone for texts carrying an offset.
    """
    t = col(text)
    return F.when(t.rlike(ISO_INSTANT_PATTERN), F.try_to_timestamp(t))


def iso_instant_strict(text: str | Column) -> Column:
    """As :func:`iso_instant`, but the job fails on the first invalid non-null text."""
    t = col(text)
    return F.when(t.isNull(), F.lit(None).cast("timestamp")).when(
        iso_instant_valid(t), F.try_to_timestamp(t)
    ).otherwise(F.raise_error(F.concat(F.lit("not an ISO-8601 instant: "), t)).cast("timestamp"))


def hours_between(later: str | Column, earlier: str | Column) -> Column:
    """Difference of two instants in hours, as a double."""
    return (F.unix_micros(col(later)) - F.unix_micros(col(earlier))) / F.lit(float(MICROS_PER_HOUR))
