"""Half-open UTC due-date windows."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC = timezone.utc


def utc(text: str) -> datetime:
    """Parse an ISO-8601 instant such as ``2026-09-14T00:00:00Z``."""
    value = datetime.fromisoformat(text.replace("Z", "+00:00"))
    if value.tzinfo is None:
        raise ValueError(f"instant without offset: {text!r}")
    return value.astimezone(UTC)


@dataclass(frozen=True)
class Window:
    """``[start, end)``: start included, end excluded, both UTC instants."""

    start: datetime
    end: datetime

    def __post_init__(self):
        if self.start.tzinfo is None or self.end.tzinfo is None:
            raise ValueError("window bounds must carry a time zone")
        if not self.start < self.end:
            raise ValueError("window start must precede its end")

    @classmethod
    def of(cls, start: str, end: str) -> "Window":
        return cls(utc(start), utc(end))

    @classmethod
    def days(cls, start: str, days: int) -> "Window":
        s = utc(start)
        return cls(s, s + timedelta(days=days))

    def start_lit(self) -> Column:
        return F.lit(self.start).cast("timestamp")

    def end_lit(self) -> Column:
        return F.lit(self.end).cast("timestamp")

    def contains(self, ts: Column) -> Column:
        """Plain comparisons, so Catalyst can push them into the Parquet scan."""
        return (ts >= self.start_lit()) & (ts < self.end_lit())


# The due week the demo dataset is built around.
DEFAULT_WINDOW = Window.of("2026-09-14T00:00:00Z", "2026-09-21T00:00:00Z")
