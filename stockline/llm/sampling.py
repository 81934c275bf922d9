"""Bounded samples of rows to fit models on."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def about(rows: DataFrame, key: str, size: int) -> DataFrame:
    """All of ``rows``, or if there are more, about ``size`` of them, chosen by a hash of ``key``."""
    total = rows.count()
    if total <= size:
        return rows
    share = int(2**32 * size / total)
    return rows.filter(F.pmod(F.xxhash64(key), F.lit(2**32)) < share)
