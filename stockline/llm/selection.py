"""Selecting documents by ID without moving their texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

#: So many IDs take some 40 MB on each executor.
MOST_SENT = 1_000_000


def sent(rows: DataFrame) -> DataFrame:
    """A stored table of a few numbers a row, marked to be sent to all executors if it has at most ``MOST_SENT`` rows.

    A larger one is joined as Spark sees fit, with the same result.
    """
    return F.broadcast(rows) if rows.count() <= MOST_SENT else rows


def by_id(docs: DataFrame, ids: DataFrame, keep: bool = True) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is among ``ids`` (or is not, without ``keep``).

    ``ids`` should be a stored table. Up to ``MOST_SENT`` of them are sent to
    the executors, so the texts need no shuffle; more are joined as Spark sees
    fit, with the same result.
    """
    return docs.join(sent(ids), "doc_id", "left_semi" if keep else "left_anti")
