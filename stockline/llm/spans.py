"""Where patterns match in a text, with Spark's own functions only.

Spark can list the matches of a pattern and the pieces between them. Adding up
their lengths gives the positions, in characters.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

#: Arrays are added up in blocks of this size, so the work stays in proportion to their length.
BLOCK = 256

MATCHES = "array<struct<start:bigint,end:bigint,value:string>>"


def running_total(lengths: Column) -> Column:
    """For each element of an array of integers, the sum up to and including it."""

    def totals(part: Column, before: Column) -> Column:
        sums = F.aggregate(part, F.array(before), lambda out, x: F.concat(out, F.array(F.element_at(out, -1) + x)))
        return F.slice(sums, F.lit(2), F.size(part))

    zero = F.lit(0).cast("long")
    blocks = F.transform(
        F.sequence(F.lit(0), F.floor((F.size(lengths) - 1) / BLOCK).cast("int")),
        lambda i: F.slice(lengths, i * BLOCK + 1, F.lit(BLOCK)),
    )
    block_sums = F.transform(blocks, lambda block: F.aggregate(block, zero, lambda total, x: total + x))
    placed = F.zip_with(blocks, totals(block_sums, zero), lambda block, end: F.struct(block.alias("block"), end.alias("end")))
    sums = F.transform(placed, lambda p: totals(p["block"], p["end"] - F.aggregate(p["block"], zero, lambda total, x: total + x)))
    return F.when(F.size(lengths) > 0, F.flatten(sums)).otherwise(F.array().cast("array<bigint>"))


def matches(text: Column, pattern: str, where: str | None = None) -> Column:
    """All matches of a Java pattern, leftmost first: ``start, end, value``.

    ``start`` and ``end`` (exclusive) count characters. ``where`` is a cheaper
    pattern that every text with a relevant match contains; texts without it
    are not searched. The pattern must not match the empty text.
    """
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    steps = F.zip_with(F.slice(gaps, F.lit(1), F.size(values)), values, lambda gap, value: (F.length(gap) + F.length(value)).cast("long"))
    found = F.transform(
        F.arrays_zip(running_total(steps).alias("end"), values.alias("value")),
        lambda m: F.struct(
            (m["end"] - F.length(m["value"])).alias("start"),
            m["end"].alias("end"),
            m["value"].alias("value"),
        ),
    )
    return F.when(text.rlike(where or pattern), found).otherwise(F.array().cast(MATCHES))


def bound(value: Column, use) -> Column:
    """``use(value)``, where ``value`` stands once in the plan however often ``use`` names it."""
    return F.element_at(F.transform(F.array(value), lambda v: use(v)), 1)


def replaced(text: Column, pattern: str, where: str | None, valid, label: str) -> Column:
    """``text`` with the matches for which ``valid`` holds replaced by ``label``."""
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    marks = F.transform(values, lambda value: F.when(valid(value), F.lit(label)).otherwise(value))
    pieces = F.zip_with(F.split(text, pattern, -1), marks, lambda gap, mark: F.concat(gap, F.coalesce(mark, F.lit(""))))
    return F.when(text.rlike(where or pattern), F.array_join(pieces, "")).otherwise(text)


def listed(spans: Column) -> Column:
    """Spans with ``kind, start, end`` as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
