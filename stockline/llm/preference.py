"""Preference pairs as a shared prompt and two masked completions.

The turns that the chosen and the rejected conversation begin with alike are
rendered once, as the prompt; what follows is rendered as the two completions.
Only what the assistant says in a completion is trained on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from stockline.llm.spans import running_total

START, BREAK, END = "<|im_start|>", "\n", "<|im_end|>\n"


def gather_turns(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """One row per conversation: its ID and ``turns``, an array of ``turn, role, text`` in order.

    Repeated rows count once. Other columns are ignored.
    """
    turn = F.struct("turn", "role", "text")
    return turns.groupBy(id_col).agg(F.array_sort(F.collect_set(turn)).alias("turns"))


def _clean(text: Column) -> Column:
    """A text without the markers of the template, so that it cannot pose as a turn.

    A space takes a marker's place, since what stands around it could form another.
    """
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<\|im_(?:start|end)\|>", " ")


def _pieces(turns: Column) -> Column:
    def piece(turn: Column) -> Column:
        said = F.concat(_clean(turn["text"]), F.lit(END))
        head = F.concat(F.lit(START), _clean(turn["role"]), F.lit(BREAK))
        return F.struct(F.concat(head, said).alias("all"), F.length(said).alias("said"), turn["role"].eqNullSafe("assistant").alias("trained"))

    return F.transform(turns, piece)


def _rendered(turns: Column) -> Column:
    return F.array_join(F.transform(_pieces(turns), lambda p: p["all"]), "")


def _trained(turns: Column) -> Column:
    """Where the assistant's words and their end markers stand in the rendered turns."""
    pieces = _pieces(turns)
    ends = running_total(F.transform(pieces, lambda p: F.length(p["all"]).cast("long")))
    spans = F.zip_with(pieces, ends, lambda p, end: F.struct((end - p["said"]).alias("start"), end.alias("end"), p["trained"].alias("trained")))
    return F.transform(F.filter(spans, lambda s: s["trained"]), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end")))


def format_pairs(pairs: DataFrame, chosen: str = "chosen", rejected: str = "rejected") -> DataFrame:
    """``pairs`` with its two arrays of turns replaced by their rendered forms.

    ``chosen`` and ``rejected`` hold turns with ``role`` and ``text``. The
    result has the other columns and ``shared_turns, prompt, chosen, rejected,
    chosen_trained, rejected_trained``; the last two are arrays of ``start,
    end`` in characters, end exclusive.

    A missing conversation counts as one without turns, a null text as empty.
    Conversations that are alike throughout have two empty completions. Each
    template marker within a text is replaced by a space.
    """
    turn = lambda t: F.struct(t["role"].alias("role"), F.coalesce(t["text"], F.lit("")).alias("text"))
    none = F.array().cast("array<struct<role:string,text:string>>")
    a, b = (F.coalesce(F.transform(c, turn), none) for c in (chosen, rejected))
    alike = F.zip_with(a, b, lambda x, y: x.eqNullSafe(y))
    parted = F.array_position(alike, F.lit(False))
    kept = [c for c in pairs.columns if c not in (chosen, rejected)]
    split = pairs.select(*kept, a.alias("_a"), b.alias("_b"), F.when(parted > 0, parted - 1).otherwise(F.size(alike)).cast("int").alias("shared_turns"))
    after = lambda c: F.slice(c, F.col("shared_turns") + 1, F.greatest(F.size(c) - F.col("shared_turns"), F.lit(0)))
    return split.select(
        *kept,
        "shared_turns",
        _rendered(F.slice("_a", F.lit(1), F.col("shared_turns"))).alias("prompt"),
        _rendered(after("_a")).alias("chosen"),
        _rendered(after("_b")).alias("rejected"),
        _trained(after("_a")).alias("chosen_trained"),
        _trained(after("_b")).alias("rejected_trained"),
    )
