"""Removing personal data, and the words that would give it away.

Patterns find e-mail addresses, IP addresses, payment card numbers and phone
numbers. A text can still identify someone after these are gone, if words
remain that occur (almost) only together with one such value. How much a word tells
is estimated from the whole corpus: of all documents with the word, the share that has
the value too is the probability of guessing the value from the word, and its
negative logarithm the bits of uncertainty that the word leaves. Words that
leave next to none are removed, words that leave little are generalised.

Most values stand in one or two documents, too few for such an estimate. There,
a word of the value's own sentence is generalised if no document without the
value has it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from stockline.llm.spans import bound, listed, matches, replaced
from stockline.session import stage, unstage

# Possessive quantifiers and the look-behinds keep the search linear on long runs of one kind of character.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: A run of letters and digits with at least one letter, except the labels that replace values.
TERM = r"(?<![\p{L}\p{M}\p{N}])(?!(?<=\[)(?:EMAIL|PHONE|CARD|IP)\])(?=[\p{M}\p{N}]*+\p{L})[\p{L}\p{M}\p{N}]++"

#: Where a sentence or line ends.
SENTENCE_END = r"[.!?]\s|[\x0A-\x0D]"
LABEL = r"\[(?:EMAIL|PHONE|CARD|IP)\]"

BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _card(value: Column) -> Column:
    """13 to 19 digits with a right check digit (Luhn)."""
    digits = _digits(value)
    weighted = F.transform(
        F.split(F.reverse(digits), ""),
        lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d >= "5", 9).otherwise(0)),
    )
    total = F.aggregate(weighted, F.lit(0), lambda a, b: a + b)
    return F.when(F.length(digits).between(13, 19), total % 10 == 0).otherwise(False)


#: Kind: pattern, cheaper pattern that texts with a valid match contain, and test of a match.
KINDS = {
    "email": (EMAIL, "@", lambda value: F.lit(True)),
    "ip": (IP, r"[0-9]\.[0-9]++\.[0-9]", lambda value: value.rlike(rf"^{BYTE}\.{BYTE}\.{BYTE}\.{BYTE}$")),
    "card": (CARD, r"[0-9](?:[\x20-]?[0-9]){12}", _card),
    "phone": (PHONE, r"\+[0-9]", lambda value: F.length(_digits(value)).between(9, 15)),
}


def _values(text: Column) -> Column:
    """The valid matches of all patterns: ``rank, start, end, kind, value``."""

    def spans(rank: int, kind: str) -> Column:
        pattern, where, valid = KINDS[kind]
        fields = lambda m: F.struct(F.lit(rank).alias("rank"), m["start"].alias("start"), m["end"].alias("end"), F.lit(kind).alias("kind"), m["value"].alias("value"))
        return F.transform(F.filter(matches(text, pattern, where), lambda m: valid(m["value"])), fields)

    return F.concat(*(spans(i, kind) for i, kind in enumerate(KINDS)))


def _labelled(text: Column) -> Column:
    """``text`` with the values replaced by labels."""
    for kind in ("email", "phone", "card", "ip"):
        pattern, where, valid = KINDS[kind]
        text = bound(text, lambda t: replaced(t, pattern, where, valid, f"[{kind.upper()}]"))
    return text


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **limits) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, base, telling``.

    ``base`` holds the values that the patterns find, ``telling`` every place of
    a word that reveals one of them, of kind ``removed`` or ``general``. Both
    are arrays of ``rank, start, end, kind, value``, where positions count
    characters and ends are exclusive. ``limits`` are those of ``telling_words``.

    Null and empty texts have neither. Rows that repeat an ID share their
    telling words. Other columns are ignored.
    """
    words = telling_words(docs, id_col, text_col, **limits)
    text = F.coalesce(F.col(text_col), F.lit(""))

    def places(base: Column) -> Column:
        outside = lambda m: ~F.exists(base, lambda s: (s["start"] < m["end"]) & (m["start"] < s["end"]))
        kind = lambda m: F.when(F.array_contains("_removed", F.lower(m["value"])), "removed").when(F.array_contains("_general", F.lower(m["value"])), "general")
        fields = lambda m: F.struct(F.lit(len(KINDS)).alias("rank"), m["start"].alias("start"), m["end"].alias("end"), kind(m).alias("kind"), F.lower(m["value"]).alias("value"))
        return F.filter(F.transform(matches(text, TERM), fields), lambda m: m["kind"].isNotNull() & outside(m))

    none = F.array().cast("array<struct<rank:int,start:bigint,end:bigint,kind:string,value:string>>")
    telling = lambda base: F.when(F.col("_id").isNotNull(), places(base)).otherwise(none)
    found = bound(_values(text), lambda base: F.struct(base.alias("base"), telling(base).alias("telling")))
    joined = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col)).join(words, F.col("doc_id") == F.col("_id"), "left")
    return joined.select("doc_id", found.alias("found")).select("doc_id", "found.base", "found.telling")


def telling_words(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", support: int = 3, generalise_bits: float = 1.0, remove_bits: float = 0.15
) -> DataFrame:
    """The words that reveal a value of their document: ``_id, _removed, _general``, for documents with any.

    A word reveals a value if at least ``support`` documents have both, and if
    it leaves at most ``remove_bits`` (``_removed``) or ``generalise_bits``
    (``_general``) of uncertainty about it. A word in fewer than ``support``
    documents is generalised in those where it shares a sentence with a value,
    if all its documents have one value in common.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    terms = lambda t: F.array_distinct(F.transform(F.array_distinct(F.regexp_extract_all(t, F.lit(TERM), F.lit(0))), F.lower))
    beside = lambda t: terms(F.array_join(F.filter(F.split(t, SENTENCE_END), lambda s: s.rlike(LABEL)), "\n"))
    entities = F.array_distinct(F.transform(_values(text), lambda s: F.xxhash64(s["kind"], F.lower(s["value"]))))
    words = bound(_labelled(text), lambda t: F.struct(terms(t).alias("all"), beside(t).alias("beside")))
    seen = bound(entities, lambda e: F.when(F.size(e) > 0, F.struct(e.alias("entities"), words.alias("words"))))
    seen = docs.select(F.col(id_col).alias("_id"), seen.alias("seen"))
    seen = stage(seen.select("_id", "seen.entities", "seen.words.*"), "personal_data")

    valued = seen.select("_id", F.explode("entities").alias("entity"), "all")
    frequent = stage(valued.groupBy("entity").count().filter(F.col("count") >= support).select("entity"), "frequent_values")
    pairs = valued.join(frequent, "entity").select("entity", F.explode("all").alias("value"))
    pairs = stage(pairs.groupBy("entity", "value").agg(F.count("*").alias("together")).filter(F.col("together") >= support), "pairs")
    near = seen.select("_id", "entities", F.explode("beside").alias("value"))
    times = docs.select(F.explode(terms(_labelled(text))).alias("value")).groupBy("value").agg(F.count("*").alias("times"))
    times = stage(times.join(pairs.select("value").union(near.select("value")).distinct(), "value"), "word_counts")

    bits = F.log2(F.col("times") / F.col("together"))
    revealing = pairs.join(times, "value").withColumn("bits", bits).filter(F.col("bits") <= generalise_bits)
    removed = F.col("bits") <= remove_bits
    revealing = revealing.groupBy("entity").agg(F.collect_list(F.when(removed, F.col("value"))).alias("removed"), F.collect_list(F.when(~removed, F.col("value"))).alias("general"))
    by_estimate = valued.select("_id", "entity").join(stage(revealing, "revealing"), "entity").select("_id", "removed", "general")

    rare = near.join(times.filter(F.col("times") < support), "value").groupBy("value", "times").agg(F.collect_list(F.struct("_id", "entities")).alias("held"))
    common = F.aggregate(F.slice("held", 2, support), F.col("held")[0]["entities"], lambda shared, h: F.array_intersect(shared, h["entities"]))
    rare = rare.filter((F.size("held") == F.col("times")) & (F.size(common) > 0)).select(F.explode("held._id").alias("_id"), "value")
    by_sentence = rare.groupBy("_id").agg(F.collect_list("value").alias("general")).select("_id", F.array().cast("array<string>").alias("removed"), "general")

    union = lambda column: F.array_distinct(F.flatten(F.collect_list(column))).alias(f"_{column}")
    found = stage(by_estimate.union(by_sentence).groupBy("_id").agg(union("removed"), union("general")), "telling_words")
    unstage(seen, frequent, pairs, times)
    return found


def sanitise(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **limits) -> DataFrame:
    """``docs`` with personal data replaced by labels such as ``[EMAIL]``.

    Of overlapping values, e-mail addresses go first, then phone numbers, cards
    and IP addresses. Words that reveal a value of their document are cut to
    ``[WORD]``, or taken out, wherever they occur in that document. Texts without
    either stay as they are, null included. ``limits`` are those of
    ``telling_words``.
    """
    words = telling_words(docs, id_col, text_col, **limits)
    text = _labelled(F.col(text_col))
    for column, label in (("_removed", ""), ("_general", "[WORD]")):
        listed_word = lambda value, c=column: F.array_contains(c, F.lower(value))
        text = bound(text, lambda t: F.when(F.size(column) > 0, replaced(t, TERM, None, listed_word, label)).otherwise(t))
    return docs.join(words, docs[id_col] == words["_id"], "left").withColumn(text_col, text).select(*docs.columns)


def summary(found: DataFrame) -> DataFrame:
    """Counts per kind, the digest of the pattern matches and all spans as text."""
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *(count(kind) for kind in KINDS),
        F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
        listed(F.concat("base", "telling")).alias("spans"),
    )
