"""Finding secrets in texts: by their form, and by their randomness.

Three patterns find assigned credentials, access keys and hexadecimal keys.
Beyond them, long tokens in a hexadecimal, base-32, base-36 or base-64 alphabet are put
to a battery of tests that random keys pass and names, paths and counters
fail: chi-squared uniformity over the alphabet, the number of runs above and
below its middle, and the correlation of neighbouring characters.

Whether a token fails depends on how many tokens are tested: within each band
of lengths, the Benjamini-Hochberg procedure clears tokens as not random so
that only a small share of the cleared ones can be random after all. The rest
are reported as ``random``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, functions as F

from stockline.llm.spans import listed, matches
from stockline.session import stage

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}+"
HEX = r"(?<![0-9a-f])[0-9a-f]{24,}+"
#: Tokens of 20 characters and more; a run is only tried from its beginning. Signs belong to a token only
#: if it has small and capital letters, else they part it from its name. So does ``=``, except at the end.
TOKEN = (
    r"(?:(?<![A-Za-z0-9+/_-])(?=[A-Z0-9+/_-]*+[a-z])(?=[a-z0-9+/_-]*+[A-Z])[A-Za-z0-9+/_-]{20,}+"
    r"|(?<![A-Za-z0-9])[A-Za-z0-9]{20,}+)(?:={1,6}+(?![A-Za-z0-9+/_-]))?"
)

ALPHABETS = {
    "hex": "0123456789abcdef",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "base36": "abcdefghijklmnopqrstuvwxyz0123456789",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
}

#: Steps of the natural logarithm by which p-values are counted.
P_STEP = 0.25


def _tail(z: Column) -> Column:
    """Upper tail of the normal distribution, by a logistic approximation."""
    z = F.greatest(F.lit(-12.0), F.least(F.lit(12.0), z))
    return 1 / (1 + F.exp(1.5976 * z + 0.07056 * z * z * z))


def encoding(token: Column) -> Column:
    """The alphabet that a token seems to be written in, or null for plain words and numbers."""
    return (
        F.when(token.rlike("^(?:[0-9a-f]+|[0-9A-F]+)$") & token.rlike("[A-Fa-f]"), "hex")
        .when(token.rlike("^[A-Z2-7]+=*$") & token.rlike("[A-Z]"), "base32")
        .when(token.rlike("^(?:[0-9a-z]+|[0-9A-Z]+)=*$") & token.rlike("[A-Za-z]") & token.rlike("[0-9]"), "base36")
        .when(token.rlike("[a-z]") & token.rlike("[A-Z]"), "base64")
    )


def randomness(token: Column) -> Column:
    """The p-value of the hypothesis that a token is random, or null without a known encoding.

    The smallest of the three tests' p-values, times three.
    """
    kind = encoding(token)
    plain = F.regexp_replace(F.translate(token, "-_", "+/"), "=", "")
    written = F.when(kind.isin("hex", "base36"), F.lower(plain)).otherwise(plain)
    alphabet = F.element_at(F.create_map(*(F.lit(x) for pair in ALPHABETS.items() for x in pair)), kind)
    facts = F.struct(F.length(alphabet).alias("k"), F.transform(F.split(written, ""), lambda c: F.position(c, alphabet)).alias("at"))

    def judge(fact: Column) -> Column:
        k, at = fact["k"], fact["at"]
        n = F.size(at)
        zero = F.lit(0.0)
        total = lambda values: F.aggregate(values, zero, lambda out, x: out + x)
        pairs = lambda f: F.zip_with(F.slice(at, F.lit(1), n - 1), F.slice(at, F.lit(2), n - 1), f)

        counts = F.transform(F.array_distinct(at), lambda x: F.pow(F.size(F.filter(at, lambda y: y == x)), 2.0))
        free = k - 1
        uniform = (F.cbrt((total(counts) * k / n - n) / free) - (1 - 2 / (9 * free))) / F.sqrt(2 / (9 * free))

        high = F.size(F.filter(at, lambda x: x > k / 2)).cast("double")
        mixed = 2 * high * (n - high)
        expected = mixed / n + 1
        spread = F.sqrt(F.greatest(mixed * (mixed - n) / (F.pow(n, 2.0) * (n - 1)), F.lit(1e-9)))
        runs = 1 + total(pairs(lambda x, y: F.when((x > k / 2) == (y > k / 2), 0.0).otherwise(1.0)))

        mean = total(F.transform(at, lambda x: x.cast("double"))) / n
        variance = total(F.transform(at, lambda x: F.pow(x - mean, 2.0)))
        together = total(pairs(lambda x, y: (x - mean) * (y - mean)))
        serial = (together / F.greatest(variance, F.lit(1e-9)) + 1 / n) * F.sqrt(n)

        return F.least(F.lit(1.0), 3 * F.least(_tail(uniform), 2 * _tail(F.abs(runs - expected) / spread), 2 * _tail(F.abs(serial))))

    return F.when(kind.isNotNull(), F.element_at(F.transform(F.array(facts), judge), 1))


def _band(length: Column) -> Column:
    """Lengths are tested together with others up to half as long again."""
    return F.floor(F.log(length / 20) / math.log(1.5)).cast("int")


def _cleared(tested: DataFrame, rate: float) -> dict[int, float]:
    """For each band of lengths, the p-value up to which tokens are cleared as not random.

    ``tested`` has a row ``band, p`` per token. P-values are counted in steps, so
    the result has at most a few hundred rows however many tokens there are.
    """
    step = F.ceil(F.log("p") / P_STEP)
    counts = tested.groupBy("band", step.alias("step")).count()
    upwards = Window.partitionBy("band").orderBy("step")
    ranked = counts.select(
        "band",
        F.exp(F.col("step") * P_STEP).alias("p"),
        F.sum("count").over(upwards).alias("rank"),
        F.sum("count").over(Window.partitionBy("band")).alias("tests"),
    )
    passed = ranked.filter(F.col("p") <= rate * F.col("rank") / F.col("tests"))
    return {row["band"]: row["p"] for row in passed.groupBy("band").agg(F.max("p").alias("p")).collect()}


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rate: float = 0.05) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, base, random``.

    Both are arrays of ``start, rank, end, kind``, sorted, where positions count
    characters and ends are exclusive. ``base`` holds the matches of the
    patterns: kind ``assign`` with a value of at least six characters,
    ``access`` and ``hex``. ``random`` holds further tokens that pass as random
    at the false-discovery ``rate``. Null and empty texts have neither; repeated
    rows each give a row; other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))

    def spans(found: Column, rank: int, kind: str) -> Column:
        return F.transform(
            found, lambda m: F.struct(m["start"].alias("start"), F.lit(rank).alias("rank"), m["end"].alias("end"), F.lit(kind).alias("kind"))
        )

    assigned = F.filter(matches(text, ASSIGN), lambda m: F.length(F.regexp_extract(m["value"], ASSIGN, 2)) >= 6)
    base = F.concat(spans(assigned, 0, "assign"), spans(matches(text, ACCESS), 1, "access"), spans(matches(text, HEX), 2, "hex"))
    tokens = F.transform(
        matches(text, TOKEN),
        lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"), _band(m["end"] - m["start"]).alias("band"), randomness(m["value"]).alias("p")),
    )
    scanned = stage(
        docs.select(
            F.col(id_col).alias("doc_id"),
            F.array_sort(base).alias("base"),
            F.filter(tokens, lambda t: t["p"].isNotNull()).alias("tokens"),
        ),
        "secrets",
    )
    cleared = _cleared(scanned.select(F.inline("tokens")), rate)
    limits = F.create_map(*(F.lit(x) for pair in cleared.items() for x in pair)) if cleared else F.create_map().cast("map<int,double>")
    kept = F.filter("tokens", lambda t: t["p"] > F.coalesce(limits[t["band"]], F.lit(0.0)))
    return scanned.select("doc_id", "base", F.array_sort(spans(kept, 3, "random")).alias("random"))


def summary(found: DataFrame) -> DataFrame:
    """Counts per kind, the digest of the pattern matches and all spans as text."""
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
        listed(F.array_sort(F.concat("base", "random"))).alias("spans"),
    )
