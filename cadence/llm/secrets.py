"""Secrets in texts: known forms, and strings whose characters look random.

Everything here is built-in column functions. Known forms are found by
patterns. Other secrets are found by entropy: a window slides over every
candidate string, a long run of one character class, and the counts of the
window's characters are updated by the one that enters and the one that leaves.
Where the Shannon entropy reaches the class's threshold, the string from the
first to the last such window is a span, unless the allow-list knows the string.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.llm.support import text_or_empty

#: Known forms, in the order in which spans with equal starts are listed.
ASSIGNED = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGNED_VALUE_LENGTH = 8
#: Matches that are collected before they are set aside.
MATCH_BLOCK = 200
ACCESS_KEY = "AKIA[A-Z0-9]{12,}"
HEX_KEY = "[0-9a-f]{32,}"


@dataclass(frozen=True)
class CharacterClass:
    """Candidate strings of one alphabet, and the entropy in bits from which a window counts."""

    kind: str
    pattern: str
    alphabet: str
    window: int
    bits: float


#: Candidates must mix letters and digits; words and numbers alone do not. Strings
#: with letters of one case are runs without punctuation, so that slugs stay out.
CLASSES = (
    CharacterClass(
        "entropy_hex", "(?<![0-9A-Za-z])(?=[A-Fa-f]*[0-9])(?=[0-9]*[A-Fa-f])[0-9A-Fa-f]{20,}(?![0-9A-Za-z])",
        "0123456789abcdef", 20, 3.0,
    ),
    CharacterClass(
        "entropy_base64",
        "(?<![0-9A-Za-z+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9A-Z+/_-]*[a-z])(?=[0-9a-z+/_-]*[A-Z])[0-9A-Za-z+/_-]{20,}",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-", 20, 3.9,
    ),
    CharacterClass(
        "entropy_lower", "(?<![0-9A-Za-z])(?=[a-z]*[0-9])(?=[0-9a-f]*[g-z])[0-9a-z]{20,}(?![0-9A-Za-z])",
        "0123456789abcdefghijklmnopqrstuvwxyz", 20, 3.6,
    ),
    CharacterClass(
        "entropy_upper", "(?<![0-9A-Za-z])(?=[A-Z]*[0-9])(?=[0-9A-F]*[G-Z])[0-9A-Z]{20,}(?![0-9A-Za-z])",
        "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ", 20, 3.5,
    ),
)
#: Strings that look random but aren't secret: identifiers, checksums with their name, examples and paths.
ALLOWED = (
    "(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
    "(?i)example|sample|placeholder|dummy|changeme",
    "(?i)^(sha(1|256|512)|md5)[-_]",
    "^/?([a-z0-9_-]{1,15}/){2,}",
    "(?i)abcdefgh|01234567|qwertyui",
)


def _found(text: Column, pattern: str) -> Column:
    """All matches of a pattern as (start, value), in code points.

    The gaps between the matches are what a split leaves; a running total over
    gaps and matches gives the starts. Matches are collected in blocks, as
    adding one to an array copies the array.
    """
    gaps = F.split(text, pattern, -1)
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    none = F.array().cast("array<struct<start:int,value:string>>")
    zero = F.struct(F.lit(0).alias("at"), none.alias("found"), F.array().cast("array<array<struct<start:int,value:string>>>").alias("blocks"))

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        match = F.struct(start.alias("start"), pair["value"].alias("value"))
        full = F.size(state["found"]) == MATCH_BLOCK
        return F.struct(
            (start + F.length(pair["value"])).alias("at"),
            F.when(full, F.array(match)).otherwise(F.concat(state["found"], F.array(match))).alias("found"),
            F.when(full, F.concat(state["blocks"], F.array(state["found"]))).otherwise(state["blocks"]).alias("blocks"),
        )

    def whole(state: Column) -> Column:
        return F.flatten(F.concat(state["blocks"], F.array(state["found"])))

    pairs = F.arrays_zip(F.slice(gaps, 1, F.size(values)).alias("gap"), values.alias("value"))
    pairs = pairs.cast("array<struct<gap:string,value:string>>")
    return F.when(text.rlike(pattern), F.aggregate(pairs, zero, step, whole)).otherwise(none)


def _spans(kind: str, rank: int, matches: Column) -> Column:
    return F.transform(
        matches,
        lambda m: F.struct(
            m["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"),
            (m["start"] + F.length(m["value"])).alias("end"),
        ),
    )


def random_part(value: Column, cls: CharacterClass) -> Column:
    """The part of ``value`` that its high-entropy windows cover: (first, last), counted from 0, last exclusive.

    ``counts`` holds how often the window has each character of the alphabet.
    With ``total`` as the sum of ``n * log2(n)`` over the counts, the entropy of
    a window of w characters is ``log2(w) - total / w``. Without such a window,
    last is 0.
    """
    text = F.lower(value) if cls.alphabet == cls.alphabet.lower() else value
    codes = F.transform(F.slice(F.split(text, ""), 1, F.length(text)), lambda c: F.instr(F.lit(cls.alphabet), c))
    left = F.slice(F.concat(F.array_repeat(F.lit(0), cls.window), codes), 1, F.length(text))
    steps = F.arrays_zip(codes.alias("enters"), left.alias("leaves")).cast("array<struct<enters:int,leaves:int>>")
    most_total = F.lit(cls.window * (math.log2(cls.window) - cls.bits))

    def n_log_n(n: Column) -> Column:
        return F.when(n > 1, n * F.log2(n)).otherwise(F.lit(0.0))

    def count(state: Column, code: Column) -> Column:
        return F.when(code > 0, F.get(state["counts"], code - 1)).otherwise(0)

    def step(state: Column, char: Column) -> Column:
        enters, leaves = char["enters"], char["leaves"]
        more, less = count(state, enters), count(state, leaves)
        change = (
            F.when(enters == leaves, F.lit(0.0))
            .otherwise(n_log_n(more + 1) - n_log_n(more))
            + F.when((enters == leaves) | (leaves == 0), F.lit(0.0)).otherwise(n_log_n(less - 1) - n_log_n(less))
        )
        at, total = state["at"] + 1, state["total"] + change
        reached = (at >= cls.window) & (total <= most_total + 1e-9)
        counts = F.transform(
            state["counts"],
            lambda n, i: n + F.when(i + 1 == enters, 1).otherwise(0) - F.when(i + 1 == leaves, 1).otherwise(0),
        )
        return F.struct(
            at.alias("at"), total.alias("total"), counts.alias("counts"),
            F.when(reached & (state["last"] == 0), at - cls.window).otherwise(state["first"]).alias("first"),
            F.when(reached, at).otherwise(state["last"]).alias("last"),
        )

    start = F.struct(
        F.lit(0).alias("at"), F.lit(0.0).alias("total"), F.array_repeat(F.lit(0), len(cls.alphabet)).alias("counts"),
        F.lit(0).alias("first"), F.lit(0).alias("last"),
    )
    return F.aggregate(steps, start, step, lambda state: F.struct(state["first"].alias("first"), state["last"].alias("last")))


def _random_spans(candidates: Column, cls: CharacterClass, rank: int) -> Column:
    """Spans of the candidates that aren't allowed and have a window of high entropy."""

    def allowed(value: Column) -> Column:
        return reduce(lambda a, b: a | b, [value.rlike(pattern) for pattern in ALLOWED])

    parts = F.transform(
        F.filter(candidates, lambda m: ~allowed(m["value"])),
        lambda m: F.struct(m["start"].alias("start"), random_part(m["value"], cls).alias("part")),
    )
    return F.transform(
        F.filter(parts, lambda p: p["part"]["last"] > 0),
        lambda p: F.struct(
            (p["start"] + p["part"]["first"]).alias("start"), F.lit(rank).alias("rank"), F.lit(cls.kind).alias("kind"),
            (p["start"] + p["part"]["last"]).alias("end"),
        ),
    )


def _listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, by start and then in the order of the kinds."""
    return F.array_join(
        F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def scan_secrets(documents: DataFrame) -> DataFrame:
    """Find secrets in every whole text.

    Returns doc_id; n_assign, n_access and n_hex, the numbers of assigned
    values, access keys and long hexadecimal keys; base_sha256, a digest of the
    spans of those three; and spans, which adds the strings of high entropy
    that none of them covers. Places are code points, the end exclusive. One
    row per input row. A null text has no secrets.
    """
    text = text_or_empty()
    found = documents.select(
        "doc_id",
        F.filter(
            _found(text, ASSIGNED), lambda m: F.length(F.regexp_extract(m["value"], ASSIGNED, 2)) >= ASSIGNED_VALUE_LENGTH
        ).alias("assigned"),
        _found(text, ACCESS_KEY).alias("access"),
        _found(text, HEX_KEY).alias("hex"),
        *[_found(text, cls.pattern).alias(cls.kind) for cls in CLASSES],
    )
    known = F.concat(_spans("assign", 0, F.col("assigned")), _spans("access", 1, F.col("access")), _spans("hex", 2, F.col("hex")))
    more = F.concat(*[_random_spans(F.col(cls.kind), cls, 3 + i) for i, cls in enumerate(CLASSES)])
    spans = found.select(
        "doc_id",
        *[F.size(c).cast("long").alias(n) for c, n in (("assigned", "n_assign"), ("access", "n_access"), ("hex", "n_hex"))],
        known.alias("known"),
        more.alias("more"),
    )
    uncovered = F.filter("more", lambda m: ~F.exists("known", lambda k: (k["start"] <= m["start"]) & (k["end"] >= m["end"])))
    return spans.select(
        "doc_id", "n_assign", "n_access", "n_hex",
        F.sha2(_listed(F.col("known")), 256).alias("base_sha256"),
        _listed(F.concat("known", uncovered)).alias("spans"),
    )
