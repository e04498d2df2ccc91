"""Finding and masking secrets, with a trigram index that spares most texts most patterns.

From each pattern follows which three-letter sequences a match must contain. An index of those
trigrams, and no others, lists the documents that hold each; intersecting its lists leaves the
documents worth matching. A pattern without such trigrams is matched against every text.
"""

from __future__ import annotations

import re._constants as parts
import re._parser as parser
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """A kind of secret: what it looks like, and how long the group that is secret must be."""

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 0


# Patterns that Java's and Python's regular expressions read alike.
RULES = [
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("git_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
]
BASE_KINDS = ("assign", "access", "hex")
# A class of at most this many characters is spelled out into one alternative each.
SPELLED_CLASS = 6


def needed_trigrams(pattern: str) -> list[frozenset[str]] | None:
    """Sets of lower-case trigrams of which every match holds one whole set; None if it need hold none."""
    def extend(states: set, items) -> set:
        # A state is the trigrams so far and the last letters that what follows may continue.
        for kind, value in items:
            if kind is parts.LITERAL:
                states = {grown(s, chr(value).lower()) for s in states}
            elif kind is parts.IN and len(value) <= SPELLED_CLASS and all(k is parts.LITERAL for k, _ in value):
                states = {grown(s, chr(c).lower()) for s, (_, c) in product(states, value)}
            elif kind is parts.SUBPATTERN:
                states = extend(states, value[3])
            elif kind is parts.BRANCH:
                states = {s for branch in value[1] for s in extend(states, branch)}
            elif kind in (parts.MAX_REPEAT, parts.MIN_REPEAT) and value[0]:
                states = {(held, "") for held, _ in extend(states, value[2])}
            else:
                states = {(held, "") for held, _ in states}
        return states

    def grown(state: tuple[frozenset[str], str], letter: str) -> tuple[frozenset[str], str]:
        held, tail = state
        run = tail + letter
        return (held | {run[-3:]} if len(run) >= 3 else held), run[-2:]

    sets = {held for held, _ in extend({(frozenset(), "")}, parser.parse(pattern))}
    least = [s for s in sets if not any(other < s for other in sets)]
    return None if frozenset() in sets else sorted(least, key=sorted)


def trigram_postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """One row for each of the trigrams and document (``doc_id`` and ``text_hash``) that holds it."""
    lowered = docs.select("doc_id", "text_hash", F.lower("text").alias("text"))
    held = F.filter(F.array(*map(F.lit, trigrams)), lambda t: F.contains(F.col("text"), t))
    return lowered.select("doc_id", "text_hash", F.explode(held).alias("trigram"))


def candidates(postings: DataFrame, queries: dict[str, list[frozenset[str]]]) -> DataFrame:
    """Documents that hold all trigrams of a set of some query, with the names of those queries."""
    def holds(sets: list[frozenset[str]]) -> Column:
        found = F.lit(False)
        for trigrams in sets:
            found = found | (F.size(F.array_except(F.array(*map(F.lit, sorted(trigrams))), F.col("held"))) == 0)
        return found

    held = postings.groupBy("doc_id", "text_hash").agg(F.collect_set("trigram").alias("held"))
    kinds = F.filter(F.array(*(F.when(holds(sets), F.lit(kind)) for kind, sets in queries.items())),
                     lambda k: k.isNotNull())
    return held.select("doc_id", "text_hash", kinds.alias("kinds")).where(F.size("kinds") > 0)


def spans_of(text: Column, rule: Rule, order: int) -> Column:
    """The rule's matches, leftmost first and without overlap, as ``start``, ``order``, ``kind`` and ``end``."""
    span = "struct<start:int,order:int,kind:string,end:int>"
    matches = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    secrets = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group))
    # What lies between the matches gives their places.
    rows = F.arrays_zip(F.split(text, rule.pattern).alias("before"), matches.alias("match"), secrets.alias("secret"))

    def step(state: Column, row: Column) -> Column:
        start = state["at"] + F.length(row["before"])
        end = start + F.length(row["match"])
        new = F.array(F.struct(start.alias("start"), F.lit(order).alias("order"), F.lit(rule.kind).alias("kind"),
                               end.alias("end")))
        fits = F.length(row["secret"]) >= rule.min_chars
        return F.struct(end.alias("at"), F.when(fits, F.concat(state["spans"], new)).otherwise(state["spans"]).alias("spans"))

    none = F.array().cast(f"array<{span}>")
    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    found = F.aggregate(rows, start, step, lambda state: state["spans"])
    return F.when(F.regexp_like(text, F.lit(rule.pattern)), found).otherwise(none)


def find_secrets(docs: DataFrame, rules: list[Rule] = RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with ``secrets``: an array of spans by start and then by the order of the rules.

    Starts and ends count characters from 0; the end is the first one after. Spans of one kind never
    overlap, those of different kinds may. A null text has none. Repeated rows and ids are searched
    one by one, and other columns pass through, whatever their names.
    """
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), F.col(id_col).alias("doc_id"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.xxhash64(text_col).alias("text_hash"))
    queries = {rule.kind: sets for rule in rules if (sets := needed_trigrams(rule.pattern)) is not None}
    trigrams = sorted({t for sets in queries.values() for s in sets for t in s})
    if queries:
        worth = candidates(trigram_postings(rows, trigrams), queries).withColumnsRenamed(
            {"doc_id": "worth_id", "text_hash": "worth_hash"})
        rows = rows.join(worth, F.col("doc_id").eqNullSafe(F.col("worth_id"))
                         & (F.col("text_hash") == F.col("worth_hash")), "left")
    found = []
    for order, rule in enumerate(rules):
        spans = spans_of(F.col("text"), rule, order)
        found.append(F.when(F.array_contains("kinds", rule.kind), spans) if rule.kind in queries else spans)
    each = F.filter(F.array(*found), lambda spans: spans.isNotNull())
    return rows.select(*(F.col(f"row.`{c}`").alias(c) for c in docs.columns),
                       F.sort_array(F.flatten(each)).alias("secrets"))


def spell_spans(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def mask(text: Column, spans: Column) -> Column:
    """The text with each span, or run of spans that overlap, replaced by its kind in angle brackets."""
    def step(state: Column, span: Column) -> Column:
        before = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        out = F.when(span["start"] >= state["at"], F.concat(state["out"], before, F.lit("<"), span["kind"], F.lit(">")))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.coalesce(out, state["out"]).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    masked = F.aggregate(spans, start, step,
                         lambda state: F.concat(state["out"], F.substring(text, state["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, masked).otherwise(text)
