"""Document quality: text statistics, fixed limits, and a decision list learned from labelled documents.

A decision list is read from the top: the first rule whose conditions all hold rejects the document,
and one that no rule meets is kept. Rules are learned one after the other, each on the documents that
those before it leave. A rule grows by the condition that gains most, then sheds conditions that
don't help on documents held back for that. The list becomes one Spark expression.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockwatch.llm.anchors import let, words_of

REPEAT_WORDS = 8
MIN_WORDS = 20
MAX_REPEAT_SHARE = 30  # percent of the words
# Labelled documents that rules are learned from at most.
LEARN_DOCS = 20_000
CUTS = 32
MAX_RULES = 8
MAX_CONDITIONS = 4
# A rule is kept if on documents held back it rejects this share of bad ones at least, and this many.
MIN_PRECISION = 0.97
MIN_REJECTED = 3


class Condition(NamedTuple):
    feature: str
    above: bool
    cut: float

    def column(self) -> Column:
        value = F.col(self.feature)
        return value > self.cut if self.above else value <= self.cut


def repeated_words(words: Column) -> Column:
    """Words in runs of eight that the text holds twice or more, the first of such runs included."""
    def covered(runs: Column) -> Column:
        def starts(ordered: Column) -> Column:
            again = F.filter(ordered, lambda run, i: (run["hash"] == F.get(ordered, i - 1)["hash"])
                             | (run["hash"] == F.get(ordered, i + 1)["hash"]))
            return F.sort_array(F.transform(again, lambda run: run["at"]))

        ordered = F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        # Each run adds its words up to the start of the next.
        added = let(let(ordered, starts), lambda at: F.transform(
            at, lambda a, i: F.least(F.coalesce(F.get(at, i + 1) - a, F.lit(REPEAT_WORDS)), F.lit(REPEAT_WORDS))))
        total = F.aggregate(added, F.lit(0), lambda n, a: n + a)
        return F.when(F.size(F.array_distinct(runs)) < F.size(runs), total).otherwise(0)

    def runs(hashes: Column) -> Column:
        last = F.size(hashes) - REPEAT_WORDS
        return F.when(last >= 1, let(F.transform(F.sequence(F.lit(1), last + 1), lambda i: F.xxhash64(
            F.slice(hashes, i, REPEAT_WORDS))), covered)).otherwise(0)

    return let(F.transform(words, lambda w: F.xxhash64(w)), runs)


def with_statistics(rows: DataFrame) -> DataFrame:
    """``rows`` (with ``text``) and their counts and shares. A null text has no words.

    Lines count as repeated if they hold a word and equal an earlier line.
    """
    def left(pattern: str) -> Column:
        return F.length(F.regexp_replace("text", pattern, ""))

    lines = F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(" \t\n\v\f\r")) != "")
    counted = (rows.withColumn("text", F.coalesce("text", F.lit(""))).withColumn("words", words_of(F.col("text")))
               .withColumn("lines", lines))
    counted = counted.select(
        "*", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        left(r"[^#*$%&|<>]+").cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
        F.size(F.array_distinct("words")).alias("n_distinct"), left(r"[^A-Z]+").alias("n_capitals"),
        left(r"[\p{L}\p{N}\s]+").alias("n_marks"))
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return counted.drop("words", "lines").select(
        "*", (F.col("n_symbols") / chars).alias("symbol_share"), (F.col("n_marks") / chars).alias("mark_share"),
        (F.col("n_capitals") / chars).alias("capital_share"), (F.col("word_chars") / words).alias("word_length"),
        (F.col("n_repeat_words") / words).alias("repeat_share"), (F.col("n_distinct") / words).alias("distinct_share"))


FEATURES = ["symbol_share", "mark_share", "capital_share", "word_length", "repeat_share", "distinct_share"]


def base_failed() -> Column:
    """Whether a document is too short or repeats itself too much, by its statistics."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_SHARE * F.col("n_words"))


def labelled_statistics(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Statistics of labelled documents, with ``bad``, ``held_back`` and ``base_failed``.

    ``labels`` has ``doc_id`` and ``quality`` (0: bad, 1: good). At most ``LEARN_DOCS`` of them are
    used, those with the smallest hash of the id, so the choice is the same each time.
    """
    sample = (labels.where("doc_id is not null and quality is not null")
              .groupBy("doc_id").agg((F.min("quality") == 0).alias("bad"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(LEARN_DOCS))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    # A filter on statistics here would move before the join, and measure every document.
    measured = with_statistics(rows.join(F.broadcast(sample), "doc_id"))
    return measured.select("bad", (F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0).alias("held_back"),
                           base_failed().alias("base_failed"), *FEATURES)


def learn_rules(rows: DataFrame) -> list[list[Condition]]:
    """A decision list that rejects bad documents, from rows of ``labelled_statistics``.

    It is learned from documents that pass the fixed limits. ``rows`` is read several times, so it
    should be a stored table. Each step of growing a rule is
    one count of good and bad documents between the cuts of all features. Without labelled
    documents the list is empty.
    """
    rows = rows.where(~F.col("base_failed"))
    steps = F.array(*(F.lit(i / CUTS) for i in range(1, CUTS)))
    found = rows.select(*(F.percentile_approx(f, steps, 10_000).alias(f) for f in FEATURES)).first()
    cuts = {f: sorted(set(found[f] or [])) for f in FEATURES}
    # By each feature: how many of its cuts lie below the value.
    places = F.array(*(F.struct(F.lit(f).alias("feature"), F.size(F.filter(
        F.array(*map(F.lit, cuts[f])).cast("array<double>"), lambda c: c < F.col(f))).alias("place")) for f in FEATURES))
    rules: list[list[Condition]] = []
    while len(rules) < MAX_RULES:
        left = rows.where(~rejects(rules))
        rule = centre_cuts(rows, grow_rule(left.where(~F.col("held_back")), cuts, places))
        rule = prune_rule(left.where("held_back"), rule) if rule else []
        if not rule:
            break
        rules.append(rule)
    return rules


def grow_rule(rows: DataFrame, cuts: dict[str, list[float]], places: Column) -> list[Condition]:
    """Conditions added one by one, each the one that gains most information about bad documents."""
    rule: list[Condition] = []
    while len(rule) < MAX_CONDITIONS:
        met = rows.where(meets(rule)).select("bad", F.inline(places))
        counts = {(r["feature"], r["place"], r["bad"]): r["count"]
                  for r in met.groupBy("feature", "place", "bad").count().collect()}
        bad, good = (sum(n for (f, _, b), n in counts.items() if f == FEATURES[0] and b is kind) for kind in (True, False))
        if not bad or not good:
            break
        best, most = None, 0.0
        for feature, values in cuts.items():
            below = [0, 0]
            for place, cut in enumerate(values):
                below = [n + counts.get((feature, place, kind), 0) for n, kind in zip(below, (True, False))]
                for above, (b, g) in ((False, below), (True, (bad - below[0], good - below[1]))):
                    gain = b * (math.log2(b / (b + g)) - math.log2(bad / (bad + good))) if b else 0
                    if gain > most:
                        best, most = Condition(feature, above, float(cut)), gain
        if not best:
            break
        rule.append(best)
    return rule


def centre_cuts(rows: DataFrame, rule: list[Condition]) -> list[Condition]:
    """The rule with each cut moved to the middle between the documents' values on its two sides."""
    if not rule:
        return []
    sides = [value for c in rule for value in (F.max(F.when(F.col(c.feature) <= c.cut, F.col(c.feature))),
                                               F.min(F.when(F.col(c.feature) > c.cut, F.col(c.feature))))]
    found = list(rows.select(*(side.alias(str(n)) for n, side in enumerate(sides))).first())
    return [c._replace(cut=(low + high) / 2) if low is not None and high is not None else c
            for c, low, high in zip(rule, found[::2], found[1::2])]


def prune_rule(rows: DataFrame, rule: list[Condition]) -> list[Condition]:
    """The beginning of the rule that does best on documents held back, or nothing if none does well."""
    starts = [rule[:n] for n in range(1, len(rule) + 1)]
    counts = rows.select(*(F.count_if(meets(s) & (F.col("bad") == kind)).alias(f"{n}_{kind}")
                           for n, s in enumerate(starts) for kind in (True, False))).first()
    good_starts = []
    for n, start in enumerate(starts):
        bad, good = counts[f"{n}_True"], counts[f"{n}_False"]
        if bad >= MIN_REJECTED and bad >= MIN_PRECISION * (bad + good):
            good_starts.append((bad - good, -n, start))
    return max(good_starts)[2] if good_starts else []


def meets(rule: list[Condition]) -> Column:
    held = F.lit(True)
    for condition in rule:
        held = held & condition.column()
    return held


def rejects(rules: list[list[Condition]]) -> Column:
    """The decision list as one expression over the statistics: true if some rule rejects."""
    if not rules:
        return F.lit(False)
    listed = F.when(meets(rules[0]), F.lit(True))
    for rule in rules[1:]:
        listed = listed.when(meets(rule), F.lit(True))
    return listed.otherwise(F.lit(False))


def judge_documents(docs: DataFrame, rules: list[list[Condition]], id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Per document the columns of ``docs`` as ``row``, its statistics, ``base_failed`` and ``kept``.

    A document is kept if it passes the fixed limits and no rule rejects it, so an empty or null
    text is not. Repeated rows and null ids are judged one by one.
    """
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"),
                       F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    judged = with_statistics(rows).withColumn("base_failed", base_failed())
    return judged.withColumn("kept", ~F.col("base_failed") & ~rejects(rules))
