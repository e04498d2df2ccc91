"""Document fingerprints from closed syncmers of words.

Every run of four words is looked at alone: it is an anchor if the smallest hash among its three
inner word pairs belongs to the first or the last. No other text decides that, so an edit changes
only the anchors it touches, and equal passages have equal anchors wherever they stand.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

RUN_WORDS = 4
WHITE_SPACE = " \t\n\v\f\r"


def let(value: Column, body) -> Column:
    """``body`` of a value that is worked out once."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """Words of a text, which end at ASCII white space; none for a null text."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE_SPACE))
    return F.filter(F.split(trimmed, "[ \t-\r]+"), lambda w: w != "")


def anchors(text: Column) -> Column:
    """Anchors of a text in order, as an array of ``at`` (the first word's number) and ``hash``.

    A text of fewer than four words is one anchor as a whole, and a text without words has none.
    """
    def closed(pairs: Column) -> Column:
        runs = F.transform(F.slice(pairs, 1, F.size(pairs) - 2), lambda first, i: F.struct(
            i.alias("at"), F.when(F.get(pairs, i + 1) >= F.least(first, F.get(pairs, i + 2)),
                                  F.xxhash64(first, F.get(pairs, i + 2))).alias("hash")))
        return F.filter(runs, lambda run: run["hash"].isNotNull())

    def of_hashes(hashes: Column) -> Column:
        pairs = F.transform(F.slice(hashes, 1, F.size(hashes) - 1),
                            lambda first, i: F.xxhash64(first, F.get(hashes, i + 1)))
        short = F.array(F.struct(F.lit(0).alias("at"), F.xxhash64(hashes).alias("hash")))
        return (F.when(F.size(hashes) >= RUN_WORDS, let(pairs, closed))
                .when(F.size(hashes) > 0, short).otherwise(F.slice(short, 1, 0)))

    return let(F.transform(words_of(text), lambda w: F.xxhash64(w)), of_hashes)


def anchor_hashes(text: Column) -> Column:
    """The hashes of all anchors of a text, in order."""
    return F.transform(anchors(text), lambda a: a["hash"])


def spell(hashes: Column) -> Column:
    """Anchors as text: eight hexadecimal digits, the hash's last 32 bits, for each."""
    return F.lower(F.array_join(F.transform(
        hashes, lambda h: F.lpad(F.hex(h.bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")), ""))


def told_apart(hashes: Column) -> Column:
    """The hashes in the same order, with another number for each further time that one occurs."""
    def number(ordered: Column) -> Column:
        firsts = F.filter(F.transform(ordered, lambda e, i: F.when(
            (i == 0) | (F.get(ordered, i - 1)["hash"] != e["hash"]), i)), lambda i: i.isNotNull())
        return let(firsts, lambda starts: F.flatten(F.transform(starts, lambda start, g: F.transform(
            F.slice(ordered, start + 1, F.coalesce(F.get(starts, g + 1), F.size(ordered)) - start),
            lambda e, k: F.struct(e["at"], F.when(k == 0, e["hash"]).otherwise(F.xxhash64(e["hash"], k)).alias("hash"))))))

    ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    numbered = F.transform(F.sort_array(let(ordered, number)), lambda e: e["hash"])
    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), hashes).otherwise(numbered)


def longest_in_order(one: Column, other: Column) -> Column:
    """How many values can be kept so that both arrays, which hold the same different values, have one order.

    Values that follow each other in both arrays stay together, so the work grows with the number of
    such passages: the best choice that ends at each place is kept unless a better one ends before.
    """
    def by_value(values: Column) -> Column:
        return F.sort_array(F.transform(values, lambda v, i: F.struct(v.alias("value"), i.alias("at"))))

    def passages(places: Column) -> Column:
        starts = F.filter(F.transform(places, lambda p, i: F.when(
            (i == 0) | (F.get(places, i - 1) + 1 != p), i)), lambda i: i.isNotNull())
        return let(starts, lambda s: F.transform(s, lambda start, g: F.struct(
            F.get(places, start).alias("at"), (F.coalesce(F.get(s, g + 1), F.size(places)) - start).alias("n"))))

    def extend(best: Column, passage: Column) -> Column:
        before = F.filter(best, lambda b: b["at"] < passage["at"])
        return let(before, lambda head: let(
            F.coalesce(F.get(head, F.size(head) - 1)["n"], F.lit(0)) + passage["n"],
            lambda n: F.concat(head, F.array(F.struct(passage["at"].alias("at"), n.alias("n"))),
                               F.filter(best, lambda b: (b["at"] > passage["at"]) & (b["n"] > n)))))

    places = let(by_value(other), lambda there: F.transform(F.sort_array(F.transform(
        by_value(one), lambda e, i: F.struct(e["at"].alias("here"), F.get(there, i)["at"].alias("there")))),
        lambda e: e["there"]))
    none = F.array().cast("array<struct<at:int,n:int>>")
    chosen = F.aggregate(let(places, passages), none, extend, lambda best: F.get(best, F.size(best) - 1)["n"])
    return F.when(one == other, F.size(one)).otherwise(chosen)


def likeness(one: Column, other: Column) -> Column:
    """The share of anchors that two texts have in common and in the same order, from 0 to 1.

    ``one`` and ``other`` are all hashes of each text in order, told apart: an anchor's n-th place in
    one text matches its n-th in the other. Two texts without words are alike.
    """
    same = let(F.struct(F.array_intersect(one, other).alias("one"), F.array_intersect(other, one).alias("other")),
               lambda both: longest_in_order(both["one"], both["other"]))
    total = F.size(one) + F.size(other)
    return F.when(total == 0, 1.0).otherwise(2.0 * same / total)


def with_next(spark: SparkSession, rows: DataFrame, order_col: str, tie_col: str, carry: list[str]) -> DataFrame:
    """``rows`` with ``next_*`` columns: those of the row after it in ascending order, the first after the last.

    Rows are dealt into ranges of the order column, and the first row of a range also visits the
    range before, so each range finds its rows' successors by itself. Nulls come first; ``tie_col``
    orders rows that are otherwise equal.
    """
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = F.col(order_col)
    steps = [i / parts for i in range(1, parts)] or [0.5]
    found = rows.select(F.percentile_approx(order, F.array(*map(F.lit, steps)), 100 * parts).alias("cuts"),
                        F.min(order).alias("least"), F.count_if(order.isNull()).alias("nulls")).first()
    cuts = sorted({c for c in found["cuts"] or [] if c > found["least"]})
    kind = rows.schema[order_col].dataType.simpleString()
    bounds = F.array(*map(F.lit, cuts)).cast(f"array<{kind}>")
    part = F.coalesce(F.size(F.filter(bounds, lambda b: b <= order)), F.lit(0))
    part = F.when(order.isNull(), 0).otherwise(part)
    first = order.isNull() if found["nulls"] else order == F.lit(found["least"])
    places = F.filter(F.array(
        F.struct(part.alias("part"), F.lit(0).alias("visit")),
        F.struct(F.when(F.array_contains(bounds, order), part - 1).alias("part"), F.lit(1).alias("visit")),
        F.struct(F.when(first, F.lit(len(cuts))).alias("part"), F.lit(2).alias("visit"))),
        lambda p: p["part"].isNotNull())
    dealt = rows.select("*", F.inline(places))
    window = Window.partitionBy("part").orderBy("visit", F.asc_nulls_first(order_col), tie_col)
    following = reduce(lambda df, c: df.withColumn(f"next_{c}", F.lead(c).over(window)), carry, dealt)
    return following.where(F.col("visit") == 0).drop("part", "visit")


def edited_pairs(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Fingerprints of documents, of an edited form of each, and how like they are.

    ``docs`` has ``doc_id`` and ``text``. The edited text has its last quarter of characters
    replaced by the first as many of the next document. Null texts count as empty. Rows that repeat
    an id follow each other in the order of their texts' hashes.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.select("*", F.length("text").cast("long").alias("n_chars"), F.xxhash64("text").alias("tie"))
    paired = with_next(spark, rows, "doc_id", "tie", ["text"])
    quarter = F.floor(F.col("n_chars") / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), (F.col("n_chars") - quarter).cast("int")),
                      F.substring("next_text", F.lit(1), quarter))
    # Anchors take as much room as the texts, so they are worked out here and not sent along with them.
    hashed = paired.select("doc_id", "n_chars", "text", "next_text", edited.alias("edited")).select(
        "doc_id", "n_chars", "edited", *(anchor_hashes(F.col(c)).alias(f"{c}_anchors") for c in ("text", "next_text", "edited")))
    hashed = hashed.select("*", *(told_apart(F.col(f"{c}_anchors")).alias(f"{c}_marks") for c in ("text", "next_text", "edited")))
    return hashed.select(
        "doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        spell(F.col("text_anchors")).alias("fingerprint"), spell(F.col("edited_anchors")).alias("edited_fingerprint"),
        likeness(F.col("text_marks"), F.col("edited_marks")).alias("near_edited"),
        likeness(F.col("text_marks"), F.col("next_text_marks")).alias("near_next"))
