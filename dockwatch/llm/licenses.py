"""Finding licence notices in texts, and what they allow together.

An Aho-Corasick automaton looks for notice phrases and identifier tags in the words of a whole slice of
texts at once. What follows a tag is a licence expression such as ``(MIT OR Apache-2.0) AND BSD-3-Clause``,
which a shunting-yard parser evaluates.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockwatch.llm.segments import byte_slices
from dockwatch.llm.word_scan import join_texts, text_bytes, word_bytes

# Words that stand in a row where a licence is granted, and the licence.
NOTICE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
    "cc by sa": "cc-by-sa",
    "cc0": "cc0",
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "redistribution and use in source and binary forms": "bsd",
    "permission is hereby granted free of charge": "mit",
    "all rights reserved": "proprietary",
}
# Words of the tag before a licence expression.
IDENTIFIER_TAG = "spdx license identifier"
# How free the use of a text is under licences whose names begin so, from 1 (anything goes) to 0.
OPENNESS = {
    "cc0": 1.0, "unlicense": 1.0, "mit": 0.9, "bsd": 0.9, "isc": 0.9, "apache": 0.9, "cc-by-nc": 0.2, "cc-by-nd": 0.2,
    "cc-by-sa": 0.6, "cc-by": 0.9, "mpl": 0.7, "lgpl": 0.6, "gpl": 0.5, "agpl": 0.4, "proprietary": 0.0,
}
UNKNOWN_OPENNESS = 0.1
# An exception lifts some of a licence's conditions: this share of what it lacks in openness.
EXCEPTION_SHARE = 0.5

EXPRESSION_PART = re.compile(r"[ \t]*([()]|[A-Za-z0-9][A-Za-z0-9.+:-]*)")
# The three operators, loosest first: both licences hold, the reader may choose, an exception applies.
BINDING = {"or": 1, "and": 2, "with": 3}
SLICE_BYTES = 4 << 20
NOTICES = "array<struct<word: bigint, phrase: string, licenses: array<string>, openness: double>>"
NOTICE_TYPE = pa.list_(pa.struct([("word", pa.int64()), ("phrase", pa.string()), ("licenses", pa.list_(pa.string())),
                                  ("openness", pa.float64())]))


def openness(name: str) -> float:
    """Openness of a licence by the longest known beginning of its name."""
    known = [k for k in OPENNESS if name.startswith(k)]
    return OPENNESS[max(known, key=len)] if known else UNKNOWN_OPENNESS


def evaluate(text: str, at: int = 0) -> tuple[list[str], float]:
    """The licences that the expression at ``at`` names, in order, and how open their combination is.

    ``OR`` lets the reader choose the more open side, ``AND`` binds to both, ``WITH`` adds an exception.
    Names and operators are read in any case. The expression ends with its line or where it stops making
    sense; operators and brackets left open there are ignored. Without a licence the result is ([], 0.0).
    """
    names: list[str] = []
    values: list[float] = []
    waiting: list[str] = []

    def apply() -> None:
        operator, right, left = waiting.pop(), values.pop(), values.pop()
        values.append(max(left, right) if operator == "or" else min(left, right) if operator == "and"
                      else left + (1 - left) * EXCEPTION_SHARE)

    expects_name, complete = True, 0  # ``complete``: how much of ``waiting`` has all its names
    while part := EXPRESSION_PART.match(text, at):
        token, at = part.group(1).lower(), part.end()
        if expects_name and token == "(":
            waiting.append(token)
        elif expects_name and token not in BINDING and token != ")":
            is_exception = bool(waiting) and waiting[-1] == "with"
            values.append(0.0 if is_exception else openness(token))
            names += [] if is_exception else [token]
            expects_name = False
        elif not expects_name and token == ")" and "(" in waiting:
            while waiting[-1] != "(":
                apply()
            waiting.pop()
        elif not expects_name and token in BINDING:
            while waiting and BINDING.get(waiting[-1], 0) >= BINDING[token]:
                apply()
            complete = len(waiting)
            waiting.append(token)
            expects_name = True
        else:
            break
    if expects_name:
        del waiting[complete:]
    while waiting:
        waiting.pop() if waiting[-1] == "(" else apply()
    return names, values[0] if values else 0.0


def read_notices(texts: list[bytes], automaton: ahocorasick.Automaton) -> tuple[np.ndarray, list[list[dict]]]:
    """How many words each text has, and the notices in it in order."""
    spaced = np.frombuffer(word_bytes(texts), np.uint8)
    blank = spaced == ord(" ")
    starts = np.flatnonzero(blank[:-1] & ~blank[1:]) + 1  # of every word, and of the break after each text
    breaks = np.flatnonzero(spaced[starts] == ord("\n"))
    first = np.concatenate(([0], breaks + 1))
    single = spaced[~np.append(False, blank[:-1] & blank[1:])]  # one space between words
    single_starts = np.flatnonzero((single[:-1] == ord(" ")) & (single[1:] != ord(" "))) + 1

    found: list[list[dict]] = [[] for _ in texts]
    raw = ""
    for end, phrase in automaton.iter(single.tobytes().decode("latin-1")):
        word = int(np.searchsorted(single_starts, end - len(phrase)))
        licenses, value = [NOTICE_PHRASES.get(phrase)], openness(NOTICE_PHRASES.get(phrase, ""))
        if phrase == IDENTIFIER_TAG:
            raw = raw or join_texts(texts).decode("latin-1")
            after = int(starts[word + phrase.count(" ")]) + len(phrase.split()[-1])
            licenses, value = evaluate(raw, after + 1) if raw[after] == ":" else ([], 0.0)
        text = int(np.searchsorted(breaks, word))
        if licenses:
            found[text].append({"word": word - int(first[text]), "phrase": phrase, "licenses": licenses, "openness": value})
    return np.diff(breaks, prepend=-1) - 1, [sorted(f, key=lambda n: n["word"]) for f in found]


def find_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's ``doc_id``, ``n_words`` and ``notices``: the licences granted, where, and how open they are.

    A notice is a phrase of ``NOTICE_PHRASES`` or a tag with the expression after it. Words count from 0.
    A null text has no words. Repeated rows are all kept; other columns are not.
    """
    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = ahocorasick.Automaton()
        for phrase in (*NOTICE_PHRASES, IDENTIFIER_TAG):
            automaton.add_word(f" {phrase} ", phrase)
        automaton.make_automaton()
        for batch in byte_slices(batches, "text", SLICE_BYTES):
            n_words, notices = read_notices(text_bytes(batch.column("text")), automaton)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(notices, NOTICE_TYPE)],
                ["doc_id", "n_words", "notices"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(find, f"doc_id {kind}, n_words bigint, notices {NOTICES}")


def license_names(notices: Column) -> Column:
    """The different licences that notices name, in order of their names."""
    return F.array_sort(F.array_distinct(F.flatten(F.transform(notices, lambda n: n["licenses"]))))


def joint_openness(notices: Column) -> Column:
    """How freely a text may be used when all its notices hold; 0 without any, since nothing is granted."""
    return F.coalesce(F.array_min(F.transform(notices, lambda n: n["openness"])), F.lit(0.0))
