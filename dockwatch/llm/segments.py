"""Encoding many texts at once by encoding each of their different segments once.

A text is cut before every space that a character other than white space follows, and between a
letter and a punctuation mark. Tokenizers that split on white space, or tie one space to the word
after it, and keep letters apart from marks never join tokens across such a cut, nor across one
around a line break before a letter, so the ids of a text are the ids of its segments in order. A batch repeats most of its segments, and the work that
Python and the tokenizer do is for the different ones only.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain, compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# White space in Unicode's sense, and the separators that some libraries count as such.
WHITE_SPACE = (r"\t-\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}"
               r"\x{3000}")
# A letter and a mark that ends a word. The letters are those no Unicode version treats otherwise.
LATIN = "A-Za-zÀ-ÖØ-öø-ÿ"
WORD_END = f"([{LATIN}])([.,;:!?])"
LINE_START = f"\n([{LATIN}])"
PLAIN_WORD = re.compile(f" ?[{LATIN}]+")
SLICE_BYTES = 4 << 20
KNOWN_SEGMENTS = 1_000_000


def byte_slices(batches: Iterable[pa.RecordBatch], column: str,
                limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches again in slices of about ``limit`` bytes of one column, to bound memory."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        part = np.cumsum(lengths.to_numpy(zero_copy_only=False), dtype=np.int64) // limit
        starts = np.flatnonzero(np.diff(part, prepend=-1))
        for lo, hi in zip(starts, np.append(starts[1:], len(part))):
            yield batch.slice(lo, hi - lo)
            pa.default_memory_pool().release_unused()


def unused_character(texts: pa.Array) -> str:
    """A character that none of the texts contains."""
    return next(c for c in map(chr, chain(range(1, 9), range(0xE000, 0xF8FF), range(0x10000, 0x10FFFF)))
                if not pc.any(pc.match_substring(texts, c)).as_py())


def cut_segments(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Offsets of each text's segments, and all segments as a dictionary array."""
    texts = pc.fill_null(texts.cast(pa.string()), "")
    mark = unused_character(texts)
    marked = pc.replace_substring(texts, " ", mark + " ")
    inner = f"{mark} ([{mark}{WHITE_SPACE}])"  # a space before more white space starts no word
    while pc.any(pc.match_substring_regex(marked, inner)).as_py():
        marked = pc.replace_substring_regex(marked, inner, r" \1")
    marked = pc.replace_substring_regex(marked, WORD_END, r"\1" + mark + r"\2")
    marked = pc.replace_substring_regex(marked, LINE_START, f"{mark}\n{mark}" + r"\1")
    lists = pc.split_pattern(marked, mark)
    return lists.offsets.to_numpy() - lists.offsets[0].as_py(), lists.flatten().dictionary_encode()


def id_lists(encoded: list[list[int]]) -> pa.ListArray:
    ends = np.cumsum(np.fromiter(map(len, encoded), np.int32, len(encoded)), dtype=np.int32)
    flat = np.fromiter(chain.from_iterable(encoded), np.int32, int(ends[-1]) if len(ends) else 0)
    return pa.ListArray.from_arrays(np.concatenate(([0], ends)).astype(np.int32), flat)


def spread_ids(offsets: np.ndarray, ids: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all segments end to end, and where those of each text begin and of the last end."""
    return ids.flatten().to_numpy(), (ids.offsets.to_numpy().astype(np.int64) - ids.offsets[0].as_py())[offsets]


def encode_texts(texts: pa.Array, encode: Callable[[list[str]], list[list[int]]]) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts end to end, and the offsets at which each text begins and the last ends.

    ``encode`` gives the ids of each string of a list. A null text counts as empty.
    """
    offsets, segments = cut_segments(texts)
    return spread_ids(offsets, id_lists(encode(segments.dictionary.to_pylist())).take(segments.indices))


class KnownSegments:
    """Encodes texts as ``encode_texts`` does, and keeps the ids of segments for the texts that follow.

    Up to ``KNOWN_SEGMENTS`` are kept; when there are more, only those of the latest texts stay.
    """

    def __init__(self, encode: Callable[[list[str]], list[list[int]]]):
        self.encode = encode
        self.segments = pa.array([], pa.string())
        self.ids = id_lists([])

    def encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        offsets, segments = cut_segments(texts)
        place = pc.index_in(segments.dictionary, value_set=self.segments)
        unknown = place.is_null()
        new = segments.dictionary.filter(unknown)
        numbers = np.cumsum(unknown.to_numpy(zero_copy_only=False)) - 1 + len(self.segments)
        place = pc.if_else(unknown, pa.array(numbers, pa.int32()), place)
        self.ids = pa.concat_arrays([self.ids, id_lists(self.encode(new.to_pylist()))])
        self.segments = pa.concat_arrays([self.segments, new])
        found = spread_ids(offsets, self.ids.take(place.take(segments.indices)))
        if len(self.segments) > KNOWN_SEGMENTS:
            self.segments, self.ids = segments.dictionary, self.ids.take(place)
        return found


def byte_characters() -> list[str]:
    """The printable character by which byte-level vocabularies write each of the 256 bytes."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(rest)) for b in range(256)]


def tokenizer_encoder(definition: str) -> Callable[[list[str]], list[list[int]]]:
    """An encoder for ``encode_texts`` from a tokenizers library definition (the JSON text).

    A plain word is a single piece for the vocabulary's merges, so it goes straight to them, in the
    form that the normalizer and the splitting leave. All else takes the tokenizer's whole way.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    merges = tokenizer.model
    letters = byte_characters()
    probe = tokenizer.encode("A", add_special_tokens=False).ids
    lower = probe == tokenizer.encode("a", add_special_tokens=False).ids
    spaceless = tokenizer.encode(" A", add_special_tokens=False).ids == probe

    table = {ord(c): "".join(letters[b] for b in (c.lower() if lower else c).encode())
             for c in map(chr, range(256)) if PLAIN_WORD.fullmatch(c)}
    table[ord(" ")] = "" if spaceless else letters[ord(" ")]

    def encode(strings: list[str]) -> list[list[int]]:
        plain = pc.match_substring_regex(pa.array(strings, pa.string()), f"^{PLAIN_WORD.pattern}$").to_pylist()
        words = "\n".join(compress(strings, plain)).translate(table).split("\n")
        spelled = iter([[t.id for t in merges.tokenize(word)] for word in words])
        others = iter(tokenizer.encode_batch_fast([x for x, word in zip(strings, plain) if not word],
                                                  add_special_tokens=False))
        return [next(spelled) if word else next(others).ids for word in plain]

    return encode


@lru_cache(maxsize=1)
def known_segments(definition: str) -> KnownSegments:
    """What this process knows of a tokenizer: tasks that it runs one after the other share it."""
    return KnownSegments(tokenizer_encoder(definition))


def append_id(ids: np.ndarray, ends: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and offsets as of ``encode_texts`` with one more id after each text's own."""
    return np.insert(ids, ends[1:], end_id).astype(np.int32, copy=False), ends + np.arange(len(ends))
