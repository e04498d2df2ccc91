"""Plain words of many texts at once, laid out as one string that an Aho-Corasick automaton can run over.

A word is an unbroken run of ASCII letters and digits and of characters beyond ASCII. Only A to Z are
lower-cased. The string holds one character for each UTF-8 byte, so lengths in it are lengths in bytes.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc

# What each byte becomes: letters lower-cased, digits and bytes beyond ASCII as they are, all else a space.
WORD_BYTES = bytes(b | 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
# Stands between texts, so that nothing matches across them.
BREAK = "\n"


def text_bytes(texts: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text; a null is an empty one."""
    return pc.fill_null(texts.cast(pa.binary()), b"").to_pylist()


def join_texts(texts: list[bytes]) -> bytes:
    """The texts in one, each with a space before it and a space and a break after it."""
    return b"".join(part for text in texts for part in (b" ", text, b" \n"))


def word_bytes(texts: list[bytes]) -> bytes:
    """``join_texts`` with nothing but words, spaces and the breaks; every byte keeps its place."""
    return join_texts([text.translate(WORD_BYTES) for text in texts]) + b" "
