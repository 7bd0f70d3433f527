"""Texts cut at spaces between words, so that a recurring chunk is encoded once.

A space between two characters that are not white space always begins a new
piece for the vocabularies used here: none of their tokens holds white space
behind another character.  A text's ids are therefore those of its chunks.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: SentencePiece writes a space as this character, so it counts as white space too.
SPACE_MARK = "▁"


class Chunks(NamedTuple):
    """``codes[offsets[i]:offsets[i + 1]]`` are text i's chunks, each an index into ``vocabulary``."""

    offsets: np.ndarray
    codes: np.ndarray
    vocabulary: list[str]


def _solid(characters: pa.Array) -> np.ndarray:
    """Which of ``characters`` are there and no white space."""
    coded = characters.dictionary_encode()
    kinds = [bool(c) and not c.isspace() and c != SPACE_MARK for c in coded.dictionary.to_pylist()]
    return np.array(kinds, bool)[coded.indices.to_numpy()]


def code_chunks(texts: pa.Array, lead: str = "") -> Chunks:
    """The chunks of every text, with the space they begin with; ``lead`` goes before each text.

    The chunks of a text joined together are ``lead`` and the text.  White
    space other than single spaces stays inside a chunk.
    """
    lists = pc.split_pattern(pc.fill_null(texts, ""), " ")
    offsets = lists.offsets.to_numpy().astype(np.int64)
    offsets -= offsets[0]
    coded = lists.flatten().dictionary_encode()
    parts, codes = coded.dictionary.to_numpy(zero_copy_only=False).tolist(), coded.indices.to_numpy().astype(np.int64)
    opens, closes = (_solid(pc.utf8_slice_codeunits(coded.dictionary, *side)) for side in ((0, 1), (-1, None)))
    first = np.zeros(len(codes), bool)
    first[offsets[:-1]] = True
    heads = first.copy()
    heads[1:] |= closes[codes[:-1]] & opens[codes[1:]]
    starts = np.flatnonzero(heads)
    lengths = np.diff(starts, append=len(codes))

    single = lengths == 1
    keys = 2 * codes[starts] + first[starts]
    used = np.flatnonzero(np.bincount(keys[single], minlength=1))
    vocabulary = [(lead if k & 1 else " ") + parts[k >> 1] for k in used.tolist()]
    found = np.zeros(2 * len(parts) + 1, np.int64)
    found[used] = np.arange(len(used))
    found = found[keys]
    longer: dict[str, int] = {}
    for at in np.flatnonzero(~single).tolist():
        start = starts[at]
        chunk = (lead if first[start] else " ") + " ".join([parts[c] for c in codes[start:start + lengths[at]]])
        found[at] = longer.setdefault(chunk, len(vocabulary) + len(longer))
    return Chunks(np.searchsorted(starts, offsets), found, [*vocabulary, *longer])


def gathered(items: pa.Array, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of ``items[c]`` for every code ``c``, one after another, and the offsets of the codes in them."""
    taken = items.take(pa.array(codes))
    _, offsets, data = taken.buffers()
    offsets = np.frombuffer(offsets, np.int32)[:len(taken) + 1].astype(np.int64) if len(taken) else np.zeros(1, np.int64)
    return np.frombuffer(data or b"", np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]
