"""Words of many texts at once, as integer codes over a small vocabulary.

A word is a run of characters other than the six ASCII white-space characters.
Tasks cut their Arrow batches into slices of a few megabytes, code the words
of a slice once and then work on whole arrays.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20


class Words(NamedTuple):
    """``codes[offsets[i]:offsets[i + 1]]`` are text i's words, each an index into ``vocabulary``."""

    offsets: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array

    @property
    def text_of(self) -> np.ndarray:
        """The index of the text that each word is in."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices of about ``limit`` bytes of ``column``.

    A longer text is a slice of its own.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        groups = np.cumsum(sizes, dtype=np.int64) // limit
        starts = np.flatnonzero(np.diff(groups, prepend=-1))
        for start, end in zip(starts, [*starts[1:], batch.num_rows], strict=True):
            yield batch.slice(start, end - start)


def code_words(texts: pa.Array) -> Words:
    """The words of every text; a null text has none."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    offsets = lists.offsets.to_numpy().astype(np.int64)
    coded = lists.flatten().dictionary_encode()
    codes, vocabulary = coded.indices.to_numpy(), coded.dictionary
    offsets = offsets - offsets[0]
    blank = pc.index(vocabulary, "").as_py() if len(vocabulary) else -1
    if blank >= 0:  # white space at either end of a text leaves an empty word there
        kept = codes != blank
        offsets = np.concatenate([[0], np.cumsum(kept)])[offsets]
        codes = codes[kept]
    return Words(offsets, codes, vocabulary)


def mixed(values: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit values, one for each distinct integer (the finaliser of splitmix64)."""
    z = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return z ^ (z >> np.uint64(31))


def window_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """A polynomial hash of every ``length`` consecutive 64-bit values, by doubling."""
    n = len(values) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    base = 0x9E3779B97F4A7C15
    power, span = values.astype(np.uint64), 1  # power[i] covers span values from i on
    result, done = np.zeros(n, np.uint64), 0
    remaining = length
    while remaining:
        if remaining & 1:
            result = result * np.uint64(pow(base, span, 1 << 64)) + power[done:done + n]
            done += span
        remaining >>= 1
        if remaining:
            power = power[:-span] * np.uint64(pow(base, span, 1 << 64)) + power[span:]
            span *= 2
    return result


def whole_windows(words: Words, length: int) -> np.ndarray:
    """For every word that could start a window: does the window end in the same text?"""
    text = words.text_of
    n = max(len(text) - length + 1, 0)
    return text[:n] == text[len(text) - n:]


def covered(starts: np.ndarray, length: int, total: int) -> np.ndarray:
    """Which of ``total`` words lie in a window of ``length`` that begins where ``starts`` is true."""
    steps = np.zeros(total + 1, np.int32)
    steps[:len(starts)] += starts
    steps[length:length + len(starts)] -= starts
    return np.cumsum(steps[:-1]) > 0


def sums(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of ``flags`` between each two neighbouring offsets."""
    return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[offsets])


def spread(items: list[bytes], kind: np.dtype, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The values of ``items[c]`` for every code ``c``, one after another, and how many each code gives."""
    pool = np.frombuffer(b"".join(items), kind)
    lengths = np.fromiter(map(len, items), np.int64, len(items)) // np.dtype(kind).itemsize
    begins = np.cumsum(lengths) - lengths
    counts = lengths[codes]
    total = np.cumsum(counts)
    places = np.arange(total[-1] if len(total) else 0) + np.repeat(begins[codes] - (total - counts), counts)
    return pool[places], counts
