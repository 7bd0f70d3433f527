"""Tokens of two vocabularies aligned by the bytes they cover.

Both vocabularies cover the same bytes, so a text is an ascending array of
token ends for each, and a place where both have an end closes a group of
tokens.  Most groups hold one token of each.  While they do, the two arrays are
equal at a constant shift between their indices, and slices of doubling length
are compared at that shift to jump over the whole stretch.  At a difference the
side that is behind moves on until the ends meet, which gives the new shift.

Tokens are linked if they share a group.  How many documents hold a pair linked
tells which token of the other vocabulary an id stands for.
"""

from __future__ import annotations

import functools
import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ehrspark.llm.byte_pairs import byte_pairs
from ehrspark.llm.chunks import SPACE_MARK, code_chunks, gathered
from ehrspark.llm.storage import stored
from ehrspark.llm.tokens import ID, REMEMBERED, id_bytes
from ehrspark.llm.words import slices, sums

#: Links of a group beyond which equal ids are counted before they are paired.
LARGE = 4096
#: Bytes of text that are aligned together.
TEXT_BYTES = 2 << 20


class Pieces:
    """A SentencePiece vocabulary; it puts a space before each text."""

    def __init__(self, path: str) -> None:
        from sentencepiece import SentencePieceProcessor

        self._model = SentencePieceProcessor(model_file=path)
        names = [self._model.id_to_piece(i) for i in range(self._model.get_piece_size())]
        if any(re.search(f"[^{SPACE_MARK}]{SPACE_MARK}", n) for n in names):
            raise ValueError(f"{path} has pieces that go on behind a space")
        self.token_bytes = pa.array([
            bytes([int(n[3:-1], 16)]) if self._model.is_byte(i) else n.replace(SPACE_MARK, " ").encode()
            for i, n in enumerate(names)], pa.binary())
        self._ids: dict[str, bytes] = {}

    def chunk_ids(self, chunks: list[str]) -> list[bytes]:
        """The ids of each chunk, which begins with a space; those of earlier chunks are remembered."""
        if len(self._ids) > REMEMBERED:
            self._ids.clear()
        new = [c for c in chunks if c not in self._ids]
        found = self._model.encode([c[1:] for c in new], num_threads=1)
        self._ids.update((c, id_bytes(i)) for c, i in zip(new, found, strict=True))
        return [self._ids[c] for c in chunks]


@functools.lru_cache(maxsize=1)
def pieces(path: str) -> Pieces:
    """A vocabulary, loaded once in each Python process."""
    return Pieces(path)


def common_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The indices in ``a`` and in ``b`` of all values that both hold.

    Both ascend strictly and have the same last value.
    """
    left, right = a.astype("<i4").tobytes(), b.astype("<i4").tobytes()
    ends_a, ends_b = a.tolist(), b.tolist()
    i = j = 0
    size_a, size_b = len(ends_a), len(ends_b)
    begins_a, begins_b, lengths = [], [], []
    while i < size_a:
        start, step = i, 1
        while (i + step <= size_a and j + step <= size_b
               and left[4 * i:4 * (i + step)] == right[4 * j:4 * (j + step)]):
            i += step
            j += step
            step *= 2
        while step > 1:  # the stretch ends within ``step`` tokens
            step //= 2
            if (i + step <= size_a and j + step <= size_b
                    and left[4 * i:4 * (i + step)] == right[4 * j:4 * (j + step)]):
                i += step
                j += step
        if i > start:
            begins_a.append(start)
            begins_b.append(j - i + start)
            lengths.append(i - start)
        if i == size_a:
            break
        end_a, end_b = ends_a[i], ends_b[j]
        while end_a != end_b:
            if end_a < end_b:
                i += 1
                end_a = ends_a[i]
            else:
                j += 1
                end_b = ends_b[j]
        begins_a.append(i)
        begins_b.append(j)
        lengths.append(1)
        i += 1
        j += 1
    lengths = np.array(lengths, np.int64)
    within = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    return tuple(np.repeat(np.array(begins, np.int64), lengths) + within for begins in (begins_a, begins_b))


class Aligned(NamedTuple):
    """Tokens of many texts one after another, and the groups they form.

    ``ends_a`` and ``ends_b`` count the tokens up to the end of each group; the
    offsets give every text's tokens and groups.
    """

    a: np.ndarray
    b: np.ndarray
    ends_a: np.ndarray
    ends_b: np.ndarray
    offsets_a: np.ndarray
    offsets_b: np.ndarray
    offsets: np.ndarray


def align(texts: pa.Array, path_a: str, path_b: str) -> Aligned:
    """``texts``, each behind a space, in both vocabularies.

    Null and empty texts have no tokens, nor has a text that either vocabulary
    does not give back as it was.
    """
    chunks = code_chunks(texts, lead=" ")
    whole = np.frombuffer("".join(chunks.vocabulary).encode(), np.uint8)
    size = np.array([len(c.encode()) for c in chunks.vocabulary], np.int64)
    exact = np.ones(len(size), bool)
    coded = []
    for model in (byte_pairs(path_a, plain=True), pieces(path_b)):
        found = model.chunk_ids(chunks.vocabulary)
        ids, flat = pa.array(found, pa.binary()), np.frombuffer(b"".join(found), ID)
        lengths = pc.binary_length(ids).to_numpy(zero_copy_only=False).astype(np.int64) // ID.itemsize
        back, ends = gathered(model.token_bytes, flat)
        given = np.diff(ends[np.concatenate([[0], np.cumsum(lengths)])])
        same = given == size
        differs = back[np.repeat(same, given)] != whole[np.repeat(same, size)]
        exact &= same & (sums(differs, np.concatenate([[0], np.cumsum(size * same)])) == 0)
        coded.append((ids, lengths, np.diff(ends)))

    # Both vocabularies have an end behind each chunk, so the groups of a text are those of its chunks.
    groups = common_ends(*(np.cumsum(width[np.repeat(exact, lengths)]) for _, lengths, width in coded))
    spans = [np.diff(g, prepend=-1) for g in groups]
    closed = np.concatenate([[0], np.searchsorted(groups[0], np.cumsum(coded[0][1] * exact))])
    held = np.diff(closed)

    text = np.repeat(np.arange(len(texts)), np.diff(chunks.offsets))
    dropped = sums(~exact[chunks.codes], chunks.offsets) > 0
    dropped |= pc.equal(pc.fill_null(pc.binary_length(texts), 0), 0).to_numpy(zero_copy_only=False)
    codes, text = chunks.codes[~dropped[text]], text[~dropped[text]]

    def offsets(counts: np.ndarray) -> np.ndarray:
        return np.concatenate([[0], np.cumsum(np.bincount(text, counts[codes], len(texts)))]).astype(np.int64)

    count = held[codes]
    place = np.arange(count.sum()) + np.repeat(closed[codes] - (np.cumsum(count) - count), count)
    return Aligned(*(gathered(ids, codes)[0].view(ID) for ids, *_ in coded), *(np.cumsum(s[place]) for s in spans),
                   *(offsets(lengths) for _, lengths, *_ in coded), offsets(held))


def align_documents(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """Every row's ``doc_id`` and ``groups``, each with the ids ``a`` and ``b`` that cover the same bytes.

    ``path_a`` is the file of a byte-level vocabulary, ``path_b`` that of a
    SentencePiece model.  Texts stand behind a space.  Null and empty texts,
    and those that a vocabulary does not give back as they were, have no groups.
    Other columns are ignored.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, limit=TEXT_BYTES):
            found = align(part.column("text"), path_a, path_b)
            lists = [pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()),
                                              pa.array(ids.astype(np.int32)))
                     for ids, ends in ((found.a, found.ends_a), (found.b, found.ends_b))]
            groups = pa.ListArray.from_arrays(pa.array(found.offsets, pa.int32()),
                                              pa.StructArray.from_arrays(lists, ["a", "b"]))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), groups], ["doc_id", "groups"])

    return _texts(docs).mapInArrow(rows, "doc_id long, groups array<struct<a: array<int>, b: array<int>>>")


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


def linked_pairs(found: Aligned, size_b: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (text, pair) in ascending order and their number of links; a pair is ``a * size_b + b``."""
    count_a, count_b = np.diff(found.ends_a, prepend=0), np.diff(found.ends_b, prepend=0)
    text = np.repeat(np.arange(len(found.offsets) - 1), np.diff(found.offsets))
    begin_a, begin_b, links = found.ends_a - count_a, found.ends_b - count_b, count_a * count_b
    small = np.flatnonzero(links <= LARGE)
    group = np.repeat(small, links[small])
    place = np.arange(len(group)) - np.repeat(np.cumsum(links[small]) - links[small], links[small])
    at_a, at_b = begin_a[group] + place // count_b[group], begin_b[group] + place % count_b[group]
    span = (int(found.a.max(initial=0)) + 1) * size_b
    keys = np.sort(text[group] * span + found.a[at_a].astype(np.int64) * size_b + found.b[at_b])
    heads = np.flatnonzero(np.diff(keys, prepend=-1))
    keys, weights = keys[heads], np.diff(heads, append=len(keys))
    for g in np.flatnonzero(links > LARGE).tolist():
        (ids_a, n_a), (ids_b, n_b) = (np.unique(x[e - n:e], return_counts=True) for x, e, n in (
            (found.a, found.ends_a[g], count_a[g]), (found.b, found.ends_b[g], count_b[g])))
        more = (text[g] * span + ids_a.astype(np.int64)[:, None] * size_b + ids_b).ravel()
        every, where = np.unique(np.concatenate([keys, more]), return_inverse=True)
        weights = np.bincount(where, np.concatenate([weights, np.outer(n_a, n_b).ravel()])).astype(np.int64)
        keys = every
    return keys // span, keys % span, weights


@functools.lru_cache(maxsize=1)
def _decimals(size: int) -> pa.Array:
    """Every id followed by each of the marks, in turn, and by nothing."""
    return pa.array([f"{i}{mark}".encode() for i in range(size) for mark in (",", "|", ";", "")], pa.binary())


def written(found: Aligned, size: int) -> list[bytes]:
    """The groups of each text as ``a1,a2|b1;a3|b2``, ids below ``size``."""
    marks_a, marks_b = np.zeros(len(found.a), np.int64), np.zeros(len(found.b), np.int64)
    marks_a[found.ends_a - 1], marks_b[found.ends_b - 1] = 1, 2
    filled = np.diff(found.offsets_b) > 0
    marks_b[found.offsets_b[1:][filled] - 1] = 3
    before_b = np.repeat(np.concatenate([[0], found.ends_b[:-1]]), np.diff(found.ends_a, prepend=0)) if len(found.a) else 0
    place_a = np.arange(len(found.a)) + before_b
    codes = np.empty(len(found.a) + len(found.b), np.int64)
    is_b = np.ones(len(codes), bool)
    is_b[place_a] = False
    codes[place_a] = found.a.astype(np.int64) * 4 + marks_a
    codes[is_b] = found.b.astype(np.int64) * 4 + marks_b
    data, ends = gathered(_decimals(size), codes)
    data, cuts = data.tobytes(), ends[found.offsets_a + found.offsets_b].tolist()
    return [data[x:y] for x, y in zip(cuts[:-1], cuts[1:], strict=True)]


def link_statistics(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """How well every document's links agree with those of the whole corpus.

    An id pair's count is the number of documents that hold it linked.  Returns
    for every row of ``docs`` its ``doc_id``, numbers of tokens (``n_a``,
    ``n_b``), groups (``n_groups``) and links (``n_links``), the links whose pair
    has the highest count of its ``a`` id, ties included (``n_best``), the sum of
    the links' counts (``count_sum``) and ``groups_sha256``, the digest of the
    written groups.  A document without tokens has zeros and an empty digest.

    Documents stay together in slices of a few megabytes.  A slice asks for the
    counts of its own distinct pairs, so no pair is sent once for each document.
    """
    per_doc = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs int"

    def summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size_b = len(pieces(path_b).token_bytes)
        size = max(size_b, len(byte_pairs(path_a, plain=True).token_bytes))
        for part in slices(batches, limit=TEXT_BYTES):
            found = align(part.column("text"), path_a, path_b)
            text, pair, links = linked_pairs(found, size_b)
            distinct, at = np.unique(pair, return_inverse=True)
            n_a, held = np.diff(found.offsets_a), np.bincount(text, minlength=part.num_rows)
            columns = [
                part.column("doc_id"), n_a, np.diff(found.offsets_b), np.diff(found.offsets),
                np.bincount(text, links, part.num_rows).astype(np.int64),
                [hashlib.sha256(g).hexdigest() if g else "" for g in written(found, size)], held.astype(np.int32)]
            of_docs = pa.StructArray.from_arrays(
                [pa.array(c) for c in columns], [c.split()[0] for c in per_doc.split(", ")])
            yield pa.RecordBatch.from_arrays([
                pa.ListArray.from_arrays(pa.array([0, part.num_rows], pa.int32()), of_docs),
                *(pa.ListArray.from_arrays(pa.array([0, len(distinct)], pa.int32()), pa.array(x))
                  for x in (distinct, np.bincount(at, minlength=len(distinct)))),
                pa.array([at.astype("<i4").tobytes()], pa.binary()),
                pa.array([links.astype("<i8").tobytes()], pa.binary())], ["docs", "pairs", "holders", "places", "links"])

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                of_docs = batch.column("docs")[row].values
                asked = batch.column("counts")[row].values
                places = np.frombuffer(batch.column("places")[row].as_py(), "<i4")
                links = np.frombuffer(batch.column("links")[row].as_py(), "<i8")
                held = of_docs.field("pairs").to_numpy()
                cuts = np.concatenate([[0], np.cumsum(held)])
                if len(places):
                    counts = asked.field("held").to_numpy()[places]
                    best = asked.field("best").to_numpy(zero_copy_only=False)[places]
                else:
                    counts = best = np.zeros(0, np.int64)
                yield pa.RecordBatch.from_arrays(
                    [*(of_docs.field(i) for i in range(6)), pa.array(sums(best * links, cuts)),
                     pa.array(sums(counts * links, cuts))],
                    ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_best", "count_sum"])

    summed = _texts(docs).mapInArrow(
        summaries, f"docs array<struct<{per_doc}>>, pairs array<long>, holders array<long>,"
                   " places binary, links binary")
    parts = stored(summed.withColumn("slice", F.monotonically_increasing_id()), "alignments")
    size_b = len(pieces(path_b).token_bytes)
    held = (parts.select(F.explode(F.arrays_zip("pairs", "holders")).alias("p")).select("p.*")
            .groupBy(F.col("pairs").alias("pair")).agg(F.sum("holders").alias("held")))
    most = F.max("held").over(Window.partitionBy(F.expr(f"pair div {size_b}")))
    counts = held.withColumn("best", F.col("held") == most)
    asked = (parts.select("slice", F.explode("pairs").alias("pair")).join(counts, "pair").groupBy("slice")
             .agg(F.sort_array(F.collect_list(F.struct("pair", "held", "best"))).alias("counts")))
    return (parts.select("slice", "docs", "places", "links").join(asked, "slice", "left")
            .select("docs", "places", "links", F.coalesce("counts", F.expr(
                "cast(array() as array<struct<pair: bigint, held: bigint, best: boolean>>)")).alias("counts"))
            .mapInArrow(scored, "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string,"
                                " n_best long, count_sum long"))
