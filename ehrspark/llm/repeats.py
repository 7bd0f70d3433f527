"""Passages that repeat across documents, removed wherever they are not the first.

A window of ``WINDOW`` words repeats only if every shorter phrase in it does.
Each window is therefore looked for by one phrase, the one of its ``PHRASE``-word
phrases with the smallest hash, which is the same wherever the window occurs.
Phrases that occur once rule out nearly all windows.  The fragments around the
others are dealt out by phrase; each shard confirms the windows that recur
there, compiles them into an Aho-Corasick automaton and runs it over its
fragments to locate every occurrence.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ehrspark.llm.storage import stored
from ehrspark.llm.words import Words, code_words, covered, slices, sums, whole_windows, window_hashes

WINDOW, PHRASE = 20, 5
#: Beyond so many occurrences of a phrase its windows are dealt out one by one, so that no shard
#: gets all the texts around a very common phrase.
COMMON = 5000
#: Fragments of one automaton, about.
SHARD = 20_000
#: Stands for a missing doc_id, before all others.
NO_ID = -(1 << 63)


class Groups(NamedTuple):
    """Runs of neighbouring windows that share their phrase."""

    keys: np.ndarray
    first: np.ndarray  # the word at which the first window starts
    count: np.ndarray
    windows: np.ndarray  # the hash of every window


def grouped(words: Words) -> Groups:
    """The windows of all texts by phrase; of equal phrases in a window the first one counts."""
    names = words.vocabulary.to_pylist()
    hashes = np.fromiter((xxhash.xxh64_intdigest(w) for w in names), np.uint64, len(names))[words.codes]
    phrases = window_hashes(hashes, PHRASE)
    least, span, wanted = np.arange(len(phrases)), 1, WINDOW - PHRASE + 1
    while span < wanted:
        step = min(span, wanted - span)
        here, there = least[:-step] if len(least) > step else least[:0], least[step:]
        least = np.where(phrases[there] < phrases[here], there, here)
        span += step
    starts = np.flatnonzero(whole_windows(words, WINDOW))
    least = least[starts]
    first = np.flatnonzero(np.diff(least, prepend=-1))
    return Groups(phrases[least[first]].view(np.int64), starts[first], np.diff(first, append=len(starts)),
                  window_hashes(hashes, WINDOW).view(np.int64))


def _each(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """All windows of the groups."""
    ends = np.cumsum(count)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - (ends - count), count)


def _phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's phrases, with the number of times that it has them."""
    for part in slices(batches):
        words = code_words(part.column("text"))
        groups = grouped(words)
        table = pa.table({"id": part.column("id").take(pa.array(words.text_of[groups.first])), "key": groups.keys})
        yield from table.group_by(["id", "key"]).aggregate([([], "count_all")]).select(
            ["id", "key", "count_all"]).rename_columns(["id", "key", "n"]).combine_chunks().to_batches()


def _marked(part: pa.RecordBatch, groups: Groups) -> tuple[np.ndarray, np.ndarray]:
    """Which groups have a phrase that recurs, and which a common one."""
    return tuple(np.isin(groups.keys, pc.unique(part.column(c).flatten()).to_numpy()) for c in ("keys", "common"))


def _fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of every run of windows whose phrase recurs."""
    for part in slices(batches):
        words = code_words(part.column("text"))
        groups = grouped(words)
        recurs, common = _marked(part, groups)
        single = _each(groups.first[common], groups.count[common])
        recurs &= ~common
        keys = np.concatenate([groups.keys[recurs], groups.windows[single]])
        first = np.concatenate([groups.first[recurs], single])
        last = first + np.concatenate([groups.count[recurs], np.ones(len(single), np.int64)]) + WINDOW - 2
        lengths = pc.binary_length(words.vocabulary).to_numpy(zero_copy_only=False)[words.codes] + 1
        ends = np.cumsum(lengths)
        texts = words.vocabulary.take(pa.array(words.codes))
        line = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()), texts), " ")[0]
        line = line.as_py().encode() if len(texts) else b""
        begins, stops = (ends[first] - lengths[first]).tolist(), (ends[last] - 1).tolist()
        text = words.text_of[first]
        yield pa.RecordBatch.from_arrays([
            pa.array(keys), pa.array([line[a:b] for a, b in zip(begins, stops, strict=True)], pa.binary()).cast(pa.string()),
            part.column("id").take(pa.array(text)), part.column("text_hash").take(pa.array(text)),
            pa.array(first - words.offsets[text])], ["key", "fragment", "id", "text_hash", "start"])


def _firsts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every fragment the windows that occur nowhere earlier, as bits.

    Fragments come by phrase and then in document order.
    """

    def located(shard: pa.Table) -> pa.RecordBatch:
        words = code_words(shard.column("fragment").combine_chunks())
        # One character for each word, past the range that UTF-32 can't hold.
        letters = (words.codes + 0x800 * (words.codes >= 0xD800)).astype("<u4").tobytes().decode("utf-32-le")
        texts = [letters[a:b] for a, b in zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist(), strict=True)]
        seen = Counter(t[i:i + WINDOW] for t in texts for i in range(len(t) - WINDOW + 1))
        automaton = ahocorasick.Automaton()
        for number, (window, n) in enumerate(seen.items()):
            if n > 1:
                automaton.add_word(window, number)
        kept, met = [(1 << (len(t) - WINDOW + 1)) - 1 for t in texts], set()
        if len(automaton):
            automaton.make_automaton()
            for k, text in enumerate(texts):
                for end, number in automaton.iter(text):
                    if number in met:
                        kept[k] &= ~(1 << (end - WINDOW + 1))
                    met.add(number)
        return pa.RecordBatch.from_arrays(
            [*(shard.column(c).combine_chunks() for c in ("id", "text_hash", "start")), pa.array(kept, pa.int64())],
            ["id", "text_hash", "start", "kept"])

    held, size = [], 0
    for batch in batches:
        keys = batch.column("key").to_numpy()
        borders = np.flatnonzero(np.diff(keys)) + 1
        if size >= SHARD and held and batch.num_rows:  # the last phrase may go on in this batch
            last = held[-1].column("key")[-1].as_py()
            cut = int(borders[0]) if len(borders) and keys[0] == last else 0
            if cut or keys[0] != last:
                held.append(batch.slice(0, cut))
                yield located(pa.Table.from_batches(held))
                held, size, batch = [], 0, batch.slice(cut)
        held.append(batch)
        size += batch.num_rows
    if size:
        yield located(pa.Table.from_batches(held))


def _without_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        words = code_words(part.column("text"))
        removed = np.zeros(len(words.codes), bool)
        if len(part.column("keys").flatten()):
            groups = grouped(words)
            recurs, common = _marked(part, groups)
            recurs |= common
            repeated = np.zeros(len(groups.windows), bool)
            repeated[_each(groups.first[recurs], groups.count[recurs])] = True
            firsts = part.column("firsts")
            text = np.repeat(np.arange(part.num_rows), pc.fill_null(pc.list_value_length(firsts), 0).to_numpy(zero_copy_only=False))
            first = firsts.flatten()
            text_hash, start, bits = (first.field(i).to_numpy(zero_copy_only=False) for i in range(3))
            own = text_hash == part.column("text_hash").to_numpy()[text]
            start, bits = start[own] + words.offsets[text[own]], bits[own]
            for bit in range(WINDOW - PHRASE + 1):
                repeated[start[bits >> bit & 1 == 1] + bit] = False
            removed = covered(repeated, WINDOW, len(words.codes))
        gone = sums(removed, words.offsets)
        offsets = np.concatenate([[0], np.cumsum(~removed)])[words.offsets]
        kept = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), words.vocabulary.take(pa.array(words.codes[~removed])))
        yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(np.diff(words.offsets)), pa.array(gone),
                                          pc.binary_join(kept, " ")], ["doc_id", "n_words", "n_removed", "text"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and the ``text`` left, for each row of ``docs``.

    A word goes if a window of ``WINDOW`` words over it also starts earlier: in
    a document with a smaller ``doc_id`` or further up in the same one.  All
    windows are those of the texts as given.  The words left are joined by one
    space; null and empty texts give an empty one.  Rows without a ``doc_id``
    come before all others; different texts under one ``doc_id`` count as
    documents in a fixed order, equal rows as one and the same.
    """
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"),
                        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    phrases = stored(texts.mapInArrow(_phrases, "id long, key long, n long"), "phrases")
    recurring = phrases.groupBy("key").agg(F.sum("n").alias("total")).where("total > 1")
    marks = stored(phrases.select("id", "key").join(recurring, "key").groupBy("id").agg(
        F.collect_set("key").alias("keys"),
        F.collect_set(F.when(F.col("total") > COMMON, F.col("key"))).alias("common")), "marks")
    hashed = F.xxhash64("text").alias("text_hash")
    fragments = (texts.join(marks, "id").select("id", "text", hashed, "keys", "common")
                 .mapInArrow(_fragments, "key long, fragment string, id long, text_hash long, start long"))
    distinct = fragments.groupBy("key", "fragment").agg(F.min(F.struct("id", "text_hash", "start")).alias("at"))
    firsts = (distinct.select("key", "fragment", "at.*").repartition("key")
              .sortWithinPartitions("key", "id", "text_hash", "start")
              .mapInArrow(_firsts, "id long, text_hash long, start long, kept long").where("kept <> 0")
              .groupBy("id").agg(F.collect_list(F.struct("text_hash", "start", "kept")).alias("firsts")))
    none = F.array().cast("array<long>")
    return (texts.join(marks, "id", "left").join(firsts, "id", "left")
            .select(F.expr(f"nullif(id, {NO_ID + 1}L - 1L)").alias("doc_id"), "text", hashed,
                    F.coalesce("keys", none).alias("keys"), F.coalesce("common", none).alias("common"), "firsts")
            .mapInArrow(_without_repeats, "doc_id long, n_words long, n_removed long, text string"))
