"""Languages by rank-order profiles of character n-grams.

A profile lists the most frequent n-grams of a text or a language, most
frequent first.  A text belongs to the language whose profile orders the
text's n-grams most like the text does: every n-gram adds the difference of its
two places, or ``TOP`` where the language's profile lacks it.
"""

from __future__ import annotations

import functools
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ehrspark.llm.words import slices

#: N-grams of a profile.
TOP = 400
UNKNOWN = "und"
#: An n-gram of up to three characters is one integer, 21 bits a character from the left, so
#: that integers sort as the n-grams do.
BITS = 21
EDGE = ord("_")


@functools.cache
def _letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


def ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of one to three characters in ``text``, in order, and how often each occurs.

    They come from the runs of letters, in lower case, with ``_`` at both ends of each run.
    """
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    is_letter = _letters()[codes]
    codes = np.where(is_letter, codes, EDGE).astype(np.int64)
    at = np.flatnonzero(is_letter)
    before, letter, after = codes[at - 1], codes[at] << BITS, codes[at + 1]
    opening = at[before == EDGE]
    return np.unique(np.concatenate([
        letter << BITS,
        (letter << BITS) + (after << BITS),
        (EDGE << 2 * BITS) + (codes[opening] << BITS),
        (before << 2 * BITS) + letter + after]), return_counts=True)


def spelled(ngram: int) -> str:
    """The characters of an n-gram."""
    codes = (ngram >> shift & (1 << BITS) - 1 for shift in (2 * BITS, BITS, 0))
    return "".join(chr(c) for c in codes if c)


def learn(labelled: DataFrame) -> dict[str, list[int]]:
    """The profile of every language in ``lang``, from all rows that have a ``lang`` and a ``text``.

    Equally frequent n-grams stand in code point order.  The result holds at
    most ``TOP`` n-grams a language.
    """

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            texts: dict[str, list[str]] = {}
            for lang, text in zip(part.column("lang").to_pylist(), part.column("text").to_pylist(), strict=True):
                texts.setdefault(lang, []).append(text)
            for lang, held in texts.items():
                found, n = ngrams(" ".join(held))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(found), pa.string()), pa.array(found), pa.array(n)], ["lang", "ngram", "n"])

    rows = (labelled.where("lang is not null and text is not null")
            .select(F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text")))
    totals = rows.mapInArrow(counts, "lang string, ngram long, n long").groupBy("lang", "ngram").agg(
        F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "ngram"))
    profiles: dict[str, list[int]] = {}
    for row in totals.withColumn("place", place).where(F.col("place") <= TOP).orderBy("lang", "place").collect():
        profiles.setdefault(row["lang"], []).append(row["ngram"])
    return profiles


def predict(docs: DataFrame, profiles: dict[str, list[int]]) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` for each row of ``docs``, from ``text`` alone.

    ``score`` is 1 for a text whose n-grams stand exactly as in the language's
    profile and 0 for one that shares none.  A text that is null or has no
    letter is ``und`` with score 0, as is every text where ``profiles`` is
    empty.  The language first in code point order wins a tie.
    """
    langs = sorted(profiles)
    known = np.unique(np.array([g for p in profiles.values() for g in p], np.int64))
    places = np.full((len(known) + 1, len(langs)), -1)  # the last row is for n-grams that no profile has
    for k, lang in enumerate(langs):
        places[np.searchsorted(known, profiles[lang]), k] = np.arange(len(profiles[lang]))

    def judge(text: str | None) -> tuple[str, float]:
        found, n = ngrams(text or "")
        if not len(found) or not len(known):
            return UNKNOWN, 0.0
        top = found[np.argsort(-n, kind="stable")[:TOP]]
        row = np.searchsorted(known, top)
        row[known[np.minimum(row, len(known) - 1)] != top] = len(known)
        there = places[row]
        apart = np.where(there < 0, TOP, np.abs(there - np.arange(len(top))[:, None])).sum(axis=0)
        best = int(apart.argmin())
        return langs[best], 1 - float(apart[best]) / (len(top) * TOP)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = [judge(text) for text in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.float64())], ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.col("text").cast("string").alias("text")).mapInArrow(
        rows, "doc_id long, lang_pred string, score double")
