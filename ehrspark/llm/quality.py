"""Quality rules: a ledger of failure bits that versioned policies read.

``evaluate`` measures every document once and stores, beside the measurements,
one bit for each rule it breaks.  A policy is a mask of rules: applying
another version, or asking what a rule alone rejects, reads the ledger's bits
and never the texts again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ehrspark.llm.words import (
    code_words, covered, mixed, slices, sums, whole_windows, window_hashes)

REPEAT_WINDOW = 8

#: What is measured in a text; an echo is a word equal to the one before it.
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words",
            "n_echoes", "n_upper", "n_lower")

#: Each rule is true for a document that breaks it.  A rule's bit is its place here.
RULES = {
    "few_words": "n_words < 20",
    "repeated_words": "100 * n_repeat_words > 30 * n_words",
    "repeated_lines": "n_lines >= 4 and 100 * n_dup_lines > 30 * n_lines",
    "echoes": "100 * n_echoes > 30 * n_words",
    "symbols": "100 * n_symbols > 10 * n_words",
    "shouting": "n_upper > n_lower",
    "word_length": "word_chars < 2 * n_words or word_chars > 20 * n_words",
}

#: The rules that reject a document, by version of the policy.
POLICIES = {
    "base": ("few_words", "repeated_words"),
    "v1": tuple(RULES),
}

_SYMBOLS, _UPPER, _LOWER, _BREAK, _WORD = 1, 2, 4, 8, 16


def _byte_classes() -> np.ndarray:
    """What each byte of UTF-8 text counts as; a character counts at its first byte."""
    classes = np.zeros(256, np.uint8)
    classes[[b for b in range(256) if b & 0xC0 != 0x80 and b not in b" \t\n\v\f\r"]] = _WORD
    classes[list(b"#*$%&|<>")] |= _SYMBOLS
    classes[ord("A"):ord("Z") + 1] |= _UPPER
    classes[ord("a"):ord("z") + 1] |= _LOWER
    return classes


def _measure(texts: pa.Array) -> dict[str, np.ndarray]:
    texts = pa.concat_arrays([pc.fill_null(texts, "")])
    words = code_words(texts)
    classes = _byte_classes()
    _, ends, data = texts.buffers()
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    ends = np.frombuffer(ends, width)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    held = classes[np.frombuffer(data or b"", np.uint8)[ends[0]:ends[-1]]]
    ends = ends - ends[0]

    lines = pc.split_pattern(texts, "\n")
    line_ends = lines.offsets.to_numpy().astype(np.int64)
    line_ends -= line_ends[0]
    coded = lines.flatten().dictionary_encode()
    filled = pc.not_equal(pc.ascii_trim_whitespace(coded.dictionary), "").to_numpy(zero_copy_only=False)
    line, codes = np.repeat(np.arange(len(texts)), np.diff(line_ends)), coded.indices.to_numpy()
    keep = filled[codes]
    line, codes = line[keep], codes[keep]
    distinct = np.unique(line * max(len(coded.dictionary), 1) + codes) // max(len(coded.dictionary), 1)
    n_lines = np.bincount(line, minlength=len(texts))

    windows = window_hashes(mixed(words.codes), REPEAT_WINDOW)
    whole = whole_windows(words, REPEAT_WINDOW)
    windows ^= mixed(words.text_of[:len(windows)])  # equal only within one text
    ordered = np.sort(windows[whole])
    repeated = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    starts = whole & np.isin(windows, repeated) if len(repeated) else np.zeros(len(windows), bool)
    text = words.text_of
    echoes = np.zeros(len(text), bool)
    echoes[1:] = (words.codes[1:] == words.codes[:-1]) & (text[1:] == text[:-1])
    return {
        "n_words": np.diff(words.offsets),
        "word_chars": sums(held & _WORD != 0, ends),
        "n_symbols": sums(held & _SYMBOLS != 0, ends),
        "n_lines": n_lines,
        "n_dup_lines": n_lines - np.bincount(distinct, minlength=len(texts)),
        "n_repeat_words": sums(covered(starts, REPEAT_WINDOW, len(words.codes)), words.offsets),
        "n_echoes": sums(echoes, words.offsets),
        "n_upper": sums(held & _UPPER != 0, ends),
        "n_lower": sums(held & _LOWER != 0, ends),
    }


def failures(measures: str = "") -> Column:
    """One bit for each broken rule, from the columns of measurements or the fields of struct ``measures``."""
    bits = " | ".join(f"if({rule}, {1 << i}L, 0L)" for i, rule in enumerate(RULES.values()))
    return F.expr(re.sub("|".join(MEASURES), lambda name: f"{measures}.{name[0]}", bits) if measures else bits)


def evaluate(docs: DataFrame) -> DataFrame:
    """The ledger: ``doc_id``, the measurements and ``failed``, one bit for each broken rule.

    There is one row for each row of ``docs`` (columns ``doc_id`` and
    ``text``), repeated rows included.  A null or empty text has no words and
    breaks ``few_words``.  Other columns are ignored.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = _measure(part.column("text"))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), *(pa.array(found[m], pa.int64()) for m in MEASURES)],
                ["doc_id", *MEASURES])

    picked = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                         F.col("text").cast("string").alias("text"))
    measured = picked.mapInArrow(rows, "doc_id long, " + ", ".join(f"{m} long" for m in MEASURES))
    return measured.withColumn("failed", failures())


def mask(policy: str) -> int:
    """The bits of the rules that a policy rejects by."""
    return sum(1 << i for i, rule in enumerate(RULES) if rule in POLICIES[policy])


def passes(policy: str) -> Column:
    """Whether a row of the ledger breaks none of the policy's rules."""
    return F.col("failed").bitwiseAND(F.lit(mask(policy))) == 0


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """For each rule of ``policy``: documents that break it, and those that only it rejects.

    The ledger shrinks to one row for each combination of bits before rules
    are compared, so the cost does not depend on the number of rules.
    """
    combined = ledger.groupBy(F.col("failed").bitwiseAND(F.lit(mask(policy))).alias("bits")).count()
    return combined.select(*[
        F.struct(
            F.coalesce(F.sum(F.when(F.col("bits").bitwiseAND(F.lit(1 << i)) != 0, F.col("count"))),
                       F.lit(0)).alias("fails"),
            F.coalesce(F.sum(F.when(F.col("bits") == 1 << i, F.col("count"))), F.lit(0)).alias("only"),
        ).alias(rule)
        for i, rule in enumerate(RULES) if rule in POLICIES[policy]
    ])


def keep_good(docs: DataFrame, policy: str = "v1") -> DataFrame:
    """The rows of ``docs`` whose text breaks no rule of ``policy``, all columns as they were.

    Every row is judged by its own text, whatever its ``doc_id``, while it passes through.
    """
    name = "measures"
    while name in docs.columns:
        name += "_"

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = _measure(part.column("text"))
            measures = pa.StructArray.from_arrays([pa.array(found[m], pa.int64()) for m in MEASURES], list(MEASURES))
            yield pa.RecordBatch.from_arrays([*part.columns, measures], [*part.schema.names, name])

    fields = StructType([StructField(m, LongType()) for m in MEASURES])
    judged = docs.mapInArrow(rows, StructType([*docs.schema, StructField(name, fields)]))
    return judged.where(failures(name).bitwiseAND(F.lit(mask(policy))) == 0).drop(name)
