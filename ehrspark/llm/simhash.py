"""Near-duplicate texts by SimHash fingerprints and covering bit masks.

Two fingerprints that differ in at most ``radius`` bits agree on all the bits
of at least one mask, so fingerprints need comparing only within the groups
that the masks form.  Every fingerprint bit gets a non-zero vector of
``radius + 1`` bits; the mask of a non-zero vector v holds the bits whose
vector has an odd number of ones in common with v.  The vectors of ``radius``
bits can't span the whole space, so some v is orthogonal to all of them, and
its mask leaves out every bit that differs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ehrspark.llm.components import connected
from ehrspark.llm.storage import place_in_files, stored
from ehrspark.llm.words import slices

BITS = 64
SEED = 42


def fingerprint(text: str | None, shingle: int) -> int:
    """The SimHash of the text's word shingles, repeats included, A-Z in lower case.

    A text of fewer words is one shingle; one without words gives zero.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-1].tolist()]
    last = (ends[shingle - 1:] - 1).tolist() or [len(line)]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[a:b], SEED) for a, b in zip(starts, last)), np.uint64, len(last))
    counts = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), 1 << 14):
        bits = np.unpackbits(hashes[i:i + (1 << 14)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.uint64)[0])


def printed(rows: DataFrame, shingle: int) -> DataFrame:
    """``rows`` with ``fingerprint`` (a long holding the 64 bits) in place of ``text``."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            prints = np.array([fingerprint(t, shingle) for t in part.column("text").to_pylist()], np.uint64)
            kept = part.drop_columns("text")
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(prints.view(np.int64))],
                                             [*kept.schema.names, "fingerprint"])

    return rows.mapInArrow(found, StructType([*rows.drop("text").schema, StructField("fingerprint", LongType())]))


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint``, one row for each row of ``docs``."""
    return printed(docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                               F.col("text").cast("string").alias("text")), shingle)


def masks(radius: int) -> list[int]:
    """One mask for each non-zero vector; any ``radius`` bits are missing together from one of them."""
    vectors = range(1, 2 ** (radius + 1))
    return [sum(1 << bit for bit in range(BITS)
                if (vectors[bit % len(vectors)] & v).bit_count() % 2) for v in vectors]


def signed(bits: int) -> int:
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits


def links(prints: DataFrame, radius: int = 2) -> DataFrame:
    """Pairs (``a``, ``b``) that connect all distinct fingerprints within ``radius`` bits.

    ``prints`` holds distinct fingerprints.  Within a mask's group no pairs
    are formed: two fingerprints are within the radius only if flipping at
    most half the radius of the free bits in each leads to a common value, so
    each one is listed under those values.  A value lists no more fingerprints
    than lie that close to it, however large the group is.
    """
    half = (radius + 1) // 2
    keys, flips = [], []
    for number, mask in enumerate(masks(radius)):
        free = [1 << bit for bit in range(BITS) if not mask >> bit & 1]
        flips.append(F.lit([signed(sum(c)) for k in range(half + 1) for c in combinations(free, k)]))
        keys.append(F.struct(F.lit(number).alias("number"),
                             F.col("fingerprint").bitwiseAND(F.lit(signed(mask))).alias("key")))
    keyed = prints.select("fingerprint", F.inline(F.array(*keys)))
    shared = keyed.groupBy("number", "key").count().where("count > 1").select("number", "key")
    near = (keyed.join(shared, ["number", "key"], "left_semi")
            .select("fingerprint", F.explode(F.element_at(F.array(*flips), F.col("number") + 1)).alias("flip"))
            .groupBy(F.expr("fingerprint ^ flip").alias("value"))
            .agg(F.sort_array(F.collect_set("fingerprint")).alias("close"))
            .where("size(close) > 1"))
    if radius == 2 * half:  # all that share a value are within the radius of one another
        pairs = near.select(F.col("close")[0].alias("a"), F.explode(F.expr("slice(close, 2, size(close))")).alias("b"))
    else:
        pairs = near.select(F.explode("close").alias("a"), "close").select("a", F.explode("close").alias("b")).where(
            f"a < b and bit_count(a ^ b) <= {radius}")
    return pairs.distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """Every row's ``doc_id``, ``fingerprint`` and ``component_id``.

    The component is the smallest ``doc_id`` that links of at most ``radius``
    differing bits lead to, the row's own included.  Texts without words share
    the fingerprint zero and so belong together.  A null ``doc_id`` is kept
    and never names a component unless no other one is linked.
    """
    prints = stored(fingerprints(docs, shingle), "fingerprints")
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    parts = connected(links(first, radius))
    smallest = (parts.join(first, parts.node == first.fingerprint)
                .groupBy("component").agg(F.min("first_id").alias("component_id")))
    grouped = parts.join(smallest, "component").select(F.col("node").alias("fingerprint"), "component_id")
    named = first.join(grouped, "fingerprint", "left").select(
        "fingerprint", F.coalesce("component_id", "first_id").alias("component_id"))
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_first(docs: DataFrame, shingle: int = 3, radius: int = 2, in_files: bool = False) -> DataFrame:
    """One row of each group of near duplicates, one with the smallest ``doc_id``.

    Columns stay as they were.  A row without a ``doc_id`` stays only if no
    row of its group has one.  ``in_files`` says that ``docs`` is a table just
    read from Parquet files, whose rows their places tell apart; other tables
    are written to such files first.
    """
    if not in_files:
        docs = stored(docs, "rows")
    prints = stored(printed(docs.select("doc_id", place_in_files().alias("place"), "text"), shingle), "fingerprints")
    first = prints.groupBy("fingerprint").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "place")).alias("first"))
    parts = connected(links(first, radius)).withColumnRenamed("node", "fingerprint")
    # A fingerprint without links is a component of its own.
    kept = (first.join(parts, "fingerprint", "left").groupBy(F.coalesce("component", "fingerprint"))
            .agg(F.min("first").alias("first")).select(F.col("first.place").alias("place")))
    rows = docs.select(F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("row"), place_in_files().alias("place"))
    return rows.join(kept, "place", "left_semi").select("row.*")
