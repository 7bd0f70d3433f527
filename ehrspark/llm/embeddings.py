"""Near-duplicate embeddings by product quantisation.

Vectors are scaled to length one and go to the list of the closest of some
coarse centres.  What the centre leaves of a vector is coded by one code word
for each subspace.  A vector looks for neighbours in its own list and in those
whose border is near: its distances to all code words are tabulated once, the
distance to a coded vector is a sum of table entries, and vectors that it
cannot exclude are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ehrspark.llm.components import connected
from ehrspark.llm.storage import stored

#: Vectors from which centres and code words are learned, at most.
SAMPLE = 20_000
#: Vectors of a list, about, and the most lists that the sample can teach.
LIST_SIZE, MOST_LISTS = 300, 1024
SUBSPACES, CODE_WORDS = 8, 64
#: A list is searched if its border is closer than this.  Neighbours at cosine 0.95 are 0.32
#: apart, but in many dimensions little of that points across the border.
MARGIN = 0.12
#: Vectors on either side of a comparison task.
BLOCK = 2048


class Index(NamedTuple):
    centres: np.ndarray
    words: list[np.ndarray]  # for each subspace

    def subspaces(self, vectors: np.ndarray) -> list[np.ndarray]:
        return np.array_split(vectors, len(self.words), axis=1)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between all rows of ``a`` and of ``b``."""
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0)


def _cluster(points: np.ndarray, k: int, rng: np.random.Generator, steps: int = 8) -> np.ndarray:
    centres = points[rng.choice(len(points), min(k, len(points)), replace=False)]
    for _ in range(steps):
        nearest = _distances(points, centres).argmin(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        counts = np.bincount(nearest, minlength=len(centres))
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return centres


def _unit(column: pa.Array) -> np.ndarray:
    vectors = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # so that no square over- or underflows
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def fit(vectors: DataFrame, lists: int, seed: int = 0) -> Index:
    """Centres and code words from at most ``SAMPLE`` vectors, picked by hash."""
    sample = vectors.select("embedding").orderBy(F.xxhash64("embedding")).limit(SAMPLE).toArrow()
    points, rng = _unit(sample.column("embedding").combine_chunks()), np.random.default_rng(seed)
    centres = _cluster(points, lists, rng)
    rest = points - centres[_distances(points, centres).argmin(1)]
    parts = np.array_split(rest, min(SUBSPACES, rest.shape[1]), axis=1)
    return Index(centres, [_cluster(p, CODE_WORDS, rng) for p in parts])


def placed(vectors: DataFrame, index: Index) -> DataFrame:
    """``vectors`` with their ``list``, the later lists to search, their codes and the codes' ``error``.

    Of two neighbouring lists the first one's vectors search the other, so
    that a pair is met once.
    """
    centres, words = index
    apart = 2 * np.sqrt(np.maximum(_distances(centres, centres), 1e-12))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            unit = _unit(batch.column("embedding"))
            squares = _distances(unit, centres)
            own = squares.argmin(1)
            border = (squares - squares.min(1, keepdims=True)) / apart[own]
            near = (border <= MARGIN) & (np.arange(len(centres)) > own[:, None])
            rest = unit - centres[own]
            codes = [_distances(p, w).argmin(1) for p, w in zip(index.subspaces(rest), words, strict=True)]
            coded = np.concatenate([w[c] for w, c in zip(words, codes, strict=True)], axis=1)
            yield pa.RecordBatch.from_arrays([
                *batch.columns, pa.array(own, pa.int32()),
                pa.array([np.flatnonzero(n) for n in near], pa.list_(pa.int32())),
                pa.array([c.tobytes() for c in np.stack(codes, axis=1).astype(np.uint8)], pa.binary()),
                pa.array(np.linalg.norm(rest - coded, axis=1))],
                [*batch.schema.names, "list", "near", "codes", "error"])

    kind = vectors.schema["embedding"].dataType.simpleString()
    return vectors.select("node", "copies", "embedding").mapInArrow(
        rows, f"node long, copies long, embedding {kind}, list int, near array<int>, codes binary, error double")


def _compare(index: Index, least: float, block: pa.Table) -> pa.Table:
    """Links between the seekers and the members of one block.

    Gives each linked vector's number of links, and its smallest relative
    within the block as ``peer``.
    """
    number, seeking = block.column("list")[0].as_py(), block.column("seeks").to_numpy()
    nodes, copies = block.column("node").to_numpy(), block.column("copies").to_numpy()
    own, unit = block.column("own").to_numpy(), _unit(block.column("embedding").combine_chunks())
    seekers, members = np.flatnonzero(seeking), np.flatnonzero(~seeking)
    codes = np.frombuffer(b"".join(block.column("codes").filter(pa.array(~seeking)).to_pylist()), np.uint8)
    codes = codes.reshape(len(members), len(index.words))
    reach = np.sqrt(2 - 2 * least) + block.column("error").to_numpy()[members] + 1e-6
    left, right = [], []
    for at in range(0, len(seekers) if len(members) else 0, 256):
        part = seekers[at:at + 256]
        squares = np.zeros((len(part), len(members)))
        for k, (p, w) in enumerate(zip(index.subspaces(unit[part] - index.centres[number]), index.words, strict=True)):
            squares += _distances(p, w)[:, codes[:, k]]
        possible = squares <= reach * reach
        a, b = np.flatnonzero(possible.any(1)), np.flatnonzero(possible.any(0))
        if len(a):
            i, j = np.nonzero((unit[part[a]] @ unit[members[b]].T >= least) & possible[np.ix_(a, b)])
            i, j = part[a[i]], members[b[j]]
            other = nodes[i] != nodes[j]
            left.append(i[other])
            right.append(j[other])
    i, j = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (left, right))
    links = np.bincount(i, copies[j], len(nodes))
    across = ~own[i]  # in its own list a vector is a member too and seeks for itself
    links += np.bincount(j[across], copies[i[across]], len(nodes))
    names, peer, before = nodes, nodes.copy(), None
    while before is None or (peer != before).any():
        before = peer.copy()
        np.minimum.at(peer, i, peer[j])
        np.minimum.at(peer, j, peer[i])
    told = links + (peer != names) > 0
    return pa.table({"node": names[told], "links": links[told].astype(np.int64), "peer": peer[told]})


def links(vectors: DataFrame, index: Index, least: float) -> DataFrame:
    """``node``, ``links`` and ``peer`` from every block of every list; a node may have several rows."""
    held = stored(placed(vectors, index), "placed")
    seeks = held.select("*", F.explode(F.concat(F.array("list"), "near")).alias("sought"))
    members = dict(held.groupBy("list").count().collect())
    seekers = dict(seeks.groupBy("sought").count().collect())
    lists = range(len(index.centres))
    wide = F.lit([1 + members.get(i, 0) // BLOCK for i in lists])
    deep = F.lit([1 + seekers.get(i, 0) // BLOCK for i in lists])

    def side(rows: DataFrame, number: str, seeking: bool, own: tuple, other: tuple) -> DataFrame:
        (name, counts), (across, repeats) = own, other
        mine = F.pmod(F.xxhash64("node"), F.element_at(counts, F.col(number) + 1)).cast("int")
        return rows.select(
            "node", "copies", "embedding", "codes", "error", F.col(number).alias("list"),
            F.lit(seeking).alias("seeks"), (F.col(number) == F.col("list")).alias("own"), mine.alias(name),
            F.explode(F.sequence(F.lit(0), F.element_at(repeats, F.col(number) + 1) - 1)).alias(across))

    blocks = side(held, "list", False, ("i", wide), ("j", deep)).unionByName(
        side(seeks, "sought", True, ("j", deep), ("i", wide)))
    return blocks.groupBy("list", "i", "j").applyInArrow(
        lambda block: _compare(index, least, block), "node long, links long, peer long")


def _search(rows: DataFrame, least: float, lists: int | None) -> DataFrame:
    """``near_duplicates`` for rows whose vectors can all be compared with each other."""
    groups = stored(rows.groupBy("embedding").agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id()), "vectors")
    lists = lists or min(MOST_LISTS, 1 + groups.count() // LIST_SIZE)
    found = stored(links(groups, fit(groups, lists), least), "neighbours")
    parts = connected(found.where("node <> peer").selectExpr("node as a", "peer as b"))
    named = groups.join(parts, "node", "left").withColumn("component", F.coalesce("component", "node"))
    first = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    counted = found.groupBy("node").agg(F.sum("links").alias("links"))
    result = (named.join(first, "component").join(counted, "node", "left")
              .select("embedding", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    return rows.join(result, "embedding").select(
        "vec_id", "n_links", "component_id", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)).alias("kept"))


def near_duplicates(vectors: DataFrame, least: float = 0.95, lists: int | None = None) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row of ``vectors``.

    Rows are linked if the cosine of their ``embedding`` is at least
    ``least``; ``component_id`` is the smallest ``vec_id`` that links lead to,
    and that row is ``kept``.  A vector that is null, empty or zero, or holds a
    null or a number that isn't finite, links with nothing.  Vectors of
    different lengths have no cosine, so each length (one for each model that
    made embeddings) has a search of its own.  Copies are compared once.  Rows
    without a ``vec_id`` count as links but name no component.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    sound = F.coalesce(F.expr(
        "embedding is not null and size(embedding) > 0 and exists(embedding, x -> x <> 0) and"
        " forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"), F.lit(False))
    length = F.size("embedding")
    lengths = sorted(r.n for r in rows.where(sound).groupBy(length.alias("n")).count().where("count > 1").collect())
    searched = sound & length.isin(lengths)
    result = rows.where(~searched).select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    for n in lengths:
        result = _search(rows.where(sound & (length == n)), least, lists).unionByName(result)
    return result
