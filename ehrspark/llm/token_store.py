"""Token ids in compressed byte planes.

A store is a folder of Parquet files.  Each row is a chunk: the ids of some
whole documents, in order.  The ids are cut into blocks of ``BLOCK`` ids; a
block's four planes hold the lowest bytes of all its ids, then the next ones
and so on, each compressed with zstandard, and ``planes`` holds the length of
every compressed plane, so that any block can be found without the others.
``part`` and ``first`` order the chunks: a chunk follows ``first`` ids of its
part, and parts follow one another.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ehrspark.llm.tokens import ID, TEXT_BYTES, encoder
from ehrspark.llm.words import slices

BLOCK = 1 << 16
CHUNK = 1 << 20

CHUNKS = pa.schema([
    ("part", pa.int32()), ("first", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
    ("doc_tokens", pa.list_(pa.int64())), ("planes", pa.list_(pa.int32())), ("data", pa.binary())])
DOCUMENTS = pa.schema([("doc_id", pa.int64()), ("part", pa.int32()), ("at", pa.int64()),
                       ("n_tokens", pa.int64()), ("ids", pa.binary())])


def pack(ids: np.ndarray) -> tuple[list[int], bytes]:
    """The compressed planes of all blocks: their lengths and their bytes."""
    squeeze = zstandard.ZstdCompressor(level=1).compress
    planes = [squeeze(np.ascontiguousarray(plane)) for at in range(0, len(ids), BLOCK)
              for plane in ids[at:at + BLOCK].astype(ID).view(np.uint8).reshape(-1, ID.itemsize).T]
    return [len(p) for p in planes], b"".join(planes)


def unpack(planes: list[int], data: bytes) -> np.ndarray:
    """The ids that ``pack`` was given."""
    expand, ends = zstandard.ZstdDecompressor().decompress, np.cumsum([0, *planes])
    parts = [np.frombuffer(expand(data[a:b]), np.uint8) for a, b in zip(ends[:-1], ends[1:], strict=True)]
    blocks = [np.stack(parts[i:i + ID.itemsize], axis=1).reshape(-1).view(ID)
              for i in range(0, len(parts), ID.itemsize)]
    return np.concatenate(blocks) if blocks else np.zeros(0, ID)


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end: int = 2) -> None:
    """Encode ``text`` of all ``docs`` and write the ids to ``path``, by ascending ``doc_id``.

    ``end`` follows every document; null and empty texts have no other id.
    Rows without a ``doc_id`` come first; rows that share one follow each
    other.  Other columns are ignored.
    """

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, first, held = TaskContext.get().partitionId(), 0, []

        def chunk() -> pa.RecordBatch:
            ids, doc_ids, lengths = (np.concatenate(x) if i != 1 else [d for y in x for d in y]
                                     for i, x in enumerate(zip(*held, strict=True)))
            return pa.RecordBatch.from_pylist([dict(zip(
                CHUNKS.names, (part, first, doc_ids, lengths.tolist(), *pack(ids)), strict=True))], CHUNKS)

        for rows in slices(batches, limit=TEXT_BYTES):
            ids, offsets = encoder(tokenizer).encode(rows.column("text"), end)
            held.append((ids, rows.column("doc_id").to_pylist(), np.diff(offsets)))
            size = sum(len(h[0]) for h in held)
            if size >= CHUNK:
                yield chunk()
                first, held = first + size, []
        if held:
            yield chunk()

    order = ["doc_id", F.xxhash64("text")]
    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
     .repartitionByRange(*order).sortWithinPartitions(*order)
     .mapInArrow(chunks, "part int, first long, doc_ids array<long>, doc_tokens array<long>,"
                         " planes array<int>, data binary")
     .write.option("compression", "uncompressed").parquet(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """A store's documents: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` counts the ids of all documents before; ``ids`` is binary, four
    bytes an id, the lowest first.
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack(row["planes"], row["data"]).tobytes()
                ends = np.cumsum([0, *row["doc_tokens"]])
                cuts = (ends * ID.itemsize).tolist()
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["doc_ids"], pa.int64()), pa.array([row["part"]] * len(row["doc_ids"]), pa.int32()),
                    pa.array(row["first"] + ends[:-1]), pa.array(row["doc_tokens"], pa.int64()),
                    pa.array([ids[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary())],
                    schema=DOCUMENTS)

    store = spark.read.parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (store.groupBy("part").agg(F.sum(F.expr("aggregate(doc_tokens, 0L, (n, t) -> n + t)")).alias("held"))
             .select("part", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("base")))
    found = store.mapInArrow(documents, "doc_id long, part int, at long, n_tokens long, ids binary")
    return found.join(parts, "part").select("doc_id", (F.col("base") + F.col("at")).alias("start"), "n_tokens", "ids")
