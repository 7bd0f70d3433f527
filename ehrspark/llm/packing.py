"""Documents packed into token sequences that hold every source in proportion.

Each source is a queue of documents, and a round is as long as a sequence.  In
every round each queue earns its share of the tokens and serves just as many,
cutting documents where the share ends; the fraction of a token that is left
over counts in later rounds.  A queue that earns less than a token saves up for
a longer run.  After r rounds a queue has served r times its share, rounded or
but for one run, so the rounds of a document follow from its place in the queue
alone: no round waits for another one.  The rounds one after another form a
single stream, which is cut into sequences; only the last one can be short.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ehrspark.llm.queues import laid_out, queue_name
from ehrspark.llm.storage import new_path, stored
from ehrspark.llm.tokens import ID, TEXT_BYTES, encoder
from ehrspark.llm.words import slices

SEQUENCE = 2048
#: Tokens that a queue serves at a time if it earns less than one in a round.
RUN = 32
#: Rounds whose lengths one task sums up.
ROUND_GROUP = 10_000


def encoded(docs: DataFrame, tokenizer: str, end: int) -> DataFrame:
    """``row``, ``doc_id``, ``queue``, ``doc_tokens`` and the ids of every row of ``docs``, stored."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, limit=TEXT_BYTES):
            ids, offsets = encoder(tokenizer).encode(part.column("text"), end)
            data, cuts = ids.tobytes(), (offsets * ID.itemsize).tolist()
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("queue"), pa.array(np.diff(offsets), pa.int64()),
                 pa.array([data[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary())],
                ["doc_id", "queue", "doc_tokens", "data"])

    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), queue_name().alias("queue"),
                        F.col("text").cast("string").alias("text")).mapInArrow(
        rows, "doc_id long, queue string, doc_tokens long, data binary")
    path = new_path(docs.sparkSession, "encoded")
    found.withColumn("row", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.parquet(path)


def shares(served: DataFrame) -> DataFrame:
    """``served`` cut where rounds end: ``row``, ``queue``, ``round``, ``begin`` and ``length``.

    ``begin`` counts from the start of the queue.  The step of a queue that
    earns a token or more is a round.  One that earns less saves up for ``RUN``
    tokens and serves them in one of the rounds that it takes to earn them; its
    ``phase`` tells which.
    """
    stop = "(start + doc_tokens)"
    steps = served.withColumn("step", F.explode(F.expr(
        f"if(quantum < 1, sequence(start div {RUN}, ({stop} - 1) div {RUN}), sequence("
        f"greatest(0L, cast(floor(start / quantum) as long) - 1), cast(floor({stop} / quantum) as long) + 1))")))
    run = f"least({RUN}, held - step * {RUN})"
    picked = f"(step * {RUN} + {run} * phase)"
    return steps.select(
        "row", "queue",
        F.expr(f"if(quantum < 1, cast(floor({picked} / quantum) as long), step)").alias("round"),
        F.expr(f"greatest(start, if(quantum < 1, step * {RUN}, cast(floor(step * quantum + 0.5) as long)))").alias("begin"),
        F.expr(f"least({stop}, if(quantum < 1, (step + 1) * {RUN}, cast(floor((step + 1) * quantum + 0.5) as long)))"
               ).alias("end")).where("begin < end").select(
        "row", "queue", "round", "begin", (F.col("end") - F.col("begin")).alias("length"))


def positions(rows: DataFrame, weights: Mapping[str | None, float] | None = None) -> DataFrame:
    """``row`` and its ``parts``, in order: each one's ``length`` and ``position`` in the whole stream."""
    queues = rows.groupBy("queue").agg(F.sum("doc_tokens").alias("held"))
    if weights is None:
        queues = queues.withColumn("weight", F.col("held").cast("double"))
    else:
        given = [(("0" + s) if s is not None else "1", float(w)) for s, w in weights.items()]
        queues = queues.join(rows.sparkSession.createDataFrame(given, "queue string, weight double"), "queue", "left")
        queues = queues.withColumn("weight", F.coalesce("weight", F.lit(1.0)))
    share = F.col("weight") / F.sum("weight").over(Window.partitionBy(F.lit(0)))
    # Multiples of the golden ratio spread any number of small queues evenly over the rounds.
    phase = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy("held", "queue")) * F.lit((5 ** 0.5 - 1) / 2) % 1
    quanta = queues.select("queue", "held", (share * SEQUENCE).alias("quantum"), phase.alias("phase"))
    served = stored(shares(laid_out(rows, "doc_tokens", ["doc_id", "row"]).join(quanta, "queue")), "rounds")

    def before(window: Window) -> Window:
        return window.rowsBetween(Window.unboundedPreceding, -1)

    lengths = served.groupBy("round").agg(F.sum("length").alias("length")).withColumn(
        "group", F.floor(F.col("round") / ROUND_GROUP))
    groups = lengths.groupBy("group").agg(F.sum("length").alias("length")).select(
        "group", F.coalesce(F.sum("length").over(before(Window.orderBy("group"))), F.lit(0)).alias("group_base"))
    bases = lengths.withColumn("base", F.coalesce(
        F.sum("length").over(before(Window.partitionBy("group").orderBy("round"))), F.lit(0))).join(
        groups, "group").select("round", (F.col("base") + F.col("group_base")).alias("base"))
    inside = F.coalesce(F.sum("length").over(
        before(Window.partitionBy("round").orderBy("queue", "begin"))), F.lit(0))
    # Rounds, like the parts of all rows, grow with the texts: going by size, the planner would broadcast them.
    placed = served.withColumn("inside", inside).join(bases.hint("merge"), "round")
    # Later parts of a row have later positions.
    return placed.groupBy("row").agg(F.sort_array(F.collect_list(F.struct(
        (F.col("base") + F.col("inside")).alias("position"), "length"))).alias("parts"))


def cut(part: pa.RecordBatch) -> pa.RecordBatch:
    """The pieces of all documents of ``part``, none of which spans two sequences.

    Parts that follow one another in the stream are joined first.  The pieces
    hold all ids in their order, so only the offsets into them are new.
    """
    parts, data = part.column("parts"), part.column("data").cast(pa.binary())
    row = np.repeat(np.arange(len(parts)), np.diff(parts.offsets.to_numpy()))
    position, length = (parts.flatten().field(f).to_numpy() for f in ("position", "length"))
    follows = (row[1:] == row[:-1]) & (position[1:] == position[:-1] + length[:-1])
    heads = np.flatnonzero(np.concatenate([[True], ~follows]))
    row, position, stop = row[heads], position[heads], position[heads] + np.add.reduceat(length, heads)

    first = position // SEQUENCE
    spanned = (stop - 1) // SEQUENCE - first + 1
    of = np.repeat(np.arange(len(heads)), spanned)
    sequence = first[of] + np.arange(len(of)) - (np.cumsum(spanned) - spanned)[of]
    begin = np.maximum(position[of], sequence * SEQUENCE)
    size = np.minimum(stop[of], (sequence + 1) * SEQUENCE) - begin
    row, ends = row[of], np.cumsum(size)

    _, offsets, held = data.buffers()
    offsets = np.frombuffer(offsets, np.int32)[data.offset:data.offset + len(data) + 1]
    tokens = (offsets - offsets[0]) // ID.itemsize
    cuts = (offsets[0] + np.concatenate([[0], ends]) * ID.itemsize).astype(np.int32)
    return pa.RecordBatch.from_arrays(
        [part.column("doc_id").take(pa.array(row)), *(pa.array(x.astype(np.int64)) for x in (
            ends - size - tokens[row], size, np.diff(tokens)[row], sequence, begin - sequence * SEQUENCE)),
         pa.Array.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(cuts), held])],
        ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])


def pack_documents(docs: DataFrame, tokenizer: str, end: int = 1,
                   weights: Mapping[str | None, float] | None = None) -> DataFrame:
    """All ids of ``docs`` in sequences of ``SEQUENCE`` ids, one row for each piece of a document.

    ``end`` follows every document; null and empty texts have no other id.
    ``weights`` gives the proportions of the sources in a sequence; by default
    they are the sources' own, so that all queues end together.  A piece has
    its document's ``doc_id`` and ``doc_tokens``, its ``start`` there, its
    ``length``, ``sequence_id`` and ``offset`` there, and its ``ids``, binary,
    four bytes an id.  Repeated rows are packed as often as they occur.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(cut, slices(batches, "data"))

    rows = encoded(docs, tokenizer, end)
    placed = rows.join(positions(rows.select("row", "doc_id", "queue", "doc_tokens"), weights).hint("merge"), "row")
    return placed.select("doc_id", "parts", "data").mapInArrow(
        pieces, "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")
