"""Chat texts from logged conversations, without the snapshots of longer ones.

A service that logs a conversation after every turn leaves all its beginnings
in the log.  The hash of a conversation's first k turns rolls on from turn to
turn, so a logged conversation is the beginning of another one if its whole
hash is among the other's hashes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ehrspark.llm.storage import stored

#: Turn numbers that one task orders at a time.
SEGMENT = 4096
#: How a turn is written.
TURN = "<|{role}|>\n{text}\n"


def turn_hashes() -> list[Column]:
    """Two independent hashes of a turn at its place."""
    marks = ["place", F.col("role").isNull(), "role", F.col("text").isNull(), "text"]
    return [F.xxhash64(*marks).alias("h1"), F.xxhash64(F.lit("again"), *marks).alias("h2")]


def escaped(text: str) -> Column:
    """``text`` with a backslash in every ``<|``, so that none reads as the start of a turn.

    A further one goes where backslashes stand there already; taking one out of
    each gives the text back.
    """
    return F.regexp_replace(text, r"<(\\*\|)", r"<\\$1")


def prefixes(turns: DataFrame) -> DataFrame:
    """Distinct turns with their ``place`` in the conversation and the hashes of all turns up to it.

    A turn's hash covers its place, so the hash of a prefix is the exclusive or
    of its turns' hashes, and long conversations can be hashed in segments
    that are put together afterwards.
    """
    turns = turns.select("conv_id", "turn", F.col("role").cast("string").alias("role"),
                         F.col("text").cast("string").alias("text")).distinct()
    segment = F.floor(F.coalesce(F.col("turn"), F.lit(-1)) / SEGMENT)
    parts = turns.withColumn("segment", segment)

    def before(window: Window) -> Window:
        return window.rowsBetween(Window.unboundedPreceding, -1)

    ahead = F.coalesce(F.sum("held").over(before(Window.partitionBy("conv_id").orderBy("segment"))), F.lit(0))
    sizes = parts.groupBy("conv_id", "segment").agg(F.count("*").alias("held")).select(
        F.col("conv_id").alias("c"), F.col("segment").alias("s"), ahead.alias("ahead"))
    inside = F.row_number().over(Window.partitionBy("conv_id", "segment").orderBy("turn", "role", "text"))
    placed = parts.withColumn("inside", inside).join(
        sizes, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("segment") == F.col("s"))).withColumn(
        "place", F.col("ahead") + F.col("inside"))
    hashed = stored(placed.select("conv_id", "segment", "place", "role", "text", *turn_hashes()), "turns")
    upto = Window.partitionBy("conv_id", "segment").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    earlier = before(Window.partitionBy("conv_id").orderBy("segment"))
    sums = hashed.groupBy("conv_id", "segment").agg(F.bit_xor("h1").alias("t1"), F.bit_xor("h2").alias("t2")).select(
        F.col("conv_id").alias("c"), F.col("segment").alias("s"),
        *(F.coalesce(F.bit_xor(t).over(earlier), F.lit(0)).alias(t) for t in ("t1", "t2")))
    return hashed.withColumns({h: F.bit_xor(h).over(upto) for h in ("h1", "h2")}).join(
        sums, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("segment") == F.col("s"))).select(
        "conv_id", "place", "role", "text", F.col("h1").bitwiseXOR(F.col("t1")).alias("h1"),
        F.col("h2").bitwiseXOR(F.col("t2")).alias("h2"))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """Conversations that begin no longer one: ``conv_id``, ``n_turns`` and the chat ``text``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Of equal
    conversations the smallest ``conv_id`` stays.  Turns stand by number, a
    missing number first and turns of one number by role and text; repeated
    rows count once.  A missing role is written as ``user``, a missing text as
    an empty one.  A turn without ``conv_id`` is a conversation of its own, unless
    another one begins with it.  ``<|`` in a text is escaped.
    """
    hashes = stored(prefixes(turns.where("conv_id is not null")), "prefixes")
    alone = turns.where("conv_id is null").select(
        F.lit(1).cast("long").alias("place"), F.col("role").cast("string").alias("role"),
        F.col("text").cast("string").alias("text")).distinct().select("*", *turn_hashes())
    alone = alone.join(hashes.where("place = 1").select("h1", "h2"), ["h1", "h2"], "left_anti")
    last = hashes.groupBy("conv_id").agg(F.max(F.struct("place", "h1", "h2")).alias("last")).select("conv_id", "last.*")
    whole = last.groupBy("place", "h1", "h2").agg(F.min("conv_id").alias("conv_id"))
    ends = last.select(F.col("conv_id").alias("c"), F.col("place").alias("n_turns"))
    begun = (hashes.join(ends, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("place") < F.col("n_turns")))
             .select("place", "h1", "h2").distinct())
    kept = whole.join(begun, ["place", "h1", "h2"], "left_anti").select(
        F.col("conv_id").alias("c"), F.col("place").alias("n_turns"))
    head, middle, tail = TURN.replace("{role}", "{text}").split("{text}")
    line = F.concat(F.lit(head), F.coalesce(escaped("role"), F.lit("user")), F.lit(middle),
                    F.coalesce(escaped("text"), F.lit("")), F.lit(tail))
    whole = (hashes.select("conv_id", "place", line.alias("line"))
            .join(kept, F.col("conv_id").eqNullSafe(F.col("c")))
            .groupBy("conv_id", "n_turns").agg(F.sort_array(F.collect_list(F.struct("place", "line"))).alias("lines"))
            .select("conv_id", "n_turns", F.array_join("lines.line", "").alias("text")))
    return whole.unionAll(alone.select(F.lit(None).cast(turns.schema["conv_id"].dataType).alias("conv_id"),
                                       F.col("place").alias("n_turns"), line.alias("text")))
