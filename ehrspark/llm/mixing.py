"""A mix of sources by target weights, made of fixed-length blocks of words.

The words of each source are laid end to end and cut into blocks.  Every
source has a quota of words; its slots are drawn over the output shards, and
each slot takes one block through a pseudorandom permutation of the source's
blocks.  A source whose quota exceeds its size goes through all its blocks
before any comes again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ehrspark.llm.queues import laid_out, queue_name
from ehrspark.llm.storage import stored

BLOCK_WORDS = 128
#: Slots of an output shard, on average.
SHARD_SLOTS = 4096
#: Slots that one row of a source stands for before they are listed.
SEGMENT = 1 << 16
#: Steps of a permutation: each index meets its partner and a hash says whether they swap.
SWAPS = 12

WORD = r"[^\x20\x09-\x0D]+"
WORD_AND_SPACE = r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+[\x20\x09-\x0D]*"


def text_hash() -> Column:
    """Equal rows have equal ``doc_id`` and hash."""
    return F.xxhash64(F.col("source").cast("string"), F.col("text").cast("string")).alias("text_hash")


def targets(sizes: DataFrame, weights: Sequence[float], share: float, most: int) -> DataFrame:
    """The words wanted from each queue: ``share`` of all words, dealt by weight.

    Queues in order take the ``weights`` in turn.  No target exceeds ``most``
    times the queue's size; what a full queue leaves goes to the others by
    weight.  In the order of size by weight the queues that fill up come first,
    so one pass finds them.
    """
    everything = Window.partitionBy(F.lit(0))
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    sources = sizes.groupBy("queue").agg(F.sum("size").alias("source_size")).select(
        "*", F.element_at(cycle, (F.row_number().over(everything.orderBy("queue")) - 1) % len(weights) + 1
                          ).alias("weight"),
        (F.sum("source_size").over(everything) * share).alias("total"),
        (F.col("source_size") * most).alias("cap"))
    filling = everything.orderBy(F.col("cap") / F.col("weight"), "queue")
    left = F.col("total") - F.coalesce(
        F.sum("cap").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    level = sources.withColumn("level", left / open_weight)
    full = F.col("cap") <= F.col("level") * F.col("weight")
    # The first queue that does not fill up sets the level for all behind it.
    final = F.min(F.when(~full, F.struct(F.col("cap") / F.col("weight"), "queue", "level"))).over(everything)["level"]
    return level.select("queue", "source_size", F.when(full, F.col("cap").cast("double"))
                        .otherwise(F.least(F.col("cap").cast("double"), final * F.col("weight"))).alias("target"))


def permuted(index: Column, count: Column, key: Column) -> Column:
    """A pseudorandom permutation of 0 to ``count`` - 1, another one for each ``key``, a long."""

    def swap(place: Column, step: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, step), count) - place + count, count)
        return F.when(F.xxhash64(key, step, F.greatest(place, partner)) % 2 == 0, partner).otherwise(place)

    return F.aggregate(F.sequence(F.lit(1), F.lit(SWAPS)), index, swap)


def slots(quotas: DataFrame, block: int, seed: int) -> DataFrame:
    """``shard``, ``queue``, ``pass``, ``block`` and ``take``, the words it gives, for every slot."""
    per_pass = F.ceil(F.col("source_size") / block).cast("long")
    rest = F.col("quota") % F.col("source_size")
    counted = quotas.where("quota > 0").withColumn(
        "slots", (F.floor(F.col("quota") / F.col("source_size")) * per_pass + F.ceil(rest / block)).cast("long"))
    shards = 1 + F.floor(F.sum("slots").over(Window.partitionBy(F.lit(0))) / SHARD_SLOTS)
    counted = counted.withColumn("shards", shards)
    draws = (counted.select("queue", "slots", "shards", F.explode(F.expr(
        f"sequence(0L, (slots - 1) div {SEGMENT})")).alias("segment")).repartition("queue", "segment")
        .select("queue", "shards", F.explode(F.expr(
            f"sequence(segment * {SEGMENT}, least(slots, (segment + 1) * {SEGMENT}) - 1)")).alias("draw"))
        .groupBy("queue", F.pmod(F.xxhash64(F.lit(seed), "queue", "draw"), F.col("shards")).alias("shard"))
        .agg(F.count("*").alias("drawn")))
    before = Window.partitionBy("queue").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    # A few bytes stand for all slots of a queue, so the number of tasks is given: going by size, one would do.
    tasks = int(quotas.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    numbered = (draws.withColumn("first", F.coalesce(F.sum("drawn").over(before), F.lit(0)))
                .repartition(tasks, "queue", "shard")
                .select("queue", "shard", F.explode(F.expr("sequence(first, first + drawn - 1)")).alias("slot")))
    whole = F.floor(F.col("source_size") / block)
    place = F.col("slot") % per_pass
    return (numbered.join(quotas, "queue")
            .withColumn("pass", F.floor(F.col("slot") / per_pass)).withColumn("place", place)
            .withColumn("key", F.xxhash64(F.lit(seed), "queue", "pass"))
            .withColumn("block", F.when(F.col("place") >= whole, F.col("place")).otherwise(
                permuted(F.col("place"), whole, F.col("key"))))
            .withColumn("take", F.least(
                F.lit(block), F.col("quota") - F.col("pass") * F.col("source_size") - F.col("place") * block))
            .select("shard", "queue", "pass", "block", "take"))


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: int = 2,
        block: int = BLOCK_WORDS, seed: int = 0) -> DataFrame:
    """What the mix takes of every row of ``docs``.

    Returns ``doc_id``, ``text_hash``, ``size`` in words, ``source_size``, its
    source's ``target`` and ``taken``: the runs of words it gives, each with
    ``shard``, ``pass``, ``first`` word and ``count``.  Equal arguments and
    rows give equal results.  Null and empty texts have size 0 and give
    nothing; the null source is a source; repeated rows count as documents of
    their own.
    """
    sizes = stored(docs.select(
        "doc_id", text_hash(), queue_name().alias("queue"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "sizes")
    quotas = targets(sizes, weights, share, most).withColumn("quota", F.round("target").cast("long"))
    quotas = stored(quotas, "quotas")
    numbered = laid_out(sizes, "size", ["doc_id", "text_hash", "size"])
    # Copies have a start of their own unless they are empty, and then their number tells them apart.
    copies = Window.partitionBy("doc_id", "text_hash", "start").orderBy("size")
    pieces = numbered.withColumn("copy", F.row_number().over(copies)).withColumn(
        "block", F.explode_outer(F.expr(f"if(size > 0, sequence(start div {block}, (start + size - 1) div {block}), null)")))
    begins = F.greatest(F.col("start"), F.col("block") * block)
    ends = F.least(F.col("start") + F.col("size"), F.col("block") * block + F.col("take"))
    run = F.when(F.col("take").isNotNull() & (ends > begins), F.struct("shard", "pass", (begins - F.col("start")).alias("first"),
                                         (ends - begins).alias("count")))
    # The slots come from a few rows but grow with the texts: going by size, the planner would broadcast them.
    return (pieces.join(slots(quotas, block, seed).hint("merge"), ["queue", "block"], "left")
            .groupBy("doc_id", "text_hash", "start", "copy", "queue", "size")
            .agg(F.sort_array(F.collect_list(run)).alias("taken"))
            .join(quotas.select("queue", "source_size", "target"), "queue")
            .select("doc_id", "text_hash", "size", "source_size", "target", "taken"))


def mixed_texts(docs: DataFrame, **options) -> DataFrame:
    """The mix as documents: a row of ``docs`` for each pass that takes words of it.

    ``text`` holds the words taken, with the white space around them, and
    ``n_chars``, where there is such a column, its length.  Rows equal in
    ``doc_id``, ``source`` and ``text`` are told apart by what the mix takes of
    them alone, so all have the other columns of one of them.
    """
    takes = mix(docs, **options).select(
        F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"), "size", "taken",
        F.explode(F.array_distinct(F.col("taken")["pass"])).alias("number"))
    takes = takes.withColumn("taken", F.expr(
        "array_sort(filter(taken, r -> r.pass = number), (a, b) -> cast(sign(a.first - b.first) as int))"))
    whole = F.expr("aggregate(taken, 0L, (n, r) -> n + r.count) = size")
    # The words are looked for only where the mix leaves some out.
    words = f"regexp_extract_all(row.text, '{WORD_AND_SPACE}', 0)".replace("\\", "\\\\")
    parts = F.expr(f"array_join(flatten(transform(array({words}), w -> flatten(transform(taken,"
                   " r -> slice(w, cast(r.first + 1 as int), cast(r.count as int)))))), '')")
    # As one column the rows of ``docs`` share no name with the mix.
    rows = docs.select("doc_id", text_hash(), F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("row"))
    rows = rows.groupBy("doc_id", "text_hash").agg(F.first("row").alias("row"))
    found = rows.join(takes, rows["doc_id"].eqNullSafe(takes["id"]) & (rows["text_hash"] == takes["hash"])).select(
        F.col("row").withField("text", F.when(whole, F.col("row.text")).otherwise(parts)).alias("row"))
    if "n_chars" in docs.columns:
        found = found.withColumn("row", F.col("row").withField(
            "n_chars", F.length("row.text").cast(docs.schema["n_chars"].dataType)))
    return found.select("row.*")
