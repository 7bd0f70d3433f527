"""A master index of persons: records of one person under several numbers get one key.

Two records match if the dates of birth are equal, the genders don't differ and
the names are at most two edits apart, whatever the order of their words.
Names that close become equal when each loses at most two characters, so
records meet by what is left of their names.  Such groups stay small even if a
placeholder date of birth covers a large part of all records.  In long names,
one of three pieces must be unchanged and has moved by two places at most.
Either way the distance is then checked exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ehrspark.plans.extract import unique_output_path
from ehrspark.session import ensure_checkpoint_dir, output_root

EDITS = 2
#: Names up to this length meet by what is left without two characters, longer ones by pieces.
SHORT = 40

LEFT_OVER = """array_distinct(flatten(transform(sequence(0, length(name)), i -> transform(sequence(i, length(name)), j ->
    xxhash64(DateOfBirth, concat(substring(name, 1, greatest(i - 1, 0)), substring(name, i + 1, greatest(j - i - 1, 0)),
                                 substring(name, j + 1)))))))"""
#: The pieces of a name as long as ``size``, found up to ``moved`` places beside their own.
PIECES = """flatten(transform(sequence(length(name) - {0}, length(name) + {0}), size -> flatten(transform(sequence(0, 2), i ->
    transform(sequence(-{0}, {0}), moved -> xxhash64(DateOfBirth, size, i, substring(
        name, size * i div 3 + moved + 1, size * (i + 1) div 3 - size * i div 3)))))))"""


def comparable_name(name: str) -> Column:
    """A name in lower case with its words in order; empty for a blank one."""
    words = F.filter(F.split(F.lower(F.col(name)), r"\s+"), lambda w: w != "")
    return F.array_join(F.array_sort(words), " ")


def connected(links: DataFrame) -> DataFrame:
    """``node, group`` for all ends of the links ``a, b``; ``group`` is the smallest node that links lead to.

    In each round a node hands the smallest group that its neighbours belong to
    on to its own group as well, so whole groups move and few rounds suffice.
    Rounds are written to shared storage, which also keeps the plans short.
    """
    spark = links.sparkSession
    folder = unique_output_path(output_root(spark), "person-groups")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    both = stored(links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    groups, before, number = both.select(F.col("a").alias("node"), F.col("a").alias("group")).distinct(), None, 0
    while True:
        above = groups.select(F.col("node").alias("group"), F.col("group").alias("top"))
        tops = groups.join(above, "group").select("node", "group", "top")
        near = (both.join(tops.select(F.col("node").alias("b"), "top"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("top").alias("near")))
        moves = tops.join(near, "node").select(F.explode(F.array(
            F.struct("node", F.least("top", "near").alias("group")),
            F.struct(F.col("group").alias("node"), F.col("near").alias("group")))).alias("move"))
        groups = stored(moves.groupBy("move.node").agg(F.min("move.group").alias("group")), f"round-{number}")
        # Groups only ever get smaller, so an equal sum means that none has moved.
        now = groups.agg(F.sum(F.col("group").cast("decimal(38,0)"))).first()[0]
        if now == before:
            return groups
        before, number = now, number + 1


def matches(people: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of ``id`` whose name, ``DateOfBirth`` and ``Gender`` match; ``people`` are distinct."""
    short = people.where(F.length("name") <= SHORT).select("id", F.explode(F.expr(LEFT_OVER)).alias("key"))
    long = people.where(F.length("name") > SHORT - EDITS)
    own, near = (long.select("id", F.explode(F.expr(PIECES.format(reach))).alias("key")) for reach in (0, EDITS))

    def meet(left: DataFrame, right: DataFrame) -> DataFrame:
        # A name has many keys, so going by the size of the names the planner would broadcast them all.
        pairs = left.withColumnRenamed("id", "l").join(right.withColumnRenamed("id", "r").hint("merge"), "key").where("l <> r")
        return pairs.select(F.least("l", "r").alias("a"), F.greatest("l", "r").alias("b"))

    pairs = meet(short, short).unionAll(meet(own, near)).distinct()
    for end in "ab":
        pairs = pairs.join(people.select(F.col("id").alias(end), F.struct("name", "DateOfBirth", "Gender").alias(f"{end}_is")), end)
    return pairs.where("a_is.DateOfBirth = b_is.DateOfBirth and coalesce(a_is.Gender = b_is.Gender, true)"
                       f" and levenshtein(a_is.name, b_is.name) <= {EDITS}").select("a", "b")


def person_index(records: DataFrame) -> DataFrame:
    """``patient_key, person_key, records`` for each row of ``records``.

    ``records`` has ``patient_key``, ``name``, ``DateOfBirth``, ``Gender`` and
    ``precedence``.  A person is all records that matches link, over any number of
    steps; the one with the lowest ``precedence`` gives ``person_key``, and
    ``records`` counts them.  Gender ``U`` or NULL matches any.  A record without a
    name or a date of birth is a person of its own.
    """
    ensure_checkpoint_dir(records.sparkSession)
    same = ["name", "DateOfBirth", "Gender"]
    records = records.select("patient_key", "precedence", comparable_name("name").alias("name"), "DateOfBirth",
                             F.expr("coalesce(nullif(Gender, 'U'), '')").alias("Gender"))
    known = F.expr("name <> '' and DateOfBirth is not null")
    people = (records.where(known).select(same).distinct()
              .withColumn("id", F.monotonically_increasing_id()).checkpoint())
    groups = connected(matches(people.withColumn("Gender", F.expr("nullif(Gender, '')"))))
    person = people.join(groups, people.id == groups.node, "left").select(*same, F.coalesce("group", "id").alias("person"))
    found = records.where(known).join(person, same).select("patient_key", "precedence", "person")
    keys = found.groupBy("person").agg(F.min_by("patient_key", "precedence").alias("person_key"), F.count("*").alias("records"))
    alone = records.where(~F.coalesce(known, F.lit(False))).select(
        "patient_key", F.col("patient_key").alias("person_key"), F.lit(1).cast("long").alias("records"))
    return found.join(keys, "person").select("patient_key", "person_key", "records").unionAll(alone)
