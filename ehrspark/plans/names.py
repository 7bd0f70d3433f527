"""Name search with an index, for many names at once.

The index lists, for every piece of up to six letters, the distinct names that
hold it.  Shorter pieces would each be shared by a fixed part of all names.  A search looks up the rarest of its own pieces and checks only the names
found there, so it doesn't read every name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ehrspark.functions.identity import patient_key
from ehrspark.sources.catalog import Catalog
from ehrspark.sources.outputs import replace_own_folder

#: So many different pieces are filtered in the scan of the index; more are joined only.
FILTERED = 10

#: Letters of the longest pieces.
LONGEST = 6
#: The pieces of a name; the empty one serves searches that consist of wildcards.
HELD = f"""array_distinct(flatten(transform(sequence(0, length(FullName)), i ->
    transform(sequence(0, {LONGEST}), size -> substring(lower(FullName), i + 1, size)))))"""
#: The longest pieces between the wildcards of a search.
SOUGHT = """flatten(transform(filter(runs, r -> length(r) >= size), r ->
    transform(sequence(1, length(r) - size + 1), i -> substring(r, i, size))))"""


def write_name_index(catalog: Catalog, path: str) -> None:
    """Write the index over the names of all patients and guests, replacing an earlier one in ``path``.

    Write it again when names have been added or changed.
    """
    names = (catalog.table("patient").select("FullName").unionAll(catalog.table("guest").select("FullName"))
             .where("FullName is not null").distinct().withColumn("name_id", F.xxhash64("FullName")))

    def write(folder: str) -> None:
        names.repartitionByRange("name_id").sortWithinPartitions("name_id").write.parquet(f"{folder}/names")
        pieces = names.select(F.explode(F.expr(HELD)).alias("piece"), "name_id")
        pieces.repartitionByRange("piece", "name_id").sortWithinPartitions("piece", "name_id").write.parquet(f"{folder}/pieces")
        written = catalog.spark.read.parquet(f"{folder}/pieces")
        written.groupBy("piece").agg(F.count("*").alias("names")).write.parquet(f"{folder}/frequencies")

    replace_own_folder(catalog.spark, path, write)


def find_names(spark: SparkSession, path: str, searches: DataFrame) -> DataFrame:
    """``search, FullName``: the names of the index in ``path`` that contain each ``search``.

    Case doesn't count, ``%`` and ``_`` are wildcards and outer blanks are ignored.
    A search that is NULL or blank finds nothing; repeated ones count once.
    """
    pieces, names, frequencies = (spark.read.parquet(f"{path}/{t}") for t in ("pieces", "names", "frequencies"))
    wanted = (searches.select("search").distinct().withColumn("needle", F.expr(r"regexp_replace(search, r'^\s+|\s+$', '')"))
              .where("needle <> ''").withColumn("runs", F.split(F.lower("needle"), "[%_]"))
              .withColumn("size", F.expr(f"least({LONGEST}, array_max(transform(runs, r -> length(r))))")))
    rarest = (wanted.select("search", "needle", F.explode(F.expr(SOUGHT)).alias("piece")).join(frequencies, "piece", "left")
              .groupBy("search", "needle").agg(F.min(F.struct(F.coalesce("names", F.lit(0)), "piece")).alias("rarest"))
              .select("search", "needle", "rarest.piece"))
    few = [r.piece for r in rarest.select("piece").distinct().limit(FILTERED + 1).collect()]
    if len(few) <= FILTERED:
        pieces = pieces.where(F.col("piece").isin(few))
    pattern = r"concat('%', replace(needle, r'\', r'\\'), '%')"
    return rarest.join(pieces, "piece").join(names, "name_id").where(f"FullName ilike {pattern}").select("search", "FullName")


def search_names(catalog: Catalog, path: str, searches: DataFrame) -> DataFrame:
    """``search, RegistrationID, patient_key, FullName`` for every ``search``.

    These are the registrations that
    :func:`~ehrspark.operators.cohort.search_patient_or_guest` finds for one name:
    by the patient's name, or by the guest's where a registration has no MRN.
    """
    found = find_names(catalog.spark, path, searches)
    reg = catalog.table("registration").select("RegistrationID", "MRN", "GuestID")
    patients = found.join(catalog.table("patient").select("MRN", "FullName"), "FullName").join(
        reg.select("RegistrationID", "MRN"), "MRN").withColumn("patient_key", F.col("MRN").cast("string"))
    guests = found.join(catalog.table("guest").select("GuestID", "FullName"), "FullName").join(
        reg.where("MRN is null"), "GuestID").withColumn("patient_key", patient_key(F.col("MRN"), F.col("GuestID")))
    columns = ["search", "RegistrationID", "patient_key", "FullName"]
    return patients.select(columns).unionAll(guests.select(columns))
