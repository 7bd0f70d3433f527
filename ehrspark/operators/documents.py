"""Document assembly: pruning, nesting, ordering and parent/child arrays."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ehrspark.schemas import DOCUMENT_SECTION_FIELDS

# Section order inside a document; ascending, NULLs first.  The remaining
# fields only make the order repeatable when the keys tie.
SECTION_SORT_KEYS = ("SectionType", "SectionDate", "SectionTime", "SourceID", "SectionText",
                     "AuthorName", "DiagnosisType", "IsAbnormal")


def prune_blank_sections(sections: DataFrame) -> DataFrame:
    """Drop sections whose text is NULL, or empty or ``-`` after trimming spaces."""
    t = F.trim(F.col("SectionText"))
    return sections.filter(F.col("SectionText").isNotNull() & ~t.isin("", "-"))


def sorted_struct_array(items: Column, fields: Sequence[str]) -> Column:
    """Sort an array of structs (ascending, NULL fields first) and project each
    element to ``fields``.  The structs begin with the fields that they are sorted
    by, so they need no key of their own: a long stay's array is not copied for it."""
    return F.transform(F.array_sort(items), lambda x: F.struct(*[x[f].alias(f) for f in fields]))


def nest_sections(sections: DataFrame, fields: Sequence[str] = DOCUMENT_SECTION_FIELDS,
                  sort_keys: Sequence[str] = SECTION_SORT_KEYS, copied: Sequence[str] = ()) -> DataFrame:
    """``VisitID, sections``: each visit's sections as one ordered array.

    ``collect_list`` aggregates partially before the shuffle on VisitID; the
    sort runs inside each visit's own array.  Equal sections of the types
    ``copied`` come from copies of one record and count once.
    """
    cols = list(dict.fromkeys(list(sort_keys) + list(fields)))
    item = F.struct(*[F.col(c) for c in cols])
    if copied:
        once = F.col("SectionType").isin(*copied)
        items = F.concat(F.collect_list(F.when(~once, item)), F.collect_set(F.when(once, item)))
    else:
        items = F.collect_list(item)
    agg = sections.groupBy("VisitID").agg(items.alias("_items"))
    return agg.select("VisitID", sorted_struct_array(F.col("_items"), fields)
                      .alias("sections"))


def attach_sections(header: DataFrame, nested: DataFrame) -> DataFrame:
    """Left join: a visit with no section keeps its row, with NULL sections."""
    return header.join(nested, "VisitID", "left")


def union_sections(frames: Sequence[DataFrame], columns: Sequence[str]) -> DataFrame:
    """Bag union by name; columns a frame lacks are NULL (IsAbnormal: false)."""
    out = None
    for df in frames:
        sel = []
        for c in columns:
            if c in df.columns:
                sel.append(F.col(c))
            elif c == "IsAbnormal":
                sel.append(F.lit(False).alias(c))
            else:
                sel.append(F.lit(None).alias(c))
        df = df.select(*sel)
        out = df if out is None else out.unionByName(df)
    return out


def history_order() -> list[Column]:
    """History documents: MRN ascending (NULL first), newest visit first."""
    return [F.col("MRN").asc_nulls_first(), F.col("VisitDate").desc(), F.col("VisitID").desc()]


def extract_order() -> list[Column]:
    return [F.col("VisitID").asc()]


def _checkpointed(df: DataFrame) -> DataFrame:
    from ehrspark.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


#: Low bits of an increasing id that count the rows of a partition; the partition is above them.
PLACE_BITS = 33


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Number rows 1, 2, ... in a total ``order`` without a single-partition window.

    Rows are range-partitioned and sorted on the order keys.  Their increasing
    ids then hold the partition and the row's place in it; a checkpoint fixes
    both even if tasks rerun.  The per-partition counts -- one row per
    partition, a size bound that does not grow with the data -- give each
    partition its offset.
    """
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order) \
        .withColumn("_id", F.monotonically_increasing_id())
    ranged = _checkpointed(ranged).withColumn("_part", F.shiftright("_id", PLACE_BITS))
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = F.broadcast(counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off")))
    place = F.col("_id").bitwiseAND((1 << PLACE_BITS) - 1)
    return ranged.join(offsets, "_part").withColumn(name, F.col("_off") + place + 1) \
        .drop("_id", "_part", "_off")


def order_documents(visits: DataFrame, profile: str = "history") -> DataFrame:
    """``position, VisitID, MRN, VisitDate`` in document order."""
    order = history_order() if profile == "history" else extract_order()
    if profile not in ("history", "extract"):
        raise ValueError(f"unknown profile {profile!r}")
    narrow = visits.select("VisitID", "MRN", "VisitDate")
    return with_position(narrow, order).select("position", "VisitID", "MRN", "VisitDate")


def nest_children(parent: DataFrame, children: DataFrame, key: str,
                  fields: Sequence[str], name: str, order_by: Sequence[str]) -> DataFrame:
    """A parent with an ordered array of its children; no children gives ``[]``."""
    cols = list(dict.fromkeys(list(order_by) + list(fields)))
    agg = children.groupBy(key).agg(F.collect_list(F.struct(*cols)).alias("_c"))
    agg = agg.select(key, sorted_struct_array(F.col("_c"), fields).alias(name))
    empty = F.array().cast(agg.schema[name].dataType)
    return parent.join(agg, key, "left").withColumn(name, F.coalesce(F.col(name), empty))


def registration_with_visits(registration: DataFrame, visit: DataFrame,
                             registration_ids=None, spark: SparkSession | None = None
                             ) -> DataFrame:
    """Registrations (all, or those listed) with the array of their visits."""
    reg = registration.select("RegistrationID", "RegistrationNo", "MRN", "GuestID")
    if registration_ids is not None:
        if isinstance(registration_ids, DataFrame):
            reg = reg.join(registration_ids.select("RegistrationID").distinct(),
                           "RegistrationID", "left_semi")
        else:
            ids = [int(i) for i in registration_ids if i is not None]
            reg = reg.filter(F.col("RegistrationID").isin(ids) if ids else F.lit(False))
    fields = ("VisitID", "VisitDate", "VisitTime", "GCVisitStatus", "ServiceUnitName",
              "ParamedicName")
    kids = visit.select("RegistrationID", *fields).join(reg.select("RegistrationID"),
                                                        "RegistrationID", "left_semi")
    return nest_children(reg, kids, "RegistrationID", fields, "visits", ("VisitID",))


def section_counts(sections: DataFrame) -> DataFrame:
    """Per visit and section type: the number of sections and their total text
    length (characters).  Counts and sums combine inside each partition before
    the shuffle, so a visit with very many sections costs one small row per
    partition, never one large task."""
    return sections.groupBy("VisitID", "SectionType").agg(
        F.count(F.lit(1)).alias("section_count"),
        F.sum(F.length("SectionText")).cast("long").alias("text_length"))
