"""What changed between two exports of visit documents.

Records arrive late and are corrected, so a retrieval index built from an
export goes stale.  Only a digest of each document is compared, and only the
documents that differ are fetched whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ehrspark.session import ensure_checkpoint_dir

#: Most changed documents whose ids are sent to all tasks: 8 bytes each, 64 MB in all.
LISTED = 8_000_000
#: Ids in one row of that list.
LIST_LENGTH = 64


def document_digest(docs: DataFrame, bag: str = "sections") -> Column:
    """Equal for documents whose fields are equal and whose ``bag`` holds the same
    elements equally often, in any order.  A missing value differs from an empty one."""
    fields = [F.col(c) for c in docs.columns if c != bag]
    return F.sha2(F.to_json(F.struct(*fields, F.sort_array(bag).alias(bag))), 256)


def changed_documents(current: DataFrame, changes: DataFrame) -> DataFrame:
    """The documents of ``current`` that ``changes`` names, with their ``change``: ``added`` or ``changed``.

    Up to ``LISTED`` changes go to the documents as packed lists of ids, so that documents
    that are still the same are not shuffled; more are left to a join that shuffles both.
    """
    count = changes.count()
    if count > LISTED:
        return current.join(changes, "visit_id")
    place = F.pmod(F.xxhash64("visit_id"), F.lit(count // LIST_LENGTH + 1)).alias("place")
    ids = {kind: F.collect_list(F.when(F.col("change") == kind, F.col("visit_id"))) for kind in ("added", "changed")}
    lists = changes.groupBy(place).agg(*(found.alias(f"{kind}_ids") for kind, found in ids.items()))
    found = F.concat(*(F.array_repeat(F.lit(kind), F.size(F.filter(f"{kind}_ids", lambda i: i == F.col("visit_id"))))
                       for kind in ids))
    return current.withColumn("place", place).join(F.broadcast(lists), "place").select(
        *current.columns, F.explode(found).alias("change"))


def export_changes(previous: DataFrame, current: DataFrame) -> DataFrame:
    """One row for each ``visit_id`` whose document is not the same in both exports.

    ``change`` is ``added``, ``changed`` or ``removed``; the other columns hold
    the current document, NULL for a removed one.  Taking the removed documents
    out of ``previous`` and putting the others in gives ``current``.  Both
    exports have one document for each ``visit_id`` and the same columns in any
    order; ``current`` should be a written export, as it is read twice.
    The ids of the changes are stored in the session's checkpoint folder.
    """
    ensure_checkpoint_dir(current.sparkSession)
    rest = [c for c in current.columns if c != "visit_id"]
    before, now = (docs.select("visit_id", document_digest(docs).alias(name)) for docs, name in (
        (previous.select(current.columns), "before"), (current, "now")))
    changes = before.join(now, "visit_id", "full_outer").where("not (before <=> now)").select(
        "visit_id", F.expr("case when before is null then 'added' when now is null then 'removed' else 'changed' end")
        .alias("change")).checkpoint()
    removed = changes.where("change = 'removed'").select(
        "visit_id", "change", *(F.lit(None).cast(current.schema[c].dataType).alias(c) for c in rest))
    documents = changed_documents(current, changes.where("change <> 'removed'"))
    return documents.select("visit_id", "change", *rest).unionAll(removed)
