"""Where every clinical record ends up: in a document, or left out for one reason."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ehrspark.codes import DEFAULT_CODES, Codes
from ehrspark.sources.catalog import Catalog

_LIVE_ITEMS = "coalesce(size(filter({}, x -> x.IsDeleted = false)), 0) > 0"

#: When a live record of each table has a text; the texts of the other tables are never blank.
HAS_TEXT = {
    "chief_complaint": "true",
    "visit_note": "coalesce(trim(NoteText), '') not in ('', '-')",
    "diagnosis": "true",
    "observation": f"case ObservationKind when 'VITAL' then {_LIVE_ITEMS.format('VitalSigns')}"
                   f" when 'ROS' then {_LIVE_ITEMS.format('Systems')} else false end",
    "charge_order": "OrderKind in ('LAB', 'IMAGING')",
    "medication": "true",
}


def record_ledger(catalog: Catalog, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """``source_table``, ``SourceID``, ``VisitID`` and ``reason`` of every clinical record.

    A record is a distinct row of its table.  ``reason`` is NULL for a record
    that has a section in the documents, else the first that holds: ``deleted``,
    ``no delete flag``, ``no visit``, ``cancelled visit``, ``no visit status``,
    ``typed note`` or ``no text``.  Copies are found by a digest, so the texts
    themselves are not shuffled.
    """

    def records(name: str) -> DataFrame:
        table = catalog.table(name)
        deleted = "IsDeleted" if "IsDeleted" in table.columns else "false"
        typed = "GCNoteType is not null" if name == "visit_note" else "false"
        return table.select(
            F.lit(name).alias("source_table"), F.col(table.columns[0]).cast("string").alias("SourceID"), "VisitID",
            F.expr(f"case when {deleted} then 'deleted' when {deleted} is null then 'no delete flag' end").alias("flag"),
            F.expr(f"case when {typed} then 'typed note' when not ({HAS_TEXT[name]}) then 'no text' end").alias("content"),
            F.sha2(F.to_json(F.struct(*table.columns)), 256).alias("digest")).distinct().drop("digest")

    visits = catalog.table("visit").select("VisitID", F.col("GCVisitStatus").alias("status"), F.lit(True).alias("known"))
    cancelled = F.col("status").isin(*codes.excluded_visit_status)
    of_visit = (F.when(F.col("known").isNull(), "no visit").when(cancelled, "cancelled visit")
                .when(F.col("status").isNull(), "no visit status"))
    return reduce(DataFrame.unionAll, map(records, HAS_TEXT)).join(visits, "VisitID", "left").select(
        "source_table", "SourceID", "VisitID", F.coalesce("flag", of_visit, "content").alias("reason"))


def unexported_records(catalog: Catalog, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """The records that reach no document, each with its reason (see :func:`record_ledger`)."""
    return record_ledger(catalog, codes).where("reason is not null")
