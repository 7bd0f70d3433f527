"""The item master: items by type alias."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ehrspark.codes import DEFAULT_CODES, Codes


def list_items(item_master: DataFrame, item_type: str, codes: Codes = DEFAULT_CODES
               ) -> DataFrame:
    """Non-deleted items of one type alias (trimmed, case-insensitive).

    An unknown or blank alias raises ``ValueError``.  A NULL delete flag is
    not live.  Both predicates are plain comparisons and reach the scan.
    """
    code = codes.item_type_code(item_type)
    return item_master.filter((F.col("GCItemType") == F.lit(code)) &
                              (F.col("IsDeleted") == F.lit(False)))


def item_catalogue(item_master: DataFrame, item_type: str | None = None,
                   codes: Codes = DEFAULT_CODES) -> DataFrame:
    """Non-deleted items with ``item_type``, their type's name; ``item_type`` picks one type.

    Items whose type has no name are left out; a blank or unknown name is an error.
    """
    wanted = codes.item_types if item_type is None else {
        item_type.strip().lower(): codes.item_type_code(item_type)}
    name = F.lit(None).cast("string")
    for alias, code in wanted.items():
        name = F.when(F.col("GCItemType") == F.lit(code), F.lit(alias)).otherwise(name)
    return (item_master.filter((F.col("IsDeleted") == F.lit(False)) & F.col("GCItemType").isin(*wanted.values()))
            .select("ItemID", "ItemName1", "GCItemType", name.alias("item_type")))
