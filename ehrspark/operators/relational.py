"""Small relational rules shared by the builders, each with its NULL semantics.

These are the named forms of patterns the section builders and plans apply:
soft-delete rules, status exclusion, first-match classification, conditional
flags, ordered string aggregation and the join shapes between records,
visits and patients.  Every one is a plain DataFrame or Column expression.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LIVE_RULES = ("deleted_false", "deleted_false_or_null", "not_void")


def filter_live(df: DataFrame, rule: str = "deleted_false", column: str | None = None
                ) -> DataFrame:
    """Soft-delete rules.

    ``deleted_false``: ``IsDeleted`` is false; NULL is not live (clinical records).
    ``deleted_false_or_null``: false or NULL is live (allergies).
    ``not_void``: ``VoidReason`` is NULL (nutrition orders).
    """
    if rule == "deleted_false":
        return df.filter(F.col(column or "IsDeleted") == F.lit(False))
    if rule == "deleted_false_or_null":
        return df.filter(F.coalesce(F.col(column or "IsDeleted"), F.lit(False)) == F.lit(False))
    if rule == "not_void":
        return df.filter(F.col(column or "VoidReason").isNull())
    raise ValueError(f"unknown rule {rule!r}; use one of {LIVE_RULES}")


def exclude_status(df: DataFrame, column: str, codes: Iterable[str]) -> DataFrame:
    """Drop rows whose status is one of ``codes``; a NULL status is dropped too
    (``NOT IN`` is never true for NULL)."""
    if isinstance(codes, str):
        raise TypeError("codes must be a list of codes, not one text")
    codes = [c for c in codes if c is not None]
    cond = F.col(column).isNotNull()
    if codes:
        cond = cond & ~F.col(column).isin(codes)
    return df.filter(cond)


def classify(rules: Sequence[tuple[Column, str]], default: str | None) -> Column:
    """First-match ``CASE``: the label of the first true condition, else ``default``.
    A NULL condition counts as not matched."""
    if not rules:
        return F.lit(default)
    out = F.when(F.coalesce(rules[0][0], F.lit(False)), F.lit(rules[0][1]))
    for cond, label in rules[1:]:
        out = out.when(F.coalesce(cond, F.lit(False)), F.lit(label))
    return out.otherwise(F.lit(default))


def any_flag(df: DataFrame, keys: Sequence[str], predicate: Column, name: str = "flag"
             ) -> DataFrame:
    """Per key, 1 when the predicate holds on any row, else 0 (conditional max;
    partial aggregation before the shuffle)."""
    hit = F.when(F.coalesce(predicate, F.lit(False)), 1).otherwise(0)
    return df.groupBy(*keys).agg(F.max(hit).cast("int").alias(name))


def ordered_string_agg(df: DataFrame, keys: Sequence[str], item: Column,
                       order: Sequence[Column] = (), sep: str = "; ",
                       name: str = "text") -> DataFrame:
    """Per key, the items joined by ``sep`` in ``order`` (ascending, NULLs
    first), ties by the item text; NULL items are skipped.  Keys with no row
    get no output row (a left join then gives NULL, like an empty aggregate).

    Items are collected per key (partial aggregation before the shuffle) and
    sorted inside the key's own row.
    """
    order = list(order)
    fields = [o.alias(f"o{i}") for i, o in enumerate(order)] + [item.alias("item")]
    agg = df.groupBy(*keys).agg(F.collect_list(F.struct(*fields)).alias("_items"))
    items = F.transform(F.array_sort("_items"), lambda x: x["item"])
    return agg.select(*keys, F.array_join(items, sep).alias(name))


def join_to_visits(records: DataFrame, visits: DataFrame, key: str = "VisitID") -> DataFrame:
    """Records of the selected visits (semi join: record columns only, no fan-out)."""
    return records.join(visits.select(F.col("VisitID").alias(key)).distinct(), key,
                        "left_semi").select(*records.columns)


def join_optional(left: DataFrame, right: DataFrame, keys: Sequence[str] | str) -> DataFrame:
    """Left join: every left row stays, unmatched right columns are NULL."""
    return left.join(right, keys if isinstance(keys, str) else list(keys), "left")


def anti_join_fallback(fallback: DataFrame, primary: DataFrame, key: str = "VisitID"
                       ) -> DataFrame:
    """Fallback rows only for keys with no primary row."""
    return fallback.join(primary.select(key), key, "left_anti").select(*fallback.columns)


def join_via_bridge(orders: DataFrame, bridge: DataFrame, details: DataFrame,
                    order_key: str, bridge_key: str, bridge_id: str, detail_id: str,
                    item_key: str) -> DataFrame:
    """Order lines -> report headers (by transaction) -> report details (by
    header id and item).  Bridge pairs are made distinct first, which keeps
    ``IN`` semantics: a header listed twice does not double its details."""
    pairs = bridge.select(F.col(bridge_key).alias(order_key),
                          F.col(bridge_id).alias(detail_id)).distinct()
    return orders.join(pairs, order_key).join(details, [detail_id, item_key])


def spread_patient_fact(visits: DataFrame, facts: DataFrame, key: str = "MRN") -> DataFrame:
    """A patient-level value repeated on each of that patient's visits (inner
    join on the patient key; visits without a key get nothing)."""
    return visits.filter(F.col(key).isNotNull()).join(facts, key)
