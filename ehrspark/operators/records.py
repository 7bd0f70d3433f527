"""Clinical record preparation: soft-delete rules, de-duplication and the
per-order result lists (laboratory, imaging) and per-patient allergy lists.

Detail lists are aggregated per order key with a single shuffle: the
aggregation collects the distinct detail rows of each key (exact copies
collapse inside the set) and the ordering and joining happen inside the row
with higher-order functions, so no list is ever sorted outside its own key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ehrspark.codes import DEFAULT_CODES, Codes
from ehrspark.functions.text import concat_text, not_blank

# Columns that identify one laboratory order line.
LAB_ORDER_COLUMNS = ("TransactionID", "ItemID", "VisitID", "MRN", "TransactionDate",
                     "TransactionTime", "ParamedicName", "ItemName1")


def live(c: str = "IsDeleted") -> Column:
    """Live record: the delete flag is false; NULL is not live."""
    return F.col(c) == F.lit(False)


def restrict(df: DataFrame, visits: DataFrame, key: str = "VisitID",
             visit_key: str = "VisitID") -> DataFrame:
    """Keep rows whose ``key`` is a VisitID of ``visits`` (a semi join).

    The join is planned by Spark: a broadcast when the visit ids are small
    enough at run time (adaptive execution), a shuffle join otherwise, with
    adaptive skew splitting for a visit that holds many records.
    """
    ids = visits.select(F.col(visit_key).alias(key))
    return df.join(ids, key, "left_semi").select(*df.columns)


def dedupe_lab_orders(charge_order: DataFrame, kept: DataFrame | None) -> DataFrame:
    """Live LAB order lines of kept visits (None: of all), one row per distinct order line."""
    lines = charge_order.filter((F.col("OrderKind") == F.lit("LAB")) & live())
    lines = lines.select(*LAB_ORDER_COLUMNS).distinct()
    return lines if kept is None else restrict(lines, kept)


def _lab_line_parts(codes: Codes, field: Callable[[str], Column] = F.col):
    r = F.coalesce(field("TextValue"), field("MetricResultValue").cast("string"))
    flag = F.when(field("ResultFlag").isNotNull() &
                  (field("ResultFlag") != F.lit(codes.normal_result_flag)),
                  F.concat(F.lit(" ("), field("ResultFlag"), F.lit(")")))
    ref = (F.when(not_blank(field("ReferenceRange")),
                  F.concat(F.lit(" [ref: "), field("ReferenceRange"), F.lit("]")))
           .when(field("GCLabTestResultType") == F.lit(codes.numeric_lab_test),
                 concat_text(" [ref: ", field("MinMetricNormalValue").cast("string"), " - ",
                             field("MaxMetricNormalValue").cast("string"), "]"))
           .otherwise(concat_text(" [ref: ", field("TextNormalValue"), "]")))
    head = [field("FractionName1"), " = ", r, " ", field("MetricUnit"), flag]
    abnormal = F.coalesce(field("ResultFlag").isNotNull() &
                          (field("ResultFlag") != F.lit(codes.normal_result_flag)),
                          F.lit(False))
    return concat_text(*head, ref), concat_text(*head), abnormal


def lab_result_lines(lab_result: DataFrame, codes: Codes = DEFAULT_CODES,
                     orders: DataFrame | None = None) -> DataFrame:
    """Per ``(ChargeTransactionID, ItemID)``: ``result_text`` (full lines with
    reference ranges, ordered by item and fraction display order, then text),
    ``result_text_short`` (no range, ordered by item display order, then
    text) and ``is_abnormal``.

    ``orders`` (``TransactionID, ItemID``) restricts results to those orders
    before aggregating, for small cohorts.
    """
    res = lab_result
    if orders is not None:
        keys = orders.select(F.col("TransactionID").alias("ChargeTransactionID"), "ItemID")
        res = res.join(keys.distinct(), ["ChargeTransactionID", "ItemID"], "left_semi")
    # The lines are put together after the shuffle, which moves each stored value once.
    stored = F.struct(*[c for c in lab_result.columns if c not in ("ChargeTransactionID", "ItemID")])
    agg = res.groupBy("ChargeTransactionID", "ItemID").agg(
        F.collect_set(stored).alias("rows"), F.max(_lab_line_parts(codes)[2]).alias("is_abnormal"))
    full_sorted = F.array_sort(F.transform("rows", lambda x: F.struct(
        x["ItemDisplayOrder"], x["FractionDisplayOrder"], _lab_line_parts(codes, x.getField)[0].alias("line"))))
    short_sorted = F.array_sort(F.transform("rows", lambda x: F.struct(
        x["ItemDisplayOrder"], _lab_line_parts(codes, x.getField)[1].alias("short"))))
    return agg.select(
        "ChargeTransactionID", "ItemID",
        F.array_join(F.transform(full_sorted, lambda x: x["line"]), "; ").alias("result_text"),
        F.array_join(F.transform(short_sorted, lambda x: x["short"]), "; ")
        .alias("result_text_short"),
        "is_abnormal")


def imaging_result_lines(imaging_result: DataFrame,
                         orders: DataFrame | None = None) -> DataFrame:
    """Per ``(ChargeTransactionID, ItemID)`` over the Details of every report
    header of the transaction: the result texts joined by ``'; '``, ordered by
    value, a NULL text printed as an empty item."""
    hd = imaging_result
    if orders is not None:
        keys = orders.select(F.col("TransactionID").alias("ChargeTransactionID")).distinct()
        hd = hd.join(keys, "ChargeTransactionID", "left_semi")
    items = (hd.select("ChargeTransactionID", F.explode("Details").alias("d"))
             .select("ChargeTransactionID", F.col("d.ItemID").alias("ItemID"),
                     F.coalesce(F.col("d.TestResult1"), F.lit("")).alias("t")))
    return items.groupBy("ChargeTransactionID", "ItemID").agg(
        F.array_join(F.array_sort(F.collect_list("t")), "; ").alias("result_text"))


def live_allergies(patient: DataFrame) -> DataFrame:
    """One row per live element of ``patient.Allergies`` (delete flag false or
    NULL), with its 1-based position; allergens are copied as stored."""
    items = patient.select("MRN", F.posexplode("Allergies").alias("pos", "a"))
    return (items.filter(F.col("a").isNotNull() &
                         (F.coalesce(F.col("a.IsDeleted"), F.lit(False)) == F.lit(False)))
            .select("MRN", (F.col("pos") + 1).cast("int").alias("position"),
                    F.col("a.Allergen").alias("Allergen"),
                    F.col("a.IsDeleted").alias("IsDeleted")))


def allergy_texts(patient: DataFrame) -> DataFrame:
    """``MRN, allergy_text`` for every patient with at least one live allergy:
    ``'Alergi: '`` and the live, non-NULL allergens ordered by value.

    Computed inside each patient row with array functions -- no shuffle.
    """
    live_items = F.filter("Allergies", lambda a: a.isNotNull() &
                          (F.coalesce(a["IsDeleted"], F.lit(False)) == F.lit(False)))
    names = F.array_sort(F.filter(F.transform("live", lambda a: a["Allergen"]),
                                  lambda s: s.isNotNull()))
    return (patient.select("MRN", live_items.alias("live"))
            .filter(F.size("live") > 0)
            .select("MRN", F.concat(F.lit("Alergi: "), F.array_join(names, "; "))
                    .alias("allergy_text")))


def diagnoses_of_kept_visits(diagnosis: DataFrame, kept: DataFrame) -> DataFrame:
    """Diagnosis records (deleted ones too, copies once) of kept visits, with
    the record's MRN and the visit's MRN side by side, neither corrected."""
    dx = diagnosis.select("ID", "VisitID", F.col("MRN").alias("record_MRN"), "DiagnoseName",
                          "IsDeleted").distinct()
    visits = kept.select("VisitID", F.col("MRN").alias("visit_MRN"), "VisitDate")
    return dx.join(visits, "VisitID").select("ID", "VisitID", "record_MRN", "visit_MRN",
                                             "VisitDate", "DiagnoseName", "IsDeleted")


def abnormal_lab_results(charge_order: DataFrame, lab_result: DataFrame, kept: DataFrame,
                         codes: Codes = DEFAULT_CODES) -> DataFrame:
    """Flagged laboratory results of kept visits, one row per distinct result
    line whose ResultFlag is set (not NULL, not normal), with its order line.

    Results are filtered to flagged lines first (the flag predicate reaches
    the scan), then joined to the distinct live LAB order lines of kept
    visits on (transaction, item).
    """
    flagged = lab_result.filter(F.col("ResultFlag").isNotNull() &
                                (F.col("ResultFlag") != F.lit(codes.normal_result_flag)))
    full, _, _ = _lab_line_parts(codes)
    lines = flagged.distinct().select(
        F.col("ChargeTransactionID").alias("TransactionID"), "ItemID", "FractionName1",
        F.coalesce(F.col("TextValue"), F.col("MetricResultValue").cast("string")).alias("result"),
        "MetricUnit", "ResultFlag", full.alias("line"))
    orders = dedupe_lab_orders(charge_order, kept).select(
        "TransactionID", "ItemID", "VisitID", "TransactionDate", "ItemName1").distinct()
    return orders.join(lines, ["TransactionID", "ItemID"]).select(
        "VisitID", "TransactionID", "ItemID", "TransactionDate", "ItemName1", "FractionName1",
        "result", "MetricUnit", "ResultFlag", "line")
