"""Named relational rules on hand-built rows (values made up for the tests)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ehrspark.operators import relational as R


def test_live_rules(spark):
    df = spark.createDataFrame([(1, False, None), (2, None, "x"), (3, True, None)],
                               "id int, IsDeleted boolean, VoidReason string")
    def ids(d):
        return sorted(r.id for r in d.collect())

    assert ids(R.filter_live(df)) == [1]
    assert ids(R.filter_live(df, "deleted_false_or_null")) == [1, 2]
    assert ids(R.filter_live(df, "not_void")) == [1, 3]
    with pytest.raises(ValueError):
        R.filter_live(df, "other")


def test_exclude_status_drops_null(spark):
    df = spark.createDataFrame([(1, "A"), (2, None), (3, "B")], "id int, s string")
    assert sorted(r.id for r in R.exclude_status(df, "s", ["B"]).collect()) == [1]
    assert sorted(r.id for r in R.exclude_status(df, "s", []).collect()) == [1, 3]


def test_classify_first_match(spark):
    df = spark.createDataFrame([(True, True), (None, True), (False, None)], "a boolean, b boolean")
    out = df.select(R.classify([(F.col("a"), "A"), (F.col("b"), "B")], "other").alias("c"))
    assert [r.c for r in out.collect()] == ["A", "B", "other"]


def test_any_flag_and_ordered_agg(spark):
    df = spark.createDataFrame([("r1", 2, "b", "x"), ("r1", 1, "a", None), ("r1", None, "z", "y"),
                                ("r2", 1, None, None)], "k string, o int, t string, f string")
    flags = {r.k: r.flag for r in R.any_flag(df, ["k"], F.col("f").isNotNull()).collect()}
    assert flags == {"r1": 1, "r2": 0}
    texts = {r.k: r.text for r in R.ordered_string_agg(df, ["k"], F.col("t"), [F.col("o")])
             .collect()}
    assert texts == {"r1": "z; a; b", "r2": ""}


def test_join_shapes(spark):
    visits = spark.createDataFrame([(1, 10), (2, None)], "VisitID long, MRN long")
    recs = spark.createDataFrame([(1, "a"), (1, "b"), (3, "c")], "VisitID long, t string")
    assert R.join_to_visits(recs, visits.union(visits)).count() == 2
    assert R.join_optional(visits, recs, "VisitID").count() == 3
    assert R.anti_join_fallback(visits, recs).collect()[0].VisitID == 2
    facts = spark.createDataFrame([(10, "Alergi: Udang")], "MRN long, fact string")
    assert [r.fact for r in R.spread_patient_fact(visits, facts).collect()] == ["Alergi: Udang"]
    orders = spark.createDataFrame([(5, 7)], "TransactionID long, ItemID long")
    bridge = spark.createDataFrame([(5, 100), (5, 100)], "ChargeTransactionID long, ID long")
    details = spark.createDataFrame([(100, 7, "ok"), (100, 8, "no")],
                                    "ID long, ItemID long, TestResult1 string")
    joined = R.join_via_bridge(orders, bridge, details, "TransactionID", "ChargeTransactionID",
                               "ID", "ID", "ItemID")
    assert [r.TestResult1 for r in joined.collect()] == ["ok"]
