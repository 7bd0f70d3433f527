"""Change requests against a plain replay, one request at a time."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from ehrspark.refdata.alignment import align_settings
from ehrspark.refdata.requests import apply_requests

SETTINGS = "HealthcareID string, ParameterCode string, ParameterValue string"
REQUESTS = "RequestID long, Action string, " + SETTINGS


def replayed(settings, requests):
    table, affected, refused = {(h, c): v for h, c, v in settings}, {}, {}
    for number, action, facility, code, value in sorted(requests, key=lambda r: r[0]):
        key, affected[number] = (facility, code), 0
        if not facility or not code:
            refused[number] = "no key"
        elif action not in ("insert", "update", "delete"):
            refused[number] = "unknown action"
        elif action == "insert" and key in table:
            refused[number] = "key exists"
        elif action == "insert" or key in table:
            affected[number] = 1
            if action == "delete":
                del table[key]
            else:
                table[key] = value
    return table, affected, refused


@pytest.mark.parametrize("block", [4, 1 << 20])
def test_requests_are_carried_out_in_order(spark, scratch, block):
    pick = random.Random(3).choice
    settings = [("001", "A", "x"), ("001", "A", "x"), ("001", "B", None), ("002", "A", "")]
    requests = [(n, pick(["insert", "update", "delete", "Insert", None]), pick(["001", "001", "002", "", None]),
                 pick(["A", "B", "C", "a", None]), pick(["1", "2", "", None])) for n in range(-20, 400)]
    requests += [(500, "insert", "009", "N", "5"), (501, "insert", "009", "N", "7"), (502, "update", "009", "N", "8")]
    found = apply_requests(spark.createDataFrame(settings, SETTINGS), spark.createDataFrame(requests[::-1], REQUESTS),
                           f"{scratch}/new", block)
    table, affected, refused = replayed(settings, requests)
    rows = found.table.collect()
    assert len(rows) == len(table) and {(r[0], r[1]): r[2] for r in rows} == table
    assert table["009", "N"] == "8"
    assert {r.RequestID: r.affected for r in found.affected.collect()} == affected
    assert {r.RequestID: r.reason for r in found.refused.collect()} == refused


def test_no_requests_keep_the_table(spark, scratch):
    settings = spark.createDataFrame([("001", "A", "x")], SETTINGS)
    found = apply_requests(settings, spark.createDataFrame([], REQUESTS), f"{scratch}/new")
    assert [tuple(r) for r in found.table.collect()] == [("001", "A", "x")]
    assert found.refused.count() == 0


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_alignment_leaves_nothing_to_align(spark, data_dir, dataset, scratch):
    table = spark.read.parquet(f"{data_dir}/{dataset}/setting_parameter.parquet")
    changes = align_settings(table).withColumn("RequestID", F.monotonically_increasing_id())
    assert changes.count() > 0
    result = apply_requests(table, changes, f"{scratch}/aligned")
    assert result.refused.count() == 0 and align_settings(result.table).count() == 0


def test_alignment_of_made_up_settings(spark):
    rows = [("A", "x", "1"), ("A", "y", None), ("A", "x", "1"), ("B", "x", "1 "), ("B", "z", "3"), ("C", "x", "1"),
            ("C", "y", None), ("", "x", "9"), ("D", None, "9")]
    table = spark.createDataFrame(rows, "HealthcareID string, ParameterCode string, ParameterValue string")
    assert {tuple(r) for r in align_settings(table).collect()} == {
        ("B", "x", "update", "1"), ("B", "y", "insert", None), ("B", "z", "delete", None)}
    with pytest.raises(ValueError):
        align_settings(table, "D")
    assert align_settings(table.limit(0)).count() == 0
