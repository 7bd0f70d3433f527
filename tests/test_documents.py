"""Documents, JSON, reference data, logs and the incremental export."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from ehrspark import jobs, refdata
from ehrspark.logs import search_logs
from ehrspark.operators.documents import registration_with_visits
from ehrspark.streaming import extract_incremental, read_incremental_output
from tests.compare import spark_rows
from tests.tiny import catalog, visit


def test_histories_survive_repartitioning(spark, small):
    cat = jobs.catalog(spark, small)
    docs = jobs.all_patient_histories(spark, small)
    assert spark_rows(docs.repartition(3)) == spark_rows(docs)
    assert docs.select("VisitID").distinct().count() == docs.count()
    assert cat is not None


def test_pages_concatenate_to_the_full_export(spark, small, scratch):
    cat = jobs.catalog(spark, small)
    first = spark_rows(jobs.extract_all_visits(spark, small,
                                               out_path=os.path.join(scratch, "all")))
    again = spark_rows(jobs.extract_all_visits(spark, small,
                                               out_path=os.path.join(scratch, "all")))
    assert first == again
    loop = jobs.extract_paged_loop(spark, small, limit=37)
    assert spark_rows(loop) == first
    assert loop.select("visit_id").distinct().count() == loop.count()
    assert sum(first.values()) == cat.table("visit").filter(
        "GCVisitStatus IS NOT NULL AND GCVisitStatus <> 'X020^006'").count()


def test_incremental_export_resumes_without_loss_or_repeats(spark, small, scratch):
    visit_df = spark.read.parquet(f"{small}/visit.parquet")
    src = os.path.join(scratch, "visits")
    first, second = visit_df.randomSplit([0.5, 0.5], seed=7)
    first.repartition(3).write.mode("append").parquet(src)
    cat = jobs.catalog(spark, small)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    q = extract_incremental(cat, src, out, ckpt, glob="*.parquet", max_files_per_trigger=1)
    q.awaitTermination()
    q.stop()
    # A stop, new files, and a restart on the same checkpoint.
    second.repartition(2).write.mode("append").parquet(src)
    q = extract_incremental(cat, src, out, ckpt, glob="*.parquet", max_files_per_trigger=1)
    q.awaitTermination()
    got = read_incremental_output(spark, out)
    full = jobs.extract_all_visits(spark, small, out_path=os.path.join(scratch, "all"))
    assert got.count() == got.select("visit_id").distinct().count()
    assert spark_rows(got) == spark_rows(full)


def _settings(spark):
    rows = [("001", "FN0040", "a"), ("001", "FN0041", "b"), ("002", "FN0040", "c")]
    return spark.createDataFrame(rows, "HealthcareID string, ParameterCode string, "
                                       "ParameterValue string")


def test_settings_reads(spark):
    s = _settings(spark)
    assert [r.ParameterValue for r in refdata.list_settings(s, "001", ["FN0040", "X"]).collect()] \
        == ["a"]
    with pytest.raises(ValueError):
        refdata.list_settings(s, "001", [])
    assert refdata.get_setting(s, ("001", "FN0040")).count() == 1
    keys = spark.createDataFrame([("001", "FN0040"), ("001", "FN0040"), (None, "FN0041")],
                                 "HealthcareID string, ParameterCode string")
    assert refdata.get_setting(s, keys).count() == 1


def test_settings_writes(spark, scratch):
    s = _settings(spark)
    with pytest.raises(ValueError):
        refdata.insert_settings(s, [dict(HealthcareID="001", ParameterCode="FN0040",
                                         ParameterValue="z")], os.path.join(scratch, "i0"))
    assert not os.path.exists(os.path.join(scratch, "i0"))
    with pytest.raises(ValueError):
        refdata.insert_settings(s, [dict(HealthcareID=None, ParameterCode="FN9",
                                         ParameterValue="z")], os.path.join(scratch, "i1"))
    ins = refdata.insert_settings(s, [dict(HealthcareID="003", ParameterCode="FN0001",
                                           ParameterValue="z")], os.path.join(scratch, "i2"))
    assert ins.affected == 1 and ins.table.count() == 4
    upd = refdata.update_settings(s, [dict(HealthcareID="001", ParameterCode="FN0041",
                                           ParameterValue=None),
                                      dict(HealthcareID="009", ParameterCode="FN0041",
                                           ParameterValue="q")], os.path.join(scratch, "u"))
    assert upd.affected == 1
    assert {(r.ParameterCode, r.HealthcareID): r.ParameterValue
            for r in upd.table.collect()} == {("FN0040", "001"): "a", ("FN0041", "001"): None,
                                              ("FN0040", "002"): "c"}
    dele = refdata.delete_settings(s, [("001", "FN0040"), ("001", "FN0040"), ("007", "X")],
                                   os.path.join(scratch, "d"))
    assert dele.affected == 1 and dele.table.count() == 2
    missing = refdata.delete_settings(s, [("007", "X")], os.path.join(scratch, "d2"))
    assert missing.affected == 0


def test_item_aliases(spark):
    items = spark.createDataFrame([(1, "a", "X001^002", False), (2, "b", "X001^002", None),
                                   (3, "c", "X001^001", False)],
                                  "ItemID long, ItemName1 string, GCItemType string, "
                                  "IsDeleted boolean")
    assert [r.ItemID for r in refdata.list_items(items, " Obat ").collect()] == [1]
    for bad in ("", "  ", "unknown"):
        with pytest.raises(ValueError):
            refdata.list_items(items, bad)


def test_log_search_bounds_and_streams(spark):
    lines = spark.createDataFrame([
        ("stdout", "[2024-01-01T00:00:00.000Z] [INFO] started"),
        ("stderr", "[2024-01-01T01:00:00.500Z] [ERROR] failed"),
        ("stderr", "    at handler (x.js:1)"),
        ("stdout", "[2024-13-01T00:00:00.000Z] [INFO] bad month"),
    ], "stream string, line string")
    got = search_logs(lines, start="2024-01-01 07:00:00", end="2024-01-01 08:00:00.500",
                      tz="Asia/Jakarta")
    assert sorted((r.stream, r.local_time) for r in got.collect()) == [
        ("stderr", dt.datetime(2024, 1, 1, 8, 0, 0, 500000)),
        ("stdout", dt.datetime(2024, 1, 1, 7, 0))]
    assert search_logs(lines, stream="stdout").count() == 1
    with pytest.raises(ValueError):
        search_logs(lines, stream="all")


def test_exports_replace_only_their_own_folders(spark, small, scratch):
    foreign = os.path.join(scratch, "foreign")
    os.makedirs(foreign)
    with open(os.path.join(foreign, "keep.txt"), "w") as fh:
        fh.write("not ours")  # a folder the library did not write
    with pytest.raises(FileExistsError):
        jobs.extract_all_visits(spark, small, out_path=foreign)
    assert os.path.exists(os.path.join(foreign, "keep.txt"))
    own = os.path.join(scratch, "own")
    n1 = jobs.rows_to_json(spark, small, out_path=own).count()
    n2 = jobs.rows_to_json(spark, small, out_path=own).count()
    assert n1 == n2 == spark.read.parquet(f"{small}/registration.parquet").count()


def test_log_folder_streams_from_file_names(spark, scratch):
    from ehrspark.logs import read_log_folder
    folder = os.path.join(scratch, "logs")
    os.makedirs(folder)
    # Made-up service log lines for the test.
    with open(os.path.join(folder, "service-out.log"), "w") as fh:
        fh.write("[2024-01-01T00:00:00.000Z] [INFO] started\n")
    with open(os.path.join(folder, "service-err.log"), "w") as fh:
        fh.write("[2024-01-01T00:00:01.000Z] [ERROR] failed\n    at main (x.js:1)\n")
    got = search_logs(read_log_folder(spark, folder), stream="stderr").collect()
    assert [(r.stream, r.line) for r in got] == [("stderr",
                                                  "[2024-01-01T00:00:01.000Z] [ERROR] failed")]


def test_scan_table_checks_required_columns_before_reading(spark, small, scratch):
    from ehrspark import Catalog
    from ehrspark.sources.catalog import MissingColumnsError, scan_table

    visit = spark.read.parquet(f"{small}/visit.parquet")
    folder = os.path.join(scratch, "tables")
    visit.drop("LOSInDay").withColumn("Extra", F.lit(1)).write.parquet(
        os.path.join(folder, "visit.parquet"))
    cat = Catalog(spark, folder)
    with pytest.raises(MissingColumnsError):
        scan_table(cat, "visit", required=["VisitID", "LOSInDay"])
    df = scan_table(cat, "visit", required=["VisitID", "MRN"])
    assert "Extra" not in df.columns and df.count() == visit.count()
    assert df.schema["LOSInDay"].dataType.simpleString() == "decimal(18,2)"
    assert df.filter(F.col("LOSInDay").isNotNull()).count() == 0


def test_read_log_lines_by_stream(spark, scratch):
    from ehrspark.logs import read_log_lines
    out, err = os.path.join(scratch, "out.log"), os.path.join(scratch, "err.log")
    # Made-up service log lines for the test.
    with open(out, "w") as fh:
        fh.write("[2024-01-01T00:00:00.000Z] [INFO] up\n")
    with open(err, "w") as fh:
        fh.write("[2024-01-01T00:00:00.000Z] [ERROR] down\n")
    lines = read_log_lines(spark, stdout_paths=[out], stderr_paths=[err])
    assert sorted((r.stream, r.line[-4:]) for r in lines.collect()) == [
        ("stderr", "down"), ("stdout", "] up")]
    assert read_log_lines(spark).count() == 0


def test_registrations_hold_their_visits_in_order(spark):
    day, time = dt.date(2024, 1, 2), "09:30"
    cat = catalog(spark, visit=[
        visit(9, RegistrationID=1, ParamedicName="B"), visit(4, RegistrationID=1, ServiceUnitName="Poli"),
        visit(5, RegistrationID=2, GCVisitStatus=None), visit(6, RegistrationID=77)], registration=[
        {"RegistrationID": i, "RegistrationNo": f"R{i}", "MRN": m} for i, m in ((1, 7), (2, None), (3, 8))])
    tables = cat.table("registration"), cat.table("visit")
    expected = {
        1: ("R1", 7, None, [(4, day, time, "X020^005", "Poli", None), (9, day, time, "X020^005", None, "B")]),
        2: ("R2", None, None, [(5, day, time, None, None, None)]),
        3: ("R3", 8, None, [])}

    def found(ids):
        rows = registration_with_visits(*tables, ids).collect()
        return {r[0]: (*r[1:4], [tuple(v) for v in r.visits]) for r in rows}

    assert found(None) == expected
    assert found([3, 1, 1, 50]) == {i: expected[i] for i in (1, 3)} and found([]) == {}
