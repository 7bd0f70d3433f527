"""Absent arguments filter nothing, and what cannot be read or matched is an error."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from ehrspark import jobs
from ehrspark.operators.records import imaging_result_lines
from ehrspark.operators.relational import exclude_status
from ehrspark.sources.outputs import replace_own_folder


def test_absent_arguments_do_not_limit(spark, small):
    visits = jobs.kept_visits(spark, small).count()
    assert jobs.visits_in_date_range(spark, small).count() == visits
    assert jobs.keyset_page(spark, small).count() == spark.read.parquet(f"{small}/visit.parquet").count()


@pytest.mark.parametrize("job", [jobs.patient_history, jobs.patient_history_v1, jobs.match_identity])
def test_a_call_without_identity_is_an_error(spark, small, job):
    with pytest.raises(ValueError):
        job(spark, small)


def test_tables_are_read_as_they_stand(spark, small, scratch):
    os.makedirs(f"{scratch}/visit.parquet")
    shutil.copy(f"{small}/visit.parquet", f"{scratch}/visit.parquet/a.parquet")
    once = jobs.kept_visits(spark, scratch).count()
    shutil.copy(f"{small}/visit.parquet", f"{scratch}/visit.parquet/b.parquet")
    assert jobs.kept_visits(spark, scratch).count() == 2 * once


def test_a_table_in_a_folder_is_exported_as_a_stream(spark, small, scratch):
    for name in os.listdir(small):
        if name != "visit.parquet":
            os.symlink(f"{small}/{name}", f"{scratch}/{name}")
    spark.read.parquet(f"{small}/visit.parquet").repartition(2).write.parquet(f"{scratch}/visit.parquet")
    assert jobs.extract_incremental(spark, scratch).count() == jobs.kept_visits(spark, small).count()


def test_an_export_that_dies_leaves_the_last_one(spark, scratch):
    path = f"{scratch}/out"
    replace_own_folder(spark, path, lambda target: spark.range(3).write.json(target))

    def dies(target):
        spark.range(5).write.json(target)
        raise RuntimeError("killed")

    with pytest.raises(RuntimeError):
        replace_own_folder(spark, path, dies)
    assert spark.read.json(path).count() == 3
    replace_own_folder(spark, path, lambda target: spark.range(7).write.json(target))
    assert spark.read.json(path).count() == 7


def test_rows_are_written_as_plain_objects(spark, small, scratch):
    jobs.rows_to_json(spark, small, out_path=f"{scratch}/rows")
    assert spark.read.text(f"{scratch}/rows").where(~F.col("value").startswith('{"RegistrationID":')).count() == 0


def test_imaging_results_without_an_item_stay(spark):
    rows = spark.createDataFrame([(1, 5, [(None, "clear")])],
                                 "ID long, ChargeTransactionID long, Details array<struct<ItemID:long,TestResult1:string>>")
    assert [tuple(r) for r in imaging_result_lines(rows).collect()] == [(5, None, "clear")]


def test_item_catalogue(spark, small):
    every = jobs.item_catalogue(spark, small)
    one = jobs.item_catalogue(spark, small, " Obat ")
    assert one.count() == every.where("item_type = 'obat'").count() > 0
    with pytest.raises(ValueError):
        jobs.item_catalogue(spark, small, " ")


def test_timeline_numbers_each_patients_sections(spark, small):
    rows = jobs.patient_timeline(spark, small)
    spans = rows.groupBy("patient_key").agg(F.count("*").alias("n"), F.max("position").alias("last"),
                                            F.countDistinct("position").alias("places"))
    assert spans.where("n <> last or n <> places").count() == 0
    assert rows.where("event_date is null").count() == 0
    kinds = {r[0] for r in rows.select("SectionType").distinct().collect()}
    assert {"Procedure", "Medication", "Allergy"} <= kinds
