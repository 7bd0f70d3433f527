"""What keeps exports of a whole hospital in bounds: texts are moved once, and long stays are copied rarely."""

from __future__ import annotations

import glob
import re

import pytest

from ehrspark import jobs
from ehrspark.operators.cohort import kept_visits
from ehrspark.plans.extract import extract_documents
from ehrspark.plans.persons import matches
from ehrspark.plans.names import write_name_index
from ehrspark.sections.builders import SectionContext
from ehrspark.sections.profiles import COMPLETE, EXTRACT
from tests.tiny import D


def optimized(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def restrictions(df):
    """Joins that only drop the records of other visits."""
    return re.findall(r"Join LeftSemi, \(VisitID#.*", optimized(df))


@pytest.mark.parametrize("profile", [EXTRACT, COMPLETE], ids=lambda p: p.name)
def test_full_exports_leave_the_restriction_to_the_header(spark, small, profile):
    cat = jobs.catalog(spark, small)
    assert restrictions(extract_documents(cat, kept_visits(cat.table("visit")), profile=profile)) == []


def test_large_batches_leave_the_restriction_to_the_header(spark, small, monkeypatch):
    monkeypatch.setattr(SectionContext.__init__, "__defaults__", (*SectionContext.__init__.__defaults__[:-1], 10))
    cat = jobs.catalog(spark, small)
    assert restrictions(extract_documents(cat, kept_visits(cat.table("visit")), selective=True)) == []


def test_timeline_leaves_the_restriction_to_the_patient(spark, small):
    assert restrictions(jobs.patient_timeline(spark, small)) == []


def test_export_files_are_compressed(spark, small, scratch):
    jobs.extract_all_visits(spark, small, f"{scratch}/all")
    jobs.extract_incremental(spark, small, f"{scratch}/new", f"{scratch}/checkpoint")
    for files in (glob.glob(f"{scratch}/all/part-*"), glob.glob(f"{scratch}/new/batch_id=*/part-*")):
        assert files and all(f.endswith(".json.gz") for f in files)


def test_histories_join_their_sections_once(spark, small):
    lines = optimized(jobs.all_patient_histories(spark, small)).splitlines()
    depth = [len(re.match(r"[ :+|-]*", line)[0]) for line in lines]
    at = next(i for i, line in enumerate(lines) if "collect_list" in line)
    joins, level = 0, depth[at]
    for i in range(at - 1, -1, -1):
        if depth[i] < level:
            level = depth[i]
            joins += "Join" in lines[i]
    assert joins == 1


def test_keys_of_names_are_not_broadcast(spark):
    people = spark.createDataFrame([(1, "ana sari", D(2000, 1, 2), "F"), (2, "ana sary", D(2000, 1, 2), "F")],
                                   "id long, name string, DateOfBirth date, Gender string")
    pairs = matches(people)
    assert [tuple(r) for r in pairs.collect()] == [(1, 2)]
    assert not re.search(r"BroadcastHashJoin \[key#", pairs._jdf.queryExecution().executedPlan().toString())


def test_long_searches_have_long_pieces(spark, small, scratch):
    write_name_index(jobs.catalog(spark, small), f"{scratch}/index")
    assert spark.read.parquet(f"{scratch}/index/pieces").selectExpr("max(length(piece))").first()[0] == 6
