"""Plan checks: built-in expressions only, no cartesian products, key
predicates pushed into the Parquet scan and only needed columns read."""

from __future__ import annotations

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from ehrspark import jobs
from ehrspark.operators.documents import nest_sections

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
             "BroadcastNestedLoopJoin", "FlatMapGroupsInPandas", "MapInPandas")


def plan_text(df, mode: str = "formatted") -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode=mode)
    return buf.getvalue()


@pytest.mark.parametrize("name", ["patient_history", "patient_history_v1", "extract_visits",
                                  "all_sections", "nest_sections", "visit_header",
                                  "patient_history_batch", "patient_history_lists",
                                  "documents_to_json", "section_clock_times"])
def test_no_python_or_cartesian_operators(spark, small, name):
    one = {"mrn": jobs.busiest_patient(jobs.catalog(spark, small))}
    text = plan_text(getattr(jobs, name)(spark, small, **(one if name.startswith("patient_history") and name[15:] in (
        "", "_v1") else {})))
    for bad in FORBIDDEN:
        assert bad not in text, f"{name} plans {bad}"


def test_status_predicate_and_projection_reach_the_scan(spark, small):
    text = plan_text(jobs.kept_visits(spark, small))
    assert "PushedFilters: [IsNotNull(GCVisitStatus), Not(EqualTo(GCVisitStatus,X020^006))" in text
    schema_line = next(line for line in text.splitlines() if "ReadSchema" in line)
    assert "PatientName" not in schema_line and "VisitTime" in schema_line


def test_history_reads_only_needed_note_columns(spark, small):
    """An unknown patient plans no scan at all; the busiest one reads few note columns."""
    empty = plan_text(jobs.patient_history(spark, small, mrn=-1))
    assert "visit_note" not in empty
    mrn = jobs.busiest_patient(jobs.catalog(spark, small))
    text = plan_text(jobs.patient_history(spark, small, mrn=mrn))
    lines = [line for line in text.splitlines() if "ReadSchema" in line and "NoteText" in line]
    assert lines and all("CreatedByName" not in line for line in lines)


def test_batch_histories_rank_their_cohort_once(spark, small):
    """The ranked cohort is stored, so no section type ranks it or reads registrations for it again."""
    text = plan_text(jobs.patient_history_batch(spark, small, last_n=3))
    assert "row_number" not in text


def test_page_is_a_range_filter_on_the_scan(spark, small):
    from ehrspark.plans.extract import extract_page
    page = extract_page(jobs.catalog(spark, small), 100, 123)
    text = plan_text(page.documents)
    assert "GreaterThan(VisitID,123)" in text


def test_small_cohort_ids_reach_the_fact_scans(spark, small):
    mrn = jobs.busiest_patient(jobs.catalog(spark, small))
    text = plan_text(jobs.patient_history(spark, small, mrn=mrn, last_n=2))
    lines = text.splitlines()
    pushed = [lines[i + 1] for i, line in enumerate(lines[:-1])
              if line.startswith("Location") and "visit_note" in line]
    assert pushed and all("GreaterThanOrEqual(VisitID" in line for line in pushed)


def test_whole_hospital_sections_deduplicate_before_the_cohort_join(spark, small):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(jobs.note_sections(spark, small), mode="simple")
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    ids = text.index("hashpartitioning(ID#")
    visit = text.index("hashpartitioning(VisitID#")
    assert visit < ids  # the VisitID exchange sits above (printed before) the ID exchange


def test_clustered_layout_keeps_rows_and_orders_keys(spark, small, scratch):
    from ehrspark import Catalog
    from ehrspark.session import recommended_conf
    from ehrspark.sources.layout import cluster_by_visit

    cat = Catalog(spark, small)
    paths = cluster_by_visit(cat, scratch, ["visit_note", "lab_result"], rows_per_file=300)
    notes = spark.read.parquet(paths["visit_note"])
    assert notes.count() == cat.table("visit_note").count()
    files = notes.select(F.input_file_name().alias("f"), "VisitID").groupBy("f").agg(
        F.min("VisitID").alias("lo"), F.max("VisitID").alias("hi")).orderBy("lo").collect()
    assert len(files) > 1
    assert all(a.hi <= b.lo for a, b in zip(files, files[1:]))
    conf = recommended_conf(100 << 40, 8000)
    assert int(conf["spark.sql.shuffle.partitions"]) == 409600


def test_long_stay_partition_is_split_by_adaptive_execution(spark, data_dir):
    """With shuffle joins forced, the visit holding a tenth of all notes is a
    skewed partition; adaptive execution splits it (the de-duplication by
    record id leaves the join free to split)."""
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4096",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4096",
            "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    old = {k: spark.conf.get(k, None) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        df = jobs.note_sections(spark, f"{data_dir}/sf0.01")
        rows = df.collect()
        text = plan_text(df, mode="simple")
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert len(rows) == len({r.SourceID for r in rows})
    assert "SortMergeJoin(skew=true)" in text


def test_exports_drop_copies_where_sections_are_nested(spark, small):
    assert not re.search(r"keys=\[ID#\d+L?\]", plan_text(jobs.extract_visits(spark, small), "simple"))


def test_nested_sections_count_copies_of_a_record_once(spark):
    rows = [(1, "Diagnosis", "7", "x"), (1, "Diagnosis", "7", "x"), (1, "Diagnosis", "8", "x"), (1, "Imaging", "7", "y"), (1, "Imaging", "7", "y")]
    sections = spark.createDataFrame(rows, "VisitID long, SectionType string, SourceID string, SectionText string")
    found = nest_sections(sections, ["SectionText"], ["SectionType", "SourceID"], ["Diagnosis"]).first()
    assert [s.SectionText for s in found.sections] == ["x", "x", "y", "y"]
