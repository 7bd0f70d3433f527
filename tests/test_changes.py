"""Changes between exports, the record ledger, episodes of care and laboratory values, on hand-built rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from ehrspark import jobs
from ehrspark.plans import changes
from ehrspark.plans.changes import export_changes
from ehrspark.plans.episodes import care_episodes, lab_values_at_diagnosis
from ehrspark.plans.ledger import record_ledger
from ehrspark.schemas import EXPORT_DOCUMENT_SCHEMA
from tests.compare import spark_rows
from tests.test_plans import plan_text
from tests.tiny import catalog, visit

D = dt.date


def section(text, author="A", day="2024-01-01"):
    return ("Note", day, author, text)


def document(visit_id, *sections, mrn=1):
    return (visit_id, f"R{visit_id}", mrn, "P", "2024-01-01", 0, list(sections) or None)


def test_only_documents_that_differ_are_changes(spark):
    same = [document(1, section("a"), section("b"), section("a")), document(2), document(3, section(None))]
    before = [*same, document(4, section("a")), document(5, section("a"), section("a")), document(6, mrn=None),
              document(7, section("")), document(8, section("gone")), document(9, section("x", author=None))]
    turned = [document(1, section("a"), section("a"), section("b")), *same[1:]]
    now = [*turned, document(4, section("a"), section("late")), document(5, section("a"), section("b")), document(6, mrn=6),
           document(7, section(None)), document(9, section("x", author="")), document(10, section("new"))]
    previous, current = (spark.createDataFrame(rows, EXPORT_DOCUMENT_SCHEMA) for rows in (before, now))
    found = {r.visit_id: r for r in export_changes(previous, current).collect()}
    assert {i: r.change for i, r in found.items()} == {
        4: "changed", 5: "changed", 6: "changed", 7: "changed", 8: "removed", 9: "changed", 10: "added"}
    assert found[8].sections is None and found[8].mrn is None and found[4].sections[1].SectionText == "late"
    assert export_changes(current, current).count() == 0
    assert {r.change for r in export_changes(current.limit(0), current).collect()} == {"added"}


def test_documents_that_are_still_the_same_are_not_shuffled(spark, monkeypatch):
    now = spark.createDataFrame([document(i, section(f"{i}")) for i in range(300)], EXPORT_DOCUMENT_SCHEMA)
    before = now.where("visit_id % 3 > 0").selectExpr("if(visit_id % 7 = 0, visit_id + 1000, visit_id) as visit_id", *now.columns[1:])
    before = before.withColumn("mrn", before.mrn + (before.visit_id % 5 == 0).cast("long"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if there were too many changes to broadcast as rows
    try:
        listed = export_changes(before, now)
        assert "SortMergeJoin" not in plan_text(listed, "simple")
        monkeypatch.setattr(changes, "LISTED", 0)
        joined = export_changes(before, now)
        assert "SortMergeJoin" in plan_text(joined, "simple")
        assert spark_rows(listed) == spark_rows(joined)
        assert {r.change for r in listed.collect()} == {"added", "changed", "removed"}
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


SECTIONS_OF = {"chief_complaint": ["ChiefComplaint"], "visit_note": ["PhysicianNote", "NursingNote"],
               "diagnosis": ["Diagnosis"], "observation": ["VitalSign", "ReviewOfSystem"],
               "charge_order": ["Laboratory", "Imaging"], "medication": ["Medication"]}


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_every_record_has_a_section_or_a_reason(spark, data_dir, dataset):
    root = f"{data_dir}/{dataset}"
    ledger = record_ledger(jobs.catalog(spark, root)).where("reason is null").collect()
    table_of = {t: name for name, types in SECTIONS_OF.items() for t in types}
    sections = jobs.all_sections(spark, root).select("SectionType", "SourceID", "VisitID").collect()
    shown = Counter((table_of[t], i, v) for t, i, v in sections if t in table_of)
    assert shown.keys() == {(r.source_table, r.SourceID, r.VisitID) for r in ledger}


def test_stays_that_touch_are_one_episode(spark):
    stays = [(1, D(2024, 5, 1), D(2024, 5, 3)), (1, D(2024, 5, 4), None), (1, D(2024, 5, 6), D(2024, 4, 1)),
             (2, D(2024, 1, 1), D(2024, 3, 1)), (2, D(2024, 1, 5), None), (2, D(2024, 3, 2), None), (2, D(2024, 3, 4), None),
             (3, D(2024, 1, 2), None), (3, D(2025, 1, 2), None), (4, D(2024, 1, 1), None)]
    inpatient = {7}
    visits = [visit(i, VisitDate=a, DischargeDate=b, DepartmentID="INPATIENT" if i in inpatient else "OUTPATIENT")
              for i, (_, a, b) in enumerate(stays)]
    registrations = [{"RegistrationID": i, "RegistrationNo": f"R{i}", "MRN": p if p < 3 else None,
                      "GuestID": p if p == 3 else None} for i, (p, *_) in enumerate(stays)]
    found = sorted(map(tuple, care_episodes(catalog(spark, visit=visits, registration=registrations)).collect()))
    assert found == [("1", 1, D(2024, 5, 1), D(2024, 5, 4), 2), ("1", 2, D(2024, 5, 6), D(2024, 5, 6), 1),
                     ("2", 1, D(2024, 1, 1), D(2024, 3, 2), 3), ("2", 2, D(2024, 3, 4), D(2024, 3, 4), 1),
                     ("GUEST-3", 1, D(2024, 1, 2), None, 2)]


def test_the_last_value_before_a_diagnosis_counts(spark):
    days = {i: D(2024, 1, i) for i in range(1, 9)}
    order = [{"TransactionID": i, "ItemID": 1, "OrderKind": "LAB", "VisitID": v, "TransactionDate": days[i], "IsDeleted": x}
             for i, v, x in ((1, 1, False), (3, 2, False), (4, 1, True), (5, 3, False), (7, 1, False))]
    results = [{"ChargeTransactionID": i, "ItemID": 1, "FractionName1": "Hb", "TextValue": f"v{i}"} for i in (1, 3, 4, 5, 7)]
    results += [{"ChargeTransactionID": 3, "ItemID": 1, "FractionName1": "Hb", "TextValue": None}, results[0]]
    diagnoses = [{"ID": i, "VisitID": 1, "DifferentialDate": days[i], "IsDeleted": i == 6} for i in (2, 3, 5, 6, 8)]
    registrations = [{"RegistrationID": i, "RegistrationNo": f"R{i}", "MRN": 5 if i < 3 else 6} for i in (1, 2, 3)]
    cat = catalog(spark, visit=[visit(i) for i in (1, 2, 3)], registration=registrations, charge_order=order,
                  lab_result=results, diagnosis=[*diagnoses, diagnoses[0]])
    found = {r.diagnosis_id: (r.result_date, r.result) for r in lab_values_at_diagnosis(cat).collect()}
    assert found == {2: (days[1], "v1"), 3: (days[3], "v3"), 5: (days[3], "v3"), 8: (days[7], "v7")}
