"""Golden texts of every section builder on hand-built rows (names and
values are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ehrspark.operators.cohort import kept_visits
from ehrspark.operators.documents import prune_blank_sections
from ehrspark.sections.builders import SectionContext, build_sections, run_builder
from ehrspark.sections.profiles import EXTRACT, V2
from tests.tiny import D, catalog, visit


def texts(df):
    return sorted((r["SectionText"] for r in df.collect()), key=lambda t: (t is None, t))


def run(cat, name, profile="v2"):
    return run_builder(name, cat, kept_visits(cat.table("visit")), profile)


def test_chief_complaint_skips_blank_clauses(spark):
    cat = catalog(spark, visit=[visit(1)], chief_complaint=[
        dict(ID=10, VisitID=1, ObservationDate=D(2024, 1, 2), ChiefComplaintText="Demam",
             HPISummary="   ", FamilyHistory="DM", IsDeleted=False),
        dict(ID=10, VisitID=1, ObservationDate=D(2024, 1, 2), ChiefComplaintText="Demam",
             HPISummary="   ", FamilyHistory="DM", IsDeleted=False),
        dict(ID=11, VisitID=1, ObservationDate=D(2024, 1, 2), ChiefComplaintText="x",
             IsDeleted=None)])
    assert texts(run(cat, "chief_complaint")) == ["Keluhan Utama: Demam | Riwayat Keluarga: DM"]


def test_complaint_fallback_only_without_live_complaint(spark):
    cat = catalog(spark, visit=[visit(1), visit(2)], chief_complaint=[
        dict(ID=10, VisitID=1, ObservationDate=D(2024, 1, 2), IsDeleted=True),
        dict(ID=11, VisitID=2, ObservationDate=D(2024, 1, 2), IsDeleted=False)],
        visit_note=[
        dict(ID=20, VisitID=1, NoteTime="9.30", ParamedicName="dr A", CreatedByName="B",
             NoteText="Nyeri", GCPatientNoteType="X011^007", IsDeleted=False),
        dict(ID=21, VisitID=2, NoteText="Batuk", GCPatientNoteType="X011^007", IsDeleted=False)])
    rows = run(cat, "complaint_fallback", "v1").collect()
    assert [(r.VisitID, r.SectionText, r.AuthorName, r.SectionTime, r.IsAbnormal)
            for r in rows] == [(1, "Nyeri", "dr A (Entried By: B)", "9.30", None)]
    v2_types = [r.SectionType for r in build_sections(SectionContext(
        cat, kept_visits(cat.table("visit")), V2)).collect()]
    assert v2_types.count("ChiefComplaint") == 1  # visit 2's live complaint; no fallback in v2


def test_review_of_system_and_vital_sign_lists(spark):
    cat = catalog(spark, visit=[visit(1)], observation=[
        dict(ID=1, VisitID=1, ObservationKind="ROS", ObservationDate=D(2024, 1, 2),
             IsDeleted=False, Systems=[("Mata", True, True, None, "x", False),
                                       ("Kulit", None, None, None, "  ", True)]),
        dict(ID=2, VisitID=1, ObservationKind="VITAL", ObservationDate=D(2024, 1, 2),
             IsDeleted=False, VitalSigns=[("Suhu", None, None, None, False),
                                          ("Nadi", "80", "X103^001", "x/mnt", False)]),
        dict(ID=3, VisitID=1, ObservationKind="VITAL", ObservationDate=D(2024, 1, 2),
             IsDeleted=False, VitalSigns=[("Nadi", "80", None, None, True)])])
    assert texts(run(cat, "review_of_system")) == ["Mata: Not Examined : x"]
    assert texts(run(cat, "vital_sign")) == ["Nadi: 80 x/mnt; Suhu: -", None]
    pruned = prune_blank_sections(run(cat, "vital_sign"))
    assert pruned.count() == 1


def test_diagnosis_profiles(spark):
    cat = catalog(spark, visit=[visit(1)], diagnosis=[
        dict(ID=1, VisitID=1, DifferentialDate=D(2024, 1, 2), ParamedicName="dr A",
             DiagnosisText="Flu", DiagnoseName="", GCDiagnoseType="X029^000",
             FinalDiagnosisText="Flu berat", IsDeleted=False)])
    r2 = run(cat, "diagnosis").first()
    assert (r2.SectionText, r2.AuthorName, r2.DiagnosisType) == ("Diagnosis (-): Flu []", "dr A",
                                                                 None)
    r1 = run(cat, "diagnosis", "v1").first()
    assert r1.SectionText == "Diagnosis (-): Flu [] | Diagnosis Akhir: Flu berat"
    assert r1.AuthorName is None


def _lab_catalog(spark, results=True):
    orders = [dict(TransactionID=5, ItemID=7, OrderKind="LAB", VisitID=1,
                   TransactionDate=D(2024, 1, 2), TransactionTime="08:00", ItemName1="Darah",
                   IsDeleted=False)] * 2
    res = [dict(ChargeTransactionID=5, ItemID=7, FractionName1="Hb",
                MetricResultValue=__import__("decimal").Decimal("9.50"), MetricUnit="g/dL",
                ResultFlag="L", GCLabTestResultType="NUMERIC",
                MinMetricNormalValue=__import__("decimal").Decimal("12"),
                MaxMetricNormalValue=__import__("decimal").Decimal("16"),
                ItemDisplayOrder=1, FractionDisplayOrder=1)] if results else []
    return catalog(spark, visit=[visit(1)], charge_order=orders, lab_result=res)


def test_laboratory_full_and_export_forms(spark):
    cat = _lab_catalog(spark)
    full = run(cat, "laboratory").collect()
    assert [(r.SectionText, r.IsAbnormal) for r in full] == [
        ("Darah: Hb = 9.50 g/dL (L) [ref: 12.00 - 16.00]", True)]
    short = run(cat, "laboratory", "extract").collect()
    assert [(r.SectionText, r.IsAbnormal) for r in short] == [("Darah: Hb = 9.50 g/dL (L)", False)]
    empty = run(_lab_catalog(spark, results=False), "laboratory").collect()
    assert [(r.SectionText, r.IsAbnormal) for r in empty] == [("Darah: ", False)]


def test_imaging_lists_every_report(spark):
    cat = catalog(spark, visit=[visit(1)], charge_order=[
        dict(TransactionID=5, ItemID=7, OrderKind="IMAGING", VisitID=1,
             TransactionDate=D(2024, 1, 2), ItemName1="Thorax", IsDeleted=False)],
        imaging_result=[dict(ID=1, ChargeTransactionID=5, Details=[(7, "Normal")]),
                        dict(ID=2, ChargeTransactionID=5, Details=[(7, None), (8, "x")])])
    assert texts(run(cat, "imaging")) == ["Thorax: ; Normal"]


def test_medication_forms(spark):
    from decimal import Decimal
    cat = catalog(spark, visit=[visit(1)], medication=[
        dict(PrescriptionOrderDetailID=1, VisitID=1, IsCompound=True, CompoundDrugname="Puyer",
             MedicationLine="3x1"),
        dict(PrescriptionOrderDetailID=2, VisitID=1, IsCompound=None, DrugName="Para",
             Dose=Decimal("500"), DoseUnit="mg", DosingFrequency="3x1", Route="Oral",
             NumberOfDosageInString="10", DosingUnit="tab")])
    assert texts(run(cat, "medication")) == [
        "Para 500.00 mg, 3x1, Rute: Oral, Jumlah: 10 tab", "Racikan: Puyer -> 3x1"]
    assert texts(run(cat, "medication", "extract")) == ["Para 500.00 mg, 3x1",
                                                        "Racikan: Puyer -> 3x1"]


def test_notes_type_and_pruning(spark):
    cat = catalog(spark, visit=[visit(1)], visit_note=[
        dict(ID=1, VisitID=1, NoteText="Pasien tenang", IsDeleted=False),
        dict(ID=2, VisitID=1, NoteText=" - ", IsDeleted=False),
        dict(ID=3, VisitID=1, NoteText="Visite", GCParamedicMasterType="X019^001",
             IsDeleted=False),
        dict(ID=4, VisitID=1, NoteText="\t", IsDeleted=False)])
    rows = sorted((r.SourceID, r.SectionType) for r in run(cat, "notes").collect())
    assert rows == [("1", "NursingNote"), ("2", "NursingNote"), ("3", "PhysicianNote"),
                    ("4", "NursingNote")]
    kept = {r.SourceID for r in prune_blank_sections(run(cat, "notes")).collect()}
    assert kept == {"1", "3", "4"}


def test_discharge_once_in_history_twice_in_export(spark):
    cat = catalog(spark, visit=[visit(1, DischargeDate=D(2024, 1, 5), DischargeTime="10:00",
                                      DischargeCondition="Membaik", DischargeMethod="Pulang",
                                      DischargeRemarks=" ", DateOfDeath=D(2024, 1, 5)),
                                visit(2)])
    v2 = build_sections(SectionContext(cat, kept_visits(cat.table("visit")), V2))
    ex = build_sections(SectionContext(cat, kept_visits(cat.table("visit")), EXTRACT))
    assert v2.filter("SectionType = 'Discharge'").count() == 1
    assert texts(ex.filter("SectionType = 'Discharge'")) == [
        "Kondisi Keluar: Membaik",
        "Kondisi Keluar: Membaik | Cara Keluar: Pulang | Meninggal: 2024-01-05 "]


def test_follow_up_excludes_deleted_cancelled_and_null_status(spark):
    cat = catalog(spark, visit=[visit(1)], appointment=[
        dict(AppointmentID=1, FromVisitID=1, VisitTypeName="Kontrol", ParamedicName="dr A",
             GCAppointmentStatus="0278^001"),
        dict(AppointmentID=2, FromVisitID=1, VisitTypeName="Kontrol", ParamedicName="dr A",
             GCAppointmentStatus=None),
        dict(AppointmentID=3, FromVisitID=1, VisitTypeName="Kontrol", ParamedicName="dr A",
             Notes="puasa", GCAppointmentStatus="0278^002")])
    assert texts(run(cat, "follow_up", "v1")) == ["Kontrol berikutnya: Kontrol dengan dr A - puasa"]


def test_allergy_on_every_visit(spark):
    cat = catalog(spark, visit=[visit(1, MRN=9), visit(2, MRN=9, VisitDate=D(2022, 1, 1)),
                                visit(3)],
                  patient=[dict(MRN=9, Allergies=[("Udang", None), (None, False),
                                                  ("Susu", True)])])
    rows = sorted((r.VisitID, r.SectionText) for r in run(cat, "allergy").collect())
    assert rows == [(1, "Alergi: Udang"), (2, "Alergi: Udang")]


def test_procedure_times_repaired_in_v2_only(spark):
    cat = catalog(spark, visit=[visit(1)], procedure=[
        dict(ID=i, VisitID=1, ProcedureTime=t, IsDeleted=False)
        for i, t in enumerate(["09.30", "25:00", ""], start=1)])
    v2 = {r.SourceID: r.SectionTime for r in run(cat, "procedure").collect()}
    assert v2 == {"1": dt.datetime(1900, 1, 1, 9, 30), "2": None, "3": None}
    v1 = {r.SourceID: r.SectionTime for r in run(cat, "procedure", "v1").collect()}
    assert v1 == {"1": "09.30", "2": "25:00", "3": ""}
    assert texts(run(cat, "procedure")) == [": ", ": ", ": "]


def test_dash_placeholders(spark):
    cat = catalog(spark, visit=[visit(1)],
                  surgery=[dict(PatientSurgeryID=1, VisitID=1, IsDeleted=False)],
                  radiotherapy=[dict(ProgramID=1, VisitID=1, IsDeleted=False)],
                  hemodialysis=[dict(ID=1, VisitID=1, IsDeleted=False)])
    assert texts(run(cat, "surgery")) == [
        "Tindakan Operasi: - -> -. Bius: -. Perdarahan: -cc. Laporan: -"]
    assert texts(run(cat, "radiotherapy")) == ["Radioterapi: Stadium - | Total Dosis: -"]
    assert texts(run(cat, "hemodialysis")) == [
        "Hemodialisis: Metode - selama - jam | Tarikan Cairan (UF): -"]


def test_nutrition_menu(spark):
    from decimal import Decimal
    cat = catalog(spark, visit=[visit(1)],
                  nutrition_order=[dict(NutritionOrderHdID=1, VisitID=1,
                                        NumberOfProtein=Decimal("60")),
                                   dict(NutritionOrderHdID=2, VisitID=1, VoidReason="batal")],
                  nutrition_order_detail=[dict(NutritionOrderHdID=1)])
    assert texts(run(cat, "nutrition")) == [
        "Instruksi Gizi: Kalori - kkal, Protein 60.00 g | Menu: Makan: -"]


def test_section_times_follow_the_strict_rule(spark):
    raw = ["09:30", "9:05", "09:30:17", "09.30", "25:10", "9", "jam 8", "", " ", "\t", None,
           "9:05:17", "23:59:59", "12:60"]
    cat = catalog(spark, visit=[visit(1)], diagnosis=[
        dict(ID=i, VisitID=1, DifferentialDate=D(2024, 1, 2), DifferentialTime=t,
             IsDeleted=False) for i, t in enumerate(raw)])
    got = {int(r.SourceID): r.SectionTime for r in run(cat, "diagnosis").collect()}
    t = dt.datetime
    assert [got[i] for i in range(len(raw))] == [
        t(1900, 1, 1, 9, 30), t(1900, 1, 1, 9, 5), t(1900, 1, 1, 9, 30, 17), None, None, None,
        None, t(1900, 1, 1), t(1900, 1, 1), None, None, None, t(1900, 1, 1, 23, 59, 59), None]
    assert spark.range(1).select(F.lit(1)).count() == 1


def test_profile_without_splits_the_observation_builder(spark):
    p = V2.without("vital_sign")
    assert "observations" not in p.builders and "review_of_system" in p.builders
    assert "vital_sign" not in p.builders
    cat = catalog(spark, visit=[visit(1)], observation=[
        dict(ID=1, VisitID=1, ObservationKind="ROS", ObservationDate=D(2024, 1, 2),
             IsDeleted=False, Systems=[("Mata", True, None, None, None, False)]),
        dict(ID=2, VisitID=1, ObservationKind="VITAL", ObservationDate=D(2024, 1, 2),
             IsDeleted=False, VitalSigns=[("Nadi", "80", None, None, False)])])
    kept = kept_visits(cat.table("visit"))
    both = {r.SectionType for r in build_sections(SectionContext(cat, kept, V2)).collect()}
    only = {r.SectionType for r in build_sections(SectionContext(cat, kept, p)).collect()}
    assert both == {"ReviewOfSystem", "VitalSign"} and only == {"ReviewOfSystem"}
