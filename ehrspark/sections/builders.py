"""Section builders.

Each builder takes a :class:`SectionContext` -- the catalog, the cohort of
kept visits, the profile -- and returns section rows
``VisitID, SectionType, SourceID, SectionDate, SectionTime, AuthorName,
DiagnosisType, IsAbnormal, SectionText`` (laboratory and imaging add
``ItemID``).  A builder is a filter, a restriction to the cohort and a
projection; detail lists are aggregated per parent key first
(:mod:`ehrspark.operators.records`).

Each output field is one Spark SQL expression and a builder projects with a
single ``selectExpr``, which keeps plan construction fast for plans with many
branches.

Plan shape.  For large cohorts copies are removed *before* the restriction to
the cohort, keyed by the record id (rows equal in their id are copies): that
shuffle spreads evenly, and the join on VisitID above it stays free for
adaptive execution to split the partition of a long hospital stay.
De-duplicating after the join would put every record of that stay in one
task.  For small cohorts (``selective``) the cohort is counted once,
broadcast, and its range of VisitIDs is pushed into the scans, so the distinct sees only the patient's rows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ehrspark.codes import DEFAULT_CODES, Codes
from ehrspark.functions import sql as S
from ehrspark.operators.records import (allergy_texts, dedupe_lab_orders,
                                        imaging_result_lines, lab_result_lines, live,
                                        restrict)
from ehrspark.operators.relational import (anti_join_fallback, exclude_status,
                                           spread_patient_fact)
from ehrspark.schemas import SECTION_COLUMNS
from ehrspark.sections.profiles import Profile, get_profile
from ehrspark.sources.catalog import Catalog


#: Section types of records that may be stored more than once.
COPIED = ("ChiefComplaint", "Diagnosis", "PhysicianNote", "NursingNote")


@dataclass
class SectionContext:
    """What every builder needs.

    ``visits``: kept visit rows of the cohort (visit-table columns).
    ``selective``: the cohort is small (one patient, a page); detail tables
    are then restricted to the cohort before they are aggregated.
    """

    catalog: Catalog
    visits: DataFrame
    profile: Profile
    codes: Codes = DEFAULT_CODES
    selective: bool = False
    # Whether the caller joins the sections to ``visits``, which drops those of other visits.
    joined: bool = False
    # Whether the caller nests the sections in their visits, which drops copies of records
    # (see ``COPIED``).  Dropping them here would shuffle every text once more.
    nested: bool = False
    # Largest cohort (visit count) broadcast into every branch of a selective plan.
    broadcast_limit: int = 100_000

    def __post_init__(self):
        self._ids = None
        self._small = False
        self._range: tuple[int | None, int | None] | None = None

    @property
    def visit_ids(self) -> DataFrame:
        """The cohort's VisitIDs as the small side of every restriction.

        In a selective plan the cohort is counted once.  When it holds at most
        ``broadcast_limit`` visits it is broadcast to every branch (one
        exchange, reused by all of them), so no fact table is shuffled to
        meet it.  The same job finds the lowest and highest VisitID, and every
        fact table is filtered to that range, which reaches the Parquet scan:
        on tables clustered by VisitID whole row groups are skipped.  A larger
        cohort, or a non-selective plan, leaves the join strategy to Spark's
        adaptive execution.
        """
        if self._ids is None:
            ids = self.visits.select("VisitID")
            if self.selective:
                n, low, high = ids.agg(F.count("*"), F.min("VisitID"), F.max("VisitID")).first()
                if n <= self.broadcast_limit:
                    ids = F.broadcast(ids)
                    self._small = True
                self._range = (low, high)
            self._ids = ids
        return self._ids

    @property
    def small(self) -> bool:
        """Whether the cohort was counted and is small enough to be broadcast."""
        _ = self.visit_ids
        return self._small

    @property
    def restricted(self) -> bool:
        """Whether the builders drop the records of other visits.  If the caller does, they
        leave it to that join unless the cohort is small: it would shuffle every text once more."""
        return self.small or not self.joined

    def scan_filter(self, df: DataFrame, key: str = "VisitID") -> DataFrame:
        """Rows within the cohort's range of ids, a filter that reaches the scan."""
        _ = self.visit_ids
        if self._range is None:
            return df
        low, high = self._range
        if low is None:
            return df.filter(F.lit(False))
        return df.filter(F.col(key).between(low, high))

    def bounded(self, df: DataFrame) -> DataFrame:
        """Broadcast ``df`` -- a subset of the cohort -- when the cohort was
        checked to be small; otherwise leave it to the planner."""
        return F.broadcast(df) if self.small else df

    def table(self, name: str) -> DataFrame:
        return self.catalog.table(name)

    def has(self, name: str) -> bool:
        return self.catalog.has(name)

    def distinct_in_cohort(self, df: DataFrame, record_id: str = "ID",
                           key: str = "VisitID") -> DataFrame:
        """Exact copies once, restricted to the cohort.

        Small cohort: restrict first (a broadcast semi join), then drop the
        few copies.  Large cohort: drop copies first, keyed by the record id
        -- rows equal in their record id are copies -- so the de-duplication
        shuffles on the id and spreads evenly, and the restriction to the
        cohort stays above it (a semi join on VisitID cannot be pushed below
        a de-duplication that does not group by VisitID).  De-duplicating
        after the join would run inside the VisitID partitioning, where one
        long stay holding a tenth of all notes is a single task.
        """
        if self.small:
            return self.in_cohort(df, key).distinct()
        once = self.scan_filter(df, key)
        if not self.nested:
            once = once.dropDuplicates([record_id])
        return restrict(once, self.visit_ids, key) if self.restricted else once

    def in_cohort(self, df: DataFrame, key: str = "VisitID") -> DataFrame:
        """Rows of the cohort's visits: a range filter for the scan, then an exact semi join."""
        df = self.scan_filter(df, key)
        return restrict(df, self.visit_ids, key) if self.restricted else df

    @property
    def time_type(self) -> str:
        return "STRING" if self.profile.time_as_text else "TIMESTAMP_NTZ"

    def time(self, raw: str | None, repair: bool = False) -> str:
        """SQL of SectionTime from a raw clock-text column, per profile."""
        if raw is None:
            return f"CAST(NULL AS {self.time_type})"
        if self.profile.time_as_text:
            return f"CAST({raw} AS STRING)"
        return S.section_time(raw, repair)

    def section(self, df: DataFrame, section_type: str, source_id: str | None,
                date: str | None, time: str | None, author: str | None, text: str,
                diagnosis_type: str | None = None, abnormal: str | None = None,
                repair: bool = False, extra: tuple[str, ...] = ()) -> DataFrame:
        """Project ``df`` to the section row; every argument is SQL text."""
        if abnormal is None:
            default = self.profile.abnormal_outside_lab
            abnormal = "CAST(NULL AS BOOLEAN)" if default is None else str(default).lower()

        def text_or_null(e):
            return "CAST(NULL AS STRING)" if e is None else f"CAST({e} AS STRING)"

        return df.selectExpr(
            "CAST(VisitID AS BIGINT) AS VisitID",
            f"CAST({section_type} AS STRING) AS SectionType",
            f"{text_or_null(source_id)} AS SourceID",
            f"{'CAST(NULL AS STRING)' if date is None else S.date_text(date)} AS SectionDate",
            f"{self.time(time, repair)} AS SectionTime",
            f"{text_or_null(author)} AS AuthorName",
            f"{text_or_null(diagnosis_type)} AS DiagnosisType",
            f"CAST({abnormal} AS BOOLEAN) AS IsAbnormal",
            f"CAST({text} AS STRING) AS SectionText",
            *extra)


Builder = Callable[[SectionContext], DataFrame | None]


def chief_complaint(ctx: SectionContext) -> DataFrame:
    cc = ctx.table("chief_complaint").filter(live()).select(
        "ID", "VisitID", "ObservationDate", "ObservationTime", "ParamedicName",
        "ChiefComplaintText", "HPISummary", "PastMedicalHistory", "FamilyHistory",
        "DiagnosticResultSummary", "PlanningSummary")
    cc = ctx.distinct_in_cohort(cc)
    text = S.concat_text(
        S.lit("Keluhan Utama: "), "ChiefComplaintText",
        S.labelled(" | RPS (HPI): ", "HPISummary"),
        S.labelled(" | Riwayat Penyakit Dahulu: ", "PastMedicalHistory"),
        S.labelled(" | Riwayat Keluarga: ", "FamilyHistory"),
        S.labelled(" | Catatan Hasil Pemeriksaan Penunjang: ", "DiagnosticResultSummary"),
        S.labelled(" | Catatan Tindakan: ", "PlanningSummary"))
    return ctx.section(cc, "'ChiefComplaint'", "ID", "ObservationDate", "ObservationTime",
                       "ParamedicName", text)


def _subjective_notes(ctx: SectionContext) -> DataFrame:
    return ctx.table("visit_note").filter(
        live() & (F.col("GCPatientNoteType") == F.lit(ctx.codes.subjective_note_type)) &
        F.expr(S.not_blank("NoteText"))).select(
        "ID", "VisitID", "NoteDate", "NoteTime", "ParamedicName", "CreatedByName", "NoteText")


def complaint_fallback(ctx: SectionContext) -> DataFrame:
    """First profile: subjective notes of visits that have no live complaint."""
    with_complaint = ctx.scan_filter(ctx.table("chief_complaint")).filter(live()).select("VisitID")
    fallback_visits = ctx.bounded(
        anti_join_fallback(ctx.visits.select("VisitID"), with_complaint))
    notes = _subjective_notes(ctx)
    if ctx.small:
        notes = restrict(ctx.scan_filter(notes), fallback_visits).distinct()
    else:
        notes = restrict(ctx.scan_filter(notes).dropDuplicates(["ID"]), fallback_visits)
    author = S.concat_text("ParamedicName", S.lit(" (Entried By: "), "CreatedByName", S.lit(")"))
    return ctx.section(notes, "'ChiefComplaint'", "ID", "NoteDate", "NoteTime", author,
                       "NoteText")


def _observations(ctx: SectionContext, kind: str, items: str) -> DataFrame:
    obs = ctx.table("observation").filter((F.col("ObservationKind") == F.lit(kind)) & live())
    obs = obs.select("ID", "VisitID", "ObservationDate", "ObservationTime", "ParamedicName",
                     items)
    return ctx.in_cohort(obs)


def _item_list(items: str, render: str) -> str:
    """Live items rendered by ``render`` (over ``x``), ordered by text, joined by '; ';
    NULL when no item is live."""
    live_items = f"filter({items}, x -> x.IsDeleted = false)"
    return (f"CASE WHEN size({live_items}) > 0 THEN "
            f"array_join(array_sort(transform({live_items}, x -> {render})), '; ') END")


def _ros_text() -> str:
    state = ("CASE WHEN coalesce(x.IsNotExamined, false) THEN 'Not Examined' "
             "WHEN coalesce(x.IsNormal, false) THEN 'Normal' "
             "WHEN coalesce(x.IsOther, false) THEN 'Other' ELSE 'Abnormal' END")
    render = S.concat_text("x.ROSystem", "': '", state, S.labelled(" : ", "x.Remarks"))
    return _item_list("Systems", render)


def _vital_text(ctx: SectionContext) -> str:
    value = (f"CASE WHEN {S.is_blank('x.VitalSignValue')} THEN '-' "
             f"WHEN x.GCValueType = {S.lit(ctx.codes.vital_value_with_unit)} "
             f"THEN {S.concat_text('x.VitalSignValue', S.lit(' '), 'x.ValueUnit')} "
             "ELSE x.VitalSignValue END")
    render = S.concat_text("x.VitalSignLabel", "': '", value)
    return _item_list("VitalSigns", render)


def review_of_system(ctx: SectionContext) -> DataFrame:
    obs = _observations(ctx, "ROS", "Systems")
    return ctx.section(obs, "'ReviewOfSystem'", "ID", "ObservationDate", "ObservationTime",
                       "ParamedicName", _ros_text())


def vital_sign(ctx: SectionContext) -> DataFrame:
    obs = _observations(ctx, "VITAL", "VitalSigns")
    return ctx.section(obs, "'VitalSign'", "ID", "ObservationDate", "ObservationTime",
                       "ParamedicName", _vital_text(ctx))


def observations(ctx: SectionContext) -> DataFrame:
    """Review-of-system and vital-sign sections from one scan of ``observation``:
    the same rows as :func:`review_of_system` plus :func:`vital_sign`, with one
    restriction to the cohort instead of two."""
    obs = ctx.table("observation").filter(
        F.col("ObservationKind").isin("ROS", "VITAL") & live()).select(
        "ID", "VisitID", "ObservationKind", "ObservationDate", "ObservationTime",
        "ParamedicName", "Systems", "VitalSigns")
    obs = ctx.in_cohort(obs)
    stype = "CASE WHEN ObservationKind = 'ROS' THEN 'ReviewOfSystem' ELSE 'VitalSign' END"
    text = f"CASE WHEN ObservationKind = 'ROS' THEN {_ros_text()} ELSE {_vital_text(ctx)} END"
    return ctx.section(obs, stype, "ID", "ObservationDate", "ObservationTime", "ParamedicName",
                       text)


def diagnosis(ctx: SectionContext) -> DataFrame:
    dx = ctx.table("diagnosis").filter(live()).select(
        "ID", "VisitID", "DifferentialDate", "DifferentialTime", "ParamedicName",
        "GCDiagnoseType", "DiagnoseType", "DiagnosisText", "DiagnoseName", "FinalDiagnosisText")
    dx = ctx.distinct_in_cohort(dx)
    parts = ["'Diagnosis ('", "coalesce(DiagnoseType, '-')", "'): '", "DiagnosisText",
             "CASE WHEN DiagnoseName IS NOT NULL THEN concat(' [', DiagnoseName, ']') END"]
    author = "ParamedicName"
    if ctx.profile.diagnosis_v1:
        parts.append(S.labelled(" | Diagnosis Akhir: ", "FinalDiagnosisText"))
        author = (f"CASE WHEN coalesce(GCDiagnoseType = {S.lit(ctx.codes.early_diagnosis_type)},"
                  " false) THEN NULL ELSE ParamedicName END")
    return ctx.section(dx, "'Diagnosis'", "ID", "DifferentialDate", "DifferentialTime",
                       author, S.concat_text(*parts), diagnosis_type="DiagnoseType")


def laboratory(ctx: SectionContext) -> DataFrame:
    orders = dedupe_lab_orders(ctx.scan_filter(ctx.table("charge_order")),
                               ctx.visit_ids if ctx.restricted else None)
    lines = lab_result_lines(ctx.table("lab_result"), ctx.codes,
                             orders if ctx.selective and ctx.restricted else None)
    lines = lines.withColumnRenamed("ChargeTransactionID", "TransactionID")
    joined = orders.join(lines, ["TransactionID", "ItemID"], "left")
    if ctx.profile.lab_short:
        text = S.concat_text("ItemName1", "': '", "result_text_short")
        abnormal = "false"
    else:
        text = S.concat_text("ItemName1", "': '", "result_text")
        abnormal = "coalesce(is_abnormal, false)"
    return ctx.section(joined, "'Laboratory'", "TransactionID", "TransactionDate",
                       "TransactionTime", "ParamedicName", text, abnormal=abnormal,
                       extra=("ItemID",))


def imaging(ctx: SectionContext) -> DataFrame:
    orders = ctx.table("charge_order").filter(
        (F.col("OrderKind") == F.lit("IMAGING")) & live()).select(
        "TransactionID", "ItemID", "VisitID", "TransactionDate", "TransactionTime",
        "ParamedicName", "ItemName1")
    orders = ctx.in_cohort(orders)
    lines = imaging_result_lines(ctx.table("imaging_result"),
                                 orders if ctx.selective and ctx.restricted else None)
    lines = lines.withColumnRenamed("ChargeTransactionID", "TransactionID")
    joined = orders.join(lines, ["TransactionID", "ItemID"], "left")
    return ctx.section(joined, "'Imaging'", "TransactionID", "TransactionDate",
                       "TransactionTime", "ParamedicName",
                       S.concat_text("ItemName1", "': '", "result_text"), extra=("ItemID",))


def medication(ctx: SectionContext) -> DataFrame:
    rx = ctx.in_cohort(ctx.table("medication"))
    plain = ["DrugName", "' '", "CAST(Dose AS STRING)", "' '", "DoseUnit", "', '",
             "DosingFrequency"]
    if not ctx.profile.medication_short:
        plain += ["', Rute: '", "Route", "', Jumlah: '", "NumberOfDosageInString", "' '",
                  "DosingUnit"]
    compound = S.concat_text(S.lit("Racikan: "), "CompoundDrugname", S.lit(" -> "),
                             "MedicationLine")
    text = (f"CASE WHEN coalesce(IsCompound, false) THEN {compound} "
            f"ELSE {S.concat_text(*plain)} END")
    return ctx.section(rx, "'Medication'", "PrescriptionOrderDetailID", None, None, None, text)


def notes(ctx: SectionContext) -> DataFrame:
    nt = ctx.table("visit_note").filter(
        live() & F.col("GCNoteType").isNull() & F.expr(S.not_blank("NoteText"))).select(
        "ID", "VisitID", "NoteDate", "NoteTime", "ParamedicName", "GCParamedicMasterType",
        "NoteText")
    nt = ctx.distinct_in_cohort(nt)
    stype = (f"CASE WHEN GCParamedicMasterType = {S.lit(ctx.codes.physician_author_type)} "
             "THEN 'PhysicianNote' ELSE 'NursingNote' END")
    return ctx.section(nt, stype, "ID", "NoteDate", "NoteTime", "ParamedicName", "NoteText")


def procedure(ctx: SectionContext) -> DataFrame | None:
    if not ctx.has("procedure"):
        return None
    pr = ctx.in_cohort(ctx.table("procedure").filter(live()))
    return ctx.section(pr, "'Procedure'", "ID", "ProcedureDate", "ProcedureTime",
                       "ParamedicName", S.concat_text("ProcedureName", "': '", "ProcedureText"),
                       repair=ctx.profile.repair_procedure_time)


def _discharged(ctx: SectionContext) -> DataFrame:
    return ctx.visits.filter(F.col("DischargeDate").isNotNull())


def discharge(ctx: SectionContext) -> DataFrame:
    died = S.concat_text(S.lit(" | Meninggal: "), S.date_text("DateOfDeath"), S.lit(" "),
                         "TimeOfDeath")
    death = f"CASE WHEN DateOfDeath IS NOT NULL THEN {died} END"
    text = S.concat_text(S.lit("Kondisi Keluar: "), "DischargeCondition", S.lit(" | Cara Keluar: "),
                         "DischargeMethod", S.labelled(" | Keterangan: ", "DischargeRemarks"),
                         death)
    return ctx.section(_discharged(ctx), "'Discharge'", "VisitID", "DischargeDate",
                       "DischargeTime", "PhysicianDischargedByName", text)


def discharge_short(ctx: SectionContext) -> DataFrame:
    return ctx.section(_discharged(ctx), "'Discharge'", "VisitID", "DischargeDate",
                       "DischargeTime", "PhysicianDischargedByName",
                       S.concat_text(S.lit("Kondisi Keluar: "), "DischargeCondition"))


def follow_up(ctx: SectionContext) -> DataFrame | None:
    if not ctx.has("appointment"):
        return None
    ap = exclude_status(ctx.table("appointment"), "GCAppointmentStatus",
                        ctx.codes.excluded_appointment_status)
    ap = ctx.in_cohort(ap.withColumnRenamed("FromVisitID", "VisitID"))
    text = S.concat_text(S.lit("Kontrol berikutnya: "), "VisitTypeName", S.lit(" dengan "),
                         "ParamedicName", S.labelled(" - ", "Notes"))
    return ctx.section(ap, "'FollowUp'", "AppointmentID", "StartDate", "StartTime",
                       "ParamedicName", text)


def allergy(ctx: SectionContext) -> DataFrame:
    patients = ctx.table("patient")
    if ctx.selective:
        patients = patients.join(ctx.bounded(ctx.visits.select("MRN").distinct()), "MRN",
                                 "left_semi")
    rows = spread_patient_fact(ctx.visits.select("VisitID", "MRN"), allergy_texts(patients))
    return ctx.section(rows, "'Allergy'", None, None, None, None, "allergy_text")


def surgery(ctx: SectionContext) -> DataFrame | None:
    if not ctx.has("surgery"):
        return None
    s = ctx.in_cohort(ctx.table("surgery").filter(live()))
    text = S.concat_text(
        S.lit("Tindakan Operasi: "), S.dash("PreOperativeDiagnosisText"), S.lit(" -> "),
        S.dash("PostOperativeDiagnosisText"), S.lit(". Bius: "), S.dash("AnesthesiaType"),
        S.lit(". Perdarahan: "), S.dash("Hemorrhage"), S.lit("cc. Laporan: "),
        S.dash("ReferralSummary"))
    return ctx.section(s, "'Surgery'", "PatientSurgeryID", "ReportDate", "ReportTime",
                       "ParamedicName", text)


def radiotherapy(ctx: SectionContext) -> DataFrame | None:
    if not ctx.has("radiotherapy"):
        return None
    r = ctx.in_cohort(ctx.table("radiotherapy").filter(live()))
    text = S.concat_text(S.lit("Radioterapi: Stadium "), S.dash("CancerStaging"),
                         S.lit(" | Total Dosis: "), S.dash("TotalDosage1"))
    return ctx.section(r, "'Radiotherapy'", "ProgramID", "ProgramDate", "ProgramTime", None,
                       text)


def hemodialysis(ctx: SectionContext) -> DataFrame | None:
    if not ctx.has("hemodialysis"):
        return None
    h = ctx.in_cohort(ctx.table("hemodialysis").filter(live()))
    text = S.concat_text(S.lit("Hemodialisis: Metode "), S.dash("HDMethod"), S.lit(" selama "),
                         S.dash("HDDuration"), S.lit(" jam | Tarikan Cairan (UF): "),
                         S.dash("TotalUF"))
    return ctx.section(h, "'Hemodialysis'", "ID", "AssessmentDate", "AssessmentTime",
                       "ParamedicName", text)


def nutrition(ctx: SectionContext) -> DataFrame | None:
    if not (ctx.has("nutrition_order") and ctx.has("nutrition_order_detail")):
        return None
    hd = ctx.in_cohort(ctx.table("nutrition_order").filter(F.col("VoidReason").isNull()))
    dt = ctx.table("nutrition_order_detail")
    if ctx.selective:
        dt = dt.join(hd.select("NutritionOrderHdID"), "NutritionOrderHdID", "left_semi")
    item = S.concat_text("coalesce(MealTime, 'Makan')", "': '", S.dash("MealPlanName"))
    menu = dt.groupBy("NutritionOrderHdID").agg(
        F.expr(f"array_join(array_sort(collect_list({item})), ', ')").alias("menu"))
    joined = hd.join(menu, "NutritionOrderHdID", "left")
    text = S.concat_text(S.lit("Instruksi Gizi: Kalori "), S.dash("NumberOfCalories"),
                         S.lit(" kkal, Protein "), S.dash("NumberOfProtein"),
                         S.lit(" g | Menu: "), "menu")
    return ctx.section(joined, "'Nutrition'", "NutritionOrderHdID", "NutritionOrderDate",
                       "NutritionOrderTime", "ParamedicName", text)


BUILDERS: dict[str, Builder] = {
    "chief_complaint": chief_complaint,
    "complaint_fallback": complaint_fallback,
    "review_of_system": review_of_system,
    "vital_sign": vital_sign,
    "observations": observations,
    "diagnosis": diagnosis,
    "laboratory": laboratory,
    "imaging": imaging,
    "medication": medication,
    "notes": notes,
    "procedure": procedure,
    "discharge": discharge,
    "discharge_short": discharge_short,
    "follow_up": follow_up,
    "allergy": allergy,
    "surgery": surgery,
    "radiotherapy": radiotherapy,
    "hemodialysis": hemodialysis,
    "nutrition": nutrition,
}


def run_builder(name: str, catalog: Catalog, visits: DataFrame, profile="v2",
                codes: Codes = DEFAULT_CODES, selective: bool = False) -> DataFrame | None:
    """Run one builder over a cohort of kept visits."""
    ctx = SectionContext(catalog, visits, get_profile(profile), codes, selective)
    return BUILDERS[name](ctx)


def build_sections(ctx: SectionContext) -> DataFrame:
    """Bag union of every builder of the profile, in the uniform section shape.

    Builders whose optional source table is absent contribute nothing.
    """
    _ = ctx.visit_ids
    frames = []
    for name in ctx.profile.builders:
        df = BUILDERS[name](ctx)
        if df is not None:
            frames.append(df.select(*SECTION_COLUMNS))
    return reduce(DataFrame.unionByName, frames)
