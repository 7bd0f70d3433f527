"""Declared schemas of every source table and of the uniform section row.

Sources are always read with these schemas; types are never inferred.  Extra
stored columns are ignored, and :class:`ehrspark.sources.catalog.Catalog`
checks that required columns exist before any row is read.
"""

from __future__ import annotations

from pyspark.sql import types as T

DECIMAL = T.DecimalType(18, 2)

_SIMPLE = {
    "long": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "date": T.DateType(),
    "bool": T.BooleanType(),
    "dec": DECIMAL,
    "double": T.DoubleType(),
    "ts": T.TimestampType(),
    "ts_ntz": T.TimestampNTZType(),
}


def fields(spec: str) -> list[T.StructField]:
    """``"A long, B string"`` -> nullable StructFields of the simple types above."""
    out = []
    for item in spec.split(","):
        name, kind = item.split()
        out.append(T.StructField(name, _SIMPLE[kind], True))
    return out


def struct(spec: str, *extra: T.StructField) -> T.StructType:
    return T.StructType(fields(spec) + list(extra))


ALLERGY_ITEM = struct("Allergen string, IsDeleted bool")
VITAL_ITEM = struct("VitalSignLabel string, VitalSignValue string, GCValueType string, "
                    "ValueUnit string, IsDeleted bool")
ROS_ITEM = struct("ROSystem string, IsNotExamined bool, IsNormal bool, IsOther bool, "
                  "Remarks string, IsDeleted bool")
IMAGING_ITEM = struct("ItemID long, TestResult1 string")

SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "patient": struct(
        "MRN long, FullName string, DateOfBirth date, Gender string",
        T.StructField("Allergies", T.ArrayType(ALLERGY_ITEM, True), True)),
    "guest": struct("GuestID long, FullName string"),
    "registration": struct(
        "RegistrationID long, RegistrationNo string, MRN long, GuestID long, "
        "GCTriage string, IsPregnant bool, AgeInYear int"),
    "visit": struct(
        "VisitID long, RegistrationID long, RegistrationNo string, MRN long, "
        "PatientName string, DateOfBirth date, Gender string, VisitDate date, "
        "VisitTime string, DepartmentID string, ServiceUnitName string, "
        "ParamedicName string, ClassName string, GCVisitStatus string, GCCaseType string, "
        "CaseType string, VisitReason string, HospitalizationIndication string, "
        "IsPreventiveCare bool, IsCurativeCare bool, IsRehabilitationCare bool, "
        "IsPalliativeCare bool, CustomerType string, BusinessPartnerName string, "
        "PhysicianName string, DischargeDate date, DischargeTime string, "
        "GCDischargeCondition string, DischargeCondition string, GCDischargeMethod string, "
        "DischargeMethod string, DischargeRemarks string, DateOfDeath date, "
        "TimeOfDeath string, LOSInDay dec, ReferrerName string, ReferralToName string, "
        "PhysicianDischargedByName string"),
    "chief_complaint": struct(
        "ID long, MRN long, VisitID long, ObservationDate date, ObservationTime string, "
        "ParamedicName string, ChiefComplaintText string, HPISummary string, "
        "PastMedicalHistory string, FamilyHistory string, DiagnosticResultSummary string, "
        "PlanningSummary string, IsDeleted bool"),
    "visit_note": struct(
        "ID long, VisitID long, NoteDate date, NoteTime string, ParamedicName string, "
        "CreatedByName string, NoteText string, GCPatientNoteType string, GCNoteType string, "
        "GCParamedicMasterType string, IsDeleted bool"),
    "diagnosis": struct(
        "ID long, MRN long, VisitID long, DifferentialDate date, DifferentialTime string, "
        "ParamedicName string, GCDiagnoseType string, DiagnoseType string, "
        "DiagnosisText string, DiagnoseName string, FinalDiagnosisText string, IsDeleted bool"),
    "observation": struct(
        "ID long, VisitID long, ObservationKind string, ObservationDate date, "
        "ObservationTime string, ParamedicName string, IsDeleted bool",
        T.StructField("VitalSigns", T.ArrayType(VITAL_ITEM, True), True),
        T.StructField("Systems", T.ArrayType(ROS_ITEM, True), True)),
    "charge_order": struct(
        "TransactionID long, ItemID long, OrderKind string, MRN long, VisitID long, "
        "TransactionDate date, TransactionTime string, ParamedicName string, "
        "ItemName1 string, IsDeleted bool"),
    "lab_result": struct(
        "ChargeTransactionID long, ItemID long, FractionName1 string, TextValue string, "
        "MetricResultValue dec, MetricUnit string, ResultFlag string, ReferenceRange string, "
        "GCLabTestResultType string, MinMetricNormalValue dec, MaxMetricNormalValue dec, "
        "TextNormalValue string, ItemDisplayOrder int, FractionDisplayOrder int"),
    "imaging_result": struct(
        "ID long, ChargeTransactionID long",
        T.StructField("Details", T.ArrayType(IMAGING_ITEM, True), True)),
    "medication": struct(
        "PrescriptionOrderDetailID long, VisitID long, IsCompound bool, "
        "CompoundDrugname string, MedicationLine string, DrugName string, Dose dec, "
        "DoseUnit string, DosingFrequency string, Route string, "
        "NumberOfDosageInString string, DosingUnit string"),
    # Optional clinical tables.  A catalog without them simply yields no
    # sections of these types.
    "procedure": struct(
        "ID long, MRN long, VisitID long, ProcedureDate date, ProcedureTime string, "
        "ParamedicName string, ProcedureName string, ProcedureText string, IsDeleted bool"),
    "appointment": struct(
        "AppointmentID long, FromVisitID long, StartDate date, StartTime string, "
        "ParamedicName string, VisitTypeName string, Notes string, "
        "GCAppointmentStatus string"),
    "surgery": struct(
        "PatientSurgeryID long, VisitID long, ReportDate date, ReportTime string, "
        "ParamedicName string, PreOperativeDiagnosisText string, "
        "PostOperativeDiagnosisText string, AnesthesiaType string, Hemorrhage dec, "
        "ReferralSummary string, IsDeleted bool"),
    "radiotherapy": struct(
        "ProgramID long, VisitID long, ProgramDate date, ProgramTime string, "
        "CancerStaging string, TotalDosage1 dec, IsDeleted bool"),
    "hemodialysis": struct(
        "ID long, VisitID long, AssessmentDate date, AssessmentTime string, "
        "ParamedicName string, HDMethod string, HDDuration dec, TotalUF dec, IsDeleted bool"),
    "nutrition_order": struct(
        "NutritionOrderHdID long, VisitID long, NutritionOrderDate date, "
        "NutritionOrderTime string, ParamedicName string, NumberOfCalories dec, "
        "NumberOfProtein dec, VoidReason string"),
    "nutrition_order_detail": struct(
        "NutritionOrderHdID long, MealTime string, MealPlanName string"),
    # Reference data.
    "item_master": struct("ItemID long, ItemName1 string, GCItemType string, IsDeleted bool"),
    "setting_parameter": struct("HealthcareID string, ParameterCode string, ParameterValue string"),
}

OPTIONAL_TABLES = frozenset({
    "procedure", "appointment", "surgery", "radiotherapy", "hemodialysis",
    "nutrition_order", "nutrition_order_detail",
})

# The uniform section row every clinical domain is rendered to.  SectionTime is
# a time of day on 1900-01-01 in the revision and export profiles and the
# stored text in the first profile.
SECTION_COLUMNS = ("VisitID", "SectionType", "SourceID", "SectionDate", "SectionTime",
                   "AuthorName", "DiagnosisType", "IsAbnormal", "SectionText")


def section_schema(time_type: T.DataType = T.TimestampNTZType()) -> T.StructType:
    return T.StructType([
        T.StructField("VisitID", T.LongType(), True),
        T.StructField("SectionType", T.StringType(), True),
        T.StructField("SourceID", T.StringType(), True),
        T.StructField("SectionDate", T.StringType(), True),
        T.StructField("SectionTime", time_type, True),
        T.StructField("AuthorName", T.StringType(), True),
        T.StructField("DiagnosisType", T.StringType(), True),
        T.StructField("IsAbnormal", T.BooleanType(), True),
        T.StructField("SectionText", T.StringType(), True),
    ])


SECTION_SCHEMA = section_schema()

# Header fields of history documents, in output order (35 fields).
HISTORY_HEADER_FIELDS = (
    "VisitID", "RegistrationID", "RegistrationNo", "MRN", "PatientName", "DateOfBirth",
    "Gender", "VisitDate", "VisitTime", "DepartmentID", "ServiceUnitName",
    "AttendingPhysicianName", "ClassName", "GCVisitStatus", "GCCaseType", "CaseTypeText",
    "VisitReason", "HospitalizationIndication", "DPJPName", "DischargeDate", "DischargeTime",
    "GCDischargeCondition", "DischargeConditionText", "GCDischargeMethod",
    "DischargeMethodText", "DischargeRemarks", "DateOfDeath", "TimeOfDeath", "LOSInDay",
    "ReferrerName", "ReferralToName", "IsPreventiveCare", "IsCurativeCare",
    "IsRehabilitationCare", "IsPalliativeCare",
)

# Fields of a nested section inside a history document, in output order.
DOCUMENT_SECTION_FIELDS = ("SectionType", "SourceID", "SectionDate", "SectionTime",
                           "AuthorName", "DiagnosisType", "IsAbnormal", "SectionText")
# Fields of a nested section inside a compact export document.
EXPORT_SECTION_FIELDS = ("SectionType", "SectionDate", "AuthorName", "SectionText")
# Compact export document fields.
EXPORT_FIELDS = ("visit_id", "registration_no", "mrn", "paramedic_name",
                 "registration_date", "is_bpjs", "sections")


def _section_array(names, time_type=T.TimestampNTZType()) -> T.ArrayType:
    base = {f.name: f for f in section_schema(time_type).fields}
    return T.ArrayType(T.StructType([base[n] for n in names]), True)


def history_document_schema(time_type: T.DataType = T.TimestampNTZType(),
                            with_payer: bool = True) -> T.StructType:
    visit = SOURCE_SCHEMAS["visit"]
    renamed = {
        "AttendingPhysicianName": "ParamedicName", "CaseTypeText": "CaseType",
        "DPJPName": "PhysicianName", "DischargeConditionText": "DischargeCondition",
        "DischargeMethodText": "DischargeMethod",
    }
    out = []
    for name in HISTORY_HEADER_FIELDS:
        src = visit[renamed.get(name, name)]
        out.append(T.StructField(name, src.dataType, True))
    if with_payer:
        out += [T.StructField("registration_date", T.StringType(), True),
                T.StructField("is_bpjs", T.IntegerType(), True)]
    out.append(T.StructField("sections", _section_array(DOCUMENT_SECTION_FIELDS, time_type), True))
    return T.StructType(out)


EXPORT_DOCUMENT_SCHEMA = T.StructType([
    T.StructField("visit_id", T.LongType(), True),
    T.StructField("registration_no", T.StringType(), True),
    T.StructField("mrn", T.LongType(), True),
    T.StructField("paramedic_name", T.StringType(), True),
    T.StructField("registration_date", T.StringType(), True),
    T.StructField("is_bpjs", T.IntegerType(), True),
    T.StructField("sections", _section_array(EXPORT_SECTION_FIELDS), True),
])


def document_schema(profile: str) -> T.StructType:
    """The fields of a profile's documents."""
    if profile == "extract":
        return EXPORT_DOCUMENT_SCHEMA
    if profile == "v1":
        return history_document_schema(T.StringType(), with_payer=False)
    if profile == "v2":
        return history_document_schema()
    raise ValueError(f"unknown profile {profile!r}")
