"""Visit headers, the payer flag and the identity of each visit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ehrspark.codes import DEFAULT_CODES, Codes
from ehrspark.functions.clock import visit_timestamp_text
from ehrspark.functions.identity import patient_key
from ehrspark.operators.relational import any_flag
from ehrspark.schemas import HISTORY_HEADER_FIELDS

# Visit columns renamed for documents.
HEADER_RENAMES = {
    "ParamedicName": "AttendingPhysicianName",
    "CaseType": "CaseTypeText",
    "PhysicianName": "DPJPName",
    "DischargeCondition": "DischargeConditionText",
    "DischargeMethod": "DischargeMethodText",
}
_SOURCE_OF = {v: k for k, v in HEADER_RENAMES.items()}


def insurer_match(codes: Codes = DEFAULT_CODES):
    """CustomerType exactly the insurer type and a partner name containing the
    insurer name case-insensitively (one contiguous substring)."""
    return ((F.col("CustomerType") == F.lit(codes.insurer_customer_type)) &
            F.lower(F.col("BusinessPartnerName")).contains(codes.insurer_partner_name.lower()))


def payer_flag(visit: DataFrame, codes: Codes = DEFAULT_CODES,
               registration_nos: DataFrame | None = None) -> DataFrame:
    """``RegistrationNo, is_bpjs``: 1 when any visit of the registration (any
    status) is paid by the national insurer, else 0.

    A conditional ``max`` per registration, with partial aggregation before
    the shuffle.  ``registration_nos`` restricts the visits first (a semi
    join), which keeps a one-patient plan from aggregating the whole table.
    """
    v = visit.select("RegistrationNo", "CustomerType", "BusinessPartnerName")
    if registration_nos is not None:
        v = v.join(registration_nos.select("RegistrationNo"), "RegistrationNo", "left_semi")
    return any_flag(v, ["RegistrationNo"], insurer_match(codes), "is_bpjs")


def header_columns() -> list:
    """The 35 document header columns, renamed from visit columns."""
    return [F.col(_SOURCE_OF.get(name, name)).alias(name) for name in HISTORY_HEADER_FIELDS]


def with_payer(visits: DataFrame, payer: DataFrame) -> DataFrame:
    """Attach ``registration_date`` and ``is_bpjs`` to visit rows."""
    return (visits.join(payer, "RegistrationNo", "left")
            .withColumn("registration_date",
                        visit_timestamp_text("VisitDate", "VisitTime")))


def visit_header(kept: DataFrame, registration: DataFrame, visit_all: DataFrame,
                 codes: Codes = DEFAULT_CODES, selective: bool = False) -> DataFrame:
    """Header rows of kept visits: renamed visit and discharge columns, triage,
    pregnancy and age from the registration with the same RegistrationNo,
    ``registration_date`` and ``is_bpjs``.  Visits whose registration is
    absent stay."""
    payer = payer_flag(visit_all, codes, kept if selective else None)
    reg = registration.select("RegistrationNo", F.col("GCTriage").alias("TriageLevel"),
                              F.col("IsPregnant").alias("IsPregnantPatient"), "AgeInYear")
    joined = with_payer(kept, payer).join(reg, "RegistrationNo", "left")
    return joined.select(*header_columns(), "TriageLevel", "IsPregnantPatient", "AgeInYear",
                         "registration_date", "is_bpjs")


def visit_identity(visit: DataFrame, registration: DataFrame, patient: DataFrame,
                   guest: DataFrame) -> DataFrame:
    """Every visit with its registration, patient and guest attached by left
    joins, and the identity key used for ranking."""
    reg = registration.select("RegistrationID", "MRN", "GuestID", "GCTriage")
    pat = patient.select("MRN", F.col("FullName").alias("PatientFullName"))
    gst = guest.select("GuestID", F.col("FullName").alias("GuestFullName"))
    out = (visit.select("VisitID", "RegistrationID", "RegistrationNo")
           .join(reg, "RegistrationID", "left")
           .join(pat, "MRN", "left")
           .join(gst, "GuestID", "left"))
    return out.select("VisitID", "RegistrationNo", "MRN", "GuestID",
                      patient_key(F.col("MRN"), F.col("GuestID")).alias("patient_key"),
                      "PatientFullName", "GuestFullName", "GCTriage")
