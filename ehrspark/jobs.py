"""Runnable jobs: every query of the library as a function of ``(spark, root)``.

``root`` is the folder holding the source tables (``<root>/<table>.parquet``).
Each job reads whole tables and returns a lazy DataFrame, except where a job
is defined by a write (exports), which write under the shared output folder
derived from ``spark.checkpoint.dir`` and return what they wrote, read back.
Keyword arguments override the documented defaults.

Run one from the command line::

    python -m ehrspark.jobs patient_history /data/hospital --show 20
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ehrspark.codes import DEFAULT_CODES
from ehrspark.operators import cohort as C
from ehrspark.operators import documents as D
from ehrspark.operators import header as H
from ehrspark.operators import predicates as P
from ehrspark.operators import records as R
from ehrspark.plans import episodes as E
from ehrspark.plans import extract as X
from ehrspark.plans import history as HI
from ehrspark.plans import ledger as L
from ehrspark.plans import names as N
from ehrspark.plans import search as SE
from ehrspark.plans.extract import unique_output_path
from ehrspark.plans.quality import section_clock_times as _clock_times
from ehrspark.sections.builders import BUILDERS, SectionContext, build_sections, run_builder
from ehrspark.refdata.alignment import align_settings as facility_alignment
from ehrspark.refdata.items import item_catalogue as item_types
from ehrspark.session import output_root
from ehrspark.sources import json_io as J
from ehrspark.sources.catalog import Catalog, scan_table as _scan_table
from ehrspark.streaming import incremental as S
from ehrspark.streaming import late_records as LR


def catalog(spark: SparkSession, root: str) -> Catalog:
    """The tables of ``root`` as they stand now; the branches of one plan share it."""
    return Catalog(spark, root)


def _kept(cat: Catalog) -> DataFrame:
    return C.kept_visits(cat.table("visit"))


def _out(spark: SparkSession, root: str, name: str) -> str:
    """A stable output folder per (job, source root) in the shared area."""
    tag = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]
    return f"{output_root(spark)}/{name}/{tag}"


def busiest_patient(cat: Catalog) -> int | None:
    """The MRN with the most kept visits (smallest MRN on ties), for
    trying the history jobs out.  One scalar aggregate."""
    reg = cat.table("registration").select("RegistrationID", "MRN")
    counts = (_kept(cat).select("RegistrationID").join(reg, "RegistrationID")
              .filter(F.col("MRN").isNotNull()).groupBy("MRN").count())
    row = counts.orderBy(F.desc("count"), "MRN").select("MRN").first()
    return None if row is None else row["MRN"]


def sample_guest_name(cat: Catalog) -> str | None:
    """Name of the guest with the smallest GuestID, trimmed, for trying a name search out."""
    row = (cat.table("guest").filter(F.trim("FullName") != "")
           .orderBy("GuestID").select(F.trim("FullName").alias("n")).first())
    return None if row is None else row["n"]


# ---- selection -----------------------------------------------------------

def kept_visits(spark, root, excluded=None) -> DataFrame:
    """Visits documents may include: status present and not cancelled (or not in ``excluded``)."""
    cat = catalog(spark, root)
    return C.kept_visits(cat.table("visit"), DEFAULT_CODES, excluded).select(
        "VisitID", "RegistrationID", "MRN", "VisitDate", "VisitTime", "GCVisitStatus")


def visits_in_date_range(spark, root, date_from=None, date_to=None):
    """Kept visits dated within inclusive bounds; an absent bound does not filter."""
    return C.filter_date_range(kept_visits(spark, root), date_from, date_to)


def match_identity(spark, root, mode="v1", mrn=None, name=None) -> DataFrame:
    """Candidate visits of an identity under profile ``mode``; ``mrn`` or ``name`` is required."""
    cat = catalog(spark, root)
    return C.match_identity(_kept(cat), cat.table("registration"), cat.table("patient"),
                            cat.table("guest"), mode, mrn, name)


def search_patient_or_guest(spark, root, name) -> DataFrame:
    """Kept visits whose patient or guest name contains ``name``."""
    cat = catalog(spark, root)
    regs = C.search_patient_or_guest(cat.table("registration"), cat.table("patient"),
                                     cat.table("guest"), name)
    return _kept(cat).select("VisitID", "RegistrationID").join(regs, "RegistrationID") \
        .select("VisitID", "patient_key", "FullName")


def search_names(spark, root, names=None, index=None) -> DataFrame:
    """Registrations under names that contain one of ``names``, by default those of all guests.
    Pass the folder of a written ``index`` to search in it; otherwise one is written first."""
    cat = catalog(spark, root)
    if index is None:
        index = _out(spark, root, "name_index")
        N.write_name_index(cat, index)
    searches = (cat.table("guest").select(F.col("FullName").alias("search")) if names is None
                else spark.createDataFrame([(n,) for n in names], "search string"))
    return N.search_names(cat, index, searches)


def last_n_visits(spark, root, n=3) -> DataFrame:
    """Newest ``n`` kept visits per visit MRN, all guests as one group (first profile)."""
    return C.last_n_visits(_kept(catalog(spark, root)), n)


def last_n_visits_by_identity(spark, root, n=3) -> DataFrame:
    """Newest ``n`` kept visits per identity, each guest apart (revision profile)."""
    cat = catalog(spark, root)
    return C.last_n_visits_by_identity(_kept(cat), cat.table("registration"), n)


def keyset_page(spark, root, after=0, limit=None) -> DataFrame:
    """One page of visit ids after a cursor (default: all), with the next cursor on every row."""
    return C.keyset_page(catalog(spark, root).table("visit"), after, limit)


def order_documents(spark, root, profile="history") -> DataFrame:
    """Kept visits numbered in history or export document order."""
    return D.order_documents(_kept(catalog(spark, root)), profile)


def visit_identity(spark, root) -> DataFrame:
    """Every visit with its registration, patient, guest and identity key."""
    cat = catalog(spark, root)
    return H.visit_identity(cat.table("visit"), cat.table("registration"),
                            cat.table("patient"), cat.table("guest"))


def payer_flag(spark, root) -> DataFrame:
    """Per registration number, whether the national insurer pays any of its visits."""
    return H.payer_flag(catalog(spark, root).table("visit"))


def visit_header(spark, root) -> DataFrame:
    """Document header rows of kept visits with triage, pregnancy, age, timestamp and payer."""
    cat = catalog(spark, root)
    return H.visit_header(_kept(cat), cat.table("registration"), cat.table("visit"))


# ---- filters and scans ------------------------------------------------------

def _visit_ids(df: DataFrame) -> DataFrame:
    return df.select("VisitID")


def filter_compare(spark, root, field="GCVisitStatus", op="!=", value="X020^006"):
    """Visits whose ``field`` compares to ``value`` with ``op`` (default: any
    status other than cancelled)."""
    return _visit_ids(P.filter_compare(catalog(spark, root).table("visit"), field, op, value))


def filter_in(spark, root, field="GCVisitStatus", values=("X020^001", "X020^002")):
    """Visits whose ``field`` is one of ``values``."""
    return _visit_ids(P.filter_in(catalog(spark, root).table("visit"), field, list(values)))


def filter_like(spark, root, field="PatientName", pattern="%an%"):
    """Visits whose text ``field`` matches a wildcard ``pattern``, ignoring case."""
    return _visit_ids(P.filter_like(catalog(spark, root).table("visit"), field, pattern))


DEFAULT_TREE = P.Group("OR", (
    P.Group("AND", ()),
    P.Group("AND", (
        P.Condition("GCVisitStatus", "=", "X020^005"),
        P.Group("OR", (P.Condition("DepartmentID", "in", ["INPATIENT", "EMERGENCY"]),
                       P.Raw("LOSInDay > 3 OR DischargeDate IS NULL"))))),
    P.Condition("PatientName", "like", "%bin%"),
))


def filter_tree(spark, root, tree=DEFAULT_TREE):
    """Visits matching a nested AND/OR tree of conditions and trusted fragments."""
    return _visit_ids(P.filter_tree(catalog(spark, root).table("visit"), tree))


def filter_raw(spark, root, expression="VisitDate >= DATE'2023-01-01' AND LOSInDay >= 2"):
    """Visits matching a trusted hand-written predicate."""
    return _visit_ids(P.filter_raw(catalog(spark, root).table("visit"), expression))


SCAN_COLUMNS = ("VisitID", "RegistrationID", "RegistrationNo", "MRN", "PatientName",
                "VisitDate", "VisitTime", "GCVisitStatus", "CustomerType",
                "BusinessPartnerName", "DischargeDate", "LOSInDay")


def scan_table(spark, root, name="visit", required=SCAN_COLUMNS, where=None):
    """A source table read with its declared schema after a required-column check."""
    return _scan_table(catalog(spark, root), name, required, where).select(*required)


# ---- records and sections ----------------------------------------------------

def dedupe_lab_orders(spark, root) -> DataFrame:
    """Distinct live laboratory order lines of kept visits."""
    cat = catalog(spark, root)
    return R.dedupe_lab_orders(cat.table("charge_order"), _kept(cat))


def lab_result_lines(spark, root) -> DataFrame:
    """Per ordered lab item: result lines (full and short) and the abnormal flag."""
    return R.lab_result_lines(catalog(spark, root).table("lab_result"))


def imaging_result_lines(spark, root) -> DataFrame:
    """Per imaging transaction and item: every report text, in value order."""
    return R.imaging_result_lines(catalog(spark, root).table("imaging_result"))


def live_allergies(spark, root) -> DataFrame:
    """Live allergy entries of every patient with their list position."""
    return R.live_allergies(catalog(spark, root).table("patient"))


def diagnoses_of_kept_visits(spark, root) -> DataFrame:
    """Diagnosis records of kept visits with record and visit MRN side by side."""
    cat = catalog(spark, root)
    return R.diagnoses_of_kept_visits(cat.table("diagnosis"), _kept(cat))


def builder_sections(cat: Catalog, name: str, profile="v2") -> DataFrame:
    """One section builder over every kept visit."""
    return run_builder(name, cat, _kept(cat), profile)


def _builder(name, profile="v2"):
    def job(spark, root):
        return builder_sections(catalog(spark, root), name, profile)
    job.__name__ = f"{name}_sections"
    job.__doc__ = f"{name} sections of every kept visit ({profile} profile)."
    return job


chief_complaint_sections = _builder("chief_complaint")
complaint_fallback_sections = _builder("complaint_fallback", "v1")
review_of_system_sections = _builder("review_of_system")
vital_sign_sections = _builder("vital_sign")
diagnosis_sections = _builder("diagnosis")
laboratory_sections = _builder("laboratory")
imaging_sections = _builder("imaging")
medication_sections = _builder("medication")
note_sections = _builder("notes")
discharge_sections = _builder("discharge")
discharge_short_sections = _builder("discharge_short", "extract")
allergy_sections = _builder("allergy")
procedure_sections = _builder("procedure")
follow_up_sections = _builder("follow_up", "v1")


def abnormal_lab_results(spark, root) -> DataFrame:
    """Flagged laboratory result lines of kept visits with their order line."""
    cat = catalog(spark, root)
    return R.abnormal_lab_results(cat.table("charge_order"), cat.table("lab_result"), _kept(cat))


def visit_section_counts(spark, root) -> DataFrame:
    """Per kept visit and section type: section count and total text length."""
    return D.section_counts(all_sections(spark, root))


def union_sections(spark, root) -> DataFrame:
    """Every revision-profile section of every kept visit, blank texts included."""
    cat = catalog(spark, root)
    return build_sections(SectionContext(cat, _kept(cat), HI.V2))


def all_sections(spark, root) -> DataFrame:
    """Every revision-profile section of every kept visit, blank texts removed."""
    return D.prune_blank_sections(union_sections(spark, root))


def cohort_sections(spark, root, cohort=None) -> DataFrame:
    """Sections of a cohort of VisitIDs (default: every VisitID of the visit table)."""
    cat = catalog(spark, root)
    ids = cohort if cohort is not None else cat.table("visit").select("VisitID")
    if not isinstance(ids, DataFrame):
        ids = spark.createDataFrame([(int(i),) for i in ids if i is not None], "VisitID long")
    visits = _kept(cat).join(ids.select("VisitID").distinct(), "VisitID", "left_semi")
    return D.prune_blank_sections(build_sections(SectionContext(cat, visits, HI.V2)))


def nest_sections(spark, root) -> DataFrame:
    """Each kept visit with its sections as one ordered array (NULL when none)."""
    cat = catalog(spark, root)
    kept = _kept(cat)
    secs = D.prune_blank_sections(build_sections(SectionContext(cat, kept, HI.V2)))
    return D.attach_sections(kept.select("VisitID", "MRN"), D.nest_sections(secs))


def section_clock_times(spark, root) -> DataFrame:
    """Stored clock texts of every record time column with their strict and repaired readings."""
    return _clock_times(catalog(spark, root))


def item_catalogue(spark, root, item_type=None) -> DataFrame:
    """Items in use with the name of their type: of one ``item_type``, or of all that have a name."""
    return item_types(catalog(spark, root).table("item_master"), item_type)


# ---- documents ---------------------------------------------------------------

def align_settings(spark, root, template=None) -> DataFrame:
    """The requests that give every facility the settings of ``template`` (default: the first one)."""
    return facility_alignment(catalog(spark, root).table("setting_parameter"), template)


def patient_history(spark, root, mrn=None, name=None, date_from=None, date_to=None,
                    last_n=None) -> DataFrame:
    """Revision-profile history of one patient; ``mrn`` or ``name`` is required."""
    return HI.patient_history(catalog(spark, root), mrn, name, date_from, date_to, last_n)


def patient_history_v1(spark, root, mrn=None, name=None, date_from=None, date_to=None,
                       last_n=None) -> DataFrame:
    """First-profile history of one patient; ``mrn`` or ``name`` is required."""
    return HI.patient_history_v1(catalog(spark, root), mrn, name, date_from, date_to, last_n)


def patient_history_batch(spark, root, mrns=None, date_from=None, date_to=None, last_n=None):
    """Histories for a table of MRNs (default: every patient)."""
    cat = catalog(spark, root)
    mrns = mrns if mrns is not None else cat.table("patient").select("MRN")
    return HI.patient_history_batch(cat, mrns, date_from, date_to, last_n)


def patient_history_lists(spark, root) -> DataFrame:
    """Per patient, the diagnosis list and the vital-sign list over kept visits, newest first."""
    return HI.patient_history_lists(catalog(spark, root))


def all_patient_histories(spark, root) -> DataFrame:
    """Revision-profile documents of every identity, with its key."""
    return HI.all_patient_histories(catalog(spark, root))


def patient_timeline(spark, root) -> DataFrame:
    """Every section and procedure of each patient or guest as rows in one chronological order."""
    cat = catalog(spark, root)
    context = SectionContext(cat, _kept(cat), HI.V2, joined=True)
    sections = D.prune_blank_sections(build_sections(context)).unionByName(BUILDERS["procedure"](context))
    return HI.patient_timeline(sections, _kept(cat), cat.table("registration"))


def documents_to_json(spark, root, root_form=True) -> DataFrame:
    """All histories as JSON: per patient under a Visits root (or per visit)."""
    docs = all_patient_histories(spark, root)
    return J.documents_to_json(docs, root=root_form)


def documents_from_json(spark, root) -> DataFrame:
    """The per-patient JSON payloads parsed back into one row per visit document."""
    return J.documents_from_json(documents_to_json(spark, root, True))


def rows_to_json(spark, root, out_path=None) -> DataFrame:
    """The registration table as JSON lines in an output folder, read back."""
    reg = catalog(spark, root).table("registration")
    out_path = out_path or _out(spark, root, "rows_to_json")
    J.write_text_lines(J.rows_to_json(reg), "json", out_path)
    line = F.col("value")
    return spark.read.text(out_path).select(
        F.get_json_object(line, "$.RegistrationID").cast("long").alias("RegistrationID"), line.alias("json"))


def registration_with_visits(spark, root, registration_ids=None) -> DataFrame:
    """Registrations (all, or the listed ids) with the ordered array of their visits."""
    cat = catalog(spark, root)
    return D.registration_with_visits(cat.table("registration"), cat.table("visit"),
                                      registration_ids)


def extract_visits(spark, root, limit=None, last_visit_id=0) -> DataFrame:
    """One export page of compact documents (default: all visits)."""
    return X.extract_visits(catalog(spark, root), limit, last_visit_id)


def extract_all_visits(spark, root, out_path=None) -> DataFrame:
    """Every kept visit exported as JSON lines to a shared folder and read back."""
    out_path = out_path or _out(spark, root, "extract_all_visits")
    return X.extract_all_visits(catalog(spark, root), out_path)


def complete_export(spark, root, out_path=None) -> DataFrame:
    """Every kept visit exported with procedures as well, and read back."""
    return X.complete_export(catalog(spark, root), out_path or _out(spark, root, "complete_export"))


def unexported_records(spark, root) -> DataFrame:
    """Clinical records that reach no document, each with the reason."""
    return L.unexported_records(catalog(spark, root))


def care_episodes(spark, root) -> DataFrame:
    """Episodes of care: overlapping and adjoining stays of a patient or guest put together."""
    return E.care_episodes(catalog(spark, root))


def lab_values_at_diagnosis(spark, root) -> DataFrame:
    """For each diagnosis, the latest value of every laboratory test of the patient up to its date."""
    return E.lab_values_at_diagnosis(catalog(spark, root))


def lab_changes(spark, root) -> DataFrame:
    """How each patient's laboratory values change from test to test, and how unusual each change is."""
    return E.lab_changes(catalog(spark, root))


def search_sections(spark, root, questions=None, k=10) -> DataFrame:
    """The ``k`` best sections for each question: a list of texts, by default every reason for a visit."""
    asked = (catalog(spark, root).table("visit").select(F.col("VisitReason").alias("question")) if questions is None
             else spark.createDataFrame([(q,) for q in questions], "question string"))
    return SE.search_sections(all_sections(spark, root), asked, k)


def visit_day_documents(spark, root) -> DataFrame:
    """Retrieval chunks: one document per kept visit and section date."""
    return X.visit_day_documents(catalog(spark, root))


def extract_paged_loop(spark, root, limit=100) -> DataFrame:
    """The client paging loop's pages, all together (default page size 100)."""
    return X.extract_paged_loop(catalog(spark, root), limit)


def extract_incremental(spark, root, out_path=None, checkpoint=None,
                        max_files_per_trigger=None) -> DataFrame:
    """Stream the visit table of ``root`` through the incremental export and
    return everything exported.  Pass ``out_path`` and ``checkpoint`` to keep
    state between runs (a re-run then resumes and exports only new visits);
    by default each call starts from an empty folder of its own."""
    base = unique_output_path(_out(spark, root, "extract_incremental"), "run")
    out_path = out_path or base + "/out"
    checkpoint = checkpoint or base + "/checkpoint"
    cat = catalog(spark, root)
    folder, name = S.table_source(cat)
    q = S.extract_incremental(cat, folder, out_path, checkpoint, glob=name,
                              max_files_per_trigger=max_files_per_trigger)
    q.awaitTermination()
    return S.read_incremental_output(spark, out_path)


def export_late_records(spark, root, out_path=None, checkpoint=None, max_files_per_trigger=None) -> DataFrame:
    """Stream all clinical tables of ``root`` and return the latest document of each visit.
    With ``out_path`` and ``checkpoint`` kept between runs, a re-run sends only documents
    that new rows have changed; by default each call starts from an empty folder of its own."""
    base = unique_output_path(_out(spark, root, "export_late_records"), "run")
    out_path = out_path or base + "/out"
    LR.export_late_records(catalog(spark, root), out_path, checkpoint or base + "/checkpoint",
                           max_files_per_trigger=max_files_per_trigger).awaitTermination()
    return LR.latest_documents(spark, out_path)


def main(argv=None) -> None:
    """Command line: run one job over a source folder and show its rows."""
    import argparse

    ap = argparse.ArgumentParser(prog="python -m ehrspark.jobs")
    ap.add_argument("job")
    ap.add_argument("root")
    ap.add_argument("--show", type=int, default=20)
    args = ap.parse_args(argv)
    spark = SparkSession.builder.getOrCreate()
    fn = globals().get(args.job)
    if fn is None or not callable(fn) or args.job.startswith("_"):
        raise SystemExit(f"unknown job {args.job!r}")
    fn(spark, args.root).show(args.show, truncate=80)


if __name__ == "__main__":
    main()

