"""Compact visit documents for retrieval indexing: pages, full export, paging loop.

A page is the first ``limit`` VisitIDs above a cursor among *all* visits,
and only then are cancelled and status-less visits dropped, so a page may be
short or empty while data remains; the next cursor is the highest VisitID of
the page before that drop.  The limit is turned into a cursor by one small
top-k job on the VisitID column, after which the page is a plain id range --
a filter pushed into the Parquet scan -- and the documents are built with
full parallelism.  Without a limit the export is one distributed job.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ehrspark.codes import DEFAULT_CODES, Codes
from ehrspark.operators.cohort import keyset_cursor, keyset_range, kept_visits
from ehrspark.operators.documents import SECTION_SORT_KEYS, attach_sections, nest_sections, prune_blank_sections
from ehrspark.operators.header import payer_flag, with_payer
from ehrspark.schemas import EXPORT_DOCUMENT_SCHEMA, EXPORT_SECTION_FIELDS
from ehrspark.sections.builders import COPIED, SectionContext, build_sections
from ehrspark.sections.profiles import COMPLETE, EXTRACT, Profile
from ehrspark.sources.catalog import Catalog
from ehrspark.sources.outputs import replace_own_folder

JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss", "dateFormat": "yyyy-MM-dd",
                "ignoreNullFields": "true"}
#: Exports repeat field names and phrases in every section, so their files are compressed.
WRITE_OPTIONS = JSON_OPTIONS | {"compression": "gzip"}
#: The visit columns that an export's documents show or are ordered and joined by.
VISIT_COLUMNS = ("VisitID", "RegistrationNo", "MRN", "ParamedicName", "VisitDate", "VisitTime", "DischargeDate",
                 "DischargeTime", "PhysicianDischargedByName", "DischargeCondition", "DischargeMethod", "DischargeRemarks",
                 "DateOfDeath", "TimeOfDeath")
#: Sections that are equal in these look the same in an export, so other fields need not be moved to order them.
SORT_KEYS = tuple(c for c in SECTION_SORT_KEYS if c not in ("DiagnosisType", "IsAbnormal"))


def extract_documents(catalog: Catalog, visits: DataFrame, codes: Codes = DEFAULT_CODES,
                      selective: bool = False, profile: Profile = EXTRACT) -> DataFrame:
    """Export documents for a cohort of kept visit rows."""
    visit_cols = catalog.table("visit").columns
    visits = visits.select(*[c for c in visit_cols if c in visits.columns])
    ctx = SectionContext(catalog, visits, profile, codes, selective, joined=True, nested=True)
    sections = prune_blank_sections(build_sections(ctx))
    if profile.by_text:
        timed = ~F.col("SectionType").isin(*profile.by_text)
        sections = sections.withColumns({c: F.when(timed, F.col(c)) for c in ("SectionTime", "SourceID")})
    nested = nest_sections(sections, EXPORT_SECTION_FIELDS, SORT_KEYS, copied=COPIED)
    visits = ctx.visits
    regs = ctx.bounded(visits.select("RegistrationNo")) if ctx.small else None
    payer = payer_flag(catalog.table("visit"), codes, regs)
    header = with_payer(visits, payer).select(
        "VisitID", F.col("RegistrationNo").alias("registration_no"),
        F.col("MRN").alias("mrn"), F.col("ParamedicName").alias("paramedic_name"),
        "registration_date", "is_bpjs")
    docs = attach_sections(header, nested)
    return docs.select(F.col("VisitID").alias("visit_id"), "registration_no", "mrn",
                       "paramedic_name", "registration_date", "is_bpjs", "sections")


@dataclass
class ExtractPage:
    """One export page: its documents and the cursor for the next call."""

    documents: DataFrame
    after: int
    limit: int | None
    _catalog: Catalog = field(repr=False)
    _cursor: int | None = None
    _known: bool = False

    @property
    def next_cursor(self) -> int | None:
        """Highest VisitID of the page before the status drop (None: empty page)."""
        if not self._known:
            self._cursor = keyset_cursor(self._catalog.table("visit"), self.after, self.limit)
            self._known = True
        return self._cursor


def extract_page(catalog: Catalog, limit: int | None = None, last_visit_id: int = 0,
                 codes: Codes = DEFAULT_CODES) -> ExtractPage:
    """The next export page after ``last_visit_id`` (default 0).

    ``limit`` must be positive; None exports everything after the cursor.
    """
    if limit is not None and (isinstance(limit, bool) or int(limit) != limit or limit <= 0):
        raise ValueError("limit must be a positive integer")
    after = int(last_visit_id or 0)
    visit = catalog.table("visit")
    if limit is None:
        page = visit.filter(F.col("VisitID") > F.lit(after))
        return ExtractPage(extract_documents(catalog, kept_visits(page, codes), codes),
                           after, None, catalog)
    cursor = keyset_cursor(visit, after, limit)
    page = keyset_range(visit, after, cursor)
    docs = extract_documents(catalog, kept_visits(page, codes), codes, selective=True)
    return ExtractPage(docs, after, int(limit), catalog, cursor, True)


def extract_visits(catalog: Catalog, limit: int | None = None, last_visit_id: int = 0,
                   codes: Codes = DEFAULT_CODES) -> DataFrame:
    """Documents of one export page (see :func:`extract_page`)."""
    return extract_page(catalog, limit, last_visit_id, codes).documents


def write_documents(docs: DataFrame, path: str) -> None:
    """Write documents as JSON lines, replacing this library's earlier output
    in the folder as a whole (see :mod:`ehrspark.sources.outputs`)."""
    replace_own_folder(docs.sparkSession, path,
                       lambda target: docs.write.options(**WRITE_OPTIONS).json(target))


def read_documents(spark, path: str) -> DataFrame:
    return spark.read.schema(EXPORT_DOCUMENT_SCHEMA).options(**JSON_OPTIONS).json(path)


def extract_all_visits(catalog: Catalog, out_path: str,
                       codes: Codes = DEFAULT_CODES) -> DataFrame:
    """Export every kept visit to ``out_path`` as JSON lines and read it back.

    Re-running overwrites the folder and yields the same set of documents.
    """
    docs = extract_page(catalog, None, 0, codes).documents
    write_documents(docs, out_path)
    return read_documents(catalog.spark, out_path)


def complete_export(catalog: Catalog, out_path: str, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """Like :func:`extract_all_visits`, with the sections of procedures as well.

    Surgery, radiotherapy, dialysis and nutrition are in both exports if the
    catalog has their tables.  Here these sections and procedures are ordered by
    what a document shows of them: date, text and author.  Exact copies of a
    procedure record count once.
    """
    if catalog.has("procedure"):
        catalog = catalog.with_tables(procedure=catalog.table("procedure").distinct())
    docs = extract_documents(catalog, kept_visits(catalog.table("visit"), codes), codes, profile=COMPLETE)
    write_documents(docs, out_path)
    return read_documents(catalog.spark, out_path)


def extract_paged_loop(catalog: Catalog, limit: int = 100,
                       codes: Codes = DEFAULT_CODES) -> DataFrame:
    """Everything that a client gets who asks for page after page until no id is left.

    Pages follow one another without gaps from cursor 0 on, whatever their
    ``limit``, and a page that the status drop empties does not end the loop.
    All pages together are therefore the documents of every id above 0, built
    in one plan; :func:`extract_page` serves a single page.
    """
    if isinstance(limit, bool) or int(limit) != limit or limit <= 0:
        raise ValueError("limit must be a positive integer")
    return extract_page(catalog, None, 0, codes).documents


def unique_output_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"


# Order of sections inside a visit-day document: chronological within the day.
DAY_SORT_KEYS = ("SectionTime", "SectionType", "SourceID", "SectionText", "AuthorName",
                 "DiagnosisType", "IsAbnormal")
DAY_SECTION_FIELDS = ("SectionType", "SourceID", "SectionTime", "AuthorName", "DiagnosisType",
                      "IsAbnormal", "SectionText")


def visit_day_documents(catalog: Catalog, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """Retrieval chunks: one document per kept visit and section date.

    ``VisitID, SectionDate, MRN, sections`` with the revision-profile
    sections of that day ordered by time (NULL first), type, source id and
    text; sections without a date (prescriptions, allergies) form the
    visit's NULL-date document.  A long stay becomes one document per day
    instead of one array, and the grouping key (visit, day) spreads a stay
    over many tasks.  The visit's MRN is attached after grouping, a join
    adaptive execution may split when one visit has many days.
    """
    from ehrspark.sections.profiles import V2

    kept = kept_visits(catalog.table("visit"), codes)
    ctx = SectionContext(catalog, kept, V2, codes, joined=True)
    secs = prune_blank_sections(build_sections(ctx))
    cols = list(dict.fromkeys(DAY_SORT_KEYS + DAY_SECTION_FIELDS))
    agg = secs.groupBy("VisitID", "SectionDate").agg(
        F.collect_list(F.struct(*cols)).alias("_items"))
    from ehrspark.operators.documents import sorted_struct_array

    days = agg.select("VisitID", "SectionDate",
                      sorted_struct_array(F.col("_items"), DAY_SECTION_FIELDS)
                      .alias("sections"))
    return days.join(kept.select("VisitID", "MRN"), "VisitID").select(
        "VisitID", "SectionDate", "MRN", "sections")
