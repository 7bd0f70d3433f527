"""Visit selection: status, dates, identity, recency and keyset pages.

Every selector returns a narrow DataFrame of visits (a *cohort*); documents
are then built for whatever cohort is given, so one patient and a whole
hospital share one plan.
"""

from __future__ import annotations

import datetime as _dt
import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ehrspark.codes import DEFAULT_CODES, Codes
from ehrspark.functions.identity import patient_key
from ehrspark.functions.text import wildcard_contains
from ehrspark.operators.relational import exclude_status

_DATE = re.compile(r"^\d{4}-\d{2}-\d{2}$")


def parse_day(text, name: str = "date") -> _dt.date | None:
    """``YYYY-MM-DD`` text (or a date) to a date; None stays None; else ValueError."""
    if text is None:
        return None
    if isinstance(text, _dt.date) and not isinstance(text, _dt.datetime):
        return text
    s = str(text).strip()
    if not s:
        return None
    if not _DATE.match(s):
        raise ValueError(f"{name} must be YYYY-MM-DD, got {text!r}")
    try:
        return _dt.date.fromisoformat(s)
    except ValueError:
        raise ValueError(f"{name} is not a calendar date: {text!r}") from None


def kept_visits(visit: DataFrame, codes: Codes = DEFAULT_CODES,
                excluded: Iterable[str] | None = None) -> DataFrame:
    """Visits that documents may include: a NULL or excluded status drops the visit."""
    codes_out = codes.excluded_visit_status if excluded is None else excluded
    return exclude_status(visit, "GCVisitStatus", codes_out)


def filter_date_range(df: DataFrame, date_from=None, date_to=None,
                      column: str = "VisitDate") -> DataFrame:
    """Inclusive, optional bounds on a date column; malformed bounds raise."""
    lo = parse_day(date_from, "date_from")
    hi = parse_day(date_to, "date_to")
    if lo is not None:
        df = df.filter(F.col(column) >= F.lit(lo))
    if hi is not None:
        df = df.filter(F.col(column) <= F.lit(hi))
    return df


def _clean_name(name) -> str | None:
    if name is None:
        return None
    s = str(name).strip()
    return s or None


def _clean_mrn(mrn) -> int | None:
    if mrn is None:
        return None
    if isinstance(mrn, bool):
        raise ValueError("mrn must be a number")
    if isinstance(mrn, int):
        return mrn
    s = str(mrn).strip()
    if not s:
        return None
    if not s.lstrip("-").isdigit():
        raise ValueError(f"mrn must be digits, got {mrn!r}")
    return int(s)


def require_identity(mrn, name) -> tuple[int | None, str | None]:
    """Normalise (mrn, name); at least one must be given and non-blank."""
    m, n = _clean_mrn(mrn), _clean_name(name)
    if m is None and n is None:
        raise ValueError("an mrn or a name is required")
    return m, n


def search_patient_or_guest(registration: DataFrame, patient: DataFrame,
                            guest: DataFrame, name: str) -> DataFrame:
    """Registrations whose patient (when the registration has an MRN) or guest
    (otherwise) has a FullName containing ``name``, case-insensitively, with
    ``%`` and ``_`` as wildcards.

    Returns ``RegistrationID, patient_key, FullName``.  The name filters the
    small patient and guest dimensions first, so the joins to registrations
    see only matching names.
    """
    needle = _clean_name(name)
    if needle is None:
        raise ValueError("a non-blank name is required")
    pats = patient.filter(wildcard_contains(F.col("FullName"), needle)) \
        .select("MRN", "FullName")
    guests = guest.filter(wildcard_contains(F.col("FullName"), needle)) \
        .select("GuestID", "FullName")
    reg = registration.select("RegistrationID", "MRN", "GuestID")
    by_patient = (reg.filter(F.col("MRN").isNotNull()).join(pats, "MRN")
                  .select("RegistrationID", F.col("MRN").cast("string").alias("patient_key"),
                          "FullName"))
    by_guest = (reg.filter(F.col("MRN").isNull()).join(guests, "GuestID")
                .select("RegistrationID", patient_key(F.col("MRN"), F.col("GuestID"))
                        .alias("patient_key"), "FullName"))
    return by_patient.unionByName(by_guest)


def candidates_v1(kept: DataFrame, mrn=None, name=None) -> DataFrame:
    """First profile: visit MRN equals ``mrn`` OR PatientName contains ``name``."""
    m, n = require_identity(mrn, name)
    cond = F.lit(False)
    if m is not None:
        cond = cond | (F.col("MRN") == F.lit(m))
    if n is not None:
        cond = cond | wildcard_contains(F.col("PatientName"), n)
    return kept.filter(cond)


def candidates_v2(kept: DataFrame, registration: DataFrame, patient: DataFrame,
                  guest: DataFrame, mrn=None, name=None) -> DataFrame:
    """Revision profile: kept visits with their registration identity.

    With a non-blank ``mrn`` only registrations of that MRN count and the name
    is ignored; otherwise the patient-or-guest name search decides.  Returns
    the visit columns plus ``patient_key``.
    """
    m, n = require_identity(mrn, name)
    reg = registration.select("RegistrationID", F.col("MRN").alias("_reg_mrn"), "GuestID")
    if m is not None:
        regs = (reg.filter(F.col("_reg_mrn") == F.lit(m))
                .select("RegistrationID", F.col("_reg_mrn").cast("string").alias("patient_key")))
    else:
        regs = search_patient_or_guest(registration, patient, guest, n) \
            .select("RegistrationID", "patient_key")
    return kept.join(regs, "RegistrationID")


def match_identity(kept: DataFrame, registration: DataFrame, patient: DataFrame,
                   guest: DataFrame, mode: str, mrn=None, name=None) -> DataFrame:
    """Candidate visits of an identity under profile ``v1`` or ``v2``."""
    if mode == "v1":
        out = candidates_v1(kept, mrn, name)
    elif mode == "v2":
        out = candidates_v2(kept, registration, patient, guest, mrn, name)
    else:
        raise ValueError(f"unknown mode {mode!r}")
    return out.select("VisitID", "MRN", "PatientName")


def recency_order() -> list[Column]:
    """Newest first: date, stored time text (binary, NULL last), then id."""
    return [F.col("VisitDate").desc(), F.col("VisitTime").desc_nulls_last(),
            F.col("VisitID").desc()]


def rank_newest(df: DataFrame, group: Column, n: int | None) -> DataFrame:
    """Add ``rn`` (1 = newest) per group and keep ``rn <= n``; None or 0 keeps all.

    With a literal ``n`` Spark plans a ``WindowGroupLimit`` that keeps the top
    ``n`` of every group inside each partition before the shuffle, so even a
    group holding a large share of visits moves only ``n`` rows per partition.
    """
    if n is not None and n < 0:
        raise ValueError("last_n must not be negative")
    w = Window.partitionBy(group).orderBy(*recency_order())
    ranked = df.withColumn("rn", F.row_number().over(w))
    if n:
        ranked = ranked.filter(F.col("rn") <= F.lit(int(n)))
    return ranked


def last_n_visits(kept: DataFrame, n: int) -> DataFrame:
    """Newest ``n`` kept visits per visit MRN; all guest visits (MRN NULL) rank together."""
    if n is None or n <= 0:
        raise ValueError("n must be a positive integer")
    ranked = rank_newest(kept, F.col("MRN"), n)
    return ranked.select("VisitID", F.col("MRN").cast("string").alias("group_key"), "rn")


def last_n_visits_by_identity(kept: DataFrame, registration: DataFrame, n: int) -> DataFrame:
    """Newest ``n`` kept visits per identity: registration MRN, else ``GUEST-<id>``."""
    if n is None or n <= 0:
        raise ValueError("n must be a positive integer")
    reg = registration.select("RegistrationID", F.col("MRN").alias("_reg_mrn"), "GuestID")
    keyed = kept.join(reg, "RegistrationID") \
        .withColumn("group_key", patient_key(F.col("_reg_mrn"), F.col("GuestID")))
    ranked = rank_newest(keyed, F.col("group_key"), n)
    return ranked.select("VisitID", "group_key", "rn")


def _positive_limit(limit) -> int | None:
    if limit is None:
        return None
    if isinstance(limit, bool) or int(limit) != limit or int(limit) <= 0:
        raise ValueError("limit must be a positive integer")
    return int(limit)


def keyset_cursor(visit: DataFrame, after: int = 0, limit: int | None = None) -> int | None:
    """The cursor that closes the page after ``after``: the largest of the first
    ``limit`` VisitIDs above it (all statuses), or None for an empty page.

    Only the VisitID column is read, with the bound pushed to the scan; the
    top-``limit`` runs as a partial top-k per partition.
    """
    n = _positive_limit(limit)
    ids = visit.select("VisitID").filter(F.col("VisitID") > F.lit(int(after or 0)))
    if n is not None:
        ids = ids.orderBy("VisitID").limit(n)
    row = ids.agg(F.max("VisitID").alias("c")).first()
    return None if row is None else row["c"]


def keyset_range(df: DataFrame, after: int, cursor: int | None) -> DataFrame:
    """Rows with ``after < VisitID <= cursor``: a page as a plain range filter."""
    if cursor is None:
        return df.filter(F.lit(False))
    return df.filter((F.col("VisitID") > F.lit(int(after or 0))) &
                     (F.col("VisitID") <= F.lit(int(cursor))))


def keyset_page(visit: DataFrame, after: int = 0, limit: int | None = None) -> DataFrame:
    """The ``limit`` smallest VisitIDs above ``after`` (any status) with the
    next cursor on every row as ``page_cursor``."""
    cursor = keyset_cursor(visit, after, limit)
    page = keyset_range(visit.select("VisitID"), after, cursor)
    return page.withColumn("page_cursor", F.lit(cursor).cast("long"))
