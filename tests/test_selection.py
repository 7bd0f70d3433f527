"""Visit selection, headers, ranking, paging and predicate trees (made-up rows)."""

from __future__ import annotations

import pytest

from ehrspark.operators import cohort as C
from ehrspark.operators import header as H
from ehrspark.plans import extract as X
from tests.tiny import D, catalog, visit


def ids(df, col="VisitID"):
    return sorted(r[col] for r in df.collect())


def test_identity_mrn_or_name_v1_mrn_first_v2(spark):
    cat = catalog(
        spark,
        visit=[visit(1, MRN=100, PatientName="Ana Putri", RegistrationID=1),
               visit(2, MRN=200, PatientName="Budi", RegistrationID=2)],
        registration=[dict(RegistrationID=1, RegistrationNo="R1", MRN=100),
                      dict(RegistrationID=2, RegistrationNo="R2", MRN=200)],
        patient=[dict(MRN=100, FullName="Ana Putri"), dict(MRN=200, FullName="Budi")])
    kept = C.kept_visits(cat.table("visit"))
    args = (kept, cat.table("registration"), cat.table("patient"), cat.table("guest"))
    assert ids(C.match_identity(*args, "v1", mrn=100, name="budi")) == [1, 2]
    assert ids(C.match_identity(*args, "v2", mrn=100, name="budi")) == [1]
    assert ids(C.match_identity(*args, "v2", name=" BUD ")) == [2]
    assert ids(C.match_identity(*args, "v2", name="bud i")) == []
    with pytest.raises(ValueError):
        C.match_identity(*args, "v2", mrn="  ", name=" ")


def test_rank_tie_break_and_subset(spark):
    rows = [visit(1, MRN=5), visit(2, MRN=5), visit(3, MRN=5, VisitTime=None),
            visit(4, MRN=5, VisitDate=D(2023, 5, 1))]
    cat = catalog(spark, visit=rows)
    kept = C.kept_visits(cat.table("visit"))
    ranked = {r.VisitID: r.rn for r in C.last_n_visits(kept, 4).collect()}
    assert ranked == {2: 1, 1: 2, 3: 3, 4: 4}
    for n in range(1, 4):
        small = set(ids(C.last_n_visits(kept, n)))
        assert small <= set(ids(C.last_n_visits(kept, n + 1)))
    with pytest.raises(ValueError):
        C.last_n_visits(kept, 0)


def test_payer_flag_any_visit_of_registration(spark):
    cat = catalog(spark, visit=[
        visit(1, RegistrationNo="R1", CustomerType="BPJS", BusinessPartnerName="bpjs kesehatan"),
        visit(2, RegistrationNo="R1", GCVisitStatus="X020^006"),
        visit(3, RegistrationNo="R2", CustomerType="BPJS", BusinessPartnerName=" BPJS  KESEHATAN"),
        visit(4, RegistrationNo="R3", CustomerType="Personal",
              BusinessPartnerName="BPJS KESEHATAN")])
    flags = {r.RegistrationNo: r.is_bpjs for r in H.payer_flag(cat.table("visit")).collect()}
    assert flags == {"R1": 1, "R2": 0, "R3": 0}


def test_registration_timestamp(spark):
    cat = catalog(spark, visit=[visit(1, VisitTime="09:30"), visit(2, VisitTime="09.30"),
                                visit(3, VisitTime=None), visit(4, VisitTime=" ")])
    hdr = H.visit_header(C.kept_visits(cat.table("visit")), cat.table("registration"),
                         cat.table("visit"))
    got = {r.VisitID: r.registration_date for r in hdr.collect()}
    assert got == {1: "2024-01-02T09:30:00", 2: None, 3: None, 4: "2024-01-02T00:00:00"}


def test_page_cut_before_status_drop(spark):
    cat = catalog(spark, visit=[visit(1, GCVisitStatus="X020^006"),
                                visit(2, GCVisitStatus=None), visit(3), visit(4)])
    page = X.extract_page(cat, 2, 0)
    assert page.documents.count() == 0 and page.next_cursor == 2
    page2 = X.extract_page(cat, 2, page.next_cursor)
    assert ids(page2.documents, "visit_id") == [3, 4] and page2.next_cursor == 4
    assert X.extract_page(cat, 2, 4).next_cursor is None
    assert ids(X.extract_paged_loop(cat, 1), "visit_id") == [3, 4]
    with pytest.raises(ValueError):
        X.extract_page(cat, 0)
    kp = C.keyset_page(cat.table("visit"), 0, 2).collect()
    assert sorted((r.VisitID, r.page_cursor) for r in kp) == [(1, 2), (2, 2)]


def test_document_positions_are_a_dense_total_order(spark, small):
    from ehrspark import jobs
    from ehrspark.operators.documents import order_documents

    kept = C.kept_visits(jobs.catalog(spark, small).table("visit"))
    rows = order_documents(kept.repartition(5), "extract").collect()
    by_pos = [r.VisitID for r in sorted(rows, key=lambda r: r.position)]
    assert [r.position for r in sorted(rows, key=lambda r: r.position)] == \
        list(range(1, len(rows) + 1))
    assert by_pos == sorted(by_pos)
    with pytest.raises(ValueError):
        order_documents(kept, "other")


def test_codes_are_overridable(spark):
    from ehrspark.codes import Codes

    cat = catalog(spark, visit=[
        visit(1, GCVisitStatus="X020^006", CustomerType="JKN", BusinessPartnerName="Dana Sehat"),
        visit(2, GCVisitStatus="X020^009")])
    custom = Codes(excluded_visit_status=("X020^009",), insurer_customer_type="JKN",
                   insurer_partner_name="dana sehat")
    assert ids(C.kept_visits(cat.table("visit"), custom)) == [1]
    flags = {r.RegistrationNo: r.is_bpjs for r in H.payer_flag(cat.table("visit"), custom)
             .collect()}
    assert flags == {"R1": 1, "R2": 0}
    assert custom.item_type_code(" GIZI ") == "X001^009"
