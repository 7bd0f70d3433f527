"""Search with the name index finds what a search through all names finds."""

import pytest

from ehrspark import Catalog
from ehrspark.operators.cohort import search_patient_or_guest
from ehrspark.plans.names import search_names, write_name_index

SEARCHES = ["an", "  SARI ", "s%i", "a_i", "%", "_", "a", "b%%an_", "zzzq", "\\", "É", "\t\n", "", None]


@pytest.mark.parametrize("dataset", ["small", "odd"])
def test_index_finds_the_same_registrations(spark, request, scratch, dataset):
    cat = Catalog(spark, request.getfixturevalue(dataset))
    # Names made up for the test, with letters that patterns treat specially.
    made_up = spark.createDataFrame([(-1, "Élan\\Vital"), (-2, "100% _Sari_"), (-3, ""), (-4, None)], "GuestID long, FullName string")
    guests = cat.table("guest").unionByName(made_up, allowMissingColumns=True)
    regs = cat.table("registration").unionByName(
        made_up.selectExpr("GuestID as RegistrationID", "GuestID"), allowMissingColumns=True)
    cat = cat.with_tables(guest=guests, registration=regs)
    write_name_index(cat, f"{scratch}/index")

    def found(searches):
        rows = search_names(cat, f"{scratch}/index", spark.createDataFrame([(s,) for s in searches], "search string"))
        return sorted(map(tuple, rows.collect()))

    expected = []
    for search in SEARCHES:
        if (search or "").strip():
            rows = search_patient_or_guest(cat.table("registration"), cat.table("patient"), cat.table("guest"), search)
            expected += [(search, *row) for row in rows.collect()]
    assert len(expected) > 100
    assert found([*SEARCHES, "an"]) == sorted(expected)
    assert found(["s%i"]) == sorted(row for row in expected if row[0] == "s%i")
    assert found([]) == []


def test_a_single_search_reads_its_piece_only(spark, small, scratch):
    cat = Catalog(spark, small)
    write_name_index(cat, f"{scratch}/index")
    plan = search_names(cat, f"{scratch}/index", spark.createDataFrame([("sari",)], "search string"))._jdf.queryExecution().toString()
    assert "EqualTo(piece," in plan or "In(piece," in plan
