"""The export that follows late records, on hand-built rows that arrive in several waves."""

from __future__ import annotations

import pytest

from ehrspark import jobs
from tests.compare import spark_rows
from tests.tiny import D, visit

INSURED = {"CustomerType": "BPJS", "BusinessPartnerName": "BPJS Kesehatan"}


def note(i, visit_id, text):
    return {"ID": i, "VisitID": visit_id, "NoteText": text, "NoteDate": D(2024, 1, 3), "IsDeleted": False}


#: Made-up rows for the test: each wave, and the visits whose documents it changes.
ORDER = {"TransactionID": 5, "ItemID": 9, "ItemName1": "Blood", "OrderKind": "LAB", "VisitID": 2,
         "TransactionDate": D(2024, 1, 2), "IsDeleted": False}
RESULT = {"ChargeTransactionID": 5, "ItemID": 9, "FractionName1": "Hb", "TextValue": "13"}
WAVES = [
    ({"visit": [visit(1), visit(2), visit(3, GCVisitStatus="X020^006")], "visit_note": [note(1, 1, "first"), note(2, 7, "early")]},
     {1, 2}),
    ({"visit_note": [note(3, 1, "late")], "lab_result": [RESULT]}, {1}),
    ({"visit_note": [note(3, 1, "late"), note(4, 3, "cancelled"), note(5, None, "nobody"), note(6, 2, " - ")]}, set()),
    ({"charge_order": [ORDER], "visit": [visit(7)]}, {2, 7}),
    ({"lab_result": [{**RESULT, "FractionName1": "Na"}], "visit": [visit(8, RegistrationNo="R1", **INSURED)]}, {1, 2, 8}),
]


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_sample_tables_give_the_full_export(spark, data_dir, dataset):
    root = f"{data_dir}/{dataset}"
    assert spark_rows(jobs.export_late_records(spark, root)) == spark_rows(jobs.extract_visits(spark, root))
