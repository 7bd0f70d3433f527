"""Every query that has reference SQL returns exactly the SQL's rows (as a
bag), on the small sample and on the odd tables."""

from __future__ import annotations

import pytest

from ehrspark import jobs
from ehrspark.reference_sql import reference_sql
from tests.compare import assert_same, duck

SQL = reference_sql()
# Export jobs write an output folder under the checkpoint area; compared too.
NAMES = sorted(SQL)


def arguments(spark, root, name):
    """The arguments that the SQL of a job with parameters states."""
    cat = jobs.catalog(spark, root)
    patient, guest = jobs.busiest_patient, jobs.sample_guest_name
    return {
        "visits_in_date_range": lambda: {"date_from": "2023-01-01", "date_to": "2023-12-31"},
        "match_identity": lambda: {"mode": "v1", "mrn": patient(cat), "name": guest(cat)},
        "search_patient_or_guest": lambda: {"name": guest(cat)},
        "keyset_page": lambda: {"after": 123, "limit": 100},
        "extract_visits": lambda: {"limit": 100, "last_visit_id": 123},
        "patient_history": lambda: {"mrn": patient(cat), "last_n": 5},
        "patient_history_v1": lambda: {"mrn": patient(cat), "last_n": 5},
        "patient_history_batch": lambda: {"last_n": 3},
    }.get(name, dict)()


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, data_dir, dataset, name):
    root = f"{data_dir}/{dataset}"
    job = getattr(jobs, name)
    assert_same(job(spark, root, **arguments(spark, root, name)), duck(root), SQL[name], f"{name}@{dataset}")


def test_every_reference_sql_has_a_job():
    missing = [n for n in SQL if not callable(getattr(jobs, n, None))]
    assert not missing
