"""Hand-built catalogs: a few rows per table, every other column NULL."""

from __future__ import annotations

import datetime as dt

from ehrspark import Catalog
from ehrspark.schemas import OPTIONAL_TABLES, SOURCE_SCHEMAS

D = dt.date


def frame(spark, name, rows):
    schema = SOURCE_SCHEMAS[name]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def visit(VisitID, **kw):
    base = {"VisitID": VisitID, "RegistrationID": VisitID, "RegistrationNo": f"R{VisitID}",
            "VisitDate": D(2024, 1, 2), "VisitTime": "09:30", "DepartmentID": "OUTPATIENT",
            "GCVisitStatus": "X020^005"}
    base.update(kw)
    return base


def catalog(spark, **tables):
    """A catalog of the given rows; required tables default to empty."""
    frames = {}
    for name in SOURCE_SCHEMAS:
        if name in tables:
            frames[name] = frame(spark, name, tables[name])
        elif name not in OPTIONAL_TABLES and name not in ("item_master", "setting_parameter"):
            frames[name] = frame(spark, name, [])
    return Catalog(spark, None, tables=frames)
