"""Storage layout for fast cohort reads.

A one-patient history filters every clinical table by a short list of
VisitIDs.  Parquet skips a row group when the filter falls outside the row
group's min/max statistics, so the filter only saves I/O if records of one
visit sit together.  :func:`cluster_by_visit` rewrites tables range-
partitioned and sorted by their visit key (a one-off or periodic maintenance
job); afterwards each file covers a narrow VisitID range and each row group
a narrower one.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import functions as F

from ehrspark.sources.catalog import Catalog

# Clinical tables and the column that ties them to a visit (or to an order).
CLUSTER_KEYS = {
    "visit": "VisitID",
    "chief_complaint": "VisitID",
    "visit_note": "VisitID",
    "diagnosis": "VisitID",
    "observation": "VisitID",
    "charge_order": "VisitID",
    "medication": "VisitID",
    "lab_result": "ChargeTransactionID",
    "imaging_result": "ChargeTransactionID",
}


def cluster_by_visit(catalog: Catalog, out_root: str, tables: Iterable[str] | None = None,
                     rows_per_file: int = 2_000_000) -> dict[str, str]:
    """Write each table to ``<out_root>/<table>.parquet`` range-partitioned and
    sorted by its key; returns the written paths.

    The number of output files follows the row count (one small count job
    per table), so files stay near ``rows_per_file`` rows at any scale.  The
    source folders are only read.
    """
    out = {}
    for name in tables or CLUSTER_KEYS:
        key = CLUSTER_KEYS[name]
        df = catalog.table(name)
        files = max(1, -(-df.count() // rows_per_file))
        path = f"{out_root.rstrip('/')}/{name}.parquet"
        (df.repartitionByRange(files, F.col(key)).sortWithinPartitions(key)
         .write.mode("errorifexists").parquet(path))
        out[name] = path
    return out
