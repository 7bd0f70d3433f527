"""Data-quality views over the clinical tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ehrspark.functions.clock import clock_time_text
from ehrspark.sources.catalog import Catalog

# Every record time column that feeds a section or a header.
CLOCK_COLUMNS = (
    ("visit", "VisitTime"), ("visit", "DischargeTime"), ("visit", "TimeOfDeath"),
    ("chief_complaint", "ObservationTime"), ("visit_note", "NoteTime"),
    ("diagnosis", "DifferentialTime"), ("observation", "ObservationTime"),
    ("charge_order", "TransactionTime"),
)


def section_clock_times(catalog: Catalog, columns=CLOCK_COLUMNS) -> DataFrame:
    """Each distinct stored clock text per (table, column) with its strict and
    its dot-repaired reading as ``HH:mm:ss``.

    Distinct values are found per column with map-side partial aggregation,
    so only a handful of values per column reach the shuffle.
    """
    frames = []
    for table, column in columns:
        frames.append(catalog.table(table).select(F.col(column).alias("raw")).distinct()
                      .select(F.lit(table).alias("source_table"),
                              F.lit(column).alias("source_column"), "raw"))
    raw = reduce(DataFrame.unionByName, frames)
    return raw.select("source_table", "source_column", "raw",
                      clock_time_text("raw").alias("strict"),
                      clock_time_text("raw", repair=True).alias("repaired"))
