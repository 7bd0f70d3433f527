"""ehrspark: hospital visit documents built with the Spark DataFrame API.

The library selects hospital visits (by patient, name, date range, recency or
keyset cursor), renders every clinical record of those visits as a uniform
text *section*, and nests the sections under their visit as one document per
visit.  The same plan serves a one-patient history and a whole-hospital export;
only the cohort of visits changes.

Entry points live in :mod:`ehrspark.plans` (histories and exports),
:mod:`ehrspark.streaming` (incremental export), :mod:`ehrspark.sources`
(catalog, JSON and log I/O), :mod:`ehrspark.refdata` (reference-data lookups
and keyed writes) and :mod:`ehrspark.operators` (the relational building
blocks).
"""

from ehrspark.codes import Codes, DEFAULT_CODES
from ehrspark.sources.catalog import Catalog

__all__ = ["Catalog", "Codes", "DEFAULT_CODES"]
