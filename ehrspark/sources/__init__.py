"""Sources and sinks: the table catalog, JSON documents and service logs."""

from ehrspark.sources.catalog import Catalog, scan_table

__all__ = ["Catalog", "scan_table"]
