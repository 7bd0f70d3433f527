"""The catalog of source tables.

A :class:`Catalog` maps table names to storage paths (``<root>/<name>.parquet``
by default) or to DataFrames supplied by the caller, and always reads with the
declared schema of :mod:`ehrspark.schemas`.  Required columns are checked
against the stored schema (file footers only) before any row is read.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ehrspark.schemas import SOURCE_SCHEMAS


class MissingColumnsError(ValueError):
    """A stored table lacks columns that a plan requires."""


class Catalog:
    """Source tables by name.

    ``root``: folder holding ``<name>.parquet`` (file or folder) per table.
    ``tables``: DataFrames that override or add tables (for example derived
    inputs, or tables held elsewhere).  ``paths``: explicit storage path per
    table name.  ``fmt``: storage format for path-backed tables.

    Each table is resolved once per catalog (file listing and footer read)
    and the same DataFrame is served to every branch of a plan, so branches
    share one relation.  Call :meth:`refresh` (or use :meth:`fresh`) to see
    files written since.
    """

    def __init__(self, spark: SparkSession, root: str | None = None,
                 tables: Mapping[str, DataFrame] | None = None,
                 paths: Mapping[str, str] | None = None,
                 schemas: Mapping[str, T.StructType] = SOURCE_SCHEMAS,
                 fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/") if root else None
        self._frames = dict(tables or {})
        self._paths = dict(paths or {})
        self.schemas = dict(schemas)
        self.fmt = fmt
        self._stored: dict[str, T.StructType | None] = {}
        self._loaded: dict[tuple, DataFrame] = {}

    def refresh(self) -> "Catalog":
        """Forget cached schemas and relations, so tables are read as they stand now."""
        self._stored.clear()
        self._loaded.clear()
        return self

    def fresh(self) -> "Catalog":
        """A new catalog over the same sources with nothing cached."""
        return Catalog(self.spark, self.root, self._frames, self._paths, self.schemas, self.fmt)

    def with_tables(self, **frames: DataFrame) -> "Catalog":
        """A catalog that also serves the given DataFrames."""
        merged = dict(self._frames)
        merged.update(frames)
        out = Catalog(self.spark, self.root, merged, self._paths, self.schemas, self.fmt)
        out._stored = dict(self._stored)
        return out

    def path(self, name: str) -> str | None:
        if name in self._paths:
            return self._paths[name]
        if self.root is None:
            return None
        return f"{self.root}/{name}.{self.fmt}"

    def stored_schema(self, name: str) -> T.StructType | None:
        """Schema as stored (footer read, no rows), or None when the table is absent."""
        if name in self._frames:
            return self._frames[name].schema
        if name not in self._stored:
            path = self.path(name)
            schema = None
            if path is not None:
                try:
                    schema = self.spark.read.format(self.fmt).load(path).schema
                except AnalysisException as error:
                    if error.getCondition() != "PATH_NOT_FOUND":
                        raise
            self._stored[name] = schema
        return self._stored[name]

    def has(self, name: str) -> bool:
        return self.stored_schema(name) is not None

    def table(self, name: str, required: Iterable[str] | None = None) -> DataFrame:
        """Rows of ``name`` with its declared schema.

        ``required``: columns that must be stored (default: every declared
        column).  A missing one raises :class:`MissingColumnsError` before any
        row is read; declared columns that are not required but absent read as
        NULL, and extra stored columns are ignored.
        """
        key = (name, None if required is None else tuple(required))
        if key in self._loaded:
            return self._loaded[key]
        df = self._load(name, required)
        self._loaded[key] = df
        return df

    def _load(self, name: str, required: Iterable[str] | None) -> DataFrame:
        declared = self.schemas.get(name)
        stored = self.stored_schema(name)
        if stored is None:
            raise KeyError(f"table {name!r} is not in the catalog")
        if declared is None:
            declared = stored
        need = list(declared.fieldNames() if required is None else required)
        have = set(stored.fieldNames())
        missing = [c for c in need if c not in have]
        if missing:
            raise MissingColumnsError(f"table {name!r} lacks required columns {missing}")
        if name in self._frames:
            frame = self._frames[name]
            return frame.select([
                (F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name)
                for f in declared.fields])
        reader = self.spark.read.schema(declared).format(self.fmt)
        return reader.load(self.path(name))


def scan_table(catalog: Catalog, name: str, required: Iterable[str] | None = None,
               where=None) -> DataFrame:
    """Read a source table with its declared schema, optionally filtered by a
    predicate tree (see :mod:`ehrspark.operators.predicates`)."""
    from ehrspark.operators.predicates import apply_filter

    df = catalog.table(name, required)
    return apply_filter(df, where)
