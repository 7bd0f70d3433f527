"""Setting parameters: a table keyed by ``(HealthcareID, ParameterCode)``.

Reads are filters (pushed to the scan).  Writes never modify the table being
read: each produces a *new snapshot* -- the whole table written to a new
folder -- plus the number of rows affected.  Keys are checked first with
small counting jobs: a NULL key part or a key repeated within the request is
an error, and inserting an existing key is an error that changes nothing.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SETTING_KEY = ("HealthcareID", "ParameterCode")


@dataclass
class WriteResult:
    table: DataFrame
    affected: int
    path: str


def list_settings(settings: DataFrame, healthcare_id: str, codes: Sequence[str]) -> DataFrame:
    """Settings of one facility for a non-empty list of parameter codes."""
    codes = [c for c in (codes or [])]
    if not codes:
        raise ValueError("codes must be a non-empty list")
    return settings.filter((F.col("HealthcareID") == F.lit(healthcare_id)) &
                           F.col("ParameterCode").isin([c for c in codes if c is not None]))


def _keys_frame(settings: DataFrame, keys) -> DataFrame:
    spark = settings.sparkSession
    if isinstance(keys, DataFrame):
        return keys.select(*SETTING_KEY)
    if isinstance(keys, tuple) and len(keys) == 2 and not isinstance(keys[0], (tuple, list)):
        keys = [keys]
    pairs = [(None if a is None else str(a), None if b is None else str(b)) for a, b in keys]
    return spark.createDataFrame(pairs, "HealthcareID string, ParameterCode string")


def get_setting(settings: DataFrame, keys) -> DataFrame:
    """Exact lookup by one ``(healthcare_id, code)`` pair or a table of pairs.

    A pair given twice yields one row; NULL never matches (a semi join).
    """
    if isinstance(keys, tuple) and len(keys) == 2 and not isinstance(keys[0], (tuple, list)):
        hid, code = keys
        if hid is None or code is None:
            return settings.filter(F.lit(False))
        return settings.filter((F.col("HealthcareID") == F.lit(str(hid))) &
                               (F.col("ParameterCode") == F.lit(str(code))))
    return settings.join(_keys_frame(settings, keys), list(SETTING_KEY), "left_semi")


def _rows_frame(settings: DataFrame, rows) -> DataFrame:
    if isinstance(rows, DataFrame):
        return rows
    rows = list(rows)
    if not rows:
        return settings.limit(0)
    names = list(rows[0].keys()) if isinstance(rows[0], Mapping) else list(settings.columns)
    for r in rows:
        if isinstance(r, Mapping) and list(r.keys()) != names:
            raise ValueError("every row must supply the same columns")
    for k in SETTING_KEY:
        if k not in names:
            raise ValueError(f"rows must supply key column {k}")
    types = {f.name: f.dataType.simpleString() for f in settings.schema.fields}
    unknown = [n for n in names if n not in types]
    if unknown:
        raise ValueError(f"unknown columns {unknown}")
    data = [tuple(r[n] for n in names) if isinstance(r, Mapping) else tuple(r) for r in rows]
    schema = ", ".join(f"{n} {types[n]}" for n in names)
    return settings.sparkSession.createDataFrame(data, schema)


def _check_keys(rows: DataFrame, what: str) -> None:
    null_keys = rows.filter(F.col(SETTING_KEY[0]).isNull() | F.col(SETTING_KEY[1]).isNull())
    if null_keys.limit(1).count():
        raise ValueError(f"{what}: a key part is NULL")
    repeated = rows.groupBy(*SETTING_KEY).count().filter(F.col("count") > 1)
    if repeated.limit(1).count():
        raise ValueError(f"{what}: a key repeats within the request")


def _write_snapshot(table: DataFrame, out_path: str, source_path: str | None) -> DataFrame:
    if source_path is not None and out_path.rstrip("/") == source_path.rstrip("/"):
        raise ValueError("a snapshot is never written over the table being read")
    table.write.mode("errorifexists").parquet(out_path)
    return table.sparkSession.read.schema(table.schema).parquet(out_path)


def insert_settings(settings: DataFrame, rows, out_path: str,
                    source_path: str | None = None) -> WriteResult:
    """Insert new keyed rows; fails without writing on NULL, repeated or
    existing keys.  Rows affected: the number of rows inserted."""
    new = _rows_frame(settings, rows)
    _check_keys(new, "insert")
    clash = new.join(settings.select(*SETTING_KEY), list(SETTING_KEY), "left_semi")
    if clash.limit(1).count():
        raise ValueError("insert: a key already exists")
    new = new.select([(F.col(c) if c in new.columns else F.lit(None)).cast(
        settings.schema[c].dataType).alias(c) for c in settings.columns])
    affected = new.count()
    table = _write_snapshot(settings.unionByName(new), out_path, source_path)
    return WriteResult(table, affected, out_path)


def update_settings(settings: DataFrame, rows, out_path: str,
                    source_path: str | None = None) -> WriteResult:
    """Replace the supplied columns of rows whose key matches (a supplied NULL
    sets NULL); other columns and unmatched rows stay.  Rows affected: the
    table rows matched."""
    upd = _rows_frame(settings, rows)
    _check_keys(upd, "update")
    supplied = [c for c in upd.columns if c not in SETTING_KEY]
    renamed = upd.select(*SETTING_KEY, *[F.col(c).alias("_new_" + c) for c in supplied],
                         F.lit(True).alias("_matched"))
    affected = settings.join(upd.select(*SETTING_KEY), list(SETTING_KEY), "left_semi").count()
    joined = settings.join(renamed, list(SETTING_KEY), "left")
    out = joined.select([
        (F.when(F.col("_matched"), F.col("_new_" + c)).otherwise(F.col(c))
         .cast(settings.schema[c].dataType).alias(c)) if c in supplied else F.col(c)
        for c in settings.columns])
    table = _write_snapshot(out, out_path, source_path)
    return WriteResult(table, affected, out_path)


def delete_settings(settings: DataFrame, keys, out_path: str,
                    source_path: str | None = None) -> WriteResult:
    """Remove rows whose key is listed (repeats count once).  Rows affected:
    the number removed; a missing key affects 0."""
    kf = _keys_frame(settings, keys)
    if kf.filter(F.col(SETTING_KEY[0]).isNull() | F.col(SETTING_KEY[1]).isNull()) \
            .limit(1).count():
        raise ValueError("delete: a key part is NULL")
    kf = kf.distinct()
    affected = settings.join(kf, list(SETTING_KEY), "left_semi").count()
    out = settings.join(kf, list(SETTING_KEY), "left_anti")
    table = _write_snapshot(out, out_path, source_path)
    return WriteResult(table, affected, out_path)
