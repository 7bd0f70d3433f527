"""Search service logs by their leading timestamp.

Log lines look like ``[2026-09-07T09:15:03.123Z] [INFO] started``: a UTC
instant with milliseconds, the level, the message.  Stack-trace
continuation lines carry no timestamp and are dropped.  Bounds are local
date-times in a named zone and inclusive; a line is kept when its instant,
shown in that zone, lies within them.  Standard output and standard error
are two streams; a search picks one or both.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_LEADING = r"^\[(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2}\.\d{3})Z\]"
STREAMS = ("stdout", "stderr")


def read_log_lines(spark: SparkSession, stdout_paths=None, stderr_paths=None) -> DataFrame:
    """``stream, line`` from text files of each stream."""
    frames = []
    for stream, paths in (("stdout", stdout_paths), ("stderr", stderr_paths)):
        if paths:
            frames.append(spark.read.text(paths).select(F.lit(stream).alias("stream"),
                                                        F.col("value").alias("line")))
    if not frames:
        return spark.createDataFrame([], "stream string, line string")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def read_log_folder(spark: SparkSession, folder: str, stderr_marker: str = "err") -> DataFrame:
    """``stream, line`` for every text file in ``folder``; a file whose name
    contains ``stderr_marker`` (for example ``service-err.log``) is standard
    error, any other file standard output."""
    df = spark.read.text(folder)
    name = F.lower(F.col("_metadata.file_name"))
    stream = F.when(name.contains(stderr_marker.lower()), F.lit("stderr")).otherwise(
        F.lit("stdout"))
    return df.select(stream.alias("stream"), F.col("value").alias("line"))


def _bound(value) -> _dt.datetime | None:
    if value is None:
        return None
    if isinstance(value, _dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, _dt.date):
        return _dt.datetime(value.year, value.month, value.day)
    text = str(value).strip().replace("T", " ")
    try:
        return _dt.datetime.fromisoformat(text)
    except ValueError:
        raise ValueError(f"not a local date-time: {value!r}") from None


def leading_time(line: str) -> Column:
    """UTC wall clock at the start of a line; NULL without one or if it is impossible.

    It is built from the text itself, so the session time zone plays no part.
    """
    has_stamp = F.col(line).rlike(_LEADING)

    def part(i, kind="int"):
        return F.when(has_stamp, F.regexp_extract(F.col(line), _LEADING, i).cast(kind))

    return F.try_make_timestamp_ntz(part(1), part(2), part(3), part(4), part(5),
                                    part(6, "decimal(8,6)"))


def search_logs(lines: DataFrame, start=None, end=None, tz: str = "UTC",
                stream: str = "both") -> DataFrame:
    """``stream, line, local_time`` of lines within ``[start, end]`` in ``tz``."""
    if stream not in ("stdout", "stderr", "both"):
        raise ValueError("stream must be stdout, stderr or both")
    lo, hi = _bound(start), _bound(end)
    df = lines
    if stream != "both":
        df = df.filter(F.col("stream") == F.lit(stream))
    utc = leading_time("line")
    local = F.convert_timezone(F.lit("UTC"), F.lit(tz), utc)
    out = df.select("stream", "line", local.alias("local_time")) \
        .filter(F.col("local_time").isNotNull())
    if lo is not None:
        out = out.filter(F.col("local_time") >= F.lit(lo).cast("timestamp_ntz"))
    if hi is not None:
        out = out.filter(F.col("local_time") <= F.lit(hi).cast("timestamp_ntz"))
    return out
