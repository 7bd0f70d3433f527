"""Error report over the logs of services.

An entry starts at a line like ``[2026-09-07T09:15:03.123Z] [ERROR] refused``
and goes on until the next such line of its file.  An error's origin is the
first line of its stack trace.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ehrspark.logs.search import leading_time
from ehrspark.operators.documents import with_position

#: What follows the time of an entry's first line: the level and the message.
ENTRY = r"(?s)^\[[^\]]*\] \[(ERROR|INFO)\] ?(.*)$"


def read_service_logs(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of all log files in ``folder`` as :func:`service_errors` takes them.

    A file belongs to the service that its name starts with, up to the first
    dot: ``api.err.log`` to ``api``.  Spark may read a long file in several
    splits; a line's place is its split's start and its place in there.
    """
    return spark.read.text(folder).select(
        F.substring_index("_metadata.file_name", ".", 1).alias("ServiceName"), F.col("_metadata.file_path").alias("file"),
        F.struct(F.col("_metadata.file_block_start"), F.monotonically_increasing_id().alias("row")).alias("place"),
        F.col("value").alias("line"))


def service_errors(lines: DataFrame) -> DataFrame:
    """``ServiceName, message, origin, occurrences, first_seen, last_seen`` of each distinct error.

    ``lines`` has ``ServiceName``, ``file``, ``place`` (the order within a file,
    lines of one place by text) and ``line``.  ``origin`` is NULL for an error
    without a stack trace; times are in UTC.  Lines before the first entry of a
    file belong to none.

    Only first lines of entries and lines of stack traces matter here.  They are
    numbered throughout, so an error's origin is the line with the next number,
    and a file of any length is spread over all tasks.
    """
    text = F.ltrim("line")
    entry = leading_time("line").isNotNull() & F.col("line").rlike(ENTRY)
    numbered = with_position(lines.select("ServiceName", "file", "place", "line").where(entry | text.startswith("at ")),
                             [F.asc_nulls_first(c) for c in ("file", "place", "line")])
    errors = numbered.where(entry & (F.regexp_extract("line", ENTRY, 1) == "ERROR")).select(
        "position", "ServiceName", "file", F.regexp_extract("line", ENTRY, 2).alias("message"), leading_time("line").alias("seen"))
    traces = numbered.where(text.startswith("at ")).select(
        (F.col("position") - 1).alias("position"), F.col("file").alias("trace_file"), F.trim("line").alias("trace"))
    origin = F.when(F.col("file").eqNullSafe(F.col("trace_file")), F.col("trace"))
    return (errors.join(traces, "position", "left").withColumn("origin", origin)
            .groupBy("ServiceName", "message", "origin")
            .agg(F.count("*").alias("occurrences"), F.min("seen").alias("first_seen"), F.max("seen").alias("last_seen")))
