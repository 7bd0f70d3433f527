"""Documents of each source laid end to end, without one task per source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows that one task orders, about.
BUCKET_ROWS = 20_000


def queue_name(source: str = "source") -> Column:
    """A source's queue; the null source has one of its own, behind all others."""
    return F.when(F.col(source).isNull(), "1").otherwise(F.concat(F.lit("0"), F.col(source).cast("string")))


def laid_out(rows: DataFrame, size: str, order: list[str]) -> DataFrame:
    """``rows`` with ``start``: the sizes of all rows before it in its ``queue``, summed.

    The order within a queue is pseudorandom but fixed by the columns of
    ``order``.  Rows go to buckets by a hash, so that a queue with most of the
    rows is still ordered by many tasks; the buckets follow one another.
    ``rows`` should be a stored table, as it is read twice.
    """
    buckets = 1 + rows.count() // BUCKET_ROWS
    dealt = rows.withColumn("dealt", F.xxhash64(*order)).withColumn("bucket", F.expr(f"pmod(dealt, {buckets})"))
    before = Window.partitionBy("queue").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    bases = (dealt.groupBy("queue", "bucket").agg(F.sum(size).alias("held"))
             .select("queue", "bucket", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("base")))
    inside = (Window.partitionBy("queue", "bucket").orderBy("dealt", *order)
              .rowsBetween(Window.unboundedPreceding, -1))
    return (dealt.withColumn("inside", F.coalesce(F.sum(size).over(inside), F.lit(0)))
            .join(bases, ["queue", "bucket"])
            .withColumn("start", F.col("base") + F.col("inside"))
            .drop("dealt", "bucket", "base", "inside"))
