"""A queue of change requests, applied to the setting table in order."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ehrspark.refdata.settings import SETTING_KEY

#: Request ids that one task replays for a key, so a key with most requests is still split.
REQUEST_BLOCK = 1 << 20


@dataclass
class RequestResult:
    """The new ``table``, the rows ``affected`` by each request, and the ``refused`` ones with a reason."""

    table: DataFrame
    affected: DataFrame
    refused: DataFrame


def replay(settings: DataFrame, requests: DataFrame, block: int = REQUEST_BLOCK) -> DataFrame:
    """``requests`` with ``affected``, the rows each one changes, and ``reason`` where it is refused.

    Whether a key exists follows from the last insert or delete before: after
    an insert it does, even after a refused one, and after a delete it does
    not.  Each block of request ids first gives its last such request for
    every key, then all blocks are replayed side by side.
    """
    blank = F.lit(False)
    for part in SETTING_KEY:
        blank = blank | F.coalesce(F.col(part) == "", F.lit(True))
    known = F.coalesce(F.col("Action").isin("insert", "update", "delete"), F.lit(False))
    checked = requests.withColumn("reason", F.when(blank, "no key").when(~known, "unknown action"))
    refused = checked.where("reason is not null").withColumn("affected", F.lit(0).cast("long"))
    leaves = F.when(F.col("Action") == "insert", True).when(F.col("Action") == "delete", False)
    valid = checked.where("reason is null").withColumn("leaves", leaves).withColumn(
        "block", F.floor(F.col("RequestID") / block))

    keys = list(SETTING_KEY)
    earlier = Window.partitionBy(*keys).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (valid.groupBy(*keys, "block")
              .agg(F.max_by("leaves", F.when(F.col("leaves").isNotNull(), F.col("RequestID"))).alias("leaves"))
              .join(settings.select(*keys).distinct().withColumn("stored", F.lit(True)), keys, "left")
              .select(*keys, "block", F.coalesce(F.last("leaves", ignorenulls=True).over(earlier),
                                                 "stored", F.lit(False)).alias("at_start")))
    before = Window.partitionBy(*keys, "block").orderBy("RequestID").rowsBetween(Window.unboundedPreceding, -1)
    exists = F.coalesce(F.last("leaves", ignorenulls=True).over(before), F.col("at_start"))
    replayed = valid.join(blocks, [*keys, "block"]).withColumn("exists", exists)
    inserts = F.col("Action") == "insert"
    replayed = replayed.withColumn("affected", (inserts != F.col("exists")).cast("long")).withColumn(
        "reason", F.when(inserts & F.col("exists"), "key exists"))
    columns = [*requests.columns, "affected", "reason"]
    return replayed.select(columns).unionByName(refused.select(columns))


def apply_requests(settings: DataFrame, requests: DataFrame, out_path: str,
                   block: int = REQUEST_BLOCK) -> RequestResult:
    """Carry out all ``requests`` by ascending ``RequestID`` and write the results under ``out_path``.

    A request has a unique ``RequestID``, an ``Action`` (insert, update or
    delete), the two key columns and a ``ParameterValue``.  A blank key part,
    another action and the insert of a key that exists are refused; later
    requests still run.  ``out_path`` must not exist; it receives ``requests``,
    ``refused`` and the new ``table``.
    """
    spark, keys = settings.sparkSession, list(SETTING_KEY)
    stored = settings.select(*keys, "ParameterValue").dropDuplicates(keys)

    def kept(rows: DataFrame, name: str) -> DataFrame:
        rows.write.mode("errorifexists").parquet(f"{out_path}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{out_path}/{name}")

    done = kept(replay(stored, requests, block), "requests")
    refused = kept(done.where("reason is not null").drop("affected"), "refused")
    last = (done.where("affected > 0").groupBy(*keys)
            .agg(F.max_by(F.struct("Action", "ParameterValue"), "RequestID").alias("last")))
    table = (stored.join(last, keys, "full").where("last is null or last.Action <> 'delete'")
             .select(*keys, F.when(F.col("last").isNull(), F.col("ParameterValue"))
                     .otherwise(F.col("last")["ParameterValue"]).alias("ParameterValue")))
    return RequestResult(kept(table, "table"), done.select("RequestID", "affected"), refused)
