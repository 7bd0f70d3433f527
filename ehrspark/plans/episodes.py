"""Stays of a patient put together, the laboratory values known on a day and how they change."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ehrspark.codes import DEFAULT_CODES, Codes
from ehrspark.functions.identity import patient_key
from ehrspark.operators.cohort import kept_visits
from ehrspark.operators.records import live
from ehrspark.sources.catalog import Catalog

#: Stands for the end of a stay that has none yet.
OPEN = "DATE'9999-12-31'"


def identified_visits(catalog: Catalog, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """Kept visits with the ``patient_key`` of their registration; visits of nobody are left out."""
    people = catalog.table("registration").where("MRN is not null or GuestID is not null").select(
        "RegistrationID", patient_key(F.col("MRN"), F.col("GuestID")).alias("patient_key"))
    return kept_visits(catalog.table("visit"), codes).join(people, "RegistrationID")


def care_episodes(catalog: Catalog, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """Episodes of care: ``patient_key``, ``episode``, ``start_date``, ``end_date`` and ``visits``.

    A stay lasts from its visit date to its discharge date.  Without a
    discharge an inpatient stay is open and any other lasts one day.  Stays that
    share a day or follow each other without a day between are one episode;
    its ``end_date`` is NULL while a stay is open.

    Stays that begin on one day are counted together first, so what a task
    orders for a patient grows with the days, not with the visits.
    """
    end = (f"case when DischargeDate is not null then greatest(VisitDate, DischargeDate)"
           f" when DepartmentID = 'INPATIENT' then {OPEN} else VisitDate end")
    days = identified_visits(catalog, codes).groupBy("patient_key", F.col("VisitDate").alias("start")).agg(
        F.max(F.expr(end)).alias("end"), F.count("*").alias("visits"))
    order = Window.partitionBy("patient_key").orderBy("start")
    until = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("start") > F.date_add(until, 1), F.lit(True))
    numbered = days.withColumn("begins", begins).withColumn("episode", F.sum(F.col("begins").cast("int")).over(order))
    return numbered.groupBy("patient_key", F.col("episode").cast("int").alias("episode")).agg(
        F.min("start").alias("start_date"), F.expr(f"nullif(max(end), {OPEN})").alias("end_date"),
        F.sum("visits").alias("visits"))


def lab_orders(catalog: Catalog, people: DataFrame) -> DataFrame:
    """The live laboratory orders of ``people`` (``VisitID, patient_key``) with their ``day``, each once."""
    return (catalog.table("charge_order").where((F.col("OrderKind") == "LAB") & live())
            .select(F.col("TransactionID").alias("ChargeTransactionID"), "ItemID", "VisitID",
                    F.col("TransactionDate").alias("day")).distinct().join(people, "VisitID"))


def lab_values_at_diagnosis(catalog: Catalog, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """For each live diagnosis, the latest value of every laboratory test of the patient up to its date.

    A test is an (``ItemID``, ``FractionName1``).  Of results of one day the one
    with the highest transaction, then value, then flag counts.

    The question is asked once for each day on which a patient was diagnosed,
    and only for tests that have a result by then.  Questions and results stand
    in one order for each patient and test, so each question sees the last
    result before it and no result is paired with every diagnosis.
    """
    people = identified_visits(catalog, codes).select("VisitID", "patient_key")
    test, day = ["patient_key", "ItemID", "FractionName1"], F.col("day")
    orders = lab_orders(catalog, people)
    value = F.coalesce("TextValue", F.col("MetricResultValue").cast("decimal(18,2)").cast("string"))
    results = (catalog.table("lab_result").select(
        "ChargeTransactionID", "ItemID", "FractionName1", value.alias("result"), "ResultFlag")
        .join(orders, ["ChargeTransactionID", "ItemID"]).groupBy(*test, "day")
        .agg(F.max(F.struct(day.alias("result_date"), "ChargeTransactionID", "result", "ResultFlag")).alias("latest")))
    diagnoses = (catalog.table("diagnosis").where(live()).select(
        F.col("ID").alias("diagnosis_id"), "VisitID", F.col("DifferentialDate").alias("day"))
        .dropDuplicates(["diagnosis_id"]).join(people, "VisitID").select("diagnosis_id", "patient_key", "day"))
    first = results.groupBy(*test).agg(F.min("day").alias("first"))
    questions = (diagnoses.select("patient_key", "day").distinct().join(first, "patient_key").where("day >= first")
                 .select(*test, "day", F.lit(None).cast(results.schema["latest"].dataType).alias("latest")))
    order = Window.partitionBy(*test).orderBy("day", F.col("latest").isNull())
    answers = (results.select(*test, "day", "latest").unionAll(questions)
               .withColumn("known", F.last("latest", ignorenulls=True).over(order))
               .where("latest is null").select(*test, "day", "known"))
    return diagnoses.join(answers, ["patient_key", "day"]).select(
        "diagnosis_id", "patient_key", day.alias("DifferentialDate"), "ItemID", "FractionName1",
        "known.result_date", "known.result", "known.ResultFlag")


def lab_changes(catalog: Catalog, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """How each numeric laboratory value of a patient differs from the one before.

    A test is an (``ItemID``, ``FractionName1``); of several values of one day the
    highest counts.  ``share`` says how unusual a change is: the part of all
    changes of the test, among all patients, that are at least as large, up or down.

    Changes of a test are counted by size before they are put in order.  Values have
    two decimals, so a test has few sizes, however many patients take it.
    """
    test, size = ["ItemID", "FractionName1"], F.abs("change").alias("size")
    people = identified_visits(catalog, codes).select("VisitID", "patient_key")
    values = (catalog.table("lab_result").where("MetricResultValue is not null")
              .select("ChargeTransactionID", *test, F.col("MetricResultValue").cast("decimal(18,2)").alias("value"))
              .join(lab_orders(catalog, people), ["ChargeTransactionID", "ItemID"])
              .groupBy("patient_key", *test, F.col("day").alias("result_date")).agg(F.max("value").alias("value")))
    before = F.lag("value").over(Window.partitionBy("patient_key", *test).orderBy("result_date"))
    changes = (values.withColumn("previous_value", before).where("previous_value is not null")
               .withColumn("change", (F.col("value") - F.col("previous_value")).cast("decimal(19,2)")))
    sizes = changes.groupBy(*test, size).agg(F.count("*").alias("n"))
    every = Window.partitionBy(*test)
    larger = F.sum("n").over(every.orderBy(F.desc("size")))
    shares = sizes.select(*test, "size", (larger / F.sum("n").over(every)).alias("share"))
    return changes.withColumn("size", size).join(shares, [*test, "size"]).select(
        "patient_key", *test, "result_date", "value", "previous_value", "change", "share")
