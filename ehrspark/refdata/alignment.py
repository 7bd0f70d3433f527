"""The requests that give all facilities the settings of one of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ehrspark.refdata.settings import SETTING_KEY


def align_settings(settings: DataFrame, template: str | None = None) -> DataFrame:
    """``HealthcareID``, ``ParameterCode``, ``Action`` and ``ParameterValue`` of every change needed.

    After the changes each facility has exactly the codes and values of
    ``template``, by default the first facility; :func:`apply_requests` carries
    them out in any order.  Values compare exactly, NULL with NULL.  Copies
    count once and rows with an empty key part not at all.

    All pairs of a facility and a code of the template are looked up.  They are
    the rows that the aligned table has, so their number is that of the result.
    """
    facility, code = SETTING_KEY
    known = settings.where(f"{facility} <> '' and {code} <> ''").select(*SETTING_KEY, "ParameterValue").dropDuplicates(
        list(SETTING_KEY))
    if template is None:
        template = known.agg(F.min(facility)).first()[0]
        if template is None:  # no settings at all
            return known.select(*SETTING_KEY, F.lit(None).cast("string").alias("Action"), "ParameterValue").limit(0)
    wanted = known.where(F.col(facility) == template).select(code, F.col("ParameterValue").alias("wanted"))
    if wanted.isEmpty():
        raise ValueError(f"facility {template!r} has no settings")
    others = known.where(F.col(facility) != template)
    complete = others.select(facility).distinct().crossJoin(wanted).withColumn("asked", F.lit(True))
    action = (F.when(F.col("present").isNull(), "insert").when(F.col("asked").isNull(), "delete")
              .when(~F.col("ParameterValue").eqNullSafe(F.col("wanted")), "update"))
    return (others.withColumn("present", F.lit(True)).join(complete, list(SETTING_KEY), "full_outer")
            .select(*SETTING_KEY, action.alias("Action"), F.col("wanted").alias("ParameterValue"))
            .where("Action is not null"))
