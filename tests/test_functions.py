"""Column expressions: NULL and blank text, labels, numbers, dates, clock
times and identity keys, in both the Column and the SQL-text forms."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ehrspark.functions import (concat_text, default_if_null, format_date,
                                is_blank, labelled_clause, to_text,
                                wildcard_contains)
from ehrspark.functions import sql as S


def test_text_rules(spark):
    df = spark.createDataFrame([("a", None, "  ", "\t", Decimal("7.50"), dt.date(2024, 3, 1))],
                               "a string, n string, sp string, tab string, d decimal(18,2), "
                               "day date")
    r = df.select(
        concat_text("x", F.col("n"), F.col("a")).alias("cat"),
        labelled_clause(" | L: ", F.col("sp")).alias("lab_blank"),
        labelled_clause(" | L: ", F.col("tab")).alias("lab_tab"),
        default_if_null(F.col("n"), "-").alias("dash"),
        to_text(F.col("d")).alias("num"),
        format_date(F.col("day")).alias("day"),
        is_blank(F.col("n")).alias("b_null"), is_blank(F.col("sp")).alias("b_sp"),
        is_blank(F.col("tab")).alias("b_tab"),
        F.expr(S.concat_text("'x'", "n", "a")).alias("cat_sql"),
        F.expr(S.labelled(" | L: ", "sp")).alias("lab_sql"),
    ).first()
    assert (r.cat, r.lab_blank, r.lab_tab, r.dash, r.num, r.day) == (
        "xa", None, " | L: \t", "-", "7.50", "2024-03-01")
    assert (r.b_null, r.b_sp, r.b_tab) == (True, True, False)
    assert (r.cat_sql, r.lab_sql) == ("xa", None)


def test_wildcard_containment(spark):
    df = spark.createDataFrame([("Élise",), ("a_b",), ("a\\b",), (None,)], "n string")
    def hits(needle):
        return [r.n for r in df.filter(wildcard_contains(F.col("n"), needle)).collect()]
    assert hits("élI") == ["Élise"]
    assert hits("a_b") == ["a_b", "a\\b"]
    assert hits("a\\b") == ["a\\b"]
