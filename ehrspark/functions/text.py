"""Text expressions.

Clinical text is dirty: NULL, empty, all spaces, tabs, ``-``.  The rules here
are the ones every section renderer shares:

* a *blank* value is NULL or only spaces (U+0020); tabs are not blank;
* a NULL piece inside a rendered text prints as empty (``concat_text``);
* a labelled clause appears only when its value is not blank, and the value
  itself is printed untrimmed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_blank(c: Column) -> Column:
    """NULL or empty after stripping spaces at both ends (never NULL itself)."""
    return F.coalesce(F.trim(c), F.lit("")) == F.lit("")


def not_blank(c: Column) -> Column:
    return ~is_blank(c)


def concat_text(*parts) -> Column:
    """Concatenate, printing NULL pieces as empty text."""
    cols = [p if isinstance(p, Column) else F.lit(p) for p in parts]
    return F.concat_ws("", *cols)


def labelled_clause(label: str, c: Column) -> Column:
    """``label + value`` when the value is not blank, else NULL (skipped by concat_text)."""
    return F.when(not_blank(c), F.concat(F.lit(label), c))


def default_if_null(c: Column, default: str) -> Column:
    return F.coalesce(c, F.lit(default))


def to_text(c: Column) -> Column:
    """Ids and numbers as text; decimals keep their scale (9.50)."""
    return c.cast("string")


def format_date(c: Column) -> Column:
    return F.date_format(c, "yyyy-MM-dd")


def like_pattern(text: str) -> str:
    """A user wildcard pattern for Spark LIKE: ``%`` and ``_`` stay wildcards,
    backslashes (Spark's escape character) become literal."""
    return text.replace("\\", "\\\\")


def wildcard_match(c: Column, pattern: str) -> Column:
    """Whole-value wildcard match ignoring case; NULL never matches."""
    return F.coalesce(c.ilike(like_pattern(pattern)), F.lit(False))


def wildcard_contains(c: Column, needle: str) -> Column:
    """Case-insensitive containment where ``%`` and ``_`` in the needle are wildcards."""
    return wildcard_match(c, "%" + needle + "%")
