"""The text, clock and identity rules as Spark SQL expression text.

Section builders state each output field as one SQL expression and project
them with a single ``selectExpr``: the expressions are parsed on the JVM in
one call instead of being assembled node by node from Python, which keeps
plan construction fast for plans with many branches.  The functions here
mirror :mod:`ehrspark.functions.text` and :mod:`ehrspark.functions.clock`.
"""

from __future__ import annotations

# Twice escaped: the text stands in a SQL literal.  \\z is the very end, behind any line break.
_SHORT = r"^([0-9]{1,2}):([0-9]{2})\\z"
_LONG = r"^([0-9]{2}):([0-9]{2}):([0-9]{2})\\z"


def lit(text: str | None) -> str:
    """A SQL string literal."""
    if text is None:
        return "CAST(NULL AS STRING)"
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ident(name: str) -> str:
    return name if name.replace("_", "").isalnum() and "." not in name else f"`{name}`"


def is_blank(c: str) -> str:
    """NULL or only spaces (U+0020); never NULL itself."""
    return f"(coalesce(trim({c}), '') = '')"


def not_blank(c: str) -> str:
    return f"(NOT {is_blank(c)})"


def concat_text(*parts: str) -> str:
    """Concatenate SQL pieces, NULL printing as empty."""
    return "concat_ws('', " + ", ".join(parts) + ")"


def labelled(label: str, c: str) -> str:
    """``label || value`` when the value is not blank, else NULL."""
    return f"CASE WHEN {not_blank(c)} THEN concat({lit(label)}, {c}) END"


def when_not_null(label: str, c: str) -> str:
    return f"CASE WHEN {c} IS NOT NULL THEN concat({lit(label)}, {c}) END"


def dash(c: str) -> str:
    """The value as text, or ``-`` when NULL."""
    return f"coalesce(CAST({c} AS STRING), '-')"


def date_text(c: str) -> str:
    return f"date_format({c}, 'yyyy-MM-dd')"


def _clock(c: str, repair: bool):
    t = f"replace({c}, '.', ':')" if repair else c
    short, long_ = f"({t} RLIKE '{_SHORT}')", f"({t} RLIKE '{_LONG}')"
    h = (f"CASE WHEN {short} THEN int(regexp_extract({t}, '{_SHORT}', 1)) "
         f"WHEN {long_} THEN int(regexp_extract({t}, '{_LONG}', 1)) END")
    m = (f"CASE WHEN {short} THEN int(regexp_extract({t}, '{_SHORT}', 2)) "
         f"WHEN {long_} THEN int(regexp_extract({t}, '{_LONG}', 2)) END")
    s = f"CASE WHEN {short} THEN 0 WHEN {long_} THEN int(regexp_extract({t}, '{_LONG}', 3)) END"
    valid = f"coalesce(({short} OR {long_}) AND ({h}) < 24 AND ({m}) < 60 AND ({s}) < 60, false)"
    blank = f"({c} IS NOT NULL AND trim({c}) = '')"
    return h, m, s, valid, blank


def section_time(c: str, repair: bool = False) -> str:
    """Strict (or repaired) clock text as a timestamp_ntz on 1900-01-01, or NULL."""
    h, m, s, valid, blank = _clock(c, repair)
    out = f"CASE WHEN {valid} THEN make_timestamp_ntz(1900, 1, 1, {h}, {m}, {s})"
    if not repair:
        out += f" WHEN {blank} THEN make_timestamp_ntz(1900, 1, 1, 0, 0, 0)"
    return out + " END"


def clock_text(c: str, repair: bool = False) -> str:
    """Strict (or repaired) clock text as ``HH:mm:ss``, or NULL."""
    h, m, s, valid, blank = _clock(c, repair)
    out = f"CASE WHEN {valid} THEN format_string('%02d:%02d:%02d', {h}, {m}, {s})"
    if not repair:
        out += f" WHEN {blank} THEN '00:00:00'"
    return out + " END"
