"""Personal data and secrets: patterns propose spans, checks confirm them, context settles the rest.

Every kind has a pattern, an optional check of the matched text and a score.
A kind whose form alone proves little starts below the threshold and needs a
word such as "phone" or "born" close by to pass it.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ehrspark.llm.words import slices

THRESHOLD = 0.5
#: Characters on either side of a span in which context words count, and what they add.
CONTEXT_CHARS, CONTEXT_BONUS = 40, 0.4

_DIGIT = re.compile("[0-9]")

SPANS = "array<struct<kind:string,start:int,end:int,score:double,value:string>>"


def digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def luhn(number: str) -> bool:
    """The check of payment card numbers: every second digit from the right counts double."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in number[-2::-2])
    return (doubled + sum(map(int, number[::-2]))) % 10 == 0


def iban_valid(text: str) -> bool:
    """The mod-97 check of bank account numbers, letters counting from 10 on."""
    number = text.replace(" ", "")
    return 15 <= len(number) <= 34 and int("".join(str(int(c, 36)) for c in number[4:] + number[:4])) % 97 == 1


def ssn_valid(text: str) -> bool:
    area, group, serial = text.split("-")
    return area not in ("000", "666") and area < "900" and group != "00" and serial != "0000"


def random_looking(text: str) -> bool:
    """Whether digits and letters are spread as in a generated key: three bits a character or more."""
    shares = [n / len(text) for n in Counter(text.lower()).values()]
    return _DIGIT.search(text) is not None and -sum(p * math.log2(p) for p in shares) >= 3


class Kind(NamedTuple):
    """``hint`` is a character that every match holds, to pass over texts without it.

    ``unless`` names kinds whose spans already cover what this one finds: a
    match that overlaps one of them says nothing new.  ``within`` tells that a
    match which the check refuses can hold the start of a right one.
    """

    name: str
    pattern: re.Pattern
    confirm: Callable[[str], bool]
    score: float
    context: re.Pattern | None = None
    hint: str = ""
    unless: tuple[str, ...] = ()
    within: bool = False


#: In the order in which spans with one start are listed.  ``card`` and ``phone`` run on over
#: digits that follow after a space and then fail their checks; ``card_number`` and
#: ``phone_number`` are stricter about the form and find what such a run hides.
KINDS = (
    Kind("email", re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"), lambda m: True, 0.9,
         hint="@"),
    Kind("ip", re.compile(r"[0-9]+(?:\.[0-9]+)(?:\.[0-9]+)(?:\.[0-9]+)"),
         lambda m: all(len(p) <= 3 and int(p or 0) <= 255 for p in (x.lstrip("0") for x in m.split("."))), 0.6, hint="."),
    Kind("card", re.compile(r"[0-9](?:[\x20-]?[0-9])+"),
         lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m)), 0.9),
    Kind("phone", re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"), lambda m: 10 <= len(digits(m)) <= 15, 0.7,
         hint="+"),
    Kind("iban", re.compile(r"\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?\b"),
         iban_valid, 0.9),
    Kind("ssn", re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"), ssn_valid, 0.4,
         re.compile(r"\b(?:ssn|social security|tax id)\b", re.IGNORECASE), "-"),
    Kind("local_phone", re.compile(r"(?<![0-9+])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9])"),
         lambda m: True, 0.3, re.compile(r"\b(?:phone|tel|telephone|call|mobile|fax)\b", re.IGNORECASE)),
    Kind("card_number",
         re.compile(r"(?<![0-9])(?:[0-9]{14,19}|[0-9]{4}(?:[\x20-][0-9]{4}){3}|[0-9]{4}[\x20-][0-9]{6}[\x20-][0-9]{5})"
                    r"(?![0-9])"),
         lambda m: luhn(digits(m)), 0.8, unless=("card", "iban"), within=True),
    Kind("phone_number",
         re.compile(r"\+[0-9]{1,3}[\x20.-]?\(?[0-9]{2,4}\)?[\x20.-]?[0-9]{3,4}[\x20.-]?[0-9]{3,4}(?![0-9])"),
         lambda m: 10 <= len(digits(m)) <= 15, 0.7, hint="+", unless=("phone",)),
    Kind("secret", re.compile(r"(?<![A-Za-z0-9_+/-])[A-Za-z0-9_+/-]{16,}={0,2}"), random_looking, 0.4,
         re.compile(r"(?:token|secret|password|passwd|pwd|credential|key|auth)[a-z_]*[\"']?\s*[:=]", re.IGNORECASE),
         unless=("email", "ip", "card", "phone", "iban", "card_number")),
)


def confirmed(kind: Kind, text: str) -> Iterator[re.Match]:
    """The matches of ``kind`` that its check accepts, from left to right."""
    match = kind.pattern.search(text)
    while match:
        accepted = kind.confirm(match[0])
        if accepted:
            yield match
        match = kind.pattern.search(text, match.start() + 1 if kind.within and not accepted else match.end())


def find_spans(text: str) -> list[tuple[str, int, int, float, str]]:
    """Confirmed spans as (kind, start, end, score, value), by start and then kind.

    Positions count code points and ``end`` is exclusive.  Matches of one kind
    never overlap; a match that its check refuses is dropped, and the search
    goes on behind it, or within it for ``card_number``.
    """
    found = []
    numbered = _DIGIT.search(text) is not None
    for order, kind in enumerate(KINDS):
        if kind.hint not in text or not numbered and kind.name != "email":
            continue
        for match in confirmed(kind, text):
            start, end, score = match.start(), match.end(), kind.score
            if any(s[0] in kind.unless and s[1] < end and start < s[2] for _, _, s in found):
                continue
            if kind.context and (kind.context.search(text, max(start - CONTEXT_CHARS, 0), start)
                                 or kind.context.search(text, end, end + CONTEXT_CHARS)):
                score += CONTEXT_BONUS
            if score >= THRESHOLD:
                found.append((start, order, (kind.name, start, end, score, match[0])))
    return [span for _, _, span in sorted(found)]


def redact(text: str, spans: list[tuple[str, int, int, float, str]]) -> str:
    """``text`` with every span replaced by its kind in angle brackets.

    Of spans that overlap, the first one names the replacement of them all.
    """
    parts, done = [], 0
    for kind, start, end, *_ in spans:
        if start >= done:
            parts += [text[done:start], f"<{kind.upper()}>"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and its confirmed ``spans``, one row for each row of ``docs``.

    A null or empty text has no spans.  Columns other than ``doc_id`` and
    ``text`` are ignored.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                               ("score", pa.float64()), ("value", pa.string())]))
    names = [field.name for field in kind.value_type]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            spans = [[dict(zip(names, s, strict=True)) for s in find_spans(text or "")]
                     for text in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(spans, kind)],
                                             ["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.col("text").cast("string").alias("text")).mapInArrow(
        rows, f"doc_id long, spans {SPANS}")


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced; all rows and columns stay.

    Null texts stay null.
    """

    @F.pandas_udf("string")
    def cleaned(texts):
        return texts.map(lambda t: t if t is None else redact(t, find_spans(t)))

    return docs.withColumn("text", cleaned(F.col("text").cast("string")))
