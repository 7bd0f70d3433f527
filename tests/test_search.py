"""Ranked search over sections, compared with scores worked out section by section."""

from __future__ import annotations

import math
import random
import re
from pathlib import Path

import pytest

from ehrspark import jobs

SECTION = "VisitID long, SectionType string, SourceID string, SectionText string"


def words(text):
    return [w.lower() for w in re.findall(r"[^\W_]+", text)]


def plain_search(sections, questions, k):
    sections = sorted(set(map(tuple, sections)), key=lambda s: [(x is not None, x) for x in s])
    texts = [words(s[3]) for s in sections]
    mean = sum(map(len, texts)) / len(texts)
    holding = {}
    for text in texts:
        for term in set(text):
            holding[term] = holding.get(term, 0) + 1
    out = {}
    for question in {q for q in questions if q is not None}:
        scored = []
        for section, text in zip(sections, texts):
            shared = set(words(question)) & set(text)
            score = sum(math.log(1 + (len(texts) - holding[t] + 0.5) / (holding[t] + 0.5)) * 2.2 * text.count(t)
                        / (text.count(t) + 0.3 + 0.9 * len(text) / mean) for t in shared)
            if shared:
                scored.append((round(score, 6), section))
        scored.sort(key=lambda s: -s[0])
        out |= {(question, i + 1): s for i, s in enumerate(scored[:k])}
    return out


def check(found, expected):
    found = {(r.question, r.position): (r.score, (r.VisitID, r.SectionType, r.SourceID, r.SectionText)) for r in found.collect()}
    assert found.keys() == expected.keys()
    for key, (score, section) in expected.items():
        assert found[key][0] == pytest.approx(score, abs=2e-6) and found[key][1] == section, key


def test_sample_sections_equal_a_plain_search(spark, small):
    sections = jobs.all_sections(spark, small).select("VisitID", "SectionType", "SourceID", "SectionText").collect()
    reasons = [r.VisitReason for r in jobs.catalog(spark, small).table("visit").select("VisitReason").distinct().collect()]
    check(jobs.search_sections(spark, small), plain_search(sections, reasons, 10))
