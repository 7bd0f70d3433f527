"""The corpus pipeline from end to end, and its filters and mix on rows that are hard to tell apart."""

from __future__ import annotations

import random
import re

import pytest

import corpus_pipeline
from ehrspark.llm import mixing, quality, simhash
from ehrspark.llm.storage import stored

WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: Columns named like those that the operators work with.
CLASHES = ["row_key", "mix_size", "mix_hash", "text_hash", "size", "hash", "taken", "row", "place", "measures",
           "fingerprint", "component", "queue", "block"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} string" for c in CLASHES)


def made_up(seed: int) -> list[tuple]:
    """Made-up texts of distinct words, each twice under one id, and null, short and very long ones."""
    pick = random.Random(seed)
    texts = [" ".join(f"{w}{pick.randint(0, 999)}" for w in pick.choices(["cat", "house", "tree"], k=n))
             for n in [*range(25, 65), 9000]]
    ids = [None if i % 5 == 0 else i // 2 for i in range(len(texts))]
    rows = [(i, t, "en", None if n % 4 == 0 else f"s{n % 3}", len(t)) for n, (i, t) in enumerate(zip(ids, texts))]
    return [(*r, *CLASHES) for r in [*rows, *rows, (3, None, None, "s1", None), (None, "", "en", None, 0), (4, "short", "en", "s1", 5)]]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up(1), SCHEMA).repartition(3)


def test_filters_keep_columns_and_judge_each_row(docs):
    good = quality.keep_good(docs)
    assert good.schema == docs.schema
    kept = sorted(map(str, good.collect()))
    assert kept == sorted(str(r) for r in docs.collect() if len(WORD.findall(r.text or "")) >= 20)
    distinct = simhash.keep_first(good)
    assert distinct.columns == docs.columns
    assert sorted(r.text for r in distinct.collect()) == sorted({r.text for r in good.collect()})
    table = stored(good, "good")
    assert sorted(map(str, simhash.keep_first(table, in_files=True).collect())) == sorted(map(str, distinct.collect()))


def test_no_word_of_repeated_rows_is_lost(spark, docs):
    one = (1, " ".join(f"w{i}" for i in range(320)), "en", "s", 9, *CLASHES)
    for table in (spark.createDataFrame([one] * 20, SCHEMA), docs):
        taken = sum(t["count"] for r in mixing.mix(table, block=16).collect() for t in r.taken)
        texts = mixing.mixed_texts(table, block=16)
        assert texts.columns == table.columns and taken > 0
        assert sum(len(WORD.findall(r.text)) for r in texts.collect()) == taken


def test_all_stages(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    ends = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == ends.get(p.sequence_id, 0) and len(p.ids) == 4 * p.length
        ends[p.sequence_id] = p.offset + p.length
    assert len(ends) > 5 and set(list(ends.values())[:-1]) == {2048}


def test_all_stages_without_rows(spark, docs, tmp_path):
    docs.limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
