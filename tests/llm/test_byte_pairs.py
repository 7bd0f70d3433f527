"""Byte-level BPE against the tokenizers library, also where a text is cut within words."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest

from ehrspark.llm import byte_pairs
from ehrspark.llm.queries import round_trips
from ehrspark.llm.tokens import tokenizer_file

PATH = tokenizer_file("byte_bpe_50k.json")
PARTS = ["'s", "'re", "'", "  ", " ", "\n", "\n\n", "a", "aa", "ing", "the", "é", "你", "😀", "!", "123", "　", "st",
         "<|endoftext|>", "\t", "=", "==", "\u0085"]


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(PATH)


def ids_of(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


def test_joined_pieces_have_the_ids_of_the_whole_text(library):
    pick, model = random.Random(1), byte_pairs.BytePairs(PATH)
    for _ in range(1500):
        text = "".join(pick.choices(pick.sample(PARTS, pick.randint(1, 6)), k=pick.randint(0, 300)))
        cuts = [0, *sorted(pick.randint(0, len(text)) for _ in range(pick.randint(1, 7))), len(text)]
        parts = [np.array(ids_of(library, text[a:b]), "<u4") for a, b in zip(cuts, cuts[1:])]
        expected = ids_of(library, text)
        assert model.concatenated(parts).tolist() == expected
        assert model.encode(pa.array([text]))[0].tolist() == expected


def test_tables_of_texts(spark, library):
    pick = random.Random(7)
    texts = ["".join(pick.choices(PARTS, k=n)) for n in (3, 90, 90, 2000)] + ["a" * 3000, " " * 700, None, "", "the house"]
    rows = [(i, t, "x") for i, t in enumerate([*texts, texts[3]])] + [(None, texts[3], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)
    found = byte_pairs.decode(byte_pairs.encode(docs, PATH, piece=100), PATH).collect()
    key = lambda r: (r[0] is None, r[0])
    assert [(r.doc_id, np.frombuffer(r.ids, "<u4").tolist(), r.text) for r in sorted(found, key=key)] == [
        (i, ids_of(library, t), t or "") for i, t, _ in sorted(rows, key=key)]
    assert byte_pairs.decode(byte_pairs.encode(docs.limit(0), PATH), PATH).count() == 0


def test_digests_of_a_folder(spark, library, tmp_path):
    texts = ["It's a test.\n", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    for row in round_trips(spark, str(tmp_path)).collect():
        ids = np.array(ids_of(library, texts[row.doc_id]), "<u4")
        assert tuple(row)[1:] == (len(ids), hashlib.sha256(ids.tobytes()).hexdigest(),
                                  hashlib.sha256((texts[row.doc_id] or "").encode()).hexdigest())


def test_bytes_that_are_no_text(spark):
    broken = np.array([byte_pairs.byte_pairs(PATH)._tokenizer.token_to_id("Ã")], "<u4").tobytes()
    tokens = spark.createDataFrame([(bytearray(broken),), (None,)], "ids binary")
    assert {r.text for r in byte_pairs.decode(tokens, PATH).collect()} == {"�", ""}
