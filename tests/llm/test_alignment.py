"""Alignment of two vocabularies against a plain version, on whole texts with odd ones among them."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from ehrspark.llm import alignment
from ehrspark.llm.tokens import tokenizer_file

A, B = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")


def texts() -> list[str | None]:
    """Made-up texts: words, white space of many kinds, digits, emoji, special tokens, and long runs."""
    pick = random.Random(4)
    parts = ["the", "house", "ingthe", "été", "你好", "😀", "12345", "don't", "</s>", "<|endoftext|>", "<0x41>", "\n", "\n\n",
             "\t", " ", "  ", "   ", "==", "\u0085", "　", "a", "."]
    made = ["".join(x + pick.choice(["", " "]) for x in pick.choices(parts, k=pick.randint(1, 60))) for _ in range(60)]
    return [*made, made[0], None, "", " ", "  x", "x ", "a▁b", "=" * 3000, "ab" * 2000, " " * 500, "the house"]


def plain(texts: list[str | None]) -> list[tuple]:
    """What ``link_statistics`` returns for each text, found token by token."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first, second = Tokenizer.from_file(A), SentencePieceProcessor(model_file=B)
    first.encode_special_tokens = True
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    letters = {chr(b): b for b in shown}
    letters |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}

    def piece(i):
        name = second.id_to_piece(i)
        return bytes([int(name[3:-1], 16)]) if second.is_byte(i) else name.replace("▁", " ").encode()

    documents = []
    for text in texts:
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids
        b = second.encode(text or "")
        bytes_a = [bytes(letters[c] for c in first.id_to_token(i)) for i in a]
        bytes_b = [piece(i) for i in b]
        groups, ends = [], (set(), set())
        if text and b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            for side, tokens in zip(ends, (bytes_a, bytes_b)):
                side.update(np.cumsum([len(t) for t in tokens]).tolist())
            at = [0, 0]
            for end in sorted(ends[0] & ends[1]):
                group = []
                for side, (ids, tokens) in enumerate(((a, bytes_a), (b, bytes_b))):
                    start, covered = at[side], sum(len(t) for t in tokens[:at[side]])
                    while covered < end:
                        covered += len(tokens[at[side]])
                        at[side] += 1
                    group.append(ids[start:at[side]])
                groups.append(group)
        documents.append(groups)
    links = [Counter((x, y) for a, b in groups for x in a for y in b) for groups in documents]
    counts, best = Counter(p for held in links for p in held), defaultdict(int)
    for (x, _), n in counts.items():
        best[x] = max(best[x], n)
    found = []
    for groups, held in zip(documents, links):
        line = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        found.append((sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), sum(held.values()),
                      hashlib.sha256(line.encode()).hexdigest() if groups else "",
                      sum(n for p, n in held.items() if counts[p] == best[p[0]]),
                      sum(n * counts[p] for p, n in held.items())))
    return found


@pytest.mark.parametrize("large", [4096, 3])
def test_statistics_equal_those_found_token_by_token(spark, monkeypatch, large):
    monkeypatch.setattr(alignment, "LARGE", large)
    made = texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(made)], "doc_id long, text string, slice string")
    found = alignment.link_statistics(docs.repartition(4), A, B).collect()
    assert {r.doc_id: tuple(r[1:]) for r in found} == dict(enumerate(plain(made))) and len(found) == len(made)
    assert alignment.link_statistics(docs.limit(0), A, B).count() == 0


def test_groups_cover_the_same_bytes(spark):
    docs = spark.createDataFrame([(1, "the don't"), (1, "the don't"), (None, None)], "doc_id long, text string")
    one, two, missing = sorted(alignment.align_documents(docs, A, B).collect(), key=lambda r: r.doc_id is None)
    assert one == two and one.groups and missing.groups == []
    assert [len(side) for side in one.groups[0]] == [1, 1]


def test_common_ends_of_random_arrays():
    pick = np.random.default_rng(6)
    for _ in range(300):
        last = int(pick.integers(1, 200))
        a, b = (np.union1d(pick.choice(last, int(pick.integers(0, last)), replace=False), [last]) for _ in "ab")
        if pick.random() < 0.5:
            b = np.union1d(a[a % 17 > 0], [last])
        _, at_a, at_b = np.intersect1d(a, b, return_indices=True)
        assert all(map(np.array_equal, alignment.common_ends(a, b), (at_a, at_b)))
    assert [x.tolist() for x in alignment.common_ends(np.zeros(0, int), np.zeros(0, int))] == [[], []]


def test_empty_batch_has_no_tokens():
    found = alignment.align(pa.array([None, ""]), A, B)
    assert len(found.a) == len(found.b) == 0 and found.offsets.tolist() == [0, 0, 0]


def test_recurring_words_are_aligned_once(monkeypatch):
    seen, common = [], alignment.common_ends

    def counted(a, b):
        seen.append(len(a))
        return common(a, b)

    monkeypatch.setattr(alignment, "common_ends", counted)
    found = alignment.align(pa.array(["the house " * 500, None, "the house"]), A, B)
    assert len(found.a) >= 1000 and sum(seen) < 20
