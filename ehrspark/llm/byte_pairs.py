"""Byte-level BPE ids of texts, and the texts of ids.

Long texts are cut into pieces anywhere, even within a word, and the pieces are
encoded by separate tasks.  Neighbouring pieces are then joined in pairs, the
results in pairs again, and so on up to the whole text.  Only ids near a join
can differ from those of the whole text: the text of a few ids on both sides
is encoded again, and of more and more until its first and last ids are the
ones already there.  Two encodings that share an id at the same place agree
from there on, so the result is that of encoding the text at once.
"""

from __future__ import annotations

import functools
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ehrspark.llm.chunks import code_chunks, gathered
from ehrspark.llm.tokens import ID, LETTERS, id_bytes
from ehrspark.llm.words import slices

#: Code points that are encoded at once.
PIECE = 1 << 16
#: Parts of texts whose ids a task remembers; it starts afresh beyond that, which changes no result.
REMEMBERED = 150_000
#: Bytes of text that are encoded together.
TEXT_BYTES = 2 << 20
#: A chunk of common letters, marks and single line breaks, and the parts of it that are encoded apart from each other.
COMMON = f"[{LETTERS}.,;:!?]"
PLAIN = re.compile(f" ?{COMMON}+(?:\n{COMMON}+)*")
PART = re.compile(f" ?(?:[{LETTERS}]+|[.,;:!?]+)|\n")
#: Ids on each side of a join that are encoded again at first; more than the longest special token has characters.
WINDOW = 32


def byte_letters() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on.
    """
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class BytePairs:
    """A byte-level vocabulary of the tokenizers library.

    With ``plain`` the strings of special tokens in a text are ordinary text.
    """

    def __init__(self, path: str, plain: bool = False) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # each task has one core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = plain
        config = json.loads(self._tokenizer.to_str())
        if config["normalizer"] or (config["pre_tokenizer"] or {}).get("type") != "ByteLevel":
            raise ValueError(f"{path} is not a byte-level vocabulary")
        letters, special = byte_letters(), {t["id"]: t["content"] for t in config["added_tokens"]}
        if any(len(s) > WINDOW or " " in s for s in special.values()):
            raise ValueError(f"{path} has special tokens that are long or hold spaces")
        names = {i: t for t, i in self._tokenizer.get_vocab(with_added_tokens=True).items()}
        self.token_bytes = pa.array([
            special[i].encode() if i in special else bytes(letters[c] for c in names.get(i, ""))
            for i in range(max(names) + 1)], pa.binary())
        self._begins = np.array([not t or t[0] & 0xC0 != 0x80 for t in self.token_bytes.to_pylist()])
        self._ids: dict[str, bytes] = {}

    def chunk_ids(self, chunks: list[str]) -> list[bytes]:
        """The ids of each chunk.

        A plain chunk's ids are those of its parts, and parts recur far more
        often than chunks, so only parts and other chunks are remembered.
        """
        if len(self._ids) > REMEMBERED:
            self._ids.clear()
        known = self._ids
        parts = [PART.findall(c) if PLAIN.fullmatch(c) else [c] for c in chunks]
        new = list({p for found in parts for p in found if p not in known})
        found = self._tokenizer.encode_batch_fast(new, add_special_tokens=False)
        known.update((c, id_bytes(e.ids)) for c, e in zip(new, found, strict=True))
        return [known[p[0]] if len(p) == 1 else b"".join([known[x] for x in p]) for p in parts]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts and the offsets of the texts in them; a null text has none."""
        chunks = code_chunks(texts)
        data, ends = gathered(pa.array(self.chunk_ids(chunks.vocabulary), pa.binary()), chunks.codes)
        return data.view(ID), ends[chunks.offsets] // ID.itemsize

    def text(self, ids: np.ndarray) -> str:
        return gathered(self.token_bytes, ids)[0].tobytes().decode("utf-8", "replace")

    def joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The ids of a text whose two parts have the ids ``left`` and ``right``."""
        size = WINDOW
        while True:
            begin, end = max(len(left) - size, 0), min(size, len(right))
            while begin and not self._begins[left[begin]]:  # a character may have several tokens
                begin -= 1
            while end < len(right) and not self._begins[right[end]]:
                end += 1
            window = self.text(np.concatenate([left[begin:], right[:end]]))
            ids = np.array(self._tokenizer.encode(window, add_special_tokens=False).ids, ID)
            # Both sides have to agree on a whole character: white space at the end of a text is split differently.
            first, last = begin + 1, end - 1
            while first < len(left) and not self._begins[left[first]]:
                first += 1
            while last > 0 and not self._begins[right[last]]:
                last -= 1
            if ((begin == 0 or np.array_equal(ids[:first - begin], left[begin:first]))
                    and (end == len(right) or np.array_equal(ids[len(ids) - (end - last):], right[last:end]))):
                return np.concatenate([left[:begin], ids, right[end:]])
            size *= 2

    def concatenated(self, parts: list[np.ndarray]) -> np.ndarray:
        """The ids of a text whose pieces have the ids ``parts``."""
        while len(parts) > 1:
            pairs = [self.joined(a, b) for a, b in zip(parts[::2], parts[1::2])]
            parts = pairs + parts[2 * len(pairs):]
        return parts[0]


@functools.lru_cache(maxsize=2)
def byte_pairs(path: str, plain: bool = False) -> BytePairs:
    """A vocabulary, loaded once in each Python process."""
    return BytePairs(path, plain)


def encode(docs: DataFrame, tokenizer: str, piece: int = PIECE) -> DataFrame:
    """``doc_id`` and ``ids`` (binary, four bytes an id, the lowest first) of every row of ``docs``.

    ``tokenizer`` is the file of a byte-level vocabulary.  Null and empty texts
    have no ids.  Repeated rows give repeated results.  Texts of more than
    ``piece`` code points are encoded in parallel, each distinct one once.
    Other columns are ignored.
    """

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, limit=TEXT_BYTES):
            ids, offsets = byte_pairs(tokenizer).encode(part.column("text"))
            data, cuts = ids.tobytes(), (offsets * ID.itemsize).tolist()
            yield pa.RecordBatch.from_arrays(
                [*part.columns[:-1], pa.array([data[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary())],
                [*part.schema.names[:-1], "ids"])

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            for key, text in zip(part.column("key"), part.column("text"), strict=True):
                text = text.as_py()
                cut = [text[at:at + piece] for at in range(0, len(text), piece)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([key.as_py()] * len(cut)), pa.array(range(len(cut)), pa.int32()), pa.array(cut)],
                    ["key", "place", "text"])

    def trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, parts in zip(batch.column("key"), batch.column("parts"), strict=True):
                ids = byte_pairs(tokenizer).concatenated([np.frombuffer(p["ids"].as_py(), ID) for p in parts])
                yield pa.RecordBatch.from_arrays([pa.array([key.as_py()]), pa.array([ids.tobytes()], pa.binary())],
                                                 ["key", "ids"])

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    is_long = F.coalesce(F.length("text"), F.lit(0)) > piece
    short = docs.where(~is_long).mapInArrow(whole, "doc_id long, ids binary")
    long = docs.where(is_long).withColumn("key", F.sha2("text", 256))
    encoded = (long.select("key", "text").mapInArrow(pieces, "key string, place int, text string")
               .dropDuplicates(["key", "place"]).mapInArrow(whole, "key string, place int, ids binary"))
    joined = (encoded.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("place", "ids"))).alias("parts"))
              .mapInArrow(trees, "key string, ids binary"))
    return short.unionAll(long.select("doc_id", "key").join(joined, "key").select("doc_id", "ids"))


def decode(tokens: DataFrame, tokenizer: str) -> DataFrame:
    """``tokens`` with the ``text`` of their ``ids``; bytes that are no valid text become U+FFFD.

    A null ``ids`` gives an empty text.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "ids"):
            found = [byte_pairs(tokenizer).text(np.frombuffer(i or b"", ID)) for i in part.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(found, pa.string())],
                                             [*part.schema.names, "text"])

    schema = tokens.drop("text").schema
    return tokens.drop("text").mapInArrow(rows, schema.add("text", "string"))
