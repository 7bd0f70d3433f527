"""Token ids of many texts, with the tokenizers library."""

from __future__ import annotations

import functools
import os
import re
import struct
from pathlib import Path

import numpy as np
import pyarrow as pa

from ehrspark.llm.words import code_words, spread

#: Words whose ids a task remembers; it starts afresh beyond that, which changes no result.
REMEMBERED = 600_000
ID = np.dtype("<u4")
#: Bytes of text that are encoded together: words that recur there are looked up once.
TEXT_BYTES = 12 << 20
#: Letters of western European languages, and a word of them with the marks that often follow.
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
PLAIN = re.compile(f"([{LETTERS}]+)([.,]*)")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / name)


def id_bytes(ids: list[int]) -> bytes:
    """``ids`` as ``ID`` values, one after another."""
    return struct.pack(f"<{len(ids)}I", *ids)


class Encoder:
    """Encodes texts without special tokens.

    With a vocabulary that drops white space and never joins words across it,
    each distinct word is encoded once and the ids of a text are those of its
    words.  With any other vocabulary whole texts are encoded.

    Most of the time for a word goes into its preparation, not into finding its
    ids.  Where the vocabulary treats letters one by one and parts them from the
    marks behind, a table of letters prepares a plain word.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # each task has one core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._ids: dict[str, bytes] = {}
        self._parts: dict[str, bytes] = {}
        probe = ["It's", "a", "3.5%", "naïve", "test,", "(don't)", "été", "你好", "it's", "\u0301x"]
        self.by_word = all(
            b"".join(self._encode(probe)) == self._encode([gap.join(probe)])[0] for gap in (" ", "\n", "\t\r\n  "))
        self._letters = self._prepared_letters() if self.by_word else {}

    def _prepared_letters(self) -> dict[int, str]:
        """What the vocabulary makes of each letter; nothing unless words are made letter by letter."""
        tokenizer = self._tokenizer
        if tokenizer.normalizer is None or tokenizer.pre_tokenizer is None:
            return {}
        letters = [chr(c) for c in range(256) if re.fullmatch(f"[{LETTERS}]", chr(c))]
        self._letters = {ord(c): "".join(piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(
            tokenizer.normalizer.normalize_str(c))) for c in letters}
        words = ["".join(letters), *(f"th{c}{c}re{c}" for c in letters), *(f"{c}ing.," for c in letters), "The,", "s.", "LL"]
        same = self._plain(words) == self._encode(words)
        return self._letters if same else {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch(texts, add_special_tokens=False)
        return [np.array(e.ids, ID).tobytes() for e in found]

    def _plain(self, words: list[str]) -> list[bytes]:
        """The ids of words that match ``PLAIN``."""
        found, parts, tokenize = [], self._parts, self._tokenizer.model.tokenize
        for word in words:
            letters = word.rstrip(".,")
            marks = word[len(letters):]
            name = letters.translate(self._letters)
            if (ids := parts.get(name)) is None:
                pieces = [t.id for t in tokenize(name)]
                ids = parts[name] = struct.pack(f"<{len(pieces)}I", *pieces)
            if marks:
                if marks not in parts:
                    parts[marks] = self._encode([marks])[0]
                ids += parts[marks]
            found.append(ids)
        return found

    def _learn(self, words: list[str]) -> None:
        plain = [w for w in words if PLAIN.fullmatch(w)] if self._letters else []
        self._ids.update(zip(plain, self._plain(plain), strict=True))
        other = [w for w in words if w not in self._ids]
        self._ids.update(zip(other, self._encode(other), strict=True))

    def encode(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each followed by ``end``, and the offsets of the texts in them.

        Null and empty texts have the id ``end`` alone.
        """
        if not self.by_word:
            ids = [np.frombuffer(i, ID) for i in self._encode([t or "" for t in texts.to_pylist()])]
            ends = np.cumsum([0, *(len(i) + 1 for i in ids)])
            return np.concatenate([x for i in ids for x in (i, np.array([end], ID))]), ends
        words = code_words(texts)
        vocabulary = words.vocabulary.to_pylist()
        if len(self._ids) > REMEMBERED:
            self._ids.clear()
            self._parts.clear()
        self._learn([w for w in vocabulary if w not in self._ids])
        values, counts = spread([self._ids[w] for w in vocabulary], ID, words.codes)
        before = np.concatenate([[0], np.cumsum(counts)])[words.offsets]
        text = np.arange(len(texts))
        offsets = before + np.arange(len(before))  # one end id for each text before
        result = np.full(offsets[-1], end, ID)
        result[np.arange(len(values)) + np.repeat(text, np.diff(before))] = values
        return result, offsets


@functools.lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """The encoder of a vocabulary file, loaded once in each Python process."""
    return Encoder(path)
