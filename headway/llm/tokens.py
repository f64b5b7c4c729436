"""Token ids of whole texts, by the `tokenizers` library.

A byte-level BPE tokenizer splits a text into pieces by a fixed pattern and encodes
each piece by itself. Texts repeat their pieces a lot, so the pattern is applied to
many texts at once in arrays, and the library's model encodes each different piece
once. Tokenizers of any other make encode whole texts as usual.
"""

from __future__ import annotations

import json
import unicodedata
from array import array
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from headway.llm.flat import flat, span_hashes

SPACE, LETTER, NUMBER, OTHER = range(4)
# Encoded pieces that a worker remembers.
REMEMBERED = 400_000


@lru_cache(1)
def _classes() -> np.ndarray:
    """The pattern's class of every code point: white space, letter, number or other."""
    kinds = {"L": LETTER, "N": NUMBER, "Z": SPACE}
    table = np.array([kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)], np.uint8)
    table[[*range(9, 14), 0x85]] = SPACE
    return table


@lru_cache(1)
def _byte_characters() -> np.ndarray:
    """The character that stands for each byte: itself if printable in Latin-1, else the next free one from 256 on."""
    table = np.arange(256, dtype="<u2")
    hidden = [b for b in range(256) if not (33 <= b < 127 or 161 <= b < 173 or 174 <= b)]
    table[hidden] = np.arange(256, 256 + len(hidden))
    return table


def piece_starts(code: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Flags where a piece starts, for texts given as code points from `starts` to `ends`.

    A piece is a contraction like 's, or a run of one class with the one blank before
    it, or white space. Of white space before text, the last character is apart.
    """
    kind, n = _classes()[code], len(code)
    first, last = np.zeros(n, bool), np.zeros(n, bool)
    filled = ends > starts
    first[starts[filled]], last[ends[filled] - 1] = True, True
    space = kind == SPACE
    before = np.concatenate([[OTHER], kind[:-1]]).astype(np.uint8)
    blank_before = np.concatenate([[False], code[:-1] == 32])
    text_after = np.concatenate([~space[1:], [False]]) & ~last
    start = np.where(space, (before != SPACE) | text_after, (before != kind) & ~blank_before) | first
    marks = np.flatnonzero((code == 39) & start)
    left = np.searchsorted(ends, marks, "right")
    left = ends[left] - marks if len(marks) else marks
    after = lambda k: np.where(left > k, code[np.minimum(marks + k, n - 1)], 0)
    one, two = after(1), after(2)
    pair = lambda a, b: (one == ord(a)) & (two == ord(b))
    length = np.where(np.isin(one, [ord(c) for c in "stmd"]), 2, np.where(pair("r", "e") | pair("v", "e") | pair("l", "l"), 3, 0))
    marks, left, length = marks[length > 0], left[length > 0], length[length > 0]
    start[marks + 1] = False
    start[(marks + length)[left > length]] = True
    return start


class Encoder:
    """Encodes batches of texts with the tokenizer in `path`."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_padding(), self.tokenizer.no_truncation()
        made = json.loads(Path(path).read_text())
        splitter = made["pre_tokenizer"] or {}
        self.by_pieces = (
            made["model"]["type"] == "BPE" and made["normalizer"] is None and splitter.get("type") == "ByteLevel"
            and splitter.get("use_regex", True) and not splitter.get("add_prefix_space", True)
        )
        self.special = [t["content"] for t in made["added_tokens"]]
        self.known: dict[int, bytes] = {}

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and the number of ids of each text. Null texts have none."""
        whole = None
        if not self.by_pieces:
            whole = np.ones(len(column), bool)
        else:
            data, starts, ends = flat(column)
            raw = data.tobytes()
            if any(s.encode() in raw for s in self.special):
                whole = np.array([any(s in (t.as_py() or "") for s in self.special) for t in column])
        if whole is None:
            return self._encode_pieces(raw, data, starts, ends)
        parts = []
        for text, apart in zip(column, whole.tolist()):
            parts.append(np.array(self.tokenizer.encode(text.as_py() or "", add_special_tokens=False).ids, np.uint32) if apart else self.encode(pa.array([text.as_py()], pa.string()))[0])
        return np.concatenate([np.zeros(0, np.uint32), *parts]), np.array([len(p) for p in parts], np.int64)

    def _encode_pieces(self, raw: bytes, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not raw:
            return np.zeros(0, np.uint32), np.zeros(len(starts), np.int64)
        code = np.frombuffer(raw.decode().encode("utf-32-le"), np.uint32)
        lead = (data & 0xC0) != 0x80
        place = np.flatnonzero(lead)
        number = np.concatenate([[0], np.cumsum(lead)])
        a = place[piece_starts(code, number[starts], number[ends])]
        b = np.append(a[1:], len(data))
        hashes = span_hashes(data, a, b, np.zeros(len(data), bool))
        different, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.known) > REMEMBERED:
            self.known.clear()
        found, spelled, model = [], _byte_characters()[data].tobytes().decode("utf-16-le"), self.tokenizer.model
        for h, s, e in zip(different.tolist(), a[first].tolist(), b[first].tolist()):
            ids = self.known.get(h)
            if ids is None:
                ids = self.known[h] = array("I", [t.id for t in model.tokenize(spelled[s:e])]).tobytes()
            found.append(ids)
        size = np.array([len(x) for x in found], np.int64) // 4
        pool, at = np.frombuffer(b"".join(found), np.uint32), np.cumsum(size) - size
        count = size[which]
        total = np.concatenate([[0], np.cumsum(count)])
        ids = pool[np.repeat(at[which] - total[:-1], count) + np.arange(total[-1])]
        return ids, total[np.searchsorted(a, ends)] - total[np.searchsorted(a, starts)]


@lru_cache(2)
def encoder(path: str) -> Encoder:
    """The worker's encoder for a tokenizer file, with the pieces it remembers."""
    return Encoder(path)
