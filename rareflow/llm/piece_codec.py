"""SentencePiece BPE encoding by prefix table, and decoding.

Merging pairs greedily gives every prefix of a word exactly one last piece. Going through
a word from left to right, the pieces that end at a position come from an Aho-Corasick
automaton over the vocabulary; the one that belongs there is the one that may follow the
last piece of the prefix before it, which is so when greedy merging leaves just that pair
alone. The ids are then read off the table from the end of the word backwards. Work per
word is linear in its length, and frequent words are encoded once per task.
"""

from __future__ import annotations

import re
from array import array
from collections import ChainMap
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rareflow.llm.batches import map_slices

SPACE = "▁"
#: Words remembered per Python process, and the longest that is worth remembering.
CACHE_WORDS, CACHE_CHARS = 600_000, 40


class PieceCodec:
    """Encodes text as the model's own library does, and decodes ids."""

    def __init__(self, model_path: str):
        self.library = sp = sentencepiece.SentencePieceProcessor(model_file=model_path)
        special = [sp.is_control, sp.is_unknown, sp.is_byte, sp.is_unused]
        self.text = {i: sp.id_to_piece(i) for i in range(sp.get_piece_size()) if not any(f(i) for f in special)}
        self.id = {piece: i for i, piece in self.text.items()}
        self.score = {piece: sp.get_score(i) for i, piece in self.text.items()}
        self.bytes = [sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.automaton = ahocorasick.Automaton()
        for i, piece in self.text.items():
            if self.merged(piece) == [piece]:
                self.automaton.add_word(piece, (i, len(piece)))
        self.automaton.make_automaton()
        self.words = self.word_pattern()
        self.pairs: dict[tuple, bool] = {}
        self.cache: dict[str, bytes] = {}
        self.longest = max(map(len, self.text.values()))
        self.word, self.last = "", [None]

    def word_pattern(self) -> re.Pattern:
        """Words to encode one by one. No piece spans the place where two of them meet, so
        merging cannot either: they start at a space mark, or at a sign, that no piece has
        after any other character."""
        after = {(a, b) for piece in self.text.values() for a, b in zip(piece, piece[1:])}
        starts = {c for piece in self.text.values() for c in piece if c == SPACE or (not c.isalnum() if c.isascii() else c.isnumeric() and not c.isalpha())}
        while bad := {b for a, b in after if b in starts and a not in starts}:
            starts -= bad
        if SPACE not in starts or any(b == SPACE and a != SPACE for a, b in after):
            return re.compile("(?s).+")
        signs = "".join(map(re.escape, sorted(starts - {SPACE})))
        return re.compile(f"{SPACE}*[{signs}]*[^{SPACE}{signs}]+|{SPACE}*[{signs}]+|{SPACE}+" if signs
                          else f"{SPACE}*[^{SPACE}]+|{SPACE}+")

    def merged(self, text: str) -> list[str]:
        """Greedy merging by definition: join the best-scored neighbours, leftmost first."""
        parts = list(text)
        while True:
            best, at = None, -1
            for i in range(len(parts) - 1):
                s = self.score.get(parts[i] + parts[i + 1])
                if s is not None and (best is None or s > best):
                    best, at = s, i
            if at < 0:
                return parts
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def apart(self, left: str, right: str) -> bool:
        return left + right not in self.id and self.merged(left + right) == [left, right]

    def may_follow(self, left: int, right: int) -> bool:
        """Whether merging leaves the two pieces side by side (remembered per pair)."""
        known = self.pairs.get((left, right))
        if known is None:
            if len(self.pairs) > 2 * CACHE_WORDS:
                self.pairs.clear()
            a, b = self.text[left], self.text[right]
            known = self.pairs[left, right] = self.apart(a, b)
        return known

    def encode_word(self, word: str) -> bytes:
        """Little-endian 32-bit ids of one word. The table of the word before is kept for the
        prefix both share, so words are best encoded in sorted order."""
        same, most = 0, min(len(word), len(self.word))
        while same < most and word[same] == self.word[same]:
            same += 1
        # last[n]: (id, length) of the piece that ends the first n characters
        last = self.last[:same + 1] + [None] * (len(word) - same)
        for end, piece in self.automaton.iter(word, max(0, same + 1 - self.longest)):
            if last[end + 1] or end < same:
                continue
            # Longest first at each end. A single character needs no test: one piece must fit.
            before = last[end + 1 - piece[1]]
            if piece[1] == 1 or not before or self.may_follow(before[0], piece[0]):
                last[end + 1] = piece
        self.word, self.last = word, last
        ids, n = [], len(word)
        while n:
            if last[n]:
                piece, length = last[n]
                ids.append(piece)
                n -= length
            else:  # a character outside the vocabulary: its bytes
                n -= 1
                ids.extend(self.bytes[b] for b in reversed(word[n].encode()))
        ids.reverse()
        return array("I", ids).tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of whole texts with begin and end ids, packed as little-endian 32-bit."""
        split = [self.words.findall(self.library.normalize(t)) for t in texts]
        wanted = set(chain.from_iterable(split))
        if len(self.cache) + len(wanted - self.cache.keys()) > CACHE_WORDS:
            self.cache.clear()
        new = {w: self.encode_word(w) for w in sorted(wanted - self.cache.keys())}
        self.cache.update((w, ids) for w, ids in new.items() if len(w) <= CACHE_CHARS)
        known = ChainMap(self.cache, new) if any(len(w) > CACHE_CHARS for w in new) else self.cache
        begin, end = (array("I", [i]).tobytes() for i in (self.library.bos_id(), self.library.eos_id()))
        return [b"".join([begin, *map(known.__getitem__, words), end]) for words in split]

    def decode(self, ids: bytes) -> str:
        return self.library.decode(np.frombuffer(ids, dtype="<u4").tolist())


_codecs: dict[str, PieceCodec] = {}


def codec(model_path: str) -> PieceCodec:
    """The process's codec for a model file; its caches outlive a task."""
    if model_path not in _codecs:
        _codecs[model_path] = PieceCodec(model_path)
    return _codecs[model_path]


def encode_decode(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text and decode it again: (id, ids, decoded).

    `ids` holds little-endian unsigned 32-bit ids, begin and end ids included. A null text
    counts as empty and gives only these two. Null and repeated ids are returned as they
    come, one row per input row; other columns are not looked at. `model_path` must be
    readable on every executor.
    """

    def make():
        c = codec(model_path)

        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            ids = c.encode([t or "" for t in batch.column(1).to_pylist()])
            return pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(ids, pa.binary()), pa.array(map(c.decode, ids), pa.string())],
                names=[id_col, "ids", "decoded"])

        return step

    kind = docs.schema[id_col].dataType.simpleString()
    return map_slices(docs.select(id_col, F.col(text_col).cast("string")), make,
                      f"`{id_col}` {kind}, ids binary, decoded string")
