"""Byte-level BPE encoding by a lexicon of frequent words, and decoding.

The corpus's most frequent words are counted by Spark, encoded once and compiled into a
transducer (see `lexicon`) that every task maps into memory. Tasks look all words of a batch
up in it and merge only the words that it lacks, pair by pair in the vocabulary's order.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rareflow.llm import lexicon
from rareflow.llm.batches import map_slices
from rareflow.sources.lake import checkpoint_root

#: Frequent words compiled into the lexicon.
WORDS = 150_000
#: Documents encoded at once.
ROWS = 2048
#: Characters above which a part is long, characters merged at once (they stay in the processor's
#: cache), and the rank of a pair that isn't joined.
LONG, TOGETHER, NONE = 40, 30_000, 1 << 30

#: White space as Unicode defines it.
SPACES = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: How byte-level BPE splits text, for text whose other letters, digits, spaces and signs are
#: written as A, 0, tab and #.
PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+", re.ASCII)
#: The same for many words at once, each ended by a zero character, which is found alone.
ENDED = re.compile(PARTS.pattern.replace(r"[^\sA", r"[^\s\x00A").replace(r"(?!\S)", r"(?![^\s\x00])") + r"|\x00", re.ASCII)


def _byte_signs() -> list[str]:
    """The character that stands for each byte in the vocabulary: printable ones for
    themselves, the others for those from U+0100 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class _Kinds(dict):
    """For `str.translate`: a sign of the same kind for each character beyond ASCII. The
    tokenizer itself is asked for a character's kind, once, so both follow the same Unicode."""

    def __init__(self, split):
        super().__init__({c: c for c in range(128)})
        self.split = split

    def __missing__(self, code: int) -> int:
        c = chr(code)
        kind = next((k for k in "A0#" if len(self.split(k + c)) == 1), "\t")
        self[code] = ord(kind)
        return ord(kind)


def _concatenated(ids: pa.Array, places: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """The values at `places` one after another, cut into groups of `sizes` values."""
    ends, packed = lexicon.raw(ids.take(pa.array(places)))
    ends = ends[np.cumsum(np.append(0, sizes), dtype=np.int64)]
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(packed)])


class ByteCodec:
    """Encodes text as the tokenizer's own library does, and decodes ids."""

    def __init__(self, path: str, lexicon_name: str | None = None):
        self.library = Tokenizer.from_file(path)
        made = json.loads(self.library.to_str())
        model, added = made["model"], made["added_tokens"]
        odd = [t["content"] for t in added if t["single_word"] or t["lstrip"] or t["rstrip"] or t["normalized"]]
        if odd or made["normalizer"] or made["pre_tokenizer"]["type"] != "ByteLevel" or made["pre_tokenizer"]["add_prefix_space"]:
            raise ValueError(f"not a plain byte-level tokenizer: {path} {odd}")
        signs, vocab = _byte_signs(), model["vocab"]
        self.byte_ids = np.array([vocab[s] for s in signs])
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        pairs = [tuple(p) for p in pairs]
        self.joined = np.array([vocab[a + b] for a, b in pairs])
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs])
        self.order = np.argsort(keys)
        self.pairs = keys[self.order]
        self.byte_ranks = self._ranks(np.repeat(self.byte_ids, 256), np.tile(self.byte_ids, 256))
        self.special = {t["content"]: array("I", [t["id"]]).tobytes() for t in added}
        self.specials = re.compile("|".join(map(re.escape, self.special)) or r"(?!)")
        #: Texts that can't be cut before every space, in Arrow's way of writing patterns.
        self.odd = "|".join([rf"\x00|[{SPACES}]{{3}}|[{SPACES}]{{2}}\z", *map(re.escape, self.special)])
        value = {s: b for b, s in enumerate(signs)}
        self.bytes = {i: bytes(map(value.__getitem__, token)) for token, i in vocab.items()}
        self.bytes |= {t["id"]: t["content"].encode() for t in added}
        self.written = pa.array([self.bytes.get(i, b"") for i in range(max(self.bytes) + 1)], pa.large_binary())
        self.kinds = _Kinds(self.library.pre_tokenizer.pre_tokenize_str)
        self.lexicon = lexicon.Lexicon(lexicon_name) if lexicon_name else None

    #: Space within which the words below would part from the tokenizer's splitting.
    WIDE = re.compile(f"[{SPACES}]{{3}}|[{SPACES}]{{2}}\\Z")
    WORD = re.compile(f"[{SPACES}]+(?![^{SPACES}])|[{SPACES}]?[^{SPACES}]+")

    def words(self, text: str) -> list[str]:
        """Parts of a text that can be encoded one by one: words with the space before and the
        signs around them. Special tokens stand alone."""
        found, at = [], 0
        for special in self.specials.finditer(text):
            found += [*self._plain(text[at:special.start()]), special.group()]
            at = special.end()
        return found + self._plain(text[at:]) if at else self._plain(text)

    def _plain(self, text: str) -> list[str]:
        if "\x00" in text or self.WIDE.search(text):
            return self.WORD.findall(text)
        return text.replace(" ", "\x00 ").replace("\n", "\x00\n").split("\x00")

    def parts(self, word: str) -> list[str]:
        """The parts of a word that merging never joins."""
        kinds = word if word.isascii() else word.translate(self.kinds)
        return [word[m.start():m.end()] for m in PARTS.finditer(kinds)]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Where each pair stands in the vocabulary's order, or NONE."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.order[at], NONE)

    def merge(self, signs: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of parts, and how many each has, from their bytes and sizes. In each part, the
        neighbours that come first in the vocabulary's order are joined wherever they stand,
        until none can be; all parts take a step at once."""
        signs, sizes = signs.astype(np.int64), sizes.copy()
        ids = self.byte_ids[signs]
        owner = np.repeat(np.arange(len(sizes)), sizes)
        rank = np.full(len(ids), NONE)  # of each token with the next one
        rank[:-1] = np.where(owner[1:] == owner[:-1], self.byte_ranks[signs[:-1] << 8 | signs[1:]], NONE)
        while (rank != NONE).any():
            best = np.minimum.reduceat(rank, np.flatnonzero(np.diff(owner, prepend=-1)))
            at = np.flatnonzero((rank == np.repeat(best, sizes[sizes > 0])) & (rank != NONE))
            begins = np.flatnonzero(np.diff(at, prepend=-2) != 1)  # of overlapping pairs, every other one
            at = at[(np.arange(len(at)) - np.repeat(begins, np.diff(begins, append=len(at)))) % 2 == 0]
            ids[at] = self.joined[rank[at]]
            kept = np.ones(len(ids), dtype=bool)
            kept[at + 1] = False
            sizes -= np.bincount(owner[at], minlength=len(sizes))
            at = at - np.arange(len(at))
            ids, owner, rank = ids[kept], owner[kept], rank[kept]
            for left in (at, at[at > 0] - 1):
                right = np.minimum(left + 1, len(ids) - 1)
                same = (owner[left] == owner[right]) & (left < right)
                rank[left] = np.where(same, self._ranks(ids[left], ids[right]), NONE)
        return ids, sizes

    def encode_parts(self, parts: pa.Array) -> pa.Array:
        """Packed ids of parts. Those of like size are merged together, as they take as many
        steps, and long ones alone."""
        order = np.argsort(pc.binary_length(parts).to_numpy(), kind="stable")
        ends, signs = lexicon.raw(parts.take(pa.array(order)))
        sizes = np.diff(ends)
        cuts = np.flatnonzero((np.diff(ends[1:] // TOGETHER) > 0) | (sizes > LONG)[1:]) + 1
        merged = [self.merge(signs[ends[a]:ends[b]], sizes[a:b]) for a, b in zip([0, *cuts], [*cuts, len(parts)]) if a < b]
        ids, sizes = (np.concatenate([np.zeros(0, dtype=np.int64), *x]) for x in (zip(*merged) if merged else [(), ()]))
        return lexicon.pack(ids, np.append(0, np.cumsum(sizes))).take(pa.array(np.argsort(order)))

    def _joined(self, words: pa.Array, sizes: np.ndarray, encode: Callable[[pa.Array], pa.Array]) -> pa.Array:
        """Packed ids of groups of `sizes` words. Each distinct word is looked up once, and those
        that the lexicon lacks are encoded by `encode`."""
        coded = words.dictionary_encode()
        distinct = coded.dictionary
        place = self.lexicon.places(distinct) if self.lexicon else np.full(len(distinct), -1)
        lacking = place < 0
        ids = encode(distinct.filter(pa.array(lacking)))
        if self.lexicon:
            place[lacking] = len(self.lexicon.packed) + np.arange(len(ids))
            ids = pa.concat_arrays([self.lexicon.packed, ids])
        else:
            place = np.arange(len(distinct))
        return _concatenated(ids, place[coded.indices.to_numpy()], sizes)

    def _split(self, words: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """The parts of all words, and how many each word has."""
        ended = pc.binary_join(pa.LargeListArray.from_arrays([0, len(words)], words), pa.scalar("\x00", words.type))[0].as_py() + "\x00"
        if ended.count("\x00") != len(words):
            split = [self.parts(word) for word in words.to_pylist()]
            return pa.array(chain.from_iterable(split), pa.large_string()), np.array([len(s) for s in split], dtype=np.int64)
        kinds = ended if ended.isascii() else ended.translate(self.kinds)
        found = ENDED.findall(kinds)
        if kinds is not ended:
            ends = list(accumulate(map(len, found)))
            found = [ended[a:b] for a, b in zip([0, *ends], ends)]
        parts = pa.array(found, pa.large_string())
        end = pc.equal(parts, "\x00")
        sizes = np.diff(np.flatnonzero(end.to_numpy(zero_copy_only=False)), prepend=-1) - 1
        return parts.filter(pc.invert(end)), sizes

    def encode_words(self, words: pa.Array) -> pa.Array:
        """Packed ids of words, from those of their parts."""
        ids = self._joined(*self._split(words), self.encode_parts)
        special = pc.is_in(words, pa.array(self.special, words.type))
        return pc.replace_with_mask(ids, special, pa.array(
            [self.special[w] for w in words.filter(special).to_pylist()], ids.type))

    def encode_texts(self, texts: pa.Array) -> pa.Array:
        """Ids of whole texts, packed as little-endian 32-bit."""
        texts = texts.cast(pa.large_string())
        odd = pc.match_substring_regex(texts, self.odd)
        split = texts.filter(pc.invert(odd))
        for space in " \n":
            split = pc.replace_substring(split, space, "\x00" + space)
        split = pc.split_pattern(split, "\x00")
        others = [self.words(text) for text in texts.filter(odd).to_pylist()]
        words = pa.concat_arrays([split.flatten(), pa.array(chain.from_iterable(others), pa.large_string())])
        sizes = np.append(pc.list_value_length(split).to_numpy(), [len(w) for w in others]).astype(np.int64)
        ids = self._joined(words, sizes, self.encode_words)
        return ids.take(pa.array(np.argsort(np.argsort(odd.to_numpy(zero_copy_only=False), kind="stable")))) if others else ids

    def encode(self, texts: list[str]) -> list[bytes]:
        return self.encode_texts(pa.array(texts, pa.large_string())).to_pylist()

    def decode(self, ids: bytes) -> str:
        return b"".join(map(self.bytes.__getitem__, np.frombuffer(ids, dtype="<u4").tolist())).decode(errors="replace")

    def decode_texts(self, ids: pa.Array) -> pa.Array:
        """The texts of many rows of packed ids."""
        ends, packed = lexicon.raw(ids)
        written = _concatenated(self.written, packed[ends[0]:ends[-1]].view("<u4"), np.diff(ends) // 4)
        try:
            return written.cast(pa.large_string()).cast(pa.string())
        except pa.ArrowInvalid:  # ids that end within a character
            return pa.array(map(self.decode, ids.to_pylist()), pa.string())


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(word, n): how often each batch of texts holds the words between spaces or line breaks that
    a lexicon can keep. Far fewer rows than words travel from here."""

    def make():
        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            words = pc.split_pattern(pc.replace_substring(batch.column(0), "\n", " "), " ").flatten()
            size = pc.binary_length(words)
            short = words.filter(pc.and_(pc.greater(size, 0), pc.less(size, lexicon.LONGEST)))
            return pa.RecordBatch.from_arrays(short.value_counts().flatten(), names=["word", "n"])

        return step

    return map_slices(docs.select(F.col(text_col).cast("string")), make, "word string, n bigint", rows=2 * ROWS)


def frequent_words(docs: DataFrame, text_col: str = "text", most: int = WORDS) -> list[str]:
    """The `most` words that all texts together hold most often (ties in code-point order)."""
    top = word_counts(docs, text_col).groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(most)
    return [r.word for r in top.select("word").toLocalIterator()]


def compile_words(codec: ByteCodec, words: list[str]) -> dict[bytes, bytes]:
    """Packed ids of words, with and without a space before them."""
    both = pa.array([w for word in words for w in (word, " " + word)], pa.large_string())
    return dict(zip(both.cast(pa.large_binary()).to_pylist(), codec.encode_words(both).to_pylist()))


_codecs: dict[tuple, ByteCodec] = {}


def codec(tokenizer_path: str, lexicon_name: str) -> ByteCodec:
    """The process's codec for a tokenizer file and a lexicon."""
    if (tokenizer_path, lexicon_name) not in _codecs:
        _codecs[tokenizer_path, lexicon_name] = ByteCodec(tokenizer_path, lexicon_name)
    return _codecs[tokenizer_path, lexicon_name]


def encode_decode(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text and decode it again: (id, ids, decoded).

    `ids` holds little-endian unsigned 32-bit ids. Special tokens are not added, but those that
    a text spells out get their own id. A null text counts as empty and has no ids. Null and
    repeated ids are returned as they come, one row per input row; an empty table gives none;
    other columns are not looked at. `tokenizer_path` must be readable on every executor.
    """
    spark = docs.sparkSession
    own = ByteCodec(tokenizer_path)
    name = lexicon.save(spark, compile_words(own, frequent_words(docs, text_col)), checkpoint_root(spark))

    def make():
        c = codec(tokenizer_path, name)

        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            ids = c.encode_texts(batch.column(1).fill_null(""))
            return pa.RecordBatch.from_arrays([batch.column(0), ids.cast(pa.binary()), c.decode_texts(ids)],
                                              names=[id_col, "ids", "decoded"])

        return step

    kind = docs.schema[id_col].dataType.simpleString()
    return map_slices(docs.select(id_col, F.col(text_col).cast("string")), make,
                      f"`{id_col}` {kind}, ids binary, decoded string", rows=ROWS)
