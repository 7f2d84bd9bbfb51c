"""Token ids of whole texts from a tokenizer file, with words remembered between texts.

For vocabularies whose tokens never span white space: a text's ids are then those of its
words in order. Words are remembered as they are written and, beyond that, the parts that they
are made of: most new words are known ones with a capital or a full stop.
"""

from __future__ import annotations

import json
import re
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Words and parts remembered per process (about 50 MB), the longest that is worth remembering, and how
#: often texts encoded together must hold a word.
CACHE_WORDS, CACHE_PARTS, CACHE_CHARS, FREQUENT = 60_000, 150_000, 40, 3
#: Words tokenized at once, as the library's results take far more room than the ids.
GROUP = 4096

#: The splitting that `PARTS` follows, and what comes before it: composed characters in lower case.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
NORMALIZERS = ["NFC", "Replace", "Lowercase"]
LETTERS, DIGITS = "a-zªµºß-öø-ÿ", "0-9²³¹¼-¾"
PARTS = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[{LETTERS}]+|[{DIGITS}]|[^\s\x85\xa0{LETTERS}{DIGITS}]+", re.ASCII)
#: Words that `PARTS` splits: of the first 256 characters, which are all composed.
PLAIN = re.compile(r"[\x00-\xff]*")


def _splits_plainly(tokenizer: Tokenizer) -> bool:
    """Whether `PARTS` splits plain words in lower case as the tokenizer does."""
    if tokenizer.normalizer is None or tokenizer.pre_tokenizer is None:
        return False
    before, split = (json.loads(x.__getstate__()) for x in (tokenizer.normalizer, tokenizer.pre_tokenizer))
    first, *rest = split.get("pretokenizers", [{}])
    return ([n["type"] for n in before.get("normalizers", [])] == NORMALIZERS
            and first.get("pattern") == {"Regex": SPLIT} and first["behavior"] == "Removed" and first["invert"]
            and [(p["type"], p.get("add_prefix_space"), p.get("use_regex")) for p in rest] == [("ByteLevel", False, False)])


class _PartIds(dict):
    """Packed ids of parts, merged when first asked for."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.merge = tokenizer.model.tokenize
        split = tokenizer.pre_tokenizer.pre_tokenize_str
        #: How the vocabulary writes each character's bytes.
        self.signs = {c: "".join(sign for sign, _ in split(chr(c))) for c in range(256)}

    def __missing__(self, part: str) -> bytes:
        written = part if part.isascii() and part.isprintable() else part.translate(self.signs)
        ids = array("I", [token.id for token in self.merge(written)]).tobytes()
        if len(self) < CACHE_PARTS and len(part) <= CACHE_CHARS:
            self[part] = ids
        return ids


class WordTokenizer:
    """Packs a text's ids as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.cache: dict[str, bytes] = {}
        self.parts = _PartIds(self.tokenizer) if _splits_plainly(self.tokenizer) else None
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(special) or r"(?!)")

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of words, part by part where a word is plain."""
        odd = range(len(words))
        found: list = [b""] * len(words)
        if self.parts is not None:
            together = "\n".join(words)
            plain = PLAIN.fullmatch(together) and not self.special.search(together)
            ids, odd = self.parts.__getitem__, []
            for k, word in enumerate(words):
                if plain or PLAIN.fullmatch(word) and not self.special.search(word):
                    found[k] = b"".join(map(ids, PARTS.findall(word.lower())))
                else:
                    odd.append(k)
        for start in range(0, len(odd), GROUP):
            some = odd[start:start + GROUP]
            for k, e in zip(some, self.tokenizer.encode_batch_fast([words[k] for k in some], add_special_tokens=False)):
                found[k] = array("I", e.ids).tobytes()
        return found

    def encode(self, texts: pa.Array | list[str | None], end_id: int | None = None) -> list[bytes]:
        """Ids per text (null: empty), without special tokens but for `end_id` after each text."""
        texts = pc.replace_substring(pc.fill_null(pa.array(texts, pa.string()), ""), "\n", " ")
        split = pc.split_pattern(texts, " ")
        coded = split.flatten().dictionary_encode()
        words, places = coded.dictionary.to_pylist(), coded.indices
        ids = list(map(self.cache.get, words))
        new = [k for k, found in enumerate(ids) if found is None]
        count = np.bincount(places.to_numpy(), minlength=len(words)).tolist()
        for k, found in zip(new, self.encode_words([words[k] for k in new])):
            ids[k] = found
            if count[k] >= FREQUENT and len(self.cache) < CACHE_WORDS and len(words[k]) <= CACHE_CHARS:
                self.cache[words[k]] = found
        # The ids of all words in order lie one after another; texts are cut where their words end.
        _, begins, packed = pa.array(ids, pa.large_binary()).take(places).buffers()
        ends = np.cumsum([0, *pc.list_value_length(split).to_pylist()])
        ends = np.frombuffer(begins, dtype=np.int64)[ends].tolist() if len(places) else [0] * len(ends)
        packed, end = memoryview(packed or b""), b"" if end_id is None else array("I", [end_id]).tobytes()
        return [packed[a:b].tobytes() + end for a, b in zip(ends, ends[1:])]


_tokenizers: dict[str, WordTokenizer] = {}


def word_tokenizer(path: str) -> WordTokenizer:
    """The process's tokenizer for a file; its cache outlives a task."""
    if path not in _tokenizers:
        _tokenizers[path] = WordTokenizer(path)
    return _tokenizers[path]
