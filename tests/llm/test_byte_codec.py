"""Byte-level encoding against the tokenizer's own library."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from rareflow.llm import byte_codec, lexicon
from rareflow.llm.queries import tokenizer_file


@pytest.fixture(scope="module")
def byte_file():
    return tokenizer_file("byte_bpe_50k.json")


def test_round_trip_equals_the_library(odd_docs, byte_file):
    library = Tokenizer.from_file(byte_file)
    rows = byte_codec.encode_decode(odd_docs, byte_file).join(odd_docs.select("doc_id", "text"), "doc_id").collect()
    assert len(rows) == odd_docs.where("doc_id is not null").count() + 2  # the repeated row meets itself
    for r in rows:
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == ids
        assert r.decoded == library.decode(ids, skip_special_tokens=False) == (r.text or "")
    assert byte_codec.encode_decode(odd_docs.limit(0), byte_file).count() == 0


def test_merging_equals_the_library(byte_file):
    library, own = Tokenizer.from_file(byte_file), byte_codec.ByteCodec(byte_file)
    rng = np.random.default_rng(1)
    # Made-up parts: spaces of all kinds, contractions, signs, new letters, special tokens
    parts = ["the", " ", "  ", "   ", "\n", "\n\n", "\t", "\r\n", "\u00a0", "\u2003", "\u3000", "\x1c", "\x00", "'s", "'S", "'ll", "'",
             "tion", "12", "3.5", "\u00e9", "e\u0301", "\u4e2d\u6587", "\U0001f600", "\u088f", "\U00010940", "\u0c5c", "\u00bd", "\u00b2", "\u01c5", "_", "<|endoftext|>", "<|end", "A"]
    texts = ["".join(rng.choice(parts, rng.integers(1, 30))) for _ in range(4000)]
    texts += ["".join(map(chr, rng.integers(97, 97 + k, 3000))) for k in (2, 4, 26)]
    want = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    got = own.encode(texts)
    assert [np.frombuffer(g, "<u4").tolist() for g in got] == want
    cut = [g[:4 * (len(g) // 8)] for g in got]  # decoding stops within characters too
    assert [own.decode(c) for c in cut] == [library.decode(np.frombuffer(c, "<u4").tolist(), skip_special_tokens=False) for c in cut]


def test_words_are_counted_before_they_travel(make_docs):
    texts = ["b a  b\nc", None, "", "a b " * 50 + "x" * 40, "\u00e9 c"]
    counts = Counter(w for t in texts for w in (t or "").replace("\n", " ").split(" ") if 0 < len(w) < 32)
    docs = make_docs(texts)
    assert byte_codec.frequent_words(docs) == sorted(counts, key=lambda w: (-counts[w], w))
    assert byte_codec.frequent_words(docs, most=2) == ["b", "a"]
    docs.sparkSession.createDataFrame([("a a b",)] * 1000, "text string").coalesce(1).createOrReplaceTempView("repeats")
    counted = byte_codec.word_counts(docs.sparkSession.table("repeats")).collect()
    assert sorted((r.word, r.n) for r in counted) == [("a", 2000), ("b", 1000)]


def test_parts_of_many_words_at_once(byte_file):
    own = byte_codec.ByteCodec(byte_file)
    words = ["", " it's", " a1.", "\n\u00c9t\u00e9,12", "\t \u00a0x", "don't  ", "\u3000", " \u4e2d\u6587!?"]
    for some in (words, words + ["a\x00b"], []):
        parts, sizes = own._split(pa.array(some, pa.large_string()))
        assert parts.to_pylist() == [p for w in some for p in own.parts(w)]
        assert sizes.tolist() == [len(own.parts(w)) for w in some]


def test_lexicon_knows_its_words_and_no_others(spark, scratch_dir):
    rng = np.random.default_rng(2)
    stems = ["".join(map(chr, rng.integers(97, 101, n))).encode() for n in rng.integers(1, 8, 900)]
    words = sorted({s + e for s in stems for e in (b"", b"ing", b"\xff\x00", b"ed")} | {b"\x00", b"x" * 32})
    ids = {w: rng.integers(0, 50_000, rng.integers(1, 5)).astype("<u4").tobytes() for w in words}
    keys, targets, outputs = lexicon.automaton(words)
    assert len(keys) < sum(map(len, words)) / 4 and (np.diff(keys) > 0).all()
    book = lexicon.Lexicon(lexicon.save(spark, ids | {b"": b"1234", b"y" * 33: b"1234"}, scratch_dir))
    others = [b"", b"zz", b"x" * 31, b"x" * 33, b"y" * 33, words[5] + b"q", b"\x00\x00"]
    assert book.lookup(words + others) == [ids[w] for w in words] + [None] * len(others)
    assert book.places(words).tolist() == list(range(len(words)))
    assert lexicon.Lexicon(lexicon.save(spark, {}, scratch_dir)).lookup([b"a", b""]) == [None, None]
