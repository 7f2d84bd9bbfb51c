"""Ids put together from the parts of words."""

from __future__ import annotations

from array import array

from rareflow.llm.queries import tokenizer_file
from rareflow.llm.token_ids import WordTokenizer


def test_known_parts_are_not_merged_again():
    tokenizer = WordTokenizer(tokenizer_file("word_bpe_49k.json"))
    tokenizer.encode(["river stone été"])
    merged = []
    tokenizer.parts.merge = lambda part, merge=tokenizer.parts.merge: merged.append(part) or merge(part)
    assert tokenizer.encode(["River, STONE. (Été)"]) != [b""]
    assert merged == [",", ".", "(", ")"]


def test_ids_are_those_of_the_library():
    tokenizer = WordTokenizer(tokenizer_file("word_bpe_49k.json"))
    signs = [chr(c) for c in range(256)]
    # Made up for the test: all pairs of the first characters, and words that are not plain.
    texts = [a + "".join(signs) + b for a in signs for b in ("'s", "'LL x", "7\n")]
    texts += ["".join(f"{a}{b} " for b in signs) for a in signs]
    texts += ["été İx 中文", "a<|endoftext|>b <|startoftext|>", "", " \n ", "it's we'RE"]
    coded = tokenizer.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    assert tokenizer.encode(texts) == [array("I", e.ids).tobytes() for e in coded]
    assert tokenizer.encode([None, "a"], 1) == [array("I", [1]).tobytes(), array("I", [320, 1]).tobytes()]
