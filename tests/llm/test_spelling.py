"""Spelling variants against a comparison of all pairs of words."""

import re
from collections import Counter

import numpy as np

from rareflow.llm import spelling

ASCII_LOWER = {c: c + 32 for c in range(65, 91)}


def near(a, b):
    """Whether exactly one letter is inserted, deleted or replaced."""
    if len(a) > len(b):
        a, b = b, a
    k = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[k + 1:] == b[k + 1:] if len(a) == len(b) else len(a) + 1 == len(b) and a[k:] == b[k + 1:])


def plain(texts, shortest=5, least=3, times=2):
    found = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(ASCII_LOWER)))
    n = {w: c for w, c in found.items() if len(w) >= shortest and c >= least}
    around = {w: [v for v in n if abs(len(v) - len(w)) < 2 and near(v, w)] for w in n}
    best = {w: min(vs, key=lambda v: (-n[v], v)) for w, vs in around.items() if vs}
    form = {w: v for w, v in best.items() if n[v] >= times * n[w]}
    rows = []
    for w in n:
        root = w
        while root in form:
            root = form[root]
        rows.append((w, form.get(w), root, n[w], len(around[w]), n.get(form.get(w))))
    return sorted(rows)


def test_equals_a_comparison_of_all_pairs(make_docs):
    rng = np.random.default_rng(3)
    letters = list("abcé")
    words = {"".join(rng.choice(letters, rng.integers(4, 10))) for _ in range(1500)}
    words |= {"Example", "example", "exmple", "exampel", "examples", "sample", "aaaaa", "aaaaaa", "aaaaaaa", "École", "école"}
    texts = [" ".join([w] * int(rng.choice([1, 2, 3, 4, 6, 9, 30]))) + ". " for w in sorted(words)]
    texts = ["".join(texts[k::5]) for k in range(5)] + [None, "", "12 !?"]
    got = sorted(tuple(r) for r in spelling.group_variants(make_docs(texts)).collect())
    assert got == plain(texts) and sum(r[4] for r in got) > 500 and any(r[1] != r[2] and r[1] for r in got)


def test_very_long_words_and_odd_rows(make_docs, odd_docs):
    rng = np.random.default_rng(4)
    long = "".join(rng.choice(list("acgt"), 20_000))
    texts = [f"{long} {long[:9000]}{long[9001:]} {long[:-1]}x", "a" * 6000, "a" * 6001, "haha" * 9, "haha" * 9 + "h"] * 3
    texts += [long + " haha"] * 6
    got = sorted(tuple(r) for r in spelling.group_variants(make_docs(texts)).collect())
    assert got == plain(texts) and [r[4] for r in got if len(r[0]) == 20_000] == [2, 1]
    odd = spelling.group_variants(odd_docs).collect()
    assert {r.word for r in odd} == {r[0] for r in plain([r.text for r in odd_docs.collect()])}
    assert spelling.group_variants(odd_docs.limit(0)).count() == 0
