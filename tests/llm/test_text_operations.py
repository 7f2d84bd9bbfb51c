"""Operators on small tables against plain versions of what they compute."""

import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from rareflow.llm import (jaccard_join, length_histogram, line_dedup, packing, piece_codec,
                          quality_rules, rule_ensemble, url_filter, vector_dedup)

WORD = re.compile("[^\x20\x09-\x0D]+")


def invented(seed, n):
    rng = np.random.default_rng(seed)
    return ["".join(map(chr, rng.integers(97, 123, rng.integers(2, 10)))) for _ in range(n)]


def test_url_rules_and_model(spark):
    allowed = [f"https://a{k}.org/good/{k}" for k in range(40)]
    blocked = [f"http://shop{k}.com/de/buy/{k}" for k in range(40)]
    urls = [*allowed, *blocked, "HTTP://WWW.Example.ORG/es/1?q", "https://b.example.org/en/12", "https://example.org/en/2",
            "https://notexample.org/es/1", "https://x.org", "http://y.net/good/7", "http://shop.net/de/buy/9", None, "", "junk"]
    pages = spark.createDataFrame([(k, u, "x") for k, u in enumerate(urls)], "page_id bigint, url string, text string")
    out = {r.page_id: r for r in url_filter.judge(pages.union(pages.limit(1))).collect()}
    got = [(out[k].host, out[k].path, out[k].rule, out[k].verdict) for k in range(80, 85)]
    assert got == [("www.example.org", "/es/1", "example.org/es/", "block"),
                   ("b.example.org", "/en/12", "example.org/en/1", "block"), ("example.org", "/en/2", "org/", "allow"),
                   ("notexample.org", "/es/1", "org/", "allow"), ("x.org", "", None, out[84].verdict)]
    assert [out[k].verdict for k in (85, 86)] == ["allow", "block"]
    assert all((out[k].host, out[k].path) == ("", "") and out[k].verdict in ("allow", "block") for k in (87, 88, 89))
    assert url_filter.judge(pages.limit(0)).count() == 0


def test_packing_is_complete_and_tight(odd_docs, word_file):
    tokenizer = Tokenizer.from_file(word_file)
    rows = packing.pack(odd_docs, word_file, capacity=64, with_ids=True).collect()
    whole, used = defaultdict(list), defaultdict(list)
    for r in rows:
        assert len(r.ids) == 4 * r.length <= 256 and zlib.crc32(r.ids) == r.ids_crc32
        used[r.sequence_id].append((r.offset, r.length))
        whole[r.doc_id].append((r.piece, r.start, bytes(r.ids)))
    for d in odd_docs.where("doc_id is not null and doc_id <> 5").collect():
        parts = sorted(whole[d.doc_id])
        ids = np.frombuffer(b"".join(p[2] for p in parts), "<u4").tolist()
        assert ids == [*tokenizer.encode(d.text or "", add_special_tokens=False).ids, 1]
        assert [p[1] for p in parts] == [64 * k for k in range(len(parts))]
    for places in used.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    assert packing.pack(odd_docs.limit(0), word_file).count() == 0


@pytest.mark.parametrize("seed", range(30))
def test_packing_plan_places_every_piece(seed):
    rng = np.random.default_rng(seed)
    counts = {int(n): int(c) for n, c in zip(rng.integers(1, 51, 12), rng.integers(1, 40, 12))}
    plan = packing.Plan(counts, 50)
    used, placed = Counter(), Counter()
    spans = defaultdict(list)
    for length, many, first, each, offset in plan.runs:
        placed[length] += many
        for k in range(many):
            used[first + k // each] += length
            spans[first + k // each].append((offset + k % each * length, length))
    assert placed == Counter(counts) and len(used) == plan.sequences and max(used.values()) <= 50
    assert all(a + n == b for s in spans.values() for (a, n), (b, _) in zip(sorted(s), sorted(s)[1:]))
    total = sum(n * c for n, c in counts.items())
    # Never worse than first-fit decreasing's guarantee over the volume or large-piece bound.
    least = max(-(-total // 50), sum(c for n, c in counts.items() if n > 25))
    assert plan.sequences <= 11 * least / 9 + 1


def test_quality_statistics(odd_docs, make_docs):
    texts = ["w " * 25, "a b c d e f g h " * 3 + " ".join(invented(2, 60)), " ".join(invented(3, 50)) + "\nx\nx\n \n", "| & #"]
    for docs in (odd_docs, make_docs(texts)):
        out = {r.doc_id: r for r in quality_rules.judge(docs).collect()}
        for d in docs.where("doc_id is not null").collect():
            t = d.text or ""
            w = WORD.findall(t)
            windows = [tuple(w[k:k + 8]) for k in range(len(w) - 7)]
            seen, covered = Counter(windows), set()
            for k, x in enumerate(windows):
                if seen[x] > 1:
                    covered.update(range(k, k + 8))
            lines = [x for x in t.split("\n") if WORD.search(x)]
            r = out[d.doc_id]
            assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
                len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t)), len(lines) - len(set(lines)), len(covered))
            assert r.base_failed == (len(w) < 20 or 100 * len(covered) > 30 * len(w)) and not (r.base_failed and r.kept)
    assert quality_rules.judge(odd_docs.limit(0)).count() == 0
    assert [r.doc_id for r in quality_rules.keep_good(make_docs(texts)).collect()] == [1, 2]


def test_quality_verdicts_by_definition(make_docs, odd_docs):
    plain = " ".join(invented(4, 60))
    texts = [plain, "a " * 5 + plain, " ".join("x" * 16 + w for w in invented(5, 40)), plain + " #" * 5, plain + " #" * 8,
             "\n".join([*invented(6, 20), *["same"] * 22]), "\n".join([*invented(6, 30), *["same"] * 20]),
             " ".join(str(k * 7919) for k in range(50)), plain + "\ufffd", " ".join(invented(7, 150)) + "\ufffd",
             (plain + " ") * 2, "too short", "", None, plain]

    def good(text):
        words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        n, chars = len(words), sum(map(len, words))
        windows = Counter(tuple(words[k:k + 8]) for k in range(n - 7))
        again = {j for k in range(n - 7) if windows[tuple(words[k:k + 8])] > 1 for j in range(k, k + 8)}
        return not (n < 20 or 100 * len(again) > 30 * n or chars < 2 * n or chars > 15 * n
                    or 10 * len(re.findall(r"[#*$%&|<>]", text)) > n or 2 * (len(lines) - len(set(lines))) > len(lines)
                    or 2 * sum(c.isalpha() for c in text) < chars or 100 * text.count("\ufffd") > n)

    docs = make_docs(texts)
    expected = [r.doc_id for r in docs.orderBy("doc_id").collect() if good(r.text)]
    assert 3 < len(expected) < len(texts) - 6
    assert sorted(r.doc_id for r in quality_rules.judge(docs).where("kept").collect()) == expected
    assert sorted(r.doc_id for r in quality_rules.keep_good(docs).collect()) == expected
    assert quality_rules.keep_good(odd_docs).columns == odd_docs.columns
    assert quality_rules.keep_good(odd_docs.limit(0)).count() == 0


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(300, 16))
    near = base[:60] + rng.normal(scale=0.15, size=(60, 16))
    hot = base[0] + rng.normal(scale=0.05, size=(80, 16))
    x = np.vstack([base, near, hot, base[:5], 3 * base[5:8]])
    rows = [(k, v.astype(np.float32).tolist(), 1) for k, v in enumerate(x)]
    odd = [None, [], [0.0] * 16, [None] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [1.0, 2.0]]
    rows += [(1000 + k, v, None) for k, v in enumerate(odd)]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int")
    got = {r.vec_id: r for r in vector_dedup.similar_vectors(df).collect()}
    y = x.astype(np.float32).astype(float)
    y /= np.linalg.norm(y, axis=1, keepdims=True)
    linked = y @ y.T >= 0.9
    np.fill_diagonal(linked, False)
    true = linked.sum(1)
    found = np.array([got[k].n_links for k in range(len(x))])
    assert (found <= true).all() and found.sum() >= 0.9 * true.sum()
    assert all((got[1000 + k].n_links, got[1000 + k].component_id) == (0, 1000 + k) for k in range(len(odd)))
    assert all(r.kept == (r.vec_id == r.component_id) for r in got.values())
    assert vector_dedup.similar_vectors(df.limit(0)).count() == 0


def test_line_dedup_keeps_one_line_per_component(make_docs, odd_docs):
    long = " ".join(invented(6, 40))
    other = " ".join(invented(7, 40))
    texts = [f"{long}\nshort", f"{other}\n\n{long}x", "short", f"short\n{other.replace(other[:3], 'zzz', 1)}\nnew"]
    out = {r.doc_id: r for r in line_dedup.drop_repeated_lines(make_docs(texts), dropped="n").collect()}
    assert [out[k].text for k in range(4)] == [f"{long}\nshort", f"{other}\n", "", "new"]
    assert [out[k].n for k in range(4)] == [0, 1, 1, 2] and out[0].path is None and out[0].kept == "x"
    odd = line_dedup.drop_repeated_lines(odd_docs).collect()
    assert len(odd) == odd_docs.count() and {r.text for r in odd if r.doc_id is None} == {None, "no id here"}
    assert line_dedup.drop_repeated_lines(odd_docs.limit(0)).count() == 0


def test_jaccard_join_equals_brute_force(make_docs, odd_docs):
    rng = np.random.default_rng(14)
    texts = []
    for s in range(12):
        base = invented(100 + s, 120)
        for _ in range(30 if s else 300):  # one group larger than a block
            text = base.copy()
            for k in rng.integers(0, 120, rng.integers(0, 4)):
                text[k] = "changed"
            texts.append(" ".join(text))
    sets = [frozenset(tuple(w[k:k + 5]) for k in range(len(w) - 4)) for w in map(str.split, texts)]
    links = [sum(len(a & b) >= 0.8 * len(a | b) for b in sets) - 1 for a in sets]
    got = {r.doc_id: r for r in jaccard_join.similar_documents(make_docs(texts)).collect()}
    found = [got[k].n_links for k in range(len(texts))]
    assert all(f <= n for f, n in zip(found, links)) and sum(found) >= 0.99 * sum(links)
    odd = {r.doc_id: r for r in jaccard_join.similar_documents(odd_docs).collect()}
    assert (odd[0].n_links, odd[1].n_links, odd[3].n_links, odd[4].class_id) == (0, 0, 1, 3)
    assert jaccard_join.similar_documents(odd_docs.limit(0)).count() == 0


def test_copies_without_an_id_leave_classes_as_they_are(spark, make_docs):
    texts = [" ".join(invented(40 + k // 2, 120)[k % 2:]) for k in range(24)]  # neighbours are near copies
    docs = make_docs(texts)
    unnamed = docs.withColumn("doc_id", F.lit(None).cast("bigint"))
    got = {r.doc_id: r for r in jaccard_join.similar_documents(docs.union(unnamed)).collect() if r.doc_id is not None}
    assert [(got[k].class_id, got[k].copy_of, got[k].n_links, got[k].kept) for k in range(24)] == [
        (k - k % 2, k, 3, k % 2 == 0) for k in range(24)]

    x = np.repeat(np.eye(12, 16), 3, axis=0)
    x[1::3, 15], x[2::3, 14] = 0.1, 0.1  # three near vectors each, the last of which never has an id
    rows = [(k if k % 3 < 2 else None, v.tolist()) for k, v in enumerate(x)] + [(None, v.tolist()) for v in x[::3]]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    got = {r.vec_id: r for r in vector_dedup.similar_vectors(vectors).collect() if r.vec_id is not None}
    assert all((r.component_id, r.n_links, r.kept) == (k - k % 3, 2, k % 3 == 0) for k, r in got.items()) and len(got) == 24


def test_rule_ensemble_on_held_out_labels(spark, data_dir, odd_docs):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    out = rule_ensemble.score_documents(docs, labels)
    rows = out.join(labels, "doc_id").where("held_out and quality is not null").select("score", "predicted", "quality").toPandas()
    rank, good = rows.score.rank(), rows.quality == 1
    auc = (rank[good].sum() - good.sum() * (good.sum() + 1) / 2) / (good.sum() * (~good).sum())
    assert auc > 0.97 and ((rows.predicted == 1) == good).mean() > 0.95
    alone = rule_ensemble.score_documents(odd_docs, labels.limit(0)).collect()
    assert len(alone) == odd_docs.count() and all(0 <= r.score <= 1 for r in alone)


def test_length_histogram(make_docs, odd_docs, word_file):
    tokenizer = Tokenizer.from_file(word_file)
    rows = sorted(length_histogram.length_histogram(odd_docs, word_file).collect())
    lengths = [len(tokenizer.encode(d.text or "", add_special_tokens=False).ids) for d in odd_docs.collect()]
    assert {r.length: r.documents for r in rows} == Counter(lengths)
    for r in rows:
        assert r.tokens_truncated == sum(min(n, r.length) for n in lengths) and r.tokens_total == sum(lengths)
        assert r.documents_longer == sum(n > r.length for n in lengths)
        assert r.quantile == pytest.approx(sum(n <= r.length for n in lengths) / len(lengths))
    assert length_histogram.length_histogram(odd_docs.limit(0), word_file).count() == 0


def test_piece_codec_equals_the_library(odd_docs, piece_file):
    library = sentencepiece.SentencePieceProcessor(model_file=piece_file)
    for r in piece_codec.encode_decode(odd_docs, piece_file).join(odd_docs.select("doc_id", "text"), "doc_id").collect():
        ids = library.encode(r.text or "", add_bos=True, add_eos=True)
        assert np.frombuffer(r.ids, "<u4").tolist() == ids and r.decoded == library.decode(ids)
    rng = np.random.default_rng(15)
    parts = ["the", " ", "  ", "\n", "tion", "1", ".", "é", "中", "😀", "▁", "http://", "'s", "THE", "<s>", "\x00"]
    texts = ["".join(rng.choice(parts, rng.integers(1, 40))) for _ in range(3000)]
    got = piece_codec.codec(piece_file).encode(texts)
    assert [np.frombuffer(g, "<u4").tolist() for g in got] == library.encode(texts, add_bos=True, add_eos=True)


def test_pipeline_keeps_clean_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    clean = spark.read.parquet(f"{folder}/labels.parquet").where("quality = 1").select("doc_id")
    first = corpus_pipeline.quality(spark, docs, folder)
    assert first.columns == docs.columns
    assert clean.join(first, "doc_id").count() > 0.9 * clean.count()
    packed = corpus_pipeline.run(spark, folder)
    assert 0 < packed.select("doc_id").distinct().count() <= first.count()
    assert packed.groupBy("sequence_id").sum("length").agg({"sum(length)": "max"}).first()[0] <= 4096
