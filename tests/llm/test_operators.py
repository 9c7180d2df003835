"""Corpus operators against plain Python on small rows. All texts are made up for the tests."""

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from wardbook.llm import (exact_dedup, line_dedup, mixing, packing, repeated_passages, similar_documents, token_counts,
                          toxicity, url_rules, vector_search)
from wardbook.llm.suffix_array import common_prefixes, suffix_array

WORDS = "river stone cloud amber signal quiet harbor lantern meadow copper winter thread".split()
SCHEMA = "doc_id long, text string, source string, size_ string, taken string, sequence_id string"


def prose(seed, n):
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + str(r.randrange(50)) for _ in range(n))


def odd_documents(spark):
    """Nulls, empty texts, repeated rows and ids, a long text, and columns whose names clash with results."""
    long = prose(1, 3000)
    texts = [(1, long), (2, long.replace("river", "River", 3)), (3, None), (4, ""), (5, " \t\n"), (6, "one two"), (6, "one two"),
             (6, "other text here"), (None, "ONE  two"), (None, None), (7, prose(2, 300)), (8, prose(2, 300) + " extra"),
             (9, "shared line of text\nown line nine <|endoftext|> \u00a0 x"), (10, " Shared LINE of text \r\nown\n\n"), (11, prose(3, 120) * 2)]
    return spark.createDataFrame([(i, t, None if i == 3 else f"s{(i or 0) % 3}", "x", "y", "z") for i, t in texts], SCHEMA)


def rows(df):
    return [(r.doc_id, r.text) for r in df.collect()]


def test_exact_dedup(spark):
    docs = odd_documents(spark)
    normal = [(i, re.sub(r"[\x20\x09-\x0D]+", " ", t or "")) for i, t in rows(docs)]
    groups = {}
    for i, t in normal:
        groups.setdefault(t, []).append(i)
    expected = Counter((i, min((x for x in groups[t] if x is not None), default=None), len(groups[t])) for i, t in normal)
    out = exact_dedup.dedupe_exact(docs).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size) for r in out) == expected
    assert sum(r.kept for r in out) == len(groups)
    assert exact_dedup.dedupe_exact(docs.limit(0)).count() == 0


def test_digests_leave_the_index_again(spark):
    docs = spark.createDataFrame([(i, f"text {i % 40}") for i in range(100)], "doc_id long, text string")
    digests = docs.select("doc_id", exact_dedup.normal_digest(F.col("text")).alias("digest"))
    index = exact_dedup.insert(exact_dedup.insert(exact_dedup.empty_index(spark), digests.where("doc_id < 50"), 2), digests.where("doc_id >= 50"), 2)
    index = exact_dedup.delete(index, digests.where("doc_id < 60"), digests.where("doc_id >= 60"), 2)
    assert sorted((r.keep_id, r.group_size) for r in exact_dedup.entries(index).collect()) == [(i, 1) for i in range(60, 100)]


def test_cuckoo_table_grows_and_forgets():
    keys = np.random.default_rng(0).integers(0, 2**63, (5000, 4)).astype(np.uint64)
    table = exact_dedup.CuckooTable(keys[:10])
    table.insert(keys[10:4000])
    assert (table.find(keys[:4000]) == np.arange(4000)).all() and (table.find(keys[4000:]) == -1).all()
    table.delete(np.arange(0, 4000, 2))
    assert (table.find(keys[:4000:2]) == -1).all() and (table.find(keys[1:4000:2]) == np.arange(2000)).all()


def test_line_dedup(spark):
    docs = odd_documents(spark)
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))
    last, seen = 2**63, {}
    for i, t in rows(docs):
        for line in (t or "").split("\n"):
            seen.setdefault(key(line), set()).add(last if i is None else i)
    expected = Counter()
    for i, t in rows(docs):
        lines = (t or "").split("\n")
        left = [x for x in lines if len(key(x)) < 10 or min(seen[key(x)]) == (last if i is None else i)]
        expected[i, "\n".join(left), len(lines), len(lines) - len(left)] += 1
    out = line_dedup.drop_repeated_lines(docs, batches=3)
    assert Counter((r.doc_id, r.text or "", r.n_lines, r.n_dropped) for r in out.collect()) == expected
    assert line_dedup.drop_repeated_lines(docs.limit(0)).count() == 0


def test_token_counts(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = odd_documents(spark).select("text").unionByName(spark.createDataFrame(
        [("Naïve café's 12345 ½ İstanbul ΣΑΣ\u2028x 'tis don't!!",), ("e\u0301 \x1c\x1d a\u3000b",)], "text string"))
    out = docs.select("text", token_counts.token_count(F.col("text"), path).alias("n")).collect()
    tokenizer = Tokenizer.from_file(path)
    assert [r.n for r in out] == [len(tokenizer.encode(r.text or "", add_special_tokens=False).ids) for r in out]


def test_packing_keeps_every_token(spark):
    path, docs = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), odd_documents(spark)
    out = packing.pack(packing.tokenised_pieces(docs, path, 64, 2), 64).toPandas().sort_values(["sequence_id", "offset"])
    tokenizer, expected = Tokenizer.from_file(path), Counter()
    for i, t in rows(docs):
        ids = np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [2], "<u4")
        cuts = [0, *range((len(ids) - 1) % 64 + 1, len(ids) + 1, 64)]
        for p, (a, b) in enumerate(zip(cuts, cuts[1:])):
            expected[i or 0, p, a, b - a, zlib.crc32(ids[a:b].tobytes())] += 1
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    assert Counter(out[columns].fillna(0).astype("int64").itertuples(index=False, name=None)) == expected
    assert (out.groupby("sequence_id").length.cumsum() - out.length == out.offset).all()
    assert out.groupby("sequence_id").length.sum().max() <= 64
    assert packing.pack(packing.tokenised_pieces(docs.limit(0), path, 64, 2), 64).count() == 0


def test_tokens_of_a_text_with_a_million_spaces(spark):
    path, text = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), "one" + " " * 1_100_000 + "two <|endoftext|>"
    out = spark.createDataFrame([(text,)], "text string").select(packing.token_ids(F.col("text"), path, 2).alias("ids")).first()
    assert np.frombuffer(out.ids, "<u4").tolist() == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids + [2]


def test_plan_holds_the_histogram_in_few_sequences():
    counts = np.random.default_rng(3).integers(0, 60, 257)
    counts[0] = 0
    plan, held = packing.plan_sequences(counts), np.zeros(257, int)
    for lengths, times in plan:
        assert sum(lengths) <= 256
        np.add.at(held, list(lengths), times)
    assert (held == counts).all()
    # No packing can do with fewer sequences than the volume asks for, or than there are pieces over half a sequence.
    least = max((counts * np.arange(257)).sum() / 256, counts[129:].sum())
    assert sum(t for _, t in plan) <= 1.01 * least + 1


def test_mix_reaches_targets_with_overlapping_sources(spark):
    docs = spark.createDataFrame([(i, 10, ["a"] if i < 300 else ["a", "b"] if i < 400 else [None]) for i in range(420)] + [(None, None, ["a"])],
                                 "doc_id long, size long, sources array<string>").withColumn("taken", F.lit("old"))
    out = mixing.mix(docs).toPandas()
    targets = mixing.share_targets({"a": 4000, "b": 1000, None: 200})
    assert targets[None] == 600 and abs(sum(targets.values()) - 5200) < 1e-6
    assert (out.taken <= 3 * out["size"].fillna(0)).all() and abs(out.taken.sum() - 5200) <= 30
    assert sorted(mixing.mix(docs).toPandas().taken) == sorted(out.taken)
    assert mixing.mix(docs.limit(0)).count() == 0


def nearest_sum(sizes, target, most=3):
    """How near any choice of documents, each up to ``most`` times, comes to the target."""
    sums = {0}
    for n in sizes:
        sums = {s + k * n for s in sums for k in range(most + 1) if s + k * n <= target + max(sizes)}
    return min(abs(s - target) for s in sums)


def test_every_source_comes_as_near_its_target_as_its_documents_allow(spark):
    r = random.Random(12)
    sizes = {f"s{i}": [r.choice([3, 50, 400, 1984, 30_000 if i == 9 else 7]) + r.randrange(40) for _ in range(r.choice([1, 2, 5, 12]))] for i in range(12)}
    sizes["large"] = [r.randrange(2, 900) for _ in range(3000)] + [90_000]
    docs = [(s, n) for s, all_ in sizes.items() for n in all_]
    out = mixing.mix(spark.createDataFrame([(i, n, [s]) for i, (s, n) in enumerate(docs)], "doc_id long, size long, sources array<string>")).toPandas()
    weight, left, target = {s: 1 + i % 3 for i, s in enumerate(sorted(sizes))}, sum(n for _, n in docs), {}
    while True:  # shares by weight; what exceeds three times a source's size goes to the others
        open_ = [s for s in sizes if s not in target]
        share = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        full = [s for s in open_ if share[s] > 3 * sum(sizes[s])]
        if not full:
            target |= share
            break
        target |= {s: 3 * sum(sizes[s]) for s in full}
        left -= sum(target[s] for s in full)
    out["source"] = out.sources.str[0]
    for s, g in out.groupby("source"):
        assert abs(g.target.iloc[0] - target[s]) < 1e-6 * target[s] and (g.taken <= 3 * g["size"]).all() and (g.taken % g["size"] == 0).all()
        assert abs(g.taken.sum() - round(target[s])) <= (0 if s == "large" else nearest_sum(sizes[s], round(target[s])))


def test_flow_prefers_words_not_yet_taken():
    taken = mixing.route({("a",): 100, ("a", "b"): 100}, {"a": 120, "b": 80})
    assert taken == {("a",): 100, ("a", "b"): 100}


@pytest.mark.parametrize("filter_bytes", [url_rules.FILTER_BYTES, 3])
def test_urls(spark, filter_bytes):
    urls = [None, "", "no scheme", "http://Sub.Example.org/es/1?q#f", "https://example.org/en/12", "http://a.com/de/", "http://a.com/fr/x",
            "http://notexample.org/es/1", "http://x.net/de/", "http://org", "http://org/", "a://b.com?x=/de/", "http://a.com:80/de/"]
    rule = lambda h, p: max(((len(rh + rp), rh + rp, v) for v, rh, rp in url_rules.RULES if (h == rh or h.endswith("." + rh)) and p.startswith(rp)),
                            default=(0, None, "allow"))[1:]
    pages = spark.createDataFrame([(u, "old") for u in urls], "url string, rule string")
    out = url_rules.judge_urls(pages, url_rules.default_rules(spark), filter_bytes=filter_bytes).collect()
    assert [(r.rule, r.verdict) for r in out] == [rule(r.host, r.path) for r in out]
    found = {r.url: (r.host, r.path) for r in out}
    assert len(out) == len(urls) and found[urls[3]] == ("sub.example.org", "/es/1") and found["no scheme"] == ("", "")


def test_cascade_is_exact_over_its_universe(spark):
    keys = spark.range(3000).select("id", F.xxhash64("id").alias("a"), F.xxhash64(F.lit(1), "id").alias("b"))
    cascade = url_rules.build_cascade(keys.where("id % 7 = 0"), keys.where("id % 7 > 0"))
    k = keys.toPandas()
    assert (cascade.contains(k.a.to_numpy().view(np.uint64), k.b.to_numpy().view(np.uint64)) == (k.id % 7 == 0)).all()


def test_vector_search(spark):
    x = np.random.default_rng(5).normal(size=(400, 16))
    x[50:90] = x[50]
    odd = [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] * 16), (1003, [None] * 16), (None, [1.0] * 16)]
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + odd, "vec_id long, embedding array<double>")
    out = vector_search.search(vectors, vectors.where("vec_id % 20 = 0"), k=10).toPandas()
    hits = 0
    for q, g in out.sort_values("rank").groupby("query_id"):
        score = (x * x[q]).sum(axis=1)
        best = [i for i in np.lexsort((np.arange(400), -score)) if i != q][:10]
        hits += len(set(best) & set(g.vec_id))
        assert np.allclose(g.score, score[g.vec_id]) and len(g) == 10
    assert out.query_id.nunique() == 20 and hits >= 0.9 * 200
    assert vector_search.search(vectors.limit(0), vectors.limit(0)).count() == 0


def test_vector_search_fills_up_from_the_far_side(spark):
    r = np.random.default_rng(8)
    x = np.repeat([[1.0] * 16, [-1.0] * 16], 15, axis=0) + r.normal(scale=0.01, size=(30, 16))
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    out = vector_search.search(vectors, vectors.where("vec_id = 0")).collect()
    score = x @ x[0]
    assert [o.vec_id for o in sorted(out, key=lambda o: o.rank)] == [i for i in np.argsort(-score) if i][:20]


def test_suffix_array():
    r = np.random.default_rng(1)
    for n, k in ((1, 1), (40, 1), (300, 2), (2000, 200)):
        text = np.append(r.integers(1, k + 1, n), 0)
        raw = bytes(text.astype(np.uint8))
        order = suffix_array(text, k + 1)
        assert order.tolist() == sorted(range(n + 1), key=lambda i: raw[i:])
        for ends in (1, 2):
            stop = lambda i: next(j for j in range(i, n + 1) if raw[j] < ends)
            shared = {int(i): len(os.path.commonprefix([raw[i:stop(i)], raw[j:stop(j)]])) for j, i in zip(order, order[1:])}
            assert common_prefixes(text, order, ends).tolist() == [shared.get(i, 0) for i in range(n + 1)]


def without_repeats(docs, length):
    """(doc_id, bytes left) of each document, by counting every string of ``length`` bytes."""
    texts = [(i, (t or "").encode()) for i, t in rows(docs)]
    seen = Counter(b[p:p + length] for _, b in texts for p in range(len(b) - length + 1))
    expected = Counter()
    for i, b in texts:
        gone = np.zeros(len(b), bool)
        for p in range(len(b) - length + 1):
            if seen[b[p:p + length]] > 1:
                gone[p:p + length] = True
        expected[i, bytes(np.frombuffer(b, np.uint8)[~gone])] += 1
    return expected


def test_repeated_passages(spark):
    docs, length = odd_documents(spark), 80
    expected = without_repeats(docs, length)
    out = repeated_passages.remove_repeats(docs, length).collect()
    assert Counter((r.doc_id, bytes(r.kept)) for r in out) == expected
    assert repeated_passages.remove_repeats(docs.limit(0), length).count() == 0


def test_passage_in_many_documents_stays_out_of_one_shard(spark, monkeypatch):
    """Made-up texts around one notice: the spans across its edges all share a core but differ."""
    sort = repeated_passages.repeated_starts

    def bounded(texts, length):
        assert sum(map(len, texts)) < 60_000
        return sort(texts, length)

    monkeypatch.setattr(repeated_passages, "SHARD_BYTES", 15_000)
    monkeypatch.setattr(repeated_passages, "repeated_starts", bounded)
    notice, r = prose(50, 60), random.Random(6)
    # Some neighbours agree for a few more bytes, so that repeats end at different places.
    texts = [(i, f"{prose(100 + i, 20)} {r.choice(WORDS)}é {notice} {r.choice(WORDS)} {prose(900 + i, 20)}") for i in range(500)]
    docs = odd_documents(spark).select("doc_id", "text").unionByName(spark.createDataFrame(texts, "doc_id long, text string"))
    out = repeated_passages.remove_repeats(docs, 200).collect()
    assert Counter((r.doc_id, bytes(r.kept)) for r in out) == without_repeats(docs, 200)


@pytest.mark.parametrize("tile", [2000, 8])
def test_similar_documents(spark, tile, monkeypatch):
    """Chains of edits, so that links matter; small tiles exercise families that span many."""
    monkeypatch.setattr(similar_documents, "TILE", tile)
    monkeypatch.setattr(similar_documents, "SHARED", 3)
    texts = [(None, None), (900, ""), (901, "one two"), (902, "ONE two"), (903, "two one")]
    for g in range(4):
        words = prose(10 + g, 90).split()
        for i in range(12):
            words[(7 * i) % 90] = f"edit{i}"
            texts.append((g * 100 + i, " ".join(words)))
    sets = {}
    for i, t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    part = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    part[a] = part[b] = min(part[a], part[b]) if None not in (a, b) else part[a]
        if all(part[part[i]] == part[i] for i in sets) and _ == 3:
            break
    out = similar_documents.group_similar(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in out} == {i: (len(s), part[i]) for i, s in sets.items()}


def test_texts_around_one_template_are_not_all_compared(spark, monkeypatch):
    """Made-up letters that share half their text. Some are copies with a few words changed."""
    monkeypatch.setattr(similar_documents, "TILE", 25)
    monkeypatch.setattr(similar_documents, "SHARED", 3)
    compare, met = similar_documents._compare, []

    def counted(rows, percent):
        met.append(rows.count())
        return compare(rows, percent)

    monkeypatch.setattr(similar_documents, "_compare", counted)
    template, texts, sizes = prose(60, 100), [], []
    for letters in (100, 400):
        texts = [(i, f"{template} {prose(1000 + i, 100)}") for i in range(letters)]
        texts += [(5000 + i, texts[i][1].rsplit(" ", 2)[0] + " changed end") for i in range(0, letters, 10)]
        met.clear()
        out = {r.doc_id: r.component_id for r in similar_documents.group_similar(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
        assert out == {i: i - 5000 if i >= 5000 else i for i, _ in texts}
        sizes.append(sum(met))
    assert sizes[1] < 6 * sizes[0]  # four times the letters


def test_one_of_each_group_stays_whatever_the_ids(spark):
    a, b, c, d = (prose(70 + i, 100) for i in range(4))
    docs = spark.createDataFrame([(2, a + " end"), (1, a), (None, a + " more"), (None, b), (None, b + " more"), (5, c), (5, d), (6, None), (7, "")],
                                 "doc_id long, text string")
    left = rows(corpus_pipeline.drop_near_copies(spark, docs, ""))
    assert Counter((i, (t or "")[:40]) for i, t in left) == Counter([(1, a[:40]), (None, b[:40]), (5, c[:40]), (5, d[:40]), (6, ""), (7, "")])


def test_toxicity_on_held_out_documents(spark):
    r = random.Random(4)
    texts = [(i, prose(i, 60) + (" " + r.choice(["blorf", "blorfing", "zark!"]) * 1 if i % 5 == 0 else ""), int(i % 5 == 0), int(i % 7 == 0)) for i in range(400)]
    docs = spark.createDataFrame([(i, t + (" $$$ $$$" if u else "")) for i, t, _, u in texts] + [(None, None), (-1, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, u, t) for i, _, t, u in texts if i % 2] + [(i, u, t) for i, _, t, u in texts if i % 4 == 0] + [(None, 1, None)],
                                   "doc_id long, unfit int, toxic int")
    out = {r.doc_id: r.toxic for r in toxicity.judge_toxicity(docs, labels).collect()}
    held_out = [(t == 1, out[i]) for i, _, t, _ in texts if i % 4 == 2]
    assert np.mean([a == b for a, b in held_out]) > 0.95 and out[None] is False and out[-1] is False
    assert toxicity.judge_toxicity(docs, labels.limit(0)).where("toxic").count() == 0
