"""Benchmark passages in documents, against a plain search. All texts are made up for the tests."""

import re
from collections import Counter

import numpy as np

from tests.llm.test_operators import odd_documents, prose
from wardbook.llm import contamination
from wardbook.llm.fm_index import FMIndex, suffix_order

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def expected(documents, items, length):
    phrases = {}
    for i, t in items:
        w = re.findall(WORD, lower(t))
        for k in range(max(1, len(w) - length + 1)) if w else ():
            phrases.setdefault(tuple(w[k:k + length]), set()).update([] if i is None else [str(i)])
    out = Counter()
    for i, t in documents:
        w = re.findall(WORD, lower(t))
        hit, found = set(), set()
        for n in {len(p) for p in phrases}:
            for k in range(len(w) - n + 1):
                if (p := tuple(w[k:k + n])) in phrases:
                    hit |= set(range(k, k + n))
                    found |= phrases[p]
        out[i, len(w), len(hit), tuple(sorted(found))] += 1
    return out


def test_index_finds_every_occurrence():
    r = np.random.default_rng(2)
    for n, symbols in ((1, 2), (50, 3), (3000, 5), (3000, 400)):
        text = np.append(r.integers(1, symbols, n), 0)
        text[n // 2:n // 2 + n // 4] = text[:n // 4]
        assert suffix_order(text).tolist() == sorted(range(n + 1), key=lambda i: text[i:].tolist())
        index, phrases = FMIndex(text, symbols), r.integers(1, symbols, (200, 3))
        phrases[::2] = [text[i:i + 3] if i + 3 <= n else [1, 1, 1] for i in r.integers(0, n, 100)]
        places = {}
        for i in range(n - 2):
            places.setdefault(tuple(text[i:i + 3]), []).append(i)
        found = {w: sorted(index.locate(np.arange(a, b)).tolist()) for w, a, b in zip(*index.find(phrases))}
        assert found == {i: places[tuple(p)] for i, p in enumerate(phrases) if tuple(p) in places}


def leaky_documents(spark):
    items = [(1, prose(5, 25)), (2, "Short, ITEM here"), (3, prose(6, 10)), (None, prose(7, 12)), (4, None), (5, ""), (6, " -- "), (7, prose(5, 25)), (8, "été 2024")]
    long = prose(8, 4000)
    texts = [(50, f"{prose(9, 30)} {items[0][1].upper()}! {prose(10, 5)}"), (51, f"a short item HERE. {items[2][1]}\n{items[3][1]}"), (52, long + " " + prose(5, 25)[20:]),
             (53, "Lété été-2024"), (54, "short item"), (54, "here short item"), (55, prose(5, 12)), (56, " ".join([prose(5, 25)] * 3))]
    documents = odd_documents(spark).select("doc_id", "text").unionByName(spark.createDataFrame(texts, "doc_id long, text string"))
    return documents, spark.createDataFrame(items, "item_id long, text string")


def test_every_benchmark_passage_is_found(spark, monkeypatch):
    documents, items = leaky_documents(spark)
    want = expected([(r.doc_id, r.text) for r in documents.collect()], [(r.item_id, r.text) for r in items.collect()], 10)
    assert sum(n for (_, _, hit, _), n in want.items() if hit) >= 6
    for block in (200_000, 7):  # many blocks of phrases give what one gives
        monkeypatch.setattr(contamination, "BLOCK_PHRASES", block)
        out = contamination.find_contamination(documents.selectExpr("*", "'x' AS items", "1 AS n_hit"), items).collect()
        assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in out) == want
    assert contamination.find_contamination(documents.limit(0), items).count() == 0
    assert contamination.find_contamination(documents, items.limit(0)).where("n_hit > 0").count() == 0


def test_removed_spans_hold_the_hit_words(spark):
    documents, items = leaky_documents(spark)
    out = contamination.find_contamination(documents, items)
    for r in out.select("*", contamination.without_spans("text", "spans").alias("left")).collect():
        if r.text is None:
            assert r.left is None
            continue
        raw = r.text.encode()
        cut = b" ".join(raw[s.start:s.stop] for s in r.spans).decode()
        assert len(re.findall(WORD, lower(cut))) == r.n_hit and len(r.left.encode()) == len(raw) - sum(s.stop - s.start for s in r.spans)


def test_hash_of_words_in_a_text_longer_than_one_slice(monkeypatch):
    from wardbook.llm import spans
    data = np.frombuffer(prose(3, 500).encode(), np.uint8)
    start, end, _ = spans.words(data, np.array([0, len(data)]))
    whole = spans.span_hash(spans.sums(data), start, end)
    monkeypatch.setattr(spans, "SLICE_BYTES", 50)
    assert (spans.hashes(data, start, end) == whole).all()
