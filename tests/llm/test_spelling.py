"""Spelling variants against comparing all pairs of words. All words are made up for the tests."""

import random
import re
from collections import Counter

from tests.llm.test_operators import odd_documents
from wardbook.llm import spelling


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)):] == b[i + 1:]


def grouped(counts, ratio=5):
    near = {w: [v for v in counts if one_apart(w, v)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v)) for w in counts if near[w]}
    form = {w: b for w, b in best.items() if counts[b] >= ratio * counts[w]}
    out = set()
    for w, n in counts.items():
        root = w
        while root in form:
            root = form[root]
        out.add((w, form.get(w), root, n, len(near[w]), counts[form[w]] if w in form else None))
    return out


def test_groups_match_comparing_all_pairs(spark, monkeypatch):
    r, times = random.Random(7), {}
    for stem in ("lantern", "meadows", "ééàçöü", "aabbaabb", "rivers"):
        word = stem
        for n in (6000, 900, 120, 24, 7, 5):
            times[word] = n
            for _ in range(3):
                i, letter = r.randrange(len(word)), r.choice("abéz")
                times.setdefault(r.choice([word[:i] + word[i + 1:], word[:i] + letter + word[i:], word[:i] + letter + word[i + 1:]]), r.choice([5, 6, 30]))
            i = r.randrange(len(word))
            word = word[:i] + r.choice("lmn") + word[i:]
    rows = [(w, n) for w, n in times.items()] + [("abc", 50), ("seldom", 4), (None, 9)]
    met = spark.createDataFrame(rows, "word string, n int").selectExpr("explode(array_repeat(word, n)) AS word")
    want = grouped({w: n for w, n in times.items() if len(w) >= 6 and n >= 5})
    assert max(len({w for w in want if w[2] == root}) for root in {w[2] for w in want}) > 4
    for words in (20_000_000, 9):  # one set of filters or many
        monkeypatch.setattr(spelling, "SET_WORDS", words)
        out = spelling.group_variants(met).collect()
        assert len(out) == len(want) and {tuple(o) for o in out} == want
    assert spelling.group_variants(met.limit(0)).count() == 0


def test_words_of_whole_texts(spark, monkeypatch):
    monkeypatch.setattr(spelling, "PIECE", 40)
    documents = odd_documents(spark).unionByName(spark.createDataFrame([(70, "Ünder ÀB×c d'Été" + "x" * 90 + "1Y")], "doc_id long, text string"), allowMissingColumns=True)
    want = Counter((r.doc_id, re.sub("[A-Z]", lambda m: m[0].lower(), w)) for r in documents.collect() for w in re.findall("[A-Za-zÀ-ÿ]+", r.text or ""))
    assert Counter((r.doc_id, r.word) for r in spelling.words(documents.selectExpr("*", "1 AS word")).select("doc_id", "word").collect()) == want
