"""Ranked search against scores computed term by term (all texts are made up for the test)."""

import math
import random
import re
from collections import Counter

import pytest

from crease.llm import lexical_search
from crease.llm.lexical_search import search


def _terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _expected(docs, items, k):
    counts = [(i, Counter(_terms(t))) for i, t in docs]
    documents = sum(1 for _, c in counts if c)
    everything = sum(sum(c.values()) for _, c in counts)
    holders = Counter(t for _, c in counts for t in c)
    asked = {}
    for i, text in items:
        asked.setdefault(i, set()).update(_terms(text))
    out = []
    for i, terms in asked.items():
        scored = []
        for doc, c in counts:
            m = 50 + 50 * sum(c.values()) * documents // everything if everything else 0
            score = sum(
                math.floor(1000 * math.log((2 * documents + 2) / (2 * holders[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                for t in terms if t in c
            )
            if score > 0:
                scored.append((-score, doc is None, doc))
        out += [(i, rank, doc, -score) for rank, (score, _, doc) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("block", [500_000, 20])
def test_search_equals_brute_force(spark, table, odd_rows, monkeypatch, block):
    monkeypatch.setattr(lexical_search.item_blocks, "__defaults__", (block,))
    monkeypatch.setattr(lexical_search, "CELLS", 50)
    rng = random.Random(3)
    words = ["ab", "abab", "bab", "Ab", "é", "É1", "x" * 300, "a", "日本", "1", "Zz"] + [f"w{i}" for i in range(30)]
    text = lambda n: "".join(rng.choice(words) + rng.choice([" ", "-", "\n", "\x1c", "_", "."]) for _ in range(n))
    docs = [(i, text(rng.randint(1, 60))) for i in range(20, 90)] + odd_rows
    docs += [(None, docs[0][1]), (5, docs[1][1]), (20, docs[0][1]), (21, docs[0][1])]
    items = [(i, text(8)) for i in range(12)] + [(3, text(5)), (None, "one ab"), (20, None), (21, ""), (22, "nowhere"), (23, " two ")]
    asked = spark.createDataFrame([(i, t, 0) for i, t in items], "item_id int, text string, doc_id int")
    found = search(table(docs), asked, k=7).collect()
    assert sorted([tuple(r) for r in found], key=str) == _expected(docs, items, 7)


def test_empty_tables(table, spark):
    asked = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert search(table([]), asked).count() == 0
    assert search(table([(1, "a b")]), asked.limit(0)).count() == 0
    assert search(table([(1, None)]), asked).count() == 0
