"""Copied passages against a search of all windows (all texts are made up for the test)."""

import hashlib
import random
import re

import pytest

from crease.llm import copied_passages as module
from crease.llm.copied_passages import remove_copied


def _expected(rows, window=50):
    last = 1 << 63
    texts = [(last if i is None else i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows]
    first = {}
    for i, words in texts:
        for at in range(len(words) - window + 1):
            key = tuple(words[at : at + window])
            first[key] = min(i, first.get(key, i))
    out = []
    for (i, words), (doc, _) in zip(texts, rows):
        gone = set()
        for at in range(len(words) - window + 1):
            if first[tuple(words[at : at + window])] < i:
                gone.update(range(at, at + window))
        kept = " ".join(w for at, w in enumerate(words) if at not in gone)
        out.append((doc, len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest(), kept))
    return sorted(out, key=str)


def _documents():
    rng = random.Random(21)
    word = lambda: "".join(rng.choices("abcAé\x00\x1c日", k=rng.choice([1, 2, 3, 5, 8, 9, 16, 17])))
    some = lambda n: [word() for _ in range(n)]
    passages = [some(n) for n in (49, 50, 51, 74, 75, 160)]
    docs = []
    for i in range(70):
        words = some(rng.randint(0, 90))
        for p in rng.sample(passages, rng.randint(0, 3)):
            at, cut = rng.randint(0, len(words)), rng.choice([0, 0, 1, 7])
            words[at:at] = p[cut:]
        docs.append((rng.choice([i, i, i, 5, None]), rng.choice([" ", "\n", " \t "]).join(words)))
    long = some(400)
    edits = [list(long) for _ in range(6)]
    for e in edits:
        for at in rng.sample(range(400), 3):
            e[at] = word()
    return docs + [(100 - i, " ".join(e)) for i, e in enumerate(edits)] + [(200, " ".join(long)), (201, "a b " * 200), (202, "b a " * 100)]


@pytest.mark.parametrize("bits", [1 << 20, 8])
def test_passages_equal_brute_force(table, odd_rows, monkeypatch, bits):
    """The second table of bits is full, which may cost time but no result."""
    monkeypatch.setattr(module, "TABLE_BITS", bits)
    rows = _documents() + odd_rows
    assert sorted([tuple(r) for r in remove_copied(table(rows)).collect()], key=str) == _expected(rows)


def test_digests_do_not_depend_on_carrying_texts(table, monkeypatch):
    monkeypatch.setattr(module, "TABLE_BITS", 1 << 20)
    rows = _documents()
    found = remove_copied(table(rows), with_text=False).collect()
    assert sorted([tuple(r)[:4] for r in found], key=str) == sorted([r[:4] for r in _expected(rows)], key=str)


def test_empty_table(table):
    assert remove_copied(table([])).count() == 0
