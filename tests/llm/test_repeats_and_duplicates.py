"""Repeated strings, near-duplicate documents and embeddings against brute force."""

import hashlib
import random
import re
from collections import Counter

import numpy as np

from crease.llm.embedding_groups import group_embeddings
from crease.llm.near_duplicates import keep_representatives, near_duplicates
from crease.llm.repeated_text import COVER, PERIOD, _sort_buckets, remove_repeated, repeated_windows


def _texts():
    """Random words in which passages, whole texts and near copies recur (made up for the test)."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdeé", k=rng.randint(1, 7)))
    passage = " ".join(word() for _ in range(70))
    texts = [" ".join(word() for _ in range(rng.randint(30, 150))) for _ in range(40)]
    texts += [t[:200] + passage + t[200:] for t in texts[:12]]
    for t in texts[12:24]:
        words = t.split()
        words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    return texts + texts[:5] + ["ab" * 400, "x" * 199, "x" * 200]


def _without_repeats(texts):
    data = [(t or "").encode() for t in texts]
    seen = Counter(b[i : i + 200] for b in data for i in range(len(b) - 199))
    for b in data:
        gone = bytearray(len(b))
        for i in range(len(b) - 199):
            if seen[b[i : i + 200]] > 1:
                gone[i : i + 200] = b"\1" * 200
        yield len(b), sum(gone), (b"\0" + bytes(gone)).count(b"\0\1"), hashlib.sha256(bytes(x for x, g in zip(b, gone) if not g)).hexdigest()


def test_cover_has_every_difference():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


def test_repeated_windows_of_periodic_text():
    texts = [b"ab" * 150, b"b" * 230, b"", b"z" + b"ab" * 100]
    seen = Counter(t[i : i + 200] for t in texts for i in range(len(t) - 199))
    expected = [len(t) - i >= 200 and seen[t[i : i + 200]] > 1 for t in texts for i in range(len(t))]
    assert repeated_windows(texts).tolist() == expected


def test_repeated_text_equals_brute_force(table, odd_rows):
    rows = [(100 + i, t) for i, t in enumerate(_texts())] + odd_rows
    expected = {i: x for (i, _), x in zip(rows, _without_repeats([t for _, t in rows]), strict=True)}
    found = remove_repeated(table(rows)).collect()
    assert {r["row"]["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"]) for r in found} == expected


def test_passage_in_many_surroundings_is_not_suffix_sorted(table, monkeypatch):
    """One passage in many texts, some of which also share its surroundings (made up for the test)."""
    monkeypatch.setattr("crease.llm.repeated_text.LARGE_BUCKET", 8)

    def few_texts(part):
        assert part.groupby("bucket").size().max() <= 8
        return _sort_buckets(part)

    monkeypatch.setattr("crease.llm.repeated_text._sort_buckets", few_texts)
    rng = random.Random(7)
    letters = lambda n: "".join(rng.choices("abcdefgh ", k=n))
    passage, before = letters(230), [letters(9) for _ in range(5)]
    rows = [(i, letters(150) + before[i % 5] * (i % 3 > 0) + passage[: 200 + i % 31] + letters(150)) for i in range(60)]
    expected = {i: x for (i, _), x in zip(rows, _without_repeats([t for _, t in rows]), strict=True)}
    found = remove_repeated(table(rows)).collect()
    assert {r["row"]["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"]) for r in found} == expected


def _shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)} or ({tuple(words)} if words else set())


def test_near_duplicates_equal_brute_force(table, odd_rows):
    rows = [(100 + i, t) for i, t in enumerate(_texts())] + odd_rows
    sets = {i: _shingles(t, 2) for i, t in rows}
    group = {i: i for i in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[i]] == group[i] for i in group):
            break
    found = near_duplicates(table(rows), width=2).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {i: (len(sets[i]), g, g == i) for i, g in group.items()}


def test_light_edits_of_one_text_are_grouped_as_by_brute_force(table, monkeypatch):
    """Edits are like the original, but mostly not like each other (made up for the test)."""
    monkeypatch.setattr("crease.llm.near_duplicates.BLOCK", 64)  # several blocks a list
    rng = random.Random(11)
    original = [f"w{rng.randrange(10**6)}" for _ in range(400)]
    rows = [(1000, " ".join(original))]
    for i in range(300):
        words = list(original)
        for at in rng.sample(range(400), rng.randint(18, 26)):
            words[at] = f"e{rng.randrange(10**6)}"
        rows.append((i, " ".join(words)))
    sets = {i: _shingles(t, 2) for i, t in rows}
    group = {i: i for i in sets}
    alike = [(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    while any(group[a] != group[b] for a, b in alike):
        for a, b in alike:
            group[a] = group[b] = min(group[a], group[b])
    assert 100 < Counter(group.values()).most_common(1)[0][1] < len(rows)
    assert {r.doc_id: r.component_id for r in near_duplicates(table(rows), width=2).collect()} == group


def test_representatives_keep_columns(table):
    docs = table([(1, "a b c d e f"), (2, "a b c d e f"), (3, None), (4, None)])
    kept = keep_representatives(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 4]


def test_repeated_and_missing_ids_are_rows_of_their_own(table):
    same, other = "a b c d e f g", "h i j k l m n"
    docs = table([(1, same), (1, same), (1, other), (2, other), (None, same), (None, "o p q r s t"), (None, None), (None, None)])
    kept = sorted(((r.doc_id, r.text) for r in keep_representatives(docs).collect()), key=str)
    assert kept == sorted([(1, same), (1, other), (None, "o p q r s t"), (None, None), (None, None)], key=str)


def test_empty_tables(table):
    assert near_duplicates(table([])).count() == 0
    assert remove_repeated(table([])).count() == 0


def test_embedding_groups_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(40, 8))
    x = np.concatenate([x, x[:20] + rng.normal(size=(20, 8)) * 0.1, x[:3] * 5])
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(x)]
    rows += [(100, None, 0), (101, [0.0] * 8, 0), (102, [float("nan")] * 8, 0), (103, [None] * 8, 0), (104, x[0].tolist(), None), (105, [], 1)]
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.98) & (np.arange(len(x))[:, None] % 2 == np.arange(len(x)) % 2)
    found = {r.vec_id: r for r in group_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), cell_size=8).collect()}
    assert [found[i].n_links for i in range(len(x))] == (linked.sum(axis=1) - 1).tolist()
    assert all(found[i].n_links == 0 and found[i].kept for i in range(100, 106))
    reach = np.linalg.matrix_power(linked.astype(float), 8) > 0
    assert [found[i].component_id for i in range(len(x))] == reach.argmax(axis=1).tolist()


def test_embeddings_that_differ_along_few_dimensions_link_across_cells(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(300, 256)) / np.arange(1, 257) ** 2
    x = np.concatenate([x, x + rng.normal(size=x.shape) * 0.1 / np.arange(1, 257) ** 2])
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    rows = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(x)], "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: r.n_links for r in group_embeddings(rows, cell_size=30).collect()}
    assert [found[i] for i in range(len(x))] == ((unit @ unit.T >= 0.98).sum(axis=1) - 1).tolist()
