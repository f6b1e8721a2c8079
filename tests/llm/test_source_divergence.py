"""Shares and gaps of term use against plain counting (all texts are made up for the test)."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from crease.llm import source_divergence as module
from crease.llm.source_divergence import SCALE, by_source, source_divergence


def _expected(rows, least, top):
    groups, whole, holders = {}, {}, {}
    for text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        lang, source = lang or "", source or ""
        groups.setdefault(lang, {}).setdefault(source, Counter()).update(terms)
        whole.setdefault(lang, Counter()).update(terms)
        holders.setdefault(lang, Counter()).update(set(terms))
    out = set()
    for lang, sources in groups.items():
        kept = [t for t, n in holders[lang].items() if n >= least]

        def shares(counts, kept=kept):
            total = sum(counts[t] for t in kept) + len(kept)
            return {t: 1 + SCALE * (counts[t] + 1) // total for t in kept}

        all_shares, own = shares(whole[lang]), {s: shares(c) for s, c in sources.items()}
        gap = lambda p, q: (p - q) ** 2 // q
        for s, p in own.items():
            pairs = sorted((-sum(gap(p[t], q[t]) for t in kept), other.encode()) for other, q in own.items() if other != s)
            terms = sorted((-gap(p[t], all_shares[t]), t.encode()) for t in kept if sources[s][t] and p[t] > all_shares[t])[:top]
            for part, found in (("pair", pairs), ("term", terms)):
                out |= {(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)}
    return out


def _documents():
    rng = random.Random(8)
    common = ["The", "ab", "abc", "abcd", "abcde", "abcdefgh", "abcdefghi", "é" * 9, "日本語", "x" * 40, "x" * 39 + "y", "x" * 33]
    rare = lambda: "".join(rng.choices("abcdx", k=rng.randint(1, 20)))
    text = lambda n: "".join((rng.choice(common) if rng.random() < 0.6 else rare()) + rng.choice(" 1\n_-") for _ in range(n))
    rows = [(text(rng.randint(0, 40)), rng.choice(["en", "de", None]), rng.choice(["a", "b", "é", None, ""])) for _ in range(80)]
    return rows + rows[:5] + [(None, "en", "silent"), ("", "fr", "a"), ("once", "fr", "b"), ("a " * 30_000, "en", "a"), ("y" * 50_000, "de", "b")]


def test_divergence_equals_plain_counting(spark):
    rows = _documents()
    docs = spark.createDataFrame([(t, g, s, "x", 1) for t, g, s in rows], "text string, lang string, source string, term string, n int").repartition(3)
    assert {tuple(r) for r in source_divergence(docs, least=3, top=6).collect()} == _expected(rows, 3, 6)


def test_crowded_survivor_table_changes_nothing(spark, monkeypatch):
    monkeypatch.setattr(module, "TABLE_BITS", 16)
    rows = _documents()
    docs = spark.createDataFrame(rows, "text string, lang string, source string")
    assert {tuple(r) for r in source_divergence(docs, top=6).collect()} == _expected(rows, 3, 6)


def test_empty_table(spark):
    assert source_divergence(spark.createDataFrame([], "text string, lang string, source string")).count() == 0


def test_tasks_read_few_sources_and_share_large_ones(spark):
    # A mixture of 20 sources, the first with half of all rows, which are copies of one text.
    source = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 38).cast("string")
    docs = spark.range(0, 8000, 1, 4).select(F.lit("made up").alias("text"), F.lit("en").alias("lang"), source.alias("source"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # else so few rows are one part
    try:
        rows = by_source(docs).withColumn("file", F.input_file_name())
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = rows.groupBy("file").agg(F.count("*").alias("rows"), F.count_distinct("source").alias("sources")).collect()
    assert sum(f.rows for f in files) == 8000
    assert len(files) > 4 and max(f.rows for f in files) < 2000
    assert sum(f.sources for f in files) <= 20 + len(files)
