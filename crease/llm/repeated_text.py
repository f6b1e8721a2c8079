"""Removal of long strings that occur more than once in a corpus, by suffix sorting in blocks.

Sorting all suffixes of a large corpus at once needs many times its size.
Here every window (the start of a suffix and its first ``WINDOW`` bytes) is
assigned to a bucket by an anchor inside it that depends on its content
alone, so equal windows share a bucket.  Buckets with one text are dropped,
equal texts are collapsed, and buckets with very many texts are left to
counts of hashes.  Each remaining bucket is suffix-sorted on its own: by the first bytes, with long ties resolved by the precomputed ranks of
a difference-cover sample.  Neighbours in that order that agree in WINDOW
bytes are repeated windows.
"""

import hashlib
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.llm.tables import stored, stored_by
from crease.session import ship_package

WINDOW = 200
REACH = 128  # anchor positions to choose from in a window
GRAM = WINDOW - REACH + 1  # bytes that determine an anchor
BASE = 0x9E3779B97F4A7C15

PERIOD = 31
COVER = (0, 1, 3, 8, 12, 18)  # every difference modulo 31 occurs between two of these
# SHIFT[i, j]: the smallest step from residues i and j to positions that are both in the cover.
SHIFT = np.array([
    [next(d for d in range(PERIOD) if (i + d) % PERIOD in COVER and (j + d) % PERIOD in COVER) for j in range(PERIOD)]
    for i in range(PERIOD)
])

LARGE_BUCKET = 256  # texts; the windows of larger buckets are compared by hash
PART = 16  # windows of a text that are compared as one first


@lru_cache(maxsize=4)
def _powers(base: int, n: int) -> np.ndarray:
    """The first n powers of base, modulo 2**64."""
    out, done = np.ones(n, np.uint64), 1
    while done < n:
        more = min(done, n - done)
        out[done : done + more] = out[:more] * np.uint64(pow(base, done, 2**64))
        done += more
    return out


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the GRAM bytes from each position."""
    n, room = len(data) - GRAM + 1, 1 << len(data).bit_length()  # few sizes, so that the powers are kept
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * _powers(BASE, room)[: len(data)], out=sums[1:])
    hashes = sums[GRAM:] - sums[:n]
    hashes *= _powers(pow(BASE, -1, 2**64), room)[:n]
    hashes ^= hashes >> np.uint64(31)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> np.uint64(29)
    return hashes


def anchored_runs(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Runs of windows with the same anchor: text number, first window, windows, anchor and its hash."""
    sizes = np.array([len(t) for t in texts], np.int64)
    ends = np.cumsum(sizes)
    data = np.frombuffer(b"".join(texts), np.uint8)
    if len(data) < WINDOW:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.int64, np.uint64))
    hashes = _gram_hashes(data)
    # The upper half of a hash with its position below: the least is the leftmost smallest hash.
    least, span = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64), 1
    while span < REACH:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    at = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    starts = ends - sizes
    change = np.ones(len(at), bool)
    change[1:] = at[1:] != at[:-1]
    change[starts[starts < len(at)]] = True
    past = np.maximum(ends - WINDOW + 1, starts)  # windows from here on cross the text's end
    change[past[past < len(at)]] = True
    low = np.flatnonzero(change)
    count = np.diff(np.append(low, len(at)))
    text = np.searchsorted(ends, low, side="right")
    inside = low + WINDOW <= ends[np.minimum(text, len(ends) - 1)]
    low, count, text = low[inside], count[inside], text[inside]
    anchor = at[low]
    return text, low - starts[text], count, anchor - starts[text], hashes[anchor]


def _batches(parts: Iterator[pd.DataFrame], most: int = 250_000) -> Iterator[pd.DataFrame]:
    """Slices of at most about ``most`` bytes of text."""
    for part in parts:
        sums = part["text"].map(len).cumsum()
        for _, some in part.groupby((sums - 1).clip(lower=0) // most):
            yield some


def _anchors(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for part in _batches(parts):
        text, _, _, anchor, hashes = anchored_runs(part["text"].tolist())
        yield pd.DataFrame({
            "id": part["id"].to_numpy()[text], "version": part["version"].to_numpy()[text], "anchor": anchor, "bucket": hashes.view(np.int64),
        })


def _runs(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The text of every run whose anchor is among the row's ``anchors``."""
    for part in _batches(parts):
        texts = part["text"].tolist()
        text, low, count, anchor, bucket = anchored_runs(texts)
        wanted = np.concatenate([np.asarray(a, np.int64) + (i << 40) for i, a in enumerate(part["anchors"])])
        found = np.flatnonzero(np.isin(anchor + (text << 40), wanted))
        text, low, high, anchor = text[found], low[found], (low + count)[found], anchor[found]
        yield pd.DataFrame({
            "id": part["id"].to_numpy()[text], "version": part["version"].to_numpy()[text], "bucket": bucket[found].view(np.int64),
            "low": low, "high": high, "before": anchor - low,
            "part": [texts[t][x : y + WINDOW - 1] for t, x, y in zip(text.tolist(), low.tolist(), high.tolist(), strict=True)],
        })


def _ranks(keys: np.ndarray) -> np.ndarray:
    """The place of each key among the distinct keys."""
    order = np.argsort(keys)
    new = np.ones(len(keys), bool)
    new[1:] = keys[order[1:]] != keys[order[:-1]]
    out = np.empty(len(keys), np.int64)
    out[order] = np.cumsum(new)
    return out


def repeated_windows(texts: list[bytes]) -> np.ndarray:
    """Whether each window of the joined texts also starts elsewhere in them (false across borders)."""
    sizes = np.array([len(t) for t in texts]) + PERIOD
    data = b"".join(t + bytes(PERIOD) for t in texts) + bytes(2 * WINDOW)  # texts end in zeros
    ends = np.repeat(np.cumsum(sizes), sizes) - PERIOD
    place = np.arange(len(ends))
    blank = len(ends) + (-len(ends)) % PERIOD  # a position of the cover, followed by zeros only

    # Names: the order of the PERIOD bytes from each position, by doubling from eight bytes.
    eight = np.lib.stride_tricks.sliding_window_view(np.frombuffer(data, np.uint8), 8).copy().view(">u8")[:, 0]
    name = _ranks(eight.astype(np.uint64))
    name = _ranks(name[:-8] << 32 | name[8:])
    name = _ranks(name[: 16 - PERIOD] << 32 | name[PERIOD - 16 :])

    # Ranks of the cover sample, by doubling whole periods up to the longest text.
    sample = np.append(np.flatnonzero(np.isin(place % PERIOD, COVER)), blank)
    limit = np.append(ends, blank)
    rank, step = name.copy(), PERIOD
    while step < sizes.max():
        after = np.where(sample + step < limit[np.minimum(sample, len(ends))], sample + step, blank)
        rank[sample] = _ranks(rank[sample] << 32 | rank[after])
        step *= 2

    # Sort the windows by name; split ties around pivots, comparing ranks at a common step into the cover.
    window = np.flatnonzero(place + WINDOW <= ends)
    window = window[np.argsort(name[window])]
    tie = name[window]
    alone = np.append(True, tie[1:] != tie[:-1]) & np.append(tie[1:] != tie[:-1], True)
    slot = np.flatnonzero(~alone)
    tie = tie[slot]
    generator = np.random.default_rng(0)
    while len(slot):
        now = window[slot]
        first = np.flatnonzero(np.append(True, tie[1:] != tie[:-1]))
        size = np.diff(np.append(first, len(tie)))
        pivot = np.repeat(now[first + (generator.random(len(first)) * size).astype(int)], size)
        shift = SHIFT[now % PERIOD, pivot % PERIOD]
        side = np.sign(rank[now + shift] - rank[pivot + shift])
        key = 3 * tie + side + 1
        order = np.argsort(key)
        window[slot], side, key = now[order], side[order], key[order]
        part = np.cumsum(np.append(True, key[1:] != key[:-1]))
        unsorted = (side != 0) & (np.bincount(part)[part] > 1)
        slot, tie = slot[unsorted], part[unsorted]

    # Neighbours whose names agree throughout the window.
    repeated = np.zeros(len(ends), bool)
    one, two = window[:-1], window[1:]
    for at in (*range(0, WINDOW - PERIOD, PERIOD), WINDOW - PERIOD):
        same = name[one + at] == name[two + at]
        one, two = one[same], two[same]
    repeated[one] = repeated[two] = True
    return repeated[place < ends]


def _sort_buckets(part: pd.DataFrame) -> pd.DataFrame:
    """The stretches of each text that repeated windows cover, some buckets at a time."""
    part = part.sort_values("bucket", kind="stable")
    sizes = part["part"].map(len).cumsum()
    block = (sizes.groupby(part["bucket"]).transform("max") // 250_000).to_numpy()
    out = []
    for _, some in part.groupby(block):
        texts = some["part"].tolist()
        repeated = repeated_windows(texts)
        edge = np.diff(np.concatenate([[0], repeated.view(np.int8), [0]]))
        start, stop = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        before = np.cumsum([0, *map(len, texts)])
        row = np.searchsorted(before, start, side="right") - 1
        shift = some["low"].to_numpy()[row] - before[row]
        out.append(pd.DataFrame({
            "id": some["id"].to_numpy()[row], "version": some["version"].to_numpy()[row], "low": start + shift, "high": stop - 1 + WINDOW + shift,
        }))
    return pd.concat(out)


def _joined(docs: DataFrame, facts: DataFrame, how: str) -> DataFrame:
    """docs with the facts about them, which go to the documents' buckets; hashing them spares a sort of the texts."""
    return docs.join(facts.hint("shuffle_hash"), ["id", "version"], how)


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """id, version and ``stretches`` (sorted, possibly overlapping [low, high) byte ranges) that repeated windows cover.

    ``docs``: id, version and text (binary), best in buckets of id and version.
    """
    place = "id long, version long"
    anchors = docs.mapInPandas(_anchors, f"{place}, anchor long, bucket long")
    shared = stored(anchors.groupBy("bucket").count().filter("count > 1").select("bucket"), "shared-anchors")
    wanted = stored(_by_document(anchors.join(shared, "bucket")), "wanted-anchors")

    def runs(of: DataFrame) -> DataFrame:
        return _joined(docs, of, "inner").mapInPandas(_runs, f"{place}, bucket long, low long, high long, before long, part binary")

    # Equal texts of runs: all their windows are repeated, and one of them stands for all.
    key = ["bucket", "h1", "h2"]
    hashed = runs(wanted).select("id", "version", "low", "high", "before", "bucket", F.xxhash64("part").alias("h1"), F.xxhash64(F.lit(1), "part").alias("h2"))
    one = F.struct("id", "version", (F.col("low") + F.col("before")).alias("anchor"))
    texts = stored(hashed.groupBy(*key).agg(F.count("*").alias("copies"), F.min(one).alias("one")), "anchored-texts")
    copied = stored(texts.filter("copies > 1").select(*key), "copied-texts")
    whole = hashed.select("id", "version", "low", (F.col("high") + WINDOW - 1).alias("high"), *key).join(copied, key, "left_semi").drop(*key)

    # Different texts in one bucket: sort their suffixes.
    buckets = stored(texts.groupBy("bucket").agg(F.count("*").alias("texts")).filter("texts > 1"), "text-buckets")
    chosen = stored(texts.select("bucket", "one.*").join(buckets, "bucket"), "chosen-texts")
    small = runs(_by_document(chosen.filter(F.col("texts") <= LARGE_BUCKET))).select("bucket", "id", "version", "low", "part")
    counted = _repeated_by_hash(runs(_by_document(chosen.filter(F.col("texts") > LARGE_BUCKET))))
    tasks = max(1, chosen.count() // 4000)
    sorted_ = small.groupBy(F.pmod("bucket", F.lit(tasks))).applyInPandas(_sort_buckets, f"{place}, low long, high long")
    return stored(
        whole.unionByName(sorted_).unionByName(counted).groupBy("id", "version").agg(F.sort_array(F.collect_set(F.struct("low", "high"))).alias("stretches")), "repeated",
    )


def _by_document(anchors: DataFrame) -> DataFrame:
    return anchors.groupBy("id", "version").agg(F.collect_set("anchor").alias("anchors"))


def _split_runs(runs: DataFrame) -> DataFrame:
    """Runs in parts of at most PART windows, counted from the anchor: a common passage gives equal parts in all runs."""
    last = F.col("high") - F.col("low") - 1  # the last window's place in the run
    steps = F.sequence(F.floor(F.greatest(F.lit(0), F.col("before") - last) / PART), F.floor(F.col("before") / PART))
    split = runs.withColumn("step", F.explode(steps)).withColumn("near", F.col("before") - PART * F.col("step"))
    since, until = F.greatest(F.lit(0), F.col("near") - PART + 1), F.least(last, "near")
    return split.select(
        "id", "version", (F.col("low") + since).alias("low"),
        F.substring("part", (since + 1).cast("int"), (until - since + WINDOW).cast("int")).alias("part"),
    )


def _repeated_by_hash(runs: DataFrame) -> DataFrame:
    """id, version, low and high of what repeated windows cover in the runs of large buckets.

    Equal parts are repeated as a whole, and one of them stands for all; of
    the different parts, every window is counted by its hash.  No task holds
    a bucket, however many texts share a passage.
    """
    place, key = ["id", "version", "low"], ["h1", "h2"]

    def hashes(text: Column) -> list[Column]:
        return [F.xxhash64(text).alias("h1"), F.xxhash64(F.lit(1), text).alias("h2")]

    parts = stored(_split_runs(runs).select("*", *hashes(F.col("part"))), "run-parts")
    texts = stored(parts.groupBy(*key).agg(F.count("*").alias("copies"), F.min(F.struct(*place, "part")).alias("one")), "part-texts")
    copied = parts.join(texts.filter("copies > 1").select(*key), key, "left_semi").select(*place, (F.col("low") + F.length("part")).alias("high"))
    starts = F.explode(F.sequence(F.lit(0), F.length("one.part") - WINDOW)).alias("at")
    windows = texts.select("copies", "one", starts).select(
        "copies", "one.id", "one.version", (F.col("one.low") + F.col("at")).alias("low"), *hashes(F.substring(F.col("one.part"), F.col("at") + 1, F.lit(WINDOW))),
    )
    again = stored(windows.groupBy(*key).count().filter("count > 1").select(*key), "repeated-windows")
    alone = windows.filter("copies = 1").join(again, key, "left_semi").select(*place, (F.col("low") + WINDOW).alias("high"))
    return copied.unionByName(alone)


def _merged(stretches) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for s in stretches if stretches is not None else ():
        if out and s["low"] <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], s["high"]))
        else:
            out.append((s["low"], s["high"]))
    return out


def _cut(parts: Iterator[pd.DataFrame], with_text: bool) -> Iterator[pd.DataFrame]:
    for part in parts:
        rows = []
        for text, stretches in zip(part["text"], part["stretches"], strict=True):
            spans = _merged(stretches)
            ends = [0, *(x for span in spans for x in span), len(text)]
            kept = b"".join(text[a:b] for a, b in zip(ends[::2], ends[1::2], strict=True))
            rows.append((len(text), len(text) - len(kept), len(spans), hashlib.sha256(kept).hexdigest(), kept.decode("utf-8", "ignore") if with_text else None))
        out = pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"])
        yield out.assign(row=part["row"].to_numpy())


def remove_repeated(docs: DataFrame, with_text: bool = True) -> DataFrame:
    """docs' columns as ``row``, and what is left of each text without its repeated strings.

    A byte goes when a string of WINDOW bytes that covers it also starts
    anywhere else in the corpus, the same text included.  Texts are UTF-8;
    null counts as empty, and strings never cross texts.

    Result: row, n_bytes, n_removed, n_spans (maximal removed runs),
    kept_sha256 (of the remaining bytes) and, if asked for, kept_text (without
    characters that a cut has split).
    """
    ship_package(docs.sparkSession)
    own = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    text = F.coalesce(F.col("row.text").cast("string"), F.lit("")).cast("binary")
    keyed = docs.select(own.alias("row")).select("row", F.coalesce(F.col("row.doc_id").cast("long"), F.lit(-1)).alias("id"), F.xxhash64(text).alias("version"))
    rows = stored_by(keyed, "keyed-texts", "id", "version").withColumn("text", text)
    found = repeated_stretches(rows.select("id", "version", "text"))
    kind = rows.schema["row"].dataType.simpleString()
    return _joined(rows, found, "left").select("row", "text", "stretches").mapInPandas(
        partial(_cut, with_text=with_text), f"row {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_text string"
    )
