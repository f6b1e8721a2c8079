"""Packing of tokenized documents into training sequences by vector bin packing.

Each sequence has limits on its tokens, its segments and its loss-bearing
tokens.  The next example is the one whose demand has the largest dot product
with what is left of the sequence.  When none fits, one is cut to fill it.
"""

import sys
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.llm.tokenizer_files import send_file, word_cached
from crease.session import ship_package

SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, loss_tokens long, ids binary"
)


@dataclass(frozen=True)
class Limits:
    """Of one sequence.  The token limit is a power of two."""

    tokens: int = 2048
    segments: int = 1024
    loss_tokens: int = 2048


def pack(lengths: np.ndarray, masked: np.ndarray, limits: Limits) -> list[list[tuple[int, int, int]]]:
    """Sequences of (example, start, length) that hold every token of every example once.

    The first ``masked`` tokens of an example (its prompt) bear no loss.
    Only the last sequence may run short of tokens; it is cut into sequences
    whose lengths are powers of two, which need no padding.
    """
    sequences: list[list[tuple[int, int, int]]] = []
    start = np.zeros(len(lengths), np.int64)
    left = lengths.astype(np.int64)
    scale = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)

    def loss(at, size):
        return np.maximum(0, start[at] + size - np.maximum(start[at], masked[at]))

    alive = np.flatnonzero(left > 0)
    while len(alive):
        room = scale.copy()
        now: list[tuple[int, int, int]] = []
        while len(alive) and room[0] > 0 and room[1] > 0:
            need = np.stack([left[alive], np.ones(len(alive)), loss(alive, left[alive])], axis=1)
            worth = (need / scale) @ (room / scale)
            worth[(need > room).any(axis=1)] = -1
            best = int(worth.argmax())
            at = int(alive[best])
            if worth[best] >= 0:
                size = int(left[at])
            else:  # none fits whole: cut the longest
                best = int(left[alive].argmax())
                at = int(alive[best])
                free = max(0, int(masked[at] - start[at]))  # tokens before the first that bears loss
                size = int(min(left[at], room[0], free + room[2]))
                if not size:
                    break
            now.append((at, int(start[at]), size))
            room -= [size, 1, loss(at, size)]
            start[at] += size
            left[at] -= size
            if not left[at]:
                alive = np.delete(alive, best)
        sequences.append(now)
    if sequences:
        sequences[-1:] = _cut_to_powers(sequences[-1])
    return sequences


def _cut_to_powers(pieces: list[tuple[int, int, int]]) -> list[list[tuple[int, int, int]]]:
    total, out = sum(p[2] for p in pieces), []
    queue = pieces[::-1]
    for bit in reversed(range(total.bit_length())):
        room, now = total & (1 << bit), []
        while room:
            at, start, size = queue.pop()
            if size > room:
                queue.append((at, start + room, size - room))
                size = room
            now.append((at, start, size))
            room -= size
        if now:
            out.append(now)
    return out


def _windows(batches: Iterator[pd.DataFrame], encode, end_id: bytes, most_bytes: int = 16_000_000):
    """(ids of each document, doc_ids, prompts), for as many documents at a time as fit in memory."""
    ids, docs, prompts, size = [], [], [], 0
    for batch in batches:
        for doc, prompt, data in zip(batch["doc_id"], batch["prompt_tokens"], encode(batch["text"].tolist()), strict=True):
            ids.append(data + end_id)
            docs.append(doc)
            prompts.append(prompt)
            size += len(data)
            if size > most_bytes or len(docs) == 1000:
                yield ids, docs, prompts
                ids, docs, prompts, size = [], [], [], 0
    if docs:
        yield ids, docs, prompts


def pack_documents(
    docs: DataFrame, vocabulary: str, limits: Limits = Limits(), end_id: int = 1, prompt_tokens: str | None = None, with_ids: bool = True,
) -> DataFrame:
    """One row per piece of a document, with its place in a sequence (see SCHEMA).

    A document is the ids of its whole text (null: empty) and ``end_id``.
    ``prompt_tokens`` names a column with the number of leading tokens that
    bear no loss; without it every token bears loss.  ``ids`` holds the
    piece's little-endian 32-bit ids, unless ``with_ids`` is false.

    Each task packs its own documents, a thousand at a time, so nothing
    is shuffled; a repeated task gives the same sequences.
    """
    ship_package(docs.sparkSession)
    source = send_file(docs.sparkSession, vocabulary)
    assert sys.byteorder == "little"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sequence = TaskContext.get().partitionId() << 33
        encode = word_cached(source.value).encode
        for ids, doc_ids, prompts in _windows(batches, encode, end_id.to_bytes(4, "little")):
            lengths = np.array([len(x) // 4 for x in ids])
            masked = np.array(prompts, np.int64)
            rows = []
            for pieces in pack(lengths, masked, limits):
                offset = 0
                for at, start, size in pieces:
                    data = ids[at][4 * start : 4 * (start + size)]
                    loss = max(0, start + size - max(start, int(masked[at])))
                    rows.append((at, start, size, zlib.crc32(data), lengths[at], sequence, offset, loss, data if with_ids else None))
                    offset += size
                sequence += 1
            out = pd.DataFrame(rows, columns=[c.split()[0] for c in SCHEMA.split(", ")])
            out["doc_id"] = pd.array(doc_ids, dtype="Int64")[out["doc_id"].to_numpy(int)]
            yield out
        word_cached.cache_clear()

    prompt = F.coalesce(F.col(prompt_tokens).cast("long"), F.lit(0)) if prompt_tokens else F.lit(0).cast("long")
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), prompt.alias("prompt_tokens"))
    return rows.mapInPandas(run, SCHEMA)
