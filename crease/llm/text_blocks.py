"""Whole texts as joined bytes, some at a time, for scans that treat many texts at once."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

FILLED = np.array([0] + [(1 << 64) - (1 << 64 - 8 * n) for n in range(1, 9)], np.uint64)  # masks of the first n of eight bytes


def text_blocks(batches: Iterator[pa.RecordBatch], most: int = 1_000_000) -> Iterator[tuple[pa.RecordBatch, bytes, np.ndarray]]:
    """(rows, data, starts) of successive rows with about ``most`` bytes of ``text``.

    ``data`` holds the UTF-8 texts, each between two spaces (neighbours share
    one); text i starts at starts[i] and ends before the space at
    starts[i + 1] - 1.  A longer text is a block of its own.
    """
    for batch in batches:
        sizes = pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False)
        block = np.cumsum(sizes) // most
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(sizes)]
        for low, high in zip(cuts, cuts[1:]):
            if low < high:
                rows = batch.slice(low, high - low)
                texts = rows.column("text").cast(pa.binary()).to_pylist()
                starts = np.cumsum([1, *(len(t) + 1 for t in texts)])
                yield rows, b" ".join([b"", *texts, b""]), starts


def byte_table(kept: bytes) -> bytes:
    """A translation of bytes: A-Z to lower case; ASCII other than ``kept`` and letters to a space."""
    letters = b"abcdefghijklmnopqrstuvwxyz"
    same = set(kept + letters) | set(range(128, 256))
    table = bytearray(i if i in same else 32 for i in range(256))
    table[65:91] = letters
    return bytes(table)


def runs_of_text(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of every run of bytes other than spaces; ``data`` starts and ends with a space."""
    gap = np.frombuffer(data, np.uint8) == 32
    edge = np.flatnonzero(gap[1:] != gap[:-1]) + 1
    return edge[::2], edge[1::2] - edge[::2]


def eight_bytes(data: bytes, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The eight bytes of ``data`` from each start as one number, with zeros from ``size`` on (data has seven bytes to spare)."""
    return np.ndarray(len(data) - 7, ">u8", data, strides=(1,))[start] & FILLED[np.clip(size, 0, 8)]


def mixed(values: np.ndarray, more: np.ndarray) -> np.ndarray:
    """64-bit hashes of pairs of numbers."""
    out = (values * np.uint64(0x9E3779B97F4A7C15)) ^ more
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    out ^= out >> np.uint64(32)
    return out
