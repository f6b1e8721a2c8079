"""Tables of bits at the places of hashes: a bounded summary of a set of any size, for all tasks to look up.

A value of the set always finds its bit; others may find one by chance, more
often the fuller the table is.  So a table may only spare work.
"""

import zlib
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIECE = 1 << 20  # bits


def _piece(size: int):
    def run(part: pd.DataFrame) -> pd.DataFrame:
        bits = np.zeros(size, np.uint8)
        bits[part["place"] % size] = 1
        return pd.DataFrame({"piece": [part["place"].iloc[0] // size], "bits": [np.packbits(bits, bitorder="little").tobytes()]})

    return run


def bit_table(hashes: DataFrame, n_bits: int, unique: bool = False) -> bytes:
    """A table of ``n_bits`` bits (a power of two, 8 at least) with those of every ``hash`` set.

    ``unique``: no hash comes often, so they need not be made distinct first.
    Pieces of the table are filled apart, and they alone reach the driver.
    The result is compressed, since a table for few values is nearly empty.
    """
    size = min(PIECE, n_bits)
    places = hashes.select(F.pmod("hash", F.lit(n_bits).cast("long")).alias("place"))
    places = places if unique else places.distinct()
    pieces = places.groupBy(F.floor(F.col("place") / size)).applyInPandas(_piece(size), "piece long, bits binary")
    out = bytearray(n_bits // 8)
    for row in pieces.toLocalIterator():
        out[row.piece * size // 8 : (row.piece + 1) * size // 8] = row.bits
    return zlib.compress(out, 1)


_unpacked = lru_cache(maxsize=3)(zlib.decompress)  # kept between the tasks of a worker


def is_set(table: bytes, hashes: np.ndarray) -> np.ndarray:
    """Whether the bit of each hash (unsigned) is set."""
    table = _unpacked(table)
    place = (hashes & np.uint64(8 * len(table) - 1)).astype(np.int64)
    return (np.frombuffer(table, np.uint8)[place >> 3] >> (place & 7) & 1).astype(bool)
