"""A bitmap of fixed size that lets tasks leave out rows without a partner before they are shuffled."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 1 << 26


def build_sieve(keys: DataFrame) -> np.ndarray:
    """One bit for each value of the last bits of the long column ``key``, set if a row has it: 8 MB for any number of rows."""
    low = F.col("key").bitwiseAND(BITS - 1)
    cells = keys.groupBy(F.shiftright(low, 3).alias("cell")).agg(
        F.bit_or(F.expr("shiftleft(1, CAST(key & 7 AS INT))")).alias("bits")).toArrow()
    sieve = np.zeros(BITS // 8, dtype=np.uint8)
    sieve[np.asarray(cells.column("cell"))] = np.asarray(cells.column("bits"))
    return sieve


def passing(sieve: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Indexes of the unsigned 64-bit keys that may be among those of the sieve; all that are, pass."""
    bit = keys & np.uint64(BITS - 1)
    return np.flatnonzero(sieve[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1)
