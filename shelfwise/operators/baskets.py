"""Baskets of numbered items, laid end to end in flat arrays."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa

#: Rows (an item in a basket) for each block of items that is worked on together.
BLOCK_ROWS = 20_000
#: Couples of items that are counted at once.
COUPLES = 1 << 22


def flat_baskets(batches: Iterable[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
    """All values of the list column ``items``, and the length of each list."""
    lists = [batch.column("items") for batch in batches]
    return (np.concatenate([part.flatten().to_numpy(zero_copy_only=False) for part in lists]),
            np.concatenate([part.value_lengths().to_numpy(zero_copy_only=False) for part in lists]).astype(np.int64))


def stretches(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The places ``start``, ``start + 1``, ... of stretches of so many places, one after the other."""
    return np.arange(lengths.sum()) + np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
