"""Coded integers come back as they were."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfwise.llm.simple8b import BLOCK, decode, encode


def round_trip(values):
    words, first = encode(np.array(values, dtype=np.uint64))
    assert decode(words, first, len(values)).tolist() == list(values)
    return words


@settings(derandomize=True, deadline=None)
@given(st.lists(st.integers(0, 63).flatmap(lambda b: st.integers(0, 2 ** b)) | st.just(2 ** 64 - 1), max_size=300))
def test_any_values(values):
    round_trip(values)


@pytest.mark.parametrize("n", [0, 1, BLOCK - 1, BLOCK, BLOCK + 1, 3 * BLOCK + 7])
def test_block_borders(n):
    round_trip((np.arange(n) * 7919 % 50257).tolist())
    round_trip([0] * n)


def test_escapes_in_a_row():
    round_trip([2 ** 60, 5, 2 ** 63, 2 ** 60 + 1, 2 ** 61, 0, 0, 2 ** 64 - 1])


def test_small_values_are_packed_densely():
    assert len(round_trip([1] * 960)) == 16
