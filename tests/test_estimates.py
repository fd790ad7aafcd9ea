"""Estimated prices: how far off they are, and what they may depend on."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest

from shelfwise.operators.estimates import estimated_prices
from shelfwise.plans.listings import price_from_other_columns
from shelfwise.sources.tables import LISTINGS


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_closer_than_mean_and_median(spark, folder):
    rows = price_from_other_columns(spark, os.path.join(os.environ["TEST_DATA_DIR"], folder)).collect()
    assert all(r.estimate > 0 and math.isfinite(r.estimate) for r in rows) and len({r.listing_id for r in rows}) == len(rows)
    known = [r for r in rows if r.price is not None]
    assert all(r.filled_price == r.price for r in known) and all(r.filled_price == r.estimate for r in rows if r.price is None)
    price, estimate = (np.array([r[c] for r in known]) for c in ("price", "estimate"))
    error = np.abs(price - estimate).mean()
    assert error <= 0.5 * min(np.abs(price - np.median(price)).mean(), np.abs(price - price.mean()).mean())


def listing(i, price, title="red tea"):
    return (i, "shop", title, None, "Tea", 1, price)


def test_own_price_has_no_say(spark):
    rows = [listing(i, 5.0 + i % 7, f"tea {i % 5}") for i in range(60)]
    estimate = lambda rows: {r.listing_id: r.estimate for r in estimated_prices(spark.createDataFrame(rows, LISTINGS)).collect()}
    before, changed = estimate(rows), estimate([listing(7, 1e9, "tea 2"), *(r for r in rows if r[0] != 7)])
    assert changed[7] == pytest.approx(estimate([listing(7, None, "tea 2"), *(r for r in rows if r[0] != 7)])[7], rel=1e-6)
    assert any(abs(before[i] - changed[i]) > 1 for i in range(60) if i != 7)


def test_few_known_prices(spark):
    odd = [listing(10, None), listing(11, math.nan, None), listing(12, -1.0, ""), listing(13, math.inf), listing(14, 0.0)]
    for known in ([], [listing(1, 4.0)], [listing(1, 4.0), listing(2, 9.0)]):
        got = {r.listing_id: (r.estimate, r.filled_price) for r in estimated_prices(spark.createDataFrame(odd + known, LISTINGS)).collect()}
        prices = {r[0]: r[-1] for r in known}
        assert len(got) == len(odd) + len(known)
        for i, (estimate, filled) in got.items():
            others = [p for j, p in prices.items() if j != i]
            assert min(others) <= estimate <= max(others) if others else estimate is None
            assert filled == prices.get(i, estimate)
