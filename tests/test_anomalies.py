"""Robust scores equal medians taken anew for every value, and take a fraction of their time."""

from __future__ import annotations

import time

import numpy as np
import pytest

from tickflow.operators.anomalies import TO_DEVIATION, robust_scores


def _plain_scores(times, values, of, span, fewest):
    scores = np.full(len(of), np.nan)
    for i, place in enumerate(of):
        past = values[(times < times[place]) & (times >= times[place] - span)]
        past = past[~np.isnan(past)]
        if len(past) >= fewest:
            middle = np.median(past)
            spread = np.median(np.abs(past - middle))
            if spread > 0:
                scores[i] = (values[place] - middle) / (TO_DEVIATION * spread)
    return scores


@pytest.mark.parametrize("digits", [1, 8])  # with few digits, many values are equal
def test_scores_of_a_sliding_past(digits):
    chance = np.random.default_rng(5)
    values = np.round(chance.standard_normal(9_000), digits)
    values[chance.random(9_000) < 0.05] = np.nan
    times = np.cumsum(chance.integers(1, 4, 9_000))
    of = np.flatnonzero(chance.random(9_000) < 0.9)
    began = time.perf_counter()
    got = robust_scores(times, values, of, 6_000, 30)
    between = time.perf_counter()
    want = _plain_scores(times, values, of, 6_000, 30)
    np.testing.assert_array_equal(got, want)
    assert between - began < (time.perf_counter() - between) / 3
