"""How likely a series reaches its target within a number of days, from its own past changes.

Every coming day's change is drawn from the series' recent changes. The distribution of their sums has no
short form, so paths are drawn. With ``PATHS`` paths, a probability is off by more than 0.02 about once in
fifty million times. Paths are seeded by the series' own values: a repeated run gives the same odds, and no series affects another.
As changes are not negative, a path that has reached the target stays there, and the odds never fall.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

PATHS = 20_000


def odds_by_day(need: float, pool: np.ndarray, days: int) -> np.ndarray:
    """For 1 .. ``days`` draws from ``pool``: the share of paths whose sum is at least ``need``."""
    if need <= 0:
        return np.ones(days)
    if pool.max() * days < need:
        return np.zeros(days)
    rng = np.random.default_rng(crc32(pool.tobytes()))
    total, odds = np.zeros(PATHS), np.empty(days)
    for day in range(days):
        total += pool[rng.integers(0, len(pool), PATHS)]
        odds[day] = np.mean(total >= need)
    return odds


def target_odds(need: Column, pool: Column, days: int) -> Column:
    """Array of the odds of each of the next ``days`` days, for series that still need ``need`` and whose
    changes are the array ``pool`` (not empty, none negative)."""
    @F.pandas_udf("array<double>")
    def odds(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for needs, pools in batches:
            yield pd.Series([odds_by_day(n, np.sort(np.asarray(p, float)), days) for n, p in zip(needs, pools)], dtype=object)

    return odds(need.cast("double"), pool)
