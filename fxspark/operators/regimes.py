"""Dates at which a currency's volatility changed level, by pruned dynamic programming."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxspark.operators.series import DATE, SYMBOL, daily_returns
from fxspark.operators.streaks import mean_of


def best_cuts(values: np.ndarray, least: int) -> np.ndarray:
    """The number of each value's segment, from 1, in the segmentation with the least total.

    The total is each segment's squared distance from its mean, plus a price per
    segment of 2 ln(n) times the variance. A start is dropped once a later one is
    sure to do at least as well, so long series with clear levels take little time.
    """
    n = len(values)
    out = np.ones(n, np.int64)
    if n < 2 * least or values.min() == values.max():
        return out
    centred = values.astype(np.longdouble) - values.mean()
    # Summed with more digits than are kept, so long series lose none.
    sums, squares = (np.concatenate([[0], np.cumsum(x)]).astype(float) for x in (centred, centred**2))
    price = 2 * math.log(n) * squares[-1] / n
    total, start_of = np.full(n + 1, np.inf), np.zeros(n + 1, np.int64)
    total[0] = 0
    starts, dropped_at = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for end in range(least, n + 1):
        if np.isfinite(total[end - least]):
            starts, dropped_at = np.append(starts, end - least), np.append(dropped_at, n + 1)
        size = end - starts
        costs = total[starts] + squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / size
        best = costs.argmin()
        total[end], start_of[end] = costs[best] + price, starts[best]
        # From this end on a new segment does as well, but it needs ``least`` values first.
        dropped_at = np.where(costs >= total[end], np.minimum(dropped_at, end + least), dropped_at)
        kept = dropped_at > end + 1
        starts, dropped_at = starts[kept], dropped_at[kept]
    cuts, end = [], n
    while end:
        end = start_of[end]
        cuts.append(end)
    out[:] = np.searchsorted(np.array(cuts[::-1]), np.arange(n), "right")
    return out


def volatility_regimes(rates: DataFrame, min_days: int = 20) -> DataFrame:
    """Successive stretches of at least ``min_days`` moves with their own level of volatility.

    A move is the absolute daily percent return. A currency with fewer moves, or
    with equal ones, has one regime. A zero previous rate fails the job. A series
    has at most one row per calendar day, so it fits a task.
    """
    moves = daily_returns(rates).select(SYMBOL, DATE, F.abs("pct_change").alias("move"))

    def number(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values(DATE)
        return series.assign(regime=best_cuts(series["move"].to_numpy(float), min_days))

    numbered = moves.groupBy(SYMBOL).applyInPandas(number, f"{SYMBOL} string, {DATE} date, move decimal(38,15), regime long")
    return numbered.groupBy(SYMBOL, "regime").agg(
        F.min(DATE).alias("start_date"),
        F.max(DATE).alias("end_date"),
        mean_of(F.sum("move"), F.count("*"), 5).alias("avg_daily_volatility"),
    )
