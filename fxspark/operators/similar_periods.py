"""Earlier stretches of a currency's history that moved most like its latest days."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxspark.operators.series import DATE, SYMBOL, daily_returns


def closest_stretches(moves: np.ndarray, days: int, most: int) -> list[tuple[int, float]]:
    """Starts of the stretches that correlate most with the last ``days`` moves, and how much.

    No stretch overlaps the last days or a better one; of equal ones the earliest
    comes first. Stretches without any movement correlate with nothing.
    """
    if len(moves) < 2 * days:
        return []
    every = np.lib.stride_tricks.sliding_window_view(moves, days)
    flat = every.max(axis=1) == every.min(axis=1)
    centred = every - every.mean(axis=1, keepdims=True)
    size = np.where(flat, 1, np.sqrt((centred**2).sum(axis=1)))
    likeness = np.round(centred[:-days] @ centred[-1] / size[:-days] / size[-1], 4)
    likeness[flat[:-days] | flat[-1]] = -np.inf
    found: list[tuple[int, float]] = []
    while len(found) < most and np.isfinite(likeness).any():
        best = int(likeness.argmax())
        found.append((best, float(likeness[best])))
        likeness[max(0, best - days + 1) : best + days] = -np.inf
    return found


def similar_periods(rates: DataFrame, days: int = 30, most: int = 3) -> DataFrame:
    """For each currency the ``most`` earlier periods whose daily returns are most like its last ``days``.

    Returns the period's rank, first and last date and correlation. A currency with
    fewer than twice ``days`` returns has none. A series has at most one row per
    calendar day, so it fits a task.
    """
    moves = daily_returns(rates).select(SYMBOL, DATE, F.col("pct_change").cast("double").alias("move"))

    def search(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values(DATE)
        dates = series[DATE].to_list()
        found = closest_stretches(series["move"].to_numpy(), days, most)
        rows = [(series[SYMBOL].iloc[0], rank, dates[at], dates[at + days - 1], like) for rank, (at, like) in enumerate(found, 1)]
        return pd.DataFrame(rows, columns=[SYMBOL, "period_rank", "start_date", "end_date", "correlation"])

    columns = f"{SYMBOL} string, period_rank long, start_date date, end_date date, correlation double"
    return moves.groupBy(SYMBOL).applyInPandas(search, columns)
