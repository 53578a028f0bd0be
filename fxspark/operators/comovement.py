"""Currencies whose daily returns move together."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxspark.operators.ranking import rank_desc
from fxspark.operators.series import DATE, SYMBOL, by_date, daily_returns

OTHER = "other_symbol"

# Two groups of this size and what is computed of them take well under 1 GB of a task's memory.
CELLS_IN_GROUP = 12_000_000
SYMBOLS_IN_GROUP = 1_500
# Every two groups are a task and a series goes to all of its group's tasks, so few groups
# mean little to shuffle. With three, no task sees more than two thirds of the series.
LEAST_GROUPS = 3
DATES_AT_ONCE = 2_048


def correlations(one: np.ndarray, other: np.ndarray, min_days: int) -> tuple[np.ndarray, np.ndarray]:
    """Shared days and Pearson correlation of every row of ``one`` with every row of ``other``.

    A row holds a currency's returns by date, NaN where it has none. The
    correlation is NaN with fewer than ``min_days`` shared days, or if either
    side's returns are all equal on them.
    """
    middles = [np.nanmedian(x, axis=1, keepdims=True) for x in (one, other)]
    days, x, y, xx, yy, xy = np.zeros((6, len(one), len(other)))
    for start in range(0, one.shape[1], DATES_AT_ONCE):
        parts = [side[:, start : start + DATES_AT_ONCE] - middle for side, middle in zip((one, other), middles)]
        (has_x, a), (has_y, b) = ((~np.isnan(part) * 1.0, np.nan_to_num(part)) for part in parts)
        days += has_x @ has_y.T
        x += a @ has_y.T
        y += has_x @ b.T
        xx += a**2 @ has_y.T
        yy += has_x @ (b**2).T
        xy += a @ b.T
    with np.errstate(divide="ignore", invalid="ignore"):
        spread_x, spread_y = xx - x * x / days, yy - y * y / days
        found = (xy - x * y / days) / np.sqrt(spread_x * spread_y)
    found[(days < min_days) | (xx == 0) | (yy == 0)] = np.nan
    # Where little is left of the squares, the differences above have lost digits.
    unsure = (days >= min_days) & (xx > 0) & (yy > 0) & ((spread_x < 1e-6 * xx) | (spread_y < 1e-6 * yy))
    for i, j in np.argwhere(unsure):
        shared = ~np.isnan(one[i]) & ~np.isnan(other[j])
        a, b = one[i, shared], other[j, shared]
        moves = a.min() < a.max() and b.min() < b.max()
        a, b = a - a.mean(), b - b.mean()
        found[i, j] = a @ b / math.sqrt(a @ a) / math.sqrt(b @ b) if moves else np.nan
    return days, found


def return_correlations(rates: DataFrame, min_days: int = 30) -> DataFrame:
    """Pearson correlation of the daily returns of every two currencies, 4 places.

    Each pair is computed once, over the dates on which both have a return.
    Pairs with fewer than ``min_days`` such dates are left out, as are pairs
    in which one side's returns are all equal.

    Currencies are dealt into groups, and each task compares two groups as
    matrices of returns, and one of them with itself. A series is sent once per
    other group, so what is shuffled grows with the rates, not with the pairs of
    rates that share a date. Dates are sent as the days since the one before,
    which are nearly all alike and so compress to almost nothing.
    """
    size = rates.agg(F.approx_count_distinct(SYMBOL).alias("symbols"), F.approx_count_distinct(DATE).alias("dates")).first()
    groups = max(LEAST_GROUPS, size["symbols"] // SYMBOLS_IN_GROUP, size["symbols"] * size["dates"] // CELLS_IN_GROUP)
    day = F.unix_date(DATE)
    gap = day - F.coalesce(F.lag(day).over(by_date()), F.lit(0))
    change = F.col("pct_change").cast("double")
    returns = daily_returns(rates).select(SYMBOL, F.struct(day.alias("day"), gap.alias("gap"), change.alias("change")).alias("_return"))
    series = returns.groupBy(SYMBOL).agg(F.array_sort(F.collect_list("_return")).alias("_returns"))
    mine, group = F.pmod(F.xxhash64(SYMBOL), F.lit(groups)).cast("int"), F.col("_group")
    sent = series.withColumn("_group", mine).select(
        SYMBOL,
        "_group",
        F.col("_returns.gap").alias("_gaps"),
        F.col("_returns.change").alias("_changes"),
        F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("_with"),
    ).where("_with <> _group")

    def compare(part: pd.DataFrame) -> pd.DataFrame:
        one, two = int(part["_one"].iat[0]), int(part["_two"].iat[0])
        part = part.sort_values("_group")
        days = [np.cumsum(gaps, dtype=np.int32) for gaps in part["_gaps"]]
        dates = np.unique(np.concatenate(days))
        returns = np.full((len(part), len(dates)), np.nan)
        for row, at, changes in zip(returns, days, part["_changes"]):
            row[np.searchsorted(dates, at)] = changes
        names, own = part[SYMBOL].to_numpy(), part["_group"].to_numpy()
        # Each group meets itself in its task with the next group, the last one in its task with the first.
        meetings = [(one, two), *((g, g) for g, other in ((one, two), (two, one)) if (g + 1) % groups == other)]
        found = [(names[:0], names[:0], np.zeros(0), np.zeros(0, int))]
        for a, b in meetings:
            rows, columns = (slice(*np.searchsorted(own, [g, g + 1])) for g in (a, b))
            if not len(names[rows]) or not len(names[columns]):
                continue
            shared, corr = correlations(returns[rows], returns[columns], min_days)
            if a == b:
                corr[np.tril_indices_from(corr)] = np.nan
            i, j = np.nonzero(~np.isnan(corr))
            found.append((names[rows][i], names[columns][j], corr[i, j], shared[i, j].astype(int)))
        return pd.DataFrame(dict(zip([SYMBOL, OTHER, "_corr", "shared_days"], map(np.concatenate, zip(*found)))))

    pairs = (
        sent.withColumns({"_one": F.least(group, "_with"), "_two": F.greatest(group, "_with")})
        .drop("_with")
        .groupBy("_one", "_two")
        .applyInPandas(compare, f"{SYMBOL} string, {OTHER} string, _corr double, shared_days long")
    )
    return pairs.select(
        F.least(SYMBOL, OTHER).alias(SYMBOL),
        F.greatest(SYMBOL, OTHER).alias(OTHER),
        F.round("_corr", 4).cast("decimal(38,4)").alias("correlation"),
        "shared_days",
    )


def co_moving_currencies(rates: DataFrame, n: int = 5, min_days: int = 30) -> DataFrame:
    """For each currency the ``n`` others with the highest correlation, ties included."""
    pairs = return_correlations(rates, min_days)
    # Both directions from one pass over the pairs.
    ways = F.array(F.struct(SYMBOL, OTHER), F.struct(F.col(OTHER).alias(SYMBOL), F.col(SYMBOL).alias(OTHER)))
    both = pairs.select(F.inline(ways), "correlation", "shared_days")
    ranked = both.withColumn("correlation_rank", rank_desc("correlation", [SYMBOL]))
    return ranked.where(F.col("correlation_rank") <= n)


def currency_tree(pairs: DataFrame) -> DataFrame:
    """The pairs that link all currencies with the highest correlations and without a circle.

    ``pairs`` is the result of ``return_correlations``, best written before. In each
    round every group of linked currencies takes its best pair with another group,
    so there are at most as many rounds as a currency count has binary digits. Ties
    go to the first pair by symbol. Only one pair per group comes to the driver, and
    there are no more groups than symbols. Currencies without a common history stay
    in trees of their own.
    """
    spark = pairs.sparkSession
    both = pairs.select(F.explode(F.array(SYMBOL, OTHER)).alias(SYMBOL)).distinct()
    group = {row[0]: row[0] for row in both.toLocalIterator()}
    links: set[tuple[str, str]] = set()
    while group:
        # Broadcast, so that no round shuffles the pairs.
        groups = F.broadcast(spark.createDataFrame(list(group.items()), "symbol string, part string"))
        one, other = (groups.select(F.col("symbol").alias(name), F.col("part").alias(part)) for name, part in ((SYMBOL, "_one"), (OTHER, "_other")))
        between = pairs.join(one, SYMBOL).join(other, OTHER).where("_one <> _other")
        best = (
            between.select(F.explode(F.array("_one", "_other")).alias("_part"), F.struct(-F.col("correlation"), SYMBOL, OTHER).alias("_pair"))
            .groupBy("_part")
            .agg(F.min("_pair").alias("_pair"))
        )
        found = {(row[SYMBOL], row[OTHER]) for row in best.select(f"_pair.{SYMBOL}", f"_pair.{OTHER}").toLocalIterator()}
        if not found:
            break
        links |= found
        for a, b in found:
            old, new = group[a], group[b]
            group = {symbol: new if part == old else part for symbol, part in group.items()}
    chosen = spark.createDataFrame(sorted(links), f"{SYMBOL} string, {OTHER} string")
    return pairs.join(F.broadcast(chosen), [SYMBOL, OTHER], "left_semi")
