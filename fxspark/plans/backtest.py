"""Does the daily top list foretell gains? Returns after each report, leaders against the rest."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxspark.operators.series import DATE, RATE, SYMBOL, by_date, observations, percent_change
from fxspark.operators.streaks import mean_of
from fxspark.plans.history import AS_OF, metrics_history

RESAMPLES_AT_ONCE = 1000


def forward_returns(rates: DataFrame, last_day: dt.date, horizon: int) -> DataFrame:
    """Percent return of every currency from each calendar day to ``horizon`` days later.

    The rate at a day is that of the latest row on or before it. A day counts
    only if the currency has a new row within the horizon and a rate other
    than zero at the day.
    """
    until = F.coalesce(F.date_sub(F.lead(DATE).over(by_date()), 1), F.lit(last_day))
    held = observations(rates).select(SYMBOL, DATE, RATE, until.alias("_until"))
    days = held.select(SYMBOL, F.explode(F.sequence(DATE, "_until")).alias(AS_OF), F.col(DATE).alias("_seen"), RATE)
    # Every calendar day has a row, so the horizon is a fixed number of rows.
    ahead = by_date().orderBy(AS_OF)
    later = days.withColumn("_later", F.lead(RATE, horizon).over(ahead)).withColumn(
        "_later_seen", F.lead("_seen", horizon).over(ahead)
    )
    change = percent_change(F.col("_later"), F.col(RATE), "rate", on_zero="null")
    return (
        later.where(F.col("_later_seen") > F.col(AS_OF))
        .select(AS_OF, SYMBOL, change.alias("pct_return"))
        .where(F.col("pct_return").isNotNull())
    )


def _mean_where(condition: Column) -> Column:
    total = F.sum(F.when(condition, F.col("pct_return")))
    return mean_of(total, F.nullif(F.count_if(condition), F.lit(0)), 4)


def leaderboard_backtest(rates: DataFrame, horizon: int = 7, n: int = 10) -> DataFrame:
    """Per report day: mean return over the next ``horizon`` days of the top ``n`` and of all others.

    Who leads on a day depends only on rows up to that day. Days without a
    leader that has a return are absent; ``other_return`` is null if no other
    currency has one.
    """
    last_day = rates.agg(F.max(DATE)).first()[0] or dt.date(1970, 1, 1)
    leaders = metrics_history(rates).where(F.col("avg_cons_perc_change_rank") <= n)
    returns = forward_returns(rates, last_day, horizon).join(
        leaders.select(AS_OF, SYMBOL, F.lit(True).alias("_leads")), [AS_OF, SYMBOL], "left"
    )
    leads = F.col("_leads").isNotNull()
    days = returns.groupBy(F.col(AS_OF).alias("report_date")).agg(
        F.count_if(leads).alias("leaders"),
        _mean_where(leads).alias("leader_return"),
        _mean_where(~leads).alias("other_return"),
    )
    return days.where(F.col("leaders") > 0)


def mean_gap_confidence(
    days: DataFrame, block: int = 20, resamples: int = 200_000, confidence: float = 0.95
) -> DataFrame:
    """Confidence limits for the mean lead of the leaders over all others, by a block bootstrap.

    ``days`` are rows of ``leaderboard_backtest``; days without others do not
    count. Returns of neighbouring days overlap, so a resample joins blocks of
    ``block`` successive days, the first day following the last. Every resample is
    drawn from its own number, so equal tables give equal limits on any cluster.

    There is one row per calendar day, so the gaps fit every task. Returns one
    row: days, mean_gap, low and high; no row without days.
    """
    gap = F.col("leader_return") - F.col("other_return")
    compared = days.where(F.col("other_return").isNotNull()).select("report_date", gap.alias("gap"))
    gaps = np.array([float(r.gap) for r in compared.orderBy("report_date").select("gap").toLocalIterator()])
    n = len(gaps)
    summary = compared.agg(F.count("*").alias("days"), mean_of(F.sum("gap"), F.nullif(F.count("*"), F.lit(0)), 4).alias("mean_gap"))
    if not n:
        return summary.select("*", F.lit(0.0).alias("low"), F.lit(0.0).alias("high")).where(F.lit(False))
    full, rest = divmod(n, block)

    def draw(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.concatenate([[0.0], np.cumsum(np.resize(gaps, n + block))])
        for batch in batches:
            for number in batch["id"]:
                starts = np.random.default_rng(int(number)).integers(0, n, (RESAMPLES_AT_ONCE, full + 1))
                whole, last = starts[:, :full], starts[:, full]
                total = (sums[whole + block] - sums[whole]).sum(axis=1) + sums[last + rest] - sums[last]
                yield pd.DataFrame({"mean": total / n})

    means = days.sparkSession.range(-(-resamples // RESAMPLES_AT_ONCE)).mapInPandas(draw, "mean double")
    tail = (1 - confidence) / 2
    limits = means.agg(F.percentile("mean", F.array(F.lit(tail), F.lit(1 - tail))).alias("_limits")).first()[0]
    return summary.select("*", F.lit(limits[0]).alias("low"), F.lit(limits[1]).alias("high"))
