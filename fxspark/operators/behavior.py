"""Volatility and trend buckets per currency.

Volatility is the mean absolute daily percent return; trend strength is the
share of returns above zero, flat days included in the denominator. Both are
rounded to 5 places before bucketing. Both metrics come from one aggregate
over one scan of the returns.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxspark.functions import sql_fragments as q
from fxspark.operators.series import RATE, SYMBOL, percent_change, streak_flags
from fxspark.operators.streaks import COUNT_TYPE, mean_of
from fxspark.schemas import METRIC5_TYPE

# Bucket labels and their default thresholds.
VOLATILE = "Volatile"
STABLE = "Stable"
TRENDING_UP = "Trending Up"
NEUTRAL = "Neutral"
REVERTING = "Reverting/Downward"


def _dec(value: float | Decimal) -> Column:
    return F.lit(Decimal(str(value)))


def volatility_cluster(c: Column, above: float | Decimal = 1) -> Column:
    """``Volatile`` when strictly above ``above``, otherwise ``Stable``."""
    return F.when(c > _dec(above), F.lit(VOLATILE)).otherwise(F.lit(STABLE))


def trend_cluster(c: Column, up: float | Decimal = Decimal("0.6"), neutral: float | Decimal = Decimal("0.5")) -> Column:
    """``Trending Up`` from ``up``, ``Neutral`` from ``neutral``, else ``Reverting/Downward``."""
    return (
        F.when(c >= _dec(up), F.lit(TRENDING_UP))
        .when(c >= _dec(neutral), F.lit(NEUTRAL))
        .otherwise(F.lit(REVERTING))
    )


def behavior_metrics(rates: DataFrame, on_zero: str = "error") -> DataFrame:
    """Per currency with at least one return: volatility and trend strength.

    With ``on_zero="skip"`` a currency whose series has a zero rate before its
    last row is left out instead of failing the job.
    """
    flags = streak_flags(rates).where(F.col("prev_rate").isNotNull())
    prev = F.col("prev_rate")
    pct = percent_change(F.col(RATE), prev, "previous rate", "null" if on_zero == "skip" else "error")
    agg = flags.groupBy(SYMBOL).agg(
        F.sum(F.abs(pct)).alias("_abs"),
        F.count(F.lit(1)).alias("_returns"),
        F.sum(F.when(F.col(RATE) > prev, 1).otherwise(0)).alias("_ups"),
        F.max(F.when(prev == 0, 1).otherwise(0)).alias("_zero"),
    )
    if on_zero == "skip":
        agg = agg.where(F.col("_zero") == 0)
    return agg.select(
        SYMBOL,
        mean_of(F.col("_abs"), F.col("_returns"), 5).cast(METRIC5_TYPE).alias("avg_daily_volatility"),
        mean_of(F.col("_ups").cast(COUNT_TYPE), F.col("_returns"), 5).cast(METRIC5_TYPE).alias("net_trend_strength"),
    )


def behavior_clusters(
    rates: DataFrame,
    above: float | Decimal = 1,
    up: float | Decimal = Decimal("0.6"),
    neutral: float | Decimal = Decimal("0.5"),
    on_zero: str = "error",
) -> DataFrame:
    """Bucket each currency by volatility and trend, strongest trend first."""
    m = behavior_metrics(rates, on_zero)
    return m.select(
        SYMBOL,
        "avg_daily_volatility",
        "net_trend_strength",
        volatility_cluster(F.col("avg_daily_volatility"), above).alias("volatility_cluster"),
        trend_cluster(F.col("net_trend_strength"), up, neutral).alias("trend_cluster"),
    ).orderBy(F.desc("net_trend_strength"), F.desc("avg_daily_volatility"), SYMBOL)


def _behavior_sql(skip_zero: bool) -> str:
    pct = q.pct_scaled("exchange_rate", "prev_rate")
    guarded = pct if skip_zero else f"CASE WHEN prev_rate = 0 THEN error('zero previous rate') ELSE {pct} END"
    keep = (
        "WHERE currency_symbol NOT IN (SELECT currency_symbol FROM flags WHERE prev_rate = 0)" if skip_zero else ""
    )
    vol = q.to_decimal(q.div_half_away("sum(abs(p))", "count(*) * CAST(10000000000 AS HUGEINT)"), 5)
    trend = q.to_decimal(
        q.div_half_away("sum(CASE WHEN exchange_rate > prev_rate THEN 1 ELSE 0 END) * 100000", "count(*)"), 5
    )
    return q.with_ctes(q.FLAGS) + f"""
, returns AS (
  SELECT currency_symbol, exchange_rate, prev_rate, {guarded} AS p
  FROM flags WHERE prev_rate IS NOT NULL
),
metrics AS (
  SELECT currency_symbol, {vol} AS avg_daily_volatility, {trend} AS net_trend_strength
  FROM returns {keep} GROUP BY currency_symbol
)
SELECT currency_symbol, avg_daily_volatility, net_trend_strength,
       CASE WHEN avg_daily_volatility > 1 THEN 'Volatile' ELSE 'Stable' END AS volatility_cluster,
       CASE WHEN net_trend_strength >= 0.6 THEN 'Trending Up'
            WHEN net_trend_strength >= 0.5 THEN 'Neutral'
            ELSE 'Reverting/Downward' END AS trend_cluster
FROM metrics
ORDER BY net_trend_strength DESC, avg_daily_volatility DESC, currency_symbol"""


# DuckDB statements stating the buckets over the ``exchange_rates`` view.
BEHAVIOR_CLUSTERS_SQL = _behavior_sql(skip_zero=False)
BEHAVIOR_CLUSTERS_SKIP_ZERO_SQL = _behavior_sql(skip_zero=True)
