"""Rising streaks and the momentum metrics built on them.

A streak is a maximal run of consecutive rises in a series. Its length is the
number of rises plus one (the base day). Its ``start_rate`` and
``start_date`` are those of its first *risen* row, so a one-rise streak gains
0%; ``base_rate`` is the rate of the row before the first rise.

All aggregates here are partial (map-side) aggregates: a long streak or a
currency with many streaks is reduced inside each task before any shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxspark.operators.series import DATE, RATE, SYMBOL, percent_change, streak_flags
from fxspark.functions import sql_fragments as q

COUNT_TYPE = "decimal(20,0)"


def streaks_from_flags(flags: DataFrame, min_increases: int = 1) -> DataFrame:
    """One row per rising streak of the flagged series."""
    rises = flags.where(F.col("is_increase") == 1)
    streaks = rises.groupBy(SYMBOL, "streak_group").agg(
        F.count(F.lit(1)).alias("_rises"),
        F.min(DATE).alias("start_date"),
        F.max(DATE).alias("end_date"),
        F.min_by(RATE, DATE).alias("start_rate"),
        F.max_by(RATE, DATE).alias("end_rate"),
        F.min_by("prev_rate", DATE).alias("base_rate"),
    )
    return streaks.where(F.col("_rises") >= min_increases).select(
        SYMBOL,
        "streak_group",
        (F.col("_rises") + 1).cast("long").alias("streak_length"),
        "start_date",
        "end_date",
        "start_rate",
        "end_rate",
        "base_rate",
    )


def positive_streaks(rates: DataFrame, min_increases: int = 1) -> DataFrame:
    """List every rising streak with its length, first and last risen day and rates."""
    streaks = streaks_from_flags(streak_flags(rates), min_increases)
    return streaks.drop("base_rate")


def mean_of(total: Column, count: Column, places: int) -> Column:
    """total / count rounded half away from zero, as decimal(38, places).

    Both sides are decimals, so the quotient keeps at least 15 places before
    the final rounding and is never a binary float.
    """
    return F.round(total / count.cast(COUNT_TYPE), places).cast(f"decimal(38,{places})")


def streak_gain(start: Column, end: Column) -> Column:
    """Percent gain of a streak from ``start`` to ``end``; a zero start fails."""
    return percent_change(end, start, "streak start rate")


def metrics_from_streaks(streaks: DataFrame, from_base: bool = False) -> DataFrame:
    """Mean streak length and mean streak gain per currency, 4 places."""
    start = F.col("base_rate") if from_base else F.col("start_rate")
    per_currency = streaks.groupBy(SYMBOL).agg(
        F.sum("streak_length").cast(COUNT_TYPE).alias("_length"),
        F.sum(streak_gain(start, F.col("end_rate"))).alias("_gain"),
        F.count(F.lit(1)).alias("_streaks"),
    )
    return per_currency.select(
        SYMBOL,
        mean_of(F.col("_length"), F.col("_streaks"), 4).alias("avg_cons_pos_days"),
        mean_of(F.col("_gain"), F.col("_streaks"), 4).alias("avg_cons_perc_change"),
    )


def momentum_metrics(rates: DataFrame, from_base: bool = False) -> DataFrame:
    """Per currency with a rise: mean streak length and mean streak gain.

    With ``from_base=True`` a streak's gain is measured from the row before
    its first rise instead of from the first rise.
    """
    streaks = streaks_from_flags(streak_flags(rates))
    return metrics_from_streaks(streaks, from_base)


def gain_today_and_before(
    rates: DataFrame, cutoff: dt.date | Column
) -> DataFrame:
    """Mean streak gain on all rows and on rows dated before ``cutoff``, in one pass.

    Rise flags and streak ids only look backward, so the streaks of the rows
    before the cutoff are the streaks of the full series truncated at the
    cutoff. One scan, one shuffle and one window therefore serve both
    horizons. Columns: symbol, ``avg_cons_perc_change`` (null when the
    currency never rises) and ``before_perc_change`` (null when it had no rise
    before the cutoff).
    """
    cut = cutoff if isinstance(cutoff, Column) else F.lit(cutoff).cast("date")
    flags = streak_flags(rates)
    rises = flags.where(F.col("is_increase") == 1)
    early = F.col(DATE) < cut
    streaks = rises.groupBy(SYMBOL, "streak_group").agg(
        F.min_by(RATE, DATE).alias("start_rate"),
        F.max_by(RATE, DATE).alias("end_rate"),
        F.min_by(F.when(early, F.col(RATE)), F.when(early, F.col(DATE))).alias("early_start"),
        F.max_by(F.when(early, F.col(RATE)), F.when(early, F.col(DATE))).alias("early_end"),
    )
    per_currency = streaks.groupBy(SYMBOL).agg(
        F.sum(streak_gain(F.col("start_rate"), F.col("end_rate"))).alias("_gain"),
        F.count(F.lit(1)).alias("_streaks"),
        F.sum(streak_gain(F.col("early_start"), F.col("early_end"))).alias("_early_gain"),
        F.count("early_start").alias("_early_streaks"),
    )
    return per_currency.select(
        SYMBOL,
        mean_of(F.col("_gain"), F.col("_streaks"), 4).alias("avg_cons_perc_change"),
        F.when(
            F.col("_early_streaks") > 0,
            mean_of(F.col("_early_gain"), F.col("_early_streaks"), 4),
        ).alias("before_perc_change"),
    )


# DuckDB statements stating the streak and metric results over ``exchange_rates``.
POSITIVE_STREAKS_SQL = q.with_ctes(q.FLAGS, q.STREAKS) + """
SELECT currency_symbol, streak_group, streak_length, start_date, end_date, start_rate, end_rate FROM streaks"""

MOMENTUM_METRICS_SQL = q.with_ctes(q.FLAGS, q.STREAKS, q.metrics()) + """
SELECT currency_symbol, avg_cons_pos_days, avg_cons_perc_change FROM metrics"""

MOMENTUM_METRICS_FROM_BASE_SQL = q.with_ctes(q.FLAGS, q.STREAKS, q.metrics("base_rate")) + """
SELECT currency_symbol, avg_cons_pos_days, avg_cons_perc_change FROM metrics"""
