"""Streak summaries of successive stretches of a series that merge into that of the whole.

A stretch keeps its first and last rate, the rising runs that touch its two ends,
and sums over the streaks between them. That is all that its neighbours can
change, so merging is associative: summaries of years give the momentum metrics
without the rates, and a late rate changes the summary of its own year only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxspark.operators.series import DATE, RATE, SYMBOL, observations
from fxspark.operators.streaks import COUNT_TYPE, mean_of, streak_gain

PERIOD = "period"
SUMMARY_TYPE = (
    "struct<first: decimal(18,6), last: decimal(18,6), is_run: boolean, "
    "head_rises: bigint, head_start: decimal(18,6), head_end: decimal(18,6), tail_rises: bigint, tail_start: decimal(18,6), "
    "length: decimal(20,0), gain: decimal(38,15), streaks: bigint>"
)


def _summary(**fields: Column) -> Column:
    return F.struct(*[value.alias(name) for name, value in fields.items()]).cast(SUMMARY_TYPE)


def of_one(rate: Column) -> Column:
    """The summary of a single rate: a run without a rise."""
    none, zero = F.lit(None), F.lit(0)
    return _summary(
        first=rate, last=rate, is_run=F.lit(True), head_rises=zero, head_start=none, head_end=rate,
        tail_rises=zero, tail_start=none, length=zero, gain=zero, streaks=zero,
    )


def _add(sums: list[Column], when: Column, rises: Column, start: Column, end: Column) -> list[Column]:
    """Length, gain and number of streaks with one more, if there is one."""
    counts = when & (rises > 0)
    more = [rises + 1, streak_gain(start, end), F.lit(1)]
    return [total + F.when(counts, value).otherwise(0) for total, value in zip(sums, more, strict=True)]


def merge(a: Column, b: Column) -> Column:
    """The summary of stretch ``a`` followed by stretch ``b``."""
    up = b["first"] > a["last"]
    rises = a["tail_rises"] + 1 + b["head_rises"]
    start = F.coalesce(a["tail_start"], b["first"])
    sums = [a[name] + b[name] for name in ("length", "gain", "streaks")]
    # A run inside both stretches is a finished streak once no end of theirs touches it.
    inner_a, inner_b = ~a["is_run"], ~b["is_run"]
    sums = _add(sums, up & inner_a & inner_b, rises, start, b["head_end"])
    sums = _add(sums, ~up & inner_a, a["tail_rises"], a["tail_start"], a["last"])
    sums = _add(sums, ~up & inner_b, b["head_rises"], b["head_start"], b["head_end"])
    grows_head, grows_tail = up & a["is_run"], up & b["is_run"]
    return _summary(
        first=a["first"],
        last=b["last"],
        is_run=up & a["is_run"] & b["is_run"],
        head_rises=F.when(grows_head, rises).otherwise(a["head_rises"]),
        head_start=F.when(grows_head, start).otherwise(a["head_start"]),
        head_end=F.when(grows_head, b["head_end"]).otherwise(a["head_end"]),
        tail_rises=F.when(grows_tail, rises).otherwise(b["tail_rises"]),
        tail_start=F.when(grows_tail, start).otherwise(b["tail_start"]),
        length=sums[0],
        gain=sums[1],
        streaks=sums[2],
    )


def _merged(summaries: Column) -> Column:
    """The summary of an array of neighbouring stretches, in order."""
    return F.aggregate(F.slice(summaries, F.lit(2), F.size(summaries)), summaries[0], merge)


def period_of(date: Column | str) -> Column:
    """The calendar year that a date belongs to."""
    return F.year(date)


def summarise_periods(rates: DataFrame) -> DataFrame:
    """One summary per currency and year, from at most 366 rates each."""
    rows = observations(rates).groupBy(SYMBOL, period_of(DATE).alias(PERIOD))
    series = rows.agg(F.sort_array(F.collect_list(F.struct(DATE, RATE))).alias("_series"))
    return series.select(SYMBOL, PERIOD, _merged(F.transform("_series", lambda row: of_one(row[RATE]))).alias("summary"))


def metrics_from_summaries(summaries: DataFrame) -> DataFrame:
    """Mean streak length and gain of every currency with a rise, as ``momentum_metrics`` gives them."""
    whole = summaries.groupBy(SYMBOL).agg(F.sort_array(F.collect_list(F.struct(PERIOD, "summary"))).alias("_all"))
    s = F.col("_whole")
    sums = [s[name] for name in ("length", "gain", "streaks")]
    sums = _add(sums, F.lit(True), s["head_rises"], s["head_start"], s["head_end"])
    sums = _add(sums, ~s["is_run"], s["tail_rises"], s["tail_start"], s["last"])
    totals = whole.select(SYMBOL, _merged(F.transform("_all", lambda row: row["summary"])).alias("_whole")).select(
        SYMBOL, sums[0].cast(COUNT_TYPE).alias("_length"), sums[1].alias("_gain"), sums[2].alias("_streaks")
    )
    return totals.where(F.col("_streaks") > 0).select(
        SYMBOL,
        mean_of(F.col("_length"), F.col("_streaks"), 4).alias("avg_cons_pos_days"),
        mean_of(F.col("_gain"), F.col("_streaks"), 4).alias("avg_cons_perc_change"),
    )
