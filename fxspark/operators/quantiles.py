"""Quantiles of daily returns for any period, from small sketches kept by month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxspark.operators.series import DATE, SYMBOL, daily_returns

MONTH = "month"
#: Sketches of up to about this many returns are exact; beyond that a quantile's rank is off by under 1 %.
SKETCH_SIZE = 400


def monthly_sketches(rates: DataFrame) -> DataFrame:
    """A sketch of the daily percent returns of every currency and month.

    A sketch has a few kilobytes however many returns it has seen, so later
    questions about any span of months never read the rates again.
    """
    month = F.trunc(DATE, "month").alias(MONTH)
    change = F.col("pct_change").cast("double")
    return daily_returns(rates).groupBy(SYMBOL, month).agg(F.kll_sketch_agg_double(change, SKETCH_SIZE).alias("sketch"))


def return_quantiles(sketches: DataFrame, by: list[Column | str], shares: dict[str, float]) -> DataFrame:
    """Quantiles of all returns behind the sketches of each group.

    ``by`` names the groups, such as the symbol and the year of the month, and
    ``shares`` the result columns with the share of returns at or below each.
    """
    merged = sketches.groupBy(*by).agg(F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("_all"))
    names = [c for c in merged.columns if c != "_all"]
    found = {name: F.kll_sketch_get_quantile_double("_all", F.lit(share)) for name, share in shares.items()}
    return merged.select(*names, F.kll_sketch_get_n_double("_all").alias("returns"), *[v.alias(k) for k, v in found.items()])
