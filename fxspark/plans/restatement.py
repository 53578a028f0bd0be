"""Corrected and late rates: the series as last delivered, and the past reports that it changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxspark.operators.feed import DELIVERY_ORDER, rate_candidates
from fxspark.operators.series import DATE, RATE, SYMBOL, observations
from fxspark.plans.history import backfill_reports


def corrected_rates(feed: DataFrame, rates: DataFrame) -> DataFrame:
    """The stored series with each rate replaced by its last valid delivery.

    Covers the stored currencies up to the last stored date; deliveries for
    dates that the series lacks are added.
    """
    last_day = rates.agg(F.max(DATE)).first()[0]
    delivered = (
        rate_candidates(feed)
        .where(F.col(DATE) <= F.lit(last_day).cast("date"))
        .groupBy(SYMBOL, DATE)
        .agg(F.max_by(RATE, F.struct(*DELIVERY_ORDER)).alias("_delivered"))
        .join(rates.select(SYMBOL).distinct(), [SYMBOL], "left_semi")
    )
    return (
        observations(rates)
        .join(delivered, [SYMBOL, DATE], "full_outer")
        .select(SYMBOL, DATE, F.coalesce("_delivered", RATE).alias(RATE))
    )


def restated_reports(published: DataFrame, corrected: DataFrame, n: int = 10) -> DataFrame:
    """Rows of past daily reports that differ between two versions of the series.

    Both are reported for every day from the first to the last date of
    ``published``. A currency that only one report lists has nulls on the
    other side.
    """
    days = published.agg(F.min(DATE), F.max(DATE)).first()

    def report(rates: DataFrame, name: str) -> DataFrame:
        return backfill_reports(rates, days[0], days[1], n).select(
            "report_date",
            SYMBOL,
            F.col("avg_cons_perc_change").alias(f"{name}_change"),
            F.col("avg_cons_perc_change_rank").alias(f"{name}_rank"),
        )

    both = report(published, "published").join(report(corrected, "restated"), ["report_date", SYMBOL], "full_outer")
    same = F.col("published_change").eqNullSafe(F.col("restated_change")) & F.col("published_rank").eqNullSafe(
        F.col("restated_rank")
    )
    return both.where(~same).select(
        "report_date", SYMBOL, "published_change", "restated_change", "published_rank", "restated_rank"
    )
