"""Keeping wildly wrong rates out of the stored series, where they would stay forever."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxspark.operators.feed import delivery_order, rate_candidates
from fxspark.operators.series import DATE, RATE, SYMBOL, by_date, observations

KEY = [SYMBOL, DATE]
FACTOR, NEIGHBOURS = 5, 5


def plausible(rate: str, factor: int) -> Column:
    """Whether a rate is above zero and within ``factor`` of the row's norm; without a norm it is not."""
    rate = F.col(rate)
    return F.coalesce((rate > 0) & (rate * factor >= F.col("norm")) & (rate <= F.col("norm") * factor), F.lit(False))


def with_norm(rates: DataFrame, neighbours: int = NEIGHBOURS) -> DataFrame:
    """Add ``norm``: the median positive rate of the rows up to ``neighbours`` before and after.

    Of an even number of rates the lower middle one counts. A few wrong rates in
    a row therefore do not move the norm.
    """
    around = by_date().rowsBetween(-neighbours, neighbours)
    near = F.sort_array(F.collect_list(F.when(F.col(RATE) > 0, F.col(RATE))).over(around))
    rows = observations(rates).withColumn("_near", near)
    return rows.select(*KEY, RATE, F.get("_near", ((F.size("_near") - 1) / 2).cast("int")).alias("norm"))


def screen_rates(judged: DataFrame, feed: DataFrame, factor: int = FACTOR) -> DataFrame:
    """Every row of ``judged`` (rates with their norm) with the implausible rates repaired.

    A repair is the first plausible rate that the feed delivered for the symbol
    and date. ``replaced_rate`` is the implausible rate; ``exchange_rate`` is null
    where no delivery can repair it.
    """
    wrong = judged.where(~plausible(RATE, factor)).select(*KEY, "norm")
    lines = rate_candidates(feed).join(wrong, KEY).where(plausible(RATE, factor))
    repairs = lines.groupBy(*KEY).agg(F.min(delivery_order(RATE)).alias("_first"))
    fine = plausible(RATE, factor)
    return judged.join(repairs.select(*KEY, F.col(f"_first.{RATE}").alias("_repair")), KEY, "left").select(
        *KEY, F.when(fine, F.col(RATE)).otherwise(F.col("_repair")).alias(RATE), F.when(~fine, F.col(RATE)).alias("replaced_rate")
    )


def write_screened(rates: DataFrame, feed: DataFrame, folder: str, factor: int = FACTOR) -> tuple[DataFrame, DataFrame]:
    """Write the screened series and the quarantine table under ``folder``; returns both.

    The quarantine table holds every implausible rate with what replaced it, null
    where the row was left out.
    """
    spark = rates.sparkSession
    with_norm(rates).write.parquet(f"{folder}/judged")
    screened = screen_rates(spark.read.parquet(f"{folder}/judged"), feed, factor)
    screened.write.parquet(f"{folder}/screened")
    rows = spark.read.parquet(f"{folder}/screened")
    caught = rows.where(F.col("replaced_rate").isNotNull())
    caught.select(*KEY, F.col("replaced_rate").alias(RATE), F.col(RATE).alias("repaired_rate")).write.parquet(f"{folder}/quarantine")
    return rows.where(F.col(RATE).isNotNull()), spark.read.parquet(f"{folder}/quarantine")
