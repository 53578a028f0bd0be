"""Every delivered rate with the time span in which it was the latest known."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxspark.operators.feed import rate_candidates
from fxspark.operators.series import DATE, RATE, SYMBOL
from fxspark.schemas import RATE_TYPE


def rate_versions(feed: DataFrame, rates: DataFrame) -> DataFrame:
    """One row per span in which the known rate of a (symbol, date) stays the same.

    The stored rate, if any, is known from the start (``known_from`` is null).
    After that the rate known at a moment is that of the last valid feed line
    landed by then, whether its file loaded or not. An equal rate delivered
    again starts no span; a return to an earlier rate does. ``known_until`` is
    null for the last span.

    All steps read each key's lines in the order of delivery, so rates and lines
    are shuffled and sorted once. Where a line or stored row is there in several
    copies, one counts.
    """
    key = [SYMBOL, DATE]
    delivered = rate_candidates(feed).select(
        *key, RATE, F.col("landed_at").alias("known_from"), F.lit(True).alias("_delivered"), "source_file", "line_no", F.col(RATE).alias("_copy")
    )
    stored = rates.dropna(subset=[*key, RATE]).select(
        *key, F.col(RATE).cast(RATE_TYPE).alias(RATE), F.lit(False).alias("_delivered"), (-F.col(RATE)).cast(RATE_TYPE).alias("_copy")
    )
    in_time = Window.partitionBy(*key).orderBy("known_from", "_delivered", "source_file", "line_no", "_copy")
    landing = F.struct("known_from", "_delivered")
    known = delivered.unionByName(stored, allowMissingColumns=True).withColumn("_next", F.lead(landing).over(in_time))
    # Lines that land together are one delivery, of which the last line counts.
    last_lines = known.where(~landing.eqNullSafe(F.col("_next"))).withColumn("_before", F.lag(RATE).over(in_time))
    return last_lines.where(~F.col(RATE).eqNullSafe(F.col("_before"))).select(
        *key,
        F.row_number().over(in_time).cast("long").alias("version"),
        RATE,
        "known_from",
        F.lead("known_from").over(in_time).alias("known_until"),
    )


def rates_known_at(versions: DataFrame, moment: dt.datetime | Column) -> DataFrame:
    """The series as it was known at a past moment."""
    moment = moment if isinstance(moment, Column) else F.lit(moment)
    begun = F.col("known_from").isNull() | (F.col("known_from") <= moment)
    lasts = F.col("known_until").isNull() | (F.col("known_until") > moment)
    return versions.where(begun & lasts).select(SYMBOL, DATE, RATE)
