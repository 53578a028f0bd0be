"""Competition ranks over one row per currency, and top-n filters.

A rank is 1 plus the number of rows with a strictly greater value, so ties
share a rank and leave gaps. A global rank orders one row per currency in a
single task. That input has a hard bound from the table rules: a symbol has
at most 3 characters, so the number of currencies is bounded by the symbol
alphabet cubed however long the history grows, and every history-sized step
(series kernel, streak and metric aggregates) is distributed before it. When
the rank is only used through ``rank <= n``, Catalyst inserts a per-partition
group limit before the single-partition exchange, so only the top rows of
each partition travel. Ranks per day (histories) are partitioned by day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_desc(value: str, partition_by: list[str] | None = None) -> Column:
    """Rank by ``value`` descending; nulls sort last and do not shift other ranks."""
    w = Window.orderBy(F.col(value).desc_nulls_last())
    if partition_by:
        w = Window.partitionBy(*partition_by).orderBy(F.col(value).desc_nulls_last())
    return F.when(F.col(value).isNotNull(), F.rank().over(w).cast("long"))


def rank_momentum(metrics: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
    """Add ``avg_cons_pos_days_rank`` and ``avg_cons_perc_change_rank``."""
    return metrics.withColumn(
        "avg_cons_pos_days_rank", rank_desc("avg_cons_pos_days", partition_by)
    ).withColumn("avg_cons_perc_change_rank", rank_desc("avg_cons_perc_change", partition_by))


def top_ranked(df: DataFrame, rank_col: str, n: int) -> DataFrame:
    """Rows ranked ``n`` or better, ties included (never a plain ``limit``)."""
    return df.where(F.col(rank_col) <= n)
