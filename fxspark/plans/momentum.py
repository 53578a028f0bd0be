"""Momentum ranking and the top-n leaderboard."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxspark.functions import sql_fragments as q
from fxspark.operators.ranking import rank_momentum
from fxspark.operators.series import SYMBOL
from fxspark.operators.streaks import momentum_metrics

RANKING_COLUMNS = (
    SYMBOL,
    "avg_cons_pos_days",
    "avg_cons_perc_change",
    "avg_cons_pos_days_rank",
    "avg_cons_perc_change_rank",
)


def momentum_ranking(rates: DataFrame) -> DataFrame:
    """Rank every currency with a rise by mean streak length and by mean streak gain."""
    return rank_momentum(momentum_metrics(rates)).select(*RANKING_COLUMNS)


def leaderboard_from_ranking(ranking: DataFrame, n: int = 5) -> DataFrame:
    """Top ``n`` by mean streak length followed by top ``n`` by mean streak gain.

    Equivalent to a UNION ALL of the two filtered lists, so a currency on both
    lists appears twice as identical rows; ties can make a list longer than
    ``n``. Expanding each row into its two list slots and filtering reads the
    ranking once instead of twice.
    """
    slots = ranking.withColumn("_list", F.explode(F.array(F.lit(1), F.lit(2))))
    keep = ((F.col("_list") == 1) & (F.col("avg_cons_pos_days_rank") <= n)) | (
        (F.col("_list") == 2) & (F.col("avg_cons_perc_change_rank") <= n)
    )
    return slots.where(keep).select(*RANKING_COLUMNS)


def momentum_leaderboard(rates: DataFrame, n: int = 5) -> DataFrame:
    """Leading currencies by mean streak length and by mean streak gain, ties included."""
    return leaderboard_from_ranking(momentum_ranking(rates), n)


# DuckDB statements stating the ranking and leaderboard over ``exchange_rates``.
MOMENTUM_RANKING_SQL = q.with_ctes(q.FLAGS, q.STREAKS, q.metrics(), q.RANKING) + """
SELECT * FROM ranking"""

MOMENTUM_LEADERBOARD_SQL = q.with_ctes(q.FLAGS, q.STREAKS, q.metrics(), q.RANKING) + """
SELECT * FROM ranking WHERE avg_cons_pos_days_rank <= 5
UNION ALL
SELECT * FROM ranking WHERE avg_cons_perc_change_rank <= 5"""
