"""Alerts on long rising streaks while feed files arrive.

Each micro-batch is loaded into the store as in ``feed_stream``. Then the
currencies that gained rates are followed through the batch's runs in landing
order, and every run after which such a currency ends in a long streak makes an
alert, unless the streak's start was alerted before. How the landed copies are
dealt into micro-batches therefore never changes the alerts.

Alerts are written as partition ``load_batch=k``. A micro-batch that runs again
after a failure replaces its own partition, so no alert is lost or repeated.
"""

from __future__ import annotations

from bisect import insort

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from fxspark.sources.tables import BATCH, RateStore, store_path, store_rates, write_batch
from fxspark.streaming.feed_stream import load_micro_batch, run_batches

SYMBOL, DATE, RATE = "currency_symbol", "rate_date", "exchange_rate"
ALERTS = "alerts"
ALERT_COLUMNS = [SYMBOL, "start_date", "end_date", "streak_length", "source_file", "landed_at"]
ALERT_SCHEMA = f"{SYMBOL} string, start_date date, end_date date, streak_length bigint, source_file string, landed_at timestamp"


def last_streak(series: list[tuple]) -> tuple[int, object]:
    """Length (base day included) and first risen date of the streak at the end of (date, rate) pairs."""
    first = len(series) - 1
    while first > 0 and series[first][1] > series[first - 1][1]:
        first -= 1
    rises = len(series) - 1 - first
    return (rises + 1, series[first + 1][0]) if rises else (0, None)


def alerts_of_batch(rates: DataFrame, batch: int, days: int) -> DataFrame:
    """Alerts that the runs of a store batch make, given all stored rates of their currencies."""

    def follow(rows: pd.DataFrame) -> pd.DataFrame:
        old = rows[rows[BATCH] < batch]
        series = sorted(dict(zip(old[DATE], old[RATE], strict=True)).items())
        found, starts = [], set()
        for (landed_at, name), run in rows[rows[BATCH] == batch].groupby(["landed_at", "source_file"]):
            for row in zip(run[DATE], run[RATE], strict=True):
                insort(series, row)
            length, start = last_streak(series)
            if length >= days and start not in starts:
                starts.add(start)
                found.append((rows[SYMBOL].iloc[0], start, series[-1][0], length, name, landed_at))
        return pd.DataFrame(found, columns=ALERT_COLUMNS)

    # Whole millionths and microseconds compare and travel exactly.
    exact = rates.select(
        SYMBOL, DATE, (F.col(RATE) * 1_000_000).cast("long").alias(RATE), "source_file", F.unix_micros("landed_at").alias("landed_at"), BATCH
    )
    found = exact.groupBy(SYMBOL).applyInPandas(follow, ALERT_SCHEMA.replace("timestamp", "bigint"))
    return found.withColumn("landed_at", F.timestamp_micros("landed_at"))


def read_alerts(spark: SparkSession, store: RateStore | str) -> DataFrame:
    """All alerts made so far, with the store batch that made them."""
    schema = f"{ALERT_SCHEMA}, {BATCH} bigint"
    try:
        return spark.read.schema(schema).parquet(store_path(store, ALERTS))
    except AnalysisException:
        return spark.createDataFrame([], schema)


def load_and_alert(spark: SparkSession, store: RateStore | str, days: int):
    """The ``foreachBatch`` function that loads one micro-batch and writes its alerts."""
    load = load_micro_batch(spark, store)

    def step(batch: DataFrame, batch_id: int) -> None:
        load(batch, batch_id)
        number = batch_id + 1
        rates = store_rates(spark, store).where(F.col(BATCH) <= number)
        gained = rates.where(F.col(BATCH) == number).select(SYMBOL).distinct()
        found = alerts_of_batch(rates.join(gained, SYMBOL, "left_semi"), number, days)
        before = read_alerts(spark, store).where(F.col(BATCH) < number)
        write_batch(found.join(before, [SYMBOL, "start_date"], "left_anti"), store, ALERTS, number)

    return step


def run_alert_stream(spark: SparkSession, stream: DataFrame, store: RateStore | str, checkpoint: str, days: int = 5) -> None:
    """Load everything available on ``stream``, alert on streaks of ``days`` days or more, then stop."""
    run_batches(stream, load_and_alert(spark, store, days), checkpoint)
