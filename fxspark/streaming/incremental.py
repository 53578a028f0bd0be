"""Momentum metrics kept up to date as rate rows stream in, late rows included.

The state is one streak summary per currency and year (see
``operators.streak_summaries``) and the rates themselves, filed by year. Each
micro-batch

1. appends its rows to the years they belong to;
2. summarises the currency years it touched again, reading those years only;
3. writes their summaries as partition ``batch=k``.

The latest summaries of all years merge into the current metrics, so a late row
that splits or joins streaks is fully reflected at the cost of one year. A
re-executed micro-batch overwrites its own partitions, so a restart repeats nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from fxspark.operators.ranking import rank_momentum
from fxspark.operators.streak_summaries import (
    PERIOD,
    SUMMARY_TYPE,
    metrics_from_summaries,
    period_of,
    summarise_periods,
)
from fxspark.plans.momentum import RANKING_COLUMNS
from fxspark.schemas import RATES_SCHEMA
from fxspark.streaming.feed_stream import run_batches

SYMBOL = "currency_symbol"
DATE = "rate_date"
BATCH = "batch"

SERIES_STATE_SCHEMA = T.StructType(
    [*RATES_SCHEMA.fields, T.StructField(PERIOD, T.IntegerType()), T.StructField(BATCH, T.LongType())]
)
SUMMARIES_STATE_SCHEMA = f"{SYMBOL} string, {PERIOD} int, summary {SUMMARY_TYPE}, {BATCH} bigint"


def _write_partition(df: DataFrame, path: str, batch: int, *by: str) -> None:
    (
        df.withColumn(BATCH, F.lit(batch).cast("long"))
        .hint("rebalance", *(by or [SYMBOL]))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*by, BATCH)
        .parquet(path)
    )


def _read(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def update_metrics(spark: SparkSession, rows: DataFrame, state: str, batch: int) -> None:
    """Fold one batch of rate rows into the kept series and summaries."""
    series_path = f"{state}/series"
    known = rows.where(F.col(SYMBOL).isNotNull() & F.col(DATE).isNotNull()).withColumn(PERIOD, period_of(DATE))
    _write_partition(known.select(*RATES_SCHEMA.fieldNames(), PERIOD), series_path, batch, PERIOD)
    touched = known.select(SYMBOL, PERIOD).distinct()
    # The few years of the batch choose the folders that are read.
    years = [row[PERIOD] for row in touched.select(PERIOD).distinct().toLocalIterator()]
    series = _read(spark, series_path, SERIES_STATE_SCHEMA).where(F.col(PERIOD).isin(years) & (F.col(BATCH) <= batch))
    summaries = summarise_periods(series.join(touched, [SYMBOL, PERIOD], "left_semi").select(*RATES_SCHEMA.fieldNames()))
    _write_partition(summaries, f"{state}/summaries", batch)


def current_ranking(spark: SparkSession, state: str) -> DataFrame:
    """Momentum ranking over the latest summaries of every currency."""
    kept = _read(spark, f"{state}/summaries", SUMMARIES_STATE_SCHEMA)
    latest = kept.groupBy(SYMBOL, PERIOD).agg(F.max_by("summary", BATCH).alias("summary"))
    return rank_momentum(metrics_from_summaries(latest)).select(*RANKING_COLUMNS)


def read_rate_stream(spark: SparkSession, folder: str, file_glob: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """A stream of rate rows from Parquet files arriving in ``folder``."""
    reader = spark.readStream.schema(RATES_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def run_incremental_metrics(spark: SparkSession, stream: DataFrame, state: str, checkpoint: str) -> None:
    """Process everything available on ``stream`` into the metrics state, then stop."""

    def fold(batch: DataFrame, batch_id: int) -> None:
        update_metrics(spark, batch, state, batch_id)

    run_batches(stream, fold, checkpoint)
