"""Continuous feed loading with Structured Streaming.

Landed feed files arrive in a folder. Each micro-batch holds the landed
copies that arrived since the last one; they are loaded in landing order with
the same set-based run logic as the batch replay. Micro-batch ``k`` becomes
store batch ``k + 1`` (batch 0 holds the seeded tables):

- the streaming checkpoint records which files each micro-batch read, so a
  restart neither skips nor re-reads a file;
- a micro-batch that is re-executed after a failure writes the same store
  partitions again (dynamic partition overwrite), so nothing is stored twice;
- runs already in the run ledger are skipped, so a copy delivered twice loads
  once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxspark.plans.loading import RUN_KEYS, load_batch, read_ledger
from fxspark.schemas import FEED_SCHEMA
from fxspark.sources.feed import FEED_COLUMNS
from fxspark.sources.tables import BATCH, RateStore


def read_feed_stream(spark: SparkSession, folder: str, file_glob: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """A stream of landed feed lines from Parquet files arriving in ``folder``."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder).select(*FEED_COLUMNS)


def load_micro_batch(spark: SparkSession, store: RateStore | str):
    """The ``foreachBatch`` function that loads one micro-batch into ``store``."""

    def load(batch: DataFrame, batch_id: int) -> None:
        number = batch_id + 1
        done = read_ledger(spark, store).where(F.col(BATCH) < number).select(*RUN_KEYS)
        pending = batch.join(done, RUN_KEYS, "left_anti")
        load_batch(spark, pending, store, number)

    return load


def run_batches(stream: DataFrame, step: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Call ``step`` for each micro-batch of everything available on ``stream``, then stop.

    Progress is kept in ``checkpoint``, so a later call takes only files that
    arrived since.
    """
    query = (
        stream.writeStream.foreachBatch(step)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_feed_stream(spark: SparkSession, stream: DataFrame, store: RateStore | str, checkpoint: str) -> None:
    """Load everything available on ``stream`` into ``store``, then stop."""
    run_batches(stream, load_micro_batch(spark, store), checkpoint)
