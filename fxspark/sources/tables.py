"""The stored tables: a folder of Parquet tables, read and written by path.

A *tables folder* holds ``<name>.parquet`` for ``rate_feed``,
``exchange_rates`` and ``currency``. A *rate store* is a writable folder
holding the two typed tables, each partitioned by ``load_batch``: the id of
the load that added the rows (0 for rows seeded from an existing table). Each
row also keeps the landed copy (``source_file``, ``landed_at``) it came from.
Appending one batch writes one partition, so a batch that is redone after a
failure replaces exactly its own rows and nothing else.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from fxspark.schemas import CURRENCY_SCHEMA, RATES_SCHEMA

SYMBOL = "currency_symbol"
DATE = "rate_date"
RATE = "exchange_rate"
BATCH = "load_batch"

CURRENCY = "currency"
RATES = "exchange_rates"
RUNS = "runs"


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` in a tables folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of a tables folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored daily series, typed to the table schema."""
    rates = read_table(spark, tables_dir, RATES)
    return rates.select(SYMBOL, DATE, F.col(RATE).cast(RATES_SCHEMA[RATE].dataType).alias(RATE))


def read_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored currency dimension."""
    return read_table(spark, tables_dir, CURRENCY).select(SYMBOL, "currency_name")


@dataclass(frozen=True)
class RateStore:
    """A writable store folder, optionally layered over read-only base tables.

    With base tables the store never copies them: its partitions hold only
    the rows that loads added, and readers see the base as batch 0. A daily
    load then writes only its own rows, however large the history is.
    """

    path: str
    base_currency: DataFrame | None = None
    base_rates: DataFrame | None = None


def as_store(store: RateStore | str) -> RateStore:
    return store if isinstance(store, RateStore) else RateStore(store)


def store_path(store: RateStore | str, name: str) -> str:
    return f"{as_store(store).path.rstrip('/')}/{name}"


def _empty(spark: SparkSession, schema) -> DataFrame:
    return spark.createDataFrame([], schema)


def _read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return _empty(spark, schema)


# Load provenance kept beside every stored row: the landed copy whose line
# supplied it (null for rows seeded from existing tables).
LINEAGE = (
    T.StructField("source_file", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
)


def _with_batch(schema):
    return T.StructType(list(schema.fields) + list(LINEAGE) + [T.StructField(BATCH, T.LongType(), False)])


def _as_batch_zero(base: DataFrame, columns: list[str]) -> DataFrame:
    return base.select(
        *columns,
        F.lit(None).cast("string").alias("source_file"),
        F.lit(None).cast("timestamp").alias("landed_at"),
        F.lit(0).cast("long").alias(BATCH),
    )


def store_currency(spark: SparkSession, store: RateStore | str, before_batch: int | None = None) -> DataFrame:
    """The store's currency rows (base included), optionally as before ``before_batch``.

    Base rows are not de-duplicated here: key lookups do not need it.
    """
    store = as_store(store)
    df = _read_or_empty(spark, store_path(store, CURRENCY), _with_batch(CURRENCY_SCHEMA))
    if before_batch is not None:
        df = df.where(F.col(BATCH) < before_batch)
    if store.base_currency is not None:
        base = store.base_currency.where(F.col(SYMBOL).isNotNull())
        df = _as_batch_zero(base, [SYMBOL, "currency_name"]).unionByName(df)
    return df


def store_rates(spark: SparkSession, store: RateStore | str, before_batch: int | None = None) -> DataFrame:
    """The store's rate rows (base included), optionally as before ``before_batch``."""
    store = as_store(store)
    df = _read_or_empty(spark, store_path(store, RATES), _with_batch(RATES_SCHEMA))
    if before_batch is not None:
        df = df.where(F.col(BATCH) < before_batch)
    if store.base_rates is not None:
        base = store.base_rates.where(
            F.col(SYMBOL).isNotNull() & F.col(DATE).isNotNull() & F.col(RATE).isNotNull()
        )
        df = _as_batch_zero(base, [SYMBOL, DATE, RATE]).unionByName(df)
    return df


def write_batch(df: DataFrame, store: RateStore | str, name: str, batch: int) -> None:
    """Write ``df`` as partition ``load_batch=batch`` of a store table.

    Dynamic partition overwrite replaces only that partition, so writing the
    same batch twice leaves one copy. Rows are clustered by symbol so each
    output file covers few symbols.
    """
    out = df.withColumn(BATCH, F.lit(batch).cast("long"))
    order = [c for c in (SYMBOL, DATE) if c in out.columns] or [out.columns[0]]
    (
        out.hint("rebalance", order[0])
        .sortWithinPartitions(*order)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH)
        .parquet(store_path(store, name))
    )


def create_store(spark: SparkSession, store: RateStore | str) -> None:
    """Create the store's two tables empty, if absent (currency first)."""
    for name, schema in ((CURRENCY, CURRENCY_SCHEMA), (RATES, RATES_SCHEMA)):
        path = store_path(store, name)
        try:
            spark.read.parquet(path)
        except AnalysisException:
            (
                _empty(spark, _with_batch(schema))
                .write.mode("ignore")
                .partitionBy(BATCH)
                .parquet(path)
            )


def seed_store(spark: SparkSession, store: RateStore | str, currency: DataFrame, rates: DataFrame) -> None:
    """Fill batch 0 of a store from existing currency and rate tables.

    Rows without a key are dropped and a key held twice is kept once (such
    rows are copies), so the store starts with unique keys.
    """
    symbols = (
        currency.where(F.col(SYMBOL).isNotNull())
        .groupBy(SYMBOL)
        .agg(F.min("currency_name").alias("currency_name"))
    )
    series = (
        rates.where(F.col(SYMBOL).isNotNull() & F.col(DATE).isNotNull() & F.col(RATE).isNotNull())
        .groupBy(SYMBOL, DATE)
        .agg(F.min(RATE).alias(RATE))
    )
    no_source = [F.lit(None).cast("string").alias("source_file"), F.lit(None).cast("timestamp").alias("landed_at")]
    write_batch(symbols.select("*", *no_source), store, CURRENCY, 0)
    write_batch(series.select("*", *no_source), store, RATES, 0)

