"""Stored tables registered in the session catalog, with their DDL.

The schemas mirror the typed tables: a currency dimension keyed by a symbol of
at most 3 characters with an optional name of at most 255, and a daily rate
series keyed by (symbol, date) with a ``DECIMAL(18,6)`` rate. Spark enforces
the ``VARCHAR`` lengths on insert; key uniqueness and the foreign key are
enforced by the load (anti joins) before anything is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CURRENCY_DDL = """
CREATE TABLE IF NOT EXISTS {db}.currency (
  currency_symbol VARCHAR(3) NOT NULL,
  currency_name VARCHAR(255)
) USING parquet"""

RATES_DDL = """
CREATE TABLE IF NOT EXISTS {db}.exchange_rates (
  currency_symbol VARCHAR(3) NOT NULL,
  rate_date DATE NOT NULL,
  exchange_rate DECIMAL(18,6) NOT NULL
) USING parquet"""


def create_rate_tables(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create the database and both tables if absent, the dimension first."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}{where}")
    spark.sql(CURRENCY_DDL.format(db=database))
    spark.sql(RATES_DDL.format(db=database))


def drop_rate_tables(spark: SparkSession, database: str) -> None:
    """Drop both tables if present, the rate table (which references the dimension) first."""
    spark.sql(f"DROP TABLE IF EXISTS {database}.exchange_rates")
    spark.sql(f"DROP TABLE IF EXISTS {database}.currency")


def insert_rows(currency: DataFrame, rates: DataFrame, database: str) -> None:
    """Append rows to both tables, the dimension first (two commits)."""
    currency.select("currency_symbol", "currency_name").write.insertInto(f"{database}.currency")
    rates.select("currency_symbol", "rate_date", "exchange_rate").write.insertInto(f"{database}.exchange_rates")


def table_summary(spark: SparkSession, database: str) -> DataFrame:
    """One row per stored table: its name, column list and row count."""
    parts = []
    for name in ("currency", "exchange_rates"):
        table = spark.table(f"{database}.{name}")
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in table.schema.fields)
        parts.append(
            table.groupBy()
            .count()
            .selectExpr(f"'{name}' AS table_name", f"'{columns}' AS columns", "count AS row_count")
        )
    return parts[0].unionByName(parts[1])


# DuckDB statement stating the summary of freshly created and filled tables.
CREATE_RATE_TABLES_SQL = """
SELECT 'currency' AS table_name, 'currency_symbol string, currency_name string' AS columns,
       count(*) AS row_count FROM currency
UNION ALL
SELECT 'exchange_rates', 'currency_symbol string, rate_date date, exchange_rate decimal(18,6)', count(*)
FROM exchange_rates"""
