"""The per-currency series kernel: previous rate, rise flag and streak id.

A currency's series is its rows in ``rate_date`` order. It holds at most one row
for each calendar day, about 36,500 in a century, so one window partitioned by
symbol is one shuffle of the table and never a hot task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fxspark.functions import sql_fragments as q
from fxspark.schemas import RATE_TYPE, RETURN_TYPE

SYMBOL = "currency_symbol"
DATE = "rate_date"
RATE = "exchange_rate"


def by_date() -> WindowSpec:
    """Each series in date order."""
    return Window.partitionBy(SYMBOL).orderBy(DATE)


def up_to_date() -> WindowSpec:
    """Each series up to and including the row."""
    return by_date().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def percent_change(new: Column, base: Column, what: str, on_zero: str = "error") -> Column:
    """(new - base) / base * 100 as decimal(38,15), rounded half away from zero.

    The product with 100 comes first so the quotient keeps 15 places. A zero
    base raises an error, or gives null with ``on_zero="null"``.
    """
    value = ((new - base) * F.lit(100).cast("decimal(3,0)") / base).cast(RETURN_TYPE)
    if on_zero == "null":
        return F.when(base != 0, value)
    return F.when(base == 0, F.raise_error(F.lit(f"zero {what} in percent change"))).otherwise(value)


def observations(rates: DataFrame) -> DataFrame:
    """The stored series as one row per (symbol, date), clustered by symbol.

    Rows missing a key or rate are dropped. Rows repeated on (symbol, date) are
    copies, so one is kept.
    """
    return (
        rates.where(F.col(SYMBOL).isNotNull() & F.col(DATE).isNotNull() & F.col(RATE).isNotNull())
        .select(SYMBOL, DATE, F.col(RATE).cast(RATE_TYPE).alias(RATE))
        .repartition(SYMBOL)
        .groupBy(SYMBOL, DATE)
        .agg(F.min(RATE).alias(RATE))
    )


def streak_flags(rates: DataFrame) -> DataFrame:
    """Mark each observation with ``prev_rate``, ``is_increase`` and ``streak_group``.

    ``is_increase`` is 1 when the rate is strictly above the previous
    observation's; the first row, flat days and falls are 0. Calendar gaps do
    not matter. ``streak_group`` counts the non-rise rows up to and including
    the row, so a streak's rises share the id of the row just before them.
    """
    rose = F.coalesce(F.col(RATE) > F.col("prev_rate"), F.lit(False)).cast("int")
    return (
        observations(rates)
        .withColumn("prev_rate", F.lag(RATE).over(by_date()))
        .withColumn("is_increase", rose)
        .withColumn("streak_group", F.sum(1 - F.col("is_increase")).over(up_to_date()))
    )


def with_previous_rate(rates: DataFrame) -> DataFrame:
    """Each observation with the previous observed rate of its series (null first)."""
    return streak_flags(rates).select(SYMBOL, DATE, RATE, "prev_rate")


def flag_increases(rates: DataFrame) -> DataFrame:
    """Each observation with ``is_increase``: 1 for a strict rise, else 0."""
    return streak_flags(rates).select(SYMBOL, DATE, RATE, "prev_rate", "is_increase")


def streak_groups(rates: DataFrame) -> DataFrame:
    """Each observation with its streak id (running count of non-rises)."""
    return streak_flags(rates).select(SYMBOL, DATE, RATE, "is_increase", "streak_group")


def daily_returns(rates: DataFrame, on_zero: str = "error") -> DataFrame:
    """Percent return of each observation against the previous one of its series.

    Each currency's first row has no return and is absent. A zero previous
    rate fails the job; with ``on_zero="null"`` its return is null instead,
    and with ``on_zero="skip"`` that row is left out.
    """
    flags = streak_flags(rates).where(F.col("prev_rate").isNotNull())
    if on_zero == "skip":
        flags = flags.where(F.col("prev_rate") != 0)
    return flags.select(
        SYMBOL,
        DATE,
        percent_change(F.col(RATE), F.col("prev_rate"), "previous rate", on_zero).alias("pct_change"),
    )


def rate_gaps(rates: DataFrame, max_step_days: int = 4) -> DataFrame:
    """Consecutive observations of a currency more than ``max_step_days`` apart.

    One row per gap: the last observed date before it, the next observed
    date, and the calendar days between them with no row. The default of 4
    days passes ordinary weekends and one-day holidays of weekday-only series.
    """
    nexts = observations(rates).withColumn("next_date", F.lead(DATE).over(by_date()))
    step = F.datediff(F.col("next_date"), F.col(DATE))
    return nexts.where(step > max_step_days).select(
        SYMBOL,
        F.col(DATE).alias("last_date"),
        "next_date",
        (step - 1).cast("int").alias("missing_days"),
    )


def stale_currencies(rates: DataFrame, max_age_days: int = 7) -> DataFrame:
    """Currencies whose last stored rate is more than ``max_age_days`` before the table's last date.

    One partial aggregate gives each currency's last date; the table's last
    date is one value, fetched once and applied as a literal, so no row is
    joined against a global aggregate.
    """
    valid = rates.where(F.col(SYMBOL).isNotNull() & F.col(DATE).isNotNull() & F.col(RATE).isNotNull())
    last_day = valid.agg(F.max(DATE)).first()[0]
    latest = valid.groupBy(SYMBOL).agg(F.max(DATE).alias("last_date"))
    if last_day is None:
        return latest.select(SYMBOL, "last_date", F.lit(0).alias("days_behind")).where(F.lit(False))
    behind = F.datediff(F.lit(last_day), F.col("last_date"))
    return latest.where(behind > max_age_days).select(SYMBOL, "last_date", behind.cast("int").alias("days_behind"))


# DuckDB statements stating the kernel's results over the ``exchange_rates`` view.
STREAK_FLAGS_SQL = q.with_ctes(q.FLAGS) + """
SELECT currency_symbol, rate_date, exchange_rate, prev_rate, is_increase, streak_group FROM flags"""

DAILY_RETURNS_SQL = q.with_ctes(q.FLAGS) + f"""
SELECT currency_symbol, rate_date,
       CASE WHEN prev_rate = 0 THEN error('zero previous rate')
            ELSE {q.to_decimal(q.pct_scaled('exchange_rate', 'prev_rate'), 15)} END AS pct_change
FROM flags WHERE prev_rate IS NOT NULL"""

RATE_GAPS_SQL = q.with_ctes(q.FLAGS) + """
, steps AS (
  SELECT currency_symbol, rate_date,
         lead(rate_date) OVER (PARTITION BY currency_symbol ORDER BY rate_date) AS next_date
  FROM flags
)
SELECT currency_symbol, rate_date AS last_date, next_date, CAST(next_date - rate_date - 1 AS INTEGER) AS missing_days
FROM steps WHERE next_date - rate_date > 4"""

STALE_CURRENCIES_SQL = """
WITH valid AS (
  SELECT * FROM exchange_rates
  WHERE currency_symbol IS NOT NULL AND rate_date IS NOT NULL AND exchange_rate IS NOT NULL
),
latest AS (SELECT currency_symbol, max(rate_date) AS last_date FROM valid GROUP BY currency_symbol)
SELECT currency_symbol, last_date, CAST((SELECT max(rate_date) FROM valid) - last_date AS INTEGER) AS days_behind
FROM latest WHERE (SELECT max(rate_date) FROM valid) - last_date > 7"""
