"""Foreign-currency amounts in the common base, at the rate of their date and at the latest one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxspark.operators.series import DATE, RATE, SYMBOL, by_date, observations


def rates_by_day(rates: DataFrame) -> DataFrame:
    """A row for every calendar day from a currency's first rate to the table's last date.

    Each has the latest rate on or before the day and that rate's date, so a value
    date finds its rate by an equal key. Such a join needs no order within a
    currency, and a currency with very many amounts can be split over tasks.
    """
    last_day = rates.agg(F.max(DATE)).first()[0]
    until = F.coalesce(F.date_sub(F.lead(DATE).over(by_date()), 1), F.lit(last_day).cast("date"))
    held = observations(rates).select(SYMBOL, DATE, RATE, until.alias("_until"))
    return held.select(SYMBOL, F.explode(F.sequence(DATE, "_until")).alias("day"), DATE, RATE)


def _in_base(amount: Column, rate: Column) -> Column:
    return F.when(rate != 0, amount.cast("double") / rate.cast("double"))


def revalue_invoices(invoices: DataFrame, rates: DataFrame) -> DataFrame:
    """Add rate_date, booked_value and current_value to invoices.

    ``invoices`` has currency_symbol, invoice_date and amount. A value is null if
    its amount, date or rate is missing or its rate is zero; no invoice is lost.
    """
    days = rates_by_day(rates)
    last_day = rates.agg(F.max(DATE)).first()[0]
    latest = observations(rates).groupBy(SYMBOL).agg(F.max_by(RATE, DATE).alias("_latest"))
    day = F.when(F.col("invoice_date").isNotNull(), F.least("invoice_date", F.lit(last_day).cast("date")))
    return (
        invoices.withColumn("day", day)
        .join(days, [SYMBOL, "day"], "left")
        .join(latest, SYMBOL, "left")
        .withColumn("booked_value", _in_base(F.col("amount"), F.col(RATE)))
        .withColumn("current_value", _in_base(F.col("amount"), F.col("_latest")))
        .drop("day", RATE, "_latest")
    )
