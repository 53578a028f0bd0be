"""Small hand-made series used by several tests, and a plain-Python model.

Rates for 1 to 6 January 2024; None means no row that day. Each symbol covers
one rule: flat days, an open streak, no rise, one observation, a first rise
on the report date, calendar gaps, exact bucket thresholds and one-rise
streaks.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from fractions import Fraction

from fxspark.schemas import RATES_SCHEMA

SERIES = {
    "AAA": ["1", "1.1", "1.21", "1.21", "1.3", "1.2"],
    "BBB": ["2", "2.002", "2.004", "2.006", "2.008", "2.01"],
    "CCC": ["5", "4", "3", "2", "1", "0.5"],
    "DDD": ["7", None, None, None, None, None],
    "EEE": ["10", "10", "10", "10", "10", "11"],
    "FFF": ["100", None, "101", None, None, "99.99"],
    "GGG": ["1", "0.9", "0.8", "0.7", "1", "1.5"],
    "HHH": ["4", "4.01", "4.02", "4.03", "4", "3.99"],
    "III": ["3", "3.3", "3", "3.3", "3", "3.3"],
}


def day(n: int) -> dt.date:
    return dt.date(2024, 1, n)


def rate_rows(series: dict[str, list[str | None]] = SERIES) -> list[tuple]:
    rows = []
    for symbol, rates in series.items():
        for i, rate in enumerate(rates):
            if rate is not None:
                rows.append((symbol, day(i + 1), Decimal(rate).quantize(Decimal("0.000001"))))
    return rows


def rates_df(spark, rows=None):
    return spark.createDataFrame(rows if rows is not None else rate_rows(), RATES_SCHEMA)


def round_half_away(value: Fraction, places: int) -> Decimal:
    """Round an exact fraction half away from zero."""
    scaled = abs(value) * 10**places
    n = scaled.numerator // scaled.denominator
    if scaled - n >= Fraction(1, 2):
        n += 1
    q = Decimal(1).scaleb(-places)
    return (Decimal(-n if value < 0 else n) * q).quantize(q)


def model_streaks(rows: list[tuple]) -> list[tuple]:
    """Streaks by a plain loop: (symbol, group, length, start_date, end_date, start, end, base)."""
    out = []
    by_symbol: dict[str, list[tuple]] = {}
    for symbol, date, rate in rows:
        by_symbol.setdefault(symbol, []).append((date, rate))
    for symbol, obs in by_symbol.items():
        obs.sort()
        group = 0
        current = None
        prev = None
        for date, rate in obs:
            rise = prev is not None and rate > prev
            if not rise:
                group += 1
                if current:
                    out.append(current)
                current = None
            elif current is None:
                current = [symbol, group, 2, date, date, rate, rate, prev]
            else:
                current[2] += 1
                current[4] = date
                current[6] = rate
            prev = rate
        if current:
            out.append(current)
    return [tuple(s) for s in out]


def model_metrics(rows: list[tuple], from_base: bool = False) -> dict[str, tuple[Decimal, Decimal]]:
    """Mean streak length and gain per currency with exact fractions."""
    acc: dict[str, list] = {}
    for symbol, _g, length, _sd, _ed, start, end, base in model_streaks(rows):
        s = Fraction(base if from_base else start)
        gain = (Fraction(end) - s) / s * 100
        a = acc.setdefault(symbol, [0, Fraction(0), 0])
        a[0] += length
        a[1] += gain
        a[2] += 1
    return {
        k: (round_half_away(Fraction(v[0], v[2]), 4), round_half_away(v[1] / v[2], 4)) for k, v in acc.items()
    }
