import datetime as dt
import random
from decimal import Decimal

import pytest
from fxspark.plans.momentum import momentum_ranking
from fxspark.schemas import  RATES_SCHEMA
from fxspark.streaming import  incremental

from series_cases import SERIES, rate_rows, rates_df


def test_incremental_metrics_with_late_rows(spark, tmp_path):
    rows = rate_rows({**SERIES, "JJJ": ["1", "2", "1", "2", "3", "1"]})
    random.Random(7).shuffle(rows)
    landing = tmp_path / "rates"
    for i in range(0, len(rows), 7):
        spark.createDataFrame(rows[i : i + 7], RATES_SCHEMA).coalesce(1).write.parquet(str(landing / f"part-{i:03d}"))
    state = str(tmp_path / "state")
    checkpoint = str(tmp_path / "checkpoint")
    stream = incremental.read_rate_stream(spark, str(landing) + "/*", files_per_batch=1)
    incremental.run_incremental_metrics(spark, stream, state, checkpoint)
    want = {tuple(r) for r in momentum_ranking(rates_df(spark, rows)).collect()}
    assert {tuple(r) for r in incremental.current_ranking(spark, state).collect()} == want
    # A restart with nothing new changes nothing.
    incremental.run_incremental_metrics(spark, incremental.read_rate_stream(spark, str(landing) + "/*"), state, checkpoint)
    assert {tuple(r) for r in incremental.current_ranking(spark, state).collect()} == want


def expected_alerts(rows, stored, days):
    """Alerts by following the runs one after another over made-up feed rows."""
    series, found = {}, {}
    for symbol, date, rate in stored:
        series.setdefault(symbol, {})[date] = rate
    for landed_at, name in sorted({(r[1], r[0]) for r in rows}):
        gained = set()
        for _, _, _, date, symbol, _, rate in sorted(r for r in rows if r[:2] == (name, landed_at)):
            date = dt.date.fromisoformat(date)
            if date not in series.setdefault(symbol, {}):
                series[symbol][date] = Decimal(rate)
                gained.add(symbol)
        for symbol in gained:
            dates = sorted(series[symbol])
            first = len(dates) - 1
            while first and series[symbol][dates[first]] > series[symbol][dates[first - 1]]:
                first -= 1
            length = len(dates) - first
            if length > 1 and length >= days:
                found.setdefault((symbol, dates[first + 1]), (dates[-1], length, name, landed_at))
    return {(*key, *value) for key, value in found.items()}
