"""Rate versions, screening, revaluation and volatility regimes against plain loops over made-up rates."""

import datetime as dt
import itertools
import math
import random
from collections import defaultdict
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from fxspark.operators.regimes import best_cuts, volatility_regimes
from fxspark.operators.versions import rate_versions, rates_known_at
from fxspark.plans.backtest import mean_gap_confidence
from fxspark.plans.revaluation import revalue_invoices
from fxspark.plans.screening import write_screened
from fxspark.schemas import FEED_SCHEMA

from series_cases import day, rates_df

T0 = dt.datetime(2024, 3, 1)


def deliveries(seed, n=120):
    """Made-up feed lines: few keys and rates, so that rates return; some lines are invalid."""
    pick = random.Random(seed)
    return [
        (
            f"{pick.choice('ab')}.csv",
            T0 + dt.timedelta(hours=pick.randint(0, 9)),
            i,
            str(day(pick.randint(1, 3))),
            pick.choice(["AAA", "BBB", None]),
            None,
            pick.choice(["1", "2", "1.0", "x", None, "50", "0"]),
        )
        for i in range(n)
    ]


def valid(lines):
    keep = [x for x in lines if x[4] and x[6] not in (None, "x")]
    return [(x[4], dt.date.fromisoformat(x[3]), (x[1], x[0], x[2]), Decimal(x[6])) for x in keep]


def test_versions_equal_a_plain_loop(spark):
    lines = deliveries(1)
    stored = [("AAA", day(1), Decimal(2)), ("CCC", day(1), Decimal(3))]
    got = rate_versions(spark.createDataFrame(lines, FEED_SCHEMA), rates_df(spark, stored)).cache()
    known_at = lambda moment: {
        **{(s, d): r for s, d, r in stored},
        **{(s, d): r for s, d, at, r in sorted(valid(lines), key=lambda x: x[2]) if at[0] <= moment},
    }
    moments = [T0 - dt.timedelta(hours=1), *(T0 + dt.timedelta(hours=h) for h in range(11))]
    want = defaultdict(list)
    for moment in moments:
        known = known_at(moment)
        for key, rate in known.items():
            if not want[key] or want[key][-1][0] != rate:
                want[key].append((rate, None if moment < T0 else moment))
        assert {(r[0], r[1]): r[2] for r in rates_known_at(got, F.lit(moment.isoformat()).cast("timestamp")).collect()} == known
    rows = sorted(got.withColumn("known_from", F.col("known_from").cast("string")).collect())
    assert len(rows) == sum(map(len, want.values())) > 10
    for key, spans in want.items():
        mine = [r for r in rows if (r[0], r[1]) == key]
        assert [(r.version, r.exchange_rate, r.known_from) for r in mine] == [
            (i, rate, str(at) if at else None) for i, (rate, at) in enumerate(spans, 1)
        ]


def test_versions_shuffle_the_lines_once(spark):
    got = rate_versions(spark.createDataFrame(deliveries(1), FEED_SCHEMA), rates_df(spark, [("AAA", day(1), Decimal(2))]))
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "Aggregate" not in plan


def test_screening_equals_a_plain_loop(spark, tmp_path):
    pick = random.Random(2)
    rows = [("AAA", day(i), Decimal(pick.choice(["1", "1.1", "0.9", "70", "0", "5.5"]))) for i in range(1, 29)]
    rows += [("BBB", day(i), Decimal(0)) for i in range(1, 4)]
    lines = [
        ("a.csv", T0, i, str(day(pick.randint(1, 28))), "AAA", None, pick.choice(["60", "1.2", "0.8", "x"])) for i in range(40)
    ]
    want, caught = {}, {}
    for symbol, date, rate in rows:
        series = [r for r in rows if r[0] == symbol]
        at = series.index((symbol, date, rate))
        near = sorted(r[2] for r in series[max(0, at - 5) : at + 6] if r[2] > 0)
        norm = near[(len(near) - 1) // 2] if near else None
        fits = lambda r: norm is not None and r > 0 and r * 5 >= norm and r <= norm * 5
        if fits(rate):
            want[symbol, date] = (rate, None)
            continue
        repair = [r for s, d, _, r in sorted(valid(lines), key=lambda x: x[2]) if (s, d) == (symbol, date) and fits(r)]
        caught[symbol, date] = (rate, repair[0] if repair else None)
        if repair:
            want[symbol, date] = (repair[0], rate)
    screened, quarantine = write_screened(rates_df(spark, rows), spark.createDataFrame(lines, FEED_SCHEMA), str(tmp_path / "s"))
    assert {(r[0], r[1]): (r[2], r[3]) for r in screened.collect()} == want
    assert {(r[0], r[1]): (r[2], r[3]) for r in quarantine.collect()} == caught
    assert any(r for _, r in caught.values()) and not all(r for _, r in caught.values())


def test_revaluation_keeps_every_invoice(spark):
    rates = [("AAA", day(2), Decimal(2)), ("AAA", day(5), Decimal(4)), ("BBB", day(3), Decimal(0)), ("CCC", day(9), Decimal(5))]
    invoices = [
        (1, "AAA", day(1), 8.0), (2, "AAA", day(4), 8.0), (3, "AAA", day(20), 8.0), (4, "AAA", None, 8.0),
        (5, "BBB", day(3), 8.0), (6, "ZZZ", day(3), 8.0), (7, None, day(3), 8.0), (8, "AAA", day(5), None),
    ]
    df = spark.createDataFrame(invoices, "id int, currency_symbol string, invoice_date date, amount double")
    got = {r.id: (r.rate_date, r.booked_value, r.current_value) for r in revalue_invoices(df, rates_df(spark, rates)).collect()}
    assert got == {
        1: (None, None, 2.0), 2: (day(2), 4.0, 2.0), 3: (day(5), 2.0, 2.0), 4: (None, None, 2.0),
        5: (day(3), None, None), 6: (None, None, None), 7: (None, None, None), 8: (day(5), None, None),
    }
    nothing = revalue_invoices(df, rates_df(spark, [])).collect()
    assert len(nothing) == 8 and not any(r.booked_value or r.current_value for r in nothing)


def total(values, numbers):
    parts = [values[numbers == k] for k in np.unique(numbers)]
    price = 2 * math.log(len(values)) * values.var()
    return sum(((p - p.mean()) ** 2).sum() + price for p in parts)


@pytest.mark.parametrize("seed", range(6))
def test_cuts_have_the_least_total(seed):
    pick = np.random.default_rng(seed)
    values = np.concatenate([pick.exponential(scale, pick.integers(4, 12)) for scale in (1, 9, 2, 2)])
    n, least = len(values), 3
    # All segmentations, by their last cut.
    best = {0: (0.0, ())}
    price = 2 * math.log(n) * values.var()
    for end in range(least, n + 1):
        options = [
            (best[s][0] + ((values[s:end] - values[s:end].mean()) ** 2).sum() + price, (*best[s][1], end))
            for s in range(end - least + 1)
            if s in best
        ]
        best[end] = min(options)
    numbers = best_cuts(values, least)
    assert np.bincount(numbers)[1:].min() >= least
    assert total(values, numbers) == pytest.approx(best[n][0], rel=1e-9)


def test_regimes_cover_every_move_once(spark):
    pick = random.Random(4)
    start = dt.date(2020, 1, 1)
    rates, rate = [], 100.0
    for i in range(200):
        rate *= 1 + pick.uniform(-1, 1) * (0.001 if i < 120 else 0.05)
        rates.append(("AAA", start + dt.timedelta(i), Decimal(f"{rate:.6f}")))
    rates += [("BBB", start + dt.timedelta(i), Decimal(7)) for i in range(90)] + [("CCC", start, Decimal(1))]
    rows = sorted(volatility_regimes(rates_df(spark, rates)).collect())
    calm, wild, flat = rows
    assert calm.start_date == start + dt.timedelta(1) and wild.end_date == start + dt.timedelta(199)
    assert abs((wild.start_date - start).days - 120) <= 3 and calm.end_date + dt.timedelta(1) == wild.start_date
    moves = [abs((b[2] - a[2]) / a[2] * 100) for a, b in zip(rates, rates[1:]) if b[0] == "AAA" and b[1] <= calm.end_date]
    assert float(calm.avg_daily_volatility) == pytest.approx(float(sum(moves) / len(moves)), abs=6e-6)
    assert tuple(flat) == ("BBB", 1, start + dt.timedelta(1), start + dt.timedelta(89), Decimal("0.00000"))


def test_confidence_limits_equal_all_resamples(spark):
    gaps = [3, -1, 4, 1, -5, 9, 2]
    rows = [(day(i + 1), 1, Decimal(g), Decimal(0)) for i, g in enumerate(gaps)] + [(day(20), 1, Decimal(5), None)]
    schema = "report_date date, leaders long, leader_return decimal(38,4), other_return decimal(38,4)"
    double = gaps + gaps
    every = [
        (sum(double[a : a + 3]) + sum(double[b : b + 3]) + double[c]) / 7 for a, b, c in itertools.product(range(7), repeat=3)
    ]
    low, high = np.percentile(every, [2.5, 97.5])
    df = spark.createDataFrame(rows, schema)
    got = mean_gap_confidence(df, block=3, resamples=50_000).collect()
    assert got == mean_gap_confidence(df.repartition(5), block=3, resamples=50_000).collect()
    assert [tuple(r)[:2] for r in got] == [(7, Decimal("1.8571"))]
    assert abs(got[0].low - low) < 0.05 * (high - low) and abs(got[0].high - high) < 0.05 * (high - low)
    assert mean_gap_confidence(spark.createDataFrame([], schema)).collect() == []
