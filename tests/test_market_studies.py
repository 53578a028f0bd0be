"""Backtest, restated reports and co-movement against plain loops over small random series."""

import datetime as dt
import itertools
import random
from collections import defaultdict
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from fxspark.operators import comovement
from fxspark.operators.comovement import co_moving_currencies, correlations, currency_tree, return_correlations
from fxspark.operators.quantiles import monthly_sketches, return_quantiles
from fxspark.operators.similar_periods import similar_periods
from fxspark.plans.backtest import leaderboard_backtest
from fxspark.plans.history import backfill_reports
from fxspark.plans.momentum import momentum_ranking
from fxspark.plans.restatement import corrected_rates, restated_reports
from fxspark.schemas import FEED_SCHEMA

from series_cases import day, rates_df, round_half_away


def random_rates(seed, days=24, symbols="ABCDEF"):
    """Made-up series with gaps and repeated rates."""
    pick = random.Random(seed)
    return [
        (symbol * 3, day(i), Decimal(pick.randint(90, 110)) / 100)
        for symbol in symbols
        for i in range(1, days + 1)
        if pick.random() > 0.25
    ]


def test_backtest_equals_plain_loop(spark):
    rows = random_rates(1)
    series = defaultdict(dict)
    for symbol, date, rate in rows:
        series[symbol][date] = rate
    last = max(r[1] for r in rows)
    want = {}
    for date in sorted({r[1] for r in rows if r[1] + dt.timedelta(7) <= last}):
        ranking = momentum_ranking(rates_df(spark, [r for r in rows if r[1] <= date])).collect()
        leaders = {r.currency_symbol for r in ranking if r.avg_cons_perc_change_rank <= 2}
        found = {True: [], False: []}
        for symbol, rates in series.items():
            until = date + dt.timedelta(7)
            before = [d for d in rates if d <= date]
            after = [d for d in rates if date < d <= until]
            if before and after:
                old, new = Fraction(rates[max(before)]), Fraction(rates[max(after)])
                found[symbol in leaders].append((new - old) / old * 100)
        if found[True]:
            means = [round_half_away(sum(v) / len(v), 4) if v else None for v in (found[True], found[False])]
            want[date] = (len(found[True]), *means)
    got = {r[0]: tuple(r)[1:] for r in leaderboard_backtest(rates_df(spark, rows), n=2).collect()}
    assert got == want and len(want) > 5


def test_backtest_skips_zero_rates_and_empty_tables(spark):
    rows = [("AAA", day(1), Decimal(1)), ("AAA", day(2), Decimal(2)), ("AAA", day(9), Decimal(3))]
    rows += [("BBB", day(2), Decimal(0)), ("BBB", day(9), Decimal(-1))]
    got = [tuple(r) for r in leaderboard_backtest(rates_df(spark, rows)).collect()]
    assert got == [(day(2), 1, Decimal("50.0000"), None)]
    assert leaderboard_backtest(rates_df(spark, [])).collect() == []


def test_co_movement_equals_numpy(spark):
    rows = random_rates(2, days=31) + [("GGG", day(i), Decimal(2)) for i in range(1, 32)]
    returns = defaultdict(dict)
    for symbol in {r[0] for r in rows}:
        mine = sorted((d, r) for s, d, r in rows if s == symbol)
        for (_, old), (date, new) in zip(mine, mine[1:]):
            returns[symbol][date] = float((new - old) / old * 100)
    want = {}
    for one in returns:
        found = {}
        for other in returns:
            shared = sorted(returns[one].keys() & returns[other].keys())
            x, y = ([returns[s][d] for d in shared] for s in (one, other))
            if one != other and len(shared) >= 15 and len(set(x)) > 1 and len(set(y)) > 1:
                found[other] = (round(float(np.corrcoef(x, y)[0, 1]), 4), len(shared))
        for other, (value, days) in found.items():
            rank = 1 + sum(v > value for v, _ in found.values())
            if rank <= 2:
                want[one, other] = (value, days, rank)
    got = co_moving_currencies(rates_df(spark, rows), n=2, min_days=15).collect()
    assert {(r[0], r[1]): (float(r[2]), r[3], r[4]) for r in got} == want and want


def test_correlations_make_no_row_for_two_rates_of_a_date(spark):
    pairs = return_correlations(rates_df(spark, random_rates(2, days=31)))
    assert "Join" not in pairs._jdf.queryExecution().optimizedPlan().toString()


def test_correlations_keep_their_digits():
    pick = np.random.default_rng(8)
    one, other = pick.normal(size=(4, 5000)), pick.normal(size=(3, 5000))
    one[pick.random(one.shape) < 0.2] = np.nan
    other[0, 3000:] = np.nan
    # Made-up extremes: small moves around a far level, equal returns on the shared days, and one huge return.
    one[0, :3000] += 1e7
    one[1, :3000] = 0.1
    one[2, 7] = 1e12
    days, got = correlations(one, other, 30)
    for i, x in enumerate(one):
        for j, y in enumerate(other):
            shared = ~np.isnan(x + y)
            assert days[i, j] == shared.sum()
            if (i, j) == (1, 0):
                assert np.isnan(got[i, j])
            else:
                assert abs(got[i, j] - np.corrcoef(x[shared], y[shared])[0, 1]) < 1e-6
    assert np.isnan(correlations(one, other, 5001)[1]).all()


def test_restated_reports_list_what_changed(spark):
    rows = random_rates(3, days=10)
    stored = rates_df(spark, rows)
    stamp = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    # Made-up deliveries: every stored rate again, then a correction that is itself corrected.
    repeats = [("a.csv", stamp, i, str(d), s, None, str(r)) for i, (s, d, r) in enumerate(rows)]
    # The third of three rates of which the second is above the first, so that the correction adds a gain.
    symbol, date, _ = next(c for a, b, c in zip(rows, rows[1:], rows[2:]) if a[0] == c[0] and a[2] < b[2])
    changes = [
        ("b.csv", stamp, 2, str(date), symbol, None, "7"),
        ("b.csv", stamp, 1, str(date), symbol, None, "9"),
        ("b.csv", stamp, 3, str(date), symbol, None, "wrong"),
        ("b.csv", stamp, 4, str(day(11)), symbol, None, "5"),
        ("b.csv", stamp, 5, str(date), "NEW", None, "5"),
    ]
    same = corrected_rates(spark.createDataFrame(repeats, FEED_SCHEMA), stored)
    assert restated_reports(stored, same).collect() == []
    corrected = corrected_rates(spark.createDataFrame(repeats + changes, FEED_SCHEMA), stored)
    new_rows = [(s, d, Decimal(7) if (s, d) == (symbol, date) else r) for s, d, r in rows]
    assert {tuple(r) for r in corrected.collect()} == set(new_rows)

    def reports(rates):
        return {(r[0], r[1]): (r[2], r[3]) for r in backfill_reports(rates, day(1), day(10), 3).collect()}

    old, new = reports(stored), reports(rates_df(spark, new_rows))
    want = set()
    for key in old.keys() | new.keys():
        before, after = old.get(key, (None, None)), new.get(key, (None, None))
        if before != after:
            want.add((*key, before[0], after[0], before[1], after[1]))
    assert {tuple(r) for r in restated_reports(stored, corrected, 3).collect()} == want and want
    assert restated_reports(rates_df(spark, []), rates_df(spark, [])).collect() == []


def returns_of(rows):
    """Dates and percent returns by symbol."""
    found = defaultdict(list)
    for (s, _, old), (symbol, date, new) in zip(rows, rows[1:]):
        if s == symbol:
            found[symbol].append((date, float((new - old) / old * 100)))
    return found


def long_rates(seed, symbols="ABCDE", days=400):
    """Made-up daily series over more than a year."""
    pick = random.Random(seed)
    start = dt.date(2022, 11, 1)
    return [(s * 3, start + dt.timedelta(i), Decimal(pick.randint(900, 1100)) / 100) for s in symbols for i in range(days)]


def test_quantiles_of_merged_months(spark):
    rows = long_rates(5)
    sketches = monthly_sketches(rates_df(spark, rows))
    got = return_quantiles(sketches, ["currency_symbol", F.year("month").alias("year")], {"low": 0.05, "median": 0.5}).collect()
    want = defaultdict(list)
    for symbol, series in returns_of(rows).items():
        for date, change in series:
            want[symbol, date.year].append(change)
    assert {(r[0], r[1]) for r in got} == set(want)
    for r in got:
        changes = sorted(want[r[0], r.year])
        assert r.returns == len(changes)
        for share, value in ((0.05, r.low), (0.5, r.median)):
            assert abs(sum(c <= value + 1e-9 for c in changes) - share * len(changes)) <= 0.01 * len(changes) + 1
    assert return_quantiles(monthly_sketches(rates_df(spark, [])), ["currency_symbol"], {"low": 0.1}).collect() == []


def test_similar_periods_equal_a_plain_search(spark):
    rows = long_rates(6, "AB", 90) + [("CCC", day(i), Decimal(3)) for i in range(1, 29)]
    want = set()
    for symbol, series in returns_of(rows).items():
        moves, n = [m for _, m in series], 7
        if symbol == "CCC":
            continue
        likeness = {i: round(float(np.corrcoef(moves[i : i + n], moves[-n:])[0, 1]), 4) for i in range(len(moves) - 2 * n + 1)}
        for rank in (1, 2, 3):
            best = min(likeness, key=lambda i: (-likeness[i], i))
            want.add((symbol, rank, series[best][0], series[best + n - 1][0], likeness[best]))
            likeness = {i: v for i, v in likeness.items() if abs(i - best) >= n}
    got = {tuple(r) for r in similar_periods(rates_df(spark, rows), days=7).collect()}
    assert {(*r[:4], round(r[4], 3)) for r in got} == {(*r[:4], round(r[4], 3)) for r in want}


def test_currency_tree_is_the_best_one(spark):
    pick = random.Random(7)
    # Two sets of made-up symbols without a pair between them, and many ties.
    names = [["A1", "A2", "A3", "A4", "A5", "A6", "A7"], ["B1", "B2", "B3"]]
    pairs = [(a, b, Decimal(pick.randint(-3, 3)) / 10, 30) for part in names for a in part for b in part if a < b]
    df = spark.createDataFrame(pairs, "currency_symbol string, other_symbol string, correlation decimal(38,4), shared_days long")
    group, want = {s: s for part in names for s in part}, set()
    for a, b, _, _ in sorted(pairs, key=lambda p: (-p[2], p[0], p[1])):
        if group[a] != group[b]:
            want.add((a, b))
            old, new = group[a], group[b]
            group = {s: new if g == old else g for s, g in group.items()}
    assert {(r[0], r[1]) for r in currency_tree(df).collect()} == want and len(want) == 8
    assert currency_tree(df.limit(0)).collect() == []


def test_currency_tree_of_series_links_them_all(spark):
    pairs = return_correlations(rates_df(spark, long_rates(9, "ABCDEFGH", 60)))
    tree = currency_tree(pairs.cache())
    links = [(r[0], r[1]) for r in tree.collect()]
    assert len(links) == 7 and {s for link in links for s in link} == {s * 3 for s in "ABCDEFGH"}


@pytest.mark.parametrize("groups", [3, 6])
def test_every_two_currencies_are_compared_once(spark, monkeypatch, groups):
    monkeypatch.setattr(comovement, "LEAST_GROUPS", groups)
    rows = long_rates(9, "ABCDEFGHIJ", 60)
    series = {s: dict(moves) for s, moves in returns_of(rows).items()}
    want = {}
    for a, b in itertools.combinations(sorted(series), 2):
        shared = sorted(set(series[a]) & set(series[b]))
        want[a, b] = round(float(np.corrcoef(*([series[s][d] for d in shared] for s in (a, b)))[0, 1]), 3), len(shared)
    got = return_correlations(rates_df(spark, rows)).collect()
    assert len(got) == len(want) == 45
    assert all(abs(float(r[2]) - want[r[0], r[1]][0]) < 0.002 and r[3] == want[r[0], r[1]][1] for r in got)


def test_currency_tree_shuffles_no_pairs(spark, capsys):
    pairs = [("A1", "A2", Decimal(1), 30), ("A1", "A3", Decimal(0), 30), ("A2", "A3", Decimal(0), 30)]
    df = spark.createDataFrame(pairs, "currency_symbol string, other_symbol string, correlation decimal(38,4), shared_days long")
    currency_tree(df).explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
