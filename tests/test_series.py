import datetime as dt
import random
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fxspark.operators.behavior import behavior_clusters
from fxspark.operators.series import daily_returns, streak_flags
from fxspark.operators.streak_summaries import metrics_from_summaries, summarise_periods
from fxspark.operators.streaks import momentum_metrics, positive_streaks
from fxspark.plans.momentum import momentum_leaderboard, momentum_ranking

from series_cases import day, model_metrics, model_streaks, rate_rows, rates_df

D = Decimal


def test_streaks(spark):
    got = {
        (r.currency_symbol, r.streak_group): (r.streak_length, r.start_date.day, r.end_date.day, r.start_rate, r.end_rate)
        for r in positive_streaks(rates_df(spark)).collect()
    }
    assert got == {
        ("AAA", 1): (3, 2, 3, D("1.1"), D("1.21")),
        ("AAA", 2): (2, 5, 5, D("1.3"), D("1.3")),
        ("BBB", 1): (6, 2, 6, D("2.002"), D("2.01")),
        ("EEE", 5): (2, 6, 6, D("11"), D("11")),
        ("FFF", 1): (2, 3, 3, D("101"), D("101")),
        ("GGG", 4): (3, 5, 6, D("1"), D("1.5")),
        ("HHH", 1): (4, 2, 4, D("4.01"), D("4.03")),
        ("III", 1): (2, 2, 2, D("3.3"), D("3.3")),
        ("III", 2): (2, 4, 4, D("3.3"), D("3.3")),
        ("III", 3): (2, 6, 6, D("3.3"), D("3.3")),
    }


def test_streak_flags_match_single_window(spark):
    rows = rate_rows()
    flags = {(r.currency_symbol, r.rate_date): r for r in streak_flags(rates_df(spark, rows)).collect()}
    assert len(flags) == len(rows)
    aaa = [flags[("AAA", day(i))] for i in range(1, 7)]
    assert [r.is_increase for r in aaa] == [0, 1, 1, 0, 1, 0]
    assert [r.streak_group for r in aaa] == [1, 1, 1, 2, 2, 3]
    assert aaa[0].prev_rate is None and aaa[3].prev_rate == D("1.21")


def test_momentum_metrics(spark):
    got = {
        r.currency_symbol: (r.avg_cons_pos_days, r.avg_cons_perc_change)
        for r in momentum_metrics(rates_df(spark)).collect()
    }
    assert got == {
        "AAA": (D("2.5000"), D("5.0000")),
        "BBB": (D("6.0000"), D("0.3996")),
        "EEE": (D("2.0000"), D("0.0000")),
        "FFF": (D("2.0000"), D("0.0000")),
        "GGG": (D("3.0000"), D("50.0000")),
        "HHH": (D("4.0000"), D("0.4988")),
        "III": (D("2.0000"), D("0.0000")),
    }


def test_momentum_ranks_and_leaderboard(spark):
    ranks = {
        r.currency_symbol: (r.avg_cons_pos_days_rank, r.avg_cons_perc_change_rank)
        for r in momentum_ranking(rates_df(spark)).collect()
    }
    assert ranks == {"AAA": (4, 2), "BBB": (1, 4), "EEE": (5, 5), "FFF": (5, 5), "GGG": (3, 1), "HHH": (2, 3), "III": (5, 5)}
    board = momentum_leaderboard(rates_df(spark), n=5).collect()
    assert len(board) == 14
    assert sorted(r.currency_symbol for r in momentum_leaderboard(rates_df(spark), n=2).collect()) == [
        "AAA",
        "BBB",
        "GGG",
        "HHH",
    ]


def test_behavior_clusters_in_order(spark):
    rows = [
        (r.currency_symbol, r.avg_daily_volatility, r.net_trend_strength, r.volatility_cluster, r.trend_cluster)
        for r in behavior_clusters(rates_df(spark)).collect()
    ]
    assert rows == [
        ("BBB", D("0.09980"), D("1.00000"), "Stable", "Trending Up"),
        ("III", D("9.63636"), D("0.60000"), "Volatile", "Trending Up"),
        ("AAA", D("7.02606"), D("0.60000"), "Volatile", "Trending Up"),
        ("HHH", D("0.34851"), D("0.60000"), "Stable", "Trending Up"),
        ("FFF", D("1.00000"), D("0.50000"), "Stable", "Neutral"),
        ("GGG", D("25.29365"), D("0.40000"), "Volatile", "Reverting/Downward"),
        ("EEE", D("2.00000"), D("0.20000"), "Volatile", "Reverting/Downward"),
        ("CCC", D("35.66667"), D("0.00000"), "Volatile", "Reverting/Downward"),
    ]


def test_zero_previous_rate_fails_or_is_skipped(spark):
    rows = rate_rows() + [("ZZZ", day(1), D("0")), ("ZZZ", day(2), D("1"))]
    with pytest.raises(Exception, match="zero previous rate"):
        behavior_clusters(rates_df(spark, rows)).collect()
    with pytest.raises(Exception, match="zero previous rate"):
        daily_returns(rates_df(spark, rows)).collect()
    skipped = [r.currency_symbol for r in behavior_clusters(rates_df(spark, rows), on_zero="skip").collect()]
    assert "ZZZ" not in skipped and len(skipped) == 8
    # A zero on the last row has no return after it, so nothing fails.
    last_zero = rate_rows() + [("ZZZ", day(1), D("1")), ("ZZZ", day(2), D("0"))]
    assert len(behavior_clusters(rates_df(spark, last_zero), on_zero="skip").collect()) == 9


series_strategy = st.dictionaries(
    st.sampled_from(["A", "B", "C"]),
    st.lists(st.one_of(st.none(), st.integers(min_value=1, max_value=6)), min_size=1, max_size=30),
    min_size=1,
)


@settings(max_examples=15, deadline=None)
@given(series=series_strategy)
def test_streaks_and_metrics_match_plain_loop(spark, series):
    rows = []
    for symbol, values in series.items():
        for i, v in enumerate(values):
            if v is not None:
                rows.append((symbol, dt.date(2023, 1, 1) + dt.timedelta(days=i * 2), D(v) / 4))
    got = sorted(
        tuple(r) for r in positive_streaks(rates_df(spark, rows)).collect()
    )
    want = sorted(s[:7] for s in model_streaks(rows))
    assert got == [tuple(w) for w in want]
    rises = sum(1 for r in streak_flags(rates_df(spark, rows)).collect() if r.is_increase == 1)
    assert sum(s[2] - 1 for s in want) == rises
    metrics = {r[0]: (r[1], r[2]) for r in momentum_metrics(rates_df(spark, rows)).collect()}
    assert metrics == model_metrics(rows)
    based = {r[0]: (r[1], r[2]) for r in momentum_metrics(rates_df(spark, rows), True).collect()}
    assert based == model_metrics(rows, from_base=True)


def test_rate_gaps(spark):
    from fxspark.operators.series import rate_gaps

    d = dt.date(2024, 1, 1)
    offsets = {"A": [0, 1, 4, 5, 20, 21], "B": [0, 7], "C": [3]}
    rows = [(s, d + dt.timedelta(days=o), D("1")) for s, offs in offsets.items() for o in offs]
    got = sorted(tuple(r) for r in rate_gaps(rates_df(spark, rows), max_step_days=2).collect())
    assert got == [
        ("A", d + dt.timedelta(days=1), d + dt.timedelta(days=4), 2),
        ("A", d + dt.timedelta(days=5), d + dt.timedelta(days=20), 14),
        ("B", d, d + dt.timedelta(days=7), 6),
    ]


def test_stale_currencies(spark):
    from fxspark.operators.series import stale_currencies

    rows = [("A", day(1), D("1")), ("A", dt.date(2024, 1, 20), D("1")), ("B", day(3), D("2")), ("C", dt.date(2024, 1, 13), D("3"))]
    got = sorted(tuple(r) for r in stale_currencies(rates_df(spark, rows), max_age_days=7).collect())
    assert got == [("B", day(3), 17)]
    assert stale_currencies(rates_df(spark, [])).collect() == []


def test_daily_returns_zero_options(spark):
    rows = [("Z", day(1), D("0")), ("Z", day(2), D("2")), ("Z", day(3), D("3"))]
    nulls = sorted((r.rate_date.day, r.pct_change) for r in daily_returns(rates_df(spark, rows), on_zero="null").collect())
    assert nulls == [(2, None), (3, D("50.000000000000000"))]
    skipped = [r.rate_date.day for r in daily_returns(rates_df(spark, rows), on_zero="skip").collect()]
    assert skipped == [3]


@pytest.mark.parametrize("seed", [1, 2])
def test_merged_summaries_equal_momentum_metrics(spark, seed):
    """Made-up series over several years, with few rows a year so that streaks cross them."""
    pick = random.Random(seed)
    rows = [
        (symbol, dt.date(year, month, 1), Decimal(pick.choice(rates)))
        for symbol, rates in {"AAA": range(1, 9), "BBB": range(1, 4), "CCC": [-3, -2, 1, 2], "DDD": [5]}.items()
        for year in range(2000, 2030)
        for month in pick.sample(range(1, 13), pick.randint(0, 4))
    ]
    rows += [("EEE", dt.date(2000 + i, 1, 1), Decimal(i + 1)) for i in range(20)] + [("FFF", dt.date(2000, 1, 1), Decimal(1))]
    rates = rates_df(spark, rows)
    got = metrics_from_summaries(summarise_periods(rates)).collect()
    assert {tuple(r) for r in got} == {tuple(r) for r in momentum_metrics(rates).collect()} and len(got) == 4
