import datetime as dt
from decimal import Decimal

import pytest

from fxspark.plans import history
from fxspark.plans.momentum import momentum_ranking

from series_cases import SERIES, day, rate_rows, rates_df

# The fixture series plus a currency with a long streak interrupted by a
# calendar gap, so that as-of states span several days.
EXTRA = {"JJJ": ["1", "1.5", None, "2", "2", "2.5"]}


def rows():
    return rate_rows({**SERIES, **EXTRA})


def ranking_on_cut(spark, cut_day):
    cut = [r for r in rows() if r[1] <= cut_day]
    return {tuple(r) for r in momentum_ranking(rates_df(spark, cut)).collect()}


def test_history_equals_ranking_on_each_cut(spark):
    got = history.metrics_history(rates_df(spark, rows())).collect()
    by_day = {}
    for r in got:
        by_day.setdefault(r.as_of_date, set()).add(tuple(r)[1:])
    dates = sorted({r[1] for r in rows()})
    assert set(by_day) <= set(dates)
    for d in dates:
        assert by_day.get(d, set()) == ranking_on_cut(spark, d), d
    assert day(1) not in by_day


def test_history_append_adds_only_new_days(spark, tmp_path):
    path = str(tmp_path / "history")
    early = [r for r in rows() if r[1] <= day(3)]
    history.append_history(spark, rates_df(spark, early), path)
    first = sorted(tuple(r) for r in history.read_history(spark, path).collect())
    assert {r[0] for r in first} == {day(2), day(3)}
    history.append_history(spark, rates_df(spark, rows()), path)
    full = sorted(tuple(r) for r in history.read_history(spark, path).collect())
    assert set(first) <= set(full) and len(full) == len(set(full))
    assert {r[0] for r in full} == {day(i) for i in range(2, 7)}
    # Stored days are kept as they are, and a rerun adds no row.
    history.append_history(spark, rates_df(spark, rows()), path)
    assert sorted(tuple(r) for r in history.read_history(spark, path).collect()) == full


def test_history_follows_replaced_rates(spark, tmp_path):
    path = str(tmp_path / "history")
    days = len({r[1] for r in rows()})
    assert history.append_history(spark, rates_df(spark, rows()), path) == days
    assert history.append_history(spark, rates_df(spark, rows()), path) == 0
    # A rate of day 4 changes and the last day disappears: earlier days are kept.
    other = [(s, d, r + (d == day(4))) for s, d, r in rows() if d < max(r[1] for r in rows())]
    assert history.append_history(spark, rates_df(spark, other), path) == len({r[1] for r in other if r[1] >= day(4)})
    want = {tuple(r) for r in history.metrics_history(rates_df(spark, other)).collect()}
    assert {tuple(r) for r in history.read_history(spark, path).collect()} == want
    assert history.append_history(spark, rates_df(spark, []), path) == 0
    assert history.read_history(spark, path).count() == 0


def test_stopped_append_leaves_nothing_visible(spark, tmp_path):
    path = str(tmp_path / "history")
    history.append_history(spark, rates_df(spark, [r for r in rows() if r[1] <= day(3)]), path)
    before = sorted(tuple(r) for r in history.read_history(spark, path).collect())
    # The metrics of an append that stopped before it recorded its days.
    part = history.metrics_history(rates_df(spark, rows())).where(f"as_of_date > '{day(3)}'").limit(1)
    part.write.parquet(f"{path}/metrics/append=00000002-stopped")
    assert sorted(tuple(r) for r in history.read_history(spark, path).collect()) == before
    history.append_history(spark, rates_df(spark, rows()), path)
    want = {tuple(r) for r in history.metrics_history(rates_df(spark, rows())).collect()}
    got = [tuple(r) for r in history.read_history(spark, path).collect()]
    assert len(got) == len(want) and set(got) == want


def test_first_rise_to_zero_fails(spark):
    series = rates_df(spark, [("NEG", day(1), Decimal(-1)), ("NEG", day(2), Decimal(0))])
    with pytest.raises(Exception, match="zero streak start rate"):
        history.metrics_history(series).collect()


def test_backfill_write_is_partitioned_by_day(spark, tmp_path):
    path = str(tmp_path / "backfill")
    written = history.write_backfill(history.backfill_reports(rates_df(spark, rows()), day(5), day(6)), path)
    back = history.read_backfill(spark, path)
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in written.collect())
    assert sorted(p.name for p in (tmp_path / "backfill").iterdir() if p.name.startswith("report_date=")) == [
        "report_date=2024-01-05",
        "report_date=2024-01-06",
    ]


def test_backfill_of_empty_table(spark):
    assert history.backfill_reports(rates_df(spark, [])).collect() == []


def test_large_gain_keeps_full_scale(spark):
    # A rate that rises a million-fold: totals keep 15 places when partial
    # sums of many steps are added.
    series = [("BIG", dt.date(2024, 1, i + 1), Decimal(v)) for i, v in enumerate(["0.000001", "1", "1000"])]
    got = history.metrics_history(rates_df(spark, series)).collect()
    last = [r for r in got if r.as_of_date == dt.date(2024, 1, 3)][0]
    assert last.avg_cons_perc_change == Decimal("99900.0000")
