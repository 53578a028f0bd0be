import datetime as dt
import glob
import os
import random
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pytest

from fxspark.functions.cells import NULL_TOKENS
from fxspark.operators import feed as feed_ops
from fxspark.schemas import CURRENCY_SCHEMA, FEED_SCHEMA, RATES_SCHEMA
from fxspark.sources import catalog
from fxspark.sources.kept_state import matching_state

from series_cases import rates_df


def t(day, hour=6):
    return dt.datetime(2024, 3, day, hour, 0, 0)


# A made-up feed: eight landed copies covering a re-landed file, a failing
# currency step, a failing rate step, revised rates, repeated lines, null
# tokens, intraday quotes, a lowercase symbol and a late row.
FEED_ROWS = [
    ("f1.csv", t(1), 1, "2024-02-28", "AAA", "Alpha", "1.0"),
    ("f1.csv", t(1), 2, "2024-02-28", "BBB", "NA", "2.0000005"),
    ("f1.csv", t(1), 3, "2024-02-28", "CCC", "Gamma", "NaN"),
    ("f1.csv", t(1), 4, "2024-02-28 10:00:00", "EVR", "Ever", "0.5"),
    ("f1.csv", t(1), 5, "2024-02-28 09:00:00", "EVR", "Ever", "0.6"),
    ("f2.csv", t(2), 1, "2024-02-29", "AAA", "Alpha New", "1.1"),
    ("f2.csv", t(2), 2, "2024-02-28", "AAA", "Alpha", "9.9"),
    ("f2.csv", t(2), 3, "2024-02-29", "DDDD", "Four", "3.0"),
    ("f3.csv", t(3), 1, "2024-03-01", "AAA", "Alpha", "1.2"),
    ("f3.csv", t(3), 2, "2024-03-01", "EEE", "Echo", "4e-7"),
    ("f3.csv", t(3), 3, "2024-13-01", "FFF", "Foxtrot", "5"),
    ("f4.csv", t(4), 1, "2024-03-01", "GGG", "Golf", "7"),
    ("f4.csv", t(4), 2, "2024-03-01", "GGG", "Golf", "7"),
    ("f4.csv", t(4), 3, "2024-03-02", "ggg", None, "8"),
    ("f4.csv", t(4), 4, "2024-03-02", "AAA", "Alpha", "abc"),
    ("f5.csv", t(5), 1, "2024-01-15", "AAA", "Alpha", "0.95"),
    ("f5.csv", t(5), 2, "2024-03-02", "HHH", "", ""),
    ("f5.csv", t(5), 3, "2024-03-02", "HHH", "Hotel", "1e12"),
    ("f6.csv", t(6), 1, "2024-03-03", "AAA", "Alpha", "1.3"),
    ("f6.csv", t(6), 2, "2024-03-01", "EEE", "Echo", "0.0000009"),
    ("f6.csv", t(6), 3, "2024-03-03", "III", "India", None),
    ("f1.csv", t(7), 1, "2024-02-28", "AAA", "Alpha", "1.05"),
    ("f1.csv", t(7), 2, "2024-02-29", "BBB", "Beta", "2.1"),
    ("f1.csv", t(7), 3, "2024-03-01", "JJJ", "N/A", "3.25"),
    ("f0.csv", t(7), 1, "2024-03-04", "KKK", "Kilo", "+.5"),
]

STORED_CURRENCY = [("AAA", "Alpha"), ("ZZZ", None)]
STORED_RATES = [("AAA", dt.date(2024, 2, 28), Decimal("1.000000")), ("ZZZ", dt.date(2024, 2, 1), Decimal("3.000000"))]


def missing(v):
    return v is None or v in NULL_TOKENS


def parse_date(text):
    import re

    if text is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2}( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?", text):
        return None
    try:
        return dt.date.fromisoformat(text[:10])
    except ValueError:
        return None


def parse_rate(text):
    import re

    if text is None or not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text):
        return None
    try:
        value = Decimal(text).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return value if abs(value) < Decimal(10) ** 12 else None


def sequential_replay(rows, currency, rates):
    """Load each landed copy one after another, the way a daily job would."""
    cur = dict(currency)
    stored = {(s, d): r for s, d, r in rates}
    outcomes = {}
    runs = sorted({(r[1], r[0]) for r in rows})
    for landed_at, source_file in runs:
        lines = sorted((r for r in rows if r[0] == source_file and r[1] == landed_at), key=lambda r: r[2])
        sym_lines = [r for r in lines if not missing(r[4])]
        if any(len(r[4]) > 3 or (not missing(r[5]) and len(r[5]) > 255) for r in sym_lines):
            outcomes[(source_file, landed_at)] = ("failed_currency", 0, 0)
            continue
        added_c = 0
        for r in sym_lines:
            if r[4] not in cur:
                cur[r[4]] = None if missing(r[5]) else r[5]
                added_c += 1
        rate_lines = [r for r in sym_lines if not missing(r[6])]
        if any(parse_date(r[3]) is None or parse_rate(r[6]) is None for r in rate_lines):
            outcomes[(source_file, landed_at)] = ("failed_rates", added_c, 0)
            continue
        added_r = 0
        for r in rate_lines:
            key = (r[4], parse_date(r[3]))
            if key not in stored:
                stored[key] = parse_rate(r[6])
                added_r += 1
        outcomes[(source_file, landed_at)] = ("loaded", added_c, added_r)
    return cur, stored, outcomes


@pytest.fixture()
def feed(spark):
    return spark.createDataFrame(FEED_ROWS, FEED_SCHEMA)


def test_kept_state_follows_its_input_files(spark, tmp_path):
    def table(name, *values):
        path = str(tmp_path / name)
        spark.createDataFrame([(v,) for v in values], "v int").coalesce(1).write.mode("append").parquet(path)
        return lambda: spark.read.parquet(path)

    stored, feed = table("stored", 1), table("feed", 1)

    def state():
        return matching_state(spark, str(tmp_path / "state"), fixed=[stored()], growing=[feed()])

    first = state()
    assert state() == first
    table("feed", 2)
    assert state() == first
    table("stored", 2)
    second = state()
    assert second != first and state() == second
    spark.createDataFrame([(3,)], "v int").write.mode("overwrite").parquet(str(tmp_path / "feed"))
    assert state() not in (first, second)


def test_feed_rules_and_first_wins(spark, feed):
    rules = sorted((r.source_file, r.line_no, r.rule) for r in feed_ops.constraint_violations(feed).collect())
    assert rules == [
        ("f2.csv", 3, "symbol_length"),
        ("f3.csv", 3, "date"),
        ("f4.csv", 4, "rate"),
        ("f5.csv", 3, "rate_range"),
    ]
    first = {(r[0], r[1]): (r[2], r.source_file, r.line_no) for r in feed_ops.keep_first(feed).collect()}
    assert first[("AAA", dt.date(2024, 2, 28))] == (Decimal("1.000000"), "f1.csv", 1)
    assert first[("EVR", dt.date(2024, 2, 28))] == (Decimal("0.500000"), "f1.csv", 4)
    stored = rates_df(spark, STORED_RATES)
    corrections = sorted((r.source_file, r.feed_rate) for r in feed_ops.ignored_corrections(feed, stored).collect())
    assert corrections == [("f1.csv", Decimal("1.050000")), ("f2.csv", Decimal("9.900000"))]
    assert feed_ops.new_rows(feed, stored).join(stored, ["currency_symbol", "rate_date"]).count() == 0


def test_catalog_tables(spark, tmp_path):
    db = "fx_test_catalog"
    catalog.create_rate_tables(spark, db, str(tmp_path / "db"))
    catalog.create_rate_tables(spark, db, str(tmp_path / "db"))
    catalog.insert_rows(
        spark.createDataFrame(STORED_CURRENCY, CURRENCY_SCHEMA), spark.createDataFrame(STORED_RATES, RATES_SCHEMA), db
    )
    counts = {r.table_name: r.row_count for r in catalog.table_summary(spark, db).collect()}
    assert counts == {"currency": 2, "exchange_rates": 2}
    with pytest.raises(Exception):
        catalog.insert_rows(
            spark.createDataFrame([("ABCD", "Too long")], CURRENCY_SCHEMA),
            spark.createDataFrame([], RATES_SCHEMA),
            db,
        )
    catalog.drop_rate_tables(spark, db)
    assert not spark.catalog.tableExists(f"{db}.exchange_rates")
    assert not spark.catalog.tableExists(f"{db}.currency")


def test_currency_name_changes_against_plain_loop(spark, feed):
    stored = {"AAA": "Alpha", "EVR": "Ever Old", "BBB": None}
    currency = spark.createDataFrame(list(stored.items()), CURRENCY_SCHEMA)
    got = sorted(tuple(r) for r in feed_ops.currency_name_changes(feed, currency).collect())
    spellings = {}
    for r in sorted(FEED_ROWS, key=lambda r: (r[1], r[0], r[2])):
        symbol, name = r[4], None if missing(r[5]) else r[5]
        if missing(symbol) or symbol not in stored or name == stored[symbol]:
            continue
        first, last, n = spellings.get((symbol, name), (r, r, 0))
        spellings[(symbol, name)] = (first, r, n + 1)
    want = sorted(
        (s, stored[s], name, first[0], first[1], last[0], last[1], n) for (s, name), (first, last, n) in spellings.items()
    )
    assert got == want
    assert ("AAA", "Alpha", "Alpha New", "f2.csv", t(2), "f2.csv", t(2), 1) in got


def test_rule_check_aborts_a_load(spark, feed):
    with pytest.raises(ValueError, match="breaks rule"):
        feed_ops.assert_no_violations(feed)
    feed_ops.assert_no_violations(feed.where("source_file = 'f0.csv'"))
