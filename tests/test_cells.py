import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fxspark.functions.cells import NULL_TOKENS, parse_feed_date, parse_feed_rate, present
from fxspark.sources.feed import read_csv_files


def one(spark, expr, value):
    return spark.createDataFrame([(value,)], "v string").select(expr(F.col("v")).alias("x")).first()["x"]


@pytest.mark.parametrize("token", NULL_TOKENS)
def test_null_tokens_are_missing(spark, token):
    assert one(spark, present, token) is None


@pytest.mark.parametrize("text", ["na", " NA", "NA ", "nil", "0", "-", "Null "])
def test_other_text_is_kept_unchanged(spark, text):
    assert one(spark, present, text) == text


@pytest.mark.parametrize(
    "text, want",
    [
        ("2024-02-29", dt.date(2024, 2, 29)),
        ("2024-02-29 23:59:59", dt.date(2024, 2, 29)),
        ("2023-02-29", None),
        ("2024-13-01", None),
        ("2024-1-01", None),
        ("31/12/2020", None),
        ("2024-01-01T10:00:00", None),
        ("2024-01-01 24:00:00", None),
        (" 2024-01-01", None),
        ("0000-01-01", None),
        ("not a date", None),
        (None, None),
    ],
)
def test_feed_dates(spark, text, want):
    assert one(spark, parse_feed_date, text) == want


@pytest.mark.parametrize(
    "text, want",
    [
        ("1.5", Decimal("1.500000")),
        ("2.0000005", Decimal("2.000001")),
        ("-2.0000005", Decimal("-2.000001")),
        ("4e-7", Decimal("0.000000")),
        ("6E-7", Decimal("0.000001")),
        ("+.5", Decimal("0.500000")),
        ("5.", Decimal("5.000000")),
        ("0.36290819066817520", Decimal("0.362908")),
        ("999999999999.999999", Decimal("999999999999.999999")),
        ("999999999999.9999995", None),
        ("1e12", None),
        ("abc", None),
        (" 1.0", None),
        ("1,5", None),
        ("inf", None),
        ("", None),
    ],
)
def test_feed_rates(spark, text, want):
    assert one(spark, parse_feed_rate, text) == want


def test_csv_files_bind_columns_by_name(spark, tmp_path):
    # Made-up deliveries: two files with different column orders and an
    # extra column, a quoted name holding a comma, and an empty rate.
    folder_a = tmp_path / "a"
    folder_b = tmp_path / "b"
    folder_a.mkdir()
    folder_b.mkdir()
    (folder_a / "fx_rates_20240102_s000.csv").write_text(
        "date,currency,note,exchange_rate,currency_name\n"
        '2024-01-02,AAA,first,1.10,"Alpha, New"\n'
        "2024-01-01,BBB,second,,Beta\n"
    )
    (folder_b / "fx_rates_20240103_s000.csv").write_text(
        "currency_name,exchange_rate,currency,date\nGamma,3.5,CCC,2024-01-03\n"
    )
    rows = read_csv_files(spark, str(folder_a)).unionByName(read_csv_files(spark, str(folder_b))).collect()
    got = sorted((r.source_file, r.line_no, r.date, r.currency, r.currency_name, r.exchange_rate) for r in rows)
    assert got == [
        ("fx_rates_20240102_s000.csv", 1, "2024-01-02", "AAA", "Alpha, New", "1.10"),
        ("fx_rates_20240102_s000.csv", 2, "2024-01-01", "BBB", "Beta", None),
        ("fx_rates_20240103_s000.csv", 1, "2024-01-03", "CCC", "Gamma", "3.5"),
    ]
    assert all(r.landed_at is not None for r in rows)


def test_line_ends_are_not_part_of_a_value(spark):
    df = spark.createDataFrame([("2024-01-01\n", "1.5\n"), ("2024-01-01", "0e50"), ("2024-01-01", "-0.0E-9")], "d string, r string")
    got = [tuple(r) for r in df.select(parse_feed_date("d").isNull(), parse_feed_rate("r").cast("double")).collect()]
    assert got == [(True, None), (False, 0.0), (False, 0.0)]


def test_large_csv_files_are_split_with_the_same_line_numbers(spark, tmp_path):
    """Made-up files: one without line breaks in cells, one with some, one with only a header."""
    want = set()
    for name, cell in (("plain+ file.csv", "Name"), ("broken.csv", "two\nlines"), ("empty.csv", None)):
        lines = [(f"n{i} {cell}", i) for i in range(400)] if cell else []
        want |= {(name, i + 1, text, str(rate)) for i, (text, rate) in enumerate(lines)}
        rows = "".join(f'AAA,2024-01-01,"{text}",{rate}\n' for text, rate in lines)
        (tmp_path / name).write_text("currency,date,currency_name,exchange_rate\n" + rows)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        rows = read_csv_files(spark, str(tmp_path))
        got = {(r.source_file, r.line_no, r.currency_name, r.exchange_rate) for r in rows.collect()}
        assert spark.read.csv(str(tmp_path / "plain+ file.csv")).rdd.getNumPartitions() > 3
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == want
