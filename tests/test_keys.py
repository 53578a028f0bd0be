from decimal import Decimal

from fxspark.operators.keys import first_by, unseen_rows
from fxspark.operators.series import flag_increases, streak_groups, with_previous_rate

from series_cases import day, rates_df


def test_first_by_orders_on_every_column(spark):
    rows = [
        ("A", 2, "x", 1, "late"),
        ("A", 1, "y", 5, "early file y"),
        ("A", 1, "x", 9, "early file x, late line"),
        ("A", 1, "x", 3, "winner"),
        ("B", None, "z", 1, "null sorts first"),
        ("B", 0, "z", 1, "second"),
        ("C", 4, "q", 4, "copy"),
        ("C", 4, "q", 4, "copy"),
    ]
    df = spark.createDataFrame(rows, "k string, landed int, file string, line int, payload string")
    got = {r.k: r.payload for r in first_by(df, ["k"], ["landed", "file", "line"]).collect()}
    assert got == {"A": "winner", "B": "null sorts first", "C": "copy"}
    assert first_by(df, ["k"], ["landed"]).columns == df.columns


def test_unseen_rows_skips_stored_keys_and_ignores_null_keys(spark):
    incoming = spark.createDataFrame([("A", 1), ("B", 2), ("C", None)], "k string, v int")
    stored = spark.createDataFrame([("A", 9), (None, 9), ("A", 8)], "k string, v int")
    assert sorted(tuple(r) for r in unseen_rows(incoming, stored, ["k"]).collect()) == [("B", 2), ("C", None)]


def test_kernel_pieces(spark):
    rows = [("A", day(1), 1), ("A", day(3), 2), ("A", day(4), 2), ("A", day(9), 3)]
    df = rates_df(spark, [(s, d, Decimal(v)) for s, d, v in rows])
    prev = [r.prev_rate for r in with_previous_rate(df).orderBy("rate_date").collect()]
    assert prev[0] is None and [int(p) for p in prev[1:]] == [1, 2, 2]
    assert [r.is_increase for r in flag_increases(df).orderBy("rate_date").collect()] == [0, 1, 0, 1]
    assert [r.streak_group for r in streak_groups(df).orderBy("rate_date").collect()] == [1, 1, 2, 2]
