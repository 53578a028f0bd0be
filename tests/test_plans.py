import datetime as dt
import os

import pytest

from fxspark import jobs
from fxspark.operators import feed as feed_ops
from fxspark.operators.streaks import momentum_metrics
from fxspark.plans.momentum import momentum_leaderboard
from fxspark.sources.feed import read_feed
from fxspark.sources.tables import read_rates, table_path

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def plan_text(df, capsys):
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.001")


def test_first_wins_is_aggregated_before_its_shuffle(spark, tables, capsys):
    text = plan_text(feed_ops.keep_first(read_feed(spark, table_path(tables, "rate_feed"))), capsys)
    assert "partial_min(struct(" in text
    assert text.count("Exchange (") == 1
    assert "currency_name" not in text.split("ReadSchema:")[1].splitlines()[0]


def test_metrics_shuffle_the_rates_once(spark, tables, capsys):
    text = plan_text(momentum_metrics(read_rates(spark, tables)), capsys)
    assert text.count("Exchange (") == 1, text
    assert text.count("ReadSchema:") == 1, text
    assert "ReadSchema: struct<currency_symbol:string,rate_date:date,exchange_rate:decimal(18,6)>" in text


def test_jobs_read_only_their_tables(spark, tables, capsys):
    text = plan_text(jobs.behavior_clusters_job(spark, tables), capsys)
    assert "rate_feed" not in text and "currency.parquet" not in text
