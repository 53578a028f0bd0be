"""Jobs over a tables folder: each takes (spark, tables_dir) and returns a DataFrame.

``tables_dir`` holds ``rate_feed.parquet``, ``exchange_rates.parquet`` and
``currency.parquet``. Jobs that write (the raw zone, loads, history tables,
streams) keep their state under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxspark.operators import comovement, quantiles, regimes, similar_periods as periods, versions
from fxspark.operators import feed as feed_ops
from fxspark.operators.behavior import behavior_clusters
from fxspark.operators.series import daily_returns, rate_gaps, stale_currencies, streak_flags
from fxspark.operators.streaks import momentum_metrics, positive_streaks
from fxspark.plans import backtest, history, loading, momentum, publish, report, restatement, screening
from fxspark.plans.pipeline import run_daily
from fxspark.session import checkpoint_root, fresh_folder
from fxspark.sources import catalog
from fxspark.sources.feed import feed_cells, read_feed
from fxspark.sources.raw_zone import land_raw, read_raw_zone
from fxspark.sources.kept_state import matching_state
from fxspark.sources.tables import read_currency, read_rates, read_table, store_path, table_path
from fxspark.streaming import alerts, feed_stream, incremental

# The resumable replay commits the landings of neighbouring months together, in
# this many parts of like size: one part is the most work that a restart redoes.
RESUME_PERIOD = "month"
RESUME_PARTS = 4

# Layout version of kept job state; a new layout starts from a new folder
# instead of reading state written in an older one.
STATE_LAYOUT = "v3"

FEED = "rate_feed"


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_feed(spark, table_path(tables_dir, FEED))


def state_folder(spark: SparkSession, purpose: str, tables_dir: str) -> str:
    """A stable state folder for a resumable job over ``tables_dir``."""
    digest = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/{purpose}-{STATE_LAYOUT}-{digest}"


# Feed reading and rule checks.


def read_rates_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed lines with null tokens turned into nulls, as the loader reads them."""
    cells = feed_cells(_feed(spark, tables_dir))
    return cells.select(
        "source_file", "landed_at", "line_no", "currency", "currency_name", "date", "exchange_rate"
    )


def currency_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (symbol, name) pairs the feed offers to the currency table."""
    return feed_ops.currency_pairs(_feed(spark, tables_dir))


def clean_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed feed lines carrying a symbol and a rate."""
    return feed_ops.clean_rates(_feed(spark, tables_dir))


def constraint_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed lines that break a column rule of the stored tables."""
    return feed_ops.constraint_violations(_feed(spark, tables_dir))


def keep_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One rate per (symbol, date), first valid line in delivery order."""
    return feed_ops.keep_first(_feed(spark, tables_dir))


def new_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-wins feed rates whose key is not stored yet."""
    return feed_ops.new_rows(_feed(spark, tables_dir), read_rates(spark, tables_dir))


def orphan_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-wins feed rates whose symbol the currency table lacks."""
    return feed_ops.orphan_rates(_feed(spark, tables_dir), read_currency(spark, tables_dir))


def ignored_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed lines that would change a stored rate, which loading ignores."""
    return feed_ops.ignored_corrections(_feed(spark, tables_dir), read_rates(spark, tables_dir))


def currency_name_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed spellings of stored currencies that differ from the stored name."""
    return feed_ops.currency_name_changes(_feed(spark, tables_dir), read_currency(spark, tables_dir))


def rate_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered or stored rate with the time span in which it was the latest known."""
    return versions.rate_versions(_feed(spark, tables_dir), read_rates(spark, tables_dir))


# Series analytics.


def streak_flags_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored observation with its previous rate, rise flag and streak id."""
    return streak_flags(read_rates(spark, tables_dir))


def rate_gaps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of more than four calendar days without a stored rate, per currency."""
    return rate_gaps(read_rates(spark, tables_dir))


def stale_currencies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Currencies whose series stopped more than a week before the table's last date."""
    return stale_currencies(read_rates(spark, tables_dir))


def positive_streaks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rising streak of every currency."""
    return positive_streaks(read_rates(spark, tables_dir))


def daily_returns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percent return of each observation against the previous one."""
    return daily_returns(read_rates(spark, tables_dir))


def momentum_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean streak length and mean streak gain per currency."""
    return momentum_metrics(read_rates(spark, tables_dir))


def momentum_metrics_from_base(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean streak gain measured from each streak's base day."""
    return momentum_metrics(read_rates(spark, tables_dir), from_base=True)


def momentum_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All currencies ranked by mean streak length and mean streak gain."""
    return momentum.momentum_ranking(read_rates(spark, tables_dir))


def momentum_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top five by mean streak length, then top five by mean streak gain."""
    return momentum.momentum_leaderboard(read_rates(spark, tables_dir), n=5)


def behavior_clusters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volatility and trend buckets; a zero previous rate fails the job."""
    return behavior_clusters(read_rates(spark, tables_dir))


def behavior_clusters_skip_zero(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volatility and trend buckets, leaving out series with a zero rate."""
    return behavior_clusters(read_rates(spark, tables_dir), on_zero="skip")


def co_moving_currencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each currency the five others whose daily returns correlate most with its own."""
    return comovement.co_moving_currencies(read_rates(spark, tables_dir))


def currency_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest correlations that link all currencies without a circle."""
    path = fresh_folder(spark, "correlations")
    comovement.return_correlations(read_rates(spark, tables_dir)).write.parquet(path)
    return comovement.currency_tree(spark.read.parquet(path))


def similar_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The earlier periods most like each currency's last 30 returns."""
    return periods.similar_periods(read_rates(spark, tables_dir))


def yearly_return_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily returns that mark each currency's worst and best 5 % of days, and its median, by year.

    The monthly sketches are written first, as a table that serves any other period too.
    """
    path = fresh_folder(spark, "return-sketches")
    quantiles.monthly_sketches(read_rates(spark, tables_dir)).write.parquet(path)
    by = ["currency_symbol", F.year(quantiles.MONTH).alias("year")]
    return quantiles.return_quantiles(spark.read.parquet(path), by, {"low": 0.05, "median": 0.5, "high": 0.95})


def volatility_regimes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stretches of each currency's history with their own level of volatility."""
    return regimes.volatility_regimes(read_rates(spark, tables_dir))


def yesterday_ranks(spark: SparkSession, tables_dir: str, report_date: dt.date | None = None) -> DataFrame:
    """Ranks by mean streak gain on history before the report date (default today)."""
    return report.yesterday_ranks(read_rates(spark, tables_dir), report_date or report.job_date(spark))


def daily_report(spark: SparkSession, tables_dir: str, report_date: dt.date | None = None) -> DataFrame:
    """Today's top 10 by mean streak gain beside yesterday's rank."""
    return report.daily_report(read_rates(spark, tables_dir), report_date or report.job_date(spark))


def daily_report_as_of(spark: SparkSession, tables_dir: str, report_date: dt.date | None = None) -> DataFrame:
    """The report as the run of a past date (default: the last stored date) would have shown it."""
    return report.daily_report_as_of(read_rates(spark, tables_dir), report_date)


def report_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the report views and read the report view back."""
    publish.register_views(read_rates(spark, tables_dir))
    return publish.read_report(spark)


def lasting_report_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the report views for all sessions, load the feed, and read the report in another session."""
    store = fresh_folder(spark, "viewed-store")
    loading.prepare_store(spark, store, read_currency(spark, tables_dir), read_rates(spark, tables_dir))
    publish.publish_lasting_views(spark, store_path(store, "exchange_rates"))
    loading.replay_runs(spark, _feed(spark, tables_dir), store)
    return spark.newSession().table(f"default.{publish.REPORT_VIEW}")


def export_daily_report(spark: SparkSession, tables_dir: str, report_date: dt.date | None = None) -> DataFrame:
    """Write today's report as one headed CSV and return the file read back."""
    out = fresh_folder(spark, "exports") + "/daily_report.csv"
    rates = read_rates(spark, tables_dir)
    publish.export_report(report.daily_report(rates, report_date or report.job_date(spark)), out)
    return publish.read_exported(spark, out)


# Storage and loads.


def land_raw_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build a raw zone from every landing and return its rows."""
    zone = fresh_folder(spark, "raw-zone")
    land_raw(spark, _feed(spark, tables_dir), zone)
    return read_raw_zone(spark, zone)


def create_rate_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create both tables in a new catalog database, fill them from the stored tables.

    Returns one row per table with its columns and row count.
    """
    database = f"fx_{uuid.uuid4().hex[:12]}"
    catalog.create_rate_tables(spark, database, fresh_folder(spark, "catalog"))
    catalog.insert_rows(read_currency(spark, tables_dir), read_rates(spark, tables_dir), database)
    return catalog.table_summary(spark, database)


def _layered_store(spark: SparkSession, tables_dir: str, path: str) -> loading.RateStore:
    """A store at ``path`` layered over the stored tables of ``tables_dir``."""
    return loading.attach_store(spark, path, read_currency(spark, tables_dir), read_rates(spark, tables_dir))


def load_feed_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the most recently landed copy as one daily run; return the rates it added."""
    store = _layered_store(spark, tables_dir, fresh_folder(spark, "load"))
    _outcome, added = loading.load_run(spark, loading.latest_copy(_feed(spark, tables_dir)), store)
    return added


def _replayed_store(spark: SparkSession, tables_dir: str) -> loading.RateStore:
    store = _layered_store(spark, tables_dir, fresh_folder(spark, "replay"))
    loading.replay_runs(spark, _feed(spark, tables_dir), store)
    return store


def replay_feed_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rate table after loading every landed copy as its own run, in order."""
    return loading.final_rates(spark, _replayed_store(spark, tables_dir))


def replay_feed_currencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The currency table after loading every landed copy as its own run, in order."""
    return loading.final_currency(spark, _replayed_store(spark, tables_dir))


def feed_run_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per replayed run: loaded or failed, and how many rows it added."""
    ledger = loading.read_ledger(spark, _replayed_store(spark, tables_dir))
    return ledger.select("source_file", "landed_at", "outcome", "currencies_added", "rates_added")


def resume_feed_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start or resume the batched replay kept for ``tables_dir``; return the final rates.

    The replay's state lives in a stable folder under the checkpoint root, so
    calling this again after a stop continues where the last committed batch
    ended and redoes at most the batch that was interrupted. New feed files
    continue it as well; if stored tables or known feed files have changed, it
    starts afresh.
    """
    state = matching_state(
        spark,
        state_folder(spark, "resume", tables_dir),
        fixed=[read_table(spark, tables_dir, name) for name in ("currency", "exchange_rates")],
        growing=[read_table(spark, tables_dir, FEED)],
    )
    store = _layered_store(spark, tables_dir, state)
    loading.replay_runs(spark, _feed(spark, tables_dir), store, period=RESUME_PERIOD, parts=RESUME_PARTS)
    return loading.final_rates(spark, store)


def load_screened_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every landed copy, then repair or leave out wildly wrong rates; returns the screened series."""
    series = loading.final_rates(spark, _replayed_store(spark, tables_dir))
    screened, _quarantine = screening.write_screened(series, _feed(spark, tables_dir), fresh_folder(spark, "screened"))
    return screened


def daily_load_and_report(spark: SparkSession, tables_dir: str, report_date: dt.date | None = None) -> DataFrame:
    """The daily job on the most recently landed copy; returns the published report."""
    store = _layered_store(spark, tables_dir, fresh_folder(spark, "daily-store"))
    feed_copy = loading.latest_copy(_feed(spark, tables_dir))
    return run_daily(
        spark,
        feed_copy,
        fresh_folder(spark, "daily-raw"),
        store,
        fresh_folder(spark, "exports") + "/daily_report.csv",
        report_date,
    )


# Histories.


def daily_metrics_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append metrics and ranks for every rate date not yet in the kept history table.

    The table lives in a stable folder under the checkpoint root, so a later
    call only adds new days.
    """
    path = state_folder(spark, "metrics-history", tables_dir)
    history.append_history(spark, read_rates(spark, tables_dir), path)
    return history.read_history(spark, path)


def backfill_daily_reports(
    spark: SparkSession,
    tables_dir: str,
    start_date: dt.date | None = None,
    end_date: dt.date | None = None,
) -> DataFrame:
    """Recreate the daily report for every day of the table's date range."""
    path = fresh_folder(spark, "report-backfill")
    return history.write_backfill(history.backfill_reports(read_rates(spark, tables_dir), start_date, end_date), path)


def report_rank_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Currencies entering or leaving the daily top 10, over the table's date range."""
    return history.report_rank_moves(read_rates(spark, tables_dir))


def correct_rates_and_restate_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the series with corrected and late rates, and list the past report rows that it changes."""
    rates = read_rates(spark, tables_dir)
    path = fresh_folder(spark, "corrected-rates")
    restatement.corrected_rates(_feed(spark, tables_dir), rates).write.parquet(path)
    return restatement.restated_reports(rates, spark.read.parquet(path))


def leaderboard_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Returns in the week after each daily report: its top 10 against all other currencies."""
    return backtest.leaderboard_backtest(read_rates(spark, tables_dir))


def leaderboard_confidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mean lead of the daily top 10 over all others in the following week, with confidence limits."""
    return backtest.mean_gap_confidence(leaderboard_backtest(spark, tables_dir))


# Streams.


def _stream_location(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str | None]:
    """Folder and file filter under which table ``name`` arrives as files.

    A table stored as a folder of Parquet files streams from that folder; a
    table stored as a single file streams from its parent folder, filtered to
    that file name.
    """
    path = table_path(tables_dir, name)
    files = spark.read.parquet(path).inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith("/" + path.rstrip("/").split("/")[-1]):
        return tables_dir, path.rstrip("/").split("/")[-1]
    return path, None


def streaming_feed_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the landed feed as a stream into a store over the stored tables; return the rate table."""
    store = _layered_store(spark, tables_dir, fresh_folder(spark, "stream-store"))
    folder, glob = _stream_location(spark, tables_dir, FEED)
    stream = feed_stream.read_feed_stream(spark, folder, glob)
    feed_stream.run_feed_stream(spark, stream, store, f"{store.path}/_stream_checkpoint")
    return loading.final_rates(spark, store)


def streak_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the landed feed into a store and return the alerts on streaks of five days."""
    store = _layered_store(spark, tables_dir, fresh_folder(spark, "alert-store"))
    folder, glob = _stream_location(spark, tables_dir, FEED)
    stream = feed_stream.read_feed_stream(spark, folder, glob)
    alerts.run_alert_stream(spark, stream, store, f"{store.path}/_stream_checkpoint")
    return alerts.read_alerts(spark, store).select(alerts.ALERT_COLUMNS)


def incremental_daily_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the rate table through the incremental metrics state; return the ranking."""
    state = fresh_folder(spark, "incremental-metrics")
    folder, glob = _stream_location(spark, tables_dir, "exchange_rates")
    stream = incremental.read_rate_stream(spark, folder, glob)
    incremental.run_incremental_metrics(spark, stream, state, f"{state}/_stream_checkpoint")
    return incremental.current_ranking(spark, state)
