"""Momentum as of every day: the metrics history and report backfills.

As of a day D, a currency's metrics use only its rows dated D or earlier.
Rise flags and streak ids only look backward, so the streaks seen as of D are
the full series' streaks truncated at D. Each rise row therefore changes the
as-of totals by a fixed step:

- the first rise of a streak adds one streak, 2 to the summed lengths and
  nothing to the summed gains (a one-rise streak gains 0);
- a later rise adds 1 to the summed lengths and the change of its streak's
  gain (gain to this row minus gain to the row before).

Running sums of those steps give the totals as of every rise row, in one
ordered scan per series. Between two rise rows
the totals stay put, so each state row is spread over the days until the
next one. The spread is the size of the output itself: one row per
(day, currency with a rise by that day).
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from fxspark.functions import sql_fragments as q
from fxspark.operators.ranking import rank_desc
from fxspark.operators.series import DATE, RATE, SYMBOL, by_date, percent_change, streak_flags, up_to_date
from fxspark.operators.streaks import mean_of
from fxspark.plans.report import YESTERDAY_RANK
from fxspark.session import checkpoint_root
from fxspark.schemas import RATE_TYPE, REPORT_COLUMNS, REPORT_SCHEMA

AS_OF = "as_of_date"
GAIN_TYPE = T.DecimalType(36, 15)

# Stands for the date range of a table without rows.
NO_DAY = dt.date(1970, 1, 1)

# Each append to the history table has its own folder and sorts after the ones before it.
APPEND = "append"
DAYS_SCHEMA = f"{AS_OF} date, checksum decimal(38,0), {APPEND} string"

HISTORY_COLUMNS = (
    AS_OF,
    SYMBOL,
    "avg_cons_pos_days",
    "avg_cons_perc_change",
    "avg_cons_pos_days_rank",
    "avg_cons_perc_change_rank",
)


def momentum_states(rates: DataFrame) -> DataFrame:
    """Streak totals as of every rise row, with the date of the next rise row.

    Columns: symbol, ``rate_date``, ``_streaks``, ``_length``, ``_gain`` and
    ``_next_date`` (null on a currency's last rise).
    """
    in_streak = Window.partitionBy(SYMBOL, "streak_group").orderBy(DATE)
    rows = streak_flags(rates).where(F.col("is_increase") == 1).withColumn("_start", F.first(RATE).over(in_streak))
    first = F.col(RATE) == F.col("_start")
    gain_here = percent_change(F.col(RATE), F.col("_start"), "streak start rate").cast(GAIN_TYPE)
    gain_before = percent_change(F.col("prev_rate"), F.col("_start"), "streak start rate").cast(GAIN_TYPE)
    steps = rows.select(
        SYMBOL,
        DATE,
        F.when(first, 1).otherwise(0).cast("long").alias("_d_streaks"),
        F.when(first, 2).otherwise(1).cast("long").alias("_d_length"),
        F.when(first, gain_here).otherwise(gain_here - gain_before).alias("_d_gain"),
    )
    totals = {name: F.sum(f"_d{name}").over(up_to_date()).alias(name) for name in ("_streaks", "_length", "_gain")}
    return steps.select(SYMBOL, DATE, *totals.values(), F.lead(DATE).over(by_date()).alias("_next_date"))


def metrics_as_of(
    states: DataFrame, first_day: dt.date, last_day: dt.date, days: DataFrame | None = None
) -> DataFrame:
    """Spread state rows over the days they hold, from ``first_day`` to ``last_day``, and round.

    With ``days`` (one ``as_of_date`` column), only those days are kept.
    Columns: ``as_of_date``, symbol and the two rounded metrics.
    """
    held = states.select(
        SYMBOL,
        F.greatest(F.col(DATE), F.lit(first_day)).alias("_from"),
        F.least(F.date_sub("_next_date", 1), F.lit(last_day)).alias("_until"),
        "_streaks",
        "_length",
        "_gain",
    ).where(F.col("_from") <= F.col("_until"))
    spread = held.select(
        SYMBOL, F.explode(F.sequence("_from", "_until")).alias(AS_OF), "_streaks", "_length", "_gain"
    )
    if days is not None:
        spread = spread.join(days, [AS_OF], "left_semi")
    return spread.select(
        AS_OF,
        SYMBOL,
        mean_of(F.col("_length").cast("decimal(20,0)"), F.col("_streaks"), 4).alias("avg_cons_pos_days"),
        mean_of(F.col("_gain"), F.col("_streaks"), 4).alias("avg_cons_perc_change"),
    )


def rank_by_day(metrics: DataFrame) -> DataFrame:
    """Rank currencies within each day; a day holds one row per currency."""
    return metrics.withColumn("avg_cons_pos_days_rank", rank_desc("avg_cons_pos_days", [AS_OF])).withColumn(
        "avg_cons_perc_change_rank", rank_desc("avg_cons_perc_change", [AS_OF])
    )


def _date_bounds(rows: DataFrame, column: str = DATE) -> tuple[dt.date, dt.date] | None:
    row = rows.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).first()
    return None if row["lo"] is None else (row["lo"], row["hi"])


def metrics_history(rates: DataFrame, days: DataFrame | None = None) -> DataFrame:
    """Momentum metrics and ranks as of every distinct ``rate_date`` (or of ``days``).

    A row for day D never depends on rows dated after D.
    """
    wanted = days if days is not None else rates.select(F.col(DATE).alias(AS_OF)).distinct()
    first, last = _date_bounds(wanted, AS_OF) or (NO_DAY, NO_DAY)
    metrics = metrics_as_of(momentum_states(rates), first, last, wanted)
    return rank_by_day(metrics).select(*HISTORY_COLUMNS)


HISTORY_SCHEMA = T.StructType(
    [
        T.StructField(AS_OF, T.DateType()),
        T.StructField(SYMBOL, T.StringType()),
        T.StructField("avg_cons_pos_days", T.DecimalType(38, 4)),
        T.StructField("avg_cons_perc_change", T.DecimalType(38, 4)),
        T.StructField("avg_cons_pos_days_rank", T.LongType()),
        T.StructField("avg_cons_perc_change_rank", T.LongType()),
    ]
)


def _finished_days(spark: SparkSession, path: str) -> DataFrame:
    """The append that last computed each day, with the checksum of that day's rates.

    The checksum is null for a day that the rates no longer hold.
    """
    try:
        days = spark.read.schema(DAYS_SCHEMA).parquet(f"{path}/days")
    except AnalysisException:
        days = spark.createDataFrame([], DAYS_SCHEMA)
    return days.groupBy(AS_OF).agg(F.max_by("checksum", APPEND).alias("checksum"), F.max(APPEND).alias(APPEND))


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """The stored history: for each day the rows of the append that last computed it."""
    try:
        rows = spark.read.schema(T.StructType([*HISTORY_SCHEMA.fields, T.StructField(APPEND, T.StringType())])).parquet(f"{path}/metrics")
    except AnalysisException:
        return spark.createDataFrame([], HISTORY_SCHEMA)
    valid = _finished_days(spark, path).where(F.col("checksum").isNotNull())
    return rows.join(valid, [AS_OF, APPEND], "left_semi").select(*HISTORY_COLUMNS)


def read_backfill(spark: SparkSession, path: str) -> DataFrame:
    """A backfilled report table, typed."""
    schema = T.StructType([f for f in REPORT_SCHEMA.fields if f.name != "report_date"] + [REPORT_SCHEMA["report_date"]])
    return spark.read.schema(schema).parquet(path).select(*REPORT_COLUMNS)


def append_history(spark: SparkSession, rates: DataFrame, path: str) -> int:
    """Bring the history table at ``path`` up to date with ``rates``.

    A finished day is computed again only if rates dated on or before it have
    changed since, which a checksum of each day's rates shows. The metrics are
    written first and the finished days after them, in one file; what a
    stopped append leaves behind is never read. Returns the number of days
    computed.
    """
    stored = rates.where(F.col(SYMBOL).isNotNull() & F.col(DATE).isNotNull() & F.col(RATE).isNotNull())
    row_hash = F.xxhash64(SYMBOL, F.col(RATE).cast(RATE_TYPE)).cast("decimal(20,0)")
    current = stored.groupBy(F.col(DATE).alias(AS_OF)).agg(F.sum(row_hash).cast("decimal(38,0)").alias("checksum"))
    finished = _finished_days(spark, path)
    both = current.join(finished.withColumnRenamed("checksum", "_known"), [AS_OF], "full_outer")
    found = both.agg(
        F.min(F.when(~F.col("checksum").eqNullSafe(F.col("_known")), F.col(AS_OF))).alias("day"),
        F.max(APPEND).alias("last"),
    ).first()
    if found["day"] is None:
        return 0
    number = int(found["last"].split("-")[0]) + 1 if found["last"] else 1
    append = f"{number:08d}-{uuid.uuid4().hex[:8]}"
    changed = both.where(F.col(AS_OF) >= F.lit(found["day"])).select(AS_OF, "checksum", F.lit(append).alias(APPEND))
    days = changed.where(F.col("checksum").isNotNull()).select(AS_OF)
    # A few files ordered by day, not one small file for each day.
    (
        metrics_history(rates, days)
        .repartitionByRange(AS_OF, SYMBOL)
        .sortWithinPartitions(AS_OF, SYMBOL)
        .write.parquet(f"{path}/metrics/{APPEND}={append}")
    )
    count = days.count()
    changed.repartition(1).write.mode("append").parquet(f"{path}/days")
    return count


def daily_ranks(rates: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Every ranked currency on each day from ``start`` to ``end``, with its gain rank the day before.

    A currency that has risen once is ranked on every later day, so the row
    before in its own series is yesterday's.
    """
    ranked = rank_by_day(metrics_as_of(momentum_states(rates), start - dt.timedelta(days=1), end))
    before = F.lag("avg_cons_perc_change_rank").over(Window.partitionBy(SYMBOL).orderBy(AS_OF))
    return ranked.withColumn(YESTERDAY_RANK, before).where(F.col(AS_OF) >= F.lit(start))


def _report_days(rates: DataFrame, start: dt.date | None, end: dt.date | None) -> tuple[dt.date, dt.date]:
    """The given range, with the table's first and last date as defaults."""
    if start is None or end is None:
        first, last = _date_bounds(rates) or (NO_DAY, NO_DAY)
        start, end = start or first, end or last
    return start, end


def backfill_reports(
    rates: DataFrame,
    start_date: dt.date | None = None,
    end_date: dt.date | None = None,
    n: int = 10,
) -> DataFrame:
    """The daily top-``n`` report for every calendar day from start to end.

    Each day D uses rows dated D or earlier, and yesterday's rank uses rows
    before D, exactly as that day's run would have published it. Defaults:
    the table's first and last ``rate_date``.
    """
    ranks = daily_ranks(rates, *_report_days(rates, start_date, end_date))
    return (
        ranks.where(F.col("avg_cons_perc_change_rank") <= n)
        .withColumnRenamed(AS_OF, "report_date")
        .select(*REPORT_COLUMNS)
    )


def report_rank_moves(
    rates: DataFrame,
    start_date: dt.date | None = None,
    end_date: dt.date | None = None,
    n: int = 10,
) -> DataFrame:
    """Currencies entering or leaving the published top ``n``, day over day.

    For every report day D after the first of the range, compares D's report
    with D-1's (both as their own runs would have published them): a
    currency in D's report and not in D-1's has ``move = entered`` and its
    rank on D; one in D-1's report and not in D's has ``move = left`` and its
    rank on D-1.
    """
    start, end = _report_days(rates, start_date, end_date)
    listed = F.col("avg_cons_perc_change_rank") <= n
    was_listed = F.coalesce(F.col(YESTERDAY_RANK) <= n, F.lit(False))
    moves = daily_ranks(rates, start, end).where((F.col(AS_OF) > F.lit(start)) & (listed != was_listed))
    return moves.select(
        F.col(AS_OF).alias("report_date"),
        SYMBOL,
        F.when(listed, F.lit("entered")).otherwise(F.lit("left")).alias("move"),
        F.when(listed, F.col("avg_cons_perc_change_rank")).otherwise(F.col(YESTERDAY_RANK)).alias("rank"),
    )


def write_backfill(report: DataFrame, path: str) -> DataFrame:
    """Write one report per day into a table partitioned by report date.

    Re-running a range replaces exactly those days' partitions. Each day is
    its own output file, so the cost is the number of files a task writes,
    not bytes: the report is first checkpointed to the shared checkpoint
    folder (cutting the lineage of the as-of expansion) and the days are then
    spread over an explicit number of writing tasks. Returns the checkpointed
    report, which holds exactly the rows written.
    """
    checkpoint_root(report.sparkSession)
    tasks = int(report.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    materialized = report.checkpoint(eager=True)
    (
        materialized.repartition(tasks, "report_date")
        .sortWithinPartitions("report_date", "avg_cons_perc_change_rank", SYMBOL)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("report_date")
        .parquet(path)
    )
    return materialized


def _as_of_sql(days_sql: str, cutoff: str) -> str:
    """DuckDB CTEs recomputing the momentum ranking from scratch for every day.

    ``days_sql`` lists the days (column ``as_of_date``); ``cutoff`` compares
    ``rate_date`` with ``d.as_of_date``. Each day re-runs the whole streak
    computation on its own cut of the table: the definition, not the
    incremental method.
    """
    gain = q.pct_scaled("end_rate", "start_rate")
    days_mean = q.to_decimal(q.div_half_away("sum(streak_length) * 10000", "count(*)"), 4)
    gain_mean = q.to_decimal(q.div_half_away(f"sum({gain})", "count(*) * CAST(100000000000 AS HUGEINT)"), 4)
    return f"""
series AS (
  SELECT currency_symbol, rate_date, min(exchange_rate) AS exchange_rate
  FROM exchange_rates
  WHERE currency_symbol IS NOT NULL AND rate_date IS NOT NULL AND exchange_rate IS NOT NULL
  GROUP BY currency_symbol, rate_date
),
days AS ({days_sql}),
cut AS (SELECT d.as_of_date, s.* FROM days d JOIN series s ON s.rate_date {cutoff} d.as_of_date),
lagged AS (
  SELECT *, lag(exchange_rate) OVER (PARTITION BY as_of_date, currency_symbol ORDER BY rate_date) AS prev_rate
  FROM cut
),
flagged AS (SELECT *, CASE WHEN exchange_rate > prev_rate THEN 1 ELSE 0 END AS is_increase FROM lagged),
flags AS (
  SELECT *, sum(1 - is_increase) OVER (PARTITION BY as_of_date, currency_symbol ORDER BY rate_date
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS streak_group
  FROM flagged
),
streaks AS (
  SELECT as_of_date, currency_symbol, streak_group, count(*) + 1 AS streak_length,
         arg_min(exchange_rate, rate_date) AS start_rate, arg_max(exchange_rate, rate_date) AS end_rate
  FROM flags WHERE is_increase = 1
  GROUP BY as_of_date, currency_symbol, streak_group
),
metrics AS (
  SELECT as_of_date, currency_symbol, {days_mean} AS avg_cons_pos_days, {gain_mean} AS avg_cons_perc_change
  FROM streaks GROUP BY as_of_date, currency_symbol
),
ranked AS (
  SELECT as_of_date, currency_symbol, avg_cons_pos_days, avg_cons_perc_change,
         CAST(rank() OVER (PARTITION BY as_of_date ORDER BY avg_cons_pos_days DESC) AS BIGINT) AS avg_cons_pos_days_rank,
         CAST(rank() OVER (PARTITION BY as_of_date ORDER BY avg_cons_perc_change DESC) AS BIGINT) AS avg_cons_perc_change_rank
  FROM metrics
)"""


# DuckDB statements over the ``exchange_rates`` view, by brute force per day.
DAILY_METRICS_HISTORY_SQL = (
    "WITH "
    + _as_of_sql("SELECT DISTINCT rate_date AS as_of_date FROM series", "<=")
    + "\nSELECT * FROM ranked"
)

BACKFILL_DAILY_REPORTS_SQL = (
    "WITH "
    + _as_of_sql(
        "SELECT CAST(unnest(generate_series(min(rate_date) - 1, max(rate_date), INTERVAL 1 DAY)) AS DATE)"
        " AS as_of_date FROM series",
        "<=",
    )
    + """
, bounds AS (SELECT min(rate_date) AS lo FROM series)
SELECT t.as_of_date AS report_date, t.currency_symbol, t.avg_cons_perc_change, t.avg_cons_perc_change_rank,
       y.avg_cons_perc_change_rank AS yesterday_avg_cons_perc_change_rank
FROM ranked t
LEFT JOIN ranked y ON y.as_of_date = t.as_of_date - 1 AND y.currency_symbol = t.currency_symbol
WHERE t.avg_cons_perc_change_rank <= 10 AND t.as_of_date >= (SELECT lo FROM bounds)"""
)

REPORT_RANK_MOVES_SQL = (
    "WITH "
    + _as_of_sql(
        "SELECT CAST(unnest(generate_series(min(rate_date) - 1, max(rate_date), INTERVAL 1 DAY)) AS DATE)"
        " AS as_of_date FROM series",
        "<=",
    )
    + """
, bounds AS (SELECT min(rate_date) AS lo, max(rate_date) AS hi FROM series),
top AS (
  SELECT as_of_date AS report_date, currency_symbol, avg_cons_perc_change_rank AS r
  FROM ranked WHERE avg_cons_perc_change_rank <= 10 AND as_of_date >= (SELECT lo FROM bounds)
)
SELECT t.report_date, t.currency_symbol, 'entered' AS move, t.r AS rank
FROM top t
WHERE t.report_date > (SELECT lo FROM bounds)
  AND NOT EXISTS (SELECT 1 FROM top p WHERE p.report_date = t.report_date - 1 AND p.currency_symbol = t.currency_symbol)
UNION ALL
SELECT CAST(p.report_date + 1 AS DATE), p.currency_symbol, 'left', p.r
FROM top p
WHERE p.report_date < (SELECT hi FROM bounds)
  AND NOT EXISTS (SELECT 1 FROM top t WHERE t.report_date = p.report_date + 1 AND t.currency_symbol = p.currency_symbol)"""
)
