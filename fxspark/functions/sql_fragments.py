"""DuckDB SQL fragments used to state query results independently of Spark.

The tests run these statements in DuckDB over the same tables and compare
them with the Spark jobs. DuckDB divides decimals as binary floats, so
percent changes and means are computed here on exact scaled integers
(HUGEINT) and rounded half away from zero by integer arithmetic.
"""

from __future__ import annotations

from fxspark.functions.cells import DATE_TEXT, DECIMAL_TEXT, NULL_TOKENS


def _quote(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


NULL_TOKEN_LIST = ", ".join(_quote(t) for t in NULL_TOKENS)


def present(col: str) -> str:
    """The cell, or NULL when it is a null token."""
    return f"(CASE WHEN {col} IN ({NULL_TOKEN_LIST}) THEN NULL ELSE {col} END)"


def feed_date(col: str) -> str:
    """Valid ``YYYY-MM-DD[ HH:MM:SS]`` text as a date, else NULL."""
    parsed = f"CAST(try_strptime(substr({col}, 1, 10), '%Y-%m-%d') AS DATE)"
    return f"(CASE WHEN regexp_matches({col}, {_quote(DATE_TEXT)}) AND year({parsed}) >= 1 THEN {parsed} END)"


def feed_rate(col: str) -> str:
    """Decimal text rounded half away from zero to 6 places, else NULL."""
    return f"(CASE WHEN regexp_matches({col}, {_quote(DECIMAL_TEXT)}) THEN TRY_CAST({col} AS DECIMAL(18,6)) END)"


def is_decimal_text(col: str) -> str:
    return f"regexp_matches({col}, {_quote(DECIMAL_TEXT)})"


# The feed with null tokens turned into NULL.
FEED_CELLS = f"""
feed_cells AS (
  SELECT source_file, landed_at, line_no,
         {present('currency')} AS currency,
         {present('currency_name')} AS currency_name,
         {present('date')} AS date,
         {present('exchange_rate')} AS exchange_rate
  FROM rate_feed
)"""

# Candidate lines: present symbol and rate, valid date and rate.
CANDIDATES = f"""
candidates AS (
  SELECT source_file, landed_at, line_no, currency AS currency_symbol,
         {feed_date('date')} AS rate_date, {feed_rate('exchange_rate')} AS exchange_rate
  FROM feed_cells
  WHERE currency IS NOT NULL AND exchange_rate IS NOT NULL
)"""

# First candidate per (symbol, date) in delivery order.
FIRST_RATES = """
first_rates AS (
  SELECT currency_symbol, rate_date, exchange_rate, source_file, landed_at, line_no
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY currency_symbol, rate_date ORDER BY landed_at, source_file, line_no) AS rn
    FROM candidates
    WHERE rate_date IS NOT NULL AND exchange_rate IS NOT NULL
  ) WHERE rn = 1
)"""


def scaled(col: str) -> str:
    """A decimal(18,6) rate as an exact integer count of millionths."""
    return f"CAST({col} * 1000000 AS HUGEINT)"


def div_half_away(num: str, den: str) -> str:
    """Integer num / den rounded half away from zero (den may be negative)."""
    return (
        f"(sign(({num}) * sign({den})) * ((abs({num}) * 2 + abs({den})) // (2 * abs({den}))))"
    )


def pct_scaled(new: str, base: str) -> str:
    """(new - base) / base * 100 in units of 1e-15, exact, rounded half away."""
    return div_half_away(f"({scaled(new)} - {scaled(base)}) * CAST(100000000000000000 AS HUGEINT)", scaled(base))


def to_decimal(value: str, scale: int) -> str:
    """An integer count of 10^-scale units as DECIMAL(38, scale), exactly."""
    return f"CAST(CAST({value} AS VARCHAR) || 'e-{scale}' AS DECIMAL(38,{scale}))"


# Stored series, one row per key, with previous rate, rise flag and streak id.
FLAGS = """
series AS (
  SELECT currency_symbol, rate_date, min(exchange_rate) AS exchange_rate
  FROM exchange_rates
  WHERE currency_symbol IS NOT NULL AND rate_date IS NOT NULL AND exchange_rate IS NOT NULL
  GROUP BY currency_symbol, rate_date
),
lagged AS (
  SELECT *, lag(exchange_rate) OVER (PARTITION BY currency_symbol ORDER BY rate_date) AS prev_rate
  FROM series
),
flagged AS (
  SELECT *, CASE WHEN exchange_rate > prev_rate THEN 1 ELSE 0 END AS is_increase
  FROM lagged
),
flags AS (
  SELECT currency_symbol, rate_date, exchange_rate, prev_rate, CAST(is_increase AS INTEGER) AS is_increase,
         CAST(sum(1 - is_increase) OVER (PARTITION BY currency_symbol ORDER BY rate_date
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS streak_group
  FROM flagged
)"""

STREAKS = """
streaks AS (
  SELECT currency_symbol, streak_group, CAST(count(*) + 1 AS BIGINT) AS streak_length,
         min(rate_date) AS start_date, max(rate_date) AS end_date,
         arg_min(exchange_rate, rate_date) AS start_rate, arg_max(exchange_rate, rate_date) AS end_rate,
         arg_min(prev_rate, rate_date) AS base_rate
  FROM flags WHERE is_increase = 1
  GROUP BY currency_symbol, streak_group
)"""


def metrics(start_col: str = "start_rate", name: str = "metrics") -> str:
    """Mean streak length and gain per currency, exact, 4 places."""
    gain = pct_scaled("end_rate", start_col)
    return f"""
{name} AS (
  SELECT currency_symbol,
         {to_decimal(div_half_away('sum(streak_length) * 10000', 'count(*)'), 4)} AS avg_cons_pos_days,
         {to_decimal(div_half_away(f'sum({gain})', 'count(*) * CAST(100000000000 AS HUGEINT)'), 4)} AS avg_cons_perc_change
  FROM streaks
  GROUP BY currency_symbol
)"""


RANKING = """
ranking AS (
  SELECT currency_symbol, avg_cons_pos_days, avg_cons_perc_change,
         CAST(rank() OVER (ORDER BY avg_cons_pos_days DESC) AS BIGINT) AS avg_cons_pos_days_rank,
         CAST(rank() OVER (ORDER BY avg_cons_perc_change DESC) AS BIGINT) AS avg_cons_perc_change_rank
  FROM metrics
)"""


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)
