"""Feed lines on their way into the stored tables.

Delivery order is (``landed_at``, ``source_file``, ``line_no``): runs go in
landing order and lines in file order. "First wins" rules pick the minimum of
a struct in that order, which Spark aggregates partially inside each task
before shuffling, so a key repeated across many files costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxspark.functions import sql_fragments as q
from fxspark.functions.cells import is_decimal_text, parse_feed_date, parse_feed_rate
from fxspark.operators.keys import first_by, unseen_rows
from fxspark.schemas import NAME_MAX_CHARS, SYMBOL_MAX_CHARS
from fxspark.sources.feed import ID_COLUMNS, feed_cells

SYMBOL = "currency_symbol"
DATE = "rate_date"
RATE = "exchange_rate"

# Names of the column rules a feed line can break.
RULE_SYMBOL_LENGTH = "symbol_length"
RULE_NAME_LENGTH = "name_length"
RULE_DATE = "date"
RULE_RATE = "rate"
RULE_RATE_RANGE = "rate_range"


# Lines are delivered in landing order, then by file name, then by line.
DELIVERY_ORDER = ("landed_at", "source_file", "line_no")


def delivery_order(*value: Column | str) -> Column:
    """A struct that orders lines by delivery, carrying ``value`` along."""
    return F.struct(*[F.col(c) for c in DELIVERY_ORDER], *value)


def currency_pairs(feed: DataFrame) -> DataFrame:
    """Distinct (symbol, name) pairs offered to the currency dimension.

    Rows without a symbol are dropped; a missing name is one null value.
    Text compares exactly. No length checks here.
    """
    cells = feed_cells(feed)
    return (
        cells.where(F.col("currency").isNotNull())
        .select(F.col("currency").alias(SYMBOL), "currency_name")
        .distinct()
    )


def clean_rates(feed: DataFrame) -> DataFrame:
    """Type the lines that carry both a symbol and a rate.

    ``rate_date`` and ``exchange_rate`` are null when invalid; nothing is
    de-duplicated.
    """
    cells = feed_cells(feed)
    return cells.where(F.col("currency").isNotNull() & F.col("exchange_rate").isNotNull()).select(
        *ID_COLUMNS,
        F.col("currency").alias(SYMBOL),
        parse_feed_date("date").alias(DATE),
        parse_feed_rate("exchange_rate").alias(RATE),
    )


def line_rules(cells: DataFrame) -> DataFrame:
    """Add the per-line rule flags used by the rule check and the run loads."""
    has_symbol = F.col("currency").isNotNull()
    has_rate = has_symbol & F.col("exchange_rate").isNotNull()
    decimal_text = is_decimal_text("exchange_rate")
    return cells.select(
        "*",
        (has_symbol & (F.length("currency") > SYMBOL_MAX_CHARS)).alias("_bad_symbol"),
        (has_symbol & F.coalesce(F.length("currency_name") > NAME_MAX_CHARS, F.lit(False))).alias("_bad_name"),
        (has_rate & parse_feed_date("date").isNull()).alias("_bad_date"),
        (has_rate & ~decimal_text).alias("_bad_rate"),
        (has_rate & decimal_text & parse_feed_rate("exchange_rate").isNull()).alias("_bad_range"),
    )


def constraint_violations(feed: DataFrame) -> DataFrame:
    """One row per (line, broken rule) that would abort a load run.

    Rules: ``symbol_length`` (symbol over 3 characters), ``name_length`` (a
    present name over 255), and for lines that also carry a rate: ``date``
    (missing or invalid), ``rate`` (not decimal text) and ``rate_range``
    (rounded rate of 10^12 or more). Lengths count Unicode code points.
    """
    flagged = line_rules(feed_cells(feed))
    rules = F.array(
        F.when(F.col("_bad_symbol"), F.lit(RULE_SYMBOL_LENGTH)),
        F.when(F.col("_bad_name"), F.lit(RULE_NAME_LENGTH)),
        F.when(F.col("_bad_date"), F.lit(RULE_DATE)),
        F.when(F.col("_bad_rate"), F.lit(RULE_RATE)),
        F.when(F.col("_bad_range"), F.lit(RULE_RATE_RANGE)),
    )
    broken = F.col("_bad_symbol") | F.col("_bad_name") | F.col("_bad_date") | F.col("_bad_rate") | F.col("_bad_range")
    return (
        flagged.where(broken)
        .select(*ID_COLUMNS, F.explode(F.array_compact(rules)).alias("rule"))
        .distinct()
    )


def assert_no_violations(feed: DataFrame) -> None:
    """Fail the load when any feed line breaks a column rule."""
    bad = constraint_violations(feed).limit(1).collect()
    if bad:
        row = bad[0]
        raise ValueError(
            f"feed line {row['source_file']}:{row['line_no']} breaks rule {row['rule']}; load aborted"
        )


def currency_name_changes(feed: DataFrame, currency: DataFrame) -> DataFrame:
    """Feed spellings of stored currencies that differ from the stored name.

    Loading keeps the first name a symbol was stored with, so a provider's
    renaming never reaches the dimension; this lists every other spelling the
    feed delivers for a stored symbol (a missing name counts as one
    spelling), with its first and last delivery and its number of lines.
    Aggregated per (symbol, spelling) inside each task before the shuffle.
    """
    cells = feed_cells(feed).where(F.col("currency").isNotNull())
    spellings = cells.groupBy(F.col("currency").alias(SYMBOL), F.col("currency_name").alias("feed_name")).agg(
        F.min(delivery_order()).alias("_first"),
        F.max(delivery_order()).alias("_last"),
        F.count(F.lit(1)).alias("line_count"),
    )
    stored = currency.where(F.col(SYMBOL).isNotNull()).groupBy(SYMBOL).agg(
        F.min("currency_name").alias("stored_name")
    )
    return (
        spellings.join(stored, [SYMBOL], "inner")
        .where(~F.col("feed_name").eqNullSafe(F.col("stored_name")))
        .select(
            SYMBOL,
            "stored_name",
            "feed_name",
            F.col("_first.source_file").alias("first_source_file"),
            F.col("_first.landed_at").alias("first_landed_at"),
            F.col("_last.source_file").alias("last_source_file"),
            F.col("_last.landed_at").alias("last_landed_at"),
            F.col("line_count").cast("long").alias("line_count"),
        )
    )


def rate_candidates(feed: DataFrame) -> DataFrame:
    """Lines with a present symbol and rate and a valid date and rate."""
    return clean_rates(feed).where(F.col(DATE).isNotNull() & F.col(RATE).isNotNull())


def keep_first(feed: DataFrame) -> DataFrame:
    """One rate per (symbol, date): the first valid line in delivery order wins.

    Intraday lines of one date compete as one key; later lines are ignored
    even if their rate differs.
    """
    first = first_by(rate_candidates(feed), [SYMBOL, DATE], list(DELIVERY_ORDER))
    return first.select(SYMBOL, DATE, RATE, *ID_COLUMNS)


def new_rows(feed: DataFrame, stored_rates: DataFrame) -> DataFrame:
    """First-wins feed rates whose (symbol, date) is not stored yet.

    An anti join, so loading never overwrites history; the result never
    shares a key with the stored table.
    """
    return unseen_rows(keep_first(feed), stored_rates, [SYMBOL, DATE]).select(SYMBOL, DATE, RATE)


def orphan_rates(feed: DataFrame, currency: DataFrame) -> DataFrame:
    """First-wins feed rates whose symbol is missing from the currency table."""
    return unseen_rows(keep_first(feed), currency, [SYMBOL]).select(SYMBOL, DATE, RATE)


def ignored_corrections(feed: DataFrame, stored_rates: DataFrame) -> DataFrame:
    """Candidate lines whose stored key holds a different rate (stored rows win)."""
    stored = (
        stored_rates.where(F.col(SYMBOL).isNotNull() & F.col(DATE).isNotNull() & F.col(RATE).isNotNull())
        .groupBy(SYMBOL, DATE)
        .agg(F.min(RATE).alias("stored_rate"))
    )
    return (
        rate_candidates(feed)
        .join(stored, [SYMBOL, DATE], "inner")
        .where(F.col(RATE) != F.col("stored_rate"))
        .select(*ID_COLUMNS, SYMBOL, DATE, "stored_rate", F.col(RATE).alias("feed_rate"))
    )


# DuckDB statements that state the results of the feed operators over the
# tables registered as views (``rate_feed``, ``exchange_rates``, ``currency``).
READ_RATES_CSV_SQL = q.with_ctes(q.FEED_CELLS) + """
SELECT source_file, landed_at, line_no, currency, currency_name, date, exchange_rate FROM feed_cells"""

CURRENCY_PAIRS_SQL = q.with_ctes(q.FEED_CELLS) + """
SELECT DISTINCT currency AS currency_symbol, currency_name FROM feed_cells WHERE currency IS NOT NULL"""

CLEAN_RATES_SQL = q.with_ctes(q.FEED_CELLS, q.CANDIDATES) + """
SELECT source_file, landed_at, line_no, currency_symbol, rate_date, exchange_rate FROM candidates"""

CONSTRAINT_VIOLATIONS_SQL = q.with_ctes(q.FEED_CELLS) + f"""
, rules AS (
  SELECT source_file, landed_at, line_no, 'symbol_length' AS rule FROM feed_cells
   WHERE currency IS NOT NULL AND length(currency) > 3
  UNION
  SELECT source_file, landed_at, line_no, 'name_length' FROM feed_cells
   WHERE currency IS NOT NULL AND length(currency_name) > 255
  UNION
  SELECT source_file, landed_at, line_no, 'date' FROM feed_cells
   WHERE currency IS NOT NULL AND exchange_rate IS NOT NULL AND {q.feed_date('date')} IS NULL
  UNION
  SELECT source_file, landed_at, line_no, 'rate' FROM feed_cells
   WHERE currency IS NOT NULL AND exchange_rate IS NOT NULL AND NOT {q.is_decimal_text('exchange_rate')}
  UNION
  SELECT source_file, landed_at, line_no, 'rate_range' FROM feed_cells
   WHERE currency IS NOT NULL AND exchange_rate IS NOT NULL AND {q.is_decimal_text('exchange_rate')}
     AND {q.feed_rate('exchange_rate')} IS NULL
)
SELECT * FROM rules"""

KEEP_FIRST_SQL = q.with_ctes(q.FEED_CELLS, q.CANDIDATES, q.FIRST_RATES) + """
SELECT currency_symbol, rate_date, exchange_rate, source_file, landed_at, line_no FROM first_rates"""

NEW_ROWS_SQL = q.with_ctes(q.FEED_CELLS, q.CANDIDATES, q.FIRST_RATES) + """
SELECT f.currency_symbol, f.rate_date, f.exchange_rate FROM first_rates f
WHERE NOT EXISTS (SELECT 1 FROM exchange_rates s
                  WHERE s.currency_symbol = f.currency_symbol AND s.rate_date = f.rate_date)"""

ORPHAN_RATES_SQL = q.with_ctes(q.FEED_CELLS, q.CANDIDATES, q.FIRST_RATES) + """
SELECT f.currency_symbol, f.rate_date, f.exchange_rate FROM first_rates f
WHERE NOT EXISTS (SELECT 1 FROM currency c WHERE c.currency_symbol = f.currency_symbol)"""

IGNORED_CORRECTIONS_SQL = q.with_ctes(q.FEED_CELLS, q.CANDIDATES) + """
, stored AS (
  SELECT currency_symbol, rate_date, min(exchange_rate) AS stored_rate FROM exchange_rates
  WHERE currency_symbol IS NOT NULL AND rate_date IS NOT NULL AND exchange_rate IS NOT NULL
  GROUP BY currency_symbol, rate_date
)
SELECT c.source_file, c.landed_at, c.line_no, c.currency_symbol, c.rate_date,
       s.stored_rate, c.exchange_rate AS feed_rate
FROM candidates c JOIN stored s USING (currency_symbol, rate_date)
WHERE c.rate_date IS NOT NULL AND c.exchange_rate IS NOT NULL AND c.exchange_rate <> s.stored_rate"""

CURRENCY_NAME_CHANGES_SQL = q.with_ctes(q.FEED_CELLS) + """
, spellings AS (
  SELECT currency AS currency_symbol, currency_name AS feed_name,
         arg_min(source_file, (landed_at, source_file, line_no)) AS first_source_file,
         min(landed_at) AS first_landed_at,
         arg_max(source_file, (landed_at, source_file, line_no)) AS last_source_file,
         max(landed_at) AS last_landed_at,
         count(*) AS line_count
  FROM feed_cells WHERE currency IS NOT NULL
  GROUP BY currency, currency_name
),
stored AS (
  SELECT currency_symbol, min(currency_name) AS stored_name FROM currency
  WHERE currency_symbol IS NOT NULL GROUP BY currency_symbol
)
SELECT s.currency_symbol, t.stored_name, s.feed_name, s.first_source_file, s.first_landed_at,
       s.last_source_file, s.last_landed_at, s.line_count
FROM spellings s JOIN stored t USING (currency_symbol)
WHERE s.feed_name IS DISTINCT FROM t.stored_name"""
