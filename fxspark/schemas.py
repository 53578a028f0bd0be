"""Fixed schemas of the feed, the stored tables and the published results."""

from pyspark.sql import types as T

RATE_TYPE = T.DecimalType(18, 6)
METRIC4_TYPE = T.DecimalType(38, 4)
METRIC5_TYPE = T.DecimalType(38, 5)
RETURN_TYPE = T.DecimalType(38, 15)

# Longest symbol and name the stored currency table accepts.
SYMBOL_MAX_CHARS = 3
NAME_MAX_CHARS = 255

FEED_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType(), False),
        T.StructField("landed_at", T.TimestampType(), False),
        T.StructField("line_no", T.LongType(), False),
        T.StructField("date", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("currency_name", T.StringType()),
        T.StructField("exchange_rate", T.StringType()),
    ]
)

# The four CSV columns the loader reads by name; any others are ignored.
CSV_COLUMNS = ("date", "currency", "currency_name", "exchange_rate")

CURRENCY_SCHEMA = T.StructType(
    [
        T.StructField("currency_symbol", T.StringType(), False),
        T.StructField("currency_name", T.StringType()),
    ]
)

RATES_SCHEMA = T.StructType(
    [
        T.StructField("currency_symbol", T.StringType(), False),
        T.StructField("rate_date", T.DateType(), False),
        T.StructField("exchange_rate", RATE_TYPE, False),
    ]
)

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("report_date", T.DateType()),
        T.StructField("currency_symbol", T.StringType()),
        T.StructField("avg_cons_perc_change", METRIC4_TYPE),
        T.StructField("avg_cons_perc_change_rank", T.LongType()),
        T.StructField("yesterday_avg_cons_perc_change_rank", T.LongType()),
    ]
)

REPORT_COLUMNS = tuple(f.name for f in REPORT_SCHEMA.fields)
