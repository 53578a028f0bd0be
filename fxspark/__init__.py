"""fxspark: daily foreign-exchange analytics on Apache Spark.

The library loads landed CSV feed lines into two typed tables (a currency
dimension and a daily rate series), finds each currency's rising streaks,
ranks currencies by momentum, buckets them by volatility and trend, and
publishes a daily top-10 report beside the previous day's ranks.

Every operator is a function from DataFrames to a DataFrame built from
built-in Spark SQL expressions, so Catalyst plans it and whole-stage codegen
runs it. Modules:

- ``fxspark.functions``: column expressions (null tokens, date and rate parsing).
- ``fxspark.sources``: feed readers, the raw zone, the stored tables.
- ``fxspark.operators``: keyed de-duplication, rule checks, the series kernel,
  streaks, ranking and behaviour metrics.
- ``fxspark.plans``: end-to-end jobs (report, loads, replay, history, export).
- ``fxspark.streaming``: continuous feed loading and incremental metrics.
"""

__version__ = "0.1.0"
