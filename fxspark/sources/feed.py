"""Readers for landed feed lines.

The landing log (``rate_feed``) holds one row per data line of every landed
CSV copy, all cells as text: ``source_file``, ``landed_at``, ``line_no`` and
the four CSV columns. ``read_csv_files`` turns raw CSV deliveries into the same
shape, binding columns by header name.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F

from fxspark.functions.cells import present
from fxspark.schemas import CSV_COLUMNS, FEED_SCHEMA

ID_COLUMNS = ("source_file", "landed_at", "line_no")
FEED_COLUMNS = tuple(f.name for f in FEED_SCHEMA.fields)


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read the landing log from Parquet, projecting the feed columns."""
    return spark.read.parquet(path).select(*FEED_COLUMNS)


def feed_cells(feed: DataFrame) -> DataFrame:
    """The feed as the loader sees it: null tokens in any cell become null.

    Nothing else changes: no trimming, no case change, no parsing; repeated
    lines stay separate rows.
    """
    return feed.select(
        *ID_COLUMNS,
        present("currency").alias("currency"),
        present("currency_name").alias("currency_name"),
        present("date").alias("date"),
        present("exchange_rate").alias("exchange_rate"),
    )


def _cells_of(reader: DataFrameReader, paths: str | list[str], multi_line: bool) -> DataFrame:
    """The records of CSV files with their place: the block of the file, and an ascending number within it."""
    return (
        reader.option("multiLine", multi_line)
        .option("escape", '"')
        .csv(paths)
        .select(
            F.array("*").alias("_cells"),
            F.col("_metadata.file_path").alias("_path"),
            F.col("_metadata.file_block_start").alias("_block"),
            # Spark gives names as in a URL, where a plus sign stands for itself.
            F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))).alias("source_file"),
            F.col("_metadata.file_modification_time").alias("landed_at"),
            F.monotonically_increasing_id().alias("_pos"),
        )
    )


def read_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """Read headed CSV deliveries under ``path`` into the landing-log shape.

    Each file's columns are found by the names in its own header, so files may
    order them differently; columns with other names are ignored and missing
    ones are null. Cells are text as delivered, line breaks and blanks
    included. ``source_file`` is the file name, ``landed_at`` the file's
    modification time and ``line_no`` the record's number after the header,
    from 1.

    Large files are split over tasks. Only a file in which a quoted cell runs
    over a line's end must be read by one; the names of such files go through
    the driver.
    """
    files = spark.read.option("recursiveFileLookup", True)
    file = F.col("_metadata.file_path")
    open_cell = F.regexp_count("value", F.lit('"')) % 2 == 1
    # A header has no more cells than its line has commas, plus one.
    commas, unsplit = files.text(path).agg(
        F.max(F.regexp_count("value", F.lit(","))), F.collect_set(F.when(open_cell, file))
    ).first()
    reader = files.schema(", ".join(f"c{i} string" for i in range((commas or 0) + 1)))
    records = _cells_of(reader, path, False)
    if unsplit:
        whole = _cells_of(reader, [unquote(name) for name in unsplit], True)
        records = records.where(~F.col("_path").isin(unsplit)).union(whole)

    in_file = Window.partitionBy("_path").orderBy("_block")
    blocks = records.groupBy("_path", "_block").agg(
        F.count("*").alias("_size"), F.min("_pos").alias("_first"), F.min_by("_cells", "_pos").alias("_top")
    )
    before = F.sum("_size").over(in_file.rowsBetween(Window.unboundedPreceding, -1))
    blocks = blocks.select(
        "_path", "_block", (F.coalesce(before, F.lit(0)) - F.col("_first")).alias("_shift"), F.first("_top").over(in_file).alias("_names")
    )
    lines = records.join(blocks, ["_path", "_block"]).withColumn("line_no", F.col("_pos") + F.col("_shift"))
    cells = [F.get("_cells", F.array_position("_names", name).cast("int") - 1).alias(name) for name in CSV_COLUMNS]
    return lines.where(F.col("line_no") > 0).select("source_file", "landed_at", "line_no", *cells).select(*FEED_COLUMNS)
