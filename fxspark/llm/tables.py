"""Reading the corpus tables, keeping intermediate ones, numbering rows."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxspark.session import fresh_folder


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a tables folder."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def keep(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared work folder and return the written table.

    This cuts the lineage, survives lost executors, and tells Spark the true
    size of the table, so that joins broadcast it only where it is small.
    """
    folder = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def probably_among(df: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """The rows of ``df`` whose ``key``, a 64-bit hash, is in ``wanted``, and about a sixteenth of the others.

    The wanted keys become a bitmap of 16 bits a key. It is broadcast, so ``df``
    stays where it is, and a join that follows has little left to shuffle.
    """
    keys = keep(wanted.select(key), "wanted")
    slot = F.pmod(F.col(key), F.lit(16 * keys.count() + 1)) + 1
    part, bit = F.bitmap_bucket_number(slot).alias("_part"), F.bitmap_bit_position(slot)
    bitmap = keys.groupBy(part).agg(F.bitmap_construct_agg(bit).alias("_bits"))
    held = F.expr("getbit(cast(conv(hex(substring(_bits, cast(_bit div 8 as int) + 1, 1)), 16, 10) as int), cast(_bit % 8 as int))")
    return df.select("*", part, bit.alias("_bit")).join(F.broadcast(bitmap), "_part").where(held == 1).select(df.columns)


def number_rows(
    df: DataFrame,
    order: Sequence[str],
    within: Sequence[str] = (),
    name: str = "row_no",
    rows_per_group: int = 50_000,
) -> DataFrame:
    """Add gapless numbers from 0, counted anew for each value of ``within``.

    Rows are dealt into hashed groups of about ``rows_per_group`` rows, sorted
    by ``order`` inside each, and shifted by the sizes of the groups before.
    No task sees more than a group, and equal tables get equal numbers as long
    as ``order`` tells their rows apart.
    """
    groups = max(1, math.ceil(df.count() / rows_per_group))
    dealt = df.withColumn("_group", F.pmod(F.xxhash64(*order), F.lit(groups)))
    keys = [*within, "_group"]
    before = Window.partitionBy(*within).orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (
        dealt.groupBy(*keys)
        .agg(F.count("*").alias("_size"))
        .withColumn("_shift", F.coalesce(F.sum("_size").over(before), F.lit(0)))
        .drop("_size")
    )
    ranked = dealt.withColumn("_rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
    return (
        ranked.join(shifts, keys)
        .withColumn(name, F.col("_shift") + F.col("_rank") - 1)
        .drop("_group", "_shift", "_rank")
    )
