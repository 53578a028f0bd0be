"""A reproducible shuffle of a corpus into shards of equal row counts.

Every row has a global number r. A Feistel network permutes the numbers below
the next power of four, and walking along its cycle until the result is below
the row count makes it a permutation of exactly the table's rows. The shuffled
place p of a row gives its shard, p mod shards, and its slot, p div shards, so
both can be computed from r alone and ``feistel_inverse`` finds the row of any
shard and slot again.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxspark.llm.hashing import mix
from fxspark.llm.tables import number_rows, read_table

ROUNDS = 6


def _network(x: np.ndarray, half: int, seed: int, rounds: Sequence[int], back: bool) -> np.ndarray:
    bits, mask = np.uint64(half), np.uint64((1 << half) - 1)
    left, right = x >> bits, x & mask
    for i in rounds:
        key = np.uint64((seed * 1_000_003 + i * 0x9E3779B97F4A7C15) % (1 << 64))
        if back:
            left, right = right ^ (mix(left + key) & mask), left
        else:
            left, right = right, left ^ (mix(right + key) & mask)
    return (left << bits) | right


def _walk(numbers: np.ndarray, size: int, seed: int, rounds: Sequence[int], back: bool) -> np.ndarray:
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    out = _network(numbers.astype(np.uint64), half, seed, rounds, back)
    while (beyond := out >= size).any():
        out[beyond] = _network(out[beyond], half, seed, rounds, back)
    return out.astype(np.int64)


def feistel(numbers: np.ndarray, size: int, seed: int = 0) -> np.ndarray:
    """The shuffled places of row numbers 0 to ``size`` - 1."""
    return _walk(numbers, size, seed, range(ROUNDS), back=False)


def feistel_inverse(places: np.ndarray, size: int, seed: int = 0) -> np.ndarray:
    """The row numbers at shuffled places."""
    return _walk(places, size, seed, range(ROUNDS - 1, -1, -1), back=True)


def shuffle_into_shards(df: DataFrame, order: Sequence[str], shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` and ``slot`` to every row.

    ``order`` names columns that tell rows apart; nulls and repeated rows are
    allowed, and repeated rows get places of their own. Shard sizes differ by
    at most one row, and slots count from 0 without gaps. An empty table gives
    an empty result. Columns of ``df`` named shard, slot or row_no are replaced.
    """
    df = df.drop("shard", "slot", "row_no")
    size = df.count()

    @F.pandas_udf("long")
    def place(row_no: pd.Series) -> pd.Series:
        return pd.Series(feistel(row_no.to_numpy(), size, seed))

    placed = number_rows(df, order).withColumn("_place", place("row_no"))
    return placed.withColumns(
        {"shard": (F.col("_place") % shards).cast("int"), "slot": F.floor(F.col("_place") / shards)}
    ).drop("_place", "row_no")


def shard_documents(spark: SparkSession, tables_dir: str, shards: int = 24) -> DataFrame:
    """Shard and slot of every document, with its size and checksum.

    The size is the text's UTF-8 bytes plus 8 for the length field that stands
    before each record; a null text has no bytes and the checksum of none.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
    )
    return shuffle_into_shards(docs, ["doc_id", "text_crc32", "size"], shards).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
