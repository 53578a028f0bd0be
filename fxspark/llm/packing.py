"""Length-bucketed batches with the least padding.

The histogram of sequence lengths over the whole corpus feeds a dynamic
program that chooses the bucket boundaries with the fewest padded tokens.
Sequences of a bucket are padded to its boundary and form batches that stay
within a token budget.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxspark.llm.tables import keep, number_rows, read_table

PIECES = r"[\p{L}\p{M}]+|\p{N}|[^\s\p{L}\p{M}\p{N}]"


def piece_count(text: Column) -> Column:
    """Number of letter runs, digits and symbols; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(PIECES)), F.lit(0))


def bucket_boundaries(lengths: Sequence[int], counts: Sequence[int], buckets: int) -> list[int]:
    """The at most ``buckets`` boundaries that minimise padded tokens.

    ``lengths`` ascend. best[j] is the least number of padded tokens for all
    sequences up to lengths[j - 1]; each step allows one more bucket.
    """
    if not len(lengths):
        return []
    length = np.asarray(lengths, np.float64)
    rows = np.concatenate([[0.0], np.cumsum(np.asarray(counts, np.float64))])
    best = np.concatenate([[0.0], length * rows[1:]])
    cuts: list[np.ndarray] = []
    for _ in range(min(buckets, len(length)) - 1):
        ends, came = best.copy(), np.zeros(len(best), np.int64)
        for j in range(1, len(best)):
            cost = best[:j] + length[j - 1] * (rows[j] - rows[:j])
            came[j] = cost.argmin()
            ends[j] = cost[came[j]]
        best = ends
        cuts.append(came)
    chosen, j = [], len(length)
    for came in reversed(cuts):
        chosen.append(int(lengths[j - 1]))
        j = int(came[j])
        if j == 0:
            break
    else:
        chosen.append(int(lengths[j - 1]))
    return sorted(chosen)


def pack(
    df: DataFrame,
    key: str,
    tokens: Column,
    context: int = 2048,
    budget: int = 65_536,
    buckets: int = 12,
) -> DataFrame:
    """Cut texts into sequences and deal these into batches.

    ``tokens`` is each text's token count; one end-of-text token is added, so
    empty and null texts are sequences of one token. Longer texts are cut every
    ``context`` tokens and nothing is dropped. Returns one row per sequence:
    the key, ``piece`` (from 0), ``start`` (its first token), ``n_tokens``,
    ``bucket`` (the length padded to), ``batch`` (from 0 in each bucket) and
    ``slot`` in the batch. Repeated keys stay separate sequences.
    """
    if budget < context:
        raise ValueError("the token budget must hold one sequence of full length")
    whole = df.select(F.col(key).alias("_key"), (tokens.cast("long") + 1).alias("_n"))
    last = F.floor((F.col("_n") - 1) / context)
    pieces = keep(
        whole.select("_key", "_n", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("piece")).select(
            "_key",
            "piece",
            (F.col("piece") * context).alias("start"),
            F.least(F.lit(context), F.col("_n") - F.col("piece") * context).cast("int").alias("n_tokens"),
        ),
        "sequences",
    )
    # One row for each length up to the context: bounded whatever the corpus.
    histogram = pieces.groupBy("n_tokens").agg(F.count("*").alias("n")).orderBy("n_tokens").collect()
    bounds = bucket_boundaries([r.n_tokens for r in histogram], [r.n for r in histogram], buckets)
    bucket = F.lit(bounds[-1] if bounds else context)
    for bound in reversed(bounds[:-1]):
        bucket = F.when(F.col("n_tokens") <= bound, F.lit(bound)).otherwise(bucket)
    numbered = number_rows(pieces.withColumn("bucket", bucket), ["_key", "piece", "n_tokens"], ["bucket"])
    rows = F.floor(F.lit(budget) / F.col("bucket"))
    return numbered.select(
        F.col("_key").alias(key),
        "piece",
        "start",
        "n_tokens",
        "bucket",
        F.floor(F.col("row_no") / rows).alias("batch"),
        (F.col("row_no") % rows).cast("int").alias("slot"),
    )


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batches over all documents, measured in letter runs, digits and symbols."""
    return pack(read_table(spark, tables_dir, "documents"), "doc_id", piece_count(F.col("text")))
