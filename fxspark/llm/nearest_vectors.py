"""Exact search for the vectors with the highest inner products, in three phases.

A vector's components fall into ``SLICES`` slices, and its score is the sum of
its slices' scores. For a block of queries that every task receives:

1. each task lists the best vectors of every slice; the k-th best full score
   among all of them is a safe cutoff;
2. no vector reaches the cutoff unless one of its slices reaches an equal share
   of it, so the tasks, now told the cutoff, collect only such vectors;
3. their full scores decide.

Components are whole numbers, so scores are exact and equal on every machine.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxspark.llm.tables import keep, number_rows, read_table

NEAREST, STEPS, QUERY_EVERY = 5, 256, 50
SLICES = 4
QUERIES_AT_ONCE = 8192
SCORES_AT_ONCE = 1 << 20
EXACT = 2.0**53

FOUND = "query_no long, vec_id long, score long"


def whole_components(vectors: pa.Array, width: int, steps: int) -> np.ndarray:
    """One row for each vector: its components in ``steps`` of one, rounded down.

    Vectors shorter than ``width`` count as having zeros at their end.
    """
    size = vectors.value_lengths().to_numpy()
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < size[:, None]] = np.floor(vectors.flatten().to_numpy(zero_copy_only=False) * float(steps))
    return out


def best(query_no: np.ndarray, vec_id: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` highest scores of every query, ties to the smaller vec_id."""
    order = np.lexsort((vec_id, -score, query_no))
    query_no = query_no[order]
    rank = np.arange(len(order)) - np.searchsorted(query_no, query_no)
    order = order[rank < k]
    return query_no[rank < k], vec_id[order], score[order]


def _search(
    vectors: DataFrame, ids: np.ndarray, queries: np.ndarray, k: int, steps: int, choose: Callable[[list[np.ndarray]], np.ndarray]
) -> DataFrame:
    """Each task's best vectors for every query among those that ``choose`` takes by their slices' scores."""
    sent = vectors.sparkSession.sparkContext.broadcast((ids, queries))
    width = queries.shape[1]
    cuts = np.linspace(0, width, SLICES + 1).astype(int)

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, wanted = sent.value
        found = tuple(np.zeros(0, np.int64) for _ in range(3))
        rows = max(1, SCORES_AT_ONCE // len(query_ids))
        for batch in batches:
            every = whole_components(batch.column("embedding"), width, steps)
            if len(every) and np.abs(every).max() * np.abs(wanted).max() * width >= EXACT:
                raise ValueError("components are too large for exact scores")
            own = batch.column("vec_id").to_numpy()
            for at in range(0, len(every), rows):
                some, some_ids = every[at : at + rows], own[at : at + rows]
                parts = [wanted[:, a:b] @ some[:, a:b].T for a, b in zip(cuts, cuts[1:], strict=False)]
                query_no, row = np.nonzero(choose(parts) & (query_ids[:, None] != some_ids))
                score = sum(part[query_no, row] for part in parts).astype(np.int64)
                new = query_no, some_ids[row], score
                found = best(*(np.concatenate(both) for both in zip(found, new, strict=True)), k)
        yield pa.record_batch([pa.array(column) for column in found], names=["query_no", "vec_id", "score"])

    return vectors.mapInArrow(search, FOUND)


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_no").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _listed(k: int) -> Callable[[list[np.ndarray]], np.ndarray]:
    """The ``k`` best of each slice."""

    def choose(parts: list[np.ndarray]) -> np.ndarray:
        chosen = np.zeros(parts[0].shape, bool)
        for part in parts:
            if part.shape[1] <= k + 1:
                return ~chosen
            # One more than k, as the query itself may be among them.
            top = np.argpartition(part, part.shape[1] - k - 1, axis=1)[:, -k - 1 :]
            np.put_along_axis(chosen, top, True, axis=1)
        return chosen

    return choose


def _sufficient(cutoff: np.ndarray) -> Callable[[list[np.ndarray]], np.ndarray]:
    """Those with a slice that reaches its share of the query's cutoff."""

    def choose(parts: list[np.ndarray]) -> np.ndarray:
        share = cutoff[:, None] / SLICES
        return reduce(np.logical_or, (part >= share for part in parts))

    return choose


def nearest(vectors: DataFrame, is_query: Column, k: int = NEAREST, steps: int = STEPS) -> DataFrame:
    """The ``k`` other vectors with the highest inner product for every query.

    ``vectors`` has vec_id and embedding; other columns are not read. Components
    count in ``steps`` of one, rounded down. Vectors that are null or hold a null
    or non-finite component take no part, nor do rows without a vec_id. A row
    never matches its own vec_id; repeated vec_ids otherwise count as rows of
    their own. Returns query_id, rank from 1, vec_id and score; ties go to the
    smaller vec_id, and a query has fewer rows if there are fewer vectors.

    Queries are taken in blocks of ``QUERIES_AT_ONCE``, which is all that is ever
    sent to the driver or to every task.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    usable = vectors.select("vec_id", "embedding").where(F.col("vec_id").isNotNull() & finite)
    width = max(1, usable.agg(F.max(F.size("embedding"))).first()[0] or 1)
    queries = keep(number_rows(usable.where(is_query), ["vec_id", "embedding"], name="query_no"), "queries")
    results = []
    for start in range(0, queries.count(), QUERIES_AT_ONCE):
        own = F.col("query_no").between(start, start + QUERIES_AT_ONCE - 1)
        block = queries.where(own).toArrow().sort_by("query_no").combine_chunks()
        ids = block["vec_id"].to_numpy()
        components = whole_components(block["embedding"].combine_chunks(), width, steps)
        lists = _ranked(_search(usable, ids, components, k, steps, _listed(k)), k)
        cutoff = np.full(len(ids), -np.inf)
        for query_no, score in lists.where(F.col("rank") == k).select("query_no", "score").toLocalIterator():
            cutoff[query_no] = score
        found = _ranked(_search(usable, ids, components, k, steps, _sufficient(cutoff)), k)
        results.append(keep(found.withColumn("query_no", F.col("query_no") + start), "nearest"))
    if not results:
        return queries.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0).cast("long").alias("score"))
    return (
        reduce(DataFrame.union, results)
        .join(queries.select("query_no", F.col("vec_id").alias("query_id")), "query_no")
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest other embeddings of every one whose id is divisible by ``QUERY_EVERY``."""
    return nearest(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % QUERY_EVERY == 0)
