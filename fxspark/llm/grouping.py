"""Whole groups out of a sorted stream of Arrow batches, and components."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxspark.llm.tables import keep


def runs(batches: Iterable[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """Groups of neighbouring rows with equal ``key``, whole across batches."""
    open_parts: list[pd.DataFrame] = []
    for batch in batches:
        if batch.empty:
            continue
        values = batch[key].to_numpy()
        starts = [0, *((values[1:] != values[:-1]).nonzero()[0] + 1), len(batch)]
        for lo, hi in zip(starts, starts[1:], strict=False):
            part = batch.iloc[lo:hi]
            if open_parts and open_parts[-1][key].iloc[-1] != values[lo]:
                yield pd.concat(open_parts) if len(open_parts) > 1 else open_parts[0]
                open_parts = []
            open_parts.append(part)
    if open_parts:
        yield pd.concat(open_parts) if len(open_parts) > 1 else open_parts[0]


def components(edges: DataFrame) -> DataFrame:
    """The least node reachable from each node of ``edges`` (a, b).

    Every round links all neighbours of a node to the least of them: first the
    larger ones, then the smaller ones. Nodes end up linked straight to their
    component's least node after a number of rounds that grows with the
    logarithm of the component, and no node's neighbours are ever gathered.
    Returns ``node`` and ``component`` for all nodes but the least ones.
    """

    def star(pairs: DataFrame, larger: bool) -> DataFrame:
        both = pairs.union(pairs.select("b", "a")) if larger else pairs
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
        links = both.join(least, "a")
        if larger:
            return links.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        return links.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least).where("a > b").distinct()

    size = F.struct(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    pairs = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    pairs = keep(pairs, "links")
    before, now = None, pairs.agg(size).first()
    while before != now:
        pairs = keep(star(star(pairs, larger=True), larger=False), "links")
        before, now = now, pairs.agg(size).first()
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component"))
