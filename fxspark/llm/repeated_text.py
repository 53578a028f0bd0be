"""Removal of passages that stand more than once in a corpus, exact to the byte.

A byte goes if it lies in any string of ``length`` bytes that also starts
somewhere else. To find these strings without comparing everything, each one is
given an anchor: of the hashes of its substrings of ``GRAM`` bytes the least,
the rightmost of equal ones. Equal strings have equal anchors, so only strings
around anchors that occur twice can repeat, and each such neighbourhood is
compared with those of the same anchor alone.

Neighbourhoods that are equal as a whole repeat from end to end. The different
ones of an anchor meet in one shard, whose suffix array and common prefixes tell
which of their strings repeat. Anchors with too many different neighbourhoods
for one shard have two independent hashes of their strings counted across all
tasks instead.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxspark.llm.grouping import runs
from fxspark.llm.hashing import gram_hashes, prefix_sums, second_codes, span_hashes, window_minima
from fxspark.llm.suffix_arrays import common_prefixes, suffix_array
from fxspark.llm.tables import keep, read_table

LENGTH, GRAM = 400, 128
SHARD_BYTES = 3_000_000
TEXT = ["id", "text_hash"]


def neighbourhoods(text: bytes, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """Anchor hash, start, end and content hash of every neighbourhood of a text.

    Together the neighbourhoods hold each string of ``length`` bytes once.
    """
    sums = prefix_sums(np.frombuffer(text, np.uint8))
    hashes = gram_hashes(sums, gram)
    at = window_minima(hashes, length - gram + 1)
    start = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]])) if len(at) else np.zeros(0, np.int64)
    end = np.append(start[1:], len(at))[: len(start)] + length - 1
    anchors = hashes[at[start]].view(np.int64)
    return anchors, start, end, span_hashes(sums, start, end).view(np.int64)


def repeated_starts(texts: list[bytes], length: int) -> list[np.ndarray]:
    """Where in each text a string of ``length`` bytes starts that also starts elsewhere."""
    size = sum(map(len, texts)) + len(texts) + 1
    joined, first = np.ones(size, np.uint16), np.cumsum([0, *(len(t) + 1 for t in texts)])
    joined[-1] = 0
    for at, text in zip(first, texts, strict=False):
        joined[at : at + len(text)] = np.frombuffer(text, np.uint8).astype(np.uint16) + 2
    order = suffix_array(joined)
    long = common_prefixes(joined, order)[order] >= length
    repeated = np.zeros(size, bool)
    repeated[order[long | np.append(long[1:], False)]] = True
    return [np.flatnonzero(repeated[at : at + max(0, len(t) - length + 1)]) for at, t in zip(first, texts, strict=False)]


def stretches(starts: np.ndarray, length: int) -> Iterator[tuple[int, int]]:
    """The stretches that strings of ``length`` bytes at ascending starts cover."""
    if len(starts):
        cut = np.flatnonzero(np.diff(starts) > length) + 1
        for part in np.split(starts, cut):
            yield int(part[0]), int(part[-1]) + length


def _spread(batch: pd.DataFrame, found: list[tuple[np.ndarray, ...]], names: list[str]) -> pd.DataFrame:
    """One row for each found element, with the identity of the text it is from."""
    size = [len(f[0]) for f in found]
    own = {name: np.repeat(batch[name].to_numpy(), size) for name in TEXT}
    return pd.DataFrame(own | {name: np.concatenate([f[i] for f in found]) for i, name in enumerate(names)})


def repeated_spans(texts: DataFrame, length: int = LENGTH, gram: int = GRAM, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Stretches to remove, as ``id``, ``text_hash``, ``start`` and ``end``; they may overlap."""

    def cut(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [neighbourhoods(text.encode(), length, gram) for text in batch.text]
            yield _spread(batch, found, ["anchor", "start", "end", "content"])

    columns = "id long, text_hash long, anchor long, start int, end int, content long"
    every = keep(texts.where(F.octet_length("text") >= length).mapInPandas(cut, columns), "neighbourhoods")
    # As written tables, both sides of these joins are plain, so Spark can split an anchor that is very common.
    seen_twice = every.groupBy("anchor").agg(F.count("*").alias("_n")).where("_n > 1").select("anchor")
    met = keep(every.join(keep(seen_twice, "anchors"), "anchor"), "shared-anchors")
    contents = keep(
        met.groupBy("anchor", "content").agg(F.count("*").alias("n"), F.min(F.struct(*TEXT, "start", "end")).alias("one")),
        "contents",
    )
    whole = met.join(contents.where("n > 1").select("anchor", "content"), ["anchor", "content"])

    # One of each content stands for all; what is alone in its anchor has nothing to be compared with.
    sizes = contents.groupBy("anchor").agg(F.count("*").alias("_n"), F.sum(F.expr("one.end - one.start + 1")).alias("size"))
    wanted = (
        contents.join(sizes.where("_n > 1"), "anchor")
        .groupBy(F.col("one.id").alias("id"), F.col("one.text_hash").alias("text_hash"))
        .agg(F.collect_list(F.struct("anchor", "size", "one.start", "one.end")).alias("parts"))
    )
    pieces = keep(
        texts.join(wanted, TEXT)
        .dropDuplicates(TEXT)
        .withColumn("bytes", F.encode("text", "UTF-8"))
        .select(*TEXT, "bytes", F.explode("parts").alias("p"))
        .select(*TEXT, "p.anchor", "p.size", "p.start", F.expr("substring(bytes, p.start + 1, p.end - p.start)").alias("bytes")),
        "pieces",
    )

    def compare(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def solve(shard: pd.DataFrame) -> pd.DataFrame:
            found = [
                (row.id, row.text_hash, row.start + lo, row.start + hi)
                for row, starts in zip(shard.itertuples(), repeated_starts(list(shard.bytes), length), strict=True)
                for lo, hi in stretches(starts, length)
            ]
            return pd.DataFrame(found, columns=["id", "text_hash", "start", "end"])

        held, size = [], 0
        for group in runs(batches, "anchor"):
            if held and size + group["size"].iloc[0] > shard_bytes:
                yield solve(pd.concat(held))
                held, size = [], 0
            held.append(group)
            size += group["size"].iloc[0]
        if held:
            yield solve(pd.concat(held))

    spans = "id long, text_hash long, start int, end int"
    in_shards = (
        pieces.where(F.col("size") <= shard_bytes)
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInPandas(compare, spans)
    )

    def strings(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for start, data in zip(batch.start, batch.bytes, strict=True):
                codes = np.frombuffer(data, np.uint8)
                one, other = (gram_hashes(prefix_sums(c), length).view(np.int64) for c in (codes, second_codes(codes)))
                found.append((start + np.arange(len(one)), one, other))
            yield _spread(batch, found, ["start", "one", "other"])

    crowded = pieces.where(F.col("size") > shard_bytes)
    if crowded.isEmpty():
        return whole.select(*TEXT, "start", "end").union(in_shards)
    hashed = keep(crowded.mapInPandas(strings, "id long, text_hash long, start int, one long, other long"), "strings")
    twice = hashed.groupBy("one", "other").agg(F.count("*").alias("_n")).where("_n > 1").drop("_n")
    counted = hashed.join(twice, ["one", "other"]).select(*TEXT, "start", (F.col("start") + length).alias("end"))
    return whole.select(*TEXT, "start", "end").union(in_shards).union(counted)


def remove_repeats(docs: DataFrame, length: int = LENGTH, gram: int = GRAM, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """What is left of every document, as bytes, and what was removed.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed
    runs) and ``kept`` (the other bytes joined; a character may be cut). Null
    texts count as empty. Matches never cross documents; all strings are judged
    on the input, so every copy of a repeated passage goes.
    """
    texts = docs.select(
        "doc_id",
        F.coalesce("doc_id", F.lit(0)).alias("id"),
        F.coalesce("text", F.lit("")).alias("text"),
    ).withColumn("text_hash", F.xxhash64("text"))
    spans = repeated_spans(texts.drop("doc_id"), length, gram, shard_bytes)
    removed = spans.groupBy(*TEXT).agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans"))

    def cut(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc_id, text, found in batch.itertuples(index=False):
                data, kept, at, count, gone = text.encode(), [], 0, 0, 0
                for span in found if found is not None else ():
                    if span["start"] > at or not count:
                        kept.append(data[at : span["start"]])
                        count += 1
                        at = span["start"]
                    gone += max(0, span["end"] - at)
                    at = max(at, span["end"])
                out.append((doc_id, len(data), gone, count, b"".join([*kept, data[at:]])))
            yield pd.DataFrame(out, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return (
        texts.join(removed, TEXT, "left")
        .select("doc_id", "text", "spans")
        .mapInPandas(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    )


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, removed bytes and checksum of the rest of every document."""
    left = remove_repeats(read_table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
