"""Similar texts by a chosen-path join on word shingles.

Each text is a set of shingles of five words. A run sends every set to the
bucket of one sampled shingle: the set's shingle with the least hash in that
run. Sets of Jaccard similarity s choose the same one with probability s, so a
known number of runs reaches the target recall. Sets of a small bucket are all
compared exactly. A larger bucket is split again in the same way, by as many
runs of further sampled shingles, until its parts are small or so alike that
splitting would not save comparisons.

Most texts of a bucket are not similar to any other there. Each set therefore
has a sketch of about one bit an item, from which follows how many items two
sets differ in at least. Only texts that may have a link by their sketches have
their sets sent to the bucket's task. A pair that met in several buckets is
counted in the least of them, so links are counted where they are found and no
list of pairs is ever built.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxspark.llm.grouping import components, runs
from fxspark.llm.hashing import mix, word_hashes
from fxspark.llm.tables import keep, probably_among, read_table

SHINGLE, THRESHOLD, RECALL = 5, 0.8, 0.9995
BLOCK = 768


def shingles(text: str | None, size: int = SHINGLE) -> np.ndarray:
    """Distinct 64-bit hashes of all runs of ``size`` words, ascending.

    A text with fewer words has one shingle, a text without words none.
    """
    words = word_hashes(text)
    if not len(words):
        return words
    n = max(1, len(words) - size + 1)
    out = np.zeros(n, np.uint64)
    for i in range(min(size, len(words))):
        out = mix(out + words[i : i + n])
    return np.unique(out)


def next_buckets(items: np.ndarray, bucket: int, count: int) -> np.ndarray:
    """The bucket that a set goes to from ``bucket`` in each of ``count`` runs; none for an empty set."""
    if not len(items):
        return np.zeros(0, np.int64)
    runs_of_bucket = mix(np.arange(1, count + 1, dtype=np.uint64) + np.int64(bucket).astype(np.uint64))
    sampled = mix(items[None, :] ^ runs_of_bucket[:, None]).argmin(1)
    return mix(runs_of_bucket + items[sampled]).astype(np.int64)


def runs_needed(threshold: float, recall: float) -> int:
    """Runs after which a pair at the threshold has met with this probability."""
    return math.ceil(math.log(1 - recall) / math.log(1 - threshold))


def common_items(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many items each set of ``left`` has in common with each of ``right``."""
    items, number = np.unique(np.concatenate([*left, *right]), return_inverse=True)
    row = np.repeat(np.arange(len(left) + len(right)), [len(s) for s in [*left, *right]])
    split = sum(len(s) for s in left)
    shared = np.bincount(number[:split], minlength=len(items)) * np.bincount(number[split:], minlength=len(items)) > 0
    column = np.where(shared, np.cumsum(shared) - 1, -1)[number]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(left), len(right)), np.float32)
    for lo in range(0, int(shared.sum()), 4096):
        part = slice(*np.searchsorted(column, [lo, lo + 4096]))
        held = np.zeros((len(left) + len(right), 4096), np.float32)
        held[row[part], column[part] - lo] = 1
        common += held[: len(left)] @ held[len(left) :].T
    return common


def linked_pairs(left: list[np.ndarray], right: list[np.ndarray], threshold: float) -> np.ndarray:
    """Which sets of ``left`` have at least this similarity with which of ``right``."""
    common = common_items(left, right)
    union = np.array([len(s) for s in left])[:, None] + np.array([len(s) for s in right])[None, :] - common
    return common >= threshold * union - 1e-3


def _roots(linked: np.ndarray) -> np.ndarray:
    """For each node of an adjacency matrix the least node it is connected with."""
    root = np.arange(len(linked))
    while True:
        least = np.where(linked, root[None, :], len(linked)).min(1)
        now = np.minimum(root, least)
        now = now[now]
        if (now == root).all():
            return root
        root = now


def sketch(items: np.ndarray) -> bytes:
    """For every value of the items' last bits, whether an odd number of items has it.

    Where the sketches of two sets differ, the sets differ in an item at least.
    The number of bits is a power of two, not less than the number of items.
    """
    bits = max(64, 1 << (len(items) - 1).bit_length())
    return np.packbits(np.bincount(items & np.uint32(bits - 1), minlength=bits).astype(np.uint8) & 1).tobytes()


def may_be_linked(sketches: list[bytes], sizes: np.ndarray, side: np.ndarray, threshold: float) -> np.ndarray:
    """Which sets may reach the threshold with another one, or with one of the other side if there are two.

    No set that has such a partner is left out.
    """
    found, width = np.zeros(len(sketches), bool), np.array([len(s) for s in sketches])
    for n in np.unique(width):
        # Linked sets differ so little in size that one sketch is at most twice as long. It is folded.
        at = np.flatnonzero((width == n) | (width == 2 * n))
        if len(at) < 2:
            continue
        held = [np.frombuffer(sketches[i], np.uint8) for i in at]
        held = np.array([h if len(h) == n else h[:n] ^ h[n:] for h in held])
        common = np.zeros((len(at), len(at)), np.float32)
        for lo in range(0, n, 512):
            part = np.unpackbits(held[:, lo : lo + 512], axis=1).astype(np.float32)
            common += part @ part.T
        ones, size = common.diagonal(), sizes[at]
        differ = ones[:, None] + ones[None, :] - 2 * common
        near = differ <= (1 - threshold) / (1 + threshold) * (size[:, None] + size[None, :]) + 0.01
        np.fill_diagonal(near, False)
        if side.any():
            near &= side[at][:, None] != side[at][None, :]
        found[at] |= near.any(1)
    return found


def compare_bucket(members: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Links inside one bucket, or between the two blocks of a pair of blocks.

    Returns for each text its number of links that no lesser bucket holds, and
    the text that it is connected with here.
    """
    members = members.sort_values("text_id")
    ids, side, bucket = members.text_id.to_numpy(), members.side.to_numpy(), members.bucket.iloc[0]
    sets = [np.frombuffer(s, np.uint32) for s in members.shingles]
    lesser = [np.asarray(held, np.int64) for held in members.buckets]
    lesser = [held[held < bucket] for held in lesser]
    rows, columns = (np.flatnonzero(side == s) for s in (0, 1)) if side.any() else (np.arange(len(ids)),) * 2
    links, new = np.zeros((2, len(ids), len(ids)), bool)
    if len(rows) and len(columns):
        found = linked_pairs([sets[i] for i in rows], [sets[i] for i in columns], threshold)
        met = common_items([lesser[i] for i in rows], [lesser[i] for i in columns]) > 0
        links[np.ix_(rows, columns)] = found
        new[np.ix_(rows, columns)] = found & ~met
        links |= links.T
        new |= new.T
    np.fill_diagonal(links, False)
    np.fill_diagonal(new, False)
    root = _roots(links)
    out = pd.DataFrame({"text_id": ids, "other": ids[root], "links": new.sum(1)})
    return out[(out.links > 0) | (out.other != out.text_id)]


def small_buckets(first: DataFrame, sets: DataFrame, count: int, block: int) -> DataFrame:
    """Split buckets of more than ``block`` texts until that saves no more comparisons.

    ``first`` holds ``text_id``, ``row`` and ``bucket``, ``sets`` the shingles of
    each row. The texts of a bucket are dealt anew by ``count`` runs. The split
    counts if its parts hold at most half as many pairs as the bucket did. Texts
    too alike for that stay together. Returns ``text_id``, ``row``, ``bucket``
    and the bucket's size ``n``, without texts that are alone in a bucket.
    """

    def deal(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            items = [np.frombuffer(s, np.uint32).astype(np.uint64) for s in batch.shingles]
            parts = [next_buckets(s, b, count) for s, b in zip(items, batch.parent, strict=True)]
            yield batch[["text_id", "row", "parent"]].assign(parts=parts)

    # Written first, so that the join can split a bucket that very many texts share.
    sizes = keep(first.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1"), "bucket-sizes")
    level = keep(first.join(sizes, "bucket").select("text_id", "row", "bucket", "n"), "buckets")
    done = level.where(F.col("n") <= block)
    large = level.where(F.col("n") > block)
    while not large.isEmpty():
        dealt = large.select("text_id", "row", F.col("bucket").alias("parent")).join(sets, "row")
        parts = keep(
            dealt.select("text_id", "row", "parent", "shingles")
            .mapInPandas(deal, "text_id long, row long, parent long, parts array<long>")
            .select("text_id", "row", "parent", F.explode("parts").alias("bucket")),
            "bucket-parts",
        )
        sizes = keep(parts.groupBy("parent", "bucket").agg(F.count("*").alias("n")), "part-sizes")
        pairs = sizes.groupBy("parent").agg(F.sum(F.col("n").cast("double") ** 2).alias("pairs"))
        before = large.groupBy(F.col("bucket").alias("parent")).agg(F.count("*").cast("double").alias("n_before"))
        split = keep(pairs.join(before, "parent").where("2 * pairs <= n_before * n_before").select("parent"), "splits")
        done = done.union(large.join(split, large.bucket == split.parent, "left_anti"))
        kept = sizes.where("n > 1").join(split, "parent", "left_semi").drop("parent")
        level = keep(parts.join(kept, "bucket").select("text_id", "row", "bucket", "n"), "buckets")
        done = done.union(level.where(F.col("n") <= block))
        large = level.where(F.col("n") > block)
    return done


def similar_texts(
    docs: DataFrame, threshold: float = THRESHOLD, recall: float = RECALL, block: int = BLOCK
) -> DataFrame:
    """The class of similar texts that each document belongs to.

    Returns ``doc_id``, ``class_id`` (the least doc_id among documents connected
    by links of at least ``threshold``), ``n_links`` (different shingle sets
    linked with the document's own) and ``n_copies`` (documents with the same
    shingle set, itself included). Texts without words, null ones among them,
    are alone in their class. Repeated rows of a document are copies of it, and a
    text that only rows without doc_id hold is linked with no other. A bucket of more than ``block`` sets is split
    further; where its sets are too alike for that, it is compared in pairs of blocks, each its own task.
    ``docs`` is read again for the texts that may have links, so it is best a written table.
    """
    count = runs_needed(threshold, recall)

    def describe(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            items = [shingles(text) for text in batch.text]
            compared = [_compared(s) for s in items]
            yield pd.DataFrame(
                {
                    "doc_id": batch.doc_id,
                    "row": batch.row,
                    "digest": [_digest(s) for s in items],
                    "buckets": [next_buckets(s, 0, count) for s in items],
                    "set": [{"size": len(s), "sketch": sketch(s)} for s in compared],
                }
            )

    def sets(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"row": batch.row, "shingles": [_compared(shingles(t)).tobytes() for t in batch.text]})

    # A row is known by its content, so that it can be found again.
    rows = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))

    def sets_of(wanted: DataFrame) -> DataFrame:
        found = probably_among(rows.select("row", "text"), "row", wanted)
        return found.mapInPandas(sets, "row long, shingles binary").dropDuplicates(["row"])

    every = keep(
        rows.mapInPandas(
            describe,
            "doc_id long, row long, digest binary, buckets array<long>, set struct<size: int, sketch: binary>",
        ),
        "shingle-sets",
    )
    texts = keep(
        every.where("digest is not null")
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("text_id"),
            F.min_by("row", "doc_id").alias("row"),
            F.count("*").alias("n_copies"),
            F.min("buckets").alias("buckets"),
            F.min("set").alias("set"),
        ),
        "texts",
    )
    first = texts.where("row is not null").select("text_id", "row", F.explode("buckets").alias("bucket"))
    crowded = first.groupBy("bucket").agg(F.count("*").alias("n")).where(F.col("n") > block).select("bucket")
    crowded = keep(first.join(keep(crowded, "large-buckets"), "bucket").select("row").distinct(), "in-large-buckets")
    found_in = small_buckets(first, keep(sets_of(crowded), "sets-to-split"), count, block)
    of_text = found_in.groupBy("text_id", "row").agg(F.collect_list(F.struct("bucket", "n")).alias("held"))
    met = of_text.select("text_id", "row", F.col("held.bucket").alias("buckets"), F.explode("held").alias("in"))
    blocks = F.ceil(F.col("in.n") / block)
    own = F.pmod(F.xxhash64("text_id"), blocks)
    dealt = met.withColumns({"blocks": blocks, "own": own}).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    )
    members = dealt.select(
        "text_id",
        "row",
        "buckets",
        F.col("in.bucket").alias("bucket"),
        F.xxhash64("in.bucket", F.least("own", "other"), F.greatest("own", "other")).alias("task"),
        (F.col("own") > F.col("other")).cast("int").alias("side"),
    )
    # A block meets itself with side 0 only; of two different ones the later has side 1.
    with_sketches = members.join(texts.select("row", "set.size", "set.sketch"), "row")

    columns = members.columns

    def choose(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in runs(batches, "task"):
            near = may_be_linked(group.sketch.to_list(), group["size"].to_numpy(), group.side.to_numpy(), threshold)
            if near.any():
                yield group.loc[near, columns]

    near = keep(
        with_sketches.repartition("task").sortWithinPartitions("task").mapInPandas(choose, members.schema),
        "possible-links",
    )
    with_sets = near.join(sets_of(near.select("row").distinct()), "row")

    def compare(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in runs(batches, "task"):
            if len(group) > 1:
                yield compare_bucket(group, threshold)

    found = keep(
        with_sets.repartition("task")
        .sortWithinPartitions("task")
        .mapInPandas(compare, "text_id long, other long, links long"),
        "links",
    )
    classes = components(found.select(F.col("text_id").alias("a"), F.col("other").alias("b")))
    links = found.groupBy("text_id").agg(F.sum("links").alias("n_links"))
    known = (
        texts.select("digest", "text_id", "n_copies")
        .join(links, "text_id", "left")
        .join(classes.withColumnRenamed("node", "text_id"), "text_id", "left")
    )
    return (
        every.select("doc_id", "digest")
        .join(known, "digest", "left")
        .select(
            "doc_id",
            F.coalesce("component", "text_id", "doc_id").alias("class_id"),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            F.coalesce("n_copies", F.lit(1)).alias("n_copies"),
        )
    )


def _compared(items: np.ndarray) -> np.ndarray:
    """The half of each hash that sets are compared by, distinct and ascending."""
    return np.unique((items >> np.uint64(32)).astype(np.uint32))


def _digest(items: np.ndarray) -> bytes | None:
    """128 bits that stand for a whole set; none for the empty one."""
    if not len(items):
        return None
    return np.array([mix(items).sum(), mix(items ^ np.uint64(len(items))).sum()], np.uint64).tobytes()


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class and number of links of every document."""
    return similar_texts(read_table(spark, tables_dir, "documents"))
