"""Benchmark passages in training texts, found through a positional inverted index.

The index stores, for every word, the places where the training texts have it.
It is cut into segments of a bounded number of words, so the list of a very
frequent word is many short lists. A search takes the rarest word of each
benchmark window first: its places are where the window may stand. They are
intersected with the lists of the window's other words, each shifted by its
distance from the rarest one. Words in their exact places are phrase matches;
words within a few places are proximity matches.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxspark.llm.hashing import mix, word_hashes
from fxspark.llm.tables import keep, read_table

WINDOW, SLOP = 10, 2
SEGMENT_WORDS = 500_000

INDEX = pa.schema(
    {
        "segment": pa.int64(),
        "doc_id": pa.int64(),
        "first": pa.int32(),
        "n_words": pa.int32(),
        "word": pa.int64(),
        "n_places": pa.int32(),
        "places": pa.list_(pa.int32()),
    }
)


def index_words(docs: DataFrame, gap: int, segment_words: int = SEGMENT_WORDS) -> DataFrame:
    """The positional index of all texts.

    Words are numbered through a segment's documents, with ``gap`` unused
    numbers behind each document. Rows with ``word`` are postings: the word's
    ``places`` in the segment, ascending. Rows without it are the documents,
    also those without words, with the number of their ``first`` word.
    """

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment, ids, texts, size = TaskContext.get().partitionId() << 32, [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids.append(doc_id.as_py())
                texts.append(word_hashes(text.as_py()))
                size += len(texts[-1]) + gap
                if size >= segment_words:
                    yield from _segment(segment, ids, texts, gap)
                    segment, ids, texts, size = segment + 1, [], [], 0
        if ids:
            yield from _segment(segment, ids, texts, gap)

    schema = (
        "segment long, doc_id long, first int, n_words int, word long, n_places int, places array<int>"
    )
    return docs.select("doc_id", "text").mapInArrow(rows, schema)


def _segment(segment: int, ids: list[int | None], texts: list[np.ndarray], gap: int) -> Iterator[pa.RecordBatch]:
    """A segment's documents, then its postings."""
    sizes = np.array([len(words) for words in texts])
    first = np.cumsum(sizes + gap) - sizes - gap
    yield _rows(segment, len(ids), doc_id=ids, first=first, n_words=sizes)
    words = np.concatenate(texts).view(np.int64)
    places = np.arange(len(words)) + np.repeat(gap * np.arange(len(texts)), sizes)
    order = np.argsort(words, kind="stable")
    words = words[order]
    starts = np.flatnonzero(np.diff(words, prepend=words[:1] - 1))
    ends = np.append(starts, len(words)).astype(np.int32)
    lists = pa.ListArray.from_arrays(ends, places[order].astype(np.int32))
    yield _rows(segment, len(starts), word=words[starts], n_places=np.diff(ends), places=lists)


def _rows(segment: int, n: int, **columns: object) -> pa.RecordBatch:
    columns["segment"] = np.full(n, segment)
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(n, f.type) for f in INDEX], schema=INDEX
    )


def benchmark_windows(benchmark: DataFrame, size: int) -> DataFrame:
    """The words of every run of ``size`` words of an item; equal runs have equal ``window``.

    A shorter item is one window, an item without words has none.
    """

    def rows(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for item_id, text in zip(batch.item_id, batch.text, strict=True):
                words = word_hashes(text)
                if len(words):
                    runs = np.lib.stride_tricks.sliding_window_view(words, min(size, len(words)))
                    window = np.full(len(runs), runs.shape[1], np.uint64)
                    for column in runs.T:
                        window = mix(window + column)
                    yield pd.DataFrame(
                        {"item_id": item_id, "window": window.view(np.int64), "words": list(runs.view(np.int64))}
                    )

    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text")
    return items.mapInPandas(rows, "item_id string, window long, words array<long>")


def rarest_first(windows: DataFrame, index: DataFrame) -> DataFrame:
    """The words of each distinct window with their ``rank`` by rarity in the index.

    ``shift`` is a word's distance from the window's rarest word. Windows with
    a word that no text has are left out.
    """
    words = windows.dropDuplicates(["window"]).select(
        "window", F.size("words").alias("size"), F.posexplode("words").alias("offset", "word")
    )
    known = index.join(words.select("word").distinct(), "word", "left_semi")
    frequency = known.groupBy("word").agg(F.sum("n_places").alias("frequency"))
    within = Window.partitionBy("window")
    by_rarity = within.orderBy("frequency", "offset")
    return (
        words.join(frequency, "word")
        .withColumns(
            {
                "rank": F.row_number().over(by_rarity),
                "shift": F.col("offset") - F.first("offset").over(by_rarity),
                "n_known": F.count("*").over(within),
            }
        )
        .where("n_known = size")
        .drop("n_known")
    )


def places_of_rarest(index: DataFrame, terms: DataFrame) -> DataFrame:
    """Every place ``at`` of every window's rarest word."""
    rarest = terms.where("rank = 1").select("window", "size", "word")
    lists = index.join(rarest.select("word").distinct(), "word", "left_semi")
    places = lists.select("segment", "word", F.explode("places").alias("at"))
    return places.join(rarest, "word").select("segment", "window", "size", "at", F.lit(True).alias("exact"))


def intersect(found: DataFrame, index: DataFrame, terms: DataFrame, ranks: tuple[int, int], slop: int) -> DataFrame:
    """The matches in ``found`` that also have their window's words of these ranks.

    A word may stand up to ``slop`` places off; then the match is not exact.
    """
    low, high = ranks
    terms = terms.where(F.col("rank").between(low, high)).select("window", "word", "shift")
    match = F.struct("window", "size", "at", (F.col("at") + F.col("shift")).alias("place"), "exact")
    wanted = found.join(terms, "window").groupBy("segment", "word").agg(F.collect_list(match).alias("m"))
    lists = index.join(terms.select("word").distinct(), "word", "left_semi").select("segment", "word", "places")
    fields = ["window", "size", "at", "place", "exact"]

    def rows(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for row in batch.itertuples():
                places, place = row.places, row.place
                near = places[np.minimum(np.searchsorted(places, place - slop), len(places) - 1)]
                there = places[np.minimum(np.searchsorted(places, place), len(places) - 1)] == place
                kept = np.flatnonzero(np.abs(near - place) <= slop)
                segment = np.full(len(kept), row.segment)
                out.append((segment, row.window[kept], row.size[kept], row.at[kept], (row.exact & there)[kept]))
            if out:
                columns = map(np.concatenate, zip(*out, strict=True))
                yield pd.DataFrame(dict(zip(["segment", "window", "size", "at", "exact"], columns, strict=True)))

    hits = (
        wanted.join(lists, ["segment", "word"])
        .select("segment", "places", *(F.col(f"m.{name}").alias(name) for name in fields))
        .mapInPandas(rows, "segment long, window long, size int, at int, exact boolean")
    )
    whole = hits.groupBy("segment", "window", "size", "at").agg(F.min("exact").alias("exact"), F.count("*").alias("n"))
    return whole.where(F.col("n") == F.least("size", F.lit(high)) - low + 1).drop("n").union(found.where(F.col("size") < low))


def find_benchmark(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    slop: int = SLOP,
    segment_words: int = SEGMENT_WORDS,
) -> DataFrame:
    """Search all documents for all windows of all benchmark items.

    Returns one row for each row of ``docs``: doc_id, n_words, ``spans`` (first
    word and end of each stretch that phrase matches cover), ``items`` (ids
    with phrase matches) and ``near_items`` (ids with proximity matches only).
    An item shorter than ``window`` words is one window; items and documents
    without words, null texts among them, match nothing. A null item_id counts
    as an empty one. Repeated rows and rows without a doc_id each have a result.
    """
    index = keep(index_words(docs, window + slop, segment_words), "postings")
    postings = index.where("word is not null").select("segment", "word", "n_places", "places")
    texts = index.where("word is null").select("segment", "first", "doc_id", "n_words")
    windows = keep(benchmark_windows(benchmark, window), "benchmark-windows")
    terms = keep(rarest_first(windows, postings), "window-words")
    found = keep(places_of_rarest(postings, terms), "rarest-words")
    for ranks in ((2, 2), (3, window)):
        found = keep(intersect(found, postings, terms, ranks, slop), "matches")

    # The document of a match is the last one that starts before it.
    before = Window.partitionBy("segment").orderBy("place")
    starts = texts.select("segment", F.col("first").alias("place"), "first")
    matches = found.withColumn("place", F.col("at")).unionByName(starts, allowMissingColumns=True)
    matches = matches.withColumn("first", F.last("first", ignorenulls=True).over(before)).where("window is not null")
    start = F.col("at") - F.col("offset") - F.col("first")
    matches = matches.join(terms.where("rank = 1").select("window", "offset"), "window").select(
        "segment", "first", "window", "exact", start.alias("start"), (start + F.col("size")).alias("end")
    )
    matches = keep(matches, "matches-by-document")

    document = ["segment", "first"]
    item = F.struct("item_id", "exact")
    names = matches.join(windows.select("window", "item_id").distinct(), "window").groupBy(*document, "item_id")
    names = names.agg(F.max("exact").alias("exact")).groupBy(*document).agg(F.array_sort(F.collect_list(item)).alias("i"))
    none, no_span = F.expr("cast(array() as array<string>)"), F.expr("cast(array() as array<struct<start: int, end: int>>)")
    return (
        texts.join(stretches(matches.where("exact"), document), document, "left")
        .join(names, document, "left")
        .select(
            "doc_id",
            "n_words",
            F.coalesce("spans", no_span).alias("spans"),
            F.coalesce(F.expr("filter(i, x -> x.exact).item_id"), none).alias("items"),
            F.coalesce(F.expr("filter(i, x -> not x.exact).item_id"), none).alias("near_items"),
        )
    )


def stretches(spans: DataFrame, within: list[str]) -> DataFrame:
    """For each value of ``within`` the ``spans`` that its rows' start and end cover together."""
    ordered = Window.partitionBy(*within).orderBy("start", "end")
    reached = F.max("end").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("start") > reached, F.lit(True)).cast("int")
    numbered = spans.select(*within, "start", "end").distinct().withColumn("opens", opens)
    numbered = numbered.withColumn("stretch", F.sum("opens").over(ordered))
    whole = numbered.groupBy(*within, "stretch").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    return whole.groupBy(*within).agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document stands in the benchmark, and in which items."""
    found = find_benchmark(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.size("items") > 0).alias("contaminated"),
        "near_items",
    )
