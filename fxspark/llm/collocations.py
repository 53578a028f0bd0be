"""Phrases whose words stand together, by prefix-free parsing.

Texts are cut into chunks behind word pairs whose hash meets a condition, so
equal passages give equal chunks wherever they stand. Each chunk runs on over
the first words of the next one. The distinct chunks and how often they occur
are a dictionary of the whole corpus. Phrases are counted in each distinct
chunk once, times its frequency, and belong to the chunk they start in, so no
overlap counts twice.

A phrase can only be frequent if all its words and word pairs are. Bit maps of
a fixed size hold the frequent ones and keep most rare phrases out of the
shuffle; a phrase that passes by chance is dropped after counting.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxspark.llm.hashing import prefix_sums, second_codes, span_hashes
from fxspark.llm.tables import keep, read_table

LEAST, LONGEST, MOST = 30, 4, 2000
PAIRS_PER_CHUNK = 32
BYTES_AT_ONCE = 2 << 20
FILTER_BITS = 1 << 27

WORD, BLANK, BREAK = 0, 1, 2
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_KIND = np.zeros(256, np.uint8)
_KIND[list(b" \t")] = BLANK
_KIND[list(b".,;:!?\n\v\f\r")] = BREAK


class Words:
    """The words of some texts, with one blank or line feed behind each.

    ``piece`` numbers the pieces between punctuation marks and line breaks;
    phrases stay within one. ``row`` is the text that a word stands in.
    """

    def __init__(self, texts: pa.Array):
        ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
        data = _LOWER[np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]]
        kind = _KIND[data]
        inside = np.zeros(len(data) + 2, np.int8)
        inside[1:-1] = kind == WORD
        edge = np.flatnonzero(np.diff(inside))
        start, end = edge[::2], edge[1::2]
        self.row = np.searchsorted(ends - ends[0], start, "right") - 1
        self.piece = np.cumsum(kind == BREAK)[start] if len(start) else start
        kept = kind == WORD
        kept[end] = True
        data[end] = 32
        data[end[:-1][self.piece[1:] != self.piece[:-1]]] = 10
        self.data = data[kept]
        self.end = np.cumsum(end - start + 1) - 1
        self.start = self.end - (end - start)

    def __len__(self) -> int:
        return len(self.start)

    def phrases(self, length: int) -> np.ndarray:
        """Indices of the words at which a phrase of ``length`` words starts."""
        n = max(0, len(self) - length + 1)
        return np.flatnonzero(self.piece[:n] == self.piece[length - 1 :][:n])


def _some(batches: Iterable[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """The batches in slices of about ``BYTES_AT_ONCE`` bytes of text, one row at least."""
    for batch in batches:
        texts = batch.column(column)
        ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
        at = 0
        while at < len(batch):
            to = max(at + 1, int(np.searchsorted(ends, ends[at] + BYTES_AT_ONCE, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to


def _texts(words: Words, first: np.ndarray, last: np.ndarray) -> pa.Array:
    """The text from each first to each last word."""
    data = words.data.tobytes()
    spans = zip(words.start[first].tolist(), words.end[last].tolist(), strict=True)
    return pa.array([data[a:b] for a, b in spans], pa.binary()).cast(pa.string())


def parse(docs: DataFrame, overlap: int) -> DataFrame:
    """The distinct chunks of each language and how often they occur.

    A chunk owns its first ``own`` words; up to ``overlap`` words of the same
    piece follow.
    """

    def chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _some(batches, "text"):
            words = Words(batch.column("text"))
            if not len(words):
                continue
            pairs = span_hashes(prefix_sums(words.data), words.start[:-1], words.end[1:])
            cut = (pairs % np.uint64(PAIRS_PER_CHUNK) == 0) | (words.row[1:] != words.row[:-1])
            first = np.concatenate([[0], np.flatnonzero(cut) + 1])
            last = np.concatenate([first[1:], [len(words)]]) - 1
            until = last.copy()
            for step in range(1, overlap + 1):
                beyond = np.minimum(last + step, len(words) - 1)
                until = np.where(words.piece[beyond] == words.piece[last], beyond, until)
            yield pa.record_batch(
                {
                    "lang": batch.column("lang").take(pa.array(words.row[first])),
                    "chunk": _texts(words, first, until),
                    "own": pa.array(last - first + 1, pa.int32()),
                }
            )

    # The line feed ends a text's last piece.
    text = F.concat(F.coalesce(F.col("text"), F.lit("")), F.lit("\n"))
    rows = docs.select(F.coalesce(F.col("lang"), F.lit("und")).alias("lang"), text.alias("text"))
    found = rows.mapInArrow(chunks, "lang string, chunk string, own int")
    return found.groupBy("lang", "chunk", "own").agg(F.count("*").alias("times"))


def _bits(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(FILTER_BITS - 1)).astype(np.int64)


def frequent_bits(phrases: DataFrame) -> np.ndarray:
    """A bit map of ``FILTER_BITS`` bits with the hashes of the given phrases."""

    def bits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = Words(batch.column("phrase"))
            row = np.arange(len(batch))
            first, last = np.searchsorted(words.row, row), np.searchsorted(words.row, row, "right") - 1
            found = span_hashes(prefix_sums(words.data), words.start[first], words.end[last])
            yield pa.record_batch({"bit": pa.array(_bits(found) + 1)})

    rows = (
        phrases.select(F.concat("phrase", F.lit("\n")).alias("phrase"))
        .mapInArrow(bits, "bit long")
        .groupBy(F.bitmap_bucket_number("bit").alias("part"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
    )
    out = np.zeros((FILTER_BITS // 32768, 4096), np.uint8)
    for part, bits_of_part in rows.toLocalIterator():
        out[part - 1] = np.frombuffer(bits_of_part, np.uint8)
    return out.reshape(-1)


def count_phrases(chunks: DataFrame, lengths: Sequence[int], parts: int = 0, frequent: DataFrame | None = None) -> DataFrame:
    """How often each phrase of the given lengths occurs in each language.

    With ``frequent``, phrases are left out if some ``parts`` neighbouring
    words of theirs are surely not among those.
    """
    allowed = None if frequent is None else chunks.sparkSession.sparkContext.broadcast(frequent_bits(frequent))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _some(batches, "chunk"):
            words = Words(batch.column("chunk"))
            sums, others = prefix_sums(words.data), prefix_sums(second_codes(words.data))
            times = batch.column("times").to_numpy()
            own = np.arange(len(words)) - np.searchsorted(words.row, words.row) < batch.column("own").to_numpy()[words.row]
            langs = batch.column("lang").dictionary_encode().indices.to_numpy().astype(np.uint64)
            good = np.ones(len(words), bool)
            if allowed is not None:
                at = words.phrases(parts)
                bit = _bits(span_hashes(sums, words.start[at], words.end[at + parts - 1]))
                good[:] = False
                good[at] = allowed.value[bit >> 3] >> (bit & 7).astype(np.uint8) & 1
            for length in lengths:
                at = words.phrases(length)
                at = at[own[at]]
                for part in range(length - parts + 1 if parts else 0):
                    at = at[good[at + part]]
                spans = words.start[at], words.end[at + length - 1]
                lang = langs[words.row[at]]
                keys = span_hashes(sums, *spans) + lang
                order = np.argsort(keys)
                if not len(order):
                    continue
                # Runs of equal keys; a second hash parts phrases that share a key by chance.
                more = (span_hashes(others, *spans) + lang)[order]
                keys, at = keys[order], at[order]
                new = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]) | (more[1:] != more[:-1])]))
                yield pa.record_batch(
                    {
                        "lang": batch.column("lang").take(pa.array(words.row[at[new]])),
                        "phrase": _texts(words, at[new], at[new] + length - 1),
                        "length": pa.array(np.full(len(new), length, np.int32)),
                        "times": pa.array(np.add.reduceat(times[words.row[at]], new)),
                    }
                )

    rows = chunks.select("lang", F.concat("chunk", F.lit("\n")).alias("chunk"), "own", "times")
    found = rows.mapInArrow(count, "lang string, phrase string, length int, times long")
    return found.groupBy("lang", "phrase", "length").agg(F.sum("times").alias("times"))


def _part(words: Column, start: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def score_phrases(known: DataFrame) -> DataFrame:
    """Phrases of two words or more with their weakest cut.

    Cutting a phrase gives two parts with counts l and r; the cut with the
    least a / (l + r) tells how far the phrase is more than its parts. ``score``
    is that share in units of 1 / 2,000,000, rounded down.
    """
    words = F.split("phrase", " ")
    phrases = known.where("length > 1")
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("k")).select(
        "*", _part(words, 1, F.col("k")).alias("_left"), _part(words, F.col("k") + 1, F.col("length")).alias("_right")
    )
    counts = known.select("lang", F.col("phrase").alias("_part"), F.col("times").alias("_times"))
    for side, name in (("_left", "l"), ("_right", "r")):
        cuts = cuts.join(counts.withColumnsRenamed({"_part": side, "_times": name}), ["lang", side])
    share = F.expr("cast(times as decimal(20,0)) * 2000000 div (cast(l as decimal(20,0)) + r)")
    least = cuts.withColumn("score", share).groupBy("lang", "phrase", "length", "times")
    return least.agg(F.min(F.struct("score", "k", "l", "r")).alias("_cut")).select(
        "lang", "phrase", "length", "times", "_cut.l", "_cut.r", "_cut.score"
    )


def without_fragments(phrases: DataFrame, longest: int, share: int = 80) -> DataFrame:
    """Phrases that mostly stand alone: no longer one around them has ``share`` percent of their count."""
    words = F.split("phrase", " ")

    def inside(size: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.col("length") - size + 1, F.lit(1)))
        return F.when(F.col("length") > size, F.transform(starts, lambda start: _part(words, start, size)))

    parts = [inside(size) for size in range(2, longest)]
    if not parts:
        return phrases
    around = (
        phrases.select("lang", "times", F.explode(F.flatten(F.array_compact(F.array(*parts)))).alias("phrase"))
        .groupBy("lang", "phrase")
        .agg(F.max("times").alias("_around"))
    )
    fragment = F.expr("cast(_around as decimal(20,0)) * 100") >= F.expr("cast(times as decimal(20,0))") * share
    return phrases.join(around, ["lang", "phrase"], "left").where(~F.coalesce(fragment, F.lit(False))).drop("_around")


def collocations(docs: DataFrame, least: int = LEAST, longest: int = LONGEST, most: int = MOST) -> DataFrame:
    """The ``most`` best phrases of two to ``longest`` words in each language.

    Words are what stands between blanks, with A to Z in lower case; phrases do
    not cross punctuation marks or line breaks. Only phrases that occur
    ``least`` times count. Null texts have no words, a null language is
    ``und``, repeated rows count again, and columns other than text and lang
    are not read. Returns lang, rank, phrase, its count a, the counts l and r
    of its parts, all words n of the language, and score. Ties go to the more
    frequent phrase, then to the first by its bytes.

    A task holds about 60 bytes for each byte of the longest text.
    """
    chunks = keep(parse(docs, longest - 1), "chunks")
    words = keep(count_phrases(chunks, [1]), "words")
    known = words.where(F.col("times") >= least)
    if longest > 1:
        pairs = count_phrases(chunks, [2], 1, known).where(F.col("times") >= least)
        pairs = keep(pairs, "word-pairs")
        known = known.union(pairs)
    if longest > 2:
        longer = count_phrases(chunks, range(3, longest + 1), 2, pairs).where(F.col("times") >= least)
        known = known.union(keep(longer, "phrases"))
    best = without_fragments(score_phrases(known), longest)
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("times"), "phrase")
    totals = words.groupBy("lang").agg(F.sum("times").alias("n"))
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", F.col("times").alias("a"), "l", "r", "n", "score"
    )


def phrases_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best phrases of every language in the documents."""
    return collocations(read_table(spark, tables_dir, "documents"))
