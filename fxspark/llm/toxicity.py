"""Toxicity scores from a subsequence string kernel and a support vector machine.

Two words are similar if they share subsequences of three characters; each
character skipped inside a subsequence lowers its weight. A word's edges count as
characters, so short words keep more in common when one letter changes. The kernel
therefore still sees an insult with inserted, dropped or swapped characters; letters
put between all others are also read past. Nyström
landmarks are the words most typical of toxic training texts. A text is
described by its best match with every landmark over all its sentences, and a
linear support vector machine on these features is fitted to the labels.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxspark.llm.tables import keep, read_table

LANDMARKS, MOST_TRAINING_ROWS = 160, 12_000
LEAST_MATCH, REJECT = 0.2, 0.3
LONGEST, DECAY = 24, 0.6
TEXTS_AT_ONCE, WORDS_AT_ONCE = 500, 250
STEPS = ((1, 1, 0), (1, 2, 1), (2, 1, 1), (2, 2, 2))  # distances of the three characters, characters skipped
EDGE = "\x01"
LETTERS = set("abcdefghijklmnopqrstuvwxyz")
SPACED = re.compile(r"(?<!\S)(?:\w\s){3,}\w(?!\S)")
OUTSIDE = "".join(map(chr, [*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]))


def tokens(text: str | None) -> set[str]:
    """The distinct words of a text, lower-cased, as they stand between blanks.

    Single letters in a row are also read as one word.
    """
    text = (text or "").lower()
    found = set(text.split())
    if len(found & LETTERS) > 2:
        found |= {re.sub(r"\s", "", m) for m in SPACED.findall(text)}
    return found


def readings(token: str) -> list[str]:
    """What a token may say: itself without outer signs, and without any.

    More than ``LONGEST`` characters are cut into overlapping pieces.
    """
    if token.isalnum():
        found = [token]
    else:
        found = [x for x in {token.strip(OUTSIDE), "".join(filter(str.isalnum, token))} if x]
    if len(token) <= LONGEST:
        return found
    half = LONGEST // 2
    return [x[at : at + LONGEST] for x in found for at in range(0, max(1, len(x) - half), half)]


def between(token: str) -> list[str]:
    """Every other character of a token, in case something stands between all its letters."""
    return [token[::2]] if 7 <= len(token) <= LONGEST else []


def _subsequences(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word number, subsequence number and weight of all weighted subsequences."""
    size = LONGEST + 2
    codes = np.array([EDGE + w + EDGE for w in words], f"U{size}").view(np.uint32).reshape(len(words), size).astype(np.int64)
    letters = np.where((codes > 96) & (codes < 123), codes - 96, 27 + codes % 36)
    codes = np.where(codes == 0, 0, np.where(codes == ord(EDGE), 63, letters))
    parts = []
    for first, second, skipped in STEPS:
        last = codes[:, first + second :]
        triple = (codes[:, : last.shape[1]] << 12) | (codes[:, first : first + last.shape[1]] << 6) | last
        word, at = np.nonzero(last)
        parts.append((word, triple[word, at], np.full(len(word), DECAY**skipped, np.float32)))
    return tuple(np.concatenate(x) for x in zip(*parts, strict=True))


@dataclass
class Landmarks:
    """Landmark words and the weights of their subsequences."""

    words: list[str]

    def __post_init__(self):
        word, triple, weight = _subsequences(self.words)
        n = len(self.words)
        pairs, at = np.unique(triple * n + word, return_inverse=True)
        weight = np.bincount(at, weight)
        self.owner = pairs % n
        self.weight = weight / np.sqrt(np.bincount(self.owner, weight**2, n))[self.owner]
        # Subsequence t belongs to the landmarks at first[t] to first[t + 1].
        self.first = np.searchsorted(pairs // n, np.arange((1 << 18) + 1))

    def match(self, words: list[str]) -> np.ndarray:
        """Squared kernel of each word with each landmark, between 0 and 1.

        Kernels below ``LEAST_MATCH`` count as 0.
        """
        n = len(self.words)
        if not words:
            return np.zeros((0, n))
        word, triple, weight = _subsequences(words)
        norm = np.maximum(1e-6, np.sqrt(np.bincount(word, weight**2, len(words))))
        low = self.first[triple]
        count = self.first[triple + 1] - low
        which = np.repeat(np.arange(len(triple)), count)
        at = np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count) + low[which]
        shared = np.bincount(word[which] * n + self.owner[at], weight[which] * self.weight[at], len(words) * n)
        kernel = np.minimum(1, shared.reshape(-1, n) / norm[:, None])
        return np.where(kernel >= LEAST_MATCH, kernel**2, 0)

    def describe(self, texts: Iterable[str | None]) -> np.ndarray:
        """Best match of every text with every landmark."""
        texts = list(texts)
        if len(texts) > TEXTS_AT_ONCE:
            parts = [texts[lo : lo + TEXTS_AT_ONCE] for lo in range(0, len(texts), TEXTS_AT_ONCE)]
            return np.concatenate([self.describe(part) for part in parts])
        each = [tokens(t) for t in texts]
        out = np.zeros((len(each), len(self.words)))
        vocabulary = list(set().union(*each))
        close: dict[str, np.ndarray] = {}
        for lo in range(0, len(vocabulary), WORDS_AT_ONCE):
            said = [(token, word) for token in vocabulary[lo : lo + WORDS_AT_ONCE] for word in readings(token) + between(token)]
            match = self.match([word for _, word in said])
            for i in np.flatnonzero(match.any(1)):
                token = said[i][0]
                # A copy, as a view would keep the matches of all these words in memory.
                close[token] = np.maximum(match[i], close[token]) if token in close else match[i].copy()
        for i, words in enumerate(each):
            for word in words & close.keys():
                np.maximum(out[i], close[word], out=out[i])
        return out


@dataclass
class Model:
    """A fitted machine: whitened landmark features, weights and calibration."""

    landmarks: Landmarks
    whiten: np.ndarray
    weights: np.ndarray
    slope: float
    shift: float

    def score(self, texts: Iterable[str | None]) -> np.ndarray:
        """Probability of the toxic label for each text."""
        margin = _with_bias(self.landmarks.describe(texts) @ self.whiten) @ self.weights
        return 1 / (1 + np.exp(-np.clip(self.slope * margin + self.shift, -30, 30)))


def _with_bias(x: np.ndarray) -> np.ndarray:
    return np.hstack([x, np.ones((len(x), 1))])


def fit_machine(x: np.ndarray, y: np.ndarray, cost: float = 1.0, steps: int = 30) -> np.ndarray:
    """Weights of a linear machine with squared hinge loss, by Newton steps."""
    x, sign = _with_bias(x), np.where(y > 0, 1.0, -1.0)
    ridge = np.eye(x.shape[1])
    ridge[-1, -1] = 1e-6
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        inside = sign * (x @ w) < 1
        near = x[inside]
        new = np.linalg.solve(ridge + 2 * cost * near.T @ near, 2 * cost * near.T @ sign[inside])
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


def fit_slope(margin: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve from margins to probabilities."""
    x, w = np.stack([margin, np.ones(len(margin))], 1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 0.05 * np.eye(2)
        w += np.linalg.solve(curve, x.T @ (y - p) - 0.05 * w)
    return float(w[0]), float(w[1])


def train(texts: DataFrame, landmarks: int = LANDMARKS) -> Model:
    """Fit the model to a bounded table of ``text`` and ``toxic`` (0 or 1).

    Without toxic or without clean rows there is nothing to tell apart, and
    every text gets the share of toxic rows as its score.
    """

    def words(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = batch.text.map(lambda t: list({word for token in tokens(t) for word in readings(token)}))
            yield pd.DataFrame({"toxic": batch.toxic, "word": found}).explode("word").dropna()

    sizes = {r.toxic: r["count"] for r in texts.groupBy("toxic").count().collect()}
    bad, good = sizes.get(1, 0), sizes.get(0, 0)
    spread = F.sqrt((F.col("a") + F.col("b") + 1) * (1 / max(1, bad) + 1 / max(1, good)))
    typical = (
        texts.mapInPandas(words, "toxic int, word string")
        .groupBy("word")
        .agg(F.sum("toxic").alias("a"), F.sum(1 - F.col("toxic")).alias("b"))
        .where("a >= 3 and length(word) >= 3")
        .withColumn("lift", (F.col("a") / max(1, bad) - F.col("b") / max(1, good)) / spread)
        .orderBy(F.desc("lift"), "word")
        .limit(landmarks)
    )
    chosen = Landmarks([r.word for r in typical.collect()] or ["-"])

    def features(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"toxic": batch.toxic, "x": list(chosen.describe(batch.text))})

    rows = texts.mapInPandas(features, "toxic int, x array<float>").toPandas()
    own = chosen.match(chosen.words)
    values, vectors = np.linalg.eigh((own + own.T) / 2 + 0.05 * np.eye(len(own)))
    whiten = vectors @ np.diag(1 / np.sqrt(np.maximum(values, 0.05))) @ vectors.T
    if not bad or not good:
        share = (bad + 0.5) / (bad + good + 1)
        return Model(chosen, whiten, np.zeros(len(own) + 1), 0.0, float(np.log(share / (1 - share))))
    x, y = np.stack(rows.x.to_list()) @ whiten, rows.toxic.to_numpy()
    weights = fit_machine(x, y)
    return Model(chosen, whiten, weights, *fit_slope(_with_bias(x) @ weights, y))


def training_rows(docs: DataFrame, labels: DataFrame, most_rows: int = MOST_TRAINING_ROWS) -> DataFrame:
    """Texts with their labels: at most ``most_rows``, chosen by a hash of doc_id.

    Rows without a label are left out; of several labels the largest counts.
    """
    chosen = (
        labels.where("toxic is not null and doc_id is not null")
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(most_rows)
    )
    return keep(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic"), "training")


def score_texts(docs: DataFrame, model: Model) -> DataFrame:
    """Add ``score`` to every row; null and empty texts get that of no match."""

    def rows(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(score=model.score(batch.text))

    docs = docs.drop("score")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInPandas(rows, f"{fields}, score double")


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed quarter of the documents whose labels are never learned from."""
    return F.crc32(F.encode(F.col(doc_id).cast("string"), "UTF-8")) % 4 == 2


def trained_model(spark: SparkSession, tables_dir: str) -> Model:
    """A model of the labelled documents, without the held-out quarter."""
    labels = read_table(spark, tables_dir, "labels").where(~held_out())
    return train(training_rows(read_table(spark, tables_dir, "documents"), labels))


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return score_texts(docs, trained_model(spark, tables_dir)).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= REJECT).cast("int").alias("predicted")
    )
