"""Document fingerprints by winnowing.

Of every window of ``w`` neighbouring k-gram hashes the least is kept, the
rightmost of equal ones, together with its position. Two texts that share a
passage of at least ``w + k - 1`` characters therefore share a kept hash.
"""

from __future__ import annotations

import math
from base64 import b64decode, b64encode

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxspark.llm.hashing import gram_hashes, prefix_sums, span_hashes, window_minima

GRAM, WINDOW = 8, 8
ROWS_PER_BLOCK, MOST_BLOCKS = 500, 20_000


def winnow(text: str, k: int = GRAM, w: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Kept hashes (32 bits) and their positions in code points.

    A text shorter than ``k`` has one hash, an empty one none; a text with
    fewer than ``w`` k-grams has one window.
    """
    if not text:
        return np.zeros(0, np.uint32), np.zeros(0, np.int64)
    sums = prefix_sums(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32))
    hashes = gram_hashes(sums, k)
    if not len(hashes):
        whole = span_hashes(sums, np.array([0]), np.array([len(sums) - 1]))
        return (whole >> np.uint64(32)).astype(np.uint32), np.zeros(1, np.int64)
    at = window_minima(hashes, min(w, len(hashes)))
    at = at[np.concatenate([[True], at[1:] != at[:-1]])]
    return (hashes[at] >> np.uint64(32)).astype(np.uint32), at


def written(hashes: np.ndarray, at: np.ndarray) -> str:
    """A fingerprint as text: in base 64, five bytes for each hash and its distance from the one before.

    Neighbouring windows keep hashes at most ``WINDOW`` apart, so one byte holds the distance.
    """
    kept = np.zeros(len(at), [("hash", ">u4"), ("step", "u1")])
    kept["hash"], kept["step"] = hashes, np.diff(at, prepend=0)
    return b64encode(kept.tobytes()).decode()


def read(fingerprint: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and positions of a written fingerprint."""
    kept = np.frombuffer(b64decode(fingerprint), [("hash", ">u4"), ("step", "u1")])
    return kept["hash"].astype(np.uint32), np.cumsum(kept["step"], dtype=np.int64)


def fingerprints(docs: DataFrame) -> DataFrame:
    """Add ``fingerprint`` to documents: the text of their kept hashes and positions.

    Null texts count as empty and have an empty fingerprint; repeated rows have
    equal ones. A column of that name is replaced.
    """

    @F.pandas_udf("string")
    def winnowed(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: written(*winnow(text)))

    return docs.withColumn("fingerprint", winnowed(F.coalesce("text", F.lit(""))))


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Jaccard similarity of two fingerprints' distinct hashes; 1 if both are empty."""
    a, b = np.unique(a), np.unique(b)
    both = len(np.intersect1d(a, b, assume_unique=True))
    union = len(a) + len(b) - both
    return both / union if union else 1.0


def beside_next(docs: DataFrame) -> DataFrame:
    """Deal documents into sorted blocks that also hold the following document.

    Blocks are ranges of doc_id between quantiles. The first document of each
    block is sent to the block before as well (of the first, to the last), so
    every document finds its successor in its own block and texts are shuffled
    once. Adds ``place``: twice the block, plus 1 for such a visiting row.
    """
    rows = docs.count()
    blocks = min(MOST_BLOCKS, max(1, math.ceil(rows / ROWS_PER_BLOCK)))
    shares = [i / blocks for i in range(blocks)]
    cut = docs.agg(F.min("doc_id"), F.percentile_approx("doc_id", shares, 10 * blocks)).first()
    bounds = np.array(sorted({cut[0], *(cut[1] or [])} - {None}) or [0])

    @F.pandas_udf("array<int>")
    def places(ids: pd.Series) -> pd.Series:
        known = ids.fillna(bounds[0]).to_numpy(np.int64)
        block = np.searchsorted(bounds, known, "right") - 1
        first = known == bounds[block]
        return pd.Series(
            [[2 * b, 2 * ((b - 1) % len(bounds)) + 1] if f else [2 * b] for b, f in zip(block, first, strict=True)]
        )

    return (
        docs.withColumn("place", F.explode(places("doc_id")))
        .withColumn("_block", F.shiftright("place", 1))
        .repartition("_block")
        .sortWithinPartitions("place", "doc_id", "text")
        .drop("_block")
    )
