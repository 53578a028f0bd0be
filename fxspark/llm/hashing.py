"""Vectorised hashes of substrings, k-grams and words of one text.

All hashes are polynomials modulo 2**64 over prefix sums, so that any
substring's hash costs the same whatever its length.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_ONE_PASS = 1 << 22


class _Powers:
    """Powers of the base and of its inverse, grown on demand."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def of(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, 2 * len(cls.up), 1 << 16)
            for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(cls, name, np.cumprod(steps, dtype=np.uint64))
        return cls.up, cls.down


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of each 64-bit number."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def prefix_sums(codes: np.ndarray) -> np.ndarray:
    """Sums from which ``span_hashes`` takes the hash of any span."""
    up, _ = _Powers.of(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * up[: len(codes)], out=sums[1:])
    return sums


_SECOND = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def second_codes(codes: np.ndarray) -> np.ndarray:
    """Other numbers for bytes, so that ``prefix_sums`` of them gives a second, independent hash."""
    return _SECOND[codes]


def span_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the spans [start, end); equal spans have equal hashes."""
    _, down = _Powers.of(len(sums))
    return mix((sums[end] - sums[start]) * down[start])


def gram_hashes(sums: np.ndarray, k: int) -> np.ndarray:
    """Hashes of all spans of length ``k``, by start."""
    n = max(0, len(sums) - k)
    _, down = _Powers.of(len(sums))
    return mix((sums[k:] - sums[:n]) * down[:n]) if n else np.zeros(0, np.uint64)


def window_minima(hashes: np.ndarray, w: int) -> np.ndarray:
    """For every window of ``w`` hashes the place of its minimum.

    The rightmost of equal minima counts, so the place within a window depends
    on that window alone. Hashes are compared by their upper 40 bits.
    """
    n = len(hashes) - w + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    low = np.uint64((1 << 24) - 1)
    found = []
    for at in range(0, n, _ONE_PASS):
        part = hashes[at : at + _ONE_PASS + w - 1]
        least = (part & ~low) | (low - np.arange(len(part), dtype=np.uint64))
        width = 1
        while 2 * width <= w:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        if width < w:
            least = np.minimum(least[: len(least) - (w - width)], least[w - width :])
        found.append(at + (low - (least & low)).astype(np.int64))
    return np.concatenate(found)


def _word_bytes() -> tuple[np.ndarray, np.ndarray]:
    lower = np.arange(256, dtype=np.uint8)
    lower[65:91] += 32
    inside = np.zeros(256, bool)
    inside[48:58] = inside[97:123] = inside[128:] = True
    return lower, inside


_LOWER, _INSIDE = _word_bytes()


def word_hashes(text: str | None) -> np.ndarray:
    """Hashes of a text's words, in order.

    A word is a run of digits, letters a to z (A to Z count as lower case) and
    characters beyond ASCII. Null and empty texts have none.
    """
    if not text:
        return np.zeros(0, np.uint64)
    codes = _LOWER[np.frombuffer(text.encode("utf-8", "replace"), np.uint8)]
    inside = np.zeros(len(codes) + 2, np.int8)
    inside[1:-1] = _INSIDE[codes]
    edge = np.flatnonzero(np.diff(inside))
    return span_hashes(prefix_sums(codes), edge[::2], edge[1::2])
