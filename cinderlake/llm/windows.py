"""Vectorised hashing of fixed-length windows over sequences of symbols.

Substring operators ask which windows of ``width`` consecutive symbols (bytes or
words) occur more than once in a corpus. Comparing every window would move
the corpus many times over, so consecutive windows are grouped into *runs* that
share an anchor: the smallest hash among the ``gram``-symbol grams inside the
window. The anchor depends on the window's content alone, so equal windows
always lie in runs with equal anchors, wherever they occur. A run ends where the
anchor's gram leaves the window, so no window repeats within a run.
"""

from __future__ import annotations

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_MIX2 = np.uint64(0x94D049BB133111EB)
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * _MIX
    x = (x ^ (x >> np.uint64(27))) * _MIX2
    return x ^ (x >> np.uint64(31))


def _power(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(max(n, 1 << 16), base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0][:n], _powers[1][:n]


def prefix_sums(symbols: np.ndarray) -> np.ndarray:
    """Running polynomial sums of a symbol sequence, from which span_hash reads any span."""
    up, _ = _power(len(symbols))
    out = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(symbols * up, out=out[1:])
    return out


def span_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of the spans [start, end), equal for equal content."""
    _, down = _power(len(sums))
    return mix((sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64))


def sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` consecutive values."""
    span = 1
    while span * 2 <= width:
        x = np.minimum(x[:-span], x[span:])
        span *= 2
    return x if span == width else np.minimum(x[: len(x) - (width - span)], x[width - span:])


def runs(symbols: np.ndarray, width: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows that share an anchor: (first window, windows, anchor, content hash).

    Empty for sequences shorter than ``width``. A run holds at most
    ``width - gram + 1`` windows, so its content is shorter than two windows.
    """
    count, spread = len(symbols) - width + 1, width - gram + 1
    if count < 1:
        none = np.zeros(0, np.int64)
        return none, none, none.astype(np.uint64), none.astype(np.uint64)
    sums = prefix_sums(symbols)
    _, down = _power(len(sums))
    grams = mix((sums[gram:] - sums[:-gram]) * down[: len(sums) - gram])
    anchors = sliding_min(grams, spread)
    leaves = grams[: count - 1] == anchors[:-1]  # the anchor's first gram opens the window
    first = np.flatnonzero(np.concatenate(([True], leaves | (anchors[1:] != anchors[:-1]))))
    size = np.diff(np.append(first, count))
    return first, size, anchors[first], span_hash(sums, first, first + size + width - 1)


def word_symbols(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of a text's bytes, split at ASCII white space: (start, end, 64-bit hash)."""
    blank = np.ones(len(raw) + 2, bool)
    blank[1:-1] = (raw == 32) | ((raw >= 9) & (raw <= 13))
    edges = np.flatnonzero(blank[1:] != blank[:-1])
    start, end = edges[::2], edges[1::2]
    return start, end, span_hash(prefix_sums(raw.astype(np.uint64) + np.uint64(1)), start, end)
