"""Substring deduplication on bytes with a Burrows-Wheeler transform.

A block of text slices is sorted into a suffix array and transformed. Intervals of
suffixes that share a prefix are then extended backwards, breadth first: one level
adds one byte to every prefix and fixes the borders where neighbouring suffixes
part at exactly that length. Common prefixes thus come out by increasing length.
The search starts at the anchor's length, since all slices of a block group share
that much, and stops at ``width``: borders still open then lie inside repeats.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cinderlake.llm.repeats import _text, covered, ranges, repeated_windows
from cinderlake.llm.windows import prefix_sums, span_hash


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Positions of a byte text, sorted by the ``depth`` bytes that follow; ties in any order."""
    n = len(text)
    padded = np.concatenate((text, np.zeros(8, np.uint8)))
    key = np.zeros(n, np.uint64)
    for k in range(8):
        key = key << np.uint64(8) | padded[k:k + n]
    order = np.argsort(key)
    key = key[order]
    starts = np.concatenate(([True], key[1:] != key[:-1], [True]))
    slot = np.arange(n)
    rank = np.zeros(n + depth, np.int64)  # the end of the text ranks first
    rank[order] = np.maximum.accumulate(np.where(starts[:-1], slot, 0)) + 1
    known = 8
    while known < depth:
        tied = np.flatnonzero(~(starts[:-1] & starts[1:]))
        if not len(tied):
            break
        step = min(known, depth - known)
        own = order[tied]
        key = rank[own] * (n + 1) + rank[own + step]
        by_key = np.argsort(key)
        order[tied], key = own[by_key], key[by_key]
        starts[tied] = np.concatenate(([True], key[1:] != key[:-1]))
        rank[order[tied]] = np.maximum.accumulate(np.where(starts[:-1], slot, 0))[tied] + 1
        known += step
    return order


def long_repeats(text: np.ndarray, least: int, width: int) -> np.ndarray:
    """Positions whose next ``width`` bytes also start elsewhere; byte 0 parts the slices.

    Each slice must end in a 0. Starts with a 0 among their next ``width`` bytes
    never count. Prefixes shorter than ``least`` are not derived.
    """
    n = len(text)
    order = suffix_order(text, width)
    sums = prefix_sums(np.concatenate((text, np.zeros(width, np.uint8))).astype(np.uint64))
    parts = []
    for length in (least - 1, least):
        content = span_hash(sums, order, order + length)
        parts.append(np.concatenate(([True], content[1:] != content[:-1], [True])))
    shorter, border = parts
    before = text[order - 1]
    back = np.empty(n, np.int64)  # where each suffix goes when the byte before it is added
    back[np.argsort(before, kind="stable")] = np.arange(n)
    first = np.maximum.accumulate(np.where(border[:-1], np.arange(n), 0))
    high = np.flatnonzero(border & ~shorter)  # right borders at exactly least - 1
    low = first[high - 1]
    for _ in range(least, width):
        size = high - low
        if not len(size):
            break
        owner = np.repeat(np.arange(len(size)), size)
        inside = np.arange(len(owner)) + np.repeat(low - (np.cumsum(size) - size), size)
        letter = before[inside]
        owner, inside, letter = owner[letter > 0], inside[letter > 0], letter[letter > 0]
        there = back[inside]
        by_place = np.argsort(there)
        there, tag = there[by_place], (owner * 256 + letter)[by_place]
        ends = np.flatnonzero(np.append(tag[1:] != tag[:-1], [True])) if len(tag) else np.zeros(0, np.int64)
        low = there[np.concatenate(([0], ends[:-1] + 1))] if len(ends) else ends
        high = there[ends] + 1
        fresh = ~border[high]
        low, high = low[fresh], high[fresh]
        border[high] = True
    last = np.flatnonzero(text == 0)
    whole = last[np.searchsorted(last, order)] - order >= width
    joined = ~border[1:-1] & whole[1:] & whole[:-1]
    return order[np.concatenate(([False], joined)) | np.concatenate((joined, [False]))]


def remove_repeated_bytes(docs: DataFrame, width: int = 200, gram: int = 64) -> DataFrame:
    """``docs(doc_id, text)`` -> ``(doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept)``, one row per row.

    Every byte that lies in a ``width``-byte string which also starts anywhere else in
    the corpus is removed, the first occurrence as well. Matches overlap but never
    cross documents. ``kept`` holds the remaining bytes, which may end inside a
    character. A null text counts as empty. ``doc_id`` is taken to be unique: rows that
    share id and text are treated alike, and rows without an id are kept whole.
    """
    def settle(pieces: list[np.ndarray], doc: np.ndarray, start: np.ndarray, copies: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        end = np.zeros(1, np.uint8)
        sizes = np.array([len(p) + 1 for p in pieces])
        begin = np.cumsum(sizes) - sizes
        flags = np.zeros(sizes.sum(), bool)
        flags[long_repeats(np.concatenate([x for p in pieces for x in (p + np.uint8(1), end)]), gram, width)] = True
        for k in np.flatnonzero(copies == 1):  # all copies are settled already
            own = flags[begin[k]:begin[k] + sizes[k] - width]
            if own.any():
                yield k, own

    def rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            for text, windows in zip(batch.column(1), batch.column(2).to_pylist()):
                raw = _text(text)
                gone = covered(len(raw), width, windows or [])
                kept = raw[~gone].tobytes()
                rows.append((len(raw), int(gone.sum()), len(ranges(gone)[0]), hashlib.sha256(kept).hexdigest(), kept))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds))],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    repeats = repeated_windows(docs, False, width, gram, settle, keep_first=False)
    return (docs.select(docs["doc_id"].cast("long").alias("doc_id"), "text").join(repeats, "doc_id", "left")
            .mapInArrow(rest, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"))
