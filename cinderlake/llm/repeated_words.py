"""Substring deduplication on words with prefix-partitioned suffix trees.

Suffixes are split by growing prefixes until each group fits in memory: first by the
words of their anchor, and for very common anchors by the whole window. Inside a
group the tree is built from the root down. Each level splits the nodes by the next
word; nodes with one suffix are leaves and drop out. The internal nodes that are
left at ``width`` words are the repeats, and all of their suffixes but the first go.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StringType, StructField, StructType

from cinderlake.llm.repeats import _text, covered, ranges, repeated_windows
from cinderlake.llm.windows import word_symbols


def deep_nodes(symbols: np.ndarray, suffixes: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes below internal nodes of string depth ``depth``, and each one's node."""
    _, letters = np.unique(symbols, return_inverse=True)
    node, most = np.zeros(len(suffixes), np.int64), int(letters.max(initial=0)) + 1
    for level in range(depth):
        _, node, size = np.unique(node * most + letters[suffixes + level], return_inverse=True, return_counts=True)
        inner = size[node] > 1
        suffixes, node = suffixes[inner], node[inner]
    return suffixes, node


def cut_words(text: bytes, start: np.ndarray, end: np.ndarray, gone: np.ndarray) -> bytes:
    """The text without the words marked ``gone`` and the white space behind them."""
    ends = np.append(start[1:], len(text))
    kept, at = [], 0
    for a, b in zip(*ranges(gone)):
        kept.append(text[at:start[a]])
        at = int(ends[b - 1])
    return b"".join(kept) + text[at:]


def remove_repeated_words(docs: DataFrame, width: int = 20, gram: int = 8, carry: tuple[str, ...] = ()) -> DataFrame:
    """``docs(doc_id, text)`` -> ``(doc_id, n_words, n_removed, kept_sha256, kept_text)``, one row per row.

    Every window of ``width`` words that also starts earlier in the corpus (in a
    smaller ``doc_id``, or before in the same document) loses its words. The hash is
    that of the kept words, joined by single blanks; ``kept_text`` keeps their white
    space, so a text without repeats stays as it is. The columns named in ``carry``
    follow. Words are split at ASCII white space. Null and empty texts have no words. ``doc_id`` is taken to be unique: rows that
    share id and text are treated alike, and rows without an id are kept whole.
    """
    def settle(pieces: list[np.ndarray], doc: np.ndarray, start: np.ndarray, copies: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        sizes = np.array([len(p) for p in pieces])
        windows = sizes - width + 1
        begin = np.cumsum(sizes) - sizes
        piece = np.repeat(np.arange(len(pieces)), windows)
        within = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
        found, node = deep_nodes(np.concatenate(pieces), begin[piece] + within, width)
        own = np.searchsorted(begin, found, "right") - 1
        at = found - begin[own]
        order = np.lexsort((start[own] + at, doc[own], node))
        later = order[1:][node[order][1:] == node[order][:-1]]
        later = later[np.argsort(own[later], kind="stable")]
        for k, group in zip(*_groups(own[later], at[later])):
            flags = np.zeros(windows[k], bool)
            flags[group] = True
            yield k, flags

    def rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            for text, windows in zip(batch.column(1), batch.column(2).to_pylist()):
                raw = _text(text)
                start, end, _ = word_symbols(raw)
                gone = covered(len(start), width, windows or [])
                data = raw.tobytes()
                kept = b" ".join([data[a:b] for a, b in zip(start[~gone].tolist(), end[~gone].tolist())])
                rows.append((len(start), int(gone.sum()), hashlib.sha256(kept).hexdigest(), cut_words(data, start, end, gone).decode()))
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)), *batch.columns[3:]],
                schema.names)

    schema = StructType([StructField("doc_id", LongType()), StructField("n_words", LongType()), StructField("n_removed", LongType()),
                         StructField("kept_sha256", StringType()), StructField("kept_text", StringType()), *(docs.schema[c] for c in carry)])
    repeats = repeated_windows(docs, True, width, gram, settle, keep_first=True)
    return (docs.select(docs["doc_id"].cast("long").alias("doc_id"), "text", *carry).join(repeats, "doc_id", "left")
            .select("doc_id", "text", "windows", *carry).mapInArrow(rest, schema))


def _groups(keys: np.ndarray, values: np.ndarray) -> tuple[list[int], list[np.ndarray]]:
    """Distinct sorted keys with the values of each."""
    if not len(keys):
        return [], []
    cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
    return keys[np.concatenate(([0], cuts))].tolist(), np.split(values, cuts)
