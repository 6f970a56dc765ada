"""Finding windows that repeat across a corpus: the stages word and byte deduplication share.

1. Every text is cut into runs of windows that share an anchor (see ``windows``),
   and only runs whose anchor occurs again go on. Equal windows have equal anchors.
2. Runs with equal content are counted. All windows of such a copy repeat, so
   copies are settled by that count alone, however many there are.
3. Different runs that share an anchor may still have some windows in common. One
   text slice for each distinct run is fetched and dealt to tasks by anchor, where
   ``settle`` compares the slices of a block. Anchors with more distinct runs
   than ``crowd`` never meet in one task: their windows are counted by content.

All counts are grouped aggregates with partial sums and all look-ups are joins that
Spark can split, so no key gathers its rows in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinderlake.llm.windows import prefix_sums, runs, span_hash, word_symbols
from cinderlake.session import checkpointed

#: A window range in one number: first window, number of windows, and whether the document had it before.
_SIZE, _START = 2, 1024

Settle = Callable[[list[np.ndarray], np.ndarray, np.ndarray, np.ndarray], Iterator[tuple[int, np.ndarray]]]


def byte_symbols(raw: np.ndarray) -> np.ndarray:
    return raw.astype(np.uint64) + np.uint64(1)


def _text(value: pa.Scalar) -> np.ndarray:
    """The UTF-8 bytes of a string or binary value, without a copy; none for null."""
    found = value.as_buffer() if value.is_valid else None
    return np.frombuffer(found, np.uint8) if found is not None and found.size else np.zeros(0, np.uint8)


def _batch(columns: list[np.ndarray], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c.view(np.int64) if c.dtype == np.uint64 else c) for c in columns], names)


def ranges(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true flags."""
    edges = np.flatnonzero(np.diff(np.concatenate(([False], flags, [False])).astype(np.int8)))
    return edges[::2], edges[1::2]


def covered(length: int, width: int, windows: list[int]) -> np.ndarray:
    """Which of ``length`` symbols lie in the given window ranges."""
    found = np.array(windows, np.int64)
    change = np.zeros(length + 1, np.int64)
    start, size = found // _START, found % _START // _SIZE
    np.add.at(change, np.minimum(start, length), 1)
    np.add.at(change, np.minimum(start + size + width - 1, length), -1)
    return np.cumsum(change[:-1]) > 0


def repeated_windows(docs: DataFrame, words: bool, width: int, gram: int, settle: Settle, keep_first: bool,
                     crowd: int = 500, block: int = 1_000_000) -> DataFrame:
    """``docs(doc_id, text)`` -> ``(doc_id, windows)``, the repeated window ranges of each document.

    With ``keep_first``, the first occurrence of a window (smallest ``doc_id``, then
    start) is not among them. ``settle`` gets slices with their documents, starts
    and occurrences, and yields for a slice which of its windows repeat.
    """
    def symbols(raw: np.ndarray) -> np.ndarray:
        return word_symbols(raw)[2] if words else byte_symbols(raw)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["anchor", "content", "doc_id", "place"]
        for batch in batches:
            found: list[tuple[np.ndarray, ...]] = []
            held = 0
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                start, size, anchor, content = runs(symbols(_text(text)), width, gram)
                if len(start):
                    again = np.ones(len(start), np.int64)
                    again[np.unique(content, return_index=True)[1]] = 0
                    found.append((anchor, content, np.full(len(start), doc), start * _START + size * _SIZE + again))
                    held += len(start)
                if held > 50_000:
                    yield _batch([np.concatenate(c) for c in zip(*found)], names)
                    found, held = [], 0
            if found:
                yield _batch([np.concatenate(c) for c in zip(*found)], names)

    def flipped(name: str):  # a key of its own: Spark then shuffles both sides of a join and can split hot keys
        return F.bitwise_not(F.col(name)).alias("key")

    docs = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    every = docs.mapInArrow(scan, "anchor long, content long, doc_id long, place long")
    common = every.groupBy("anchor").count().where("count > 1").select(flipped("anchor"))
    near = checkpointed(every.select("*", flipped("anchor")).join(common, "key", "left_semi").drop("key"))

    kinds = near.groupBy("anchor", "content").agg(
        F.count(F.lit(1)).alias("copies"), F.min("doc_id").alias("first"),
        F.expr("min_by(place, doc_id) FILTER (WHERE place % 2 = 0)").alias("place"))
    copied = kinds.where("copies > 1").select(flipped("content"), F.col("anchor").alias("of"), "first")
    copies = near.select("*", flipped("content")).join(copied, "key").where("anchor = of")
    if keep_first:
        copies = copies.where("doc_id != first OR place % 2 = 1")

    open_kinds = F.count(F.lit(1)) if keep_first else F.sum((F.col("copies") == 1).cast("int"))
    shared = (kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds"), open_kinds.alias("open"))
              .where("kinds > 1 AND open > 0").select(flipped("anchor"), "kinds"))
    wanted = (kinds.select("*", flipped("anchor")).join(shared, "key").groupBy(F.col("first").alias("doc_id"))
              .agg(F.collect_list(F.struct("anchor", "place", "copies", "kinds")).alias("wanted")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One text slice for each wanted run; for crowded anchors, a row for each window's content."""
        names = ["anchor", "other", "doc_id", "place", "copies", "slice"]
        for batch in batches:
            rows: list[list] = [[] for _ in names]
            for doc, text, found in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
                raw = _text(text)
                starts, ends, hashes = word_symbols(raw) if words else (None, None, None)
                for w in found:
                    at, size = w["place"] // _START, w["place"] % _START // _SIZE
                    last = at + size + width - 1
                    piece = raw[starts[at]:ends[last - 1]] if words else raw[at:last]
                    if w["kinds"] <= crowd:
                        new = [[w["anchor"]], [0], [doc], [w["place"]], [w["copies"]], [piece.tobytes()]]
                    else:
                        own = hashes[at:last] if words else byte_symbols(piece)
                        k = np.arange(size)
                        pair = [span_hash(prefix_sums(x), k, k + width).view(np.int64).tolist() for x in (own, own[::-1])]
                        new = [pair[0], pair[1][::-1], [doc] * size, ((at + k) * _START + _SIZE).tolist(), [w["copies"]] * size, [None] * size]
                    for column, values in zip(rows, new):
                        column += values
                if len(rows[0]) > 20_000:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if k == 5 else pa.int64()) for k, c in enumerate(rows)], names)
                    rows = [[] for _ in names]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if k == 5 else pa.int64()) for k, c in enumerate(rows)], names)

    slices = checkpointed(docs.join(wanted, "doc_id").mapInArrow(
        cut, "anchor long, other long, doc_id long, place long, copies long, slice binary"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Settle the slices in blocks that hold all slices of each of their anchors."""
        held: list[tuple] = []

        def settled() -> pa.RecordBatch:
            pieces = [symbols(np.frombuffer(r[3], np.uint8)) if words else np.frombuffer(r[3], np.uint8) for r in held]
            doc, place, copies = (np.array([r[k] for r in held], np.int64) for k in (1, 2, 4))
            out: list[tuple[int, int]] = []
            for k, flags in settle(pieces, doc, place // _START, copies):
                for a, b in zip(*ranges(flags)):
                    out.append((doc[k], (place[k] // _START + a) * _START + (b - a) * _SIZE))
            return pa.RecordBatch.from_arrays([pa.array([r[k] for r in out], pa.int64()) for k in (0, 1)], ["doc_id", "place"])

        size = 0
        for batch in batches:
            for row in zip(*(batch.column(k).to_pylist() for k in range(5))):
                if size > block and row[0] != held[-1][0]:
                    yield settled()
                    held, size = [], 0
                held.append(row)
                size += len(row[3])
        if held:
            yield settled()

    dealt = (slices.where("slice IS NOT NULL").select("anchor", "doc_id", "place", "slice", "copies")
             .repartition("anchor").sortWithinPartitions("anchor").mapInArrow(compare, "doc_id long, place long"))
    crowded = slices.where("slice IS NULL")
    first = F.min(F.struct("doc_id", "place")) if keep_first else F.lit(None)
    many = crowded.groupBy("anchor", "other").agg(F.sum("copies").alias("seen"), first.alias("first")).where("seen > 1")
    counted = crowded.select("*", flipped("anchor")).join(
        many.select(flipped("anchor"), F.col("other").alias("of"), "first"), "key").where("other = of")
    if keep_first:
        counted = counted.where("doc_id != first.doc_id OR place != first.place")

    found = copies.select("doc_id", "place").unionByName(dealt).unionByName(counted.select("doc_id", "place"))
    return found.groupBy("doc_id").agg(F.collect_list("place").alias("windows"))
