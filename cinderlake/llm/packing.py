"""Hierarchical packing of tokenised documents into training sequences.

Windows exist in several context sizes. A document longer than the longest
window is cut into full windows first; what remains is routed to the smallest
tier that holds it. Each tier is packed in turn, from long to short: a piece
opens a window of its tier, the gap behind it is filled with the longest pieces
of the shorter tiers that fit, and where none fits, one piece is cut. Every
window is full, so nothing is padded. Finished windows are dealt to step groups
by their attention cost, so that the steps of a run take about equally long.

Packing works within each input partition, in blocks of bounded size, so no token
crosses the network.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from cinderlake.llm.tokens import text_encoder, tokenizer_path

SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
          "sequence_length long, step_group long")


class Piece(NamedTuple):
    doc: int
    start: int
    length: int


class Shelf:
    """Pieces by length; a bit per length finds the longest one that fits a gap."""

    def __init__(self) -> None:
        self.by_length: dict[int, list[Piece]] = {}
        self.lengths = 0

    def put(self, piece: Piece) -> None:
        self.by_length.setdefault(piece.length, []).append(piece)
        self.lengths |= 1 << piece.length

    def take(self, most: int) -> Piece | None:
        length = (self.lengths & ((2 << most) - 1)).bit_length() - 1
        if length < 1:
            return None
        found = self.by_length[length]
        piece = found.pop()
        if not found:
            self.lengths ^= 1 << length
        return piece


def pack(lengths: Iterable[int], longest: int) -> list[list[Piece]]:
    """Full windows for documents of these lengths.

    ``longest`` is a power of two, and each window's size is one as well: the
    last pieces are cut into ever shorter windows, so none is left or padded.
    """
    windows: list[list[Piece]] = []
    shelf = Shelf()
    total = 0
    for doc, length in enumerate(lengths):
        full = length - length % longest
        windows += [[Piece(doc, at, longest)] for at in range(0, full, longest)]
        if length > full:
            shelf.put(Piece(doc, full, length - full))
            total += length - full
    while total:
        piece = shelf.take(longest)
        size = 1 << (piece.length - 1).bit_length()  # the tier that the piece was routed to
        if total < size:
            size = 1 << (total.bit_length() - 1)
        window, gap = [], size
        while gap:
            piece = piece or shelf.take(gap) or shelf.take(longest)
            if piece.length > gap:
                shelf.put(Piece(piece.doc, piece.start + gap, piece.length - gap))
                piece = piece._replace(length=gap)
            window.append(piece)
            gap -= piece.length
            piece = None
        windows.append(window)
        total -= size
    return windows


def step_groups(windows: list[list[Piece]], size: int) -> list[int]:
    """A group for each window: groups get windows of all costs, dealt to and fro."""
    groups = max(1, len(windows) // size)
    order = sorted(range(len(windows)), key=lambda k: -sum(p.length ** 2 for p in windows[k]))
    out = [0] * len(windows)
    for rank, k in enumerate(order):
        lap, at = divmod(rank, groups)
        out[k] = at if lap % 2 == 0 else groups - 1 - at
    return out


def pack_documents(docs: DataFrame, longest: int = 2048, end_id: int = 1, step_size: int = 64,
                   block_tokens: int = 4_000_000, tokenizer: str | None = None) -> DataFrame:
    """``docs(doc_id, text)`` -> one row per piece of a document in a sequence.

    A document's tokens are its text's ids and then ``end_id``; a null or empty
    text leaves the end id alone. Every token lies in exactly one piece.
    ``start`` counts the document's tokens before the piece and ``offset`` the
    sequence's. Sequence lengths are powers of two up to ``longest``, without
    padding. Repeated rows are packed each on its own; other columns are ignored.
    """
    if longest & (longest - 1) or longest < 1:
        raise ValueError("the longest window must be a power of two")
    path = tokenizer_path(tokenizer)
    end = end_id.to_bytes(4, "little")

    def emit(ids: list[bytes], names: list[int], made: list[int]) -> pa.RecordBatch:
        windows = pack([len(x) // 4 for x in ids], longest)
        base = TaskContext.get().partitionId() << 36
        rows = []
        for number, (window, group) in enumerate(zip(windows, step_groups(windows, step_size)), made[0]):
            offset, size = 0, sum(p.length for p in window)
            for p in window:
                own = ids[p.doc]
                rows.append((names[p.doc], p.start, p.length, zlib.crc32(own[4 * p.start:4 * (p.start + p.length)]),
                             len(own) // 4, base + number, offset, size, base + made[1] + group))
                offset += p.length
        made[0] += len(windows)
        made[1] += max(1, len(windows) // step_size)
        names_out = [part.split()[0] for part in SCHEMA.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names_out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, ids, names, held, made = text_encoder(path), [], [], 0, [0, 0]
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                new = [x + end for x in encoder.encode_all([t or "" for t in part.column(1).to_pylist()])]
                ids += new
                names += part.column(0).to_pylist()
                held += sum(map(len, new)) // 4
                if held >= block_tokens:
                    yield emit(ids, names, made)
                    ids, names, held = [], [], 0
        if ids:
            yield emit(ids, names, made)

    return docs.select("doc_id", "text").mapInArrow(run, SCHEMA)
