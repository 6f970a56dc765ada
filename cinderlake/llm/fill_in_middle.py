"""Fill-in-the-middle training texts: cut a document in three and move the middle to the end.

Cuts are drawn as ranks among a text's units (characters or words). An indexable skip
list finds the byte where a unit starts: each node of its express lanes knows how many
units and how many code points begin under it. A search descends from the widest lane
and adds up the widths it passes, so it reaches the exact rank, and the number of code
points before it, after a few steps in a text of any length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinderlake.llm.repeats import _text

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"


class SkipList:
    """Finds units of a UTF-8 text by rank.

    The bottom lane has a node for each byte, and a node of each lane above covers
    ``fan`` nodes of the lane below. The text never changes, so the lanes are evenly spaced.
    """

    def __init__(self, raw: np.ndarray, words: bool = False, fan: int = 64):
        points = (raw & 0xC0) != 0x80
        starts = points
        if words:  # a word and the white space behind it are one unit, and so is white space that opens the text
            blank = (raw == 32) | ((raw >= 9) & (raw <= 13))
            starts = ~blank & np.concatenate(([True], blank[:-1]))
            starts[:1] = True
        self.size, self.fan = len(raw), fan
        lanes = [starts[None]] if starts is points else [np.stack((starts, points))]
        while lanes[-1].shape[1] > fan:
            lower = lanes[-1]
            whole = lower.shape[1] // fan * fan
            widths = lower[:, :whole].reshape(len(lower), -1, fan).sum(axis=2, dtype=np.int64)
            rest = lower[:, whole:].sum(axis=1, dtype=np.int64)
            lanes.append(np.concatenate((widths, rest[:, None]), axis=1) if whole < lower.shape[1] else widths)
        self.lanes = lanes[::-1]
        self.units, self.points = (int(n) for n in self.lanes[0][[0, -1]].sum(axis=1, dtype=np.int64))

    def find(self, rank: int) -> tuple[int, int]:
        """Where the unit of that rank starts: (bytes, code points) before it. The rank past the last one is the end."""
        if rank >= self.units:
            return self.size, self.points
        node = passed = points = 0
        for lane in self.lanes:
            here = lane[:, node * self.fan:(node + 1) * self.fan] if lane is not self.lanes[0] else lane
            ahead = np.cumsum(here[0], dtype=np.int64)
            step = int(np.searchsorted(ahead, rank - passed, side="right"))
            if step:
                passed += int(ahead[step - 1])
                points += int(here[-1, :step].sum(dtype=np.int64))
            node = (node * self.fan if lane is not self.lanes[0] else 0) + step
        return node, points


def fill_in_middle(docs: DataFrame, seed: int = 1, plain: int = 10, suffix_first: int = 20, words: bool = False) -> DataFrame:
    """``docs(doc_id, text)`` -> ``(doc_id, n, form, prefix_chars, middle_chars, output)``, one row per row.

    ``n`` is the number of units, which are code points, or words if ``words`` is set.
    ``form`` tells how ``output`` is built: ``psm`` is prefix, suffix, middle, each behind
    its mark (``<P>``, ``<S>``, ``<M>``); ``spm`` has the suffix first; ``plain`` is the text
    as it is. ``plain`` percent of the documents stay plain, and ``suffix_first`` percent
    of the others are ``spm``. Empty texts and those that hold a mark stay plain too.

    Draws depend on seed and ``doc_id`` alone: rows with the same id get the same ones, and
    rows without an id share the draws of an empty id. A null text counts as
    empty. Other columns are ignored. :func:`restored` gives the text back.
    """
    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary())
            columns = [pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)]
            columns[-1] = columns[-1].view(pa.string())
            return pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

        for batch in batches:
            rows: list[tuple] = []
            held = 0
            for doc, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                raw = _text(value)
                text = raw.tobytes()
                units = SkipList(raw, words)
                digest = hashlib.sha256(f"{seed}:{'' if doc is None else doc}".encode()).digest()
                draw = [int.from_bytes(digest[k:k + 4], "big") for k in (0, 4, 8, 12)]
                if not text or draw[2] % 100 >= 100 - plain or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
                    rows.append((doc, units.units, "plain", None, None, text))
                else:
                    (a, before), (b, upto) = (units.find(r) for r in sorted(d % (units.units + 1) for d in draw[:2]))
                    head, tail = PREFIX + text[:a], SUFFIX + text[b:]
                    form, first, second = ("spm", tail, head) if draw[3] % 100 < suffix_first else ("psm", head, tail)
                    rows.append((doc, units.units, form, before, upto - before, first + second + MIDDLE + text[a:b]))
                held += len(text)
                if held > 1 << 25:
                    yield batch_of(rows)
                    rows, held = [], 0
            yield batch_of(rows)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        turn, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(output: Column, form: Column) -> Column:
    """The text that :func:`fill_in_middle` turned into ``output``."""
    parts = F.split(output, "<[PSM]>")  # the first one is empty: a mark opens the output
    prefix, suffix = F.when(form == "psm", parts[1]).otherwise(parts[2]), F.when(form == "psm", parts[2]).otherwise(parts[1])
    return F.when(form == "plain", output).otherwise(F.concat(prefix, parts[3], suffix))
