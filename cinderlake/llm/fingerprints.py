"""Near-duplicate components by SimHash, found with the anchors of a covering code.

A text's fingerprint has one bit for each of 64 votes of its three-word shingles. Two
fingerprints are linked if at most three bits differ. To find such pairs without
comparing all, every fingerprint is copied to nearby anchors, and only those that meet
at an anchor are compared.

The anchors are the words of a covering code: two binary Golay codes side by side, on
46 of the 64 bits. Every possible 23-bit half lies within three bits of exactly one
Golay word, so the covering radius is three in each half. Between two fingerprints three
bits apart lies a point at most two bits from either. Its anchor is thus within the
covering radius plus two of both, and copying to all anchors that near misses no pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinderlake.llm.repeats import _text
from cinderlake.operators.graph import connected_components

#: Generator polynomial of the binary Golay code of length 23, x^11 + x^9 + x^7 + x^6 + x^5 + x + 1.
_GOLAY = 0b101011100011
_LENGTH, _RADIUS = 23, 3
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def simhash(raw: bytes, size: int = 3) -> int:
    """The fingerprint of a UTF-8 text: the majority of its shingles' XXH64 values (seed 42), bit by bit."""
    words = raw.translate(_LOWER).split()
    if not words:
        return 0
    size = min(size, len(words))
    text = b" ".join(words)
    end = np.cumsum([len(w) + 1 for w in words]) - 1
    start = np.concatenate(([0], end[:-1] + 1))
    count = len(words) - size + 1
    votes = np.zeros(64, np.int64)
    for low in range(0, count, 1 << 14):
        spans = zip(start[low:min(count, low + (1 << 14))].tolist(), end[low + size - 1:].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(text[a:b], 42) for a, b in spans], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > count, bitorder="little").tobytes(), "little")


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit words modulo the Golay polynomial; code words have remainder zero."""
    words = words.astype(np.int64)
    for bit in range(_LENGTH - 1, 10, -1):
        words = np.where(words >> bit & 1, words ^ (_GOLAY << (bit - 11)), words)
    return words


@lru_cache(maxsize=4)
def _flips(beyond: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each syndrome, the bit flips that lead to a code word at most the radius plus ``beyond`` away.

    (first entry of each syndrome, flips, how far beyond the radius each one is), nearest first.
    """
    flips = np.array([sum(1 << b for b in bits) for n in range(_RADIUS + beyond + 1) for bits in combinations(range(_LENGTH), n)])
    excess = np.maximum(np.bitwise_count(flips).astype(np.int64) - _RADIUS, 0)
    syndrome = _syndromes(flips)
    order = np.lexsort((excess, syndrome))
    return np.searchsorted(syndrome[order], np.arange((1 << 11) + 1)), flips[order], excess[order]


def _near(words: np.ndarray, beyond: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Golay words near each 23-bit word: (index of the word, Golay word, distance beyond the radius)."""
    first, flips, excess = _flips(beyond)
    syndrome = _syndromes(words)
    count = first[syndrome + 1] - first[syndrome]
    of = np.repeat(np.arange(len(words)), count)
    at = np.arange(len(of)) - np.repeat(np.cumsum(count) - count, count) + first[syndrome[of]]
    return of, words[of].astype(np.int64) ^ flips[at], excess[at]


def anchors(prints: np.ndarray, beyond: int) -> tuple[np.ndarray, np.ndarray]:
    """Anchors at most ``beyond`` bits outside the covering radius of each fingerprint: (index, anchor)."""
    mask = np.uint64((1 << _LENGTH) - 1)
    of, low, spent = _near(prints & mask, beyond)
    again, high, more = _near((prints >> np.uint64(_LENGTH) & mask), beyond)
    first = np.searchsorted(again, np.arange(len(prints) + 1))
    count = np.diff(first)[of]
    left = np.repeat(np.arange(len(of)), count)
    right = np.arange(len(left)) - np.repeat(np.cumsum(count) - count, count) + first[of[left]]
    close = spent[left] + more[right] <= beyond
    left, right = left[close], right[close]
    return of[left], low[left] << _LENGTH | high[right]


def _forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what the links (a, b) connect, at most one for each end."""
    nodes, ends = np.unique(np.concatenate((a, b)), return_inverse=True)
    a, b = ends[:len(a)], ends[len(a):]
    label = np.arange(len(nodes))
    while True:
        least = np.minimum(label[a], label[b])
        new = label.copy()
        for end in (a, b, label[a], label[b]):
            np.minimum.at(new, end, least)
        new = new[new]
        if (new == label).all():
            break
        label = new
    moved = np.flatnonzero(label != np.arange(len(nodes)))
    return nodes[moved], nodes[label[moved]]


def close_pairs(key: np.ndarray, prints: np.ndarray, bits: int, most: int = 2_000_000) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints under the same key that differ in at most ``bits`` bits.

    Rows are sorted by key. Every pair is compared, but only links that connect the same
    fingerprints are returned, so a dense group gives no more links than it has members.
    """
    found = [(np.zeros(0, np.uint64),) * 2]
    held, step = 0, 1
    at = np.arange(len(key) - 1)
    while True:
        at = at[at + step < len(key)]
        at = at[key[at] == key[at + step]]
        if not len(at):
            break
        hit = at[np.bitwise_count(prints[at] ^ prints[at + step]) <= bits]
        found.append((prints[hit], prints[hit + step]))
        held, step = held + len(hit), step + 1
        if held > most:
            found = [_forest(*(np.concatenate(c) for c in zip(*found)))]
            held = 0
    return _forest(*(np.concatenate(c) for c in zip(*found)))


def _region(prints: np.ndarray) -> pa.Array:
    """The Golay word nearest to the second half of each fingerprint: close fingerprints mostly share it."""
    return pa.array(_near(prints >> np.uint64(_LENGTH) & np.uint64((1 << _LENGTH) - 1), 0)[1])


def merge_links(batches: Iterator[pa.RecordBatch], most: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """As few links (one, two, region) as connect what the given ones connect, in blocks of bounded size."""
    held = np.zeros((2, 0), np.int64)
    for batch in chain(batches, [None]):
        if batch is not None:
            held = np.concatenate((held, [batch.column(k).to_numpy(zero_copy_only=False) for k in range(2)]), axis=1)
        if batch is None or held.shape[1] > most:
            one, two = _forest(*held.view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(one.view(np.int64)), pa.array(two.view(np.int64)), _region(two)], ["one", "two", "region"])
            held = held[:, :0]


def fingerprint_components(docs: DataFrame, bits: int = 3, size: int = 3, together: int = 20_000) -> DataFrame:
    """``docs(doc_id, text)`` -> ``(doc_id, fingerprint, component_id)``, one row per row.

    ``fingerprint`` is in hexadecimal digits, and ``component_id`` is the smallest
    ``doc_id`` that can be reached over fingerprints with at most ``bits`` differing bits.
    Words are split at ASCII white space, and only A to Z are lower-cased. A text with
    fewer than ``size`` words is one shingle. Null and blank texts have the fingerprint
    zero, which links like any other. Rows without an id link nothing; they get the
    component of their fingerprint, if a row with an id has it too. Other columns are ignored.

    An anchor with over ``together`` fingerprints is compared in several tasks, each with
    two parts of it, so that memory stays bounded; still every pair meets in one of them.
    Close fingerprints meet at many anchors. Their links are merged region by region, so
    that the search for components gets about one for each fingerprint, however dense a group is.
    """
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([simhash(_text(t).tobytes(), size) for t in batch.column(1)], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int64()), pa.array(found)], ["doc_id", "bits"])

    def copy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 4096):
                prints = batch.column(0).slice(low, 4096).to_numpy(zero_copy_only=False).view(np.uint64)
                of, anchor = anchors(prints, (bits + 1) // 2)
                yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(prints[of].view(np.int64))], ["anchor", "bits"])

    def comparer(limit: float):
        """Links (one, two) within each anchor; one with more rows than the limit is only reported (anchor, none, rows)."""
        def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held, let_go = np.zeros((3, 0), np.int64), 0
            for batch in chain(batches, [None]):
                last = batch is None
                if not last:
                    held = np.concatenate((held, [batch.column(k).to_numpy(zero_copy_only=False) for k in range(3)]), axis=1)
                new = np.flatnonzero((held[:2, 1:] != held[:2, :-1]).any(axis=0)) + 1
                cut = held.shape[1] if last else int(new.max(initial=0))  # the last anchor may go on in the next batch
                if cut:
                    rows, held = held[:, :cut], held[:, cut:]
                    first = np.concatenate(([0], new[new < cut]))
                    count = np.diff(np.append(first, cut))
                    group = np.repeat(np.arange(len(first)), count)
                    count[0] += let_go
                    let_go, many = 0, count > limit
                    few = ~many[group]
                    one, two = close_pairs(group[few], rows[2, few].view(np.uint64), bits)
                    size = np.concatenate((np.zeros(len(one), np.int64), count[many]))
                    one = np.concatenate((one, rows[0, first[many]].view(np.uint64)))
                    two = np.concatenate((two, np.zeros(many.sum(), np.uint64)))
                    yield pa.RecordBatch.from_arrays([pa.array(one.view(np.int64)), pa.array(two.view(np.int64)), _region(one), pa.array(size)],
                                                     ["one", "two", "region", "crowd"])
                if held.shape[1] > limit:
                    let_go += held.shape[1] - 1
                    held = held[:, :1]
        return compare

    def meet(rows: DataFrame, limit: float) -> DataFrame:
        return (rows.select("anchor", "part", "bits").repartition("anchor", "part").sortWithinPartitions("anchor", "part")
                .mapInArrow(comparer(limit), "one long, two long, region long, crowd long").checkpoint())

    signed = docs.select("doc_id", "text").mapInArrow(sign, "doc_id long, bits long").checkpoint()
    kinds = signed.where("doc_id IS NOT NULL").groupBy("bits").agg(F.min("doc_id").alias("first")).checkpoint()
    copies = kinds.select("bits").mapInArrow(copy, "anchor long, bits long")

    links = meet(copies.withColumn("part", F.lit(0).cast("long")), together)
    crowded = links.where("crowd > 0").select(F.col("one").alias("at"), F.ceil(2 * F.col("crowd") / together).cast("int").alias("parts"))
    links = links.where("crowd = 0")
    if not crowded.isEmpty():
        own = F.pmod(F.xxhash64("bits"), F.col("parts")).cast("int")
        others = F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda k: k != F.col("own"))
        part = F.greatest("own", "other").cast("long") * F.col("parts") + F.least("own", "other")
        links = links.unionByName(meet(copies.join(crowded, F.col("anchor") == F.col("at")).withColumn("own", own)
                                       .withColumn("other", F.explode(others)).withColumn("part", part), np.inf))
    for _ in range(2):  # by the region of one end, then of the other
        links = links.select("one", "two", "region").repartition("region").mapInArrow(merge_links, "one long, two long, region long")
    links = links.checkpoint()

    def named(side: str, name: str) -> DataFrame:
        return kinds.select(F.col("bits").alias(side), F.col("first").alias(name))

    edges = links.join(named("one", "src"), "one").join(named("two", "dst"), "two").select("src", "dst")
    groups = connected_components(edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct(), edges)
    placed = kinds.join(groups, F.col("first") == F.col("id"), "left").select(
        F.bitwise_not("bits").alias("key"), F.coalesce("component", "first").alias("component_id"))
    return signed.select("doc_id", "bits", F.bitwise_not("bits").alias("key")).join(placed, "key", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
