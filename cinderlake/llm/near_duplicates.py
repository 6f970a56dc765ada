"""Near-duplicate groups by weighted MinHash: darts thrown into element regions.

A document is a weighted set: its five-word shingles with their counts. Each element
owns a strip of the plane, weight along one axis and time along the other, and
hash-seeded darts fall on the strips at an even rate. A document sees the darts
below its weights. Every dart names one signature coordinate, and a coordinate keeps
its earliest dart. Two documents then agree in a coordinate with a probability equal
to their weighted Jaccard similarity. The number of darts a document needs depends on
the signature's length and not on its own, so long texts cost little.

Bands of coordinates give buckets. Each bucket member is first compared exactly with
the bucket's leader, and similar documents are linked into groups. That settles all
buckets whose members then share a group. In the others, members of different
groups are compared as well, by matrix products over blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinderlake.llm.repeats import _text
from cinderlake.llm.windows import mix, prefix_sums, span_hash, word_symbols
from cinderlake.operators.graph import connected_components

#: Time is cut into intervals, each as long as all before it; the first one is this long.
_FIRST = 2.0 ** -12


def shingles(raw: np.ndarray, size: int = 5) -> np.ndarray:
    """Hashes of all runs of ``size`` words; a shorter text is one shingle, a blank one has none."""
    words = word_symbols(raw)[2]
    size = min(size, len(words))
    start = np.arange(len(words) - size + 1 if size else 0)
    return span_hash(prefix_sums(words), start, start + size)


def _unit(x: np.ndarray) -> np.ndarray:
    return (x >> np.uint64(11)) * 2.0 ** -53


@lru_cache(maxsize=64)
def _poisson(mean: float) -> np.ndarray:
    """Distribution function at 0, 1, 2 and so on."""
    k = np.arange(1, int(mean + 12 * mean ** 0.5 + 20))
    return np.cumsum(np.exp(-mean + np.concatenate(([0.0], np.cumsum(np.log(mean / k))))))


def _darts(owner: np.ndarray, element: np.ndarray, weight: np.ndarray, until: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Darts that each set sees before its time ``until``: (set, dart, time)."""
    cells = np.ceil(weight).astype(np.int64)  # strips are cut into cells of one unit of weight
    row = np.repeat(np.arange(len(element)), cells)
    cell = np.arange(len(row)) - np.repeat(np.cumsum(cells) - cells, cells)
    seed = mix(element[row] + mix(cell.astype(np.uint64)))
    out: list[tuple[np.ndarray, ...]] = []
    start, length, band = 0.0, _FIRST, 0
    while len(row):
        here = mix(seed + np.uint64(2 * band + 1))
        number = np.searchsorted(_poisson(length), _unit(here))
        hit = np.repeat(np.arange(len(row)), number)
        count = np.arange(len(hit)) - np.repeat(np.cumsum(number) - number, number)
        dart = mix(here[hit] + mix(count.astype(np.uint64) + np.uint64(7)))
        time = start + length * _unit(mix(dart + np.uint64(1)))
        height = cell[hit] + _unit(mix(dart + np.uint64(2)))
        of = owner[row[hit]]
        seen = (time < until[of]) & (height < weight[row[hit]])
        out.append((of[seen], dart[seen], time[seen]))
        start, length, band = start + length, start + length, band + 1
        more = until[owner[row]] > start
        row, cell, seed = row[more], cell[more], seed[more]
    return tuple(np.concatenate(c) for c in zip(*out))


def signatures(owner: np.ndarray, element: np.ndarray, weight: np.ndarray, sets: int, length: int) -> np.ndarray:
    """Signatures of ``sets`` non-empty weighted sets, given as rows (set, element, weight)."""
    total = np.bincount(owner, weight, sets)
    until = length * (np.log(length) + 2) / total  # then about one set in seven lacks a coordinate
    result = np.zeros((sets, length), np.uint64)
    open_sets = np.ones(sets, bool)
    while open_sets.any():
        rows = open_sets[owner]
        of, dart, time = _darts(owner[rows], element[rows], weight[rows], until)
        place = of * length + (mix(dart + np.uint64(3)) % np.uint64(length)).astype(np.int64)
        order = np.lexsort((time, place))
        first = order[np.concatenate(([True], place[order][1:] != place[order][:-1]))] if len(order) else order
        result.ravel()[place[first]] = dart[first]
        open_sets &= np.bincount(of[first], minlength=sets) < length
        until = until * 2
    return result


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two lists of elements, each weighted by its count."""
    _, at = np.unique(np.concatenate((a, b)), return_inverse=True)
    one, two = np.bincount(at[:len(a)], minlength=at.max(initial=0) + 1), np.bincount(at[len(a):], minlength=at.max(initial=0) + 1)
    return float(np.minimum(one, two).sum() / max(1, np.maximum(one, two).sum()))


def similar_pairs(sets: list[np.ndarray], least: float, width: int = 4096) -> np.ndarray:
    """A matrix that tells which of the lists have at least the given similarity."""
    size = np.array([len(x) for x in sets])
    owner = np.repeat(np.arange(len(sets)), size)
    element = np.concatenate(sets).astype(np.uint64)
    order = np.lexsort((element, owner))
    fresh = np.concatenate(([True], (element[order][1:] != element[order][:-1]) | (owner[order][1:] != owner[order][:-1])))
    at = np.arange(len(order))
    repeat = at - np.maximum.accumulate(np.where(fresh, at, 0))  # a second occurrence is an element of its own
    _, column, seen = np.unique(element[order] << np.uint64(32) | repeat.astype(np.uint64), return_inverse=True, return_counts=True)
    shared = seen > 1
    column, row = (np.cumsum(shared) - 1)[column[shared[column]]], owner[order][shared[column]]
    common = np.zeros((len(sets), len(sets)))
    for low in range(0, int(shared.sum()), width):
        here = (column >= low) & (column < low + width)
        part = np.zeros((len(sets), width), np.float32)
        part[row[here], column[here] - low] = 1
        common += part @ part.T
    return common / np.maximum(size[:, None] + size[None] - common, 1) >= least


def _links(rows: list[tuple], least: float) -> pa.RecordBatch:
    """As few links as join the groups of similar rows (key, unit, id, group, elements)."""
    ids, group = np.array([r[2] for r in rows]), np.array([r[3] for r in rows])
    out: list[tuple[int, int]] = []
    if (group != group[0]).any():
        for k, same in enumerate(similar_pairs([np.frombuffer(r[4].as_buffer(), "<u4") for r in rows], least)):
            near = np.flatnonzero(same & (group != group[k]))
            for other, first in zip(*np.unique(group[near], return_index=True)):
                out.append((int(ids[k]), int(ids[near[first]])))
                group[group == other] = group[k]
    return pa.RecordBatch.from_arrays([pa.array([x[k] for x in out], pa.int64()) for k in (0, 1)], ["src", "dst"])


def near_duplicate_groups(docs: DataFrame, least: float = 0.8, shingle: int = 5, bands: int = 30, rows: int = 6,
                          most_together: int = 1000) -> DataFrame:
    """``docs(doc_id, text)`` -> ``(doc_id, group_id, copy_of)``, one row per row.

    ``group_id`` is the smallest ``doc_id`` of the group, and ``copy_of`` the smallest one
    with exactly the same words. Documents are linked from a weighted Jaccard similarity of
    ``least`` on; with the defaults, a pair at 0.8 is missed about once in ten thousand.
    A bucket of more than ``most_together`` documents is compared in several tasks.
    Null and blank texts have no words and stay alone. Rows without an id are left out.
    """
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 128):
                part = batch.slice(at, 128)
                found = [shingles(_text(t), shingle) for t in part.column(1)]
                full = [k for k, f in enumerate(found) if len(f)]
                keys: list[list[int] | None] = [None] * len(found)
                if full:
                    sets = [np.unique(found[k], return_counts=True) for k in full]
                    owner = np.repeat(np.arange(len(full)), [len(e) for e, _ in sets])
                    sign_ = signatures(owner, np.concatenate([e for e, _ in sets]), np.concatenate([w for _, w in sets]).astype(float), len(full), bands * rows)
                    hashed = np.zeros((len(full), bands), np.uint64)
                    for k in range(rows):
                        hashed = mix(hashed + sign_[:, k::rows])
                    hashed = mix(hashed + np.arange(bands, dtype=np.uint64))
                    for k, own in zip(full, hashed.view(np.int64).tolist()):
                        keys[k] = own
                whole = [np.concatenate((f, f[::-1])) for f in found]
                both = [[int(span_hash(prefix_sums(w), np.array([a]), np.array([a + len(f)]))[0].view(np.int64)) if len(f) else None
                         for w, f in zip(whole, found) for a in [k * len(f)]] for k in (0, 1)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).cast(pa.int64()), pa.array(both[0], pa.int64()), pa.array(both[1], pa.int64()), pa.array(keys, pa.list_(pa.int64()))],
                    ["doc_id", "one", "two", "keys"])

    docs = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    signed = docs.mapInArrow(sign, "doc_id long, one long, two long, keys array<long>").checkpoint()
    texts = (signed.where("keys IS NOT NULL").groupBy("one", "two")
             .agg(F.min(F.struct("doc_id", "keys")).alias("first")).select("one", "two", "first.*").checkpoint())
    left = texts.select(F.col("doc_id").alias("id"), F.explode("keys").alias("bucket"))
    left = _shared(left, left).checkpoint()

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(shingles(_text(t), shingle) >> np.uint64(32)).astype("<u4").tobytes() for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], ["id", "elements"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            same = [similarity(*(np.frombuffer(x.as_buffer(), "<u4") for x in pair)) >= least for pair in zip(batch.column(2), batch.column(3))]
            yield pa.RecordBatch.from_arrays([batch.column(k).filter(pa.array(same, pa.bool_())) for k in (0, 1)], ["src", "dst"])

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Links that join different groups, for one unit of rows after the other."""
        held: list[tuple] = []
        for batch in batches:
            for row in zip(*(batch.column(k).to_pylist() for k in range(4)), batch.column(4)):
                if held and row[:2] != held[0][:2]:
                    yield _links(held, least)
                    held = []
                held.append(row)
        if held:
            yield _links(held, least)

    elements = (docs.select(F.col("doc_id").cast("long").alias("id"), "text").join(left.select("id").distinct(), "id", "left_semi")
                .dropDuplicates(["id"]).mapInArrow(sets, "id long, elements binary").checkpoint())

    leaders = left.groupBy("bucket").agg(F.expr("min_by(id, xxhash64(id))").alias("leader"))
    led = left.select("id", F.bitwise_not("bucket").alias("key")).join(
        leaders.select(F.bitwise_not("bucket").alias("key"), "leader"), "key").where("id != leader").select("id", "leader").distinct()
    links = (led.join(elements, "id").withColumnRenamed("elements", "own")
             .join(elements.select(F.col("id").alias("leader"), "elements"), "leader")
             .select("id", "leader", "own", "elements").mapInArrow(compare, "src long, dst long").checkpoint())

    star = links.groupBy(F.col("src").alias("id")).agg(F.expr("min_by(dst, xxhash64(dst))").alias("center"))
    stars = star.join(star.select(F.col("id").alias("center"), F.col("center").alias("far")), "center", "left").select(
        "id", F.coalesce("far", "center").alias("component"))  # parts of groups, found without a search: they only spare comparisons
    grouped = left.join(stars, "id", "left").select("id", "bucket", F.coalesce("component", "id").alias("component"))
    unsettled = (grouped.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("id") / 2.0 ** 20).alias("content"),
                                               F.min("component").alias("low"), F.max("component").alias("high"))
                 .where("low != high").groupBy("n", "content").agg(F.min("bucket").alias("bucket")))  # equal buckets of several bands count once
    blocks = F.when(F.col("n") > most_together, F.ceil(2 * F.col("n") / most_together)).otherwise(1).cast("int")
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: (k != F.col("own")) | (F.col("blocks") == 1))
    units = (grouped.select("id", "component", F.bitwise_not("bucket").alias("key"))
             .join(unsettled.select(F.bitwise_not("bucket").alias("key"), blocks.alias("blocks")), "key")
             .withColumn("own", own).withColumn("other", F.explode(others))
             .select("id", "component", "key", (F.greatest("own", "other") * F.col("blocks").cast("long") + F.least("own", "other")).alias("unit")))
    more = (units.join(elements, "id").select("key", "unit", "id", "component", "elements")
            .repartition("key", "unit").sortWithinPartitions("key", "unit").mapInArrow(settle, "src long, dst long"))
    links = links.unionByName(more).checkpoint()

    members = signed.select("doc_id", F.bitwise_not("one").alias("key"), "two").join(
        texts.select(F.bitwise_not("one").alias("key"), "two", F.col("doc_id").alias("copy_of")), ["key", "two"], "left")
    members = members.select("doc_id", F.coalesce("copy_of", "doc_id").alias("copy_of"))
    nodes = links.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    groups = connected_components(nodes, links).select(F.col("id").alias("copy_of"), "component")
    return members.join(groups, "copy_of", "left").select("doc_id", F.coalesce("component", "copy_of").alias("group_id"), "copy_of")


def _shared(rows: DataFrame, counted: DataFrame) -> DataFrame:
    """The rows (id, bucket) whose bucket holds several."""
    several = counted.groupBy("bucket").count().where("count > 1").select(F.bitwise_not("bucket").alias("key"))
    return rows.select("*", F.bitwise_not("bucket").alias("key")).join(several, "key", "left_semi").select("id", "bucket")
