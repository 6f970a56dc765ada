"""Toxicity scores from a factorization machine over hashed terms.

A text is the set of its words and of their first letters, hashed. A linear model adds
up the weights of terms, and so misses what only a combination says, such as an insult
beside the mention of a group. A factorization machine gives each term a short vector as
well, and each pair of terms the product of its vectors, learnt jointly with the weights.
Terms that tell nothing about the label, neither alone nor beside another one, are left
out before training, so that a long text does not drown its few telling terms.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinderlake.llm.samples import labelled_sample
from cinderlake.llm.windows import prefix_sums, span_hash, word_symbols

#: Lower case for ASCII letters; all other ASCII signs part words.
_LETTERS = np.array([c if c > 127 or chr(c).islower() else c + 32 if chr(c).isupper() else 32 for c in range(256)], np.uint8)


def hashed_terms(text: str | None, buckets: int, stems: tuple[int, ...] = (4, 5, 6)) -> np.ndarray:
    """Sorted distinct buckets of a text's words and of the words' first bytes."""
    raw = _LETTERS[np.frombuffer((text or "").lower().encode(), np.uint8)]
    start, end, words = word_symbols(raw)
    if not len(start):
        return np.zeros(0, np.int32)
    _, first = np.unique(words, return_index=True)
    start, end, terms = start[first], end[first], [words[first]]
    sums = prefix_sums(raw.astype(np.uint64) + np.uint64(1))
    for size in stems:
        long = end - start > size
        terms.append(span_hash(sums, start[long], start[long] + size) + np.uint64(size))
    return np.unique(np.concatenate(terms) % np.uint64(buckets)).astype(np.int32)


class FactorizationMachine(NamedTuple):
    """``terms``: sorted buckets with a weight and a vector each; all others count nothing."""

    buckets: int
    terms: np.ndarray
    weight: np.ndarray
    vectors: np.ndarray
    base: float

    def score(self, found: np.ndarray) -> float:
        at = np.searchsorted(self.terms, found)
        at = at[self.terms[np.minimum(at, len(self.terms) - 1)] == found] if len(self.terms) else at[:0]
        own = self.vectors[at]
        pairs = (own.sum(0) ** 2 - (own ** 2).sum(0)).sum() / 2
        return float(1 / (1 + np.exp(-np.clip(self.base + self.weight[at].sum() + pairs, -50, 50))))


def telling_terms(found: list[np.ndarray], truth: np.ndarray, buckets: int, most: int) -> np.ndarray:
    """Up to ``most`` buckets whose share of toxic texts departs most surely from the average."""
    seen = np.bincount(np.concatenate(found), minlength=buckets)
    toxic = np.bincount(np.concatenate([f for f, y in zip(found, truth) if y] or [np.zeros(0, np.int32)]), minlength=buckets)
    share = truth.mean()
    sure = np.abs(toxic - seen * share) / np.sqrt(seen * share * (1 - share) + 1)
    best = np.argsort(-sure, kind="stable")[:most]
    return np.sort(best[(sure[best] > 2) & (seen[best] > 1)])


def telling_pairs(found: list[np.ndarray], truth: np.ndarray, buckets: int, frequent: int = 2048, least: float = 9.0) -> np.ndarray:
    """Buckets among the ``frequent`` most frequent ones that, beside another of them, tell the label.

    Each may be of no use alone: this finds terms whose texts are toxic just as often as others,
    unless both terms occur.
    """
    seen = np.bincount(np.concatenate(found), minlength=buckets)
    terms = np.argsort(-seen, kind="stable")[:frequent]
    terms = np.sort(terms[seen[terms] > 1])
    both = np.zeros((2, len(terms), len(terms)), np.float32)
    for low in range(0, len(found), 512):
        x = np.array([np.isin(terms, f, assume_unique=True) for f in found[low:low + 512]], np.float32)
        for total, rows in zip(both, (x, x[truth[low:low + 512] > 0])):
            total += rows.T @ rows
    share = truth.mean()
    sure = np.abs(both[1] - both[0] * share) / np.sqrt(both[0] * share * (1 - share) + 1)
    np.fill_diagonal(sure, 0)
    return terms[sure.max(axis=1, initial=0) > least]


def train_machine(found: list[np.ndarray], truth: np.ndarray, buckets: int, most: int = 4096, factors: int = 4,
                  steps: int = 2400, batch: int = 256, rate: float = 0.05, decay: float = 1e-4, seed: int = 0) -> FactorizationMachine:
    """Fit weights and vectors to the sets of terms by logistic loss, with adaptive steps."""
    share = float(np.clip(truth.mean(), 1e-3, 1 - 1e-3)) if len(truth) else 0.5
    base = np.array(np.log(share / (1 - share)))
    if not 0 < truth.sum() < len(truth):
        return FactorizationMachine(buckets, np.zeros(0, np.int32), np.zeros(0), np.zeros((0, factors)), float(base))
    terms = np.union1d(telling_terms(found, truth, buckets, most), telling_pairs(found, truth, buckets))
    rng = np.random.default_rng(seed)
    weight, vectors = np.zeros(len(terms), np.float32), rng.normal(0, 0.01, (len(terms), factors)).astype(np.float32)
    slots = [np.flatnonzero(np.isin(terms, f, assume_unique=True)) for f in found]
    past = [np.full_like(w, 1e-2) for w in (weight, vectors, base)]
    for _ in range(-(-steps // -(-len(found) // batch))):
        order = rng.permutation(len(found))
        for rows in np.split(order, range(batch, len(order), batch)):
            x = np.zeros((len(rows), len(terms)), np.float32)
            for k, r in enumerate(rows):
                x[k, slots[r]] = 1
            sums = x @ vectors
            z = base + x @ weight + ((sums ** 2).sum(1) - x @ (vectors ** 2).sum(1)) / 2
            error = ((1 / (1 + np.exp(-np.clip(z, -50, 50))) - truth[rows]) / len(rows)).astype(np.float32)
            own = error @ x
            slopes = (own + decay * weight, x.T @ (error[:, None] * sums) - own[:, None] * vectors + decay * vectors, error.sum())
            for w, p, g in zip((weight, vectors, base), past, slopes):
                p += g * g
                w -= rate * g / np.sqrt(p)
    return FactorizationMachine(buckets, terms, weight, vectors, float(base))


def learn_toxicity(docs: DataFrame, most: int = 20_000, buckets: int = 1 << 20) -> FactorizationMachine:
    """A machine trained on at most ``most`` rows of ``docs(doc_id, text, toxic)`` with a text and a label.

    Equal texts count once. Without labels of both kinds, every text gets the same score.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = [hashed_terms(t, buckets).tobytes() for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(terms, pa.binary()), batch.column(1).cast(pa.int32())], ["terms", "toxic"])

    rows = (labelled_sample(docs, "toxic", most).select("text", F.col("toxic").cast("int").alias("toxic"))
            .mapInArrow(read, "terms binary, toxic int").distinct().orderBy(F.xxhash64("terms"), "toxic").toArrow())
    found = [np.frombuffer(t, np.int32) for t in rows.column("terms").to_pylist()]
    return train_machine(found, np.array(rows.column("toxic").to_pylist(), np.float32), buckets)


def score_toxicity(docs: DataFrame, machine: FactorizationMachine) -> DataFrame:
    """``docs(doc_id, text)`` -> ``(doc_id, score, predicted)``, one row per row, read from whole texts.

    ``score`` is the probability of the toxic label, and ``predicted`` is 1 from 0.5 on. A
    null or empty text gets the score of a text without any telling term.
    """
    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [machine.score(hashed_terms(t, machine.buckets)) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores, pa.float64()), pa.array([int(s >= 0.5) for s in scores], pa.int32())],
                ["doc_id", "score", "predicted"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(rate, "doc_id long, score double, predicted int")
