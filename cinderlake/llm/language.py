"""Language identification with a byte convolutional network.

Texts are cut into windows of fixed length. Every byte is embedded, filters of several
widths slide over the window, each filter keeps its strongest response, and a softmax
layer turns the responses into language probabilities. The network is trained here in
numpy on labelled windows. A text's probabilities are the mean over all of its windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinderlake.llm.repeats import _text
from cinderlake.llm.samples import labelled_sample

BLANK, UNKNOWN = 32, "und"


class ByteNetwork(NamedTuple):
    """Weights: byte embeddings, one filter matrix for each width, their biases, and the output layer."""

    languages: list[str]
    window: int
    embedding: np.ndarray
    filters: list[np.ndarray]
    bias: np.ndarray
    output: np.ndarray
    prior: np.ndarray

    def respond(self, windows: np.ndarray, places: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
        """Strongest response of each filter in each window, and on request where it is."""
        size = self.embedding.shape[1]
        flat = self.embedding[np.append(windows.ravel(), np.full(8, BLANK, np.uint8))]
        best, where = [], []
        for kernel in self.filters:
            width = len(kernel) // size
            spans = np.lib.stride_tricks.as_strided(flat, (windows.size, len(kernel)), flat.strides)
            out = (kernel.T @ np.ascontiguousarray(spans).T).reshape(-1, *windows.shape)[:, :, :self.window - width + 1]
            best.append(out.max(2))
            if places:
                where.append(out.argmax(2))
        return np.maximum(np.concatenate(best).T + self.bias, 0), np.concatenate(where).T if places else None

    def chances(self, windows: np.ndarray, step: int = 64) -> np.ndarray:
        """Language probabilities of each window."""
        parts = [self.respond(windows[k:k + step])[0] for k in range(0, len(windows), step)]
        return _softmax(np.concatenate(parts) @ self.output + self.prior)


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(1, keepdims=True))
    return x / x.sum(1, keepdims=True)


def cut_windows(raw: np.ndarray, window: int) -> np.ndarray:
    """A text's bytes as rows of ``window``, the last one filled up with blanks."""
    out = np.full(-(-max(len(raw), 1) // window) * window, BLANK, np.uint8)
    out[:len(raw)] = raw
    return out.reshape(-1, window)


def train_network(windows: np.ndarray, labels: list[str], widths: tuple[int, ...] = (2, 3, 4), filters: int = 16,
                  size: int = 8, steps: int = 1500, batch: int = 64, rate: float = 0.004, seed: int = 0) -> ByteNetwork:
    """Fit the network to labelled windows by gradient descent with adaptive steps."""
    languages, truth = np.unique(np.array(labels, str), return_inverse=True)
    rng = np.random.default_rng(seed)
    draw = lambda *shape, scale: rng.normal(0, scale, shape).astype(np.float32)
    total = filters * len(widths)
    net = ByteNetwork(languages.tolist(), windows.shape[1], draw(256, size, scale=0.5),
                      [draw(w * size, filters, scale=(w * size) ** -0.5) for w in widths],
                      np.zeros(total, np.float32), draw(total, len(languages), scale=total ** -0.5), np.zeros(len(languages), np.float32))
    weights = [net.embedding, *net.filters, net.bias, net.output, net.prior]
    mean, spread = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        rows = rng.integers(0, len(windows), batch)
        own = windows[rows]
        found, where = net.respond(own, places=True)
        error = _softmax(found @ net.output + net.prior)
        error[np.arange(batch), truth[rows]] -= 1
        error /= batch
        back = (error @ net.output.T) * (found > 0)
        embedding, kernels = np.zeros_like(net.embedding), []
        for k, (width, kernel) in enumerate(zip(widths, net.filters)):
            part = slice(k * filters, (k + 1) * filters)
            span = own[np.arange(batch)[:, None, None], where[:, part, None] + np.arange(width)]  # only the strongest places learn
            kernels.append(np.einsum("bf,bfk->kf", back[:, part], net.embedding[span].reshape(batch, filters, -1)))
            np.add.at(embedding, span, back[:, part, None, None] * kernel.T.reshape(filters, width, size))
        for w, m, s, g in zip(weights, mean, spread, [embedding, *kernels, back.sum(0), found.T @ error, error.sum(0)]):
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            w -= rate * (1 - step / (steps + 1)) * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.999 ** step)) + 1e-8)
    return net


def learn_languages(docs: DataFrame, most: int = 8000, window: int = 256, each: int = 4) -> ByteNetwork | None:
    """A network trained on ``docs(doc_id, text, lang)``; None if no row has a text and a language.

    It learns from at most ``most`` documents and ``each`` windows of a document.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(w.tobytes(), lang) for text, lang in zip(batch.column(0), batch.column(1).to_pylist())
                    for found in [cut_windows(_text(text), window)]
                    for w in found[np.unique(np.linspace(0, len(found) - 1, each).astype(int))]]
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.string())], ["window", "lang"])

    sample = labelled_sample(docs.where(F.col("text").rlike("\\p{L}")), "lang", most)
    found = sample.select("text", "lang").mapInArrow(cut, "window binary, lang string").orderBy("window", "lang").toArrow()
    if not found.num_rows:
        return None
    windows = np.frombuffer(b"".join(found.column("window").to_pylist()), np.uint8).reshape(-1, window)
    return train_network(windows, found.column("lang").to_pylist())


def identify_languages(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """``docs(doc_id, text)`` -> ``(doc_id, lang_pred, score)``, one row per row, read from whole texts.

    ``score`` is the probability of the language. Texts that are null or have no letter,
    and all texts if there is no network, get ``und`` with score 0. Other columns are ignored.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = [], []
            for text in batch.column(1):
                name, score = UNKNOWN, 0.0
                if text.is_valid and network:
                    chance = network.chances(cut_windows(_text(text), network.window)).mean(0)
                    name, score = network.languages[int(chance.argmax())], min(1.0, float(chance.max()))
                names.append(name)
                scores.append(score)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                             ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.when(F.col("text").rlike("\\p{L}"), F.col("text")).alias("text")).mapInArrow(
        predict, "doc_id long, lang_pred string, score double")
