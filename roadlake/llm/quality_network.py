"""Document quality from a small convolutional network over bytes, in numpy.

A document is read as chunks of two halves; each half but the first and last belongs
to two chunks, and together they cover all of its bytes.
Learned filters, each as wide as ``WIDTH`` bytes, slide over every chunk.  A
filter's response to a chunk is its largest there (max pooling).  The mean and the
largest response over all chunks go through a logistic layer, which gives one
probability.  A filter looks bytes up in a table with a learned weight per place and
byte, so no embedding is multiplied out.

The network is trained on at most ``SAMPLE`` labelled documents of each label.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from roadlake.llm import texts
from roadlake.llm.samples import labelled_texts

WIDTH = 6
FILTERS = 12
HALF_CHUNK = 128
SAMPLE = 1200
SEED = 7
EPOCHS = 8
BATCH = 32
RATE = 0.01
BLOCK = 1 << 20


@dataclass
class Network:
    """``tables`` holds a filter weight per place and byte; the rest is the logistic layer."""

    tables: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    out_bias: float

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each text of a buffer."""
        return _logistic(self.forward(data, offsets)["features"] @ self.out + self.out_bias)

    def forward(self, data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
        """Everything on the way to the features: also what training needs to go back."""
        length = np.diff(offsets)
        rows = np.arange(len(length))
        shift = rows * WIDTH
        # zeros between texts keep filters from seeing the next one
        padded = np.zeros(len(data) + WIDTH * (len(length) + 1), np.uint8)
        padded[np.arange(len(data)) + np.repeat(shift, length)] = data
        size = len(padded) - WIDTH
        response = self.tables[0][padded[:size]]
        for place in range(1, WIDTH):
            response += self.tables[place][padded[place : place + size]]
        halves = np.maximum(-(-length // HALF_CHUNK), 1)
        first = np.cumsum(halves) - halves
        step = np.arange(halves.sum()) - np.repeat(first, halves)
        start = np.repeat(offsets[:-1] + shift, halves) + step * HALF_CHUNK
        end = np.minimum(start + HALF_CHUNK, np.repeat(offsets[:-1] + shift + np.maximum(length, 1), halves))
        top = np.maximum.reduceat(response, np.stack([start, end], 1).ravel(), axis=0)[::2]
        last = first + halves - 1
        after = np.minimum(np.arange(len(top)) + 1, np.repeat(last, halves))
        pooled = np.maximum(top, top[after])
        active = np.maximum(pooled + self.bias, 0)
        features = np.concatenate([np.add.reduceat(active, first) / halves[:, None], np.maximum.reduceat(active, first)], axis=1)
        return {"features": features, "active": active, "pooled": pooled, "top": top, "after": after, "start": start, "end": end, "halves": halves, "padded": padded, "response": response}


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _gradients(net: Network, seen: dict[str, np.ndarray], error: np.ndarray) -> list[np.ndarray]:
    """Gradients of the logistic loss with respect to all weights; ``error`` is score minus label."""
    owner = np.repeat(np.arange(len(error)), seen["halves"])
    largest = seen["features"][:, FILTERS:][owner] == seen["active"]
    back = error[owner][:, None] * (net.out[:FILTERS] / seen["halves"][owner][:, None] + net.out[FILTERS:] * largest)
    back *= seen["active"] > 0
    chunk, kernel = np.nonzero(back)
    amount = back[chunk, kernel]
    # the half, then the byte, where the filter responded most
    half = np.where(seen["top"][chunk, kernel] >= seen["pooled"][chunk, kernel], chunk, seen["after"][chunk])
    at = np.minimum(seen["start"][half][:, None] + np.arange(HALF_CHUNK), seen["end"][half][:, None] - 1)
    best = at[np.arange(len(half)), seen["response"][at, kernel[:, None]].argmax(1)]
    tables = np.zeros_like(net.tables)
    for place in range(WIDTH):
        np.add.at(tables[place], (seen["padded"][best + place], kernel), amount)
    count = len(error)
    return [tables / count, back.sum(0) / count, seen["features"].T @ error / count, np.array(error.mean())]


def fit(texts_: list[str], labels: np.ndarray, share: float = 0.5) -> Network:
    """Train on texts with labels 0 and 1; ``share`` is how many of all documents have label 1."""
    random = np.random.default_rng(SEED)
    weights = [
        random.normal(0, 0.1, (WIDTH, 256, FILTERS)).astype(np.float32),
        np.zeros(FILTERS, np.float32),
        random.normal(0, 0.3, 2 * FILTERS).astype(np.float32),
        np.zeros((), np.float32),
    ]
    labels = np.asarray(labels, np.float32)
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    balance = np.where(labels > 0, 0.5 / max(labels.mean(), 1e-6), 0.5 / max(1 - labels.mean(), 1e-6)) if len(labels) else labels
    step = 0
    for _ in range(EPOCHS):
        order = random.permutation(len(labels))
        for some in np.split(order, range(BATCH, len(order), BATCH)):
            if not len(some):
                continue
            step += 1
            net = Network(*weights)
            seen = net.forward(*texts.text_bytes(pa.array([texts_[i] for i in some], pa.string())))
            error = (_logistic(seen["features"] @ net.out + net.out_bias) - labels[some]) * balance[some]
            for k, gradient in enumerate(_gradients(net, seen, error.astype(np.float32))):
                mean[k] = 0.9 * mean[k] + 0.1 * gradient
                square[k] = 0.99 * square[k] + 0.01 * gradient**2
                change = RATE * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-7)
                weights[k] = (weights[k] - change).astype(np.float32)
    share = min(max(share, 1e-3), 1 - 1e-3)
    return Network(weights[0], weights[1], weights[2], float(weights[3]) + float(np.log(share / (1 - share))))


def train(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Network:
    """Fit on at most ``sample`` documents of each label; ``labels`` needs ``doc_id`` and ``quality``."""
    known = labels.where("quality in (0, 1)")
    share = known.agg(F.avg("quality")).first()[0]
    some = labelled_texts(documents, known, "quality", sample).toPandas().sort_values(["doc_id", "text"])
    return fit(some["text"].tolist(), some["quality"].to_numpy(), 0.5 if share is None else float(share))


def rate(documents: DataFrame, network: Network) -> DataFrame:
    """Add ``score``, the probability that a text has label 1, to the documents.

    Null and empty texts get the score of a text without any sign.  A column called
    ``score`` is replaced.
    """
    frame = documents.drop("score")
    shared = documents.sparkSession.sparkContext.broadcast(network)

    def rated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in texts.blocks(batches, BLOCK):
            score = shared.value.score(*texts.text_bytes(block.column("text"))).astype(np.float64)
            yield pa.RecordBatch.from_arrays([*block.columns, pa.array(score)], names=[*block.schema.names, "score"])

    return frame.mapInArrow(rated, StructType([*frame.schema.fields, StructField("score", DoubleType())]))
