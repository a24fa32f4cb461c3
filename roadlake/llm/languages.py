"""Language identification by the nearest of several centroids per language.

A text is a vector of its byte trigrams, hashed into ``DIMENSIONS`` counters,
weighted by log frequency and inverse document frequency, and scaled to length 1.
Each language is clustered into a few centroids, which catch its different kinds of
text.  A text gets the language of the centroid with the largest cosine.  It is
marked as rejected if it is further from that centroid than nearly all texts that
formed it.

The model is fitted on at most ``SAMPLE`` labelled texts per language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from roadlake.llm import texts
from roadlake.llm.samples import labelled_texts

DIMENSIONS = 4096
SAMPLE = 600
CENTROIDS = 4
ROUNDS = 12
#: Share of a centroid's own texts that lie closer to it than the rejection distance.
ACCEPTED = 0.995
UNKNOWN = "und"
BLOCK = 2 << 20
_U = np.uint64


def counts(column: pa.Array) -> np.ndarray:
    """Hashed trigram counts of each text, lower-cased in A-Z; digits and marks count as spaces."""
    data, offsets = texts.text_bytes(column)
    rows = len(offsets) - 1
    out = np.zeros((rows, DIMENSIONS), np.float32)
    if len(data) < 3:
        return out
    letter = texts.LOWER[data]
    letter = np.where((letter < 97) | ((letter > 122) & (letter < 128)), np.uint8(32), letter).astype(np.uint32)
    gram = letter[:-2] | (letter[1:-1] << 8) | (letter[2:] << 16)
    slot = ((gram * np.uint32(2654435761)) >> np.uint32(20)).astype(np.int64)
    slot[gram == 0x202020] = -1
    for i, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
        mine = slot[a : max(a, b - 2)]
        out[i] = np.bincount(mine + 1, minlength=DIMENSIONS + 1)[1:]
    return out


def _unit(vectors: np.ndarray) -> np.ndarray:
    length = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(length > 0, length, 1)


@dataclass
class Model:
    """Centroids with their languages and rejection distances, and the weights of the trigrams."""

    languages: list[str]
    centroids: np.ndarray
    furthest: np.ndarray
    weights: np.ndarray

    def vectors(self, column: pa.Array) -> np.ndarray:
        return _unit(np.log1p(counts(column)) * self.weights)

    def predict(self, column: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, cosine and rejection of each text."""
        cosine = self.vectors(column) @ self.centroids.T
        best = cosine.argmax(1)
        nearest = np.clip(cosine[np.arange(len(best)), best], 0, 1).astype(np.float64)
        return [self.languages[b] for b in best], nearest, 1 - nearest > self.furthest[best]


def fit(sample: pd.DataFrame, centroids: int = CENTROIDS) -> Model | None:
    """Model from the columns ``lang`` and ``text``; none without texts."""
    if not len(sample):
        return None
    frequency = np.log1p(counts(pa.array(sample["text"], pa.string())))
    weights = np.log((1 + len(sample)) / (1 + (frequency > 0).sum(0))).astype(np.float32) + 1
    vectors = _unit(frequency * weights)
    languages, centres, furthest = [], [], []
    for lang in sorted(sample["lang"].unique()):
        own = vectors[(sample["lang"] == lang).to_numpy()]
        # start from texts far from each other, then move to the means of what is nearest
        chosen = [own.mean(0)]
        while len(chosen) < min(centroids, len(own)):
            chosen.append(own[(own @ np.stack(chosen).T).max(1).argmin()])
        centre = _unit(np.stack(chosen))
        for _ in range(ROUNDS):
            nearest = (own @ centre.T).argmax(1)
            centre = _unit(np.stack([own[nearest == k].mean(0) if (nearest == k).any() else centre[k] for k in range(len(centre))]))
        cosine = own @ centre.T
        nearest = cosine.argmax(1)
        for k in range(len(centre)):
            if (nearest == k).any():
                languages.append(lang)
                centres.append(centre[k])
                furthest.append(np.quantile(1 - cosine[nearest == k, k], ACCEPTED))
    return Model(languages, np.stack(centres), np.array(furthest), weights)


def train(labelled: DataFrame, sample: int = SAMPLE) -> Model | None:
    """Fit on at most ``sample`` rows per language of ``doc_id``, ``lang`` and ``text``."""
    some = labelled_texts(labelled, labelled, "lang", sample).where(F.col("text").rlike(r"\p{L}"))
    return fit(some.toPandas().sort_values(["lang", "doc_id", "text"], ignore_index=True))


def identify(documents: DataFrame, model: Model | None) -> DataFrame:
    """Add ``lang_pred``, ``score`` (cosine with the nearest centroid) and ``rejected``.

    Texts that are null or without a letter are ``und`` with score 0.  Columns of
    those names are replaced.
    """
    frame = documents.drop("lang_pred", "score", "rejected", "_letters").withColumn("_letters", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in texts.blocks(batches, BLOCK):
            for start in range(0, block.num_rows, 2000):
                part = block.slice(start, 2000)
                letters = part.column("_letters").to_numpy(zero_copy_only=False)
                if shared.value is None:
                    lang, score, far = [UNKNOWN] * len(letters), np.zeros(len(letters)), np.ones(len(letters), bool)
                else:
                    lang, score, far = shared.value.predict(part.column("text"))
                lang = [name if known else UNKNOWN for name, known in zip(lang, letters)]
                columns = [*[c for c, n in zip(part.columns, part.schema.names) if n != "_letters"], pa.array(lang, pa.string()), pa.array(np.where(letters, score, 0.0)), pa.array(far | ~letters)]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    new = [StructField("lang_pred", StringType()), StructField("score", DoubleType()), StructField("rejected", BooleanType())]
    schema = StructType([f for f in frame.schema if f.name != "_letters"] + new)
    names = schema.names
    return frame.mapInArrow(predicted, schema)
