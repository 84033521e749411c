"""Language identification with a string kernel.

Two texts are as similar as the character n-grams they share: the kernel counts
the n-grams of two and three bytes present in both, over the geometric mean of
their numbers.  Kernel values against a few landmark texts span the space
(Nyström's method); a ridge regression there separates each language from the
rest.  Scoring a batch of texts is two matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyboard.llm.tables import texts_of

#: Cells for n-grams; training texts and landmarks per language.
CELLS, TEXTS, LANDMARKS = 1 << 15, 400, 24

#: ASCII digits, signs and white space become spaces.
LETTERS = bytes(c if c > 127 or chr(c).isalpha() else 32 for c in range(256))


def grams(text: str) -> np.ndarray:
    """Which n-gram cells a text fills."""
    b = np.frombuffer(b" " + b" ".join(text.lower().encode().translate(LETTERS).split()) + b" ", dtype=np.uint8)
    present = np.zeros(CELLS, dtype=bool)
    for at in range(0, len(b), 1 << 20):  # a long text needs no long arrays
        x = b[at:at + (1 << 20) + 2].astype(np.uint32)
        two = x[:-1] * 257 + x[1:]
        present[(two * np.uint32(40503) >> 5) % CELLS] = True
        present[((two[:-1] * 263 + x[2:]) * np.uint32(2654435761) >> 17) % CELLS] = True
    return present


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


class Model(NamedTuple):
    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray


def _kernel(texts: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    size = np.sqrt(np.maximum(texts.sum(1), 1))
    return (texts @ landmarks.T) / size[:, None]


def train(texts: list[str], languages: list[str], ridge: float = 1e-3) -> Model:
    """Fit one language against the rest for every language; landmarks are the first texts of each."""
    names = sorted(set(languages))
    x = np.array([grams(t) for t in texts], dtype=np.float32).reshape(len(texts), CELLS)
    if not names:
        return Model([], x, np.zeros((0, 0), np.float32))
    own = np.array(languages)
    chosen = np.concatenate([np.flatnonzero(own == name)[:LANDMARKS] for name in names])
    landmarks = x[chosen] / np.sqrt(np.maximum(x[chosen].sum(1, keepdims=True), 1))
    values, vectors = np.linalg.eigh(_kernel(x[chosen], landmarks).astype(float))
    good = values > 1e-6 * values.max()
    root = vectors[:, good] / np.sqrt(values[good])
    features = _kernel(x, landmarks) @ root
    target = np.where(own[:, None] == np.array(names), 1.0, -1.0)
    weight = 1 / np.array([np.sum(own == name) for name in own])  # languages count alike
    solved = np.linalg.solve((features * weight[:, None]).T @ features + ridge * np.eye(features.shape[1]),
                             (features * weight[:, None]).T @ target)
    return Model(names, landmarks.astype(np.float32), (root @ solved).astype(np.float32))


def train_on(docs: DataFrame, per_language: int = TEXTS) -> Model:
    """Train on ``per_language`` texts of each ``lang``, chosen by a hash of ``doc_id``; rows without either are not used."""
    from pyspark.sql import Window

    named = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("lang").alias("lang")).where("lang is not null and doc_id is not null")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = named.withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_language)
    rows = (texts_of(docs).join(F.broadcast(chosen), "doc_id").select("text", "lang", "place").toArrow()
            .sort_by([("lang", "ascending"), ("place", "ascending")]).to_pydict())
    used = [i for i, t in enumerate(rows["text"]) if has_letter(t)]
    return train([rows["text"][i] for i in used], [rows["lang"][i] for i in used])


def predict(model: Model, texts: list[str]) -> tuple[list[str], list[float]]:
    """Language and confidence of each text; ``und`` and 0 without letters or without a trained language."""
    if not model.languages:
        return ["und"] * len(texts), [0.0] * len(texts)
    x = np.array([grams(t) for t in texts], dtype=np.float32)
    scores = _kernel(x, model.landmarks) @ model.weights
    best = scores.argmax(1)
    sure = np.clip((scores.max(1) + 1) / 2, 0, 1)
    known = [has_letter(t) for t in texts]
    return ([model.languages[b] if k else "und" for b, k in zip(best, known, strict=True)],
            [float(s) if k else 0.0 for s, k in zip(sure, known, strict=True)])


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every row, from its whole text alone."""
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 128):
                batch = whole.slice(at, 128)
                names, scores = predict(shipped.value, batch.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                                 ["doc_id", "lang_pred", "score"])

    return texts_of(docs).mapInArrow(run, "doc_id long, lang_pred string, score double")
