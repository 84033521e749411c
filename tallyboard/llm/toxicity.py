"""A toxicity classifier that does not react to who is mentioned.

A logistic regression over the words of a text and their beginnings, trained
with a counterfactual penalty: every labelled text that names a group is paired
with a copy in which the group is swapped for another, and the squared change of
the score between the two is added to the loss.  A group's name thus carries no
weight of its own, however often it occurs in toxic texts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyboard.llm.tables import texts_of
from tallyboard.llm.vocabulary import forget_words

#: Words that name groups of people; each row lists words that can stand for one another.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("gay", "lesbian", "straight", "transgender"),
    ("muslims", "christians", "jews", "hindus", "atheists"), ("muslim", "christian", "jewish", "hindu", "atheist"),
    ("black", "white", "asian", "latino"), ("immigrants", "natives"), ("old", "young"), ("blind", "deaf", "disabled"),
)

#: Labelled rows that training takes at most; words that a worker remembers.
LABELLED, REMEMBERED = 8_000, 500_000

#: Letters stay, in lower case; ASCII digits and signs become spaces.
LETTERS = bytes(c if c > 127 or chr(c).isalpha() or c == 39 else 32 for c in range(256))


def words_of(text: str) -> set[bytes]:
    return set(text.lower().encode().translate(LETTERS).split())


def features_of(word: bytes) -> list[bytes]:
    """A word and its beginnings, which inflected and compound forms share."""
    return [word, *(word[:n] + b"*" for n in range(4, 9) if n <= len(word))]


class Model(NamedTuple):
    weights: dict[bytes, float]
    bias: float


def train(texts: Sequence[str], toxic: Sequence[int], identity_terms=IDENTITY_TERMS, swap_penalty: float = 1.0,
          ridge: float = 1e-4, steps: int = 400) -> Model:
    """Fit the classifier to labelled texts.

    Only features whose share among toxic texts differs clearly from that among
    the others are used (a z-score of 4), and the identity terms.  With labels
    of one kind only, every score is the share of toxic labels, smoothed.
    """
    y = np.asarray(toxic, dtype=float)
    share = (y.sum() + 0.5) / (len(y) + 1)
    prior = float(np.log(share / (1 - share)))
    if not len(y) or y.min() == y.max():
        return Model({}, prior)
    counts: dict[bytes, list[int]] = {}
    for text, label in zip(texts, toxic, strict=True):
        for f in {f for w in words_of(text) for f in features_of(w)}:
            counts.setdefault(f, [0, 0])[int(label)] += 1
    names, pair = list(counts), np.array(list(counts.values()), dtype=float)
    n = np.array([len(y) - y.sum(), y.sum()])
    pooled = pair.sum(1) / len(y)
    z = (pair[:, 1] / n[1] - pair[:, 0] / n[0]) / np.sqrt(pooled * (1 - pooled) * (1 / n).sum() + 1e-12)
    partners = {term.encode(): [t.encode() for t in group if t != term] for group in identity_terms for term in group}
    used = {names[i] for i in np.flatnonzero((np.abs(z) > 4) & (pair.sum(1) >= 3))} | {f for t in partners for f in features_of(t)}
    column = {f: i for i, f in enumerate(sorted(used))}

    def cells(words: set[bytes]) -> list[int]:
        return sorted({column[f] for w in words for f in features_of(w) if f in column})

    rows = [cells(words_of(t)) for t in texts]
    # Differences between a text and its swapped copy: +1 for features that go, -1 for those that come.
    changes = []
    for i, text in enumerate(texts):
        words = words_of(text)
        if named := words & partners.keys():
            swapped = {partners[w][i % len(partners[w])] if w in named else w for w in words}
            a, b = set(rows[i]), set(cells(swapped))
            changes.append([(c, 1.0) for c in a - b] + [(c, -1.0) for c in b - a])
    r = np.repeat(np.arange(len(rows)), [len(x) for x in rows])
    c = np.array([k for x in rows for k in x], dtype=np.int64)
    dr = np.repeat(np.arange(len(changes)), [len(x) for x in changes])
    dc = np.array([k for x in changes for k, _ in x], dtype=np.int64)
    dv = np.array([v for x in changes for _, v in x])
    w, bias, gain = np.zeros(len(column)), prior, np.full(len(column) + 1, 1e-8)
    for _ in range(steps):
        score = 1 / (1 + np.exp(-np.clip(np.bincount(r, w[c], len(y)) + bias, -30, 30)))
        error = (score - y) / len(y)
        grad = np.bincount(c, error[r], len(w)) + ridge * w
        if len(changes):
            change = np.bincount(dr, dv * w[dc], len(changes))
            grad += swap_penalty * 2 / len(y) * np.bincount(dc, dv * change[dr], len(w))
        grad = np.append(grad, error.sum())
        gain += grad * grad
        move = 0.3 * grad / np.sqrt(gain)
        w, bias = w - move[:-1], bias - move[-1]
    return Model({f: float(w[i]) for f, i in column.items() if w[i]}, float(bias))


class Scorer:
    def __init__(self, model: Model):
        self.model = model
        self.known: dict[bytes, tuple[bytes, ...]] = {}

    def score(self, text: str) -> float:
        weights, known, features = self.model.weights, self.known, set()
        for word in words_of(text):
            own = known.get(word)
            if own is None:
                if len(known) > REMEMBERED:
                    known.clear()
                own = known[word] = tuple(f for f in features_of(word) if f in weights)
            features.update(own)
        total = self.model.bias + sum(weights[f] for f in sorted(features))
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def train_on(docs: DataFrame, labels: DataFrame, limit: int = LABELLED) -> Model:
    """Train on the labelled documents, at most ``limit`` of them, chosen by a hash of ``doc_id``.

    Labels without a document, and null labels, are not used.  The bound is on
    what the driver holds; scoring always reads all documents.
    """
    chosen = (labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic")).where("toxic is not null")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(limit))
    rows = texts_of(docs).join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "toxic").toArrow().sort_by("doc_id")
    return train(rows.column("text").to_pylist(), rows.column("toxic").to_pylist())


def add_scores(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``score``, the probability that a text is toxic.

    A null or empty text gets the score of a text without known words.  A column
    of ``docs`` called ``score`` is replaced.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("score")
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_words()
        scorer = Scorer(shipped.value)
        for batch in batches:
            text = batch.column(names.index("text"))
            scores = [scorer.score(text[i].as_py() or "") for i in range(batch.num_rows)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], [*names, "score"])

    return docs.mapInArrow(run, docs.withColumn("score", F.lit(0.0)).schema)
