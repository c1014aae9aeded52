"""A quality score for documents: logistic regression on hashed word n-grams,
trained online with follow-the-regularised-leader updates.

Words here are runs of letters and digits, and runs of other signs.  Features
are single words, pairs of neighbours, and one count of pairs that the text
has used before; each is weighted by its share of the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabrisk.llm.texts import annotate, column, slices, window_hashes, word_hashes

_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+|[^\s0-9A-Za-z\x80-\xff]+")
_BITS = 18
_BIAS, _REPEATED = 2**_BITS, 2**_BITS + 1
N_WEIGHTS = 2**_BITS + 2


def features(text: bytes | None) -> tuple[np.ndarray, float]:
    """Feature numbers of a text, with repeats, and the weight of each but the bias.

    An empty text has the bias alone."""
    words = word_hashes(_WORD.findall(text or b""))
    if not len(words):
        return np.empty(0, np.int64), 0.0
    pairs = window_hashes(words, 2)
    numbers = (np.concatenate([words, pairs]) >> np.uint64(64 - _BITS)).astype(np.int64)
    again = len(pairs) - len(pd.unique(pairs))
    return np.concatenate([numbers, np.full(again, _REPEATED)]), 1 / len(words)


def probability(text: bytes | None, weights: np.ndarray) -> float:
    """Probability of high quality: the logistic of a sparse dot product."""
    numbers, share = features(text)
    return float(1 / (1 + np.exp(-np.clip(weights[_BIAS] + share * weights[numbers].sum(), -35, 35))))


class OnlineLearner:
    """Follow the regularised leader, with a learning rate of its own for each weight."""

    def __init__(self, rate: float = 2.0, smoothing: float = 0.05, sparsity: float = 1e-3,
                 decay: float = 1e-3):
        self.rate, self.smoothing, self.sparsity, self.decay = rate, smoothing, sparsity, decay
        self.lead, self.squares = np.zeros(N_WEIGHTS), np.zeros(N_WEIGHTS)

    def weights(self, at=slice(None)) -> np.ndarray:
        """Weights that minimise all past linear losses plus the regularisers."""
        lead = self.lead[at]
        pull = np.sign(lead) * np.maximum(np.abs(lead) - self.sparsity, 0)
        return -pull / ((self.smoothing + np.sqrt(self.squares[at])) / self.rate + self.decay)

    def learn(self, text: bytes | None, label: int) -> None:
        numbers, share = features(text)
        at, times = np.unique(numbers, return_counts=True)
        at, values = np.append(at, _BIAS), np.append(times * share, 1.0)
        now = self.weights(at)
        error = 1 / (1 + np.exp(-np.clip(now @ values, -35, 35))) - label
        slope = error * values
        grown = self.squares[at] + slope**2
        self.lead[at] += slope - (np.sqrt(grown) - np.sqrt(self.squares[at])) / self.rate * now
        self.squares[at] = grown

    def result(self) -> pa.RecordBatch:
        """The weights that aren't 0, and in any case that of the bias."""
        weights = self.weights()
        at = np.append(np.flatnonzero(weights[:_BIAS]), [_BIAS, _REPEATED])
        return pa.RecordBatch.from_arrays([pa.array(at), pa.array(weights[at])], ["at", "weight"])


def held_out(key: Column) -> Column:
    """True for the fifth of all keys that training must not see."""
    return F.crc32(key.cast("string").cast("binary")) % 5 == 0


def train_classifier(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                     label: str = "quality", most_rows: int = 8_000, learners: int = 2) -> np.ndarray:
    """Learn weights from labelled documents that aren't held out.

    At most ``most_rows`` labelled rows are used, chosen by a hash of their key.  They are
    dealt among some learners, which each read theirs once, in a fixed order, and whose
    weights are averaged.  Rows without a key or a label are left out; without any rows,
    all weights are 0 and every score is one half."""
    usable = column(key).isNotNull() & column(label).isNotNull() & ~held_out(column(key))
    chosen = (labels.where(usable)
              .select(column(key).alias("label_key"), (column(label) > 0).cast("int").alias("label"))
              .orderBy(F.xxhash64("label_key"), "label_key").limit(most_rows))
    turn = F.xxhash64("label_key")
    rows = (docs.join(F.broadcast(chosen), column(key) == F.col("label_key"))
            .select(column(text).cast("string").alias("text"), "label", turn.alias("turn"),
                    F.pmod(turn, F.lit(learners)).alias("learner"))
            .repartition("learner").sortWithinPartitions("learner", "turn", "label", "text"))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, learner = None, None
        for batch in batches:
            for part in slices(batch, "text"):
                texts = part.column("text").cast(pa.large_binary()).to_pylist()
                for body, quality, of in zip(texts, part.column("label").to_pylist(),
                                             part.column("learner").to_pylist()):
                    if of != now:
                        if learner is not None:
                            yield learner.result()
                        now, learner = of, OnlineLearner()
                    learner.learn(body, quality)
        if learner is not None:
            yield learner.result()

    # The result has at most one row for each of the fixed number of weights.
    found = rows.mapInArrow(learn, "at long, weight double").groupBy("at").agg(
        F.sum("weight").alias("weight"), F.count("*").alias("n")).toPandas()
    weights = np.zeros(N_WEIGHTS)
    if len(found):
        weights[found["at"]] = found["weight"] / found["n"].max()
    return weights


def score_documents(docs: DataFrame, weights: np.ndarray, keep: list[str], text: str = "text") -> DataFrame:
    """A struct ``row`` of the columns ``keep`` with ``score``, from 0 to 1.  Null and empty
    texts get the score of the bias."""
    spread = docs.sparkSession.sparkContext.broadcast(weights)
    return annotate(docs, text, keep, "score double",
                    lambda texts: [[probability(t, spread.value) for t in texts]])
