"""A toxicity score for documents: logistic regression on character n-grams that
are scaled by their naive Bayes log-count ratios.

A text is the set of its words, each with a space on either side, and a feature is the
number of times that an n-gram occurs in them, over the root of the number of words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabrisk.llm.texts import annotate, column, window_hashes
from tabrisk.models.optimise import minimise
from tabrisk.storage import saved

_WORD = re.compile(r"\w+")
_SIZES = range(4, 7)
_BITS = 18
N_WEIGHTS = 2**_BITS + 1
_WORDS_AT_ONCE = 50_000


def distinct_words(text: bytes | None) -> list[str]:
    """The distinct lower-case words of a text; none for null."""
    return list(dict.fromkeys(_WORD.findall((text or b"").decode("utf-8", "replace").lower())))


def ngrams(words: list[str]) -> Iterator[np.ndarray]:
    """Hashed numbers of all words' character n-grams, their ends included, in parts."""
    for i in range(0, len(words), _WORDS_AT_ONCE):
        padded = "".join([f" {w} " for w in words[i:i + _WORDS_AT_ONCE]])
        codes = np.frombuffer(padded.encode("utf-32-le"), np.uint32)
        # Where one word ends and the next begins, there are two spaces.
        ends = np.cumsum((codes == 32) & (np.roll(codes, 1) == 32))
        for n in _SIZES:
            within = ends[n - 1:] == ends[:max(len(ends) - n + 1, 0)]
            yield (window_hashes(codes, n)[within] >> np.uint64(64 - _BITS)).astype(np.int32)


def features(text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """Ascending feature numbers of a text and their values."""
    words = distinct_words(text)
    at, times = np.unique(np.concatenate([np.empty(0, np.int32), *ngrams(words)]), return_counts=True)
    return at, times / np.sqrt(max(len(words), 1))


def _fit(rows: pd.DataFrame, ratios: np.ndarray, penalty: float) -> np.ndarray:
    """Weights of all features and the bias, by penalised logistic regression."""
    at, row = np.concatenate(rows["at"]).astype(int), np.repeat(np.arange(len(rows)), rows["at"].map(len))
    used, place = np.unique(at, return_inverse=True)
    scaled = np.concatenate(rows["value"]) * ratios[at]
    label = rows["label"].to_numpy(float)

    def loss(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        weights, bias = points[0, :-1], points[0, -1]
        margin = np.bincount(row, scaled * weights[place], len(rows)) + bias
        error = (1 / (1 + np.exp(-np.clip(margin, -35, 35))) - label) / len(rows)
        slope = np.bincount(place, scaled * error[row], len(used)) + penalty * weights
        value = np.mean(np.logaddexp(0, margin) - label * margin) + penalty / 2 * weights @ weights
        return np.array([value]), np.append(slope, error.sum())[None]

    found = minimise(loss, np.zeros((1, len(used) + 1)), most_steps=100)[0]
    weights = np.zeros(N_WEIGHTS)
    weights[used], weights[-1] = found[:-1] * ratios[used], found[-1]
    return weights


def train_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                   label: str = "toxic", most_rows: int = 8_000, smoothing: float = 3.0,
                   least_ratio: float = 1.0, penalty: float = 1e-4) -> np.ndarray:
    """Learn the weights of all features, and at last the bias, from labelled documents.

    At most ``most_rows`` labelled keys are used, chosen by a hash.  A key with several
    labels is toxic if one of them says so; rows without a key or a label are left out.
    N-grams about as common in toxic as in other texts, those whose log-count ratio is
    below ``least_ratio`` either way, get no weight.  Unless both labels occur, only the bias
    has weight; it gives the share of toxic rows, counting one more of each label.
    """
    chosen = (labels.where(column(key).isNotNull() & column(label).isNotNull())
              .groupBy(column(key).alias("label_key"))
              .agg(F.max((column(label) > 0).cast("int")).alias("label"))
              .orderBy(F.xxhash64("label_key"), "label_key").limit(most_rows))
    rows = (docs.join(F.broadcast(chosen), column(key) == F.col("label_key"))
            .select("label", column(text).cast("string").alias("text")))
    data = saved(annotate(rows, "text", ["label"], "at array<int>, value array<double>",
                          lambda texts: zip(*map(features, texts))).select("row.label", "at", "value"),
                 "toxicity_features")
    totals = dict(data.groupBy("label").count().collect())
    if len(totals) < 2:
        weights = np.zeros(N_WEIGHTS)
        weights[-1] = np.log((totals.get(1, 0) + 1) / (totals.get(0, 0) + 1))
        return weights
    # One row for each of the fixed number of features at most.
    counts = data.select("label", F.explode("at").alias("at")).groupBy("at").agg(
        F.count_if(F.col("label") == 1).alias("toxic"), F.count_if(F.col("label") == 0).alias("clean")).toPandas()
    ratios = np.zeros(N_WEIGHTS - 1)
    share = [totals[k] / sum(totals.values()) for k in (0, 1)]
    ratios[counts["at"]] = np.log((counts["toxic"] + smoothing * share[1]) / totals[1]) \
        - np.log((counts["clean"] + smoothing * share[0]) / totals[0])
    ratios[np.abs(ratios) < least_ratio] = 0

    def telling(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, value = ([x.values.to_numpy() for x in batch.column(c)] for c in ("at", "value"))
            kept = [ratios[x] != 0 for x in at]
            yield pa.RecordBatch.from_arrays(
                [batch.column("label"), pa.array([x[k] for x, k in zip(at, kept)], pa.list_(pa.int32())),
                 pa.array([x[k] for x, k in zip(value, kept)], pa.list_(pa.float64()))],
                ["label", "at", "value"])

    return _fit(data.mapInArrow(telling, data.schema).toPandas(), ratios, penalty)


def score_toxicity(docs: DataFrame, weights: np.ndarray, keep: list[str], text: str = "text") -> DataFrame:
    """A struct ``row`` of the columns ``keep`` with ``score``, from 0 to 1.

    Null and empty texts, and texts without a word, get the score of the bias."""
    spread = docs.sparkSession.sparkContext.broadcast(weights)

    def score(text: bytes | None) -> float:
        words, weights = distinct_words(text), spread.value
        margin = sum(weights[at].sum() for at in ngrams(words)) / max(len(words), 1)**0.5 + weights[-1]
        return float(1 / (1 + np.exp(-np.clip(margin, -35, 35))))

    return annotate(docs, text, keep, "score double", lambda texts: [map(score, texts)])
