"""Ranked search of documents by their words, with exact integer scores.

A document is a vector of impacts, one for each word that an item asks for, and an item
a vector of word weights; the score is their inner product.  Each task orders its
vectors by length and cuts them into buckets.  By the Cauchy-Schwarz inequality a
whole bucket can be too short to beat the scores found so far, and within a bucket an
item's heaviest words bound what the others can add.  Only what is left is scored.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabrisk.llm.decontamination import words
from tabrisk.llm.texts import annotate, column
from tabrisk.storage import saved

_BUCKET = 2048
_ENTRIES_AT_ONCE = 1 << 21
_SLACK = 1 + 1e-9  # lengths and bounds are rounded


@dataclass
class ItemBlock:
    """Some items with their words as numbers, and how often each item holds each."""

    keys: list
    numbers: dict[bytes, int]
    terms: list[np.ndarray]
    times: list[np.ndarray]


def item_blocks(items: DataFrame, item: str, text: str, block_words: int) -> Iterator[ItemBlock]:
    """The items in blocks of about ``block_words`` distinct words each, which bounds what is
    sent to the tasks."""
    def started():
        return ItemBlock([], {}, [], [])

    block = started()
    for row in items.select(column(item).alias("item"), column(text).cast("string").alias("text")).toLocalIterator():
        counts = Counter(words(row["text"].encode() if row["text"] else None))
        if not counts:
            continue
        terms = np.array([block.numbers.setdefault(w, len(block.numbers)) for w in counts], np.int32)
        order = np.argsort(terms)
        block.keys.append(row["item"])
        block.terms.append(terms[order])
        block.times.append(np.fromiter(counts.values(), np.int64, len(counts))[order])
        if len(block.numbers) >= block_words:
            yield block
            block = started()
    if block.keys:
        yield block


def term_counts(docs: DataFrame, key: str, text: str, numbers: dict[bytes, int]) -> DataFrame:
    """(key, n, terms, times): the number of words of each document, and its asked words
    with their occurrences."""
    known = docs.sparkSession.sparkContext.broadcast(numbers)

    def count(texts: list[bytes | None]):
        for text in texts:
            found = words(text)
            asked = Counter(filter(None.__ne__, map(known.value.get, found)))
            yield len(found), list(asked), list(asked.values())

    return annotate(docs, text, [key], "n long, terms array<int>, times array<int>",
                    lambda texts: zip(*count(texts))).select(
        column("row")[key].alias("key"), "n", "terms", "times")


class Searcher:
    """The best documents so far for each item of a block."""

    def __init__(self, block: ItemBlock, weights: np.ndarray, k: int):
        self.k, self.weights, self.terms = k, weights, block.terms
        self.asked = [times * weights[terms] for terms, times in zip(block.terms, block.times)]
        self.best = [np.empty((2, 0), np.int64) for _ in block.terms]
        # Words are measured in units of their weight's root, on both sides, so that common
        # words don't make a document long.
        self.unit = np.sqrt(np.maximum(weights, 1))
        self.heavy = [np.argsort(-a / self.unit[t], kind="stable") for a, t in zip(self.asked, block.terms)]

    def search(self, keys: np.ndarray, starts: np.ndarray, terms: np.ndarray, impacts: np.ndarray) -> None:
        """Search documents of which number i has the entries from ``starts[i]``."""
        sizes = np.diff(starts)
        row = np.repeat(np.arange(len(keys)), sizes)
        squares = np.bincount(row, (impacts * self.unit[terms])**2, len(keys))
        order = np.argsort(-squares, kind="stable")
        order = order[squares[order] > 0]
        place = np.full(len(keys), len(keys))
        place[order] = np.arange(len(order))
        entries = np.lexsort((terms, place[row] // _BUCKET))
        entries = entries[place[row[entries]] < len(keys)]
        bucket_of = place[row[entries]] // _BUCKET
        for b in range(-(-len(order) // _BUCKET)):
            members = order[b * _BUCKET:(b + 1) * _BUCKET]
            a, z = np.searchsorted(bucket_of, [b, b + 1])
            part = entries[a:z]
            self._bucket(keys[members], squares[members], place[row[part]] - b * _BUCKET, terms[part], impacts[part])

    def _bucket(self, keys, squares, member, terms, impacts) -> None:
        """Search one bucket, whose entries are ordered by word."""
        longest = np.sqrt(squares[0]) * _SLACK
        for i, (asked_terms, asked, heavy) in enumerate(zip(self.terms, self.asked, self.heavy)):
            least = self.best[i][0, -1] if self.best[i].shape[1] == self.k else 1
            share = (asked / self.unit[asked_terms])[heavy]
            # What the words from each place on can add at most, per unit of length.
            rest = np.sqrt(np.append(np.cumsum(share[::-1]**2)[::-1], 0.0))
            focus = int(np.argmax(rest * longest < least))
            if not focus:
                continue
            chosen = asked_terms[heavy[:focus]]
            starts, ends = np.searchsorted(terms, chosen), np.searchsorted(terms, chosen, "right")
            at = _ranges(starts, ends)
            times = np.repeat(asked[heavy[:focus]], ends - starts)
            sure = np.bincount(member[at], times * impacts[at].astype(float), len(keys))
            known = np.bincount(member[at], (impacts[at] * self.unit[terms[at]])**2, len(keys))
            most = (sure + rest[focus] * np.sqrt(np.maximum(squares * _SLACK - known, 0))) * _SLACK
            left = np.flatnonzero((most >= least) & (sure > 0))
            if len(left):
                self._score(i, keys, left, member, terms, impacts)

    def _score(self, i, keys, left, member, terms, impacts) -> None:
        """Score the documents ``left`` of a bucket exactly, and keep the best."""
        starts = np.searchsorted(terms, self.terms[i])
        ends = np.searchsorted(terms, self.terms[i], "right")
        at = _ranges(starts, ends)
        scores = np.zeros(len(keys), np.int64)
        np.add.at(scores, member[at], np.repeat(self.asked[i], ends - starts) * impacts[at])
        found = np.concatenate([self.best[i], np.stack([scores[left], keys[left]])], axis=1)
        found = found[:, found[0] > 0]
        self.best[i] = found[:, np.lexsort((found[1], -found[0]))[:self.k]]


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All numbers from each start up to its end, one range after the other."""
    sizes = ends - starts
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def _search_block(docs: DataFrame, block: ItemBlock, key: str, text: str, k: int) -> DataFrame:
    counted = saved(term_counts(docs, key, text, block.numbers), "term_counts")
    total, length = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(len(block.numbers))
    for r in counted.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        holding[r["term"]] = r["count"]
    weights = np.floor(1000 * np.log((2 * total + 2) / (2 * holding + 1))).astype(np.int64)
    shared = docs.sparkSession.sparkContext.broadcast((block, weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, weights = shared.value
        searcher = Searcher(block, weights, k)
        for batch in batches:
            sizes = batch.column("terms").value_lengths().to_numpy()
            part = np.cumsum(sizes, dtype=np.int64) // _ENTRIES_AT_ONCE
            cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
            for a, z in zip(cuts, cuts[1:]):
                rows = batch.slice(a, z - a)
                starts = np.concatenate(([0], np.cumsum(sizes[a:z], dtype=np.int64)))
                n = rows.column("n").to_numpy()
                length_share = np.repeat(25 + 75 * n * total // max(length, 1), sizes[a:z])
                times = rows.column("times").flatten().to_numpy().astype(np.int64)
                impacts = 1_000_000_000 * times // (1000 * times + 8 * length_share)
                searcher.search(rows.column("key").to_numpy(), starts,
                                rows.column("terms").flatten().to_numpy(), impacts)
        for i, (scores, keys) in enumerate(searcher.best):
            if len(keys):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(keys), i)), pa.array(keys), pa.array(scores)], ["i", "key", "score"])

    best = Window.partitionBy("i").orderBy(F.desc("score"), "key")
    found = (counted.where(F.col("key").isNotNull() & (F.size("terms") > 0))
             .mapInArrow(search, "i long, key long, score long")
             .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k))
    return saved(found, "search_results")


def search_documents(docs: DataFrame, items: DataFrame, k: int = 10, key: str = "doc_id", text: str = "text",
                     item: str = "item_id", item_text: str = "text", block_words: int = 200_000) -> DataFrame:
    """The ``k`` documents that score highest for each item: (item_id, rank, doc_id, score).

    Words are runs of letters, digits and signs beyond ASCII, with A to Z in lower case.
    Rare words weigh more, repeats in a document add ever less, and long documents score
    lower; scores are whole numbers.  Equal scores are ranked by ascending key, a whole number.
    Documents without an asked word are never found.  Null and empty texts have no words.
    Rows without a key can't be named, so they only count in the statistics.  Every row of
    ``items`` is searched for on its own, and those without words find nothing.
    """
    kind = items.select(column(item).alias("item_id")).schema["item_id"].dataType.simpleString()
    out = docs.sparkSession.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    for block in item_blocks(items, item, item_text, block_words):
        keys = docs.sparkSession.createDataFrame(list(enumerate(block.keys)), f"i long, item_id {kind}")
        found = _search_block(docs, block, key, text, k)
        out = out.unionByName(found.join(F.broadcast(keys), "i").select(
            "item_id", "rank", F.col("key").alias("doc_id"), "score"))
    return out
