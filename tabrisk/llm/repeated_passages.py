"""Removing passages that stand earlier in the corpus, by looking up word windows.

A passage is a duplicate if it has a least number of words and stands in the text
before it, of other documents or its own.  Every window of that length is looked
up by its hash, so no passage is missed, whatever it is put together from.

Windows are sent in blocks.  Each window has an anchor, the five words in it
with the smallest hash; neighbouring windows with one anchor form a block.
A passage thus has the same anchors wherever it stands, and a window need only be
compared with those in blocks of the same anchor.  Where very many different blocks
share an anchor, as around a common line, each of their windows is a block with an
anchor of its own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabrisk.llm.texts import annotate, column, slices, window_hashes, word_hashes

_ANCHOR = 5
_HASH = 6  # bytes of a window's hash, which only tells windows of one anchor apart
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_SAMPLE = 64  # one text in so many is looked at to find crowded anchors
_MOST_CROWDED = 10_000


def _first_smallest(values: np.ndarray, width: int) -> np.ndarray:
    """For each run of ``width`` values, the position of its first smallest one."""
    at, covered = np.arange(len(values)), 1
    while covered < width:
        step = min(covered, width - covered)
        left, right = at[:-step], at[step:]
        at = np.where(values[left] <= values[right], left, right)
        covered += step
    return at


def _blocks(keys: np.ndarray, texts: list[bytes | None], width: int,
            crowded: np.ndarray) -> pa.RecordBatch | None:
    """The blocks of some documents: key, anchor, start (word number of the first window),
    number of windows, and the windows' hashes.

    Of equal blocks only the earliest is sent to the others of its anchor.  The rest are
    known to be copies: they have no hashes, and a random anchor spreads them.  Blocks with
    a crowded anchor are split into their windows, which are dealt out by their own hash."""
    words = [(t or b"").split() for t in texts]
    sizes = np.array([len(w) for w in words])
    ends = np.cumsum(sizes)
    hashes = word_hashes([w for of in words for w in of])
    if len(hashes) < width:
        return None
    anchors, windows = window_hashes(hashes, _ANCHOR), window_hashes(hashes, width)
    at = _first_smallest(anchors, width - _ANCHOR + 1)
    of = np.repeat(np.arange(len(sizes)), sizes)[:len(windows)]
    whole = np.flatnonzero(np.arange(len(windows)) + width <= ends[of])  # within one document
    if not len(whole):
        return None
    at, of, windows = at[whole], of[whole], windows[whole]
    begins = (np.diff(at, prepend=-1) != 0) | (np.diff(of, prepend=-1) != 0)
    first = np.flatnonzero(begins)
    split = np.repeat(np.isin(anchors[at[first]], crowded), np.diff(first, append=len(whole)))
    first = np.flatnonzero(begins | split)
    count = np.diff(first, append=len(whole))
    of, anchor = of[first], anchors[at[first]]
    anchor = np.where(split[first], window_hashes(windows[first] + anchor * _SPREAD, 1), anchor)
    key, start = keys[of], whole[first] - (ends - sizes)[of]
    same = (windows[first] ^ (windows[first] >> np.uint64(31))) * _SPREAD + windows[first + count - 1]
    order = np.lexsort((start, key, same))
    leads = np.flatnonzero(np.diff(same[order], prepend=~same[order[:1]]) != 0)
    lead = np.empty_like(order)
    lead[order] = np.repeat(order[leads], np.diff(leads, append=len(order)))
    copy = (key != key[lead]) | (start != start[lead])
    once = copy | (lead == np.arange(len(lead)))  # a row that is repeated is sent once
    sent = np.repeat(once & ~copy, count)
    windows = windows[sent]
    key, start, anchor, count, copy = (x[once] for x in (key, start, anchor, count, copy))
    anchor = np.where(copy, window_hashes(key.view(np.uint64) * _SPREAD + start.astype(np.uint64), 1), anchor)
    offsets = np.concatenate(([0], np.cumsum(np.where(copy, 0, count)))) * _HASH
    data = np.ascontiguousarray(windows.view(np.uint8).reshape(-1, 8)[:, 8 - _HASH:])
    packed = pa.Array.from_buffers(pa.binary(), len(count), [None, pa.py_buffer(offsets.astype(np.int32)),
                                                             pa.py_buffer(data)])
    return pa.RecordBatch.from_arrays(
        [pa.array(key), pa.array(anchor.view(np.int64)), pa.array(start.astype(np.int32)),
         pa.array(count.astype(np.int32)), packed], ["key", "anchor", "start", "count", "windows"])


def _whole_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that don't part equal rows of key, anchor and start."""
    held = None
    for batch in batches:
        if held is not None:
            batch = pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
        place = np.stack([c.to_numpy() for c in batch.columns[:3]])
        cut = np.flatnonzero((place != place[:, -1:]).any(0))
        cut = int(cut[-1]) + 1 if len(cut) else 0
        if cut:
            yield batch.slice(0, cut)
        held = batch.slice(cut)
    if held is not None:
        yield held


def _copies(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Word spans covered by windows that occur earlier, from blocks in the order of
    anchor, key and start."""
    seen = {"anchor": None, "windows": np.empty(0, np.uint64)}
    for batch in _whole_places(b for b in batches if b.num_rows):
        key, anchor, start, count = (c.to_numpy() for c in batch.columns[:4])
        packed = batch.column("windows")
        known = pa.compute.binary_length(packed).to_numpy() == 0
        sent = np.where(known, 0, count)
        hashes = np.zeros((sent.sum(), 8), np.uint8)
        hashes[:, :_HASH] = np.frombuffer(b"".join(packed.to_pylist()), np.uint8).reshape(-1, _HASH)
        row = np.repeat(np.arange(len(key)), sent)
        place = start[row] + np.arange(len(row)) - (np.cumsum(sent) - sent)[row]
        windows = window_hashes(hashes.view(np.uint64)[:, 0] + anchor.view(np.uint64)[row] * _SPREAD, 1)
        _, first, of = np.unique(windows, return_index=True, return_inverse=True)
        lead = first[of]
        copy = (key[row] != key[row[lead]]) | (place != place[lead])
        # A group of one anchor may go on from the batch before.
        begun = anchor[row] == anchor[0]
        if seen["anchor"] == anchor[0]:
            copy |= begun & np.isin(windows, seen["windows"])
        last = np.unique(windows[anchor[row] == anchor[-1]])
        seen = {"anchor": anchor[-1], "windows": np.union1d(seen["windows"], last)
                if seen["anchor"] == anchor[-1] else last}
        found = np.flatnonzero(copy)
        new = (np.diff(found, prepend=-2) != 1) | (np.diff(row[found], prepend=-1) != 0)
        begin, end = found[new], found[np.append(new[1:], True)[:len(found)]]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([key[row[begin]], key[known]])),
             pa.array(np.concatenate([place[begin], start[known]]).astype(np.int32)),
             pa.array(np.concatenate([place[end] + width, (start + count)[known] + width - 1]).astype(np.int32))],
            ["key", "start", "end"])


def _dealt(docs: DataFrame, key: str, text: str, width: int, crowd: int) -> DataFrame:
    """The blocks of all documents.  Anchors that about ``crowd`` different blocks or more
    share are split; a sample of the texts tells which, so it steers only where blocks go."""
    source = docs.where(column(key).isNotNull()).select(
        column(key).cast("long").alias("key"), column(text).cast("string").alias("text"))

    def blocks(source: DataFrame, crowded: np.ndarray) -> DataFrame:
        def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch, "text"):
                    texts = part.column("text").cast(pa.large_binary()).to_pylist()
                    if (found := _blocks(part.column("key").to_numpy(), texts, width, crowded)) is not None:
                        yield found

        return source.mapInArrow(cut, "key long, anchor long, start int, count int, windows binary")

    sample = blocks(source.where(F.pmod(F.xxhash64("key"), F.lit(_SAMPLE)) == 0), np.empty(0, np.uint64))
    found = (sample.where("length(windows) > 0").select("anchor", F.xxhash64("windows").alias("block")).distinct()
             .groupBy("anchor").count().where(F.col("count") * _SAMPLE >= crowd)
             .orderBy(F.desc("count"), "anchor").limit(_MOST_CROWDED).collect())
    return blocks(source, np.array([r["anchor"] for r in found], np.int64).view(np.uint64))


def repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text",
                      width: int = 20, crowd: int = 16_384) -> DataFrame:
    """Spans (key, start, end) of word numbers that are covered by windows of ``width`` words
    whose sequence also starts earlier: in a smaller key, or before in the same document.

    Spans may touch and overlap.  Keys are whole numbers and name one text each; repeated
    rows aren't copies of each other, and rows without a key take no part.  Blocks are sorted by
    anchor; equal ones are mostly dropped before the shuffle, and anchors that ``crowd`` or more
    different ones share are split, so neither a passage nor a short line that very many
    documents share crowds one task."""
    if width < 2 * _ANCHOR:
        raise ValueError(f"width must be at least {2 * _ANCHOR}")
    return (_dealt(docs, key, text, width, crowd).repartition("anchor")
            .sortWithinPartitions("anchor", "key", "start")
            .mapInArrow(lambda batches: _copies(batches, width), "key long, start int, end int"))


def _rest(text: bytes | None, spans: list[dict] | None) -> tuple[list[bytes], list[bytes]]:
    """All words of a text, and those outside the spans."""
    words = (text or b"").split()
    if not spans:
        return words, words
    keep = bytearray(b"\1") * len(words)
    for span in spans:
        keep[span["start"]:span["end"]] = bytes(span["end"] - span["start"])
    return words, list(compress(words, keep))


def remove_repeated(docs: DataFrame, keep: list[str], key: str = "doc_id", text: str = "text",
                    width: int = 20, with_text: bool = True) -> DataFrame:
    """Each document without the passages that stand earlier.

    Returns a struct ``row`` of the columns ``keep`` with ``n_words``, ``n_removed``,
    ``kept_sha256`` and, if asked for, ``kept_text``: the remaining words joined by spaces.
    Null and blank texts have no words."""
    spans = (repeated_passages(docs, key, text, width).groupBy("key")
             .agg(F.collect_list(F.struct("start", "end")).alias("spans")))
    held = docs.select(F.struct(*[column(c).alias(c) for c in keep]).alias("kept"),
                       column(text).alias("text"), column(key).cast("long").alias("of"))

    def rest(texts: list[bytes | None], spans: list[list[dict] | None]):
        out = []
        for body, found in zip(texts, spans):
            words, left = _rest(body, found)
            joined = b" ".join(left)
            out.append((len(words), len(words) - len(left), hashlib.sha256(joined).hexdigest(),
                        *([joined.decode()] if with_text else [])))
        return zip(*out)

    fields = "n_words long, n_removed long, kept_sha256 string" + ", kept_text string" * with_text
    done = annotate(held.join(spans, F.col("of") == F.col("key"), "left"), "text", ["kept"], fields,
                    rest, beside="spans")
    return done.select(F.col("row.kept").alias("row"), *done.columns[1:])
