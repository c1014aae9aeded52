"""Near-duplicate documents by SimHash fingerprints.

Fingerprints are compared through an embedding that is cheap to search: the bit
count of each two-bit segment.  The Manhattan distance of two embeddings is never
more than the number of differing bits, so a search by it loses no pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabrisk.llm.components import connected_components
from tabrisk.storage import saved
from tabrisk.llm.texts import annotate, column

_UPPER = bytes(range(65, 91))
_LOWER = bytes.maketrans(_UPPER, _UPPER.lower())
_LOW_BITS = 0x5555555555555555
_BLOCKS = 8
_NO_KEY = 1 << 62
_PAIRS_AT_ONCE = 1 << 22


def fingerprint(text: bytes | None, shingle: int = 4, seed: int = 42) -> int:
    """The 64-bit SimHash of a text: a bit is set if it is set in over half of the
    hashes of the text's word shingles, repeats included.  A text with fewer words is
    one shingle; one without words, and null, has fingerprint 0."""
    words = (text or b"").translate(_LOWER).split()
    if not words:
        return 0
    joined, width = b" ".join(words), min(shingle, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-1]))[:len(words) - width + 1].tolist()
    ends = (ends[width - 1:] - 1).tolist()
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], seed) for a, b in zip(starts, ends)],
                      dtype=">u8")
    set_bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_bits > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, key: str, text: str, shingle: int) -> DataFrame:
    """(doc_id, fingerprint) of each row, the fingerprint as a signed long."""
    def signed(texts: list[bytes | None]):
        return [np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64)]

    return annotate(docs, text, [key], "fingerprint long", signed).select(
        column("row")[key].alias("doc_id"), "fingerprint")


def segment_counts(value: Column) -> Column:
    """The bit counts of the 32 two-bit segments, in unary: 00, 01 or 11.

    In this form the Manhattan distance of two embeddings is the number of bits in
    which they differ."""
    low, high = value.bitwiseAND(F.lit(_LOW_BITS)), \
        F.shiftrightunsigned(value, 1).bitwiseAND(F.lit(_LOW_BITS))
    return low.bitwiseOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))


def grid_cells(counts: Column, distance: int) -> Column:
    """The cells in which to look for embeddings within a Manhattan distance.

    The 32 counts are cut into blocks.  Two embeddings within the distance agree in all
    blocks but ``distance``, so they share the cell of one choice of the others."""
    size = 64 // _BLOCKS
    cells = []
    for chosen in combinations(range(_BLOCKS), _BLOCKS - distance):
        mask = sum((2**size - 1) << (size * i) for i in chosen)
        signed = mask - 2**64 if mask >= 2**63 else mask
        cells.append(F.xxhash64(F.lit(signed), counts.bitwiseAND(F.lit(signed))))
    return F.array(*cells)


def _linked(counts: np.ndarray, prints: np.ndarray, distance: int) -> list[np.ndarray]:
    """Links that connect what lies within the distance, among the members of one cell,
    by their places: a spanning forest instead of all pairs."""
    left, links = np.arange(len(prints)), []
    while len(left):
        front, left = left[:1], left[1:]
        while len(front) and len(left):
            step = max(1, _PAIRS_AT_ONCE // len(left))
            part, rest = front[:step], front[step:]
            near = np.bitwise_count(counts[part, None] ^ counts[left]) <= distance
            i, j = np.nonzero(near)
            near = np.bitwise_count(prints[part[i]] ^ prints[left[j]]) <= distance
            j, first = np.unique(j[near], return_index=True)
            if len(j):
                links.append(np.stack([part[i[near][first]], left[j]]))
            front, left = np.concatenate([rest, left[j]]), np.delete(left, j)
    return links


def similar_fingerprints(prints: DataFrame, distance: int, node: str = "fingerprint") -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``distance`` bits, each given
    by its value in the column ``node``, a whole number.

    Each cell yields at most one link less than it has members, so a crowd of near
    copies makes no quadratic number of rows.  ``distance`` is at most 6."""
    if not 0 <= distance < _BLOCKS - 1:
        raise ValueError(f"distance must be from 0 to {_BLOCKS - 2}")
    counts = segment_counts(F.col("fingerprint"))
    cells = (prints.select("fingerprint", F.col(node).alias("node"),
                           F.explode(grid_cells(counts, distance)).alias("cell"))
             .repartition("cell").sortWithinPartitions("cell")
             .select("cell", "fingerprint", counts.alias("counts"), "node"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in _runs(batches):
            links = _linked(cell[2].view(np.uint64), cell[1].view(np.uint64), distance)
            if links:
                a, b = cell[3][np.concatenate(links, axis=1)]
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return cells.mapInArrow(search, "a long, b long").distinct()


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Groups of two rows or more with one value in the first column, by which the rows
    are sorted."""
    held = None
    for batch in batches:
        rows = np.stack([c.to_numpy() for c in batch.columns])
        rows = rows if held is None else np.concatenate([held, rows], axis=1)
        cuts = np.flatnonzero(np.diff(rows[0])) + 1
        starts, ends = np.concatenate(([0], cuts)), np.concatenate((cuts, [rows.shape[1]]))
        for i in np.flatnonzero(ends[:-1] - starts[:-1] > 1):
            yield rows[:, starts[i]:ends[i]]
        held = rows[:, starts[-1]:]
    if held is not None and held.shape[1] > 1:
        yield held


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 4,
                    distance: int = 4) -> DataFrame:
    """Groups of documents whose fingerprints are linked, directly or through others, by
    at most ``distance`` differing bits.

    Returns doc_id, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest
    doc_id in the group.  Null, empty and blank texts have fingerprint 0 and are linked
    like any other.  Rows with a null key get the component of the others in their group,
    or null if there are none.  Keys are whole numbers below 2**62.
    """
    prints = saved(fingerprints(docs, key, text, shingle), "fingerprints")
    # A fingerprint's node is its smallest key, so that a group is named by its smallest node.
    # Without a key it gets a number above all keys.
    unnamed = F.shiftrightunsigned("fingerprint", 2).bitwiseOR(F.lit(_NO_KEY))
    nodes = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
                  .select("fingerprint", F.coalesce("first_id", unnamed).alias("node")), "distinct_fingerprints")
    groups = connected_components(similar_fingerprints(nodes, distance, "node")).withColumnRenamed("node", "of")
    member = nodes.join(groups, F.col("node") == F.col("of"), "left").select(
        F.col("fingerprint").alias("print"), F.coalesce("component", "node").alias("component_id"))
    return (prints.join(member, F.col("fingerprint") == F.col("print"))
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                    F.when(F.col("component_id") < _NO_KEY, F.col("component_id")).alias("component_id")))


def keep_first(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 4,
               distance: int = 4) -> DataFrame:
    """The documents without those that have a near duplicate of smaller id.  Rows that
    share an id stay or go together; rows without one stay."""
    repeats = near_duplicates(docs, key, text, shingle, distance).where("doc_id != component_id")
    return docs.join(repeats.select(F.col("doc_id").alias(key)).distinct(), key, "left_anti") \
        .select(*[column(c) for c in docs.columns])
