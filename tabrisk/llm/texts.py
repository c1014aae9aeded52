"""Running a text function over whole documents, and the word hashes that the
text operators share.

Words are maximal runs of anything but ASCII white space, as ``bytes.split``
gives them for UTF-8 text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SLICE_BYTES = 4 << 20
_MIX = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(29)


def column(name: str) -> Column:
    """A column by its exact name, dots included."""
    return F.col(f"`{name}`")


def slices(batch: pa.RecordBatch, text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about ``limit`` bytes of text, or one
    row if that row alone is longer.  This bounds a worker's memory."""
    if not batch.num_rows:
        return
    lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(lengths, dtype=np.int64) // limit
    starts = np.flatnonzero(np.diff(part, prepend=part[0] - 1))
    for a, b in zip(starts, [*starts[1:], batch.num_rows]):
        yield batch.slice(a, b - a)


def annotate(docs: DataFrame, text: str, keep: list[str], fields: str,
             function: Callable[..., Iterable], beside: str | None = None) -> DataFrame:
    """Columns computed from each whole text, next to the row's own columns.

    ``function`` gets some texts as UTF-8 bytes (None for null) and returns one
    sequence of values for each of ``fields`` (a DDL string).  The result has a
    struct ``row`` of the columns named in ``keep`` and then the new fields, so no
    name of an input column can clash with them.  The values of a column ``beside``
    are given to the function as a second list.  Nothing is shuffled.
    """
    source = docs.select(F.struct(*[column(c).alias(c) for c in keep]).alias("row"),
                         column(text).cast("string").alias("text"),
                         *([] if beside is None else [column(beside).alias("beside")]))
    added = T.StructType.fromDDL(fields)
    schema = T.StructType([source.schema["row"], *added.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        kinds = [to_arrow_type(f.dataType) for f in added.fields]
        for batch in batches:
            for part in slices(batch, "text"):
                texts = part.column("text").cast(pa.large_binary()).to_pylist()
                more = [] if beside is None else [part.column("beside").to_pylist()]
                values = [pa.array(v, kind) for v, kind in zip(function(texts, *more), kinds)]
                yield pa.RecordBatch.from_arrays([part.column("row"), *values],
                                                 ["row", *[f.name for f in added.fields]])

    return source.mapInArrow(run, schema)


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of each run of ``width`` consecutive words, from the words'
    hashes; empty if there are fewer words."""
    n = max(len(hashes) - width + 1, 0)
    out = np.zeros(n, np.uint64)
    for i in range(width if n else 0):
        out ^= out >> _SHIFT
        out *= _MIX
        out += hashes[i:i + n]
    return (out ^ (out >> _SHIFT)) * _MIX
