"""Token ids as flat binary files that training jobs can map into memory.

A part holds the ids of some documents back to back, as little-endian unsigned
integers of two bytes (four if the vocabulary needs them), next to the 64-bit
offsets at which the documents start and their keys.  A small table lists the parts
in key order, so that prefix sums of their lengths give each part's place in the
whole sequence of ids.
"""

from __future__ import annotations

import string
import uuid
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabrisk import storage
from tabrisk.storage import saved
from tabrisk.llm.texts import column, slices

OFFSET = np.dtype("<i8")
_SIGNS = string.punctuation
# Byte-level vocabularies write a byte without a visible Latin-1 sign as a sign from 256 on.
_UNSEEN = {b: 256 + i for i, b in enumerate(
    b for b in range(256) if b == 32 or not chr(b).isprintable())}


def id_type(size: int) -> np.dtype:
    """The type of the ids in the files: ``size`` bytes, 2 or 4."""
    return np.dtype(f"<u{size}")


class Encoder:
    """Ids of texts by a byte-level tokenizer file, with a memory of words seen before.

    Such a tokenizer never joins a word to the space before the next one, nor letters to
    the signs after them.  So words can be encoded one by one, each with its leading space,
    and closing signs on their own.  Only texts in which white space follows white space
    are encoded as a whole."""

    def __init__(self, tokenizer_file: str, most_words: int = 1_000_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.type = id_type(2 if self.tokenizer.get_vocab_size() <= 2**16 else 4)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.most_words = most_words
        self.known: dict[str, bytes | None] = {}
        self.signs: dict[str, bytes] = {}

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [array(self.type.char, x.ids).tobytes()
                for x in self.tokenizer.encode_batch(texts, add_special_tokens=False)]

    def _word_ids(self, words: set[str]) -> dict[str, bytes]:
        """The ids of words with the space before them.  Those that are all letters need no
        splitting and go straight to the tokenizer's merges."""
        merge, kind = self.tokenizer.model.tokenize, self.type.char
        space = chr(_UNSEEN[32])
        out = {w: array(kind, [t.id for t in merge(space + (
            w if w.isascii() else w.encode().decode("latin-1").translate(_UNSEEN)))]).tobytes()
            for w in words if w.isalpha()}
        others = [w for w in words if w not in out]
        out.update(zip(others, self._ids([w[:-1] if w[-1] == " " else " " + w for w in others])))
        return out

    def _remember(self, words: set[str]) -> set[str]:
        """Learn the ids of new words; returns what was added to the memory."""
        known, cut = self.known, {}
        stems = set()
        for word in words:
            if not word or word[0].isspace():
                known[word] = None
                continue
            stem = word.rstrip(_SIGNS)
            if stem != word and stem and stem[-1].isalpha() and not any(t in word for t in self.special):
                cut[word] = stem
                if stem in known:
                    continue
                word = stem
            stems.add(word)
        known.update(self._word_ids(stems))
        new = list({word[len(stem):] for word, stem in cut.items()} - self.signs.keys())
        self.signs.update(zip(new, self._ids(new)))
        for word, stem in cut.items():
            known[word] = known[stem] + self.signs[word[len(stem):]]
        return words.union(stems)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as bytes of the file format."""
        split, out = [t.split(" ") for t in texts], []
        for words in split:
            words[0] += " "  # marks the word that has no space before it
        added = self._remember(set().union(*split) - self.known.keys())
        for text, words in zip(texts, split):
            ids = list(map(self.known.__getitem__, words))
            out.append(self._ids([text])[0] if None in ids else b"".join(ids))
        if len(self.known) > self.most_words:  # the words met first are the frequent ones
            for word in added:
                del self.known[word]
            self.signs = {}
        return out


@lru_cache(maxsize=1)
def _encoder(tokenizer_file: str) -> Encoder:
    """One encoder for all tasks of a Python worker."""
    return Encoder(tokenizer_file)


def write_tokens(docs: DataFrame, tokenizer_file: str, end_id: int = 0, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """Encode every text, end it with ``end_id`` and write all in ascending key order.

    ``tokenizer_file`` must be readable on every machine.  Files go to a new folder in the
    shared storage; the table that is returned has one row for each part: ``path``,
    ``first_key``, ``n_docs``, ``n_ids``, ``id_bytes`` and ``base``, the number of ids in all
    parts before.
    A task that is repeated writes files of new names, and only those of the attempt that
    Spark accepts are listed.  Null texts are empty; keys are whole numbers, and rows
    without one are left out.
    """
    folder = storage.new_version(docs.sparkSession, "tokens")
    ordered = (docs.where(column(key).isNotNull())
               .select(column(key).cast("long").alias("key"),
                       F.coalesce(column(text).cast("string"), F.lit("")).alias("text"))
               .repartitionByRange("key").sortWithinPartitions("key", "text"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, sizes, keys, encoder = None, [0], [], None
        for batch in batches:
            for part in slices(batch, "text"):
                if encoder is None:
                    encoder = _encoder(tokenizer_file)
                    end = np.array([end_id], encoder.type).tobytes()
                    store, path = fs.FileSystem.from_uri(f"{folder}/part-{uuid.uuid4().hex}")
                    store.create_dir(path.rpartition("/")[0])
                    out, first = store.open_output_stream(f"{path}.ids"), part.column("key")[0].as_py()
                for ids in encoder.encode(part.column("text").to_pylist()):
                    out.write(ids + end)
                    sizes.append((len(ids) + len(end)) // len(end))
                keys.append(part.column("key").to_numpy())
        if encoder is None:
            return
        out.close()
        offsets = np.cumsum(sizes, dtype=OFFSET)
        for name, values in (("offsets", offsets), ("keys", np.concatenate(keys))):
            with store.open_output_stream(f"{path}.{name}") as side:
                side.write(values.astype(OFFSET).tobytes())
        uri = f"{folder}/{path.rpartition('/')[2]}"
        yield pa.RecordBatch.from_pylist([{"path": uri, "first_key": first, "n_docs": len(sizes) - 1,
                                           "n_ids": int(offsets[-1]), "id_bytes": len(end)}])

    parts = saved(ordered.mapInArrow(write, "path string, first_key long, n_docs long, n_ids long, "
                                          "id_bytes long"),
                  "token_parts")
    before = Window.orderBy("first_key").rowsBetween(Window.unboundedPreceding, -1)
    return parts.withColumn("base", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def open_array(uri: str, kind: np.dtype) -> np.ndarray:
    """One flat file as an array: mapped into memory if it is on a mounted disk."""
    store, path = fs.FileSystem.from_uri(uri)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, kind, "r")
    with store.open_input_file(path) as file:
        return np.frombuffer(file.read_buffer(), kind)


def read_tokens(parts: DataFrame) -> DataFrame:
    """Each document as the files have it: doc_id, ``start`` (ids of all documents before
    it), ``n_tokens`` (with the end id) and ``ids_crc32`` of the ids as 32-bit integers."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                ids, offsets, keys = (open_array(f"{part['path']}.{name}", kind) for name, kind in
                                      (("ids", id_type(part["id_bytes"])), ("offsets", OFFSET), ("keys", OFFSET)))
                sums = [zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys), pa.array(offsets[:-1] + part["base"]), pa.array(np.diff(offsets)),
                     pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    n = int(parts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return parts.repartition(n, "path").mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long")
