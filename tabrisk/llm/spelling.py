"""Grouping words with their likely misspellings: rare words one edit away from a much
more frequent one.

Every word's neighbourhood is generated, not compared: all words that one deletion or
replacement makes of it are looked up in Bloom filters of the vocabulary, one for each
word length.  Only the hits, a few of which are false, are joined with the vocabulary.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabrisk.llm.texts import column
from tabrisk.storage import saved

# Letters of ASCII and Latin-1, with the two signs that lie among the latter.
_LETTERS = "A-Za-zÀ-ÿ"
_LOWER = {c: c + 32 for c in range(65, 91)}
_BASE = 0x9E3779B97F4A7C15
_INVERSE = np.uint64(pow(_BASE, -1, 2**64))
_BITS_SET = 5
_PROBES_AT_ONCE = 1 << 20
_HELD_WORDS = 300_000


def word_counts(docs: DataFrame, text: str, shortest: int) -> DataFrame:
    """(word, n) of all words of at least ``shortest`` letters, with A to Z in lower case."""
    pattern = re.compile(f"[{_LETTERS}]{{{shortest},}}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def result():
            batch = pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()),
                                                pa.array(counts.values(), pa.int64())], ["word", "n"])
            counts.clear()
            return batch

        for batch in batches:
            for body in batch.column("text"):
                counts.update(pattern.findall((body.as_py() or "").translate(_LOWER)))
                if len(counts) > _HELD_WORDS:
                    yield result()
        yield result()

    return docs.select(column(text).cast("string").alias("text")).mapInArrow(run, "word string, n long") \
        .groupBy("word").agg(F.sum("n").alias("n"))


def _powers(length: int) -> np.ndarray:
    powers = np.full(length + 1, _BASE, np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


def _places(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit block of each hash in a filter, and the bits that it sets there."""
    mixed = hashes ^ (hashes >> np.uint64(31))
    mixed = mixed * np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(29)
    bits = np.zeros(len(mixed), np.uint64)
    for i in range(_BITS_SET):
        bits |= np.uint64(1) << (mixed >> np.uint64(6 * i) & np.uint64(63))
    return ((mixed >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype(np.int64), bits


def _matrices(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and letters (one byte each) of the words of each length."""
    lengths = pc.utf8_length(words).to_numpy(zero_copy_only=False)
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        joined = "".join(words.take(pa.array(at)).to_pylist()).encode("latin-1")
        yield at, np.frombuffer(joined, np.uint8).reshape(len(at), length)


def vocabulary_filters(vocabulary: DataFrame, bits_per_word: int, most_blocks: int) -> dict[int, np.ndarray]:
    """A blocked Bloom filter of the words of each length.

    All filters together have at most about ``most_blocks`` blocks of 64 bits.  A vocabulary too
    large for them gives more false hits, but never loses a word."""
    sizes = dict(vocabulary.groupBy(F.char_length("word").alias("length")).count().collect())
    total = sum(sizes.values())
    blocks = {length: max(1, min(n * bits_per_word // 64, most_blocks * n // total)) for length, n in sizes.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, letters in _matrices(batch.column("word")):
                length = letters.shape[1]
                hashes = (letters * _powers(length)[:length]).sum(1, dtype=np.uint64)
                block, bits = _places(hashes, blocks[length])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(block), length)), pa.array(block), pa.array(bits.view(np.int64))],
                    ["length", "block", "bits"])

    filters = {length: np.zeros(n, np.uint64) for length, n in blocks.items()}
    found = vocabulary.select("word").mapInArrow(run, "length long, block long, bits long") \
        .groupBy("length", "block").agg(F.bit_or("bits").alias("bits")).toPandas()
    for length, rows in found.groupby("length"):
        filters[length][rows["block"]] = rows["bits"].to_numpy().view(np.uint64)
    return filters


def _edits(letters: np.ndarray, alphabet: np.ndarray, filters: dict[int, np.ndarray]) -> Iterator[tuple]:
    """(row, place, letter) of the edits of equally long words that hit a filter; letter 0 is
    a deletion.  Of two words that differ by a replacement, only the smaller one is edited."""
    n, length = letters.shape
    powers = _powers(length)
    terms = letters * powers[:length]
    whole, before = terms.sum(1, dtype=np.uint64), np.zeros(n, np.uint64)
    for i in range(length):
        if length in filters:
            # One row of hashes for each letter of the alphabet.
            step = alphabet.astype(np.uint64)[:, None] - letters[:, i]
            letter, row = np.nonzero(alphabet[:, None] > letters[:, i])
            yield from _hits((whole + step * powers[i])[letter, row], filters[length], row, i, alphabet[letter])
        after = whole - before - terms[:, i]
        if length - 1 in filters:
            # Deleting any of several equal letters in a row gives the same word.
            row = np.flatnonzero(letters[:, i] != letters[:, i - 1]) if i else np.arange(n)
            yield from _hits((before + after * _INVERSE)[row], filters[length - 1], row, i,
                             np.zeros(len(row), np.uint8))
        before = before + terms[:, i]


def _hits(hashes, known, row, place, letter) -> Iterator[tuple]:
    block, bits = _places(hashes, len(known))
    hit = known[block] & bits == bits
    if hit.any():
        yield row[hit], place, letter[hit]


def near_words(vocabulary: DataFrame, bits_per_word: int = 20, most_blocks: int = 1 << 22) -> DataFrame:
    """(word, n, near, near_n) for all words (word, n) that one inserted, deleted or replaced
    letter turns into another, in both directions."""
    filters = vocabulary_filters(vocabulary, bits_per_word, most_blocks)
    used = [r[0] for r in vocabulary.select(F.explode(F.split("word", "")).alias("letter")).distinct().collect()]
    alphabet = np.frombuffer("".join(sorted(used)).encode("latin-1"), np.uint8)
    shared = vocabulary.sparkSession.sparkContext.broadcast(filters)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, letters in _matrices(batch.column("word")):
                step = max(1, _PROBES_AT_ONCE // (len(alphabet) + letters.shape[1]))
                for a in range(0, len(at), step):
                    some = letters[a:a + step]
                    for row, place, letter in _edits(some, alphabet, shared.value):
                        edited = [some[r, :place].tobytes() + (bytes([c]) if c else b"") + some[r, place + 1:].tobytes()
                                  for r, c in zip(row, letter)]
                        source = batch.take(pa.array(at[a:a + step][row]))
                        yield pa.RecordBatch.from_arrays(
                            [*source.columns, pa.array([e.decode("latin-1") for e in edited])], ["word", "n", "near"])

    probable = vocabulary.select("word", "n").mapInArrow(run, "word string, n long, near string")
    pairs = saved(probable.join(vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
                  .select("word", "n", "near", "near_n"), "near_words")
    return pairs.unionAll(pairs.select("near", "near_n", "word", "n"))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) by following (word, form) to the last form.

    Every round doubles the length of the way followed.  Forms are ever more frequent, so
    ways are short and have no circles."""
    reached, moved = forms.select("word", F.col("form").alias("root")), True
    while moved:
        ahead = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        reached = saved(reached.join(ahead, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word_roots")
        moved = bool(reached.where("moved").limit(1).count())
        reached = reached.drop("moved")
    return reached


def spelling_variants(docs: DataFrame, text: str = "text", shortest: int = 6, least: int = 5,
                      times: int = 5) -> DataFrame:
    """Each word with the more frequent form that it is probably a misspelling of.

    Words are runs of Latin letters, with A to Z in lower case, of at least ``shortest``
    letters and with at least ``least`` occurrences.  Two words are near if they differ by one
    inserted, deleted or replaced letter.  A word's ``form`` is its most frequent near word, the first
    of equally frequent ones, if that occurs ``times`` times as often or more; else null.  ``root``
    is where following the forms ends, the word itself if it has none.

    Returns word, form, root, n, n_near (how many words are near) and form_n.  Null and
    empty texts have no words, and repeated rows count again.
    """
    vocabulary = saved(word_counts(docs, text, shortest).where(F.col("n") >= least), "vocabulary")
    near = near_words(vocabulary)
    # Of equally frequent near words the first one has the smallest pair.
    best = near.groupBy("word", "n").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    often = -F.col("best.less") >= times * F.col("n")
    known = saved(best.select("word", "n_near", F.when(often, F.col("best.near")).alias("form"),
                              F.when(often, -F.col("best.less")).alias("form_n")), "word_forms")
    roots = _roots(known.where("form is not null"))
    return (vocabulary.join(known, "word", "left").join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n",
                    F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"))
