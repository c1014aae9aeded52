"""Finding benchmark passages in documents by Wu-Manber multi-pattern search.

The alphabet is that of words, not characters: a text is a sequence of words,
and the patterns are the benchmark's windows of consecutive words.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabrisk.storage import saved
from tabrisk.llm.texts import annotate, column

# ASCII letters in lower case, digits and all bytes beyond ASCII belong to words.
_FOLD = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in range(256)).lower()


def words(text: bytes | None) -> list[bytes]:
    """Words of a text, with A to Z in lower case."""
    return (text or b"").translate(_FOLD).split()


class PatternSet:
    """Wu-Manber tables for patterns of words, which need not be equally long.

    A position is tested by its last ``block`` words.  The shift table says how far the
    next possible end of a pattern lies; where it lies here, the patterns that end in
    this block of words are compared one by one.
    """

    def __init__(self, patterns: dict[tuple[bytes, ...], set]):
        self.shortest = min(map(len, patterns))
        self.block = min(2, self.shortest)
        self.farthest = self.shortest - self.block + 1
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.ending: dict[tuple[bytes, ...], list[tuple[tuple[bytes, ...], set]]] = {}
        for pattern, items in patterns.items():
            # The first words, as many as in the shortest pattern, fill the shift table.
            for end in range(self.block, self.shortest + 1):
                key = pattern[end - self.block:end]
                self.shift[key] = min(self.shift.get(key, self.farthest), self.shortest - end)
            self.ending.setdefault(pattern[self.shortest - self.block:self.shortest], []) \
                .append((pattern, items))

    def search(self, text: list[bytes]) -> Iterator[tuple[int, int, set]]:
        """(start, end, items) of each occurrence of a pattern."""
        shift, farthest, block, shortest = self.shift, self.farthest, self.block, self.shortest
        end = shortest
        while end <= len(text):
            key = tuple(text[end - block:end])
            ahead = shift.get(key, farthest)
            if ahead:
                end += ahead
                continue
            start = end - shortest
            for pattern, items in self.ending[key]:
                if text[start] == pattern[0] and tuple(text[start:start + len(pattern)]) == pattern:
                    yield start, start + len(pattern), items
            end += 1


def windows(text: list[bytes], width: int) -> Iterator[tuple[bytes, ...]]:
    """Runs of ``width`` consecutive words; a shorter text is one window, an empty one none."""
    for i in range(max(len(text) - width, 0) + 1 if text else 0):
        yield tuple(text[i:i + width])


def pattern_blocks(benchmark: DataFrame, item: str, text: str, width: int,
                   block_words: int) -> Iterator[list[PatternSet]]:
    """The benchmark's windows in blocks of about ``block_words`` words of text, so that
    neither the Spark driver nor a task holds more than one block.  Windows shorter than
    ``width`` have tables of their own, lest they shorten the shifts of the others."""
    full, short, size = {}, {}, 0
    rows = benchmark.select(column(item).cast("string"), column(text).cast("string"))
    for item_id, body in rows.toLocalIterator():
        found = words(body.encode() if body is not None else None)
        for window in windows(found, width):
            (full if len(window) == width else short).setdefault(window, set()).add(item_id)
        size += len(found)
        if size >= block_words:
            yield [PatternSet(p) for p in (full, short) if p]
            full, short, size = {}, {}, 0
    if full or short:
        yield [PatternSet(p) for p in (full, short) if p]


def _overlaps(text: list[bytes], sets: list[PatternSet]) -> tuple[list[int], set]:
    """Positions of the words inside any occurrence, and the items that occur."""
    hit, items = set(), set()
    for patterns in sets:
        for start, end, of in patterns.search(text):
            hit.update(range(start, end))
            items |= of
    return sorted(hit), items


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, keep: list[str], text: str = "text",
                      item: str = "item_id", item_text: str = "text", width: int = 13,
                      block_words: int = 200_000) -> DataFrame:
    """How much of each document repeats benchmark texts.

    Returns a struct ``row`` of the columns ``keep`` with ``n_words``, ``hits`` (positions
    of the words inside an occurrence of a benchmark window) and ``items`` (ids, as text,
    of the items with an occurring window, sorted).  A benchmark of up to ``block_words``
    words takes one pass over the documents and no shuffle; a larger one takes a pass for
    each block, with a table written in between.  Null and blank texts have no words; items
    without words never occur, and those without an id count for the hits only.
    """
    def scan(sets: list[PatternSet], last: bool):
        def run(texts):
            counts, hits, items = [], [], []
            for body in texts:
                found = words(body)
                hit, of = _overlaps(found, sets)
                counts.append(len(found))
                hits.append(hit)
                items.append(sorted(x for x in of if x is not None))
            return (counts, hits, items) if last else (counts, hits, items, texts)
        return run

    fields = "n_words long, hits array<int>, items array<string>"
    blocks = pattern_blocks(benchmark, item, item_text, width, block_words)
    sets, out = next(blocks, []), None
    while True:
        following = next(blocks, None)
        last = following is None
        of, body, kept = (docs, text, keep) if out is None else (out, "body", ["row", "hits", "items"])
        now = annotate(of, body, kept, fields + ("" if last else ", body binary"), scan(sets, last))
        if out is not None:
            now = now.select("row.row", "n_words",
                             F.array_sort(F.array_union("row.hits", "hits")).alias("hits"),
                             F.array_sort(F.array_union("row.items", "items")).alias("items"),
                             *([] if last else ["body"]))
        if last:
            return now
        out, sets = saved(now, "benchmark_overlap"), following


def is_contaminated(least_share: float = 0.05) -> Column:
    """True where a word, and at least this share of a document's words, is hit."""
    hit = F.size("hits")
    return (hit > 0) & (hit / F.greatest("n_words", F.lit(1)) >= least_share)


def without_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text",
                         least_share: float = 0.05) -> DataFrame:
    """The documents that aren't contaminated, with all their columns."""
    return benchmark_overlap(docs, benchmark, docs.columns, text) \
        .where(~is_contaminated(least_share)).select("row.*")
