"""Token counts under a unigram model, without writing the tokens.

The best segmentation of a word into vocabulary pieces is found from left to
right, and the score of a prefix is the same for all words that share it.  New
words are therefore put in a trie, and each of its nodes is scored once.
"""

from __future__ import annotations

import base64
import math
from functools import lru_cache

from pyspark.sql import DataFrame

from tabrisk.llm.texts import annotate

MOST_WORDS = 1_000_000


def read_pieces(rank_file: str) -> dict[bytes, float]:
    """Log-probabilities of the pieces in a file of lines ``base64 rank``.

    A ranked vocabulary has no probabilities; by Zipf's law they fall as the inverse of
    the rank."""
    with open(rank_file, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    total = math.log(sum(1 / (rank + 1) for rank in ranks.values()))
    return {piece: -math.log(rank + 1) - total for piece, rank in ranks.items()}


class TokenCounter:
    """Numbers of tokens in the best segmentations of words.

    The vocabulary must hold every single byte.  Of equal scores, the one with fewer
    tokens is best."""

    def __init__(self, pieces: dict[bytes, float]):
        # All ends of pieces, so that a search for the last piece knows when to give up.
        self.ends: dict[bytes, float | None] = {p[i:]: None for p in pieces for i in range(len(p))}
        self.ends.update(pieces)
        self.counts: dict[bytes, int] = {}

    def learn(self, words: set[bytes]) -> None:
        """Store the counts of new words.

        In sorted order the words are the leaves of their trie from left to right, so only
        the path from the root to the current word is held.  What it shares with the next
        word is kept, and forward scores are computed for new nodes only."""
        ends, path, before = self.ends, [(0.0, 0)], b""
        for word in sorted(words):
            text = b" " + word  # a word's first piece includes the space before it
            shared = 0
            for a, b in zip(before, text):
                if a != b:
                    break
                shared += 1
            del path[shared + 1:]
            for end in range(shared + 1, len(text) + 1):
                best = (-math.inf, 0)
                for start in range(end - 1, -1, -1):
                    score = ends.get(text[start:end], False)
                    if score is False:
                        break
                    if score is not None:
                        at = path[start]
                        best = max(best, (at[0] + score, at[1] - 1))
                path.append(best)
            self.counts[word] = -path[-1][1]
            before = text

    def count(self, texts: list[bytes | None]) -> tuple[list[int], list[int]]:
        """Numbers of words and of tokens in each text."""
        split = [(t or b"").split() for t in texts]
        new = set().union(*split) - self.counts.keys()
        self.learn(new)
        tokens = [sum(map(self.counts.__getitem__, words)) for words in split]
        if len(self.counts) > MOST_WORDS:  # the words met first are the frequent ones
            for word in new:
                del self.counts[word]
        return list(map(len, split)), tokens


@lru_cache(maxsize=1)
def _counter(rank_file: str) -> TokenCounter:
    """One counter for all tasks of a Python worker."""
    return TokenCounter(read_pieces(rank_file))


def count_tokens(docs: DataFrame, rank_file: str, keep: list[str], text: str = "text") -> DataFrame:
    """A struct ``row`` of the columns ``keep`` with ``n_words`` and ``n_tokens`` of each text.

    ``rank_file`` must be readable on every machine.  Words are runs of anything but ASCII
    white space; white space counts only as the start of a word.  Null and blank texts have
    no tokens.  Nothing is shuffled."""
    return annotate(docs, text, keep, "n_words long, n_tokens long",
                    lambda texts: _counter(rank_file).count(texts))
