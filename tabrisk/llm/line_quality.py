"""Quality rules by labelling each line as content or boilerplate.

A linear-chain conditional random field scores the lines of a document as a
sequence: a line's own look counts, and so do its neighbours.  Viterbi decoding
gives the best labels; a document stays if enough of its words are content.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabrisk.llm.texts import annotate, column, window_hashes, word_hashes

_SYMBOLS = b"#*$%&|<>"
_SPACE = " \t\n\v\f\r"
_LOOKS = 6
_CHAIN = 40  # lines that are fitted as one sequence
_CHAINS_AT_ONCE = 4096
CONTENT_SHARE = 0.5


def line_looks(lines: list[str]) -> tuple[list[int], list[int], int]:
    """For each line with a word, its look and its number of words; and how many of
    these lines repeat an earlier one.

    A look is a set of yes-or-no features as bits: 2% symbols, 10% symbols, no lower case,
    many exclamation marks, a repeated line, under three words."""
    seen, looks, sizes, repeats = set(), [], [], 0
    for line in lines:
        raw = line.encode()
        n = len(raw.split())
        if not n:
            continue
        repeated = line in seen
        seen.add(line)
        repeats += repeated
        symbols = len(raw) - len(raw.translate(None, _SYMBOLS))
        features = (50 * symbols >= len(raw), 10 * symbols >= len(raw),
                    line.isupper(), 5 * line.count("!") >= n, repeated, n < 3)
        looks.append(sum(yes << i for i, yes in enumerate(features)))
        sizes.append(n)
    return looks, sizes, repeats


@dataclass
class LineModel:
    """Scores of a chain of lines: ``content`` is how much a look speaks for content, and
    ``change[a][b]`` how likely label b (1: content) follows label a."""

    content: list[float]
    change: list[list[float]]

    def decode(self, looks: list[int]) -> list[int]:
        """The best labels of a chain (Viterbi); ties go to boilerplate."""
        (bb, bc), (cb, cc) = self.change
        junk, good, back = 0.0, 0.0, []
        for i, look in enumerate(looks):
            if i:
                from_junk, from_good = (junk + bb, junk + bc), (good + cb, good + cc)
                back.append((from_good[0] > from_junk[0], from_good[1] > from_junk[1]))
                junk, good = max(from_junk[0], from_good[0]), max(from_junk[1], from_good[1])
            good += self.content[look]
        labels = [int(good > junk)] if looks else []
        for step in reversed(back):
            labels.append(int(step[labels[-1]]))
        return labels[::-1]


def _bits(looks: np.ndarray) -> np.ndarray:
    return np.concatenate([np.ones((*looks.shape, 1)), looks[..., None] >> np.arange(_LOOKS) & 1], -1)


def fit_line_model(chains: list[tuple[int, bytes, int]], steps: int = 100, rate: float = 5.0,
                   decay: float = 1e-4) -> LineModel:
    """Fit the field by maximum likelihood on chains (quality of the document, looks, how
    often the chain occurs).

    Documents are labelled, lines are not.  A line is taken for boilerplate if its
    document is of low quality and its look is more frequent in such documents than in
    the others.  Without any lines, the model takes everything for content."""
    chains = sorted((c for c in chains if c[1]), key=lambda c: (len(c[1]), c))
    if not chains:
        return LineModel([1.0] * 2**_LOOKS, [[0.0, 0.0], [0.0, 0.0]])
    often = np.zeros((2, 2**_LOOKS))
    for quality, looks, times in chains:
        often[quality] += times * np.bincount(np.frombuffer(looks, np.uint8), minlength=2**_LOOKS)
    share = (often + 1) / (often + 1).sum(1, keepdims=True)
    truth = np.stack([share[0] <= share[1], np.ones(2**_LOOKS, bool)]).astype(np.int64)
    content, total = (often * truth).sum(0), often.sum()
    parts, observed = [], np.zeros((2, 2))
    for at in range(0, len(chains), _CHAINS_AT_ONCE):
        quality, looks, times = zip(*chains[at:at + _CHAINS_AT_ONCE])
        seen = np.arange(len(looks[-1])) < np.array([len(x) for x in looks])[:, None]
        look = np.zeros(seen.shape, np.uint8)
        look[seen] = np.frombuffer(b"".join(looks), np.uint8)
        weight = seen * np.array(times, float)[:, None]
        parts.append((look, seen, weight))
        label = truth[np.array(quality)[:, None], look]
        np.add.at(observed, (label[:, :-1], label[:, 1:]), weight[:, 1:])
    bits = _bits(np.arange(2**_LOOKS))
    weights, change = np.zeros(_LOOKS + 1), np.zeros((2, 2))
    speed = [np.zeros(_LOOKS + 1), np.zeros((2, 2))]
    for _ in range(steps):
        missing, left = content.copy(), observed.copy()
        for look, seen, weight in parts:
            marginal, pair = _marginals((bits @ weights)[look], change, seen)
            missing -= np.bincount(look.ravel(), (marginal * weight).ravel(), 2**_LOOKS)
            left -= np.einsum("dl,dlab->ab", weight[:, 1:], pair)
        slope = [missing @ bits / total - decay * weights, left / total - decay * change]
        speed = [0.9 * v + rate * g for v, g in zip(speed, slope)]
        weights, change = weights + speed[0], change + speed[1]
    return LineModel((bits @ weights).tolist(), change.tolist())


def _marginals(content: np.ndarray, change: np.ndarray, seen: np.ndarray):
    """Probability of content for each line, and of each label change between neighbours,
    by the forward-backward recursion over all chains at once."""
    own = np.exp(np.stack([np.zeros_like(content), content], -1).clip(-30, 30))
    own[~seen] = 1
    move = np.exp(change)
    ahead, behind = np.empty_like(own), np.ones_like(own)
    ahead[:, 0] = own[:, 0] / own[:, 0].sum(-1, keepdims=True)
    for t in range(1, own.shape[1]):
        step = (ahead[:, t - 1] @ move) * own[:, t]
        ahead[:, t] = step / step.sum(-1, keepdims=True)
    for t in range(own.shape[1] - 2, -1, -1):
        step = (own[:, t + 1] * behind[:, t + 1]) @ move.T
        behind[:, t] = np.where(seen[:, t + 1, None], step / step.sum(-1, keepdims=True), 1)
    both = ahead * behind
    pair = ahead[:, :-1, :, None] * move * (own * behind)[:, 1:, None, :]
    pair /= pair.sum((-1, -2), keepdims=True)
    return both[..., 1] / both.sum(-1), pair


def train_line_model(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                     quality: str = "quality", most_rows: int = 2000) -> LineModel:
    """Fit the line model on labelled documents.

    At most ``most_rows`` labelled rows are used, chosen by a hash of their key; this bounds
    what is fitted, not what is judged.  All lines of their texts count.  They are cut into
    consecutive chains, of which equal ones are fitted once, with their number."""
    chosen = (labels.where(column(quality).isNotNull() & column(key).isNotNull())
              .select(column(key).alias("label_key"), column(quality).cast("int").alias("quality"))
              .orderBy(F.xxhash64("label_key"), "label_key").limit(most_rows))
    labelled = docs.join(F.broadcast(chosen), column(key) == F.col("label_key"))

    def chains(texts):
        looks = [bytes(line_looks((t or b"").decode().split("\n"))[0]) for t in texts]
        return [[[x[i:i + _CHAIN] for i in range(0, len(x), _CHAIN)] for x in looks]]

    rows = (annotate(labelled.select(column(text), (F.col("quality") > 0).cast("int").alias("good")), text,
                     ["good"], "chains array<binary>", chains)
            .select("row.good", F.explode("chains").alias("looks")).groupBy("good", "looks").count().collect())
    return fit_line_model([(r["good"], bytes(r["looks"]), r["count"]) for r in rows])


def judge(text: bytes | None, model: LineModel, content_share: float = CONTENT_SHARE) -> tuple:
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept and
    the content's share of the words, for one text."""
    raw = text or b""
    body, found = raw.decode(), raw.split()
    looks, sizes, repeats = line_looks(body.split("\n"))
    n = len(found)
    windows = window_hashes(word_hashes(found), 5)
    _, at, times = np.unique(windows, return_inverse=True, return_counts=True)
    edges = np.zeros(n + 1, np.int64)
    starts = np.flatnonzero(times[at] > 1)
    edges[starts] += 1
    edges[starts + 5] -= 1
    repeated = int((np.cumsum(edges) > 0).sum())
    failed = n < 10 or 100 * repeated > 20 * n
    content = sum(size for size, label in zip(sizes, model.decode(looks)) if label)
    share = content / n if n else 0.0
    return (n, len(body) - sum(map(body.count, _SPACE)), len(raw) - len(raw.translate(None, _SYMBOLS)),
            repeats, repeated, failed, not failed and share >= content_share, share)


def judge_documents(docs: DataFrame, model: LineModel, keep: list[str], text: str = "text",
                    content_share: float = CONTENT_SHARE) -> DataFrame:
    """Quality figures and verdict of each document.

    Returns a struct ``row`` of the columns ``keep`` with ``n_words``, ``word_chars`` (code
    points in words), ``n_symbols``, ``n_dup_lines`` (lines with a word that equal an earlier
    line), ``n_repeat_words`` (words inside five-word windows that occur twice or more),
    ``base_failed`` (under ten words, or over a fifth of them repeated), ``kept`` and
    ``content_share``.  Null and blank texts have no words and fail.  Nothing is shuffled.
    """
    return annotate(docs, text, keep,
                    "n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                    "n_repeat_words long, base_failed boolean, kept boolean, content_share double",
                    lambda texts: zip(*[judge(t, model, content_share) for t in texts]))
