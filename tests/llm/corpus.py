"""A small corpus made up for the tests, with plain versions of what operators share."""

import random
import re

from pyspark.sql import types as T

SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()),
    T.StructField("source", T.StringType()), T.StructField("fingerprint", T.IntegerType()),
    T.StructField("row", T.StringType()), T.StructField("size.kept", T.IntegerType())])


def rows(count: int = 60) -> list[tuple]:
    """Invented texts: shared passages, copies with few changes, null, empty, blank and long
    ones, a repeated row, and extra columns named like results."""
    draw = random.Random(7)
    vocabulary = ["".join(draw.choices("abcdeéñ", k=draw.randint(1, 7))) for _ in range(400)]
    passage = draw.choices(vocabulary, k=33)
    texts = []
    for i in range(count):
        words = draw.choices(vocabulary, k=draw.choice([3, 12, 40, 90, 200]))
        if i % 4 == 0:
            at = draw.randrange(len(words))
            words[at:at] = passage[draw.randint(0, 8):]
        if i % 7 == 3 and texts:
            words = texts[-1].split()
            words[len(words) // 2] = "changed"
        texts.append(" ".join(w.upper() + ",\n" if draw.random() < 0.05 else w for w in words))
    texts += [None, "", " \n\t ", "one", " two  words ", texts[0], "same " * 60, " ".join(vocabulary * 20)]
    out = [(3 * i % 997, t, draw.choice(["b", "a", "é", None]), i, "x", i) for i, t in enumerate(texts)]
    return out + [out[5]]


def documents(spark, of=None):
    return spark.createDataFrame(rows() if of is None else of, SCHEMA).repartition(5)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def folded(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def by_id(df) -> dict:
    """Rows by doc_id; repeated rows must have equal results."""
    out = {}
    for row in df.collect():
        values = tuple(row.asDict()[c] for c in df.columns if c != "doc_id")
        assert out.setdefault(row["doc_id"], values) == values
    return out
