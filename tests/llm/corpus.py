"""Small documents for the tests, all invented, odd ones included."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

SCHEMA = "doc_id bigint, text string, lang string, source string, score double, size string, _row string"


def sentence(rnd: random.Random, n: int) -> str:
    return " ".join("".join(rnd.choices("aeioulnrst", k=rnd.randint(2, 7))) for _ in range(n))


def rows(seed: int = 3, n: int = 60) -> list[tuple]:
    """Prose, copies and shared passages; missing ids, texts, sources and languages; empty and very long texts."""
    rnd = random.Random(seed)
    passage = sentence(rnd, 20)
    texts = [sentence(rnd, rnd.randint(1, 80)) for _ in range(n)]
    texts[5:9] = [texts[4]] * 4
    for i in (10, 20, 30):
        texts[i] = f"{texts[i]} {passage}\n{sentence(rnd, 5)}"
    texts += [None, "", "  \n\t ", "Ünï  cödé  　漢字 😀", sentence(rnd, 9000), "a"]
    out = [(i * 3, t, rnd.choice(["en", "de", None]), rnd.choice(["s1", "s2", "s3", None]), 0.5, "x", "y") for i, t in enumerate(texts)]
    return out + [out[12], (None, "no id here " * 3, "en", "s1", None, None, None), (None, None, None, None, None, None, None)]


def frame(spark, data=None):
    """The rows as documents with further columns, whose names the operators use for their own."""
    return spark.createDataFrame(rows() if data is None else data, SCHEMA).repartition(4, F.xxhash64("text"))


def words(text) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def in_order(data) -> list[tuple]:
    return sorted(data, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
