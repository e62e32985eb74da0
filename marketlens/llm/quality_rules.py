"""Quality rules: fixed limits, then documents that are outliers among their own kind.

Per language and source, the minimum covariance determinant gives a centre and
spread that outliers do not pull: of all documents, the half that lies closest
together describes the group.  Starting from medians, each step measures all
documents against the current estimate and re-estimates from the closer half; the
determinant can only fall.  A document far from its group's centre, by
Mahalanobis distance over its transformed statistics, is rejected.

Every group is judged, however small.  The fewer documents it has, the more its centre
and spread are drawn towards those of its language, and these towards the whole table's.

All documents take part.  Spark sums products per group before anything is shuffled,
so a group of any size is a few numbers for each task.
"""

from __future__ import annotations

import math
import re
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.texts import slices
from marketlens.session import materialize

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
#: The estimate that a group's own is drawn towards counts as much as this many of its documents.
STEADYING = 50
#: Columns whose values form the groups, from the whole table to the narrowest.
GROUPED_BY = ((), ("lang",), ("lang", "source"))
LEVELS = len(GROUPED_BY)
#: Share of ordinary documents, if they were normally distributed, that are rejected by mistake.
FALSE_REJECTIONS = 1e-9
ROUNDING = 1e-9  # sums in another order may change a determinant's logarithm by less than this
BATCH_BYTES = 8_000_000
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_WHITE = re.compile(r"[\x20\x09-\x0D]+")


def repeated_words(words: list[bytes], size: int = REPEAT_WINDOW) -> int:
    """How many words lie in a window of ``size`` words that the text holds more than once."""
    if len(words) <= size:
        return 0
    number: dict[bytes, int] = {}
    ids = np.array([number.setdefault(w, len(number)) for w in words], np.uint64)
    windows = np.lib.stride_tricks.sliding_window_view(ids, size)
    if len(number) == len(words):
        return 0
    mixed = np.zeros(len(windows), np.uint64)
    for column in range(size):  # a hash of each window finds candidates
        mixed = (mixed ^ windows[:, column]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    order = np.argsort(mixed, kind="stable")
    same = mixed[order[1:]] == mixed[order[:-1]]
    if not same.any():
        return 0
    hit = np.zeros(len(windows), bool)
    hit[order[1:][same]] = hit[order[:-1][same]] = True
    edge = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(hit)
    np.add.at(edge, starts, 1)
    np.add.at(edge, starts + size, -1)
    return int((np.cumsum(edge) > 0).sum())


def text_counts(text: str) -> tuple[int, ...]:
    """The counts named in ``COUNTS``; lines count as repeated if they hold a word and equal an earlier line."""
    words = text.encode().split()
    seen: set[str] = set()
    repeated = 0
    for line in text.split("\n"):
        if line in seen:
            repeated += 1
        elif _WHITE.sub("", line):
            seen.add(line)
    white = sum(map(text.count, " \t\n\v\f\r"))
    return len(words), len(text) - white, sum(map(text.count, SYMBOLS)), repeated, repeated_words(words)


def line_count(text: str) -> int:
    """Lines that hold a word."""
    return sum(bool(line.strip(" \t\v\f\r")) for line in text.split("\n"))


def document_counts(docs: DataFrame) -> DataFrame:
    """``doc_id, lang, source``, the counts of every document and its ``n_lines``; a missing text counts as empty."""
    def run(batches):
        for part in slices(batches, BATCH_BYTES):
            found = np.array([(*text_counts(t), line_count(t)) for t in part.column("text").to_pylist()], np.int64)
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in ("doc_id", "lang", "source")), *map(pa.array, found.T)],
                                             names=["doc_id", "lang", "source", *COUNTS, "n_lines"])

    kept = docs.select(F.col("doc_id").cast("long").alias("doc_id"), *(F.col(c).cast("string").alias(c) for c in ("lang", "source")),
                       F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return kept.mapInArrow(run, "doc_id bigint, lang string, source string, " + ", ".join(f"{c} bigint" for c in (*COUNTS, "n_lines")))


def _share(count: str, total: str = "n_words") -> Column:
    return F.sqrt(F.col(count) / F.greatest(F.col(total), F.lit(1)))


#: Statistics, transformed so that ordinary documents lie evenly around their mean, each with the
#: least standard deviation: most documents have no symbol or repeat at all, which must not make the first one odd.
#: The last number is the standard deviation that a table is drawn towards while it has few documents.
STATISTICS = (
    (lambda: F.log1p("n_words"), 0.3, 1.5),
    (lambda: F.col("word_chars") / F.greatest(F.col("n_words"), F.lit(1)), 0.3, 1.5),
    (lambda: _share("n_symbols"), 0.1, 0.1),
    (lambda: _share("n_dup_lines", "n_lines"), 0.075, 0.075),  # where no line is repeated, a text may repeat about 30% of its own
    (lambda: _share("n_repeat_words"), 0.15, 0.15),
)


def chi_square_limit(dimensions: int, beyond: float) -> float:
    """The value that a chi-square variable exceeds with probability ``beyond`` (Wilson and Hilferty's formula)."""
    low, high = 0.0, 40.0
    for _ in range(60):
        z = (low + high) / 2
        low, high = (z, high) if math.erfc(z / math.sqrt(2)) / 2 > beyond else (low, z)
    a = 2 / (9 * dimensions)
    return dimensions * (1 - a + low * math.sqrt(a)) ** 3


def _distance(p: int) -> Column:
    """Squared Mahalanobis distance of ``x0..`` from the group's ``centre`` with the inverse spread ``inverse``."""
    away = [F.col(f"x{i}") - F.col("centre")[i] for i in range(p)]
    return sum(((away[i] * away[j] * F.col("inverse")[i * p + j]) for i in range(p) for j in range(p)), F.lit(0.0))


def _estimates(half: DataFrame, least: list[float]) -> DataFrame:
    """Centre, covariance, its inverse and determinant for each group, from sums over all of its rows."""
    p = len(least)
    sums = half.groupBy("group").agg(F.count(F.lit(1)).alias("n"), F.array(*(F.sum(f"x{i}") for i in range(p))).alias("one"),
                                     F.array(*(F.sum(F.col(f"x{i}") * F.col(f"x{j}")) for i in range(p) for j in range(p))).alias("two"))

    def solve(frames):
        for frame in frames:
            rows = []
            for g, n, one, two in frame.itertuples(index=False):
                mean = np.array(one) / n
                spread = np.array(two).reshape(p, p) / n - np.outer(mean, mean) + np.diag(least)
                rows.append((g, mean, spread.ravel(), np.linalg.inv(spread).ravel(), np.linalg.slogdet(spread)[1]))
            yield type(frame)(rows, columns=["group", "centre", "spread", "inverse", "log_det"])

    return sums.mapInPandas(solve, "group string, centre array<double>, spread array<double>, inverse array<double>, log_det double")


def group_estimates(fitting: DataFrame, least: list[float]) -> DataFrame:
    """``group, n, centre, spread, ratio`` of rows with ``group`` and ``x0..``, each group by itself.

    ``ratio`` tells how much wider the group is than its closer half, by its median distance.
    """
    p = len(least)
    medians = materialize(fitting.groupBy("group").agg(F.count(F.lit(1)).alias("n"), F.array(
        *(F.percentile_approx(f"x{i}", 0.5, 10_000) for i in range(p))).alias("centre")), "mcd")
    spread = fitting.join(medians, "group").groupBy("group", "centre").agg(
        F.array(*(F.percentile_approx(F.abs(F.col(f"x{i}") - F.col("centre")[i]), 0.5, 10_000) for i in range(p))).alias("_mad"))
    zero = F.lit(0.0)
    wide = [F.pow(F.col("_mad")[i] * 1.4826, 2) + least[i] for i in range(p)]
    diagonal = lambda values: F.array(*(values[i] if i == j else zero for i in range(p) for j in range(p)))
    current = materialize(spread.select("group", "centre", diagonal(wide).alias("spread"), diagonal([1 / w for w in wide]).alias("inverse"),
                                         F.lit(math.inf).alias("log_det")), "mcd")
    settled = []
    while True:
        measured = fitting.join(current.select("group", "centre", "inverse"), "group").withColumn("distance", _distance(p)) \
            .select("group", "distance", *(f"x{i}" for i in range(p)))
        # Stored before the join, so that one large group's rows need not meet in one task.
        middle = materialize(measured.groupBy("group").agg(F.percentile_approx("distance", 0.5, 10_000).alias("_middle")), "mcd")
        step = materialize(_estimates(measured.join(middle, "group").where("distance <= _middle"), least)
                           .join(current.select("group", F.col("log_det").alias("_before")), "group"), "mcd")
        falls = F.col("log_det") < F.col("_before") - ROUNDING
        settled.append(current.join(step.where(~falls).select("group"), "group").join(middle, "group").select("group", "centre", "spread", "_middle"))
        current = step.where(falls).drop("_before")
        if current.isEmpty():  # each group goes on until its own determinant falls no more
            break
    return reduce(DataFrame.unionByName, settled).join(medians.select("group", "n"), "group").select(
        "group", "n", "centre", "spread", (F.col("_middle") / chi_square_limit(p, 0.5)).alias("ratio"))


def steadied(chains: DataFrame, estimates: DataFrame, usual: list[float]) -> DataFrame:
    """``group, centre, inverse`` for the last of each row's ``groups``, drawn towards those before it.

    The first group, the whole table, keeps its centre; its spread is drawn towards the variances ``usual``.
    """
    parts, p = ("n", "centre", "spread", "ratio"), len(usual)
    for level in range(LEVELS):
        own = estimates.select(F.col("group").alias(f"_g{level}"), *(F.col(c).alias(f"{c}{level}") for c in parts))
        chains = chains.withColumn(f"_g{level}", F.col("groups")[level]).join(own, f"_g{level}")

    def draw(frames):
        for frame in frames:
            rows = []
            for group, *values in frame.itertuples(index=False):
                centre, spread, wider = np.array(values[1]), np.diag(usual), 0.0
                for n, own_centre, own_spread, ratio in zip(*(values[i::len(parts)] for i in range(len(parts)))):
                    own = n / (n + STEADYING)
                    centre = own * np.array(own_centre) + (1 - own) * centre
                    spread = own * np.array(own_spread).reshape(p, p) + (1 - own) * spread
                    wider = own * math.log(max(ratio, 1.0)) + (1 - own) * wider
                rows.append((group, centre, np.linalg.inv(spread * math.exp(wider)).ravel()))
            yield type(frame)(rows, columns=["group", "centre", "inverse"])

    return chains.select(f"_g{LEVELS - 1}", *(f"{c}{level}" for level in range(LEVELS) for c in parts)) \
        .mapInPandas(draw, "group string, centre array<double>, inverse array<double>")


def outlier_distances(rows: DataFrame, least: list[float], usual: list[float]) -> DataFrame:
    """Add ``distance`` to rows with ``groups``, ``fits`` and ``x0..``: squared, from the robust centre of the last of their groups.

    ``least`` holds the smallest variance of each ``x``, ``usual`` that of ordinary texts.  Only rows that ``fits``
    marks shape the estimates.  A group without such a row has no distances (NULL).
    """
    p, fitting = len(least), rows.where("fits")
    found = materialize(group_estimates(fitting.select(F.explode("groups").alias("group"), *(f"x{i}" for i in range(p))), least), "mcd")
    drawn = materialize(steadied(fitting.select("groups").distinct(), found, usual), "mcd")
    return rows.withColumn("group", F.col("groups")[LEVELS - 1]).join(drawn, "group", "left") \
        .withColumn("distance", _distance(p)).drop("group", "centre", "inverse")


def judge(docs: DataFrame, false_rejections: float = FALSE_REJECTIONS) -> DataFrame:
    """The counts of every document, ``base_failed`` for the fixed limits, ``distance`` and ``kept``.

    A missing language or source is a group of its own.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    groups = F.array(*(F.concat(F.lit(f"{level}"), F.to_json(F.struct(*names)) if names else F.lit("")) for level, names in enumerate(GROUPED_BY)))
    counted = materialize(document_counts(docs).withColumn("base_failed", failed)
                          .withColumns({f"x{i}": value() for i, (value, _, _) in enumerate(STATISTICS)}).withColumn("fits", ~F.col("base_failed"))
                          .withColumn("groups", groups), "document-counts")
    measured = outlier_distances(counted, [least ** 2 for _, least, _ in STATISTICS], [usual ** 2 for _, _, usual in STATISTICS])
    odd = F.col("distance") > chi_square_limit(len(STATISTICS), false_rejections)
    return measured.select("doc_id", *COUNTS, "base_failed", (~F.col("base_failed") & ~F.coalesce(odd, F.lit(False))).alias("kept"), "distance")
