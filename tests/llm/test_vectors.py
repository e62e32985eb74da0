"""Clusters and hard negatives against plain loops, on small vectors with odd ones among them."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from marketlens.llm import clustering, hard_negatives

SCHEMA = "vec_id bigint, embedding array<float>, label int, vector string, row string, cluster string"


def vectors(seed: int, n: int, size: int = 4) -> list[tuple]:
    """Grouped vectors with repeats, ties and rows that take no part."""
    rnd = random.Random(seed)
    middles = [[rnd.uniform(-1, 1) for _ in range(size)] for _ in range(5)]
    rows = []
    for i in range(n):
        middle = rnd.choice(middles)
        rows.append((i, [round(m + rnd.gauss(0, 0.2), 1) for m in middle], rnd.randrange(4)))
    rows[3:6] = [(i, rows[2][1], 1) for i in range(3, 6)]
    odd = [None, [], [None] * size, [math.nan] * size, [math.inf] + [0.0] * (size - 1)]
    return rows + [(n + i, v, 1) for i, v in enumerate(odd)]


def frame(spark, rows):
    return spark.createDataFrame([(*r, "x", "y", "z") for r in rows], SCHEMA).repartition(3)


def plain_clusters(rows, k, rounds, size):
    kept = [(i, np.array([math.floor(1024 * float(np.float32(x))) for x in v], object)) for i, v, _ in rows
            if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    name = lambda r: hashlib.sha256(f"3:{r[0]}".encode()).hexdigest()
    centres = [v for _, v in sorted(kept, key=name)[:k]]
    assign = lambda: [min((int(((v - c) ** 2).sum()), j) for j, c in enumerate(centres)) for _, v in kept]
    for _ in range(rounds):
        found = assign()
        for j in range(len(centres)):
            own = [v for (_, v), (_, c) in zip(kept, found) if c == j]
            if own:
                centres[j] = np.array([sum(x) // len(own) for x in zip(*own)], object)
    found = assign()
    return {i: (c, d, sum(e for e, b in found if b == c), sum(e for e, _ in found),
                hashlib.sha256(",".join(map(str, centres[c])).encode()).hexdigest()) for (i, _), (d, c) in zip(kept, found)}


@pytest.mark.parametrize("seed, n", [(1, 90), (2, 6)])
def test_clusters_equal_a_plain_search(spark, seed, n):
    rows = vectors(seed, n)
    found = clustering.cluster(frame(spark, rows), dimensions=4, rounds=3).collect()
    assert {r.vec_id: tuple(r)[1:] for r in found} == plain_clusters(rows, 8, 3, 4)
    assert len(found) == n


def test_clusters_of_huge_components_and_of_nothing(spark):
    rows = [(1, [3e38, 0.0], 1), (2, [-3e38, 0.0], 1), (3, [3e38, 0.0], 1)]
    found = {r.vec_id: r.distance for r in clustering.cluster(frame(spark, rows), k=2, dimensions=2, rounds=1).collect()}
    assert set(found) == {1, 2, 3} and all(d >= 0 for d in found.values())
    assert clustering.cluster(frame(spark, [])).count() == 0


def test_bounds_never_exceed_distances():
    rnd = np.random.default_rng(3)
    for scale in (3, 1000, 1 << 26):
        points, centres, pivots = (rnd.integers(-scale, scale, (n, 5)) for n in (200, 7, 6))
        pivots[2] = pivots[1]
        between = np.sqrt(clustering.squared_distances(pivots, np.roll(pivots, -1, axis=0)))
        bounds = clustering.lower_bounds(clustering.pivot_distances(points, pivots), clustering.pivot_distances(centres, pivots), between)
        exact = np.stack([clustering.squared_distances(points, c[None]) for c in centres], axis=1)
        assert (bounds <= exact).all() and bounds.max() > 0


def plain_negatives(rows):
    kept = {i: (label, [math.floor(256 * float(np.float32(x))) for x in v]) for i, v, label in rows
            if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for a, (label, v) in kept.items():
        if a % 10:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other == label) for i, (other, w) in kept.items() if i != a)
        for high, p, _ in [r for r in scored if r[2]][:5]:
            fits = [(i, -s) for s, i, same in scored if not same and 80 * -high <= 100 * -s <= 100 * -high][:5]
            out |= {(a, p, rank, i, -high, s) for rank, (i, s) in enumerate(fits, 1)}
    return out


@pytest.mark.parametrize("rows_per_shard", [20, 200_000])
def test_hard_negatives_equal_a_plain_search(spark, monkeypatch, rows_per_shard):
    monkeypatch.setattr(hard_negatives, "ROWS_PER_SHARD", rows_per_shard)
    monkeypatch.setattr(hard_negatives, "ANCHORS_PER_BLOCK", 8)
    rows = vectors(4, 150) + [(900, [0.5, 0.5], 2), (None, [0.1] * 4, 1), (901, [0.1] * 4, None)]
    found = hard_negatives.mine(frame(spark, rows + rows[:9]), hard_negatives.F.col("vec_id") % 10 == 0).collect()
    assert {tuple(r) for r in found} == plain_negatives(rows) and len(found) == len(plain_negatives(rows)) > 100
    if rows_per_shard == 20:
        assert hard_negatives.mine(frame(spark, []), hard_negatives.F.lit(True)).count() == 0


def test_cells_come_by_falling_bounds_and_hold_every_row():
    rnd = np.random.default_rng(6)
    middles = rnd.integers(-200, 200, (20, 8))
    index = hard_negatives.CellIndex(np.arange(5000), rnd.integers(0, 9, 5000), middles[rnd.integers(0, 20, 5000)] + rnd.integers(-9, 9, (5000, 8)))
    anchor = index.vectors[77]
    cells = list(index.cells(anchor))
    assert sorted(i for _, a, b in cells for i in range(a, b)) == list(range(5000))
    assert [c[0] for c in cells] == sorted((c[0] for c in cells), reverse=True)
    assert all((index.vectors[a:b] @ anchor).max() <= most for most, a, b in cells)
    # Few cells are needed where vectors form groups.
    looked_at, cells_of = [], index.cells
    index.cells = lambda v: (looked_at.append(c) or c for c in cells_of(v))
    list(index.search(-1, 1, anchor, True, [(-10 ** 12, 10 ** 12)], 5))
    assert len(looked_at) < len(cells) / 2
