"""Hard negatives against a plain search over all rows. All vectors are made up."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.llm import negatives

FIELDS = "vec_id long, label int, vector array<long>"


def plain(rows, anchors, positives=5, count=10):
    found = []
    for own, label, vector in rows:
        if own not in anchors:
            continue
        scores = sorted((-int(np.dot(vector, v)), i, other) for i, other, v in rows if i != own)
        for score, positive in [(-s, i) for s, i, other in scores if other == label][:positives]:
            window = [(i, -s) for s, i, other in scores if other != label and 30 * score <= 100 * -s <= 90 * score]
            found += [(own, positive, rank, i, score, s) for rank, (i, s) in enumerate(window[:count], 1)]
    return sorted(found)


@pytest.mark.parametrize("spread, tile", [(2, 1 << 16), (60, 1 << 16), (60, 150), (1 << 27, 1 << 16)])
def test_equal_to_a_plain_search(spark, monkeypatch, spread, tile):
    monkeypatch.setattr(negatives, "TILE", tile)
    draw = np.random.default_rng(spread)
    centres = draw.integers(-spread, spread, (12, 6))
    points = centres[draw.integers(0, 12, 900)] + draw.integers(-2, 3, (900, 6))
    points[:200] = points[0]  # copies, so that many scores tie
    rows = [(i - 300, int(draw.integers(0, 3)), p.tolist()) for i, p in enumerate(points)]
    found = negatives.hard_negatives(spark.createDataFrame(rows, FIELDS).repartition(3), F.col("vec_id") % 30 == 0)
    assert sorted(map(tuple, found.collect())) == plain(rows, {i for i, _, _ in rows if i % 30 == 0})


def test_boxes_are_left_out(monkeypatch):
    monkeypatch.setattr(negatives, "LEAF", 16)
    draw = np.random.default_rng(2)
    points = draw.integers(0, 1000, (4000, 2))
    tree, opened = negatives.RTree(np.arange(4000), np.zeros(4000, int), points), []

    class Leaves(list):
        def __getitem__(self, at):
            opened.append(at)
            return super().__getitem__(at)

    tree.leaves = Leaves(tree.leaves)
    ((ids, scores),) = tree.search(-1, 0, np.array([1.0, 2.0]), True, np.array([0]), np.array([1500]), 5)
    exact = points @ [1, 2]
    assert scores.tolist() == sorted(exact[exact <= 1500].tolist())[:-6:-1]
    assert len(opened) < len(tree.leaves) / 3


def test_odd_rows(spark):
    rows = [(0, 1, [3, 4]), (0, 1, [3, 4]), (1, 1, [2, 4]), (2, 2, [2, 3]), (3, None, [2, 3]), (4, 2, None), (None, 2, [2, 3]), (5, 2, [2, None]), (6, 3, [9, 9])]
    vectors = spark.createDataFrame(rows, FIELDS).selectExpr("*", "'x' AS rank", "1 AS tile", "2 AS anchor")
    found = negatives.hard_negatives(vectors, F.col("vec_id") == 0)
    assert [tuple(r) for r in found.collect()] == [(0, 1, 1, 2, 22, 18)]
    assert negatives.hard_negatives(vectors.limit(0), F.col("vec_id") == 0).count() == 0
    assert negatives.hard_negatives(vectors, F.lit(False)).count() == 0
