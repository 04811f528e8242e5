"""Hard negatives for contrastive training, found in R-trees.

For an anchor and each of its positives, the nearest rows of the same label, hard
negatives are rows of other labels whose score comes close to the positive's but
stays below it. The vectors are cut into tiles by the sort-tile-recursive rule,
first over the whole table and then within a tile down to leaves. A box around the
vectors of a node bounds their inner product with the anchor from both sides, so
a queue that opens the most promising box first can leave out boxes that lie
outside the wanted scores or strictly below the last place.
"""

from __future__ import annotations

import heapq
from math import ceil, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.plans.storage import stage
from shelfwise.session import work_folder

TILE = 1 << 16  # vectors, and likewise anchors, that meet in one task
LEAF = 256  # vectors in a leaf
FAN = 16  # boxes in a box
AXES = 3  # components that vectors are sorted by within a tile
ANY = 1 << 62


def packed(points: np.ndarray, rows: np.ndarray, axes: list[int]) -> list[np.ndarray]:
    """Leaves of at most ``LEAF`` rows: sorted by the first axis and cut into slices, each of which is packed by the next."""
    if len(rows) <= LEAF:
        return [rows]
    rows = rows[np.argsort(points[rows, axes[0]], kind="stable")]
    slices = ceil(len(rows) / LEAF) if len(axes) == 1 else ceil((len(rows) / LEAF) ** (1 / len(axes)))
    cut = np.array_split(rows, slices)
    return cut if len(axes) == 1 else [leaf for part in cut for leaf in packed(points, part, axes[1:])]


class RTree:
    """The vectors of one tile in leaves, below levels of boxes."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, points: np.ndarray):
        # products in double are exact up to 2**53, and much faster than in integers
        longest = float(np.abs(points).max(initial=0))
        points = points.astype(float) if points.shape[1] * longest ** 2 < 2 ** 52 else points
        leaves = packed(points, np.arange(len(points)), np.argsort(-points.astype(float).var(axis=0))[:AXES].tolist())
        self.leaves = [(ids[rows], labels[rows], points[rows]) for rows in leaves]
        self.levels = [(np.array([p.min(0) for _, _, p in self.leaves]), np.array([p.max(0) for _, _, p in self.leaves]))]
        while len(self.levels[-1][0]) > FAN:
            low, high = self.levels[-1]
            starts = np.arange(0, len(low), FAN)
            self.levels.append((np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)))

    def search(self, own: int, label: int, point: np.ndarray, same: bool, least: np.ndarray, most: np.ndarray, k: int) -> list[tuple]:
        """The ids and scores of the ``k`` best rows in each window of scores ``least`` to ``most``, ties to smaller ids.

        Rows have the anchor's label, or another one unless ``same``; the anchor is left out.
        """
        up, down = np.maximum(point, 0), np.minimum(point, 0)
        found = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(least)
        last, wanted = least.copy(), most.max(initial=-ANY)
        queue = [(-ANY, len(self.levels), 0)]
        while queue and -queue[0][0] >= last.min(initial=ANY):
            _, level, box = heapq.heappop(queue)
            if level:
                low, high = (side[box * FAN:(box + 1) * FAN] for side in self.levels[level - 1])
                above, below = high @ up + low @ down, low @ up + high @ down
                useful = ((above[:, None] >= last) & (below[:, None] <= most)).any(axis=1)
                for child in np.flatnonzero(useful).tolist():
                    heapq.heappush(queue, (-min(int(above[child]), int(wanted)), level - 1, box * FAN + child))
                continue
            ids, labels, points = self.leaves[box]
            score = (points @ point).astype(np.int64)
            fits = (labels == label) == same
            fits &= ids != own
            for w, (floor, ceiling) in enumerate(zip(last.tolist(), most.tolist())):
                near = np.flatnonzero(fits & (score >= floor) & (score <= ceiling))
                if len(near):
                    all_ids, scores = np.append(found[w][0], ids[near]), np.append(found[w][1], score[near])
                    first = np.lexsort((all_ids, -scores))[:k]
                    found[w] = all_ids[first], scores[first]
                    if len(first) == k:
                        last[w] = scores[first[-1]]
        return found


def _tiles(vectors: DataFrame, count: int) -> tuple[DataFrame, int]:
    """``vectors`` with their ``tile``: slices by the first component, each cut again by the second.

    Equal components are told apart by a hash of the id, so that copies of one vector spread over tiles.
    """
    side = ceil(sqrt(count / TILE)) or 1

    def key(at: int) -> Column:
        return F.coalesce(F.get("vector", F.lit(at)), F.lit(0)).cast("double") + F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20)) / float(1 << 20)

    if side == 1:
        return vectors.withColumn("tile", F.lit(0)), 1
    shares = [i / side for i in range(1, side)]
    part = lambda at: F.size(F.filter("cuts", lambda c: c < key(at)))
    sliced = vectors.withColumn("cuts", vectors.select(F.percentile_approx(key(0), shares)).scalar()).withColumn("slice", part(0)).drop("cuts")
    cuts = sliced.groupBy("slice").agg(F.percentile_approx(key(1), shares).alias("cuts"))
    return sliced.join(cuts, "slice").withColumn("tile", F.col("slice") * side + part(1)).drop("slice", "cuts"), side * side


def _search(anchors: DataFrame, vectors: DataFrame, tiles: int, blocks: int, same: bool, k: int) -> DataFrame:
    """(anchor_id, place, vec_id, score): the best ``k`` rows over all tiles for each window of each anchor."""
    def meet(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(left) and len(right):
            tree = RTree(right["vec_id"].to_numpy(), right["label"].to_numpy(), np.stack(right["vector"].to_list()))
            for own, label, point, least, most in zip(*[left[c] for c in ("anchor_id", "own_label", "point", "least", "most")]):
                for place, (ids, scores) in enumerate(tree.search(own, label, point, same, np.array(least), np.array(most), k)):
                    rows.append((own, place, ids, scores))
        return pd.DataFrame(rows, columns=["anchor_id", "place", "ids", "scores"])

    spread = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = anchors.withColumn("block", F.pmod(F.xxhash64("anchor_id"), F.lit(blocks)).cast("int")).withColumn("tile", spread(tiles))
    held = vectors.withColumn("block", spread(blocks))
    met = asked.groupBy("tile", "block").cogroup(held.groupBy("tile", "block")).applyInPandas(
        meet, "anchor_id long, place int, ids array<long>, scores array<long>")
    hits = met.select("anchor_id", "place", F.inline(F.arrays_zip(F.col("ids").alias("vec_id"), F.col("scores").alias("score"))))
    best = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   least_percent: int = 30, most_percent: int = 90) -> DataFrame:
    """For each anchor and positive the best ``negatives`` rows of other labels whose score lies in the given share of the positive's.

    ``vectors`` has ``vec_id``, ``label`` and ``vector`` (integers, all of one
    length), ``is_anchor`` is a condition on its rows. Scores are integer inner
    products with the anchor; higher ones come first, ties by smaller ``vec_id``. An
    anchor's positives are its ``positives`` best other rows of the same label.
    Returns anchor_id, positive_id, rank, negative_id, positive_score and
    negative_score. The result is exact.

    Rows with a NULL id, label, vector or component take no part. Of rows that share
    an id only the smallest (by label, then vector) counts. An anchor without
    positives, or a positive without rows in its window, gives no rows; a negative
    positive score leaves no window. Other columns are ignored.
    """
    spark = vectors.sparkSession
    known = vectors.where("vec_id IS NOT NULL AND label IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
    row = F.struct("label", F.col("vector").cast("array<long>").alias("vector"), is_anchor.alias("anchor"))
    known = stage(known.groupBy("vec_id").agg(F.min(row).alias("row")).select("vec_id", "row.*"), work_folder(spark, "labelled"))
    count, asked = known.agg(F.count(F.lit(1)), F.count_if("anchor")).first()
    tiled, tiles = _tiles(known.drop("anchor"), count)
    anchors = known.where("anchor").select(F.col("vec_id").alias("anchor_id"), F.col("label").alias("own_label"), F.col("vector").alias("point"))
    blocks = asked // TILE + 1

    everything = anchors.withColumns({"least": F.array(F.lit(-ANY)), "most": F.array(F.lit(ANY))})
    near = _search(everything, tiled, tiles, blocks, True, positives)
    near = near.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("rank", "vec_id", "score"))).alias("near"))
    near = stage(near, work_folder(spark, "positives"))
    windows = anchors.join(near, "anchor_id").withColumns({
        "least": F.expr(f"transform(near, p -> -floor(-{least_percent} * p.score / 100))"),
        "most": F.expr(f"transform(near, p -> floor({most_percent} * p.score / 100))")}).drop("near")
    hard = _search(windows, tiled, tiles, blocks, False, negatives)
    return hard.join(near, "anchor_id").withColumn("positive", F.get("near", F.col("place"))).select(
        "anchor_id", F.col("positive.vec_id").alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"),
        F.col("positive.score").alias("positive_score"), F.col("score").alias("negative_score"))
