"""Approximate nearest neighbours by inner product with a forest of random-projection trees.

Each tree halves the space again and again along random directions. A query
walks all trees at once through one shared priority queue, always entering the
branch that lies least far on the wrong side of a split, and visits the leaves
it meets first. Their vectors are then ranked by their exact inner product.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.plans.storage import stage
from shelfwise.session import work_folder

LEAF_VECTORS = 1000  # wanted in a leaf
BLOCK = 4096  # vectors, and likewise queries, that meet in one task
SAMPLE = 20_000  # vectors that the trees are fitted on
MAX_DEPTH = 13


def lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors with one more component that makes all equally long, so that the nearest has the largest product."""
    rest = np.sqrt(np.maximum(longest ** 2 - (vectors ** 2).sum(1, keepdims=True), 0))
    return np.hstack([vectors, rest]) / longest


@dataclass
class Forest:
    """Complete binary trees; the children of node i are 2i + 1 and 2i + 2, and leaves come last."""

    longest: float
    depth: int
    directions: np.ndarray  # tree, inner node, component
    splits: np.ndarray  # tree, inner node
    visits: int = 1

    @classmethod
    def fit(cls, sample: np.ndarray, longest: float, depth: int, trees: int, seed: int = 11) -> Forest:
        """Each split lies at the median along the line through two random points of the sample."""
        draw, inner, points = np.random.default_rng(seed), 2 ** depth - 1, lifted(sample, longest)
        forest = cls(longest, depth, np.zeros((trees, inner, points.shape[1])), np.zeros((trees, inner)))
        for tree in range(trees):
            place = np.zeros(len(points), np.int64)
            for node in range(inner):
                rows = np.flatnonzero(place == node)
                line = draw.normal(0, 1e-9, points.shape[1])
                if len(rows) > 1:
                    a, b = draw.choice(rows, 2, replace=False)
                    line += points[a] - points[b]
                line /= np.linalg.norm(line)
                along = points[rows] @ line
                split = np.median(along) if len(rows) else 0.0
                forest.directions[tree, node], forest.splits[tree, node] = line, split
                place[rows] = 2 * node + 1 + (along >= split)
        return forest

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree (vector, tree), numbered through all trees."""
        points, trees = lifted(vectors, self.longest), len(self.splits)
        found = np.zeros((len(points), trees), np.int64)
        for tree in range(trees):
            node = np.zeros(len(points), np.int64)
            for _ in range(self.depth):
                along = (points * self.directions[tree][node]).sum(1)
                node = 2 * node + 1 + (along >= self.splits[tree][node])
            found[:, tree] = tree * 2 ** self.depth + node - (2 ** self.depth - 1)
        return found

    def visit(self, query: np.ndarray, leaves: int) -> list[int]:
        """The first ``leaves`` leaves that a query meets, over all trees."""
        point = np.append(query / (np.linalg.norm(query) or 1.0), 0.0)
        side = (self.directions @ point - self.splits).tolist()
        inner, met = 2 ** self.depth - 1, []
        queue = [(0.0, tree, 0) for tree in range(len(side))]
        while queue and len(met) < leaves:
            wrong, tree, node = heapq.heappop(queue)
            if node >= inner:
                met.append(tree * (inner + 1) + node - inner)
                continue
            margin = side[tree][node]
            heapq.heappush(queue, (max(wrong, margin), tree, 2 * node + 1))
            heapq.heappush(queue, (max(wrong, -margin), tree, 2 * node + 2))
        return met

    def calibrate(self, sample: np.ndarray, k: int, recall: float, queries: int = 200) -> None:
        """Set ``visits`` so that sample queries find the share ``recall`` of their true ``k`` nearest in the sample."""
        all_leaves, home = self.splits.shape[0] * 2 ** self.depth, self.leaves(sample)
        ranks = []
        for q in range(min(queries, len(sample))):
            score = sample @ sample[q]
            score[q] = -np.inf
            order = np.empty(all_leaves, np.int64)
            order[self.visit(sample[q], all_leaves)] = np.arange(all_leaves)
            ranks.append(order[home[np.argsort(-score)[:k]]].min(1))
        ranks = np.sort(np.concatenate([*ranks, np.zeros(1, np.int64)]))
        self.visits = int(ranks[min(int(recall * len(ranks)), len(ranks) - 1)]) + 1


def best(queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each query the ids and exact products of its ``k`` nearest vectors, ties to smaller ids."""
    found = []
    for start in range(0, len(queries), 256):
        rough = queries[start:start + 256] @ vectors.T
        least = np.partition(rough, -k, axis=1)[:, -k] if rough.shape[1] > k else np.full(len(rough), -np.inf)
        for query, row, bound in zip(queries[start:start + 256], rough, least):
            near = np.flatnonzero(row >= bound - 1e-9 * max(1.0, abs(bound)) if np.isfinite(bound) else row == row)
            score = (vectors[near] * query).sum(1)  # in the same order of additions wherever a vector lies
            first = np.lexsort((ids[near], -score))[:k]
            found.append((ids[near][first], score[first]))
    return found


def distinct_vectors(embeddings: DataFrame, k: int) -> DataFrame:
    """Usable vectors once each, with the ``k`` + 1 smallest ids that have them (no search needs more).

    Left out are vectors that are NULL, empty, all zero, or hold a NULL, NaN or
    infinite component. Ids of one vector are first merged in bounded shares.
    """
    usable = F.expr("""embedding IS NOT NULL AND vec_id IS NOT NULL AND exists(embedding, x -> x <> 0)
                       AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity'))""")
    rows = embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(usable)
    shares = embeddings.count() // 10_000 + 1
    smallest = F.slice(F.array_sort(F.array_distinct(F.flatten(F.collect_list("ids")))), 1, k + 1).alias("ids")
    rows = rows.select("embedding", F.array("vec_id").alias("ids"), F.pmod(F.xxhash64("vec_id"), F.lit(shares)).alias("share"))
    return rows.groupBy("embedding", "share").agg(smallest).groupBy("embedding").agg(smallest)


def _search(queries: DataFrame, vectors: DataFrame, forest: Forest, k: int) -> DataFrame:
    """(query, vector, score) of the ``k`` best vectors in the leaves that a query visits; both sides are (id, embedding).

    A vector goes by its smallest id, so that the best ``k`` vectors hold the best ``k`` ids.
    """
    def homes(batches):
        for batch in batches:
            if len(batch):
                yield batch.assign(leaf=forest.leaves(np.stack(batch["embedding"].to_list())).tolist())

    def visits(batches):
        for batch in batches:
            yield batch.assign(leaf=[forest.visit(v, forest.visits) for v in batch["embedding"]])

    fields = "id long, embedding array<double>, leaf array<long>"
    sides = []
    for rows, place in ((queries, visits), (vectors, homes)):
        placed = stage(rows.mapInPandas(place, fields), work_folder(rows.sparkSession, "leaves"))
        largest = placed.select(F.explode("leaf").alias("leaf")).groupBy("leaf").count().agg(F.max("count")).first()[0]
        sides.append((placed, (largest or 0) // BLOCK + 1))
    (asked, query_blocks), (held, vector_blocks) = sides
    # A crowded leaf is cut into blocks, and every block of queries meets every block of vectors.
    every = [F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in (vector_blocks, query_blocks)]
    own = [F.pmod(F.xxhash64("id"), F.lit(n)).cast("int") for n in (query_blocks, vector_blocks)]
    asked = asked.select("id", "embedding", F.explode("leaf").alias("leaf"), own[0].alias("q")).withColumn("v", every[0])
    held = held.select("id", "embedding", F.explode("leaf").alias("leaf"), own[1].alias("v")).withColumn("q", every[1])

    def meet(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(left) and len(right):
            vectors = np.stack(right["embedding"].to_list())
            found = best(np.stack(left["embedding"].to_list()), right["id"].to_numpy(), vectors, k)
        return pd.DataFrame({"query": left["id"][:len(found)], "vector": pd.Series([i for i, _ in found], dtype=object),
                             "score": pd.Series([s for _, s in found], dtype=object)})

    keys = ["leaf", "q", "v"]
    met = asked.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInPandas(meet, "query long, vector array<long>, score array<double>")
    # the best of all leaves, which hold a vector once for each tree
    hits = F.transform(F.arrays_zip("vector", "score"), lambda hit: F.struct((-hit.score).alias("far"), hit.vector.alias("vector")))
    merged = met.select("query", hits.alias("hits")).groupBy("query").agg(F.sort_array(F.flatten(F.collect_list("hits"))).alias("hits"))
    once = F.filter("hits", lambda hit, i: (i == 0) | (hit != F.get("hits", i - 1)))
    return merged.select("query", F.inline(F.slice(once, 1, k))).select("query", "vector", (-F.col("far")).alias("score"))


def nearest(embeddings: DataFrame, is_query: Column, k: int = 20, trees: int = 4, recall: float = 0.95) -> DataFrame:
    """The ``k`` nearest vectors of each query row: query_id, rank, vec_id, score (inner product in double).

    ``embeddings`` has ``vec_id`` and ``embedding`` (all of one length);
    ``is_query`` is a condition on its rows. A query's own id never counts as its
    neighbour, and ties go to the smaller id. Unusable vectors (see
    ``distinct_vectors``) are neither queries nor neighbours; without usable
    vectors the result is empty. The trees are fitted on about ``SAMPLE`` vectors,
    and the number of leaves to visit is set so that queries find the share
    ``recall`` of their neighbours there. Every vector is indexed.
    """
    vectors = stage(distinct_vectors(embeddings, k), work_folder(embeddings.sparkSession, "vectors"))
    vectors = vectors.withColumn("id", F.col("ids")[0])
    length = F.expr("sqrt(aggregate(embedding, 0D, (s, x) -> s + x * x))")
    n, longest = vectors.agg(F.count(F.lit(1)), F.max(length)).first()
    chosen = F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(min(1.0, SAMPLE / max(n, 1)) * 1_000_000)
    sample = vectors.where(chosen).select("embedding").toPandas()["embedding"].to_list()
    sample = np.stack(sample) if sample else np.ones((1, 1))
    depth = min(MAX_DEPTH, max(0, int(np.ceil(np.log2(max(n, 1) / LEAF_VECTORS)))))
    forest = Forest.fit(sample, longest or 1.0, depth, trees if depth else 1)
    forest.calibrate(sample, k, recall)

    asked = (embeddings.where(is_query).select(F.col("vec_id").alias("query_id"), F.col("embedding").cast("array<double>").alias("embedding"))
             .distinct().join(vectors.select("embedding", "id"), "embedding").select("query_id", F.col("id").alias("query")))
    queries = vectors.select("id", "embedding").join(asked.select(F.col("query").alias("id")).distinct(), "id", "left_semi")
    hits = _search(queries, vectors.select("id", "embedding"), forest, k + 1)
    nearest_first = [F.desc("score"), F.asc("vec_id")]
    hits = hits.join(vectors.select(F.col("id").alias("vector"), F.explode("ids").alias("vec_id")), "vector")
    hits = hits.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(*nearest_first))).where(F.col("rank") <= k + 1)
    hits = asked.join(hits.drop("rank"), "query").where("vec_id <> query_id")
    ranked = hits.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(*nearest_first)))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
