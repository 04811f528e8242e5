"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """One row (node, root) per node of ``links`` (a, b); linked nodes share their root.

    In each round every node joins the neighbour (or itself) with the smallest
    shuffled rank, and links between joined groups form the next, smaller graph.
    Both the joins and the minima run over single links, so a node with very many
    links is never gathered in one place. Each round is checkpointed.
    """
    moves = []
    links = links.select("a", "b").where("a <> b").distinct().checkpoint()
    while not links.isEmpty():
        rank = F.struct(F.xxhash64("b", F.lit(len(moves))).alias("rank"), F.col("b").alias("to"))
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        both = both.unionByName(both.select("a", F.col("a").alias("b")).distinct())
        move = both.groupBy(F.col("a").alias("node")).agg(F.min(rank).getField("to").alias("to")).checkpoint()
        moves.append(move)
        links = (links.join(move.select(F.col("node").alias("a"), F.col("to").alias("to_a")), "a")
                 .join(move.select(F.col("node").alias("b"), F.col("to").alias("to_b")), "b")
                 .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b"))
                 .where("a <> b").distinct().checkpoint())
    if not moves:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    found = moves[0].select("node", F.col("to").alias("root"))
    for move in moves[1:]:
        found = (found.join(move.select(F.col("node").alias("root"), "to"), "root", "left")
                 .select("node", F.coalesce("to", "root").alias("root")))
    return found.checkpoint()
