"""Near-duplicate detection by SimHash fingerprints and a generalised pigeonhole search.

Two 64-bit fingerprints that differ in at most ``max_bits`` bits are linked,
and linked fingerprints form groups. The bits are cut into parts, each with a
threshold; when the thresholds add up to ``max_bits`` - parts + 1, two linked
fingerprints are within the threshold in at least one part. So each part is
probed on its own, and pairs found there are verified on all 64 bits.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations, islice

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.llm.components import components
from shelfwise.plans.storage import stage
from shelfwise.session import checkpoint_root, work_folder

BITS = 64
SEED = 42
# A part value shared by more fingerprints than this is searched by bit flips
# instead of by comparing its members in pairs.
CROWD = 64
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def simhash(text: str | None, shingle_words: int) -> int:
    """Signed 64-bit fingerprint: each bit is set if it is set in over half the shingles' hashes."""
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = iter([words])
    else:
        shingles = zip(*(islice(words, i, None) for i in range(shingle_words)))
    ones, n = np.zeros(BITS, np.int64), 0
    while len(hashes := np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in islice(shingles, 65536)), "<u8")):
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
        n += len(hashes)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprint(text: str, shingle_words: int) -> Column:
    """Fingerprint column (long) of a text column; a text without words, NULL included, has 0."""
    @F.pandas_udf(T.LongType())
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return hashed(F.col(f"`{text}`"))


@dataclass(frozen=True)
class Part:
    bits: tuple[int, ...]
    threshold: int  # -1: not probed


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _flips(bits: tuple[int, ...], most: int) -> list[int]:
    """Masks that flip up to ``most`` of ``bits``."""
    return [_signed(sum(1 << b for b in chosen)) for k in range(most + 1) for chosen in combinations(bits, k)]


def bit_counts(prints: DataFrame) -> np.ndarray:
    """How many of all fingerprints (column ``fp``) have bits i and j set, as a 64 x 64 table."""
    def count(batches):
        both = np.zeros((BITS, BITS))
        for batch in batches:
            bits = np.unpackbits(batch["fp"].to_numpy("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            both += bits.astype(np.float32).T @ bits.astype(np.float32)
        yield pd.DataFrame({"place": np.arange(BITS * BITS), "n": both.ravel()})

    rows = prints.mapInPandas(count, "place int, n double").groupBy("place").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(BITS * BITS)
    for row in rows:
        counts[row["place"]] = row["n"]
    return counts.reshape(BITS, BITS)


def group_bits(counts: np.ndarray, n: int, parts: int) -> list[tuple[int, ...]]:
    """Cut the bits into ``parts`` of equal width, correlated bits together."""
    share = counts.diagonal() / max(n, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-12))
    alike = np.abs(counts / max(n, 1) - np.outer(share, share)) / np.outer(spread, spread)
    left, found = set(range(BITS)), []
    for k in range(parts, 0, -1):
        part = [max(left, key=lambda b: (alike[b, sorted(left)].sum(), -b))]
        left.remove(part[0])
        while len(part) < -(-(len(left) + len(part)) // k):
            part.append(max(left, key=lambda b: (alike[b, part].sum(), -b)))
            left.remove(part[-1])
        found.append(tuple(sorted(part)))
    return found


def part_costs(bits: tuple[int, ...], counts: np.ndarray, n: int, max_bits: int) -> list[float]:
    """Expected work of probing a part at thresholds 0 to ``max_bits``: probes sent plus pairs to verify."""
    share = counts.diagonal() / max(n, 1)
    chance = np.zeros(max_bits + 1)  # of a random pair to differ in exactly k of the bits
    chance[0] = 1.0
    for b in bits:
        differ = 2 * share[b] * (1 - share[b])
        chance = chance * (1 - differ) + np.concatenate([[0.0], chance[:-1]]) * differ
    return [n * len(_flips(bits, t)) + n * n / 2 * chance[:t + 1].sum() for t in range(max_bits + 1)]


def allocate(costs: list[list[float]], total: int) -> tuple[float, list[int]]:
    """Thresholds (-1 or more for each part) that add up to ``total`` at the least expected work."""
    best = {0: (0.0, [])}
    for cost in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for done, (spent, chosen) in best.items():
            for t in range(-1, len(cost)):
                option = (spent + (cost[t] if t >= 0 else 0.0), [*chosen, t])
                step[done + t] = min(step.get(done + t, option), option)
        best = step
    return best[total]


def plan_parts(counts: np.ndarray, n: int, max_bits: int) -> list[Part]:
    """The cheapest cut of the bits into 1 to ``max_bits`` + 1 parts with its thresholds."""
    plans = []
    for parts in range(1, max_bits + 2):
        groups = group_bits(counts, n, parts)
        cost, thresholds = allocate([part_costs(g, counts, n, max_bits) for g in groups], max_bits - parts + 1)
        plans.append((cost, [Part(g, t) for g, t in zip(groups, thresholds)]))
    return min(plans, key=lambda plan: plan[0])[1]


def _crowd_links(crowd: DataFrame, max_bits: int) -> DataFrame:
    """Links among many similar fingerprints without comparing pairs.

    Fingerprints within ``max_bits`` meet at a value that each reaches by flipping
    half as many bits; a value is reached by a bounded number of fingerprints, and
    all of them are linked to the smallest that is near enough to all.
    """
    near, far = max_bits // 2, (max_bits + 1) // 2
    flips = F.array(*[F.lit(m) for m in _flips(tuple(range(BITS)), far)])
    met = (crowd.select("fp", F.explode(flips).alias("flip"))
           .groupBy(F.col("fp").bitwiseXOR(F.col("flip")).alias("value"))
           .agg(F.collect_set("fp").alias("members"),
                F.min(F.when(F.bit_count("flip") <= near, F.col("fp"))).alias("a")))
    return met.where((F.size("members") > 1) & F.col("a").isNotNull()).select("a", F.explode("members").alias("b"))


def link(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect all fingerprints (column ``fp``, distinct) within ``max_bits`` of each other."""
    counts = bit_counts(prints)
    parts = [p for p in plan_parts(counts, prints.count(), max_bits) if p.threshold >= 0]
    within = [F.struct(F.lit(i).alias("part"), F.col("fp").bitwiseAND(F.lit(_signed(sum(1 << b for b in p.bits)))).alias("value"),
                       F.array(*[F.lit(m) for m in _flips(p.bits, p.threshold)]).alias("flips"))
              for i, p in enumerate(parts)]
    index = prints.select("fp", F.explode(F.array(*within)).alias("at")).select("fp", "at.*")
    sizes = index.groupBy("part", "value").agg(F.count(F.lit(1)).alias("members"))
    probes = index.select("fp", "part", "value", F.explode("flips").alias("flip"))
    probes = probes.select("fp", "part", F.col("value").bitwiseXOR(F.col("flip")).alias("value"), "flip")
    probes = (probes.join(sizes, ["part", "value"]).where("members > 1 OR flip <> 0")
              .select("part", "value", F.col("fp").alias("a"), "members").checkpoint())
    few = probes.where(F.col("members") <= CROWD).drop("members")
    index = index.select("part", "value", F.col("fp").alias("b"))
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    pairs = (few.alias("probe").join(index.alias("index"), F.expr("probe.part = index.part AND probe.value = index.value AND a < b") & close)
             .select("a", "b"))
    many = probes.where(F.col("members") > CROWD)
    crowd = many.select(F.col("a").alias("fp")).unionByName(
        index.join(many.select("part", "value").distinct(), ["part", "value"], "left_semi").select(F.col("b").alias("fp")))
    return pairs.unionByName(_crowd_links(crowd.distinct(), max_bits))


def near_duplicates(documents: DataFrame, shingle_words: int = 3, max_bits: int = 2, text: str = "text",
                    doc_id: str = "doc_id") -> DataFrame:
    """One row (doc_id, fp, group_fp, component_id) per document.

    ``component_id`` is the smallest id among the documents that links reach from
    this one, itself included; ``group_fp`` names the group by one of its
    fingerprints. Texts without words (NULL, empty) have fingerprint 0 and link
    like any other. NULL ids are never the smallest while another id exists.
    """
    checkpoint_root(documents.sparkSession)
    hashed = documents.select(F.col(f"`{doc_id}`").alias("doc_id"), fingerprint(text, shingle_words).alias("fp")).checkpoint()
    return group_fingerprints(hashed, max_bits)


def group_fingerprints(hashed: DataFrame, max_bits: int) -> DataFrame:
    """``near_duplicates`` for rows (doc_id, fp) whose fingerprints are known."""
    prints = hashed.groupBy("fp").agg(F.min("doc_id").alias("first_id")).checkpoint()
    roots = components(link(prints.select("fp"), max_bits)).select(F.col("node").alias("fp"), "root")
    grouped = prints.join(roots, "fp", "left").select("fp", "first_id", F.coalesce("root", "fp").alias("group_fp"))
    firsts = grouped.groupBy("group_fp").agg(F.min("first_id").alias("component_id"))
    return hashed.join(grouped.join(firsts, "group_fp").select("fp", "group_fp", "component_id"), "fp")


def keep_one(documents: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Of each group of near-duplicate documents, the row with the smallest ``doc_id``; columns unchanged.

    Repeated rows and rows without an id are told apart by their fingerprints, so
    each group keeps exactly one row, whatever its ids.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row")
    hashed = stage(documents.select(row, F.col("doc_id"), fingerprint("text", shingle_words).alias("fp")),
                   work_folder(documents.sparkSession, "fingerprints"))
    groups = group_fingerprints(hashed.select("doc_id", "fp"), max_bits)
    kept = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).groupBy("group_fp").agg(
        F.min("doc_id").alias("kept_id"), F.min("fp").alias("kept_fp"))
    rows = hashed.join(kept, F.col("doc_id").eqNullSafe(F.col("kept_id")) & (F.col("fp") == F.col("kept_fp")))
    return rows.dropDuplicates(["group_fp"]).select("row.*")
