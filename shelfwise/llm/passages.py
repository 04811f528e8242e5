"""Removal of passages that repeat across documents, exact to the word.

A passage repeats where ``min_words`` words in a row stand at two places of the
corpus. Texts are cut into units where their own words say so: each window of
``min_words`` words names an anchor, the few words in it whose digest is smallest,
and neighbouring windows with the same anchor form a unit. Equal passages are cut
alike wherever they stand, in the middle of a line too. Digests of units are
grouped over the whole corpus, and the occurrence in the lowest-ranked document
stays. Only where one anchor has different surroundings, at the ends of a repeated
passage, are single windows compared. Offsets always refer to the original text.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.plans.storage import Workspace

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# everything but Unicode white space
WRITTEN_WORD = re.compile(r"[^\x20\x09-\x0D\x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]+")
BLANKS = " \t\n\x0b\x0c\r"
ANCHOR_WORDS = 6
MIN_WORDS = 20
_WIDE_BLANK = re.compile(r"[\x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]")
BLOCK = 100_000  # words that are digested at once
_BASE = 0x9E3779B97F4A7C15


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2 to the 64th."""
    return tuple(np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(size, base, np.uint64)]))
                 for base in (_BASE, pow(_BASE, -1, 1 << 64)))


def _mixed(digests: np.ndarray) -> np.ndarray:
    digests ^= digests >> np.uint64(32)
    digests *= np.uint64(0xD6E8FEB86659FD93)
    return digests ^ digests >> np.uint64(32)


def word_digests(text: str) -> np.ndarray:
    """A digest of each run of bytes between blanks."""
    data = np.frombuffer(text.encode(), np.uint8)
    solid = (data != 32) & ((data < 9) | (data > 13))
    edges = np.flatnonzero(np.diff(solid, prepend=False, append=False))
    found = []
    for k in range(0, len(edges), 2 * BLOCK):
        first, end = edges[k:k + 2 * BLOCK:2], edges[min(k + 2 * BLOCK, len(edges)) - 1]
        start = first - first[0]
        within = np.arange(end - first[0]) - np.repeat(start, np.diff(np.append(first, end)))
        values = (data[first[0]:end] + np.uint64(1)) * solid[first[0]:end]
        values *= _powers(1 << max(int(within.max()), 1 << 12).bit_length())[0][within]
        found.append(_mixed(np.add.reduceat(values, start)))
    return np.concatenate([*found, np.empty(0, np.uint64)])


class Digested:
    """The words of a text as digests, from which any run of words has its own digest in one step."""

    def __init__(self, text: str | None, exact: bool):
        words = word_digests((_WIDE_BLANK.sub(" ", text) if exact else text.lower()) if text else "")
        self.size = len(words)
        powers, self.inverse = _powers(1 << max(self.size, 1 << 12).bit_length())
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers[:self.size])])

    def runs(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """A digest of the words ``first`` to ``end`` (exclusive) for each pair."""
        return _mixed((self.sums[end] - self.sums[first]) * self.inverse[first]).view(np.int64)

    def windows(self, length: int) -> np.ndarray:
        first = np.arange(max(self.size - length + 1, 0))
        return self.runs(first, first + length)

    def units(self, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Digests of the anchors, and the first and last window that name each."""
        count = self.size - min_words + 1
        if count < 1:
            return (np.empty(0, np.int64),) * 3
        short = self.windows(min(ANCHOR_WORDS, min_words))
        near = len(short) - count + 1
        least, place = short[:count].copy(), np.zeros(count, np.int64)
        for k in range(1, near):
            smaller = short[k:k + count] < least
            least[smaller], place[smaller] = short[k:k + count][smaller], k
        place += np.arange(count)
        first = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
        return least[first], first, np.append(first[1:], count) - 1


def without(text: str, repeated: list[tuple[int, int]], min_words: int, exact: bool) -> tuple[str, list[tuple[int, int]]]:
    """The text without the windows ``repeated`` (first and last, by word), and the [start, end) offsets of what went."""
    words = [match.span() for match in (WRITTEN_WORD if exact else WORD).finditer(text)]
    found: list[list[int]] = []
    for first, last in sorted((first, min(last, len(words) - min_words)) for first, last in repeated if len(words) >= min_words):
        if found and first <= found[-1][1]:
            found[-1][1] = max(found[-1][1], last + min_words)
        else:
            found.append([first, last + min_words])
    spans, kept, at = [], [], 0
    for first, end in found:
        start, stop = words[first][0], words[end - 1][1]
        if exact:
            stop = words[end][0] if end < len(words) else len(text)
        spans.append((start, stop))
        kept.append(text[at:start])
        at = stop
        while not exact and at < len(text) and text[at] in BLANKS and (start == 0 or text[start - 1] in BLANKS):
            at += 1
    return "".join([*kept, text[at:]]), spans


EVERY_WINDOW = (1 << 31) - 1


def _offsets(parts: list[np.ndarray]) -> pa.Array:
    return pa.array(np.cumsum([0, *map(len, parts)]), pa.int32())


def _lists(parts: list[np.ndarray]) -> pa.Array:
    """One list of integers for each part."""
    return pa.ListArray.from_arrays(_offsets(parts), pa.array(np.concatenate([*parts, np.empty(0, np.int64)])))


_CLEANED = T.StructType([
    T.StructField("text", T.StringType()),
    T.StructField("removed", T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()),
                                                       T.StructField("end", T.IntegerType())])))])


def remove_repeats(documents: DataFrame, min_words: int = MIN_WORDS, exact: bool = False) -> DataFrame:
    """Every row with its ``text`` freed of repeated passages, plus the column ``removed_spans``.

    A passage stays in the document with the smallest ``doc_id`` (NULL last), at
    its first place there. ``removed_spans`` holds the [start, end) character
    offsets of what went, in the original text; it is empty for untouched texts,
    which include NULL and empty ones. Rows with the same id and text count as one
    document and are cleaned alike. A column named ``removed_spans`` is replaced.

    Words are compared without regard to letter case. With ``exact`` they must be
    written alike, all Unicode white space separates them, and a removed span
    reaches up to the next word that stays.
    """
    work = Workspace(documents.sparkSession, "passages")

    @F.arrow_udf("array<long>")
    def anchors(texts: pa.Array) -> pa.Array:
        return _lists([Digested(t.as_py(), exact).units(min_words)[0] for t in texts])

    @F.arrow_udf("array<struct<first int, last int, anchor long, unit long, windows array<long>>>")
    def units(texts: pa.Array, shared: pa.Array) -> pa.Array:
        """Units at the shared places, with one digest for all of a unit's words and one for each of its windows."""
        firsts, lasts, named, whole, windows = [], [], [], [], []
        for text, places in zip(texts, shared):
            words = Digested(text.as_py(), exact)
            anchor, first, last = (found[places.values.to_numpy()] for found in words.units(min_words))
            firsts.append(first.astype(np.int32))
            lasts.append(last.astype(np.int32))
            named.append(anchor)
            whole.append(words.runs(first, last + min_words))
            single = words.windows(min_words)
            windows += [single[f:e + 1] for f, e in zip(first.tolist(), last.tolist())]
        columns = [pa.array(np.concatenate([*part, np.empty(0, kind)])) for part, kind in (
            (firsts, np.int32), (lasts, np.int32), (named, np.int64), (whole, np.int64))]
        found = pa.StructArray.from_arrays([*columns, _lists(windows)], names=["first", "last", "anchor", "unit", "windows"])
        return pa.ListArray.from_arrays(_offsets(firsts), found)

    @F.pandas_udf(_CLEANED)
    def cleaned(texts: pd.Series, places: pd.Series) -> pd.DataFrame:
        rows = [(None, []) if t is None else without(t, [(r["first"], r["last"]) for r in p], min_words, exact) for t, p in zip(texts, places)]
        return pd.DataFrame(rows, columns=["text", "removed"])

    # a tag tells apart texts that share an id
    doc = F.struct(F.col("doc_id").isNull().alias("last"), F.col("doc_id").alias("id"), F.hash("text").alias("tag")).alias("doc")
    texts = documents.where("text IS NOT NULL").select(doc, "text")

    # whole texts that an earlier document holds go without a closer look
    keys = texts.select("doc", F.xxhash64("text").alias("key"), "doc.tag")
    owners = keys.groupBy("key", "tag").agg(F.min("doc").alias("owner"))
    copies = work.stage(keys.join(owners, ["key", "tag"]).where("doc <> owner").select("doc").distinct(), "copies")

    found = work.stage(texts.select("doc", anchors("text").alias("anchors")).where("size(anchors) > 0"), "anchors")
    found = found.join(copies, "doc", "left_anti").select("doc", F.posexplode("anchors").alias("at", "anchor"))
    common = work.stage(found.groupBy("anchor").count().where("count > 1").select("anchor"), "common")
    shared = work.stage(found.join(common, "anchor").groupBy("doc").agg(F.collect_set("at").alias("places")), "shared")
    work.drop("anchors", "common")
    rows = work.stage(texts.join(shared, "doc").select("doc", F.inline(units("text", "places"))), "units")

    # Equal windows have equal anchors. So an anchor with one kind of unit needs no closer look; else its windows are compared.
    place = F.struct("doc", "first")
    groups = work.stage(rows.groupBy("anchor").agg(F.min(place).alias("kept"), (F.min("unit") != F.max("unit")).alias("mixed"), F.count(F.lit(1)).alias("n")).where(
        "n > 1").drop("n"), "groups")
    whole = rows.select("doc", "first", "last", "anchor").join(groups.where("NOT mixed"), "anchor").select("doc", "first", "last", "kept")
    single = rows.join(groups.where("mixed").select("anchor"), "anchor").select("doc", "first", F.posexplode("windows").alias("k", "window"))
    single = single.select("doc", (F.col("first") + F.col("k")).alias("first"), "window")
    kept = single.groupBy("window").agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("kept")).where("n > 1")
    single = single.join(kept, "window").select("doc", "first", F.col("first").alias("last"), "kept")
    # what overlaps the first occurrence, as in one word said over and over, is no other occurrence
    gone = whole.unionByName(single).where(f"NOT (doc = kept.doc AND first < kept.first + {min_words})").select("doc", "first", "last")
    gone = gone.unionByName(copies.select("doc", F.lit(0).alias("first"), F.lit(EVERY_WINDOW).alias("last")))
    gone = work.stage(gone.groupBy("doc").agg(F.collect_list(F.struct("first", "last")).alias("places")), "gone")
    work.drop("copies", "shared", "units", "groups")

    columns = [c for c in documents.columns if c != "removed_spans"]
    rest = F.struct(F.lit(None).alias("_"), *[F.col(f"`{c}`") for c in columns if c != "text"]).alias("rest")
    touched = F.col("places").isNotNull()
    found = documents.select(rest, "text", doc).join(gone, "doc", "left").select(
        "rest", "text", touched.alias("touched"), cleaned(F.when(touched, F.col("text")), "places").alias("cleaned"))
    text = F.when(F.col("touched"), F.col("cleaned.text")).otherwise(F.col("text"))
    return found.select(*[(text if c == "text" else F.col("rest").getField(c)).alias(c) for c in columns],
                        F.col("cleaned.removed").alias("removed_spans"))
