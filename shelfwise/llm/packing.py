"""Packing of tokenised documents into sequences of a fixed length.

Documents are tokenised where they lie; only the pieces' lengths travel. They
are dealt into groups of a bounded number of documents, and each group is packed
by best fit and then improved by local search: documents are moved or exchanged
between underfull sequences, always raising the sum of squared fills, until
sequences become empty.
"""

from __future__ import annotations

import base64
import os
import re
from bisect import bisect_left, insort
from functools import lru_cache
from zlib import crc32

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GROUP_DOCUMENTS = 20_000
# How byte-level BPE splits a text before merging, and the mark that has an id of its own.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
END_OF_TEXT = "<|endoftext|>"
# Longer runs of white space are too much for the pattern matcher.
LONG_BLANKS = re.compile(r"[^\S\x1c-\x1f]{50000,}")

PIECES = "doc_id {id}, piece int, start long, length long, ids_crc32 long"
PACKED = PIECES + ", sequence_id long, offset long"


@lru_cache(maxsize=2)
def tokenizer(folder: str, split: str = SPLIT) -> tiktoken.Encoding:
    """The 50k byte-level BPE vocabulary in ``folder``, read once per worker."""
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=split, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def token_ids(text: str | None, folder: str) -> np.ndarray:
    """The text's ids followed by the separator 0; a NULL or empty text is the separator alone."""
    known, text, at, ids = tokenizer(folder), text or "", 0, []
    for blanks in LONG_BLANKS.finditer(text):
        # the last blank before a word belongs to what follows
        end = blanks.end() - (blanks.end() < len(text))
        ids += [known.encode_to_numpy(text[at:blanks.start()], allowed_special="all"), tokenizer(folder, r"\s+").encode_to_numpy(text[blanks.start():end])]
        at = end
    return np.concatenate([*ids, known.encode_to_numpy(text[at:], allowed_special="all"), [0]]).astype("<u4")


def pieces(documents: DataFrame, length: int, folder: str) -> DataFrame:
    """One row per piece: documents longer than ``length`` are cut, and only their first piece may be shorter."""
    def cut(batches):
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = token_ids(text, folder)
                starts = [0, *range(len(ids) % length or length, len(ids), length)]
                rows += [(doc_id, k, start, end - start, crc32(ids[start:end].tobytes()))
                         for k, (start, end) in enumerate(zip(starts, [*starts[1:], len(ids)]))]
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInPandas(cut, PIECES.format(id=kind))


def fewest_bins(sizes: np.ndarray, capacity: int) -> int:
    """A lower bound: items over half a bin need one each, and the rest must fit in the room they leave."""
    count = np.bincount(sizes, minlength=capacity + 1)
    tokens = np.concatenate([[0], np.cumsum(count * np.arange(capacity + 1))])
    items = np.concatenate([[0], np.cumsum(count)])
    half = capacity // 2
    small = np.arange(half + 1)  # items below this size are left out of the bound
    beside = items[capacity - small + 1] - items[half + 1]  # over half a bin, with room for an item of this size
    left = beside * capacity - (tokens[capacity - small + 1] - tokens[half + 1])
    extra = np.maximum(0, -(-(tokens[half + 1] - tokens[small] - left) // capacity))
    return int((items[-1] - items[half + 1] + extra).max())


def best_fit(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Bin of each item (``sizes`` descending): the fullest bin with room for it, or a new one."""
    chosen, rooms, bins = np.zeros(len(sizes), np.int64), [], 0
    for i, size in enumerate(sizes.tolist()):
        at = bisect_left(rooms, (size, -1))
        if at == len(rooms):
            room, b, bins = capacity, bins, bins + 1
        else:
            room, b = rooms.pop(at)
        chosen[i] = b
        if room > size:
            insort(rooms, (room - size, b))
    return chosen


def pack(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Bin of each item, in as few bins as best fit and local search find.

    The emptiest bin gives an item to a fuller one, for nothing or for one or two
    smaller items of less total length. That always raises the sum of squared
    fills, so it ends: with the fewest bins possible, or when no exchange is left.
    """
    order = np.argsort(-sizes, kind="stable")
    size, chosen = sizes[order], best_fit(sizes[order], capacity)
    fill = np.bincount(chosen, size).astype(np.int64)
    stuck = np.zeros(len(fill), bool)
    bins, least = len(fill), fewest_bins(sizes, capacity)
    while bins > least:
        victim = int(np.argmin(np.where(stuck | (fill == 0), capacity + 1, fill)))
        if stuck[victim] or fill[victim] in (0, capacity):
            break
        room = np.where((fill >= fill[victim]) & (np.arange(len(fill)) != victim), capacity - fill, -1)
        smallest = np.zeros(len(fill), np.int64)
        smallest[chosen] = np.arange(len(size))  # items descend in size, so the last one is the smallest
        alone = smallest[chosen] == np.arange(len(size))
        both = size + np.where(alone, capacity, size[smallest[chosen]])
        for item in np.flatnonzero(chosen == victim)[::-1]:
            need = size[item]
            if (roomy := np.flatnonzero(room >= need)).size:
                target, out = roomy[0], []
            else:
                given = np.concatenate([size, both])
                fits = (given < need) & (given + np.tile(room[chosen], 2) >= need) & (np.tile(room[chosen], 2) >= 0)
                if not fits.any():
                    continue
                first = int(np.argmin(np.where(fits, given, capacity)))
                first, pair = first % len(size), first >= len(size)
                target, out = chosen[first], [first, smallest[chosen[first]]] if pair else [first]
            moved = size[out].sum() if out else 0
            chosen[item], chosen[out] = target, victim
            fill[target] += need - moved
            fill[victim] -= need - moved
            bins -= fill[victim] == 0
            break
        else:
            stuck[victim] = True
    back = np.empty_like(chosen)
    back[order] = chosen
    return back


def pack_sequences(documents: DataFrame, length: int = 2048, folder: str | None = None) -> DataFrame:
    """One row per piece of every document with its place: sequence_id, offset.

    ``documents`` needs ``doc_id`` and ``text``. Repeated rows and NULL ids are
    packed like any other. ``folder`` holds the tokenizer's files and defaults to
    the environment variable TOKENIZER_DIR.
    """
    folder = folder or os.environ["TOKENIZER_DIR"]
    groups = -(-documents.count() // GROUP_DOCUMENTS) or 1

    def place(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop(columns="part").sort_values(["length", "doc_id", "piece"], ignore_index=True)
        bins = pack(group["length"].to_numpy(), length)
        offset = group["length"].groupby(bins).cumsum() - group["length"]
        return group.assign(sequence_id=(int(key[0]) << 32) + bins, offset=offset)

    kind = documents.schema["doc_id"].dataType.simpleString()
    dealt = pieces(documents, length, folder).withColumn("part", F.pmod(F.xxhash64("doc_id", "ids_crc32"), F.lit(groups)))
    return dealt.groupBy("part").applyInPandas(place, PACKED.format(id=kind))
