"""Toxic-text scoring with a factorization machine over hashed terms.

A text is the set of its words, each with its leading letters (so that
compounds of one stem share a term), hashed into a fixed number of slots. The
model adds one weight per term and one learned interaction per pair of terms
(the dot product of their factor vectors), so a combination can weigh more
than its parts.
"""

from __future__ import annotations

from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SLOTS = 1 << 20
STEM_LETTERS = (4, 5)
PUNCTUATION = ".,;:!?\"'()[]{}<>*#$%&|-"
TOXIC_FROM = 0.7


def terms(text: str | None) -> np.ndarray:
    """Distinct slots of a text's words and stems; none for an empty or NULL text."""
    found = set()
    for word in set((text or "").lower().split()):
        word = word.strip(PUNCTUATION)
        if word:
            found.add(crc32(word.encode()) % SLOTS)
            for letters in STEM_LETTERS:
                if len(word) > letters:
                    found.add(crc32(b"^" + word[:letters].encode()) % SLOTS)
    return np.fromiter(found, np.int32, len(found))


def telling_terms(rows: list[np.ndarray], labels: np.ndarray, min_chi2: float, min_rows: int = 3) -> np.ndarray:
    """Terms in at least ``min_rows`` rows whose presence depends on the label by a chi-squared test."""
    slots, place = np.unique(np.concatenate([*rows, np.empty(0, np.int32)]), return_inverse=True)
    owner = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    seen, positive = np.bincount(place, minlength=len(slots)), np.bincount(place, labels[owner], len(slots))
    share = labels.mean() if len(labels) else 0.0
    spread = seen * share * (1 - share) * (1 - seen / max(len(rows), 1))
    return slots[(seen >= min_rows) & ((positive - seen * share) ** 2 >= min_chi2 * np.maximum(spread, 1e-9))]


@dataclass
class FactorizationMachine:
    """bias + sum of term weights + sum over term pairs of <factor, factor>."""

    slots: np.ndarray  # the terms that have a weight, ascending
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def _known(self, rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Flat model positions of all rows' known terms, and each one's row number."""
        flat = np.concatenate([*rows, np.empty(0, np.int32)])
        owner = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
        at = np.minimum(np.searchsorted(self.slots, flat), max(len(self.slots) - 1, 0))
        known = self.slots[at] == flat if len(self.slots) else np.zeros(len(flat), bool)
        return at[known], owner[known]

    def _margins(self, at: np.ndarray, owner: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        total = np.zeros((n, self.factors.shape[1]))
        np.add.at(total, owner, self.factors[at])
        squares = np.bincount(owner, (self.factors[at] ** 2).sum(1), n)
        linear = np.bincount(owner, self.weights[at], n)
        return self.bias + linear + 0.5 * ((total ** 2).sum(1) - squares), total

    def score(self, rows: list[np.ndarray]) -> np.ndarray:
        """Probability of the positive label for each row of term slots."""
        at, owner = self._known(rows)
        return 1 / (1 + np.exp(-np.clip(self._margins(at, owner, len(rows))[0], -30, 30)))

    @classmethod
    def fit(cls, rows: list[np.ndarray], labels: np.ndarray, factors: int = 4, min_chi2: float = 15.0,
            passes: int = 20, batch: int = 256, rate: float = 0.1, decay: float = 1e-4,
            seed: int = 7) -> FactorizationMachine:
        """Logistic loss, AdaGrad steps, over the terms that depend on the label (see ``telling_terms``)."""
        slots = telling_terms(rows, labels, min_chi2)
        draw = np.random.default_rng(seed)
        share = np.clip(labels.mean() if len(labels) else 0.0, 1e-3, 1 - 1e-3)
        model = cls(slots, float(np.log(share / (1 - share))), np.zeros(len(slots)),
                    draw.normal(0, 0.01, (len(slots), factors)))
        known = [model._known([r])[0] for r in rows]
        past_bias, past_w, past_v = 1e-8, np.full(len(slots), 1e-8), np.full((len(slots), factors), 1e-8)
        for _ in range(passes):
            order = draw.permutation(len(rows))
            for start in range(0, len(order), batch):
                chosen = order[start:start + batch]
                at = np.concatenate([known[i] for i in chosen])
                owner = np.repeat(np.arange(len(chosen)), [len(known[i]) for i in chosen])
                margin, total = model._margins(at, owner, len(chosen))
                error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[chosen]) / len(chosen)
                touched, place = np.unique(at, return_inverse=True)
                grad_w = np.bincount(place, error[owner], len(touched)) + decay * model.weights[touched]
                grad_v = decay * model.factors[touched]
                np.add.at(grad_v, place, error[owner, None] * (total[owner] - model.factors[at]))
                past_bias += error.sum() ** 2
                past_w[touched] += grad_w ** 2
                past_v[touched] += grad_v ** 2
                model.bias -= rate * error.sum() / past_bias ** 0.5
                model.weights[touched] -= rate * grad_w / past_w[touched] ** 0.5
                model.factors[touched] -= rate * grad_v / past_v[touched] ** 0.5
        return model


@F.pandas_udf(T.ArrayType(T.IntegerType()))
def _terms(texts: pd.Series) -> pd.Series:
    return texts.map(terms, na_action=None)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document belongs to the third that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def fit_toxicity(documents: DataFrame, labels: DataFrame, train_rows: int = 6000) -> FactorizationMachine:
    """Learn ``labels`` (doc_id, toxic) from the texts of ``documents`` (doc_id, text).

    At most about ``train_rows`` labelled documents are used, chosen by a hash of
    their id, so the sample that reaches the driver stays the same size for any
    corpus. Held-out documents and NULL labels are left out and a NULL text counts
    as empty. Without any label every text scores close to zero.
    """
    known = labels.where(F.col("toxic").isNotNull() & ~held_out()).groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("int")).alias("y"))
    share = train_rows / max(known.count(), 1)
    if share < 1:
        known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    sample = documents.select("doc_id", "text").join(known, "doc_id").select("y", _terms("text").alias("terms")).toPandas()
    return FactorizationMachine.fit([np.asarray(r, np.int32) for r in sample["terms"]], sample["y"].to_numpy(float))


def toxicity(model: FactorizationMachine, text: str = "text") -> Column:
    """The model's score of a text column, from 0 to 1; NULL and empty texts score as texts without terms."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score([terms(t) for t in texts]), dtype="float64")

    return score(F.col(text))
