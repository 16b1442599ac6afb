"""Toxicity of documents: a factorization machine over hashed terms.

Beside a weight for each term, the model has a short vector for each, and the product of two terms'
vectors says how much it matters that a text has both, such as an insult and the group it is aimed at.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxonspark.llm.labelled import MAX_TRAINING_DOCS, is_held_out, training_features
from taxonspark.llm.words import ALPHANUMERIC, hash_words, text_slices

#: Terms are hashed to 2^22 slots.
SLOT_BITS = 22
FACTORS = 8

_MIN_DOCS = 4
_MIN_CHI_SQUARE = 10.8  # one in a thousand terms without any bearing on the label gets this far


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Slots of the distinct terms of each text, as (text, slot) pairs in order."""
    words, at = hash_words(texts, fold_case=True, word_bytes=ALPHANUMERIC)
    text_of = np.repeat(np.arange(len(texts), dtype=np.int64), np.diff(at))
    pairs = np.unique((text_of << SLOT_BITS) | (words & np.uint64((1 << SLOT_BITS) - 1)).astype(np.int64))
    return pairs >> SLOT_BITS, pairs & ((1 << SLOT_BITS) - 1)


@dataclass
class ToxicityModel:
    """``terms`` holds the slots with weights, in order; ``vectors`` has one row for each."""

    terms: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray
    offset: float

    def score(self, texts: pa.Array) -> np.ndarray:
        text, slot = _terms(texts)
        if not len(self.terms):
            return np.full(len(texts), 1 / (1 + np.exp(-self.offset)))
        at = np.minimum(np.searchsorted(self.terms, slot), len(self.terms) - 1)
        known = self.terms[at] == slot
        return self._probability(text[known], at[known], len(texts))[0]

    def _probability(self, text: np.ndarray, term: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Each text's probability, and the sum of its terms' vectors."""
        total = self.offset + np.bincount(text, self.weights[term], n)
        sums = np.stack([np.bincount(text, v[term], n) for v in self.vectors.T], axis=1)
        squares = np.bincount(text, (self.vectors**2).sum(axis=1)[term], n)
        total += ((sums**2).sum(axis=1) - squares) / 2
        return 1 / (1 + np.exp(-np.clip(total, -30, 30))), sums


def _slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch):
            text, slot = _terms(part.column("text"))
            ends = np.searchsorted(text, np.arange(len(part) + 1))
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(slot, pa.int32()))
            size = pa.array(4 * np.diff(ends), pa.int64())
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), size, lists, part.column("label")], ["doc_id", "bytes", "terms", "label"])


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, label: str = "toxic", limit: int = MAX_TRAINING_DOCS, steps: int = 200, penalty: float = 0.5
) -> ToxicityModel:
    """Learn from the labelled documents that aren't held out, ``limit`` of them at most.

    Every term that is in ``_MIN_DOCS`` documents and passes a chi-square test against the label gets
    a weight. Without labelled documents every score is 0.5.
    """
    table = training_features(docs, labels, label, _slots, "terms array<int>, label int", limit)
    y = np.asarray(table.column("label"), dtype=np.float64)
    if not len(y):
        return ToxicityModel(np.empty(0, np.int64), np.empty(0), np.empty((0, FACTORS)), 0.0)
    lists = table.column("terms").combine_chunks()
    text = np.repeat(np.arange(len(y)), np.asarray(lists.value_lengths()))
    slot = np.asarray(lists.flatten(), dtype=np.int64)
    n = np.bincount(slot, minlength=1 << SLOT_BITS)
    share = (y.sum() + 0.5) / (len(y) + 1)
    chi = (np.bincount(slot, y[text], 1 << SLOT_BITS) - share * n) ** 2 / (share * (1 - share) * np.maximum(n * (1 - n / (len(y) + 1)), 1))
    terms = np.flatnonzero((n >= _MIN_DOCS) & (chi >= _MIN_CHI_SQUARE))

    at = np.searchsorted(terms, slot)
    known = (at < len(terms)) & (np.append(terms, -1)[at] == slot)
    text, term = text[known], at[known]
    k = len(terms)
    values = np.concatenate((np.zeros(k), np.random.default_rng(0).normal(0, 0.05, k * FACTORS), [np.log(share / (1 - share))]))
    pull = np.concatenate((np.full(k, penalty), np.full(k * FACTORS, 4 * penalty), [0]))
    first, second = np.zeros_like(values), np.zeros_like(values)
    model = ToxicityModel(terms, values[:k], values[k:-1].reshape(k, FACTORS), values[-1])
    for step in range(1, steps + 1):
        p, sums = model._probability(text, term, len(y))
        miss = y - p
        on_vectors = np.stack([np.bincount(term, (miss * s)[text], k) for s in sums.T], axis=1)
        on_weights = np.bincount(term, miss[text], k)
        on_vectors -= model.vectors * on_weights[:, None]
        slope = np.concatenate((on_weights, on_vectors.ravel(), [miss.sum()])) - pull * values
        first = 0.9 * first + 0.1 * slope
        second = 0.99 * second + 0.01 * slope**2
        values = values + 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-3)
        model = ToxicityModel(terms, values[:k], values[k:-1].reshape(k, FACTORS), float(values[-1]))
    return model


def _score(model: ToxicityModel) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                score = model.score(part.column("text"))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(score)], ["doc_id", "score"])

    return run


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document.

    The score (0 to 1) uses nothing but the whole text: which terms it has, in any case and next to
    any punctuation. A null or empty text has none and gets the model's base rate. ``predicted`` is 1
    from ``threshold`` up. Other columns are ignored, and an empty table gives an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    scored = texts.mapInArrow(_score(model), "doc_id long, score double")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
