"""Document quality from line labels: how good the lines of a text are, weighted by their length."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxonspark.llm.labelled import MAX_TRAINING_DOCS, is_held_out
from taxonspark.llm.line_crf import LineModel, Lines, fit, labelled_lines, read_lines
from taxonspark.llm.words import text_slices


def _good_share(model: LineModel, lines: Lines) -> np.ndarray:
    """Mean probability of the lines of each text to be good, by length; a line feed counts as a character of its line."""
    p, _ = model.marginals(lines)
    weight = lines.length + 1
    return np.add.reduceat(p * weight, lines.at[:-1]) / np.add.reduceat(weight, lines.at[:-1])


def _log_odds(p: np.ndarray) -> np.ndarray:
    p = np.clip(p, 1e-4, 1 - 1e-4)
    return np.log(p / (1 - p))


@dataclass
class QualityModel:
    """A line model, and the logistic curve from a text's share of good lines to the probability of label 1."""

    lines: LineModel
    slope: float
    offset: float

    def score(self, lines: Lines) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.slope * _log_odds(_good_share(self.lines, lines)) + self.offset)))


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", limit: int = MAX_TRAINING_DOCS) -> QualityModel:
    """Learn from the labelled documents that aren't held out, ``limit`` of them at most."""
    lines, y = labelled_lines(docs, labels, label, limit)
    model = QualityModel(fit(lines, y), 1.0, 0.0)
    if not len(y):
        return model
    x = np.stack((_log_odds(_good_share(model.lines, lines)), np.ones(len(y))), axis=1)
    w, prior = np.array([1.0, 0.0]), np.array([1.0, 0.0])
    for _ in range(25):  # Newton's method, with a mild pull to the identity
        p = 1 / (1 + np.exp(-x @ w))
        w = w + np.linalg.solve((x.T * (p * (1 - p))) @ x + np.eye(2), x.T @ (y - p) - (w - prior))
    return QualityModel(model.lines, *w.tolist())


def _score(model: QualityModel) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                score = model.score(read_lines(part.column("text")))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(score)], ["doc_id", "score"])

    return run


def score_quality(docs: DataFrame, model: QualityModel, threshold: float = 0.3) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document.

    The score (0 to 1) uses nothing but the whole text; a null text counts as an empty one, which is
    one empty line. ``predicted`` is 1 from ``threshold`` up. Equal texts get equal scores. Other
    columns are ignored, and an empty table gives an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    scored = texts.mapInArrow(_score(model), "doc_id long, score double")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
