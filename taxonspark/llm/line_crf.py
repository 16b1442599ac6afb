"""A linear-chain conditional random field that labels the lines of a document good (1) or bad (0).

A line is described by its own surface and by that of the lines before and after it. Labelled
documents give each of their lines the document's label; the field learns from those which lines
are good and how labels follow each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from taxonspark.llm.labelled import MAX_TRAINING_DOCS, training_features
from taxonspark.llm.words import hash_words, text_bytes, text_slices

#: Characters that markup, tables and decoration use.
SYMBOLS = "#*$%&|<>"

_bytes = np.arange(256)
_IS = {
    "symbol": np.isin(_bytes, [ord(c) for c in SYMBOLS]),
    "other mark": np.isin(_bytes, [ord(c) for c in "!?=+@^~_{}[]\\/"]),
    "capital": (_bytes >= 65) & (_bytes <= 90),
    "digit": (_bytes >= 48) & (_bytes <= 57),
    "character": (_bytes & 0xC0) != 0x80,
}
_OWN = 12


@dataclass
class Lines:
    """The lines of some texts: their features, lengths in bytes, and each text's first line (with a final end)."""

    features: np.ndarray
    length: np.ndarray
    at: np.ndarray
    repeated: np.ndarray  # equal to an earlier line of the text, and not blank


def _per_line(flags: np.ndarray, at: np.ndarray) -> np.ndarray:
    sums = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
    return sums[at[1:]] - sums[at[:-1]]


def read_lines(texts: pa.Array) -> Lines:
    """Split texts at line feeds and describe each line. A null or empty text has one empty line."""
    split = pc.split_pattern(pc.fill_null(texts.cast(pa.large_string()), ""), "\n")
    lines = split.flatten()
    at = np.concatenate(([0], np.cumsum(pc.list_value_length(split).to_numpy(zero_copy_only=False)))).astype(np.int64)
    data, offsets = text_bytes(lines)
    words, word_at = hash_words(lines)
    n_words = np.diff(word_at)
    length = np.diff(offsets)
    kinds = {k: _per_line(table[data], offsets) for k, table in _IS.items()}

    text_of = np.repeat(np.arange(len(texts)), np.diff(at))
    codes = lines.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
    repeated = np.ones(len(lines), bool)
    repeated[np.unique(text_of * (codes.max(initial=0) + 1) + codes, return_index=True)[1]] = False
    repeated &= n_words > 0

    again = np.zeros(len(words), bool)
    line_of = np.repeat(np.arange(len(lines)), n_words)
    for k in (1, 2, 3):
        again[k:] |= (words[k:] == words[:-k]) & (line_of[k:] == line_of[:-k])
    last = data[np.maximum(offsets[1:] - 1, 0)] if len(data) else np.zeros(len(lines), np.uint8)

    chars = np.maximum(kinds["character"], 1)
    share = {k: v / chars for k, v in kinds.items()}
    own = np.stack(
        [
            np.minimum(1, 5 * share["symbol"]),
            np.minimum(1, 5 * share["other mark"]),
            share["symbol"] > 0.02,
            share["capital"],
            share["capital"] > 0.4,
            np.minimum(1, 3 * share["digit"]),
            _per_line(again, word_at) / np.maximum(n_words, 1),
            np.log1p(n_words) / 5,
            np.minimum(2, kinds["character"] / np.maximum(n_words, 1) / 10),
            repeated,
            np.isin(last, [ord(c) for c in ".!?"]) & (length > 0),
            n_words < 4,
        ],
        axis=1,
    ).astype(np.float32)
    before = np.concatenate((np.zeros((1, _OWN), np.float32), own[:-1]))
    before[at[:-1]] = 0
    after = np.concatenate((own[1:], np.zeros((1, _OWN), np.float32)))
    after[at[1:] - 1] = 0
    return Lines(np.concatenate((own, before, after, np.ones((len(own), 1), np.float32)), axis=1), length, at, repeated)


def _steps(at: np.ndarray) -> Iterator[np.ndarray]:
    """For each position, the lines at it in the texts that are long enough, longest text first."""
    sizes = np.diff(at)
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = at[:-1][order], sizes[order]
    for t in range(int(sizes.max(initial=0))):
        yield starts[: np.searchsorted(-sizes, -t, "left")] + t


@dataclass
class LineModel:
    """Weights of the line features towards label 1, and ``follows[a, b]``, the score of label b after a."""

    weights: np.ndarray
    follows: np.ndarray

    def _scores(self, lines: Lines) -> np.ndarray:
        good = lines.features @ self.weights
        return np.stack((np.zeros_like(good), good), axis=1).astype(np.float64)

    def marginals(self, lines: Lines) -> tuple[np.ndarray, np.ndarray]:
        """Each line's probability of label 1, and the expected number of each pair of neighbouring labels."""
        scores, jump = self._scores(lines), np.exp(self.follows)
        node = np.exp(scores - scores.max(axis=1, keepdims=True))
        ahead, back = np.empty_like(node), np.ones_like(node)
        steps = list(_steps(lines.at))
        for t, i in enumerate(steps):
            a = node[i] * (ahead[i - 1] @ jump) if t else node[i]
            ahead[i] = a / a.sum(axis=1, keepdims=True)
        pairs = np.zeros((2, 2))
        for i in reversed(steps[1:]):
            b = node[i] * back[i]
            joint = ahead[i - 1][:, :, None] * jump * b[:, None, :]
            pairs += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
            b = b @ jump.T
            back[i - 1] = b / b.sum(axis=1, keepdims=True)
        both = ahead * back
        return both[:, 1] / both.sum(axis=1), pairs

    def best_labels(self, lines: Lines) -> np.ndarray:
        """The most probable sequence of labels of each text (Viterbi). Ties go to label 0."""
        scores = self._scores(lines)
        came = np.zeros((len(scores), 2), np.int8)
        best = scores.copy()
        steps = list(_steps(lines.at))
        for i in steps[1:]:
            options = best[i - 1][:, :, None] + self.follows
            came[i] = options.argmax(axis=1)
            best[i] = scores[i] + options.max(axis=1)
        labels = best.argmax(axis=1)
        for i in reversed(steps[1:]):
            labels[i - 1] = came[i, labels[i]]
        return labels


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch):
            lines = read_lines(part.column("text"))
            rows = [
                (lines.features[a:b].tobytes(), lines.length[a:b].tobytes())
                for a, b in zip(lines.at[:-1], lines.at[1:], strict=True)
            ]
            columns = [pa.array([r[k] for r in rows], pa.binary()) for k in (0, 1)]
            size = pa.array([len(f) + len(n) for f, n in rows], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), size, *columns, part.column("label")], ["doc_id", "bytes", "features", "length", "label"]
            )


def labelled_lines(
    docs: DataFrame, labels: DataFrame, label: str = "quality", limit: int = MAX_TRAINING_DOCS
) -> tuple[Lines, np.ndarray]:
    """Lines of up to ``limit`` labelled documents that aren't held out, and the documents' labels."""
    table = training_features(docs, labels, label, _features, "features binary, length binary, label int", limit)
    length = [np.frombuffer(x, np.int64) for x in table.column("length").to_pylist()]
    features = [np.frombuffer(x, np.float32) for x in table.column("features").to_pylist()]
    at = np.concatenate(([0], np.cumsum([len(x) for x in length]))).astype(np.int64)
    joined = np.concatenate(features).reshape(-1, 3 * _OWN + 1) if features else np.empty((0, 3 * _OWN + 1), np.float32)
    size = np.concatenate(length) if length else np.empty(0, np.int64)
    return Lines(joined, size, at, np.zeros(len(size), bool)), np.asarray(table.column("label"), dtype=np.int64)


def fit(lines: Lines, labels: np.ndarray, steps: int = 150, rate: float = 0.1, penalty: float = 1.0) -> LineModel:
    """Maximise the penalised conditional likelihood of the line labels (Adam). Each text weighs the same.

    Without labelled texts, every line is as likely good as bad.
    """
    model = LineModel(np.zeros(lines.features.shape[1]), np.zeros((2, 2)))
    sizes = np.diff(lines.at)
    if not len(sizes):
        return model
    y = np.repeat(labels, sizes)
    seen = np.array([[(sizes - 1)[labels == 0].sum(), 0], [0, (sizes - 1)[labels == 1].sum()]], float)
    values = np.zeros(len(model.weights) + 4)
    first, second = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        p, pairs = model.marginals(lines)
        slope = np.concatenate((lines.features.T @ (y - p), (seen - pairs).ravel()))
        slope = (slope - penalty * values) / len(y)
        first = 0.9 * first + 0.1 * slope
        second = 0.99 * second + 0.01 * slope**2
        values = values + rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-6)
        model = LineModel(values[:-4], values[-4:].reshape(2, 2))
    return model
