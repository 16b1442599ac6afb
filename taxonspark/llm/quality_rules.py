"""Quality rules: count what marks a bad text, label each line content or boilerplate, keep texts that are mostly content."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxonspark.llm.labelled import MAX_TRAINING_DOCS
from taxonspark.llm.line_crf import SYMBOLS, LineModel, fit, labelled_lines, read_lines
from taxonspark.llm.words import NOT_SPACE, hash_windows, hash_words, mix, text_bytes, text_slices

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW = 8
MIN_CONTENT_SHARE = 0.5

_COLUMNS = {
    "n_words": "long",
    "word_chars": "long",
    "n_symbols": "long",
    "n_dup_lines": "long",
    "n_repeat_words": "long",
    "content_share": "double",
}


def _sums(flags: np.ndarray, at: np.ndarray) -> np.ndarray:
    sums = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
    return sums[at[1:]] - sums[at[:-1]]


def _repeated_words(words: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Words of each text that lie in a window of ``WINDOW`` words found twice or more in that text."""
    windows = hash_windows(words, WINDOW)
    text_of = np.repeat(np.arange(len(at) - 1), np.diff(at))
    inside = np.flatnonzero(text_of[: len(windows)] == text_of[WINDOW - 1 :]) if len(windows) else np.empty(0, np.int64)
    keys = mix(windows[inside] + text_of[inside].astype(np.uint64) * np.uint64(0xD1342543DE82EF95))
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    twice = np.zeros(len(keys), bool)
    twice[order[1:]] |= same
    twice[order[:-1]] |= same
    starts = inside[twice]
    change = np.bincount(starts, minlength=len(words) + 1) - np.bincount(starts + WINDOW, minlength=len(words) + 1)
    return _sums(np.cumsum(change)[: len(words)] > 0, at)


def _measure(model: LineModel) -> Callable:
    symbol = np.isin(np.arange(256), [ord(c) for c in SYMBOLS])
    inside = NOT_SPACE & ((np.arange(256) & 0xC0) != 0x80)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                texts = part.column("text")
                data, offsets = text_bytes(texts)
                words, at = hash_words(texts)
                lines = read_lines(texts)
                content = model.best_labels(lines) == 1
                weight = lines.length + 1
                share = np.add.reduceat(content * weight, lines.at[:-1]) / np.add.reduceat(weight, lines.at[:-1])
                found = [
                    np.diff(at),
                    _sums(inside[data], offsets),
                    _sums(symbol[data], offsets),
                    _sums(lines.repeated, lines.at),
                    _repeated_words(words, at),
                    share,
                ]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *map(pa.array, found)], ["doc_id", *_COLUMNS])

    return run


def fit_content_lines(docs: DataFrame, labels: DataFrame, label: str = "quality", limit: int = MAX_TRAINING_DOCS) -> LineModel:
    """Learn content lines from good documents and boilerplate lines from bad ones, ``limit`` of both at most."""
    return fit(*labelled_lines(docs, labels, label, limit))


def apply_quality_rules(docs: DataFrame, model: LineModel, min_content_share: float = MIN_CONTENT_SHARE) -> DataFrame:
    """Counts and verdict per document.

    ``n_words``, their characters, markup characters, lines equal to an earlier one, and words in
    repeated ``WINDOW``-word runs are counted over the whole text. ``base_failed``: fewer than
    ``MIN_WORDS`` words, or more than ``MAX_REPEATED_PERCENT`` % of them repeated. ``kept``: not
    base_failed, and lines labelled as content hold ``min_content_share`` of the text or more. A null
    or empty text has no words and is not kept. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    schema = ", ".join(f"{k} {v}" for k, v in {"doc_id": "long", **_COLUMNS}.items())
    found = texts.mapInArrow(_measure(model), schema)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return found.select(
        *(c for c in found.columns if c != "content_share"),
        failed.alias("base_failed"),
        (~failed & (F.col("content_share") >= min_content_share)).alias("kept"),
        "content_share",
    )
