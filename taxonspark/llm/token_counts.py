"""Token counts per document, with a cache of counts by content.

The cache is an append-only Parquet table with one folder per tokenizer, named by a digest of its
file, so a changed tokenizer never meets old counts. Texts are looked up by the digest of their
content, and only distinct texts without a stored count are encoded.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taxonspark.llm.words import text_slices

#: Words whose counts a Python worker remembers, about 100 bytes each.
MAX_WORDS = 1_500_000

_SCHEMA = "digest binary, n_tokens long"


def single_spaces(text: Column) -> Column:
    """One space for each run of ASCII white space."""
    return F.regexp_replace(text, r"[\x20\x09-\x0D]+", " ")


class _ByWord:
    """Counts of texts as sums over their words, each word being encoded once while it is remembered."""

    def __init__(self, count: Callable[[list[str]], list[int]]) -> None:
        self.count = count
        self.known = {"": 0}

    def __call__(self, texts: list[str]) -> list[int]:
        split = [t.split(" ") for t in texts]
        if len(self.known) > MAX_WORDS:
            self.known = {"": 0}
        new = [w for w in set().union(*split) if w not in self.known]
        self.known.update(zip(new, self.count(new), strict=True))
        return [sum(map(self.known.__getitem__, words)) for words in split]


def _encoder(kind: str, content: bytes) -> Callable[[list[str]], list[int]]:
    """A function from texts to token counts, for a tokenizer file's content."""
    if kind == ".json":
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(content.decode())
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda texts: [len(x.ids) for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
    if kind == ".model":
        from sentencepiece import SentencePieceProcessor

        processor = SentencePieceProcessor(model_proto=content)
        return lambda texts: [len(x) for x in processor.encode(texts, num_threads=1)]
    raise ValueError(f"neither a .json nor a .model tokenizer: {kind}")


_encoders: dict[tuple, Callable] = {}  # a Python worker runs many tasks


def _encode(kind: str, content: bytes, version: str, by_word: bool) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (version, by_word) not in _encoders:
            count = _encoder(kind, content)
            _encoders[version, by_word] = _ByWord(count) if by_word else count
        count = _encoders[version, by_word]
        for batch in batches:
            for part in text_slices(batch):
                found = np.array(count(part.column("text").to_pylist()), np.int64)
                yield pa.RecordBatch.from_arrays([part.column("digest"), pa.array(found)], ["digest", "n_tokens"])

    return run


def _stored(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.schema(_SCHEMA).parquet(path)
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def count_tokens(docs: DataFrame, tokenizer: str, cache: str, by_word: bool = False, max_tokens: int = 2048) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every document.

    ``tokenizer`` is the path of a ``tokenizers`` (.json) or ``sentencepiece`` (.model) file on the
    Spark driver's machine. Whole texts are encoded, without added special tokens. ``cache`` is a
    folder in shared storage, kept between runs. ``by_word`` is for tokenizers that drop white space
    and never join characters across it: texts that differ in white space only are then the same
    content, and each distinct word is encoded once. A null text counts as an empty one. Other
    columns are ignored, and an empty table gives an empty result.

    A run that is repeated after a failure encodes only what the failed one hadn't stored.
    """
    spark = docs.sparkSession
    content = Path(tokenizer).read_bytes()
    version = hashlib.sha256(content).hexdigest()
    path = f"{cache.rstrip('/')}/{version}"
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    same = single_spaces(text) if by_word else text
    doc = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.octet_length(text).cast("long").alias("n_bytes"), same.alias("text"))
    keyed = doc.withColumn("digest", F.unhex(F.sha2("text", 256)))

    misses = keyed.select("digest", "text")
    if (stored := _stored(spark, path)) is not None:
        misses = misses.join(stored, "digest", "left_anti")
    encoded = misses.dropDuplicates(["digest"]).mapInArrow(_encode(Path(tokenizer).suffix, content, version, by_word), _SCHEMA)
    encoded.write.mode("append").parquet(path)

    # Runs at the same time may both have stored a text; their counts are equal.
    counts = spark.read.schema(_SCHEMA).parquet(path).groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))
    found = keyed.select("doc_id", "n_bytes", "digest").join(counts, "digest")
    return found.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > max_tokens).alias("over_limit"))
