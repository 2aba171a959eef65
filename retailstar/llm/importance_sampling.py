"""Draws the documents that look most like a target text, at random but in proportion to their likeness.

Words (runs of ``ngram`` words in a row) are hashed into buckets.  How much more often a bucket occurs in the target than
in the corpus is its gain; a document's weight is the mean gain of its words.  Adding Gumbel noise to the
weights and keeping the highest sums draws without replacement in proportion to the exponential of the weight.  The noise
comes from a hash of the document's id, so a run can be repeated exactly.

Weights are read from one array of gains in each task.  The ranks come from a distributed radix sort.

Defined results for odd input: null and empty texts have no words and weight 0; a null id takes part with the noise of an
empty id and loses all ties; repeated rows are ranked one by one; without a target text all gains follow from
the corpus alone; an empty table gives no rows.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailstar.llm.radix_ranks import with_ranks
from retailstar.llm.storage import stored
from retailstar.llm.text_arrays import summed_tables

BUCKETS = 10_000
KNOWN_WORDS = 1 << 18

# Letters and digits in lower case stay, with all bytes beyond ASCII; every other byte separates words.
_FOLD = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()


class _Buckets(dict):
    """Bucket of each word met so far; forgets all once it holds ``KNOWN_WORDS``."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        self[word] = bucket = zlib.crc32(word) % BUCKETS
        return bucket


def _buckets(texts: pa.Array, ngram: int) -> Iterator[tuple[int, np.ndarray]]:
    """Number of words of each text, and the buckets of all its features, repeats included."""
    known = _Buckets()
    for value in texts:
        words = value.as_buffer().to_pybytes().translate(_FOLD).split() if value.is_valid else []
        runs = words if ngram == 1 else [b" ".join(words[k:k + ngram]) for k in range(len(words) - ngram + 1)]
        yield len(words), np.fromiter(map(known.__getitem__, runs), np.int64, len(runs))


def _count(texts: DataFrame, text_col: str, ngram: int) -> np.ndarray:
    """Features of ``texts`` in each bucket."""
    def fill(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, found in _buckets(batch.column(0), ngram):
                total += np.bincount(found, minlength=BUCKETS)
        return total

    total = summed_tables(texts.select(F.col(text_col).cast("string")), fill)
    return np.zeros(BUCKETS, np.int64) if total is None else total


def bucket_gains(docs: DataFrame, target: DataFrame, text_col: str = "text", ngram: int = 1) -> np.ndarray:
    """Thousand times the log ratio of each bucket's share of the target to its share of ``docs``, rounded down."""
    corpus, wanted = _count(docs, text_col, ngram), _count(target, text_col, ngram)
    ratio = (wanted + 1) * (corpus.sum() + BUCKETS) / ((corpus + 1) * (wanted.sum() + BUCKETS))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, text_col: str = "text", id_col: str = "doc_id", ngram: int = 1) -> DataFrame:
    """Per row of ``docs``: doc_id, n_words, n_features and weight, the mean gain of its features rounded down."""
    id_type = docs.schema[id_col].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(words, len(found), int(gains[found].sum()) // max(1, len(found)))
                    for words, found in _buckets(batch.column(1), ngram)]
            words, features, weights = (pa.array(values, pa.int64()) for values in zip(*rows))
            yield pa.RecordBatch.from_arrays([batch.column(0), words, features, weights],
                                             ["doc_id", "n_words", "n_features", "weight"])

    return docs.select(F.col(id_col), F.col(text_col).cast("string")).mapInArrow(
        score, f"doc_id {id_type}, n_words long, n_features long, weight long")


def gumbel_noise(key: Column, seed: int) -> Column:
    """Thousandfold Gumbel noise, rounded down, from a hash of ``seed`` and ``key``."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.log(-F.log(uniform)))


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least: int = 20, ngram: int = 1,
             seed: int = 2024, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Every row of ``docs`` with its features, weight and score, and its rank if it was drawn.

    ``percent`` of the rows with at least ``least`` words are drawn; equal scores are ranked by id.
    """
    weighed = stored(weigh(docs, bucket_gains(docs, target, text_col, ngram), text_col, id_col, ngram)
                     .withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed)))
    able = F.col("n_words") >= least
    count, top = weighed.filter(able).agg(F.count("*"), F.coalesce(F.max("score"), F.lit(0))).first()
    ranked = with_ranks(weighed.filter(able), top - F.col("score"), F.col("doc_id"))
    rank = F.when(F.col("place") < count * percent // 100, F.col("place") + 1)
    return ranked.withColumn("rank", rank).drop("place").unionByName(
        weighed.filter(~able).withColumn("rank", F.lit(None).cast("long")))
