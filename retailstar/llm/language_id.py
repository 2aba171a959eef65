"""Language identification with bit-sliced Bloom filters of character n-grams.

A slot of the filter table holds one bit per language, so a single lookup of an
n-gram (the AND of two slots) gives the set of all languages that contain it.  For
each text the bits are counted per language, corrected for the share of false
positives that each language's filter is expected to give, and the language with
the highest corrected count wins.

Defined results for odd input: a null text or one without any letter gives ``und``
with score 0; a text whose n-grams no language knows gives the most common learned
language with score 0; without labelled rows every text is ``und``.  Repeated rows
each get their own row.  Only the named columns are read.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailstar.llm.text_arrays import mixed, summed_tables, text_blocks

GRAM = 5
SLOTS = 1 << 21
NOT_FOUND = "und"


def _spaced(text: Column) -> Column:
    """Lower case with a space at both ends, so that n-grams see where words begin and end."""
    return F.concat(F.lit(" "), F.lower(F.coalesce(text, F.lit(""))), F.lit(" "))


def _grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """N-grams packed into integers, and the position of each; none reaches beyond its text or into a next word."""
    letter = (data >= 128) | ((data >= 97) & (data <= 122))
    kept = np.where(letter, data, 32).astype(np.uint64)
    count = max(len(data) - GRAM + 1, 0)
    packed = np.zeros(count, np.uint64)
    whole = np.ones(count, bool)
    for k in range(GRAM):
        packed = (packed << np.uint64(8)) | kept[k:k + count]
        if 0 < k < GRAM - 1:
            whole &= letter[k:k + count]
    at = np.flatnonzero(whole)
    return packed[at], at


def _slots(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    spread = mixed(grams)
    return (spread % np.uint64(SLOTS)).astype(np.int64), ((spread >> np.uint64(32)) % np.uint64(SLOTS)).astype(np.int64)


def train_filters(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", sample_rows: int = 20_000,
                  least_share: float = 0.2) -> tuple[list[str], np.ndarray]:
    """Learns (languages, filter table) from at most ``sample_rows`` labelled rows, chosen by a hash of the text.

    An n-gram enters a language's filter if it occurs at least twice there and its share
    of the language's n-grams is at least ``least_share`` of its share in any language, which keeps
    out quotations in other languages.
    """
    rows = labelled.filter(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    total = rows.count()
    share = min(1.0, sample_rows / max(total, 1))
    chosen = rows.filter(F.pmod(F.xxhash64(text_col, F.lit(7)), F.lit(1 << 50)) < int(share * (1 << 50)))
    chosen = chosen.select(F.col(lang_col).alias("lang"), _spaced(F.col(text_col)).alias("text"))

    def count(batches):
        for rows, data, offsets in text_blocks(batches):
            grams, at = _grams(data, offsets)
            langs, index = np.unique(rows.column("lang").to_numpy(zero_copy_only=False).astype(str), return_inverse=True)
            of = index[np.searchsorted(offsets, at, side="right") - 1]
            for k, lang in enumerate(langs):
                found, n = np.unique(grams[of == k], return_counts=True)
                yield pa.RecordBatch.from_pydict({
                    "gram": found.astype(np.int64), "lang": [str(lang)] * len(found), "n": n.astype(np.int64)})

    counts = chosen.mapInArrow(count, "gram long, lang string, n long").groupBy("gram", "lang").agg(F.sum("n").alias("n"))
    sizes = {r["lang"]: r["n"] for r in counts.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    if not sizes:
        return [], np.zeros((SLOTS, 1), np.uint64)
    languages = sorted(sizes, key=lambda k: (-sizes[k], k))
    shares = {k: F.max(F.when(F.col("lang") == k, F.col("n"))) for k in languages}
    table = counts.groupBy("gram").agg(*[F.coalesce(c, F.lit(0)).alias(f"n{i}") for i, c in enumerate(shares.values())])
    scale = np.array([1 / sizes[k] for k in languages])

    def fill(batches):
        slots = np.zeros((SLOTS, (len(languages) + 63) // 64), np.uint64)
        for batch in batches:
            n = np.stack([batch.column(f"n{i}").to_numpy() for i in range(len(languages))])
            part = n * scale[:, None]
            known = (n >= 2) & (part >= least_share * part.max(axis=0))
            first, second = _slots(batch.column("gram").to_numpy().astype(np.uint64))
            for i in range(len(languages)):
                word, bit = divmod(i, 64)
                for slot in (first[known[i]], second[known[i]]):
                    slots[slot, word] |= np.uint64(1 << bit)
        return slots

    return languages, summed_tables(table, fill, np.bitwise_or)


def identify(docs: DataFrame, languages: list[str], slots: np.ndarray, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the winner's share of all corrected counts."""
    bits = [divmod(i, 64) for i in range(len(languages))]
    false = np.array([((slots[:, w] >> np.uint64(b)) & np.uint64(1)).mean() ** 2 for w, b in bits])
    keep = [c for c in docs.columns if c != text_col]
    plain = docs.select(*keep, F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False)).alias("has_letter"),
                        _spaced(F.col(text_col)).alias("text"))

    def predict(batches):
        for rows, data, offsets in text_blocks(batches):
            grams, at = _grams(data, offsets)
            first, second = _slots(grams)
            held = slots[first] & slots[second]
            edges = np.searchsorted(at, offsets)
            seen = np.diff(edges)
            hits = np.zeros((len(bits), rows.num_rows))
            for i, (word, bit) in enumerate(bits):
                sums = np.concatenate([[0], np.cumsum((held[:, word] >> np.uint64(bit)) & np.uint64(1), dtype=np.int64)])
                hits[i] = np.diff(sums[edges])
            if len(bits):
                hits = np.maximum((hits - seen * false[:, None]) / (1 - np.minimum(false[:, None], 0.99)), 0)
                best, total = hits.argmax(axis=0), hits.sum(axis=0)
                score = np.where(total > 0, hits.max(axis=0) / np.maximum(total, 1e-9), 0.0)
            else:
                best, score = np.zeros(rows.num_rows, int), np.zeros(rows.num_rows)
            lettered = rows.column("has_letter").to_numpy(zero_copy_only=False).astype(bool) & bool(languages)
            names = [languages[k] if ok else NOT_FOUND for k, ok in zip(best, lettered, strict=True)]
            columns = [rows.column(c) for c in keep]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(names, pa.string()), pa.array(np.where(lettered, score, 0.0))],
                names=[*keep, "lang_pred", "score"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*keep).schema)
    return plain.mapInArrow(predict, f"{fields}, lang_pred string, score double")
