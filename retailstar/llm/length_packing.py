"""Training batches of texts with similar length.

Texts are cut into pieces of at most the sequence length.  A dynamic program over the
histogram of piece lengths chooses the bucket boundaries that need the least padding, and
each bucket is filled into batches of a fixed token budget.

Buckets of any size are split into shares by a hash of the row, so that no task numbers a whole
bucket.  A share holds about ``SHARE`` pieces, or ``SHARE_BATCHES`` whole batches if these are more, and ends with at most one
batch that is not full.

Defined results for odd input: null and empty texts have no tokens and no piece; repeated
and null ids are packed once per row; an empty table gives no batches.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstar.llm.storage import stored

SHARE = 4096
SHARE_BATCHES = 16


def bucket_lengths(histogram: dict[int, int], buckets: int) -> list[int]:
    """Upper lengths of at most ``buckets`` buckets with the least total padding."""
    lengths = np.array(sorted(histogram), np.int64)
    if len(lengths) == 0:
        return []
    counts = np.array([histogram[n] for n in lengths.tolist()], np.int64)
    n, mass = np.concatenate([[0], np.cumsum(counts)]), np.concatenate([[0], np.cumsum(counts * lengths)])
    best = np.full(len(lengths) + 1, np.inf)
    best[0] = 0
    cuts = []
    for _ in range(min(buckets, len(lengths))):
        after, cut = np.full(len(lengths) + 1, np.inf), np.zeros(len(lengths) + 1, np.int64)
        for j in range(1, len(lengths) + 1):
            cost = best[:j] + lengths[j - 1] * (n[j] - n[:j]) - (mass[j] - mass[:j])
            cut[j] = cost.argmin()
            after[j] = cost[cut[j]]
        cuts.append(cut)
        best = after
    bounds, j = [], len(lengths)
    for cut in reversed(cuts):
        bounds.append(int(lengths[j - 1]))
        j = int(cut[j])
        if j == 0:
            break
    return bounds[::-1]


def pack(lengths: DataFrame, sequence_length: int = 2048, buckets: int = 16, batch_tokens: int = 65_536) -> DataFrame:
    """Packs rows of ``doc_id`` and ``n_tokens``.

    Returns one row per piece: ``doc_id``, ``piece``, ``first_token``, ``n_tokens``, ``bucket_length``,
    ``batch_id`` and ``slot``.  A batch holds pieces of one bucket, ``batch_tokens`` // ``bucket_length`` at most.
    """
    last = F.floor((F.col("n_tokens") - 1) / sequence_length).cast("int")
    rows = lengths.filter("n_tokens > 0").withColumn("row", F.monotonically_increasing_id())
    pieces = stored(rows.select("doc_id", "row", "n_tokens", F.explode(F.sequence(F.lit(0), last)).alias("piece"))
                    .select("doc_id", "row", "piece", (F.col("piece").cast("long") * sequence_length).alias("first_token"),
                            F.least(F.col("n_tokens") - F.col("piece") * sequence_length, F.lit(sequence_length)).cast("int").alias("n_tokens")))
    histogram = {r["n_tokens"]: r["n"] for r in pieces.groupBy("n_tokens").agg(F.count("*").alias("n")).collect()}
    bounds = bucket_lengths(histogram, buckets)
    length, shares = F.lit(sequence_length), F.lit(1)
    for low, high in reversed(list(zip([0, *bounds], bounds, strict=False))):
        held = sum(n for k, n in histogram.items() if low < k <= high)
        length = F.when(F.col("n_tokens") <= high, high).otherwise(length)
        shares = F.when(F.col("n_tokens") <= high, max(1, held // max(SHARE, SHARE_BATCHES * (batch_tokens // high)))).otherwise(shares)
    order = ["mark", "row", "piece", "doc_id"]
    placed = pieces.withColumn("bucket_length", length).withColumn("mark", F.xxhash64("row", "piece")) \
        .withColumn("share", F.pmod("mark", shares).cast("int"))
    # Numbering within a share: the rank in the ordered list of its at most about SHARE pieces.
    grouped = placed.groupBy("bucket_length", "share").agg(F.sort_array(F.collect_list(
        F.struct(*order, "first_token", "n_tokens"))).alias("own"))
    row, size = F.col("at"), F.greatest(F.lit(1), F.floor(F.lit(batch_tokens) / F.col("bucket_length")))
    return grouped.select("bucket_length", "share", F.posexplode("own").alias("at", "p")).select(
        "p.doc_id", "p.piece", "p.first_token", "p.n_tokens", "bucket_length",
        F.concat_ws("-", "bucket_length", "share", F.floor(row / size)).alias("batch_id"), (row % size).cast("int").alias("slot"))
