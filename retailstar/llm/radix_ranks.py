"""Exact ranks of all rows of a table by a distributed radix sort.

Rows are sorted by one digit of the key at a time, least significant first.  Each pass is a stable
counting sort: rows are counted per digit and block of places, running totals over all digits and
blocks say where each group begins, and a row's new place is that beginning plus its position in its
group.  No task ever holds more than a block of rows with one digit, however often a value occurs, and no
boundaries are sampled.  The places after each pass are stored, so a lost executor costs one pass at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailstar.llm.storage import stored

DIGIT_BITS = 11
BLOCK_BITS = 17  # 131,072 places a block


def _unsigned(value: Column) -> Column:
    """Bits of a long that sort as the numbers do when read without a sign."""
    return value.cast("long").bitwiseXOR(F.lit(-(1 << 63)))


def _one_pass(rows: DataFrame, digit: Column) -> DataFrame:
    """``rows`` with ``place`` changed to the order by ``digit``; rows with one digit keep their order."""
    rows = rows.withColumn("_digit", digit.cast("int")).withColumn("_block", F.shiftright("place", BLOCK_BITS))
    counts = rows.groupBy("_digit", "_block").agg(F.count("*").alias("_n"))
    # At most 2 ** DIGIT_BITS rows, so one task can add them up.
    digits = counts.groupBy("_digit").agg(F.sum("_n").alias("_all")).select(
        "_digit", (F.sum("_all").over(Window.orderBy("_digit")) - F.col("_all")).alias("_digit_start"))
    blocks = counts.select("_digit", "_block", (
        F.sum("_n").over(Window.partitionBy("_digit").orderBy("_block")) - F.col("_n")).alias("_block_start"))
    starts = blocks.join(digits, "_digit")
    within = F.row_number().over(Window.partitionBy("_digit", "_block").orderBy("place")) - 1
    return rows.withColumn("_within", within).join(starts, ["_digit", "_block"]) \
        .withColumn("place", F.col("_digit_start") + F.col("_block_start") + F.col("_within")) \
        .drop("_digit", "_block", "_within", "_digit_start", "_block_start")


def with_ranks(rows: DataFrame, *keys: Column) -> DataFrame:
    """``rows`` with ``place``, their position from 0 in ascending order of ``keys``.

    Keys are whole numbers of at most 64 bits, the most significant first; nulls come last.  Rows equal in all keys get
    different places in no set order.  An empty table stays empty.
    """
    names = [f"_key{k}" for k in range(len(keys))]
    rows = stored(rows.select("*", *(k.cast("long").alias(n) for n, k in zip(names, keys)),
                              F.monotonically_increasing_id().alias("place")))
    bits = rows.agg(*(f(_unsigned(F.col(n))) for n in names for f in (F.bit_or, F.bit_and)),
                    *(F.count_if(F.col(n).isNull()) for n in names)).first()
    digits = []
    for k in reversed(range(len(keys))):
        either, both = bits[2 * k], bits[2 * k + 1]
        # Only bits in which some keys differ change the order.
        differ = 0 if either is None else (either ^ both) & ((1 << 64) - 1)
        while differ:
            low = (differ & -differ).bit_length() - 1
            digit = F.shiftrightunsigned(_unsigned(F.col(names[k])), low).bitwiseAND(F.lit((1 << DIGIT_BITS) - 1))
            digits.append(F.coalesce(digit, F.lit(0)))
            differ = differ >> (low + DIGIT_BITS) << (low + DIGIT_BITS)
        if bits[2 * len(keys) + k]:
            digits.append(F.col(names[k]).isNull())
    for digit in digits or [F.lit(0)]:
        rows = stored(_one_pass(rows, digit))
    return rows.drop(*names)
