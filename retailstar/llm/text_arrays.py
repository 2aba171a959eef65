"""Whole texts as flat byte arrays, for numpy work inside Spark tasks.

A block holds the UTF-8 bytes of several texts end to end; ``offsets`` says where
each begins.  Blocks are cut by size, so memory follows the block size and the
longest single text, not the number of rows in an Arrow batch.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BLOCK_BYTES = 2 << 20
_ODD = np.uint64(0x9E3779B97F4A7C15)
_powers: dict[str, np.ndarray] = {}


def text_blocks(batches: Iterator[pa.RecordBatch], column: str = "text",
                most: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yields (rows, bytes, offsets) with at most ``most`` bytes a block unless one text is longer."""
    for batch in batches:
        whole = batch.column(column).cast(pa.large_binary()).fill_null(b"")
        ends = np.frombuffer(whole.buffers()[1], np.int64)[whole.offset:whole.offset + len(whole) + 1]
        data = np.frombuffer(whole.buffers()[2] or b"", np.uint8)
        start = 0
        while start < len(whole):
            stop = max(start + 1, int(np.searchsorted(ends, ends[start] + most, side="right")) - 1)
            yield batch.slice(start, stop - start), data[ends[start]:ends[stop]], ends[start:stop + 1] - ends[start]
            start = stop


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly over all bits, one to one."""
    x = values.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_table(kind: str, base: int, size: int) -> np.ndarray:
    if len(_powers.get(kind, ())) < size:
        steps = np.full(max(size, BLOCK_BYTES + 1), base % (1 << 64), np.uint64)
        steps[0] = 1
        _powers[kind] = np.cumprod(steps, dtype=np.uint64)
    return _powers[kind]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte span; equal spans have equal hashes wherever they stand."""
    base = int(_ODD)
    up = _power_table("up", base, len(data) + 1)
    down = _power_table("down", pow(base, -1, 1 << 64), len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts])


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 32) | ((data >= 9) & (data <= 13))


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words between white space, and the number of words before each text."""
    solid = ~is_space(data)
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = solid[:-1], solid[1:]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    before[inner], after[inner - 1] = False, False
    starts, ends = np.flatnonzero(solid & ~before), np.flatnonzero(solid & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def summed_tables(df: DataFrame, fill: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
                  join: np.ufunc = np.add) -> np.ndarray | None:
    """One table for the whole of ``df``: ``fill`` makes one per partition, ``join`` merges them.

    All tables have one fixed shape.  They are merged in tasks, about the square root of
    the number of partitions at a time, and one finished table comes to the driver.
    """
    def packed(table: np.ndarray | None) -> Iterator[pa.RecordBatch]:
        if table is not None:
            yield pa.RecordBatch.from_pydict({
                "kind": [str(table.dtype)], "shape": [",".join(map(str, table.shape))],
                "table": pa.array([zlib.compress(table.tobytes(), 1)], pa.binary())})

    def merge(batches):
        total = None
        for batch in batches:
            for row in batch.to_pylist():
                table = unpack(row)
                total = table if total is None else join(total, table)
        yield from packed(total)

    def unpack(row) -> np.ndarray:
        return np.frombuffer(zlib.decompress(row["table"]), row["kind"]).reshape([int(n) for n in row["shape"].split(",")])

    schema = "kind string, shape string, table binary"
    parts = df.mapInArrow(lambda batches: packed(fill(batches)), schema)
    groups = max(1, math.isqrt(df.rdd.getNumPartitions()))
    rows = parts.repartition(groups).mapInArrow(merge, schema).repartition(1).mapInArrow(merge, schema).collect()
    return unpack(rows[0].asDict()) if rows else None
