"""Benchmark passages inside documents, found by q-gram filtering and banded alignment.

Benchmark items are cut into overlapping segments.  A text region within ``k`` edits of a
segment of length ``m`` shares at least ``m + 1 - q * (k + 1)`` q-grams with it, all near one diagonal.
So shared q-grams are counted in overlapping diagonal bands, bands with fewer are dropped,
and the rest are verified by a banded alignment.  Nothing within the edit budget is missed.

Long segments find passages with edits close together.  Short ones, ``PART`` bytes from every ``PART_STEP`` bytes on,
find excerpts: each excerpt of ``PART + PART_STEP - 1`` bytes or more holds a whole one.

Upper and lower case, punctuation and white space do not count.  Lengths and edits are in
bytes of the UTF-8 text.

Defined results for odd input: null and empty texts match nothing; items whose normal form
has fewer than ``Q`` bytes are not searched, as they would match everywhere; rows sharing a
document id share their matches; empty tables give no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstar.llm.storage import stored
from retailstar.llm.text_arrays import text_blocks

Q = 10
SEGMENT = 120
PART = 80
PART_STEP = 16
EDIT_SHARE = 0.08
BAND = 16
ITEM_BLOCK = 2 << 20
_FILTER_BITS = 22
_MIX = np.uint64(0x9E3779B97F4A7C15)

# Lower case for letters and digits, a space for all other ASCII bytes.
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[:128] = [ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(128)]


def plain_bytes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Normal form of a block: bytes, offsets, and where each byte stood before."""
    text = _PLAIN[data]
    accent = np.zeros(len(data), bool)  # capitals from C3 80 to C3 9E
    accent[1:] = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)
    text = text + accent * np.uint8(32)
    kept = text != 32
    kept[1:] |= text[:-1] != 32
    begins = offsets[:-1][offsets[:-1] < len(data)]
    kept[begins] = text[begins] != 32
    at = np.flatnonzero(kept)
    return text[at], np.searchsorted(at, offsets), at


def _gram_keys(text: np.ndarray) -> np.ndarray:
    """A key for the q-gram that starts at each place."""
    count = max(len(text) - Q + 1, 0)
    padded = np.append(text, np.zeros(8, np.uint8))
    first = np.ndarray((count,), "<u8", padded, strides=(1,)) * _MIX
    return (first ^ (first >> np.uint64(29))) + np.ndarray((count,), "<u2", padded, 8, strides=(1,)) * np.uint64(0xD6E8FEB86659FD93)


class SegmentIndex:
    """Q-grams of a bounded set of benchmark items."""

    def __init__(self, items: list[tuple[int, str]]):
        self.item, self.text = [], []
        for item, text in items:
            data = np.frombuffer(text.encode(), np.uint8)
            plain = plain_bytes(data, np.array([0, len(data)]))[0].tobytes().strip()
            cuts = [(start, SEGMENT) for start in range(0, max(len(plain) - SEGMENT // 2, 1), SEGMENT // 2)]
            if len(plain) > PART:
                cuts += [(start, PART) for start in [*range(0, len(plain) - PART, PART_STEP), len(plain) - PART]]
            for start, size in cuts:
                if len(plain[start:start + size]) >= Q:
                    self.item.append(item)
                    self.text.append(plain[start:start + size])
        sizes = np.array([len(t) for t in self.text], np.int64)
        # The largest budget up to the wanted share that still leaves one q-gram to count.
        self.edits = np.minimum((sizes * EDIT_SHARE).astype(np.int64), sizes // Q - 1)
        self.least = sizes + 1 - Q * (self.edits + 1)
        self.sizes = sizes
        parts = [_gram_keys(np.frombuffer(t, np.uint8)) for t in self.text]
        keys = np.concatenate(parts) if parts else np.zeros(0, np.uint64)
        order = np.argsort(keys, kind="stable")
        self.keys = keys[order]
        self.segment = np.repeat(np.arange(len(parts), dtype=np.int32), [len(p) for p in parts])[order]
        self.place = np.concatenate([np.arange(len(p), dtype=np.uint8) for p in parts])[order] if parts else np.zeros(0, np.uint8)
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[self.keys >> np.uint64(64 - _FILTER_BITS)] = True

    def candidates(self, text: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(segment, band) pairs with enough shared q-grams; band ``b`` covers the diagonals from ``b * BAND`` on."""
        keys = _gram_keys(text)
        at = np.flatnonzero(self.filter[keys >> np.uint64(64 - _FILTER_BITS)])
        at = at[np.searchsorted(offsets, at, side="right") == np.searchsorted(offsets, at + Q - 1, side="right")]
        low, high = np.searchsorted(self.keys, keys[at]), np.searchsorted(self.keys, keys[at], side="right")
        n = high - low
        hit = np.repeat(low - np.concatenate([[0], np.cumsum(n)[:-1]]), n) + np.arange(n.sum()) if len(n) else np.zeros(0, np.int64)
        diagonal = np.repeat(at, n) - self.place[hit] + SEGMENT  # never negative
        band = diagonal // BAND
        segment = self.segment[hit].astype(np.int64) << 40
        both = np.concatenate([segment | band, segment | np.maximum(band - 1, 0)])
        found, count = np.unique(both, return_counts=True)
        found = found[count >= self.least[found >> 40]]
        return found >> 40, (found & ((1 << 40) - 1)) * BAND - SEGMENT

    def align(self, text: np.ndarray, offsets: np.ndarray, segment: np.ndarray, diagonal: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least edits of each segment near its diagonal, and where in ``text`` that alignment ends."""
        slack = int(self.edits.max(initial=0))
        width = 2 * BAND + 2 * slack + 1
        middle = np.clip(diagonal + BAND + self.sizes[segment] // 2, 0, len(text) - 1)
        own = np.searchsorted(offsets, middle, side="right") - 1
        first, last = offsets[own][:, None], offsets[own + 1][:, None]
        columns = np.arange(width)
        cost = np.zeros((len(segment), width), np.int32)
        padded = np.zeros((len(segment), SEGMENT), np.uint8)
        for k, s in enumerate(segment):
            padded[k, :self.sizes[s]] = np.frombuffer(self.text[s], np.uint8)
        for row in range(int(self.sizes[segment].max(initial=0))):
            # Column j of row i stands for the text place diagonal - slack + i + j.
            place = (diagonal - slack + row)[:, None] + columns
            inside = (place >= first) & (place < last)
            same = inside & (text[np.clip(place, 0, len(text) - 1)] == padded[:, row:row + 1])
            after = np.minimum(cost + ~same, np.append(cost[:, 1:], np.full((len(cost), 1), SEGMENT, np.int32), axis=1) + 1)
            after = np.minimum.accumulate(after - columns, axis=1) + columns
            cost = np.where((row < self.sizes[segment])[:, None], after, cost).astype(np.int32)
        best = cost.argmin(axis=1)
        return cost.min(axis=1), np.clip(diagonal - slack + self.sizes[segment] + best, first[:, 0], last[:, 0])


def _item_blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    block, size = [], 0
    for row in benchmark.toLocalIterator():
        block.append((row["item_id"], row["text"]))
        size += len(row["text"])
        if size >= ITEM_BLOCK:
            yield block
            block, size = [], 0
    yield block


def find_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row per document and benchmark item found in it.

    Columns: ``doc_id``, ``item_id``, ``first_byte`` and ``end_byte`` of the stretch of the text that matches, and
    the fewest ``edits`` of a segment.  Benchmarks of any size work: items are
    taken in blocks of a few megabytes, each with one pass over the documents.
    """
    items = benchmark.select(F.col(item_col).cast("long").alias("item_id"), F.col(item_text_col).alias("text")) \
        .filter("item_id IS NOT NULL AND text IS NOT NULL")
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    schema = "doc_id long, item_id long, first_byte long, end_byte long, edits int"

    def search(index: SegmentIndex):
        def run(batches):
            item = np.array(index.item, np.int64)
            for batch, data, offsets in text_blocks(batches):
                text, bounds, before = plain_bytes(data, offsets)
                if len(text) < Q or not len(item):
                    continue
                segment, diagonal = index.candidates(text, bounds)
                for part in range(0, len(segment), 2048):
                    s, d = segment[part:part + 2048], diagonal[part:part + 2048]
                    edits, end = index.align(text, bounds, s, d)
                    good = edits <= index.edits[s]
                    s, end, edits = s[good], end[good], edits[good]
                    own = np.searchsorted(bounds, end - 1, side="right") - 1
                    start = np.maximum(end - index.sizes[s], bounds[own])
                    yield pa.RecordBatch.from_arrays([
                        batch.column("doc_id").take(pa.array(own)), pa.array(item[s]), pa.array(before[start] - offsets[own]),
                        pa.array(before[end - 1] + 1 - offsets[own]), pa.array(edits, pa.int32())],
                        names=["doc_id", "item_id", "first_byte", "end_byte", "edits"])
        return run

    found = [stored(rows.mapInArrow(search(SegmentIndex(block)), schema)) for block in _item_blocks(items)]
    return reduce(DataFrame.unionByName, found).groupBy("doc_id", "item_id").agg(
        F.min("first_byte").alias("first_byte"), F.max("end_byte").alias("end_byte"), F.min("edits").alias("edits"))
