"""Exact token counts of whole texts under a byte-level BPE vocabulary.

The tokenizer cuts a text into word pieces first and encodes each by itself.  Texts in
which those pieces can be told from the bytes alone are cut with numpy, and each distinct
piece is encoded once per worker; all other texts go through the tokenizer whole.  Both
ways give the same counts.
"""

from __future__ import annotations

import base64
import os

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstar.llm.text_arrays import span_hashes, text_blocks

VOCABULARY = "byte_bpe_50k.tiktoken"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_MOST_PIECES = 3_000_000
# 0 white space, 1 letters, 2 digits, 3 other signs; bytes beyond ASCII are letters in the texts taken here.
_KIND = np.full(256, 3, np.uint8)
_KIND[[*range(9, 14), 32]] = 0
_KIND[[*range(65, 91), *range(97, 123), *range(128, 256)]] = 1
_KIND[48:58] = 2


class TokenCounter:
    """Counts tokens; keeps the counts of pieces it has seen."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding(os.path.basename(path), pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.hashes, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int32)

    def whole(self, text: bytes) -> int:
        return len(self.encoding.encode_ordinary(text.decode()))

    def count(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Tokens per text."""
        if len(data) == 0:
            return np.zeros(len(offsets) - 1, np.int64)
        kind = _KIND[data]
        last = np.append(kind[1:], 3)
        last[offsets[1:-1][offsets[1:-1] > 0] - 1] = 3
        after = np.append(data[1:], 0)
        # Told from the bytes: no apostrophes, no white space in a row or at the end, no control signs, no letters beyond C3 80 to C3 BF.
        latin = (data < 128) | ((data == 0xC3) & (after != 0x97) & (after != 0xB7)) | ((data < 0xC0) & (np.append(0, data[:-1]) == 0xC3))
        ends = np.zeros(len(data), bool)
        ends[offsets[1:][offsets[1:] > 0] - 1] = True
        odd = ~latin | (data == 39) | (data < 9) | ((data > 13) & (data < 32)) | (data == 127) | ((kind == 0) & ((last == 0) | ends))
        sums = np.concatenate([[0], np.cumsum(odd)])
        slow = np.diff(sums[offsets]) > 0
        new = np.ones(len(data), bool)
        new[1:] = kind[1:] != kind[:-1]
        new[offsets[:-1][offsets[:-1] < len(data)]] = True
        follows = np.zeros(len(data), bool)
        follows[1:] = (data[:-1] == 32) & ~ends[:-1]
        new &= ~follows  # a space belongs to what comes after it
        starts = np.flatnonzero(new)
        hashes = span_hashes(data, starts, np.append(starts[1:], len(data)))
        of = np.searchsorted(offsets, starts, side="right") - 1
        fast = ~slow[of]
        tokens = np.zeros(len(starts), np.int64)
        tokens[fast] = self._pieces(data, starts[fast], np.append(starts[1:], len(data))[fast], hashes[fast])
        found = np.bincount(of, tokens, len(offsets) - 1).astype(np.int64)
        for k in np.flatnonzero(slow):
            found[k] = self.whole(data[offsets[k]:offsets[k + 1]].tobytes())
        return found

    def _pieces(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        distinct, first, back = np.unique(hashes, return_index=True, return_inverse=True)
        at = np.minimum(np.searchsorted(self.hashes, distinct), max(len(self.hashes) - 1, 0))
        known = self.hashes[at] == distinct if len(self.hashes) else np.zeros(len(distinct), bool)
        counts = np.zeros(len(distinct), np.int32)
        counts[known] = self.counts[at[known]]
        if not known.all():
            text, fresh = data.tobytes(), np.flatnonzero(~known)
            pieces = [text[a:b].decode() for a, b in zip(starts[first[fresh]].tolist(), ends[first[fresh]].tolist(), strict=True)]
            counts[fresh] = [len(self.encoding.encode_ordinary(p)) for p in pieces]
            if len(self.hashes) > _MOST_PIECES:
                self.hashes, self.counts = self.hashes[:0], self.counts[:0]
            both, sizes = np.concatenate([self.hashes, distinct[fresh]]), np.concatenate([self.counts, counts[fresh]])
            order = np.argsort(both, kind="stable")
            self.hashes, self.counts = both[order], sizes[order]
        return counts[back]


_counters: dict[str, TokenCounter] = {}


def token_lengths(docs: DataFrame, vocabulary: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``n_tokens`` of every text (null: 0).

    ``vocabulary`` is the path of a ``.tiktoken`` rank file that every executor can read; it
    defaults to the 50,000-token byte-level vocabulary in the folder TOKENIZER_DIR names.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)

    def count(batches):
        counter = _counters.get(path) or _counters.setdefault(path, TokenCounter(path))
        for batch, data, offsets in text_blocks(batches):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counter.count(data, offsets), pa.int64())],
                                             names=["doc_id", "n_tokens"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(count, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_tokens long")
