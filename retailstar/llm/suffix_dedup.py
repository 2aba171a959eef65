"""Removal of long byte strings that occur earlier in the corpus, with suffix arrays.

Every byte covered by a ``WINDOW``-byte string that also starts earlier (in a document with a
smaller id, or earlier in the same one) is removed.

Equal strings have to meet in one task.  Each window is therefore dealt out by its anchor,
the smallest hash among its short substrings, which depends on its content alone.  First
the anchors alone are counted, as a window whose anchor occurs once has no equal.  Then each run
of neighbouring windows with one repeated anchor travels as one stretch of text.  Stretches with
equal text are reduced to the first of them before and after the shuffle.  In the task,
a suffix array orders the windows that are left in two stages: suffixes smaller than their successors
are sorted directly, and all others follow from them by scanning the buckets of first
bytes.  Neighbours in that order with a common prefix of a whole window are equal strings.

Defined results for odd input: null counts as empty; a null document id comes before all
others; rows with one id are ordered by a hash of their text, and rows equal in both are one
document, so all of them get the same result, unless a column with a unique number for every
row tells them apart; empty tables give no rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstar.llm.text_arrays import mixed, span_hashes, text_blocks

WINDOW = 100
GRAM = 24
BUCKET_BYTES = 8 << 20
LEAST_BUCKETS = 32
MAP_BLOCK = 4 << 20
_SPANS = "doc_key long, text_key long, start long, windows long"


def _words(data: np.ndarray, at: np.ndarray | None = None, skip: int = 0, kind: str = "<u8") -> np.ndarray:
    """Eight bytes as one number from every place, or from the places ``at`` + ``skip``; ``data`` ends in padding."""
    whole = np.ndarray((len(data) - 7 - skip,), kind, data, skip, strides=(1,))
    return whole.copy() if at is None else whole[at].astype(np.uint64)


def _sliding(values: np.ndarray, reach: int, best: np.ufunc, rest: int) -> np.ndarray:
    """``best`` of each ``reach`` values in a row, from running results within blocks of that size."""
    blocks = np.append(values, np.full(-len(values) % reach, rest, values.dtype)).reshape(-1, reach)
    left, right = best.accumulate(blocks, axis=1).ravel(), best.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(values) - reach + 1
    return best(right[:count], left[reach - 1:reach - 1 + count])


def _anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one anchor: start, number of windows, anchor, and whether it may occur twice in the run."""
    count = len(data) - WINDOW + 1
    none = np.zeros(0, np.int64)
    if count <= 0:
        return none, none, none.astype(np.uint64), none
    grams = np.zeros(len(data) - GRAM + 1, np.uint64)
    padded = np.append(data, np.zeros(8, np.uint8))
    for k in range(0, GRAM, 8):
        grams = (grams ^ (grams >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + np.ndarray(grams.shape, "<u8", padded, k, strides=(1,))
    grams = mixed(grams)
    reach = WINDOW - GRAM + 1
    anchor = _sliding(grams, reach, np.minimum, np.iinfo(np.uint64).max)
    # A place is an anchor if its value is the largest that any window over it has for its smallest.
    edge = np.zeros(reach - 1, np.uint64)
    places = np.flatnonzero(_sliding(np.concatenate([edge, anchor, edge]), reach, np.maximum, 0) == grams)
    twins = np.append(0, np.cumsum((np.diff(places) <= reach) & (grams[places[1:]] == grams[places[:-1]])))
    of = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    valid = of[:count] == of[WINDOW - 1:]
    new = np.ones(count, bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (of[1:count] != of[:count - 1]) | ~valid[:-1]
    new &= valid
    starts = np.flatnonzero(new)
    ends = np.append(starts[1:], count)
    held = np.concatenate([[0], np.cumsum(valid)])
    windows = held[ends] - held[starts]
    low, high = np.searchsorted(places, starts), np.searchsorted(places, starts + windows + reach - 1)
    return starts, windows, anchor[starts], twins[np.maximum(high - 1, low)] > twins[low]


def suffix_order(text: np.ndarray, wanted: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The places ``wanted`` (ascending) in the order of the strings that start there, by their first ``WINDOW`` bytes at least.

    ``text`` ends in at least ``WINDOW`` + 8 bytes of padding; ``ends`` gives, for each wanted place, the last
    place of its stretch from which a whole word can still be read.
    """
    change = np.flatnonzero(text[1:] != text[:-1])  # last place of each run of one byte
    turn = change[np.minimum(np.searchsorted(change, np.arange(len(text))), len(change) - 1)]
    small = text[np.minimum(turn + 1, len(text) - 1)] > text[turn]  # smaller than its successor
    # An induced suffix needs its successor in the order too, up to the next one that is sorted directly.
    needed = np.zeros(len(text), bool)
    needed[wanted] = True
    at, stop = wanted, ends
    while len(at):
        go = ~small[at] & (at < stop)
        at, stop = at[go] + 1, stop[go]
        fresh = ~needed[at]
        at, stop = at[fresh], stop[fresh]
        needed[at] = True
    # Nothing is known beyond the end of a stretch, so an end that would be induced starts its bucket instead.
    seeds = np.unique(ends)
    seeds = seeds[needed[seeds] & ~small[seeds]]
    direct = np.flatnonzero(needed & small)
    order = np.argsort(_words(text, direct, 0, ">u8"), kind="stable")
    direct = direct[order]
    open_, group = np.arange(len(direct)), None
    for depth in range(0, WINDOW, 8):
        word = _words(text, direct[open_], depth, ">u8")
        if depth:
            order = np.lexsort((word, group))
            direct[open_], word, group = direct[open_[order]], word[order], group[order]
        else:
            group = np.zeros(len(word), np.int64)
        new = np.ones(len(word), bool)
        new[1:] = (word[1:] != word[:-1]) | (group[1:] != group[:-1])
        group = np.cumsum(new)
        tied = ~new
        tied[:-1] |= ~new[1:]
        open_, group = open_[tied], group[tied]
        if not len(open_):
            break
    induced = needed & ~small
    induced[seeds] = False
    first = text[direct]
    edges = np.searchsorted(first, np.arange(257))
    pushed: list[list[np.ndarray]] = [[] for _ in range(256)]
    result = []
    for byte in range(256):
        done = []
        queue = [seeds[text[seeds] == byte], *pushed[byte]]
        while sum(map(len, queue)):
            part = np.concatenate(queue)
            done.append(part)
            before = part[part > 0] - 1
            before = before[induced[before] & (text[before] == byte)]
            queue = [before]
        done.append(direct[edges[byte]:edges[byte + 1]])
        bucket = np.concatenate(done)
        result.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[induced[before] & (text[before] > byte)]
        lead = text[before]
        before = before[np.argsort(lead, kind="stable")]
        cuts = np.searchsorted(np.sort(lead), np.arange(257))
        for target in np.unique(lead).tolist():
            pushed[target].append(before[cuts[target]:cuts[target + 1]])
    result = np.concatenate(result)
    chosen = np.zeros(len(text), bool)
    chosen[wanted] = True
    return result[chosen[result]]


def _equal_neighbours(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Whether each place but the first has a common prefix of a whole window with the place before it."""
    same = np.arange(1, len(order))
    for depth in [*range(0, WINDOW - 8, 8), WINDOW - 8]:
        same = same[_words(text, order[same], depth) == _words(text, order[same - 1], depth)]
    flags = np.zeros(len(order), bool)
    flags[same] = True
    return flags[1:]


def _firsts(groups: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """For rows sorted by group, whether each row ranks above the smallest rank of its group."""
    if not len(groups):
        return np.zeros(0, bool)
    cuts = np.flatnonzero(np.append(True, groups[1:] != groups[:-1]))
    least = np.minimum.reduceat(rank, cuts)
    return rank > np.repeat(least, np.diff(np.append(cuts, len(groups))))


def _ranks(doc: np.ndarray, text_key: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Place in the order of documents and starts; equal places share a rank."""
    order = np.lexsort((start, text_key, doc))
    new = np.zeros(len(order), bool)
    new[1:] = (np.diff(doc[order]) != 0) | (np.diff(text_key[order]) != 0) | (np.diff(start[order]) != 0)
    ranks = np.zeros(len(order), np.int64)
    ranks[order] = np.cumsum(new)
    return ranks


def _span_batch(doc: np.ndarray, text_key: np.ndarray, start: np.ndarray, windows: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in (doc, text_key, start, windows)],
                                      names=["doc_key", "text_key", "start", "windows"])


def _gather(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    ends = np.cumsum(sizes)
    return data[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)]


_PARTS = (("anchor", np.uint64), ("content", np.uint64), ("doc", np.int64), ("text_key", np.int64), ("start", np.int64), ("size", np.int32),
          ("again", np.uint8))


def _anchor_entries(buckets: int):
    """Map side of the count: the anchors of each document, packed by bucket."""
    def run(batches):
        for batch, data, offsets in text_blocks(batches, most=MAP_BLOCK):
            start, _, anchor, again = _anchors(data, offsets)
            if not len(start):
                continue
            of = np.searchsorted(offsets, start, side="right") - 1
            of, anchor = np.append(of, of[again]), np.append(anchor, anchor[again])
            bucket = (anchor >> np.uint64(24)) % np.uint64(buckets)
            order = np.lexsort((of, bucket))
            of, anchor, bucket = of[order], anchor[order], bucket[order]
            doc, text_key = (batch.column(c).to_numpy() for c in ("doc_key", "text_key"))
            cuts = np.append(np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])), len(bucket))
            packed = []
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                own, count = np.unique(of[a:b], return_counts=True)
                packed.append(np.array([len(own), b - a]).tobytes() + doc[own].tobytes() + text_key[own].tobytes()
                              + count.tobytes() + anchor[a:b].tobytes())
            packed = [np.int64(len(p)).tobytes() + pa.compress(p, "zstd", asbytes=True) for p in packed]
            yield pa.RecordBatch.from_arrays([pa.array(bucket[cuts[:-1]].astype(np.int32)), pa.array(packed, pa.binary())],
                                             names=["bucket", "packed"])
    return run


def _inflated(blob: bytes) -> bytes:
    return pa.decompress(blob[8:], int(np.frombuffer(blob[:8], np.int64)[0]), "zstd", asbytes=True)


def _repeated_anchors(table: pa.Table) -> pa.Table:
    """Reduce side of the count: for each document, those of its anchors that occur more than once."""
    docs, text_keys, anchors = [], [], []
    for blob in table.column("packed").to_pylist():
        raw = _inflated(blob)
        n, total = np.frombuffer(raw, np.int64, 2)
        doc, text_key, count = np.frombuffer(raw, np.int64, 3 * n, 16).reshape(3, n)
        docs.append(np.repeat(doc, count))
        text_keys.append(np.repeat(text_key, count))
        anchors.append(np.frombuffer(raw, np.uint64, total, 16 + 24 * n))
    anchor = np.concatenate(anchors)
    order = np.argsort(anchor, kind="stable")
    same = anchor[order[1:]] == anchor[order[:-1]]
    kept = order[np.append(same, False) | np.append(False, same)]
    doc, text_key, anchor = np.concatenate(docs)[kept], np.concatenate(text_keys)[kept], anchor[kept]
    order = np.lexsort((text_key, doc))
    doc, text_key, anchor = doc[order], text_key[order], anchor[order]
    new = np.flatnonzero(np.append(True, (doc[1:] != doc[:-1]) | (text_key[1:] != text_key[:-1]))[:len(doc)])
    cuts = np.append(new, len(doc))
    return pa.table({"doc_key": doc[new], "text_key": text_key[new],
                     "anchors": pa.array([anchor[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary())})


def _stretches(buckets: int):
    """Map side of the comparison: stretches by bucket, and the spans that an earlier equal stretch of the block already removes."""
    def run(batches):
        for batch, data, offsets in text_blocks(batches, most=MAP_BLOCK):
            start, windows, anchor, again = _anchors(data, offsets)
            wanted = np.frombuffer(b"".join(a for own in batch.column("anchors").to_pylist() for a in own), np.uint64)
            chosen = np.isin(anchor, wanted)
            start, windows, anchor, again = start[chosen], windows[chosen], anchor[chosen], again[chosen]
            if not len(start):
                continue
            of = np.searchsorted(offsets, start, side="right") - 1
            doc, text_key = (batch.column(c).to_numpy()[of] for c in ("doc_key", "text_key"))
            size = windows + WINDOW - 1
            content = span_hashes(data, start, start + size)
            place = start - offsets[of]
            rank = _ranks(doc, text_key, place)
            order = np.lexsort((rank, content))
            later = np.zeros(len(order), bool)
            later[order] = _firsts(content[order], rank[order])
            gone = np.flatnonzero(later)
            spans = _span_batch(doc[gone], text_key[gone], place[gone], windows[gone])
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(len(gone), pa.int32()), pa.nulls(len(gone), pa.binary()), *spans.columns],
                names=["bucket", "packed", *spans.schema.names])
            kept = np.flatnonzero(~later)
            bucket = (anchor[kept] % np.uint64(buckets)).astype(np.int32)
            kept, bucket = kept[np.argsort(bucket, kind="stable")], np.sort(bucket)
            found = {"anchor": anchor, "content": content, "doc": doc, "text_key": text_key, "start": place, "size": size, "again": again}
            cuts = np.append(np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])), len(kept))
            packed = []
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                rows = kept[a:b]
                columns = b"".join(found[k][rows].astype(t).tobytes() for k, t in _PARTS)
                raw = np.int64(len(rows)).tobytes() + columns + _gather(data, start[rows], size[rows]).tobytes()
                packed.append(np.int64(len(raw)).tobytes() + pa.compress(raw, "zstd", asbytes=True))
            none = pa.nulls(len(packed), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(bucket[cuts[:-1]]), pa.array(packed, pa.binary()), none, none, none, none],
                                             names=["bucket", "packed", *spans.schema.names])
    return run


def _unpacked(packed: list[bytes]) -> tuple[dict[str, np.ndarray], np.ndarray]:
    parts, texts = {k: [] for k, _ in _PARTS}, []
    for blob in packed:
        raw = _inflated(blob)
        n, at = int(np.frombuffer(raw[:8], np.int64)[0]), 8
        for k, t in _PARTS:
            parts[k].append(np.frombuffer(raw, t, n, at))
            at += n * np.dtype(t).itemsize
        texts.append(np.frombuffer(raw, np.uint8, offset=at))
    return {k: np.concatenate(v) for k, v in parts.items()}, np.concatenate(texts)


def _repeats(table: pa.Table) -> pa.Table:
    """Reduce side: the spans of one bucket that start earlier elsewhere."""
    rows, text = _unpacked(table.column("packed").to_pylist())
    size = rows["size"].astype(np.int64)
    begin = np.cumsum(size) - size
    # Most anchors occur once in the corpus; their windows have no equal anywhere.
    order = np.argsort(rows["anchor"], kind="stable")
    anchor = rows["anchor"][order]
    twice = np.zeros(len(order), bool)
    twice[1:] = anchor[1:] == anchor[:-1]
    twice[:-1] |= twice[1:]
    kept = np.flatnonzero(rows["again"] > 0)
    kept = np.union1d(order[twice], kept)
    rank = _ranks(*(rows[k][kept] for k in ("doc", "text_key", "start")))
    order = np.lexsort((rank, rows["content"][kept]))
    kept, rank = kept[order], rank[order]
    later = _firsts(rows["content"][kept], rank)
    out = [_span_batch(*(rows[k][kept[later]] for k in ("doc", "text_key", "start")), size[kept[later]] - WINDOW + 1)]
    # Rows equal in content and rank are one document; any of them may stand for the others.
    kept = kept[~later]
    if len(kept):
        local = np.append(_gather(text, begin[kept], size[kept]), np.zeros(WINDOW + 8, np.uint8))
        ends = np.cumsum(size[kept])
        windows = size[kept] - WINDOW + 1
        of = np.repeat(np.arange(len(kept)), windows)
        shift = np.arange(len(of)) - np.repeat(np.cumsum(windows) - windows, windows)
        wanted = (ends - size[kept])[of] + shift
        order = suffix_order(local, wanted, (ends - 1)[of])
        groups = np.cumsum(np.append(True, ~_equal_neighbours(local, order)))
        which = np.searchsorted(wanted, order)
        doc, text_key = (rows[k][kept][of] for k in ("doc", "text_key"))
        start = rows["start"][kept][of] + shift
        rank = _ranks(doc, text_key, start)
        gone = np.sort(which[_firsts(groups, rank[which])])
        if len(gone):
            new = np.append(True, (np.diff(gone) != 1) | (np.diff(of[gone]) != 0))
            cuts = np.flatnonzero(new)
            out.append(_span_batch(doc[gone[cuts]], text_key[gone[cuts]], start[gone[cuts]], np.diff(np.append(cuts, len(gone)))))
    return pa.Table.from_batches(out)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", carry: tuple[str, ...] = (),
                   row_col: str | None = None) -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the bytes that are left.

    The columns named in ``carry`` come along unchanged as the fields of one more column, ``carried``.
    ``row_col`` names a column of unique whole numbers that orders rows with one id and keeps them apart.
    """
    lowest = -(1 << 63)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                       (F.col(row_col).cast("long") if row_col else F.xxhash64(F.coalesce(F.col(text_col), F.lit("")))).alias("text_key"),
                       F.struct(F.lit(1).alias("_"), *[F.col(c) for c in carry]).alias("carried")) \
        .withColumn("doc_key", F.coalesce(F.col("doc_id").cast("long"), F.lit(lowest)))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + size // BUCKET_BYTES
    counted = rows.select("doc_key", "text_key", "text") \
        .mapInArrow(_anchor_entries(max(LEAST_BUCKETS, size // (4 * BUCKET_BYTES))), "bucket int, packed binary") \
        .groupBy("bucket").applyInArrow(lambda t: _repeated_anchors(t), "doc_key long, text_key long, anchors binary") \
        .groupBy("doc_key", "text_key").agg(F.collect_list("anchors").alias("anchors"))
    # All columns come along, so that this join and the last one share one shuffle of the texts.
    dealt = rows.join(counted, ["doc_key", "text_key"]).mapInArrow(_stretches(buckets), f"bucket int, packed binary, {_SPANS}")
    # One shuffle carries both: spans already decided pass through, packed stretches are compared.
    spread = dealt.withColumn("bucket", F.coalesce("bucket", -1 - F.pmod(F.xxhash64("doc_key", "text_key"), F.lit(buckets)).cast("int")))

    def resolve(key, table):
        return _repeats(table) if key[0].as_py() >= 0 else table.select(["doc_key", "text_key", "start", "windows"])

    spans = spread.groupBy("bucket").applyInArrow(resolve, _SPANS) \
        .groupBy("doc_key", "text_key").agg(F.collect_list(F.struct("start", "windows")).alias("spans"))

    def cut(batches):
        for batch in batches:
            out = {"doc_id": batch.column("doc_id"), "n_bytes": [], "n_removed": [], "n_spans": [], "kept": []}
            for text, spans in zip(batch.column("text"), batch.column("spans"), strict=True):
                data = np.frombuffer(text.as_py().encode(), np.uint8)
                turns = np.zeros(len(data) + 1, np.int64)
                if spans.is_valid:
                    start, windows = (spans.values.field(k).to_numpy() for k in (0, 1))
                    np.add.at(turns, start, 1)
                    np.add.at(turns, start + windows + WINDOW - 1, -1)
                gone = np.cumsum(turns)[:-1] > 0
                out["n_bytes"].append(len(data))
                out["n_removed"].append(int(gone.sum()))
                out["n_spans"].append(int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum()))
                out["kept"].append(data[~gone].tobytes())
            yield pa.RecordBatch.from_arrays(
                [out["doc_id"], batch.column("carried"), *[pa.array(out[k], pa.int64()) for k in ("n_bytes", "n_removed", "n_spans")], pa.array(out["kept"], pa.binary())],
                names=["doc_id", "carried", "n_bytes", "n_removed", "n_spans", "kept"])

    kinds = {c: rows.schema[c].dataType.simpleString() for c in ("doc_id", "carried")}
    cleaned = rows.join(spans, ["doc_key", "text_key"], "left").select("doc_id", "carried", "text", "spans") \
        .mapInArrow(cut, f"doc_id {kinds['doc_id']}, carried {kinds['carried']}, n_bytes long, n_removed long, n_spans long, kept binary")
    return cleaned.withColumn("carried", F.col("carried").dropFields("_")) if carry else cleaned.drop("carried")
