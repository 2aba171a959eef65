"""Hard negatives for contrastive training: close to an anchor, but of another label.

For each anchor the rows of its own label with the highest scores are its positives.  For each positive, its negatives are
the best rows of other labels whose score lies within a share of the positive's.  Scores are inner products of whole
numbers, so every result is exact.

A multiway hyperplane tree keeps far rows away from each other.  At each node rows go to the nearest of a few split
points, and each split point keeps the smallest and largest distance to the rows below each of its siblings.  A window of
scores is an annulus around the anchor; a subtree is left out if some split point's range does not meet it.  One
more coordinate gives all rows the same length, so that the inner product alone decides the distance.  What is left is
searched exactly: anchors meet the rows of a leaf in groups of bounded size.

The split points come from ``SAMPLE`` rows, the first by a hash of their id.  They also give each window a first bound:
its best rows score at least as high as the best among the sample.  All rows are indexed, and none is missed.

Defined results for odd input: a row without id or label, without vector, or with a null or non-finite component takes no
part; short vectors end in zeros; of rows that share an id, the one with the largest label counts, then the largest vector;
equal scores are ranked by id; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailstar.llm.storage import stored
from retailstar.llm.text_arrays import mixed, summed_tables

SAMPLE = 8192
FANOUT = 8
LEAST_LEAVES = 32
GROUP_ROWS = 1 << 17  # rows, and anchors, that meet in one group at most, on average
CELLS = 1 << 22  # scores held at once in a task
_FAR = np.iinfo(np.int64).max


class _Format:
    """How vectors are packed, and the number type in which their inner products are exact."""

    def __init__(self, width: int, longest: float):
        self.width = width
        self.longest = longest  # largest squared length
        self.packed = "<i2" if longest < 2.0 ** 30 else "<i4" if longest < 2.0 ** 62 else "<i8"
        self.exact = np.float32 if longest < 2 ** 24 else np.float64 if longest < 2 ** 53 else np.int64

    def pack(self, lists: pa.ListArray) -> pa.Array:
        lengths = np.diff(lists.offsets.to_numpy())
        row = np.repeat(np.arange(len(lists)), lengths)
        matrix = np.zeros((len(lists), self.width), self.packed)
        matrix[row, np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = lists.flatten().to_numpy()
        return pa.array([line.tobytes() for line in matrix], pa.binary())

    def unpack(self, column: pa.Array | list[bytes]) -> np.ndarray:
        whole = b"".join(column if isinstance(column, list) else column.to_pylist())
        return np.frombuffer(whole, self.packed).reshape(-1, self.width).astype(self.exact)


class _Tree:
    """Split points with distance ranges; leaves are numbered from 0."""

    def __init__(self, form: _Format, sample: np.ndarray, leaves: int):
        self.form = form
        self.leaves = 0
        self.nodes: list[tuple[np.ndarray, list[int]]] = []
        self.root = self._grow(sample, max(FANOUT, len(sample) // leaves))
        self.near = self.far = np.zeros((len(self.nodes), FANOUT, FANOUT))

    def _grow(self, rows: np.ndarray, most: int) -> int:
        """Number of the node over ``rows``, or -1 minus that of the leaf."""
        if len(rows) > most:
            points = np.unique(rows[:3 * FANOUT], axis=0)
            if len(points) > 1:
                points = points[np.linspace(0, len(points) - 1, min(FANOUT, len(points))).astype(int)]
                nearest = self._distances(rows, points).argmin(1)
                node = len(self.nodes)
                self.nodes.append((points, []))
                self.nodes[node][1].extend(self._grow(rows[nearest == k], most) for k in range(len(points)))
                return node
        self.leaves += 1
        return -self.leaves

    def _lift(self, vectors: np.ndarray) -> np.ndarray:
        """The coordinate that gives every row the same length."""
        vectors = vectors.astype(np.float64)
        return np.sqrt(np.maximum(self.form.longest - (vectors * vectors).sum(1), 0))

    def _distances(self, vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
        inner = vectors.astype(np.float64) @ points.T.astype(np.float64) + np.outer(self._lift(vectors), self._lift(points))
        return np.sqrt(np.maximum(2 * (self.form.longest - inner), 0))

    def place(self, vectors: np.ndarray, ranges: np.ndarray | None = None) -> np.ndarray:
        """Leaf of each row; widens ``ranges`` (nearest, minus farthest) by the rows' distances on the way."""
        leaf = np.zeros(len(vectors), np.int64)
        open_ = [(self.root, np.arange(len(vectors)))]
        while open_:
            node, at = open_.pop()
            if node < 0:
                leaf[at] = -node - 1
                continue
            points, children = self.nodes[node]
            distances = self._distances(vectors[at], points)
            nearest = distances.argmin(1)
            for k, child in enumerate(children):
                inside = distances[nearest == k]
                if len(inside):
                    open_.append((child, at[nearest == k]))
                    if ranges is not None:
                        both = ranges[:, node, :len(points), k]
                        np.minimum(both, [inside.min(0), -inside.max(0)], out=both)
        return leaf

    def reach(self, anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of anchor and leaf that may hold scores from ``low`` to ``high``."""
        own = (anchors.astype(np.float64) ** 2).sum(1)

        def radius(score: np.ndarray) -> np.ndarray:
            return np.sqrt(np.maximum(own + self.form.longest - 2 * score.astype(np.float64), 0))

        slack = 1e-6 * (1 + np.sqrt(own + self.form.longest))
        inner, outer = radius(high) - slack, radius(low) + slack
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        open_ = [(self.root, np.arange(len(anchors)))]
        while open_:
            node, at = open_.pop()
            if node < 0:
                found.append((at, np.full(len(at), -node - 1)))
                continue
            points, children = self.nodes[node]
            products = anchors[at].astype(np.float64) @ points.T.astype(np.float64)
            away = np.sqrt(np.maximum(own[at, None] + self.form.longest - 2 * products, 0))
            for k, child in enumerate(children):
                near, far = self.near[node, :len(points), k], self.far[node, :len(points), k]
                meets = (near <= away + outer[at, None]) & (far >= away - outer[at, None]) & (far + away >= inner[at, None])
                open_.append((child, at[meets.all(1)]))
        anchor, leaf = (np.concatenate(part) for part in zip(*found))
        return anchor, leaf


def _packed(rows: DataFrame, vector_col: str, label_col: str, id_col: str, anchor: Column, scale: float) -> tuple[DataFrame, _Format]:
    """Rows that take part, with vectors of whole numbers, and the format of these."""
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vector = F.transform(vector_col, lambda x: F.floor(x.cast("double") * F.lit(float(scale))))
    usable = rows.filter(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & finite).select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
        F.coalesce(anchor, F.lit(False)).alias("anchor"), vector.alias("vector"))
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    width, longest = usable.agg(F.coalesce(F.max(F.size("vector")), F.lit(0)), F.coalesce(F.max(length), F.lit(0.0))).first()
    form = _Format(max(1, width), longest)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], form.pack(batch.column(3))], ["id", "label", "anchor", "vector"])

    packed = usable.mapInArrow(pack, "id long, label long, anchor boolean, vector binary")
    best = packed.groupBy("id").agg(F.max(F.struct("label", "vector", "anchor")).alias("row")).select("id", "row.*")
    return stored(best), form


def _index(rows: DataFrame, form: _Format, count: int, sample: list) -> tuple[_Tree, np.ndarray]:
    """The tree, with ranges over all rows, and the number of rows in each leaf."""
    tree = _Tree(form, form.unpack([row.vector for row in sample]), max(LEAST_LEAVES, count // GROUP_ROWS))
    nodes = len(tree.nodes)

    def fill(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        ranges, sizes = np.full((2, nodes, FANOUT, FANOUT), np.inf), np.zeros(tree.leaves)
        for batch in batches:
            sizes += np.bincount(tree.place(form.unpack(batch.column(0)), ranges), minlength=tree.leaves)
        return np.concatenate([ranges.ravel(), sizes])

    def join(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        split = len(left) - tree.leaves
        return np.concatenate([np.minimum(left[:split], right[:split]), left[split:] + right[split:]])

    table = summed_tables(rows.select("vector"), fill, join)
    ranges = table[:-tree.leaves].reshape(2, nodes, FANOUT, FANOUT)
    tree.near, tree.far = ranges[0], -ranges[1]
    return tree, table[-tree.leaves:].astype(np.int64)


_WINDOWS = "low array<long>, high array<long>"
_DEALT = f"leaf long, part long, block long, id long, label long, vector binary, {_WINDOWS}"


def _spread(ids: np.ndarray, over: np.ndarray | int) -> np.ndarray:
    """A number below ``over`` for each id, by a hash."""
    return ((mixed(ids) >> np.uint64(33)).astype(np.int64)) % over


def _best(anchor: np.ndarray, score: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
    """Places of the ``most`` highest scores of each anchor; equal scores by id."""
    order = np.lexsort((ids, -score, anchor))
    anchor = anchor[order]
    return order[np.arange(len(order)) - np.searchsorted(anchor, anchor) < most]


def _hits(form: _Format, anchors: pa.Table | pa.RecordBatch, rows: tuple[np.ndarray, np.ndarray, np.ndarray], same: bool,
          most: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(anchor's place, window, score, id) of the best ``most`` rows of each window of each anchor."""
    ids, labels, vectors = rows
    own_ids, own_labels = anchors.column("id").to_numpy(), anchors.column("label").to_numpy()
    own_vectors = form.unpack(anchors.column("vector"))
    lows, highs = anchors.column("low").to_pylist(), anchors.column("high").to_pylist()
    step = max(1, CELLS // max(1, len(ids)))
    for start in range(0, len(own_ids), step):
        stop = min(start + step, len(own_ids))
        scores = own_vectors[start:stop] @ vectors.T
        least = np.array([min(low) for low in lows[start:stop]]).astype(form.exact)[:, None]
        largest = np.array([max(high) for high in highs[start:stop]]).astype(form.exact)[:, None]
        at, row = np.nonzero((scores >= least) & (scores <= largest))
        fits = ((labels[row] == own_labels[start + at]) == same) & (ids[row] != own_ids[start + at])
        at, row = at[fits], row[fits]
        score = scores[at, row].astype(np.int64)
        for window in range(max(map(len, lows[start:stop]))):
            low = np.array([low[window] if window < len(low) else _FAR for low in lows[start:stop]])
            high = np.array([high[window] if window < len(high) else -_FAR for high in highs[start:stop]])
            inside = np.flatnonzero((score >= low[at]) & (score <= high[at]))
            inside = inside[_best(at[inside], score[inside], ids[row[inside]], most)]
            yield start + at[inside], np.full(len(inside), window), score[inside], ids[row[inside]]


def _search(rows: DataFrame, anchors: DataFrame, count: int, tree: _Tree, sizes: np.ndarray, sample: list, same: bool,
            most: int) -> DataFrame:
    """The best ``most`` rows (id, window, score, other) of the same or of other labels in each window of each anchor."""
    form = tree.form
    parts = -(-sizes // GROUP_ROWS)
    blocks = max(1, -(-count // GROUP_ROWS))
    known = (np.array([row.id for row in sample]), np.array([row.label for row in sample]), form.unpack([row.vector for row in sample]))

    def deal_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf, ids = tree.place(form.unpack(batch.column("vector"))), batch.column("id").to_numpy()
            none = pa.nulls(len(leaf), pa.list_(pa.int64()))
            for block in range(blocks):
                yield pa.RecordBatch.from_arrays([
                    pa.array(leaf), pa.array(_spread(ids, parts[leaf])), pa.array(np.full(len(leaf), block)),
                    *(batch.column(name) for name in ("id", "label", "vector")), none, none], names)

    def deal_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            # The last of the best rows in the sample is the least that a result can score.
            bounds = {(a, w): int(bottom) for a, w, bottom in _least(form, batch, known, same, most)}
            low = [[bounds.get((a, w), value) for w, value in enumerate(windows)] for a, windows in enumerate(batch.column("low").to_pylist())]
            high = batch.column("high").to_pylist()
            anchor, leaf = tree.reach(form.unpack(batch.column("vector")), np.array([min(x) for x in low]), np.array([max(x) for x in high]))
            times = parts[leaf]
            anchor, leaf = np.repeat(anchor, times), np.repeat(leaf, times)
            part = np.arange(len(leaf)) - np.repeat(np.cumsum(times) - times, times)
            lows = pa.array(low, pa.list_(pa.int64()))
            for start in range(0, len(anchor), 10_000):
                at = anchor[start:start + 10_000]
                mine = batch.take(pa.array(at))
                yield pa.RecordBatch.from_arrays([
                    pa.array(leaf[start:start + 10_000]), pa.array(part[start:start + 10_000]), pa.array(_spread(mine.column("id").to_numpy(), blocks)),
                    *(mine.column(name) for name in ("id", "label", "vector")), lows.take(pa.array(at)), mine.column("high")], names)

    def match(table: pa.Table) -> pa.Table:
        wanted = table.column("low").is_valid()
        anchors, others = table.filter(wanted), table.filter(pa.compute.invert(wanted))
        found = [np.zeros((4, 0), np.int64)]
        if len(anchors) and len(others):
            held = (others.column("id").to_numpy(), others.column("label").to_numpy(), form.unpack(others.column("vector")))
            own = anchors.column("id").to_numpy()
            found += [np.stack([own[at], window, score, other]) for at, window, score, other in _hits(form, anchors, held, same, most)]
        return pa.table(dict(zip(("id", "window", "score", "other"), np.concatenate(found, 1))))

    names = ["leaf", "part", "block", "id", "label", "vector", "low", "high"]
    dealt = rows.select("id", "label", "vector").mapInArrow(deal_rows, _DEALT).unionAll(
        anchors.select("id", "label", "vector", "low", "high").mapInArrow(deal_anchors, _DEALT))
    found = dealt.groupBy("leaf", "part", "block").applyInArrow(match, "id long, window long, score long, other long")
    order = Window.partitionBy("id", "window").orderBy(F.desc("score"), "other")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)


def _least(form: _Format, anchors: pa.RecordBatch, known: tuple, same: bool, most: int) -> Iterator[tuple[int, int, int]]:
    """(anchor's place, window, score) of the ``most``-th best row of ``known``, where there are that many."""
    for at, window, score, _ in _hits(form, anchors, known, same, most):
        counts = np.bincount(at, minlength=1)
        full = np.flatnonzero(counts == most)
        last = np.searchsorted(at, full, side="right") - 1
        yield from zip(full.tolist(), window[last].tolist(), score[last].tolist())


def mine(rows: DataFrame, anchor: Column, vector_col: str = "embedding", label_col: str = "label", id_col: str = "vec_id",
         positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95, scale: float = 256) -> DataFrame:
    """Per anchor (rows where ``anchor`` holds) and positive: its best negatives.

    A negative scores at least ``low`` and at most ``high`` percent of the positive.  Components are multiplied by ``scale``
    and rounded down.  Columns: anchor_id, positive_id, rank (from 1), negative_id, positive_score, negative_score.
    """
    packed, form = _packed(rows, vector_col, label_col, id_col, anchor, scale)
    sample = packed.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).collect()
    if not sample:
        return rows.sparkSession.createDataFrame([], (
            "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"))
    total, count = packed.agg(F.count("*"), F.count_if("anchor")).first()
    tree, sizes = _index(packed, form, total, sample)
    anchors = packed.filter("anchor").select("id", "label", "vector")
    everything = anchors.withColumn("low", F.array(F.lit(-_FAR))).withColumn("high", F.array(F.lit(_FAR)))
    best = stored(_search(packed, everything, count, tree, sizes, sample, True, positives).select(
        "id", F.col("other").alias("positive_id"), F.col("score").alias("positive_score"), (F.col("rank") - 1).cast("long").alias("window")))
    # At most ``positives`` windows an anchor.  The windows of negative scores are empty, but keep their places.
    bounds = best.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("window", "positive_score"))).alias("best")).select(
        "id", F.transform("best", lambda b: F.ceil(b.positive_score * F.lit(low) / 100)).alias("low"),
        F.transform("best", lambda b: F.floor(b.positive_score * F.lit(high) / 100)).alias("high"))
    found = _search(packed, anchors.join(bounds, "id"), count, tree, sizes, sample, False, negatives)
    return found.join(best, ["id", "window"]).select(
        F.col("id").alias("anchor_id"), "positive_id", F.col("rank").cast("int").alias("rank"), F.col("other").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
