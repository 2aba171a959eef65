"""Text-quality classifier on random-indexing word vectors.

Every word has a fixed sparse random index vector.  A word's context vector is the sum
of the index vectors of its neighbours over all texts of the corpus, so words used alike
get similar vectors.  Two poolings of these make up a text: the mean of its words' vectors, and the
mean product of each word's vector with the next one's, which shows words repeated or strung together at random.  A
two-layer network turns that into a score, and a temperature fitted on texts kept out of
the network's training makes the scores probabilities.

Words share a fixed number of vector slots by hash, so the vector table has one size for
any corpus.  Tokens are runs of letters, digits or one repeated sign, so that odd
punctuation and capitals show.

Defined results for odd input: null and empty texts have the features 0 and get a score
like any other; repeated rows each get their own row; with no labelled rows of both
classes every score is the share of label 1 (0.5 without labels).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstar.llm.text_arrays import mixed, span_hashes, summed_tables, text_blocks

WORD_SLOTS = 1 << 14
DIMENSIONS = 48
REACH = 2
SMOOTH = 1e-3

# Byte classes: 0 white space, 1 letters in lower case and all bytes beyond ASCII, 2 capitals, 3 digits, else the sign itself.
_CLASS = np.arange(256, dtype=np.uint8)
_CLASS[[*range(9, 14), 32]] = 0
_CLASS[[*range(97, 123), *range(128, 256)]] = 1
_CLASS[65:91] = 2
_CLASS[48:58] = 3


def _tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Vector slot of each token, and the number of tokens before each text."""
    kind = _CLASS[data]
    new = np.ones(len(data), bool)
    new[1:] = (kind[1:] != kind[:-1]) & ~((kind[1:] == 1) & (kind[:-1] == 2))
    new[offsets[:-1][offsets[:-1] < len(data)]] = True
    edges = np.append(np.flatnonzero(new), len(data))
    solid = kind[edges[:-1]] != 0
    starts = edges[:-1][solid]
    slots = span_hashes(data, starts, edges[1:][solid]) % np.uint64(WORD_SLOTS)
    return slots.astype(np.int64), np.searchsorted(starts, offsets)


def _index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Two places and two signs per slot: the sparse random index vectors."""
    spread = mixed(np.arange(1, WORD_SLOTS + 1, dtype=np.uint64))
    half = DIMENSIONS // 2
    places = np.stack([spread % np.uint64(half), half + (spread >> np.uint64(20)) % np.uint64(half)]).astype(np.int64)
    signs = np.stack([(spread >> np.uint64(41)) & np.uint64(1), (spread >> np.uint64(42)) & np.uint64(1)]).astype(float)
    return places, signs * 2 - 1


def context_vectors(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """The vector table, learned from the neighbours of every word in every text: a unit vector and a weight per slot."""
    places, signs = _index_vectors()
    size = WORD_SLOTS * DIMENSIONS

    def fill(batches):
        total = np.zeros((WORD_SLOTS, DIMENSIONS + 1))
        for _, data, offsets in text_blocks(batches):
            slots, edges = _tokens(data, offsets)
            of = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
            for step in range(1, REACH + 1):
                near = np.flatnonzero(of[step:] == of[:-step])
                for word, other in ((slots[near], slots[near + step]), (slots[near + step], slots[near])):
                    for place, sign in zip(places, signs, strict=True):
                        total[:, :-1] += np.bincount(word * DIMENSIONS + place[other], sign[other], size) \
                            .reshape(WORD_SLOTS, DIMENSIONS)
            total[:, -1] += np.bincount(slots, minlength=WORD_SLOTS)
        return total.astype(np.int64)

    table = summed_tables(docs.select(F.col(text_col).alias("text")), fill)
    if table is None:
        return np.zeros((WORD_SLOTS, DIMENSIONS + 1), np.float32)
    count = table[:, -1:]
    length = np.sqrt((table[:, :-1].astype(float) ** 2).sum(axis=1, keepdims=True))
    # Words that are everywhere weigh less.
    weight = SMOOTH / (SMOOTH + count / max(count.sum(), 1))
    return np.hstack([table[:, :-1] / np.maximum(length, 1), weight]).astype(np.float32)


def _features(data: np.ndarray, offsets: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Mean weighted word vector, and mean product of the vectors of neighbouring words, per text."""
    slots, edges = _tokens(data, offsets)
    n = np.diff(edges)
    out = np.zeros((len(n), 2 * DIMENSIONS), np.float32)
    lasts = edges[1:][n > 0] - 1
    step = 1 << 16
    for start in range(0, len(slots), step):
        stop = min(start + step, len(slots))
        first = max(int(np.searchsorted(edges, start, side="right")) - 1, 0)
        last = int(np.searchsorted(edges, stop, side="left"))
        own = np.arange(first, last)[n[first:last] > 0]
        rows = vectors[slots[start:stop + 1]]
        here = rows[:stop - start]
        near = np.zeros((stop - start, DIMENSIONS), np.float32)
        near[:len(rows) - 1] = rows[:-1, :-1] * rows[1:, :-1]
        near[lasts[(lasts >= start) & (lasts < stop)] - start] = 0
        out[own] += np.add.reduceat(np.hstack([here[:, :-1] * here[:, -1:], near]), np.maximum(edges[own], start) - start, axis=0)
    return out / np.maximum(n, 1)[:, None].astype(np.float32)


def _forward(x: np.ndarray, net: dict) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.tanh(((x - net["mean"]) / net["spread"]) @ net["w1"] + net["b1"])
    return hidden, hidden @ net["w2"] + net["b2"]


def _probability(x: np.ndarray, net: dict) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(_forward(x, net)[1] / net["temperature"], -30, 30)))


def fit_network(x: np.ndarray, y: np.ndarray, hidden: int = 32, rounds: int = 60, seed: int = 5) -> dict:
    """Two-layer network by Adam on four fifths of the rows; the temperature comes from the rest."""
    rng = np.random.default_rng(seed)
    net = {"mean": x.mean(axis=0), "spread": x.std(axis=0) + 1e-4, "temperature": 1.0,
           "w1": rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], hidden)), "b1": np.zeros(hidden),
           "w2": np.zeros(hidden), "b2": np.array(np.log((y.mean() + 1e-3) / (1 - y.mean() + 1e-3)))}
    if len(np.unique(y)) < 2:
        return net
    order = rng.permutation(len(y))
    train, rest = order[len(y) // 5:], order[:len(y) // 5]
    names = ("w1", "b1", "w2", "b2")
    speed, square, t = {k: 0.0 for k in names}, {k: 0.0 for k in names}, 0
    for _ in range(rounds):
        for rows in np.array_split(rng.permutation(train), max(1, len(train) // 128)):
            h, logit = _forward(x[rows], net)
            error = (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - y[rows]) / len(rows)
            back = np.outer(error, net["w2"]) * (1 - h ** 2)
            scaled = (x[rows] - net["mean"]) / net["spread"]
            slope = {"w1": scaled.T @ back + 1e-4 * net["w1"], "b1": back.sum(axis=0), "w2": h.T @ error, "b2": error.sum()}
            t += 1
            for k in names:
                speed[k] = 0.9 * speed[k] + 0.1 * slope[k]
                square[k] = 0.999 * square[k] + 0.001 * slope[k] ** 2
                net[k] = net[k] - 0.005 * (speed[k] / (1 - 0.9 ** t)) / (np.sqrt(square[k] / (1 - 0.999 ** t)) + 1e-8)
    if len(rest):
        logit, truth = _forward(x[rest], net)[1], y[rest]
        loss = {t: np.logaddexp(0, np.where(truth == 1, -logit, logit) / t).mean() for t in np.geomspace(0.5, 8, 33)}
        net["temperature"] = float(min(loss, key=loss.get))
    return net


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
          sample_rows: int = 20_000) -> tuple[np.ndarray, dict]:
    """Vectors from all of ``docs``, and a network from at most ``sample_rows`` rows of ``labels`` (label 0 or 1)."""
    vectors = context_vectors(docs, text_col)
    chosen = labels.filter(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()) \
        .groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).cast("int").alias("label")) \
        .orderBy(F.xxhash64("id"), "id").limit(sample_rows)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")

    def features(batches):
        for batch, data, offsets in text_blocks(batches):
            found = _features(data, offsets, vectors)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("label"), pa.array([r.tobytes() for r in found], pa.binary())],
                names=["id", "label", "x"])

    kind = rows.schema["id"].dataType.simpleString()
    found = rows.mapInArrow(features, f"id {kind}, label int, x binary").select("id", "label", "x").toPandas() \
        .sort_values(["id", "x"])
    if found.empty:
        return vectors, fit_network(np.zeros((2, 2 * DIMENSIONS)), np.array([0.0, 1.0]), rounds=0)
    x = np.frombuffer(b"".join(found["x"]), np.float32).reshape(len(found), -1).astype(float)
    return vectors, fit_network(x, found["label"].to_numpy(float))


def score(docs: DataFrame, vectors: np.ndarray, net: dict, text_col: str = "text") -> DataFrame:
    """``docs`` without its text, with ``score`` (probability of label 1) and ``predicted``."""
    keep = [c for c in docs.columns if c != text_col]

    def predict(batches):
        for batch, data, offsets in text_blocks(batches):
            found = _probability(_features(data, offsets, vectors), net)
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in keep], pa.array(found, pa.float64()), pa.array((found >= 0.5).astype(np.int32))],
                names=[*keep, "score", "predicted"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*keep).schema)
    return docs.select(*keep, F.col(text_col).alias("text")).mapInArrow(predict, f"{fields}, score double, predicted int")


def keep_good(docs: DataFrame, vectors: np.ndarray, net: dict, text_col: str = "text", least: float = 0.5) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose score is at least ``least``."""
    def select(batches):
        for batch, data, offsets in text_blocks(batches, text_col):
            yield batch.filter(pa.array(_probability(_features(data, offsets, vectors), net) >= least))

    return docs.mapInArrow(select, docs.schema)
