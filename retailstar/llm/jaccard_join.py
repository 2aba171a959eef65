"""Documents whose sets of word n-grams overlap, by blocked products of the document by n-gram matrix.

1. Each text becomes a set of n-gram hashes; equal sets form one class.
2. The columns of the document by n-gram matrix are dealt into groups by hash, a few n-grams of a set to each.
   Sets with a Jaccard similarity of at least ``t`` differ in few n-grams, so most of their groups are equal, and
   one of them is among the first groups of both in any common order.  Only these are compared at first.  The
   order puts groups that are frequent in the corpus last, and among the others those with most n-grams first.  So
   neither passages that many documents share nor single n-grams that two texts share by chance make candidates,
   and what is compared grows with the corpus, not with its square.
3. Classes joined by a candidate pair form a cluster.  Within clusters the product of the
   whole rows gives exact overlap counts, and pairs below the bound are dropped.

Large clusters are cut into blocks of rows.  A leader row goes to every block; rows that are
linked with it need no comparison among each other, and the others are compared with
every block.  Each block returns links that span its groups, never all pairs.

N-grams and sets are compared by 64-bit hash.  Defined results for odd input: null, empty and
blank texts have an empty set and are linked with nothing; repeated rows are
linked as equal texts; a row without id joins its group but does not name it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstar.llm.components import connected_components
from retailstar.llm.storage import stored
from retailstar.llm.text_arrays import mixed, span_hashes, summed_tables, text_blocks, words

COUNT_SLOTS = 1 << 22
BUCKET_ROWS = 1 << 20
BLOCK_ROWS = 1024
GROUP_ROWS = 256
LEAST_GROUPED = 70  # percent
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _grams(data: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all word n-grams, with repeats, and the number of them before each text."""
    starts, ends, edges = words(data, offsets)
    single = span_hashes(_LOWER[data], starts, ends)
    count = np.diff(edges)
    grams = np.zeros(len(single), np.uint64)
    padded = np.append(single, np.zeros(n, np.uint64))
    for k in range(n):
        grams = mixed(grams + padded[k:k + len(single)])
    # The last n - 1 words of a text start no n-gram; a shorter text is one n-gram as a whole.
    place = np.arange(len(single)) - np.repeat(edges[:-1], count)
    kept = place <= np.repeat(np.maximum(count - n, 0), count)
    for k in np.flatnonzero((count > 0) & (count < n)):
        whole = count[k:k + 1].astype(np.uint64)
        for word in range(edges[k], edges[k + 1]):
            whole = mixed(whole + single[word:word + 1])
        grams[edges[k]] = whole[0]
    return grams[kept], np.concatenate([[0], np.cumsum(kept)])[edges]


def _sets(data: np.ndarray, offsets: np.ndarray, n: int) -> list[np.ndarray]:
    grams, edges = _grams(data, offsets, n)
    return [np.unique(grams[a:b]) for a, b in zip(edges[:-1], edges[1:], strict=True)]


def _set_id(grams: np.ndarray) -> int:
    return int(mixed(np.array([mixed(grams).sum(dtype=np.uint64) + np.uint64(len(grams))])).astype(np.int64)[0])


def _least_overlap(size: np.ndarray | int, percent: int) -> np.ndarray | int:
    return -(-size * percent // 100)


def _classes(docs: DataFrame, n: int) -> DataFrame:
    """Size and class of each document's set; empty sets have no class."""
    def run(batches):
        for batch, data, offsets in text_blocks(batches):
            sets = _sets(data, offsets, n)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(map(len, sets), pa.int64()),
                 pa.array([_set_id(s) if len(s) else None for s in sets], pa.int64())], names=["doc_id", "n_shingles", "class"])

    return docs.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_shingles long, class long")


def _differences(size: np.ndarray, percent: int) -> np.ndarray:
    """The most n-grams that only one of two linked sets holds, if one of them has ``size`` n-grams."""
    return (size + 100 * size // percent) * (100 - percent) // (100 + percent)


def _column_groups(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, ...]:
    """Groups of columns by set: rows (one or two per set), groups of each row, how many to compare, hashes, n-grams held.

    The number of groups must be the same for two sets to compare, so it goes by the power of two below the size.  A set
    that may be linked with one beyond the next power is also grouped as that one is.
    """
    size, grams = np.array([len(s) for s in sets]), np.concatenate(sets)
    rows = np.arange(len(sets))
    if percent < LEAST_GROUPED:  # so many differences leave no group equal but those of one n-gram
        return rows, size, size - _least_overlap(size, percent) + 1, grams, np.ones(len(grams), np.int64)
    power = np.frexp(size)[1].astype(np.int64)
    beyond = np.flatnonzero(100 * size // percent >= 1 << power)
    rows, power = np.append(rows, beyond), np.append(power, power[beyond] + 1)
    groups, held = _differences(1 << power, percent) * 5 // 4 + 8, size[rows]
    first = np.cumsum(groups) - groups
    grams = grams[np.arange(held.sum()) + np.repeat((np.cumsum(size) - size)[rows] - np.cumsum(held) + held, held)]
    place = np.repeat(first, held) + (grams >> np.uint64(32)).astype(np.int64) % np.repeat(groups, held)
    total = np.zeros(groups.sum(), np.uint64)
    np.add.at(total, place, grams)
    name = (np.repeat(power, groups) << 32) + np.arange(len(total)) - np.repeat(first, groups)
    return rows, groups, _differences(held, percent) + 1, mixed(total + mixed(name)), np.bincount(place, minlength=len(total))


def _first_columns(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """(group of columns, class, size) entries of the first groups, packed by bucket."""
    def tally(batches):
        total = np.zeros(COUNT_SLOTS, np.int64)
        for _, data, offsets in text_blocks(batches):
            sets = [s for s in _sets(data, offsets, n) if len(s)]
            if sets:
                total += np.bincount((_column_groups(sets, percent)[3] % np.uint64(COUNT_SLOTS)).astype(np.int64), minlength=COUNT_SLOTS)
        return total

    frequency = summed_tables(docs.select("text"), tally)
    if frequency is None:
        frequency = np.zeros(COUNT_SLOTS, np.int64)
    buckets = int(1 + frequency.sum() // BUCKET_ROWS)
    # Each slot counts many groups, so only what stands out from the mean is frequent.
    rank = np.ceil(np.log2(np.maximum(frequency / (2 * frequency.mean() + 16), 1))).astype(np.uint8)

    def split(batches):
        for _, data, offsets in text_blocks(batches):
            distinct = {_set_id(s): s for s in _sets(data, offsets, n) if len(s)}
            if not distinct:
                continue
            rows, groups, compared, columns, held = _column_groups(list(distinct.values()), percent)
            last = rank[(columns % np.uint64(COUNT_SLOTS)).astype(np.int64)].astype(np.int64) * 256 + 255 - np.minimum(held, 255)
            row = np.repeat(np.arange(len(rows)), groups)
            order = np.lexsort((columns, last, row))
            first = order[np.arange(len(row)) - np.repeat(np.cumsum(groups) - groups, groups) < np.repeat(compared, groups)]
            columns, held = columns[first], rows[row[first]]
            owner = np.array(list(distinct), np.int64)[held]
            size = np.array([len(s) for s in distinct.values()], np.int64)[held]
            bucket = ((columns >> np.uint64(40)) % np.uint64(buckets)).astype(np.int32)
            columns &= np.uint64((1 << 40) - 1)  # enough to tell apart the groups of one bucket
            order = np.argsort(bucket, kind="stable")
            cuts = np.append(np.flatnonzero(np.append(True, np.diff(bucket[order]) != 0)), len(order))
            packed = []
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                # Byte by byte, so that equal upper bytes stand together.
                raw = b"".join(x[order[a:b]].view(np.uint8).reshape(-1, 8).T.tobytes() for x in (columns, owner, size))
                packed.append(np.int64(len(raw)).tobytes() + pa.compress(raw, "zstd", asbytes=True))
            yield pa.RecordBatch.from_arrays([pa.array(bucket[order[cuts[:-1]]]), pa.array(packed, pa.binary())], names=["bucket", "entries"])

    return docs.select("text").mapInArrow(split, "bucket int, entries binary")


def _candidates(percent: int):
    """Chains of classes that share a group of columns, in order of size.

    A chain breaks where the next size is too large for a link.  Any two sizes that allow a link have
    no break between them, so no pair is lost, and a chain has one link per class, not one per pair.
    """
    def run(table: pa.Table) -> pa.Table:
        parts = []
        for entry in table.column("entries").to_pylist():
            raw = pa.decompress(entry[8:], int(np.frombuffer(entry[:8], np.int64)[0]), "zstd", asbytes=True)
            parts.append(np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(3, 8, -1).transpose(0, 2, 1)).view(np.int64)[:, :, 0])
        columns, owner, size = np.concatenate(parts, axis=1)
        order = np.lexsort((owner, size, columns))
        columns, owner, size = columns[order], owner[order], size[order]
        near = (columns[1:] == columns[:-1]) & (owner[1:] != owner[:-1]) & (100 * size[:-1] >= percent * size[1:])
        pairs = np.stack([owner[:-1][near], owner[1:][near]])
        pairs = np.unique(pairs, axis=1) if pairs.size else pairs
        return pa.table({"a": pairs[0], "b": pairs[1]})
    return run


def overlap_counts(sets: list[np.ndarray]) -> np.ndarray:
    """The product of the set by n-gram matrix with itself: shared n-grams of every two sets."""
    size = len(sets)
    grams, owner = np.concatenate(sets), np.repeat(np.arange(size), [len(s) for s in sets])
    order = np.argsort(grams, kind="stable")
    grams, owner = grams[order], owner[order]
    cuts = np.flatnonzero(np.append(True, grams[1:] != grams[:-1]))
    held = np.diff(np.append(cuts, len(grams)))
    total = np.zeros(size * size, np.int64)
    for n in np.unique(held[(held > 1) & (held <= 16)]).tolist():  # sparse columns, entry by entry
        rows = owner[cuts[held == n][:, None] + np.arange(n)]
        for i in range(n):
            for j in range(i + 1, n):
                np.add.at(total, rows[:, i] * size + rows[:, j], 1)
    total = total.reshape(size, size)
    total = total + total.T
    dense = np.flatnonzero(held > 16)
    for part in range(0, len(dense), 4096):  # full columns, one block at a time
        own = dense[part:part + 4096]
        block = np.zeros((size, len(own)), np.float32)
        block[owner[np.repeat(cuts[own], held[own]) + np.arange(held[own].sum()) - np.repeat(np.cumsum(held[own]) - held[own], held[own])],
              np.repeat(np.arange(len(own)), held[own])] = 1
        total += np.rint(block @ block.T).astype(np.int64)
    np.fill_diagonal(total, [len(s) for s in sets])
    return total


def _spanning_links(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the smallest id among the sets it is linked with directly or through others."""
    shared, sizes = overlap_counts(sets), np.array([len(s) for s in sets])
    linked = 100 * shared >= percent * (sizes[:, None] + sizes[None, :] - shared)
    label = ids.copy()
    while True:
        after = np.where(linked, label[None, :], np.iinfo(np.int64).max).min(axis=1)
        if (after == label).all():
            return label
        label = after


def _cluster_links(n: int, percent: int):
    """Links among the sets of each task, from the texts of their classes."""
    def run(table: pa.Table) -> pa.Table:
        tasks: dict[int, dict[int, np.ndarray]] = {}
        for batch, data, offsets in text_blocks(table.to_batches()):
            for task, own, grams in zip(batch.column("task").to_pylist(), batch.column("class").to_pylist(), _sets(data, offsets, n), strict=True):
                if _set_id(grams) == own:  # rows may share an id
                    tasks.setdefault(task, {})[own] = grams
        found = [np.zeros((2, 0), np.int64)]
        for sets in tasks.values():
            own = np.array(sorted(sets), np.int64)
            label = _spanning_links(own, [sets[k] for k in own.tolist()], percent)
            found.append(np.stack([own, label])[:, own != label])
        links = np.concatenate(found, axis=1)
        return pa.table({"a": links[0], "b": links[1]})
    return run


def _links(texts: DataFrame, n: int, percent: int) -> DataFrame:
    """Links found by comparing all sets of each task; several small tasks share one group.

    ``texts`` has one text for each class, with the tasks that need it.  Texts travel, as their sets are larger.
    """
    groups = 1 + (texts.agg(F.sum(F.size("tasks"))).first()[0] or 0) // GROUP_ROWS
    run = _cluster_links(n, percent)
    return texts.select(F.explode("tasks").alias("task"), "class", "text") \
        .groupBy(F.pmod("task", F.lit(groups)).alias("group")).applyInArrow(lambda t: run(t), "a long, b long")


def _by_class(tasks: DataFrame) -> DataFrame:
    return tasks.groupBy("class").agg(F.collect_set("task").alias("tasks"))


def link_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id it is linked with.

    Two documents are linked if 100 * shared n-grams >= ``percent`` * n-grams of either.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    rows = stored(_classes(texts, n))
    chain = _candidates(percent)
    pairs = _first_columns(texts, n, percent).groupBy("bucket").applyInArrow(lambda t: chain(t), "a long, b long")
    clusters = stored(connected_components(pairs, "a", "b"))
    wanted = rows.groupBy("class").agg(F.min("doc_id").alias("doc_id"))
    sizes = clusters.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    placed = stored(clusters.join(sizes, "component").select(
        F.col("node").alias("class"), "component", "blocks", F.pmod(F.xxhash64("node"), "blocks").cast("int").alias("block")))
    task = F.xxhash64("component", "block").alias("task")
    leaders = placed.filter("class = component AND blocks > 1") \
        .select("class", "component", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    # What is compared grows with the corpus, so it is never broadcast.  The texts found are stored for the second comparison.
    needed = _by_class(placed.select("class", task).unionByName(leaders.select("class", task))).join(wanted, "class")
    held = stored(texts.join(needed.hint("merge"), "doc_id").select("class", "text", "tasks"))
    found = stored(_links(held, n, percent))
    large = placed.filter("blocks > 1")
    if not large.isEmpty():
        # Rows not linked with the leader, in chunks, against every block of their cluster.
        joined = connected_components(found, "a", "b")
        apart = large.join(joined.withColumnRenamed("node", "class").withColumnRenamed("component", "label"), "class", "left") \
            .filter("class != component AND (label IS NULL OR label != component)").drop("label")
        chunks = apart.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("chunks"))
        apart = apart.join(chunks, "component").withColumn("chunk", F.pmod(F.xxhash64("class", F.lit(1)), "chunks").cast("int"))
        each = F.xxhash64("component", "block", "chunk").alias("task")
        blocks = large.join(chunks, "component").withColumn("chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
        spread = apart.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        # Stored, so that Spark knows its size before it would shuffle the texts for this join.
        again = stored(_by_class(blocks.select("class", each).unionByName(spread.select("class", each))))
        found = found.unionByName(_links(stored(held.drop("tasks").join(again, "class")), n, percent))

    groups = connected_components(found, "a", "b").withColumnRenamed("node", "class")
    named = rows.filter("class IS NOT NULL").groupBy("class").agg(F.min("doc_id").alias("first")) \
        .join(groups, "class", "left").withColumn("component", F.coalesce("component", "class"))
    least = named.groupBy("component").agg(F.min("first").alias("component_id"))
    return rows.join(named.join(least, "component").select("class", "component_id"), "class", "left") \
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
