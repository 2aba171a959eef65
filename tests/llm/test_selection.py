"""Personal data, hard negatives, radix ranks and resampling against plain versions.  All data is made up for these tests."""

import hashlib
import math
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from retailstar.llm import hard_negatives, importance_sampling, jobs, personal_data, radix_ranks

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(?:\.[0-9]+){3}",
    "card": r"[0-9](?:[ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def plain_spans(text):
    def valid(kind, found):
        digits = [int(c) for c in found if c in "0123456789"]
        if kind == "ip":
            return all(int(part) <= 255 for part in found.split("."))
        if kind == "card":
            twice = [2 * d - 9 * (d > 4) for d in digits[-2::-2]]
            return 13 <= len(digits) <= 19 and (sum(twice) + sum(digits[::-2])) % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15
    return [(kind, *m.span()) for kind, pattern in PATTERNS.items() for m in re.finditer(pattern, text) if valid(kind, m[0])]


def test_base_spans_equal_plain_patterns():
    rng = random.Random(3)
    for _ in range(20_000):
        text = "".join(rng.choices("0123456789.@+- ()aé%", [2] * 10 + [6, 3, 2, 2, 3, 1, 1, 4, 1, 1], k=rng.randint(0, 50)))
        assert personal_data.find_spans(text)[0] == plain_spans(text), text


@pytest.mark.parametrize("text, kind, found", [
    ("mail jürgen.k@müller-web.example now", "email", "jürgen.k@müller-web.example"),
    ("write to ann.b (at) web (dot) example please", "email", "ann.b (at) web (dot) example"),
    ("order 77 4111111111111111 paid", "card", "4111111111111111"),
    ("Telefon: 030 5550 1234.", "phone", "030 5550 1234"),
    ("IBAN: GB82 WEST 1234 5698 7654 32.", "account", "GB82 WEST 1234 5698 7654 32"),
    ("Account no. 12345678, thanks", "account", "12345678"),
    ("ftp://ann:pw1@web.example/x", "login", "ann:pw1"),
    ('token = "ab12cd34ef56ab78"', "secret", "ab12cd34ef56ab78"),
])
def test_surroundings_give_more_spans(text, kind, found):
    assert (kind, text.index(found), text.index(found) + len(found)) in personal_data.find_spans(text)[1]


def test_plain_prose_has_no_spans():
    text = "In 2024, at 10:30, we sold 1,234 units at 3.5 % more. See chapter 4.2 on the account of tokens."
    assert personal_data.find_spans(text) == ([], [])


@pytest.mark.parametrize("unit", ["1", "1.", "a@", "+1 ", "1 ", "a", " at ", "token=", "é@a.b"])
def test_long_texts_take_linear_time(unit):
    start = time.monotonic()
    personal_data.find_spans(unit * (1_000_000 // len(unit)))
    assert time.monotonic() - start < 20


def test_personal_data_table(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, "a@b.example 10.0.0.1", "x"), (3, "a@b.example 10.0.0.1", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    found = {r["doc_id"]: r for r in personal_data.find_personal_data(docs).collect()}
    assert found[3]["spans"] == "email:0:11,ip:12:20"
    assert found[1]["base_sha256"] == found[2]["base_sha256"] == hashlib.sha256(b"").hexdigest()
    assert [r["text"] for r in personal_data.redact(docs).collect()] == [None, "", "<email> <ip>", "<email> <ip>"]
    assert personal_data.find_personal_data(docs.limit(0)).count() == 0


def plain_negatives(rows):
    rows = [(i, label, np.floor(256 * np.array(v, float))) for i, v, label in rows]
    found = set()
    for i, label, vector in rows:
        if i % 5:
            continue
        scored = sorted((-int(vector @ v), j, other) for j, other, v in rows if j != i)
        for top, positive, _ in [r for r in scored if r[2] == label][:5]:
            fit = [(s, j) for s, j, other in scored if other != label and 50 * -top <= 100 * -s <= 95 * -top][:3]
            found |= {(i, positive, k + 1, j, -top, -s) for k, (s, j) in enumerate(fit)}
    return found


@pytest.mark.parametrize("group_rows", [1 << 17, 40])
def test_negatives_equal_brute_force(spark, monkeypatch, group_rows):
    """Clusters, many equal vectors and ties; small groups split leaves and anchors."""
    monkeypatch.setattr(hard_negatives, "GROUP_ROWS", group_rows)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(6, 8))
    vectors = [centres[i % 6] + rng.normal(size=8) * (0.1 if i % 2 else 0.5) for i in range(400)] + [centres[0]] * 200
    rows = [(i, [float(x) for x in v], int(rng.integers(0, 4))) for i, v in enumerate(vectors)]
    odd = [(None, [1.0], 1), (9001, None, 1), (9002, [1.0, None], 1), (9003, [float("nan")], 1), (9004, [float("inf")], 1), (9005, [1.0], None)]
    table = spark.createDataFrame([(*r, 0) for r in rows + odd + rows[:50]], "vec_id long, embedding array<double>, label int, rank int")
    found = [tuple(r) for r in hard_negatives.mine(table, F.col("vec_id") % 5 == 0).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_negatives(rows)


def test_far_leaves_are_left_out():
    """Two distant clusters: anchors of one reach no leaf of the other."""
    rng = np.random.default_rng(5)
    rows = np.concatenate([rng.integers(90, 110, (500, 4)), rng.integers(-110, -90, (500, 4))])
    form = hard_negatives._Format(4, float((rows ** 2).sum(1).max()))
    rows = rng.permutation(rows).astype(form.exact)
    tree = hard_negatives._Tree(form, rows[:300], 16)
    ranges = np.full((2, len(tree.nodes), hard_negatives.FANOUT, hard_negatives.FANOUT), np.inf)
    leaf = tree.place(rows, ranges)
    tree.near, tree.far = ranges[0], -ranges[1]
    own = rows[:1]
    anchor, reached = tree.reach(own, np.array([30_000]), np.array([60_000]))
    near = set(leaf[(rows @ own[0]) >= 30_000])
    assert near <= set(reached.tolist()) and len(reached) <= tree.leaves * 0.6


def test_negatives_of_empty_tables(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert hard_negatives.mine(none, F.lit(True)).count() == 0
    one = spark.createDataFrame([(5, [1.0], 1)], "vec_id long, embedding array<float>, label int")
    assert hard_negatives.mine(one, F.lit(True)).count() == 0


@pytest.mark.parametrize("block_bits", [17, 5])
def test_ranks_are_the_sorted_places(spark, monkeypatch, block_bits):
    monkeypatch.setattr(radix_ranks, "BLOCK_BITS", block_bits)
    rng = random.Random(1)
    rows = [(rng.choice([7, 7, 7, -3, 2 ** 62, None]), k if k % 50 else None) for k in range(-300, 300)]
    found = radix_ranks.with_ranks(spark.createDataFrame(rows, "a long, b long"), F.col("a"), F.col("b")).orderBy("place").collect()
    assert [r["place"] for r in found] == list(range(600))
    assert [(r["a"], r["b"]) for r in found] == sorted(rows, key=lambda r: [(x is None, x or 0) for x in r])
    same = radix_ranks.with_ranks(spark.createDataFrame([(1,)] * 9, "a long").repartition(4), F.col("a")).collect()
    assert sorted(r["place"] for r in same) == list(range(9))
    assert radix_ranks.with_ranks(spark.createDataFrame([], "a long"), F.col("a")).count() == 0


def test_resampling_equals_plain_version(spark):
    rng = random.Random(8)
    texts = [" ".join(rng.choices(["Alpha", "beta", "gämma", "x1", "d-e", "ΣΑΣ"], k=rng.randint(0, 60))) for _ in range(300)]
    rows = [*enumerate(texts), (300, None), (301, ""), (302, "beta " * 30_000)]
    target = ["beta x1 beta", None, "gämma"]
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

    def buckets(text):
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        return [zlib.crc32(w.encode()) % 10_000 for w in word.findall(lower)]

    s, t = (Counter(b for x in group for b in buckets(x)) for group in ([x for _, x in rows], target))
    expected = {}
    for i, text in rows:
        gains = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000)))) for b in buckets(text)]
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gains) // len(gains) if gains else 0
        expected[i] = [len(gains), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), None]
    able = sorted((-e[2], i) for i, e in expected.items() if e[0] >= 20)
    for rank, (_, i) in enumerate(able[:len(able) * 10 // 100]):
        expected[i][3] = rank + 1
    docs = spark.createDataFrame([(i, x, 1) for i, x in rows], "doc_id long, text string, place int")
    found = importance_sampling.resample(docs, spark.createDataFrame([(x,) for x in target], "text string")).collect()
    assert {r["doc_id"]: [r["n_features"], r["weight"], r["score"], r["rank"]] for r in found} == expected
    assert importance_sampling.resample(docs.limit(0), docs.limit(0)).count() == 0


def test_counts_by_kind(spark, data_root):
    source = f"{data_root}/sf0.001"
    texts = {r["doc_id"]: plain_spans(r["text"] or "") for r in spark.read.parquet(f"{source}/documents.parquet").collect()}
    found = jobs.document_personal_data(spark, source).collect()
    assert {r["doc_id"]: [r[f"n_{kind}"] for kind in PATTERNS] for r in found} == {
        i: [sum(span[0] == kind for span in spans) for kind in PATTERNS] for i, spans in texts.items()}
    assert {r["doc_id"]: r["base_sha256"] for r in found} == {
        i: hashlib.sha256(",".join(f"{k}:{a}:{b}" for k, a, b in spans).encode()).hexdigest() for i, spans in texts.items()}
