"""Each text operator against a brute-force version, an exact round trip or held-out accuracy.

All texts are made up for these tests.
"""

import hashlib
import os
import re
import time
from collections import Counter

import numpy as np
import pytest

from retailstar.llm import (
    decontamination, host_trust, jaccard_join, language_id, length_packing, page_text, quality_classifier, quality_rules,
    suffix_dedup, token_lengths, web_archive,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, score string, spans int"  # two columns clash with names the operators use


def frame(spark, rows, schema=SCHEMA):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in rows], schema)


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(4)
    base = [f"word{k}" for k in range(70)]
    rows = [(0, None), (1, ""), (2, " \n\t"), (3, "a b"), (4, "A b"), (5, "é" * 60), (6, "=" * 260), (7, "-" * 130 + "z"),
            (8, "la " * 2000), (9, "one\ntwo\none\n\n"), (10, "x" * 99)]
    for i in range(11, 120):
        words = list(base) if i % 3 else [f"w{rng.integers(0, 4000)}" for _ in range(60)]
        for _ in range(rng.integers(0, 4)):
            words[rng.integers(0, 60)] = f"new{rng.integers(0, 9)}"
        rows.append((i, " ".join(words)))
    return rows


def test_text_measures(spark, texts):
    def expected(text):
        words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        repeated = {k for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for k in range(i, i + 8)}
        return len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)

    found = quality_rules.score_quality(frame(spark, texts)).collect()
    assert {r["doc_id"]: (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) for r in found} \
        == {i: expected(t) for i, t in texts}
    assert not any(r["kept"] for r in found if r["base_failed"])
    assert quality_rules.score_quality(frame(spark, [])).count() == 0


def test_language_is_found_on_new_texts(spark):
    rng = np.random.default_rng(1)
    stems = {"aa": ["tion", "ing", "the", "er"], "bb": ["keit", "ung", "sch", "ein"]}
    rows = [(i, " ".join("".join(rng.choice(stems[k], 3)) for _ in range(40)), k) for i in range(60) for k in stems]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    languages, slots = language_id.train_filters(docs.filter("doc_id < 40"))
    found = language_id.identify(docs.filter("doc_id >= 40"), languages, slots).collect()
    assert all(r["lang"] == r["lang_pred"] and 0 <= r["score"] <= 1 for r in found)
    odd = spark.createDataFrame([(1, None, None), (2, "12 !", None)], docs.schema)
    assert [r["lang_pred"] for r in language_id.identify(odd, languages, slots).collect()] == ["und", "und"]


def test_quality_classifier_on_held_out_texts(spark):
    rng = np.random.default_rng(2)
    words = [f"{a}{b}" for a in ("the", "ran", "lo", "mi") for b in ("ta", "ne", "sol", "ker")]
    rows = [(i, " ".join(w.upper() + "!!" if i % 4 == 0 else w for w in rng.choice(words, 50)), int(i % 4 != 0)) for i in range(400)]
    docs = frame(spark, [r[:2] for r in rows] + [(900, None), (901, "")])
    labels = spark.createDataFrame([(i, q) for i, _, q in rows if i < 300] + [(None, 1), (5, None)], "doc_id long, quality int")
    vectors, net = quality_classifier.train(docs, labels)
    found = {r["doc_id"]: r for r in quality_classifier.score(docs.select("doc_id", "text"), vectors, net).collect()}
    assert len(found) == 402 and all(0 <= r["score"] <= 1 for r in found.values())
    assert np.mean([found[i]["predicted"] == q for i, _, q in rows if i >= 300]) > 0.95
    assert quality_classifier.keep_good(docs, vectors, net).columns == docs.columns


def test_quality_comes_from_word_vectors_alone(spark, monkeypatch):
    """Repeated words are told from mixed ones; without vectors all texts look alike."""
    rng = np.random.default_rng(3)
    words = [f"{a}{b}" for a in ("the", "ran", "lo", "mi") for b in ("ta", "ne", "sol", "ker")]
    rows = [(i, " ".join(np.repeat(rng.choice(words, 5), 10) if i % 4 == 0 else rng.choice(words, 50)), int(i % 4 != 0)) for i in range(400)]
    docs = frame(spark, [r[:2] for r in rows])
    labels = spark.createDataFrame([(i, q) for i, _, q in rows if i < 300], "doc_id long, quality int")

    def scores():
        vectors, net = quality_classifier.train(docs, labels)
        return {r["doc_id"]: r["score"] for r in quality_classifier.score(docs.select("doc_id", "text"), vectors, net).collect()}

    found = scores()
    assert np.mean([(found[i] >= 0.5) == q for i, _, q in rows if i >= 300]) > 0.95
    none = np.zeros((quality_classifier.WORD_SLOTS, quality_classifier.DIMENSIONS + 1), np.float32)
    monkeypatch.setattr(quality_classifier, "context_vectors", lambda *_: none)
    assert len({round(x, 6) for x in scores().values()}) == 1


def test_pooling_does_not_depend_on_how_texts_lie_together():
    rng = np.random.default_rng(6)
    texts = [b"", b"one", b"a b " * 40_000, b" ", b"one two, TWO 3", b"x y z " * 9_000]
    vectors = rng.normal(size=(quality_classifier.WORD_SLOTS, quality_classifier.DIMENSIONS + 1)).astype(np.float32)
    whole = quality_classifier._features(np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)]), vectors)
    for text, row in zip(texts, whole, strict=True):
        alone = quality_classifier._features(np.frombuffer(text, np.uint8), np.array([0, len(text)]), vectors)[0]
        assert np.allclose(alone, row, atol=1e-3)
        slots, _ = quality_classifier._tokens(np.frombuffer(text, np.uint8), np.array([0, len(text)]))
        if len(slots):
            v, w = vectors[slots, :-1].astype(float), vectors[slots, -1:]
            assert np.allclose(row, np.r_[(v * w).sum(axis=0), (v[1:] * v[:-1]).sum(axis=0)] / len(slots), atol=1e-3)


def test_repeated_strings_are_removed_exactly(spark, texts):
    seen, expected = set(), {}
    for i, text in sorted(texts):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - 99):
            if data[k:k + 100] in seen:
                gone[k:k + 100] = True
            seen.add(data[k:k + 100])
        expected[i] = (len(data), int(gone.sum()), np.frombuffer(data, np.uint8)[~gone].tobytes())
    found = suffix_dedup.remove_repeats(frame(spark, texts)).collect()
    assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], bytes(r["kept"])) for r in found} == expected
    assert suffix_dedup.remove_repeats(frame(spark, [])).count() == 0


@pytest.mark.parametrize("block_rows", [1024, 16])
def test_near_duplicate_groups(spark, texts, monkeypatch, block_rows):
    monkeypatch.setattr(jaccard_join, "BLOCK_ROWS", block_rows)
    sets = {}
    for i, text in texts:
        words = WORD.findall((text or "").lower() if text != "é" * 60 else text)
        sets[i] = {tuple(words[k:k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for i, a in sets.items():
            for j, b in sets.items():
                if i != j and a and 100 * len(a & b) >= 85 * len(a | b) and group[i] > group[j]:
                    group[i], changed = group[j], True
    found = jaccard_join.link_documents(frame(spark, texts), n=4, percent=85).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {i: (len(s), group[i]) for i, s in sets.items()}


def test_ngrams_shared_by_chance_make_no_candidates(spark):
    rng = np.random.default_rng(5)
    texts = [" ".join(rng.choice(list("abcdefghijklmno"), 120)) for _ in range(900)]  # any two share an n-gram with odds of one in four
    edited = [t + " p" for t in texts[:30]]
    docs = frame(spark, enumerate(texts + edited)).select("doc_id", "text")
    chain = jaccard_join._candidates(85)
    pairs = jaccard_join._first_columns(docs, 4, 85).groupBy("bucket").applyInArrow(lambda t: chain(t), "a long, b long").distinct()
    assert 30 <= pairs.count() <= 60


def test_benchmark_passages_are_found_with_edits(spark):
    rng = np.random.default_rng(3)
    make = lambda n: " ".join("".join(rng.choice(list("abcdefghijklmnop"), 5)) for _ in range(n))
    items = [(k, make(25)) for k in range(8)] + [(50, None), (51, "ab")]
    changed = items[3][1].replace(items[3][1].split()[4], "other").upper()
    docs = [(0, make(200) + "\n" + items[0][1] + " " + make(9)), (1, make(300)), (2, make(30) + " - " + changed), (3, None), (4, "")]
    found = decontamination.find_passages(frame(spark, docs), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(0, 0), (2, 3)}
    place = next(r for r in found if r["doc_id"] == 0)
    assert items[0][1][10:-10] in docs[0][1][place["first_byte"]:place["end_byte"]]


def test_excerpts_of_benchmark_items_are_found(spark):
    rng = np.random.default_rng(8)
    make = lambda n: " ".join("".join(rng.choice(list("abcdefghijklmnop"), 5)) for _ in range(n))
    items = [(k, make(60)) for k in range(60)]
    docs = [(k, make(40) + " " + text[(at := int(rng.integers(0, 250))):at + 100] + " " + make(40)) for k, text in items]
    docs += [(100 + k, make(40) + " " + text[30:70] + " " + make(40)) for k, text in items]  # too short to count
    found = decontamination.find_passages(frame(spark, docs), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(k, k) for k in range(60)}


def test_token_counts_and_batches(spark, texts):
    rows = [*texts, (500, "it's  “odd”\n\n text \x01 ×÷ Ωmega "), (501, " lead"), (502, "don't stop "), (503, "Été à 3,50 €")]
    counter = token_lengths.TokenCounter(os.path.join(os.environ["TOKENIZER_DIR"], token_lengths.VOCABULARY))
    lengths = token_lengths.token_lengths(frame(spark, rows))
    expected = {i: len(counter.encoding.encode_ordinary(t or "")) for i, t in rows}
    assert {r["doc_id"]: r["n_tokens"] for r in lengths.collect()} == expected
    packed = length_packing.pack(lengths, sequence_length=256, buckets=4, batch_tokens=1024).toPandas()
    assert packed.groupby("doc_id")["n_tokens"].sum().to_dict() == {i: n for i, n in expected.items() if n}
    assert (packed["n_tokens"] <= packed["bucket_length"]).all()
    assert (packed.groupby("batch_id")["bucket_length"].sum() <= 1024).all()


def test_bucket_lengths_have_least_padding():
    histogram = {3: 5, 4: 1, 9: 2, 10: 7, 20: 1}
    padding = lambda bounds: sum(n * (min(b for b in bounds if b >= k) - k) for k, n in histogram.items())
    best = min(padding([a, b, 20]) for a in histogram for b in histogram)
    assert padding(length_packing.bucket_lengths(histogram, 3)) == best
    assert length_packing.bucket_lengths({}, 3) == []


def test_archive_round_trip(spark):
    page = "<p>" + "é text " * 30
    rows = [(4, "http://a.example/x", page), (2, None, page), (9, "http://b.example/ y\n", "short"), (10, "u", "short"), (11, "u", None), (None, "u", page)]
    index, folder = web_archive.archive_pages(spark.createDataFrame(rows, "page_id long, url string, html string"))
    found = web_archive.read_records(index, folder).collect()
    assert {(r["page_id"], r["record_type"], r["refers_to"]) for r in found} == {
        (4, "revisit", 2), (2, "response", None), (9, "response", None), (10, "response", None), (11, "response", None), (None, "response", None)}
    for r in found:
        payload = (dict((i, h) for i, _, h in rows)[r["page_id"]] or "").encode()
        assert (r["payload_bytes"], r["payload_digest"]) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert r["payload"] is None if r["record_type"] == "revisit" else bytes(r["payload"]) == payload


def test_main_text():
    page = ("<html><head><title>t</title><script>if (a<b) x('</p>')</script></head><body><nav><ul><li><a href='/'>Menu</a></li></ul></nav>"
            "<div class='ad'>Buy now</div><article><h1>Head &amp; line</h1><p>First  part\n here.<p>No.</p><aside>Aside</aside>"
            "<p>" + "Long text. " * 20 + "</p><section class='comments'><p>Me too</p></section></article><footer>&copy; me</footer></body></html>")
    assert page_text.main_text(page) == "Head & line\nFirst part here.\nNo.\n" + ("Long text. " * 20).strip()
    assert [page_text.main_text(p) for p in (None, "", "<div></div>")] == ["", "", ""]
    plain = "<div><a href='/'>Home</a></div>" * 4 + "<div>" + "Body text here. " * 20 + "</div><div>Ok.</div><div>" + "More text. " * 20 + "</div>"
    assert page_text.main_text(plain).split("\n")[1] == "Ok." and "Home" not in page_text.main_text(plain)


def test_main_text_beside_an_article_and_short_borders():
    body = "Long text here. " * 30
    teaser = "<article class='card'><h3><a href='/'>More</a></h3><p>Win a bike.</p></article>"
    page = teaser + "<div><a href='/'>Home</a></div><div><h1>Title</h1><p>By me</p><p>" + body + "</p><p>" + body + "</p><p>The end.</p></div><div>(c) me</div>"
    assert page_text.main_text(page) == "\n".join(["Title", "By me", body.strip(), body.strip(), "The end."])
    assert page_text.main_text("<h1>Title</h1><div><p>" + body + "</p></div>") == "Title\n" + body.strip()
    short = "<article><h1>Title</h1><p>Brief.</p></article><div>Some words about us.</div>"
    assert page_text.main_text(short) == "Title\nBrief."
    assert page_text.main_text("<article><a href='/'>All of it is a link</a></article><div>Ad</div>") == "All of it is a link"


@pytest.mark.parametrize("opening", [
    "<article class='post comments-open'>", "<div class='content with-sidebar'>", "<div class='no-sidebar'>", "<div id=x class=has-header>",
    "<article class='widget'>", "<div class='widget'>", "<div data-role='banner'>"])
def test_names_that_do_not_make_an_aside(opening):
    body = "Long text here. " * 30
    page = f"<body>{opening}<div class='entry-header'><h1>Title</h1></div><p>{body}</p><div class='comment-list'><p>{body[:200]}</p></div>"
    assert page_text.main_text(page) == "Title\n" + body.strip()


def test_url_rules_and_distrust(spark):
    rules = {"bad.example/": "block", "good.example/en/": "allow"}
    link = "<a href='http://{}/x'>x</a>".format
    rows = [(1, "http://A.bad.example/q?x=/en/", None), (2, "https://good.example/en/1#t", link("fine.example")), (3, "http://farm.example/", link("a.bad.example")),
            (4, "http://fine.example/p", None), (5, None, None), (6, "no scheme", "")]
    found = {r["page_id"]: r for r in host_trust.judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string"), rules).collect()}
    assert {i: r["verdict"] for i, r in found.items()} == {1: "block", 2: "allow", 3: "block", 4: "allow", 5: "allow", 6: "allow"}
    assert (found[1]["host"], found[1]["path"], found[1]["rule"]) == ("a.bad.example", "/q", "bad.example/")
    assert (found[5]["host"], found[6]["path"], found[6]["rule"]) == ("", "", None)


def test_one_stray_link_does_not_block_a_host(spark):
    link = "<a href='http://{}/x'>x</a>".format
    rows = [(0, "http://bad.example/", None), (1, "http://clean.example/", "".join(link(f"h{k}.example") for k in range(9)) + link("bad.example")),
            (2, "http://far.example/", link("clean.example")), (3, "http://farm.example/", link("bad.example") * 9 + link("h1.example")),
            (4, "http://ring.example/", link("farm.example"))]
    found = host_trust.judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string"), {"bad.example/": "block"}).collect()
    assert {r["page_id"]: r["verdict"] for r in found} == {0: "block", 1: "allow", 2: "allow", 3: "block", 4: "block"}


def test_links_to_hosts_without_pages_count(spark):
    link = "<a href='http://{}'>x</a>".format
    rows = [(1, "http://farm.example/", link("unseen.bad.example/x")), (2, "http://hub.example/", link("good.example/en/1")), (3, "http://other.example/", link("good.example/de/1"))]
    rules = {"bad.example/": "block", "good.example/en/": "allow"}
    found = host_trust.judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string"), rules).collect()
    assert {r["page_id"]: r["verdict"] for r in found} == {1: "block", 2: "allow", 3: "allow"}


def test_forms_and_quotes_do_not_hide_the_article():
    body = ("Long text here. " * 30).strip()
    assert page_text.main_text(f"<body><form action='/'><nav>Home</nav><h1>Title</h1><div><p>{body}</p></div><input></form>") == f"Title\n{body}"
    assert page_text.main_text(f"<div><p>{body}</p></div><form><label>Your name and your mail address</label></form>") == body
    assert page_text.main_text(f"<p title=it's>Title</p><p>{body}</p><p>Don't.</p>").endswith(f"{body}\nDon't.")


@pytest.mark.parametrize("unit", ["<a ", "<div>x", "<a x=\"", "<div class=ad>x ", "</section><div>", "<!", "<article>x<form>y"])
def test_a_megabyte_of_broken_markup_is_read_in_seconds(unit):
    start = time.monotonic()
    page_text.main_text(unit * (1_000_000 // len(unit)))
    assert time.monotonic() - start < 20


def test_window_sums_decide_within_a_page():
    """Short lines far from the long text are left out, on both sides."""
    body = ("Long text here. " * 30).strip()
    far = "<div><p>Few words.</p></div>"
    assert page_text.main_text(far * 5 + f"<section><div><p>{body}</p></div></section>" + far * 5) == body


def test_languages_without_labelled_rows(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, None, None)], "doc_id long, text string, lang string")
    for rows in (docs, docs.limit(0)):
        languages, slots = language_id.train_filters(rows)
        found = language_id.identify(docs, languages, slots).collect()
        assert [(r["lang_pred"], r["score"]) for r in found] == [("und", 0.0), ("und", 0.0)]
