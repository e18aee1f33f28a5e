"""Corpus operators against brute force, round trips and odd rows. All texts are made up for the tests."""

import gzip
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from seaframe.llm import (decontamination, languages, packing, pages, quality, sharding, toxicity,
                          vectors, warc)

TEXTS = "id long, text string, score string"  # a column whose name clashes with results


def some_texts():
    draw = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    rows = [[draw.choice(words) for _ in range(draw.randint(3, 90))] for _ in range(60)]
    for base in rows[:12]:
        for _ in range(6):
            copy = list(base)
            for _ in range(draw.randint(0, 3)):
                copy[draw.randrange(len(copy))] = draw.choice(words)
            rows.append(copy)
    texts = [" ".join(r) for r in rows] + [None, "", "  ", "one two", "ONE  two", "x " * 30_000]
    return [(i, t, "s") for i, t in enumerate(texts)]


def test_vector_links_equal_brute_force(spark):
    draw = np.random.default_rng(1)
    base = draw.standard_normal((40, 16))
    data = np.concatenate([base, base[:10] + 0.05 * draw.standard_normal((10, 16)), base[:5]])
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(data)]
    rows += [(100, None), (101, [0.0] * 16), (102, [float("nan")] * 16), (103, [None] * 16)]
    unit = data / np.linalg.norm(data, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    found = vectors.link_vectors(spark.createDataFrame(rows, "id long, v array<double>"), "id", "v").collect()
    assert {r["id"]: r["n_links"] for r in found} == {**dict(enumerate(links)), 100: 0, 101: 0, 102: 0, 103: 0}


def test_shards_are_even_gapless_and_reproducible(spark):
    df = spark.createDataFrame(some_texts() + some_texts()[:9], TEXTS).select("id", "text")
    runs = [sorted(map(tuple, sharding.shard_rows(x, ["id", "text"], 7, seed=1).select(
        "id", "shard", "slot").collect())) for x in (df, df.repartition(5))]
    assert runs[0] == runs[1]
    slots = {}
    for _, shard, slot in runs[0]:
        slots.setdefault(shard, []).append(slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_packing_keeps_every_token_once(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = some_texts() + [(900, "ÉTÉ, d'été! <|endoftext|> it's 12.5 ΣΑΣ", "s")]
    packed = packing.pack_documents(spark.createDataFrame(rows, TEXTS), "id", "text", file, 2, capacity=512).collect()
    tokenizer, ids, used = Tokenizer.from_file(file), {}, {}
    for r in sorted(packed, key=lambda r: r["start"]):
        assert r["start"] == len(ids.setdefault(r["id"], []))
        ids[r["id"]] += np.frombuffer(r["ids"], "<u4").tolist()
        used.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert ids == {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [2] for i, t, _ in rows}
    for pieces in used.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 512


def test_archives_round_trip(spark, tmp_root):
    rows = [(1, "http://a/", b"same"), (5, None, b"same"), (3, "http://b/", None), (4, "c", "é\r\n\r\nWARC/1.1".encode())]
    warc.write_archives(spark.createDataFrame(rows, "record_id long, uri string, payload binary"), f"{tmp_root}/w")
    found = {r["record_id"]: r for r in warc.read_archives(spark, f"{tmp_root}/w").collect()}
    assert {k: (r["record_type"], r["payload_bytes"], r["refers_to"]) for k, r in found.items()} == {
        "urn:page:1": ("revisit", 4, "urn:page:5"), "urn:page:5": ("response", 4, None),
        "urn:page:3": ("response", 0, None), "urn:page:4": ("response", len(rows[3][2]), None)}
    assert bytes(found["urn:page:4"]["payload"]) == rows[3][2]


@pytest.mark.parametrize("packed", [True, False])
def test_damaged_archive_is_salvaged(packed):
    records = [warc.record_bytes("u", f"r{i}", b"x" * 50 * i, warc.digest(b"x" * 50 * i), None, "2024-01-01T00:00:00Z")
               for i in range(5)]
    parts = [gzip.compress(r) if packed else r for r in records]
    data = bytearray(b"".join(parts))
    data[len(parts[0]) + len(parts[1]) + len(parts[2]) // 2] ^= 0xFF  # damaged on purpose
    found = list(warc.read_records(bytes(data)))
    assert [h["warc-record-id"] for _, h, _ in found if h] == ["<r0>", "<r1>", "<r3>", "<r4>"]
    assert [size for _, h, size in found if h is None] == [len(parts[2])]


def test_copied_passages_are_found(spark):
    draw = random.Random(5)
    text = lambda n: " ".join(f"t{draw.randrange(3000)}" for _ in range(n))
    items = [(i, text(12 + 4 * i)) for i in range(12)] + [(50, None), (51, "too short")]
    rows = [(i, f"{text(i)} {items[i][1].upper()}. {text(20)}", "s") for i in range(12)]
    rows += [(100 + i, text(200), "s") for i in range(20)] + [(200, None, "s"), (201, "", "s")]
    found = decontamination.find_passages(spark.createDataFrame(rows, TEXTS), "id", "text",
                                          spark.createDataFrame(items, "item long, words string"), "item", "words")
    assert sorted((r["id"], r["item"], r["first_word"]) for r in found.collect()) == [(i, i, i) for i in range(12)]


def test_edited_passages_equal_brute_force():
    draw = random.Random(8)
    words = lambda n: [f"t{draw.randrange(3000)}" for _ in range(n)]
    items = [words(n) for n in (7, 12, 15, 30, 49, 52, 59, 59, 100, 100)] + [words(6) * 9]
    texts = []
    for item in items * 12:
        copy = list(item)
        for _ in range(draw.randint(0, 2)):
            at = draw.randrange(len(copy))
            copy[at:at + draw.randint(0, 1)] = words(draw.randint(0, 1))
        texts.append(words(draw.randint(0, 9)) + copy + words(draw.randint(0, 9)))
    cut = lambda w: [tuple(w[k:k + 5]) for k in range(len(w) - 4)]
    sets = [set(cut(item)) for item in items]
    weight = lambda part: sum(np.log(1 + len(items) / max(1, sum(s in x for x in sets))) for s in part)
    expected = {}
    for i, text in enumerate(texts):
        own = cut(text)
        for j, item in enumerate(items):
            if sets[j].isdisjoint(own):
                continue
            n = len(item) - 4
            parts = [set(own[max(0, k):k + n]) for k in range(1 - n, len(own))]
            alike = max(weight(p & sets[j]) / weight(p | sets[j]) for p in parts)
            if alike > 0.8 - 1e-9:
                expected[i, j] = pytest.approx(alike, abs=1e-5)
    benchmark = decontamination.Benchmark(list(range(len(items))), [" ".join(x).encode() for x in items])
    found = benchmark.search([" ".join(x).encode() for x in texts])
    assert len(expected) > 60 and {(i, j): alike for i, j, _, alike in found} == expected


def test_network_gradients():
    network = toxicity.ToxicityNetwork(1)
    network.weights = {k: v.astype(float) for k, v in network.weights.items()}
    tokens = toxicity.read_tokens([b"some words of a first text", b"and others of one more", b"x"])
    place, _ = toxicity.window_places(tokens.bounds)
    labels = np.array([1.0, 0.0, 1.0])
    for name, slope in network.gradients(tokens, place, labels)[1].items():
        at, w = np.unravel_index(np.abs(slope).argmax(), slope.shape), network.weights[name]
        start, losses = w[at], []
        for step in (1e-3, -1e-3):
            w[at] = start + step
            losses.append(network.gradients(tokens, place, labels)[0])
        w[at] = start
        assert slope[at] == pytest.approx((losses[0] - losses[1]) / 2e-3, rel=1e-2)


def test_held_out_languages(spark, data_root):
    found = languages.document_languages(spark, f"{data_root}/sf0.01").where("held_out")
    truth = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").where("lang is not null")
    right = found.join(truth, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.98


def test_language_left_out_is_rejected_and_clean_texts_are_not(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").where("lang is not null and n_chars > 0")
    held = languages.held_out(4, 2)
    model = languages.train_languages(docs.where(~held & (F.col("lang") != "es")), "doc_id", "text", "lang")
    found = languages.identify_languages(docs.where(held | (F.col("lang") == "es")), ["doc_id", "lang"], "text", model)
    rejected = {r[0]: r[1] for r in found.groupBy(F.col("lang") == "es").agg(
        F.avg(F.col("rejected").cast("int"))).collect()}
    assert rejected[True] > 0.95 and rejected[False] < 0.03


def test_quality_agrees_with_labels(spark, data_root):
    found = quality.document_quality(spark, f"{data_root}/sf0.01")
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet").withColumnRenamed("quality", "label")
    right = found.join(labels, "doc_id").agg(F.avg((F.col("keep").cast("int") == F.col("label")).cast("int")))
    assert right.first()[0] > 0.95


def test_commonest_word_is_found_anywhere():
    words = [f"w{i}" if i % 3 != 1 else "same" for i in range(24)]
    assert quality.measures(" ".join(words).encode())[4] == 8 / 24


def test_main_text_leaves_page_furniture_out():
    page = """<html><head><title>t</title><style>p{}</style></head><body><nav><a>Home</a></nav>
      <div class="cookie-notice">We use</div><article><header><h1>Title &amp; more</h1></header><p>One <b>bold</b>
      word<br>here<p>Two<script>if (a < b) {}</script><div class=ad>Buy</div><ul><li>x<li>y</ul>
      <section id="comments"><p>Nice</section></article><footer>&copy;</footer></body></html>"""
    assert pages.main_text(page) == "Title & more\nOne bold word here\nTwo\nx\ny"
    assert pages.main_text("") == "" and pages.main_text("plain &lt;text") == "plain <text"


def test_less_than_signs_in_scripts_end_no_text():
    page = """<title>a <b</title><script>for(i=0;i<n;i++)f(i);</script><article><p>Kept</p></article>
      <style>a<b</style><svg><style>x<y</style></svg><script>i<n</SCRIPT ><article>Too</article><script>i<n"""
    assert pages.main_text(page) == "Kept\nToo"


def test_long_texts_that_differ_late_are_no_template(spark):
    same = "The station reports the state of the sea at the end of every day of the year, and this is day"
    rows = [(i, f"http://a.example/{i}", f"<body><p>{same} {i}</p></body>") for i in range(6)]
    found = pages.extract_text(spark.createDataFrame(rows, "id long, url string, html string"), ["id"], "url", "html")
    assert {r["id"]: r["text"] for r in found.collect()} == {i: f"{same} {i}" for i in range(6)}


def test_texts_on_every_page_of_a_host_are_template(spark):
    body = {"a": "<div>We use cookies</div>{}", "b": "<article>{}<div>Read more</div></article>",
            "c": "<div><h2>Offer</h2><p>Buy now</p></div>{}"}
    part = {"a": "<div>text {}</div>", "b": "<div>text {}</div>", "c": "<div><h2>head {0}</h2><p>text {0}</p></div>"}
    rows = [(f"{h}{i}", f"http://{h}.example/{i}", body[h].format("".join(part[h].format(f"{i}.{k}") for k in range(i % 3 + 1))))
            for h in body for i in range(7)]
    rows += [("a-", "http://a.example/", None)] + [(f"d{i}", f"http://d.example/{i}", "<p>One text") for i in range(6)]
    found = pages.extract_text(spark.createDataFrame(rows, "id string, url string, html string"), ["id"], "url", "html")
    lines = {h: ["head {0}", "text {0}"] if h == "c" else ["text {0}"] for h in body}
    assert {r["id"]: r["text"] for r in found.collect()} == {
        f"{h}{i}": "\n".join(x.format(f"{i}.{k}") for k in range(i % 3 + 1) for x in lines[h])
        for h in body for i in range(7)} | {"a-": ""} | {f"d{i}": "One text" for i in range(6)}
