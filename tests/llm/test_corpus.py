"""Corpus operators against brute force on small rows made up for the test."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from roadlens.llm.html_text import render_pages, visible_text
from roadlens.llm.mixing import mix_sources, mixed_documents
from roadlens.llm.neighbours import nearest_neighbours
from roadlens.llm.quality_model import fit_quality_model, learning_rows, score_quality, train_quality_model
from roadlens.llm.quality_rules import apply_quality_rules, bucket_count, passing_documents
from roadlens.llm.sharding import shard_documents
from roadlens.llm.simhash import fingerprint, one_of_each_group, simhash_groups

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(7)
    words = [f"w{i}" for i in range(300)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 200))) for _ in range(150)]
    texts += [t + " end" for t in texts[:40]] + [texts[5]] * 60
    texts += [None, "", " \n\t", "one", "a b\na b\n\na b", "x " * 3000, "é\x0bÜ\x0c|<*>"]
    rows = [(i, t, [None, "a", "b", "c"][min(i % 7, 3)], 1) for i, t in enumerate(texts)] + [(None, "no id", None, 1), (4, texts[4], "a", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size int").repartition(4).cache()


def test_fingerprint_by_its_definition():
    text = "The QUICK brown fox\tjumps over É lazy dog the quick brown fox"
    words = re.sub("[A-Z]", lambda m: m[0].lower(), text).split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]), 42) for i in range(len(words) - 3)]
    assert fingerprint(text, 4) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert fingerprint(" \n", 4) == fingerprint(None, 4) == 0
    assert fingerprint("A b", 4) == xxhash.xxh64_intdigest("a b", 42) == fingerprint("a  b", 4)


@pytest.mark.parametrize("distance", [0, 4, 7])
def test_simhash_groups_lose_no_link(docs, distance):
    rows = simhash_groups(docs, distance=distance).collect()
    bits = np.array([r.bits for r in rows], np.int64).view(np.uint64)
    near = np.bitwise_count(bits[:, None] ^ bits[None]) <= distance
    group = list(range(len(rows)))
    for _ in rows:
        new = [min(group[j] for j in np.flatnonzero(near[i])) for i in range(len(rows))]
        if new == group:
            break
        group = new
    least = defaultdict(lambda: 1 << 60)
    for g, r in zip(group, rows):
        least[g] = min(least[g], 1 << 60 if r.doc_id is None else r.doc_id)
    assert all(r.component_id == least[g] or least[g] == 1 << 60 for g, r in zip(group, rows))
    assert len(rows) == docs.count()


def test_one_document_of_each_group_stays(docs):
    groups = {r.component_id for r in simhash_groups(docs).where("component_id is not null").collect()}
    kept = one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.where("doc_id is not null").collect()) == sorted(groups)


def test_unrelated_texts_with_one_id_both_stay(spark):
    unlike = ["a b c d e f g h", "one two three four five six seven", "red green blue white black pink"]
    rows = spark.createDataFrame([(1, unlike[0]), (1, unlike[1]), (2, unlike[0]), (2, unlike[2])], "doc_id long, text string")
    assert sorted(map(tuple, one_of_each_group(rows).collect())) == [(1, unlike[0]), (1, unlike[1]), (2, unlike[2])]


def test_rule_counts(docs):
    def counts(text):
        text = text or ""
        words = WORD.findall(text)
        runs = list(zip(words, words[1:], words[2:]))
        often = Counter(runs)
        covered = {j for i, r in enumerate(runs) if often[r] > 1 for j in (i, i + 1, i + 2)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)

    rows = apply_quality_rules(docs).collect()
    assert len(rows) == docs.count()
    for r in rows:
        found = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
        assert found == counts(r.text)
        assert r.base_failed == (found[0] < 50 or 100 * found[4] > 50 * found[0])
    assert apply_quality_rules(docs.limit(0)).count() == 0


def test_rules_reject_what_trusted_texts_lack(spark):
    rng = random.Random(2)
    good = [" ".join(rng.choices("the of and to in is it was for on".split(), k=80)) for _ in range(60)]
    bad = [" ".join(f"{w}|{i}" for i, w in enumerate(rng.choices("abc", k=80))) for _ in range(6)]
    rows = apply_quality_rules(spark.createDataFrame([(t, t in bad) for t in good + bad], "text string, bad boolean"), trusted=~F.col("row.bad")).collect()
    assert all(r.kept != r.bad for r in rows if not r.base_failed)


def test_log_ratios_by_their_definition(docs):
    buckets, rows = 64, docs.collect()

    def hashed(*parts):
        value = 42
        for part in parts:
            value = xxhash.xxh64_intdigest(part.encode(), value)
        return value % buckets

    grams = []
    for r in rows:
        words = WORD.findall(r.text or "")
        grams.append([hashed(a[-2:], b[-2:]) for a, b in zip(words, words[1:])])
    every = Counter(g for own in grams for g in own)
    good = Counter(g for own, r in zip(grams, rows) if r.source == "a" for g in own)
    smooth = (every.total() + buckets) / (good.total() + buckets)
    expected = [(str(r.doc_id), r.text or "", np.mean([np.log((good[g] + 1) / (every[g] + 1) * smooth) for g in own]) if own else 0) for r, own in zip(rows, grams)]
    found = apply_quality_rules(docs, trusted=F.col("row.source") == "a", buckets=buckets, threshold=0.01).collect()
    by_text = {(i, t): x for i, t, x in expected}
    for r in found:
        assert r.log_ratio == pytest.approx(by_text[str(r.doc_id), r.text or ""], abs=1e-6)
        assert r.kept == (not r.base_failed and r.log_ratio >= 0.01)
    assert len({round(r.log_ratio, 6) for r in found}) > 100
    assert passing_documents(docs).columns == docs.columns


def test_buckets_grow_with_the_corpus(spark):
    one = spark.createDataFrame([("word " * 2000,)], "text string")
    sizes = [bucket_count(spark.range(n).crossJoin(one)) for n in (1, 16, 256)]
    assert sizes[1] == 4 * sizes[0] and sizes[2] == 16 * sizes[0] and bucket_count(one.limit(0)) == 1


def test_scripts_without_capitals_are_kept(spark):
    rng = random.Random(8)
    scripts = {"latin": "abdeghilmnorstu", "arabic": "ابتثجحدرسعفقلمنهوي", "hindi": "कखगघचजटडतदनपबमयरलवसह"}
    vocabulary = {name: ["".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(400)] for name, letters in scripts.items()}
    rows = [(name, " ".join(rng.choices(words, k=120)).capitalize()) for name, words in vocabulary.items() for _ in range(90 if name == "latin" else 30)]
    rows += [("junk", " | ".join(rng.choices(vocabulary["latin"], k=120))) for _ in range(20)]
    found = apply_quality_rules(spark.createDataFrame(rows, "kind string, text string")).groupBy("kind").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()
    assert {r.kind: r.kept for r in found} == {"latin": 1, "arabic": 1, "hindi": 1, "junk": 0}


def test_mix_meets_its_targets(docs):
    rows = mix_sources(docs).collect()
    source = {r.doc_id: r.source for r in docs.collect()}
    total, taken = sum(r["size"] for r in rows), Counter()
    for r in rows:
        taken[source[r.doc_id]] += r.taken
        assert r.taken <= 3 * r["size"]
    targets = {source[r.doc_id]: r.target for r in rows}
    assert sum(targets.values()) == pytest.approx(total)
    assert all(abs(taken[s] - t) <= 3 for s, t in targets.items())
    assert sorted(map(str, mix_sources(docs.repartition(9)).collect())) == sorted(map(str, rows))
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    found = Counter()
    for r in mixed.collect():
        found[r.source] += len(WORD.findall(r.text))
    assert found == +taken
    assert mix_sources(docs.limit(0)).count() == 0


def test_shards_are_even_and_whole(docs):
    rows = shard_documents(docs, shards=4).collect()
    shards = defaultdict(list)
    for r in rows:
        shards[r.shard].append(r)
    assert len(rows) == docs.count()
    assert all(sorted(r.slot for r in s) == list(range(len(s))) for s in shards.values())
    sizes = [sum(r["size"] for r in s) for s in shards.values()]
    assert max(sizes) <= 1.05 * min(sizes)
    assert shard_documents(docs.limit(0)).count() == 0


def test_copies_share_a_shard_that_has_room(spark):
    rows = [(i, f"text {i} " + "word " * (i % 9)) for i in range(1000)]
    copies = [(5000 + i, "the same text") for i in range(60)]
    more = [[(same_id, "the same text")] * 1500 for same_id in (None, 7)]  # more copies than a shard holds, all with one id
    for added in (copies, *more):
        found = shard_documents(spark.createDataFrame(rows + added, "doc_id long, text string")).collect()
        sizes = Counter()
        for r in found:
            sizes[r.shard] += r["size"]
        assert len(found) == len(rows + added) and len(sizes) == 8 and max(sizes.values()) <= 1.05 * min(sizes.values())
        assert added is not copies or len({r.shard for r in found if r.doc_id >= 5000}) == 1


def test_neighbours_recall(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(700, 16)).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000 + i, vectors[0].tolist()) for i in range(60)]
    odd = [(2000, None), (2001, [0.0] * 16), (2002, [None] + [1.0] * 15), (2003, [float("nan")] * 16), (None, [1.0] * 16)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = defaultdict(list)
    for r in nearest_neighbours(table, F.col("vec_id") % 20 == 0, n=10).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    ids, every = np.array([i for i, _ in rows]), np.array([v for _, v in rows], float)
    hits = 0
    for q in ids[ids % 20 == 0]:
        scores = every @ every[ids == q][0]
        best = [i for i in np.lexsort((ids, -scores.round(9))) if ids[i] != q][:10]
        hits += len({i for i, _ in found[q]} & set(ids[best].tolist()))
        assert len(found[q]) == 10 and [s for _, s in found[q]] == sorted((s for _, s in found[q]), reverse=True)
    assert hits / (10 * len(found)) >= 0.9
    few = table.where("vec_id < 3")
    assert nearest_neighbours(few, F.lit(True), n=10).count() == 6
    longer = spark.createDataFrame([(5000, [1.0] * 17)], table.schema)
    assert nearest_neighbours(few.unionAll(longer), F.lit(True), n=10).count() == 6
    assert nearest_neighbours(table.limit(0), F.lit(True)).count() == 0


def test_neighbours_beside_very_long_vectors(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(1500, 16)).astype(np.float32)
    vectors[:3] *= 1e8
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    found = defaultdict(set)
    for r in nearest_neighbours(table, F.col("vec_id") % 20 == 5, n=10).collect():
        found[r.query_id].add(r.vec_id)
    scores = vectors.astype(float) @ vectors.astype(float).T
    np.fill_diagonal(scores, -np.inf)
    assert sum(len(near & set(np.argsort(-scores[q])[:10].tolist())) for q, near in found.items()) / (10 * 75) >= 0.9


def test_quality_model_on_held_out_labels(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.01/{t}.parquet") for t in ("documents", "labels"))
    model = train_quality_model(docs, labels.where(learning_rows()))
    held = score_quality(docs, model).join(labels.where(~learning_rows()), "doc_id").select("score", "quality").collect()
    assert sum((r.score >= 0.7) == (r.quality == 1) for r in held) / len(held) >= 0.95


def test_quality_model_without_labels():
    model = fit_quality_model(np.zeros((0, 14)), np.zeros(0))
    assert model.score(np.zeros((2, 14))).tolist() == [0.5, 0.5]


def test_visible_text():
    page = """<title>x</title><body><h1>Hi &amp; bye</h1><p>one<p>two <b>bold</b><br>next<ul><li>a<li>b<ol start=3><li>c<li>d</ol></ul>
    <div style="display: none">no</div><table><tr><th>Name<th>n<tr><td>Long name<td>5</table><pre>  a\n b</pre>tail<script>if(a<b){}</script>"""
    assert visible_text(page).split("\n") == [
        "Hi & bye", "", "one", "", "two bold", "next", "", "- a", "- b", "", "  3. c", "  4. d", "", "Name       n", "Long name  5", "", "  a", " b", "", "tail",
    ]


def test_head_ends_without_its_end_tag():
    assert visible_text("<head><title>T</title><p>Hello") == "Hello"
    assert visible_text("<head><meta charset=x><style>p{}</style>\n Hello <b>you</b>") == "Hello you"


def test_hidden_at_any_depth():
    page = "<div>" * 3000 + "<script>secret()</script><p hidden>no<b>pe</b></p>seen" + "</div>" * 3000 + "tail"
    assert visible_text(page) == "seen\ntail"
    assert visible_text("<ul><li>" * 300 + "x").endswith("- x")


def test_menus_and_drawings():
    assert visible_text("Size <select><option>S<option selected>M<option>L</select> now") == "Size M now"
    assert visible_text("<select multiple><optgroup><option>S</option><option>M</option></optgroup></select>") == "S M"
    assert visible_text("<svg><title>t</title><defs><text>no</text></defs><text>Up</text><text>Down</text></svg>") == "Up Down"


def test_cells_line_up():
    spans = "<table><tr><th colspan=2>Both<th>End<tr><td>a<td>bcd<td>e<tr><td rowspan=2>long<td>f<td>g<tr><td>h<td>i</table>"
    assert visible_text(spans).split("\n") == ["Both       End", "a     bcd  e", "long  f    g", "      h    i"]
    wide = f"<table><tr><td>{'w' * 60}<td>x<td>y<tr><td>a<td>b<td>c</table>"
    assert visible_text(wide).split("\n") == ["w" * 60, " " * 42 + "x  y", "a" + " " * 41 + "b  c"]


def test_odd_pages(spark):
    pages = spark.createDataFrame([(1, None, "u"), (2, "", "v"), (3, "<div>" * 5000 + "deep", None), (4, "</p><td>x", "w")], "page_id long, html string, text string")
    assert {r.page_id: r.text for r in render_pages(pages).collect()} == {1: "", 2: "", 3: "deep", 4: "x"}
    assert render_pages(pages.limit(0)).count() == 0
