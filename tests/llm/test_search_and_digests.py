"""Lexical search, tokenizer alignment and fingerprints against plain versions, on rows made up for the test."""

import math
import os
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from roadlens.llm.lexical_search import search_documents
from roadlens.llm.text_digests import digest, digest_likeness, text_digest
from roadlens.llm import token_alignment
from roadlens.llm.token_alignment import TokenAligner, align_tokenizers

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def made_up_texts():
    rng = random.Random(5)
    words = ["the", "The", "of", "ñandú", "x1", "漢字", "isn't", "a-b", "tokenisation", "<|endoftext|>", "<s>", "🙂"] + [f"w{i}" for i in range(60)]
    texts = [rng.choice([" ", "\n", "  "]).join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(120)]
    texts += [" ".join(rng.choices(words, k=900)) for _ in range(3)] + [texts[3]] * 30
    return texts + [None, "", " ", "...", "▁ x", "y" * 3000, "one", " one ", "a\x1c b"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, 1, "x") for i, t in enumerate(made_up_texts())] + [(None, "the x1", 1, "x"), (4, "of the w1", 1, "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, score int, links string").repartition(3).cache()


def test_search_ranks_as_the_formula_says(spark, docs):
    items = [("a", "The w1 of the, w2 w2"), ("b", "ñandú 漢字 nothing"), ("c", None), ("d", "..."), ("b", "w7"), (None, "W9 x1")]
    table = spark.createDataFrame(items, "item_id string, text string")
    fold = lambda t: [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in TERM.findall(t or "")]
    rows = [(r.doc_id, Counter(found), len(found)) for r in docs.collect() if (found := fold(r.text))]
    N, L = len(rows), sum(n for _, _, n in rows)
    df = Counter(t for _, c, _ in rows for t in c)
    expected = []
    for item, text in items:
        scored = []
        for id_, tf, n in rows:
            m = 100 - 25 + (25 * n * N) // L
            score = sum(math.floor(1000 * math.log((2 * N + 2) / (2 * df[t] + 1))) * ((1000000000 * tf[t]) // (1000 * tf[t] + 12 * m)) for t in fold(text))
            if score > 0:
                scored.append((-score, id_ is None, id_))
        expected += [(item, i + 1, id_, -s) for i, (s, _, id_) in enumerate(sorted(scored, key=lambda x: (x[0], x[1], x[2] or 0))[:5])]
    for most in (1000, 1):
        found = search_documents(docs, table, n=5, index_terms=most)
        assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert search_documents(docs.limit(0), table).count() == search_documents(docs, table.limit(0)).count() == 0


def plain_alignment(aligner, text):
    """Groups and links of a text encoded as a whole, by comparing all byte ranges."""
    a, b = aligner.a.encode(" " + text, add_special_tokens=False).ids, aligner.b.encode(text)
    parts = [aligner.a_bytes[i] for i in a], [aligner.b_bytes[i] for i in b]
    if not text or any(b"".join(p) != (" " + text).encode() for p in parts):
        return 0, 0, "", []
    ends = [[sum(map(len, p[: i + 1])) for i in range(len(p))] for p in parts]
    links = [(x, y) for i, x in enumerate(a) for j, y in enumerate(b) if max(ends[0][i] - len(parts[0][i]), ends[1][j] - len(parts[1][j])) < min(ends[0][i], ends[1][j])]
    groups, first = [], 0
    for end in sorted(set(ends[0]) & set(ends[1])):
        groups.append("|".join(",".join(str(t) for t, e in zip(ids, own) if first < e <= end) for ids, own in zip((a, b), ends)))
        first = end
    return len(a), len(b), ";".join(groups), links


@pytest.mark.parametrize("size", [1 << 15, 60])
def test_alignment_matches_whole_texts(docs, size):
    aligner, rows = TokenAligner(*FILES), docs.collect()
    plain = [plain_alignment(aligner, r.text or "") for r in rows]
    count = Counter(pair for *_, links in plain for pair in set(links))
    highest = defaultdict(int)
    for (a, _), n in count.items():
        highest[a] = max(highest[a], n)
    expected = [
        (r.doc_id, n_a, n_b, groups, len(groups.split(";")) if groups else 0, len(links), sum(count[x] == highest[x[0]] for x in links), sum(count[x] for x in links))
        for r, (n_a, n_b, groups, links) in zip(rows, plain)
    ]
    found = align_tokenizers(docs, *FILES, size=size, frequent=20)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)


def test_alignment_of_nothing(docs):
    assert align_tokenizers(docs.limit(0), *FILES).count() == 0


def test_kept_words_are_bounded_by_their_length(monkeypatch):
    monkeypatch.setattr(token_alignment, "KEPT", 20_000, raising=False)
    aligner, rng = TokenAligner(*FILES), random.Random(3)
    for _ in range(60):  # texts without spaces, made up for the test: each is a single word
        text = "".join(rng.choices("abcdefgh", k=1000))
        assert aligner.whole(f"of {text}").text == (aligner.whole("of") + aligner.whole(text)).text
    assert sum(map(len, aligner.known)) <= 20_000 and "of" in aligner.known


def test_fragments_compose_in_any_grouping():
    aligner, rng = TokenAligner(*FILES), random.Random(1)
    for _ in range(200):
        text = "".join(rng.choices("ab ,\n é", k=rng.randint(1, 14)))
        i, j = sorted(rng.choices(range(len(text) + 1), k=2))
        a, b, c = map(aligner.fragment, (text[:i], text[i:j], text[j:]))
        left, right = aligner.compose(aligner.compose(a, b), c), aligner.compose(a, aligner.compose(b, c))
        assert left == right == aligner.fragment(text)
        assert aligner.finish(left) == aligner.whole(text)


def test_likeness_falls_with_what_was_changed(spark):
    rng = random.Random(2)
    words = ["".join(rng.choices("aeinorst", k=rng.randint(2, 9))) for _ in range(2000)]
    one, two = (" ".join(rng.choices(words, k=400)) for _ in range(2))
    edits = [one, one[:-100] + two[:100], one[: len(one) // 2] + two[len(two) // 2 :], two, None]
    table = spark.createDataFrame([(i, one, e) for i, e in enumerate(edits)], "id int, a string, b string")
    rows = table.select("id", digest_likeness(text_digest("a"), text_digest("b")).alias("near")).orderBy("id").collect()
    near = [r.near for r in rows]
    assert near[0] == 1 and near[:4] == sorted(near[:4], reverse=True) and near[2] - near[3] > 0.02
    assert all(0 <= x <= 1 for x in near)


def test_fingerprints_of_odd_texts(spark):
    table = spark.createDataFrame([(None,), ("",), ("x",), ("é" * 2_000_000,)], "text string")
    prints = [r[0] for r in table.select(text_digest("text")).collect()]
    assert prints == [digest(""), digest(""), digest("x"), digest("é" * 2_000_000)] and prints[1] != prints[2]
    assert table.select(digest_likeness(F.lit(None).cast("string"), text_digest("text"))).where("1 = 1").collect()[0][0] is None
    assert table.limit(0).select(text_digest("text")).count() == 0
