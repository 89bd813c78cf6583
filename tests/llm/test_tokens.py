"""Token operators against the tokenizers library on texts made up for the test."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from roadlens.llm.encoding import TextEncoder
from roadlens.llm.packing import WindowPacker, Piece, pack_documents
from roadlens.llm.token_counts import BLOCK, TokenCounter, count_tokens
from roadlens.llm.token_files import TokenFile, read_documents, write_token_files

WORD = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BYTE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD = ["", " ", "<|endoftext|>", "a<|endoftext|>b <|startoftext|>", "it's 'tall I'll", "aaaa " * 9, "ab \n\n  c\t\t d", "a\x1cb\x85c", "ΣΑΣ İ ñ", "漢字🙂", "a" * (BLOCK + 7) + " b", "thé " * BLOCK]


def texts():
    rng = random.Random(3)
    return ODD + ["".join(rng.choices("abcdehinost'.!,  \n\t0123éÉßΣ́ <|>", k=rng.randint(0, 60))) for _ in range(400)]


def ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture
def docs(spark):
    rows = [(i, t, "x") for i, t in enumerate(texts())] + [(None, "no id", "x"), (3, None, None), (3, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string").repartition(3)


def test_encoder_and_counter_match_the_library():
    counter = TokenCounter(WORD)
    for file in (WORD, BYTE):
        tokenizer, encoder = Tokenizer.from_file(file), TextEncoder(file)
        for text in texts():
            expected = ids(tokenizer, text)
            assert np.frombuffer(encoder.encode(text), "<u4").tolist() == expected
            assert file == BYTE or counter.count(text) == len(expected), text[:60]
    with pytest.raises(ValueError, match="white space"):
        TokenCounter(BYTE)


def test_block_maps_compose_in_any_grouping():
    counter = TokenCounter(WORD)
    a, b, c = map(counter.block_map, ("one tw", "othr", "ee four"))
    assert counter.compose(counter.compose(a, b), c) == counter.compose(a, counter.compose(b, c))


def test_count_tokens(spark, docs):
    tokenizer = Tokenizer.from_file(WORD)
    found = sorted(map(tuple, count_tokens(docs, WORD).collect()), key=str)
    assert found == sorted(((r.doc_id, len((r.text or "").encode()), len(ids(tokenizer, r.text))) for r in docs.collect()), key=str)
    assert count_tokens(docs.limit(0), WORD).count() == 0


def test_packing_keeps_every_id_once(docs):
    tokenizer = Tokenizer.from_file(WORD)
    rows = pack_documents(docs.where("doc_id is not null and text is not null"), WORD, 2, window=64).collect()
    windows, pieces = defaultdict(list), defaultdict(list)
    for r in rows:
        windows[r.sequence_id].append(r)
        pieces[r.doc_id].append(r)
    for held in windows.values():
        held.sort(key=lambda r: r.offset)
        assert [r.offset for r in held] == [sum(x.length for x in held[:i]) for i in range(len(held))]
    assert sum(sum(r.length for r in held) < 64 for held in windows.values()) <= 3  # one for each task
    for i, text in enumerate(texts()):
        own = sorted(pieces[i], key=lambda r: r.start)
        assert np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist() == [*ids(tokenizer, text), 2]


def test_best_level_has_the_least_sum_of_squares():
    rng = random.Random(1)
    packer = WindowPacker(20)
    for _ in range(300):
        length = rng.randint(1, 19)

        def squares(level):
            after = packer.levels.copy()
            after[level] -= level > 0
            after[level + length] += level + length < 20
            return (after**2).sum()

        possible = [0, *(level for level in range(1, 21 - length) if packer.levels[level])]
        assert squares(packer.best_level(length)) == min(map(squares, possible))
        list(packer.add(Piece(0, 0, bytes(4 * length), length)))


def test_token_files_round_trip(spark, docs, tmp_path):
    tokenizer = Tokenizer.from_file(BYTE)
    manifest = write_token_files(docs, f"file://{tmp_path}/tokens", BYTE, 2, length=16)
    at, expected = 0, []
    for r in sorted(docs.collect(), key=lambda r: -1 if r.doc_id is None else r.doc_id):
        own = np.array([*ids(tokenizer, r.text), 2], "<u4")
        expected.append((r.doc_id, len(own), zlib.crc32(own.tobytes())))
        at += len(own)
    found = sorted(read_documents(manifest).collect(), key=lambda r: r.start)
    assert sorted(((r.doc_id, r.n_tokens, r.ids_crc32) for r in found), key=str) == sorted(expected, key=str)
    assert [r.start for r in found] == [sum(x.n_tokens for x in found[:i]) for i in range(len(found))]
    assert [r.doc_id or -1 for r in found[1:]] == sorted(r.doc_id or -1 for r in found[1:])
    assert TokenFile(manifest.first().sequences).batch_ids(0).base is not None  # a view on the file
    assert write_token_files(docs.limit(0), f"file://{tmp_path}/none", BYTE, 2).count() == 0
