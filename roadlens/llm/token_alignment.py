"""Alignment of two tokenizers' tokens on the same texts.

Both tokenizers are run on every text. Where a token of each ends at the same byte, a
group ends; inside a group, tokens are linked if their bytes overlap. Neither tokenizer
makes a token across a single space between two characters that are not white space, so
such a space is a cut: the words between cuts can be aligned one by one.

A range of a text is a fragment: the text before its first cut is open, as the token it
ends may begin earlier; so is the text after its last cut; the groups between are closed.
Fragments of neighbouring ranges compose associatively. Very long texts are therefore
dealt out in ranges over the tasks, and their fragments are composed level by level.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Collection, Iterable, Iterator
from functools import lru_cache, reduce
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from .storage import stored

#: Characters in a range, and fragments composed at a time.
RANGE, FAN_IN = 1 << 15, 8
#: What the words that a Python process keeps may take, in characters with ``ENTRY`` more for each word.
KEPT, ENTRY = 8_000_000, 16
#: Words that stay when there is no more room, and the longest one that does; texts handled together.
LASTING_WORDS, LASTING_LENGTH, TEXTS = 200_000, 48, 100
#: The most frequent linked pairs, which every task holds; the others are joined.
FREQUENT_PAIRS = 1 << 16
_CUT = re.compile(r"(?<=\S) (?=\S)")
_OTHER_SPACE = re.compile(r"\s\s|^\s|\s$")


class Groups(NamedTuple):
    """Closed groups in order."""

    text: str = ""  # a1,a2|b1;a3|b2,b3
    links: bytes = b""  # a 64-bit integer per link: the first tokenizer's id times 2**32, plus the second's
    n_a: int = 0
    n_b: int = 0
    sound: bool = True  # both tokenizers give the bytes of the text

    def __add__(self, other: Groups) -> Groups:
        text = f"{self.text};{other.text}" if self.text and other.text else self.text or other.text
        return Groups(text, self.links + other.links, self.n_a + other.n_a, self.n_b + other.n_b, self.sound and other.sound)


class Fragment(NamedTuple):
    """What a range of a text contributes."""

    head: str  # open text before the first cut; all of it if there is no cut
    closed: Groups | None
    tail: str  # open text after the last cut


def cut(text: str) -> list[str]:
    """The words between cuts, each without the space before it."""
    return _CUT.split(text) if _OTHER_SPACE.search(text) else text.split(" ")


def _room(words: Collection[str]) -> int:
    return sum(map(len, words)) + ENTRY * len(words)


def _byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: itself if it can be printed."""
    printed = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printed]
    return {chr(b): b for b in printed} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenAligner:
    """Aligns a byte-level BPE of the tokenizers library with a sentencepiece model."""

    def __init__(self, byte_file: str, piece_file: str):
        self.a, self.b = Tokenizer.from_file(byte_file), SentencePieceProcessor(model_file=piece_file)
        self.a.no_truncation()
        self.a.no_padding()
        self.a.encode_special_tokens = True  # their names in a text are ordinary text
        alphabet = _byte_alphabet()
        self.a_bytes = {i: bytes(alphabet.get(c, 0) for c in t) for t, i in self.a.get_vocab(with_added_tokens=False).items()}
        pieces = ((i, self.b.id_to_piece(i)) for i in range(self.b.get_piece_size()))
        self.b_bytes = [bytes([int(p[3:-1], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in pieces]
        self.a_size, self.b_size = {i: len(t) for i, t in self.a_bytes.items()}, [len(t) for t in self.b_bytes]
        self.names = [str(i) for i in range(max(*self.a_bytes, len(self.b_bytes)) + 1)]
        self.known: dict[str, Groups] = {}
        self.taken = 0

    def align(self, expected: bytes, a: list[int], b: list[int]) -> Groups:
        """Groups and links of the tokens of one word."""
        if not (a and b and b"".join([self.a_bytes.get(i, b"") for i in a]) == expected == b"".join([self.b_bytes[i] for i in b])):
            return Groups(sound=False)
        a_size, b_size, name = self.a_size, self.b_size, self.names
        i = j = 0
        x, y = a[0], b[0]
        a_end, b_end, a_names, b_names = a_size[x], b_size[y], name[x], name[y]
        links, groups = [x << 32 | y], []
        while True:
            if a_end == b_end:
                groups.append(f"{a_names}|{b_names}")
                i, j = i + 1, j + 1
                if i == len(a):
                    return Groups(";".join(groups), array("Q", links).tobytes(), len(a), len(b))
                x, y = a[i], b[j]
                a_end, b_end, a_names, b_names = a_end + a_size[x], b_end + b_size[y], name[x], name[y]
            elif a_end < b_end:
                i += 1
                x = a[i]
                a_end, a_names = a_end + a_size[x], f"{a_names},{name[x]}"
            else:
                j += 1
                y = b[j]
                b_end, b_names = b_end + b_size[y], f"{b_names},{name[y]}"
            links.append(x << 32 | y)

    def learn(self, texts: Iterable[list[str]]) -> None:
        """Align the words that are not known yet, with one call of each library."""
        words = set().union(*texts)
        new = list(words.difference(self.known))
        if self.taken + _room(new) > KEPT:
            # The words met first are mostly the frequent ones. A long one may be a whole text without spaces.
            self.known = {w: g for w, g in islice(self.known.items(), LASTING_WORDS) if len(w) <= LASTING_LENGTH}
            self.taken, new = _room(self.known), list(words.difference(self.known))
        self.taken += _room(new)
        spaced = [" " + w for w in new]
        encoded = self.a.encode_batch_fast(spaced, add_special_tokens=False)
        for word, text, a, b in zip(new, spaced, encoded, self.b.encode(new, num_threads=1)):
            self.known[word] = self.align(text.encode(), a.ids, b)

    def groups(self, words: list[str]) -> Groups:
        """Groups of words that have been learnt."""
        if not words:
            return Groups()
        texts, links, n_a, n_b, sound = zip(*map(self.known.__getitem__, words))
        return Groups(";".join(texts), b"".join(links), sum(n_a), sum(n_b), all(sound))

    def closed(self, *words: str) -> Groups:
        self.learn([words])
        return self.groups(words)

    def whole(self, text: str) -> Groups:
        return self.closed(*cut(text)) if text else Groups()

    def fragment(self, text: str) -> Fragment:
        words = cut(text)
        return Fragment(words[0], self.closed(*words[1:-1]), words[-1]) if len(words) > 1 else Fragment(text, None, "")

    def compose(self, left: Fragment, right: Fragment) -> Fragment:
        """The fragment of two ranges of which the second follows the first."""
        if left.closed is not None and right.closed is not None:
            return Fragment(left.head, left.closed + self.whole(left.tail + right.head) + right.closed, right.tail)
        if left.closed is None:
            joint = self.fragment(left.head + right.head)
            if right.closed is None:
                return joint
            if joint.closed is None:
                return right._replace(head=joint.head)
            return Fragment(joint.head, joint.closed + self.closed(joint.tail) + right.closed, right.tail)
        joint = self.fragment(left.tail + right.head)
        if joint.closed is None:
            return left._replace(tail=joint.head)
        return Fragment(left.head, left.closed + self.closed(joint.head) + joint.closed, joint.tail)

    def finish(self, fragment: Fragment) -> Groups:
        """The groups of a whole text, given its fragment."""
        if fragment.closed is None:
            return self.whole(fragment.head)
        return self.closed(fragment.head) + fragment.closed + self.closed(fragment.tail)


@lru_cache(maxsize=1)
def token_aligner(byte_file: str, piece_file: str) -> TokenAligner:
    """The aligner of this Python process; the words it keeps serve all tasks that run here."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core; more threads only take memory
    return TokenAligner(byte_file, piece_file)


_RESULT = {"n_a": pa.int64(), "n_b": pa.int64(), "groups": pa.string(), "links": pa.list_(pa.int64()), "times": pa.list_(pa.int32())}
_RESULT_SQL = "n_a bigint, n_b bigint, groups string, links array<bigint>, times array<int>"
_FRAGMENT_SQL = "head string, closed boolean, groups string, links binary, n_a bigint, n_b bigint, sound boolean, tail string"


def _results(ids: pa.Array, found: list[Groups]) -> pa.RecordBatch:
    """Rows with each text's distinct links and how often they occur in it."""
    found = [g if g.sound else Groups() for g in found]
    counted = [np.unique(np.frombuffer(g.links, np.int64), return_counts=True) for g in found]
    columns = [[g.n_a for g in found], [g.n_b for g in found], [g.text for g in found], [c[0] for c in counted], [c[1].astype(np.int32) for c in counted]]
    return pa.RecordBatch.from_arrays([ids, *(pa.array(c, t) for c, t in zip(columns, _RESULT.values()))], ["id", *_RESULT])


def _as_row(f: Fragment) -> dict:
    groups = f.closed or Groups()
    return {"head": f.head, "closed": f.closed is not None, "groups": groups.text, "links": groups.links, "n_a": groups.n_a, "n_b": groups.n_b, "sound": groups.sound, "tail": f.tail}


def _from_row(r: dict) -> Fragment:
    return Fragment(r["head"], Groups(r["groups"], r["links"], r["n_a"], r["n_b"], r["sound"]) if r["closed"] else None, r["tail"])


def _align_short(texts: DataFrame, files: tuple[str, str], kind: str) -> DataFrame:
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = token_aligner(*files)
        for batch in batches:
            for i in range(0, batch.num_rows, TEXTS):
                part = batch.slice(i, TEXTS)
                words = [cut(t) if t else [] for t in part.column(1).to_pylist()]
                aligner.learn(words)
                yield _results(part.column(0), [aligner.groups(w) for w in words])

    return texts.mapInArrow(align, f"id {kind}, {_RESULT_SQL}")


def _align_long(texts: DataFrame, files: tuple[str, str], kind: str, size: int) -> DataFrame:
    """Align ranges of the texts in tasks of their own and compose the fragments as a tree."""

    def read(group: pa.Table) -> pa.Table:
        fragment = pa.Table.from_pylist([_as_row(token_aligner(*files).fragment(group.column("text")[0].as_py()))])
        columns = [group.column(c) for c in ("id", "place", "part")] + fragment.columns
        return pa.table(columns, ["id", "place", "part", *fragment.column_names])

    def composed(group: pa.Table) -> tuple[dict, Fragment]:
        rows = sorted(group.to_pylist(), key=lambda r: r["part"])
        return rows[0], reduce(token_aligner(*files).compose, map(_from_row, rows))

    def compose(group: pa.Table) -> pa.Table:
        first, whole = composed(group)
        return pa.Table.from_pylist([{"id": first["id"], "place": first["place"], "part": first["part"] // FAN_IN, **_as_row(whole)}], group.schema)

    def finish(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_results(group.column("id")[:1].combine_chunks(), [token_aligner(*files).finish(composed(group)[1])])])

    part = F.explode(F.sequence(F.lit(0), F.floor((F.length("text") - 1) / size).cast("int"))).alias("part")
    ranges = texts.withColumn("place", F.monotonically_increasing_id()).select("id", "place", "text", part)
    ranges = ranges.select("id", "place", "part", F.substring("text", F.col("part") * size + 1, F.lit(size)).alias("text"))
    schema = f"id {kind}, place bigint, part int, {_FRAGMENT_SQL}"
    # Grouped, so that a task holds the fragments of one text at a time: they are larger than texts.
    fragments = stored(ranges.groupBy("place", "part").applyInArrow(read, schema), "text-fragments")
    last = fragments.agg(F.max("part")).first()[0] or 0
    while last >= FAN_IN:
        fragments = stored(fragments.groupBy("place", F.floor(F.col("part") / FAN_IN)).applyInArrow(compose, schema), "text-fragments")
        last //= FAN_IN
    return fragments.groupBy("place").applyInArrow(finish, f"id {kind}, {_RESULT_SQL}")


def align_tokenizers(
    docs: DataFrame, byte_file: str, piece_file: str, groups_as: Column | None = None, size: int = RANGE, frequent: int = FREQUENT_PAIRS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Align the tokens of every whole text and rate its links by how many texts share them.

    ``byte_file`` is a byte-level BPE and reads a space and the text; ``piece_file`` is a
    sentencepiece model that puts the space there itself. Returns a row per input row: its
    id, ``n_a`` and ``n_b`` tokens, ``groups`` as ``a1,a2|b1;a3|b2,b3``, ``n_groups``,
    ``n_links``, ``count_sum`` (over the links, the number of texts in which that pair of
    ids is linked) and ``n_best`` (links whose number is the highest for their first id).
    The groups take more room than the text; who needs only something derived from them can
    pass it as ``groups_as``, and it is stored and returned in their place.

    A NULL or empty text, and one whose bytes the tokens don't give back, has no tokens:
    zeros and an empty string. Rows with NULL or repeated ids are texts of their own. Other
    columns are not read; an empty table gives no rows.
    """
    kind, files = docs.schema[id_col].dataType.simpleString(), (byte_file, piece_file)
    texts, length = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), F.coalesce(F.length(text_col), F.lit(0))
    aligned = _align_short(texts.where(length <= size), files, kind).unionAll(_align_long(texts.where(length > size), files, kind, size))
    n_groups = F.when(F.col("groups") == "", 0).otherwise(F.length("groups") - F.length(F.replace("groups", F.lit(";"), F.lit(""))) + 1)
    n_links = F.aggregate("times", F.lit(0).cast("long"), lambda s, x: s + x)
    aligned = aligned.select(
        "id", "n_a", "n_b", (F.col("groups") if groups_as is None else groups_as).alias("groups"), n_groups.cast("long").alias("n_groups"), n_links.alias("n_links"),
        "links", "times", F.monotonically_increasing_id().alias("place"),
    )
    aligned = stored(aligned, "aligned-texts")

    first_id = F.shiftright("link", 32)
    counts = stored(aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count("*").alias("n")), "link-counts")
    highest = counts.groupBy(first_id.alias("first_id")).agg(F.max("n").alias("highest"))  # a row per entry of the vocabulary
    rated = stored(counts.join(F.broadcast(highest), first_id == F.col("first_id")).select("link", "n", (F.col("n") == F.col("highest")).alias("best")), "rated-links")

    # A pair that nearly every text has would be a hot key; the most frequent ones go to every task instead.
    common = stored(rated.orderBy(F.desc("n"), "link").limit(frequent), "frequent-links")
    links = aligned.select("place", F.explode(F.arrays_zip("links", "times")).alias("l")).select("place", F.col("l.links").alias("link"), F.col("l.times").alias("times"))
    rare = links.join(F.broadcast(common.select("link")), "link", "left_anti").join(rated, "link")
    sums = [F.sum(F.col("n") * F.col("times")).alias("count_sum"), F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best")]
    parts = [found.groupBy("place").agg(*sums) for found in (links.join(F.broadcast(common), "link"), rare)]
    totals = parts[0].unionAll(parts[1]).groupBy("place").agg(F.sum("count_sum").alias("count_sum"), F.sum("n_best").alias("n_best"))

    zero = F.lit(0).cast("long")
    return aligned.join(totals, "place", "left").select(
        F.col("id").alias(id_col), "n_a", "n_b", "groups", "n_groups", "n_links",
        F.coalesce("n_best", zero).alias("n_best"), F.coalesce("count_sum", zero).alias("count_sum"),
    )
