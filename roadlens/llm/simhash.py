"""Near-duplicates by SimHash fingerprints and pigeonring filtering.

A fingerprint's 64 bits form a ring of segments. If two fingerprints differ in at most
``d`` bits, some segment starts a chain in which the first ``l`` segments together differ
in at most ``l * d / segments`` bits, for every ``l``. So for each start, fingerprints
meet if the first segment is equal, and a pair is checked further only while its chain
stays within these budgets; the full distance is the last link of the chain.

Only links that join separate groups are kept, one per fingerprint and start at most, so
a dense group of near copies does not turn into all of its pairs. Copies share a
fingerprint and are linked once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .storage import stored

#: Candidate pairs compared at a time.
_PAIRS = 1 << 21


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash over the word shingles of a text, as an unsigned 64-bit integer."""
    words = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-1].tolist()]
    hashes = np.fromiter(
        (xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts, (ends[min(shingle, len(words)) - 1 :] - 1).tolist())), "<u8"
    )
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = hashes[i : i + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's id and ``bits``, its fingerprint as a signed 64-bit integer."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.fromiter((fingerprint(t.as_py(), shingle) for t in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view(np.int64))], ["id", "bits"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(digest, f"id {kind}, bits bigint")


def segment_widths(distance: int) -> list[int]:
    """One segment more than the distance, so that a chain starts with an equal one."""
    n = distance + 1
    return [64 // n + (i < 64 % n) for i in range(n)]


def merge_groups(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of linked positions; each group is named by its smallest position."""
    while True:
        x, y = group[a], group[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(group, np.maximum(x, y), np.minimum(x, y))
        while (group[group] != group).any():
            group[:] = group[group]


def chained_pairs(bits: np.ndarray, widths: list[int], distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of positions in sorted ``bits`` whose chain, begun at the top segment, stays in budget."""
    upto = np.cumsum(widths)
    budgets = [distance * (i + 1) // len(widths) for i in range(len(widths))]
    key_bits = int(upto[min(1, len(widths) - 1)])
    keys = bits >> np.uint64(64 - key_bits) if key_bits < 64 else bits
    # The budget of two segments is one bit at most: equal keys, or one bit of the second segment flipped.
    flips = [0] + ([1 << i for i in range(widths[1])] if len(widths) > 1 and budgets[1] else [])
    for flip in flips:
        wanted = keys ^ np.uint64(flip)
        low, high = np.searchsorted(keys, wanted, "left"), np.searchsorted(keys, wanted, "right")
        low = np.maximum(low, np.arange(len(keys)) + 1)  # each pair once
        n = np.maximum(high - low, 0)
        total = np.cumsum(n)
        done = 0
        while done < len(n):
            base = total[done - 1] if done else 0
            to = max(done + 1, int(np.searchsorted(total, base + _PAIRS, "right")))
            rows = np.arange(done, to)[n[done:to] > 0]
            left = np.repeat(rows, n[rows])
            right = np.arange(len(left)) - np.repeat(np.cumsum(n[rows]) - n[rows], n[rows]) + low[left]
            for end, budget in zip(upto[2:] if len(widths) > 2 else upto[-1:], budgets[2:] or budgets[-1:]):
                differ = np.bitwise_count((bits[left] ^ bits[right]) >> np.uint64(64 - int(end)))
                left, right = left[differ <= budget], right[differ <= budget]
            if len(left):
                yield left, right
            done = to


def fingerprint_links(distinct: DataFrame, distance: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``distance`` bits of each other."""
    widths = segment_widths(distance)
    offsets = [0, *np.cumsum(widths)[:-1].tolist()]

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # 9 bytes a fingerprint and start; a partition has those that share their first segment.
        parts = [(b.column(0).to_numpy(), b.column(1).to_numpy()) for b in batches if b.num_rows]
        if not parts:
            return
        starts, turned = (np.concatenate(x) for x in zip(*parts))
        turned = turned.view(np.uint64)
        for start, offset in enumerate(offsets):
            bits = np.sort(turned[starts == start])
            group = np.arange(len(bits))
            for left, right in chained_pairs(bits, widths[start:] + widths[:start], distance):
                merge_groups(group, left, right)
            linked = np.flatnonzero(group != np.arange(len(bits)))
            if offset:
                bits = (bits >> np.uint64(offset)) | (bits << np.uint64(64 - offset))
            yield pa.RecordBatch.from_arrays([pa.array(bits[i].view(np.int64)) for i in (linked, group[linked])], ["a", "b"])

    turned = [
        F.struct(
            F.lit(i).cast("tinyint").alias("start"),
            (F.shiftleft("bits", o).bitwiseOR(F.shiftrightunsigned("bits", 64 - o)) if o else F.col("bits")).alias("turned"),
            F.shiftrightunsigned("bits" if not o else F.shiftleft("bits", o).bitwiseOR(F.shiftrightunsigned("bits", 64 - o)), 64 - widths[i]).alias("segment"),
        )
        for i, o in enumerate(offsets)
    ]
    rows = distinct.select(F.inline(F.array(*turned))).repartition("start", "segment")
    return rows.select("start", "turned").mapInArrow(link, "a bigint, b bigint")


def simhash_groups(docs: DataFrame, shingle: int = 4, distance: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``distance`` bits.

    Texts are lower-cased (A to Z) and split at ASCII white space; a shingle is
    ``shingle`` words, or all words of a shorter text. Returns a row per input row: its
    id, ``bits`` and ``component_id``, the smallest id that links reach. Texts without
    words share fingerprint zero and are linked like any other. NULL ids are kept and
    never name a group, unless it has no other. ``distance`` may be 0 to 7.
    """
    if not 0 <= distance <= 7:
        raise ValueError("the chain's first two segments may differ in one bit at most: distance must be 0 to 7")
    marked = stored(fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    distinct = stored(marked.groupBy("bits").agg(F.min("id").alias("first")), "distinct-fingerprints")
    groups = connected_components(fingerprint_links(distinct.select("bits"), distance))
    rooted = distinct.join(groups.withColumnRenamed("node", "bits"), "bits", "left").withColumn("root", F.coalesce("root", "bits"))
    named = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    of_bits = stored(rooted.join(named, "root").select("bits", "component_id"), "fingerprint-groups")
    return marked.join(of_bits, "bits").select(F.col("id").alias(id_col), "bits", "component_id")


def one_of_each_group(docs: DataFrame, shingle: int = 4, distance: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The document with the smallest id of each near-duplicate group, all columns kept.

    Rows without an id can't be told apart and all stay. Other texts may share an id: each group keeps its own row.
    """
    key = F.when(F.col(id_col).isNotNull(), F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text")))
    docs, columns = docs.withColumn("_key", key), docs.columns
    groups = simhash_groups(docs, shingle, distance, "_key", text_col)
    chosen = groups.where(F.col("_key") == F.col("component_id")).select(F.col("_key").alias("_chosen")).distinct()
    own = F.when(F.col(id_col).isNull(), F.monotonically_increasing_id()).otherwise(-1)
    rows = docs.withColumn("_own", own).join(chosen, F.col("_key") == F.col("_chosen"), "left")
    kept = rows.where(F.col("_chosen").isNotNull() | F.col(id_col).isNull())
    return kept.dropDuplicates(["_key", "_own"]).select(*columns)
