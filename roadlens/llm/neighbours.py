"""Approximate nearest neighbours by largest inner product, on an NN-descent graph.

Distinct vectors are hashed into segments of bounded size. Neighbour lists start from
random-projection orders, whose consecutive vectors are compared with each other. Each
descent round then joins every vector to the lists that it is in, compares neighbours of
neighbours there and merges the better ones back. All segments go through these Spark
joins together. A query walks greedily through the graph of each segment, block by block,
and what it finds is scored again on the original vectors in double precision.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored

#: Vectors in a segment and queries in a block, on average; they bound the memory of a search.
SEGMENT, QUERY_BLOCK = 12_000, 2_000
#: Neighbours kept, projection orders, vectors compared together in an order, descent rounds.
NEAR, ORDERS, RUN, ROUNDS = 24, 8, 512, 1
#: Best nodes a greedy search keeps in view, and those it expands at a time.
BEAM, EXPAND = 200, 8
_NEAR = "array<struct<score:float,node:bigint>>"


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Single-precision vectors of an Arrow binary column, one per row."""
    return np.frombuffer(b"".join(column.to_pylist()), np.float32).reshape(len(column), -1)


def _neighbour_rows(parts: Iterable[tuple[int, np.ndarray, np.ndarray, np.ndarray]]) -> pa.Table:
    """Rows ``segment``, ``node``, ``near`` from segments, nodes, their neighbours and scores."""
    schema = pa.schema({"segment": pa.int32(), "node": pa.int64(), "near": pa.list_(pa.struct({"score": pa.float32(), "node": pa.int64()}))})
    tables = []
    for segment, nodes, near, scores in parts:
        flat = pa.StructArray.from_arrays([pa.array(scores.ravel()), pa.array(near.ravel())], ["score", "node"])
        lists = pa.ListArray.from_arrays(pa.array(np.arange(0, near.size + 1, near.shape[1]), pa.int32()), flat)
        tables.append(pa.table([np.full(len(nodes), segment, np.int32), nodes, lists], names=schema.names).cast(schema))
    return pa.concat_tables(tables) if tables else schema.empty_table()


def nearest_within(nodes: np.ndarray, vectors: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """For each of a few vectors, the ``n`` others with the largest inner products."""
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    n = min(n, len(nodes) - 1)
    best = np.argpartition(-scores, n - 1, axis=1)[:, :n]
    return nodes[best], np.take_along_axis(scores, best, 1)


def best_links(lists: DataFrame) -> DataFrame:
    """One list for each node with the best of all its links, every neighbour once."""
    by_node = F.transform(F.flatten(F.collect_list("near")), lambda x: F.struct(x["node"].alias("node"), x["score"].alias("score")))
    found = lists.groupBy("segment", "node").agg(F.sort_array(by_node).alias("found"))
    # Scores of one pair may differ in their last digits; the last of a neighbour's entries has the best.
    once = F.filter("found", lambda x, i: ~x["node"].eqNullSafe(F.get("found", i + 1)["node"]))
    by_score = F.sort_array(F.transform(once, lambda x: F.struct(x["score"].alias("score"), x["node"].alias("node"))), asc=False)
    return found.select("segment", "node", F.slice(by_score, 1, NEAR).alias("near"))


def first_lists(points: DataFrame) -> DataFrame:
    """Neighbour lists from runs of vectors that random projections put side by side."""

    def compare(group: pa.Table) -> pa.Table:
        group = group.take(np.argsort(group["node"].to_numpy()))
        nodes, vectors = group["node"].to_numpy(), _matrix(group["vector"])
        segment, turn = group["segment"][0].as_py(), group["turn"][0].as_py()
        sides = vectors @ np.random.default_rng(turn).normal(size=(vectors.shape[1], 12)) > 0
        gray = np.logical_xor.accumulate(sides, axis=1) @ (1 << np.arange(11, -1, -1))  # neighbouring codes differ in one side
        order = np.argsort(gray, kind="stable")
        runs = [r for r in np.array_split(order, max(1, round(len(order) / RUN))) if len(r) > 1]
        return _neighbour_rows((segment, nodes[r], *nearest_within(nodes[r], vectors[r], NEAR)) for r in runs)

    turns = points.withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(ORDERS - 1))))
    lists = turns.groupBy("segment", "turn").applyInArrow(compare, f"segment int, node bigint, near {_NEAR}")
    return best_links(lists)


def descend(points: DataFrame, graph: DataFrame) -> DataFrame:
    """One round: compare the neighbours of every node with each other and merge the lists."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for segment, members in zip(batch.column(0).to_pylist(), batch.column(1)):
                nodes = members.values.field(0).to_numpy()
                if len(nodes) > 1:
                    parts.append((segment, nodes, *nearest_within(nodes, _matrix(members.values.field(1)), NEAR // 3)))
            yield from _neighbour_rows(parts).combine_chunks().to_batches()

    links = graph.select("segment", "node", F.explode("near").alias("link")).select("segment", "node", F.col("link.node").alias("other"), F.col("link.score").alias("score"))
    back = links.groupBy("segment", F.col("other").alias("centre")).agg(F.slice(F.sort_array(F.collect_list(F.struct("score", "node")), asc=False), 1, NEAR).alias("near"))
    around = back.select("segment", "centre", F.explode("near.node").alias("node")).unionAll(links.select("segment", F.col("node").alias("centre"), F.col("other").alias("node")))
    members = around.distinct().join(points, ["segment", "node"]).groupBy("segment", "centre").agg(F.collect_list(F.struct("node", "vector")).alias("members"))
    found = members.select("segment", "members").mapInArrow(compare, f"segment int, node bigint, near {_NEAR}")
    return best_links(found.unionAll(graph.select("segment", "node", "near")))


def greedy_search(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Walk from common starting nodes to better and better neighbours, for all queries at once.

    ``links`` has the neighbours of each node, -1 where there are fewer. Returns the ``n``
    best nodes per query with their inner products; -inf marks missing ones.
    """
    q, rows = len(queries), np.arange(len(queries))[:, None]
    start = np.unique(np.linspace(0, len(vectors) - 1, BEAM).astype(int))
    seen = np.zeros((q, len(vectors) + 1), bool)
    seen[:, start] = seen[:, -1] = True  # the last column stands for missing links
    width = max(BEAM, n)
    beam, score, done = np.full((q, width), -1), np.full((q, width), -np.inf, np.float32), np.ones((q, width), bool)
    beam[:, : len(start)], score[:, : len(start)], done[:, : len(start)] = start, queries @ vectors[start].T, False
    while not done.all():
        open_score = np.where(done, -np.inf, score)
        chosen = np.argpartition(-open_score, EXPAND, axis=1)[:, :EXPAND]
        ready = ~np.take_along_axis(done, chosen, 1)
        np.put_along_axis(done, chosen, True, 1)
        found = np.where(ready[:, :, None], links[np.take_along_axis(beam, chosen, 1)], -1).reshape(q, -1)
        found.sort(axis=1)
        new = ~seen[rows, found]
        new[:, 1:] &= found[:, 1:] != found[:, :-1]
        seen[rows, found] = True
        at, place = np.nonzero(new)
        fresh = np.full(found.shape, -np.inf, np.float32)
        fresh[at, place] = np.einsum("ij,ij->i", queries[at], vectors[found[at, place]])
        all_score, all_nodes, all_done = np.hstack([score, fresh]), np.hstack([beam, found]), np.hstack([done, ~new])
        keep = np.argpartition(-all_score, width - 1, axis=1)[:, :width]
        score, beam, done = (np.take_along_axis(x, keep, 1) for x in (all_score, all_nodes, all_done))
    best = np.argsort(-score, axis=1, kind="stable")[:, :n]
    return np.take_along_axis(beam, best, 1), np.take_along_axis(score, best, 1)


def _two_way(nodes: np.ndarray, near: pa.ListArray) -> np.ndarray:
    """Links in both directions as positions, the best ones first, at most twice the list's length."""
    flat = near.flatten()
    a = np.repeat(np.arange(len(nodes)), np.diff(near.offsets.to_numpy()))
    b, score = np.searchsorted(nodes, flat.field(1).to_numpy()), flat.field(0).to_numpy()
    a, b, score = np.concatenate([a, b]), np.concatenate([b, a]), np.concatenate([score, score])
    order = np.lexsort((-score, a))
    a, b = a[order], b[order]
    rank = np.arange(len(a)) - np.searchsorted(a, a)
    links = np.full((len(nodes), 2 * NEAR), -1)
    links[a[rank < 2 * NEAR], rank[rank < 2 * NEAR]] = b[rank < 2 * NEAR]
    return links


def _search(graph: pa.Table, queries: pa.Table, n: int) -> pa.Table:
    schema = pa.schema({"query_id": pa.int64(), "node": pa.int64(), "near_score": pa.float32()})
    if not graph.num_rows or not queries.num_rows:
        return schema.empty_table()
    graph = graph.take(np.argsort(graph["node"].to_numpy())).combine_chunks()
    nodes, vectors = graph["node"].to_numpy(), _matrix(graph["vector"])
    links = _two_way(nodes, graph["near"].chunk(0))
    ids, wanted, out = queries["query_id"].to_numpy(), _matrix(queries["vector"]), []
    for i in range(0, len(ids), 256):
        found, score = greedy_search(vectors, links, wanted[i : i + 256], n)
        at, place = np.nonzero(np.isfinite(score))
        out.append(pa.table([ids[i : i + 256][at], nodes[found[at, place]], score[at, place]], schema=schema))
    return pa.concat_tables(out)


def _inner_product(a: str, b: str) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")), F.lit(0.0), lambda s, x: s + x)


def nearest_neighbours(table: DataFrame, is_query: Column, n: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``n`` rows with the largest inner product for every query row, but for itself.

    Returns ``query_id``, ``rank`` from 1, the neighbour's id and ``score`` in double
    precision; ties go to the smaller id. All candidates are returned if there are fewer.
    Rows take no part if their id is NULL or their vector is NULL, all zeros, has a NULL or
    non-finite component or another length than most have (of two equally frequent lengths
    the longer counts). Equal vectors are one node of the graph, of which the ``n + 1``
    smallest ids can be found. An empty table gives no rows.
    """
    vector = F.col(vector_col).cast("array<float>")
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    rows = stored(table.where(F.col(id_col).isNotNull() & sound).select(F.col(id_col).cast("long").alias("id"), vector.alias("v"), is_query.alias("asks")), "vectors")
    largest = F.max(F.array_max(F.transform("v", lambda x: F.abs(x))))
    usual = rows.groupBy(F.size("v").alias("length")).agg(F.count("*").alias("n"), largest.alias("scale")).orderBy(F.desc("n"), F.desc("length")).first()
    length, scale = (usual.length, usual.scale) if usual else (1, 1.0)
    rows = rows.where(F.size("v") == length)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Vectors in single precision, which keeps short ones beside long ones; scaled so that products stay finite."""
        for batch in batches:
            values = (batch.column(1).flatten().to_numpy().reshape(-1, length) / scale).astype(np.float32)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([x.tobytes() for x in values], pa.binary())], ["id", "vector"])

    def packed(ids: DataFrame, id_name: str) -> DataFrame:
        return ids.select("id", "v").mapInArrow(pack, "id bigint, vector binary").withColumnRenamed("id", id_name)

    same = Window.partitionBy("v").orderBy("id")
    copies = stored(rows.select("id", "v", F.row_number().over(same).alias("copy"), F.first("id").over(same).alias("node")).where(F.col("copy") <= n + 1), "distinct-vectors")
    distinct, asking = copies.where("copy = 1"), rows.where("asks")
    segments, blocks = max(1, round(distinct.count() / SEGMENT)), max(1, round(asking.count() / QUERY_BLOCK))
    points = stored(packed(distinct, "node").withColumn("segment", F.pmod(F.xxhash64("node"), F.lit(segments)).cast("int")), "vector-points")
    graph = stored(first_lists(points), "neighbour-graph")
    for _ in range(ROUNDS):
        graph = stored(descend(points, graph), "neighbour-graph")

    near = F.coalesce("near", F.array().cast(_NEAR)).alias("near")  # a node alone in its segment has no list
    whole = points.join(graph, ["segment", "node"], "left").select("segment", "node", "vector", near, F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    block = F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int").alias("block")
    sent = packed(asking, "query_id").select("query_id", "vector", block, F.explode(F.sequence(F.lit(0), F.lit(segments - 1))).alias("segment"))
    pairs = whole.groupBy("segment", "block").cogroup(sent.groupBy("segment", "block"))
    found = pairs.applyInArrow(lambda g, q: _search(g, q, 2 * n), "query_id bigint, node bigint, near_score float")

    best = Window.partitionBy("query_id").orderBy(F.desc("near_score"), "node")
    close = found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= 2 * n)
    candidates = close.join(copies.select("node", "id", "v"), "node").where("id <> query_id")
    scored = candidates.join(asking.select(F.col("id").alias("query_id"), F.col("v").alias("q")), "query_id").withColumn("score", _inner_product("q", "v"))
    ranked = scored.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))).where(F.col("rank") <= n)
    return ranked.select("query_id", "rank", F.col("id").alias(id_col), "score")
