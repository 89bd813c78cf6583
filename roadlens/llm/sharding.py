"""Balanced shards by vector bin packing.

A group of equal texts has a vector: bytes, words and rows. Small groups are hashed into a
fixed number of parcels; a larger group is a parcel of its own. The parcels, largest
first, go to the shard whose remaining capacity has the largest dot product with their
vector. Only a group that no shard has room for is cut, into pieces that are placed one
by one. The number of parcels is a parameter, so placing them takes
the same effort for any amount of data; all work on documents is done by Spark.
"""

from __future__ import annotations

from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored
from .words import word_count

#: Parcels that small groups are hashed into. Larger groups add fewer than three times as many.
PARCELS = 4096
#: The largest piece of a group that has to be cut, as a share of a shard.
LARGEST_PIECE = 1 / 16
MEASURES = ("size", "words", "rows")


def place_parcels(vectors: np.ndarray, shards: int, groups: list | None = None) -> np.ndarray:
    """The shard of each parcel (rows: bytes, words, rows), for equal totals in every measure.

    Parcels that lie side by side with equal ``groups`` are pieces of one group, which
    stay together if a shard has room for all of them.
    """
    share = vectors / np.maximum(vectors.sum(0), 1) * shards
    left = np.ones((shards, vectors.shape[1]))
    placed = np.zeros(len(vectors), int)
    together = [np.array([i for i, _ in g]) for _, g in groupby(enumerate(groups or range(len(vectors))), key=lambda x: x[1])]
    for pieces in sorted(together, key=lambda g: -share[g].sum()):
        whole = share[pieces].sum(0)
        room = (left >= whole).all(1)
        for part in [pieces] if len(pieces) == 1 or room.any() else pieces[:, None]:
            size = share[part].sum(0)
            if len(part) == 1:
                room = (left[:, 0] >= size[0]) | (left[:, 0] == left[:, 0].max())  # bytes are the tightest measure
            placed[part] = shard = np.argmax(np.where(room, left @ size, -np.inf))
            left[shard] -= size
    return placed


def shard_documents(docs: DataFrame, shards: int = 8, parcels: int = PARCELS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Assign every document to a shard so that bytes, words and rows are nearly equal.

    Bytes come first: many short copies of one text, which stay together, can leave their
    shard with more rows than others.
    Returns a row per input row: its id, ``size`` (UTF-8 bytes and one for the row),
    ``text_crc32``, ``shard`` and ``slot``, its place there, without gaps from 0. Equal
    texts share a shard unless none has room for all of them. A NULL text has size 1 and is
    a text of its own; NULL and repeated ids are rows like others. Rows equal in id and text
    may swap places. An empty table gives no rows.
    """
    text = F.col(text_col)
    measured = stored(
        docs.select(
            F.col(id_col).alias("id"), (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"), word_count(text).alias("words"),
            F.crc32(F.coalesce(text, F.lit(""))).alias("text_crc32"), F.xxhash64(text).alias("group"), F.monotonically_increasing_id().alias("row"),
        ),
        "measured-documents",
    )
    sums = [F.sum("size").alias("size"), F.sum("words").alias("words"), F.count("*").alias("rows")]
    groups = stored(measured.groupBy("group").agg(*sums), "text-groups")
    whole = groups.agg(*(F.sum(m).alias(m) for m in MEASURES)).first()
    share = F.greatest(*(F.col(m) / max(whole[m] or 1, 1) for m in MEASURES))
    cuts = F.ceil(share * shards / LARGEST_PIECE).cast("int")
    large = groups.where(share * parcels > 1).select(F.col("group").alias("large"), cuts.alias("cuts"))  # fewer than 3 * parcels rows
    split = measured.join(F.broadcast(large.where("cuts > 1")), F.col("group") == F.col("large"))
    # An id that is a large part of such a group is dealt out row by row; fewer than cuts * 4 ids in each.
    often = split.groupBy("large", "id").agg(F.count("*").alias("n"), F.first("cuts").alias("cuts")).join(groups.select(F.col("group").alias("large"), "rows"), "large")
    often = often.where("n > 1 and n * cuts * 4 > rows").select(F.col("large").alias("of"), F.col("id").alias("often"), F.lit(True).alias("by_row"))
    cut = F.pmod(F.xxhash64("id", F.when(F.col("by_row"), F.col("row")), F.lit(1)), F.col("cuts")).cast("int")
    parcel = F.when(F.col("large").isNull(), F.pmod("group", F.lit(parcels)).cast("int"))
    in_groups = measured.join(F.broadcast(large), F.col("group") == F.col("large"), "left")
    in_parcels = in_groups.join(F.broadcast(often), (F.col("large") == F.col("of")) & F.col("id").eqNullSafe(F.col("often")), "left").select(
        "id", "size", "words", "text_crc32", parcel.alias("parcel"), F.when(parcel.isNull(), F.col("large")).alias("large"), F.when(parcel.isNull(), cut).alias("cut")
    )
    keys = ["parcel", "large", "cut"]
    found = in_parcels.groupBy(*keys).agg(*sums).orderBy(*keys).collect()  # bounded by the number of parcels
    chosen = place_parcels(np.array([[r[m] for m in MEASURES] for r in found], float).reshape(-1, len(MEASURES)), shards, [(r.parcel, r.large) for r in found])
    filled, packed = [0] * shards, []
    for r, shard in zip(found, chosen.tolist()):
        packed.append((*(r[k] for k in keys), shard, filled[shard]))
        filled[shard] += r.rows
    places = docs.sparkSession.createDataFrame(packed, "p int, l bigint, c int, shard int, before bigint")
    same = F.col("parcel").eqNullSafe(F.col("p")) & F.col("large").eqNullSafe(F.col("l")) & F.col("cut").eqNullSafe(F.col("c"))
    within = F.row_number().over(Window.partitionBy("shard", "before").orderBy("id", "text_crc32", "size")) - 1
    placed = in_parcels.join(F.broadcast(places), same)
    return placed.select(F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("before") + within).alias("slot"))
