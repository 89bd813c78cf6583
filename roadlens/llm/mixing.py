"""Mixing sources to target weights, with every source cut at its exact word budget.

Each document gets a random key from a hash of its id and text. Within a source the
documents are taken in key order, whole rounds first if the budget exceeds the source.
Where the last round ends follows from prefix sums on two levels: over ranges of keys,
then over the documents of the one range in which the budget runs out. So no task ever
sorts a whole source, however large it is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored
from .words import SEPARATORS, word_count

#: Key ranges of a source, as a power of two.
RANGE_BITS = 12


def source_targets(sizes: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """Add ``target`` to rows ``source``, ``source_size``: shares by weight, none above ``most`` times its size.

    Weights go to the sources in code-point order, NULL last, and repeat. What a full
    source can't take is shared again by weight. Works on one row per source.
    """
    alone = Window.partitionBy()
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (place % len(weights) + 1).cast("int")))
    weighted = weighted.withColumns({"cap": F.col("source_size") * float(most), "all": F.sum("source_size").over(alone)})
    by_room = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    full_before = F.coalesce(F.sum("cap").over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing))
    full = F.col("cap") / F.col("weight") <= (F.col("all") - full_before) / weight_left
    shared = weighted.withColumn("full", full).withColumns(
        {
            "rest": F.col("all") - F.sum(F.when(F.col("full"), F.col("cap")).otherwise(0.0)).over(alone),
            "rest_weight": F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(alone),
        }
    )
    target = F.when(F.col("full"), F.col("cap")).otherwise(F.col("rest") * F.col("weight") / F.col("rest_weight"))
    return shared.select("source", "source_size", target.alias("target"))


def source_cuts(keyed: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """From rows ``source``, ``size``, ``key``: what each source's budget means for a document.

    Every document is taken ``rounds`` times, once more if its key is below ``cut_key``;
    of a document with that key, ``cut_words`` words are taken more.
    """
    part = F.shiftright("key", 63 - RANGE_BITS)
    ranges = stored(keyed.groupBy("source", part.alias("range")).agg(F.sum("size").alias("size")), "key-ranges")
    sizes = ranges.groupBy("source").agg(F.sum("size").alias("source_size"))
    budget = F.round("target").cast("long")
    # A source without words has nothing to take.
    rounds = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0).cast("long")
    targets = stored(
        source_targets(sizes, weights, most).withColumn("rounds", rounds).withColumn("rest", budget - F.col("rounds") * F.col("source_size")),
        "source-targets",
    )

    def crossing(rows: DataFrame, order: str) -> DataFrame:
        """The row of each source at which the running size passes what is left."""
        upto = F.sum("size").over(Window.partitionBy("source").orderBy(order).rowsBetween(Window.unboundedPreceding, 0))
        return rows.withColumn("left", F.col("rest") - upto + F.col("size")).where((F.col("left") >= 0) & (F.col("left") < F.col("size")))

    def same_source(a: DataFrame, b: DataFrame, *more: Column) -> DataFrame:
        b = b.withColumnRenamed("source", "_source")
        return a.join(b, [F.col("source").eqNullSafe(F.col("_source")), *more]).drop("_source")

    cut_range = crossing(same_source(ranges, targets.select("source", "rest")), "range").select("source", F.col("range").alias("cut_range"), F.col("left").alias("rest"))
    within = same_source(keyed, stored(cut_range, "cut-ranges"), part == F.col("cut_range")).groupBy("source", "key").agg(
        F.sum("size").alias("size"), F.count("*").alias("rows"), F.first("rest").alias("rest")
    )
    # Rows with equal keys are copies of one row; they share the cut evenly.
    cut = crossing(within, "key").select(F.col("source").alias("_source"), F.col("key").alias("cut_key"), F.floor(F.col("left") / F.col("rows")).alias("cut_words"))
    return stored(targets.join(cut, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source", "rest"), "source-cuts")


def _keyed(docs: DataFrame, id_col: str, text_col: str, seed: int) -> dict[str, Column]:
    return {"size": word_count(F.col(text_col)), "key": F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)), 1)}


def _with_taken(keyed: DataFrame, cuts: DataFrame, source: str) -> DataFrame:
    more = F.when(F.col("cut_key").isNull() | (F.col("key") > F.col("cut_key")), 0).when(F.col("key") < F.col("cut_key"), F.col("size")).otherwise(F.col("cut_words"))
    joined = keyed.join(cuts.withColumnRenamed("source", "_source"), F.col(source).eqNullSafe(F.col("_source"))).drop("_source")
    return joined.withColumn("taken", (F.col("rounds") * F.col("size") + more).cast("long"))


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3, seed: int = 7,
    id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
) -> DataFrame:
    """How many words the mix takes of every document.

    The mix has as many words as the input. Returns a row per input row: its id, ``size``
    (words), ``source_size``, ``target`` (of its source) and ``taken`` (words, repeats
    counted). A NULL source is a source; a NULL text has no words. Rows that are equal in
    id and text are treated alike. The same rows and seed give the same mix, however they
    are stored. An empty table gives no rows.
    """
    columns = [F.col(id_col).alias("id"), F.col(source_col).alias("source"), *(c.alias(n) for n, c in _keyed(docs, id_col, text_col, seed).items())]
    keyed = stored(docs.select(*columns), "keyed-documents")
    taken = _with_taken(keyed, source_cuts(keyed, weights, most), "source")
    return taken.select(F.col("id").alias(id_col), "size", "source_size", "target", "taken")


def mixed_documents(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3, seed: int = 7,
    id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
) -> DataFrame:
    """The mix itself: a row for each time a document is taken, with the input's columns.

    The document at which a source's budget ends is cut after its last word taken.
    Documents without words are in no mix.
    """
    keyed = _keyed(docs, id_col, text_col, seed)
    cuts = source_cuts(stored(docs.select(F.col(source_col).alias("source"), *(c.alias(n) for n, c in keyed.items())), "keyed-documents"), weights, most)
    row = docs.select(F.struct(*docs.columns).alias("row"), F.col(source_col).alias("own_source"), *(c.alias(n) for n, c in keyed.items()))
    taken = _with_taken(row, cuts, "own_source").where("taken > 0")
    whole, part = F.floor(F.col("taken") / F.col("size")).cast("int"), F.col("taken") % F.col("size")
    copies = F.concat(F.array_repeat(F.col("size"), whole), F.when(part > 0, F.array(part)).otherwise(F.array().cast("array<bigint>")))
    each = taken.select("row", "size", F.explode(copies).alias("words"))
    word = f"[{SEPARATORS}]*[^{SEPARATORS}]+"
    start = F.array_join(F.slice(F.regexp_extract_all(F.col("row")[text_col], F.lit(word), 0), 1, F.col("words").cast("int")), "")
    text = F.when(F.col("words") < F.col("size"), start).otherwise(F.col("row")[text_col])
    return each.select(*(text.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns))
