"""Quality rules: counts on the text itself, then a language-model style likelihood ratio.

The language model reads how words end: its n-grams are the last two characters of every
word together with those of the next one, hashed into buckets. One multinomial is estimated
on trusted documents, one on all documents. A document's score is its log-likelihood ratio
between the two, divided by its number of n-grams; documents below the threshold go. New
words mostly have known endings, so the model says something about every word, and the
number of buckets need only grow with the square root of the corpus.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import stored
from .words import SEPARATORS, word_array

#: Characters that prose has few of.
SYMBOLS = "#*$%&|<>"
#: Buckets for each square root of a byte of text.
GROWTH = 2
#: The lowest mean log ratio of a document that is kept.
THRESHOLD = -0.1
#: The columns that the rules add.
ADDED = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "log_ratio", "base_failed", "kept")


def _without(text: Column, characters: str) -> Column:
    for c in characters:
        text = F.replace(text, F.lit(c), F.lit(""))
    return text


def _neighbours(elements: str) -> Column:
    """A hash of every element with the next one."""
    n = F.greatest(F.size(elements) - 1, F.lit(0))
    return F.zip_with(F.slice(elements, 1, n), F.slice(elements, 2, n), lambda a, b: F.xxhash64(a, b))


def _analysed(docs: DataFrame, text_col: str) -> DataFrame:
    """Rows ``row`` (all columns), ``text``, ``words`` and the hashed ``grams`` of how words end.

    What several expressions use is a column here: inside an array function Spark would
    compute it again for every use.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.struct(*docs.columns).alias("row"), text.alias("text")).withColumn("words", word_array(F.col("text")))
    return rows.withColumn("ends", F.transform("words", lambda w: F.substring(w, -2, 2))).withColumn("grams", _neighbours("ends"))


def _bucket(gram: Column, buckets: int) -> Column:
    """The bucket of a hashed n-gram; ``buckets`` is a power of two."""
    return gram.bitwiseAND(buckets - 1).cast("int")


def _with_counts(rows: DataFrame) -> DataFrame:
    """Add the base counts of each text as columns."""
    none = F.array(F.lit(None).cast("struct<h:bigint,i:int>"))
    rows = rows.withColumn("pairs", _neighbours("words"))
    rows = rows.withColumn("threes", F.zip_with(F.slice("pairs", 1, F.greatest(F.size("pairs") - 1, F.lit(0))), F.slice("words", 3, F.greatest(F.size("words") - 2, F.lit(0))), lambda a, b: F.xxhash64(a, b)))
    # Runs of three words in order of their hash, unless all differ; between each two neighbours, whether they are equal.
    some = F.size(F.array_distinct("threes")) < F.size("threes")
    rows = rows.withColumn("runs", F.when(some, F.sort_array(F.transform("threes", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))).otherwise(F.array().cast("array<struct<h:bigint,i:int>>")))
    equal = F.zip_with(F.concat(none, "runs"), F.concat("runs", none), lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])))
    places = F.array_distinct(F.flatten(F.array_compact(equal)))
    rows = rows.withColumn("lines", F.filter(F.split("text", "\n"), lambda line: F.length(_without(line, SEPARATORS)) > 0))
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(_without(F.col("text"), SEPARATORS)),
        "n_symbols": F.length("text") - F.length(_without(F.col("text"), SYMBOLS)),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.size(F.array_distinct(F.flatten(F.transform(places, lambda i: F.array(i, i + 1, i + 2))))),
    }
    return rows.withColumns({name: count.cast("long") for name, count in counts.items()})


def looks_clean() -> Column:
    """Texts trusted to show what prose looks like: varied words, hardly any symbols, not all capitals.

    A script without capitals and small letters is written in neither, so it passes.
    """
    n = F.size("words")
    symbols = F.length("text") - F.length(_without(F.col("text"), SYMBOLS + "!"))
    shouted = (F.col("text") == F.upper("text")) & (F.col("text") != F.lower("text"))
    return (n >= 50) & (symbols * 100 <= n) & (F.size(F.array_distinct("words")) * 8 >= n) & ~shouted


def bucket_count(docs: DataFrame, text_col: str = "text") -> int:
    """The power of two from ``GROWTH`` times the square root of the corpus in bytes."""
    size = docs.agg(F.sum(F.octet_length(F.col(text_col).cast("string")))).first()[0] or 0
    return 1 << math.ceil(math.log2(GROWTH * math.sqrt(size) + 1))


def log_ratios(rows: DataFrame, trusted: Column, buckets: int) -> DataFrame:
    """One row with ``ratios``: by bucket, the log of its share in trusted texts over its share in all texts, smoothed by one count."""
    # Two steps: what stands beside explode() is computed for every row that it makes.
    # explode() itself would first filter the texts by the size of their n-grams, and prepare each text again for that.
    grams = rows.select(trusted.alias("trusted"), "grams").select("trusted", F.explode_outer("grams").alias("gram")).where("gram IS NOT NULL")
    counts = grams.groupBy(_bucket(F.col("gram"), buckets).alias("bucket")).agg(F.count("*").alias("n"), F.count_if("trusted").alias("good"))
    counts = stored(counts, "n-gram-counts")
    n, good = (x or 0 for x in counts.agg(F.sum("n"), F.sum("good")).first())
    every = rows.sparkSession.range(buckets).select(F.col("id").cast("int").alias("bucket")).join(counts, "bucket", "left").na.fill(0)
    ratio = F.log((F.col("good") + 1) / (F.col("n") + 1) * ((n + buckets) / (good + buckets))) if good else F.lit(0.0)
    placed = F.struct("bucket", ratio.cast("float").alias("ratio"))
    parts = every.groupBy(F.shiftright("bucket", 12).alias("part")).agg(F.sort_array(F.collect_list(placed))["ratio"].alias("ratios"))
    return stored(parts.agg(F.flatten(F.sort_array(F.collect_list(F.struct("part", "ratios")))["ratios"]).alias("ratios")), "log-ratios")


def apply_quality_rules(docs: DataFrame, trusted: Column | None = None, buckets: int | None = None, threshold: float = THRESHOLD, text_col: str = "text") -> DataFrame:
    """Add the base counts, ``base_failed``, ``log_ratio`` and ``kept`` to every document.

    ``base_failed``: fewer than 50 words, or more than half of them in runs of three words
    that the text repeats. ``kept``: not failed, and ``log_ratio`` at least ``threshold``.
    ``trusted`` marks the documents of the target distribution by the fields of ``row``;
    without it, those that look clean. If none is trusted all ratios are 0. A NULL text
    counts as empty and fails; an empty table gives no rows. Columns of the same names are
    replaced. Without ``buckets`` their number follows the size of all texts. The log ratios
    of the buckets, 4 bytes each, are held by every task: 2 MB for 30 GB of text.
    """
    if buckets is not None and (buckets < 1 or buckets & (buckets - 1)):
        raise ValueError("buckets must be a power of two")
    rows = _analysed(docs, text_col)
    buckets = buckets or bucket_count(docs, text_col)
    table = log_ratios(rows, looks_clean() if trusted is None else trusted, buckets)
    # As a column of its own the array would be copied for every text. The numbered rows keep that column apart
    # from the steps before it, and the optimizer then puts the subquery where the column is used.
    numbered = rows.withColumn("number", F.monotonically_increasing_id()).select("*", table.scalar().alias("ratios"))
    total = F.aggregate("grams", F.lit(0.0), lambda sum_, gram: sum_ + F.get("ratios", _bucket(gram, buckets)))
    ratio = F.when((F.col("number") >= 0) & (F.size("grams") > 0), total / F.size("grams")).otherwise(0.0)
    counted = _with_counts(numbered.select(*rows.columns, ratio.alias("log_ratio")))
    failed = (F.col("n_words") < 50) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 50)
    judged = counted.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & (F.col("log_ratio") >= threshold))
    return judged.select(*(F.col("row")[c].alias(c) for c in docs.columns if c not in ADDED), *ADDED)


def passing_documents(docs: DataFrame, trusted: Column | None = None, buckets: int | None = None, threshold: float = THRESHOLD, text_col: str = "text") -> DataFrame:
    """The documents that the quality rules keep, with the input's columns."""
    # A plain filter would be moved below the steps that prepare each text, and repeat them for every use.
    # It stays above a column that numbers the rows.
    judged = apply_quality_rules(docs.select(F.struct(*docs.columns).alias("document"), F.col(text_col).alias("text")), trusted, buckets, threshold)
    return judged.withColumn("place", F.monotonically_increasing_id()).where(F.col("kept") & (F.col("place") >= 0)).select("document.*")
