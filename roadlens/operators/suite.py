"""The curated layer's data tests as one result table.

Each test is declared as data (kind, table, column, argument). Row-level
tests of a table (not NULL, accepted values, hand-written row predicates) are
fused into a single aggregate per table, so they cost one scan, or none if the
violations were counted while the table was written. Key tests
(uniqueness, grain, relationships) need a grouping or an anti join, one per
table and kind. Failing rows count violating rows; a test passes with
zero.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import count_true
from . import quality as Q

HOURS = list(range(24))
BOOLEANS = [True, False]


@dataclass(frozen=True)
class Test:
    kind: str  # not_null | unique | accepted_values | relationships | row | table
    table: str
    column: str = ""
    arg: object = None

    @property
    def name(self) -> str:
        label = f"{self.kind}:{self.table}"
        return f"{label}.{self.column}" if self.column else label


def _not_null(table: str, *cols: str) -> list[Test]:
    return [Test("not_null", table, c) for c in cols]


def _unique(table: str, *cols: str) -> list[Test]:
    return [Test("unique", table, c) for c in cols]


def _accepted(table: str, values: list, *cols: str) -> list[Test]:
    return [Test("accepted_values", table, c, values) for c in cols]


STAGED_FLAGS = [
    "crash_date_estimated_flag", "intersection_related_flag", "not_right_of_way_flag", "hit_and_run_flag",
    "photos_taken_flag", "statements_taken_flag", "dooring_flag", "work_zone_flag", "workers_present_flag",
    "has_coordinates", "is_injury_crash", "is_fatal_crash",
]


def declared_tests() -> list[Test]:
    """The 80 tests of the raw, staged and curated tables."""
    t: list[Test] = []
    t += _not_null("raw", "crash_record_id") + _unique("raw", "crash_record_id")
    t += _not_null("staged", "crash_record_id") + _unique("staged", "crash_record_id")
    t += _not_null("staged", "crash_datetime", "crash_date")
    t += _accepted("staged", list(range(1, 13)), "crash_month")
    t += _accepted("staged", list(range(1, 8)), "crash_day_of_week")
    t += _accepted("staged", HOURS, "crash_hour")
    t += _accepted("staged", BOOLEANS, *STAGED_FLAGS)
    for dim, key, label in [
        ("dim_date", "date_key", "full_date"),
        ("dim_weather", "weather_key", "weather_condition"),
        ("dim_lighting", "lighting_key", "lighting_condition"),
        ("dim_severity", "severity_key", "severity_label"),
    ]:
        t += _not_null(dim, key) + _unique(dim, key) + _not_null(dim, label) + _unique(dim, label)
    t += _not_null("fact", "crash_record_id") + _unique("fact", "crash_record_id")
    for key, dim in [("date_key", "dim_date"), ("weather_key", "dim_weather"),
                     ("lighting_key", "dim_lighting"), ("severity_key", "dim_severity")]:
        t += _not_null("fact", key) + [Test("relationships", "fact", key, dim)]
    t += _not_null("fact", "crash_datetime", "crash_date", "injuries_total", "injuries_fatal",
                   "is_injury_crash", "is_fatal_crash", "crash_count")
    t += _accepted("fact", [1], "crash_count")
    t += _not_null("mart_daily", "date_key") + _unique("mart_daily", "date_key")
    t += _not_null("mart_daily", "full_date", "crash_count", "injury_crash_count", "fatal_crash_count",
                   "total_injuries")
    t += _not_null("mart_risk", "weather_key", "lighting_key", "crash_count", "injury_crash_rate",
                   "fatal_crash_rate")
    t += _not_null("mart_severity", "severity_key") + _unique("mart_severity", "severity_key")
    t += _not_null("mart_severity", "crash_count", "crash_share", "total_injuries")
    # Hand-written tests.
    t += [
        Test("row", "raw", "binary_flags"),
        Test("row", "staged", "coordinates"),
        Test("row", "staged", "temporal_ranges"),
        Test("row", "fact", "measures"),
        Test("table", "mart_daily", "reconciles_with_fact"),
        Test("row", "mart_risk", "rates_within_0_1"),
        Test("table", "mart_risk", "grain"),
        Test("table", "mart_severity", "shares_sum_to_1"),
    ]
    return t


def _row_predicate(test: Test) -> Column:
    """Violation predicate of a fused row-level test (NULL counts as no violation)."""
    c = F.col(test.column) if test.kind != "row" else None
    if test.kind == "not_null":
        return c.isNull()
    if test.kind == "accepted_values":
        return c.isNotNull() & ~c.isin(list(test.arg))
    if test.column == "coordinates":
        outside = ~F.col("latitude").between(41, 43) | ~F.col("longitude").between(-88, -87)
        return F.col("has_coordinates") & outside
    if test.column == "temporal_ranges":
        return (
            F.coalesce(~F.col("crash_hour").between(0, 23), F.lit(False))
            | F.coalesce(~F.col("crash_day_of_week").between(1, 7), F.lit(False))
            | F.coalesce(~F.col("crash_month").between(1, 12), F.lit(False))
        )
    if test.column == "measures":
        return (
            (F.col("injuries_total") < 0) | (F.col("injuries_fatal") < 0)
            | (F.col("injuries_fatal") > F.col("injuries_total")) | (F.col("crash_count") != 1)
        )
    if test.column == "rates_within_0_1":
        r1, r2 = F.col("injury_crash_rate"), F.col("fatal_crash_rate")
        return (r1 < 0) | (r1 > 1) | (r2 < 0) | (r2 > 1)
    raise ValueError(test.name)


def _row_tests(table: str) -> list[Test]:
    return [
        t for t in declared_tests()
        if t.table == table and (t.kind in ("not_null", "accepted_values") or (t.kind == "row" and t.column != "binary_flags"))
    ]


def row_violations(table: str) -> dict[str, Column]:
    """For every row-level test of a table, an aggregate that counts the rows violating it."""
    return {t.name: count_true(F.coalesce(_row_predicate(t), F.lit(False))) for t in _row_tests(table)}


def run_suite(tables: dict[str, DataFrame], counted: dict[str, int] | None = None) -> DataFrame:
    """Run every declared test over ``tables`` (keyed by the names used above).

    ``counted`` holds violations by test name that are known already, as from
    :func:`row_violations`. Returns (test_name, table_name, failing_rows, passed).
    """
    tests, counted = declared_tests(), counted or {}
    parts: list[DataFrame] = []
    known = [(t.name, t.table, counted[t.name]) for t in tests if t.name in counted]
    if known:
        spark = next(iter(tables.values())).sparkSession
        parts.append(spark.createDataFrame(known, "test_name string, table_name string, failing_rows bigint"))
    for table in dict.fromkeys(t.table for t in tests):
        group = [t for t in _row_tests(table) if t.name not in counted]
        if not group:
            continue
        violations = row_violations(table)
        one = tables[table].agg(*[violations[t.name].alias(f"t{i}") for i, t in enumerate(group)])
        structs = [
            F.struct(F.lit(t.name).alias("test_name"), F.lit(t.table).alias("table_name"),
                     F.col(f"t{i}").alias("failing_rows"))
            for i, t in enumerate(group)
        ]
        parts.append(one.select(F.inline(F.array(*structs))))

    def one_count(name: str, table: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).cast("bigint").alias("failing_rows")).select(
            F.lit(name).alias("test_name"), F.lit(table).alias("table_name"), "failing_rows"
        )

    # Uniqueness tests of one table share a single shuffle: the tested columns
    # are unpivoted to (column, value) and counted together, with map-side
    # partial counts, so even a hot value costs one row per task.
    unique: dict[str, list[Test]] = {}
    for t in tests:
        if t.kind == "unique":
            unique.setdefault(t.table, []).append(t)
    for table, group in unique.items():
        pairs = F.array(
            *[F.struct(F.lit(t.column).alias("c"), F.col(t.column).cast("string").alias("v")) for t in group]
        )
        repeated = (
            tables[table].select(F.inline(pairs)).where(F.col("v").isNotNull())
            .groupBy("c", "v").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
        )
        one = repeated.agg(*[count_true(F.col("c") == t.column).alias(f"u{i}") for i, t in enumerate(group)])
        structs = [
            F.struct(F.lit(t.name).alias("test_name"), F.lit(t.table).alias("table_name"),
                     F.col(f"u{i}").alias("failing_rows"))
            for i, t in enumerate(group)
        ]
        parts.append(one.select(F.inline(F.array(*structs))))

    # Relationships of one table share a pass as well: its keys are unpivoted to (column, value)
    # and counted before they meet those of all its parents.
    def keys(df: DataFrame, *columns: str) -> DataFrame:
        pairs = F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).cast("bigint").alias("v")) for c in columns])
        return df.select(F.explode(pairs).alias("key")).where("key.v IS NOT NULL")

    related: dict[str, list[Test]] = {}
    for t in tests:
        if t.kind == "relationships":
            related.setdefault(t.table, []).append(t)
    for table, group in related.items():
        parents = reduce(DataFrame.unionAll, [keys(tables[t.arg], t.column) for t in group])
        missing = Q.missing_parents(keys(tables[table], *[t.column for t in group]), "key", parents, "key")
        held = [F.when(F.col("missing_key.c") == t.column, F.col("child_rows")) for t in group]
        one = missing.agg(*[F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias(f"r{i}") for i, n in enumerate(held)])
        structs = [
            F.struct(F.lit(t.name).alias("test_name"), F.lit(t.table).alias("table_name"),
                     F.col(f"r{i}").alias("failing_rows"))
            for i, t in enumerate(group)
        ]
        parts.append(one.select(F.inline(F.array(*structs))))

    for t in tests:
        df = tables.get(t.table)
        if t.kind == "row" and t.column == "binary_flags":
            parts.append(one_count(t.name, t.table, Q.check_binary_flags(df)))
        elif t.kind == "table" and t.column == "reconciles_with_fact":
            parts.append(one_count(t.name, t.table, Q.check_totals_reconcile(tables["fact"], df)))
        elif t.kind == "table" and t.column == "grain":
            parts.append(one_count(t.name, t.table, Q.check_grain(df, ["weather_key", "lighting_key"])))
        elif t.kind == "table" and t.column == "shares_sum_to_1":
            parts.append(one_count(t.name, t.table, Q.check_shares_sum(df, "crash_share")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("failing_rows") == 0)
