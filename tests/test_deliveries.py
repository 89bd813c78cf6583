"""Checks and merging of deliveries on made-up crash rows and export lines (not real crashes)."""

from datetime import datetime

from roadlens.plans.deliveries import merge_deliveries, validate_deliveries
from roadlens.schema import RAW_NAMES, RAW_SCHEMA
from roadlens.sources import read_build

HEADER = ",".join(n.upper() for n in RAW_NAMES)


def _row(crash_id, street, hour=5):
    values = {"crash_record_id": crash_id, "street_name": street, "crash_hour": hour, "crash_date": "03/05/2021 01:05:07 PM"}
    return [values.get(name) for name in RAW_NAMES]


def _line(*args, **kwargs):
    return ",".join("" if v is None else str(v) if isinstance(v, int) else f'"{v}"' for v in _row(*args, **kwargs))


def _save(spark, folder, deliveries, **corrected):
    files = {
        "a.csv": [_line("1", "old"), _line(" 1 ", "A"), _line("", "A blank"), _line("9", "A", hour=99)],
        "b.csv": [_line("9", "B"), _line("2", "B")],
        "bad.csv": [_line("3", "bad") + ",more"],
    } | {f"{name}.csv": rows for name, rows in corrected.items()}
    lines = [(name, i, line) for name, rows in files.items() for i, line in enumerate([HEADER, *rows], 1)]
    raw = [_row("1", "x"), _row("1", "x again"), _row("3", "x"), _row("3", "x"), _row(None, "x none"), _row(" ", "x blank")]
    tables = {
        "crash_reports": spark.createDataFrame(raw, RAW_SCHEMA),
        "crash_csv_lines": spark.createDataFrame(lines, "file_name string, line_no bigint, line string"),
        "load_batches": spark.createDataFrame(deliveries, "batch_id bigint, file_name string, delivered_at timestamp_ntz, expected_rows bigint"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


DELIVERIES = [
    (7, "a.csv", datetime(2025, 1, 1), 4), (5, "bad.csv", datetime(2025, 1, 2), 1),
    (4, "b.csv", datetime(2025, 1, 3), None), (3, "a.csv", datetime(2025, 1, 4), 5), (2, "none.csv", datetime(2025, 1, 5), 6),
]
MERGED = sorted([
    ("x", None), ("x", None), ("x none", None), ("x blank", None), ("A", 7), ("A blank", 7), ("B", 4), ("B", 4),
], key=str)


def _seen(df):
    return sorted(((r.street_name, r.batch_id) for r in df.collect()), key=str)


def test_merge_replaces_by_id_at_once_or_step_by_step(spark, tmp_path):
    everything = _save(spark, tmp_path / "all", DELIVERIES)
    target = str(tmp_path / "merged")
    merged = merge_deliveries(spark, everything, str(tmp_path / "once"))
    assert merged.columns == [*RAW_NAMES, "batch_id"]
    assert _seen(merged) == MERGED
    merge_deliveries(spark, _save(spark, tmp_path / "early", DELIVERIES[:2]), target)
    assert _seen(merge_deliveries(spark, everything, target)) == MERGED
    assert _seen(merge_deliveries(spark, everything, target)) == MERGED  # nothing new
    verdicts = {r.batch_id: r.accepted for r in read_build(spark, target, "deliveries").collect()}
    assert verdicts == {7: True, 5: False, 4: True, 3: True, 2: None}
    assert read_build(spark, target, "fact_crashes").count() == len(MERGED)


def test_every_delivery_is_checked(spark, tmp_path):
    out = {r.batch_id: r for r in validate_deliveries(spark, _save(spark, tmp_path / "all", DELIVERIES)).collect()}
    got = {b: (r.loaded_row_count, r.row_count_difference, r.row_count_matches_expected, r.invalid_crash_hours) for b, r in out.items()}
    assert got == {7: (4, 0, True, 1), 5: (0, -1, False, 0), 4: (2, None, None, 0), 3: (4, -1, False, 1), 2: (0, -6, False, 0)}
    assert out[7].null_or_blank_crash_record_ids == 1 and out[7].duplicate_id_rows_excluding_missing_ids == 1
    assert out[7].latest_crash_datetime == datetime(2021, 3, 5, 13, 5, 7) and out[2].latest_crash_datetime is None


def test_a_corrected_file_replaces_a_rejected_one(spark, tmp_path):
    target = str(tmp_path / "merged")
    merge_deliveries(spark, _save(spark, tmp_path / "first", DELIVERIES), target)
    again = [*DELIVERIES, (11, "bad.csv", datetime(2025, 2, 1), 1), (12, "a.csv", datetime(2025, 2, 2), 4)]
    merged = merge_deliveries(spark, _save(spark, tmp_path / "second", again, bad=[_line("3", "good")]), target)
    assert _seen(merged) == sorted([x for x in MERGED if x != ("x", None)] + [("good", 11)], key=str)
