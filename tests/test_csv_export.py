"""Strict export loading on made-up export lines (invented records, not real crashes)."""

from roadlens.schema import RAW_COLUMNS, RAW_NAMES
from roadlens.sources import parse_export_lines

HEADER = ",".join(n.upper() for n in RAW_NAMES)


def _record(overrides=None):
    vals = []
    for name, kind, _, _ in RAW_COLUMNS:
        if kind == "bigint":
            vals.append("30")
        elif kind == "double":
            vals.append("41.5")
        else:
            vals.append(f'"{name}"')
    for i, v in (overrides or {}).items():
        vals[i] = v
    return ",".join(vals)


def _lines(spark, files):
    rows = []
    for name, lines in files.items():
        for i, line in enumerate(lines, start=1):
            rows.append((name, i, line))
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_accepts_clean_files_and_keeps_values_as_written(spark):
    quoted = _record({0: '"a ""quoted"", id"', 1: "", 4: '""', 9: '"  padded "'})
    lines = _lines(spark, {"ok.csv": ["﻿" + HEADER, quoted + "\r", _record()]})
    records, files = parse_export_lines(lines)
    assert files.first().accepted
    rows = {r.line_no: r for r in records.collect()}
    assert set(rows) == {2, 3}
    r = rows[2]
    assert r.crash_record_id == 'a "quoted", id'
    assert r.crash_date_est_i is None  # unquoted empty
    assert r.traffic_control_device == ""  # quoted empty
    assert r.trafficway_type == "  padded "
    assert r.posted_speed_limit == 30 and r.latitude == 41.5


def test_one_bad_record_rejects_the_whole_file(spark):
    bad_int = _record({3: "30 MPH"})
    too_few = ",".join(_record().split(",")[:-1])
    too_many = _record() + ","
    open_quote = _record({0: '"never closed'})
    files = {
        "good.csv": [HEADER, _record(), _record()],
        "bad_int.csv": [HEADER, _record(), bad_int],
        "few.csv": [HEADER, too_few],
        "many.csv": [HEADER, too_many, _record()],
        "quote.csv": [HEADER, _record(), _record(), open_quote],
        "word.csv": [HEADER, _record({36: "two"})],
    }
    records, verdicts = parse_export_lines(_lines(spark, files))
    v = {r.file_name: (r.accepted, r.first_bad_line) for r in verdicts.collect()}
    assert v == {
        "good.csv": (True, None),
        "bad_int.csv": (False, 3),
        "few.csv": (False, 2),
        "many.csv": (False, 2),
        "quote.csv": (False, 4),
        "word.csv": (False, 2),
    }
    assert {r.file_name for r in records.collect()} == {"good.csv"}


def test_repeated_delivery_counts_once_and_conflicts_reject(spark):
    rows = [("twice.csv", 1, HEADER), ("twice.csv", 2, _record()), ("twice.csv", 2, _record() + "\r"),
            ("twice.csv", 1, HEADER), ("clash.csv", 1, HEADER), ("clash.csv", 2, _record()),
            ("clash.csv", 2, _record({3: "25"}))]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    records, verdicts = parse_export_lines(lines)
    v = {r.file_name: r.accepted for r in verdicts.collect()}
    assert v == {"twice.csv": True, "clash.csv": False}
    assert records.count() == 1


def test_load_matches_given_export_lines(spark, small):
    from roadlens.plans.ingest import load_raw_snapshot

    out = load_raw_snapshot(spark, small)
    assert out.columns == RAW_NAMES + ["file_name", "line_no"]
    assert out.groupBy("file_name", "line_no").count().where("count > 1").count() == 0
    again = load_raw_snapshot(spark, small)
    assert again.count() == out.count()


def test_read_export_files_from_a_folder(spark, tmp_path):
    (tmp_path / "good.csv").write_text("\n".join([HEADER, _record(), _record()]) + "\n")
    (tmp_path / "bad.csv").write_text("\n".join([HEADER, _record({3: "x"})]) + "\n")
    from roadlens.sources import read_export_files

    records, files = read_export_files(spark, str(tmp_path))
    assert {r.file_name: r.accepted for r in files.collect()} == {"good.csv": True, "bad.csv": False}
    assert sorted(r.line_no for r in records.collect()) == [2, 3]


def test_lines_keep_their_numbers_when_several_tasks_read_a_file(spark, tmp_path):
    from roadlens.sources import read_export_files

    records = [_record({0: f'"id-{i}"'}) for i in range(2, 402)]
    (tmp_path / "long.csv").write_text("\n".join([HEADER, *records]) + "\n")
    (tmp_path / "late.csv").write_text("\n".join([HEADER, *records[:299], _record({3: "x"}), *records[300:]]))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 8
        loaded, files = read_export_files(spark, str(tmp_path))
        verdicts = {r.file_name: (r.accepted, r.first_bad_line, r.records) for r in files.collect()}
        rows = loaded.select("crash_record_id", "line_no").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert verdicts == {"long.csv": (True, None, 400), "late.csv": (False, 301, 400)}
    assert sorted(r.line_no for r in rows) == list(range(2, 402))
    assert all(r.crash_record_id == f"id-{r.line_no}" for r in rows)


def test_an_empty_last_record_rejects_the_file(spark, tmp_path):
    from roadlens.sources import read_export_files

    (tmp_path / "blank.csv").write_text("\n".join([HEADER, _record(), ""]) + "\n")
    _, files = read_export_files(spark, str(tmp_path))
    assert files.first().first_bad_line == 3
