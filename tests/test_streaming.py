"""Streaming loaders on made-up arrivals written by the test itself."""

from pyspark.sql import functions as F

from roadlens.plans.ingest import run_daily_stream, run_export_stream
from roadlens.schema import RAW_COLUMNS, RAW_NAMES
from roadlens.sources import crash_reports, parse_export_lines
from roadlens.streaming import daily_counts
from roadlens.operators.staging import stage_crashes

HEADER = ",".join(n.upper() for n in RAW_NAMES)


def _record(i, bad=False):
    vals = []
    for name, kind, _, _ in RAW_COLUMNS:
        if kind == "bigint":
            vals.append("x" if bad and name == "num_units" else str(i))
        elif kind == "double":
            vals.append("1.5")
        else:
            vals.append(f'"{name}-{i}"')
    return ",".join(vals)


def _write(path, lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join(lines) + "\n")


def test_export_stream_loads_each_file_once_and_resumes(spark, tmp_path):
    inbox = tmp_path / "inbox"
    files = {
        "a.csv": [HEADER, _record(1), _record(2)],
        "b.csv": [HEADER, _record(3), _record(4, bad=True)],
    }
    for name, lines in files.items():
        _write(inbox / name, lines)
    target = str(tmp_path / "loaded")
    first = run_export_stream(spark, str(inbox), target)
    assert sorted(r.line_no for r in first.collect()) == [2, 3]
    # A later arrival, and the first file delivered again under another folder.
    _write(inbox / "c.csv", [HEADER, _record(5)])
    _write(inbox / "again" / "a.csv", files["a.csv"])
    second = run_export_stream(spark, str(inbox), target)
    got = sorted((r.file_name, r.line_no) for r in second.collect())
    assert got == [("a.csv", 2), ("a.csv", 3), ("c.csv", 2)]
    # Same records as the batch loader over the same lines.
    rows = [(n, i + 1, line) for n, ls in {**files, "c.csv": [HEADER, _record(5)]}.items() for i, line in enumerate(ls)]
    batch, _ = parse_export_lines(spark.createDataFrame(rows, "file_name string, line_no bigint, line string"))
    assert sorted(map(tuple, batch.collect())) == sorted(map(tuple, second.select(*batch.columns).collect()))


def test_small_files_share_a_batch(spark, tmp_path):
    for i in range(20):
        _write(tmp_path / "inbox" / f"{i}.csv", [HEADER, _record(i)])
    target = tmp_path / "loaded"
    assert run_export_stream(spark, str(tmp_path / "inbox"), str(target)).count() == 20
    assert len(list((target / "files").glob("batch_id=*"))) == 1


def test_daily_stream_updates_old_days_without_double_counting(spark, data_dir, tmp_path):
    base = f"{data_dir}/sf0.001"
    raw = crash_reports(spark, base)
    inbox = tmp_path / "raw"
    halves = raw.randomSplit([0.5, 0.5], seed=7)
    halves[0].write.parquet(str(inbox / "part-1"))
    target = str(tmp_path / "daily")
    run_daily_stream(spark, str(inbox), target)
    halves[1].write.parquet(str(inbox / "part-2"))
    got = run_daily_stream(spark, str(inbox), target)
    want = daily_counts(stage_crashes(raw))
    cols = ["crash_date", "crash_count", "injury_crash_count", "fatal_crash_count", "total_injuries"]
    assert sorted(got.select(*cols).collect()) == sorted(want.select(*cols).collect())
    assert got.agg(F.sum("crash_count")).first()[0] == stage_crashes(raw).where("crash_date is not null").count()
