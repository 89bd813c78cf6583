"""Sinks: full-refresh tables, named views and the shared work folder.

A replaced table is written as a new version folder next to the older ones and
becomes visible only once Spark's commit protocol has written its ``_SUCCESS``
marker; readers take the newest committed version. A failed write therefore
leaves the previous version in place, and a rerun never duplicates rows.

Tables that belong together are written into one build folder. They become
visible together, when the last step puts the marker into that folder.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession


def work_dir(spark: SparkSession) -> str:
    """Shared folder for lineage cuts and stored intermediate results.

    Taken from the session: ``spark.checkpoint.dir`` if set, else the
    SparkContext's checkpoint folder, else a folder under the SQL warehouse.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    try:
        sc_dir = spark.sparkContext.getCheckpointDir()
    except Exception:  # sessions without a local SparkContext
        sc_dir = None
    if sc_dir:
        return sc_dir.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_roadlens"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def stored_files(spark: SparkSession, path: str) -> tuple[tuple[str, int, int], ...]:
    """Name, size and change time of every file under ``path``: equal as long as nothing was rewritten."""
    fs, root = _fs(spark, path)
    found, files = [], fs.listFiles(root, True)
    while files.hasNext():
        f = files.next()
        found.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return tuple(sorted(found))


def _new_version() -> str:
    return f"v-{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def committed_versions(spark: SparkSession, target: str) -> list[str]:
    """Committed version folders of a table, oldest first."""
    fs, root = _fs(spark, target)
    if not fs.exists(root):
        return []
    jvm = spark.sparkContext._jvm
    out = []
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("v-"):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                out.append(st.getPath().toString())
    return sorted(out, key=lambda p: p.rsplit("/", 1)[-1])


def replace_table(df: DataFrame, target: str) -> str:
    """Write ``df`` as the new full version of the table at ``target``; return its path."""
    path = f"{target.rstrip('/')}/{_new_version()}"
    df.write.mode("errorifexists").parquet(path)
    return path


def read_table(spark: SparkSession, target: str) -> DataFrame:
    """The newest committed version of a table written by :func:`replace_table`."""
    versions = committed_versions(spark, target)
    if not versions:
        raise FileNotFoundError(f"no committed version under {target}")
    return spark.read.parquet(versions[-1])


def new_build(target: str) -> str:
    """A folder for tables that :func:`publish_build` makes visible together."""
    return f"{target.rstrip('/')}/{_new_version()}"


def write_in_build(df: DataFrame, build: str, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a table of a build, in a folder per value of ``partition_by``, and return it as stored."""
    df.write.mode("errorifexists").partitionBy(*partition_by).parquet(f"{build}/{name}")
    return df.sparkSession.read.parquet(f"{build}/{name}")


class Counted:
    """Aggregates over a DataFrame that are taken while it is read for something else, as for a write."""

    def __init__(self, df: DataFrame, aggregates: dict[str, Column]):
        self._names, self._seen = list(aggregates), Observation()
        #: The same rows; writing them, or what is made of each of them, takes the aggregates.
        self.rows = df.observe(self._seen, *[c.alias(f"m{i}") for i, c in enumerate(aggregates.values())])

    def values(self) -> dict[str, int]:
        """The aggregates by name, once the rows have been written."""
        seen = self._seen.get
        return {name: seen[f"m{i}"] for i, name in enumerate(self._names)}


def publish_build(spark: SparkSession, build: str) -> None:
    """Make all tables of a build the current ones, by one marker file."""
    fs, marker = _fs(spark, f"{build}/_SUCCESS")
    fs.create(marker, False).close()


def read_build(spark: SparkSession, target: str, name: str) -> DataFrame:
    """A table of the newest published build under ``target``."""
    builds = committed_versions(spark, target)
    if not builds:
        raise FileNotFoundError(f"no published build under {target}")
    return spark.read.parquet(f"{builds[-1]}/{name}")


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a DataFrame by name without storing it."""
    df.createOrReplaceTempView(name)
    return df
