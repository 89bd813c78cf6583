import math

import numpy as np
from pyspark.sql import functions as F

from roadlens.operators import geo as G


def _brute_hexbin(xs, ys, gridsize=70):
    ny = math.floor(gridsize / math.sqrt(3))
    x0, x1, y0, y1 = min(xs), max(xs), min(ys), max(ys)
    out = {}
    for x, y in zip(xs, ys):
        sx = (x - x0) / (x1 - x0) * gridsize
        sy = (y - y0) / (y1 - y0) * ny
        best = None
        # Every lattice centre near the point, nearest by the hexagon metric; A wins only if strictly nearer.
        for cx in np.arange(math.floor(sx) - 1, math.floor(sx) + 2.5, 0.5):
            for cy in np.arange(math.floor(sy) - 1, math.floor(sy) + 2.5, 0.5):
                on_a = float(cx).is_integer() and float(cy).is_integer()
                on_b = (not float(cx).is_integer()) and (not float(cy).is_integer())
                if not (on_a or on_b):
                    continue
                d = (sx - cx) ** 2 + 3 * (sy - cy) ** 2
                key = (d, 0 if on_b else 1)
                if best is None or key < best[0]:
                    best = (key, ("A" if on_a else "B", float(cx), float(cy)))
        cell = best[1]
        out[cell] = out.get(cell, 0) + 1
    return out


def test_hexbin_matches_nearest_centre(spark):
    rng = np.random.default_rng(11)
    xs = [float(v) for v in rng.uniform(-87.9, -87.5, 3000)]
    ys = [float(v) for v in rng.uniform(41.65, 42.0, 3000)]
    df = spark.createDataFrame(list(zip(xs, ys)), "longitude double, latitude double")
    got = {(r.lattice, r.cx, r.cy): r.crash_count for r in G.hexbin_density(df).collect()}
    assert got == _brute_hexbin(xs, ys)
    assert sum(got.values()) == 3000


def test_sample_is_exact_repeatable_and_without_replacement(spark):
    # Made-up rows; identical content on purpose, told apart only by row identity.
    df = spark.createDataFrame([("f", i, "same") for i in range(500)], "source_file string, row_index bigint, v string")
    a = G.sample_rows(df, 120, 42, ["source_file", "row_index"])
    b = G.sample_rows(df.repartition(7), 120, 42, ["source_file", "row_index"])
    ids_a = sorted(r.row_index for r in a.collect())
    assert len(ids_a) == 120 == len(set(ids_a))
    assert ids_a == sorted(r.row_index for r in b.collect())
    assert G.sample_rows(df, 10_000, 42, ["source_file", "row_index"]).count() == 500


def test_street_names_are_cleaned(spark):
    rows = [(" main st ",), ("MAIN ST",), ("unknown",), ("",), (None,), ("NOT REPORTED",), ("\tOak Ave ",)]
    df = spark.createDataFrame(rows, "street_name string")
    names = sorted(r.street_name for r in G.clean_street_names(df).collect())
    assert names == ["MAIN ST", "MAIN ST", "OAK AVE"]
