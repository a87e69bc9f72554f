"""Generated point sets: counts, ranges, partition independence, disc recovery."""

import math

import pytest
from pyspark.sql import functions as F

from pointcluster.operators.generators import DISC_CENTRES, generate_discs, generate_uniform
from pointcluster.operators.training import fit


def test_uniform_shape_range_and_mean(spark):
    n, dim, scale = 20000, 3, 500.0
    df = generate_uniform(spark, n, dim, seed=7, scale=scale)
    stats = df.select(
        F.count(F.lit(1)).alias("n"),
        F.min(F.size("features")).alias("lo"),
        F.max(F.size("features")).alias("hi"),
        *[F.avg(F.col("features")[j]).alias(f"m{j}") for j in range(dim)],
        F.min(F.array_min("features")).alias("vmin"),
        F.max(F.array_max("features")).alias("vmax"),
    ).first()
    assert stats["n"] == n and stats["lo"] == stats["hi"] == dim
    assert 0.0 <= stats["vmin"] and stats["vmax"] < scale
    se = scale / math.sqrt(12 * n)
    for j in range(dim):
        assert abs(stats[f"m{j}"] - scale / 2) < 5 * se


def test_scale_defaults_to_n(spark):
    assert generate_uniform(spark, 50, 2, seed=1).select(F.max(F.array_max("features"))).first()[0] < 50


def test_values_do_not_depend_on_partitioning(spark):
    a = generate_uniform(spark, 1000, 4, seed=3).collect()
    b = generate_uniform(spark, 1000, 4, seed=3).repartition(7).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_discs_counts_and_radius(spark):
    m = 400
    df = generate_discs(spark, m, seed=11)
    rows = df.collect()
    assert len(rows) == 3 * m
    for r in rows:
        cx, cy = DISC_CENTRES[r["true_cluster"]]
        assert r["point_id"] // m == r["true_cluster"]
        assert math.hypot(r["features"][0] - cx, r["features"][1] - cy) <= 20.0 + 1e-9


def test_discs_are_recovered_from_their_centres(spark):
    df = generate_discs(spark, 1000, seed=5)
    r = fit(df, k=3, init=[(i, list(c)) for i, c in enumerate(DISC_CENTRES)])
    for cid, (cx, cy) in enumerate(DISC_CENTRES):
        assert math.hypot(r.final[cid][0] - cx, r.final[cid][1] - cy) < 1.5
    assert r.sse / 3000 == pytest.approx(200, rel=0.1)
