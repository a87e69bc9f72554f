"""The Lloyd loop on small exact cases, and its input checks."""

import hashlib
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from pointcluster.operators import assignment, sampling, training
from pointcluster.operators.passes import sum_clusters
from pointcluster.operators.sampling import draw_seeds, sample_centroids, seed_table
from pointcluster.operators.training import FitSpec, fit, fit_many
from pointcluster.session import local_frame


def points_df(spark, pts):
    rows = [(i, [float(v) for v in (p if isinstance(p, (list, tuple)) else [p])]) for i, p in enumerate(pts)]
    return spark.createDataFrame(rows, "point_id BIGINT, features ARRAY<DOUBLE>")


def init(*cs):
    return [(i, [float(v) for v in (c if isinstance(c, (list, tuple)) else [c])]) for i, c in enumerate(cs)]


SQUARES = [(0, 0), (0, 2), (2, 0), (2, 2), (10, 10), (10, 12), (12, 10), (12, 12)]


def test_squares_main_loop(spark):
    r = fit(points_df(spark, SQUARES), k=2, init=init((0, 0), (0, 2)))
    assert r.iterations == 3 and r.converged
    assert r.final == {0: [1.0, 1.0], 1: [11.0, 11.0]}
    assert r.sse == pytest.approx(16.0)
    assert r.objectives[1] == pytest.approx(float(Fraction(904, 9)))
    assert r.objectives[2] == pytest.approx(16.0)
    trace = r.trace()
    assert trace[0][1] is None and trace[0][3] is None
    assert trace[1][3] == pytest.approx(84.070796, abs=1e-6)
    assert [row[4] for row in trace] == [False, False, True]


def test_capped_returns_first_update(spark):
    r = fit(points_df(spark, SQUARES), k=2, init=init((0, 0), (0, 2)), max_iter=1)
    assert r.iterations == 1 and not r.converged
    assert r.final[0] == [1.0, 0.0]
    assert r.final[1] == pytest.approx([23 / 3, 8.0])
    assert r.sizes == {0: 2, 1: 6}
    assert r.sse == pytest.approx(904 / 9)


@pytest.mark.parametrize("threshold,stops_at", [(50.0, 2), (49.9, 3), (80.0, 2)])
def test_boundary_gain_equal_to_threshold_stops(spark, threshold, stops_at):
    r = fit(points_df(spark, [0, 2, 6, 10]), k=2, init=init(0, 2), threshold_pct=threshold)
    assert r.iterations == stops_at and r.converged
    assert r.objectives[1:3] == [20.0, 10.0]
    assert r.final == {0: [1.0], 1: [8.0]}


def test_empty_cluster_vanishes_and_ids_survive(spark):
    r = fit(points_df(spark, [0, 1, 10, 11]), k=3, init=init(0, 100, 10))
    assert r.final == {0: [0.5], 2: [10.5]}
    assert r.sse == 1.0 and r.iterations == 2 and r.converged


def test_duplicate_seeds_shrink_k(spark):
    r = fit(points_df(spark, [0, 0, 4, 6]), k=3, init=init(0, 0, 6))
    assert r.final == {0: [0.0], 2: [5.0]}
    assert r.sse == 2.0 and r.iterations == 2


def test_zero_objective_converges_without_division(spark):
    r = fit(points_df(spark, [0, 5]), k=2, init=init(0, 5))
    assert r.sse == 0.0 and r.iterations == 2 and r.converged
    assert r.trace()[1][3] is None


def test_tie_goes_to_lowest_id(spark):
    from pointcluster.functions.vectors import nearest

    df = spark.createDataFrame([([1.0, 0.0],)], "f ARRAY<DOUBLE>")
    model = F.array(
        F.struct(F.lit(0).alias("cluster_id"), F.array(F.lit(0.0), F.lit(0.0)).alias("centroid")),
        F.struct(F.lit(1).alias("cluster_id"), F.array(F.lit(2.0), F.lit(0.0)).alias("centroid")),
    )
    row = df.select(nearest(F.col("f"), model).alias("b")).first()["b"]
    assert row["cluster_id"] == 0 and row["sq_dist"] == 1.0


def test_sample_ignores_partitioning_and_matches_md5_rank(spark):
    rows = [(i * 7 + 3, [float(i), float(-i)]) for i in range(100)]
    base = spark.createDataFrame(rows, "point_id BIGINT, features ARRAY<DOUBLE>")
    expected = sorted(rows, key=lambda r: (hashlib.md5(f"1:{r[0]}".encode()).hexdigest(), r[0]))[:7]
    for parts in (1, 4, 16):
        got = sample_centroids(base.repartition(parts), 7, 1).orderBy("cluster_id").collect()
        assert [g["point_id"] for g in got] == [e[0] for e in expected]


def test_sample_with_fewer_rows_than_k(spark):
    got = sample_centroids(points_df(spark, [1, 2, 3]), 5, 1).collect()
    assert len(got) == 3


def test_sampling_threshold_widens_until_exact(spark):
    # 2,000 rows and k = 300: the first threshold keeps too few candidates for some fits only by chance,
    # and the result must still be the exact 300 least priorities.
    rows = [(i, [float(i)]) for i in range(2000)]
    df = spark.createDataFrame(rows, "point_id BIGINT, features ARRAY<DOUBLE>")
    expected = sorted(range(2000), key=lambda i: (hashlib.md5(f"5:{i}".encode()).hexdigest(), i))[:300]
    got = sample_centroids(df, 300, 5).orderBy("cluster_id").collect()
    assert [g["point_id"] for g in got] == expected


def test_no_rows_raises(spark):
    empty = spark.createDataFrame([], "point_id BIGINT, features ARRAY<DOUBLE>")
    with pytest.raises(ValueError):
        fit(empty, k=2)


@pytest.mark.parametrize(
    "bad",
    [[1.0, float("nan")], [float("inf"), 1.0], [None, 1.0], None],
)
def test_non_finite_or_null_fails(spark, bad):
    rows = [(0, [0.0, 0.0]), (1, bad), (2, [3.0, 3.0])]
    df = spark.createDataFrame(rows, "point_id BIGINT, features ARRAY<DOUBLE>")
    with pytest.raises(ValueError):
        fit(df, k=2)


def test_ragged_fails(spark):
    df = spark.createDataFrame([(0, [1.0, 2.0]), (1, [3.0])], "point_id BIGINT, features ARRAY<DOUBLE>")
    with pytest.raises(ValueError):
        fit(df, k=1)


@pytest.mark.parametrize("kw", [{"k": 0}, {"threshold_pct": -1.0}, {"threshold_pct": float("nan")}, {"max_iter": 0}, {"seed": None}])
def test_bad_settings_raise(spark, kw):
    args = {"k": 2, "seed": 1, "threshold_pct": 1.0, "max_iter": 10}
    args.update(kw)
    with pytest.raises(ValueError):
        fit(points_df(spark, [0, 1, 2]), **args)


def test_shared_passes_equal_lone_fits(spark):
    rows = [(s, i, [float((i * 37 + s * 11) % 101), float((i * 53) % 97)]) for s in (1, 2) for i in range(300)]
    df = spark.createDataFrame(rows, "set_id BIGINT, point_id BIGINT, features ARRAY<DOUBLE>")
    settings = [(s, k, seed) for s in (1, 2) for k in (2, 5) for seed in (1, 3)]
    specs = [FitSpec(i, s, k, seed, 1.0, 50) for i, (s, k, seed) in enumerate(settings)]
    together = fit_many(df, specs, set_col="set_id")
    for spec in specs:
        alone = fit_many(df.filter(F.col("set_id") == spec.set_id), [spec], set_col="set_id")[spec.fit_id]
        t = together[spec.fit_id]
        assert (t.final, t.sizes, t.iterations, t.converged) == (alone.final, alone.sizes, alone.iterations, alone.converged)
        assert t.sse == pytest.approx(alone.sse, rel=1e-12)


def test_objective_never_rises(spark):
    rows = [(i, [float((i * 7919) % 1000), float((i * 104729) % 1000)]) for i in range(500)]
    df = spark.createDataFrame(rows, "point_id BIGINT, features ARRAY<DOUBLE>")
    r = fit(df, k=6, seed=2, threshold_pct=0.0, max_iter=30)
    for a, b in zip(r.objectives[1:], r.objectives[2:]):
        assert b <= a * (1 + 1e-12)
    assert sum(r.sizes.values()) == 500


def test_large_models_are_scored_in_blocks(spark, monkeypatch):
    rows = [(i, i % 2, [float(i % 7), float(i % 5)]) for i in range(60)]
    pts = spark.createDataFrame(rows, "point_id INT, set_id INT, features ARRAY<DOUBLE>")
    models = [(f, f % 2, [(c, [float(c * 3 % 7), float(c % 4)]) for c in range(9) if c != f]) for f in range(4)]
    models = spark.createDataFrame(models, "fit_id INT, set_id INT, model ARRAY<STRUCT<cluster_id: INT, centroid: ARRAY<DOUBLE>>>")

    def results():
        return [sorted(map(str, f(pts, models, "set_id").select("point_id", "fit_id", *columns).collect())) for f, columns in (
            (assignment.assign_clusters, ["cluster_id", "sq_dist"]), (assignment.nearest_distance, ["min_sq_dist"]),
            (assignment.centroid_distances, ["cluster_id", "sq_dist"]))]

    whole = results()
    assert len(assignment.model_blocks(models)) == 1 and len(whole[0]) == 120
    monkeypatch.setattr(assignment, "BLOCK_BYTES", 100)
    assert len(assignment.model_blocks(models)) == 6
    assert results() == whole


def test_seeds_of_many_fits(spark, monkeypatch):
    pts = spark.createDataFrame([(i % 2, i, [float(i)]) for i in range(3000)] + [(5, 9000, [0.5])], "_set BIGINT, _id BIGINT, _f ARRAY<DOUBLE>")
    fits = [(1, 0, 7, 3), (2, 0, 7, 11), (3, 1, 7, 4), (4, 5, 1, 3), (5, 8, 1, 3), (6, 0, 8, 2), (7, 1, 9, 5000)]
    expected = {}
    for fit_id, set_id, seed, k in fits:
        ids = [9000] if set_id == 5 else [] if set_id == 8 else list(range(set_id, 3000, 2))
        ranked = sorted(ids, key=lambda i: (hashlib.md5(f"{seed}:{i}".encode()).hexdigest(), i))[:k]
        expected |= {(fit_id, r): i for r, i in enumerate(ranked)}
    table = spark.createDataFrame(fits, "_fit BIGINT, _set BIGINT, _seed BIGINT, _k INT")
    assert {(r["_fit"], r["cluster_id"]): r["point_id"] for r in seed_table(pts, table).collect()} == expected
    # A first threshold that is far too low is widened until every draw is complete.
    widened = sampling._widened
    monkeypatch.setattr(sampling, "_widened", lambda draws, widen: widened(draws, 1).withColumn("_thr", F.lit(min(1 << 60, widen * widen << 50))))
    assert {(r["_fit"], r["cluster_id"]): r["point_id"] for r in seed_table(pts, table).collect()} == expected


@pytest.mark.parametrize("block_bytes", [1 << 27, 2000])
def test_tree_search_equals_full_scan(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(assignment, "BLOCK_BYTES", block_bytes)
    rng = np.random.default_rng(7)
    # Values on a grid, so that many distances tie.
    centroids = rng.integers(0, 12, (300, 2)).astype(float).tolist()
    models = spark.createDataFrame([(1, list(enumerate(centroids))), (2, [(5, [3.0, 3.0])])],
                                   "set_id INT, model ARRAY<STRUCT<cluster_id: INT, centroid: ARRAY<DOUBLE>>>")
    rows = [(i, 1 + (i % 9 == 0), v) for i, v in enumerate((rng.integers(-4, 32, (400, 2)) / 2).tolist())]
    pts = spark.createDataFrame(rows, "point_id INT, set_id INT, features ARRAY<DOUBLE>")

    def labels():
        return sorted(tuple(r) for r in assignment.assign_clusters(pts, models, "set_id").select("point_id", "cluster_id", "sq_dist").collect())

    whole = labels()
    monkeypatch.setattr(assignment, "TREE_CENTROIDS", 1)
    assert labels() == whole and len(whole) == 400


def test_passes_read_only_sets_with_unfinished_fits(spark, monkeypatch):
    rows = [(s, i, [float((i * i) % 97), float(i % 13)]) for s in (1, 2) for i in range(200)]
    df = spark.createDataFrame(rows, "set_id BIGINT, point_id BIGINT, features ARRAY<DOUBLE>")
    read = []

    def sums(points, models):
        read.append((sorted(r["_set"] for r in points.select("_set").distinct().collect()), sorted(models)))
        return sum_clusters(points, models)

    monkeypatch.setattr(training, "sum_clusters", sums)
    fit_many(df, [FitSpec(1, 1, 4, 1, 0.0, 1), FitSpec(2, 2, 4, 1, 0.0, 100)], set_col="set_id")
    assert all(sets == wanted for sets, wanted in read)
    assert read[0][0] == [1, 2] and read[-1][0] == [2]


def test_fits_with_one_seed_share_a_draw(spark, monkeypatch):
    points = spark.range(500).selectExpr("id % 2 AS _set", "id AS _id", "array(double(id)) AS _f")
    draws = []
    monkeypatch.setattr(sampling, "local_frame", lambda s, rows, schema: draws.append(rows) or local_frame(s, rows, schema))
    seeds = draw_seeds(points, [(1, 0, 5, 3), (2, 0, 5, 7), (3, 1, 5, 3), (4, 0, 6, 3)], {0: 250, 1: 250})
    assert len(draws[0]) == 3
    assert [len(seeds[i]) for i in (1, 2, 3, 4)] == [3, 7, 3, 3]
    assert seeds[1] == seeds[2][:3] and seeds[1] != seeds[4]
