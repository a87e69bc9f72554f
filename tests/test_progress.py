"""Fits that are stopped and go on, and sums that do not depend on how points are dealt."""

import os
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from pointcluster.operators.passes import DIGITS, exact_sums, nearest_members, nearest_rows, part_sums, sum_clusters
from pointcluster.operators.progress import Progress
from pointcluster.operators.training import FitSpec, fit_many
from pointcluster.plans import fits

SPECS = [FitSpec(1, 0, 5, 3, 0.0, 12), FitSpec(2, 1, 3, 4, 0.5), FitSpec(3, 1, 2, 9, 50.0), FitSpec(4, 0, 4, 1, 0.0, 1)]


@pytest.fixture(scope="module")
def points(spark):
    rng = np.random.default_rng(8)
    values = rng.normal(size=(900, 3)) * [1.0, 1e6, 1e-7] + rng.integers(0, 4, (900, 1)) * [2.0, 1e6, 0.0]
    rows = [(i, i % 2, v) for i, v in enumerate(values.tolist())]
    return spark.createDataFrame(rows, "point_id BIGINT, dataset_id BIGINT, features ARRAY<DOUBLE>")


@pytest.mark.parametrize("stops", [[0], [1], [3], [2, 2, 5]])
def test_restarted_fits_equal_uninterrupted_ones(spark, points, scratch, stops):
    whole = fit_many(points, SPECS)
    for stop in stops:
        part = fit_many(points, SPECS, progress=Progress(spark, scratch), stop_after=stop)
        assert all(part[i] == whole[i] for i in part)
    before = Progress(spark, scratch).table().count()
    assert fit_many(points.repartition(7), SPECS, progress=Progress(spark, scratch)) == whole
    saved = Progress(spark, scratch).table()
    assert saved.groupBy("fit_id", "iteration", "cluster_id").count().filter("count > 1").isEmpty()
    assert saved.filter(F.col("attempt") <= len(set(stops))).count() == before
    after = saved.count()
    assert fit_many(points, SPECS, progress=Progress(spark, scratch)) == whole
    assert Progress(spark, scratch).table().count() == after


def test_query_goes_on_where_it_stopped(spark, data_dir, scratch):
    sf = os.path.join(data_dir, "sf0.001")
    rows = [fits.fit_with_saved_progress(spark, sf, stop, os.path.join(scratch, str(stop))).drop("attempt").collect() for stop in (1, 3)]
    assert sorted(map(repr, rows[0])) == sorted(map(repr, rows[1]))
    final = {(r["dataset_id"], r["cluster_id"]): r for r in fits.fit_all_point_sets(spark, sf).collect()}
    last = {}
    for r in rows[0]:
        last[r["dataset_id"]] = max(last.get(r["dataset_id"], 0), r["iteration"])
    ends = {(r["dataset_id"], r["cluster_id"]): r for r in rows[0] if r["iteration"] == last[r["dataset_id"]]}
    assert ends.keys() == final.keys()
    for key, r in ends.items():
        assert (r["iteration"], r["centroid"], r["n"], r["sse"], r["converged"]) == (
            final[key]["iterations"], final[key]["centroid"], final[key]["n"], final[key]["sse"], final[key]["converged"])
    assert all(r["n"] is None and r["sse"] is None and not r["converged"] for r in rows[0] if r["iteration"] == 0)


def test_sums_do_not_depend_on_partitions(points):
    model = (0, np.arange(2), np.array([[0.0, 0.0, 0.0], [2.0, 1e6, 0.0]]))
    pts = points.select(F.lit(0).alias("_set"), F.col("features").alias("_f"), F.col("point_id").alias("_at"))
    results = [sum_clusters(pts.repartition(n, F.rand(n)), {0: [model]}) for n in (1, 5, 40)]
    assert results[0] == results[1] == results[2]
    assert max(g.latest for g in results[0][0].values()) == 899
    # However many tasks there are, a row of the shuffle holds one number of one cluster.
    assert dict(part_sums(pts, {0: [model]}).dtypes)["whole"] == "double"


def test_sums_are_exact():
    rng = np.random.default_rng(1)
    values = rng.normal(size=(500, 2)) * 10.0 ** rng.integers(-30, 30, (500, 2))
    values[:5] = [[0.0, -0.0], [1e308, 5e-290], [-1e308, 1.0], [2.0**-1000, 3.0], [0.1, 0.1]]
    groups = np.sort(rng.integers(0, 4, 500))
    for group in range(4):
        for column in range(2):
            parts = [(part, int(sums[list(found).index(group), column])) for part, found, sums in exact_sums(values, groups) if group in found]
            total = sum(Fraction(whole) * Fraction(2) ** (DIGITS * part) for part, whole in parts)
            assert total == sum(map(Fraction, values[groups == group, column].tolist()))


def test_product_labels_points_as_distances_do():
    rng = np.random.default_rng(3)
    centroids = rng.integers(0, 5, (9, 3)).astype(float)
    # Points of a grid: many are equally far from two centroids, and some centroids coincide.
    points = rng.integers(0, 9, (4000, 3)) / 2 + rng.choice([0.0, 1e-16, 1e-9], (4000, 3))
    members = nearest_members(points.T, centroids)
    assert (members.sum(0) == 1).all()
    assert (members.argmax(0) == nearest_rows(points, centroids)[0]).all()
    assert nearest_members(points.T * 1e200, centroids) is None
