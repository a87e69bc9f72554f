"""Fits of text files, the choice of a cluster count, and customer segments."""

import glob
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from pointcluster.operators.silhouette import cluster_spread, silhouettes
from pointcluster.operators.training import FitSpec, fit, fit_many
from pointcluster.plans import fits, requests, runs, shared_tables
from pointcluster.plans.requests import dataset_points
from pointcluster.sources.tables import Tables, load_table


def test_fit_of_text_files(spark, data_dir, scratch):
    sf = f"{data_dir}/sf0.01"
    found = fits.fit_text_files(spark, sf, k=5, out_dir=scratch).collect()
    lines = spark.read.text(f"{scratch}/points")
    assert sum(r["n"] for r in found) == lines.count() and [r["cluster_id"] for r in found] == list(range(5))
    t = Tables(spark, sf)
    points = dataset_points(t, [fits.default_dataset(t)])
    again = fit(points, 5, init=[(r["cluster_id"], r["seed_centroid"]) for r in found])
    assert again.iterations == found[0]["iterations"] and math.isclose(again.sse, found[0]["sse"], rel_tol=1e-9)
    saved = float(open(glob.glob(f"{scratch}/run/convergence/part-*")[0]).read())
    assert saved == found[0]["sse"]


def test_silhouettes_equal_all_pairs(spark):
    rng = np.random.default_rng(5)
    x = np.concatenate([rng.normal(c, 1, (40, 3)) for c in (0, 4, 9)] + [np.full((5, 3), 30.0)])
    points = spark.createDataFrame([(0, i, v.tolist()) for i, v in enumerate(x)], "dataset_id long, point_id long, features array<double>")
    results = fit_many(points, [FitSpec(k, 0, k) for k in (2, 3, 5)])
    pts = points.select(F.col("dataset_id").alias("_set"), F.col("features").alias("_f"))
    scores = {r["fit"]: r["score"] for r in silhouettes(pts, results, cluster_spread(pts, results)).collect()}
    pairs = np.square(x[:, None] - x[None]).sum(2)
    for k, r in results.items():
        label = np.square(x[:, None] - np.array([r.final[c] for c in sorted(r.final)])[None]).sum(2).argmin(1)
        total = 0.0
        for i, own in enumerate(label):
            if (label == own).sum() == 1:
                continue
            a = pairs[i, label == own].sum() / ((label == own).sum() - 1)
            b = min(pairs[i, label == c].mean() for c in set(label) - {own})
            total += (b - a) / max(a, b) if max(a, b) else 0
        assert math.isclose(scores[k], total / len(x), abs_tol=1e-9)


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_customer_segments(spark, data_dir, sf):
    found = {r["c_custkey"]: r for r in shared_tables.customer_segments(spark, f"{data_dir}/{sf}").collect()}
    customers = load_table(spark, f"{data_dir}/{sf}", "customer").toPandas()
    orders = load_table(spark, f"{data_dir}/{sf}", "orders").toPandas()
    orders = orders[orders.o_custkey.isin(customers.c_custkey) & orders.o_orderdate.notna()
                    & np.isfinite(orders.o_totalprice.astype(float))]
    assert set(found) == set(customers.c_custkey)
    assert sum(r["orders"] for r in found.values()) == len(orders)
    assert math.isclose(sum(r["spend"] for r in found.values()), orders.o_totalprice.astype(float).sum(), rel_tol=1e-9)
    active = [r for r in found.values() if r["orders"]]
    assert min(r["recency_days"] for r in active) == 0
    assert all(r["cluster_id"] is None and r["recency_days"] is None for r in found.values() if not r["orders"])
    # Scaled measures have variance 1, so one cluster would leave an error of three per customer.
    assert sum(r["sq_dist"] for r in active) < 1.5 * len(active)


def test_requests_in_small_waves(spark, data_dir, scratch, monkeypatch):
    sf = f"{data_dir}/sf0.001"
    at_once = sorted(map(str, requests.fit_hadoop_requests(spark, sf, f"{scratch}/one").collect()))
    monkeypatch.setattr(requests, "WAVE", 2)
    in_waves = sorted(map(str, requests.fit_hadoop_requests(spark, sf, f"{scratch}/two").collect()))
    assert in_waves == at_once and at_once


def test_waves_are_as_large_as_their_models(spark, monkeypatch):
    rows = spark.range(600).selectExpr("id AS request_id", "2 AS k", "3 AS catalog_dim")
    assert [len(wave) for wave in requests._waves(rows)] == [600]
    monkeypatch.setattr(requests, "WAVE", 1200)
    assert [[r["request_id"] for r in wave] for wave in requests._waves(rows)] == [list(range(i, i + 200)) for i in (0, 200, 400)]


def test_errors_of_saved_models_in_small_passes(spark, monkeypatch):
    rng = np.random.default_rng(4)
    x = {s: rng.random((300, 2)) for s in (1, 2)}
    points = spark.createDataFrame([(s, p.tolist()) for s in x for p in x[s]], "_set BIGINT, _f ARRAY<DOUBLE>")
    models = {run: rng.random((3, 2)) for run in range(6)}
    table = spark.createDataFrame([(run, [(i, c.tolist()) for i, c in enumerate(m)], 1 + run % 3) for run, m in models.items()],
                                  "run_id BIGINT, model ARRAY<STRUCT<cluster_id: INT, centroid: ARRAY<DOUBLE>>>, dataset_id BIGINT")
    at_once = runs.model_errors(points, table)
    # Data set 3 has no points.
    assert at_once.keys() == {0, 1, 3, 4}
    for run, error in at_once.items():
        assert math.isclose(error, np.square(x[1 + run % 3][:, None] - models[run]).sum(2).min(1).sum(), rel_tol=1e-12)
    monkeypatch.setattr(runs, "PASS_VALUES", 1)
    assert runs.model_errors(points.repartition(5), table) == at_once
