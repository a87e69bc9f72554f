"""Jobs on the sample tables: reference SQL in DuckDB, published values, and laws."""

import glob
import math
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from pointcluster.plans import current_points, fits, point_sets, requests, runs, saved_models, shared_tables, timing
from pointcluster.sources import point_lines, saved_output
from pointcluster.sources.tables import Tables

WITH_SQL = {
    "current_points": (current_points.current_points, current_points.CURRENT_POINTS_SQL),
    "read_points": (point_sets.read_points, point_lines.VALID_POINTS_SQL),
    "point_line_rejects": (point_sets.point_line_rejects, point_lines.REJECTED_LINES_SQL),
    "point_set_quality_report": (point_sets.point_set_quality_report, point_sets.QUALITY_REPORT_SQL),
    "duplicate_point_report": (point_sets.duplicate_point_report, point_sets.DUPLICATE_POINTS_SQL),
    "point_set_profile": (point_sets.point_set_profile, point_sets.POINT_SET_PROFILE_SQL),
    "validate_fit_requests": (requests.validate_fit_requests, requests.REQUEST_CHECKS_SQL),
    "sample_initial_centroids": (requests.sample_initial_centroids, requests.INITIAL_CENTROIDS_SQL),
    "read_saved_centroids": (runs.read_saved_centroids_job, saved_output.SAVED_CENTROIDS_SQL),
    "run_attempt_history": (runs.run_attempt_history, runs.ATTEMPT_HISTORY_SQL),
    "saved_run_audit": (runs.saved_run_audit, runs.RUN_AUDIT_SQL),
    "centroid_shift": (runs.centroid_shift, runs.CENTROID_SHIFT_SQL),
    "centroid_separation": (runs.centroid_separation, runs.CENTROID_SEPARATION_SQL),
    "load_timing_results": (timing.load_timing_results, timing.CLEAN_TIMING_SQL),
    "timing_summary": (timing.timing_summary, timing.TIMING_SUMMARY_SQL),
    "engine_speedup": (timing.engine_speedup, timing.ENGINE_SPEEDUP_SQL),
    "resume_timing_session": (timing.resume_timing_session, timing.RESUME_TIMING_SQL),
    "centroid_distance_matrix": (saved_models.centroid_distance_matrix, saved_models.DISTANCE_MATRIX_SQL),
    "assign_to_saved_model": (saved_models.assign_to_saved_model, saved_models.SAVED_MODEL_LABELS_SQL),
    "point_quantisation_error": (saved_models.point_quantisation_error, saved_models.QUANTISATION_ERROR_SQL),
    "saved_model_objective": (saved_models.saved_model_objective, saved_models.SAVED_MODEL_OBJECTIVE_SQL),
    "saved_model_cluster_sums": (saved_models.saved_model_cluster_sums, saved_models.SAVED_MODEL_SUMS_SQL),
    "one_lloyd_step": (saved_models.one_lloyd_step, saved_models.LLOYD_STEP_SQL),
    "saved_model_cluster_spread": (saved_models.saved_model_cluster_spread, saved_models.CLUSTER_SPREAD_SQL),
    "farthest_points_topk": (saved_models.farthest_points_topk, saved_models.FARTHEST_POINTS_SQL),
    "plot_cluster_scatter": (saved_models.plot_cluster_scatter, saved_models.SCATTER_SQL),
    "true_cluster_crosstab": (saved_models.true_cluster_crosstab, saved_models.DISC_CROSSTAB_SQL),
    "embeddings_cluster_summary": (shared_tables.embeddings_cluster_summary, shared_tables.EMBEDDINGS_SUMMARY_SQL),
    "embeddings_convergence_trace": (shared_tables.embeddings_convergence_trace, shared_tables.EMBEDDINGS_TRACE_SQL),
    "embeddings_sweep": (shared_tables.embeddings_sweep, shared_tables.EMBEDDINGS_SWEEP_SQL),
    "fit_kmeans": (fits.fit_kmeans, fits.DEFAULT_FIT_SQL),
    "convergence_trace": (fits.convergence_trace, fits.DEFAULT_TRACE_SQL),
}


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.10g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _duck(sf_dir):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for f in glob.glob(os.path.join(sf_dir, "*.parquet")):
        con.sql(f"CREATE VIEW {os.path.basename(f)[:-8]} AS SELECT * FROM '{f}'")
    return con


@pytest.fixture(scope="module")
def sf01(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.mark.parametrize("name", sorted(WITH_SQL))
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_dir, name, tables):
    sf_dir = os.path.join(data_dir, tables)
    if not os.path.isdir(sf_dir):
        pytest.skip(f"no {tables} tables")
    job, sql = WITH_SQL[name]
    if tables == "odd" and name.startswith("embeddings"):
        # The odd embeddings hold NULL and non-finite values: these jobs must refuse them.
        with pytest.raises(ValueError):
            job(spark, sf_dir).collect()
        return
    got = job(spark, sf_dir)
    rel = _duck(sf_dir).sql(sql)
    assert got.columns == rel.columns
    a = sorted((tuple(_norm(x) for x in r) for r in got.collect()), key=repr)
    b = sorted((tuple(_norm(x) for x in r) for r in rel.fetchall()), key=repr)
    assert a == b


def test_embeddings_summary_published_values(spark, data_dir):
    rows = shared_tables.embeddings_cluster_summary(spark, os.path.join(data_dir, "sf0.001")).collect()
    assert [r["n"] for r in rows] == [65, 82, 69, 62, 86, 72, 64]
    assert sum(r["sse"] for r in rows) == pytest.approx(468.470783, abs=1e-6)


@pytest.mark.parametrize(
    "sf,expected",
    [
        ("sf0.001", [471.636663, 468.470783, 467.178499, 466.655750]),
        ("sf0.01", [472.052497, 469.048305, 467.584285, 466.779236]),
    ],
)
def test_embeddings_trace_published_values(spark, data_dir, sf, expected):
    rows = shared_tables.embeddings_convergence_trace(spark, os.path.join(data_dir, sf)).orderBy("iteration").collect()
    assert [r["sse"] for r in rows] == pytest.approx(expected, abs=1e-6)
    assert [r["converged"] for r in rows] == [False, False, False, True]
    assert rows[0]["prev_sse"] is None and rows[0]["improvement_pct"] is None


def test_seeds_of_embeddings(spark, data_dir):
    from pointcluster.operators.sampling import sample_centroids

    emb = Tables(spark, os.path.join(data_dir, "sf0.001")).table("embeddings")
    pts = emb.select("vec_id", F.col("embedding").cast("array<double>").alias("features"))
    got = sample_centroids(pts, 7, 1, id_col="vec_id").orderBy("cluster_id").collect()
    assert [r["point_id"] for r in got] == [342, 14, 239, 384, 395, 445, 315]


def test_valid_and_rejected_lines_cover_every_line_once(spark, sf01):
    t = Tables(spark, sf01)
    ids = point_lines.read_points(t.point_lines, t.point_sets).select("point_id").unionByName(
        point_lines.point_line_rejects(t.point_lines, t.point_sets).select("point_id")
    )
    assert ids.count() == ids.distinct().count() == t.point_lines.count()


def test_fit_all_point_sets_rows_equal_lone_fits(spark, sf01):
    all_rows = fits.fit_all_point_sets(spark, sf01).collect()
    by_set = {}
    for r in all_rows:
        by_set.setdefault(r["dataset_id"], []).append(r)
    for ds in sorted(by_set)[:3]:
        lone = fits.fit_kmeans(spark, sf01, dataset_id=ds).orderBy("cluster_id").collect()
        mine = sorted(by_set[ds], key=lambda r: r["cluster_id"])
        assert [(r["cluster_id"], r["n"], r["iterations"], r["converged"]) for r in mine] == [
            (r["cluster_id"], r["n"], r["iterations"], r["converged"]) for r in lone
        ]
        assert mine[0]["sse"] == pytest.approx(lone[0]["sse"], rel=1e-12)


def test_sweep_rows_equal_lone_fits(spark, sf01):
    rows = fits.seed_k_sweep(spark, sf01, ks=(3, 7), seeds=(1, 2)).collect()
    assert len(rows) == 4
    for r in rows:
        lone = fits.fit_kmeans(spark, sf01, k=r["k"], seed=r["seed"]).collect()
        assert r["clusters"] == len(lone) and r["iterations"] == lone[0]["iterations"]
        assert r["sse"] == pytest.approx(lone[0]["sse"], rel=1e-12)


def test_cluster_profile_laws(spark, sf01):
    t = Tables(spark, sf01)
    rid = requests.default_profile_request(t)
    prof = requests.cluster_profile(spark, sf01, rid).collect()
    req = t.fit_requests.filter(F.col("request_id") == rid).first()
    fitted = fits.fit_kmeans(spark, sf01, req["dataset_id"], req["k"], req["seed"], req["threshold_pct"], req["max_iter"]).collect()
    valid = point_lines.read_points(t.point_lines, t.point_sets).filter(F.col("dataset_id") == req["dataset_id"]).count()
    assert sum(r["n"] for r in prof) == valid
    assert sum(r["sse"] for r in prof) == pytest.approx(fitted[0]["sse"], rel=1e-9)


def test_quantiles_are_observed_values_within_rank_error(spark, sf01):
    t = Tables(spark, sf01)
    run_id = saved_models.default_run(t)
    labels = saved_models.labelled_points(t, run_id).select("cluster_id", "sq_dist").collect()
    q = saved_models.approx_distance_quantiles(spark, sf01, run_id).collect()
    for r in q:
        ds = sorted(x["sq_dist"] for x in labels if x["cluster_id"] == r["cluster_id"])
        assert r["n"] == len(ds) and r["q50"] <= r["q90"] <= r["q99"]
        for p, v in ((0.5, r["q50"]), (0.9, r["q90"]), (0.99, r["q99"])):
            assert v in ds
            rank = sum(1 for d in ds if d <= v)
            assert abs(rank - p * len(ds)) <= 0.01 * len(ds) + 1


def test_approx_distinct_within_two_percent(spark, sf01):
    exact = {r["dataset_id"]: r for r in point_sets.duplicate_point_report(spark, sf01).collect()}
    for r in point_sets.approx_distinct_points(spark, sf01).collect():
        d = exact[r["dataset_id"]]["distinct_vectors"]
        assert r["points"] == exact[r["dataset_id"]]["points"]
        assert 1 <= r["approx_distinct"] <= r["points"]
        assert abs(r["approx_distinct"] - d) <= (2 if d < 100 else 0.02 * d)


def _lines_by_set(out):
    """The lines of every text file, by data set."""
    lines = {}
    for path in glob.glob(os.path.join(out, "dataset_id=*", "part-*")):
        with open(path) as f:
            lines.setdefault(int(path.split("dataset_id=")[1].split(os.sep)[0]), []).extend(f.read().splitlines())
    return {d: sorted(v) for d, v in lines.items()}


def test_points_are_written_and_counted_in_one_pass_without_a_cache(spark, odd_points, scratch, monkeypatch):
    def persist(*_):
        raise AssertionError("the text of all points must not be kept beside its files")

    monkeypatch.setattr(type(spark.range(0)), "persist", persist)
    out = os.path.join(scratch, "points")
    os.makedirs(os.path.join(out, "dataset_id=77"))
    with open(os.path.join(out, "dataset_id=77", "part-0"), "w") as f:
        f.write("1.0\n")
    written = point_sets.write_points_text(spark, odd_points, out).collect()
    assert _lines_by_set(out) == {
        1: ["", "-3.0,10.0", "1.0,2.0", "1.0,2.0", "1.0,2.0", "4.0,5.0"],
        2: ["-0.0"],
        3: ["7.0"],
        4: ["8.0"],
        6: ["3.0", "3.0"],
        77: ["1.0"],
    }
    assert sorted((r["dataset_id"], r["points"]) for r in written) == [(1, 6), (2, 1), (3, 1), (4, 1), (6, 2)]
    assert all(r["files"] == len(glob.glob(os.path.join(out, f"dataset_id={r['dataset_id']}", "part-*"))) for r in written)


def test_written_points_are_counted_exactly_for_many_sets(spark, scratch):
    sets = spark.range(96).selectExpr("id AS dataset_id", "1 AS dim")
    sets.write.parquet(os.path.join(scratch, "point_sets.parquet"))
    lines = sets.selectExpr("dataset_id", "explode(sequence(0, dataset_id * dataset_id)) AS n")
    lines.selectExpr("n AS point_id", "dataset_id", "string(n) AS line").repartition(4).write.parquet(os.path.join(scratch, "point_lines.parquet"))
    written = point_sets.write_points_text(spark, scratch, os.path.join(scratch, "points")).collect()
    assert {r["dataset_id"]: r["points"] for r in written} == {d: d * d + 1 for d in range(96)}


def test_model_registry_merge_is_idempotent(spark, sf01, scratch):
    reg = os.path.join(scratch, "registry")
    first = runs.model_registry_upsert(spark, sf01, reg).collect()
    second = runs.model_registry_upsert(spark, sf01, reg).collect()
    def key(r):
        return (r["request_id"], r["cluster_id"])

    assert sorted(first, key=key) == sorted(second, key=key)
    heads = {}
    for r in first:
        heads.setdefault(r["request_id"], set()).add((r["attempt"], r["run_id"]))
    assert all(len(v) == 1 for v in heads.values())


def test_labelled_export_counts_sum_to_points(spark, sf01, scratch):
    t = Tables(spark, sf01)
    run_id = saved_models.default_run(t)
    got = saved_models.labelled_points_export(spark, sf01, run_id, os.path.join(scratch, "export")).collect()
    labels = saved_models.assign_to_saved_model(spark, sf01, run_id)
    assert sum(r["points"] for r in got) == labels.count()


def test_timing_table_merge_is_idempotent(spark, sf01, scratch):
    table = os.path.join(scratch, "timing")
    first = timing.load_timing_results(spark, sf01, table).collect()
    second = timing.load_timing_results(spark, sf01, table).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, second))
    keys = [(r["session_id"], r["numberOfPoints"], r["numberOfDimensions"], r["numberOfClusters"], r["repetition"]) for r in first]
    assert len(keys) == len(set(keys))


def test_disc_recovery_purity_bounds(spark, sf01):
    rows = fits.disc_recovery(spark, sf01).collect()
    assert rows
    for r in rows:
        assert 1 / 3 - 1e-12 <= r["purity"] <= 1.0
        assert r["clusters"] <= 3 and r["points"] > 0
