"""Fits of catalog data sets: single fits, traces, sweeps, restarts and recovery checks.

Every job here builds a list of fits and hands them to ``fit_many``, so a
sweep over 20 settings or a fit of every data set costs one scan of the
cached points per iteration, not one per fit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointcluster.operators.progress import Progress
from pointcluster.operators.silhouette import cluster_spread, silhouettes
from pointcluster.operators.training import RESULT_SCHEMA, TRACE_SCHEMA, FitSpec, fit, fit_many, result_rows
from pointcluster.plans.common import final_models
from pointcluster.plans.requests import dataset_points, output_location, valid_requests, write_run
from pointcluster.operators.assignment import assign_clusters
from pointcluster.session import local_frame, work_dir
from pointcluster.plans.shared_tables import unrolled_fit_sql
from pointcluster.sources.point_lines import CLASSIFIED_LINES_SQL, clean_dataset_ids, clean_set_points
from pointcluster.sources.saved_output import read_saved_centroids, usable_models
from pointcluster.sources.tables import Tables
from pointcluster.sources.text_files import read_points_text, write_vectors

SWEEP_SCHEMA = "n_points BIGINT, n_dims INT, k INT, seed BIGINT, clusters INT, iterations INT, converged BOOLEAN, sse DOUBLE"
RUN_RESULT_SCHEMA = (
    "run_id BIGINT, cluster_id INT, centroid ARRAY<DOUBLE>, n BIGINT, iterations INT, converged BOOLEAN, sse DOUBLE"
)


def default_dataset(t: Tables) -> int:
    """The clean data set (no invalid line) with the most valid points."""
    r = clean_dataset_ids(t.point_lines, t.point_sets).orderBy(F.desc("valid"), "dataset_id").first()
    if r is None:
        raise ValueError("no clean data set")
    return int(r["dataset_id"])


def fit_kmeans(spark: SparkSession, base_dir: str, dataset_id: int | None = None, k: int = 7, seed: int = 1,
               threshold_pct: float = 1.0, max_iter: int = 100) -> DataFrame:
    """Cluster one data set's valid points; one row per final cluster."""
    t = Tables(spark, base_dir)
    dataset_id = default_dataset(t) if dataset_id is None else dataset_id
    r = fit_many(dataset_points(t, [dataset_id]), [FitSpec(0, dataset_id, k, seed, threshold_pct, max_iter)])[0]
    return local_frame(spark, result_rows(r), RESULT_SCHEMA)


def convergence_trace(spark: SparkSession, base_dir: str, dataset_id: int | None = None, k: int = 7, seed: int = 1,
                      threshold_pct: float = 1.0, max_iter: int = 100) -> DataFrame:
    """Per iteration of a fit: objective, percent gain over the previous one, stop decision."""
    t = Tables(spark, base_dir)
    dataset_id = default_dataset(t) if dataset_id is None else dataset_id
    r = fit_many(dataset_points(t, [dataset_id]), [FitSpec(0, dataset_id, k, seed, threshold_pct, max_iter)])[0]
    return local_frame(spark, r.trace(), TRACE_SCHEMA)


def fit_all_point_sets(spark: SparkSession, base_dir: str, k: int = 7, seed: int = 1, threshold_pct: float = 1.0,
                       max_iter: int = 100) -> DataFrame:
    """Fit every clean data set with the same settings, all fits sharing each pass."""
    t = Tables(spark, base_dir)
    schema = "dataset_id BIGINT, " + RESULT_SCHEMA
    with clean_set_points(t.point_lines, t.point_sets) as (clean, pts):
        specs = [FitSpec(d, d, k, seed, threshold_pct, max_iter) for d in sorted(clean)]
        results = fit_many(pts, specs, input_cached=True)
    rows = [(d, *row) for d, r in sorted(results.items()) for row in result_rows(r)]
    return local_frame(spark, rows, schema)


def go_on_fitting(t: Tables, folder: str, stop_after: int | None = None, k: int = 7, seed: int = 1,
                  threshold_pct: float = 1.0, max_iter: int = 100) -> None:
    """Fit every clean data set as far as iteration ``stop_after``, or to the end, from what ``folder`` holds."""
    progress = Progress(t.spark, folder)
    with clean_set_points(t.point_lines, t.point_sets) as (clean, pts):
        specs = [FitSpec(d, d, k, seed, threshold_pct, max_iter) for d in sorted(clean)]
        fit_many(pts, specs, input_cached=True, progress=progress, stop_after=stop_after)


def fit_with_saved_progress(spark: SparkSession, base_dir: str, stop_after: int = 3, out_dir: str | None = None) -> DataFrame:
    """Fit every clean data set in a job that is stopped after iteration ``stop_after`` and started again.

    Each iteration is saved as soon as it is done, the seeds as iteration 0. The second attempt has only the
    saved state and the tables. One row per data set, saved iteration and cluster; ``attempt`` says who saved it.
    """
    t = Tables(spark, base_dir)
    folder = out_dir or work_dir(spark, "fit-progress")
    go_on_fitting(t, folder, stop_after)
    go_on_fitting(t, folder)
    return Progress(spark, folder).table().select(
        F.col("fit_id").alias("dataset_id"), "iteration", "cluster_id", "centroid", "n", "sse", "converged", "attempt")


def sweep(points: DataFrame, set_id: int, ks, seeds, threshold_pct: float = 1.0, max_iter: int = 100,
          set_col: str = "dataset_id") -> DataFrame:
    """One fit per (k, seed) over one set, run together; one result row per fit."""
    spark = points.sparkSession
    pairs = [(k, s) for k in ks for s in seeds]
    specs = [FitSpec(i, set_id, k, s, threshold_pct, max_iter) for i, (k, s) in enumerate(pairs)]
    results = fit_many(points, specs, set_col=set_col)
    rows = [
        (r.n_points, r.dim, k, s, len(r.final), r.iterations, r.converged, r.sse)
        for (k, s), r in zip(pairs, (results[i] for i in range(len(pairs))))
    ]
    return local_frame(spark, rows, SWEEP_SCHEMA)


def seed_k_sweep(spark: SparkSession, base_dir: str, dataset_id: int | None = None, ks=(7, 13), seeds=tuple(range(1, 11)),
                 threshold_pct: float = 1.0, max_iter: int = 100, out_dir: str | None = None) -> DataFrame:
    """Fit one data set for every (k, seed) of a grid; the result rows are also saved as JSON."""
    t = Tables(spark, base_dir)
    dataset_id = default_dataset(t) if dataset_id is None else dataset_id
    out = sweep(dataset_points(t, [dataset_id]), dataset_id, ks, seeds, threshold_pct, max_iter)
    out.coalesce(1).write.mode("overwrite").json(out_dir or work_dir(spark, "sweep"))
    return out


def elbow_curve(spark: SparkSession, base_dir: str, dataset_id: int | None = None, kmax: int = 13, seed: int = 1,
                threshold_pct: float = 1.0, max_iter: int = 100) -> DataFrame:
    """Final squared error for each k from 1 to ``kmax``, all fits run together."""
    t = Tables(spark, base_dir)
    dataset_id = default_dataset(t) if dataset_id is None else dataset_id
    specs = [FitSpec(k, dataset_id, k, seed, threshold_pct, max_iter) for k in range(1, kmax + 1)]
    results = fit_many(dataset_points(t, [dataset_id]), specs)
    rows = [(k, len(r.final), r.iterations, r.converged, r.sse) for k, r in sorted(results.items())]
    return local_frame(spark, rows, "k INT, clusters INT, iterations INT, converged BOOLEAN, sse DOUBLE")


def best_of_seeds(spark: SparkSession, base_dir: str, dataset_id: int | None = None, k: int = 7,
                  seeds=tuple(range(1, 11)), threshold_pct: float = 1.0, max_iter: int = 100) -> DataFrame:
    """Fit from several seeds together and keep the fit of least final error (ties to the lowest seed)."""
    t = Tables(spark, base_dir)
    dataset_id = default_dataset(t) if dataset_id is None else dataset_id
    specs = [FitSpec(s, dataset_id, k, s, threshold_pct, max_iter) for s in seeds]
    results = fit_many(dataset_points(t, [dataset_id]), specs)
    best = min(results.values(), key=lambda r: (r.sse, r.fit_id))
    rows = [(best.fit_id, cid, best.final[cid], best.sizes[cid], best.sse) for cid in sorted(best.final)]
    return local_frame(spark, rows, "seed BIGINT, cluster_id INT, centroid ARRAY<DOUBLE>, n BIGINT, sse DOUBLE")


def disc_recovery(spark: SparkSession, base_dir: str, seed: int = 1) -> DataFrame:
    """For each clean discs data set, fit 3 clusters and score how well they recover the discs (purity)."""
    t = Tables(spark, base_dir)
    discs = [r["dataset_id"] for r in t.point_sets.filter(F.col("kind") == "discs").select("dataset_id").collect()]
    schema = "dataset_id BIGINT, points BIGINT, clusters INT, purity DOUBLE, sse_per_point DOUBLE"
    keep = ("point_id", "dataset_id", "true_cluster", "features")
    with clean_set_points(t.point_lines, t.point_sets, discs, keep=keep) as (clean, pts):
        if not clean:
            return local_frame(spark, [], schema)
        results = fit_many(pts, [FitSpec(d, d, 3, seed, 1.0, 100) for d in sorted(clean)], input_cached=True)
        models = final_models(spark, results)
        labelled = assign_clusters(pts.withColumnRenamed("dataset_id", "set_id"), models, on="set_id")
        counts = (
            labelled.filter(F.col("true_cluster").isNotNull())
            .groupBy("fit_id", "cluster_id", "true_cluster")
            .count()
            .collect()
        )
    counts = local_frame(spark, [tuple(r) for r in counts], "fit_id BIGINT, cluster_id INT, true_cluster INT, count BIGINT")
    top = counts.groupBy("fit_id", "cluster_id").agg(
        F.max("count").alias("majority"),
        F.sum("count").alias("labelled"),
    )
    purity = top.groupBy("fit_id").agg((F.sum("majority") / F.sum("labelled")).alias("purity"))
    base = local_frame(spark, 
        [(d, r.n_points, len(r.final), r.sse / r.n_points) for d, r in sorted(results.items())],
        "dataset_id BIGINT, points BIGINT, clusters INT, sse_per_point DOUBLE",
    )
    return base.join(purity.withColumnRenamed("fit_id", "dataset_id"), "dataset_id", "left").select(
        "dataset_id", "points", "clusters", "purity", "sse_per_point"
    )


def fit_text_files(spark: SparkSession, base_dir: str, dataset_id: int | None = None, k: int = 7, seed: int = 1,
                   threshold_pct: float = 1.0, max_iter: int = 100, out_dir: str | None = None) -> DataFrame:
    """Write a data set's valid points as text, cluster those files and save the run beside them.

    From the text on, points are lines without an id. One row per seed: where it started, where it
    ended (null if its group vanished) and how many lines it has. A line that is no finite plain
    vector, or is longer or shorter than the first, fails the job; so does an empty folder.
    """
    t = Tables(spark, base_dir)
    dataset_id = default_dataset(t) if dataset_id is None else dataset_id
    out_dir = out_dir or work_dir(spark, "text-fit")
    write_vectors(dataset_points(t, [dataset_id]), f"{out_dir}/points")
    r = fit(read_points_text(spark, f"{out_dir}/points"), k, seed, threshold_pct, max_iter, id_col=None)
    write_run(spark, r, f"{out_dir}/run")
    rows = [(cid, start, r.final.get(cid), r.sizes.get(cid, 0), r.iterations, r.converged, r.sse) for cid, _, start in r.seeds]
    return local_frame(
        spark, rows, "cluster_id INT, seed_centroid ARRAY<DOUBLE>, centroid ARRAY<DOUBLE>, n BIGINT, iterations INT, "
        "converged BOOLEAN, sse DOUBLE")


def choose_cluster_count(spark: SparkSession, base_dir: str, kmin: int = 2, kmax: int = 13) -> DataFrame:
    """For every clean data set and cluster count, the fit's error and mean silhouette; ``best`` marks the count to ask for.

    With squared distances, a point's mean distance to a cluster is its distance to the cluster's mean
    plus the cluster's own mean squared spread, so every point is compared with clusters, not points.
    """
    t = Tables(spark, base_dir)
    with clean_set_points(t.point_lines, t.point_sets) as (clean, pts):
        pairs = [(d, k) for d in sorted(clean) for k in range(kmin, kmax + 1)]
        results = fit_many(pts, [FitSpec(i, d, k) for i, (d, k) in enumerate(pairs)], input_cached=True)
        labelled = pts.select(F.col("dataset_id").alias("_set"), F.col("features").alias("_f"))
        groups = cluster_spread(labelled, results)
        scores = {r["fit"]: r["score"] for r in silhouettes(labelled, results, groups).collect()}
    rows = [(d, k, len(groups[i]), results[i].sse, scores[i] if len(groups[i]) > 1 else None) for i, (d, k) in enumerate(pairs)]
    top = {d: max((r[4] for r in rows if r[0] == d and r[4] is not None), default=None) for d in clean}
    best = {d: min((r[1] for r in rows if r[0] == d and r[4] is not None and r[4] >= top[d] - 1e-6), default=None) for d in clean}
    return local_frame(spark, [(*r, r[1] == best[r[0]]) for r in rows],
                       "dataset_id BIGINT, k INT, clusters INT, sse DOUBLE, silhouette DOUBLE, best BOOLEAN")


def _restart_specs(t: Tables, folder: str, runs: DataFrame) -> tuple[list[FitSpec], dict[int, dict]]:
    """Fits that start from a run's saved ``folder`` centroids (usable, of the catalog dim)."""
    reqs = valid_requests(t).select("request_id", "dataset_id", "catalog_dim", "threshold_pct", "max_iter", "output_path")
    cand = runs.select("run_id", "request_id").join(reqs, "request_id")
    ids = [r["dataset_id"] for r in cand.select("dataset_id").distinct().collect()]
    clean = clean_dataset_ids(t.point_lines, t.point_sets, ids).select("dataset_id")
    cand = cand.join(clean, "dataset_id")
    dims = cand.select("run_id", "catalog_dim")
    saved = read_saved_centroids(t.run_output_lines.join(cand.select("run_id"), "run_id"), [folder])
    ok = usable_models(saved, dims, folder)
    info = {r["run_id"]: r.asDict() for r in cand.join(ok, "run_id").collect()}
    model_rows = saved.filter(F.col("folder") == folder).join(ok.select("run_id"), "run_id").collect()
    inits: dict[int, list] = {}
    for r in model_rows:
        inits.setdefault(r["run_id"], []).append((r["cluster_id"], list(r["centroid"])))
    specs = [
        FitSpec(rid, i["dataset_id"], len(inits[rid]), None, i["threshold_pct"], i["max_iter"], sorted(inits[rid]))
        for rid, i in sorted(info.items())
    ]
    return specs, info


def replay_run_from_saved_seeds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Re-run each saved hadoop run from its own saved seeds (``sampled-means``)."""
    t = Tables(spark, base_dir)
    runs = t.runs.filter(F.col("engine") == "hadoop")
    specs, _ = _restart_specs(t, "sampled-means", runs)
    if not specs:
        return local_frame(spark, [], RUN_RESULT_SCHEMA)
    results = fit_many(dataset_points(t, sorted({s.set_id for s in specs})), specs)
    rows = [(rid, *row) for rid, r in sorted(results.items()) for row in result_rows(r)]
    return local_frame(spark, rows, RUN_RESULT_SCHEMA)


def resume_interrupted_fit(spark: SparkSession, base_dir: str, output_root: str | None = None) -> DataFrame:
    """Continue hadoop runs stopped before finishing from their saved ``intermediate-means``; save all four folders."""
    t = Tables(spark, base_dir)
    runs = t.runs.filter((F.col("engine") == "hadoop") & F.col("finished_at").isNull())
    specs, info = _restart_specs(t, "intermediate-means", runs)
    if not specs:
        return local_frame(spark, [], RUN_RESULT_SCHEMA)
    output_root = output_root or work_dir(spark, "resumed-output")
    results = fit_many(dataset_points(t, sorted({s.set_id for s in specs})), specs)
    rows = []
    for rid, r in sorted(results.items()):
        # Two stopped runs may have served one request, so each run gets a folder.
        write_run(spark, r, f"{output_location(output_root, info[rid]['output_path'])}/run={rid}")
        rows.extend((rid, *row) for row in result_rows(r))
    return local_frame(spark, rows, RUN_RESULT_SCHEMA)


# Reference SQL (DuckDB): valid points of the clean data set with the most valid points.
LARGEST_CLEAN_SET_POINTS_SQL = f"""
WITH cl AS ({CLASSIFIED_LINES_SQL}),
h AS (
    SELECT dataset_id, count(*) FILTER (WHERE reason IS NULL) AS valid, count(*) FILTER (WHERE reason IS NOT NULL) AS invalid
    FROM cl GROUP BY dataset_id
),
d AS (SELECT dataset_id FROM h WHERE invalid = 0 AND valid > 0 ORDER BY valid DESC, dataset_id LIMIT 1)
SELECT point_id AS pid, vals AS features FROM cl WHERE reason IS NULL AND dataset_id = (SELECT dataset_id FROM d)
"""

# Reference SQL: the default fit (k = 7, seed 1, 1% threshold) of the largest clean data set.
DEFAULT_FIT_SQL = unrolled_fit_sql(LARGEST_CLEAN_SET_POINTS_SQL, [(7, 1)], 1.0, 100, 10, "fit")
# Reference SQL: the objective trace of the same fit.
DEFAULT_TRACE_SQL = unrolled_fit_sql(LARGEST_CLEAN_SET_POINTS_SQL, [(7, 1)], 1.0, 100, 10, "trace")
