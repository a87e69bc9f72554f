"""Clustering requests: checking their settings, drawing seeds and serving them end to end.

A request names a data set, an engine and the loop settings. Valid requests
are fitted together: all fits share each distributed pass over the points
of their data sets (see ``operators.training``), wave by wave, and their model files are
written under ``<output root>/<output_path>``.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from pointcluster.operators.sampling import seed_table
from pointcluster.operators.training import FitResult, FitSpec, fit_many, prepare_points
from pointcluster.plans.common import final_cluster_rows
from pointcluster.session import local_frame, work_dir
from pointcluster.sources.point_lines import VALID_POINTS_SQL, clean_dataset_ids, clean_set_points, read_points
from pointcluster.sources.tables import Tables
from pointcluster.sources.text_files import write_vectors

# Centroid values of the requests fitted together, and results saved at the same time.
WAVE = 1 << 18
WRITERS = 8

WHITE_SPACE = " \t\r\n\x0b\x0c"

REQUEST_RESULT_SCHEMA = (
    "request_id BIGINT, cluster_id INT, centroid ARRAY<DOUBLE>, n BIGINT, iterations INT, converged BOOLEAN, sse DOUBLE"
)


def check_requests(fit_requests: DataFrame, point_sets: DataFrame) -> DataFrame:
    """Every request with ``engine_norm``, ``valid``, ``reasons`` and the catalog ``catalog_dim``."""
    cat = F.broadcast(point_sets.select("dataset_id", F.col("dim").alias("catalog_dim")))
    r = fit_requests.join(cat, "dataset_id", "left")
    engine = F.lower(F.btrim(F.col("engine"), F.lit(WHITE_SPACE)))
    r = r.withColumn("engine_norm", engine)
    known = F.col("catalog_dim").isNotNull()
    checks = [
        (~known, "unknown_dataset"),
        (F.col("engine_norm").isNull() | ~F.col("engine_norm").isin("hadoop", "spark"), "bad_engine"),
        (F.col("k").isNull() | (F.col("k") < 1), "bad_k"),
        (F.col("seed").isNull(), "bad_seed"),
        (F.col("threshold_pct").isNull() | F.isnan("threshold_pct") | (F.col("threshold_pct") < 0), "bad_threshold"),
        (F.col("max_iter").isNull() | (F.col("max_iter") < 1), "bad_max_iter"),
        (
            (F.col("engine_norm") == "hadoop")
            & known
            & (F.col("dim").isNull() | (F.col("dim") != F.col("catalog_dim"))),
            "bad_dim",
        ),
    ]
    reasons = F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for cond, name in checks]), lambda x: x.isNotNull()
    )
    return r.withColumn("reasons", reasons).withColumn("valid", F.size("reasons") == 0)


def validate_fit_requests(spark: SparkSession, base_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Per request: normalised engine, whether it can run and why not; invalid ones are quarantined."""
    t = Tables(spark, base_dir)
    checked = check_requests(t.fit_requests, t.point_sets)
    quarantine_dir = quarantine_dir or work_dir(spark, "request-quarantine")
    checked.filter(~F.col("valid")).drop("catalog_dim").write.mode("overwrite").parquet(quarantine_dir)
    return checked.select("request_id", "engine_norm", "valid", "reasons")


def valid_requests(t: Tables, engine: str | None = None) -> DataFrame:
    """Valid requests (optionally of one engine) with their catalog dim."""
    j = check_requests(t.fit_requests, t.point_sets).filter(F.col("valid"))
    if engine:
        j = j.filter(F.col("engine_norm") == engine)
    return j


def dataset_points(t: Tables, dataset_ids: list[int]) -> DataFrame:
    """Valid points of the given data sets; the filter reaches the Parquet scan."""
    lines = t.point_lines.filter(F.col("dataset_id").isin(dataset_ids))
    return read_points(lines, t.point_sets)


def sample_initial_centroids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seeds of every valid request: the k valid points of least MD5 priority of ``'<seed>:<point_id>'``."""
    t = Tables(spark, base_dir)
    fits = valid_requests(t).select(F.col("request_id").alias("_fit"), F.col("dataset_id").alias("_set"), F.col("seed").alias("_seed"),
                                    F.col("k").alias("_k"))
    ids = [r["_set"] for r in fits.select("_set").distinct().collect()]
    points = prepare_points(dataset_points(t, ids), "dataset_id", "point_id", "features").persist()
    try:
        return seed_table(points, fits).withColumnRenamed("_fit", "request_id")
    finally:
        points.unpersist()


def _waves(requests: DataFrame) -> Iterator[list[Row]]:
    """Requests in id order, as many at a time as have ``WAVE`` centroid values, so that the driver never holds all of them.

    A wave takes as many passes over the points as its longest fit, so few large waves need far fewer passes than many small ones.
    """
    wave, values = [], 0
    for r in requests.orderBy("request_id").toLocalIterator():
        wave.append(r)
        values += r["k"] * r["catalog_dim"]
        if values >= WAVE:
            yield wave
            wave, values = [], 0
    if wave:
        yield wave


def _fit_wave(points: DataFrame, wave: list[Row], check_dim: bool) -> dict[int, FitResult]:
    """Fit the requests of a wave over the points of clean data sets; equal settings are fitted once."""
    settings = {r["request_id"]: (r["dataset_id"], r["k"], r["seed"], r["threshold_pct"], r["max_iter"]) for r in wave}
    first = {}
    for request_id, setting in settings.items():
        first.setdefault(setting, request_id)
    dims = {r["dataset_id"]: r["catalog_dim"] for r in wave} if check_dim else None
    fitted = fit_many(points, [FitSpec(i, *setting) for setting, i in first.items()], expected_dims=dims, input_cached=True)
    return {i: replace(fitted[first[setting]], fit_id=i) for i, setting in settings.items()}


def _serve(t: Tables, engine: str, check_dim: bool, save: Callable[[FitResult, str], None]) -> DataFrame:
    """Fit every valid request of ``engine`` whose data set is clean, and ``save`` each result under its output path.

    Requests go in waves that share the parsed points. A wave's results are
    saved side by side and its rows stored before the next one starts.
    """
    requests = valid_requests(t, engine)
    ids = [r["dataset_id"] for r in requests.select("dataset_id").distinct().collect()]
    table = work_dir(t.spark, "request-results")
    local_frame(t.spark, [], REQUEST_RESULT_SCHEMA).write.parquet(table)
    with clean_set_points(t.point_lines, t.point_sets, ids) as (clean, points), ThreadPoolExecutor(WRITERS) as writers:
        for wave in _waves(requests.filter(F.col("dataset_id").isin(list(clean)))):
            results = _fit_wave(points, wave, check_dim)
            # Requests that share a path are saved one after the other, so the last one stays.
            places: dict[str, list[Row]] = {}
            for r in wave:
                places.setdefault(output_location("", r["output_path"]), []).append(r)
            list(writers.map(lambda rows: [save(results[r["request_id"]], r["output_path"]) for r in rows], places.values()))
            rows = [row for i in sorted(results) for row in _run_rows(results[i])]
            local_frame(t.spark, rows, REQUEST_RESULT_SCHEMA).write.mode("append").parquet(table)
    return t.spark.read.schema(REQUEST_RESULT_SCHEMA).parquet(table)


def _run_rows(r: FitResult) -> list[tuple]:
    return [(r.fit_id, cid, r.final[cid], r.sizes[cid], r.iterations, r.converged, r.sse) for cid in sorted(r.final)]


def _model_frame(spark: SparkSession, model: dict[int, list[float]]) -> DataFrame:
    return local_frame(spark, [(cid, c) for cid, c in sorted(model.items())], "cluster_id INT, centroid ARRAY<DOUBLE>")


def output_location(output_root: str, output_path: str) -> str:
    """Where a request's ``output_path`` lands under the job's output root."""
    rel = output_path.strip().strip("/") or "output"
    if ".." in rel.split("/"):
        raise ValueError(f"output path {output_path!r} leads outside the output folder")
    return os.path.join(output_root, rel)


def write_run(spark: SparkSession, r: FitResult, path: str) -> None:
    """Save a fit as ``sampled-means`` (seeds), ``intermediate-means``, ``final-means`` and ``convergence``.

    Each folder is replaced; the centroids are one lossless line each, in id order.
    """
    seeds = {cid: c for cid, _, c in r.seeds}
    previous = r.previous or seeds
    for folder, model in (("sampled-means", seeds), ("intermediate-means", previous), ("final-means", r.final)):
        write_vectors(_model_frame(spark, model), os.path.join(path, folder), "centroid", order_by="cluster_id")
    local_frame(spark, [(repr(float(r.sse)),)], "value STRING").coalesce(1).write.mode("overwrite").text(
        os.path.join(path, "convergence")
    )


def fit_hadoop_requests(spark: SparkSession, base_dir: str, output_root: str | None = None) -> DataFrame:
    """Serve every valid hadoop request on a clean data set; save all four model folders per request."""
    output_root = output_root or work_dir(spark, "hadoop-output")

    def save(r: FitResult, output_path: str) -> None:
        write_run(spark, r, output_location(output_root, output_path))

    return _serve(Tables(spark, base_dir), "hadoop", True, save)


def fit_spark_requests(spark: SparkSession, base_dir: str, output_root: str | None = None) -> DataFrame:
    """Serve every valid spark request on a clean data set; ``final-means`` is replaced, holding lines only when converged."""
    output_root = output_root or work_dir(spark, "spark-output")

    def save(r: FitResult, output_path: str) -> None:
        path = os.path.join(output_location(output_root, output_path), "final-means")
        write_vectors(_model_frame(spark, r.final if r.converged else {}), path, "centroid", order_by="cluster_id")

    return _serve(Tables(spark, base_dir), "spark", False, save)


def default_profile_request(t: Tables) -> int:
    """The lowest valid request whose data set has no invalid line."""
    r = valid_requests(t).join(clean_dataset_ids(t.point_lines, t.point_sets), "dataset_id").agg(F.min("request_id")).first()
    if r[0] is None:
        raise ValueError("no valid request on a clean data set")
    return int(r[0])


def cluster_profile(spark: SparkSession, base_dir: str, request_id: int | None = None) -> DataFrame:
    """Fit one request and report, per final cluster, its size and squared error under the final centroids.

    Raises ``ValueError`` for an invalid request and for one whose data set has no or an invalid line.
    """
    t = Tables(spark, base_dir)
    request_id = request_id if request_id is not None else default_profile_request(t)
    reqs = valid_requests(t).filter(F.col("request_id") == request_id).collect()
    if not reqs:
        raise ValueError(f"request {request_id} is not valid")
    dataset_id = reqs[0]["dataset_id"]
    with clean_set_points(t.point_lines, t.point_sets, [dataset_id]) as (clean, points):
        if not clean:
            raise ValueError(f"request {request_id}: data set {dataset_id} has no or an invalid line")
        results = _fit_wave(points, reqs, check_dim=False)
    return final_cluster_rows(spark, results).select(
        "cluster_id",
        "n",
        "sse",
        F.when(F.col("n") > 0, F.col("sse") / F.col("n")).alias("mean_sq_dist"),
    ).orderBy("cluster_id")


# Reference SQL (DuckDB): each request's validity and reasons, in rule order.
REQUEST_CHECKS_SQL = r"""
WITH r AS (
    SELECT fr.*, ps.dim AS catalog_dim,
           lower(trim(fr.engine, chr(32) || chr(9) || chr(13) || chr(10) || chr(11) || chr(12))) AS engine_norm
    FROM fit_requests fr LEFT JOIN point_sets ps ON fr.dataset_id = ps.dataset_id
), c AS (
    SELECT request_id, engine_norm,
           list_filter([
               CASE WHEN catalog_dim IS NULL THEN 'unknown_dataset' END,
               CASE WHEN engine_norm IS NULL OR engine_norm NOT IN ('hadoop', 'spark') THEN 'bad_engine' END,
               CASE WHEN k IS NULL OR k < 1 THEN 'bad_k' END,
               CASE WHEN seed IS NULL THEN 'bad_seed' END,
               CASE WHEN threshold_pct IS NULL OR lower(CAST(threshold_pct AS VARCHAR)) LIKE '%nan%'
                         OR threshold_pct < 0 THEN 'bad_threshold' END,
               CASE WHEN max_iter IS NULL OR max_iter < 1 THEN 'bad_max_iter' END,
               CASE WHEN engine_norm = 'hadoop' AND catalog_dim IS NOT NULL
                         AND (dim IS NULL OR dim <> catalog_dim) THEN 'bad_dim' END
           ], lambda x: x IS NOT NULL) AS reasons
    FROM r
)
SELECT request_id, engine_norm, len(reasons) = 0 AS valid, reasons FROM c
"""

# Reference SQL: the seeds of every valid request (k least MD5 priorities, ties by point id).
INITIAL_CENTROIDS_SQL = f"""
WITH v AS ({REQUEST_CHECKS_SQL}),
req AS (SELECT fr.request_id, fr.dataset_id, fr.seed, fr.k FROM fit_requests fr JOIN v USING (request_id) WHERE v.valid),
pts AS ({VALID_POINTS_SQL}),
ranked AS (
    SELECT req.request_id, p.point_id, p.features,
           row_number() OVER (PARTITION BY req.request_id
                              ORDER BY md5(CAST(req.seed AS VARCHAR) || ':' || CAST(p.point_id AS VARCHAR)), p.point_id) AS r,
           req.k
    FROM req JOIN pts p ON p.dataset_id = req.dataset_id
)
SELECT request_id, CAST(r - 1 AS INTEGER) AS cluster_id, point_id, features AS centroid FROM ranked WHERE r <= k
"""
