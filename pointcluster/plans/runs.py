"""Jobs over runs and the model files they saved: audits, checks, comparisons, a model registry.

Saved output is small per run (a few models of k lines), and every window or
grouping here is keyed by run, so no group grows with the data. Where points
are involved, the models of many runs are broadcast together (size-checked)
and joined to the points by data set.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointcluster.functions.decimals import PLAIN_DECIMAL
from pointcluster.functions.vectors import nearest, sq_dist
from pointcluster.operators.passes import Models, sum_clusters
from pointcluster.operators.training import prepare_points
from pointcluster.plans.saved_models import run_catalog
from pointcluster.session import local_frame, work_dir
from pointcluster.sources.point_lines import dataset_health, read_points
from pointcluster.sources.saved_output import (
    SAVED_CENTROIDS_SQL,
    WHITE_SPACE,
    model_rows,
    read_saved_centroids,
    saved_pieces,
    usable_models,
)
from pointcluster.sources.tables import Tables
from pointcluster.sources.versioned import current_version, write_next_version

# Centroid values that one pass over the points compares them with.
PASS_VALUES = 1 << 18


def read_saved_centroids_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every saved means file of every run as numbered centroids."""
    return read_saved_centroids(Tables(spark, base_dir).run_output_lines)


def run_attempt_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per request: attempts, outcomes, first start, last outcome and last finish."""
    t = Tables(spark, base_dir)
    outcome = (
        F.when(F.col("exit_status") == 0, "ok")
        .when(F.col("exit_status").isNotNull(), "failed")
        .when(F.col("finished_at").isNull(), "stopped")
        .otherwise("unknown")
    )
    runs = t.runs.withColumn("outcome", outcome)
    agg = runs.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("outcome") == "ok").alias("ok_runs"),
        F.count_if(F.col("outcome") == "failed").alias("failed_runs"),
        F.count_if(F.col("outcome") == "stopped").alias("stopped_runs"),
        F.min("started_at").alias("first_started_at"),
        F.max_by("outcome", F.struct("attempt", "run_id")).alias("last_outcome"),
        F.max("finished_at").alias("last_finished_at"),
    )
    out = t.fit_requests.select("request_id").join(agg, "request_id", "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "request_id",
        *[F.coalesce(c, zero).alias(c) for c in ["attempts", "ok_runs", "failed_runs", "stopped_runs"]],
        "first_started_at",
        "last_outcome",
        "last_finished_at",
    )


def _objective_text() -> F.Column:
    return F.btrim(F.col("line"), F.lit(WHITE_SPACE))


def run_audit(t: Tables) -> DataFrame:
    """The audit of every run (see ``saved_run_audit``)."""
    rol = t.run_output_lines.dropDuplicates(["run_id", "folder", "file_name", "line_no"])
    presence = rol.groupBy("run_id").agg(
        *[
            (F.count_if(F.col("folder") == f) > 0).alias(name)
            for f, name in [
                ("sampled-means", "has_sampled"),
                ("intermediate-means", "has_intermediate"),
                ("final-means", "has_final"),
                ("convergence", "has_convergence"),
            ]
        ],
        F.count_if(F.col("folder") == "convergence").alias("_conv_lines"),
        F.first(F.when(F.col("folder") == "convergence", _objective_text()), ignorenulls=True).alias("_conv_text"),
    )
    objective = F.when(
        (F.col("_conv_lines") == 1) & F.col("_conv_text").rlike(PLAIN_DECIMAL),
        F.col("_conv_text").try_cast("double"),
    )
    presence = presence.withColumn(
        "objective", F.when(F.abs(objective) != F.lit(float("inf")), objective)
    ).drop("_conv_lines", "_conv_text")
    cents = read_saved_centroids(rol)
    rc = run_catalog(t).select("run_id", "catalog_dim")
    counts = cents.join(rc, "run_id", "left").groupBy("run_id").agg(
        *[
            F.count_if(F.col("folder") == f).cast("int").alias(name)
            for f, name in [("sampled-means", "sampled_n"), ("intermediate-means", "intermediate_n"), ("final-means", "final_n")]
        ],
        F.count_if(F.col("status") == "bad").cast("int").alias("bad_centroids"),
        F.coalesce(
            F.max((F.col("status") == "ok") & F.col("catalog_dim").isNotNull() & (F.col("dim") != F.col("catalog_dim"))),
            F.lit(False),
        ).alias("dim_mismatch"),
    )
    empties = (
        saved_pieces(rol, ["final-means"])
        .groupBy("run_id")
        .agg(F.count_if(F.col("empty")).cast("int").alias("empty_clusters"))
    )
    k = t.runs.select("run_id", "request_id").join(t.fit_requests.select("request_id", "k"), "request_id", "left")
    out = (
        t.runs.select("run_id")
        .join(presence, "run_id", "left")
        .join(counts, "run_id", "left")
        .join(empties, "run_id", "left")
        .join(k.select("run_id", "k"), "run_id", "left")
    )
    zero = F.lit(0)
    no = F.lit(False)
    return out.select(
        "run_id",
        *[F.coalesce(c, no).alias(c) for c in ["has_sampled", "has_intermediate", "has_final", "has_convergence"]],
        *[F.coalesce(c, zero).cast("int").alias(c) for c in ["sampled_n", "intermediate_n", "final_n", "empty_clusters", "bad_centroids"]],
        F.coalesce("dim_mismatch", no).alias("dim_mismatch"),
        "objective",
        "k",
        F.coalesce(F.coalesce("sampled_n", zero) > F.col("k"), no).alias("extra_seed"),
    )


def saved_run_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run: folders present, centroid counts, empty and bad centroids, dim mismatch, saved objective, extra seed."""
    return run_audit(Tables(spark, base_dir))


def model_errors(points: DataFrame, models: DataFrame) -> dict[int, float]:
    """``run_id -> squared error`` of each of the ``models`` over the points ``(_set, _f)`` of its data set; runs without points are absent.

    The points are parsed once. Each pass over them serves as many models as hold ``PASS_VALUES`` values together.
    """
    errors: dict[int, float] = {}
    points = points.sortWithinPartitions("_set").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows = models.orderBy("dataset_id", "run_id").toLocalIterator()
        row = next(rows, None)
        while row:
            batch: Models = {}
            size = 0
            while row and size < PASS_VALUES:
                ids = np.array([c["cluster_id"] for c in row["model"]])
                centroids = np.array([c["centroid"] for c in row["model"]])
                batch.setdefault(row["dataset_id"], []).append((row["run_id"], ids, centroids))
                size += centroids.size
                row = next(rows, None)
            for run_id, groups in sum_clusters(points.filter(F.col("_set").isin(list(batch))), batch).items():
                errors[run_id] = errors.get(run_id, 0.0) + math.fsum(g.sse for g in groups.values())
    finally:
        points.unpersist()
    return errors


def saved_objective_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recompute the objective of each run's saved final model and compare it with the saved one."""
    t = Tables(spark, base_dir)
    audit = run_audit(t).filter(F.col("objective").isNotNull()).select("run_id", F.col("objective").alias("saved_sse"))
    rc = run_catalog(t)
    cand = audit.join(rc, "run_id")
    ids = [r["dataset_id"] for r in cand.select("dataset_id").distinct().collect()]
    dirty = dataset_health(t.point_lines, t.point_sets, ids).filter("invalid > 0").select("dataset_id")
    cand = cand.join(dirty, "dataset_id", "left_anti")
    cand_rows = cand.select("run_id", "dataset_id", "catalog_dim", "saved_sse").collect()
    schema = "run_id BIGINT, saved_sse DOUBLE, sse DOUBLE, rel_diff DOUBLE, matches BOOLEAN"
    if not cand_rows:
        return local_frame(spark, [], schema)
    run_ids = [r["run_id"] for r in cand_rows]
    cand = local_frame(spark, cand_rows, "run_id BIGINT, dataset_id BIGINT, catalog_dim INT, saved_sse DOUBLE")
    saved = read_saved_centroids(t.run_output_lines.filter(F.col("run_id").isin(run_ids)), ["final-means"])
    ok = usable_models(saved, cand.select("run_id", "catalog_dim"), "final-means")
    models = model_rows(saved.filter(F.col("folder") == "final-means").join(ok.select("run_id"), "run_id"))
    models = local_frame(spark, models.collect(), models.schema).join(F.broadcast(cand.select("run_id", "dataset_id")), "run_id")
    ids = sorted({r["dataset_id"] for r in models.select("dataset_id").collect()})
    pts = prepare_points(read_points(t.point_lines.filter(F.col("dataset_id").isin(ids)), t.point_sets), "dataset_id", "point_id", "features")
    sse = local_frame(spark, list(model_errors(pts, models).items()), "run_id BIGINT, sse DOUBLE")
    out = cand.join(models.select("run_id"), "run_id").join(sse, "run_id", "left")
    out = out.withColumn("sse", F.coalesce("sse", F.lit(0.0)))
    rel = (
        F.when((F.col("sse") == 0) & (F.col("saved_sse") == 0), F.lit(0.0))
        .when(F.col("sse") == 0, F.lit(None).cast("double"))
        .otherwise(F.abs(F.col("saved_sse") - F.col("sse")) / F.abs(F.col("sse")))
    )
    out = out.withColumn("rel_diff", rel)
    return out.select("run_id", "saved_sse", "sse", "rel_diff", (F.col("rel_diff") <= 1e-9).alias("matches"))


def _shift_runs(t: Tables) -> DataFrame:
    """Centroids of runs whose intermediate and final models are all ok and of one dim."""
    cents = read_saved_centroids(t.run_output_lines, ["intermediate-means", "final-means"])
    stats = cents.groupBy("run_id").agg(
        F.count_if(F.col("folder") == "intermediate-means").alias("ni"),
        F.count_if(F.col("folder") == "final-means").alias("nf"),
        F.count_if(F.col("status") != "ok").alias("bad"),
        F.count_distinct("dim").alias("dims"),
    )
    good = stats.filter((F.col("ni") > 0) & (F.col("nf") > 0) & (F.col("bad") == 0) & (F.col("dims") == 1))
    return cents.join(good.select("run_id"), "run_id")


def centroid_shift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per final centroid of a run: the nearest saved intermediate centroid and the squared shift."""
    t = Tables(spark, base_dir)
    cents = _shift_runs(t)
    before = model_rows(cents.filter(F.col("folder") == "intermediate-means"))
    after = cents.filter(F.col("folder") == "final-means").select("run_id", "cluster_id", "centroid")
    j = after.join(before, "run_id")
    best = nearest(F.col("centroid"), F.col("model"))
    return j.select(
        "run_id", "cluster_id", best["cluster_id"].alias("from_cluster_id"), best["sq_dist"].alias("shift_sq")
    )


def centroid_separation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per saved final model: the closest pair of centroids and how many pairs coincide.

    Each centroid is compared with the higher-numbered centroids of its own
    model inside one array expression, so no pair table is materialised.
    """
    t = Tables(spark, base_dir)
    cents = read_saved_centroids(t.run_output_lines, ["final-means"])
    stats = cents.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("centroids"),
        F.count_if(F.col("status") != "ok").alias("bad"),
        F.count_distinct("dim").alias("dims"),
    )
    good = stats.filter((F.col("centroids") >= 2) & (F.col("bad") == 0) & (F.col("dims") == 1))
    cents = cents.join(good.select("run_id"), "run_id")
    models = model_rows(cents)
    j = cents.select("run_id", "cluster_id", "centroid").join(models, "run_id")
    later = F.filter("model", lambda c: c["cluster_id"] > F.col("cluster_id"))
    dists = F.transform(later, lambda c: F.struct(sq_dist(F.col("centroid"), c["centroid"]).alias("d"), c["cluster_id"].alias("b")))
    per = j.select(
        "run_id",
        F.col("cluster_id").alias("a"),
        F.array_min(dists).alias("best"),
        F.size(F.filter(dists, lambda x: x["d"] == 0)).alias("zeros"),
    ).filter(F.col("best").isNotNull())
    agg = per.groupBy("run_id").agg(
        F.min(F.struct(F.col("best.d").alias("d"), F.col("a"), F.col("best.b").alias("b"))).alias("m"),
        F.sum("zeros").alias("coincident"),
    )
    return agg.join(good.select("run_id", "centroids"), "run_id").select(
        "run_id",
        F.col("centroids").cast("int").alias("centroids"),
        F.col("m.d").alias("min_sq_sep"),
        F.col("m.a").cast("int").alias("pair_a"),
        F.col("m.b").cast("int").alias("pair_b"),
        F.col("coincident").cast("long").alias("coincident"),
    )


REGISTRY_COLUMNS = ["request_id", "cluster_id", "run_id", "attempt", "centroid"]


def registry_candidates(t: Tables) -> DataFrame:
    """Final models of runs that ended with status 0 and saved at least one centroid, none bad."""
    ok_runs = t.runs.filter(F.col("exit_status") == 0).select("run_id", "request_id", "attempt")
    cents = read_saved_centroids(t.run_output_lines.join(ok_runs.select("run_id"), "run_id"), ["final-means"])
    stats = cents.groupBy("run_id").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("status") != "ok").alias("bad"))
    good = stats.filter((F.col("n") > 0) & (F.col("bad") == 0)).select("run_id")
    return cents.join(good, "run_id").join(ok_runs, "run_id").select(*REGISTRY_COLUMNS)


def merge_registry(current: DataFrame | None, new: DataFrame) -> DataFrame:
    """Per request keep the model of the latest run (greatest attempt, then greatest run id)."""
    both = new if current is None else current.select(*REGISTRY_COLUMNS).unionByName(new.select(*REGISTRY_COLUMNS))
    heads = both.groupBy("request_id").agg(F.max(F.struct("attempt", "run_id")).alias("_latest"))
    return (
        both.join(heads, "request_id")
        .filter((F.col("attempt") == F.col("_latest.attempt")) & (F.col("run_id") == F.col("_latest.run_id")))
        .dropDuplicates(["request_id", "cluster_id"])
        .select(*REGISTRY_COLUMNS)
    )


def upsert_registry(spark: SparkSession, registry_dir: str, new: DataFrame) -> DataFrame:
    """Merge ``new`` into the registry table at ``registry_dir`` and return the current registry.

    The registry is a versioned table (``sources.versioned``): a merge writes
    the next version, so re-running a merge on the same input gives the same
    registry and an interrupted merge leaves the previous one current.
    """
    current, version = current_version(spark, registry_dir)
    return write_next_version(registry_dir, merge_registry(current, new), version)


def model_registry_upsert(spark: SparkSession, base_dir: str, registry_dir: str | None = None) -> DataFrame:
    """Merge every qualifying run's final model into the per-request registry; returns the registry."""
    t = Tables(spark, base_dir)
    registry_dir = registry_dir or work_dir(spark, "model-registry")
    return upsert_registry(spark, registry_dir, registry_candidates(t))


# Reference SQL (DuckDB): per request, attempts, outcomes and times.
ATTEMPT_HISTORY_SQL = """
WITH r AS (
    SELECT *, CASE WHEN exit_status = 0 THEN 'ok' WHEN exit_status IS NOT NULL THEN 'failed'
                   WHEN finished_at IS NULL THEN 'stopped' ELSE 'unknown' END AS outcome
    FROM runs
), a AS (
    SELECT request_id, count(*) AS attempts,
           count(*) FILTER (WHERE outcome = 'ok') AS ok_runs,
           count(*) FILTER (WHERE outcome = 'failed') AS failed_runs,
           count(*) FILTER (WHERE outcome = 'stopped') AS stopped_runs,
           min(started_at) AS first_started_at,
           arg_max(outcome, attempt * 1000000000000 + run_id) AS last_outcome,
           max(finished_at) AS last_finished_at
    FROM r GROUP BY request_id
)
SELECT fr.request_id, coalesce(attempts, 0) AS attempts, coalesce(ok_runs, 0) AS ok_runs,
       coalesce(failed_runs, 0) AS failed_runs, coalesce(stopped_runs, 0) AS stopped_runs,
       first_started_at, last_outcome, last_finished_at
FROM fit_requests fr LEFT JOIN a ON fr.request_id = a.request_id
"""


# Reference SQL (DuckDB): the audit of every run's saved output.
RUN_AUDIT_SQL = f"""
WITH l AS (SELECT DISTINCT ON (run_id, folder, file_name, line_no) * FROM run_output_lines),
sc AS ({SAVED_CENTROIDS_SQL}),
rc AS (
    SELECT r.run_id, fr.k, ps.dim AS catalog_dim
    FROM runs r LEFT JOIN fit_requests fr ON r.request_id = fr.request_id
    LEFT JOIN point_sets ps ON fr.dataset_id = ps.dataset_id
),
pres AS (
    SELECT run_id,
           count(*) FILTER (WHERE folder = 'sampled-means') > 0 AS has_sampled,
           count(*) FILTER (WHERE folder = 'intermediate-means') > 0 AS has_intermediate,
           count(*) FILTER (WHERE folder = 'final-means') > 0 AS has_final,
           count(*) FILTER (WHERE folder = 'convergence') > 0 AS has_convergence,
           count(*) FILTER (WHERE folder = 'convergence') AS conv_lines,
           max(trim(line, chr(32) || chr(9) || chr(13) || chr(10) || chr(11) || chr(12)))
               FILTER (WHERE folder = 'convergence') AS conv_text
    FROM l GROUP BY run_id
),
cnt AS (
    SELECT sc.run_id,
           count(*) FILTER (WHERE folder = 'sampled-means') AS sampled_n,
           count(*) FILTER (WHERE folder = 'intermediate-means') AS intermediate_n,
           count(*) FILTER (WHERE folder = 'final-means') AS final_n,
           count(*) FILTER (WHERE status = 'bad') AS bad_centroids,
           coalesce(bool_or(status = 'ok' AND rc.catalog_dim IS NOT NULL AND sc.dim <> rc.catalog_dim), false) AS dim_mismatch
    FROM sc LEFT JOIN rc ON sc.run_id = rc.run_id GROUP BY sc.run_id
),
pieces AS (
    SELECT run_id, string_agg(txt, '' ORDER BY line_no) AS text
    FROM (
        SELECT *, sum(start) OVER (PARTITION BY run_id, file_name ORDER BY line_no
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS piece
        FROM (
            SELECT run_id, file_name, line_no,
                   trim(line, chr(32) || chr(9) || chr(13) || chr(10) || chr(11) || chr(12)) AS txt,
                   CASE WHEN coalesce(lag(trim(line, chr(32) || chr(9) || chr(13) || chr(10) || chr(11) || chr(12)))
                        OVER (PARTITION BY run_id, file_name ORDER BY line_no) LIKE '%,', false) THEN 0 ELSE 1 END AS start
            FROM l WHERE folder = 'final-means'
        )
    ) GROUP BY run_id, file_name, piece
),
empties AS (
    SELECT run_id, count(*) FILTER (WHERE list_aggregate(list_transform(string_split(text, ','),
               lambda x: lower(trim(x, chr(32) || chr(9) || chr(13) || chr(10) || chr(11) || chr(12))) = 'nan'),
               'bool_and')) AS empty_clusters
    FROM pieces GROUP BY run_id
)
SELECT r.run_id,
       coalesce(has_sampled, false) AS has_sampled, coalesce(has_intermediate, false) AS has_intermediate,
       coalesce(has_final, false) AS has_final, coalesce(has_convergence, false) AS has_convergence,
       CAST(coalesce(sampled_n, 0) AS INTEGER) AS sampled_n, CAST(coalesce(intermediate_n, 0) AS INTEGER) AS intermediate_n,
       CAST(coalesce(final_n, 0) AS INTEGER) AS final_n, CAST(coalesce(empty_clusters, 0) AS INTEGER) AS empty_clusters,
       CAST(coalesce(bad_centroids, 0) AS INTEGER) AS bad_centroids, coalesce(dim_mismatch, false) AS dim_mismatch,
       CASE WHEN conv_lines = 1
                 AND regexp_full_match(conv_text, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
                 AND NOT isinf(try_cast(conv_text AS DOUBLE))
            THEN try_cast(conv_text AS DOUBLE) END AS objective,
       rc.k, coalesce(coalesce(sampled_n, 0) > rc.k, false) AS extra_seed
FROM runs r LEFT JOIN pres ON r.run_id = pres.run_id LEFT JOIN cnt ON r.run_id = cnt.run_id
LEFT JOIN empties ON r.run_id = empties.run_id LEFT JOIN rc ON r.run_id = rc.run_id
"""

# Reference SQL: per final centroid, the nearest intermediate centroid of the same run.
CENTROID_SHIFT_SQL = f"""
WITH sc AS ({SAVED_CENTROIDS_SQL}),
good AS (
    SELECT run_id FROM sc WHERE folder IN ('intermediate-means', 'final-means') GROUP BY run_id
    HAVING count(*) FILTER (WHERE folder = 'intermediate-means') > 0 AND count(*) FILTER (WHERE folder = 'final-means') > 0
       AND count(*) FILTER (WHERE status <> 'ok') = 0 AND count(DISTINCT dim) = 1
),
d AS (
    SELECT f.run_id, f.cluster_id, i.cluster_id AS from_cluster_id,
           list_reduce(list_transform(range(1, len(f.centroid) + 1),
                       lambda j: (f.centroid[j] - i.centroid[j]) * (f.centroid[j] - i.centroid[j])), lambda a, b: a + b) AS shift_sq
    FROM sc f JOIN sc i ON f.run_id = i.run_id AND f.folder = 'final-means' AND i.folder = 'intermediate-means'
    WHERE f.run_id IN (SELECT run_id FROM good)
)
SELECT run_id, cluster_id, from_cluster_id, shift_sq FROM d
QUALIFY row_number() OVER (PARTITION BY run_id, cluster_id ORDER BY shift_sq, from_cluster_id) = 1
"""

# Reference SQL: per final model, the closest pair of centroids and the coincident pairs.
CENTROID_SEPARATION_SQL = f"""
WITH sc AS (SELECT * FROM ({SAVED_CENTROIDS_SQL}) WHERE folder = 'final-means'),
good AS (
    SELECT run_id, count(*) AS centroids FROM sc GROUP BY run_id
    HAVING count(*) >= 2 AND count(*) FILTER (WHERE status <> 'ok') = 0 AND count(DISTINCT dim) = 1
),
p AS (
    SELECT a.run_id, a.cluster_id AS pair_a, b.cluster_id AS pair_b,
           list_reduce(list_transform(range(1, len(a.centroid) + 1),
                       lambda j: (a.centroid[j] - b.centroid[j]) * (a.centroid[j] - b.centroid[j])), lambda x, y: x + y) AS d
    FROM sc a JOIN sc b ON a.run_id = b.run_id AND a.cluster_id < b.cluster_id
    WHERE a.run_id IN (SELECT run_id FROM good)
)
SELECT p.run_id, CAST(g.centroids AS INTEGER) AS centroids, min(d) AS min_sq_sep,
       CAST(arg_min(pair_a, [d, pair_a, pair_b]) AS INTEGER) AS pair_a,
       CAST(arg_min(pair_b, [d, pair_a, pair_b]) AS INTEGER) AS pair_b,
       count(*) FILTER (WHERE d = 0) AS coincident
FROM p JOIN good g ON p.run_id = g.run_id GROUP BY p.run_id, g.centroids
"""
