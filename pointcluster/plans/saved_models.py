"""Jobs that apply one saved model (a run's saved centroids) to its data set's points.

The model is the run's ``final-means`` (or another means folder) as read by
``read_saved_centroids``; it must hold at least one centroid, all ``ok`` and
of the catalog dimension. It is shipped to every task as one row holding the
whole model, so labelling the points is a broadcast join with no shuffle of
points; reports then aggregate per cluster with map-side partial aggregates.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pointcluster.functions.decimals import format_vector
from pointcluster.functions.vectors import scale
from pointcluster.operators.passes import sum_clusters
from pointcluster.operators.assignment import assign_clusters, centroid_distances, nearest_distance
from pointcluster.plans.requests import dataset_points
from pointcluster.session import local_frame, work_dir
from pointcluster.sources.point_lines import CLASSIFIED_LINES_SQL
from pointcluster.sources.saved_output import SAVED_CENTROIDS_SQL, model_rows, read_saved_centroids, usable_models
from pointcluster.sources.tables import Tables


@dataclass
class SavedModel:
    run_id: int
    dataset_id: int
    dim: int
    kind: str
    centroids: DataFrame  # (cluster_id, centroid)
    model: DataFrame  # (run_id, model)


def run_catalog(t: Tables) -> DataFrame:
    """Per run: its request's data set, the catalog dim and kind."""
    cat = t.point_sets.select("dataset_id", F.col("dim").alias("catalog_dim"), "kind")
    return (
        t.runs.select("run_id", "request_id")
        .join(t.fit_requests.select("request_id", "dataset_id"), "request_id")
        .join(cat, "dataset_id")
    )


def default_run(t: Tables, folder: str = "final-means", kind: str | None = None, min_dim: int = 1,
                also: str | None = None) -> int:
    """The greatest run id whose ``folder`` (and ``also``, if given) holds a usable model."""
    rc = run_catalog(t)
    if kind:
        rc = rc.filter(F.col("kind") == kind)
    rc = rc.filter(F.col("catalog_dim") >= min_dim)
    folders = [folder] + ([also] if also else [])
    saved = read_saved_centroids(t.run_output_lines.join(rc.select("run_id"), "run_id"), folders)
    ok = usable_models(saved, rc.select("run_id", "catalog_dim"), folder).select("run_id")
    if also:
        ok = ok.join(usable_models(saved, rc.select("run_id", "catalog_dim"), also).select("run_id"), "run_id")
    r = ok.agg(F.max("run_id")).first()
    if r[0] is None:
        raise ValueError(f"no run with a usable {folder} model")
    return int(r[0])


def saved_model(t: Tables, run_id: int, folder: str = "final-means") -> SavedModel:
    """The run's saved model; raises ``ValueError`` when it is missing, has a bad centroid or a wrong dim."""
    info = run_catalog(t).filter(F.col("run_id") == run_id).collect()
    if not info:
        raise ValueError(f"run {run_id}: no request or catalog data set")
    info = info[0]
    lines = t.run_output_lines.filter(F.col("run_id") == run_id)
    cents = read_saved_centroids(lines, [folder]).filter(F.col("folder") == folder)
    stats = cents.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((F.col("status") != "ok") | (F.col("dim") != F.lit(info["catalog_dim"]))).alias("bad"),
    ).first()
    if not stats["n"] or stats["bad"]:
        raise ValueError(f"run {run_id}: {folder} has no usable model of dim {info['catalog_dim']}")
    cents = cents.select("run_id", "cluster_id", "centroid")
    rows = cents.collect()
    spark = t.spark
    cents = local_frame(spark, rows, "run_id BIGINT, cluster_id INT, centroid ARRAY<DOUBLE>")
    return SavedModel(run_id, info["dataset_id"], info["catalog_dim"], info["kind"], cents.drop("run_id"), model_rows(cents))


def _points(t: Tables, m: SavedModel, keep_true_cluster: bool = False) -> DataFrame:
    if keep_true_cluster:
        from pointcluster.sources.point_lines import classify_point_lines

        lines = t.point_lines.filter(F.col("dataset_id") == m.dataset_id)
        pts = classify_point_lines(lines, t.point_sets).filter(F.col("reason").isNull()).select(
            "point_id", "dataset_id", "true_cluster", "features"
        )
    else:
        pts = dataset_points(t, [m.dataset_id])
    return pts.withColumn("run_id", F.lit(m.run_id).cast("long"))


def labelled_points(t: Tables, run_id: int, folder: str = "final-means", keep_true_cluster: bool = False) -> DataFrame:
    """Valid points of the run's data set with ``cluster_id`` and ``sq_dist`` under the saved model."""
    m = saved_model(t, run_id, folder)
    return assign_clusters(_points(t, m, keep_true_cluster), m.model, on="run_id")


def _resolve(spark, base_dir, run_id, **kw):
    t = Tables(spark, base_dir)
    return t, (run_id if run_id is not None else default_run(t, **kw))


def centroid_distance_matrix(spark: SparkSession, base_dir: str, run_id: int | None = None) -> DataFrame:
    """Squared distance from every valid point of the run's data set to every saved centroid."""
    t, run_id = _resolve(spark, base_dir, run_id)
    m = saved_model(t, run_id)
    return centroid_distances(_points(t, m), m.model, on="run_id").select("point_id", "cluster_id", "sq_dist")


def assign_to_saved_model(spark: SparkSession, base_dir: str, run_id: int | None = None) -> DataFrame:
    """Label every valid point with its nearest saved centroid (ties to the lowest id)."""
    t, run_id = _resolve(spark, base_dir, run_id)
    return labelled_points(t, run_id).select("point_id", "cluster_id", "sq_dist")


def point_quantisation_error(spark: SparkSession, base_dir: str, run_id: int | None = None) -> DataFrame:
    """Each valid point's least squared distance to the saved model, without its label."""
    t, run_id = _resolve(spark, base_dir, run_id)
    m = saved_model(t, run_id)
    return nearest_distance(_points(t, m), m.model, on="run_id").select("point_id", "min_sq_dist")


def _cluster_sums(t: Tables, run_id: int) -> DataFrame:
    m = saved_model(t, run_id)
    rows = m.centroids.orderBy("cluster_id").collect()
    model = (run_id, np.array([r["cluster_id"] for r in rows]), np.array([r["centroid"] for r in rows]))
    groups = sum_clusters(_points(t, m).select(F.lit(0).alias("_set"), F.col("features").alias("_f")), {0: [model]})
    rows = [(cid, g.sum, g.n) for cid, g in sorted(groups.get(run_id, {}).items())]
    return local_frame(t.spark, rows, "cluster_id INT, sum ARRAY<DOUBLE>, n BIGINT")


def saved_model_cluster_sums(spark: SparkSession, base_dir: str, run_id: int | None = None) -> DataFrame:
    """Per labelling centroid: position-wise vector sum and count of its points."""
    t, run_id = _resolve(spark, base_dir, run_id)
    return _cluster_sums(t, run_id)


def one_lloyd_step(spark: SparkSession, base_dir: str, run_id: int | None = None) -> DataFrame:
    """One update from the saved model: each non-empty group's mean, ids kept."""
    t, run_id = _resolve(spark, base_dir, run_id)
    return _cluster_sums(t, run_id).select("cluster_id", scale(F.col("sum"), F.col("n").cast("double")).alias("centroid"), "n")


def saved_model_objective(spark: SparkSession, base_dir: str, run_id: int | None = None) -> DataFrame:
    """Sum of squared errors of the saved model over all valid points (a total; 0 without points)."""
    t, run_id = _resolve(spark, base_dir, run_id)
    m = saved_model(t, run_id)
    d = nearest_distance(_points(t, m), m.model, on="run_id")
    return d.agg(F.count(F.lit(1)).alias("points"), F.coalesce(F.sum("min_sq_dist"), F.lit(0.0)).alias("sse")).select(
        F.lit(run_id).cast("long").alias("run_id"), "points", "sse"
    )


def saved_model_cluster_spread(spark: SparkSession, base_dir: str, run_id: int | None = None) -> DataFrame:
    """Per saved centroid (also those labelling nothing): size, total, mean and largest squared distance."""
    t, run_id = _resolve(spark, base_dir, run_id)
    m = saved_model(t, run_id)
    lab = assign_clusters(_points(t, m), m.model, on="run_id")
    agg = lab.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("sq_dist").alias("sse"), F.max("sq_dist").alias("max_sq_dist")
    )
    out = m.centroids.select("cluster_id").join(agg, "cluster_id", "left")
    return out.select(
        "cluster_id",
        F.coalesce("n", F.lit(0).cast("long")).alias("n"),
        F.coalesce("sse", F.lit(0.0)).alias("sse"),
        (F.col("sse") / F.col("n")).alias("mean_sq_dist"),
        "max_sq_dist",
    )


def approx_distance_quantiles(spark: SparkSession, base_dir: str, run_id: int | None = None,
                              accuracy: int = 10000) -> DataFrame:
    """Per labelling cluster: exact size and approximate 50th, 90th and 99th percentile of squared distance.

    ``percentile_approx`` keeps a fixed-size sketch per cluster and returns
    observed values with rank error about ``1 / accuracy``.
    """
    t, run_id = _resolve(spark, base_dir, run_id)
    lab = labelled_points(t, run_id)
    q = F.percentile_approx("sq_dist", [0.5, 0.9, 0.99], accuracy)
    agg = lab.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select("cluster_id", "n", *[F.col("q")[i].alias(n) for i, n in enumerate(["q50", "q90", "q99"])])


def farthest_points_topk(spark: SparkSession, base_dir: str, run_id: int | None = None, n: int = 100) -> DataFrame:
    """The n points farthest from their nearest saved centroid (ties to the lower point id), ranked from 1."""
    t, run_id = _resolve(spark, base_dir, run_id)
    lab = labelled_points(t, run_id)
    top = lab.orderBy(F.desc("sq_dist"), "point_id").limit(n).select("point_id", "cluster_id", "sq_dist")
    rank = F.row_number().over(Window.orderBy(F.desc("sq_dist"), "point_id")).cast("int")
    return top.select(rank.alias("rank"), "point_id", "cluster_id", "sq_dist")


def plot_cluster_scatter(spark: SparkSession, base_dir: str, run_id: int | None = None) -> DataFrame:
    """The data behind the validation plot: labelled points on their first two values, plus the centroids."""
    t, run_id = _resolve(spark, base_dir, run_id, min_dim=2)
    m = saved_model(t, run_id)
    if m.dim < 2:
        raise ValueError(f"run {run_id}: data set has dim {m.dim}, the plot needs at least 2")
    count = m.centroids.count()
    lab = assign_clusters(_points(t, m), m.model, on="run_id")
    color = F.lit(0.0) if count == 1 else F.col("cluster_id") / F.lit(float(count - 1))
    points = lab.select(
        F.lit("point").alias("kind"),
        F.col("point_id").cast("long"),
        "cluster_id",
        F.col("features")[0].alias("x"),
        F.col("features")[1].alias("y"),
        color.cast("double").alias("color_pos"),
    )
    cents = m.centroids.select(
        F.lit("centroid").alias("kind"),
        F.lit(None).cast("long").alias("point_id"),
        "cluster_id",
        F.col("centroid")[0].alias("x"),
        F.col("centroid")[1].alias("y"),
        F.lit(None).cast("double").alias("color_pos"),
    )
    return points.unionByName(cents)


def true_cluster_crosstab(spark: SparkSession, base_dir: str, run_id: int | None = None) -> DataFrame:
    """Counts of saved-model labels against the generator's disc labels (NULL kept as a group)."""
    t, run_id = _resolve(spark, base_dir, run_id, kind="discs")
    lab = labelled_points(t, run_id, keep_true_cluster=True)
    return lab.groupBy("cluster_id", "true_cluster").agg(F.count(F.lit(1)).alias("points"))


def assignment_changes(spark: SparkSession, base_dir: str, run_id: int | None = None) -> DataFrame:
    """How many points move between clusters from the saved intermediate to the saved final model."""
    t, run_id = _resolve(spark, base_dir, run_id, folder="intermediate-means", also="final-means")
    before = saved_model(t, run_id, "intermediate-means")
    after = saved_model(t, run_id, "final-means")
    pts = _points(t, before)
    a = assign_clusters(pts, before.model, on="run_id").select("run_id", "point_id", "features", F.col("cluster_id").alias("from_cluster"))
    b = assign_clusters(a, after.model, on="run_id")
    return b.groupBy("from_cluster", F.col("cluster_id").alias("to_cluster")).agg(F.count(F.lit(1)).alias("points"))


def labelled_points_export(spark: SparkSession, base_dir: str, run_id: int | None = None,
                           out_dir: str | None = None) -> DataFrame:
    """Write every valid point, as one lossless line, into the folder of its cluster; returns lines per cluster.

    The output folder is replaced. Points are written by the tasks that label
    them (no shuffle); each task writes one file per cluster it holds.
    """
    t, run_id = _resolve(spark, base_dir, run_id)
    out_dir = out_dir or work_dir(spark, "labelled-export")
    lines = labelled_points(t, run_id).select("cluster_id", format_vector(F.col("features")).alias("value")).persist()
    try:
        lines.write.mode("overwrite").partitionBy("cluster_id").text(out_dir)
        counts = lines.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("points")).collect()
    finally:
        lines.unpersist()
    return local_frame(spark, counts, "cluster_id INT, points BIGINT")




def _saved_model_sql(kind_filter: str = "TRUE", min_dim: int = 1) -> str:
    """DuckDB CTEs: the default run's final model (``model``), its valid points (``pts``) and all distances (``dist``)."""
    return f"""
WITH sc AS ({SAVED_CENTROIDS_SQL}),
rc AS (
    SELECT r.run_id, fr.dataset_id, ps.dim AS catalog_dim, ps.kind
    FROM runs r JOIN fit_requests fr ON r.request_id = fr.request_id JOIN point_sets ps ON fr.dataset_id = ps.dataset_id
    WHERE {kind_filter} AND ps.dim >= {min_dim}
),
usable AS (
    SELECT sc.run_id FROM sc JOIN rc ON sc.run_id = rc.run_id WHERE sc.folder = 'final-means'
    GROUP BY sc.run_id HAVING count(*) FILTER (WHERE status <> 'ok' OR sc.dim <> rc.catalog_dim) = 0
),
chosen AS (SELECT rc.* FROM rc WHERE run_id = (SELECT max(run_id) FROM usable)),
model AS (
    SELECT cluster_id, centroid FROM sc
    WHERE folder = 'final-means' AND run_id = (SELECT run_id FROM chosen)
),
pts AS (
    SELECT c.point_id, c.true_cluster, c.vals AS features FROM ({CLASSIFIED_LINES_SQL}) c
    WHERE c.reason IS NULL AND c.dataset_id = (SELECT dataset_id FROM chosen)
),
dist AS (
    SELECT p.point_id, p.true_cluster, p.features, m.cluster_id,
           list_reduce(list_transform(range(1, len(p.features) + 1),
                                      lambda i: (p.features[i] - m.centroid[i]) * (p.features[i] - m.centroid[i])),
                       lambda a, b: a + b) AS sq_dist
    FROM pts p CROSS JOIN model m
),
labels AS (
    SELECT * FROM dist QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY sq_dist, cluster_id) = 1
)
"""


# Reference SQL (DuckDB) for the default run (greatest run id with a usable final model).
# Distances from every valid point to every centroid.
DISTANCE_MATRIX_SQL = _saved_model_sql() + "SELECT point_id, cluster_id, sq_dist FROM dist"
# Nearest centroid per point.
SAVED_MODEL_LABELS_SQL = _saved_model_sql() + "SELECT point_id, cluster_id, sq_dist FROM labels"
# Least distance per point.
QUANTISATION_ERROR_SQL = _saved_model_sql() + "SELECT point_id, min(sq_dist) AS min_sq_dist FROM dist GROUP BY point_id"
# Total squared error of the model.
SAVED_MODEL_OBJECTIVE_SQL = _saved_model_sql() + """
SELECT (SELECT run_id FROM chosen) AS run_id, count(*) AS points, coalesce(sum(sq_dist), 0.0) AS sse FROM labels
"""
# Vector sum and count per labelling centroid.
SAVED_MODEL_SUMS_SQL = _saved_model_sql() + """,
e AS (SELECT cluster_id, point_id, generate_subscripts(features, 1) AS pos, unnest(features) AS v FROM labels),
s AS (SELECT cluster_id, pos, sum(v) AS total, count(*) AS n FROM e GROUP BY cluster_id, pos)
SELECT cluster_id, list(total ORDER BY pos) AS sum, max(n) AS n FROM s GROUP BY cluster_id
"""
# One update step: each group's mean (sum / n).
LLOYD_STEP_SQL = _saved_model_sql() + """,
e AS (SELECT cluster_id, point_id, generate_subscripts(features, 1) AS pos, unnest(features) AS v FROM labels),
s AS (SELECT cluster_id, pos, sum(v) AS total, count(*) AS n FROM e GROUP BY cluster_id, pos)
SELECT cluster_id, list(total / n ORDER BY pos) AS centroid, max(n) AS n FROM s GROUP BY cluster_id
"""
# Size, total, mean and largest distance per centroid, empty ones included.
CLUSTER_SPREAD_SQL = _saved_model_sql() + """,
a AS (SELECT cluster_id, count(*) AS n, sum(sq_dist) AS sse, max(sq_dist) AS mx FROM labels GROUP BY cluster_id)
SELECT m.cluster_id, coalesce(a.n, 0) AS n, coalesce(a.sse, 0.0) AS sse, a.sse / a.n AS mean_sq_dist, a.mx AS max_sq_dist
FROM model m LEFT JOIN a ON m.cluster_id = a.cluster_id
"""
# The 100 points farthest from their nearest centroid.
FARTHEST_POINTS_SQL = _saved_model_sql() + """
SELECT CAST(row_number() OVER (ORDER BY sq_dist DESC, point_id) AS INTEGER) AS rank, point_id, cluster_id, sq_dist
FROM labels ORDER BY sq_dist DESC, point_id LIMIT 100
"""
# Plot data: labelled points on their first two values, then the centroids.
SCATTER_SQL = _saved_model_sql(min_dim=2) + """
SELECT 'point' AS kind, point_id, cluster_id, features[1] AS x, features[2] AS y,
       CASE WHEN (SELECT count(*) FROM model) = 1 THEN 0.0
            ELSE cluster_id / ((SELECT count(*) FROM model) - 1) END AS color_pos
FROM labels
UNION ALL
SELECT 'centroid', NULL, cluster_id, centroid[1], centroid[2], NULL FROM model
"""
# Label counts against disc labels for the latest usable run on a discs data set.
DISC_CROSSTAB_SQL = _saved_model_sql(kind_filter="ps.kind = 'discs'") + """
SELECT cluster_id, true_cluster, count(*) AS points FROM labels GROUP BY ALL
"""
