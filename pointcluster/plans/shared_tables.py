"""Clustering jobs over the shared tables: embeddings, part and lineitem.

Each job turns table columns into ``ARRAY<DOUBLE>`` points, checks them (a
NULL, NaN or infinite value, or vectors of unequal length, fail the job) and
runs the Lloyd loop with the sample settings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointcluster.operators.training import RESULT_SCHEMA, TRACE_SCHEMA, FitSpec, fit_many, result_rows
from pointcluster.operators.assignment import assign_clusters
from pointcluster.plans.common import final_cluster_rows, final_models
from pointcluster.sources.tables import Tables, spread
from pointcluster.session import local_frame


def embedding_points(embeddings: DataFrame) -> DataFrame:
    """``(set_id, point_id, features)`` from ``embeddings(vec_id, embedding)``; floats widened to doubles first."""
    return spread(embeddings).select(
        F.lit(0).cast("long").alias("set_id"),
        F.col("vec_id").cast("long").alias("point_id"),
        F.col("embedding").cast("array<double>").alias("features"),
    )


def column_points(df: DataFrame, cols: list[str], id_col: str | None) -> DataFrame:
    """``(set_id, point_id, features)`` from numeric columns; without an id column, ids are generated."""
    pid = F.col(id_col).cast("long") if id_col else F.monotonically_increasing_id()
    return spread(df).select(
        F.lit(0).cast("long").alias("set_id"),
        pid.alias("point_id"),
        F.array(*[F.col(c).cast("double") for c in cols]).alias("features"),
    )


def _fit_and_summarise(spark: SparkSession, points: DataFrame, spec: FitSpec) -> DataFrame:
    return final_cluster_rows(spark, fit_many(points, [spec], set_col="set_id"))


def embeddings_cluster_summary(spark: SparkSession, base_dir: str, k: int = 7, seed: int = 1) -> DataFrame:
    """Group the embeddings into k clusters; per final cluster its size and squared error."""
    pts = embedding_points(Tables(spark, base_dir).table("embeddings"))
    out = _fit_and_summarise(spark, pts, FitSpec(0, 0, k, seed, 1.0, 100))
    return out.select("cluster_id", "n", "sse").orderBy("cluster_id")


def embeddings_convergence_trace(spark: SparkSession, base_dir: str, k: int = 7, seed: int = 1,
                                 threshold_pct: float = 0.2, max_iter: int = 5) -> DataFrame:
    """Per-iteration objective trace of the k-cluster fit of the embeddings."""
    pts = embedding_points(Tables(spark, base_dir).table("embeddings"))
    r = fit_many(pts, [FitSpec(0, 0, k, seed, threshold_pct, max_iter)], set_col="set_id")[0]
    return local_frame(spark, r.trace(), TRACE_SCHEMA)


def embeddings_sweep(spark: SparkSession, base_dir: str, ks=(7, 13), seeds=(1, 2), threshold_pct: float = 1.0,
                     max_iter: int = 3) -> DataFrame:
    """One fit of the embeddings per (k, seed), all fits sharing each pass; one row per fit."""
    from pointcluster.plans.fits import sweep

    pts = embedding_points(Tables(spark, base_dir).table("embeddings"))
    return sweep(pts, 0, ks, seeds, threshold_pct, max_iter, set_col="set_id")


def part_size_price_clusters(spark: SparkSession, base_dir: str, k: int = 7, seed: int = 1) -> DataFrame:
    """Cluster part on (p_size, p_retailprice); sizes and error under the final centroids."""
    pts = column_points(Tables(spark, base_dir).table("part"), ["p_size", "p_retailprice"], "p_partkey")
    out = _fit_and_summarise(spark, pts, FitSpec(0, 0, k, seed, 1.0, 100))
    return out.select("cluster_id", "centroid", "n", "sse", "iterations", "converged").orderBy("cluster_id")


def lineitem_price_clusters(spark: SparkSession, base_dir: str, k: int = 7, seed: int = 1) -> DataFrame:
    """The large-scale fit: lineitem on quantity, price, discount and tax, unscaled."""
    cols = ["l_quantity", "l_extendedprice", "l_discount", "l_tax"]
    pts = column_points(Tables(spark, base_dir).table("lineitem"), cols, None)
    r = fit_many(pts, [FitSpec(0, 0, k, seed, 1.0, 100)], set_col="set_id")[0]
    return local_frame(spark, result_rows(r), RESULT_SCHEMA)


def customer_segments(spark: SparkSession, base_dir: str, k: int = 7, seed: int = 1) -> DataFrame:
    """Group customers by recency, number and value of their orders, each measure scaled to mean 0 and deviation 1.

    One row per customer. Orders without a date or a finite price, and those of unknown customers, do not
    count; customers without an order that counts belong to no cluster.
    """
    t = Tables(spark, base_dir)
    customers = t.table("customer").select("c_custkey")
    price = F.col("o_totalprice").cast("double")
    orders = t.table("orders").filter(F.col("o_orderdate").isNotNull() & price.isNotNull() & ~F.isnan(price)
                                      & (F.abs(price) != float("inf")))
    totals = orders.join(customers, orders["o_custkey"] == customers["c_custkey"], "left_semi").groupBy(
        F.col("o_custkey").alias("c_custkey")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum(price).alias("spend"), F.max("o_orderdate").alias("latest")).persist()
    try:
        last = totals.agg(F.max("latest")).first()[0]
        measured = totals.select("c_custkey", F.datediff(F.lit(last), "latest").alias("recency_days"), "orders", "spend")
        measures = ["recency_days", "orders", "spend"]
        shape = measured.agg(*[f(m).alias(f"{n}_{m}") for m in measures for n, f in (
            ("mean", F.avg), ("deviation", F.stddev_pop), ("least", F.min), ("most", F.max))]).first()
        scaled = F.array(*[F.lit(0.0) if shape[f"least_{m}"] == shape[f"most_{m}"]
                           else (F.col(m) - shape[f"mean_{m}"]) / shape[f"deviation_{m}"] for m in measures])
        points = measured.withColumn("features", scaled).withColumn("set_id", F.lit(0).cast("long"))
        model = final_models(spark, fit_many(points, [FitSpec(0, 0, k, seed)], set_col="set_id", id_col="c_custkey"))
    finally:
        totals.unpersist()
    labelled = assign_clusters(points, model, on="set_id")
    return customers.join(labelled, "c_custkey", "left").select(
        "c_custkey", "cluster_id", "recency_days", F.coalesce("orders", F.lit(0)).alias("orders"),
        F.coalesce("spend", F.lit(0.0)).alias("spend"), "sq_dist")


def unrolled_fit_sql(points_sql: str, runs: list[tuple[int, int]], threshold_pct: float, max_iter: int,
                     passes: int, output: str) -> str:
    """DuckDB reference SQL for fits of one point table, the Lloyd loop unrolled ``passes`` times.

    ``points_sql`` yields ``(pid, features)``; ``runs`` lists ``(k, seed)``. Pass ``t`` labels every
    point against ``Ct`` (``a{t}``), giving ``Jt`` and ``C(t+1)``; the stop iteration is then chosen
    in SQL. ``output`` is ``trace``, ``summary`` (sizes and error under the final centroids),
    ``fit`` (final centroids with their last group sizes) or ``sweep``. Exact when every fit stops
    within ``passes``.
    """
    run_rows = ", ".join(f"({i}, {k}, {seed})" for i, (k, seed) in enumerate(runs))
    dist = ("list_reduce(list_transform(range(1, len(p.features) + 1), "
            "lambda i: (p.features[i] - c.centroid[i]) * (p.features[i] - c.centroid[i])), lambda x, y: x + y)")
    ctes = [
        f"pts AS MATERIALIZED ({points_sql})",
        f"rs AS (SELECT * FROM (VALUES {run_rows}) v(run, k, seed))",
        """c0 AS (
    SELECT run, CAST(rn - 1 AS INTEGER) AS cid, features AS centroid FROM (
        SELECT rs.run, rs.k, p.features,
               row_number() OVER (PARTITION BY rs.run ORDER BY md5(CAST(rs.seed AS VARCHAR) || ':' || CAST(p.pid AS VARCHAR)), p.pid) AS rn
        FROM rs CROSS JOIN pts p) WHERE rn <= k)""",
    ]
    for t in range(passes + 1):
        ctes.append(f"""a{t} AS MATERIALIZED (
    SELECT c.run, p.pid, p.features, c.cid, {dist} AS dist FROM pts p CROSS JOIN c{t} c
    QUALIFY row_number() OVER (PARTITION BY c.run, p.pid ORDER BY dist, c.cid) = 1)""")
        ctes.append(f"""c{t + 1} AS MATERIALIZED (
    SELECT run, cid, list(s / n ORDER BY pos) AS centroid FROM (
        SELECT run, cid, pos, sum(v) AS s, count(*) AS n FROM (
            SELECT run, cid, generate_subscripts(features, 1) AS pos, unnest(features) AS v FROM a{t})
        GROUP BY run, cid, pos)
    GROUP BY run, cid)""")
    ctes.append("j AS (" + " UNION ALL ".join(f"SELECT run, {t} AS t, sum(dist) AS j FROM a{t} GROUP BY run" for t in range(passes + 1)) + ")")
    ctes.append(f"""g AS (
    SELECT run, t, j, lag(j) OVER (PARTITION BY run ORDER BY t) AS prev,
           CASE WHEN t >= 2 AND lag(j) OVER (PARTITION BY run ORDER BY t) <> 0
                THEN 100 * (lag(j) OVER (PARTITION BY run ORDER BY t) - j) / lag(j) OVER (PARTITION BY run ORDER BY t) END AS gain
    FROM j)""")
    ctes.append(f"""stop AS (
    SELECT run, min(t) AS t_end,
           bool_or(t >= 2 AND (prev = 0 OR gain <= {threshold_pct}) AND t = (SELECT min(t2.t) FROM g t2 WHERE t2.run = g.run
               AND t2.t >= 1 AND ((t2.t >= 2 AND (t2.prev = 0 OR t2.gain <= {threshold_pct})) OR t2.t = {max_iter}))) AS conv
    FROM g WHERE t >= 1 AND ((t >= 2 AND (prev = 0 OR gain <= {threshold_pct})) OR t = {max_iter}) GROUP BY run)""")
    head = "WITH " + ",\n".join(ctes) + "\n"
    if output == "trace":
        return head + """SELECT CAST(g.t AS INTEGER) AS iteration, CASE WHEN g.t >= 2 THEN g.prev END AS prev_sse, g.j AS sse,
       g.gain AS improvement_pct, (g.t = s.t_end AND s.conv) AS converged
FROM g JOIN stop s ON g.run = s.run WHERE g.t BETWEEN 1 AND s.t_end"""
    if output == "summary":
        labels = " UNION ALL ".join(f"SELECT {t} AS t, run, cid, dist FROM a{t}" for t in range(passes + 1))
        return head + f"""SELECT CAST(l.cid AS INTEGER) AS cluster_id, count(*) AS n, sum(l.dist) AS sse
FROM ({labels}) l JOIN stop s ON l.run = s.run AND l.t = s.t_end GROUP BY l.cid"""
    if output == "fit":
        sizes = " UNION ALL ".join(f"SELECT {t + 1} AS t, run, cid, count(*) AS n FROM a{t} GROUP BY run, cid" for t in range(passes + 1))
        finals = " UNION ALL ".join(f"SELECT {t} AS t, run, cid, centroid FROM c{t}" for t in range(1, passes + 2))
        return head + f"""SELECT CAST(f.cid AS INTEGER) AS cluster_id, f.centroid, z.n, CAST(s.t_end AS INTEGER) AS iterations,
       s.conv AS converged, g.j AS sse
FROM stop s JOIN ({finals}) f ON f.run = s.run AND f.t = s.t_end
JOIN ({sizes}) z ON z.run = s.run AND z.t = s.t_end AND z.cid = f.cid
JOIN g ON g.run = s.run AND g.t = s.t_end"""
    cents = " UNION ALL ".join(f"SELECT {t} AS t, run, count(*) AS clusters FROM c{t} GROUP BY run" for t in range(passes + 1))
    return head + f"""SELECT (SELECT count(*) FROM pts) AS n_points, (SELECT CAST(max(len(features)) AS INTEGER) FROM pts) AS n_dims,
       CAST(rs.k AS INTEGER) AS k, CAST(rs.seed AS BIGINT) AS seed, CAST(c.clusters AS INTEGER) AS clusters,
       CAST(s.t_end AS INTEGER) AS iterations, s.conv AS converged, g.j AS sse
FROM rs JOIN stop s ON rs.run = s.run JOIN g ON g.run = s.run AND g.t = s.t_end
JOIN ({cents}) c ON c.run = s.run AND c.t = s.t_end"""


_EMBEDDING_POINTS_SQL = "SELECT vec_id AS pid, CAST(embedding AS DOUBLE[]) AS features FROM embeddings"

# Reference SQL (DuckDB): sizes and error per final cluster of the 7-cluster embeddings fit.
EMBEDDINGS_SUMMARY_SQL = unrolled_fit_sql(_EMBEDDING_POINTS_SQL, [(7, 1)], 1.0, 100, 6, "summary")
# Reference SQL: the objective trace at a 0.2% threshold and a cap of 5.
EMBEDDINGS_TRACE_SQL = unrolled_fit_sql(_EMBEDDING_POINTS_SQL, [(7, 1)], 0.2, 5, 5, "trace")
# Reference SQL: one row per (k, seed) fit with a cap of 3.
EMBEDDINGS_SWEEP_SQL = unrolled_fit_sql(_EMBEDDING_POINTS_SQL, [(7, 1), (7, 2), (13, 1), (13, 2)], 1.0, 3, 3, "sweep")
