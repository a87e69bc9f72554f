"""Seeded starting centroids: the k rows of least MD5 priority per fit.

A row's priority is the hex MD5 of ``'<seed>:<point id>'``; the k smallest,
ties by lower id, are drawn, or every row when there are fewer than k. The
draw depends on nothing but the seed and the ids.

For scale the full ranking is never built. Each fit keeps, map-side, only the
rows whose 60-bit priority prefix lies below a threshold chosen to leave a few
times k candidates; the exact ranking then runs on those candidates alone.
Since every row below the threshold is kept, the k smallest are among them
whenever at least k candidates survive; a fit with too few is retried with a
wider threshold, ending at "all rows", so the draw is always exact.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pointcluster.functions.hashing import TWO_POW_60, md5_priority, priority_prefix
from pointcluster.session import local_frame, work_dir

_SPEC_SCHEMA = T.StructType(
    [
        T.StructField("_fit", T.LongType(), False),
        T.StructField("_set", T.LongType(), False),
        T.StructField("_seed", T.LongType(), False),
        T.StructField("_k", T.IntegerType(), False),
        T.StructField("_thr", T.LongType(), False),
    ]
)


def _threshold(k: int, n: int, widen: int) -> int:
    if n <= 0:
        return TWO_POW_60
    want = (3 * k + 64) * widen
    if want >= n:
        return TWO_POW_60
    return min(TWO_POW_60, int(math.ceil(TWO_POW_60 * want / n)))


def draw_seeds(points: DataFrame, fits: list[tuple[int, int, int, int]], counts: dict[int, int]) -> dict[int, list[tuple[int, int, list[float]]]]:
    """Seeds for each ``(fit_id, set_id, seed, k)``: ``fit_id -> [(cluster_id, point_id, features)]``.

    ``points`` has ``_set``, ``_id`` and ``_f``; ``counts`` gives the rows per set. Fits with the same set and
    seed share one draw, as large as the largest of them needs.
    """
    spark = points.sparkSession
    drawn: dict[tuple[int, int], list[tuple[int, int, list[float]]]] = {}
    pending: dict[tuple[int, int], int] = {}
    for _, sid, seed, k in fits:
        pending[sid, seed] = max(k, pending.get((sid, seed), 0))
    widen = 1
    while pending:
        draws = [(i, sid, seed, k, _threshold(k, counts.get(sid, 0), widen)) for i, ((sid, seed), k) in enumerate(pending.items())]
        cand = points.join(F.broadcast(local_frame(spark, draws, _SPEC_SCHEMA)), "_set")
        cand = cand.withColumn("_h", md5_priority(F.col("_seed"), F.col("_id")))
        cand = cand.filter(priority_prefix(F.col("_h")) < F.col("_thr"))
        rank = F.row_number().over(Window.partitionBy("_fit").orderBy("_h", "_id"))
        top = cand.withColumn("_r", rank).filter(F.col("_r") <= F.col("_k"))
        got: dict[int, list[tuple[int, int, list[float]]]] = {}
        for row in top.select("_fit", "_r", "_id", "_f").collect():
            got.setdefault(row["_fit"], []).append((row["_r"] - 1, row["_id"], list(row["_f"])))
        for i, sid, seed, k, threshold in draws:
            rows = sorted(got.get(i, []))
            if len(rows) >= min(k, counts.get(sid, 0)) or threshold >= TWO_POW_60:
                drawn[sid, seed] = rows
                del pending[sid, seed]
        widen *= 16
    return {fit_id: drawn[sid, seed][:k] for fit_id, sid, seed, k in fits}


def _widened(draws: DataFrame, widen: int) -> DataFrame:
    """Each draw with the threshold below which a few times ``_k`` of its ``_n`` points are expected."""
    share = (3 * F.col("_k") + 64) * widen / F.col("_n")
    return draws.withColumn("_thr", F.when(share >= 1, F.lit(TWO_POW_60)).otherwise(F.ceil(share * float(TWO_POW_60))))


def seed_table(points: DataFrame, fits: DataFrame) -> DataFrame:
    """``(_fit, cluster_id, point_id, centroid)``: the seeds of any number of fits ``(_fit, _set, _seed, _k)``.

    Fits with the same set and seed share one draw. A draw keeps, in every task, only its best few rows before
    they are shuffled, and nothing of it passes through the driver. Fits of sets without points have no rows.
    """
    spark, folder = points.sparkSession, work_dir(points.sparkSession, "seeds")
    sizes = points.groupBy("_set").agg(F.count("*").alias("_n"))
    draws = fits.groupBy("_set", "_seed").agg(F.max("_k").alias("_k")).join(sizes, "_set")
    most = draws.agg(F.max("_k")).first()[0] or 0
    order = Window.partitionBy("_set", "_seed").orderBy("_h", "_id")
    schema = "_set BIGINT, _seed BIGINT, _r INT, _id BIGINT, _f ARRAY<DOUBLE>"
    local_frame(spark, [], schema).write.parquet(f"{folder}/drawn")
    widen = 1
    while most:
        path = f"{folder}/widened-{widen}"
        found = points.join(_widened(draws, widen), "_set").withColumn("_h", md5_priority(F.col("_seed"), F.col("_id"))).filter(
            priority_prefix(F.col("_h")) < F.col("_thr"))
        # The constant bound lets every task drop all but its own best rows before the shuffle.
        found.withColumn("_r", F.row_number().over(order)).filter(F.col("_r") <= most).filter("_r <= _k").select(
            "_set", "_seed", "_r", "_id", "_f").write.parquet(path)
        top = spark.read.schema(schema).parquet(path)
        got = top.groupBy("_set", "_seed").agg(F.count("*").alias("_got"))
        counted = draws.join(got, ["_set", "_seed"], "left").withColumn("_short", F.coalesce("_got", F.lit(0)) < F.least("_k", "_n"))
        top.join(counted.filter("NOT _short").select("_set", "_seed"), ["_set", "_seed"]).select(top.columns).write.mode(
            "append").parquet(f"{folder}/drawn")
        draws = counted.filter("_short").drop("_got", "_short")
        if draws.isEmpty():
            break
        widen *= 16
    drawn = spark.read.schema(schema).parquet(f"{folder}/drawn")
    return fits.join(drawn, ["_set", "_seed"]).filter("_r <= _k").select(
        "_fit", (F.col("_r") - 1).alias("cluster_id"), F.col("_id").alias("point_id"), F.col("_f").alias("centroid"))


def sample_centroids(points: DataFrame, k: int, seed: int, id_col: str = "point_id", features: str = "features") -> DataFrame:
    """``(cluster_id, point_id, centroid)``: the k rows of one table with least MD5 priority."""
    p = points.select(F.lit(0).cast("long").alias("_set"), F.col(id_col).cast("long").alias("_id"), F.col(features).alias("_f"))
    n = p.count()
    seeds = draw_seeds(p, [(0, 0, seed, k)], {0: n}).get(0, [])
    schema = "cluster_id INT, point_id BIGINT, centroid ARRAY<DOUBLE>"
    return local_frame(points.sparkSession, [(c, i, f) for c, i, f in seeds], schema)
