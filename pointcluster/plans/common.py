"""Shared pieces of the jobs: tables built from fit results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pointcluster.functions.vectors import MODEL_TYPE
from pointcluster.operators.training import FitResult
from pointcluster.session import local_frame

_MODELS_SCHEMA = T.StructType(
    [
        T.StructField("fit_id", T.LongType(), False),
        T.StructField("set_id", T.LongType(), False),
        T.StructField("model", MODEL_TYPE, False),
    ]
)


def final_models(spark: SparkSession, results: dict[int, FitResult]) -> DataFrame:
    """``(fit_id, set_id, model)`` of the final centroids of each fit."""
    rows = [(r.fit_id, r.set_id, [(cid, r.final[cid]) for cid in sorted(r.final)]) for r in results.values()]
    return local_frame(spark, rows, _MODELS_SCHEMA)


def final_cluster_rows(spark: SparkSession, results: dict[int, FitResult]) -> DataFrame:
    """Final centroids of every fit with the number and squared error of the points nearest to them."""
    rows = [
        (r.fit_id, cid, r.final[cid], r.iterations, r.converged, *r.final_stats.get(cid, (0, 0.0)))
        for r in results.values()
        for cid in sorted(r.final)
    ]
    return local_frame(
        spark, rows, "fit_id BIGINT, cluster_id INT, centroid ARRAY<DOUBLE>, iterations INT, converged BOOLEAN, n BIGINT, sse DOUBLE"
    )
