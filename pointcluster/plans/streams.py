"""Streaming jobs over the point lines table, run to completion on what has arrived."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointcluster.plans.saved_models import default_run, saved_model
from pointcluster.session import work_dir
from pointcluster.sources.tables import Tables
from pointcluster.streaming.model_updates import current_models, start_model_updates
from pointcluster.streaming.point_streams import (
    latest_snapshot,
    point_lines_stream,
    start_cluster_counts,
    start_ingest,
    start_labelling,
)


# Files of one micro-batch; a backlog of any size is worked off in batches.
MAX_FILES_PER_TRIGGER = 1000


def _source(t: Tables) -> DataFrame:
    """The point lines table as a stream, be it one file or a folder of part files."""
    path = f"{t.base_dir.rstrip('/')}/point_lines*.parquet"
    return point_lines_stream(t.spark, path, t.point_lines.schema, MAX_FILES_PER_TRIGGER)


def stream_ingest_point_lines(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest point lines as a stream into a parsed points table and a quarantine; returns the points table."""
    t = Tables(spark, base_dir)
    out_dir = out_dir or work_dir(spark, "ingest")
    q = start_ingest(
        _source(t), t.point_sets, os.path.join(out_dir, "points"), os.path.join(out_dir, "quarantine"),
        os.path.join(out_dir, "_checkpoint"),
    )
    q.awaitTermination()
    return spark.read.parquet(os.path.join(out_dir, "points")).drop("batch_id")


def stream_label_points(spark: SparkSession, base_dir: str, run_id: int | None = None, out_dir: str | None = None) -> DataFrame:
    """Label arriving point lines with a run's saved final model; returns the labelled table."""
    t = Tables(spark, base_dir)
    run_id = run_id if run_id is not None else default_run(t)
    m = saved_model(t, run_id)
    out_dir = out_dir or work_dir(spark, "labelled-stream")
    q = start_labelling(
        _source(t), t.point_sets, m.dataset_id, m.model, os.path.join(out_dir, "labels"), os.path.join(out_dir, "_checkpoint")
    )
    q.awaitTermination()
    return spark.read.parquet(os.path.join(out_dir, "labels"))


def stream_cluster_counts(spark: SparkSession, base_dir: str, run_id: int | None = None, out_dir: str | None = None) -> DataFrame:
    """Running per-cluster counts and squared error of arriving points under a saved model."""
    t = Tables(spark, base_dir)
    run_id = run_id if run_id is not None else default_run(t)
    m = saved_model(t, run_id)
    out_dir = out_dir or work_dir(spark, "cluster-counts")
    q = start_cluster_counts(
        _source(t), t.point_sets, m.dataset_id, m.model, os.path.join(out_dir, "state"), os.path.join(out_dir, "_checkpoint")
    )
    q.awaitTermination()
    state = latest_snapshot(spark, os.path.join(out_dir, "state"))
    out = m.centroids.select("cluster_id").join(state, "cluster_id", "left")
    return out.select(
        "cluster_id",
        F.coalesce("n", F.lit(0).cast("long")).alias("n"),
        F.coalesce("sse", F.lit(0.0)).alias("sse"),
        "last_loaded_at",
    )


def stream_update_models(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cluster every data set as its lines arrive: label each day's points, then move the centroids.

    Called again with the same ``out_dir``, it takes up only what has arrived since. One row per data set and
    centroid, with the number of points it ever got and the latest of their times.
    """
    t = Tables(spark, base_dir)
    out_dir = out_dir or work_dir(spark, "updated-models")
    models = os.path.join(out_dir, "models")
    start_model_updates(
        _source(t), t.point_sets, os.path.join(out_dir, "points"), models, os.path.join(out_dir, "_checkpoint")).awaitTermination()
    return current_models(spark, models)
