"""Streaming ingest and labelling of point lines.

Lines arrive as files in a landing folder and are read with Structured
Streaming. Nothing is dropped for lateness: lines are parsed or labelled one
by one, and running per-cluster totals live in Spark's checkpointed state
store. Every sink is idempotent per micro-batch: a batch writes only its own
``batch_id=<n>`` folder, replaced whole, so a batch replayed after a crash
or restart overwrites its earlier partial output instead of duplicating it.
Progress lives in the checkpoint folder, which must sit on shared storage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pointcluster.sources.point_lines import classify_point_lines


def point_lines_stream(spark: SparkSession, folder: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Point lines arriving as Parquet files in ``folder``, which may hold wildcards."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _batch_writer(outputs):
    """A ``foreachBatch`` function writing each output of a batch into its ``batch_id=<n>`` folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            for path, select in outputs:
                select(batch).write.mode("overwrite").parquet(os.path.join(path, f"batch_id={batch_id}"))
        finally:
            batch.unpersist()

    return write


def start_ingest(lines: DataFrame, point_sets: DataFrame, points_dir: str, quarantine_dir: str, checkpoint_dir: str,
                 available_now: bool = True) -> StreamingQuery:
    """Parse arriving lines into the points table and quarantine the invalid ones with their reason."""
    # A batch is kept between its two writes, so only invalid lines take their text and place along.
    source = [F.when(F.col("reason").isNotNull(), F.col(c)).alias(c) for c in ("file_name", "line_no", "line")]
    classified = classify_point_lines(lines, point_sets).select("point_id", "dataset_id", *source, "reason", "features")
    outputs = [
        (points_dir, lambda b: b.filter(F.col("reason").isNull()).select("point_id", "dataset_id", "features")),
        (
            quarantine_dir,
            lambda b: b.filter(F.col("reason").isNotNull()).select(
                "point_id", "dataset_id", "file_name", "line_no", "line", "reason"
            ),
        ),
    ]
    w = classified.writeStream.foreachBatch(_batch_writer(outputs)).option("checkpointLocation", checkpoint_dir)
    return _trigger(w, available_now).start()


def _labelled(lines: DataFrame, point_sets: DataFrame, dataset_id: int, model: DataFrame) -> DataFrame:
    """Valid arriving lines of one data set with their nearest centroid.

    ``model`` is one row ``(run_id, model)``: the static, broadcast side of a
    stream-static equi-join on ``run_id``.
    """
    from pointcluster.functions.vectors import nearest

    run_id = model.select("run_id").first()["run_id"]
    mine = lines.filter(F.col("dataset_id") == dataset_id)
    valid = classify_point_lines(mine, point_sets).filter(F.col("reason").isNull())
    joined = valid.withColumn("run_id", F.lit(run_id).cast("long")).join(F.broadcast(model), "run_id")
    best = F.inline(F.array(nearest(F.col("features"), F.col("model"))))
    return joined.select("point_id", "loaded_at", best).select("point_id", "loaded_at", "cluster_id", "sq_dist")


def _trigger(w, available_now: bool):
    return w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")


def start_labelling(lines: DataFrame, point_sets: DataFrame, dataset_id: int, model: DataFrame, out_dir: str,
                    checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Append ``(point_id, cluster_id, sq_dist)`` of each valid arriving line to the table at ``out_dir``.

    The Parquet file sink commits each batch in its metadata log, so a
    restart from the checkpoint neither loses nor repeats a point.
    """
    labelled = _labelled(lines, point_sets, dataset_id, model).select("point_id", "cluster_id", "sq_dist")
    w = labelled.writeStream.format("parquet").option("path", out_dir).option("checkpointLocation", checkpoint_dir)
    return _trigger(w.outputMode("append"), available_now).start()


def start_cluster_counts(lines: DataFrame, point_sets: DataFrame, dataset_id: int, model: DataFrame, state_dir: str,
                         checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Keep running per-cluster ``n``, ``sse`` and ``last_loaded_at`` of arriving points.

    The totals are a streaming aggregation (state kept in the checkpoint);
    after each batch the full per-cluster table (k rows) is written as that
    batch's snapshot, and the latest snapshot is the current state.
    """
    labelled = _labelled(lines, point_sets, dataset_id, model)
    counts = labelled.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("sq_dist").alias("sse"), F.max("loaded_at").alias("last_loaded_at")
    )
    w = counts.writeStream.outputMode("complete").foreachBatch(_batch_writer([(state_dir, lambda b: b)]))
    return _trigger(w.option("checkpointLocation", checkpoint_dir), available_now).start()


def latest_snapshot(spark: SparkSession, state_dir: str) -> DataFrame:
    """The snapshot written by the latest batch under ``state_dir``."""
    snaps = spark.read.parquet(state_dir)
    last = snaps.agg(F.max("batch_id")).first()[0]
    return snaps.filter(F.col("batch_id") == last).drop("batch_id")
