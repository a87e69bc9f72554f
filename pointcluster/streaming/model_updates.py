"""Models of all data sets, kept up to date day by day as points arrive.

Arriving points are stored by day. A data set's first day with points is clustered to
get its starting centroids. Then, for every day in turn, points go to the nearest
centroid as the day found it, and afterwards each centroid becomes the mean of all
points it ever got.

The stored models say how many points they rest on. So it does not matter how the
stream is cut: a day that was not complete when it was worked off is worked off again
from the state before it, and points that arrive for still earlier days make the
models start over. Nothing is lost or counted twice.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pointcluster.operators.passes import sum_clusters
from pointcluster.operators.training import FitSpec, fit_many
from pointcluster.session import local_frame
from pointcluster.sources.point_lines import classify_point_lines
from pointcluster.sources.versioned import current_version, write_next_version

DAY_MICROS = 86_400_000_000
# Days after which the models are stored at the latest.
SAVE_DAYS = 30

ARRIVED_SCHEMA = "dataset_id BIGINT, point_id BIGINT, at BIGINT, features ARRAY<DOUBLE>, batch_id BIGINT, day INT"
MODELS_SCHEMA = (
    "day INT, points BIGINT, dataset_id BIGINT, cluster_id INT, centroid ARRAY<DOUBLE>, sum ARRAY<DOUBLE>, n BIGINT, last_at BIGINT"
)


@dataclass(frozen=True)
class Cluster:
    """A centroid with the sum, number and latest time of all points it ever got."""

    centroid: list[float]
    sum: list[float]
    n: int = 0
    last_at: int = 0

    def with_points(self, group) -> Cluster:
        total, n = [a + b for a, b in zip(self.sum, group.sum)], self.n + group.n
        return Cluster([v / n for v in total], total, n, max(self.last_at, group.latest))


State = dict[int, dict[int, Cluster]]


def _rows(day: int, points: int, state: State) -> list[tuple]:
    return [(day, points, d, cid, c.centroid, c.sum, c.n, c.last_at) for d, model in sorted(state.items()) for cid, c in sorted(model.items())]


def _last_state(spark: SparkSession, models_dir: str, days: dict[int, int]) -> tuple[int, State, int | None]:
    """The latest stored state that rests on all points up to its day, that day, and the table's version."""
    table, version = current_version(spark, models_dir)
    done, state = -1, {}
    if table is not None:
        stored = table.collect()
        for day, points in sorted({(r["day"], r["points"]) for r in stored}):
            if points == sum(n for d, n in days.items() if d <= day):
                done = day
        for r in (r for r in stored if r["day"] == done):
            state.setdefault(r["dataset_id"], {})[r["cluster_id"]] = Cluster(list(r["centroid"]), list(r["sum"]), r["n"], r["last_at"])
    return done, state, version


def update_models(spark: SparkSession, points_dir: str, models_dir: str, k: int = 7, seed: int = 1) -> None:
    """Bring the table of models at ``models_dir`` up to date with the points stored at ``points_dir``.

    What is held at once are the models of all data sets and one count per day and data set.
    """
    arrived = spark.read.schema(ARRIVED_SCHEMA).parquet(points_dir)
    counts = arrived.groupBy("dataset_id", "day").count().collect()
    days: dict[int, int] = {}
    first: dict[int, int] = {}
    for r in counts:
        days[r["day"]] = days.get(r["day"], 0) + r["count"]
        first[r["dataset_id"]] = min(first.get(r["dataset_id"], r["day"]), r["day"])
    done, state, version = _last_state(spark, models_dir, days)
    todo = sorted(d for d in days if d > done)
    if not todo:
        return
    new = {d: day for d, day in first.items() if day > done}
    starts = local_frame(spark, list(new.items()), "dataset_id BIGINT, day INT")
    fits = fit_many(arrived.join(F.broadcast(starts), ["dataset_id", "day"]), [FitSpec(d, d, k, seed) for d in sorted(new)])
    present: dict[int, set[int]] = {}
    for r in counts:
        present.setdefault(r["day"], set()).add(r["dataset_id"])
    points = sum(n for d, n in days.items() if d <= done)
    before = _rows(done, points, state)
    for i, day in enumerate(todo, 1):
        for d in present[day] & new.keys():
            if new[d] == day:
                state[d] = {cid: Cluster(c, [0.0] * len(c)) for cid, c in fits[d].final.items()}
        models = {d: [(d, np.array(sorted(state[d])), np.array([state[d][cid].centroid for cid in sorted(state[d])]))] for d in present[day]}
        today = arrived.filter(F.col("day") == day).select(
            F.col("dataset_id").alias("_set"), F.col("features").alias("_f"), F.col("at").alias("_at"))
        for d, groups in sum_clusters(today, models).items():
            state[d] = state[d] | {cid: state[d][cid].with_points(g) for cid, g in groups.items()}
        points += days[day]
        after = _rows(day, points, state)
        if i % SAVE_DAYS == 0 or day == todo[-1]:
            # The state before the last day stays, in case that day is not complete.
            write_next_version(models_dir, local_frame(spark, before + after, MODELS_SCHEMA), version)
            version = (version or 0) + 1
        before = after


def start_model_updates(lines: DataFrame, point_sets: DataFrame, points_dir: str, models_dir: str, checkpoint_dir: str,
                        available_now: bool = True) -> StreamingQuery:
    """Store the valid points of arriving lines by day and update the models after every micro-batch.

    A batch writes only its own folder, replaced whole, so one that is replayed after a stop counts once.
    """
    valid = classify_point_lines(lines, point_sets).filter(F.col("reason").isNull())
    at = F.unix_micros("loaded_at")
    points = valid.select("dataset_id", "point_id", at.alias("at"), "features", F.floor(at / DAY_MICROS).cast("int").alias("day"))

    def store(batch: DataFrame, batch_id: int) -> None:
        # A task gets neighbouring days only, so there are few files, and a busy day is dealt to many tasks.
        batch.repartitionByRange("day", "at", "point_id").write.mode("overwrite").partitionBy("day").parquet(
            f"{points_dir}/batch_id={batch_id}")
        update_models(batch.sparkSession, points_dir, models_dir)

    writer = points.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def current_models(spark: SparkSession, models_dir: str) -> DataFrame:
    """``(dataset_id, cluster_id, centroid, n, last_loaded_at)``: the models after the last day that had points."""
    table, _ = current_version(spark, models_dir)
    table = local_frame(spark, [], MODELS_SCHEMA) if table is None else table
    last = table.agg(F.max("day").alias("day"))
    return table.join(F.broadcast(last), "day").select(
        "dataset_id", "cluster_id", "centroid", "n", F.when(F.col("n") > 0, F.timestamp_micros("last_at")).alias("last_loaded_at"))
