"""Saved progress of fits, so that a stopped job goes on instead of starting over.

The starting centroids are saved as iteration 0 before the first pass, and every
later iteration as soon as its objective is known. An iteration is written with one
commit for all fits that share the pass, so it is there for all of them or for none.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pointcluster.session import local_frame

PROGRESS_SCHEMA = (
    "fit_id BIGINT, iteration INT, cluster_id INT, point_id BIGINT, centroid ARRAY<DOUBLE>, n BIGINT, previous_sse DOUBLE, sse DOUBLE, "
    "converged BOOLEAN, finished BOOLEAN, next_centroid ARRAY<DOUBLE>, next_n BIGINT, next_sse DOUBLE, attempt INT"
)


@dataclass
class Saved:
    """A fit as far as it was saved: rows by iteration and cluster."""

    iterations: dict[int, dict[int, dict]] = field(default_factory=dict)

    @property
    def last(self) -> int:
        return max(self.iterations)

    def one(self, iteration: int) -> dict:
        """A row of the iteration; what belongs to the fit is the same in all of them."""
        return next(iter(self.iterations[iteration].values()))


class Progress:
    """The iterations saved in ``folder``, which must be shared storage on a cluster.

    ``attempt`` is one more than that of the last row saved before.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.attempt = 1 + (self.table().agg(F.max("attempt")).first()[0] or 0)

    def table(self) -> DataFrame:
        """All saved rows."""
        try:
            return self.spark.read.schema(PROGRESS_SCHEMA).parquet(f"{self.folder}/*")
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return local_frame(self.spark, [], PROGRESS_SCHEMA)

    def load(self) -> dict[int, Saved]:
        """The saved fits: seeds, objectives and the last two models of each, which is all a restart needs."""
        rows = self.table()
        last = rows.groupBy("fit_id").agg(F.max("iteration").alias("last"))
        # Of earlier iterations one row is enough, for the objective.
        first = F.min("cluster_id").over(Window.partitionBy("fit_id", "iteration"))
        needed = rows.withColumn("first", first).join(last, "fit_id").filter(
            "iteration = 0 OR iteration >= last - 1 OR cluster_id = first")
        fits: dict[int, Saved] = {}
        for r in needed.drop("first", "last").toLocalIterator():
            fits.setdefault(r["fit_id"], Saved()).iterations.setdefault(r["iteration"], {})[r["cluster_id"]] = r.asDict()
        return fits

    def save(self, rows: list[tuple]) -> None:
        """Append the rows of one pass, less their ``attempt``, in a folder of their own."""
        if rows:
            frame = local_frame(self.spark, [(*r, self.attempt) for r in rows], PROGRESS_SCHEMA)
            frame.coalesce(1).write.parquet(f"{self.folder}/pass-{uuid.uuid4().hex}")
