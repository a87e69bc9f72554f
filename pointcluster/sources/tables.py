"""Loading the workload's Parquet tables from a folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession


def load_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """``<base_dir>/<name>.parquet`` as a DataFrame."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def spread(scan: DataFrame) -> DataFrame:
    """A bare file scan over at least the default parallelism; a no-op on inputs with many splits.

    Only for scans: asking a plan with a shuffle for its partitions would run it.
    """
    if scan.isStreaming:
        return scan
    parallelism = scan.sparkSession.sparkContext.defaultParallelism
    return scan if scan.rdd.getNumPartitions() >= parallelism else scan.repartition(parallelism)


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, dir).point_lines``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def table(self, name: str) -> DataFrame:
        return load_table(self.spark, self.base_dir, name)

    @cached_property
    def point_sets(self) -> DataFrame:
        return self.table("point_sets")

    @cached_property
    def point_lines(self) -> DataFrame:
        return self.table("point_lines")

    @cached_property
    def fit_requests(self) -> DataFrame:
        return self.table("fit_requests")

    @cached_property
    def runs(self) -> DataFrame:
        return self.table("runs")

    @cached_property
    def run_output_lines(self) -> DataFrame:
        return self.table("run_output_lines")

    @cached_property
    def timing_records(self) -> DataFrame:
        return self.table("timing_records")
