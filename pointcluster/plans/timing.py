"""Benchmark harness results: cleaning the result files, summaries, speed-ups and restart lists.

A harness session rewrites ``result_<engine>_partial.json`` after each run and
writes ``result_<engine>.json`` once at the end. The clean table holds one
record per session and grid cell, from the final file when the session
finished, else from the latest partial file holding the cell.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pointcluster.session import work_dir
from pointcluster.sources.tables import Tables
from pointcluster.sources.versioned import current_version, write_next_version

CELL = ["numberOfPoints", "numberOfDimensions", "numberOfClusters", "repetition"]
CONFIG = ["numberOfPoints", "numberOfDimensions", "numberOfClusters"]
# The harness grid: points, dimensions, clusters and repetitions, in run order.
GRID_POINTS = (1000, 10000, 100000)
GRID_DIMENSIONS = (3, 7)
GRID_CLUSTERS = (7, 13)
GRID_REPETITIONS = tuple(range(1, 11))


def _is_final(col: str = "source_file") -> F.Column:
    return ~F.col(col).contains("_partial")


def clean_timing(records: DataFrame) -> DataFrame:
    """One record per (session, cell) with ``complete`` and the ``source_file`` used."""
    r = records.dropDuplicates()
    complete = r.groupBy("session_id").agg(F.max(_is_final().cast("int")).cast("boolean").alias("complete"))
    r = r.join(complete, "session_id")
    pick = Window.partitionBy("session_id", *CELL).orderBy(
        F.desc(_is_final()), F.desc("file_modified_at"), F.desc("source_file"), F.desc("position")
    )
    return (
        r.withColumn("_r", F.row_number().over(pick))
        .filter(F.col("_r") == 1)
        .select("session_id", *CELL, "engine", "executionTime", "complete", "source_file", "file_modified_at")
    )


def merge_timing(current: DataFrame | None, new: DataFrame) -> DataFrame:
    """Merge clean records by (session, cell): a final file's record comes first, then the latest file's."""
    both = new if current is None else current.unionByName(new)
    pick = Window.partitionBy("session_id", *CELL).orderBy(
        F.desc(_is_final()), F.desc("file_modified_at"), F.desc("complete"), F.desc("source_file"), F.desc("executionTime")
    )
    return both.withColumn("_r", F.row_number().over(pick)).filter(F.col("_r") == 1).drop("_r")


def load_timing_results(spark: SparkSession, base_dir: str, table_dir: str | None = None) -> DataFrame:
    """Load the result files into the clean timing table (one record per session and grid cell).

    The records are merged into the versioned table at ``table_dir`` (a fresh
    folder under the work folder by default); merging the same files again
    changes nothing.
    """
    table_dir = table_dir or work_dir(spark, "timing-table")
    current, version = current_version(spark, table_dir)
    merged = merge_timing(current, clean_timing(Tables(spark, base_dir).timing_records))
    return write_next_version(table_dir, merged, version).drop("file_modified_at")


def timing_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per engine and grid configuration: sessions, runs, mean, least and greatest time."""
    c = clean_timing(Tables(spark, base_dir).timing_records)
    return c.groupBy("engine", *CONFIG).agg(
        F.count_distinct("session_id").alias("sessions"),
        F.count(F.lit(1)).alias("runs"),
        F.avg("executionTime").alias("mean_ms"),
        F.min("executionTime").alias("min_ms"),
        F.max("executionTime").alias("max_ms"),
    )


def engine_speedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per grid configuration: mean hadoop time over mean spark time."""
    s = timing_summary(spark, base_dir)
    e = F.lower(F.trim(F.col("engine")))
    return s.groupBy(*CONFIG).agg(
        F.avg(F.when(e == "hadoop", F.col("mean_ms"))).alias("hadoop_mean_ms"),
        F.avg(F.when(e == "spark", F.col("mean_ms"))).alias("spark_mean_ms"),
    ).withColumn("speedup", F.col("hadoop_mean_ms") / F.col("spark_mean_ms"))


def grid_cells() -> F.Column:
    """The 120 grid cells, with their 1-based run order, as one constant array."""
    cells = []
    order = 0
    for p in GRID_POINTS:
        for d in GRID_DIMENSIONS:
            for c in GRID_CLUSTERS:
                for rep in GRID_REPETITIONS:
                    order += 1
                    cells.append(
                        F.struct(
                            F.lit(p).alias("numberOfPoints"),
                            F.lit(d).alias("numberOfDimensions"),
                            F.lit(c).alias("numberOfClusters"),
                            F.lit(rep).alias("repetition"),
                            F.lit(order).alias("grid_order"),
                        )
                    )
    return F.array(*cells)


def resume_timing_session(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each unfinished session, the grid cells still to run, numbered in grid order."""
    t = Tables(spark, base_dir)
    r = t.timing_records
    sessions = r.groupBy("session_id").agg(
        F.max(_is_final().cast("int")).alias("_final"), F.first("engine").alias("engine")
    ).filter(F.col("_final") == 0)
    done = r.select("session_id", *CELL).distinct()
    todo = sessions.select("session_id", "engine", F.inline(grid_cells()))
    todo = todo.join(done, ["session_id", *CELL], "left_anti")
    w = Window.partitionBy("session_id").orderBy("grid_order")
    return todo.select(
        "session_id", "engine", *CELL, F.row_number().over(w).cast("int").alias("next_order")
    )


# Reference SQL (DuckDB): the clean timing table, one record per session and grid cell.
CLEAN_TIMING_SQL = """
WITH r AS (SELECT DISTINCT * FROM timing_records),
s AS (SELECT session_id, bool_or(source_file NOT LIKE '%_partial%') AS complete FROM r GROUP BY session_id),
ranked AS (
    SELECT r.*, s.complete,
           row_number() OVER (PARTITION BY r.session_id, numberOfPoints, numberOfDimensions, numberOfClusters, repetition
                              ORDER BY (source_file NOT LIKE '%_partial%') DESC, file_modified_at DESC,
                                       source_file DESC, position DESC) AS rn
    FROM r JOIN s ON r.session_id = s.session_id
)
SELECT session_id, numberOfPoints, numberOfDimensions, numberOfClusters, repetition, engine, executionTime,
       complete, source_file
FROM ranked WHERE rn = 1
"""

# Reference SQL: per engine and configuration, sessions, runs and time statistics.
TIMING_SUMMARY_SQL = f"""
SELECT engine, numberOfPoints, numberOfDimensions, numberOfClusters, count(DISTINCT session_id) AS sessions,
       count(*) AS runs, avg(executionTime) AS mean_ms, min(executionTime) AS min_ms, max(executionTime) AS max_ms
FROM ({CLEAN_TIMING_SQL}) GROUP BY ALL
"""

# Reference SQL: per configuration, mean hadoop time over mean spark time.
ENGINE_SPEEDUP_SQL = f"""
WITH s AS ({TIMING_SUMMARY_SQL})
SELECT numberOfPoints, numberOfDimensions, numberOfClusters,
       avg(mean_ms) FILTER (WHERE lower(trim(engine)) = 'hadoop') AS hadoop_mean_ms,
       avg(mean_ms) FILTER (WHERE lower(trim(engine)) = 'spark') AS spark_mean_ms,
       avg(mean_ms) FILTER (WHERE lower(trim(engine)) = 'hadoop')
         / avg(mean_ms) FILTER (WHERE lower(trim(engine)) = 'spark') AS speedup
FROM s GROUP BY ALL
"""

# Reference SQL: the cells each unfinished session still has to run, in grid order.
RESUME_TIMING_SQL = """
WITH g AS (
    SELECT p AS numberOfPoints, d AS numberOfDimensions, c AS numberOfClusters, rep AS repetition,
           row_number() OVER (ORDER BY p, d, c, rep) AS grid_order
    FROM (SELECT unnest([1000, 10000, 100000]) AS p)
    CROSS JOIN (SELECT unnest([3, 7]) AS d)
    CROSS JOIN (SELECT unnest([7, 13]) AS c)
    CROSS JOIN (SELECT unnest(range(1, 11)) AS rep)
),
s AS (
    SELECT session_id, first(engine) AS engine FROM timing_records GROUP BY session_id
    HAVING NOT bool_or(source_file NOT LIKE '%_partial%')
),
todo AS (
    SELECT s.session_id, s.engine, g.* FROM s CROSS JOIN g
    WHERE NOT EXISTS (
        SELECT 1 FROM timing_records t
        WHERE t.session_id = s.session_id AND t.numberOfPoints = g.numberOfPoints
          AND t.numberOfDimensions = g.numberOfDimensions AND t.numberOfClusters = g.numberOfClusters
          AND t.repetition = g.repetition)
)
SELECT session_id, engine, CAST(numberOfPoints AS INTEGER) AS numberOfPoints,
       CAST(numberOfDimensions AS INTEGER) AS numberOfDimensions, CAST(numberOfClusters AS INTEGER) AS numberOfClusters,
       CAST(repetition AS INTEGER) AS repetition,
       CAST(row_number() OVER (PARTITION BY session_id ORDER BY grid_order) AS INTEGER) AS next_order
FROM todo
"""
