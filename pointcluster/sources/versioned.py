"""Versioned tables: each merge writes the whole table anew, then announces it.

The rows of a version lie in a folder of their own under ``rows``. Only when
they are complete does a line under ``versions`` name that folder, and readers
take the folder of the highest version announced there. A writer that dies
leaves the version before current, and nothing is ever deleted, so a merge can
be retried safely on a cluster that loses executors. This stands in for a table
format with MERGE, which the plain Parquet writer lacks.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION_SCHEMA = "version INT, folder STRING"


def current_version(spark: SparkSession, table_dir: str) -> tuple[DataFrame | None, int | None]:
    """The rows of the highest version and its number, or ``(None, None)`` for a table not yet written."""
    try:
        announced = spark.read.schema(VERSION_SCHEMA).json(f"{table_dir}/versions")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None, None
    last = announced.orderBy(F.desc("version"), "folder").first()
    if last is None:
        return None, None
    return spark.read.parquet(f"{table_dir}/rows/{last['folder']}"), last["version"]


def write_next_version(table_dir: str, rows: DataFrame, version: int | None) -> DataFrame:
    """Write ``rows`` as the version after ``version`` and return them as read back."""
    spark, folder = rows.sparkSession, uuid.uuid4().hex
    path = f"{table_dir}/rows/{folder}"
    rows.write.parquet(path)
    announced = spark.range(1).select(F.lit((version or 0) + 1).alias("version"), F.lit(folder).alias("folder"))
    announced.write.mode("append").json(f"{table_dir}/versions")
    return spark.read.schema(rows.schema).parquet(path)
