"""Session helpers: a local session for tests and tools, and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "pointcluster") -> SparkSession:
    """A session configured the way the jobs expect: UTC, AQE on, no web UI."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A fresh folder under the cluster's shared checkpoint folder.

    The folder comes from ``spark.checkpoint.dir``, or from the checkpoint
    folder the application gave its ``SparkContext``. A local session that has
    neither gets a temporary one; on a cluster that would be a folder no other
    machine sees, so there a missing setting is an error.
    """
    context = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not base:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="pointcluster-"))
        base = context.getCheckpointDir()
    return "/".join([base.rstrip("/"), *parts, uuid.uuid4().hex[:12]])


def local_frame(spark: SparkSession, rows: list, schema) -> DataFrame:
    """A small driver-side result as a DataFrame, passed through Arrow as a local table.

    Used only for bounded data: models, fit summaries, settings (one row per
    cluster, fit or request).
    """
    if isinstance(schema, str):
        schema = T._parse_datatype_string(schema)
    if not rows:
        return spark.createDataFrame([], schema)
    columns = {f.name: [_to_arrow(r[i], f.dataType) for r in rows] for i, f in enumerate(schema.fields)}
    return spark.createDataFrame(pa.table(columns), schema=schema)


def _to_arrow(v, dtype):
    """Plain Python values for Arrow: structs as dicts, arrays as lists."""
    if v is None:
        return None
    if isinstance(dtype, T.StructType):
        return {f.name: _to_arrow(v[i], f.dataType) for i, f in enumerate(dtype.fields)}
    if isinstance(dtype, T.ArrayType):
        return [_to_arrow(x, dtype.elementType) for x in v]
    return v
