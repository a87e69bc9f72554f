"""Streaming ingest and labelling across several arrivals, stops and restarts."""

import os

from pyspark.sql import functions as F

from pointcluster.plans import streams
from pointcluster.plans.saved_models import assign_to_saved_model
from pointcluster.sources.point_lines import point_line_rejects, read_points
from pointcluster.sources.tables import load_table
from pointcluster.streaming import point_streams
from pointcluster.streaming.point_streams import (
    latest_snapshot,
    point_lines_stream,
    start_cluster_counts,
    start_ingest,
    start_labelling,
)
from pointcluster.sources.saved_output import model_rows


def _arrivals(lines, parts):
    """The lines split into ``parts`` arrivals in loaded_at order."""
    ordered = lines.orderBy("loaded_at").collect()
    step = (len(ordered) + parts - 1) // parts
    return [ordered[i * step:(i + 1) * step] for i in range(parts)]


def _land(spark, schema, rows, landing, i):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(landing, f"arrival={i:03d}"))


def test_ingest_survives_restarts_without_loss_or_repeats(spark, data_dir, scratch):
    sf = os.path.join(data_dir, "sf0.001")
    lines = load_table(spark, sf, "point_lines")
    sets = load_table(spark, sf, "point_sets")
    landing = os.path.join(scratch, "landing")
    out, quarantine, ckpt = (os.path.join(scratch, x) for x in ("points", "quarantine", "ckpt"))
    for i, rows in enumerate(_arrivals(lines, 3)):
        _land(spark, lines.schema, rows, landing, i)
        for _ in range(2):  # each arrival is followed by a stop and a restart with nothing new
            stream = point_lines_stream(spark, landing + "/*", lines.schema)
            start_ingest(stream, sets, out, quarantine, ckpt).awaitTermination()
    got = spark.read.parquet(out).drop("batch_id")
    want = read_points(lines, sets)
    assert got.count() == want.count() == got.select("point_id").distinct().count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    bad = spark.read.parquet(quarantine).drop("batch_id")
    assert bad.exceptAll(point_line_rejects(lines, sets)).count() == 0
    assert bad.count() == point_line_rejects(lines, sets).count()


def test_ingest_keeps_the_text_of_invalid_lines_only(spark, odd_points, scratch, monkeypatch):
    kept = []
    batch_writer = point_streams._batch_writer

    def watched(outputs):
        write = batch_writer(outputs)

        def watched_write(batch, batch_id):
            kept.append((set(batch.columns), batch.filter("reason IS NULL AND coalesce(file_name, string(line_no), line) IS NOT NULL").count()))
            write(batch, batch_id)

        return watched_write

    monkeypatch.setattr(point_streams, "_batch_writer", watched)
    out = os.path.join(scratch, "ingest")
    points = streams.stream_ingest_point_lines(spark, odd_points, out)
    assert kept == [({"point_id", "dataset_id", "file_name", "line_no", "line", "reason", "features"}, 0)]
    assert sorted(map(tuple, points.collect())) == [
        (0, 1, [1.0, 2.0]), (0, 1, [1.0, 2.0]), (1, 1, [1.0, 2.0]), (2, 1, [-3.0, 10.0]), (3, 1, [4.0, 5.0]), (6, 1, None),
        (7, 2, [0.0]), (10, 3, [7.0]), (11, 4, [8.0]), (13, 6, [3.0]), (13, 6, [3.0]),
    ]
    rejected = spark.read.parquet(os.path.join(out, "quarantine")).select("point_id", "dataset_id", "file_name", "line_no", "line", "reason")
    assert sorted(map(tuple, rejected.collect())) == [
        (4, 1, "made-up.txt", 4, "1", "wrong_dim"),
        (5, 1, "made-up.txt", 5, "x,1", "bad_number"),
        (8, 2, "made-up.txt", 8, "1e999", "non_finite"),
        (9, 2, "made-up.txt", 9, "", "blank"),
        (12, 5, "made-up.txt", 12, " ", "blank"),
        (14, 9, "made-up.txt", 14, "1", "unknown_dataset"),
        (15, None, "made-up.txt", 15, "1", "unknown_dataset"),
    ]


def test_labelling_and_counts_equal_batch(spark, data_dir, scratch):
    from pointcluster.functions.vectors import nearest

    sf = os.path.join(data_dir, "sf0.001")
    lines = load_table(spark, sf, "point_lines")
    sets = load_table(spark, sf, "point_sets")
    pts = read_points(lines, sets)
    ds = pts.groupBy("dataset_id").count().orderBy(F.desc("count")).first()["dataset_id"]
    sample = pts.filter(F.col("dataset_id") == ds).orderBy("point_id").limit(4).collect()
    cents = spark.createDataFrame(
        [(7, i, list(r["features"])) for i, r in enumerate(sample)], "run_id BIGINT, cluster_id INT, centroid ARRAY<DOUBLE>"
    )
    model = model_rows(cents)
    landing = os.path.join(scratch, "landing")
    for i, rows in enumerate(_arrivals(lines, 2)):
        _land(spark, lines.schema, rows, landing, i)
    stream = point_lines_stream(spark, landing + "/*", lines.schema)
    out, ckpt = os.path.join(scratch, "labels"), os.path.join(scratch, "ckpt")
    start_labelling(stream, sets, ds, model, out, ckpt).awaitTermination()
    start_labelling(point_lines_stream(spark, landing + "/*", lines.schema), sets, ds, model, out, ckpt).awaitTermination()
    got = spark.read.parquet(out)
    b = nearest(F.col("features"), F.col("model"))
    want = (
        pts.filter(F.col("dataset_id") == ds)
        .withColumn("run_id", F.lit(7).cast("long"))
        .join(model, "run_id")
        .select("point_id", b["cluster_id"].alias("cluster_id"), b["sq_dist"].alias("sq_dist"))
    )
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0

    state, ckpt2 = os.path.join(scratch, "state"), os.path.join(scratch, "ckpt2")
    start_cluster_counts(point_lines_stream(spark, landing + "/*", lines.schema), sets, ds, model, state, ckpt2).awaitTermination()
    counts = {r["cluster_id"]: (r["n"], r["sse"]) for r in latest_snapshot(spark, state).collect()}
    batch = {r["cluster_id"]: (r["n"], r["s"]) for r in want.groupBy("cluster_id").agg(F.count("*").alias("n"), F.sum("sq_dist").alias("s")).collect()}
    assert counts.keys() == batch.keys()
    for k in counts:
        assert counts[k][0] == batch[k][0]
        assert abs(counts[k][1] - batch[k][1]) <= 1e-9 * max(1.0, abs(batch[k][1]))


def test_stream_jobs_read_a_table_stored_as_a_folder(spark, data_dir, scratch):
    sf = os.path.join(data_dir, "sf0.001")
    for name in ("point_lines", "point_sets", "fit_requests", "runs", "run_output_lines"):
        load_table(spark, sf, name).repartition(3).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    ingested = streams.stream_ingest_point_lines(spark, scratch)
    want = read_points(load_table(spark, sf, "point_lines"), load_table(spark, sf, "point_sets"))
    assert ingested.exceptAll(want).count() == 0 and ingested.count() == want.count() > 0
    labels = streams.stream_label_points(spark, scratch)
    batch = assign_to_saved_model(spark, sf)
    assert labels.exceptAll(batch).count() == 0 and labels.count() == batch.count() > 0
    assert sum(r["n"] for r in streams.stream_cluster_counts(spark, scratch).collect()) == batch.count()
