"""Validation of raw point lines and of saved model files."""

import datetime as dt

import pytest

from pointcluster.sources.point_lines import classify_point_lines
from pointcluster.sources.saved_output import read_saved_centroids

T0 = dt.datetime(2026, 1, 5)

# Made-up lines for a 2-D data set (id 1) and a data set missing from the catalog (id 9).
LINES = [
    (1, "1.5,2", None, [1.5, 2.0]),
    (1, " 7.25 , 3.0\r", None, [7.25, 3.0]),
    (1, "+1e3,-.5", None, [1000.0, -0.5]),
    (1, "1.,0.30000000000000004", None, [1.0, 0.30000000000000004]),
    (1, "", "blank", None),
    (1, " \t \r", "blank", None),
    (9, "1,2", "unknown_dataset", None),
    (1, "1,2,", "bad_number", None),
    (1, "1,,2", "bad_number", None),
    (1, "NaN,1", "bad_number", None),
    (1, "Infinity,1", "bad_number", None),
    (1, "x,y", "bad_number", None),
    (1, "−1,2", "bad_number", None),
    (1, "1.2.3,4", "bad_number", None),
    (1, "0x1p3,1", "bad_number", None),
    (1, "1e999,1", "non_finite", None),
    (1, "1,2,3", "wrong_dim", None),
    (1, "5", "wrong_dim", None),
]


def test_reasons_and_values(spark):
    rows = [(i, ds, f"f{ds}/part", i + 1, line, None, T0, T0) for i, (ds, line, _, _) in enumerate(LINES)]
    schema = (
        "point_id BIGINT, dataset_id BIGINT, file_name STRING, line_no BIGINT, line STRING, true_cluster INT, "
        "file_written_at TIMESTAMP, loaded_at TIMESTAMP"
    )
    lines = spark.createDataFrame(rows, schema)
    catalog = spark.createDataFrame([(1, 2)], "dataset_id BIGINT, dim INT")
    got = {r["point_id"]: r for r in classify_point_lines(lines, catalog).collect()}
    for i, (_, line, reason, values) in enumerate(LINES):
        assert got[i]["reason"] == reason, line
        assert got[i]["line"] == line
        if values is not None:
            assert got[i]["features"] == values


def _saved(spark, rows):
    schema = "run_id BIGINT, folder STRING, file_name STRING, line_no INT, line STRING, modified_at TIMESTAMP"
    return spark.createDataFrame([(*r, T0) for r in rows], schema)


def test_wrapped_lines_empty_and_bad_centroids(spark):
    rows = [
        (1, "final-means", "part-00000", 1, "1.5,2.5,"),
        (1, "final-means", "part-00000", 2, "3.5"),
        (1, "final-means", "part-00000", 3, "NaN,nan,NAN"),
        (1, "final-means", "part-00000", 2, "3.5"),  # a copy of a line counts once
        (1, "final-means", "part-00001", 1, "4,5,x"),
        (1, "final-means", "part-00001", 2, "7,8,9\r"),
        (1, "final-means", "part-00002", 1, "1,2,"),
        (1, "sampled-means", "part-r-00000", 1, "0,0,0"),
    ]
    got = read_saved_centroids(_saved(spark, rows)).orderBy("folder", "cluster_id").collect()
    final = [(r["cluster_id"], r["centroid"], r["dim"], r["status"]) for r in got if r["folder"] == "final-means"]
    assert final == [
        (0, [1.5, 2.5, 3.5], 3, "ok"),
        (1, None, None, "bad"),
        (2, [7.0, 8.0, 9.0], 3, "ok"),
        (3, None, None, "bad"),
    ]
    sampled = [r for r in got if r["folder"] == "sampled-means"]
    assert len(sampled) == 1 and sampled[0]["centroid"] == [0.0, 0.0, 0.0]


@pytest.mark.parametrize("text,ok", [("1e400", False), ("-0.0", True), ("1E-5", True), ("Infinity", False)])
def test_saved_value_rules(spark, text, ok):
    got = read_saved_centroids(_saved(spark, [(1, "final-means", "p", 1, f"1,{text}")])).first()
    assert (got["status"] == "ok") == ok


def test_lines_of_many_fields(spark):
    wide = ",".join(["1.5"] * 5000)
    lines = spark.createDataFrame([(1, 1, wide), (2, 1, wide + ",")], "point_id long, dataset_id long, line string")
    found = classify_point_lines(lines, spark.createDataFrame([(1, 5000)], "dataset_id long, dim int")).collect()
    assert [(r["reason"], r["features"] and len(r["features"])) for r in found] == [(None, 5000), ("bad_number", None)]
