"""Models that are kept up to date day by day, however the stream of lines is cut."""

import os
from datetime import datetime, timedelta

import numpy as np
import pytest

from pointcluster.operators.training import fit
from pointcluster.streaming.model_updates import current_models, start_model_updates
from pointcluster.streaming.point_streams import point_lines_stream

LINE_SCHEMA = "point_id BIGINT, dataset_id BIGINT, file_name STRING, line_no BIGINT, line STRING, loaded_at TIMESTAMP"


@pytest.fixture(scope="module")
def sets(spark):
    return spark.createDataFrame([(1, 2), (2, 1), (3, 2)], "dataset_id BIGINT, dim INT")


def made_up_lines():
    """Lines of two data sets over seven days in order of arrival, some of them bad, made up for the test."""
    rng = np.random.default_rng(6)
    start, lines = datetime(2026, 3, 1), []
    for i in range(420):
        set_id = 2 if i > 150 and i % 3 == 0 else 1
        values = rng.normal(size=3 - set_id) + 5 * rng.integers(0, 3)
        text = "bad line" if i % 50 == 7 else ",".join(map(str, values.tolist()))
        lines.append((i, set_id, "f", i, text, start + timedelta(minutes=24 * i)))
    return lines


def expected(spark, lines):
    """The models by the rule, one day after the other."""
    out = {}
    for set_id in (1, 2):
        mine = [(i, [float(x) for x in text.split(",")], at) for i, d, _, _, text, at in lines if d == set_id and text != "bad line"]
        days = sorted({at.date() for *_, at in mine})
        opening = [(i, v) for i, v, at in mine if at.date() == days[0]]
        model = fit(spark.createDataFrame(opening, "point_id BIGINT, features ARRAY<DOUBLE>"), 7).final
        got = {cid: [] for cid in model}
        for day in days:
            labels = [(min(model, key=lambda c: (sum((a - b) ** 2 for a, b in zip(v, model[c])), c)), v, at) for _, v, at in mine if at.date() == day]
            for cid, v, at in labels:
                got[cid].append((v, at))
            model = {cid: np.mean([v for v, _ in got[cid]], 0).tolist() if got[cid] else c for cid, c in model.items()}
        for cid, c in model.items():
            out[set_id, cid] = (pytest.approx(c), len(got[cid]), max((at for _, at in got[cid]), default=None))
    return out


@pytest.mark.parametrize("cuts", [[420], [100, 101, 250, 420]])
def test_models_do_not_depend_on_how_the_stream_is_cut(spark, sets, scratch, cuts):
    lines, start = made_up_lines(), 0
    landing, points, models, checkpoint = (os.path.join(scratch, x) for x in ("landing", "points", "models", "checkpoint"))
    for end in cuts:
        spark.createDataFrame(lines[start:end], LINE_SCHEMA).coalesce(1).write.parquet(os.path.join(landing, f"arrival={end}"))
        for _ in range(2):  # every arrival is followed by a restart with nothing new
            stream = point_lines_stream(spark, landing + "/*", spark.createDataFrame([], LINE_SCHEMA).schema)
            start_model_updates(stream, sets, points, models, checkpoint).awaitTermination()
        start = end
    found = {(r["dataset_id"], r["cluster_id"]): (r["centroid"], r["n"], r["last_loaded_at"]) for r in current_models(spark, models).collect()}
    assert found == expected(spark, lines)


def test_no_lines(spark, scratch):
    assert current_models(spark, scratch).count() == 0
