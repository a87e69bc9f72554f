"""Physical plans: points stay in place, scans are pruned, no Python runs per row."""

import os

import numpy as np

from pointcluster.operators.passes import part_sums, sum_clusters
from pointcluster.operators.training import prepare_points
from pointcluster.plans.point_sets import point_set_profile
from pointcluster.plans.requests import dataset_points
from pointcluster.sources.tables import Tables


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_loop_pass_shuffles_only_sums(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "sf0.01"))
    pts = prepare_points(dataset_points(t, [1042]), "dataset_id", "point_id", "features").persist()
    points = pts.count()
    model = (0, np.arange(2), np.array([[0.0] * 7, [1.0] * 7]))
    assert sum(g.n for g in sum_clusters(pts, {1042: [model]})[0].values()) == points
    sums = part_sums(pts, {1042: [model]})
    sums.collect()
    plan = _plan(sums)
    assert plan.index("Exchange") < plan.index("MapInArrow"), "points must reach the tasks' sums without a shuffle"
    assert "collect_list" not in plan, "no row may gather the sums of many tasks"


def test_point_scan_reads_only_needed_columns_and_pushes_the_set_filter(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "sf0.01"))
    plan = _plan(dataset_points(t, [1042]))
    assert "PushedFilters: [IsNotNull(dataset_id), In(dataset_id, [1042])]" in plan or "EqualTo(dataset_id,1042)" in plan
    assert "ReadSchema: struct<point_id:bigint,dataset_id:bigint,line:string>" in plan


def test_labelling_a_saved_model_does_not_shuffle_points(spark, data_dir):
    from pointcluster.plans.saved_models import default_run, labelled_points

    t = Tables(spark, os.path.join(data_dir, "sf0.01"))
    lab = labelled_points(t, default_run(t))
    lab.collect()
    plan = _plan(lab)
    assert "SortMergeJoin" not in plan
    assert "BatchEvalPython" not in plan


def test_profile_groups_coordinates_without_sorting_them(spark, odd_points):
    profile = point_set_profile(spark, odd_points)
    assert sorted(map(tuple, profile.collect())) == [
        (1, 0, 5, -3.0, 4.0, 0.8, 1),
        (1, 1, 5, 2.0, 10.0, 4.2, 1),
        (2, 0, 1, 0.0, 0.0, 0.0, None),
        (3, 0, 1, 7.0, 7.0, 7.0, None),
        (4, 0, 1, 8.0, 8.0, 8.0, 0),
        (6, 0, 4, 3.0, 3.0, 3.0, 4),
    ]
    plan = _plan(profile)
    assert "HashAggregate" in plan and "Sort" not in plan
