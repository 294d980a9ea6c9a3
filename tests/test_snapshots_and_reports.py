"""Reports over two exports, and what the jobs print."""

import os
from collections import Counter

import pytest

from podium.plans import community, dump_reports, snapshots
from podium.sources import versions
from tests.conftest import data_dir
from tests.helpers import assert_matches_sql, duck


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_dir(), "sf0.001")


@pytest.mark.parametrize("name", [f for f in ("sf0.001", "odd") if os.path.isdir(os.path.join(data_dir(), f))])
def test_dropouts_match_sql(spark, name):
    path = os.path.join(data_dir(), name)
    assert_matches_sql(snapshots.profile_dropouts(spark, path), duck(path), snapshots.PROFILE_DROPOUTS_SQL)


@pytest.mark.parametrize("name", [f for f in ("sf0.001", "odd") if os.path.isdir(os.path.join(data_dir(), f))])
def test_refreshed_profiles_match_sql(spark, name):
    path = os.path.join(data_dir(), name)
    assert_matches_sql(snapshots.refresh_profiles(spark, path), duck(path), snapshots.REFRESH_PROFILES_SQL)


def test_refresh_lists_each_change_once(spark, tmp_path):
    def profiles(*rows):
        return spark.createDataFrame(rows, "user_id long, reputation long, post_count long")

    root = str(tmp_path / "saved")
    update = lambda df: {tuple(r) for r in snapshots.update_profiles(df, root).collect()}
    assert update(profiles((1, 5, 1), (2, 6, 1), (3, 7, 1))) == {
        (1, "added", 5, 1), (2, "added", 6, 1), (3, "added", 7, 1)}
    later = profiles((1, 5, 1), (2, 6, 9), (4, 8, 1))
    assert update(later) == {(2, "changed", 6, 9), (3, "removed", None, None), (4, "added", 8, 1)}
    assert update(later) == set()
    assert {tuple(r) for r in versions.read_newest(spark, root).collect()} == {(1, 5, 1), (2, 6, 9), (4, 8, 1)}


def test_drift_adds_up_to_both_exports(spark, folder):
    rows = snapshots.segment_drift(spark, folder).collect()
    before, after = Counter(), Counter()
    for r in rows:
        before[r.label_before] += r.users
        after[r.label_after] += r.users
    labels = Counter(r.label for r in community.segment_users(spark, folder).collect())
    assert {k: n for k, n in before.items() if k != "None"} == labels
    assert sum(n for k, n in after.items() if k != "None") == snapshots.later_profiles(spark, folder).count()
    assert ("None", "None") not in {(r.label_before, r.label_after) for r in rows}


def test_saved_centres_label_later_users(spark, folder):
    scores = {r.cluster: r.score for r in community.cluster_summary(spark, folder).collect()}
    labels = {r.cluster: r.label for r in community.label_users(spark, folder).collect()}
    rows = snapshots.label_with_saved_centres(spark, folder).collect()
    assert len(rows) == snapshots.later_profiles(spark, folder).count()
    for r in rows:
        cluster = 1 if abs(r.score - scores[1]) < abs(r.score - scores[2]) else 2
        assert (r.cluster, r.label) == (cluster, labels[cluster])


def test_jobs_print_their_reports(spark, folder, capsys):
    rows = dump_reports.kmeans_report_job(spark, folder).collect()
    printed = capsys.readouterr().out
    assert "posts without an owner: " in printed and "post_ratio" in printed
    for r in rows:
        assert f"There are {r.size} users in group {r.cluster}" in printed


def test_catalogue_join_is_a_broadcast(spark, folder):
    plan = community.classify_awards(spark, folder)._jdf.queryExecution().toString()
    assert "BroadcastHashJoin" in plan
