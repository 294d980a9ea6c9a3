"""Streaming counters and ingest: repeats across batches, restarts, same result
as the batch jobs."""

import pytest
from pyspark.sql import functions as F

from podium.operators import badges
from podium.sources import dumps
from podium.streaming import counters, dump_ingest
from podium.streaming.batch_tables import ForeignCheckpoint

CATALOG = [(1, "Starter", 0, 1), (2, "Asker", 0, 2), (3, "Oracle", 0, 3), (4, "Helper", 1, 1),
           (5, "Guide", 1, 2), (6, "Sage", 1, 3), (7, "Drifter", 0, -1), (8, "Starter", 1, 2)]
CATALOG_SCHEMA = "catalog_id bigint, name string, badge_type int, tier int"
AWARD_SCHEMA = "award_id bigint, user_id bigint, name string"


def _run_in_batches(spark, tmp_path, batches, schema, start):
    """Feed ``batches`` one file each; stop and restart the query half way."""
    feed = tmp_path / "feed"
    half = len(batches) // 2
    for phase, chunk in enumerate((batches[:half], batches[half:])):
        for i, rows in enumerate(chunk):
            spark.createDataFrame(rows, schema).coalesce(1).write.parquet(
                str(feed / f"p{phase}-{i}"))
        source = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(
            str(feed / "*"))
        query = start(source)
        query.awaitTermination()
        assert query.exception() is None


def test_badge_counts_count_a_repeated_award_once(spark, tmp_path):
    catalog = spark.createDataFrame(CATALOG, CATALOG_SCHEMA)
    batches = [
        [(1, 10, "Starter"), (2, 10, "Sage"), (3, 11, "Drifter")],
        [(1, 10, "Starter"), (4, 11, "Oracle"), (5, 12, "starter")],
        [(6, 10, "Guide"), (2, 10, "Sage")],
        [(7, 12, "Helper"), (6, 10, "Guide"), (8, 13, "Unlisted")],
    ]
    _run_in_batches(spark, tmp_path, batches, AWARD_SCHEMA, lambda s: counters.start_badge_counts(
        s, catalog, str(tmp_path / "table"), str(tmp_path / "checkpoint")))
    got = counters.badge_counts_table(spark, str(tmp_path / "table")).read()
    everything = spark.createDataFrame([r for b in batches for r in b], AWARD_SCHEMA)
    expected = badges.badge_tier_counts(everything, catalog)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))
    assert {r.user_id for r in got.collect()} == {10, 11, 12}


def test_post_counts_keep_late_posts(spark, tmp_path):
    schema = "post_id bigint, owner_user_id bigint"
    batches = [[(1, 5), (2, None)], [(3, 5), (4, -1)], [(5, 6)], [(6, 5), (7, None)]]
    _run_in_batches(spark, tmp_path, batches, schema, lambda s: counters.start_post_counts(
        s, str(tmp_path / "table"), str(tmp_path / "checkpoint")))
    got = counters.post_counts_table(spark, str(tmp_path / "table")).read()
    assert sorted(map(tuple, got.collect())) == [(-1, 1), (5, 3), (6, 1)]


def test_dump_ingest_writes_each_piece_once(spark, tmp_path):
    # Made-up dump lines for the test.
    rows = [(1, "Users", '<row Id="1" Reputation="3" UpVotes="1" DownVotes="0" />'),
            (2, "Users", "<users>"),
            (3, "Posts", '<row Id="5" OwnerUserId="1" /><row Id="6" />'),
            (4, "Badges", '<row Id="9" UserId="1" Name="Starter" />'),
            (5, "Badges", '<row Id="9" Name="Starter" />'),
            (6, "Votes", "  ")]
    batches = [[r] for r in rows]
    _run_in_batches(spark, tmp_path, batches, dumps.LINE_SCHEMA,
                    lambda s: dump_ingest.start_dump_ingest(s, str(tmp_path / "tables"),
                                                             str(tmp_path / "checkpoint")))
    tables = dumps.IngestTables(spark, str(tmp_path / "tables"))
    got = {r.dump: tuple(r)[1:] for r in dumps.ingest_counts(tables.records).collect()}
    assert got == {"Users": (2, 1, 1, 0), "Posts": (2, 2, 0, 0), "Badges": (2, 1, 0, 1),
                   "Votes": (0, 0, 0, 0)}
    assert tables.read("posts").count() == 2
    assert tables.read("quarantine").filter(F.col("reason") == "not_a_row").count() == 1


def test_replayed_batch_is_not_applied_twice(spark, tmp_path):
    table = counters.post_counts_table(spark, str(tmp_path / "table"))
    batches = [[(5, 2), (7, 1)], [(5, 3)], [(5, 3)], [(6, 1)]]
    for batch_id, rows in zip((0, 1, 1, 2), batches):
        table.write(spark.createDataFrame(rows, counters.POST_COUNTS_SCHEMA), "query", batch_id)
    assert sorted(map(tuple, table.read().collect())) == [(5, 3), (6, 1), (7, 1)]
    assert sorted(map(tuple, table.read(before=1).collect())) == [(5, 2), (7, 1)]


def test_a_batch_writes_only_the_rows_it_changed(spark, tmp_path):
    schema = "post_id bigint, owner_user_id bigint"
    batches = [[(i, i) for i in range(50)], [(60, 5)], [(61, 5), (62, None)], [(63, 99)]]
    _run_in_batches(spark, tmp_path, batches, schema, lambda s: counters.start_post_counts(
        s, str(tmp_path / "table"), str(tmp_path / "checkpoint")))
    written = spark.read.parquet(str(tmp_path / "table")).groupBy("batch_id").count().collect()
    assert sorted(r["count"] for r in written) == [1, 1, 1, 50]


def test_new_checkpoint_on_an_old_table_is_refused(spark, tmp_path):
    schema = "post_id bigint, owner_user_id bigint"
    spark.createDataFrame([(1, 5), (2, 5)], schema).write.parquet(str(tmp_path / "feed"))

    def run(checkpoint):
        source = spark.readStream.schema(schema).parquet(str(tmp_path / "feed"))
        counters.start_post_counts(source, str(tmp_path / "table"),
                                   str(tmp_path / checkpoint)).awaitTermination()

    run("first")
    with pytest.raises(Exception, match=ForeignCheckpoint.__name__):
        run("second")
    got = counters.post_counts_table(spark, str(tmp_path / "table")).read()
    assert list(map(tuple, got.collect())) == [(5, 2)]


def test_profiles_count_copies_across_batches_once(spark, tmp_path):
    # Made-up members, posts and awards; the second batch repeats rows of the first.
    catalog = spark.createDataFrame(CATALOG, CATALOG_SCHEMA)
    feeds = {
        "members": ("user_id bigint, reputation bigint, up_votes bigint, down_votes bigint",
                    [[(1, 90, 4, 1), (2, 5, 0, 0)], [(1, 90, 4, 1)]]),
        "posts": ("post_id bigint, owner_user_id bigint", [[(1, 1)], [(2, 1), (3, 2)]]),
        "awards": (AWARD_SCHEMA, [[(1, 1, "Sage")], [(1, 1, "Sage"), (2, 1, "Asker")]]),
    }
    for phase in (0, 1):
        sources = {}
        for name, (schema, batches) in feeds.items():
            spark.createDataFrame(batches[phase], schema).write.parquet(
                str(tmp_path / name / f"p{phase}"))
            sources[name] = spark.readStream.schema(schema).parquet(str(tmp_path / name / "*"))
        counters.start_profiles(
            sources["members"], sources["posts"], sources["awards"], catalog,
            str(tmp_path / "table"), str(tmp_path / "checkpoint")).awaitTermination()
    got = counters.profiles_table(spark, str(tmp_path / "table")).read().collect()
    assert [r.asDict() for r in got] == [{
        "user_id": 1, "reputation": 90, "up_votes": 4, "down_votes": 1, "q_bronze": 0,
        "q_silver": 1, "q_gold": 0, "a_bronze": 0, "a_silver": 0, "a_gold": 1, "post_count": 2,
        "post_ratio": 45}]
