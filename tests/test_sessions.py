"""Streamed activity sessions against sessions of all rows in order (all rows are made up)."""

import datetime as dt
import random

from podium.streaming import sessions

PAUSE = dt.timedelta(days=30)


def expected_sessions(posts, awards):
    activities = [(user, at, 1, 0) for user, at in posts if user is not None]
    activities += [(user, at, 0, 1) for _, user, at in set(awards)]
    found = []
    for user, at, post, award in sorted(activities):
        if found and found[-1][0] == user and at - found[-1][2] <= PAUSE:
            last = found[-1]
            found[-1] = (user, last[1], at, last[3] + post, last[4] + award)
        else:
            found.append((user, at, at, post, award))
    return found


def test_late_and_repeated_rows_in_any_order(spark, tmp_path):
    rng = random.Random(11)
    start = dt.datetime(2020, 1, 1, 23, 59, 59, 999_999)
    moment = lambda: start + rng.randrange(40) * PAUSE / 2 + dt.timedelta(microseconds=rng.choice([0, 0, 1]))
    posts = [(rng.choice([-1, -1, 1, 2, None]), moment()) for _ in range(60)]
    awards = [(i, rng.choice([-1, 1, 3]), moment()) for i in range(30)]
    awards += rng.sample(awards, 8)
    rng.shuffle(awards)
    schemas = {"posts": "owner_user_id long, creation_date timestamp", "awards": "award_id long, user_id long, date timestamp"}
    for phase in range(2):  # the query stops and restarts between the phases
        sources = {}
        for name, rows in (("posts", posts), ("awards", awards)):
            half = len(rows) // 2
            for part in range(2):
                chunk = rows[phase * half:][: half] if phase == 0 else rows[half:]
                spark.createDataFrame(chunk[part::2], schemas[name]).coalesce(1).write.parquet(
                    str(tmp_path / name / f"{phase}-{part}"))
            sources[name] = spark.readStream.schema(schemas[name]).option("maxFilesPerTrigger", 1).parquet(
                str(tmp_path / name / "*"))
        query = sessions.start_activity_sessions(
            sources["posts"], sources["awards"], str(tmp_path / "table"), str(tmp_path / "checkpoint"))
        query.awaitTermination()
        assert query.exception() is None
    found = sessions.read_sessions(spark, str(tmp_path / "table")).collect()
    assert sorted(tuple(r) for r in found) == expected_sessions(posts, awards)
