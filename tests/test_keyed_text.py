"""Keyed text layouts: exact spellings and round trips through text folders."""

import pytest

from podium.sources import catalog_text, keyed_text, sinks

COUNTS = [(1, 3, 1, 0, 1, 0, 0), (3, 1, 0, 0, 0, 0, 0), (-1, 0, 0, 0, 1, 0, 0)]
COUNT_SCHEMA = ("user_id bigint, q_bronze bigint, q_silver bigint, q_gold bigint, "
                "a_bronze bigint, a_silver bigint, a_gold bigint")


def test_spellings(spark):
    df = spark.createDataFrame(COUNTS[:2], COUNT_SCHEMA)
    quoted = sorted(r.line for r in keyed_text.badge_count_lines(df).collect())
    assert quoted[0] == ('(UserId="1",Questions={Bronze="3" Silver="1" Gold="0"} '
                         'Answers={Bronze="1" Silver="0" Gold="0"})')
    live = sorted(r.line for r in keyed_text.badge_count_live_lines(df).collect())
    assert live[1] == ('(UserId="3",Questions={Bronze=1 Silver=0 Gold=0} '
                       'Answers={Bronze=0 Silver=0 Gold=0})')
    words = sorted(r.line for r in keyed_text.badge_count_word_lines(df).collect())
    assert words[0] == ('(UserId="1",Questions Bronze 3 Questions Silver 1 Questions Gold 0 '
                        'Answers Bronze 1 Answers Silver 0 Answers Gold 0)')


def test_badge_counts_round_trip_in_every_spelling(spark, tmp_path):
    df = spark.createDataFrame(COUNTS, COUNT_SCHEMA)
    lines = (keyed_text.badge_count_lines(df.filter("user_id = 1"))
             .unionByName(keyed_text.badge_count_live_lines(df.filter("user_id = 3")))
             .unionByName(keyed_text.badge_count_word_lines(df.filter("user_id = -1"))))
    extra = spark.createDataFrame([('(UserId=BASECASE,Questions Bronze 0)',), ("",)], "line string")
    lines.unionByName(extra).write.text(str(tmp_path / "counts"))
    back = keyed_text.read_badge_counts(spark, str(tmp_path / "counts"))
    assert sorted(tuple(r) for r in back.collect()) == sorted(COUNTS)


def test_post_counts_skip_the_sentinel(spark, tmp_path):
    df = spark.createDataFrame([(1, 3), (-1, 7)], "user_id bigint, post_count bigint")
    sentinel = spark.createDataFrame([('(AccountId Missing,PostCount="5")',)], "line string")
    keyed_text.post_count_lines(df).unionByName(sentinel).write.text(str(tmp_path / "posts"))
    back = keyed_text.read_post_counts(spark, str(tmp_path / "posts"))
    assert sorted(tuple(r) for r in back.collect()) == [(-1, 7), (1, 3)]


def test_profiles_round_trip_and_skip_short_lines(spark, tmp_path):
    row = (1, 101, 10, 2, 3, 1, 0, 1, 0, 0, 3, 33)
    negative = (-1, 1, 10, 40, 0, 0, 0, 1, 0, 0, 1, 1)
    schema = ", ".join(f"{c} bigint" for c in [
        "user_id", "reputation", "up_votes", "down_votes", "q_bronze", "q_silver", "q_gold",
        "a_bronze", "a_silver", "a_gold", "post_count", "post_ratio"])
    df = spark.createDataFrame([row, negative], schema)
    line = keyed_text.profile_lines(df.filter("user_id = 1")).first().line
    assert line == ('(UserId="1",Reputation="101" UpVotes="10" DownVotes="2" '
                    'Questions={Bronze="3" Silver="1" Gold="0"} '
                    'Answers={Bronze="1" Silver="0" Gold="0"} PostCount="3" PostRatio="33")')
    short = spark.createDataFrame([('(UserId="5",Reputation="1")',)], "line string")
    keyed_text.profile_lines(df).unionByName(short).write.text(str(tmp_path / "profiles"))
    back = keyed_text.read_profiles(spark, str(tmp_path / "profiles"))
    assert sorted(tuple(r) for r in back.collect()) == sorted([row, negative])


def test_catalog_text_last_entry_wins(spark, tmp_path):
    path = tmp_path / "catalog.xml"
    path.write_text(
        '<?xml version="1.0" encoding="utf-8"?>\n'
        '<row Id="1" Name="Starter" Type="0" Colour="1">\n'
        '<row Id="2" Name="Helper" Type="1" Colour="2">\n'
        '<row Id="3" Name="Starter" Type="0" Colour="3">\n'
        '<row Id="4" Name="Drifter" Type="0" Colour="-1">\n'
    )
    got = sorted(tuple(r) for r in catalog_text.read_catalog_text(spark, str(path)).collect())
    assert got == [(2, "Helper", 1, 2), (3, "Starter", 0, 3), (4, "Drifter", 0, -1)]


def test_carriage_returns_survive_and_line_feeds_are_refused(spark, tmp_path):
    # Made-up badge names with stray control characters.
    names = spark.createDataFrame([("Lamp\rlighter",), ("Plain\r",)], "line string")
    back = sinks.write_text_lines(names, str(tmp_path / "kept"))
    assert sorted(r.line for r in back.collect()) == ["Lamp\rlighter", "Plain\r"]
    with pytest.raises(Exception, match="line feed"):
        sinks.write_text_lines(spark.createDataFrame([("two\nlines",)], "line string"),
                               str(tmp_path / "refused"))
