"""Cutting and loading raw dump lines, with the awkward rows real dumps hold."""

from podium.sources import dumps

# Made-up dump lines for the test, covering every kind of piece.
LINES = [
    (1, "Users", '<?xml version="1.0" encoding="utf-8"?>'),
    (2, "Users", "<users>"),
    (3, "Users", '  <row Id="-1" Reputation="1" UpVotes="10" DownVotes="40" AccountId="-1" />'),
    (4, "Users", ""),
    (5, "Users", '  <row AccountId="9" DownVotes="2" UpVotes="10" Reputation="101" Id="1" />\r'),
    (6, "Users", '  <row Id="2" Reputation="5k" UpVotes="1" DownVotes="0" />'),
    (7, "Users", '  <row Reputation="3" UpVotes="1" DownVotes="0" AccountId="12" />'),
    (8, "Users", '  <row Id="3" Reputation="7" UpVotes="0" DownVotes="5" /><row Id="4" '
                 'Reputation="2500" UpVotes="150" DownVotes="1" />'),
    (9, "Users", '  <row Id="5" Reputation="9" UpVotes="" DownVotes="0" />'),
    (10, "Users", "   "),
    (11, "Users", '  <row Id="99999999999999999999" Reputation="1" UpVotes="1" DownVotes="1" />'),
    (12, "Users", "</users>\r"),
    (20, "Posts", '  <row Id="10" PostTypeId="1" OwnerUserId="1" Body="a &lt;b&gt;" />'),
    (21, "Posts", '  <row Id="11" PostTypeId="2" Body="x" OwnerDisplayName="guest" />'),
    (22, "Posts", '  <row Id="12" LastEditorUserId="4" Body="multi\nline" OwnerUserId="-1" />'),
    (23, "Posts", '  <row Id="13" OwnerUserId="abc" />'),
    (30, "Badges", '  <row Id="100" UserId="1" Name="Starter" Date="2014-01-01T00:00:00.000" />'),
    (31, "Badges", '  <row Id="101" UserId="1" Name="Q &amp; A" Date="2014-01-01T00:00:00.000" />'),
    (32, "Badges", '  <row Id="102" Name="Starter" Date="2014-01-01T00:00:00.000" />'),
    (33, "Badges", '  <row Id="103" UserId="2" Date="2014-01-01T00:00:00.000" />'),
    (34, "Badges", "<badges>"),
]


def lines(spark):
    return spark.createDataFrame(LINES, dumps.LINE_SCHEMA)


def test_split_keeps_every_non_blank_piece(spark):
    pieces = {(r.line_id, r.record_no): r.record for r in dumps.split_records(lines(spark)).collect()}
    assert pieces[(5, 1)].startswith("  <row AccountId")
    assert (5, 2) not in pieces  # a lone carriage return is blank
    assert pieces[(12, 1)] == "</users>\r"
    assert (8, 2) in pieces and pieces[(8, 2)].startswith("<row Id=\"4\"")
    assert (4, 1) not in pieces and (10, 1) not in pieces
    # Badges lines are cut at every '>', so the closing '/' stays with the record.
    assert pieces[(30, 1)].endswith('" /')
    for line_id, dump, text in LINES:
        mark = ">" if dump == "Badges" else "/>"
        kept = [v for (lid, _), v in sorted(pieces.items()) if lid == line_id]
        assert [p for p in text.split(mark) if p.strip()] == kept


def test_members_by_attribute_name(spark):
    got = {r.user_id: (r.reputation, r.up_votes, r.down_votes)
           for r in dumps.load_member_dump(lines(spark)).collect()}
    assert got == {-1: (1, 10, 40), 1: (101, 10, 2), 3: (7, 0, 5), 4: (2500, 150, 1)}


def test_posts_with_and_without_owner(spark):
    got = {r.line_id: r.owner_user_id for r in dumps.load_post_dump(lines(spark)).collect()}
    assert got == {20: 1, 21: None, 22: -1}


def test_awards_keep_names_as_written(spark):
    got = sorted((r.user_id, r.name) for r in dumps.load_award_dump(lines(spark)).collect())
    assert got == [(1, "Q &amp; A"), (1, "Starter")]


def test_rejects_and_loaded_rows_cover_all_pieces(spark):
    df = lines(spark)
    rejects = {(r.line_id, r.record_no): r.reason for r in dumps.quarantine_rejects(df).collect()}
    assert rejects[(1, 1)] == "not_a_row" and rejects[(12, 1)] == "not_a_row"
    assert rejects[(6, 1)] == "bad_attribute"      # non-numeric reputation
    assert rejects[(7, 1)] == "bad_attribute"      # AccountId is not Id
    assert rejects[(9, 1)] == "bad_attribute"      # empty value
    assert rejects[(11, 1)] == "bad_attribute"     # beyond 64 bits
    assert rejects[(23, 1)] == "bad_attribute"
    assert rejects[(32, 1)] == "bad_attribute" and rejects[(33, 1)] == "bad_attribute"
    counts = {r.dump: (r.pieces, r.loaded, r.not_a_row, r.bad_attribute)
              for r in dumps.ingest_counts(dumps.parse_records(dumps.split_records(df))).collect()}
    for pieces, loaded, not_a_row, bad in counts.values():
        assert loaded + not_a_row + bad == pieces
    assert counts["Users"][1] == 4


def test_first_record_per_user_wins(spark):
    rows = [(1, "Users", '<row Id="7" Reputation="1" UpVotes="0" DownVotes="0" />'
                         '<row Id="7" Reputation="2" UpVotes="0" DownVotes="0" />'),
            (0, "Users", '<row Id="8" Reputation="3" UpVotes="0" DownVotes="0" />'),
            (2, "Users", '<row Id="8" Reputation="4" UpVotes="0" DownVotes="0" />')]
    df = spark.createDataFrame(rows, dumps.LINE_SCHEMA)
    got = {r.user_id: r.reputation for r in dumps.first_user_rows(dumps.load_member_dump(df)).collect()}
    assert got == {7: 1, 8: 3}


def test_text_dump_is_read_in_splits_in_file_order(spark, tmp_path):
    # Made-up users; the empty lines and the repeated id test the order of lines.
    text = ["<users>", "", ""] + [
        f'  <row Id="{i % 500}" Reputation="{i}" UpVotes="0" DownVotes="0" />\r' for i in range(2000)
    ] + ["", "</users>"]
    path = tmp_path / "Users.xml"
    path.write_bytes("\n".join(text).encode())
    saved = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        df = dumps.read_dump_text(spark, str(path), "Users")
        assert df.rdd.getNumPartitions() > 4
        assert [r.line for r in df.orderBy("line_id").collect()] == text
        assert df.select("line_id").distinct().count() == len(text)
        firsts = dumps.first_user_rows(dumps.load_member_dump(df)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", saved)
    assert {r.user_id: r.reputation for r in firsts} == {i: i for i in range(500)}


def test_ingest_reports_a_dump_of_blank_lines(spark, tmp_path):
    df = lines(spark).unionByName(spark.createDataFrame([(90, "Votes", " ")], dumps.LINE_SCHEMA))
    counts = dumps.ingest_counts(dumps.ingest(df, str(tmp_path / "out")).records).collect()
    got = {r.dump: tuple(r)[1:] for r in counts}
    direct = dumps.ingest_counts(dumps.parse_records(dumps.split_records(df))).collect()
    assert got == {r.dump: tuple(r)[1:] for r in direct} | {"Votes": (0, 0, 0, 0)}
