"""Dumps spread over text files: numbering, line ends and what each table holds (all records are made up)."""

import re

import pytest

from podium.sources import dump_files, dumps


def write_parts(folder, data, cuts):
    """Write ``data`` as files that are cut after whole lines near ``cuts``; one is empty."""
    folder.mkdir()
    (folder / "part-00.xml").write_bytes(b"")
    at = 0
    for k, cut in enumerate([*cuts, len(data)], 1):
        end = len(data) if cut >= len(data) else data.index(b"\n", cut) + 1
        (folder / f"part-{k:02d}.xml").write_bytes(data[at:end])
        at = end
    return str(folder)


def expected(data, mark):
    lines = re.split(b"\r?\n", data)
    pieces = [piece.decode() for line in lines for piece in line.split(mark) if piece.strip()]
    return list(enumerate(pieces, 1))


def test_records_are_numbered_through_all_files_and_splits(spark, tmp_path):
    text = ["<users>", "", "  \t"] + [
        f'  <row Id="{i}" Reputation="{i * 3}" UpVotes="0" DownVotes="-1" />' * (1 + i % 3) + "\r" * (i % 2)
        for i in range(1500)
    ] + ["a\rb", "</users>"]
    data = "\n".join(text).encode()
    saved = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        for name, cuts in (("whole", []), ("parts", [900, 40_000, 41_000])):
            path = write_parts(tmp_path / name, data, cuts)
            pieces = dump_files.read_pieces(spark, path, "Users")
            assert pieces.select("file", "split").distinct().count() > len(cuts) + 4
            found = dump_files.numbered(pieces).select("record_no", "record").collect()
            assert sorted(tuple(r) for r in found) == expected(data, b"/>")
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", saved)


def test_tables_and_quarantine_keep_every_record(spark, tmp_path):
    posts = b'<posts>\n<row Id="1" OwnerUserId="5" /><row Id="2" />\r\n<row OwnerUserId="x" />\n'
    badges = b'<badges>\n<row UserId="5" Name="Kind" />\n<row Name="Kind" />'
    out = str(tmp_path / "tables")
    dump_files.ingest_dump(spark, write_parts(tmp_path / "p", posts, [3]), "Posts", out)
    dump_files.ingest_dump(spark, write_parts(tmp_path / "b", badges, [3]), "Badges", out)
    rows = {tuple(r)[:2] for r in spark.read.parquet(f"{out}/posts").collect()}
    assert rows == {(2, 5), (3, None)}
    assert [tuple(r) for r in spark.read.parquet(f"{out}/awards").collect()] == [(2, 5, "Kind", '<row UserId="5" Name="Kind" /')]
    found = dump_files.ingested_records(spark, out, ("Posts", "Badges")).collect()
    assert sorted((r.dump, r.record_no, r.status) for r in found) == [
        ("Badges", 1, "not_a_row"), ("Badges", 2, "loaded"), ("Badges", 3, "bad_attribute"),
        ("Posts", 1, "not_a_row"), ("Posts", 2, "loaded"), ("Posts", 3, "loaded"), ("Posts", 4, "bad_attribute")]


def test_unknown_dumps_and_loose_folders_are_refused(spark, tmp_path):
    path = write_parts(tmp_path / "p", b"<a>\n<b>\n", [1])
    with pytest.raises(ValueError, match="not a dump"):
        dump_files.ingest_dump(spark, path, "Votes", str(tmp_path / "out"))
    with pytest.raises(ValueError, match="several files"):
        dumps.read_dump_text(spark, path, "Users")
