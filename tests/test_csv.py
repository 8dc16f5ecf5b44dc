"""CSV dumps survive the landing trip; landed lines parse or are quarantined."""

import datetime as dt
import gzip

import pytest

from starload.plans.ingest import ingest_landed
from starload.sources.csv import csv_lines, export_csv, parse_landed_lines, parse_value, read_csv_typed, split_parsed
from starload.sources.tables import read_or_empty
from starload.spec import FeedSpec

FEED = FeedSpec(
    "V_TEST",
    ("ID", "NAME", "FLAG_FLG", "TS", "AMOUNT", "QTY"),
    (("ID", "bigint"), ("NAME", "string"), ("FLAG", "boolean"), ("TS", "timestamp_ntz"), ("AMOUNT", "double"),
     ("QTY", "bigint")),
    (("NAME", 12),),
    rounded=("QTY",),
)

# made-up names exercising quoting, blanks, case and non-ASCII letters
ROWS = [
    (1, 'Ñandú, "Sur"', True, dt.datetime(2025, 6, 1, 9, 13, 59), 13.58, 2),
    (2, "  padded  ", False, dt.datetime(2025, 6, 1, 0, 0, 0, 123456), -0.5, -2),
    (None, None, None, None, None, None),
    (4, "łódź", True, dt.datetime(2025, 6, 2), 1e7, 0),
]
DDL = "ID bigint, NAME string, FLAG boolean, TS timestamp_ntz, AMOUNT double, QTY bigint"


def test_round_trip(spark, tmp_path):
    df = spark.createDataFrame(ROWS, DDL)
    path = export_csv(df.repartition(2), str(tmp_path / "dump"), FEED.header)
    back = read_csv_typed(spark, path, FEED)
    assert back.where("_bad").count() == 0
    assert sorted(map(tuple, back.drop("_bad").collect()), key=str) == sorted(ROWS, key=str)
    for f in (tmp_path / "dump").glob("*.csv"):
        text = f.read_text(encoding="utf-8")
        if text:
            assert text.splitlines()[0] == ",".join(FEED.header)


def test_line_format(spark):
    df = spark.createDataFrame(ROWS, DDL)
    lines = sorted(r[0] for r in df.select(csv_lines(df)).collect())
    assert '1,"Ñandú, ""Sur""",1,2025-06-01 09:13:59,13.58,2' in lines
    assert '2,"  padded  ",0,2025-06-01 00:00:00.123456,-0.5,-2' in lines
    assert ",,,,," in lines


def test_landed_lines(spark):
    header = ",".join(FEED.header)
    # made-up landed lines: good, decimal integers, BOM, CR, blank, and broken ones
    lines = [
        ("f/a.csv", 1, "﻿" + header),
        ("f/a.csv", 2, '1,"a, b",1,2025-06-01 10:00:00,2.5,1.0'),
        ("f/a.csv", 3, "2,x,0,2025-06-01 10:00:00,3,2.5\r"),
        ("f/a.csv", 4, ""),
        ("f/a.csv", 5, "3,y,1,2025-06-01 10:00:00,3"),
        ("f/a.csv", 6, "10O,y,1,2025-06-01 10:00:00,3,1"),
        ("f/a.csv", 7, '4,"much too long a name",1,2025-06-01 10:00:00,3,1'),
        ("f/a.csv", 8, ",,,,,"),
        ("f/a.csv", 9, '5,"open,1,2025-06-01 10:00:00,3,1'),
        ("f/a.csv", 10, "6,z,1,2025-06-01 10:00:00,3,-1.5"),
    ]
    df = spark.createDataFrame(lines, "FILE_NAME string, LINE_NO long, LINE string")
    good, bad = split_parsed(parse_landed_lines(df, FEED))
    got = {r.LINE_NO: r for r in good.collect()}
    assert sorted(got) == [2, 3, 8, 10]
    assert got[2].NAME == "a, b" and got[2].FLAG is True and got[2].QTY == 1
    assert got[3].QTY == 3 and got[10].QTY == -2
    assert got[8].ID is None and got[8].NAME is None
    assert sorted(r.LINE_NO for r in bad.collect()) == [5, 6, 7, 9]


def test_landed_lines_with_long_fields_and_odd_numbers(spark):
    # made-up lines: a very long quoted field, a type suffix, and an almost integral id
    lines = [
        ("f/a.csv", 2, '1,"' + "x" * 200_000 + '",1,2025-06-01 10:00:00,3,1'),
        ("f/a.csv", 3, "1.00000000001,y,1,2025-06-01 10:00:00,3,1"),
        ("f/a.csv", 4, "1,y,1,2025-06-01 10:00:00,3.5d,1"),
        ("f/a.csv", 5, "1.0,y,1,2025-06-01 10:00:00,3.5,1"),
    ]
    df = spark.createDataFrame(lines, "FILE_NAME string, LINE_NO long, LINE string")
    good, bad = split_parsed(parse_landed_lines(df, FEED))
    assert [r.LINE_NO for r in good.collect()] == [5]
    assert sorted(r.LINE_NO for r in bad.collect()) == [2, 3, 4]


def test_numbers_are_read_in_every_spelling(spark):
    # made-up fields: (text, as an integer, as a decimal number), None where it does not parse
    fields = [
        ("7", 7, 7.0), ("-7", -7, -7.0), ("007", 7, 7.0), ("+7", 7, 7.0), (" 7 ", 7, 7.0), ("7.0", 7, 7.0), ("7.5", None, 7.5),
        (".5", None, 0.5), ("1e3", None, 1000.0), ("9223372036854775807", 2**63 - 1, float(2**63)), ("9223372036854775808", None, float(2**63)),
        ("", None, None), ("-", None, None), ("7-", None, None), ("1.2.3", None, None), (".", None, None), ("7d", None, None), ("NaN", None, None),
    ]
    df = spark.createDataFrame([(text,) for text, _, _ in fields], "t string")
    (whole, bad), (real, bad_real) = parse_value(df.t, "bigint"), parse_value(df.t, "double")
    got = df.select("t", whole, real, bad, bad_real).collect()
    assert [tuple(r) for r in got] == [(t, i, d, i is None, d is None) for t, i, d in fields]


def test_unreadable_table_is_not_an_empty_one(spark, tmp_path):
    assert read_or_empty(spark, str(tmp_path / "absent"), "A long").count() == 0
    (tmp_path / "broken").mkdir()
    (tmp_path / "broken" / "part-0.parquet").write_text("not parquet")
    with pytest.raises(Exception):
        read_or_empty(spark, str(tmp_path / "broken"), "A long").count()


def test_dump_keeps_line_breaks(spark, tmp_path):
    rows = [
        (1, "two\nlines"), (2, 'a "b", c'), (3, None), (4, " blank "), (5, ""), (6, "a\rb, c"), (7, "end\r"), (8, '"'), (9, '""'),
        (10, "a\u2028b, c"), (11, "\u2028"), (12, "\u0085"),
    ]
    feed = FeedSpec("t", ("ID", "NAME"), (("ID", "bigint"), ("NAME", "string")))
    df = spark.createDataFrame(rows, "ID long, NAME string").repartition(2)
    path = export_csv(df, str(tmp_path / "dump"), feed.header)
    assert all(p.read_text().startswith("ID,NAME\n") for p in (tmp_path / "dump").glob("part-*"))
    assert sorted(tuple(r) for r in read_csv_typed(spark, path, feed).select("ID", "NAME").collect()) == rows


def test_landed_lines_keep_empty_text_and_unusual_breaks(spark, tmp_path):
    feed = FeedSpec("V_T", ("ID", "NAME"), (("ID", "bigint"), ("NAME", "string")))
    texts = {2: "", 3: None, 4: "a\rb", 5: "a\u2028b", 6: 'say "x"', 7: "\x85"}
    lines = [("v_t/a.csv", n, f"{n}," + ("" if t is None else '"' + t.replace('"', '""') + '"')) for n, t in texts.items()]
    lines += [("v_t/a.csv", 1, "ID,NAME"), ("v_t/a.csv", 8, "x,y"), ("other/a.csv", 2, "1,2")]
    good, bad = ingest_landed(spark.createDataFrame(lines, "FILE_NAME string, LINE_NO long, LINE string"), feed, str(tmp_path))
    assert {r.LINE_NO: r.NAME for r in good.collect()} == texts
    assert [tuple(r) for r in bad.collect()] == [("v_t/a.csv", 8, "x,y", "value does not fit the schema")]


def test_one_file_is_read_by_several_tasks(spark, tmp_path):
    # made-up texts: line breaks, quotes and header-like lines inside quoted text
    texts = ["plain", "two\nlines", 'a "b",\n\n"c"', "", None, "\n", '"\n"', "x" * 300 + "\n" + "y" * 300, "a\rb", "ID,NAME\n1,x"]
    rows = [(i, texts[i % len(texts)]) for i in range(400)]
    feed = FeedSpec("t", ("ID", "NAME"), (("ID", "bigint"), ("NAME", "string")))
    path = export_csv(spark.createDataFrame(rows, "ID long, NAME string").coalesce(1), str(tmp_path / "dump"), feed.header)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in ("97", "1000", before):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            n_tasks = spark.read.text(path).rdd.getNumPartitions()
            assert (n_tasks > 4) == (size != before)
            back = read_csv_typed(spark, path, feed, split_files=True)
            assert sorted(map(tuple, back.collect())) == [(i, t, False) for i, t in rows]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_split_files_with_broken_records(spark, tmp_path):
    feed = FeedSpec("t", ("ID", "NAME"), (("ID", "bigint"), ("NAME", "string")))
    (tmp_path / "a.csv").write_text('ID,NAME\n1,x\n2\n3,x,y\n\nz,x\n4,"q"r"s"\n5,"end"')
    rows = read_csv_typed(spark, str(tmp_path / "a.csv"), feed, split_files=True).collect()
    assert sorted((r["ID"], r["NAME"]) for r in rows if not r["_bad"]) == [(1, "x"), (5, "end")]
    assert len(rows) == 6
    (tmp_path / "b.csv").write_text('ID,NAME\n1,"x\n2,y\n')
    with pytest.raises(Exception, match="do not balance"):
        read_csv_typed(spark, str(tmp_path / "b.csv"), feed, split_files=True).collect()


def test_dump_of_one_task_has_several_headed_files(spark, tmp_path):
    feed = FeedSpec("V_A", ("ID", "NAME"), (("ID", "bigint"), ("NAME", "string")))
    df = spark.range(25).selectExpr("id AS ID", "concat('a\n', id) AS NAME").coalesce(1)
    path = export_csv(df, str(tmp_path / "dump"), feed.header, compression="gzip", file_rows=10)
    files = [gzip.decompress(p.read_bytes()).decode() for p in (tmp_path / "dump").glob("part-*")]
    assert sorted(f.count("a\n") for f in files) == [5, 10, 10]
    assert all(f.startswith("ID,NAME\n") and f.count("ID,NAME\n") == 1 for f in files)
    back = read_csv_typed(spark, path, feed).collect()
    assert sorted((r["ID"], r["NAME"], r["_bad"]) for r in back) == [(i, f"a\n{i}", False) for i in range(25)]
