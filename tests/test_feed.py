"""The CSV feed reader against Python's csv module, on lines built here."""

from __future__ import annotations

import csv
import io
import os

from cohort_release.plans import ingest
from cohort_release.runtime import new_work_dir
from cohort_release.sources import feed, tables
from tests.conftest import data_root

HEADER = "organization_id,professional_id,professional_cohort,ts,event_type"

# Made-up upload files for the test: quoting, empty fields, ragged lines, a bad header.
FILES = {
    "good.csv": [HEADER, 'o1,p1,2020-01-01,2024-06-01T10:00:00,message_sent',
                 '"o,2","p ""x""",2020-02-01,2024-06-02T11:00:00," spaced "', '', 'o3,,2020-03-01,2024-06-03T12:00:00,\r'],
    "reordered.csv": ["ts,event_type,organization_id,professional_id,professional_cohort,channel",
                      "2024-06-04T00:00:00,feedback_sent,o4,p4,2021-01-01,web"],
    "ragged.csv": [HEADER, "o5,p5,2020-01-01,2024-06-05T00:00:00", "o6,p6,2020-01-01,2024-06-06T00:00:00,x"],
    "badcell.csv": [HEADER, "o7,p7,2020-13-45,2024-02-30T00:00:00,x", "o9,p9,2019-1-1,2024-02-01T00:00:00,x"],
    "missing.csv": ["organization_id,professional_id,cohort_of_professional,ts,event_type",
                    "o8,p8,2020,2024-01-01T00:00:00,x"],
    "missing_bad.csv": ["organization_id,professional_id,cohort_of_professional,ts,event_type", "o8,p8,2020,2024,x"],
}


def lines_df(spark):
    rows = [(name, i + 1, line) for name, lines in FILES.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "source_file string, line_no long, line string")


def python_rows(name):
    lines = FILES[name]
    header = lines[0].rstrip("\r").split(",")
    out = {}
    for number, line in enumerate(lines[1:], start=2):
        text = line[:-1] if line.endswith("\r") else line
        if text == "":
            continue
        fields = next(csv.reader(io.StringIO(text)))
        if len(fields) != len(header):
            continue
        cells = dict(zip(header, fields))
        out[number] = tuple(cells[c] for c in ("organization_id", "professional_id", "professional_cohort", "ts",
                                               "event_type"))
    return out


def test_scan_matches_python_csv(spark):
    got = {}
    for r in feed.scan_event_csv(lines_df(spark)).collect():
        got[(r["source_file"], r["line_no"])] = tuple(r[c] for c in ("organization_id", "professional_id",
                                                                    "professional_cohort", "ts", "event_type"))
    expected = {}
    for name in ("good.csv", "reordered.csv", "ragged.csv", "badcell.csv"):
        for number, cells in python_rows(name).items():
            expected[(name, number)] = cells
    assert got == expected


def test_file_outcomes(spark):
    got = {r["source_file"]: (r["outcome"], r["failing_columns"]) for r in feed.parse_event_files(lines_df(spark)).collect()}
    assert got == {
        "good.csv": ("ok", []),
        "reordered.csv": ("ok", []),
        "ragged.csv": ("malformed_line", []),
        "badcell.csv": ("bad_cell", ["professional_cohort", "ts"]),
        "missing.csv": ("missing_columns", []),
        "missing_bad.csv": ("bad_cell", ["ts"]),
    }


def test_restarted_ingest_lands_every_file_once(spark):
    folder = os.path.join(data_root(), "sf0.001")
    lines = tables.feed_lines(spark, folder)
    whole = ingest.ingest_event_feed(lines, ingest.FeedTable(spark, new_work_dir(spark, "t-feed"))).events()
    table = ingest.FeedTable(spark, new_work_dir(spark, "t-feed-restart"))
    ingest.ingest_event_feed(lines, table, max_files=2)
    # An interrupted batch: events written, no commit record.
    pending = ingest.pending_files(lines, table).orderBy("source_file").limit(1)
    chosen = lines.join(pending, "source_file", "left_semi")
    feed.typed_feed_events(feed.classify_lines(chosen)).write.partitionBy("event_date").parquet(
        f"{table.root}/events/batch=interrupted"
    )
    while not ingest.pending_files(lines, table).isEmpty():
        ingest.ingest_event_feed(lines, table, max_files=8)
    ingest.ingest_event_feed(lines, table)
    assert sorted(table.events().collect()) == sorted(whole.collect())
    assert table.quarantine().count() + table.events().count() == feed.classify_lines(lines).count()


def test_split_fields_inverts_python_csv_writer(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st
    from pyspark.sql import functions as F

    field = st.text(alphabet='ab ,"xé', max_size=6)

    @settings(max_examples=10, deadline=None)
    @given(st.lists(st.lists(field, min_size=1, max_size=5), min_size=1, max_size=25))
    def check(rows):
        lines = []
        for fields in rows:
            buffer = io.StringIO()
            csv.writer(buffer, lineterminator="").writerow(fields)
            lines.append(buffer.getvalue())
        df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i long, line string")
        got = {r["i"]: r["f"] for r in df.select("i", feed.split_fields(F.col("line")).alias("f")).collect()}
        for i, fields in enumerate(rows):
            assert got[i] == fields, (lines[i], got[i], fields)

    check()


def test_reloading_the_log_replaces_instead_of_doubling(spark):
    from cohort_release.operators import validation

    folder = os.path.join(data_root(), "sf0.001")
    raw = tables.activity_log(spark, folder)
    table = ingest.ActivityTable(spark, new_work_dir(spark, "t-activity"))
    table.load(raw)
    first = table.events().count()
    table.load(raw)
    assert table.events().count() == first == validation.valid_events(raw).count()
    assert table.quarantine().count() + first == raw.count()


def test_long_quoted_cells_are_read_whole(spark):
    text, quotes = "x, " * 33_000 + "y", '""' * 50_000
    lines = spark.createDataFrame([(f'a,"{text}",b,"{quotes}"',)], "line string")
    assert lines.select(feed.split_fields(lines.line)).first()[0] == ["a", text, "b", '"' * 50_000]
