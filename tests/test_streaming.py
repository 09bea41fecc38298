"""Streams over files that arrive one after another, stopped and resumed."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import functions as F

from cohort_release import jobs
from cohort_release.runtime import new_work_dir
from cohort_release.streaming import feeds

COLUMNS = "organization_id string, professional_id string, professional_cohort string, ts string, " \
          "event_type string, received_at timestamp_ntz, source_file string"


def land(spark, folder, name, rows, order):
    """Write one arrival file (made-up rows) and date it so files are read in arrival order."""
    df = spark.createDataFrame(
        [(o, p, c, ts, e, None, name) for o, p, c, ts, e in rows], COLUMNS
    ).withColumn("received_at", F.lit(f"2024-03-{order:02d} 00:00:00").cast("timestamp_ntz"))
    target = f"{folder}/{name}"
    df.coalesce(1).write.parquet(target)
    for part in os.listdir(target):
        if part.endswith(".parquet"):
            os.rename(f"{target}/{part}", f"{folder}/{name}.parquet")
    stamp = time.time() - 1000 + order
    os.utime(f"{folder}/{name}.parquet", (stamp, stamp))


def events(spark, folder):
    return feeds.event_stream(spark, folder, "*.parquet", files_per_trigger=1)


def test_history_length_resumes_without_double_counting(spark, tmp_path):
    folder = str(tmp_path / "arrivals")
    os.makedirs(folder)
    root = new_work_dir(spark, "t-stream")
    land(spark, folder, "a", [("o1", "p1", "2020-01-01", "2024-01-01T10:00:00", "x"),
                              ("o1", "p1", "2020-01-01", "2024-01-01T11:00:00", "x")], 1)
    land(spark, folder, "b", [("o1", "p2", "2020-01-01", "2024-01-02T10:00:00", "x"),
                              ("o1", "p1", "2020-01-01", "bad time", "x")], 2)
    feeds.stream_history_length(events(spark, folder), root)
    land(spark, folder, "c", [("o1", "p1", "2020-01-01", "2024-01-03T10:00:00", "x")], 3)
    table = feeds.stream_history_length(events(spark, folder), root)
    got = {(r["professional_id"], r["history_length"], str(r["last_ts"])) for r in table.latest(
        feeds.UNIT_HISTORY_SCHEMA).collect()}
    assert got == {("p1", 3, "2024-01-03 10:00:00"), ("p2", 1, "2024-01-02 10:00:00")}


def test_event_feed_appends_each_row_once_across_restarts(spark, tmp_path):
    folder = str(tmp_path / "arrivals")
    os.makedirs(folder)
    root = new_work_dir(spark, "t-feed-stream")
    land(spark, folder, "a", [("o1", "p1", "2020-01-01", "2024-01-01T10:00:00", "x")], 1)
    feeds.stream_event_feed(events(spark, folder), root)
    feeds.stream_event_feed(events(spark, folder), root)
    land(spark, folder, "b", [("o1", "p1", "2020-01-01", "2024-01-01T10:00:00", "x"),
                              (None, "p9", "2020-01-01", "2024-01-01T10:00:00", "x")], 2)
    event_path, quarantine_path = feeds.stream_event_feed(events(spark, folder), root)
    assert spark.read.parquet(event_path).count() == 2
    assert [r["failed_columns"] for r in spark.read.parquet(quarantine_path).collect()] == [["organization_id"]]


def test_watermark_drops_events_two_days_behind(spark, tmp_path):
    folder = str(tmp_path / "arrivals")
    os.makedirs(folder)
    root = new_work_dir(spark, "t-watermark")
    land(spark, folder, "a", [("o1", "p1", "2020-01-01", "2024-01-10T10:00:00", "x")], 1)
    land(spark, folder, "b", [("o1", "p1", "2020-01-01", "2024-01-20T10:00:00", "x")], 2)
    land(spark, folder, "c", [("o1", "p1", "2020-01-01", "2024-01-21T10:00:00", "x")], 3)
    # Arrives two batches after the watermark (Jan 18) passed Jan 12: dropped.
    land(spark, folder, "d", [("o1", "p1", "2020-01-01", "2024-01-12T10:00:00", "x")], 4)
    land(spark, folder, "e", [("o1", "p1", "2020-01-01", "2024-01-30T10:00:00", "x")], 5)
    path = feeds.stream_daily_counts_watermarked(events(spark, folder), root)
    got = {(str(r["event_date"]), r["events"]) for r in spark.read.parquet(path).collect()}
    assert ("2024-01-12", 1) not in got
    assert ("2024-01-10", 1) in got and ("2024-01-20", 1) in got


def test_a_far_future_date_does_not_drop_later_rows(spark, tmp_path):
    folder = str(tmp_path / "arrivals")
    os.makedirs(folder)
    # Made-up arrivals; they come in March 2024, the second one dated 2090.
    for order, ts in enumerate(["2024-03-01T05:00:00", "2090-01-01T05:00:00", "2024-03-02T05:00:00", "2024-03-03T05:00:00", "2024-03-20T05:00:00"], 1):
        land(spark, folder, f"f{order}", [("o1", "p1", "2020-01-01", ts, "x")], order)
    land(spark, folder, "last", [("o1", "p1", "2020-01-01", "2024-03-28T05:00:00", "x")], 29)
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        path = feeds.stream_daily_counts_watermarked(events(spark, folder), new_work_dir(spark, "t-future"))
        got = {(str(r["event_date"]), r["events"]) for r in feeds.daily_counts(spark.read.parquet(path)).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got >= {("2024-03-01", 1), ("2090-01-01", 1), ("2024-03-02", 1), ("2024-03-03", 1)}


def test_compacted_change_log_reads_the_same(spark, tmp_path):
    folder = str(tmp_path / "arrivals")
    os.makedirs(folder)
    root = new_work_dir(spark, "t-compact")
    land(spark, folder, "a", [("o1", "p1", "2020-01-01", "2024-01-01T10:00:00", "x")], 1)
    land(spark, folder, "b", [("o1", "p2", "2020-01-01", "2024-01-02T10:00:00", "x")], 2)
    table = feeds.stream_history_length(events(spark, folder), root)
    table.compact(feeds.UNIT_HISTORY_SCHEMA)
    assert len(table._folders()) == 1
    land(spark, folder, "c", [("o1", "p1", "2020-01-01", "2024-01-05T10:00:00", "x")], 3)
    table = feeds.stream_history_length(events(spark, folder), root)
    assert len(table._folders()) == 2
    got = {(r["professional_id"], r["history_length"]) for r in table.latest(feeds.UNIT_HISTORY_SCHEMA).collect()}
    assert got == {("p1", 2), ("p2", 1)}


# Made-up events, each arriving at the end of March 2024; the first two are late.
LOG = [("o1", "p1", "2020-01-01", "2024-01-01T10:00:00", "x"), ("o1", "p2", "2020-01-01", "2024-01-20T10:00:00", "x"),
       ("o2", "p1", "2020-01-01", "2024-03-30T23:00:00", "x")]


def stored_log(spark, folder, rows, files):
    """The rows as an event log of one file each, in a folder named like the table."""
    log = spark.createDataFrame([(*r, None, "f") for r in rows], COLUMNS)
    log = log.withColumn("received_at", F.lit("2024-03-31 00:00:00").cast("timestamp_ntz"))
    log.repartitionByRange(files, F.desc("ts")).write.parquet(f"{folder}/activity_log.parquet")
    return str(folder)


def test_late_events_of_a_log_in_several_files(spark, tmp_path):
    folder = stored_log(spark, tmp_path, LOG, 3)
    got = {(r["professional_id"], r["lateness_seconds"]) for r in jobs.stream_late_event_report(spark, folder).collect()}
    assert got == {("p1", 7740000), ("p2", 6098400)}
    assert jobs.stream_event_feed(spark, folder).count() == 3


def test_late_event_report_without_late_events(spark, tmp_path):
    report = jobs.stream_late_event_report(spark, stored_log(spark, tmp_path, LOG[2:], 1))
    assert report.count() == 0 and report.columns[-1] == "lateness_seconds"


@pytest.mark.parametrize("files", [1, 3, 20])
def test_daily_counts_of_a_log_in_several_files(spark, tmp_path, files):
    rows = [(o, p, c, f"2024-03-{day:02d}T10:00:00", e) for day in range(1, 29) for o, p, c, _, e in LOG[:1]]
    got = {(str(r["event_date"]), r["events"]) for r in jobs.stream_daily_counts_watermarked(spark, stored_log(spark, tmp_path, rows, files)).collect()}
    # Later days are still open: the watermark lies two days behind March 28.
    assert got == {(f"2024-03-{day:02d}", 1) for day in range(1, 26)}
