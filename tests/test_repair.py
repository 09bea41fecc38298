"""Repaired mappings, new versions of published waves, and releases with more or coarser columns."""

from __future__ import annotations

import os
from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from cohort_release import jobs
from cohort_release.functions.validation import TIME_PRECISIONS, cut_down
from cohort_release.operators import disclosure, pseudonyms
from cohort_release.operators.selection import VALID_EVENTS_SQL
from cohort_release.plans import repair
from cohort_release.runtime import new_work_dir
from cohort_release.sources.store import as_release_text
from cohort_release.sources.tables import WaveRequest
from tests.helpers import assert_same, duck

EVENTS = "organization_id string, professional_id string, professional_cohort string, ts string, event_type string"
MAPPINGS = "wave_id long, kind string, original_id string, pseudonym string, created_at timestamp_ntz"
NOON = datetime(2023, 1, 1, 12)


@pytest.fixture(params=["sf0.001", "odd"])
def folder(root, request):
    return os.path.join(root, request.param)


@pytest.fixture
def small(spark):
    # Made-up mappings: p2 shares p1's pseudonym, p3 is mapped to itself, p4 to an id that only the log knows.
    mappings = spark.createDataFrame(
        [(1, "professional", "p1", "a", NOON), (2, "professional", "p2", "a", NOON), (1, "professional", "p3", "p3", NOON),
         (1, "professional", "p4", "p9", NOON), (1, "professional", "p5", "e", NOON), (2, "professional", "p5", "f", NOON),
         (1, "organization", "o1", "p1", NOON)], MAPPINGS)
    events = spark.createDataFrame(
        [("o1", p, "2020-01-01", "2022-05-05T10:00:00", "x") for p in ("p1", "p2", "p3", "p5", "p9")]
        + [("o2", "p2", "2020-01-01", "2022-05-06T00:00:00", "x"), ("o2", "p2", "2020-01-01", "2022-05-06T00:00:01", "x")], EVENTS)
    return mappings, events


def test_unsafe_pseudonyms_are_replaced_once(spark, small):
    mappings, events = small
    ledger = repair.PseudonymLedger(spark, new_work_dir(spark, "t-ledger"))
    raw = repair.known_raw_ids(mappings, events)
    first = {(r.kind, r.original_id): r for r in repair.repair_id_mappings(mappings, raw, ledger).collect()}
    assert {k[1] for k, r in first.items() if r.reissued} == {"p2", "p3", "p4"}
    assert all((r.pseudonym == r.old_pseudonym) != r.reissued for r in first.values())
    assert first["professional", "p5"].pseudonym == "e" and first["organization", "o1"].pseudonym == "p1"
    again = repair.repair_id_mappings(mappings, raw, ledger).collect()
    assert {(r.kind, r.original_id): r.pseudonym for r in again} == {k: r.pseudonym for k, r in first.items()}


def test_repaired_mappings_match_the_statement(spark, folder):
    repaired = jobs.repair_id_mappings(spark, folder)
    safe = F.when(~F.col("reissued"), F.col("pseudonym")).alias("safe_pseudonym")
    assert_same(repaired.select("kind", "original_id", "old_pseudonym", safe, "reissued"), duck(folder), repair.REPAIRED_MAPPINGS_SQL)
    fresh = repaired.where("reissued")
    assert fresh.where(~F.col("pseudonym").rlike(pseudonyms.UUID4_PATTERN)).isEmpty() and not fresh.isEmpty()
    assert repaired.groupBy("kind", "pseudonym").count().where("count > 1").isEmpty()


def test_a_cumulative_wave_passes_with_repaired_mappings(spark, root):
    assert jobs.release_cumulative_repaired(spark, os.path.join(root, "sf0.001")).count() > 0


def test_waves_are_reissued_for_the_same_people(spark, small):
    mappings, events = small
    excluded = spark.createDataFrame([(1, "p5", NOON)], "wave_id long, professional_id string, requested_at timestamp_ntz")
    waves = [WaveRequest(1, 9, date(2022, 1, 1), date(2022, 5, 6)), WaveRequest(2, 9, date(2022, 1, 1), date(2022, 5, 6), include_all_in_output=True)]
    ledger, store = repair.PseudonymLedger(spark, new_work_dir(spark, "t-ledger")), repair.ReissueStore(spark, new_work_dir(spark, "t-reissue"))
    version = repair.reissue_waves(events, excluded, waves, mappings, ledger, store)
    rows = store.rows(version).collect()
    # Wave 1 mapped p1, p3, p4 (no events) and p5 (excluded); wave 2 adds p2, whose last event lies behind the period.
    assert Counter(r.wave_id for r in rows) == {1: 2, 2: 5}
    assert not {r.professional_id for r in rows} & {"p1", "p2", "p3", "p4", "p5", "p9"}
    assert len({r.organization_id for r in rows}) == 2
    second = repair.reissue_waves(events, excluded, waves, mappings, ledger, store)
    assert second != version and sorted(store.rows().collect()) == sorted(rows) == sorted(store.rows(version).collect())
    assert {(r.wave_id, r.subjects, r.released_rows) for r in store.audit().collect()} == {(1, 3, 2), (2, 5, 5)}
    nothing = repair.reissue_waves(events, excluded, [], mappings, ledger, store)
    assert store.rows(nothing).isEmpty()


REISSUED_ROWS_SQL = "WITH valid AS (" + VALID_EVENTS_SQL + r"""),
win AS (SELECT original_id, min((wave_id, created_at, pseudonym))[1] AS mapped_by FROM id_mappings WHERE kind = 'professional' GROUP BY ALL),
subjects AS (
  SELECT r.wave_id, original_id, coalesce(start_period, DATE '2022-01-01') AS after, end_period AS until FROM wave_requests r
  JOIN win ON mapped_by = r.wave_id OR (include_all_in_output AND mapped_by < r.wave_id)
  WHERE status = 'released' AND NOT EXISTS (SELECT 1 FROM exclusion_requests e WHERE e.wave_id = r.wave_id AND e.professional_id = original_id))
SELECT wave_id, professional_cohort, ts, event_type FROM subjects JOIN valid ON professional_id = original_id
WHERE ts BETWEEN CAST(after AS TIMESTAMP) AND CAST(until AS TIMESTAMP)
"""


def test_reissued_rows_match_the_statement(spark, folder):
    rows = jobs.reissue_published_waves(spark, folder)
    assert_same(rows.select("wave_id", "professional_cohort", "ts", "event_type"), duck(folder), REISSUED_ROWS_SQL)


def test_uploads_are_released_with_their_named_column(spark, root, monkeypatch):
    folder = os.path.join(root, "sf0.01")
    monkeypatch.setattr(jobs, "UPLOAD_WAVE", WaveRequest(1, 10**6, date(2022, 1, 1), date(2024, 7, 1)))
    released = jobs.release_from_uploads(spark, folder)
    lines = spark.read.parquet(f"{folder}/feed_lines.parquet").collect()
    headers = {r.source_file: r.line.rstrip("\r").split(",") for r in lines if r.line_no == 1}
    loaded = jobs.scan_event_csv(spark, folder).collect()
    text = {(r.source_file, r.line_no): r.line.rstrip("\r") for r in lines}
    expected = Counter()
    valid = {tuple(r) for r in jobs.ingest_event_feed(spark, folder).select("source_file", "line_no").collect()}
    for r in loaded:
        if (r.source_file, r.line_no) in valid and r.ts <= "2024-07-01T00:00:00":
            header, cells = headers[r.source_file], text[r.source_file, r.line_no].split(",")
            simple = '"' not in text[r.source_file, r.line_no]
            expected[r.ts, r.event_type, (cells[header.index("channel")] if simple else "?") if "channel" in header else None] += 1
    found = Counter((r.ts.strftime("%Y-%m-%dT%H:%M:%S"), r.event_type, r.channel) for r in released.collect())
    assert sum(found.values()) == sum(expected.values()) and len({c for _, _, c in found}) > 2
    assert all(found[k] == n or k[2] == "?" for k, n in expected.items())


def test_times_are_cut_down_until_enough_people_share_them(spark):
    schema = "professional_id string, professional_cohort string, event_type string, ts string"
    times = ["2022-01-01 10:00:00", "2022-01-01 10:00:00", "2022-01-01 10:59:59", "2022-01-01 23:00:00", "2022-01-31 00:00:00", "2022-12-31 00:00:00", "2023-01-01 00:00:00"]
    rows = [(f"p{n}", "c", "x", t) for n, t in enumerate(times)] + [("p0", "c", "x", "2023-01-01 00:00:00"), ("p0", "d", "x", times[0])]
    events = spark.createDataFrame(rows, schema).withColumn("ts", F.col("ts").cast("timestamp_ntz"))
    for people in (1, 2, 3, 4, 5, 7):
        expected = []
        for who, cohort, kind, t in rows:
            for precision, (n, rest) in TIME_PRECISIONS.items():
                if len({r[0] for r in rows if r[1:3] == (cohort, kind) and r[3][:n] == t[:n]}) >= people:
                    expected.append((who, precision, t[:n] + rest + (" 00:00:00" if n < 13 else "")))
                    break
        found = disclosure.with_shared_times(events, events, people).collect()
        assert sorted((r.professional_id, r.precision, str(r.ts)) for r in found) == sorted(expected)


def test_people_within_a_day_are_counted_in_one_shuffle(spark):
    events = spark.createDataFrame([("o", "p", "c", "2022-01-01 10:00:00", "x")], EVENTS).withColumn("ts", F.col("ts").cast("timestamp_ntz"))
    plan = disclosure._shared_patterns(events, 2, disclosure.PRECISIONS)._jdf.queryExecution().executedPlan().toString().splitlines()
    depth = [len(line) - len(line.lstrip(" :+-")) for line in plan]
    for precision in disclosure.WITHIN_DAY:
        at = next(n for n, line in enumerate(plan) if "Generate" in line and f"precision, {precision}" in line)
        above = [plan[n] for n in range(at) if depth[n] < min(depth[n + 1 : at + 1])]
        assert above and not any("Exchange" in line for line in above)


def test_shared_times_shuffle_the_log_once_and_without_its_ids(spark):
    events = spark.createDataFrame([("o", "p", "c", "2022-01-01 10:00:00", "x")], EVENTS).withColumn("ts", F.col("ts").cast("timestamp_ntz"))
    plan_of = lambda df: df._jdf.queryExecution().optimizedPlan().toString()
    assert "RepartitionByExpression" not in plan_of(disclosure.with_shared_times(events, events, 2))
    patterns = plan_of(disclosure._shared_patterns(events, 2, disclosure.PRECISIONS)).splitlines()
    shuffled = [patterns[n + 1] for n, line in enumerate(patterns) if "RepartitionByExpression" in line]
    assert shuffled and all("AS person" in line for line in shuffled)


def test_times_that_a_time_zone_skips_are_published_as_they_are(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = spark.createDataFrame([("o", "p", "c", "2024-03-10 02:30:00", "x")], EVENTS).withColumn("ts", F.col("ts").cast("timestamp_ntz"))
        assert as_release_text(rows).first().ts == "2024-03-10T02:30:00"
        assert str(rows.select(cut_down("ts", "hour").cast("string")).first()[0]) == "2024-03-10 02:00:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
