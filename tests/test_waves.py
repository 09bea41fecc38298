"""Wave releases end to end, and the release checks on planted faults."""

from __future__ import annotations

import os
from datetime import date

import pytest
from pyspark.sql import functions as F

from cohort_release import jobs
from cohort_release.operators import checks, pseudonyms, selection
from cohort_release.plans.waves import ReleaseCheckError, run_wave
from cohort_release.runtime import new_work_dir
from cohort_release.sources import tables
from cohort_release.sources.store import ReleaseStore, WaveAlreadyPublishedError
from cohort_release.sources.tables import WaveRequest
from tests.conftest import data_root

UUID4 = r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$"


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="module")
def two_waves(spark, folder):
    store = ReleaseStore(spark, new_work_dir(spark, "t-waves"))
    raw = tables.activity_log(spark, folder)
    exclusions = tables.exclusion_requests(spark, folder)
    first = WaveRequest(1, 30, date(2022, 1, 1), date(2024, 4, 1), draw_seed=11)
    second = WaveRequest(2, 30, date(2022, 1, 1), date(2024, 4, 1), draw_seed=12)
    out1 = run_wave(raw, exclusions, first, store, None)
    out2 = run_wave(raw, exclusions, second, store, None)
    return store, out1, out2, raw


def test_first_wave_releases_whole_histories_of_drawn_subjects(spark, two_waves):
    store, out1, _, raw = two_waves
    roster = store.roster(1)
    assert out1.drawn_units == 30
    assert roster.count() == out1.drawn_subjects
    events = selection.exclude_subjects(
        selection.period_events(raw, date(2022, 1, 1), date(2024, 4, 1)), roster.limit(0)
    )
    expected = selection.select_subject_events(events, roster).count()
    release = store.release(1)
    assert release.count() == expected == out1.released_rows
    ids = release.select(F.col("organization_id").alias("value")).union(
        release.select(F.col("professional_id").alias("value"))
    )
    assert ids.where(~F.col("value").rlike(UUID4) | F.col("value").isNull()).count() == 0
    assert ids.join(pseudonyms.raw_id_values(raw), "value", "left_semi").count() == 0


def test_waves_are_disjoint_and_keep_organization_pseudonyms(spark, two_waves):
    store, _, out2, _ = two_waves
    assert out2.drawn_units == 30
    assert store.roster(1).join(store.roster(2), "professional_id").count() == 0
    mappings = store.mappings(None)
    per_id = mappings.groupBy("kind", "original_id").agg(F.count_distinct("pseudonym").alias("n"))
    assert per_id.where("n > 1").count() == 0
    assert checks.check_pseudonym_collisions(mappings).count() == 0


def test_published_wave_is_never_overwritten(spark, two_waves, folder):
    store, _, _, raw = two_waves
    before = sorted(store.release_text(1).collect())
    with pytest.raises(WaveAlreadyPublishedError):
        run_wave(raw, tables.exclusion_requests(spark, folder),
                 WaveRequest(1, 30, date(2022, 1, 1), date(2024, 4, 1), draw_seed=11), store, None)
    assert sorted(store.release_text(1).collect()) == before


def test_release_text_round_trips_odd_values(spark):
    # Made-up events whose values hold commas, quotes, edge spaces and an empty string.
    rows = [
        ("org,1", 'pro "a"', "2020-01-01", "2023-01-01T10:00:00", " event, with \"quotes\" ", "2023-01-02 00:00:00", "f"),
        ("org,1", "pro b", "2020-01-01", "2023-01-02T10:00:00", "", "2023-01-03 00:00:00", "f"),
    ]
    raw = spark.createDataFrame(rows, "organization_id string, professional_id string, professional_cohort string, "
                                      "ts string, event_type string, received_at string, source_file string")
    raw = raw.withColumn("received_at", F.col("received_at").cast("timestamp_ntz"))
    exclusions = spark.createDataFrame([], "request_id long, wave_id long, professional_id string, reason string, "
                                           "requested_at timestamp_ntz")
    store = ReleaseStore(spark, new_work_dir(spark, "t-odd"))
    run_wave(raw, exclusions, WaveRequest(1, 5, date(2022, 1, 1), date(2024, 1, 1), draw_seed=1), store, None)
    text = sorted((r["professional_cohort"], r["ts"], r["event_type"]) for r in store.release_text(1).collect())
    assert text == [("2020-01-01", "2023-01-01T10:00:00", ' event, with "quotes" '),
                    ("2020-01-01", "2023-01-02T10:00:00", "")]


def test_planted_faults_fire_the_checks(spark):
    # Made-up mappings: an id mapped to itself and two ids sharing one pseudonym.
    mappings = spark.createDataFrame(
        [(1, "professional", "a", "a"), (1, "professional", "b", "x"), (1, "professional", "c", "x")],
        "wave_id long, kind string, original_id string, pseudonym string",
    )
    collisions = checks.check_pseudonym_collisions(mappings).collect()
    assert [(r["pseudonym"], r["original_ids"]) for r in collisions] == [("x", ["b", "c"])]
    raw = spark.createDataFrame([("o", "a"), ("o", "b")], "organization_id string, professional_id string")
    release = spark.createDataFrame([(1, "z", "a"), (1, None, "q")],
                                    "wave_id long, organization_id string, professional_id string")
    leaks = {(r["column_name"], r["value"]): r["rows"] for r in checks.check_id_leaks(release, raw).collect()}
    assert leaks == {("professional_id", "a"): 1, ("organization_id", None): 1}
    allocation = spark.createDataFrame([("o", "c1", 2)], "organization_id string, professional_cohort string, allocated long")
    drawn = spark.createDataFrame([("o", "p", "c1")], "organization_id string, professional_id string, professional_cohort string")
    assert checks.check_draw_counts(allocation, drawn).where(~F.col("ok")).count() == 1


def test_cumulative_release_with_self_mapping_publishes_nothing(spark, folder):
    store = ReleaseStore(spark, new_work_dir(spark, "t-cumulative"))
    request = tables.wave_request(tables.wave_requests(spark, folder), 4)
    with pytest.raises(ReleaseCheckError):
        run_wave(tables.activity_log(spark, folder), tables.exclusion_requests(spark, folder), request, store,
                 tables.id_mappings(spark, folder))
    assert not store.is_committed(4)
    assert store.staged_mappings(4) is None
    with pytest.raises(ReleaseCheckError):
        jobs.release_cumulative(spark, folder)


def test_keyed_pseudonym_is_recomputable(spark):
    row = spark.createDataFrame([("professional", "pro-1")], "kind string, original_id string").select(
        pseudonyms.keyed_pseudonym("test-key", "kind", "original_id").alias("p")
    ).first()
    assert row["p"] == "bf183352-435d-903e-7f7c-99ee94f1f2cc"


def test_retried_wave_keeps_its_stored_pseudonyms(spark, folder, monkeypatch):
    store = ReleaseStore(spark, new_work_dir(spark, "t-retry"))
    raw = tables.activity_log(spark, folder)
    exclusions = tables.exclusion_requests(spark, folder)
    request = WaveRequest(1, 20, date(2022, 1, 1), date(2024, 4, 1), draw_seed=5)
    publish = ReleaseStore.write_release

    def crash(self, *args, **kwargs):
        raise RuntimeError("stopped before publishing")

    monkeypatch.setattr(ReleaseStore, "write_release", crash)
    with pytest.raises(RuntimeError):
        run_wave(raw, exclusions, request, store, None)
    assert not store.is_committed(1)
    staged = {(r["kind"], r["original_id"]): r["pseudonym"] for r in store.staged_mappings(1).collect()}
    monkeypatch.setattr(ReleaseStore, "write_release", publish)
    run_wave(raw, exclusions, request, store, None)
    rows = store.mappings(None).collect()
    after = {(r["kind"], r["original_id"]): r["pseudonym"] for r in rows}
    assert len(rows) == len(after) == len(staged)
    assert after == staged
    released = {r["professional_id"] for r in store.release(1).collect()}
    assert released == {p for (kind, _), p in staged.items() if kind == "professional"}


def test_merging_a_batch_twice_adds_nothing(spark):
    # Made-up mapping rows for the test.
    old = spark.createDataFrame(
        [(1, "organization", "o1", "x1"), (1, "professional", "p1", "y1"), (1, "professional", "p1", "y1")],
        "wave_id long, kind string, original_id string, pseudonym string",
    )
    new = spark.createDataFrame([("professional", "p1", "z"), ("professional", "p2", "y2")],
                                "kind string, original_id string, pseudonym string")
    once = pseudonyms.merge_mappings(old, new, 3)
    twice = pseudonyms.merge_mappings(once, new, 3)
    assert sorted(once.collect()) == sorted(twice.collect())
    assert sorted(tuple(r) for r in once.collect()) == [
        (1, "organization", "o1", "x1"), (1, "professional", "p1", "y1"), (1, "professional", "p1", "y1"),
        (3, "professional", "p2", "y2"),
    ]
