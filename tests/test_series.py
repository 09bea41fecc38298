"""Previews of several waves at once, and series of releases."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from cohort_release.functions.validation import yearly
from cohort_release.operators import selection, strata
from cohort_release.plans import series
from cohort_release.plans.waves import ReleaseCheckError, run_wave
from cohort_release.runtime import new_work_dir
from cohort_release.sources.store import ReleaseStore
from cohort_release.sources.tables import WaveRequest

EVENTS = "organization_id string, professional_id string, professional_cohort string, ts string, event_type string"
EXCLUSIONS = "wave_id long, professional_id string"
MAPPINGS = "wave_id long, kind string, original_id string, pseudonym string, created_at timestamp_ntz"


@pytest.fixture(scope="module")
def log(spark):
    # Made-up events: 40 people in two organizations, each with events at and around midnight.
    rows = []
    for person in range(40):
        for day in range(person % 9 + 1):
            midnight = datetime(2023, 1, 1) + timedelta(days=day)
            for moment in (midnight, midnight + timedelta(seconds=1), midnight - timedelta(seconds=1)):
                rows.append((f"o{person % 2}", f"p{person}", f"2020-{person % 3 + 1:02d}-01", moment.isoformat(), "x"))
    return spark.createDataFrame(rows, EVENTS)


def test_preview_of_overlapping_periods_counts_both_bounds(spark, log):
    periods = {1: (1, 5), 2: (3, 3), 3: (2, 9), 4: (5, 8), 5: (20, 30)}
    requests = spark.createDataFrame(
        [(w, 7, date(2023, 1, a), date(2023, 1, b), None) for w, (a, b) in periods.items()] + [(6, -1, date(2023, 1, 1), date(2023, 1, 2), "negative")],
        "wave_id long, number_of_samples long, after date, until date, problem string",
    )
    exclusions = spark.createDataFrame([(1, "p8"), (3, "p7"), (3, None)], EXCLUSIONS)
    mappings = spark.createDataFrame([(0, "professional", "p1", "x", None)], MAPPINGS)
    got = {r["wave_id"]: r for r in series.pending_allocations(log, exclusions, mappings, requests).collect()}
    assert set(got) == set(periods)
    for wave, (a, b) in periods.items():
        eligible = selection.eligible_population(
            log, date(2023, 1, a), date(2023, 1, b), selection.wave_exclusions(exclusions, wave), mappings
        )
        units = strata.history_length(eligible)
        _, allocation, total = strata.allocation_for(units, 7)
        sizes = [r["allocated"] for r in allocation.collect()]
        assert (got[wave]["eligible_units"], got[wave]["allocated_total"]) == (total, sum(sizes))
        assert (got[wave]["funded_strata"], got[wave]["largest_allocation"]) == (len(sizes), max(sizes, default=None))


def test_series_goes_on_past_waves_that_publish_nothing(spark, log, monkeypatch):
    store = ReleaseStore(spark, new_work_dir(spark, "t-series"))
    exclusions = spark.createDataFrame([], EXCLUSIONS)
    whole = (date(2022, 1, 1), date(2024, 1, 1))
    requests = [
        WaveRequest(1, 10, *whole, draw_seed=1),
        WaveRequest(2, -5, *whole, draw_seed=2),
        WaveRequest(3, 10, *whole, draw_seed=3),
        WaveRequest(4, 10, date(2019, 1, 1), date(2019, 2, 1), draw_seed=4),
        WaveRequest(5, 10, *whole, draw_seed=5),
    ]
    run = series.run_wave

    def failing(raw, excluded, request, *rest):
        if request.wave_id == 3:
            raise ReleaseCheckError("draw_counts")
        if request.wave_id == 5 and stopped:
            raise RuntimeError("stopped")
        return run(raw, excluded, request, *rest)

    monkeypatch.setattr(series, "run_wave", failing)
    stopped = True
    with pytest.raises(RuntimeError, match="stopped"):
        series.release_wave_series(log, exclusions, requests, store, None)
    first = sorted(store.release_text(1).collect())
    stopped = False
    outcomes = series.release_wave_series(log, exclusions, requests, store, None)
    assert [o.outcome for o in outcomes] == ["released", "rejected", "failed", "empty", "released"]
    assert store.committed_wave_ids() == [1, 4, 5] and store.staged_mappings(3) is None
    assert sorted(store.release_text(1).collect()) == first
    drawn = store.roster(1).union(store.roster(5))
    assert drawn.count() == drawn.select("professional_id").distinct().count() == 20


def test_waves_of_a_series_share_one_validated_log(spark, log, monkeypatch):
    def validate_again(*args):
        raise AssertionError("the log was validated again")

    monkeypatch.setattr(selection, "period_events", validate_again)
    store = ReleaseStore(spark, new_work_dir(spark, "t-shared-log"))
    requests = [WaveRequest(w, 5, date(2022, 1, 1), date(2023, 1, 4), draw_seed=w) for w in (1, 2)]
    outcomes = series.release_wave_series(log, spark.createDataFrame([], EXCLUSIONS), requests, store, None)
    assert [(o.outcome, o.drawn_units) for o in outcomes] == [("released", 5)] * 2
    # The end of the period is midnight at the start of its last day.
    assert store.release(1).union(store.release(2)).agg(F.max("ts")).first()[0] <= datetime(2023, 1, 4)


def test_yearly_grain_reaches_strata_and_release(spark, log):
    store = ReleaseStore(spark, new_work_dir(spark, "t-yearly"))
    outcome = run_wave(log, spark.createDataFrame([], EXCLUSIONS), WaveRequest(1, 100, date(2022, 1, 1), date(2024, 1, 1), draw_seed=1),
                       store, None, grain=yearly)
    assert outcome.drawn_units == 40
    strata_seen = store.release(1).select("organization_id", "professional_cohort").distinct().collect()
    assert len(strata_seen) == 2 and {r["professional_cohort"] for r in strata_seen} == {"2020-01-01"}
    assert store.audit().select(F.col("cohort_grain")).first()[0] == "yearly"
