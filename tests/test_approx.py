"""Estimates against exact answers computed here, within their stated tolerances."""

from __future__ import annotations

import os
from datetime import date

import pytest
from pyspark.sql import functions as F

from cohort_release import jobs
from cohort_release.operators import approx, selection, strata, validation
from cohort_release.sources import tables
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(data_root(), request.param)


def test_percentiles_within_one_percent_of_rank(spark, folder):
    lengths = sorted(r[0] for r in strata.history_length(
        validation.valid_events(tables.activity_log(spark, folder))).select("history_length").collect())
    n = len(lengths)
    for row in jobs.approx_history_percentiles(spark, folder).collect():
        p, v = row["percentile"] / 100.0, row["value"]
        at_most = sum(1 for x in lengths if x <= v)
        at_least = sum(1 for x in lengths if x >= v)
        assert at_most >= (p - 0.01) * n and at_least >= (1 - p - 0.01) * n, (row, at_most, at_least, n)


def test_distinct_subjects_within_five_percent(spark, folder):
    events = selection.period_events(tables.activity_log(spark, folder), date(2022, 1, 1), date(2024, 4, 1))
    exact = {(r[0], r[1]): r[2] for r in events.groupBy("organization_id", "professional_cohort")
             .agg(F.count_distinct("professional_id")).collect()}
    estimate = {(r[0], r[1]): r[2] for r in jobs.approx_distinct_subjects_per_stratum(spark, folder).collect()}
    assert set(estimate) == set(exact)
    close = sum(1 for k in exact if abs(estimate[k] - exact[k]) <= 0.05 * exact[k])
    assert close >= 0.99 * len(exact)


def test_strata_of_a_thousand_subjects_are_counted_almost_exactly(spark):
    events = spark.range(30_000).select(
        (F.col("id") % 30).cast("string").alias("organization_id"), F.lit("2020-01-01").alias("professional_cohort"),
        F.col("id").cast("string").alias("professional_id"))
    estimates = [r["subjects_estimate"] for r in approx.approx_distinct_subjects_per_stratum(events).collect()]
    assert len(estimates) == 30 and all(abs(n - 1000) <= 1 for n in estimates)


def test_an_empty_id_is_a_subject(spark):
    rows = [("o", "c", ""), ("o", "c", "p"), ("o", "d", "")]
    events = spark.createDataFrame(rows, "organization_id string, professional_cohort string, professional_id string")
    assert {r[1]: r[2] for r in approx.approx_distinct_subjects_per_stratum(events).collect()} == {"c": 2, "d": 1}


def test_top_organizations_meet_the_thresholds(spark, folder):
    valid = validation.valid_events(tables.activity_log(spark, folder))
    counts = {r[0]: r[1] for r in valid.groupBy("organization_id").count().collect()}
    n = sum(counts.values())
    reported = {r[0]: r[1] for r in jobs.approx_top_organizations(spark, folder).collect()}
    assert all(org in reported for org, c in counts.items() if c >= 0.01 * n)
    assert not any(counts[org] < 0.009 * n for org in reported)
    assert all(abs(reported[org] - counts[org]) <= 0.001 * n for org in reported)
