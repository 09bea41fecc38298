"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import os

import pytest

from cohort_release import jobs
from cohort_release.operators import validation
from cohort_release.sources import tables
from tests.conftest import data_root

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.001")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_period_bounds_reach_the_scan(spark, folder):
    plan = plan_of(jobs.eligible_population(spark, folder))
    scan = next(line for line in plan.splitlines() if "activity_log" in line and "FileScan" in line)
    assert "2022-01-01T00:00:00" in scan and "2024-04-01T00:00:00" in scan


def test_exclusions_and_mappings_are_broadcast_not_shuffled(spark, folder):
    plan = plan_of(jobs.eligible_population(spark, folder))
    assert plan.count("LeftAnti") == 2
    assert "SortMergeJoin" not in plan


def test_draw_never_ranks_a_whole_stratum_in_one_task(spark):
    # At this scale the next wave asks for fewer units than exist, so strata are ranked.
    plan = plan_of(jobs.stratified_draw(spark, os.path.join(data_root(), "sf0.01")))
    windows = [line for line in plan.splitlines() if "row_number()" in line and "Window [" in line]
    assert windows and all("], [_seq_range#" in line.replace("windowspecdefinition(", "], [") for line in windows)


@pytest.mark.parametrize("name", ["history_length", "stratum_priority", "stratified_draw", "apply_pseudonyms",
                                  "check_id_leaks", "parse_event_files", "compare_history_percentiles",
                                  "organization_activity_summary", "validation_report"])
def test_no_python_in_the_plan(spark, folder, name):
    plan = plan_of(getattr(jobs, name)(spark, folder))
    assert not any(node in plan for node in PYTHON_NODES)


def test_strict_validation_names_the_first_bad_column(spark, folder):
    with pytest.raises(validation.InvalidEventsError) as err:
        validation.validation_report(tables.activity_log(spark, folder), strict=True)
    assert err.value.column in ("professional_id", "professional_cohort", "ts", "organization_id", "event_type")
    report = {r["column_name"]: r["invalid_rows"] for r in validation.validation_report(
        tables.activity_log(spark, folder)).collect()}
    first_bad = next(c for c in ("organization_id", "professional_id", "professional_cohort", "ts", "event_type")
                     if report[c] > 0)
    assert err.value.column == first_bad
