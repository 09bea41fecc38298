"""Each job against a DuckDB statement that states what it returns, on small tables."""

from __future__ import annotations

import os

import pytest

from cohort_release import jobs
from cohort_release.operators import approx, checks, disclosure, people, profiles, pseudonyms, quality, selection, strata, validation
from cohort_release.plans import ingest, series
from cohort_release.sources import feed, tables
from cohort_release.streaming import feeds, unit_days
from tests.conftest import data_root
from tests.helpers import assert_same, duck

CASES = {
    "quarantine_invalid_events": (jobs.quarantine_invalid_events, validation.QUARANTINE_INVALID_EVENTS_SQL),
    "validation_report": (jobs.validation_report, validation.VALIDATION_REPORT_SQL),
    "validate_cohort": (jobs.validate_cohort, validation.VALIDATE_COHORT_SQL),
    "parse_event_time": (jobs.parse_event_time, validation.PARSE_EVENT_TIME_SQL),
    "bucketize_cohort": (jobs.bucketize_cohort, validation.BUCKETIZE_COHORT_SQL),
    "filter_period": (jobs.filter_period, selection.FILTER_PERIOD_SQL),
    "explicit_exclusions": (jobs.explicit_exclusions, selection.EXPLICIT_EXCLUSIONS_SQL),
    "exclude_subjects": (jobs.exclude_subjects, selection.EXCLUDE_SUBJECTS_SQL),
    "eligible_population": (jobs.eligible_population, selection.ELIGIBLE_POPULATION_SQL),
    "select_subject_events": (jobs.select_subject_events, selection.SELECT_SUBJECT_EVENTS_SQL),
    "ineligible_subjects": (jobs.ineligible_subjects, selection.INELIGIBLE_SUBJECTS_SQL),
    "history_length": (jobs.history_length, strata.HISTORY_LENGTH_SQL),
    "stratum_stats": (jobs.stratum_stats, strata.STRATUM_STATS_SQL),
    "proportional_quota": (jobs.proportional_quota, strata.PROPORTIONAL_QUOTA_SQL),
    "stratum_priority": (jobs.stratum_priority, strata.STRATUM_PRIORITY_SQL),
    "allocate_sample": (jobs.allocate_sample, strata.ALLOCATE_SAMPLE_SQL),
    "stratified_draw": (jobs.stratified_draw, strata.STRATIFIED_DRAW_SQL),
    "check_draw_counts": (jobs.check_draw_counts, strata.CHECK_DRAW_COUNTS_SQL),
    "check_wave_overlap": (jobs.check_wave_overlap, strata.CHECK_WAVE_OVERLAP_SQL),
    "history_percentiles_by_stratum": (jobs.history_percentiles_by_stratum, strata.HISTORY_PERCENTILES_BY_STRATUM_SQL),
    "unmapped_ids": (jobs.unmapped_ids, strata.UNMAPPED_IDS_SQL),
    "load_id_mappings": (jobs.load_id_mappings, pseudonyms.LOAD_ID_MAPPINGS_SQL),
    "apply_pseudonyms": (jobs.apply_pseudonyms, pseudonyms.APPLY_PSEUDONYMS_SQL),
    "check_pseudonym_collisions": (jobs.check_pseudonym_collisions, checks.CHECK_PSEUDONYM_COLLISIONS_SQL),
    "check_id_leaks": (jobs.check_id_leaks, checks.CHECK_ID_LEAKS_SQL),
    "mapping_integrity_report": (jobs.mapping_integrity_report, checks.MAPPING_INTEGRITY_REPORT_SQL),
    "release_completeness_check": (jobs.release_completeness_check, checks.RELEASE_COMPLETENESS_CHECK_SQL),
    "released_subjects_by_wave": (jobs.released_subjects_by_wave, checks.RELEASED_SUBJECTS_BY_WAVE_SQL),
    "wave_overlap_across_mappings": (jobs.wave_overlap_across_mappings, checks.WAVE_OVERLAP_ACROSS_MAPPINGS_SQL),
    "compare_mean_history": (jobs.compare_mean_history, quality.COMPARE_MEAN_HISTORY_SQL),
    "compare_history_percentiles": (jobs.compare_history_percentiles, quality.COMPARE_HISTORY_PERCENTILES_SQL),
    "sample_quality_report": (jobs.sample_quality_report, quality.SAMPLE_QUALITY_REPORT_SQL),
    "cohort_share_comparison": (jobs.cohort_share_comparison, quality.COHORT_SHARE_COMPARISON_SQL),
    "event_type_mix_comparison": (jobs.event_type_mix_comparison, quality.EVENT_TYPE_MIX_COMPARISON_SQL),
    "organization_activity_summary": (jobs.organization_activity_summary, profiles.ORGANIZATION_ACTIVITY_SUMMARY_SQL),
    "cohort_population_summary": (jobs.cohort_population_summary, profiles.COHORT_POPULATION_SUMMARY_SQL),
    "multi_stratum_subjects": (jobs.multi_stratum_subjects, profiles.MULTI_STRATUM_SUBJECTS_SQL),
    "duplicate_event_report": (jobs.duplicate_event_report, profiles.DUPLICATE_EVENT_REPORT_SQL),
    "late_arrival_report": (jobs.late_arrival_report, profiles.LATE_ARRIVAL_REPORT_SQL),
    "exclusion_match_report": (jobs.exclusion_match_report, profiles.EXCLUSION_MATCH_REPORT_SQL),
    "stratum_funding_report": (jobs.stratum_funding_report, strata.STRATUM_FUNDING_REPORT_SQL),
    "sampling_weights": (jobs.sampling_weights, strata.SAMPLING_WEIGHTS_SQL),
    "weighted_history_estimate": (jobs.weighted_history_estimate, strata.WEIGHTED_HISTORY_ESTIMATE_SQL),
    "output_roster": (jobs.output_roster, strata.OUTPUT_ROSTER_SQL),
    "feed_header_check": (jobs.feed_header_check, feed.FEED_HEADER_CHECK_SQL),
    "validate_wave_requests": (jobs.validate_wave_requests, tables.VALIDATE_WAVE_REQUESTS_SQL),
    "wave_dry_run": (jobs.wave_dry_run, series.WAVE_DRY_RUN_SQL),
    "unfunded_strata": (jobs.unfunded_strata, series.UNFUNDED_STRATA_SQL),
    "check_quota_total": (jobs.check_quota_total, series.CHECK_QUOTA_TOTAL_SQL),
    "draw_from_stratum": (jobs.draw_from_stratum, strata.DRAW_FROM_STRATUM_SQL),
    "sink_roster": (jobs.sink_roster, strata.SINK_ROSTER_SQL),
    "wave_audit_record": (jobs.wave_audit_record, strata.WAVE_AUDIT_RECORD_SQL),
    "ingest_activity_log": (jobs.ingest_activity_log, ingest.INGEST_ACTIVITY_LOG_SQL),
    "stream_event_feed": (jobs.stream_event_feed, feeds.STREAM_EVENT_FEED_SQL),
    "stream_history_length": (jobs.stream_history_length, feeds.STREAM_HISTORY_LENGTH_SQL),
    "stream_stratum_stats": (jobs.stream_stratum_stats, feeds.STREAM_STRATUM_STATS_SQL),
    "stream_late_event_report": (jobs.stream_late_event_report, feeds.STREAM_LATE_EVENT_REPORT_SQL),
    "stream_validation_counts": (jobs.stream_validation_counts, feeds.STREAM_VALIDATION_COUNTS_SQL),
    "reidentification_risk": (jobs.reidentification_risk, disclosure.REIDENTIFICATION_RISK_SQL),
    "respelled_subject_ids": (jobs.respelled_subject_ids, disclosure.RESPELLED_SUBJECT_IDS_SQL),
    "trace_released_events": (jobs.trace_released_events, disclosure.TRACE_RELEASED_EVENTS_SQL),
    "approx_top_organizations": (jobs.approx_top_organizations, approx.APPROX_TOP_ORGANIZATIONS_SQL),
    "clean_event_log": (jobs.clean_event_log, people.ONE_ID_EACH_SQL),
    "withdrawal_notice": (jobs.withdrawal_notice, people.WITHDRAWAL_NOTICE_SQL),
    "stream_daily_unit_counts": (jobs.stream_daily_unit_counts, unit_days.DAILY_UNIT_COUNTS_SQL),
}

FOLDERS = [f for f in ("sf0.001", "odd") if os.path.isdir(os.path.join(data_root(), f))]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_statement(spark, name, folder):
    data_dir = os.path.join(data_root(), folder)
    job, sql = CASES[name]
    assert_same(job(spark, data_dir), duck(data_dir), sql)
