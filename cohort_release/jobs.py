"""Ready-made jobs over a folder of the project's tables.

Each function takes a ``SparkSession`` and the folder holding the Parquet
tables (activity_log, feed_lines, id_mappings, prior_release, wave_requests,
exclusion_requests) and returns the job's result as a DataFrame. Jobs that
publish or persist data write under a fresh folder inside the session's shared
checkpoint folder and return what they wrote, read back from storage.

The wave a job works on is part of its definition: allocation and draw jobs
preview the next pending wave (3), the period filter uses the four-day wave
(5), roster selection uses the first released wave (1), and the cumulative
release uses wave 4.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohort_release.functions.validation import event_time_text, monthly, yearly
from cohort_release.operators import approx, checks, disclosure, people, profiles, pseudonyms, quality, selection, strata, validation
from cohort_release.schema import DEFAULT_PERIOD_START, EVENT_SCHEMA, STRATUM_KEYS, UNIT_KEYS
from cohort_release.plans import ingest, repair, series, waves
from cohort_release.runtime import lasting_dir, materialize, new_work_dir, scratch_space
from cohort_release.sources import feed, tables
from cohort_release.sources.store import ReleaseStore
from cohort_release.streaming import arrivals, feeds, unit_days

NEXT_WAVE = 3
FIRST_WAVE = 1
SHORT_PERIOD_WAVE = 5
CUMULATIVE_WAVE = 4


def _wave_units(spark: SparkSession, data_dir: str, wave_id: int):
    wave = tables.wave_request(tables.wave_requests(spark, data_dir), wave_id)
    eligible = selection.eligible_population(
        tables.activity_log(spark, data_dir),
        wave.after,
        wave.until,
        selection.wave_exclusions(tables.exclusion_requests(spark, data_dir), wave_id),
        tables.id_mappings(spark, data_dir),
    )
    return wave, eligible


# ---------------------------------------------------------------- validation

def quarantine_invalid_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the log's invalid rows to a fresh quarantine table and read it back."""
    return ingest.quarantine_events(tables.activity_log(spark, data_dir), new_work_dir(spark, "quarantine"))


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event column of the log: rows failing its rule and the smallest failing value."""
    return validation.validation_report(tables.activity_log(spark, data_dir))


def validate_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct cohort text of the log, whether it is an acceptable cohort, and its rows."""
    return validation.validate_cohort(tables.activity_log(spark, data_dir))


def parse_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct event-time text of the log, the time it names (NULL when not strict), and its rows."""
    return validation.parse_event_times(tables.activity_log(spark, data_dir))


def bucketize_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid cohort text with its stratum value (monthly, the text itself) and its year."""
    return validation.bucketize_cohort(tables.activity_log(spark, data_dir))


# ---------------------------------------------------------------- selection

def filter_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid events of the four-day wave's period, end bound at midnight starting the end day."""
    wave = tables.wave_request(tables.wave_requests(spark, data_dir), SHORT_PERIOD_WAVE)
    return selection.filter_period(tables.activity_log(spark, data_dir), wave.after, wave.until)


def explicit_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (wave, raw subject id) exclusions with their request count and first request time."""
    return selection.explicit_exclusions(tables.exclusion_requests(spark, data_dir))


def exclude_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every log row (valid or not) except those of the next wave's explicitly excluded subjects."""
    excluded = selection.wave_exclusions(tables.exclusion_requests(spark, data_dir), NEXT_WAVE)
    return selection.exclude_subjects(tables.activity_log(spark, data_dir), excluded)


def eligible_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events the next wave may draw from: valid, in period, neither excluded nor already mapped."""
    return _wave_units(spark, data_dir, NEXT_WAVE)[1]


def select_subject_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """All in-period valid events of the first wave's mapped subjects, minus its exclusions."""
    wave = tables.wave_request(tables.wave_requests(spark, data_dir), FIRST_WAVE)
    mappings = tables.id_mappings(spark, data_dir)
    excluded = selection.wave_exclusions(tables.exclusion_requests(spark, data_dir), FIRST_WAVE)
    roster = selection.exclude_subjects(
        selection.mapped_subjects(mappings.where(F.col("wave_id") == F.lit(FIRST_WAVE))), excluded
    )
    events = selection.period_events(tables.activity_log(spark, data_dir), wave.after, wave.until)
    return selection.select_subject_events(events, roster)


def ineligible_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subjects the next wave may not draw, flagged as explicitly excluded and/or already mapped."""
    excluded = selection.wave_exclusions(tables.exclusion_requests(spark, data_dir), NEXT_WAVE)
    return selection.ineligible_subjects(excluded, tables.id_mappings(spark, data_dir))


# ---------------------------------------------------------------- strata

def history_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per sampling unit (organization, subject, cohort) among the next wave's eligible events."""
    return strata.history_length(_wave_units(spark, data_dir, NEXT_WAVE)[1])


def stratum_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units and mean history length of each stratum (organization, cohort) of the next wave."""
    return strata.stratum_stats(history_length(spark, data_dir))


def _wave_quotas(spark: SparkSession, data_dir: str, wave_id: int = NEXT_WAVE):
    wave, eligible = _wave_units(spark, data_dir, wave_id)
    # Units feed T, the quotas, the funding order and the draw: compute them once.
    units = materialize(strata.history_length(eligible))
    stats = strata.stratum_stats(units)
    total = strata.population_size(stats)
    return wave, units, stats, total, strata.proportional_quota(stats, wave.number_of_samples, total)


def proportional_quota(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stratum's rounded-up proportional share of the next wave's sample size, at least one."""
    return _wave_quotas(spark, data_dir)[4]


def stratum_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stratum's place in the next wave's funding order and the running total of quotas."""
    quotas = _wave_quotas(spark, data_dir)[4]
    return strata.stratum_priority(quotas).select(*STRATUM_KEYS, "priority", "quota", "running_total")


def allocate_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units allocated to each funded stratum of the next wave; they sum to min(N, T)."""
    wave, _, _, total, quotas = _wave_quotas(spark, data_dir)
    return strata.allocate_sample(strata.stratum_priority(quotas), wave.number_of_samples, total)


def draw_from_stratum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw 25 units from the largest stratum of the next wave (ties by organization, cohort)."""
    wave, units, stats, _, _ = _wave_quotas(spark, data_dir)
    largest = stats.orderBy(F.col("bucket_size").desc(), *STRATUM_KEYS).limit(1).collect()
    if not largest:
        return units.select(*UNIT_KEYS).limit(0)
    match = {k: largest[0][k] for k in STRATUM_KEYS}
    return strata.draw_from_stratum(units, match, 25, wave.draw_seed)


def stratified_draw(spark: SparkSession, data_dir: str) -> DataFrame:
    """The units the next wave draws: each funded stratum's allocation, by the seeded draw key."""
    wave, units, _, total, quotas = _wave_quotas(spark, data_dir)
    allocation = strata.allocate_sample(strata.stratum_priority(quotas), wave.number_of_samples, total)
    return strata.stratified_draw(units, allocation, wave.draw_seed, wave.number_of_samples, total)


# ---------------------------------------------------------------- pseudonyms and checks

def load_id_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pseudonym in force for each (kind, raw id), its wave, and how many pseudonyms it has."""
    return pseudonyms.load_id_mappings(tables.id_mappings(spark, data_dir))


def unmapped_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Organizations of the next wave's eligible events that still need a pseudonym, with their events."""
    eligible = _wave_units(spark, data_dir, NEXT_WAVE)[1]
    return pseudonyms.unmapped_ids(eligible, tables.id_mappings(spark, data_dir))


def apply_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first wave's selected events with both ids replaced by the pseudonyms in force."""
    events = select_subject_events(spark, data_dir)
    winners = pseudonyms.load_id_mappings(tables.id_mappings(spark, data_dir))
    return pseudonyms.apply_pseudonyms(events, winners)


def check_draw_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stratum of the next wave: allocated and drawn units and whether they agree."""
    wave, units, _, total, quotas = _wave_quotas(spark, data_dir)
    allocation = strata.allocate_sample(strata.stratum_priority(quotas), wave.number_of_samples, total)
    drawn = strata.stratified_draw(units, allocation, wave.draw_seed, wave.number_of_samples, total)
    return checks.check_draw_counts(allocation, drawn)


def check_wave_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subjects the next wave would draw although excluded or already mapped (none when correct)."""
    drawn = stratified_draw(spark, data_dir)
    return checks.check_wave_overlap(drawn, ineligible_subjects(spark, data_dir))


def check_pseudonym_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonyms of the mapping table held by more than one raw id, with those ids."""
    return checks.check_pseudonym_collisions(tables.id_mappings(spark, data_dir))


def check_id_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of published releases that are raw ids of the log or missing, per wave and column."""
    return checks.check_id_leaks(tables.prior_release(spark, data_dir), tables.activity_log(spark, data_dir))


def mapping_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of each fault kind in the mapping table, per kind of id."""
    return checks.mapping_integrity_report(tables.id_mappings(spark, data_dir), tables.activity_log(spark, data_dir))


def release_completeness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published subjects whose released rows differ from their raw in-period history."""
    return checks.release_completeness_check(
        tables.prior_release(spark, data_dir), tables.id_mappings(spark, data_dir), tables.activity_log(spark, data_dir)
    )


def released_subjects_by_wave(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each published wave contains: rows, subjects, organizations, strata, time range."""
    return checks.released_subjects_by_wave(tables.prior_release(spark, data_dir))


def wave_overlap_across_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subjects mapped by more than one wave, with the waves and their pseudonym count."""
    return checks.wave_overlap_across_mappings(tables.id_mappings(spark, data_dir))


# ---------------------------------------------------------------- quality and profiles

def _valid(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return validation.valid_events(tables.activity_log(spark, data_dir), keep)


def _published_period(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return selection.period_events(
        tables.activity_log(spark, data_dir), DEFAULT_PERIOD_START, checks.PUBLISHED_PERIOD_END, keep
    )


def _first_release(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.prior_release(spark, data_dir).where(F.col("wave_id") == F.lit(FIRST_WAVE))


def compare_mean_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean history length of the whole valid log and of the first published wave, and the difference."""
    return quality.compare_mean_history(_valid(spark, data_dir), _first_release(spark, data_dir))


def compare_history_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentiles 10..90 of history length, whole valid log against the first published wave."""
    return quality.compare_history_percentiles(_valid(spark, data_dir), _first_release(spark, data_dir))


def sample_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per published wave: units, mean and median history against the published period's population."""
    return quality.sample_quality_report(_published_period(spark, data_dir), tables.prior_release(spark, data_dir))


def cohort_share_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cohort's share of units in the published period's population and in the first wave."""
    return quality.cohort_share_comparison(_published_period(spark, data_dir), _first_release(spark, data_dir))


def event_type_mix_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event type's share of rows in the published period's population and in the first wave."""
    return quality.event_type_mix_comparison(_published_period(spark, data_dir), _first_release(spark, data_dir))


def history_percentiles_by_stratum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stratum of the next wave: units, p10, p50, p90 and maximum of history length."""
    return quality.history_percentiles_by_stratum(history_length(spark, data_dir))


def organization_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per organization of the valid log: subjects, cohorts, events, first and last event time."""
    return profiles.organization_activity_summary(_valid(spark, data_dir))


def cohort_population_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cohort in the published period: organizations, subjects, units and events."""
    return profiles.cohort_population_summary(_published_period(spark, data_dir))


def multi_stratum_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subjects forming several sampling units in the published period, which can be drawn twice."""
    return profiles.multi_stratum_subjects(_published_period(spark, data_dir))


def duplicate_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows delivered more than once, with copies, files and first and last arrival."""
    return profiles.duplicate_event_report(tables.activity_log(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event month: rows, rows arriving over 48 hours late, and the largest lateness in days."""
    return profiles.late_arrival_report(_valid(spark, data_dir, ("received_at",)))


def exclusion_match_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each explicit exclusion: exact and loose (trimmed, lower-case) matches in the log."""
    exclusions = selection.explicit_exclusions(tables.exclusion_requests(spark, data_dir))
    return profiles.exclusion_match_report(exclusions, tables.activity_log(spark, data_dir))


def reidentification_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published subjects whom one known event singles out, at four time precisions."""
    return disclosure.reidentification_risk(tables.prior_release(spark, data_dir), _valid(spark, data_dir))


def respelled_subject_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """People whose id occurs in several spellings, and which of these wave 3 may draw."""
    return disclosure.respelled_subject_ids(_valid(spark, data_dir), ineligible_subjects(spark, data_dir))


def trace_released_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published events with their raw subjects and delivery files, kept in restricted storage."""
    path = new_work_dir(spark, "restricted/traces")
    with scratch_space(spark, "traces"):
        disclosure.trace_released_events(
            tables.prior_release(spark, data_dir), tables.id_mappings(spark, data_dir), tables.activity_log(spark, data_dir)
        ).write.parquet(path)
    return spark.read.parquet(path)


def misspelled_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subjects whose id is one typing error away from an excluded id."""
    return people.misspelled_exclusions(tables.exclusion_requests(spark, data_dir), tables.activity_log(spark, data_dir))


def withdrawal_notice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published ids of people who withdrew consent, with their rows in each wave."""
    return people.withdrawal_notice(
        tables.exclusion_requests(spark, data_dir), tables.id_mappings(spark, data_dir), tables.prior_release(spark, data_dir)
    )


def approx_history_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentiles 10..90 of history length over all units, from a quantile sketch."""
    return approx.approx_history_percentiles(_valid(spark, data_dir))


def approx_distinct_subjects_per_stratum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct subjects per stratum in the published period (HyperLogLog)."""
    return approx.approx_distinct_subjects_per_stratum(_published_period(spark, data_dir))


def approx_top_organizations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Organizations holding at least 1% of valid rows, with their row counts."""
    return approx.approx_top_organizations(_valid(spark, data_dir))


# ---------------------------------------------------------------- waves, sinks and audit

def _store(spark: SparkSession, purpose: str) -> ReleaseStore:
    return ReleaseStore(spark, new_work_dir(spark, purpose))


def _release_job(spark: SparkSession, data_dir: str, wave_id: int, with_mappings: bool, grain=monthly, least_people: int = 0):
    """Run one wave into a fresh store and return the store. A check that fires ends the job."""
    store = _store(spark, f"wave-{wave_id}")
    request = tables.wave_request(tables.wave_requests(spark, data_dir), wave_id)
    base = tables.id_mappings(spark, data_dir) if with_mappings else None
    waves.run_wave(tables.activity_log(spark, data_dir), tables.exclusion_requests(spark, data_dir), request, store, base,
                   grain=grain, least_people=least_people)
    return store


def release_first_wave(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish wave 1 from scratch (no earlier mappings) and return the published rows."""
    store = _release_job(spark, data_dir, FIRST_WAVE, with_mappings=False)
    return store.release(FIRST_WAVE)


def release_next_wave(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish wave 3 on top of the stored mappings and return the published rows."""
    store = _release_job(spark, data_dir, NEXT_WAVE, with_mappings=True)
    return store.release(NEXT_WAVE)


def release_yearly_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish wave 3 with strata of organization and cohort year."""
    return _release_job(spark, data_dir, NEXT_WAVE, with_mappings=True, grain=yearly).release(NEXT_WAVE)


def compare_released_wave(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish wave 3 and compare its history lengths with those of the whole valid log."""
    return quality.history_comparison(_valid(spark, data_dir), release_next_wave(spark, data_dir))


def release_cumulative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish wave 4 (new draw plus every earlier-mapped subject). Earlier mappings that
    leak a raw id or share a pseudonym end the job before anything is published."""
    store = _release_job(spark, data_dir, CUMULATIVE_WAVE, with_mappings=True)
    return store.release(CUMULATIVE_WAVE)


def _ledger(spark: SparkSession, data_dir: str) -> repair.PseudonymLedger:
    """Replacements outlive a run, so every run over the same tables finds those of the first."""
    return repair.PseudonymLedger(spark, lasting_dir(spark, "restricted/pseudonym-ledger", data_dir))


def _repaired_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    mappings = tables.id_mappings(spark, data_dir)
    with scratch_space(spark, "repair"):
        raw_ids = materialize(repair.known_raw_ids(mappings, tables.activity_log(spark, data_dir)))
        return repair.repair_id_mappings(mappings, raw_ids, _ledger(spark, data_dir))


def repair_id_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pseudonym in force of every mapped id, unsafe ones replaced for good."""
    return _repaired_mappings(spark, data_dir).select("kind", "original_id", "old_pseudonym", "pseudonym", "reissued")


def release_cumulative_repaired(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish wave 4 (new draw plus every earlier-mapped subject) with repaired mappings, which pass the checks."""
    store = _store(spark, "wave-repaired")
    request = tables.wave_request(tables.wave_requests(spark, data_dir), CUMULATIVE_WAVE)
    waves.run_wave(tables.activity_log(spark, data_dir), tables.exclusion_requests(spark, data_dir), request, store,
                   _repaired_mappings(spark, data_dir))
    return store.release(CUMULATIVE_WAVE)


def reissue_published_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """A new version of every released wave: same subjects, today's log, exclusions and safe pseudonyms."""
    store = repair.ReissueStore(spark, new_work_dir(spark, "reissues"))
    version = repair.reissue_waves(
        tables.activity_log(spark, data_dir), tables.exclusion_requests(spark, data_dir),
        tables.pending_wave_requests(tables.wave_requests(spark, data_dir), "released"),
        tables.id_mappings(spark, data_dir), _ledger(spark, data_dir), store,
    )
    return store.rows(version)


def release_coarsened_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish wave 3 with event times only as precise as five people share."""
    return _release_job(spark, data_dir, NEXT_WAVE, with_mappings=True, least_people=5).release(NEXT_WAVE)


# The wave that is drawn from uploads alone.
UPLOAD_WAVE = tables.WaveRequest(1, 300, date(2022, 1, 1), date(2024, 7, 1), draw_seed=20240701)


def release_from_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all uploads, draw 300 units from them and publish their events with the uploads' ``channel`` column."""
    uploads = ingest.FeedTable(spark, new_work_dir(spark, "restricted/uploads"), extra_columns=("channel",))
    events = ingest.ingest_event_feed(tables.feed_lines(spark, data_dir), uploads).events()
    store = _store(spark, "wave-uploads")
    nobody = spark.createDataFrame([], "wave_id long, professional_id string")
    waves.run_wave(events.withColumn("ts", event_time_text("ts")), nobody, UPLOAD_WAVE, store, None, extra_columns=uploads.extra_columns)
    return store.release(UPLOAD_WAVE.wave_id)


def clean_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a log with one id for each person and redelivered events once, with exclusions and mappings under
    the same ids and a quarantine of rows that name nobody; returns the cleaned events."""
    root, log = new_work_dir(spark, "restricted/clean-log"), tables.activity_log(spark, data_dir)
    cleaned = people.one_id_each(log)
    cleaned.withColumn("ts", event_time_text("ts")).write.parquet(tables.table_path(root, tables.ACTIVITY_LOG))
    people.nameless_events(log).write.parquet(f"{root}/nameless_events")
    exclusions = tables.exclusion_requests(spark, data_dir)
    exclusions.withColumn("professional_id", disclosure.subject_key(F.col("professional_id"))).write.parquet(
        tables.table_path(root, tables.EXCLUSION_REQUESTS))
    key = F.when(F.col("kind") == "professional", disclosure.subject_key(F.col("original_id"))).otherwise(F.col("original_id"))
    tables.id_mappings(spark, data_dir).withColumn("original_id", key).write.parquet(tables.table_path(root, tables.ID_MAPPINGS))
    return validation.valid_events(tables.activity_log(spark, root))


def sink_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wave 3's shareable CSV read back as text."""
    store = _release_job(spark, data_dir, NEXT_WAVE, with_mappings=True)
    return store.release_text(NEXT_WAVE)


def sink_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wave 3's roster of raw drawn subject ids, read back from restricted storage."""
    store = _release_job(spark, data_dir, NEXT_WAVE, with_mappings=True)
    return store.roster(NEXT_WAVE)


def sink_id_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mapping table after wave 3: earlier rows plus the wave's stored new rows."""
    base = tables.id_mappings(spark, data_dir)
    store = _release_job(spark, data_dir, NEXT_WAVE, with_mappings=True)
    merged = store.mappings(base)
    return merged.select("wave_id", "kind", "original_id", "pseudonym")


def wave_audit_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wave 3's audit row, read back from the store."""
    store = _release_job(spark, data_dir, NEXT_WAVE, with_mappings=True)
    audit = store.audit()
    if audit is None:
        return spark.createDataFrame([], waves.AUDIT_SCHEMA)
    return audit.select(*waves.AUDIT_COLUMNS)


def generate_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fresh pseudonyms for wave 3's unmapped organizations, stored, then read back."""
    mappings = tables.id_mappings(spark, data_dir)
    needed = unmapped_ids(spark, data_dir).select("kind", "original_id")
    store = _store(spark, "pseudonyms")
    fresh = pseudonyms.generate_pseudonyms(
        needed, mappings.select("pseudonym"), pseudonyms.raw_id_values(tables.activity_log(spark, data_dir))
    )
    store.append_mappings(NEXT_WAVE, fresh)
    return store.staged_mappings(NEXT_WAVE).select("kind", "original_id", "pseudonym")


def merge_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored mappings plus wave 3's generated pseudonyms; old rows win."""
    new = generate_pseudonyms(spark, data_dir)
    return pseudonyms.merge_mappings(tables.id_mappings(spark, data_dir), new, NEXT_WAVE)


# ---------------------------------------------------------------- wave requests and series

def validate_wave_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each wave request with its resolved period and the reason it cannot run, if any."""
    return tables.resolved_wave_requests(tables.wave_requests(spark, data_dir)).select(
        "wave_id", "after", "until", "problem"
    )


def _pending_allocations(spark: SparkSession, data_dir: str):
    requests = tables.resolved_wave_requests(tables.wave_requests(spark, data_dir)).where(
        F.col("status") == F.lit("pending")
    )
    allocations = series.pending_allocations(
        tables.activity_log(spark, data_dir),
        tables.exclusion_requests(spark, data_dir),
        tables.id_mappings(spark, data_dir),
        requests,
    )
    return requests, allocations


def wave_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible units and allocation totals of every pending request, without drawing or writing."""
    requests, allocations = _pending_allocations(spark, data_dir)
    return series.dry_run_report(requests, allocations)


def unfunded_strata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per runnable pending request: strata and units left without allocation."""
    return series.unfunded_report(_pending_allocations(spark, data_dir)[1])


def check_quota_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per runnable pending request: whether allocations sum to min(N, T)."""
    return series.quota_total_report(_pending_allocations(spark, data_dir)[1])


def release_wave_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every pending request in wave order into one fresh store and summarize each wave."""
    store = _store(spark, "series")
    outcomes = series.release_wave_series(
        tables.activity_log(spark, data_dir),
        tables.exclusion_requests(spark, data_dir),
        tables.pending_wave_requests(tables.wave_requests(spark, data_dir)),
        store,
        tables.id_mappings(spark, data_dir),
    )
    return series.series_summary(spark, outcomes)


# ---------------------------------------------------------------- feed and ingest

def feed_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per uploaded file: required columns missing from its header and extra header names."""
    return feed.feed_header_check(tables.feed_lines(spark, data_dir))


def scan_event_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of accepted uploads split into the five event columns by header name, text verbatim."""
    return feed.scan_event_csv(tables.feed_lines(spark, data_dir))


def parse_event_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per uploaded file: whether it loads as one event dataset, and why not."""
    return feed.parse_event_files(tables.feed_lines(spark, data_dir))


def ingest_event_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all uploads into a fresh event table and read it back."""
    table = ingest.FeedTable(spark, new_work_dir(spark, "feed"))
    return ingest.ingest_event_feed(tables.feed_lines(spark, data_dir), table).events()


def ingest_event_feed_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load some uploads, stop, load the rest in a second run, run once more (which
    adds nothing), and read the event table back."""
    lines = tables.feed_lines(spark, data_dir)
    table = ingest.FeedTable(spark, new_work_dir(spark, "feed-restart"))
    for max_files in (16, None, None):
        ingest.ingest_event_feed(lines, table, max_files)
    return table.events()


def ingest_activity_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the activity log into a versioned, date-partitioned table and read it back."""
    table = ingest.ActivityTable(spark, new_work_dir(spark, "activity"))
    table.load(tables.activity_log(spark, data_dir))
    return table.events()


def stratum_funding_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stratum of wave 3 with its size, quota, priority and allocation."""
    wave, _, _, total, quotas = _wave_quotas(spark, data_dir)
    priority = strata.stratum_priority(quotas)
    allocation = strata.allocate_sample(priority, wave.number_of_samples, total)
    return strata.stratum_funding_report(priority, allocation, wave.number_of_samples, total)


def sampling_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inclusion probability and design weight of every funded stratum of wave 3."""
    wave, _, _, total, quotas = _wave_quotas(spark, data_dir)
    priority = strata.stratum_priority(quotas)
    allocation = strata.allocate_sample(priority, wave.number_of_samples, total)
    return strata.sampling_weights(priority, allocation)


def weighted_history_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain and design-weighted sample means of history length for wave 3 against the truth."""
    wave, units, _, total, quotas = _wave_quotas(spark, data_dir)
    priority = strata.stratum_priority(quotas)
    allocation = strata.allocate_sample(priority, wave.number_of_samples, total)
    drawn = strata.stratified_draw(units, allocation, wave.draw_seed, wave.number_of_samples, total)
    return quality.weighted_history_estimate(units, drawn, strata.sampling_weights(priority, allocation))


def output_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subjects wave 4 releases: its new draw plus every earlier-mapped subject, minus exclusions."""
    wave, units, _, total, quotas = _wave_quotas(spark, data_dir, CUMULATIVE_WAVE)
    allocation = strata.allocate_sample(strata.stratum_priority(quotas), wave.number_of_samples, total)
    drawn = strata.stratified_draw(units, allocation, wave.draw_seed, wave.number_of_samples, total)
    excluded = selection.wave_exclusions(tables.exclusion_requests(spark, data_dir), CUMULATIVE_WAVE)
    return selection.output_roster(drawn, tables.id_mappings(spark, data_dir), excluded, wave.include_all_in_output)


# ---------------------------------------------------------------- streams

def _event_stream(spark: SparkSession, data_dir: str, files_per_trigger: int | None = 16) -> DataFrame:
    return feeds.table_stream(spark, tables.table_path(data_dir, tables.ACTIVITY_LOG), files_per_trigger)


def stream_event_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log into a fresh event table and read the table back."""
    events, _ = feeds.stream_event_feed(_event_stream(spark, data_dir), new_work_dir(spark, "stream-feed"))
    return spark.read.schema(EVENT_SCHEMA).parquet(events)


def stream_history_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each unit's history length and latest event time, kept by a stream over the log."""
    table = feeds.stream_history_length(_event_stream(spark, data_dir), new_work_dir(spark, "stream-history"))
    return table.latest(feeds.UNIT_HISTORY_SCHEMA)


def stream_stratum_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stratum sizes, events and mean history, kept current by a stream over the log."""
    return feeds.stream_stratum_stats(_event_stream(spark, data_dir), new_work_dir(spark, "stream-strata"))


def stream_late_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid rows arriving over 48 hours after their event time, appended by a stream."""
    path = feeds.stream_late_event_report(_event_stream(spark, data_dir), new_work_dir(spark, "stream-late"))
    return spark.read.schema(feeds.LATE_EVENTS_SCHEMA).parquet(path)


def stream_validation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery file: valid and invalid rows and the failing rules, kept by a stream."""
    table = feeds.stream_validation_counts(_event_stream(spark, data_dir), new_work_dir(spark, "stream-checks"))
    return table.latest(feeds.VALIDATION_COUNTS_SCHEMA)


def stream_daily_counts_watermarked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily events per organization from a stream, late rows dropped by a two-day watermark.

    The files of a stored log are not in order of arrival, so they count as one delivery.
    """
    log = _event_stream(spark, data_dir, files_per_trigger=None)
    path = feeds.stream_daily_counts_watermarked(log, new_work_dir(spark, "stream-daily"))
    return feeds.daily_counts(spark.read.schema(feeds.DAILY_COUNTS_SCHEMA).parquet(path))


def stream_event_feed_by_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the log as daily deliveries: every valid event with its delivery's watermark and whether it was late."""
    root = new_work_dir(spark, "stream-arrivals")
    arrivals.lay_out_deliveries(tables.activity_log(spark, data_dir), f"{root}/deliveries")
    table = arrivals.ArrivalTable(spark, root)
    table.catch_up(arrivals.deliveries(spark, f"{root}/deliveries"))
    return table.events()


def _unit_days(spark: SparkSession, data_dir: str) -> unit_days.UnitDayTable:
    table = unit_days.UnitDayTable(spark, new_work_dir(spark, "stream-unit-days"))
    table.catch_up(_event_stream(spark, data_dir))
    return table


def stream_daily_unit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sampling unit's events per day, kept by a stream over the log."""
    return _unit_days(spark, data_dir).counts()


def stream_wave_draws(spark: SparkSession, data_dir: str) -> DataFrame:
    """The units that every runnable pending wave would draw, from the daily counts that a stream keeps.

    The draws are checked against their allocations and kept in restricted storage.
    """
    requests = tables.resolved_wave_requests(tables.wave_requests(spark, data_dir)).where(F.col("status") == F.lit("pending"))
    path = new_work_dir(spark, "restricted/wave-draws")
    with scratch_space(spark, "wave-draws"):
        units = materialize(_unit_days(spark, data_dir).wave_units(
            series.runnable_requests(requests), tables.exclusion_requests(spark, data_dir), tables.id_mappings(spark, data_dir)))
        series.checked_draws(units, requests).write.parquet(path)
    return spark.read.parquet(path)


def scan_id_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earlier waves' mappings as stored: one typed row per mapping row, both kinds,
    repeats and conflicts kept (``load_id_mappings`` resolves them)."""
    return pseudonyms.scan_id_mappings(tables.id_mappings(spark, data_dir))
