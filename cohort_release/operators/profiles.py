"""Population profiles that help plan a wave: who is in the log, how data
arrives, which rows repeat and which exclusions match nobody.

All are grouped aggregations with map-side partial aggregation, so a hot
organization or file costs one partial row per task, not one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohort_release.functions.joins import join_small
from cohort_release.operators.validation import VALID_EVENTS_SQL
from cohort_release.schema import EVENT_COLUMNS, ORGANIZATION, SUBJECT, UNIT_KEYS

LATE_AFTER_SECONDS = 48 * 3600


def _units(valid: DataFrame) -> DataFrame:
    """Sampling units with their events, first and last time; distinct counts then read units, not events."""
    return valid.groupBy(*UNIT_KEYS).agg(
        F.count(F.lit(1)).alias("events"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )


def organization_activity_summary(valid: DataFrame) -> DataFrame:
    """Per organization: distinct subjects and cohorts, events, first and last event time."""
    return _units(valid).groupBy(ORGANIZATION).agg(
        F.count_distinct(SUBJECT).alias("subjects"),
        F.count_distinct("professional_cohort").alias("cohorts"),
        F.sum("events").alias("events"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )


def cohort_population_summary(valid: DataFrame) -> DataFrame:
    """Per cohort: distinct organizations, subjects and (organization, subject) pairs, and events."""
    return _units(valid).groupBy("professional_cohort").agg(
        F.count_distinct(ORGANIZATION).alias("organizations"),
        F.count_distinct(SUBJECT).alias("subjects"),
        F.count(F.lit(1)).alias("units"),
        F.sum("events").alias("events"),
    )


def multi_stratum_subjects(valid: DataFrame) -> DataFrame:
    """Subjects forming more than one sampling unit (several organization-cohort pairs)."""
    return (
        _units(valid).groupBy(SUBJECT)
        .agg(
            F.count(F.lit(1)).alias("units"),
            F.count_distinct(ORGANIZATION).alias("organizations"),
            F.count_distinct("professional_cohort").alias("cohorts"),
            F.sum("events").alias("events"),
        )
        .where(F.col("units") > 1)
    )


def duplicate_event_report(raw_events: DataFrame) -> DataFrame:
    """Groups of raw rows equal in all five event columns (NULLs equal), with more than one copy."""
    return (
        raw_events.groupBy(*EVENT_COLUMNS)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("source_file").alias("files"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
        .where(F.col("copies") > 1)
    )


def lateness_seconds() -> F.Column:
    """Whole seconds from event time to arrival."""
    return F.timestamp_diff("SECOND", F.col("ts"), F.col("received_at").cast("timestamp_ntz"))


def is_late() -> F.Column:
    """Arrived more than 48 hours after the event time."""
    arrival = F.col("received_at").cast("timestamp_ntz")
    return arrival > F.col("ts") + F.expr(f"INTERVAL {LATE_AFTER_SECONDS} SECONDS")


def late_arrival_report(valid_with_arrival: DataFrame) -> DataFrame:
    """Per event month: rows, rows arriving more than 48 hours late and the
    largest lateness in days."""
    return (
        valid_with_arrival.groupBy(F.trunc(F.col("ts").cast("date"), "month").alias("event_month"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(is_late()).alias("late_rows"),
            F.max(lateness_seconds()).alias("_max_s"),
        )
        .select("event_month", "rows", "late_rows", (F.col("_max_s") / F.lit(86400.0)).alias("max_lateness_days"))
    )


def _trimmed_lower(column: F.Column) -> F.Column:
    return F.lower(F.regexp_replace(column, r"(?U)^\s+|\s+$", ""))


def exclusion_match_report(exclusions: DataFrame, raw_events: DataFrame) -> DataFrame:
    """For each explicit exclusion: whether an event has exactly that subject id,
    whether one matches after trimming and lower-casing, and how many events
    have the exact id. Only exact matches exclude anyone.

    The exclusion list is small and broadcast, so the log is only scanned.
    """
    ids = exclusions.select("wave_id", SUBJECT)
    exact_ids = ids.select(SUBJECT).distinct()
    loose_ids = ids.select(_trimmed_lower(F.col(SUBJECT)).alias("_loose")).distinct()
    exact = (
        join_small(raw_events.select(SUBJECT), exact_ids, SUBJECT, "left_semi")
        .groupBy(SUBJECT)
        .agg(F.count(F.lit(1)).alias("events"))
    )
    loose = join_small(
        raw_events.where(F.col(SUBJECT).isNotNull()).select(_trimmed_lower(F.col(SUBJECT)).alias("_loose")),
        loose_ids,
        "_loose",
        "left_semi",
    ).distinct().withColumn("loose_match", F.lit(True))
    out = ids.join(exact, SUBJECT, "left").withColumn("_loose", _trimmed_lower(F.col(SUBJECT)))
    out = out.join(loose, "_loose", "left")
    return out.select(
        "wave_id",
        SUBJECT,
        F.col("events").isNotNull().alias("exact_match"),
        F.coalesce("loose_match", F.lit(False)).alias("loose_match"),
        F.coalesce("events", F.lit(0)).cast("long").alias("events"),
    )


# DuckDB statements stating what the profile jobs return.
_VALID = "WITH valid AS (" + VALID_EVENTS_SQL + "),\n" + """valid_period AS (
  SELECT * FROM valid WHERE ts >= TIMESTAMP '2022-01-01 00:00:00' AND ts <= TIMESTAMP '2024-04-01 00:00:00')
"""

ORGANIZATION_ACTIVITY_SUMMARY_SQL = _VALID + r"""
SELECT organization_id, count(DISTINCT professional_id) AS subjects, count(DISTINCT professional_cohort) AS cohorts,
       count(*) AS events, min(ts) AS first_ts, max(ts) AS last_ts
FROM valid GROUP BY organization_id
"""

COHORT_POPULATION_SUMMARY_SQL = _VALID + r"""
SELECT professional_cohort, count(DISTINCT organization_id) AS organizations,
       count(DISTINCT professional_id) AS subjects,
       count(DISTINCT (organization_id, professional_id)) AS units, count(*) AS events
FROM valid_period GROUP BY professional_cohort
"""

MULTI_STRATUM_SUBJECTS_SQL = _VALID + r"""
SELECT professional_id, count(DISTINCT (organization_id, professional_cohort)) AS units,
       count(DISTINCT organization_id) AS organizations, count(DISTINCT professional_cohort) AS cohorts,
       count(*) AS events
FROM valid_period GROUP BY professional_id HAVING count(DISTINCT (organization_id, professional_cohort)) > 1
"""

DUPLICATE_EVENT_REPORT_SQL = r"""
SELECT organization_id, professional_id, professional_cohort, ts, event_type, count(*) AS copies,
       count(DISTINCT source_file) AS files, min(received_at) AS first_received_at,
       max(received_at) AS last_received_at
FROM activity_log GROUP BY ALL HAVING count(*) > 1
"""

LATE_ARRIVAL_REPORT_SQL = _VALID + r"""
SELECT CAST(date_trunc('month', ts) AS DATE) AS event_month, count(*) AS rows,
       count(*) FILTER (WHERE received_at - ts > INTERVAL 48 HOURS) AS late_rows,
       max(epoch(received_at) - epoch(ts)) / 86400.0 AS max_lateness_days
FROM valid GROUP BY ALL
"""

EXCLUSION_MATCH_REPORT_SQL = r"""
WITH ex AS (SELECT DISTINCT wave_id, professional_id FROM exclusion_requests WHERE professional_id IS NOT NULL),
counts AS (SELECT professional_id, count(*) AS events FROM activity_log
           WHERE professional_id IN (SELECT professional_id FROM ex) GROUP BY professional_id),
loose AS (SELECT DISTINCT lower(regexp_replace(professional_id, '^\s+|\s+$', '', 'g')) AS l
          FROM activity_log WHERE professional_id IS NOT NULL)
SELECT ex.wave_id, ex.professional_id, counts.events IS NOT NULL AS exact_match,
       lower(regexp_replace(ex.professional_id, '^\s+|\s+$', '', 'g')) IN (SELECT l FROM loose) AS loose_match,
       coalesce(counts.events, 0) AS events
FROM ex LEFT JOIN counts USING (professional_id)
"""
