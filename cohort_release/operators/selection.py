"""Which events and subjects take part in a wave.

Period filters, explicit exclusions, earlier mappings and rosters are all
expressed as filters and semi/anti joins, so exclusion lists with NULLs are
safe (an anti join never turns into an empty ``NOT IN``) and no id list ever
travels to the driver.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohort_release.functions.joins import join_small
from cohort_release.functions.validation import event_time_text_bound, midnight
from cohort_release.operators.validation import VALID_EVENTS_SQL, valid_events
from cohort_release.schema import KIND_ORGANIZATION, KIND_PROFESSIONAL, SUBJECT


def in_period(events: DataFrame, after: date, until: date) -> DataFrame:
    """Keep parsed events with ``after 00:00:00 <= ts <= until 00:00:00``.

    The end bound is midnight at the *start* of ``until``, so the rest of
    that day is outside the period.
    """
    return events.where(F.col("ts").between(midnight(after), midnight(until)))


def period_events(raw_events: DataFrame, after: date, until: date, keep: tuple[str, ...] = ()) -> DataFrame:
    """Valid events of the raw log inside the period, ``ts`` parsed.

    A redundant comparison on the raw text (valid times are fixed-width text,
    so text order is time order) reaches the Parquet scan as a pushed filter
    and lets row groups outside the period be skipped.
    """
    text = F.col("ts")
    pruned = raw_events.where(
        (text >= event_time_text_bound(after)) & (text <= event_time_text_bound(until))
    )
    return in_period(valid_events(pruned, keep), after, until)


def filter_period(raw_events: DataFrame, after: date, until: date) -> DataFrame:
    """Valid events in the period with the five event columns, ``ts`` parsed."""
    return period_events(raw_events, after, until)


def explicit_exclusions(exclusion_requests: DataFrame) -> DataFrame:
    """One row per distinct (wave, raw subject id) explicitly excluded, exact text.

    ``requests`` counts the requests for the pair, ``first_requested_at`` is the earliest.
    """
    return (
        exclusion_requests.where(F.col(SUBJECT).isNotNull())
        .groupBy("wave_id", SUBJECT)
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.min("requested_at").cast("timestamp_ntz").alias("first_requested_at"),
        )
    )


EXPLICIT_EXCLUSIONS_SQL = r"""
SELECT wave_id, professional_id, count(*) AS requests, min(requested_at) AS first_requested_at
FROM exclusion_requests WHERE professional_id IS NOT NULL
GROUP BY wave_id, professional_id
"""


def wave_exclusions(exclusion_requests: DataFrame, wave_id: int) -> DataFrame:
    """Distinct non-null raw subject ids explicitly excluded from one wave."""
    return (
        exclusion_requests.where((F.col("wave_id") == F.lit(wave_id)) & F.col(SUBJECT).isNotNull())
        .select(SUBJECT)
        .distinct()
    )


def mapped_ids(mappings: DataFrame, kind: str) -> DataFrame:
    """Distinct raw ids of one kind that already have a mapping, named after their event column."""
    column = SUBJECT if kind == KIND_PROFESSIONAL else "organization_id"
    return (
        mappings.where(F.col("kind") == F.lit(kind)).select(F.col("original_id").alias(column)).distinct()
    )


def mapped_subjects(mappings: DataFrame) -> DataFrame:
    """Distinct raw subject ids that already have a pseudonym."""
    return mapped_ids(mappings, KIND_PROFESSIONAL)


def mapped_organizations(mappings: DataFrame) -> DataFrame:
    """Distinct raw organization ids that already have a pseudonym."""
    return mapped_ids(mappings, KIND_ORGANIZATION)


def exclude_subjects(events: DataFrame, excluded: DataFrame) -> DataFrame:
    """Drop every event whose subject id equals an excluded id, exact text.

    Rows with a NULL subject id are kept and a NULL exclusion removes nothing.
    """
    ids = excluded.select(SUBJECT).where(F.col(SUBJECT).isNotNull()).distinct()
    return join_small(events, ids, SUBJECT, "left_anti")


def eligible_population(
    raw_events: DataFrame,
    after: date,
    until: date,
    excluded: DataFrame,
    mappings: DataFrame | None,
) -> DataFrame:
    """Events a wave may draw from: valid, in period, subject neither explicitly
    excluded nor already mapped. Repeated rows stay repeated."""
    events = exclude_subjects(period_events(raw_events, after, until), excluded)
    if mappings is not None:
        events = join_small(events, mapped_subjects(mappings), SUBJECT, "left_anti")
    return events


def select_subject_events(events: DataFrame, roster: DataFrame) -> DataFrame:
    """All events of the roster's subjects, matched on subject id alone (any
    organization or cohort), repeats kept."""
    subjects = roster.select(SUBJECT).where(F.col(SUBJECT).isNotNull()).distinct()
    return join_small(events, subjects, SUBJECT, "left_semi")


def ineligible_subjects(excluded: DataFrame, mappings: DataFrame) -> DataFrame:
    """Subjects a next wave may not draw, flagged ``excluded`` (explicit exclusion)
    and ``mapped`` (already has a pseudonym)."""
    left = excluded.select(SUBJECT).distinct().withColumn("excluded", F.lit(True))
    right = mapped_subjects(mappings).withColumn("mapped", F.lit(True))
    return left.join(right, SUBJECT, "full_outer").select(
        SUBJECT,
        F.coalesce("excluded", F.lit(False)).alias("excluded"),
        F.coalesce("mapped", F.lit(False)).alias("mapped"),
    )


def output_roster(
    drawn_units: DataFrame, mappings: DataFrame | None, excluded: DataFrame, include_all_in_output: bool
) -> DataFrame:
    """Subjects whose events a wave releases, with ``source`` 'drawn' or 'mapped'.

    The new draw always; in cumulative mode also every earlier-mapped subject;
    minus explicit exclusions. Mapped subjects are never drawn, so a subject has
    one source.
    """
    drawn = drawn_units.select(SUBJECT).distinct().withColumn("source", F.lit("drawn"))
    roster = drawn
    if include_all_in_output and mappings is not None:
        mapped = mapped_subjects(mappings).withColumn("source", F.lit("mapped"))
        roster = drawn.unionByName(join_small(mapped, drawn.select(SUBJECT), SUBJECT, "left_anti"))
    return join_small(roster, excluded.select(SUBJECT), SUBJECT, "left_anti")


# DuckDB pieces shared by the wave statements. {wave} is a wave id literal.
WAVE_PERIOD_CTE = r"""
wave AS (
  SELECT wave_id, number_of_samples AS n, coalesce(start_period, DATE '2022-01-01') AS after,
         end_period AS until, include_all_in_output, draw_seed
  FROM wave_requests WHERE wave_id = {wave}
),
valid AS (""" + VALID_EVENTS_SQL + r"""),
in_period AS (
  SELECT v.organization_id, v.professional_id, v.professional_cohort, v.ts, v.event_type
  FROM valid v, wave w
  WHERE v.ts >= CAST(w.after AS TIMESTAMP) AND v.ts <= CAST(w.until AS TIMESTAMP)
),
excluded AS (
  SELECT DISTINCT professional_id FROM exclusion_requests
  WHERE wave_id = {wave} AND professional_id IS NOT NULL
),
mapped AS (
  SELECT DISTINCT original_id AS professional_id FROM id_mappings WHERE kind = 'professional'
),
eligible AS (
  SELECT * FROM in_period
  WHERE professional_id NOT IN (SELECT professional_id FROM excluded)
    AND professional_id NOT IN (SELECT professional_id FROM mapped)
)"""


def wave_sql(body: str, wave: int) -> str:
    """A DuckDB statement over one wave's period, exclusions and eligible events."""
    return "WITH " + WAVE_PERIOD_CTE.replace("{wave}", str(wave)) + "\n" + body


FILTER_PERIOD_SQL = wave_sql(
    "SELECT organization_id, professional_id, professional_cohort, ts, event_type FROM in_period", 5
)

ELIGIBLE_POPULATION_SQL = wave_sql(
    "SELECT organization_id, professional_id, professional_cohort, ts, event_type FROM eligible", 3
)

EXCLUDE_SUBJECTS_SQL = r"""
SELECT organization_id, professional_id, professional_cohort, ts, event_type, received_at, source_file
FROM activity_log
WHERE professional_id IS NULL OR professional_id NOT IN (
  SELECT professional_id FROM exclusion_requests WHERE wave_id = 3 AND professional_id IS NOT NULL)
"""

SELECT_SUBJECT_EVENTS_SQL = wave_sql(
    r"""
SELECT organization_id, professional_id, professional_cohort, ts, event_type FROM in_period
WHERE professional_id IN (
  SELECT original_id FROM id_mappings WHERE kind = 'professional' AND wave_id = 1
  EXCEPT SELECT professional_id FROM exclusion_requests WHERE wave_id = 1 AND professional_id IS NOT NULL)
""",
    1,
)

INELIGIBLE_SUBJECTS_SQL = r"""
WITH ex AS (SELECT DISTINCT professional_id FROM exclusion_requests
            WHERE wave_id = 3 AND professional_id IS NOT NULL),
     mp AS (SELECT DISTINCT original_id AS professional_id FROM id_mappings WHERE kind = 'professional')
SELECT coalesce(ex.professional_id, mp.professional_id) AS professional_id,
       ex.professional_id IS NOT NULL AS excluded, mp.professional_id IS NOT NULL AS mapped
FROM ex FULL OUTER JOIN mp ON ex.professional_id = mp.professional_id
"""
