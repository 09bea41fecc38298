"""Release checks. Each returns a report DataFrame; an empty report (or all
``ok``) means the check passed. The wave pipelines run them before publishing
and stop on any violation."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohort_release.functions.joins import join_small
from cohort_release.operators.pseudonyms import load_id_mappings
from cohort_release.operators.selection import period_events
from cohort_release.operators.validation import VALID_EVENTS_SQL
from cohort_release.schema import (
    DEFAULT_PERIOD_START,
    KIND_ORGANIZATION,
    KIND_PROFESSIONAL,
    ORGANIZATION,
    STRATUM_KEYS,
    SUBJECT,
)


# End of the period of the waves already published.
PUBLISHED_PERIOD_END = date(2024, 4, 1)


def check_quota_total(wave_id: int, allocation: DataFrame, n: int, total: int) -> DataFrame:
    """One row: ``expected_total = min(N, T)``, the allocated sum and whether they agree."""
    expected = min(n, total)
    allocated = allocation.agg(F.coalesce(F.sum("allocated"), F.lit(0)).cast("long").alias("allocated_total"))
    return allocated.select(
        F.lit(wave_id).cast("long").alias("wave_id"),
        F.lit(expected).cast("long").alias("expected_total"),
        "allocated_total",
        (F.col("allocated_total") == F.lit(expected)).alias("ok"),
    )


def check_draw_counts(allocation: DataFrame, drawn: DataFrame) -> DataFrame:
    """Per stratum funded or drawn from: allocated, drawn and whether they agree."""
    drawn_counts = drawn.groupBy(*STRATUM_KEYS).agg(F.count(F.lit(1)).alias("drawn"))
    funded = allocation.select(*STRATUM_KEYS, "allocated")
    return funded.join(drawn_counts, list(STRATUM_KEYS), "full_outer").select(
        *STRATUM_KEYS,
        F.coalesce("allocated", F.lit(0)).cast("long").alias("allocated"),
        F.coalesce("drawn", F.lit(0)).cast("long").alias("drawn"),
        (F.coalesce("allocated", F.lit(0)) == F.coalesce("drawn", F.lit(0))).alias("ok"),
    )


def check_wave_overlap(drawn: DataFrame, ineligible: DataFrame) -> DataFrame:
    """Drawn subjects that were ineligible (explicitly excluded or already mapped)."""
    subjects = drawn.select(SUBJECT).distinct()
    return join_small(ineligible.select(SUBJECT, "excluded", "mapped"), subjects, SUBJECT, "left_semi")


def check_pseudonym_collisions(mappings: DataFrame) -> DataFrame:
    """Pseudonyms of one kind held by more than one distinct raw id, with those ids sorted."""
    pairs = mappings.select("kind", "pseudonym", "original_id").distinct()
    shared = (
        pairs.groupBy("kind", "pseudonym")
        .agg(F.count(F.lit(1)).alias("ids"))
        .where(F.col("ids") > 1)
    )
    listed = join_small(pairs, shared.select("kind", "pseudonym"), ["kind", "pseudonym"], "left_semi")
    return (
        listed.groupBy("kind", "pseudonym")
        .agg(F.count(F.lit(1)).alias("ids"), F.sort_array(F.collect_list("original_id")).alias("original_ids"))
    )


CHECK_PSEUDONYM_COLLISIONS_SQL = r"""
SELECT kind, pseudonym, count(DISTINCT original_id) AS ids, list_sort(list(DISTINCT original_id)) AS original_ids
FROM id_mappings GROUP BY kind, pseudonym HAVING count(DISTINCT original_id) > 1
"""


def released_id_values(release: DataFrame) -> DataFrame:
    """(wave_id, column_name, value) for both id columns of release rows."""
    return release.select(
        "wave_id",
        F.explode(
            F.array(
                F.struct(F.lit(ORGANIZATION).alias("column_name"), F.col(ORGANIZATION).alias("value")),
                F.struct(F.lit(SUBJECT).alias("column_name"), F.col(SUBJECT).alias("value")),
            )
        ).alias("_id"),
    ).select("wave_id", "_id.column_name", "_id.value")


def distinct_raw_ids(raw_events: DataFrame) -> DataFrame:
    """Every (kind, value) of the id columns of an event table, once."""
    ids = F.array(
        F.struct(F.lit(KIND_ORGANIZATION).alias("kind"), F.col(ORGANIZATION).alias("value")),
        F.struct(F.lit(KIND_PROFESSIONAL).alias("kind"), F.col(SUBJECT).alias("value")),
    )
    pairs = raw_events.select(ORGANIZATION, SUBJECT).distinct()
    return pairs.select(F.inline(ids)).where(F.col("value").isNotNull()).distinct()


def check_id_leaks(release: DataFrame, raw_events: DataFrame) -> DataFrame:
    """Release ids that are missing or equal a raw id of the same column.

    The log is scanned once and reduced to its distinct ids before the join, so
    neither its rows nor a hot organization are shuffled.
    """
    return leaked_ids(release, distinct_raw_ids(raw_events))


def leaked_ids(release: DataFrame, raw_ids: DataFrame) -> DataFrame:
    """Release ids that are missing or among ``raw_ids`` (kind, value), with their waves, columns and rows."""
    values = released_id_values(release)
    candidates = values.where(F.col("value").isNotNull()).select("column_name", "value").distinct()
    raw = raw_ids.select(
        F.when(F.col("kind") == KIND_ORGANIZATION, ORGANIZATION).otherwise(SUBJECT).alias("column_name"), "value"
    )
    leaked = join_small(raw, candidates, ["column_name", "value"], "left_semi")
    hits = join_small(values.where(F.col("value").isNotNull()), leaked, ["column_name", "value"], "left_semi")
    missing = values.where(F.col("value").isNull())
    return (
        hits.unionByName(missing)
        .groupBy("wave_id", "column_name", "value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


CHECK_ID_LEAKS_SQL = r"""
WITH vals AS (
  SELECT wave_id, 'organization_id' AS column_name, organization_id AS value FROM prior_release
  UNION ALL SELECT wave_id, 'professional_id', professional_id FROM prior_release
)
SELECT wave_id, column_name, value, count(*) AS rows FROM vals
WHERE value IS NULL
   OR (column_name = 'organization_id'
       AND value IN (SELECT organization_id FROM activity_log WHERE organization_id IS NOT NULL))
   OR (column_name = 'professional_id'
       AND value IN (SELECT professional_id FROM activity_log WHERE professional_id IS NOT NULL))
GROUP BY ALL
"""


def mapping_integrity_report(mappings: DataFrame, raw_events: DataFrame) -> DataFrame:
    """Counts of each fault kind in a mapping table, per id kind, only where found.

    repeated_row: extra copies of identical (wave_id, kind, original_id, pseudonym) rows;
    self_mapped: raw ids mapped to themselves; shared_pseudonym: pseudonyms held by
    several raw ids; pseudonym_is_raw_id: pseudonyms equal to a raw id of their kind
    (in the mapping table or the event log); conflicting_pseudonyms: raw ids with
    several distinct pseudonyms.
    """
    m = mappings.select("wave_id", "kind", "original_id", "pseudonym")
    repeated = (
        m.groupBy("wave_id", "kind", "original_id", "pseudonym")
        .agg((F.count(F.lit(1)) - 1).alias("extra"))
        .groupBy("kind")
        .agg(F.sum("extra").alias("affected"))
        .withColumn("problem", F.lit("repeated_row"))
    )
    self_mapped = (
        m.where(F.col("original_id") == F.col("pseudonym"))
        .groupBy("kind")
        .agg(F.count_distinct("original_id").alias("affected"))
        .withColumn("problem", F.lit("self_mapped"))
    )
    shared = (
        m.groupBy("kind", "pseudonym")
        .agg(F.count_distinct("original_id").alias("ids"))
        .where(F.col("ids") > 1)
        .groupBy("kind")
        .agg(F.count(F.lit(1)).alias("affected"))
        .withColumn("problem", F.lit("shared_pseudonym"))
    )
    conflicting = (
        m.groupBy("kind", "original_id")
        .agg(F.count_distinct("pseudonym").alias("p"))
        .where(F.col("p") > 1)
        .groupBy("kind")
        .agg(F.count(F.lit(1)).alias("affected"))
        .withColumn("problem", F.lit("conflicting_pseudonyms"))
    )
    pseudonyms = m.select("kind", F.col("pseudonym").alias("value")).distinct()
    known_raw = m.select("kind", F.col("original_id").alias("value"))
    raw_hits = join_small(known_raw.unionByName(distinct_raw_ids(raw_events)), pseudonyms,
                          ["kind", "value"], "left_semi").distinct()
    pseudonym_is_raw = (
        raw_hits.groupBy("kind")
        .agg(F.count(F.lit(1)).alias("affected"))
        .withColumn("problem", F.lit("pseudonym_is_raw_id"))
    )
    report = repeated
    for part in (self_mapped, shared, conflicting, pseudonym_is_raw):
        report = report.unionByName(part)
    return report.where(F.col("affected") > 0).select("problem", "kind", F.col("affected").cast("long"))


MAPPING_INTEGRITY_REPORT_SQL = r"""
WITH m AS (SELECT wave_id, kind, original_id, pseudonym FROM id_mappings),
rep AS (SELECT 'repeated_row' AS problem, kind, sum(c - 1) AS affected
        FROM (SELECT kind, count(*) AS c FROM m GROUP BY wave_id, kind, original_id, pseudonym) GROUP BY kind),
selfm AS (SELECT 'self_mapped', kind, count(DISTINCT original_id) FROM m WHERE original_id = pseudonym GROUP BY kind),
shared AS (SELECT 'shared_pseudonym', kind, count(*) FROM
           (SELECT kind, pseudonym FROM m GROUP BY kind, pseudonym
            HAVING count(DISTINCT original_id) > 1) GROUP BY kind),
conf AS (SELECT 'conflicting_pseudonyms', kind, count(*) FROM
         (SELECT kind, original_id FROM m GROUP BY kind, original_id
          HAVING count(DISTINCT pseudonym) > 1) GROUP BY kind),
raw AS (SELECT kind, original_id AS value FROM m
        UNION SELECT 'organization', organization_id FROM activity_log WHERE organization_id IS NOT NULL
        UNION SELECT 'professional', professional_id FROM activity_log WHERE professional_id IS NOT NULL),
israw AS (SELECT 'pseudonym_is_raw_id', p.kind, count(*) FROM (SELECT DISTINCT kind, pseudonym FROM m) p
          WHERE EXISTS (SELECT 1 FROM raw r WHERE r.kind = p.kind AND r.value = p.pseudonym) GROUP BY p.kind)
SELECT problem, kind, CAST(affected AS BIGINT) AS affected FROM (
  SELECT * FROM rep UNION ALL SELECT * FROM selfm UNION ALL SELECT * FROM shared
  UNION ALL SELECT * FROM conf UNION ALL SELECT * FROM israw) WHERE affected > 0
"""


def release_completeness_check(prior_release: DataFrame, mappings: DataFrame, raw_events: DataFrame,
                               after=DEFAULT_PERIOD_START, until=None) -> DataFrame:
    """Published subjects whose released row count differs from their raw history.

    Released count: release rows per (wave, subject pseudonym). Expected count:
    valid raw rows in the period of every raw id whose winning subject mapping is
    that pseudonym. Of several raw ids only those that the release's own wave mapped
    count, if there are any, as a wave publishes the subjects it mapped. Rows whose
    pseudonym maps to no raw id are reported with ``raw_found`` false and a NULL
    expected count.
    """
    until = until or PUBLISHED_PERIOD_END
    released = prior_release.groupBy("wave_id", SUBJECT).agg(F.count(F.lit(1)).alias("released_rows"))
    winners = load_id_mappings(mappings).where(F.col("kind") == F.lit(KIND_PROFESSIONAL)).select(
        F.col("pseudonym").alias(SUBJECT), F.col("original_id").alias("_raw"), F.col("wave_id").alias("_mapped_by")
    )
    pseudonyms = released.select(SUBJECT).distinct()
    wanted = join_small(winners, pseudonyms, SUBJECT, "left_semi")
    raw_counts = join_small(
        period_events(raw_events, after, until).select(F.col(SUBJECT).alias("_raw")),
        wanted.select("_raw").distinct(),
        "_raw",
        "left_semi",
    ).groupBy("_raw").agg(F.count(F.lit(1)).alias("_n"))
    expected = (
        wanted.join(raw_counts, "_raw", "left")
        .groupBy(SUBJECT, "_mapped_by")
        .agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("_n"))
    )
    own = F.sum(F.when(F.col("_mapped_by") == F.col("wave_id"), F.col("_n")))
    joined = (
        released.join(expected, SUBJECT, "left")
        .groupBy("wave_id", SUBJECT, "released_rows")
        .agg(F.coalesce(own, F.sum("_n")).alias("expected_rows"))
    )
    return joined.where(F.col("expected_rows").isNull() | (F.col("expected_rows") != F.col("released_rows"))).select(
        "wave_id",
        SUBJECT,
        F.col("expected_rows").isNotNull().alias("raw_found"),
        "released_rows",
        "expected_rows",
    )


def released_subjects_by_wave(prior_release: DataFrame) -> DataFrame:
    """What each earlier wave published: rows, subjects, organizations, strata and time range."""
    ts = F.col("ts").try_cast("timestamp_ntz")
    return prior_release.groupBy("wave_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(SUBJECT).alias("subjects"),
        F.count_distinct(ORGANIZATION).alias("organizations"),
        F.count_distinct(ORGANIZATION, "professional_cohort").alias("strata"),
        F.min(ts).alias("first_ts"),
        F.max(ts).alias("last_ts"),
    )


RELEASED_SUBJECTS_BY_WAVE_SQL = r"""
SELECT wave_id, count(*) AS rows, count(DISTINCT professional_id) AS subjects,
       count(DISTINCT organization_id) AS organizations,
       count(DISTINCT (organization_id, professional_cohort)) AS strata,
       min(try_cast(ts AS TIMESTAMP)) AS first_ts, max(try_cast(ts AS TIMESTAMP)) AS last_ts
FROM prior_release GROUP BY wave_id
"""


def wave_overlap_across_mappings(mappings: DataFrame) -> DataFrame:
    """Subjects mapped by more than one wave, with their waves and pseudonym count."""
    return (
        mappings.where(F.col("kind") == F.lit(KIND_PROFESSIONAL))
        .groupBy("original_id")
        .agg(
            F.sort_array(F.collect_set("wave_id")).alias("waves"),
            F.count_distinct("pseudonym").alias("pseudonyms"),
        )
        .where(F.size("waves") > 1)
    )


WAVE_OVERLAP_ACROSS_MAPPINGS_SQL = r"""
SELECT original_id, list_sort(list(DISTINCT wave_id)) AS waves, count(DISTINCT pseudonym) AS pseudonyms
FROM id_mappings WHERE kind = 'professional' GROUP BY original_id HAVING count(DISTINCT wave_id) > 1
"""


RELEASE_COMPLETENESS_CHECK_SQL = r"""
WITH valid AS (""" + VALID_EVENTS_SQL + r"""),
win AS (SELECT original_id, arg_min(pseudonym, (wave_id, created_at, pseudonym)) AS pseudonym, min(wave_id) AS mapped_by
        FROM id_mappings WHERE kind = 'professional' GROUP BY original_id),
raw_n AS (SELECT win.*, coalesce(v.n, 0) AS n FROM win LEFT JOIN (
            SELECT professional_id AS original_id, count(*) AS n FROM valid
            WHERE ts >= TIMESTAMP '2022-01-01 00:00:00' AND ts <= TIMESTAMP '2024-04-01 00:00:00' GROUP BY ALL) v USING (original_id)),
rel AS (SELECT wave_id, professional_id, count(*) AS released_rows FROM prior_release GROUP BY ALL),
found AS (
  SELECT rel.wave_id, rel.professional_id, rel.released_rows,
         CAST(coalesce(sum(n) FILTER (WHERE mapped_by = rel.wave_id), sum(n)) AS BIGINT) AS expected_rows
  FROM rel LEFT JOIN raw_n ON raw_n.pseudonym = rel.professional_id GROUP BY ALL)
SELECT wave_id, professional_id, expected_rows IS NOT NULL AS raw_found, released_rows, expected_rows
FROM found WHERE expected_rows IS NULL OR expected_rows <> released_rows
"""
