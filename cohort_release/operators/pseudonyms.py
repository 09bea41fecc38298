"""Pseudonym mappings: resolving, extending and applying them.

The mapping table is long: one row per (wave_id, kind, original_id,
pseudonym, created_at). Earlier pseudonyms always win: for each (kind, raw id)
the row with the smallest wave, then earliest creation, then smallest
pseudonym is the one in force. New pseudonyms are random version-4 UUIDs from
the JVM's cryptographic generator; because they change on every evaluation
they are materialized once and only the stored copy is ever joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohort_release.functions.joins import join_small
from cohort_release.operators.selection import wave_sql
from cohort_release.runtime import materialize
from cohort_release.schema import KIND_ORGANIZATION, KIND_PROFESSIONAL, ORGANIZATION, SUBJECT

# Shape of a version-4 UUID as 36 lower-case characters.
UUID4_PATTERN = r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}\z"


def random_uuid() -> Column:
    """A fresh random version-4 UUID per row (``java.util.UUID.randomUUID``, backed by SecureRandom)."""
    return F.expr("java_method('java.util.UUID', 'randomUUID')")


def keyed_pseudonym(key: str, kind: Column | str, original_id: Column | str) -> Column:
    """Deterministic pseudonym for checks that must be recomputable: the first 32 hex
    digits of ``sha256(key|kind|id)``, grouped 8-4-4-4-12. Anyone holding the key
    can recompute it, so releases use random pseudonyms."""
    kind = F.col(kind) if isinstance(kind, str) else kind
    original_id = F.col(original_id) if isinstance(original_id, str) else original_id
    digest = F.sha2(F.concat_ws("|", F.lit(key), kind, original_id), 256)
    return F.concat_ws(
        "-",
        F.substring(digest, 1, 8),
        F.substring(digest, 9, 4),
        F.substring(digest, 13, 4),
        F.substring(digest, 17, 4),
        F.substring(digest, 21, 12),
    )


def scan_id_mappings(mappings: DataFrame) -> DataFrame:
    """The long mapping table with fixed column types, rows of unknown kinds left out."""
    return mappings.where(F.col("kind").isin(KIND_ORGANIZATION, KIND_PROFESSIONAL)).select(
        F.col("wave_id").cast("long"),
        F.col("kind").cast("string"),
        F.col("original_id").cast("string"),
        F.col("pseudonym").cast("string"),
        F.col("created_at").cast("timestamp_ntz"),
    )


SCAN_ID_MAPPINGS_SQL = r"""
SELECT wave_id, kind, original_id, pseudonym, created_at FROM id_mappings
WHERE kind IN ('organization', 'professional')
"""


def load_id_mappings(mappings: DataFrame) -> DataFrame:
    """One row per (kind, original_id): the winning pseudonym and its wave, and
    ``candidates``, the number of distinct pseudonyms the id has.

    A grouped ``min`` over (wave_id, created_at, pseudonym) picks the winner with
    map-side partial aggregation, so no window sorts whole groups.
    """
    return (
        mappings.groupBy("kind", "original_id")
        .agg(
            F.min(F.struct("wave_id", "created_at", "pseudonym")).alias("_win"),
            F.count_distinct("pseudonym").alias("candidates"),
        )
        .select(
            "kind",
            "original_id",
            F.col("_win.pseudonym").alias("pseudonym"),
            F.col("_win.wave_id").alias("wave_id"),
            "candidates",
        )
    )


LOAD_ID_MAPPINGS_SQL = r"""
SELECT kind, original_id,
       arg_min(pseudonym, (wave_id, created_at, pseudonym)) AS pseudonym,
       arg_min(wave_id, (wave_id, created_at, pseudonym)) AS wave_id,
       count(DISTINCT pseudonym) AS candidates
FROM id_mappings GROUP BY kind, original_id
"""


def unmapped_ids(eligible: DataFrame, mappings: DataFrame | None) -> DataFrame:
    """Organizations of the eligible events that still need a pseudonym, with
    the number of eligible rows of each."""
    counts = eligible.groupBy(F.col(ORGANIZATION).alias("original_id")).agg(F.count(F.lit(1)).alias("events"))
    if mappings is not None:
        known = mappings.where(F.col("kind") == F.lit(KIND_ORGANIZATION)).select("original_id").distinct()
        counts = join_small(counts, known, "original_id", "left_anti")
    return counts.select(F.lit(KIND_ORGANIZATION).alias("kind"), "original_id", "events")


def ids_needing_pseudonyms(
    selected_events: DataFrame, drawn_subjects: DataFrame, mappings: DataFrame | None
) -> DataFrame:
    """(kind, original_id) pairs of a wave without a mapping: organizations of the
    selected events and newly drawn subjects."""
    orgs = selected_events.select(F.lit(KIND_ORGANIZATION).alias("kind"), F.col(ORGANIZATION).alias("original_id"))
    subjects = drawn_subjects.select(F.lit(KIND_PROFESSIONAL).alias("kind"), F.col(SUBJECT).alias("original_id"))
    needed = orgs.unionByName(subjects).where(F.col("original_id").isNotNull()).distinct()
    if mappings is not None:
        needed = join_small(needed, mappings.select("kind", "original_id").distinct(), ["kind", "original_id"],
                            "left_anti")
    return needed


# Every value that random_uuid can give.
UUID_PATTERN = r"^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}\z"


def generate_pseudonyms(
    needed: DataFrame,
    existing_pseudonyms: DataFrame,
    raw_ids: DataFrame,
    max_rounds: int = 5,
) -> DataFrame:
    """Give each (kind, original_id) of ``needed`` a fresh random pseudonym.

    The draw is materialized, so its values never change afterwards. Values equal
    to another new value, to an existing pseudonym (``existing_pseudonyms.pseudonym``)
    or to a raw id (``raw_ids.value``) are drawn again; with 122 random bits this
    practically never happens, but the result is checked, not assumed. The raw ids
    are read once, for the few that are shaped like a pseudonym.
    """
    raw_ids = materialize(raw_ids.select("value").where(F.col("value").rlike(UUID_PATTERN)).distinct())
    fresh = materialize(needed.select("kind", "original_id").withColumn("pseudonym", random_uuid()))
    for _ in range(max_rounds):
        bad = materialize(clashing_pseudonyms(fresh, existing_pseudonyms, raw_ids))
        if bad.limit(1).count() == 0:
            return fresh
        keep = join_small(fresh, bad, "pseudonym", "left_anti")
        redo = join_small(fresh, bad, "pseudonym", "left_semi").select("kind", "original_id")
        fresh = materialize(keep.unionByName(redo.withColumn("pseudonym", random_uuid())))
    raise RuntimeError("could not draw distinct pseudonyms")


def clashing_pseudonyms(fresh: DataFrame, existing_pseudonyms: DataFrame, raw_ids: DataFrame) -> DataFrame:
    """New pseudonym values that are not unique among the new ones, or not new."""
    values = fresh.select("pseudonym").distinct()
    dup = fresh.groupBy("pseudonym").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("pseudonym")
    taken = existing_pseudonyms.select("pseudonym")
    raw = raw_ids.select(F.col("value").alias("pseudonym"))
    used = join_small(taken.unionByName(raw), values, "pseudonym", "left_semi")
    return dup.unionByName(used).distinct()


def raw_id_values(events: DataFrame) -> DataFrame:
    """Every raw organization and subject id of an event table, as one ``value`` column."""
    return events.select(F.col(ORGANIZATION).alias("value")).unionByName(
        events.select(F.col(SUBJECT).alias("value"))
    ).where(F.col("value").isNotNull())


def apply_pseudonyms(events: DataFrame, winners: DataFrame) -> DataFrame:
    """Replace both id columns with their pseudonyms, looking each id up once.

    Organization ids use the 'organization' mappings and subject ids the
    'professional' ones. An id without a mapping becomes NULL, never its raw
    value. Row count and the other columns are unchanged.
    """
    orgs = winners.where(F.col("kind") == F.lit(KIND_ORGANIZATION)).select(
        F.col("original_id").alias("_org_raw"), F.col("pseudonym").alias("_org_pseudonym")
    )
    subjects = winners.where(F.col("kind") == F.lit(KIND_PROFESSIONAL)).select(
        F.col("original_id").alias("_subject_raw"), F.col("pseudonym").alias("_subject_pseudonym")
    )
    columns = events.columns
    out = join_small(events.withColumn("_org_raw", F.col(ORGANIZATION)), orgs, "_org_raw", "left")
    out = join_small(out.withColumn("_subject_raw", F.col(SUBJECT)), subjects, "_subject_raw", "left")
    replaced = {ORGANIZATION: F.col("_org_pseudonym"), SUBJECT: F.col("_subject_pseudonym")}
    return out.select(*[replaced.get(c, F.col(c)).alias(c) for c in columns])


def merge_mappings(old: DataFrame, new: DataFrame, wave_id: int) -> DataFrame:
    """Old rows unchanged (repeats and conflicts included) plus one row per new
    (kind, original_id) that has no old row of its kind, tagged with ``wave_id``.
    Merging the same new batch twice adds nothing the second time."""
    old_rows = old.select("wave_id", "kind", "original_id", "pseudonym")
    additions = join_small(
        new.select("kind", "original_id", "pseudonym").dropDuplicates(["kind", "original_id"]),
        old.select("kind", "original_id").distinct(),
        ["kind", "original_id"],
        "left_anti",
    ).select(F.lit(wave_id).cast("long").alias("wave_id"), "kind", "original_id", "pseudonym")
    return old_rows.unionByName(additions)


APPLY_PSEUDONYMS_SQL = wave_sql(
    r""",
win AS (SELECT kind, original_id, arg_min(pseudonym, (wave_id, created_at, pseudonym)) AS pseudonym
        FROM id_mappings GROUP BY kind, original_id),
selected AS (
  SELECT * FROM in_period WHERE professional_id IN (
    SELECT original_id FROM id_mappings WHERE kind = 'professional' AND wave_id = 1
    EXCEPT SELECT professional_id FROM exclusion_requests WHERE wave_id = 1 AND professional_id IS NOT NULL))
SELECT o.pseudonym AS organization_id, p.pseudonym AS professional_id, s.professional_cohort, s.ts, s.event_type
FROM selected s
LEFT JOIN win o ON o.kind = 'organization' AND o.original_id = s.organization_id
LEFT JOIN win p ON p.kind = 'professional' AND p.original_id = s.professional_id
""",
    1,
)
