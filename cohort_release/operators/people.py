"""People behind ids: misspelled exclusions, withdrawals, and a log with one id for each person."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohort_release.functions.joins import join_small
from cohort_release.functions.validation import is_valid_event
from cohort_release.operators.disclosure import subject_key
from cohort_release.operators.selection import explicit_exclusions
from cohort_release.operators.validation import VALID_EVENTS_SQL, valid_events
from cohort_release.schema import EVENT_COLUMNS, KIND_PROFESSIONAL, SUBJECT

# Ids up to this length are compared by what is left when one character goes, longer ones by their halves.
LONG_ID = 256


def _edit_keys(text: Column) -> Column:
    """Numbers of which two texts one edit apart share at least one.

    One edit apart means that the texts are equal once each has lost one character at
    most, so ids share the hash of a shortened form. Trying every character takes time
    that grows with the square of the length. Long ids use another rule: of two texts one
    edit apart, the shorter with n characters, either the first or the last n div 2
    characters agree.
    """
    length = F.length(text)
    shortened = F.transform(
        F.sequence(F.lit(1), F.greatest(length, F.lit(1))),
        lambda i: F.xxhash64(F.concat(text.substr(F.lit(1), i - 1), text.substr(i + 1, length))),
    )

    def halves(shorter: Column) -> list[Column]:
        half = F.floor(shorter / 2).cast("int")
        return [F.xxhash64(F.lit("first"), shorter, text.substr(F.lit(1), half)), F.xxhash64(F.lit("last"), shorter, text.substr(length - half + 1, half))]

    none = F.array().cast("array<bigint>")
    short = F.when(length <= LONG_ID + 1, F.concat(F.array(F.xxhash64(text)), shortened)).otherwise(none)
    long = F.when(length >= LONG_ID, F.array(*halves(length), *halves(length - 1))).otherwise(none)
    return F.array_distinct(F.concat(short, long))


def misspelled_exclusions(exclusion_requests: DataFrame, raw_events: DataFrame) -> DataFrame:
    """Excluded ids with every subject of the log whose id is exactly one edit apart.

    An edit inserts, deletes or replaces one character; case, accents and white space
    count. ``excluded_id_found`` tells that the excluded id is a subject itself, which
    makes a typing error less likely. The log is reduced to one row for each id, and ids
    meet on hashes of their shortened forms before they are compared.
    """
    excluded = explicit_exclusions(exclusion_requests).select("wave_id", SUBJECT)
    subjects = valid_events(raw_events).groupBy(F.col(SUBJECT).alias("subject_id")).agg(F.count(F.lit(1)).alias("events"))
    wanted = excluded.select(SUBJECT).distinct().select(SUBJECT, F.explode(_edit_keys(F.col(SUBJECT))).alias("_key"))
    keyed = subjects.select("subject_id", F.explode(_edit_keys(F.col("subject_id"))).alias("_key"))
    close = (
        join_small(keyed, wanted, "_key").where(F.levenshtein(SUBJECT, "subject_id", 1) == 1).select(SUBJECT, "subject_id").distinct()
    )
    found = subjects.select(F.col("subject_id").alias(SUBJECT), F.lit(True).alias("_found"))
    return (
        excluded.join(close, SUBJECT).join(subjects, "subject_id").join(found, SUBJECT, "left")
        .select("wave_id", SUBJECT, "subject_id", F.col("_found").isNotNull().alias("excluded_id_found"), "events")
    )


WITHDRAWAL = "withdrew consent"


def withdrawal_notice(exclusion_requests: DataFrame, mappings: DataFrame, releases: DataFrame) -> DataFrame:
    """Published ids of people who withdrew consent, for recipients of earlier releases.

    Ids with the same ``subject_key`` name one person. A published id stands for a person
    if any stored mapping links them, or if it is a raw id of theirs. ``shared`` warns
    that the id also stands for someone who has not withdrawn.
    """
    withdrawn = (
        exclusion_requests.where((subject_key(F.col("reason")) == WITHDRAWAL) & (subject_key(F.col(SUBJECT)) != ""))
        .groupBy(subject_key(F.col(SUBJECT)).alias("person"))
        .agg(F.min("requested_at").cast("timestamp_ntz").alias("withdrawn_at"))
    )
    published = releases.groupBy("wave_id", SUBJECT).agg(F.count(F.lit(1)).alias("released_rows"))
    mapped = mappings.where(F.col("kind") == KIND_PROFESSIONAL).select(
        F.col("pseudonym").alias(SUBJECT), subject_key(F.col("original_id")).alias("person"), F.lit(True).alias("mapped")
    )
    raw = published.select(SUBJECT, subject_key(F.col(SUBJECT)).alias("person"), F.lit(False).alias("mapped"))
    people = (
        mapped.unionByName(raw).where("person != ''").distinct().join(withdrawn, "person", "left").groupBy(SUBJECT)
        .agg(F.min("withdrawn_at").alias("withdrawn_at"), F.max(F.col("mapped") & F.col("withdrawn_at").isNull()).alias("shared"))
        .where("withdrawn_at is not null")
    )
    return join_small(published, people, SUBJECT).select("wave_id", SUBJECT, "withdrawn_at", "released_rows", "shared")


def one_id_each(raw_events: DataFrame) -> DataFrame:
    """The valid events under one id for each person (``subject_key``), redelivered events once.

    Repeats within one file are real; further files with the same event bring it again. So
    each event appears as often as in the file with most rows of it. Rows that name
    nobody are left out. Columns are the five event columns, times parsed.
    """
    named = valid_events(raw_events, ("source_file",)).withColumn(SUBJECT, subject_key(F.col(SUBJECT))).where(F.col(SUBJECT) != "")
    per_file = named.groupBy(*EVENT_COLUMNS, "source_file").agg(F.count(F.lit(1)).alias("_n"))
    most = per_file.groupBy(*EVENT_COLUMNS).agg(F.max("_n").alias("_n"))
    return most.select(*EVENT_COLUMNS, F.explode(F.sequence(F.lit(1).cast("long"), "_n")).alias("_copy")).drop("_copy")


def nameless_events(raw_events: DataFrame) -> DataFrame:
    """Valid events whose subject id is empty or white space, as delivered."""
    return raw_events.where(is_valid_event() & (subject_key(F.col(SUBJECT)) == ""))


_KEY = (
    r"translate(regexp_replace({id}, "
    r"'^[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|"
    r"[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), "
    r"'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

WITHDRAWAL_NOTICE_SQL = (
    "WITH gone AS (SELECT " + _KEY.replace("{id}", "professional_id") + " AS person, min(requested_at) AS withdrawn_at "
    "FROM exclusion_requests WHERE " + _KEY.replace("{id}", "reason") + " = 'withdrew consent' GROUP BY ALL HAVING person <> ''),\n"
    "mapped AS (SELECT DISTINCT pseudonym, " + _KEY.replace("{id}", "original_id") + " AS person FROM id_mappings WHERE kind = 'professional'),\n"
    "published AS (SELECT wave_id, professional_id, count(*) AS released_rows FROM prior_release GROUP BY ALL)\n"
    "SELECT wave_id, professional_id,\n"
    "  (SELECT min(withdrawn_at) FROM gone WHERE person = " + _KEY.replace("{id}", "professional_id") + "\n"
    "     OR person IN (SELECT person FROM mapped WHERE pseudonym = professional_id)) AS withdrawn_at, released_rows,\n"
    "  EXISTS (SELECT 1 FROM mapped WHERE pseudonym = professional_id AND person <> '' AND person NOT IN (SELECT person FROM gone)) AS shared\n"
    "FROM published WHERE withdrawn_at IS NOT NULL\n"
)

ONE_ID_EACH_SQL = (
    "WITH valid AS (" + VALID_EVENTS_SQL + "),\n"
    "keyed AS (SELECT organization_id, " + _KEY.replace("{id}", "professional_id") + r""" AS professional_id, professional_cohort, ts, event_type, source_file FROM valid),
numbered AS (SELECT *, row_number() OVER (PARTITION BY organization_id, professional_id, professional_cohort, ts, event_type, source_file) AS copy
             FROM keyed WHERE professional_id <> '')
SELECT organization_id, professional_id, professional_cohort, ts, event_type FROM (
  SELECT DISTINCT organization_id, professional_id, professional_cohort, ts, event_type, copy FROM numbered)
"""
)
