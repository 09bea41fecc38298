"""Repair of stored pseudonyms, and new versions of waves published before.

Earlier mappings may hold pseudonyms that must not be published again: raw ids, or values
shared by two people. They are replaced once and for all: a replacement is random, is
written to a ledger before anything uses it, and is found there by every later run.
"""

from __future__ import annotations

import uuid
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohort_release.functions.joins import join_small
from cohort_release.functions.validation import midnight
from cohort_release.operators import checks, pseudonyms, selection
from cohort_release.plans.waves import ReleaseCheckError, ids_in
from cohort_release.runtime import materialize, scratch_space
from cohort_release.schema import KIND_PROFESSIONAL, SUBJECT
from cohort_release.sources.store import CSV_OPTIONS, CSV_READ_OPTIONS, MAPPING_SCHEMA, as_release_text, path_exists, with_parsed_times
from cohort_release.sources.tables import WaveRequest


class PseudonymLedger:
    """Random pseudonyms issued outside of waves: one for each (kind, original_id), never changed."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def rows(self) -> DataFrame:
        """kind, original_id and pseudonym; the first stored one counts."""
        path = f"{self.root}/issued"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], "kind string, original_id string, pseudonym string")
        stored = self.spark.read.schema(MAPPING_SCHEMA).parquet(path).groupBy("kind", "original_id")
        return stored.agg(F.min_by("pseudonym", F.struct("created_at", "pseudonym")).alias("pseudonym"))

    def issue(self, needed: DataFrame, taken: DataFrame, raw_ids: DataFrame) -> DataFrame:
        """The ledger's rows for ``needed`` (kind, original_id), drawn and stored first where missing.

        New values differ from each other, from all issued ones, from ``taken``
        (pseudonym) and from ``raw_ids`` (value).
        """
        missing = materialize(join_small(needed.select("kind", "original_id").distinct(), self.rows(), ["kind", "original_id"], "left_anti"))
        if not missing.isEmpty():
            others = taken.select("pseudonym").unionByName(self.rows().select("pseudonym"))
            fresh = pseudonyms.generate_pseudonyms(missing, others, raw_ids)
            fresh.select("kind", "original_id", "pseudonym", F.lit(datetime.now()).cast("timestamp_ntz").alias("created_at")).write.mode(
                "append").parquet(f"{self.root}/issued")
        return join_small(self.rows(), needed.select("kind", "original_id").distinct(), ["kind", "original_id"], "left_semi")


def known_raw_ids(mappings: DataFrame, raw_events: DataFrame) -> DataFrame:
    """Every raw id (kind, value) of the log or of the mapping table."""
    mapped = mappings.select("kind", F.col("original_id").alias("value"))
    return mapped.unionByName(checks.distinct_raw_ids(raw_events)).distinct()


def repair_id_mappings(mappings: DataFrame, raw_ids: DataFrame, ledger: PseudonymLedger) -> DataFrame:
    """The mapping in force of every (kind, original_id), with unsafe pseudonyms replaced.

    A pseudonym is unsafe if it equals a raw id of its kind, or if another id of the kind
    had it first (by wave, creation and id). ``old_pseudonym`` is the one in force before,
    ``reissued`` tells whether it was replaced. The result is written to a table of its
    own beside the ledger, also has the winning row's ``wave_id`` and ``created_at``, and
    so can stand in for the mapping table, which stays as it is.
    """
    with scratch_space(ledger.spark, "repair"):
        winner = F.min(F.struct("wave_id", "created_at", "pseudonym")).alias("_win")
        winners = mappings.groupBy("kind", "original_id").agg(winner).select(
            "kind", "original_id", F.col("_win.pseudonym").alias("old_pseudonym"), "_win.wave_id", "_win.created_at"
        )
        raw = raw_ids.select("kind", F.col("value").alias("old_pseudonym"), F.lit(True).alias("_raw"))
        holders = winners.groupBy("kind", "old_pseudonym").agg(
            F.min(F.struct("wave_id", "created_at", "original_id")).getField("original_id").alias("_first")
        )
        judged = materialize(
            winners.join(holders, ["kind", "old_pseudonym"]).join(raw, ["kind", "old_pseudonym"], "left")
            .withColumn("reissued", F.col("_raw").isNotNull() | (F.col("original_id") != F.col("_first"))).drop("_raw", "_first")
        )
        issued = ledger.issue(judged.where("reissued"), mappings, raw_ids)
        path = f"{ledger.root}/repaired/{uuid.uuid4().hex}"
        judged.join(issued, ["kind", "original_id"], "left").select(
            "kind", "original_id", "old_pseudonym",
            F.when(F.col("reissued"), F.col("pseudonym")).otherwise(F.col("old_pseudonym")).alias("pseudonym"),
            "reissued", "wave_id", "created_at",
        ).write.parquet(path)
    return ledger.spark.read.parquet(path)


class ReissueStore:
    """New versions of published waves.

    ``shareable/reissues/version=V/wave_id=W/`` holds the rows of wave W as CSV text and
    ``restricted/reissue_audit/version=V/`` one row for each wave, written last: only
    versions with it are read. First releases lie elsewhere and are never touched.
    """

    AUDIT_SCHEMA = (
        "wave_id long, after date, until date, explicit_exclusions long, subjects long, released_rows long, committed_at timestamp_ntz, version string"
    )

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def publish(self, released: DataFrame, audit: DataFrame) -> str:
        """Write all waves' rows in one pass, then their audit rows; returns the version."""
        version = f"{datetime.now():%Y%m%d%H%M%S%f}-{uuid.uuid4().hex[:8]}"
        text = as_release_text(released, ["wave_id"])
        text.write.partitionBy("wave_id").options(**CSV_OPTIONS).csv(f"{self.root}/shareable/reissues/version={version}")
        audit.coalesce(1).write.parquet(f"{self.root}/restricted/reissue_audit/version={version}")
        return version

    def audit(self) -> DataFrame:
        """One row for each wave and version."""
        return self.spark.read.schema(self.AUDIT_SCHEMA).parquet(f"{self.root}/restricted/reissue_audit")

    def rows(self, version: str | None = None) -> DataFrame:
        """The rows of a version, by default the latest, with ``wave_id``."""
        version = version or self.audit().agg(F.max("version")).first()[0]
        schema = "organization_id string, professional_id string, professional_cohort string, ts string, event_type string, wave_id long"
        text = self.spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(f"{self.root}/shareable/reissues/version={version}")
        return with_parsed_times(text).select("wave_id", *[c for c in text.columns if c != "wave_id"])


def released_subjects(mappings: DataFrame, exclusion_requests: DataFrame, waves: list[WaveRequest]) -> DataFrame:
    """(wave_id, professional_id, after, until) of everybody whom the given waves publish today.

    A wave publishes the subjects that it mapped, a cumulative one also those of smaller
    waves, without its explicit exclusions, whenever these were filed.
    """
    wave = F.array(*[
        F.struct(F.lit(w.wave_id).cast("long").alias("wave_id"), midnight(w.after).alias("after"), midnight(w.until).alias("until"),
                 F.lit(w.include_all_in_output).alias("cumulative")) for w in waves
    ])
    mapped = pseudonyms.load_id_mappings(mappings.where(F.col("kind") == KIND_PROFESSIONAL)).select(
        F.col("original_id").alias(SUBJECT), F.col("wave_id").alias("_mapped_by")
    )
    taking = F.filter(wave, lambda w: (w["wave_id"] == F.col("_mapped_by")) | (w["cumulative"] & (F.col("_mapped_by") < w["wave_id"])))
    roster = mapped.select(SUBJECT, F.inline(taking)).drop("cumulative")
    return join_small(roster, selection.explicit_exclusions(exclusion_requests), ["wave_id", SUBJECT], "left_anti")


def reissue_waves(
    raw_events: DataFrame, exclusion_requests: DataFrame, waves: list[WaveRequest], mappings: DataFrame, ledger: PseudonymLedger, store: ReissueStore,
) -> str:
    """Publish waves anew for the same subjects, all in one pass over the log; returns the version.

    Late and missing events come in, later exclusions and unsafe pseudonyms go. Nobody is
    drawn. Raises ``ReleaseCheckError`` and publishes nothing when a check fires. Without
    waves an empty version is published.
    """
    raw_ids = materialize(known_raw_ids(mappings, raw_events))
    repaired = repair_id_mappings(mappings, raw_ids, ledger)
    spark = raw_events.sparkSession
    with scratch_space(spark, "reissue"):
        if waves:
            roster = materialize(released_subjects(mappings, exclusion_requests, waves))
        else:
            roster = materialize(spark.createDataFrame([], "professional_id string, wave_id long, after timestamp_ntz, until timestamp_ntz"))
        first, last = min((w.after for w in waves), default=date(1, 1, 1)), max((w.until for w in waves), default=date(1, 1, 1))
        events = join_small(selection.period_events(raw_events, first, last), roster, SUBJECT)
        selected = materialize(events.where(F.col("ts").between(F.col("after"), F.col("until"))).drop("after", "until"))
        new = ledger.issue(pseudonyms.unmapped_ids(selected, mappings), mappings, raw_ids)
        in_force = repaired.select("kind", "original_id", "pseudonym").unionByName(new)
        used = materialize(join_small(in_force, ids_in(selected), ["kind", "original_id"], "left_semi"))
        released = materialize(pseudonyms.apply_pseudonyms(selected, used))
        if not checks.check_pseudonym_collisions(used).isEmpty():
            raise ReleaseCheckError("pseudonym_collisions")
        if not checks.leaked_ids(released, raw_ids).isEmpty():
            raise ReleaseCheckError("id_leaks")
        requests = spark.createDataFrame([(w.wave_id, w.after, w.until) for w in waves], "wave_id long, after date, until date")
        counts = [
            selection.explicit_exclusions(exclusion_requests).groupBy("wave_id").agg(F.count(F.lit(1)).alias("explicit_exclusions")),
            roster.groupBy("wave_id").agg(F.count(F.lit(1)).alias("subjects")),
            released.groupBy("wave_id").agg(F.count(F.lit(1)).alias("released_rows")),
        ]
        for count in counts:
            requests = requests.join(count, "wave_id", "left")
        audit = requests.na.fill(0).withColumn("committed_at", F.lit(datetime.now()).cast("timestamp_ntz"))
        return store.publish(released, audit)


# DuckDB statements. Fresh pseudonyms are random, so the statements give the columns that are fixed.
REPAIRED_MAPPINGS_SQL = r"""
WITH win AS (SELECT kind, original_id, min((wave_id, created_at, pseudonym)) AS w FROM id_mappings GROUP BY kind, original_id),
won AS (SELECT kind, original_id, w[3] AS old_pseudonym, w[1] AS wave_id, w[2] AS created_at FROM win),
raw AS (SELECT kind, original_id AS value FROM id_mappings
        UNION SELECT 'organization', organization_id FROM activity_log UNION SELECT 'professional', professional_id FROM activity_log),
judged AS (
  SELECT *, EXISTS (SELECT 1 FROM raw WHERE raw.kind = won.kind AND value = old_pseudonym)
            OR row_number() OVER (PARTITION BY kind, old_pseudonym ORDER BY wave_id, created_at, original_id) > 1 AS reissued FROM won)
SELECT kind, original_id, old_pseudonym, CASE WHEN NOT reissued THEN old_pseudonym END AS safe_pseudonym, reissued FROM judged
"""
