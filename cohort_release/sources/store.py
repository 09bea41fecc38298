"""Where waves are published and remembered.

A release store is a folder with two parts:

- ``shareable/releases/wave_id=W/attempt=A/`` holds the pseudonymized CSV
  release, the only output meant to leave the restricted area;
- ``restricted/`` holds everything that links pseudonyms back to people:
  ``mappings/wave_id=W/`` (new pseudonyms, appended), ``rosters/``,
  ``exclusions/`` and ``validation/`` (per attempt), and ``audit/wave_id=W/``.

Plain files share no transaction, so a wave writes in a fixed order and its
audit row, written last, is the commit marker. Readers only see waves with an
audit row. A retried wave writes into a new attempt folder and reuses the
pseudonyms it stored before, so nothing already written has to be deleted and
no pseudonym changes once written. One writer per store at a time is assumed.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohort_release.functions.validation import event_time_text
from cohort_release.schema import EVENT_COLUMNS

MAPPING_SCHEMA = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("original_id", T.StringType()),
        T.StructField("pseudonym", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

# CSV dialect of releases: header line, fields quoted when needed, quotes doubled inside.
# Cell text is kept exactly: no trimming of edge spaces on write or read.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


# Empty strings are written as "" and NULLs as nothing between two commas, so both come back as they were.
CSV_READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\ue000no-null\ue000"}


class WaveAlreadyPublishedError(RuntimeError):
    """The wave already has a committed release; it is never overwritten."""


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the session's file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def as_release_text(released: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """The columns that a shareable file has, times as text."""
    return released.select(*[event_time_text("ts").alias("ts") if c == "ts" else F.col(c) for c in (*EVENT_COLUMNS, *extra_columns)])


def read_release_text(spark: SparkSession, path: str, extra_columns: Sequence[str] = ()) -> DataFrame:
    """A shareable file's cells as text."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in (*EVENT_COLUMNS, *extra_columns)])
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)


def with_parsed_times(text: DataFrame) -> DataFrame:
    """Release rows with ``ts`` as a time."""
    return text.withColumn("ts", F.col("ts").try_cast("timestamp_ntz"))


class ReleaseStore:
    """Restricted and shareable folders of published waves; see the module notes."""
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- paths
    def _restricted(self, part: str) -> str:
        return f"{self.root}/restricted/{part}"

    def release_path(self, wave_id: int, attempt: str | None = None) -> str:
        """Folder of a wave's shareable release (or of one attempt of it)."""
        base = f"{self.root}/shareable/releases/wave_id={wave_id}"
        return base if attempt is None else f"{base}/attempt={attempt}"

    def _attempt_path(self, part: str, wave_id: int, attempt: str) -> str:
        return f"{self._restricted(part)}/wave_id={wave_id}/attempt={attempt}"

    def _mapping_path(self, wave_id: int) -> str:
        return f"{self._restricted('mappings')}/wave_id={wave_id}"

    def _audit_path(self, wave_id: int) -> str:
        return f"{self._restricted('audit')}/wave_id={wave_id}"

    # -- commit state
    def is_committed(self, wave_id: int) -> bool:
        """Whether the wave has an audit row, i.e. is published."""
        return path_exists(self.spark, f"{self._audit_path(wave_id)}/_SUCCESS")

    def audit(self) -> DataFrame | None:
        """Every committed wave's audit row (``wave_id`` comes from the folder name)."""
        path = self._restricted("audit")
        if not path_exists(self.spark, path):
            return None
        audit = self.spark.read.parquet(path)
        others = [c for c in audit.columns if c != "wave_id"]
        return audit.select(F.col("wave_id").cast("long").alias("wave_id"), *others)

    def committed_attempt(self, wave_id: int) -> str:
        """The attempt id recorded in the wave's audit row."""
        audit = self.audit()
        row = None if audit is None else audit.where(F.col("wave_id") == F.lit(wave_id)).select("attempt").first()
        if row is None:
            raise LookupError(f"wave {wave_id} has no committed release")
        return row["attempt"]

    def committed_wave_ids(self) -> list[int]:
        """Ids of every published wave."""
        audit = self.audit()
        if audit is None:
            return []
        return sorted(int(r["wave_id"]) for r in audit.select("wave_id").distinct().collect())

    # -- mappings
    def staged_mappings(self, wave_id: int) -> DataFrame | None:
        """Mapping rows this wave has stored so far, one per (kind, original_id):
        the earliest stored row wins, so a retry keeps the first pseudonym."""
        path = self._mapping_path(wave_id)
        if not path_exists(self.spark, path):
            return None
        rows = self.spark.read.schema(MAPPING_SCHEMA).parquet(path)
        return (
            rows.groupBy("kind", "original_id")
            .agg(F.min(F.struct("created_at", "pseudonym")).alias("_w"))
            .select(
                F.lit(wave_id).cast("long").alias("wave_id"),
                "kind",
                "original_id",
                F.col("_w.pseudonym").alias("pseudonym"),
                F.col("_w.created_at").alias("created_at"),
            )
        )

    def append_mappings(self, wave_id: int, rows: DataFrame) -> None:
        """Append new (kind, original_id, pseudonym) rows to this wave's own partition."""
        stamped = rows.select("kind", "original_id", "pseudonym").withColumn(
            "created_at", F.lit(datetime.now()).cast("timestamp_ntz")
        )
        stamped.write.mode("append").parquet(self._mapping_path(wave_id))

    def mappings(self, base: DataFrame | None) -> DataFrame | None:
        """``base`` (earlier waves' table) plus the mappings of every committed wave."""
        parts = [] if base is None else [base.select("wave_id", "kind", "original_id", "pseudonym", "created_at")]
        for wave_id in self.committed_wave_ids():
            staged = self.staged_mappings(wave_id)
            if staged is not None:
                parts.append(staged)
        if not parts:
            return None
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out

    # -- per-attempt tables
    def write_roster(self, wave_id: int, attempt: str, subjects: DataFrame) -> None:
        """Write the raw ids drawn in one attempt of a wave (restricted)."""
        subjects.select("professional_id").write.mode("errorifexists").parquet(
            self._attempt_path("rosters", wave_id, attempt)
        )

    def roster(self, wave_id: int) -> DataFrame:
        """The published wave's roster of raw drawn subject ids."""
        path = self._attempt_path("rosters", wave_id, self.committed_attempt(wave_id))
        return self.spark.read.parquet(path).select(F.lit(wave_id).cast("long").alias("wave_id"), "professional_id")

    def write_exclusions(self, wave_id: int, attempt: str, excluded: DataFrame) -> None:
        """Keep the wave's explicit exclusions as a child table of its audit row."""
        excluded.write.mode("errorifexists").parquet(self._attempt_path("exclusions", wave_id, attempt))

    def write_validation(self, wave_id: int, attempt: str, report: DataFrame) -> None:
        """Keep the per-column validation counts the wave was made from."""
        report.write.mode("errorifexists").parquet(self._attempt_path("validation", wave_id, attempt))

    # -- shareable release
    def write_release(self, wave_id: int, attempt: str, released: DataFrame, extra_columns: Sequence[str] = ()) -> None:
        """Write the release as CSV text with a header; times as YYYY-MM-DDTHH:MM:SS.

        Only the event columns and the named extra text columns are written.
        """
        if self.is_committed(wave_id):
            raise WaveAlreadyPublishedError(f"wave {wave_id} is already published")
        as_release_text(released, extra_columns).write.mode("errorifexists").options(**CSV_OPTIONS).csv(
            self.release_path(wave_id, attempt)
        )

    def release_text(self, wave_id: int) -> DataFrame:
        """The committed release of a wave, read back as text, with the extra columns it was published with."""
        attempt = self.committed_attempt(wave_id)
        extra = self.audit().where(F.col("wave_id") == F.lit(wave_id)).select("extra_columns").first()[0]
        return read_release_text(self.spark, self.release_path(wave_id, attempt), extra)

    def release(self, wave_id: int) -> DataFrame:
        """The committed release of a wave with ``ts`` parsed."""
        return with_parsed_times(self.release_text(wave_id))

    # -- commit
    def write_audit(self, wave_id: int, row: DataFrame) -> None:
        """Write the wave's audit row: the commit marker. Fails if the wave is committed."""
        if self.is_committed(wave_id):
            raise WaveAlreadyPublishedError(f"wave {wave_id} is already published")
        row.drop("wave_id").coalesce(1).write.mode("errorifexists").parquet(self._audit_path(wave_id))
