"""Loading raw deliveries into typed, date-partitioned event tables.

Each load of feed uploads takes all files without a record in one pass. It writes
its events (partitioned by ``event_date``) and its quarantine into a folder of its
own, and then appends one record per file to the ingested-files log; these
records are the commit. Readers only read batches named in the log, so the
partial output of an interrupted load is never seen, and a restart loads
exactly the files without a record. Nothing written is ever deleted.

The delivered activity log is loaded as a whole into a new version folder;
the version log names the current one, so a rerun replaces the visible output
instead of doubling it.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohort_release.functions.joins import join_small
from cohort_release.operators import validation
from cohort_release.operators.validation import VALID_EVENTS_SQL
from cohort_release.runtime import materialize, scratch_space
from cohort_release.schema import EVENT_COLUMNS, EVENT_SCHEMA
from cohort_release.sources import feed
from cohort_release.sources.store import path_exists

FILE_LOG_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("batch", T.StringType()),
        T.StructField("committed_at", T.TimestampNTZType()),
    ]
)

FEED_EVENT_SCHEMA = (
    "source_file string, line_no bigint, organization_id string, professional_id string, "
    "professional_cohort string, ts timestamp_ntz, event_type string, event_date date"
)


def clustered_by_date(events: DataFrame, tiebreak: str) -> DataFrame:
    """Range-partition rows on (event_date, ``tiebreak``) before a date-partitioned write.

    Each task then holds a contiguous run of dates, so the write makes about one
    file per date instead of one per date and task, and the second key lets a
    date holding a large share of rows span several balanced tasks.
    """
    return events.repartitionByRange("event_date", tiebreak)


class FeedTable:
    """The typed event table, quarantine and file log loaded from feed uploads.

    ``extra_columns`` names header columns that are loaded as text beside the event
    columns: NULL for files without the column.
    """

    def __init__(self, spark: SparkSession, root: str, extra_columns: tuple[str, ...] = ()):
        self.spark = spark
        self.root = root.rstrip("/")
        self.extra_columns = extra_columns

    def _part(self, name: str, batch: str | None = None) -> str:
        base = f"{self.root}/{name}"
        return base if batch is None else f"{base}/batch={batch}"

    def file_log(self) -> DataFrame:
        """Commit records: one row per loaded file with its batch."""
        path = self._part("ingested_files")
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], FILE_LOG_SCHEMA)
        return self.spark.read.schema(FILE_LOG_SCHEMA).parquet(path)

    def _committed(self, name: str, schema: str) -> DataFrame:
        """Rows of every batch with commit records."""
        if not path_exists(self.spark, self._part(name)):
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(schema + ", batch string").parquet(self._part(name))
        return join_small(rows, self.file_log().select("batch").distinct(), "batch", "left_semi").drop("batch")

    def events(self) -> DataFrame:
        df = self._committed("events", FEED_EVENT_SCHEMA + "".join(f", `{c}` string" for c in self.extra_columns))
        return df.select(*[c.split(" ")[0] for c in FEED_EVENT_SCHEMA.split(", ")], *self.extra_columns)

    def quarantine(self) -> DataFrame:
        return self._committed("quarantine", "source_file string, line_no bigint, reason string, line string")

    def load(self, lines: DataFrame, files: DataFrame) -> str:
        """Load the given files (``source_file``, no repeats) as one batch and commit them; returns the batch id."""
        batch = f"load-{uuid.uuid4().hex}"
        classified = feed.classify_lines(join_small(lines, files, "source_file", "left_semi"), self.extra_columns)
        clustered_by_date(feed.typed_feed_events(classified, self.extra_columns), "line_no").write.mode("errorifexists").partitionBy(
            "event_date"
        ).parquet(self._part("events", batch))
        feed.feed_quarantine(classified).write.mode("errorifexists").parquet(self._part("quarantine", batch))
        log = files.select(
            "source_file",
            F.lit(batch).alias("batch"),
            F.lit(datetime.now()).cast("timestamp_ntz").alias("committed_at"),
        )
        log.write.mode("append").parquet(self._part("ingested_files"))
        return batch


def pending_files(lines: DataFrame, table: FeedTable) -> DataFrame:
    """Files of the upload table without a commit record."""
    return join_small(lines.select("source_file").distinct(), table.file_log().select("source_file"), "source_file", "left_anti")


def ingest_event_feed(lines: DataFrame, table: FeedTable, max_files: int | None = None) -> FeedTable:
    """Load every uncommitted file in one pass.

    ``max_files`` bounds the work of one run (an incremental backfill), taking files in
    name order; a later run continues with the files still pending. Rerunning after
    all files are committed adds nothing.
    """
    todo = pending_files(lines, table)
    if max_files is not None:
        todo = todo.orderBy("source_file").limit(max_files)
    with scratch_space(table.spark, "feed-load"):
        # Written once, so the files that load are the files that the log names.
        files = materialize(todo)
        if not files.isEmpty():
            table.load(lines, files)
    return table


def quarantine_events(raw_events: DataFrame, path: str) -> DataFrame:
    """Write every invalid row, with its failed columns, to its own table at
    ``path`` and return the table as stored."""
    validation.quarantine_invalid_events(raw_events).write.mode("errorifexists").parquet(path)
    return raw_events.sparkSession.read.parquet(path)


class ActivityTable:
    """Versioned load of the delivered activity log: typed events partitioned by
    event date, the quarantine with failed columns, and per-column validation counts."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _versions_path(self) -> str:
        return f"{self.root}/versions"

    def current_version(self) -> str | None:
        """The newest committed load, or None."""
        path = self._versions_path()
        if not path_exists(self.spark, path):
            return None
        row = self.spark.read.parquet(path).orderBy(F.col("committed_at").desc(), F.col("version").desc()).first()
        return None if row is None else row["version"]

    def _path(self, part: str, version: str) -> str:
        return f"{self.root}/{part}/version={version}"

    def load(self, raw_events: DataFrame) -> str:
        """Load the raw log as a new version and make it current; returns the version id."""
        version = uuid.uuid4().hex
        checked = validation.with_validity(raw_events)
        valid = checked.where(F.size("failed_columns") == 0).drop("failed_columns")
        typed = validation.valid_events(valid, ("received_at", "source_file")).withColumn(
            "event_date", F.to_date("ts")
        )
        clustered_by_date(typed.select(
            "organization_id", "professional_id", "professional_cohort", "ts", "event_type", "event_date",
            "received_at", "source_file",
        ), "received_at").write.mode("errorifexists").partitionBy("event_date").parquet(self._path("events", version))
        checked.where(F.size("failed_columns") > 0).write.mode("errorifexists").parquet(
            self._path("quarantine", version)
        )
        validation.validation_report(raw_events).write.mode("errorifexists").parquet(
            self._path("validation", version)
        )
        self.spark.createDataFrame(
            [(version, datetime.now())], "version string, committed_at timestamp_ntz"
        ).write.mode("append").parquet(self._versions_path())
        return version

    def events(self) -> DataFrame:
        # The schema is named, as a log without any valid row leaves no file to take it from.
        events = self.spark.read.schema(EVENT_SCHEMA).parquet(self._path("events", self.current_version()))
        return events.select(*EVENT_COLUMNS, "event_date", "received_at", "source_file")

    def quarantine(self) -> DataFrame:
        return self.spark.read.parquet(self._path("quarantine", self.current_version()))


# DuckDB statement stating what the loaded activity table holds.
INGEST_ACTIVITY_LOG_SQL = "WITH valid AS (" + VALID_EVENTS_SQL + ")" + r"""
SELECT organization_id, professional_id, professional_cohort, ts, event_type, CAST(ts AS DATE) AS event_date,
       received_at, source_file
FROM valid
"""
