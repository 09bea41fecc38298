"""Structured Streaming jobs over arriving event rows.

The event log is read as a file stream; every query keeps its progress and
state in a checkpoint folder, so a stopped query resumes where it left off
without losing or repeating rows. Append-only results go to file sinks (whose
metadata log makes each micro-batch land exactly once); running aggregates
are kept as Spark state and each micro-batch appends only the keys it changed
to a change log, whose newest row per key is the current value.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohort_release.functions.validation import column_validity, failed_columns, parse_event_time
from cohort_release.operators.validation import VALID_EVENTS_SQL
from cohort_release.operators.profiles import is_late, lateness_seconds
from cohort_release.schema import STRATUM_KEYS, UNIT_KEYS
from cohort_release.sources.store import path_exists

# Files that one date may get in a micro-batch.
WRITERS_PER_DATE = 8

ACTIVITY_LOG_SCHEMA = T.StructType(
    [
        T.StructField("organization_id", T.StringType()),
        T.StructField("professional_id", T.StringType()),
        T.StructField("professional_cohort", T.StringType()),
        T.StructField("ts", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("source_file", T.StringType()),
    ]
)

# Events whose time is more than this far behind the latest seen event time are dropped
# from the watermarked daily counts.
WATERMARK_DELAY = "2 days"


# What ``stream_late_event_report`` and ``stream_daily_counts_watermarked`` append.
LATE_EVENTS_SCHEMA = (
    "organization_id string, professional_id string, professional_cohort string, ts timestamp_ntz, event_type string, "
    "received_at timestamp_ntz, lateness_seconds bigint"
)
DAILY_COUNTS_SCHEMA = "event_date date, organization_id string, events bigint"


def event_stream(spark: SparkSession, folder: str, file_pattern: str = "*.parquet",
                 files_per_trigger: int | None = 16) -> DataFrame:
    """Arriving event rows: Parquet files landing in ``folder`` (matching ``file_pattern``).

    A micro-batch takes up to ``files_per_trigger`` files, or all that have landed if that is None.
    """
    reader = spark.readStream.schema(ACTIVITY_LOG_SCHEMA).option("pathGlobFilter", file_pattern)
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def table_stream(spark: SparkSession, path: str, files_per_trigger: int | None = 16) -> DataFrame:
    """The rows of an event table at ``path``, be it a single Parquet file or a folder of them."""
    parent, name = path.rstrip("/").rsplit("/", 1)
    # Spark streams from folders only, but a pattern may also stand for a file.
    return event_stream(spark, f"{parent}/{{{name}}}", "*", files_per_trigger)


def checked_stream(events: DataFrame) -> DataFrame:
    """Rows with ``failed_columns`` and the parsed time ``event_ts``."""
    return events.withColumn("failed_columns", failed_columns(column_validity())).withColumn(
        "event_ts", parse_event_time("ts")
    )


def valid_stream(events: DataFrame) -> DataFrame:
    """Valid rows typed: the five event columns with ``ts`` parsed, arrival, file and event date."""
    checked = checked_stream(events)
    return checked.where(F.size("failed_columns") == 0).select(
        "organization_id",
        "professional_id",
        "professional_cohort",
        F.col("event_ts").alias("ts"),
        "event_type",
        "received_at",
        "source_file",
        F.to_date("event_ts").alias("event_date"),
    )


def run_until_caught_up(query) -> None:
    """Wait for an available-now query to finish; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def append_to_files(df: DataFrame, path: str, checkpoint: str, partition_by: tuple[str, ...] = ()) -> None:
    """Process everything available, appending rows exactly once to Parquet at ``path``."""
    writer = df.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    run_until_caught_up(writer.outputMode("append").trigger(availableNow=True).start())


class ChangeLogTable:
    """Latest values of a keyed streaming aggregate, kept as an append-only change log.

    In update mode each micro-batch holds only the keys whose values changed;
    it is written to a folder of its own and then listed in a small log, so a
    half-written batch is never read and nothing is overwritten. The current
    table takes, per key, the row of the newest batch: a grouped ``max_by``
    that combines map-side. A replayed batch writes the same rows again, which
    the newest-row rule absorbs. ``compact`` folds everything so far into one
    base table, after which readers read that base and later batches only.
    """

    LOG_SCHEMA = "batch_id long, folder string, kind string"

    def __init__(self, spark: SparkSession, root: str, keys: tuple[str, ...]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = keys

    def _log(self) -> str:
        return f"{self.root}/_batches"

    def _append_log(self, batch_id: int, folder: str, kind: str) -> None:
        self.spark.createDataFrame([(int(batch_id), folder, kind)], self.LOG_SCHEMA).write.mode("append").parquet(
            self._log()
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Store one micro-batch's rows, then log it."""
        folder = f"{self.root}/changes/{int(batch_id):012d}-{uuid.uuid4().hex}"
        batch.withColumn("_batch_id", F.lit(int(batch_id)).cast("long")).write.mode("errorifexists").parquet(folder)
        self._append_log(batch_id, folder, "changes")

    def _folders(self) -> list[str]:
        """The newest base (if any) and every change folder logged after it."""
        log = self.spark.read.schema(self.LOG_SCHEMA).parquet(self._log())
        base = log.where(F.col("kind") == "base").orderBy(F.col("batch_id").desc()).first()
        changes = log.where(F.col("kind") == "changes")
        if base is not None:
            changes = changes.where(F.col("batch_id") > F.lit(base["batch_id"]))
        folders = [r["folder"] for r in changes.select("folder").distinct().collect()]
        return ([base["folder"]] if base is not None else []) + folders

    def _newest(self, schema: str) -> DataFrame:
        changes = self.spark.read.schema(schema + ", _batch_id long").parquet(*self._folders())
        values = [c for c in changes.columns if c not in self.keys and c != "_batch_id"]
        newest = changes.groupBy(*self.keys).agg(
            F.max_by(F.struct(*values, "_batch_id"), "_batch_id").alias("_v")
        )
        return newest.select(*self.keys, *[F.col(f"_v.{c}").alias(c) for c in values + ["_batch_id"]])

    def latest(self, schema: str) -> DataFrame:
        """The current value of every key, with the columns of ``schema``."""
        if not path_exists(self.spark, self._log()):
            return self.spark.createDataFrame([], schema)
        return self._newest(schema).drop("_batch_id")

    def compact(self, schema: str) -> None:
        """Write the current table as a new base; later reads skip the folded batches."""
        if not path_exists(self.spark, self._log()):
            return
        last = self.spark.read.schema(self.LOG_SCHEMA).parquet(self._log()).agg(F.max("batch_id")).first()[0]
        folder = f"{self.root}/base/{int(last):012d}-{uuid.uuid4().hex}"
        self._newest(schema).write.mode("errorifexists").parquet(folder)
        self._append_log(last, folder, "base")


def keep_changes(df: DataFrame, table: ChangeLogTable, checkpoint: str) -> None:
    """Run an update-mode aggregation, appending each micro-batch's changed keys."""
    query = (
        df.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, batch_id: table.write_batch(batch, batch_id))
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(query)


# ---------------------------------------------------------------- the stream jobs

def stream_event_feed(events: DataFrame, root: str) -> tuple[str, str]:
    """Append valid typed rows (partitioned by event date) and quarantine invalid ones.
    Returns the event and quarantine folders."""
    event_path, quarantine_path = f"{root}/events", f"{root}/quarantine"
    # Most events of a micro-batch share one or two dates, so each date is dealt to several writers.
    writers = F.pmod(F.xxhash64("professional_id", "ts"), F.lit(WRITERS_PER_DATE))
    typed = valid_stream(events).repartition("event_date", writers)
    append_to_files(typed, event_path, f"{root}/_checkpoints/events", ("event_date",))
    quarantined = checked_stream(events).where(F.size("failed_columns") > 0).drop("event_ts")
    append_to_files(quarantined, quarantine_path, f"{root}/_checkpoints/quarantine")
    return event_path, quarantine_path


def unit_history(events: DataFrame) -> DataFrame:
    """Running history length and latest event time per sampling unit."""
    return valid_stream(events).groupBy(*UNIT_KEYS).agg(
        F.count(F.lit(1)).alias("history_length"), F.max("ts").alias("last_ts")
    )


UNIT_HISTORY_SCHEMA = (
    "organization_id string, professional_id string, professional_cohort string, history_length bigint, "
    "last_ts timestamp_ntz"
)


def stream_history_length(events: DataFrame, root: str) -> ChangeLogTable:
    """Keep every unit's running history length; ``latest`` gives the current table."""
    table = ChangeLogTable(events.sparkSession, f"{root}/history_length", tuple(UNIT_KEYS))
    keep_changes(unit_history(events), table, f"{root}/_checkpoints/history_length")
    return table


def stratum_stats_of_units(units: DataFrame) -> DataFrame:
    """Units, events and mean history per stratum from a unit table."""
    return units.groupBy(*STRATUM_KEYS).agg(
        F.count(F.lit(1)).alias("bucket_size"), F.sum("history_length").alias("events")
    ).withColumn("avg_history_length", F.col("events") / F.col("bucket_size"))


def stream_stratum_stats(events: DataFrame, root: str) -> DataFrame:
    """Stratum sizes, events and mean history over the units kept current by the stream.

    Distinct units per stratum are not a streaming aggregate, so the stream keeps
    unit state and the strata are derived from its current table when read.
    """
    units = stream_history_length(events, root).latest(UNIT_HISTORY_SCHEMA)
    return stratum_stats_of_units(units)


def stream_late_event_report(events: DataFrame, root: str) -> str:
    """Append valid rows that arrived more than 48 hours after their event time."""
    late = valid_stream(events).where(is_late()).select(
        "organization_id", "professional_id", "professional_cohort", "ts", "event_type", "received_at",
        lateness_seconds().cast("long").alias("lateness_seconds"),
    )
    path = f"{root}/late_events"
    append_to_files(late, path, f"{root}/_checkpoints/late_events")
    return path


VALIDATION_COUNTS_SCHEMA = (
    "source_file string, rows bigint, valid_rows bigint, invalid_rows bigint, bad_ts bigint, "
    "bad_cohort bigint, missing_ids bigint"
)


def stream_validation_counts(events: DataFrame, root: str) -> ChangeLogTable:
    """Running per-file counts of valid and invalid rows."""
    checks = column_validity()
    counts = checked_stream(events).groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.size("failed_columns") == 0).alias("valid_rows"),
        F.count_if(F.size("failed_columns") > 0).alias("invalid_rows"),
        F.count_if(~checks["ts"]).alias("bad_ts"),
        F.count_if(~checks["professional_cohort"]).alias("bad_cohort"),
        F.count_if(~checks["organization_id"] | ~checks["professional_id"]).alias("missing_ids"),
    )
    table = ChangeLogTable(events.sparkSession, f"{root}/validation_counts", ("source_file",))
    keep_changes(counts, table, f"{root}/_checkpoints/validation_counts")
    return table


def stream_daily_counts_watermarked(events: DataFrame, root: str) -> str:
    """Daily event counts per organization; rows more than two days behind the
    latest event time seen are dropped by the watermark. Each day is appended
    once the watermark has passed it.

    A row dated after its arrival counts for its own day but moves the watermark no
    further than its arrival, so one wrong date does not drop everybody's rows. A
    day may therefore be appended in parts; readers add them up (``daily_counts``).

    As everywhere in Structured Streaming, a row counts as late against the
    watermark of the previous micro-batch, so a row is dropped once the
    watermark had passed its day before the batch that brings it.
    """
    daily = (
        valid_stream(events)
        .withColumn("event_time", F.least("ts", F.col("received_at").cast("timestamp_ntz")).cast("timestamp"))
        .withWatermark("event_time", WATERMARK_DELAY)
        .groupBy(F.window("event_time", "1 day"), F.to_date("ts").alias("event_date"), "organization_id")
        .agg(F.count(F.lit(1)).alias("events"))
        .select("event_date", "organization_id", "events")
    )
    path = f"{root}/daily_counts"
    append_to_files(daily, path, f"{root}/_checkpoints/daily_counts")
    return path


def daily_counts(parts: DataFrame) -> DataFrame:
    """One row per day and organization from the parts that the stream appended."""
    return parts.groupBy("event_date", "organization_id").agg(F.sum("events").alias("events"))


# DuckDB statements stating the end result of each stream once every row has arrived.
_VALID = "WITH valid AS (" + VALID_EVENTS_SQL + ")"

STREAM_EVENT_FEED_SQL = _VALID + r"""
SELECT organization_id, professional_id, professional_cohort, ts, event_type, received_at, source_file,
       CAST(ts AS DATE) AS event_date
FROM valid
"""

STREAM_HISTORY_LENGTH_SQL = _VALID + r"""
SELECT organization_id, professional_id, professional_cohort, count(*) AS history_length, max(ts) AS last_ts
FROM valid GROUP BY ALL
"""

STREAM_STRATUM_STATS_SQL = _VALID + r"""
, units AS (SELECT organization_id, professional_id, professional_cohort, count(*) AS h FROM valid GROUP BY ALL)
SELECT organization_id, professional_cohort, count(*) AS bucket_size, sum(h) AS events,
       sum(h) / count(*) AS avg_history_length
FROM units GROUP BY ALL
"""

STREAM_LATE_EVENT_REPORT_SQL = _VALID + r"""
SELECT organization_id, professional_id, professional_cohort, ts, event_type, received_at,
       CAST(floor(epoch(received_at) - epoch(ts)) AS BIGINT) AS lateness_seconds
FROM valid WHERE received_at - ts > INTERVAL 48 HOURS
"""

STREAM_VALIDATION_COUNTS_SQL = r"""
WITH checked AS (
  SELECT source_file,
    organization_id IS NOT NULL AND professional_id IS NOT NULL AS ids_ok,
    coalesce(regexp_matches(professional_cohort, '^[0-9]{4}-[0-9]{2}-[0-9]{2}'), false) AS cohort_ok,
    coalesce(regexp_matches(ts, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$')
             AND substr(ts, 1, 4) <> '0000' AND try_cast(ts AS TIMESTAMP) IS NOT NULL, false) AS ts_ok,
    event_type IS NOT NULL AS type_ok
  FROM activity_log)
SELECT source_file, count(*) AS rows,
       count(*) FILTER (WHERE ids_ok AND cohort_ok AND ts_ok AND type_ok) AS valid_rows,
       count(*) FILTER (WHERE NOT (ids_ok AND cohort_ok AND ts_ok AND type_ok)) AS invalid_rows,
       count(*) FILTER (WHERE NOT ts_ok) AS bad_ts, count(*) FILTER (WHERE NOT cohort_ok) AS bad_cohort,
       count(*) FILTER (WHERE NOT ids_ok) AS missing_ids
FROM checked GROUP BY source_file
"""
