"""Events of every sampling unit and day, kept while deliveries arrive.

A wave's history lengths follow from these counts for any period, so waves can be
previewed and drawn without reading the log again. Each micro-batch adds its own counts,
and the current table is their sum: late events correct earlier days by themselves.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohort_release.functions.joins import join_small
from cohort_release.operators import selection
from cohort_release.operators.validation import VALID_EVENTS_SQL
from cohort_release.schema import SUBJECT, UNIT_KEYS
from cohort_release.streaming.batches import FOLD_AFTER, BatchTable, extend
from cohort_release.streaming.feeds import valid_stream

UNIT_DAY_SCHEMA = (
    "organization_id string, professional_id string, professional_cohort string, event_date date, events bigint, midnight_events bigint"
)


def _added_up(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*UNIT_KEYS, "event_date").agg(
        F.sum("events").alias("events"), F.sum("midnight_events").alias("midnight_events")
    )


class UnitDayTable:
    """Per unit and day: ``events``, and ``midnight_events``, those at exactly 00:00:00.

    The latter are kept apart because a period ends with the first instant of its last day.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.table = BatchTable(spark, f"{root}/unit_days")
        self.checkpoint = f"{root}/_checkpoints/unit_days"

    def _store(self, batch: DataFrame, batch_id: int) -> None:
        at_midnight = F.col("ts") == F.col("event_date").cast("timestamp_ntz")
        counts = valid_stream(batch).groupBy(*UNIT_KEYS, "event_date").agg(
            F.count(F.lit(1)).alias("events"), F.count_if(at_midnight).alias("midnight_events")
        )
        self.table.write(batch_id, counts=counts)

    def catch_up(self, stream: DataFrame) -> None:
        """Count all events that have not been counted, and fold the counts once many batches have piled up."""
        extend(stream, self.checkpoint, self._store)
        if len(self.table.attempts()) > FOLD_AFTER:
            self.fold()

    def fold(self) -> None:
        """Store the sums so far as one batch; readers then skip the batches before."""
        self.table.fold("counts", UNIT_DAY_SCHEMA, _added_up)

    def counts(self) -> DataFrame:
        """The current counts, one row for each unit and day with events."""
        return _added_up(self.table.read("counts", UNIT_DAY_SCHEMA))

    def history_length(self, after: date, until: date) -> DataFrame:
        """Each unit's events in a period: ``after`` 00:00:00 to ``until`` 00:00:00."""
        rows = self.table.read("counts", UNIT_DAY_SCHEMA).where(F.col("event_date").between(F.lit(after), F.lit(until)))
        held = F.when(F.col("event_date") < F.lit(until), F.col("events")).otherwise(F.col("midnight_events"))
        return rows.groupBy(*UNIT_KEYS).agg(F.sum(held).alias("history_length")).where("history_length > 0")

    def wave_units(self, runnable: DataFrame, exclusion_requests: DataFrame, mappings: DataFrame | None) -> DataFrame:
        """The eligible units of several waves with their history length, keyed by ``wave_id``.

        ``runnable`` has wave_id, after and until. Each wave leaves out its own explicit
        exclusions and every mapped subject.
        """
        days = runnable.select("wave_id", "until", F.explode(F.sequence("after", "until")).alias("event_date"))
        counts = self.table.read("counts", UNIT_DAY_SCHEMA)
        if mappings is not None:
            counts = join_small(counts, selection.mapped_subjects(mappings), SUBJECT, "left_anti")
        held = F.when(F.col("event_date") < F.col("until"), F.col("events")).otherwise(F.col("midnight_events"))
        units = (
            join_small(counts, days, "event_date").groupBy("wave_id", *UNIT_KEYS)
            .agg(F.sum(held).alias("history_length")).where("history_length > 0")
        )
        excluded = exclusion_requests.where(F.col(SUBJECT).isNotNull()).select("wave_id", SUBJECT).distinct()
        return join_small(units, excluded, ["wave_id", SUBJECT], "left_anti")


# DuckDB statement stating the counts once every row has arrived.
DAILY_UNIT_COUNTS_SQL = "WITH valid AS (" + VALID_EVENTS_SQL + r""")
SELECT organization_id, professional_id, professional_cohort, CAST(ts AS DATE) AS event_date, count(*) AS events,
       count(*) FILTER (WHERE ts = CAST(CAST(ts AS DATE) AS TIMESTAMP)) AS midnight_events
FROM valid GROUP BY organization_id, professional_id, professional_cohort, CAST(ts AS DATE)
"""
