"""Whole-table validation of event rows.

A row is valid when its ids and event type are present, its cohort starts with
dddd-dd-dd and its time is a real ``YYYY-MM-DDTHH:MM:SS``. Invalid rows are
never silently dropped: they go to a quarantine with the names of the columns
they fail, and a per-column report lets a strict caller reject a dataset.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohort_release.functions.validation import (
    column_validity,
    failed_columns,
    is_valid_cohort,
    is_valid_event,
    monthly,
    parse_event_time,
    yearly,
)
from cohort_release.schema import EVENT_COLUMNS


class InvalidEventsError(ValueError):
    """Raised in strict mode when a dataset holds an invalid cell."""

    def __init__(self, column: str, rows: int):
        super().__init__(f"column {column!r} has {rows} invalid rows")
        self.column = column
        self.rows = rows


def with_validity(events: DataFrame) -> DataFrame:
    """Add ``failed_columns`` (failing column names in table order) to every row."""
    return events.withColumn("failed_columns", failed_columns(column_validity()))


def quarantine_invalid_events(events: DataFrame) -> DataFrame:
    """Every invalid row (repeats kept) with all its columns and ``failed_columns``."""
    return with_validity(events).where(F.size("failed_columns") > 0)


def valid_events(events: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Valid rows with ``ts`` parsed to ``timestamp_ntz``: the five event columns plus ``keep``."""
    return events.where(is_valid_event(column_validity())).select(
        "organization_id",
        "professional_id",
        "professional_cohort",
        parse_event_time("ts").alias("ts"),
        "event_type",
        *keep,
    )


# DuckDB statement stating what quarantine_invalid_events returns.
QUARANTINE_INVALID_EVENTS_SQL = r"""
WITH checked AS (
  SELECT *,
    organization_id IS NOT NULL AS ok_org,
    professional_id IS NOT NULL AS ok_pro,
    coalesce(regexp_matches(professional_cohort, '^[0-9]{4}-[0-9]{2}-[0-9]{2}'), false) AS ok_cohort,
    coalesce(regexp_matches(ts, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$')
             AND substr(ts, 1, 4) <> '0000'
             AND try_cast(ts AS TIMESTAMP) IS NOT NULL, false) AS ok_ts,
    event_type IS NOT NULL AS ok_type
  FROM activity_log
)
SELECT organization_id, professional_id, professional_cohort, ts, event_type, received_at, source_file,
  list_filter([CASE WHEN NOT ok_org THEN 'organization_id' END,
               CASE WHEN NOT ok_pro THEN 'professional_id' END,
               CASE WHEN NOT ok_cohort THEN 'professional_cohort' END,
               CASE WHEN NOT ok_ts THEN 'ts' END,
               CASE WHEN NOT ok_type THEN 'event_type' END], lambda x: x IS NOT NULL) AS failed_columns
FROM checked
WHERE NOT (ok_org AND ok_pro AND ok_cohort AND ok_ts AND ok_type)
"""

# DuckDB view of the valid rows with ts parsed; other statements build on it.
VALID_EVENTS_SQL = r"""
SELECT organization_id, professional_id, professional_cohort,
       CAST(ts AS TIMESTAMP) AS ts, event_type, received_at, source_file
FROM activity_log
WHERE organization_id IS NOT NULL AND professional_id IS NOT NULL AND event_type IS NOT NULL
  AND coalesce(regexp_matches(professional_cohort, '^[0-9]{4}-[0-9]{2}-[0-9]{2}'), false)
  AND coalesce(regexp_matches(ts, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$')
               AND substr(ts, 1, 4) <> '0000'
               AND try_cast(ts AS TIMESTAMP) IS NOT NULL, false)
"""


def validation_report(events: DataFrame, strict: bool = False) -> DataFrame:
    """Per event column: rows failing its rule and the smallest failing non-null value.

    One pass over the data with partial aggregation; five output rows, also when
    all counts are zero. In strict mode the report is computed and the call
    raises ``InvalidEventsError`` naming the first column with invalid rows.
    """
    validity = column_validity()
    aggs = []
    for name in EVENT_COLUMNS:
        bad = ~validity[name]
        aggs.append(F.count_if(bad).alias(f"{name}__n"))
        aggs.append(F.min(F.when(bad, F.col(name))).alias(f"{name}__ex"))
    wide = events.agg(*aggs)
    stack_args = ", ".join(f"'{name}', `{name}__n`, `{name}__ex`" for name in EVENT_COLUMNS)
    report = wide.selectExpr(
        f"stack({len(EVENT_COLUMNS)}, {stack_args}) AS (column_name, invalid_rows, example)"
    )
    if strict:
        rows = {r["column_name"]: r["invalid_rows"] for r in report.collect()}
        for name in EVENT_COLUMNS:
            if rows.get(name, 0) > 0:
                raise InvalidEventsError(name, rows[name])
    return report


VALIDATION_REPORT_SQL = r"""
WITH checked AS (
  SELECT organization_id, professional_id, professional_cohort, ts, event_type,
    coalesce(regexp_matches(professional_cohort, '^[0-9]{4}-[0-9]{2}-[0-9]{2}'), false) AS ok_cohort,
    coalesce(regexp_matches(ts, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$')
             AND substr(ts, 1, 4) <> '0000'
             AND try_cast(ts AS TIMESTAMP) IS NOT NULL, false) AS ok_ts
  FROM activity_log
)
SELECT 'organization_id' AS column_name, count(*) FILTER (WHERE organization_id IS NULL) AS invalid_rows,
       CAST(NULL AS VARCHAR) AS example FROM checked
UNION ALL
SELECT 'professional_id', count(*) FILTER (WHERE professional_id IS NULL), CAST(NULL AS VARCHAR) FROM checked
UNION ALL
SELECT 'professional_cohort', count(*) FILTER (WHERE NOT ok_cohort),
       min(professional_cohort) FILTER (WHERE NOT ok_cohort) FROM checked
UNION ALL
SELECT 'ts', count(*) FILTER (WHERE NOT ok_ts), min(ts) FILTER (WHERE NOT ok_ts) FROM checked
UNION ALL
SELECT 'event_type', count(*) FILTER (WHERE event_type IS NULL), CAST(NULL AS VARCHAR) FROM checked
"""


def validate_cohort(events: DataFrame) -> DataFrame:
    """One row per distinct cohort text (NULL is one value): its validity and row count."""
    return (
        events.groupBy("professional_cohort")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("professional_cohort", is_valid_cohort("professional_cohort").alias("valid"), "rows")
    )


VALIDATE_COHORT_SQL = r"""
SELECT professional_cohort,
       coalesce(regexp_matches(professional_cohort, '^[0-9]{4}-[0-9]{2}-[0-9]{2}'), false) AS valid,
       count(*) AS rows
FROM activity_log GROUP BY professional_cohort
"""


def parse_event_times(events: DataFrame) -> DataFrame:
    """One row per distinct non-null time text: the time it names (NULL when not a
    real ``YYYY-MM-DDTHH:MM:SS``) and how many rows carry it."""
    return (
        events.where(F.col("ts").isNotNull())
        .groupBy(F.col("ts").alias("ts_text"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("ts_text", parse_event_time("ts_text").alias("ts"), "rows")
    )


PARSE_EVENT_TIME_SQL = r"""
SELECT ts AS ts_text,
       CASE WHEN regexp_matches(ts, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$')
                 AND substr(ts, 1, 4) <> '0000'
            THEN try_cast(ts AS TIMESTAMP) END AS ts,
       count(*) AS rows
FROM activity_log WHERE ts IS NOT NULL GROUP BY ts
"""


def bucketize_cohort(events: DataFrame, grain: Callable[[Column], Column] = monthly) -> DataFrame:
    """Map each valid cohort text to its stratum value.

    ``bucket`` uses ``grain`` (``run_wave`` takes the same functions), ``monthly``
    by default, so strata are monthly and text after the date is
    kept; ``year_bucket`` is the coarser yearly grain a caller may choose.
    """
    cohort = F.col("professional_cohort")
    return (
        events.select("professional_cohort")
        .where(is_valid_cohort(cohort))
        .distinct()
        .select(
            "professional_cohort",
            grain(cohort).alias("bucket"),
            yearly(cohort).alias("year_bucket"),
        )
    )


BUCKETIZE_COHORT_SQL = r"""
SELECT DISTINCT professional_cohort, professional_cohort AS bucket,
       substr(professional_cohort, 1, 4) || '-01-01' AS year_bucket
FROM activity_log
WHERE coalesce(regexp_matches(professional_cohort, '^[0-9]{4}-[0-9]{2}-[0-9]{2}'), false)
"""
