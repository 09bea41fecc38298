"""Readers for the tables the wave jobs consume.

Each table is one Parquet dataset under a data folder given by the caller.
Scans stay lazy, so Catalyst prunes columns and pushes filters into them.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohort_release.schema import DEFAULT_PERIOD_START

ACTIVITY_LOG = "activity_log"
FEED_LINES = "feed_lines"
ID_MAPPINGS = "id_mappings"
PRIOR_RELEASE = "prior_release"
WAVE_REQUESTS = "wave_requests"
EXCLUSION_REQUESTS = "exclusion_requests"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def activity_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ACTIVITY_LOG)


def feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FEED_LINES)


def id_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ID_MAPPINGS)


def prior_release(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PRIOR_RELEASE)


def wave_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, WAVE_REQUESTS)


def exclusion_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, EXCLUSION_REQUESTS)


class WaveRequestError(ValueError):
    """A wave request that cannot run (negative size or empty period)."""


@dataclass(frozen=True)
class WaveRequest:
    """Parameters of one wave, resolved from a wave_requests row."""

    wave_id: int
    number_of_samples: int
    after: date
    until: date
    include_all_in_output: bool = False
    draw_seed: int = 0
    status: str = "pending"

    @property
    def problem(self) -> str | None:
        if self.number_of_samples < 0:
            return "negative_sample_size"
        if self.after > self.until:
            return "empty_period"
        return None

    def require_runnable(self) -> None:
        if self.problem is not None:
            raise WaveRequestError(f"wave {self.wave_id} cannot run: {self.problem}")


def resolved_wave_requests(requests: DataFrame) -> DataFrame:
    """wave_requests with defaults applied: ``after`` is the start or 2022-01-01,
    ``until`` the end; ``problem`` flags requests that cannot run."""
    after = F.coalesce(F.col("start_period"), F.lit(DEFAULT_PERIOD_START))
    return requests.select(
        "wave_id",
        after.alias("after"),
        F.col("end_period").alias("until"),
        F.when(F.col("number_of_samples") < 0, F.lit("negative_sample_size"))
        .when(after > F.col("end_period"), F.lit("empty_period"))
        .alias("problem"),
        "number_of_samples",
        "include_all_in_output",
        "draw_seed",
        "status",
    )


def wave_request(requests: DataFrame, wave_id: int) -> WaveRequest:
    """Fetch one wave's parameters (a single small row) to the driver."""
    rows = resolved_wave_requests(requests).where(F.col("wave_id") == F.lit(wave_id)).limit(2).collect()
    if len(rows) != 1:
        raise WaveRequestError(f"wave {wave_id}: expected one request row, found {len(rows)}")
    return _to_request(rows[0])


def pending_wave_requests(requests: DataFrame, status: str = "pending") -> list[WaveRequest]:
    """All pending requests (or those of another status) in wave order. The request table
    holds one row per wave and does not grow with the data, so it is read on the driver."""
    rows = (
        resolved_wave_requests(requests)
        .where(F.col("status") == F.lit(status))
        .orderBy("wave_id")
        .collect()
    )
    return [_to_request(r) for r in rows]


def _to_request(row) -> WaveRequest:
    return WaveRequest(
        wave_id=int(row["wave_id"]),
        number_of_samples=int(row["number_of_samples"]),
        after=row["after"],
        until=row["until"],
        include_all_in_output=bool(row["include_all_in_output"]),
        draw_seed=int(row["draw_seed"]),
        status=row["status"],
    )


VALIDATE_WAVE_REQUESTS_SQL = r"""
SELECT wave_id, coalesce(start_period, DATE '2022-01-01') AS after, end_period AS until,
       CASE WHEN number_of_samples < 0 THEN 'negative_sample_size'
            WHEN coalesce(start_period, DATE '2022-01-01') > end_period THEN 'empty_period' END AS problem
FROM wave_requests
"""
