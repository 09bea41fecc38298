"""Streams that extend stored tables: any size of batches and any stop give the same rows."""

from __future__ import annotations

import os
from datetime import date

import pytest
from pyspark.sql import functions as F

from cohort_release import jobs
from cohort_release.operators.strata import strata_sql
from cohort_release.runtime import new_work_dir
from cohort_release.sources import tables
from cohort_release.streaming import arrivals, unit_days
from tests.helpers import assert_same, duck, spark_rows


@pytest.fixture(scope="module")
def log(spark):
    # Made-up arrivals: a time after its arrival, a late row, an invalid one, and midnights.
    rows = [("2024-01-01", "2024-01-01T08:00:00"), ("2024-01-01", "2030-01-01T00:00:00"), ("2024-01-04", "2024-01-03T00:00:00"),
            ("2024-01-05", "2024-01-01T00:00:00"), ("2024-01-05", "no time"), ("2024-01-09", "2024-01-01T23:59:59"), ("2024-01-09", "2024-01-08T00:00:00"),
            ("2024-01-09", "2023-12-31T23:59:59")]
    events = [("o", "p", "2020-01-01", ts, "x", f"{day} 12:00:00", "f") for day, ts in rows]
    columns = "organization_id string, professional_id string, professional_cohort string, ts string, event_type string, received_at string, source_file string"
    return spark.createDataFrame(events, columns).withColumn("received_at", F.col("received_at").cast("timestamp_ntz"))


def test_watermarks_do_not_depend_on_batches_or_stops(spark, log):
    results = []
    for files in (1, 2, 100):
        root = new_work_dir(spark, "t-arrivals")
        arrivals.lay_out_deliveries(log, f"{root}/all", rows_per_file=1 if files == 1 else 100)
        table = arrivals.ArrivalTable(spark, root)
        table.catch_up(arrivals.deliveries(spark, f"{root}/all", files))
        # A batch that ran again after a stop was stored twice, and counts once.
        batch = min(table.table.attempts())
        stored = table.table.read("rows", arrivals.ROW_SCHEMA).where("arrival_date <= '2024-01-01'")
        if files == 2:
            table.table.write(batch, rows=spark.read.parquet(f"{root}/arrivals/rows/attempt={table.table.attempts()[batch]}"),
                              latest=spark.read.parquet(f"{root}/arrivals/latest/attempt={table.table.attempts()[batch]}"))
        assert stored.count() == 2 and table.quarantine().count() == 1
        results.append(spark_rows(table.events())[1])
    assert results[0] == results[1] == results[2]
    marks = {(str(r.arrival_date), str(r.watermark)) for r in table.events().collect()}
    assert marks == {("2024-01-01", "None"), ("2024-01-04", "2023-12-30 08:00:00"), ("2024-01-05", "2024-01-01 00:00:00"), ("2024-01-09", "2024-01-01 00:00:00")}
    assert [str(r.ts) for r in table.events().where("late").collect()] == ["2023-12-31 23:59:59"]


def test_unit_days_give_the_history_of_any_period(spark, log):
    root = new_work_dir(spark, "t-unit-days")
    arrivals.lay_out_deliveries(log, f"{root}/log")
    table = unit_days.UnitDayTable(spark, root)
    table.catch_up(arrivals.deliveries(spark, f"{root}/log", 1))
    for _ in range(2):
        for first, last, n in (((2024, 1, 1), (2024, 1, 3), 4), ((2024, 1, 1), (2024, 1, 1), 1), ((2024, 1, 3), (2024, 1, 8), 2), ((2024, 1, 4), (2024, 1, 7), 0)):
            rows = table.history_length(date(*first), date(*last)).collect()
            assert sum(r.history_length for r in rows) == n
        table.fold()
    assert len(table.table.attempts()) == 1


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_streamed_draws_are_those_of_each_wave(spark, root, name):
    folder = os.path.join(root, name)
    drawn = jobs.stream_wave_draws(spark, folder)
    waves = [w for w in tables.pending_wave_requests(tables.wave_requests(spark, folder)) if w.problem is None]
    for wave in waves:
        statement = strata_sql("SELECT drawn.*, history_length FROM drawn JOIN units USING (organization_id, professional_id, professional_cohort)", wave.wave_id)
        assert_same(drawn.where(F.col("wave_id") == wave.wave_id).drop("wave_id"), duck(folder), statement)
    assert drawn.select("wave_id").distinct().count() <= len(waves)
