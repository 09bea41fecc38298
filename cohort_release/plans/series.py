"""Several wave requests at once: allocation previews of all pending requests
in one pass, without drawing or writing, and a series of releases run in wave
order into one store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohort_release.functions.draw import draw_key
from cohort_release.functions.joins import join_small
from cohort_release.functions.sequencing import sequence_within
from cohort_release.operators import selection, strata
from cohort_release.operators.validation import VALID_EVENTS_SQL
from cohort_release.plans.waves import ReleaseCheckError, WaveOutcome, check_log, run_wave
from cohort_release.runtime import materialize, scratch_space
from cohort_release.schema import STRATUM_KEYS, SUBJECT, UNIT_KEYS
from cohort_release.sources.store import ReleaseStore
from cohort_release.sources.tables import WaveRequest, WaveRequestError


def pending_allocations(raw_events: DataFrame, exclusion_requests: DataFrame, mappings: DataFrame | None,
                        requests: DataFrame) -> DataFrame:
    """Allocation totals of every runnable request in one pass over the log.

    ``requests`` holds resolved requests (``resolved_wave_requests``). Events are
    counted per unit and per stretch of time between two period bounds, and these
    counts, not the events, join the requests whose period holds the stretch.
    Exclusions are removed per wave, and units, strata, quotas, funding order and
    allocations are computed for all waves together, keyed by ``wave_id``. One row per runnable request: n, T, strata, funded strata,
    allocated total, largest allocation, unfunded units and the largest
    unfunded stratum.
    """
    runnable = runnable_requests(requests)
    bounds = runnable.agg(F.min("after").alias("lo"), F.max("until").alias("hi")).first()
    spark = raw_events.sparkSession
    if bounds["lo"] is None:
        return spark.createDataFrame([], PENDING_ALLOCATION_SCHEMA)
    days, stretches = _time_between_bounds(runnable)
    counts = (
        selection.period_events(raw_events, bounds["lo"], bounds["hi"])
        .withColumn("day", F.to_date("ts"))
        .join(days, "day")
        .groupBy(*UNIT_KEYS, "bound", (F.col("ts") == F.col("bound").cast("timestamp_ntz")).alias("at_bound"))
        .agg(F.count(F.lit(1)).alias("events"))
    )
    if mappings is not None:
        counts = join_small(counts, selection.mapped_subjects(mappings), SUBJECT, "left_anti")
    excluded = exclusion_requests.where(F.col(SUBJECT).isNotNull()).select("wave_id", SUBJECT).distinct()
    counts = join_small(counts.join(stretches, ["bound", "at_bound"]), excluded, ["wave_id", SUBJECT], "left_anti")
    units = counts.groupBy("wave_id", *UNIT_KEYS).agg(F.sum("events").alias("history_length"))
    totals, allocated = allocate_waves(units, runnable)
    funded = F.col("allocated") > 0
    summary = allocated.groupBy("wave_id").agg(
        F.count(F.lit(1)).alias("strata"),
        F.count_if(funded).alias("funded_strata"),
        F.sum("allocated").alias("allocated_total"),
        F.max(F.when(funded, F.col("allocated"))).alias("largest_allocation"),
        F.sum(F.when(~funded, F.col("bucket_size"))).alias("unfunded_units"),
        F.max(F.when(~funded, F.col("bucket_size"))).alias("largest_unfunded"),
    )
    return totals.join(summary, "wave_id", "left").select(
        "wave_id",
        "n",
        F.col("t").alias("eligible_units"),
        F.coalesce("strata", F.lit(0)).cast("long").alias("strata"),
        F.coalesce("funded_strata", F.lit(0)).cast("long").alias("funded_strata"),
        F.coalesce("allocated_total", F.lit(0)).cast("long").alias("allocated_total"),
        F.col("largest_allocation").cast("long"),
        F.coalesce("unfunded_units", F.lit(0)).cast("long").alias("unfunded_units"),
        F.col("largest_unfunded").cast("long"),
    )


def runnable_requests(requests: DataFrame) -> DataFrame:
    """Resolved requests without a problem: wave_id, n, after and until."""
    return requests.where(F.col("problem").isNull()).select(
        "wave_id",
        F.col("number_of_samples").alias("n"),
        F.col("after").cast("date").alias("after"),
        F.col("until").cast("date").alias("until"),
    )


def allocate_waves(units: DataFrame, runnable: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the sample size of every wave across its strata, all waves in one pass.

    ``units`` holds the eligible units of each wave with their history length. Returns
    (wave_id, n, t) with the number of eligible units t, and every stratum of every
    wave with ``allocated`` (0 if it is not funded).
    """
    per_stratum = units.groupBy("wave_id", *STRATUM_KEYS).agg(
        F.count(F.lit(1)).alias("bucket_size"), F.avg("history_length").alias("avg_history_length")
    )
    per_stratum = materialize(per_stratum)
    totals = runnable.select("wave_id", "n").join(
        per_stratum.groupBy("wave_id").agg(F.sum("bucket_size").alias("t")), "wave_id", "left"
    ).select("wave_id", "n", F.coalesce("t", F.lit(0)).cast("long").alias("t"))
    quotas = join_small(per_stratum, totals, "wave_id").withColumn(
        "quota", strata.quota_column(F.col("bucket_size"), F.col("n"), F.col("t"))
    )
    ranked = sequence_within(
        quotas, order=strata.priority_order(), group_cols=["wave_id"], value_col="quota",
        position_col="priority", running_col="running_total",
    )
    allocated = ranked.withColumn(
        "allocated",
        strata.allocation_column(F.col("quota"), F.col("running_total"), F.col("bucket_size"), F.col("n"), F.col("t")),
    )
    return totals, allocated


def draw_waves(units: DataFrame, allocated: DataFrame, requests: DataFrame) -> DataFrame:
    """The units that each wave draws with its own seed, as ``strata.stratified_draw`` does for one wave."""
    funded = allocated.where(F.col("allocated") > 0).select("wave_id", *STRATUM_KEYS, "allocated")
    seeded = funded.join(requests.select("wave_id", "draw_seed"), "wave_id")
    keyed = join_small(units, seeded, ["wave_id", *STRATUM_KEYS]).withColumn("_draw_key", draw_key(F.col("draw_seed")))
    ranked = sequence_within(
        keyed, order=(F.col("_draw_key").asc(), F.col(SUBJECT).asc()), group_cols=["wave_id", *STRATUM_KEYS], position_col="_rank",
    )
    return ranked.where(F.col("_rank") <= F.col("allocated")).select("wave_id", *UNIT_KEYS, "history_length")


def checked_draws(units: DataFrame, requests: DataFrame) -> DataFrame:
    """Allocate and draw every wave; raises ``ReleaseCheckError`` if a wave's allocations do not sum to min(N, T)
    or a stratum's draw differs from its allocation."""
    totals, allocated = allocate_waves(units, runnable_requests(requests))
    allocated = materialize(allocated)
    drawn = materialize(draw_waves(units, allocated, requests))
    sums = allocated.groupBy("wave_id").agg(F.sum("allocated").alias("allocated"))
    short = totals.join(sums, "wave_id", "left").where(F.coalesce("allocated", F.lit(0)) != F.least("n", "t"))
    if not short.isEmpty():
        raise ReleaseCheckError("quota_total")
    counts = drawn.groupBy("wave_id", *STRATUM_KEYS).agg(F.count(F.lit(1)).alias("drawn"))
    if not allocated.join(counts, ["wave_id", *STRATUM_KEYS], "left").where(F.coalesce("drawn", F.lit(0)) != F.col("allocated")).isEmpty():
        raise ReleaseCheckError("draw_counts")
    return drawn


def _time_between_bounds(runnable: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cut time at every period bound of the requests.

    Returns each day with the latest bound up to it, and for each wave the stretches its
    period holds: ``bound`` with ``at_bound`` true for midnight of the bound itself and
    false for the time from there to the next bound. Midnight of the end day belongs to
    a period and the rest of that day does not.
    """
    bounds = runnable.select(F.explode(F.array("after", "until")).alias("bound")).distinct()
    # At most one row for each day of the calendar, however many requests there are.
    following = F.lead("bound").over(Window.orderBy("bound"))
    days = bounds.withColumn("last", F.coalesce(F.date_sub(following, 1), F.col("bound"))).select(
        "bound", F.explode(F.sequence("bound", "last")).alias("day")
    )
    held = runnable.select("wave_id", "until", F.explode(F.sequence("after", "until")).alias("bound")).join(bounds, "bound")
    parts = F.when(F.col("bound") == F.col("until"), F.array(F.lit(True))).otherwise(F.array(F.lit(True), F.lit(False)))
    return days, materialize(held.select("wave_id", "bound", F.explode(parts).alias("at_bound")))


PENDING_ALLOCATION_SCHEMA = (
    "wave_id long, n long, eligible_units long, strata long, funded_strata long, allocated_total long, "
    "largest_allocation long, unfunded_units long, largest_unfunded long"
)


def dry_run_report(requests: DataFrame, allocations: DataFrame) -> DataFrame:
    """Per pending request: allocation totals, or NULL counts when it cannot run."""
    return requests.select("wave_id").join(allocations, "wave_id", "left").select(
        "wave_id", "eligible_units", "strata", "funded_strata", "allocated_total", "largest_allocation",
        F.col("n").isNotNull().alias("valid_request"),
    )


def unfunded_report(allocations: DataFrame) -> DataFrame:
    """Per runnable request: strata and units left without allocation."""
    return allocations.select(
        "wave_id", "strata", (F.col("strata") - F.col("funded_strata")).alias("unfunded_strata"),
        "unfunded_units", "largest_unfunded",
    )


def quota_total_report(allocations: DataFrame) -> DataFrame:
    """Per runnable request: whether allocations sum to min(N, T)."""
    expected = F.least(F.col("n"), F.col("eligible_units"))
    return allocations.select(
        "wave_id", expected.alias("expected_total"), "allocated_total",
        (expected == F.col("allocated_total")).alias("ok"),
    )


def release_wave_series(
    raw_events: DataFrame,
    exclusion_requests: DataFrame,
    requests: list[WaveRequest],
    store: ReleaseStore,
    base_mappings: DataFrame | None,
) -> list[WaveOutcome]:
    """Run the requests in wave order; each wave excludes subjects mapped by the
    stored table and by every wave committed before it. Rejected and failed waves
    write nothing and the series goes on; committed waves are not redrawn when
    the series is run again after a stop."""
    outcomes = []
    checked = None
    with scratch_space(raw_events.sparkSession, "series"):
        for request in sorted(requests, key=lambda r: r.wave_id):
            if store.is_committed(request.wave_id):
                outcomes.append(_committed_outcome(store, request.wave_id))
                continue
            try:
                if checked is None and request.problem is None:
                    # Every wave of the series reads the same log: validate it once.
                    checked = check_log(raw_events)
                outcomes.append(run_wave(raw_events, exclusion_requests, request, store, base_mappings, checked))
            except WaveRequestError as err:
                outcomes.append(WaveOutcome(request.wave_id, "rejected", detail=str(err)))
            except (ReleaseCheckError, strata.AllocationError) as err:
                outcomes.append(WaveOutcome(request.wave_id, "failed", detail=str(err)))
    return outcomes


def _committed_outcome(store: ReleaseStore, wave_id: int) -> WaveOutcome:
    row = store.audit().where(F.col("wave_id") == F.lit(wave_id)).first()
    new_subjects = store.staged_mappings(wave_id)
    count = 0 if new_subjects is None else new_subjects.where(F.col("kind") == "professional").count()
    return WaveOutcome(
        wave_id,
        "released" if row["released_rows"] > 0 else "empty",
        drawn_units=int(row["drawn_units"]),
        drawn_subjects=int(row["drawn_subjects"]),
        released_rows=int(row["released_rows"]),
        new_subject_mappings=int(count),
    )


def series_summary(spark: SparkSession, outcomes: list[WaveOutcome]) -> DataFrame:
    """One row per wave of a series: outcome and counts (0 unless published)."""
    rows = [
        (o.wave_id, o.outcome, o.drawn_units, o.drawn_subjects, o.released_rows, o.new_subject_mappings)
        if o.outcome in ("released", "empty") else (o.wave_id, o.outcome, 0, 0, 0, 0)
        for o in outcomes
    ]
    return spark.createDataFrame(
        rows,
        "wave_id long, outcome string, drawn_units long, drawn_subjects long, released_rows long, "
        "new_subject_mappings long",
    )



# DuckDB statements over all pending requests at once: each request's eligible
# events, units, strata, quotas and allocation, keyed by wave_id.
_PENDING_ALLOCATIONS = r"""
WITH req AS (
  SELECT wave_id, number_of_samples AS n, coalesce(start_period, DATE '2022-01-01') AS after, end_period AS until
  FROM wave_requests WHERE status = 'pending'),
okreq AS (SELECT * FROM req WHERE n >= 0 AND after <= until),
valid AS (""" + VALID_EVENTS_SQL + r"""),
elig AS (
  SELECT r.wave_id, v.organization_id, v.professional_id, v.professional_cohort
  FROM valid v JOIN okreq r ON v.ts >= CAST(r.after AS TIMESTAMP) AND v.ts <= CAST(r.until AS TIMESTAMP)
  WHERE NOT EXISTS (SELECT 1 FROM exclusion_requests e
                    WHERE e.wave_id = r.wave_id AND e.professional_id = v.professional_id)
    AND v.professional_id NOT IN (SELECT original_id FROM id_mappings WHERE kind = 'professional')),
units AS (SELECT wave_id, organization_id, professional_id, professional_cohort, count(*) AS h FROM elig GROUP BY ALL),
strata AS (SELECT wave_id, organization_id, professional_cohort, count(*) AS bucket_size, avg(h) AS avg_h
           FROM units GROUP BY ALL),
tot AS (SELECT r.wave_id, r.n, CAST(coalesce(sum(s.bucket_size), 0) AS BIGINT) AS t
        FROM okreq r LEFT JOIN strata s USING (wave_id) GROUP BY r.wave_id, r.n),
quotas AS (
  SELECT s.*, tot.n, tot.t,
         CASE WHEN tot.n >= tot.t THEN s.bucket_size
              ELSE greatest(1, CAST(ceil(CAST(s.bucket_size AS DOUBLE) / CAST(tot.t AS DOUBLE)
                                         * CAST(tot.n AS DOUBLE)) AS BIGINT)) END AS quota
  FROM strata s JOIN tot USING (wave_id)),
prio AS (
  SELECT *, sum(quota) OVER (PARTITION BY wave_id ORDER BY quota DESC, avg_h DESC, bucket_size DESC,
                             organization_id, professional_cohort
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running
  FROM quotas),
alloc AS (
  SELECT *, CASE WHEN n >= t THEN bucket_size WHEN running - quota < n THEN least(quota, n - (running - quota))
                 ELSE 0 END AS allocated
  FROM prio),
per_wave AS (
  SELECT tot.wave_id, tot.n, tot.t, count(a.wave_id) AS strata,
         count(*) FILTER (WHERE a.allocated > 0) AS funded,
         CAST(coalesce(sum(a.allocated), 0) AS BIGINT) AS allocated_total,
         max(a.allocated) FILTER (WHERE a.allocated > 0) AS largest,
         CAST(coalesce(sum(a.bucket_size) FILTER (WHERE a.allocated = 0), 0) AS BIGINT) AS unfunded_units,
         max(a.bucket_size) FILTER (WHERE a.allocated = 0) AS largest_unfunded
  FROM tot LEFT JOIN alloc a USING (wave_id) GROUP BY tot.wave_id, tot.n, tot.t)
"""

WAVE_DRY_RUN_SQL = _PENDING_ALLOCATIONS + r"""
SELECT req.wave_id, p.t AS eligible_units, p.strata, p.funded AS funded_strata, p.allocated_total,
       p.largest AS largest_allocation, p.wave_id IS NOT NULL AS valid_request
FROM req LEFT JOIN per_wave p USING (wave_id)
"""

UNFUNDED_STRATA_SQL = _PENDING_ALLOCATIONS + r"""
SELECT wave_id, strata, strata - funded AS unfunded_strata, unfunded_units, largest_unfunded FROM per_wave
"""

CHECK_QUOTA_TOTAL_SQL = _PENDING_ALLOCATIONS + r"""
SELECT wave_id, least(n, t) AS expected_total, allocated_total, least(n, t) = allocated_total AS ok FROM per_wave
"""
