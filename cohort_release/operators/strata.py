"""Sampling units, strata, the exact-size allocation and the stratified draw.

A sampling unit is one (organization, subject, cohort) with its history
length; a stratum is one (organization, cohort). A wave's budget of N units is
split by rounding proportional shares up (at least one per stratum), funding
strata in priority order, trimming the stratum that reaches N and dropping the
rest. This is deliberately *not* largest-remainder allocation: small or
short-history strata can get nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohort_release.functions.draw import draw_key
from cohort_release.functions.joins import join_small
from cohort_release.functions.sequencing import sequence_within
from cohort_release.operators.selection import wave_sql
from cohort_release.schema import STRATUM_KEYS, SUBJECT, UNIT_KEYS


def priority_order() -> tuple:
    """Funding order: quota, mean history, size descending; organization, cohort ascending."""
    return (
        F.col("quota").desc(),
        F.col("avg_history_length").desc(),
        F.col("bucket_size").desc(),
        F.col("organization_id").asc(),
        F.col("professional_cohort").asc(),
    )


class AllocationError(ValueError):
    """The requested sample size cannot be allocated (it is negative)."""


def history_length(eligible: DataFrame) -> DataFrame:
    """Events per sampling unit; identical repeated rows each count.

    A subject with rows under two organizations or cohorts forms two units.
    Partial counts are combined map-side, so a hot unit costs one row per task.
    """
    return eligible.groupBy(*UNIT_KEYS).agg(F.count(F.lit(1)).alias("history_length"))


def stratum_stats(units: DataFrame) -> DataFrame:
    """Per stratum: ``bucket_size`` (units) and ``avg_history_length`` (their mean)."""
    return units.groupBy(*STRATUM_KEYS).agg(
        F.count(F.lit(1)).alias("bucket_size"),
        F.avg("history_length").alias("avg_history_length"),
    )


def population_size(strata: DataFrame) -> int:
    """T, the number of eligible units (sum of bucket sizes); a single scalar."""
    total = strata.agg(F.sum("bucket_size")).first()[0]
    return int(total or 0)


def quota_column(bucket_size: Column, n: Column, total: Column) -> Column:
    """``max(1, ceil(bucket_size / T * N))`` in double precision, or the stratum's
    size when N >= T, for N and T given per row (several waves at once)."""
    share = bucket_size.cast("double") / total.cast("double") * n.cast("double")
    rounded = F.greatest(F.lit(1).cast("long"), F.ceil(share).cast("long"))
    return F.when(n >= total, bucket_size).otherwise(rounded).cast("long")


def allocation_column(quota: Column, running_total: Column, bucket_size: Column, n: Column,
                      total: Column) -> Column:
    """Units allocated to a stratum in funding order, 0 when it is not funded."""
    prior = running_total - quota
    return (
        F.when(n >= total, bucket_size)
        .when(prior < n, F.least(quota, n - prior))
        .otherwise(F.lit(0))
        .cast("long")
    )


def proportional_quota(strata: DataFrame, n: int, total: int) -> DataFrame:
    """Each stratum's ``quota``: ``max(1, ceil(bucket_size / T * N))`` in double
    precision, divide before multiply (14 / 50 * 25 rounds up to 8); every
    stratum's full size when N >= T."""
    if n < 0:
        raise AllocationError(f"sample size must not be negative, got {n}")
    if n >= total:
        quota = F.col("bucket_size")
    else:
        share = F.col("bucket_size").cast("double") / F.lit(float(total)) * F.lit(float(n))
        quota = F.greatest(F.lit(1).cast("long"), F.ceil(share).cast("long"))
    return strata.select(*STRATUM_KEYS, "bucket_size", "avg_history_length", quota.cast("long").alias("quota"))


def stratum_priority(quotas: DataFrame) -> DataFrame:
    """Funding order and the running total of quotas.

    Order: quota, mean history and size descending, then organization and cohort
    ascending (code point order), a total order. ``priority`` is the 1-based
    position. Computed by range partitions, so no task holds all strata.
    """
    return sequence_within(
        quotas,
        order=priority_order(),
        value_col="quota",
        position_col="priority",
        running_col="running_total",
    )


def allocate_sample(priority: DataFrame, n: int, total: int) -> DataFrame:
    """Fund strata in priority order until N units are allocated.

    With ``prior = running_total - quota``, strata with ``prior < N`` get
    ``min(quota, N - prior)``; the rest get no row. With N >= T every stratum
    gets its full size. N = 0 or T = 0 gives no rows; N < 0 fails.
    """
    if n < 0:
        raise AllocationError(f"sample size must not be negative, got {n}")
    if n >= total:
        return priority.select(*STRATUM_KEYS, F.col("bucket_size").cast("long").alias("allocated"))
    prior = F.col("running_total") - F.col("quota")
    return priority.where(prior < F.lit(n)).select(
        *STRATUM_KEYS, F.least(F.col("quota"), F.lit(n) - prior).cast("long").alias("allocated")
    )


def allocation_for(units: DataFrame, n: int) -> tuple[DataFrame, DataFrame, int]:
    """Strata, allocation and T for a set of units; N < 0 fails."""
    strata = stratum_stats(units)
    total = population_size(strata)
    quotas = proportional_quota(strata, n, total)
    priority = stratum_priority(quotas)
    return priority, allocate_sample(priority, n, total), total


def stratum_funding_report(priority: DataFrame, allocation: DataFrame, n: int, total: int) -> DataFrame:
    """Every stratum with size, mean history, quota, priority and allocation (0 when
    unfunded), and its share of the population and of the sample."""
    sample_size = min(n, total)
    joined = priority.join(allocation, list(STRATUM_KEYS), "left")
    allocated = F.coalesce(F.col("allocated"), F.lit(0)).cast("long")
    return joined.select(
        *STRATUM_KEYS,
        "bucket_size",
        "avg_history_length",
        "quota",
        "priority",
        allocated.alias("allocated"),
        (F.col("bucket_size") / F.lit(float(total))).alias("population_share"),
        (allocated / F.lit(float(sample_size)) if sample_size else F.lit(None).cast("double")).alias("sample_share"),
    )


def sampling_weights(priority: DataFrame, allocation: DataFrame) -> DataFrame:
    """Per funded stratum: its size, allocation, each unit's inclusion probability
    (allocated / bucket_size) and design weight (bucket_size / allocated).

    Weighting each drawn unit by its stratum's design weight turns sample totals
    into unbiased population totals; the weights of all drawn units sum to the
    units of the funded strata.
    """
    funded = allocation.where(F.col("allocated") > 0)
    return priority.select(*STRATUM_KEYS, "bucket_size").join(funded, list(STRATUM_KEYS)).select(
        *STRATUM_KEYS,
        "bucket_size",
        "allocated",
        (F.col("allocated") / F.col("bucket_size")).alias("inclusion_probability"),
        (F.col("bucket_size") / F.col("allocated")).alias("design_weight"),
    )


def draw_from_stratum(units: DataFrame, match: dict[str, str], k: int, seed: int) -> DataFrame:
    """Draw min(k, matching units) distinct units uniformly without replacement
    from the units whose columns equal ``match``; repeatable for a seed.

    A top-k by draw key: each task keeps at most k rows before the merge.
    """
    if k < 0:
        raise AllocationError(f"draw size must not be negative, got {k}")
    condition = F.lit(True)
    for column, value in match.items():
        condition = condition & (F.col(column) == F.lit(value))
    return (
        units.where(condition)
        .select(*UNIT_KEYS)
        .withColumn("_draw_key", draw_key(seed))
        .orderBy("_draw_key", SUBJECT)
        .limit(k)
        .select(*UNIT_KEYS)
    )


def stratified_draw(units: DataFrame, allocation: DataFrame, seed: int, n: int | None = None,
                    total: int | None = None) -> DataFrame:
    """Draw each funded stratum's allocation of distinct units, repeatably.

    Units are numbered inside their stratum in the order of the seeded draw key,
    and the first ones are drawn. The numbering works on ranges of units, so a
    stratum of any size is spread over many tasks. With N >= T every unit is drawn.
    """
    funded = allocation.select(*STRATUM_KEYS, "allocated").where(F.col("allocated") > 0)
    if n is not None and total is not None and n >= total:
        return join_small(units.select(*UNIT_KEYS), funded.select(*STRATUM_KEYS), list(STRATUM_KEYS), "left_semi")
    keyed = join_small(units.select(*UNIT_KEYS), funded, list(STRATUM_KEYS), "inner").withColumn(
        "_draw_key", draw_key(seed)
    )
    ranked = sequence_within(
        keyed,
        order=(F.col("_draw_key").asc(), F.col(SUBJECT).asc()),
        group_cols=STRATUM_KEYS,
        position_col="_rank",
    ).where(F.col("_rank") <= F.col("allocated"))
    return ranked.select(*UNIT_KEYS)


# DuckDB statements for wave 3's units, strata, quotas, priority, allocation and draw.
_UNITS_CTES = r""",
units AS (
  SELECT organization_id, professional_id, professional_cohort, count(*) AS history_length
  FROM eligible GROUP BY ALL
),
strata AS (
  SELECT organization_id, professional_cohort, count(*) AS bucket_size,
         avg(history_length) AS avg_history_length
  FROM units GROUP BY ALL
),
tot AS (SELECT coalesce(sum(bucket_size), 0) AS t FROM strata),
quotas AS (
  SELECT s.*, CAST(CASE WHEN w.n >= tot.t THEN s.bucket_size
         ELSE greatest(1, CAST(ceil(CAST(s.bucket_size AS DOUBLE) / CAST(tot.t AS DOUBLE)
                                    * CAST(w.n AS DOUBLE)) AS BIGINT))
         END AS BIGINT) AS quota
  FROM strata s, tot, wave w
),
priority AS (
  SELECT *, row_number() OVER o AS priority,
         CAST(sum(quota) OVER (o ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_total
  FROM quotas
  WINDOW o AS (ORDER BY quota DESC, avg_history_length DESC, bucket_size DESC, organization_id, professional_cohort)
),
allocation AS (
  SELECT p.organization_id, p.professional_cohort,
         CAST(CASE WHEN w.n >= tot.t THEN p.bucket_size
              ELSE least(p.quota, w.n - (p.running_total - p.quota)) END AS BIGINT) AS allocated
  FROM priority p, wave w, tot
  WHERE w.n >= tot.t OR p.running_total - p.quota < w.n
),
drawn AS (
  SELECT organization_id, professional_id, professional_cohort FROM (
    SELECT u.*, a.allocated, row_number() OVER (PARTITION BY u.organization_id, u.professional_cohort
        ORDER BY sha256(concat_ws('|', CAST(w.draw_seed AS VARCHAR), u.organization_id,
                 u.professional_cohort, u.professional_id)), u.professional_id) AS rk
    FROM units u JOIN allocation a USING (organization_id, professional_cohort), wave w
  ) WHERE rk <= allocated
)"""


def strata_sql(body: str, wave: int = 3) -> str:
    """A DuckDB statement over one wave's units, strata, allocation and draw."""
    return wave_sql(_UNITS_CTES + "\n" + body, wave).replace("{wave}", str(wave))


HISTORY_LENGTH_SQL = strata_sql("SELECT * FROM units")
STRATUM_STATS_SQL = strata_sql("SELECT * FROM strata")
PROPORTIONAL_QUOTA_SQL = strata_sql(
    "SELECT organization_id, professional_cohort, bucket_size, avg_history_length, quota FROM quotas"
)
STRATUM_PRIORITY_SQL = strata_sql(
    "SELECT organization_id, professional_cohort, priority, quota, running_total FROM priority"
)
ALLOCATE_SAMPLE_SQL = strata_sql("SELECT * FROM allocation")
STRATIFIED_DRAW_SQL = strata_sql("SELECT * FROM drawn")
CHECK_DRAW_COUNTS_SQL = strata_sql(r"""
SELECT coalesce(a.organization_id, d.organization_id) AS organization_id,
       coalesce(a.professional_cohort, d.professional_cohort) AS professional_cohort,
       coalesce(a.allocated, 0) AS allocated, coalesce(d.n, 0) AS drawn,
       coalesce(a.allocated, 0) = coalesce(d.n, 0) AS ok
FROM allocation a FULL OUTER JOIN
     (SELECT organization_id, professional_cohort, count(*) AS n FROM drawn GROUP BY ALL) d
     USING (organization_id, professional_cohort)
""")
CHECK_WAVE_OVERLAP_SQL = strata_sql(r"""
SELECT professional_id, professional_id IN (SELECT professional_id FROM excluded) AS excluded,
       professional_id IN (SELECT professional_id FROM mapped) AS mapped
FROM (SELECT DISTINCT professional_id FROM drawn)
WHERE professional_id IN (SELECT professional_id FROM excluded UNION SELECT professional_id FROM mapped)
""")
HISTORY_PERCENTILES_BY_STRATUM_SQL = strata_sql(r"""
SELECT organization_id, professional_cohort, count(*) AS units,
       quantile_cont(history_length, 0.1) AS p10, quantile_cont(history_length, 0.5) AS p50,
       quantile_cont(history_length, 0.9) AS p90, max(history_length) AS max_history
FROM units GROUP BY ALL
""")
UNMAPPED_IDS_SQL = strata_sql(r"""
SELECT 'organization' AS kind, organization_id AS original_id, count(*) AS events FROM eligible
WHERE organization_id NOT IN (SELECT original_id FROM id_mappings WHERE kind = 'organization')
GROUP BY organization_id
""")
STRATUM_FUNDING_REPORT_SQL = strata_sql(r"""
SELECT p.organization_id, p.professional_cohort, p.bucket_size, p.avg_history_length, p.quota, p.priority,
       coalesce(a.allocated, 0) AS allocated,
       p.bucket_size / (SELECT t FROM tot) AS population_share,
       coalesce(a.allocated, 0) / least((SELECT n FROM wave), (SELECT t FROM tot)) AS sample_share
FROM priority p LEFT JOIN allocation a USING (organization_id, professional_cohort)
""")
OUTPUT_ROSTER_SQL = strata_sql(r"""
SELECT DISTINCT professional_id, 'drawn' AS source FROM drawn
WHERE professional_id NOT IN (SELECT professional_id FROM excluded)
UNION ALL
SELECT DISTINCT original_id, 'mapped' FROM id_mappings
WHERE kind = 'professional' AND original_id NOT IN (SELECT professional_id FROM excluded)
  AND (SELECT include_all_in_output FROM wave)
  AND original_id NOT IN (SELECT professional_id FROM drawn)
""", wave=4)
DRAW_FROM_STRATUM_SQL = strata_sql(r"""
, largest AS (SELECT organization_id, professional_cohort FROM strata
              ORDER BY bucket_size DESC, organization_id, professional_cohort LIMIT 1)
SELECT u.organization_id, u.professional_id, u.professional_cohort
FROM units u JOIN largest USING (organization_id, professional_cohort), wave w
ORDER BY sha256(concat_ws('|', CAST(w.draw_seed AS VARCHAR), u.organization_id, u.professional_cohort,
                          u.professional_id)), u.professional_id
LIMIT 25
""")
SINK_ROSTER_SQL = strata_sql(r"""
SELECT DISTINCT CAST(3 AS BIGINT) AS wave_id, professional_id FROM drawn
""")
WAVE_AUDIT_RECORD_SQL = strata_sql(r"""
SELECT w.wave_id, w.after, w.until, w.n AS output_sample_count, w.include_all_in_output, w.draw_seed,
       (SELECT count(*) FROM excluded) AS explicit_exclusions,
       (SELECT count(DISTINCT original_id) FROM id_mappings WHERE kind = 'professional') AS input_subject_mappings,
       (SELECT count(DISTINCT original_id) FROM id_mappings WHERE kind = 'organization') AS input_organization_mappings,
       (SELECT t FROM tot) AS eligible_units,
       (SELECT count(DISTINCT professional_id) FROM units) AS eligible_subjects,
       (SELECT count(*) FROM drawn) AS drawn_units,
       (SELECT count(DISTINCT professional_id) FROM drawn) AS drawn_subjects,
       (SELECT count(*) FROM in_period WHERE professional_id NOT IN (SELECT professional_id FROM excluded)
          AND professional_id IN (SELECT professional_id FROM drawn)) AS released_rows
FROM wave w
""")
SAMPLING_WEIGHTS_SQL = strata_sql(r"""
SELECT p.organization_id, p.professional_cohort, p.bucket_size, a.allocated,
       a.allocated / p.bucket_size AS inclusion_probability, p.bucket_size / a.allocated AS design_weight
FROM priority p JOIN allocation a USING (organization_id, professional_cohort)
WHERE a.allocated > 0
""")
WEIGHTED_HISTORY_ESTIMATE_SQL = strata_sql(r"""
, weights AS (SELECT organization_id, professional_cohort, p.bucket_size / a.allocated AS w
              FROM priority p JOIN allocation a USING (organization_id, professional_cohort) WHERE a.allocated > 0),
drawn_units AS (SELECT u.*, weights.w FROM units u
                JOIN drawn USING (organization_id, professional_id, professional_cohort)
                JOIN weights USING (organization_id, professional_cohort))
SELECT (SELECT count(*) FROM units) AS population_units, (SELECT avg(history_length) FROM units) AS population_mean,
       (SELECT count(*) FROM units JOIN weights USING (organization_id, professional_cohort)) AS funded_units,
       (SELECT avg(history_length) FROM units JOIN weights USING (organization_id, professional_cohort)) AS funded_mean,
       (SELECT count(*) FROM drawn_units) AS sample_units, (SELECT avg(history_length) FROM drawn_units) AS sample_mean,
       (SELECT sum(w * history_length) / sum(w) FROM drawn_units) AS weighted_mean
""")
