"""How closely a released sample matches its population.

Both sides are reduced to sampling units first (one row per organization,
subject and cohort with its history length), so every comparison aggregates
units, not events. Percentiles are exact and linearly interpolated: Spark's
``percentile`` keeps one counter per distinct history length, which stays
small however many units there are, and merges partial results across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohort_release.functions.joins import join_small
from cohort_release.operators.strata import history_length
from cohort_release.runtime import materialize
from cohort_release.operators.validation import VALID_EVENTS_SQL
from cohort_release.schema import REPORT_PERCENTILES, STRATUM_KEYS, UNIT_KEYS

POPULATION = "population"
SAMPLE = "sample"


def _levels(levels=REPORT_PERCENTILES) -> Column:
    return F.array(*[F.lit(p / 100.0) for p in levels])


def sided_units(population_events: DataFrame, sample_events: DataFrame) -> DataFrame:
    """Units of both sides in one table with a ``side`` column."""
    return (
        history_length(population_events).withColumn("side", F.lit(POPULATION))
        .unionByName(history_length(sample_events).withColumn("side", F.lit(SAMPLE)))
    )


def compare_mean_history(population_events: DataFrame, sample_events: DataFrame) -> DataFrame:
    """Mean history length per unit on each side and ``sample - population`` (signed)."""
    units = sided_units(population_events, sample_events)
    pop = F.avg(F.when(F.col("side") == POPULATION, F.col("history_length")))
    smp = F.avg(F.when(F.col("side") == SAMPLE, F.col("history_length")))
    return units.agg(pop.alias("population_mean"), smp.alias("sample_mean")).withColumn(
        "difference", F.col("sample_mean") - F.col("population_mean")
    )


def history_comparison(population_events: DataFrame, sample_events: DataFrame) -> DataFrame:
    """Mean and percentiles 10..90 of history length on each side, one row per ``measure``.

    ``difference`` is ``sample - full_data`` for the mean and absolute for percentiles.
    """
    mean = compare_mean_history(population_events, sample_events).select(
        F.lit("mean").alias("measure"), F.col("population_mean").alias("full_data"), F.col("sample_mean").alias("sample"), "difference"
    )
    levels = compare_history_percentiles(population_events, sample_events)
    return mean.union(levels.select(F.concat(F.lit("p"), F.col("percentile")), "full_data", "sample", "difference"))


def compare_history_percentiles(population_events: DataFrame, sample_events: DataFrame,
                                levels=REPORT_PERCENTILES) -> DataFrame:
    """Percentiles 10..90 of history length on each side and their absolute difference."""
    units = sided_units(population_events, sample_events)
    blank = F.array_repeat(F.lit(None).cast("double"), len(levels))
    summary = units.agg(
        F.coalesce(
            F.percentile(F.when(F.col("side") == POPULATION, F.col("history_length")), _levels(levels)), blank
        ).alias("full"),
        F.coalesce(
            F.percentile(F.when(F.col("side") == SAMPLE, F.col("history_length")), _levels(levels)), blank
        ).alias("smp"),
    )
    rows = summary.select(
        F.inline(
            F.arrays_zip(
                F.array(*[F.lit(p) for p in levels]).alias("percentile"),
                F.col("full").alias("full_data"),
                F.col("smp").alias("sample"),
            )
        )
    )
    return rows.select(
        F.col("percentile").cast("int"),
        "full_data",
        "sample",
        F.abs(F.col("sample") - F.col("full_data")).alias("difference"),
    )


def sample_quality_report(population_events: DataFrame, release: DataFrame) -> DataFrame:
    """Per published wave: unit counts, mean and median history of sample and population."""
    pop = history_length(population_events).agg(
        F.count(F.lit(1)).alias("population_units"),
        F.avg("history_length").alias("population_mean"),
        F.percentile("history_length", F.lit(0.5)).alias("population_median"),
    ).first()
    sample_units = release.groupBy("wave_id", *UNIT_KEYS).agg(
        F.count(F.lit(1)).alias("history_length")
    )
    per_wave = sample_units.groupBy("wave_id").agg(
        F.count(F.lit(1)).alias("sample_units"),
        F.avg("history_length").alias("sample_mean"),
        F.percentile("history_length", F.lit(0.5)).alias("sample_median"),
    )
    pop_mean = F.lit(pop["population_mean"]).cast("double")
    return per_wave.select(
        "wave_id",
        F.lit(pop["population_units"]).cast("long").alias("population_units"),
        "sample_units",
        pop_mean.alias("population_mean"),
        "sample_mean",
        (F.col("sample_mean") - pop_mean).alias("mean_difference"),
        F.lit(pop["population_median"]).cast("double").alias("population_median"),
        F.col("sample_median").cast("double"),
    )


def share_comparison(population: DataFrame, sample: DataFrame, key: str, count_name: str) -> DataFrame:
    """Per ``key`` value on either side: counts and each side's share of its total.

    ``population`` and ``sample`` hold one row per counted item with a ``key``
    column; side totals are scalars, so no window gathers all keys in one task.
    """
    pop_counts = materialize(population.groupBy(key).agg(F.count(F.lit(1)).alias(f"population_{count_name}")))
    smp_counts = materialize(sample.groupBy(key).agg(F.count(F.lit(1)).alias(f"sample_{count_name}")))
    # Side totals come from the small per-key tables, not from another pass over the data.
    pop_total = pop_counts.agg(F.sum(f"population_{count_name}")).first()[0] or 0
    smp_total = smp_counts.agg(F.sum(f"sample_{count_name}")).first()[0] or 0
    joined = pop_counts.alias("p").join(
        smp_counts.alias("s"), F.col(f"p.{key}").eqNullSafe(F.col(f"s.{key}")), "full_outer"
    )
    pop_n = F.coalesce(F.col(f"population_{count_name}"), F.lit(0)).cast("long")
    smp_n = F.coalesce(F.col(f"sample_{count_name}"), F.lit(0)).cast("long")
    return joined.select(
        F.coalesce(F.col(f"p.{key}"), F.col(f"s.{key}")).alias(key),
        pop_n.alias(f"population_{count_name}"),
        smp_n.alias(f"sample_{count_name}"),
        (pop_n / F.lit(pop_total) if pop_total else F.lit(None).cast("double")).alias("population_share"),
        (smp_n / F.lit(smp_total) if smp_total else F.lit(None).cast("double")).alias("sample_share"),
    )


def cohort_share_comparison(population_events: DataFrame, sample_events: DataFrame) -> DataFrame:
    """Each cohort's share of units in the population and in a sample."""
    return share_comparison(
        history_length(population_events), history_length(sample_events), "professional_cohort", "units"
    )


def event_type_mix_comparison(population_events: DataFrame, sample_events: DataFrame) -> DataFrame:
    """Each event type's share of rows in the population and in a sample (NULL is its own type)."""
    return share_comparison(population_events.select("event_type"), sample_events.select("event_type"),
                            "event_type", "rows")


def weighted_history_estimate(units: DataFrame, drawn: DataFrame, weights: DataFrame) -> DataFrame:
    """How well a stratified draw estimates mean history length.

    One row: the eligible units and their mean history; the units and mean of
    the funded strata (the population the draw represents); the plain mean over
    drawn units, which leans toward whatever the funding order favours; and the
    design-weighted mean, which estimates the funded strata's mean without that
    lean. Each unit is flagged with its stratum's weight and whether it was
    drawn (both small sides, checked and broadcast), then one aggregation runs.
    """
    flagged = join_small(units, weights.select(*STRATUM_KEYS, "design_weight"), list(STRATUM_KEYS), "left")
    flagged = join_small(flagged, drawn.select(*UNIT_KEYS).withColumn("_drawn", F.lit(True)), list(UNIT_KEYS), "left")
    h = F.col("history_length")
    w = F.col("design_weight")
    is_drawn = F.coalesce(F.col("_drawn"), F.lit(False))
    return flagged.agg(
        F.count(F.lit(1)).alias("population_units"),
        F.avg(h).alias("population_mean"),
        F.count(w).alias("funded_units"),
        F.avg(F.when(w.isNotNull(), h)).alias("funded_mean"),
        F.count_if(is_drawn).alias("sample_units"),
        F.avg(F.when(is_drawn, h)).alias("sample_mean"),
        (F.sum(F.when(is_drawn, w * h)) / F.sum(F.when(is_drawn, w))).alias("weighted_mean"),
    )


def history_percentiles_by_stratum(units: DataFrame) -> DataFrame:
    """Per stratum: units, p10/p50/p90 of history length (interpolated) and the maximum."""
    return units.groupBy(*STRATUM_KEYS).agg(
        F.count(F.lit(1)).alias("units"),
        F.percentile("history_length", F.array(F.lit(0.1), F.lit(0.5), F.lit(0.9))).alias("_p"),
        F.max("history_length").alias("max_history"),
    ).select(
        *STRATUM_KEYS,
        "units",
        F.col("_p")[0].alias("p10"),
        F.col("_p")[1].alias("p50"),
        F.col("_p")[2].alias("p90"),
        "max_history",
    )


# DuckDB statements: population is the valid log (unfiltered, or in the published
# waves' period), sample is a published wave of prior_release.
_SIDES = "WITH valid AS (" + VALID_EVENTS_SQL + "),\n" + """valid_period AS (
  SELECT * FROM valid WHERE ts >= TIMESTAMP '2022-01-01 00:00:00' AND ts <= TIMESTAMP '2024-04-01 00:00:00'),
pop_all AS (SELECT organization_id, professional_id, professional_cohort, count(*) AS h FROM valid GROUP BY ALL),
pop_period AS (SELECT organization_id, professional_id, professional_cohort, count(*) AS h
               FROM valid_period GROUP BY ALL),
smp AS (SELECT wave_id, organization_id, professional_id, professional_cohort, count(*) AS h
        FROM prior_release GROUP BY ALL),
smp1 AS (SELECT organization_id, professional_id, professional_cohort, h FROM smp WHERE wave_id = 1)
"""

COMPARE_MEAN_HISTORY_SQL = _SIDES + r"""
SELECT (SELECT avg(h) FROM pop_all) AS population_mean, (SELECT avg(h) FROM smp1) AS sample_mean,
       (SELECT avg(h) FROM smp1) - (SELECT avg(h) FROM pop_all) AS difference
"""

COMPARE_HISTORY_PERCENTILES_SQL = _SIDES + r"""
, pq AS (SELECT quantile_cont(h, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS q FROM pop_all),
sq AS (SELECT quantile_cont(h, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS q FROM smp1)
SELECT CAST(i * 10 AS INTEGER) AS percentile, pq.q[i] AS full_data, sq.q[i] AS sample,
       abs(sq.q[i] - pq.q[i]) AS difference
FROM range(1, 10) t(i), pq, sq
"""

SAMPLE_QUALITY_REPORT_SQL = _SIDES + r"""
SELECT wave_id, (SELECT count(*) FROM pop_period) AS population_units, count(*) AS sample_units,
       (SELECT avg(h) FROM pop_period) AS population_mean, avg(h) AS sample_mean,
       avg(h) - (SELECT avg(h) FROM pop_period) AS mean_difference,
       (SELECT quantile_cont(h, 0.5) FROM pop_period) AS population_median,
       quantile_cont(h, 0.5) AS sample_median
FROM smp GROUP BY wave_id
"""

COHORT_SHARE_COMPARISON_SQL = _SIDES + r"""
, p AS (SELECT professional_cohort, count(*) AS n FROM pop_period GROUP BY ALL),
s AS (SELECT professional_cohort, count(*) AS n FROM smp1 GROUP BY ALL)
SELECT coalesce(p.professional_cohort, s.professional_cohort) AS professional_cohort,
       coalesce(p.n, 0) AS population_units, coalesce(s.n, 0) AS sample_units,
       coalesce(p.n, 0) / (SELECT count(*) FROM pop_period) AS population_share,
       coalesce(s.n, 0) / (SELECT count(*) FROM smp1) AS sample_share
FROM p FULL OUTER JOIN s ON p.professional_cohort IS NOT DISTINCT FROM s.professional_cohort
"""

EVENT_TYPE_MIX_COMPARISON_SQL = _SIDES + r"""
, p AS (SELECT event_type, count(*) AS n FROM valid_period GROUP BY ALL),
s AS (SELECT event_type, count(*) AS n FROM prior_release WHERE wave_id = 1 GROUP BY ALL)
SELECT coalesce(p.event_type, s.event_type) AS event_type,
       coalesce(p.n, 0) AS population_rows, coalesce(s.n, 0) AS sample_rows,
       coalesce(p.n, 0) / (SELECT count(*) FROM valid_period) AS population_share,
       coalesce(s.n, 0) / (SELECT count(*) FROM prior_release WHERE wave_id = 1) AS sample_share
FROM p FULL OUTER JOIN s ON p.event_type IS NOT DISTINCT FROM s.event_type
"""
