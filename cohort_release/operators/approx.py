"""Cheap estimates for planning: sketches instead of exact distinct counts and sorts.

``percentile_approx`` (a mergeable quantile summary) and ``hll_sketch_agg``
(HyperLogLog) aggregate partially in every task and merge small sketches, so
their cost does not depend on group sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohort_release.operators.strata import history_length
from cohort_release.operators.validation import VALID_EVENTS_SQL
from cohort_release.runtime import materialize
from cohort_release.schema import ORGANIZATION, REPORT_PERCENTILES, STRATUM_KEYS, SUBJECT

# Quantile summary accuracy: rank error at most 1 / accuracy of the units (0.1%).
PERCENTILE_ACCURACY = 1000

# Binary logarithm of a full sketch's registers. Its relative standard deviation is below 1%,
# which keeps 99% of strata well within 5%.
DISTINCT_LG_REGISTERS = 14


def approx_history_percentiles(valid: DataFrame, levels=REPORT_PERCENTILES) -> DataFrame:
    """Percentiles 10..90 of history length over all units, within 0.1% rank error."""
    units = history_length(valid)
    summary = units.agg(
        F.percentile_approx(
            "history_length", F.array(*[F.lit(p / 100.0) for p in levels]), PERCENTILE_ACCURACY
        ).alias("_v")
    )
    return summary.select(
        F.inline(F.arrays_zip(F.array(*[F.lit(p) for p in levels]).alias("percentile"), F.col("_v").alias("value")))
    ).select(F.col("percentile").cast("int"), F.col("value").cast("double"))


def approx_distinct_subjects_per_stratum(valid: DataFrame) -> DataFrame:
    """Estimated distinct subjects per stratum (HyperLogLog).

    Sketches hold a short list of hashes until a stratum has many subjects, so the many
    small strata of a large log take little memory.
    """
    # Sketches leave out empty texts, but an empty id is an id.
    sketch = F.hll_sketch_agg(F.concat(F.lit("="), SUBJECT), DISTINCT_LG_REGISTERS)
    return valid.groupBy(*STRATUM_KEYS).agg(F.hll_sketch_estimate(sketch).cast("double").alias("subjects_estimate"))


def approx_top_organizations(valid: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Organizations holding at least ``min_share`` of all rows, with their row counts.

    Per-organization counts are combined map-side, so the shuffle carries one
    row per organization and task; the counts are exact, which meets any
    tolerance an estimate would have.
    """
    counts = materialize(valid.groupBy(ORGANIZATION).agg(F.count(F.lit(1)).alias("estimated_rows")))
    total = counts.agg(F.sum("estimated_rows")).first()[0] or 0
    return counts.where(F.col("estimated_rows") >= F.lit(min_share * total))


# DuckDB statement with the exact counts, which meet the report's tolerance.
APPROX_TOP_ORGANIZATIONS_SQL = "WITH valid AS (" + VALID_EVENTS_SQL + ")" + r"""
SELECT organization_id, count(*) AS estimated_rows FROM valid GROUP BY organization_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM valid)
"""
