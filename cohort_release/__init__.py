"""Stratified, pseudonymized research extracts from large event logs, on Spark.

The library turns an event log of subjects (professionals) working in
organizations into repeatable releases ("waves"): it validates the log,
splits an exact sample size across organization-and-cohort strata, draws
whole subject histories with a seeded draw, swaps identifiers for
pseudonyms that stay stable across waves, and reports how closely each
sample matches its population.

Every operator is a function from DataFrames to DataFrames built from
Spark's own DataFrame operations; only the wave pipelines and sinks run
jobs and write storage.
"""

from cohort_release.schema import (
    DEFAULT_PERIOD_START,
    EVENT_COLUMNS,
    STRATUM_KEYS,
    UNIT_KEYS,
)

__all__ = ["DEFAULT_PERIOD_START", "EVENT_COLUMNS", "STRATUM_KEYS", "UNIT_KEYS"]
