"""The repeatable draw key.

Ordering units by a keyed hash and keeping the first k of each stratum draws
k units uniformly without replacement (every k-subset is equally likely over
seeds when the hash behaves as a random function). Unlike ``rand(seed)``, the
key depends only on the seed and the unit, never on partitioning or row order,
so a retried or re-partitioned job draws the same units. The seed must stay
restricted: with it and the raw ids anyone can tell who was drawn.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def draw_key(seed: int | Column, organization: str = "organization_id", cohort: str = "professional_cohort",
             subject: str = "professional_id") -> Column:
    """SHA-256 hex of ``seed|organization|cohort|subject``."""
    return F.sha2(
        F.concat_ws("|", seed.cast("string") if isinstance(seed, Column) else F.lit(str(seed)), F.col(organization), F.col(cohort), F.col(subject)), 256
    )
