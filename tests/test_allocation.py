"""Allocation and draw on small unit tables built here."""

from __future__ import annotations

import collections

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cohort_release.functions.draw import draw_key
from cohort_release.operators import strata

# Ten units in four strata: A (1,1,2,3,3), B (2,4,6), C (9), D (1).
SMALL = [("A", 1), ("A", 1), ("A", 2), ("A", 3), ("A", 3), ("B", 2), ("B", 4), ("B", 6), ("C", 9), ("D", 1)]


def units_of(spark, rows):
    data = [(org, f"p{i}", "2020-01-01", h) for i, (org, h) in enumerate(rows)]
    return spark.createDataFrame(
        data, "organization_id string, professional_id string, professional_cohort string, history_length long"
    )


def allocation(spark, rows, n):
    _, alloc, _ = strata.allocation_for(units_of(spark, rows), n)
    return {r["organization_id"]: r["allocated"] for r in alloc.collect()}


@pytest.mark.parametrize(
    "n, expected",
    [
        (0, {}),
        (1, {"C": 1}),
        (3, {"A": 2, "C": 1}),
        (4, {"B": 2, "A": 2}),
        (5, {"A": 3, "B": 2}),
        (9, {"A": 5, "B": 3, "C": 1}),
        (10, {"A": 5, "B": 3, "C": 1, "D": 1}),
        (1000, {"A": 5, "B": 3, "C": 1, "D": 1}),
    ],
)
def test_small_allocations(spark, n, expected):
    assert allocation(spark, SMALL, n) == expected


def test_rounding_follows_double_arithmetic(spark):
    # Sizes 14, 12, 12, 12 with means 9, 1, 2, 3 and N = 25: 14 / 50 * 25 rounds up to 8.
    rows = [("A", 9)] * 14 + [("B", 1)] * 12 + [("C", 2)] * 12 + [("D", 3)] * 12
    assert allocation(spark, rows, 25) == {"A": 8, "D": 6, "C": 6, "B": 5}


def test_negative_size_fails(spark):
    with pytest.raises(strata.AllocationError):
        allocation(spark, SMALL, -1)


def test_priority_running_total_matches_sorted_sum(spark):
    rows = [(f"o{i % 37}", (i * 7) % 11 + 1) for i in range(500)]
    units = units_of(spark, rows)
    stats = strata.stratum_stats(units)
    total = strata.population_size(stats)
    quotas = strata.proportional_quota(stats, 60, total)
    got = strata.stratum_priority(quotas).orderBy("priority").collect()
    expected = sorted(
        quotas.collect(),
        key=lambda r: (-r["quota"], -r["avg_history_length"], -r["bucket_size"], r["organization_id"]),
    )
    running = 0
    for position, (g, e) in enumerate(zip(got, expected), start=1):
        running += e["quota"]
        assert (g["priority"], g["organization_id"], g["running_total"]) == (position, e["organization_id"], running)


def test_draw_is_exact_repeatable_and_partition_independent(spark):
    rows = [(f"o{i % 5}", 1 + i % 3) for i in range(400)]
    units = units_of(spark, rows)
    _, alloc, total = strata.allocation_for(units, 50)
    first = strata.stratified_draw(units, alloc, 7, 50, total)
    again = strata.stratified_draw(units.repartition(13), alloc, 7, 50, total)
    drawn = sorted(tuple(r) for r in first.collect())
    assert drawn == sorted(tuple(r) for r in again.collect())
    counts = collections.Counter(org for org, _, _ in drawn)
    assert counts == {r["organization_id"]: r["allocated"] for r in alloc.collect()}
    assert len(set(drawn)) == 50


def test_large_draws_match_a_plain_window(spark):
    strata_count, size = 8, 65_000
    units = spark.range(strata_count * size).select(
        F.concat(F.lit("org"), F.col("id") % strata_count).alias("organization_id"),
        F.concat(F.lit("p"), "id").alias("professional_id"),
        F.lit("2020-01-01").alias("professional_cohort"),
        F.col("id").alias("history_length"),
    )
    funded = units.groupBy("organization_id", "professional_cohort").count().select(
        "organization_id", "professional_cohort", F.lit(50_000).cast("long").alias("allocated"), F.lit("unread").alias("note")
    )
    drawn = strata.stratified_draw(units, funded, 3).select("professional_id")
    order = Window.partitionBy("organization_id").orderBy(draw_key(3), "professional_id")
    expected = units.withColumn("place", F.row_number().over(order)).where("place <= 50000").select("professional_id")
    assert drawn.count() == strata_count * 50_000
    assert drawn.exceptAll(expected).isEmpty()


def test_draw_is_uniform_over_seeds(spark):
    units = units_of(spark, [("A", 1)] * 10)
    _, alloc, total = strata.allocation_for(units, 3)
    hits = collections.Counter()
    for seed in range(300):
        for r in strata.draw_from_stratum(units, {"organization_id": "A"}, 3, seed).collect():
            hits[r["professional_id"]] += 1
    # Each of 10 units is drawn with probability 3/10: about 90 of 300 seeds.
    assert len(hits) == 10
    assert all(55 <= c <= 125 for c in hits.values()), hits


def test_positions_are_exact_when_one_group_holds_a_third(spark):
    from pyspark.sql import functions as F

    from cohort_release.functions.sequencing import sequence_within

    rows = [("hot", i, i % 7) for i in range(3000)] + [(f"g{i % 40}", i, i % 5) for i in range(6000)]
    df = spark.createDataFrame(rows, "grp string, item long, value long")
    out = sequence_within(df, order=(F.col("item").asc(),), group_cols=("grp",), value_col="value",
                          position_col="pos", running_col="run", num_ranges=8).collect()
    expected = {}
    for grp in {r[0] for r in rows}:
        members = sorted((item, value) for g, item, value in rows if g == grp)
        running = 0
        for position, (item, value) in enumerate(members, start=1):
            running += value
            expected[(grp, item)] = (position, running)
    assert {(r["grp"], r["item"]): (r["pos"], r["run"]) for r in out} == expected


def allocation_by_hand(strata_lengths: dict, n: int) -> dict:
    """The funding rule written out in plain Python, to compare with the Spark jobs."""
    import math

    total = sum(len(v) for v in strata_lengths.values())
    if n >= total:
        return {k: len(v) for k, v in strata_lengths.items()}
    ranked = sorted(
        ((max(1, math.ceil(len(v) / total * n)), sum(v) / len(v), len(v), k) for k, v in strata_lengths.items()),
        key=lambda r: (-r[0], -r[1], -r[2], r[3]),
    )
    out, running = {}, 0
    for quota, _, _, name in ranked:
        prior, running = running, running + quota
        if prior < n:
            out[name] = min(quota, n - prior)
    return out


def test_allocation_matches_the_rule_by_hand(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    lengths = st.lists(st.integers(min_value=1, max_value=9), min_size=1, max_size=6)

    @settings(max_examples=12, deadline=None)
    @given(st.dictionaries(st.sampled_from("ABCDEFGH"), lengths, min_size=1, max_size=8),
           st.integers(min_value=0, max_value=40))
    def check(strata_lengths, n):
        rows = [(name, h) for name, hs in sorted(strata_lengths.items()) for h in hs]
        got = allocation(spark, rows, n)
        total = len(rows)
        assert got == allocation_by_hand(strata_lengths, n)
        assert sum(got.values()) == min(n, total)
        assert all(got[k] <= len(strata_lengths[k]) for k in got)

    check()


def test_text_bounds_match_parsed_bounds_for_early_years(spark):
    from datetime import date

    from cohort_release.operators import selection

    # Made-up log rows around early and late period bounds.
    rows = [("o", "p", "2020-01-01", ts, "x", None, "f") for ts in
            ("0999-12-31T23:59:59", "1000-01-01T00:00:00", "1000-01-02T00:00:00", "1000-01-02T00:00:01")]
    raw = spark.createDataFrame(rows, "organization_id string, professional_id string, professional_cohort string, "
                                      "ts string, event_type string, received_at timestamp_ntz, source_file string")
    kept = sorted(str(r["ts"]) for r in selection.period_events(raw, date(1000, 1, 1), date(1000, 1, 2)).collect())
    assert kept == ["1000-01-01 00:00:00", "1000-01-02 00:00:00"]
    early = selection.period_events(raw, date(999, 12, 31), date(1000, 1, 1)).count()
    assert early == 2
