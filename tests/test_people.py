"""Ids one typing error apart, against every pair of made-up ids."""

from __future__ import annotations

import random

from cohort_release.operators import people


def one_edit_apart(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if a == b or len(b) - len(a) > 1:
        return False
    start = next((i for i in range(len(a)) if a[i] != b[i]), len(a))
    return a[start + (len(a) == len(b)):] == b[start + 1:]


def test_every_misspelled_exclusion_is_found(spark):
    chance = random.Random(3)
    ids = {"", "x", "x ", "é", "e", "ab", "ba", "aab", "😀a", "a"}
    for length in (12, 254, 255, 256, 257, 258, 900):
        start = "".join(chance.choice("abé") for _ in range(length))
        for _ in range(6):
            at = chance.randrange(length)
            ids |= {start, start[:at] + start[at + 1:], start[:at] + "z" + start[at + 1:], start[:at] + "y" + start[at:], start[1:] + "q"}
    ids = sorted(ids)
    excluded = ids[::3]
    events = spark.createDataFrame([("o", i, "2020-01-01", "2022-01-01T00:00:00", "x") for i in ids if i != "x"] * 2,
                                   "organization_id string, professional_id string, professional_cohort string, ts string, event_type string")
    requests = spark.createDataFrame([(1, i, None) for i in excluded + excluded[:2]] + [(1, None, None)],
                                     "wave_id long, professional_id string, requested_at timestamp_ntz")
    found = people.misspelled_exclusions(requests, events).collect()
    expected = {(a, b, a != "x", 2) for a in excluded for b in ids if b != "x" and one_edit_apart(a, b)}
    assert len(found) == len(expected) > 50
    assert {(r.professional_id, r.subject_id, r.excluded_id_found, r.events) for r in found} == expected
