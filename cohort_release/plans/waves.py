"""One wave, end to end: eligible events to a published, pseudonymized release.

The steps, each a Spark job over the whole tables:

1. validate the log and keep valid events of the period (pushed-down scan);
2. drop explicit exclusions and, for the draw, subjects mapped by earlier waves;
3. reduce events to sampling units and strata, allocate exactly N units and
   draw them with the seeded key;
4. check the allocation, the per-stratum draw and the overlap with earlier waves;
5. write the roster of raw drawn ids (restricted);
6. collect all period events of the output subjects (matched on subject alone);
7. give new organizations and subjects random pseudonyms, stored before use;
8. replace both ids, check for shared pseudonyms and leaked raw ids;
9. write the release (shareable), the exclusions, and the audit row last.

Intermediate tables that later steps read more than once (units, allocation,
draw, selected events, released rows) are checkpointed to shared storage, so a
lost executor never forces a redraw and the checks see exactly the rows that
are published.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohort_release.functions.joins import join_small
from cohort_release.functions.validation import monthly
from cohort_release.operators import checks, disclosure, pseudonyms, selection, strata, validation
from cohort_release.runtime import materialize, scratch_space
from cohort_release.schema import COHORT, KIND_PROFESSIONAL, ORGANIZATION, SUBJECT
from cohort_release.sources.store import ReleaseStore, WaveAlreadyPublishedError
from cohort_release.sources.tables import WaveRequest


class ReleaseCheckError(RuntimeError):
    """A release check fired; the wave publishes nothing."""

    def __init__(self, check: str, detail: str = ""):
        super().__init__(f"release check {check!r} failed {detail}".strip())
        self.check = check


@dataclass
class WaveOutcome:
    """What one wave did: its outcome and the counts of drawn units, subjects and released rows."""
    wave_id: int
    outcome: str
    drawn_units: int = 0
    drawn_subjects: int = 0
    released_rows: int = 0
    new_subject_mappings: int = 0
    detail: str = ""
    counts: dict = field(default_factory=dict)


@dataclass(frozen=True)
class CheckedLog:
    """What every wave of one log needs, computed once: the per-column validation report, the
    valid events with ``ts`` parsed, and the distinct raw ids (``value``)."""

    report: DataFrame
    valid: DataFrame
    raw_ids: DataFrame


def check_log(raw_events: DataFrame) -> CheckedLog:
    """Validate and store a log for several waves."""
    return CheckedLog(
        materialize(validation.validation_report(raw_events)),
        materialize(validation.valid_events(raw_events)),
        materialize(pseudonyms.raw_id_values(raw_events).distinct()),
    )


def _count(df: DataFrame) -> int:
    return int(df.count())


def run_wave(
    raw_events: DataFrame,
    exclusion_requests: DataFrame,
    request: WaveRequest,
    store: ReleaseStore,
    base_mappings: DataFrame | None,
    checked: CheckedLog | None = None,
    grain: Callable[[Column], Column] = monthly,
    extra_columns: tuple[str, ...] = (),
    least_people: int = 0,
) -> WaveOutcome:
    """Run one wave into ``store``; raises ``ReleaseCheckError`` when a check fires.

    ``base_mappings`` is the mapping table of waves released before this store
    existed (``None`` for a first wave); mappings of waves committed in the
    store are added to it. Intermediate tables live in a scratch folder that is
    removed when the wave ends; everything published or remembered is in the store.
    ``checked`` may hand over what ``check_log`` made of ``raw_events`` when several waves
    share one log, so the log is validated once; it has no ``extra_columns``. ``grain`` turns each valid cohort
    into the text that units, strata and the release see; the audit row keeps its name.

    ``extra_columns`` are text columns of the log that are published unchanged beside the
    five event columns; they play no part in units, strata or the draw. With ``least_people``
    each event is published with its time only as precise as that many people share it (see
    ``disclosure.with_shared_times``); other columns of the draw are as without it.
    """
    request.require_runnable()
    with scratch_space(raw_events.sparkSession, f"wave-{request.wave_id}"):
        return _run_wave(raw_events, exclusion_requests, request, store, base_mappings, checked, grain,
                         extra_columns, least_people)


def _run_wave(
    raw_events: DataFrame,
    exclusion_requests: DataFrame,
    request: WaveRequest,
    store: ReleaseStore,
    base_mappings: DataFrame | None,
    checked: CheckedLog | None,
    grain: Callable[[Column], Column],
    extra_columns: tuple[str, ...],
    least_people: int,
) -> WaveOutcome:
    wave_id = request.wave_id
    if store.is_committed(wave_id):
        raise WaveAlreadyPublishedError(f"wave {wave_id} is already published")
    attempt = uuid.uuid4().hex
    n = request.number_of_samples

    # 1. validation counts per column, kept with the wave.
    report = checked.report if checked else materialize(validation.validation_report(raw_events))

    # 2. eligibility.
    mappings = store.mappings(base_mappings)
    excluded = materialize(selection.wave_exclusions(exclusion_requests, wave_id))
    if checked and not extra_columns:
        period = selection.in_period(checked.valid, request.after, request.until)
    else:
        period = selection.period_events(raw_events, request.after, request.until, extra_columns)
    period = period.withColumn(COHORT, grain(F.col(COHORT)))
    kept = selection.exclude_subjects(period, excluded)
    eligible = kept
    if mappings is not None:
        eligible = join_small(kept, selection.mapped_subjects(mappings), SUBJECT, "left_anti")

    # 3. units, allocation and draw.
    units = materialize(strata.history_length(eligible))
    _, allocation, total = strata.allocation_for(units, n)
    allocation = materialize(allocation)
    drawn = materialize(strata.stratified_draw(units, allocation, request.draw_seed, n, total))

    # 4. checks before anything is written.
    quota = checks.check_quota_total(wave_id, allocation, n, total).first()
    if not quota["ok"]:
        raise ReleaseCheckError("quota_total", f"expected {quota['expected_total']}, got {quota['allocated_total']}")
    if checks.check_draw_counts(allocation, drawn).where(~F.col("ok")).limit(1).count():
        raise ReleaseCheckError("draw_counts")
    no_mappings = excluded.sparkSession.createDataFrame([], "kind string, original_id string")
    ineligible = selection.ineligible_subjects(excluded, mappings if mappings is not None else no_mappings)
    if checks.check_wave_overlap(drawn, ineligible).limit(1).count():
        raise ReleaseCheckError("wave_overlap")

    # 5. events to release.
    drawn_subjects = drawn.select(SUBJECT).distinct()
    output = selection.output_roster(drawn, mappings, excluded, request.include_all_in_output)
    selected = materialize(selection.select_subject_events(kept, output))
    shown = selected
    if least_people:
        everyone = validation.valid_events(raw_events)
        if grain is not monthly:  # a mere renaming would keep the steps that read the log from sharing one shuffle
            everyone = everyone.withColumn(COHORT, grain(F.col(COHORT)))
        shown = disclosure.with_shared_times(selected, everyone, least_people)
        extra_columns = (*extra_columns, "precision")

    # 6. pseudonyms for new ids; those that an interrupted attempt stored are used again.
    needed = pseudonyms.ids_needing_pseudonyms(selected, drawn_subjects, mappings)
    staged = store.staged_mappings(wave_id)
    if staged is not None:
        needed = join_small(needed, staged.select("kind", "original_id"), ["kind", "original_id"], "left_anti")
    existing = [m.select("pseudonym") for m in (mappings, staged) if m is not None]
    existing_pseudonyms = existing[0] if existing else selected.sparkSession.createDataFrame([], "pseudonym string")
    for extra in existing[1:]:
        existing_pseudonyms = existing_pseudonyms.unionByName(extra)
    raw_ids = checked.raw_ids if checked else pseudonyms.raw_id_values(raw_events)
    fresh = materialize(pseudonyms.generate_pseudonyms(needed, existing_pseudonyms, raw_ids))
    in_force = fresh.select(
        F.lit(wave_id).cast("long").alias("wave_id"), "kind", "original_id", "pseudonym",
        F.lit(datetime.now()).cast("timestamp_ntz").alias("created_at"),
    )
    for earlier in (mappings, staged):
        if earlier is not None:
            in_force = in_force.unionByName(earlier)

    # 7. pseudonymize and check, before the store holds anything of the wave.
    winners = pseudonyms.load_id_mappings(in_force)
    released = materialize(pseudonyms.apply_pseudonyms(shown, winners))
    used = ids_in(selected)
    shared = checks.check_pseudonym_collisions(
        join_small(winners.select("kind", "original_id", "pseudonym"), used, ["kind", "original_id"], "left_semi")
    )
    if shared.limit(1).count():
        raise ReleaseCheckError("pseudonym_collisions")
    leaks = checks.check_id_leaks(released.withColumn("wave_id", F.lit(wave_id)), selected)
    if leaks.limit(1).count():
        raise ReleaseCheckError("id_leaks")

    # 8. remember the draw and its pseudonyms, publish, then commit.
    store.write_validation(wave_id, attempt, report)
    store.write_roster(wave_id, attempt, drawn_subjects)
    if fresh.limit(1).count():
        store.append_mappings(wave_id, fresh)
    new_rows = store.staged_mappings(wave_id)
    store.write_release(wave_id, attempt, released, extra_columns)
    store.write_exclusions(wave_id, attempt, excluded)
    released_rows = _count(released)
    drawn_counts = drawn.agg(F.count(F.lit(1)).alias("units"), F.count_distinct(SUBJECT).alias("subjects")).first()
    drawn_units, drawn_subject_count = int(drawn_counts["units"]), int(drawn_counts["subjects"])
    new_subject_mappings = 0 if new_rows is None else _count(
        new_rows.where(F.col("kind") == F.lit(KIND_PROFESSIONAL))
    )
    input_counts = {"organization": 0, "professional": 0}
    if mappings is not None:
        for r in mappings.groupBy("kind").agg(F.count_distinct("original_id").alias("n")).collect():
            input_counts[r["kind"]] = int(r["n"])
    eligible_subjects = _count(units.select(SUBJECT).distinct())
    audit = units.sparkSession.createDataFrame(
        [
            (
                wave_id,
                request.after,
                request.until,
                n,
                request.include_all_in_output,
                request.draw_seed,
                _count(excluded),
                input_counts["professional"],
                input_counts["organization"],
                total,
                eligible_subjects,
                drawn_units,
                drawn_subject_count,
                released_rows,
                _count(selected) - released_rows,
                list(extra_columns),
                grain.__name__,
                attempt,
                datetime.now(),
            )
        ],
        "wave_id long, after date, until date, output_sample_count long, include_all_in_output boolean, "
        "draw_seed long, explicit_exclusions long, input_subject_mappings long, "
        "input_organization_mappings long, eligible_units long, eligible_subjects long, drawn_units long, "
        "drawn_subjects long, released_rows long, withheld_rows long, extra_columns array<string>, cohort_grain string, "
        "attempt string, committed_at timestamp_ntz",
    )
    store.write_audit(wave_id, audit)
    return WaveOutcome(
        wave_id=wave_id,
        outcome="released" if released_rows > 0 else "empty",
        drawn_units=drawn_units,
        drawn_subjects=drawn_subject_count,
        released_rows=released_rows,
        new_subject_mappings=new_subject_mappings,
    )


def ids_in(selected: DataFrame) -> DataFrame:
    """(kind, original_id) of the raw ids present in the selected events."""
    orgs = selected.select(F.lit("organization").alias("kind"), F.col(ORGANIZATION).alias("original_id"))
    subjects = selected.select(F.lit(KIND_PROFESSIONAL).alias("kind"), F.col(SUBJECT).alias("original_id"))
    return orgs.unionByName(subjects).where(F.col("original_id").isNotNull()).distinct()


AUDIT_SCHEMA = (
    "wave_id long, after date, until date, output_sample_count long, include_all_in_output boolean, "
    "draw_seed long, explicit_exclusions long, input_subject_mappings long, input_organization_mappings long, "
    "eligible_units long, eligible_subjects long, drawn_units long, drawn_subjects long, released_rows long"
)

AUDIT_COLUMNS = (
    "wave_id", "after", "until", "output_sample_count", "include_all_in_output", "draw_seed",
    "explicit_exclusions", "input_subject_mappings", "input_organization_mappings", "eligible_units",
    "eligible_subjects", "drawn_units", "drawn_subjects", "released_rows",
)
