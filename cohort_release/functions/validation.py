"""Column expressions that validate and type event cells.

All checks are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohort_release.schema import EVENT_COLUMNS

# A cohort is accepted when it *starts with* dddd-dd-dd in ASCII digits; no calendar check.
COHORT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"

# An event time is exactly YYYY-MM-DDTHH:MM:SS, hour 00-23, minute and second 00-59,
# nothing before or after (\z also refuses a trailing newline, unlike $).
EVENT_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"

# For each precision, how many characters of YYYY-MM-DD HH:MM:SS tell it, and the text that completes them.
TIME_PRECISIONS = {"second": (19, ""), "hour": (13, ":00:00"), "day": (10, ""), "month": (7, "-01"), "year": (4, "-01-01")}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_cohort(cohort: Column | str = "professional_cohort") -> Column:
    """True when the cohort text starts with dddd-dd-dd; NULL counts as invalid."""
    return F.coalesce(_col(cohort).rlike(COHORT_PATTERN), F.lit(False))


def monthly(cohort: Column) -> Column:
    """Cohort grain that keeps the text, which names a month."""
    return cohort


def yearly(cohort: Column) -> Column:
    """Cohort grain of whole years, for populations too thin for months."""
    return F.concat(F.substring(cohort, 1, 4), F.lit("-01-01"))


def parse_event_time(ts: Column | str = "ts") -> Column:
    """Strictly parse event-time text to ``timestamp_ntz``; NULL when it is not a real time.

    The pattern fixes the shape, ``try_cast`` rejects impossible dates such as
    Feb 30, and year 0000 (which Spark would accept) is refused explicitly.
    """
    text = _col(ts)
    shaped = text.rlike(EVENT_TIME_PATTERN) & (F.substring(text, 1, 4) != F.lit("0000"))
    return F.when(shaped, text.try_cast("timestamp_ntz"))


def event_time_text(ts: Column | str = "ts") -> Column:
    """A parsed event time as YYYY-MM-DDTHH:MM:SS, without a detour through any time zone."""
    return F.translate(_col(ts).cast("string"), " ", "T")


def cut_down(ts: Column | str, precision: str) -> Column:
    """The start of the second, hour, day, month or year that a parsed event time lies in.

    Works on the text of the time: ``date_trunc`` would move times that the session's zone skips.
    """
    length, rest = TIME_PRECISIONS[precision]
    return F.concat(F.substring(_col(ts).cast("string"), 1, length), F.lit(rest)).try_cast("timestamp_ntz")


def is_valid_event_time(ts: Column | str = "ts") -> Column:
    """True when the text is a real strict event time."""
    return parse_event_time(ts).isNotNull()


def column_validity(
    organization_id: Column | str = "organization_id",
    professional_id: Column | str = "professional_id",
    professional_cohort: Column | str = "professional_cohort",
    ts: Column | str = "ts",
    event_type: Column | str = "event_type",
) -> dict[str, Column]:
    """One boolean validity expression per event column, in table order.

    Ids and event types accept any text (including empty) but not NULL.
    """
    return {
        "organization_id": _col(organization_id).isNotNull(),
        "professional_id": _col(professional_id).isNotNull(),
        "professional_cohort": is_valid_cohort(professional_cohort),
        "ts": is_valid_event_time(ts),
        "event_type": _col(event_type).isNotNull(),
    }


def failed_columns(validity: dict[str, Column] | None = None) -> Column:
    """Array of the names of failing event columns, in table column order."""
    validity = validity or column_validity()
    return F.array_compact(
        F.array(*[F.when(~validity[name], F.lit(name)) for name in EVENT_COLUMNS])
    )


def is_valid_event(validity: dict[str, Column] | None = None) -> Column:
    """True when every event column passes its rule."""
    validity = validity or column_validity()
    result = None
    for name in EVENT_COLUMNS:
        result = validity[name] if result is None else (result & validity[name])
    return result


def event_time_text_bound(day: date) -> Column:
    """Midnight of ``day`` as event-time text.

    Valid event-time text has a fixed width, so comparing text orders it in
    time. Comparing the raw text column against these bounds is an extra,
    redundant predicate that Parquet row-group statistics can use to skip
    data before any parsing happens.
    """
    return F.lit(f"{day.isoformat()}T00:00:00")


def midnight(day: date) -> Column:
    """``day`` 00:00:00 as a ``timestamp_ntz`` literal (built from ISO text, which
    works for every year 0001-9999)."""
    return F.lit(day.isoformat()).cast("date").cast("timestamp_ntz")
