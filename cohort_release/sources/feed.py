"""Uploaded CSV files, stored one row per physical line (source_file, line_no, line).

Files are parsed where they lie: every line is split into fields by a
built-in regular expression, each file's header (line 1) is joined back to
its lines, and the five event columns are picked by header name. Nothing is
parsed in Python and no file is read by a single task, so one huge upload is
spread over the cluster like any other table.

CSV rules: fields are separated by commas; a field that starts with a double
quote runs to the closing quote, doubled quotes inside stand for one quote,
and the quotes are removed; an empty field is the empty string. One trailing
carriage return per line is dropped, and blank lines are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohort_release.functions.joins import join_small
from cohort_release.functions.validation import is_valid_cohort, is_valid_event_time, parse_event_time
from cohort_release.schema import EVENT_COLUMNS

# One CSV field: a quoted run (doubled quotes inside) ending at a comma or the end,
# or any text up to the next comma; each field starts at the line start or after a comma.
# The quoted run never gives back what it has taken, so cells of any length are matched without recursion.
CSV_FIELD_PATTERN = r'(?<=^|,)("[^"]*+(?:""[^"]*+)*+"(?=,|\z)|[^,]*)'


def _required() -> Column:
    return F.array(*[F.lit(c) for c in EVENT_COLUMNS])


def strip_carriage_return(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def unquote(field: Column) -> Column:
    """A field without its enclosing quotes, doubled quotes made single."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.regexp_replace(field.substr(F.lit(2), F.length(field) - 2), '""', '"')
    return F.when(quoted, inner).otherwise(field)


def split_fields(line: Column) -> Column:
    """The unquoted fields of a CSV line, as an array of strings."""
    return F.transform(F.regexp_extract_all(line, F.lit(CSV_FIELD_PATTERN), 1), unquote)


def headers(lines: DataFrame) -> DataFrame:
    """One row per file: its header names (line 1, trailing CR removed, split on commas)."""
    return lines.where(F.col("line_no") == 1).select(
        "source_file", F.split(strip_carriage_return(F.col("line")), ",", -1).alias("header")
    )


def feed_header_check(lines: DataFrame) -> DataFrame:
    """Per file: required columns missing from the header, extra header names, and
    whether the file is accepted (nothing missing). Names are compared exactly."""
    return headers(lines).select(
        "source_file",
        F.array_sort(F.array_except(_required(), F.col("header"))).alias("missing_columns"),
        F.array_sort(F.array_except(F.col("header"), _required())).alias("extra_columns"),
        (F.size(F.array_except(_required(), F.col("header"))) == 0).alias("accepted"),
    )


FEED_HEADER_CHECK_SQL = r"""
WITH h AS (SELECT source_file, string_split(regexp_replace(line, '\r$', ''), ',') AS header
           FROM feed_lines WHERE line_no = 1),
req AS (SELECT ['organization_id', 'professional_id', 'professional_cohort', 'ts', 'event_type'] AS r)
SELECT source_file,
       list_sort(list_filter(r, lambda x: NOT list_contains(header, x))) AS missing_columns,
       list_sort(list_distinct(list_filter(header, lambda x: NOT list_contains(r, x)))) AS extra_columns,
       len(list_filter(r, lambda x: NOT list_contains(header, x))) = 0 AS accepted
FROM h, req
"""


def data_lines(lines: DataFrame) -> DataFrame:
    """Every non-blank line after the header with its fields and its file's header.

    Adds ``fields``, ``header``, ``ragged`` (field count differs from the header's)
    and ``missing_columns`` (required names absent from the header). The header
    table has one small row per file and is broadcast when its size allows.
    """
    body = lines.where(F.col("line_no") > 1).withColumn("_text", strip_carriage_return(F.col("line")))
    body = body.where(F.col("_text") != "").withColumn("fields", split_fields(F.col("_text")))
    checked = feed_header_check(lines).join(headers(lines), "source_file")
    joined = join_small(body, checked.select("source_file", "header", "missing_columns"), "source_file", "inner")
    return joined.withColumn("ragged", F.size("fields") != F.size("header")).drop("_text")


def event_cells(extra_columns: Sequence[str] = ()) -> list[Column]:
    """The five event columns and the named extra ones, picked from ``fields`` by header name (NULL when absent).

    Of several header cells with a name, the first counts.
    """
    cells = []
    for name in (*EVENT_COLUMNS, *extra_columns):
        position = F.array_position(F.col("header"), F.lit(name))
        inside = (position > 0) & (position <= F.size("fields"))
        cells.append(F.when(inside, F.element_at(F.col("fields"), position.cast("int"))).alias(name))
    return cells


def scan_event_csv(lines: DataFrame) -> DataFrame:
    """Lines of accepted files with the right field count, as the five event
    columns of text exactly as written (extra columns dropped, no type check)."""
    rows = data_lines(lines).where((F.size("missing_columns") == 0) & ~F.col("ragged"))
    return rows.select("source_file", "line_no", *event_cells())


def classify_lines(lines: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Every data line with ``reason``: NULL when it loads, else 'rejected_file'
    (header misses a required column), 'malformed_line' (wrong field count) or
    'invalid_row' (cohort or time fails; empty ids and event types are values).
    Also adds ``bad_cohort`` and ``bad_ts``, the five event columns and the named extra ones as text."""
    rows = data_lines(lines)
    rows = rows.select("source_file", "line_no", "line", "missing_columns", "ragged", *event_cells(extra_columns))
    cohort_present = F.col("professional_cohort").isNotNull()
    ts_present = F.col("ts").isNotNull()
    bad_cohort = cohort_present & ~is_valid_cohort("professional_cohort")
    bad_ts = ts_present & ~is_valid_event_time("ts")
    rows = rows.withColumn("bad_cohort", ~F.col("ragged") & bad_cohort).withColumn(
        "bad_ts", ~F.col("ragged") & bad_ts
    )
    reason = (
        F.when(F.size("missing_columns") > 0, F.lit("rejected_file"))
        .when(F.col("ragged"), F.lit("malformed_line"))
        .when(F.col("bad_cohort") | F.col("bad_ts"), F.lit("invalid_row"))
    )
    return rows.withColumn("reason", reason)


def parse_event_files(lines: DataFrame) -> DataFrame:
    """Per file, whether it loads as one event dataset and why not.

    ``outcome`` is the first that applies of 'malformed_line', 'bad_cell' (a
    present required column has an invalid cell), 'missing_columns', else 'ok'.
    Aggregated per file with partial aggregation, so a huge file is no hot spot.
    """
    per_file = classify_lines(lines).groupBy("source_file").agg(
        F.max(F.col("ragged").cast("int")).alias("_ragged"),
        F.max(F.col("bad_cohort").cast("int")).alias("_bad_cohort"),
        F.max(F.col("bad_ts").cast("int")).alias("_bad_ts"),
    )
    files = feed_header_check(lines).join(per_file, "source_file", "left")
    ragged = F.coalesce(F.col("_ragged"), F.lit(0)) == 1
    failing = F.array_compact(
        F.array(
            F.when(F.col("_bad_cohort") == 1, F.lit("professional_cohort")),
            F.when(F.col("_bad_ts") == 1, F.lit("ts")),
        )
    )
    outcome = (
        F.when(ragged, F.lit("malformed_line"))
        .when(F.size(failing) > 0, F.lit("bad_cell"))
        .when(~F.col("accepted"), F.lit("missing_columns"))
        .otherwise(F.lit("ok"))
    )
    return files.select(
        "source_file",
        outcome.alias("outcome"),
        F.when(ragged, F.array().cast("array<string>")).otherwise(failing).alias("failing_columns"),
        "missing_columns",
        "extra_columns",
    )


def typed_feed_events(classified: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Loadable lines as typed events with ``event_date`` and the named extra columns."""
    return classified.where(F.col("reason").isNull()).select(
        "source_file",
        "line_no",
        "organization_id",
        "professional_id",
        "professional_cohort",
        parse_event_time("ts").alias("ts"),
        "event_type",
        *extra_columns,
    ).withColumn("event_date", F.to_date("ts"))


def feed_quarantine(classified: DataFrame) -> DataFrame:
    """Lines that do not load, with their reason and raw text."""
    return classified.where(F.col("reason").isNotNull()).select("source_file", "line_no", "reason", "line")
