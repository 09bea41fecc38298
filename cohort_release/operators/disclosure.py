"""What published rows tell about people, and where they came from.

These reports compare releases with the raw log. Their results name raw ids or the ease of
finding them, so they stay in restricted storage.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohort_release.functions.joins import join_small
from cohort_release.functions.validation import TIME_PRECISIONS, cut_down, parse_event_time
from cohort_release.operators.validation import VALID_EVENTS_SQL
from cohort_release.runtime import materialize
from cohort_release.schema import EVENT_COLUMNS, KIND_ORGANIZATION, KIND_PROFESSIONAL, ORGANIZATION, SUBJECT

PRECISIONS = ("second", "hour", "day", "month")
WITHIN_DAY = ("second", "hour", "day")
PATTERN = ("precision", "professional_cohort", "event_type", "moment")


def _at_each_precision(rows: DataFrame, precisions: tuple[str, ...] = PRECISIONS) -> DataFrame:
    """Every row once for each precision, with ``moment``: its ``ts`` cut down to that precision."""
    moments = [F.struct(F.lit(p).alias("precision"), cut_down("ts", p).alias("moment")) for p in precisions]
    return rows.select("*", F.inline(F.array(*moments)))


def _shared_patterns(everyone: DataFrame, people: int, precisions: tuple[str, ...]) -> DataFrame:
    """The patterns that events of at least ``people`` subjects have, at each precision.

    Events are shuffled once, by cohort, type and day, which serves each precision up to
    a day. For months and years, ``people`` subjects of each day are
    enough: if a day has more, its month is shared anyway. Subjects are told apart by a hash
    of 64 bits, a fraction of an id's size. Should two ever share one, a pattern only
    seems to have one person less, so nobody is exposed by it.
    """
    keys = ["professional_cohort", "event_type"]
    known = everyone.where(F.col(SUBJECT).isNotNull()).select(F.xxhash64(SUBJECT).alias("person"), *keys, "ts")
    daily = known.repartition(*keys, F.to_date("ts")).withColumn("day", F.to_date("ts"))
    fine = [
        _at_each_precision(daily, (p,)).groupBy("day", *PATTERN).agg(F.count_distinct("person").alias("people")).select(*PATTERN, "people")
        for p in precisions if p in WITHIN_DAY
    ]
    first = Window.partitionBy(*keys, "day").orderBy("person")
    some = daily.select("person", *keys, "day").distinct().withColumn("place", F.row_number().over(first)).where(F.col("place") <= people)
    longer = tuple(p for p in precisions if p not in WITHIN_DAY)
    coarse = _at_each_precision(some.withColumn("ts", F.col("day").cast("timestamp_ntz")), longer).groupBy(*PATTERN).agg(F.count_distinct("person").alias("people"))
    return reduce(DataFrame.union, fine, coarse).where(F.col("people") >= people).select(*PATTERN)


def reidentification_risk(releases: DataFrame, valid: DataFrame) -> DataFrame:
    """Per wave and time precision: published subjects, and how many of them one known event singles out.

    A published row singles its subject out when at most one subject of the log has an event
    of its cohort, type and time, the time cut down to the precision. Rows whose time cannot
    be read or whose type is missing single nobody out.
    """
    text = F.when(F.substring("ts", 11, 1) == " ", F.overlay("ts", F.lit("T"), 11))
    published = _at_each_precision(
        releases.select("wave_id", SUBJECT, "professional_cohort", "event_type", parse_event_time(text).alias("ts")).distinct()
    )
    shared = _shared_patterns(valid, 2, PRECISIONS).withColumn("shared", F.lit(True))
    alone = F.col("moment").isNotNull() & F.col("event_type").isNotNull() & F.col("shared").isNull()
    subjects = published.join(shared, list(PATTERN), "left").groupBy("wave_id", "precision", SUBJECT).agg(F.max(alone).alias("alone"))
    return (
        subjects.groupBy("wave_id", "precision")
        .agg(F.count(SUBJECT).alias("subjects"), F.count_if("alone").alias("singled_out"))
        .withColumn("share", F.col("singled_out") / F.col("subjects"))
    )


def with_shared_times(rows: DataFrame, everyone: DataFrame, people: int) -> DataFrame:
    """Rows with ``ts`` cut down to the finest ``precision`` that leaves nobody alone.

    At that precision (second, hour, day, month or year) at least ``people`` subjects of
    ``everyone`` have an event of the same cohort, type and time. Rows without such a
    precision are left out.
    """
    keys = ["professional_cohort", "event_type", "ts"]
    wanted = _at_each_precision(rows.select(*keys).distinct(), tuple(TIME_PRECISIONS))
    # Stored, as the join's conditions would else reach into each precision and the log would be shuffled once for each.
    shared = materialize(_shared_patterns(everyone, people, tuple(TIME_PRECISIONS)))
    fineness = F.array_position(F.array(*map(F.lit, TIME_PRECISIONS)), F.col("precision"))
    finest = wanted.join(shared, list(PATTERN)).groupBy(*keys).agg(F.min_by(F.struct("precision", "moment"), fineness).alias("_shown"))
    columns = [F.col("_shown.moment").alias("ts") if c == "ts" else F.col(c) for c in rows.columns]
    return join_small(rows, finest, keys).select(*columns, "_shown.precision")


REIDENTIFICATION_RISK_SQL = "WITH valid AS (" + VALID_EVENTS_SQL + r"""),
levels AS (SELECT unnest(['second', 'hour', 'day', 'month']) AS precision),
published AS (
  SELECT wave_id, professional_id, professional_cohort, event_type,
         CASE WHEN regexp_matches(ts, '^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$')
                   AND substr(ts, 1, 4) <> '0000' THEN try_cast(ts AS TIMESTAMP) END AS ts
  FROM prior_release),
known AS (
  SELECT precision, professional_cohort, event_type, date_trunc(precision, ts) AS moment, count(DISTINCT professional_id) AS people
  FROM valid, levels GROUP BY ALL),
checked AS (
  SELECT p.wave_id, l.precision, p.professional_id,
         p.ts IS NOT NULL AND p.event_type IS NOT NULL AND coalesce(k.people, 0) <= 1 AS alone
  FROM published p CROSS JOIN levels l
  LEFT JOIN known k ON k.precision = l.precision AND k.professional_cohort = p.professional_cohort
    AND k.event_type = p.event_type AND k.moment = date_trunc(l.precision, p.ts))
SELECT wave_id, precision, count(DISTINCT professional_id) AS subjects,
       count(DISTINCT professional_id) FILTER (WHERE alone) AS singled_out,
       count(DISTINCT professional_id) FILTER (WHERE alone) / count(DISTINCT professional_id) AS share
FROM checked GROUP BY wave_id, precision
"""


def subject_key(subject: Column) -> Column:
    """The id without white space at its ends and with A-Z in lower case."""
    return F.translate(F.regexp_replace(subject, r"(?U)^\s+|\s+$", ""), ascii_uppercase, ascii_lowercase)


def respelled_subject_ids(valid: DataFrame, ineligible: DataFrame) -> DataFrame:
    """People whose id occurs in several spellings, with the spellings that a wave may not
    draw (``ineligible``), those that it may (``drawable``) and their events in the log.

    Ids match exactly everywhere else, so a person with both kinds can be drawn although
    excluded or released before. The log is reduced to one row for each id first.
    """
    logged = valid.groupBy(SUBJECT).agg(F.count(F.lit(1)).alias("events"))
    barred = ineligible.select(SUBJECT).distinct().withColumn("barred", F.lit(True))
    spelled = logged.join(barred, SUBJECT, "full_outer").withColumn("subject_key", subject_key(F.col(SUBJECT)))
    return (
        spelled.where(F.col("subject_key") != "")
        .groupBy("subject_key")
        .agg(
            F.sort_array(F.collect_list(SUBJECT)).alias("spellings"),
            F.sort_array(F.collect_list(F.when(F.col("barred"), F.col(SUBJECT)))).alias("ineligible"),
            F.sort_array(F.collect_list(F.when(F.col("barred").isNull(), F.col(SUBJECT)))).alias("drawable"),
            F.coalesce(F.sum("events"), F.lit(0)).alias("events"),
        )
        .where(F.size("spellings") > 1)
    )


RESPELLED_SUBJECT_IDS_SQL = "WITH valid AS (" + VALID_EVENTS_SQL + r"""),
barred AS (
  SELECT professional_id FROM exclusion_requests WHERE wave_id = 3 AND professional_id IS NOT NULL
  UNION SELECT original_id FROM id_mappings WHERE kind = 'professional'),
logged AS (SELECT professional_id, count(*) AS events FROM valid GROUP BY professional_id),
spelled AS (
  SELECT coalesce(l.professional_id, b.professional_id) AS id, b.professional_id IS NOT NULL AS barred, coalesce(events, 0) AS events
  FROM logged l FULL JOIN barred b ON l.professional_id = b.professional_id),
keyed AS (
  SELECT *, translate(regexp_replace(id,
      '^[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'),
      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS subject_key
  FROM spelled)
SELECT subject_key, list(id ORDER BY id) AS spellings,
       coalesce(list(id ORDER BY id) FILTER (WHERE barred), []) AS ineligible,
       coalesce(list(id ORDER BY id) FILTER (WHERE NOT barred), []) AS drawable,
       CAST(sum(events) AS BIGINT) AS events
FROM keyed WHERE subject_key <> '' GROUP BY subject_key HAVING count(*) > 1
"""


def trace_released_events(releases: DataFrame, mappings: DataFrame, raw_events: DataFrame) -> DataFrame:
    """Each distinct published row with its copies, the matching log rows, and their raw subjects and files.

    Any stored mapping links a pseudonym to a raw id, not only the one in force. The other
    columns must agree as text, a missing value with a missing value.
    """
    columns = ["wave_id", *EVENT_COLUMNS]
    rows = releases.groupBy(*columns).agg(F.count(F.lit(1)).alias("released_rows"))

    def raw_ids(kind: str, column: str) -> DataFrame:
        of_kind = mappings.where(F.col("kind") == kind)
        return of_kind.select(F.col("pseudonym").alias(column), F.col("original_id").alias(f"raw_{column}")).distinct()

    named = rows.join(raw_ids(KIND_PROFESSIONAL, SUBJECT), SUBJECT).join(raw_ids(KIND_ORGANIZATION, ORGANIZATION), ORGANIZATION)
    wanted = materialize(named)
    log = join_small(raw_events, wanted.select(F.col(f"raw_{SUBJECT}").alias(SUBJECT)).distinct(), SUBJECT, "left_semi").alias("log")
    wanted = wanted.alias("wanted")
    same = (
        (F.col(f"log.{SUBJECT}") == F.col(f"raw_{SUBJECT}"))
        & (F.col(f"log.{ORGANIZATION}") == F.col(f"raw_{ORGANIZATION}"))
        & (F.col("log.ts") == F.translate("wanted.ts", " ", "T"))
        & F.col("log.professional_cohort").eqNullSafe(F.col("wanted.professional_cohort"))
        & F.col("log.event_type").eqNullSafe(F.col("wanted.event_type"))
    )
    found = wanted.join(log, same).select(
        *[f"wanted.{c}" for c in columns], F.lit(0).cast("long").alias("released_rows"), F.lit(1).alias("log_row"),
        F.col(f"raw_{SUBJECT}").alias("original_id"), "log.source_file",
    )
    missing = [F.lit(None).cast(t).alias(c) for c, t in (("log_row", "int"), ("original_id", "string"), ("source_file", "string"))]
    return rows.select(*columns, "released_rows", *missing).union(found).groupBy(*columns).agg(
        F.sum("released_rows").alias("released_rows"),
        F.count("log_row").alias("log_rows"),
        F.sort_array(F.collect_set("original_id")).alias("original_ids"),
        F.sort_array(F.collect_set("source_file")).alias("source_files"),
    )


TRACE_RELEASED_EVENTS_SQL = r"""
WITH rows AS (SELECT wave_id, organization_id, professional_id, professional_cohort, ts, event_type, count(*) AS released_rows
              FROM prior_release GROUP BY ALL),
people AS (SELECT DISTINCT pseudonym, original_id FROM id_mappings WHERE kind = 'professional'),
places AS (SELECT DISTINCT pseudonym, original_id FROM id_mappings WHERE kind = 'organization'),
found AS (
  SELECT r.*, a.professional_id AS raw_id, a.source_file
  FROM rows r JOIN people p ON p.pseudonym = r.professional_id JOIN places o ON o.pseudonym = r.organization_id
  JOIN activity_log a ON a.professional_id = p.original_id AND a.organization_id = o.original_id
    AND a.ts = replace(r.ts, ' ', 'T') AND a.professional_cohort IS NOT DISTINCT FROM r.professional_cohort
    AND a.event_type IS NOT DISTINCT FROM r.event_type),
every AS (SELECT *, NULL AS raw_id, NULL AS source_file FROM rows UNION ALL SELECT * FROM found)
SELECT wave_id, organization_id, professional_id, professional_cohort, ts, event_type,
       max(released_rows) AS released_rows, count(raw_id) AS log_rows,
       coalesce(list_sort(list(DISTINCT raw_id) FILTER (WHERE raw_id IS NOT NULL)), []) AS original_ids,
       coalesce(list_sort(list(DISTINCT source_file) FILTER (WHERE source_file IS NOT NULL)), []) AS source_files
FROM every GROUP BY wave_id, organization_id, professional_id, professional_cohort, ts, event_type
"""
