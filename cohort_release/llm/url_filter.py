"""Judges URLs by a list of host and path rules.

The canonical text of a rule is its host followed by its path. A blocked Bloom filter
of these texts passes the few prefixes of a URL that may be listed, and a hash join
with the list removes the false positives. Everything runs as built-in column
expressions, joins and aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohort_release.llm.tables import read_table

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# host, path, verdict
DEFAULT_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]

WORDS = 4  # 64-bit words in a block; a text sets one bit in each
TEXTS_PER_BLOCK = 16

# States the verdicts of the default rules, for comparison in tests.
JUDGED_PAGES_SQL = """
WITH parts AS (
  SELECT page_id,
         translate(regexp_extract(coalesce(url, ''), '^(?s:.*?)://([^/?#]*)', 1),
                   'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
         regexp_extract(coalesce(url, ''), '^(?s:.*?)://[^/?#]*([^?#]*)', 1) AS path
  FROM pages
), judged AS (
  SELECT *, CASE
    WHEN (host = 'example.net' OR host LIKE '%.example.net') AND starts_with(path, '/en/') THEN 'example.net/en/'
    WHEN (host = 'example.com' OR host LIKE '%.example.com') AND starts_with(path, '/de/') THEN 'example.com/de/'
    WHEN (host = 'org' OR host LIKE '%.org') AND starts_with(path, '/fr/') THEN 'org/fr/'
    WHEN (host = 'net' OR host LIKE '%.net') AND starts_with(path, '/') THEN 'net/'
  END AS rule
  FROM parts
)
SELECT page_id, host, path, rule,
       CASE WHEN rule IN ('net/', 'example.com/de/') THEN 'block' ELSE 'allow' END AS verdict
FROM judged
"""


def url_host(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; empty without one."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, ASCII_UPPER, ASCII_UPPER.lower())


def url_path(url: Column) -> Column:
    """Text after the host up to ``?``, ``#`` or the end; empty without one."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _block(text: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(text), F.lit(blocks))


def _bit(text: Column, word: int) -> Column:
    """A 64-bit word with the one bit that ``text`` sets in word number ``word`` of its block."""
    place = F.shiftrightunsigned(F.xxhash64(F.lit("bits"), text), 6 * word).bitwiseAND(F.lit(63)).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), place)


def blocked_bloom_filter(texts: DataFrame, text: str, blocks: int) -> DataFrame:
    """One row for each block that has texts: its number ``block`` and its words ``word0`` and on."""
    return texts.groupBy(_block(F.col(text), blocks).alias("block")).agg(
        *[F.bit_or(_bit(F.col(text), i)).alias(f"word{i}") for i in range(WORDS)]
    )


def possible_hits(candidates: DataFrame, text: str, bloom: DataFrame, blocks: int) -> DataFrame:
    """Rows whose text may be in the filter; no row whose text is in it is lost."""
    found = candidates.withColumn("block", _block(F.col(text), blocks)).join(bloom, "block")
    for i in range(WORDS):
        found = found.where(F.col(f"word{i}").bitwiseAND(_bit(F.col(text), i)) != 0)
    return found.drop("block", *[f"word{i}" for i in range(WORDS)])


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", otherwise: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row.

    ``rules`` has host, path and verdict. A rule fits its host and all subdomains if the
    path of the URL starts with the rule's; the longest rule text wins, and ``verdict``
    is ``otherwise`` where none fits. Null URLs and URLs without ``://`` have an empty host
    and path. Existing columns of these four names are replaced. Only the distinct path
    lengths and label counts of the rules reach the driver; the longest rule bounds their number.
    """
    rules = rules.select(
        F.concat("host", "path").alias("listed"), F.length("host").alias("host_length"),
        F.length("path").alias("path_length"), F.size(F.split("host", "[.]")).alias("labels"), F.col("verdict").alias("rule_verdict"),
    )
    count = rules.count()
    blocks = max(1, -(-count // TEXTS_PER_BLOCK))
    lengths, depths = (
        sorted(r[0] for r in rules.where("listed is not null").select(c).distinct().collect()) for c in ("path_length", "labels")
    )
    parts = pages.drop("host", "path", "rule", "verdict").withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
    parts = parts.withColumn("_head", F.substring("path", 1, max(lengths, default=0)))

    heads = parts.select("host", "_head").distinct()
    # A rule of n labels can only fit the last n labels of a host, so long hosts have no more candidates than short ones.
    domains = F.array_distinct(F.array(*[F.substring_index("host", ".", -n) for n in depths] or [F.lit(None).cast("string")]))
    prefixes = F.array(*[F.when(F.length("_head") >= n, F.substring("_head", 1, n)) for n in lengths] or [F.lit(None).cast("string")])
    candidates = (
        heads.withColumn("_domain", F.explode(domains))
        .withColumn("_prefix", F.explode(F.array_compact(prefixes)))
        .select("host", "_head", F.concat("_domain", "_prefix").alias("listed"))
    )
    hits = possible_hits(candidates, "listed", blocked_bloom_filter(rules, "listed", blocks), blocks).join(rules, "listed")
    best = hits.groupBy("host", "_head").agg(
        F.max(F.struct(F.length("listed"), "host_length", "listed", "rule_verdict")).alias("_best")
    )
    return (
        parts.join(best, ["host", "_head"], "left")
        .withColumns({"rule": F.col("_best.listed"), "verdict": F.coalesce("_best.rule_verdict", F.lit(otherwise))})
        .drop("_head", "_best")
    )


def judge_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page."""
    rules = spark.createDataFrame(DEFAULT_RULES, "host string, path string, verdict string")
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")
