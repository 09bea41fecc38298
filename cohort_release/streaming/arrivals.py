"""The event log replayed as a stream of daily deliveries.

The log is laid out as one delivery for each date of arrival, and the deliveries are
streamed in date order. Each event is stored with its date of arrival, and for each date
the latest event time that arrived on it. The watermark of a delivery follows from the
latest times of earlier dates alone, so neither the size of micro-batches nor a stop
changes which events count as late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohort_release.functions.joins import join_small
from cohort_release.operators.validation import VALID_EVENTS_SQL
from cohort_release.runtime import materialize, scratch_space
from cohort_release.streaming.batches import BatchTable, extend
from cohort_release.streaming.feeds import ACTIVITY_LOG_SCHEMA, checked_stream

DELIVERY_SCHEMA = T.StructType([*ACTIVITY_LOG_SCHEMA.fields, T.StructField("arrival_date", T.DateType())])

ROW_SCHEMA = (
    "organization_id string, professional_id string, professional_cohort string, ts string, event_type string, "
    "received_at timestamp_ntz, source_file string, arrival_date date, failed_columns array<string>, event_ts timestamp_ntz, valid boolean"
)

LATEST_SCHEMA = "arrival_date date, latest timestamp_ntz"

# A delivery's watermark lies this far behind the latest event time before it.
LATENESS = "interval 48 hours"


def lay_out_deliveries(log: DataFrame, folder: str, rows_per_file: int = 5_000_000) -> None:
    """Write the log as one file for each date of arrival, or several for a date of more than ``rows_per_file`` rows.

    The files are dated in the order of their arrival dates, which is the order in which
    a file stream takes them.
    """
    spark = log.sparkSession
    dated = log.select(*ACTIVITY_LOG_SCHEMA.names).withColumn("arrival_date", F.to_date("received_at"))
    sizes = dated.groupBy("arrival_date").agg(F.ceil(F.count(F.lit(1)) / rows_per_file).alias("_files"))
    with scratch_space(spark, "deliveries"):
        dealt = join_small(dated, materialize(sizes), "arrival_date")
        part = F.pmod(F.xxhash64(*ACTIVITY_LOG_SCHEMA.names), F.col("_files"))
        # A number of its own, as Spark would write many small days from one task.
        dealt.repartition(4 * spark.sparkContext.defaultParallelism, "arrival_date", part).drop("_files").write.partitionBy("arrival_date").parquet(folder)
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    pattern = jvm.org.apache.hadoop.fs.Path(f"{folder}/arrival_date=*/*.parquet")
    files = pattern.getFileSystem(conf)
    paths = [f.getPath() for f in files.globStatus(pattern)]
    seconds = {day: n for n, day in enumerate(sorted({p.getParent().getName() for p in paths}))}
    for path in paths:  # about one for each day of the calendar
        files.setTimes(path, 1_000_000_000_000 + 1000 * seconds[path.getParent().getName()], -1)


def deliveries(spark: SparkSession, folder: str, files_per_trigger: int = 400) -> DataFrame:
    """The stream of deliveries, oldest first."""
    return spark.readStream.schema(DELIVERY_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).parquet(folder)


class ArrivalTable:
    """Delivered rows, valid ones apart from the others, and the latest event time of each date of arrival."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = BatchTable(spark, f"{root}/arrivals")
        self.checkpoint = f"{root}/_checkpoints/arrivals"

    def _store(self, batch: DataFrame, batch_id: int) -> None:
        rows = checked_stream(batch).withColumn("valid", F.size("failed_columns") == 0)
        # A time after its arrival is wrong and moves no watermark.
        counts = F.when(F.col("valid") & (F.col("event_ts") <= F.col("received_at")), F.col("event_ts"))
        latest = rows.groupBy("arrival_date").agg(F.max(counts).alias("latest"))
        self.table.write(batch_id, rows=rows, latest=latest)

    def catch_up(self, stream: DataFrame) -> None:
        """Store all deliveries that have not been stored."""
        extend(stream, self.checkpoint, self._store)

    def watermarks(self) -> DataFrame:
        """The watermark of each date of arrival, null while no earlier date has a time that counts."""
        latest = self.table.read("latest", LATEST_SCHEMA).groupBy("arrival_date").agg(F.max("latest").alias("latest"))
        # At most one row for each day of the calendar.
        earlier = Window.orderBy("arrival_date").rowsBetween(Window.unboundedPreceding, -1)
        return latest.select("arrival_date", (F.max("latest").over(earlier) - F.expr(LATENESS)).alias("watermark"))

    def events(self) -> DataFrame:
        """Every valid event with its arrival date, the watermark of its delivery, and whether it was ``late``."""
        events = self.table.read("rows", ROW_SCHEMA).where("valid").withColumn("ts", F.col("event_ts"))
        return join_small(events, self.watermarks(), "arrival_date").select(
            *ACTIVITY_LOG_SCHEMA.names, "arrival_date", "watermark", F.coalesce(F.col("ts") < F.col("watermark"), F.lit(False)).alias("late")
        )

    def quarantine(self) -> DataFrame:
        """Invalid rows with the columns that they fail."""
        return self.table.read("rows", ROW_SCHEMA).where("not valid").select(*ACTIVITY_LOG_SCHEMA.names, "failed_columns")

# DuckDB statement stating the end result once every delivery has arrived.
ARRIVED_EVENTS_SQL = "WITH valid AS (" + VALID_EVENTS_SQL + r"""),
dated AS (SELECT *, CAST(received_at AS DATE) AS arrival_date FROM valid),
latest AS (SELECT arrival_date, max(ts) FILTER (WHERE ts <= received_at) AS latest FROM dated GROUP BY arrival_date),
marks AS (SELECT arrival_date, max(latest) OVER (ORDER BY arrival_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                               - INTERVAL 48 HOURS AS watermark FROM latest)
SELECT organization_id, professional_id, professional_cohort, ts, event_type, received_at, source_file, arrival_date,
       watermark, coalesce(ts < watermark, false) AS late
FROM dated JOIN marks USING (arrival_date)
"""
