"""Tables that a stream extends batch by batch.

Every micro-batch stores its rows in folders of its own and is then named in a small log.
Readers only see logged batches, so rows of an interrupted batch are never read. A batch
that runs again after a stop has the same number and is counted once.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohort_release.sources.store import path_exists
from cohort_release.streaming.feeds import run_until_caught_up

LOG_SCHEMA = "batch_id long, attempt string, folded boolean"

# Batches that may be read one by one before they are folded into one.
FOLD_AFTER = 200


class BatchTable:
    """One or more named parts under ``root``, each extended by every batch."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _log(self) -> DataFrame:
        path = f"{self.root}/_log"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], LOG_SCHEMA)
        return self.spark.read.schema(LOG_SCHEMA).parquet(path)

    def write(self, batch_id: int, folded: bool = False, **parts: DataFrame) -> None:
        """Store a batch's rows of every part, in the order given, then log the batch.

        A ``folded`` batch stands for itself and all batches before it. A column ``valid``
        splits a part into folders.
        """
        attempt = f"{int(batch_id):012d}-{uuid.uuid4().hex}"
        for name, rows in parts.items():
            writer = rows.write.mode("errorifexists")
            (writer.partitionBy("valid") if "valid" in rows.columns else writer).parquet(f"{self.root}/{name}/attempt={attempt}")
        self.spark.createDataFrame([(int(batch_id), attempt, folded)], LOG_SCHEMA).write.mode("append").parquet(f"{self.root}/_log")

    def attempts(self) -> dict[int, str]:
        """Folder names to read, by batch: the latest folded batch and those after it (``FOLD_AFTER`` or few more)."""
        log = self._log()
        last = log.where("folded").agg(F.max("batch_id")).first()[0]
        fresh = log.where("not folded") if last is None else log.where((F.col("batch_id") > last) | (F.col("folded") & (F.col("batch_id") == last)))
        return {r["batch_id"]: r["attempt"] for r in fresh.groupBy("batch_id").agg(F.min("attempt").alias("attempt")).collect()}

    def read(self, part: str, schema: str) -> DataFrame:
        """The rows of one part."""
        attempts = self.attempts()
        if not attempts:
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(f"{schema}, attempt string").parquet(f"{self.root}/{part}")
        return rows.where(F.col("attempt").isin(*attempts.values())).drop("attempt")

    def fold(self, part: str, schema: str, combine: Callable[[DataFrame], DataFrame]) -> None:
        """Store what ``combine`` makes of all rows so far as one batch, for tables of a single part."""
        attempts = self.attempts()
        if attempts:
            self.write(max(attempts), folded=True, **{part: combine(self.read(part, schema))})


def extend(stream: DataFrame, checkpoint: str, store: Callable[[DataFrame, int], None]) -> None:
    """Hand every new micro-batch to ``store`` until the stream has caught up."""
    query = (
        stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(store).trigger(availableNow=True).start()
    )
    run_until_caught_up(query)
