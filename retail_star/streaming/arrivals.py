"""Hourly count of arriving files per feed folder, as a streaming aggregation.

Counts are kept in Spark's state store per (folder, one-hour window) and every
trigger emits the windows it changed (update mode).  No watermark drops late
notices: a file arriving late still lands in its hour, at the cost of keeping
one small state row per folder and hour.  Each trigger's updates are appended
with the batch id, and the current count of a window is its latest update.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_star.operators.files import parent_folder
from retail_star.streaming.notices import read_notices


def hourly_counts(notices: DataFrame) -> DataFrame:
    return (notices.groupBy(parent_folder(F.col("file_path")).alias("feed"),
                            F.window("arrived_at", "1 hour").alias("w"))
                   .agg(F.count(F.lit(1)).alias("files"))
                   .select("feed", F.col("w.start").alias("window_start"), "files"))


def start_monitor(spark: SparkSession, notices: str, output: str, checkpoint: str,
                  max_files_per_trigger: int = 1, available_now: bool = True):
    def emit(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(int(batch_id)))
              .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
              .partitionBy("batch_id").parquet(output))

    writer = (hourly_counts(read_notices(spark, notices, max_files_per_trigger))
              .writeStream.outputMode("update").foreachBatch(emit)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def current_counts(spark: SparkSession, output: str) -> DataFrame:
    """Latest count of every (feed, window_start) emitted so far."""
    updates = spark.read.parquet(output)
    latest = updates.groupBy("feed", "window_start").agg(
        F.max_by("files", "batch_id").alias("files"))
    return latest
