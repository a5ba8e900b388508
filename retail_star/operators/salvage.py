"""Tell the sound rows of feed files from those that made the files fail validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_star.specs import FeedSpec


def judged_rows(rows: DataFrame, spec: FeedSpec) -> DataFrame:
    """Distinct rows per file with how often each occurs (``copies``) and its ``fault``.

    ``null_value``: a column that must be filled is null.  ``repeated_key``:
    other complete rows of the file have the same key.  Sound rows have a null
    fault; their further copies are surplus.
    """
    required = [c for c in spec.columns if c not in spec.nullable]
    incomplete = F.greatest(*[F.col(c).isNull() for c in required])
    distinct = rows.groupBy("source_file", *spec.columns).agg(F.count("*").alias("copies")) \
        .withColumn("incomplete", incomplete)
    # Incomplete rows never compete for a key, so they are spread over all tasks.
    same_key = Window.partitionBy("source_file", spec.key, F.when(F.col("incomplete"), F.xxhash64(*spec.columns)))
    fault = (F.when(F.col("incomplete"), "null_value")
             .when(F.count("*").over(same_key) > 1, "repeated_key"))
    return distinct.withColumn("fault", fault).select(*spec.columns, "source_file", "copies", "fault")


def sound_rows(judged: DataFrame) -> DataFrame:
    return judged.where("fault is null").drop("copies", "fault")


def dropped_rows(judged: DataFrame) -> DataFrame:
    """What ``sound_rows`` leaves out: faulty rows, and surplus copies as ``repeated_row``.

    ``copies`` counts the dropped ones.
    """
    sound = F.col("fault").isNull()
    return (judged.withColumn("copies", F.when(sound, F.col("copies") - 1).otherwise(F.col("copies")))
            .withColumn("fault", F.coalesce("fault", F.lit("repeated_row"))).where("copies > 0"))
