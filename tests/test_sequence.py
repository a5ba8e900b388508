"""The distributed numbering and neighbour operators equal their window forms."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from retail_star.operators.sequence import running_max, with_neighbours, with_sequence


def _data(spark):
    # One hot group holding about a third of the rows, spread over several input partitions.
    ids = spark.range(0, 3000, numPartitions=6)
    return ids.select(F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.col("id") % 17).alias("g"),
                      ((F.col("id") * 7919) % 10007).alias("o"))


def test_sequence_matches_row_number(spark):
    df = _data(spark)
    got = with_sequence(df, ["g", "o"], "seq", start=5, parts=8)
    ref = df.withColumn("rn", F.row_number().over(Window.orderBy("g", "o")) + 4)
    assert got.join(ref, ["g", "o"]).filter("seq != rn").count() == 0
    assert got.count() == 3000


def test_running_max_matches_window(spark):
    df = _data(spark).withColumn("v", F.when(F.col("o") % 5 == 0, F.col("o")))
    got = running_max(df, ["g", "o"], F.col("v"), "m", parts=7)
    w = Window.orderBy("g", "o").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ref = df.withColumn("r", F.max("v").over(w))
    assert got.join(ref, ["g", "o"]).filter(~F.col("m").eqNullSafe(F.col("r"))).count() == 0


def test_neighbours_match_lead_and_lag(spark):
    df = _data(spark)
    got = with_neighbours(df, ["g"], ["o"], ["o"], ("next", "prev"))
    w = Window.partitionBy("g").orderBy("o")
    ref = df.withColumn("ld", F.lead("o").over(w)).withColumn("lg", F.lag("o").over(w))
    bad = got.join(ref, ["g", "o"]).filter(
        ~F.col("next_o").eqNullSafe(F.col("ld")) | ~F.col("prev_o").eqNullSafe(F.col("lg"))
        | (F.col("has_next") != F.col("ld").isNotNull()))
    assert bad.count() == 0


def test_sequence_on_empty_input(spark):
    df = spark.range(0).select(F.col("id").alias("o"))
    assert with_sequence(df, ["o"], "seq").count() == 0


def test_sequence_with_pruned_payload_columns(spark):
    # Extra columns that only one branch of the plan reads must not change the numbering.
    df = _data(spark).withColumn("payload", F.concat(F.lit("p"), F.col("o").cast("string")))
    df = df.repartition(5)
    got = with_sequence(df, ["g", "o"], "seq", parts=8).select("g", "o", "payload", "seq")
    ref = df.withColumn("rn", F.row_number().over(Window.orderBy("g", "o")))
    assert got.join(ref, ["g", "o", "payload"]).filter("seq != rn").count() == 0
    assert got.select("seq").distinct().count() == 3000


def test_sequence_with_default_partitions(spark):
    df = _data(spark)
    got = with_sequence(df, ["g", "o"], "seq")
    assert sorted(r["seq"] for r in got.collect()) == list(range(1, 3001))
