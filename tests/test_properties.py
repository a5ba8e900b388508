"""Properties of the type-2 histories and the point-in-time fact on landed data,
and of the numbering operator on generated inputs."""

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from retail_star.operators.sequence import with_sequence
from retail_star.plans.warehouse import Warehouse
from retail_star.specs import DIMENSIONS


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def warehouse(request, spark, data_root):
    return Warehouse.from_folder(spark, os.path.join(data_root, request.param))


@pytest.mark.parametrize("changed_only", [False, True])
def test_history_invariants(warehouse, changed_only):
    for spec in DIMENSIONS:
        h = warehouse.history_table(spec.feed, changed_only)
        n = h.count()
        # Surrogate keys are exactly 1..n.
        assert h.agg(F.min(spec.skey), F.max(spec.skey), F.count_distinct(spec.skey)).first() == \
            ((1, n, n) if n else (None, None, 0))
        # One open version per key, and active agrees with the open-ended end date.
        assert h.filter("active").groupBy(spec.key).count().filter("count != 1").count() == 0
        assert h.select(spec.key).distinct().count() == h.filter("active").count()
        assert h.filter(F.col("active") != (F.col("end_date") == F.lit("9999-01-01").cast("date"))
                        ).count() == 0
        # Versions of a key chain without gaps: each ends where the next starts.
        w = Window.partitionBy(spec.key).orderBy(spec.skey)
        chained = h.withColumn("next_start", F.lead("start_date").over(w))
        assert chained.filter(F.col("next_start").isNotNull()
                              & (F.col("end_date") != F.col("next_start"))).count() == 0
        assert h.filter(F.col("start_date") > F.col("end_date")).count() == 0


def test_changed_only_is_a_subset_of_as_written(warehouse):
    for spec in DIMENSIONS:
        cols = spec.staged + ["start_date"]
        plain = warehouse.history_table(spec.feed).select(*cols)
        changed = warehouse.history_table(spec.feed, True).select(*cols)
        assert changed.exceptAll(plain).count() == 0


def test_point_in_time_binds_each_line_once(warehouse):
    fact = warehouse.point_in_time_fact()
    keys = ["orderid", "product_productid", "quantity", "price"]
    assert fact.groupBy(*keys).count().filter("count > 1").count() == 0
    # Each bound version was valid on the order date, or is its key's first version.
    for spec, prefix in ((DIMENSIONS[0], "customer_"), (DIMENSIONS[1], "product_"),
                         (DIMENSIONS[2], "store_")):
        h = warehouse.history(spec.feed)
        first = h.groupBy(spec.key).agg(F.min(spec.skey).alias("_first"))
        bound = fact.select("orderdate", spec.skey).join(h.select(spec.skey, spec.key, "start_date",
                                                                   "end_date"), spec.skey)
        bad = bound.join(first, spec.key).filter(
            ~((F.col("start_date") <= F.col("orderdate")) & (F.col("orderdate") < F.col("end_date")))
            & ~((F.col(spec.skey) == F.col("_first")) & (F.col("orderdate") < F.col("start_date"))))
        assert bad.count() == 0, prefix


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(-50, 50)), min_size=0, max_size=200,
                unique=True),
       st.integers(1, 9))
def test_sequence_equals_row_number(spark, rows, parts):
    df = spark.createDataFrame(rows, "g int, o int")
    got = {(r["g"], r["o"]): r["s"] for r in with_sequence(df, ["g", "o"], "s", parts=parts)
           .collect()}
    want = {k: i + 1 for i, k in enumerate(sorted(rows))}
    assert got == want
