"""Data-quality checks on landed feed files.

Checks return DataFrames of findings; only the pipeline decides to reject.
The gate applies the warehouse's load rules to each file, in order:

1. ``non_empty``  - the file has at least one row;
2. ``not_null``   - no null in a column the validator requires (every column but
   ``source_file``, customer ``lastname`` and product ``price``), reporting the
   first such column in feed column order with its null count;
3. ``unique_key`` - the first column holds no value twice, reporting the number
   of distinct repeated values.

OrderDetails files are not validated.  All counts come from one scan per feed
with a two-level aggregate (per file and key, then per file), so exact
repeats and hot keys are collapsed map-side before any shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retail_star.functions.money import line_total
from retail_star.session import deal, materialize
from retail_star.specs import BY_FEED, FEEDS, FeedSpec


def _null_name(c: str) -> str:
    return f"_nulls_{c}"


def file_stats(feed_rows: DataFrame, spec: FeedSpec) -> DataFrame:
    """Per source_file: row_count, null count of every column, repeated_keys."""
    key = spec.key
    per_key = feed_rows.groupBy("source_file", key).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(F.col(c).isNull()).alias(_null_name(c)) for c in spec.columns],
    )
    return per_key.groupBy("source_file").agg(
        F.sum("_n").alias("row_count"),
        *[F.sum(_null_name(c)).alias(_null_name(c)) for c in spec.columns],
        F.count_if(F.col(key).isNotNull() & (F.col("_n") > 1)).alias("repeated_keys"),
    )


def _gate_for(stats: DataFrame, spec: FeedSpec) -> DataFrame:
    required = [c for c in spec.columns if c not in spec.nullable]
    first_null = F.coalesce(*[
        F.when(F.col(_null_name(c)) > 0,
               F.struct(F.lit(c).alias("name"), F.col(_null_name(c)).alias("n")))
        for c in required
    ])
    return stats.select(
        F.col("source_file").alias("file_path"),
        F.lit(spec.feed).alias("feed"),
        "row_count",
        first_null.alias("_first_null"),
        "repeated_keys",
    )


def _row_counts(rows: DataFrame, spec: FeedSpec) -> DataFrame:
    """What ``_gate_for`` returns, for a feed whose files are only counted."""
    return rows.groupBy("source_file").agg(F.count("*").alias("row_count")).select(
        F.col("source_file").alias("file_path"), F.lit(spec.feed).alias("feed"), "row_count",
        F.lit(None).cast("struct<name:string,n:bigint>").alias("_first_null"),
        F.lit(0).cast("long").alias("repeated_keys"))


def gate_findings(files: DataFrame, landing, feeds=None) -> DataFrame:
    """Gate outcome for each (file_path, feed) in ``files``, which belong to ``feeds`` (all five).

    Columns: file_path, feed, row_count, passed, rule, column_name, violations.
    """
    parts = []
    for s in (FEEDS if feeds is None else [BY_FEED[f] for f in feeds]):
        # Only the rows of the files being checked are aggregated, so a load of a
        # few new files does not scan-aggregate everything that landed before.
        mine = files.filter(F.col("feed") == s.feed).select(F.col("file_path").alias("source_file"))
        rows = landing.feed(s.feed).join(mine, "source_file", "left_semi")
        parts.append(_gate_for(file_stats(rows, s), s) if s.validated else _row_counts(rows, s))
    stats = reduce(DataFrame.unionByName, parts)
    joined = files.select("file_path", "feed").join(stats, ["file_path", "feed"], "left")
    rows = F.coalesce(F.col("row_count"), F.lit(0)).cast("long")
    key_col = F.create_map(*[x for s in FEEDS for x in (F.lit(s.feed), F.lit(s.key))])[F.col("feed")]
    validated = F.col("feed").isin(*[s.feed for s in FEEDS if s.validated])
    rule = (F.when(~validated, F.lit(None).cast(T.StringType()))
             .when(rows == 0, F.lit("non_empty"))
             .when(F.col("_first_null").isNotNull(), F.lit("not_null"))
             .when(F.col("repeated_keys") > 0, F.lit("unique_key")))
    column = (F.when(rule == "not_null", F.col("_first_null.name"))
               .when(rule == "unique_key", key_col))
    violations = (F.when(rule == "non_empty", F.lit(0).cast("long"))
                   .when(rule == "not_null", F.col("_first_null.n"))
                   .when(rule == "unique_key", F.col("repeated_keys")))
    return joined.select(
        "file_path", "feed",
        rows.alias("row_count"),
        rule.isNull().alias("passed"),
        rule.alias("rule"),
        column.alias("column_name"),
        violations.cast("long").alias("violations"),
    )


def validation_report(catalog: DataFrame) -> DataFrame:
    """One row per file in a known feed folder with its first failing rule."""
    return catalog.filter("known").select(
        "file_path", "feed", "row_count", "passed", "rule", "column_name", "violations")


def empty_files(catalog: DataFrame) -> DataFrame:
    """Known-feed files with their row count and whether they hold no data row."""
    return catalog.filter("known").select(
        "file_path", "feed", "row_count", (F.col("row_count") == 0).alias("empty"))


def null_counts(routed: DataFrame, landing) -> DataFrame:
    """Per known-feed file and column with nulls: null_count and whether nulls are allowed."""
    parts = []
    for spec in FEEDS:
        stats = file_stats(landing.feed(spec.feed), spec)
        cells = F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"),
                     F.col(_null_name(c)).alias("null_count"),
                     F.lit(c in spec.nullable).alias("allowed"))
            for c in spec.columns]))
        parts.append(stats.select(F.col("source_file").alias("file_path"),
                                  F.lit(spec.feed).alias("feed"), cells.alias("c")))
    cells = reduce(DataFrame.unionByName, parts)
    files = routed.filter("known").select("file_path", "feed")
    return (cells.join(files, ["file_path", "feed"])
                 .select("file_path", "feed", "c.column_name",
                         F.col("c.null_count").cast("long").alias("null_count"), "c.allowed")
                 .filter(F.col("null_count") > 0))


def repeated_keys(routed: DataFrame, landing) -> DataFrame:
    """Key values occurring in more than one row of one Customers, Products, Stores or Orders file."""
    parts = []
    for spec in FEEDS:
        if not spec.validated:
            continue
        rows = landing.feed(spec.feed).filter(F.col(spec.key).isNotNull())
        parts.append(rows.groupBy("source_file", spec.key)
                         .agg(F.count(F.lit(1)).alias("occurrences"))
                         .filter(F.col("occurrences") > 1)
                         .select(F.col("source_file").alias("file_path"),
                                 F.lit(spec.feed).alias("feed"),
                                 F.col(spec.key).alias("key_value"), "occurrences"))
    found = reduce(DataFrame.unionByName, parts)
    files = routed.filter("known").select("file_path", "feed")
    return found.join(files, ["file_path", "feed"]).select(
        "file_path", "feed", "key_value", "occurrences")


def over_length_values(landing) -> DataFrame:
    """Text values longer than the declared column length (in characters)."""
    parts = []
    for spec in FEEDS:
        rows = landing.feed(spec.feed)
        cells = F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.char_length(c).alias("value_length"),
                     F.lit(n).alias("limit"))
            for c, n in spec.lengths.items()]))
        parts.append(rows.select(F.lit(spec.feed).alias("feed"), "source_file",
                                 F.col(spec.key).alias("key_value"), cells.alias("c"))
                         .filter(F.col("c.value_length") > F.col("c.limit"))
                         .select("feed", "source_file", "key_value", "c.column_name",
                                 F.col("c.value_length").cast("int").alias("value_length")))
    return reduce(DataFrame.unionByName, parts)


def repeated_line_keys(line_rows: DataFrame) -> DataFrame:
    """(orderid, productid) pairs occurring more than once in one OrderDetails file."""
    keyed = line_rows.filter(F.col("orderid").isNotNull() & F.col("productid").isNotNull())
    # Hardly a pair repeats, so grouping before the shuffle would only fill memory.
    return (deal(keyed, line_rows.count(), "orderid", "productid").groupBy("source_file", "orderid", "productid")
                 .agg(F.count(F.lit(1)).alias("occurrences"),
                      F.count_distinct("quantity").alias("quantities"))
                 .filter(F.col("occurrences") > 1))


def exact_repeats(landing) -> DataFrame:
    """Per feed and source_file: surplus rows equal in every column to another row of the file."""
    parts = []
    for spec in FEEDS:
        rows = landing.feed(spec.feed)
        # Grouping treats nulls as equal, so identical rows share one group.
        per_row = rows.groupBy("source_file", *spec.columns).agg(F.count(F.lit(1)).alias("n"))
        parts.append(per_row.filter(F.col("n") > 1)
                            .groupBy("source_file")
                            .agg(F.sum(F.col("n") - 1).cast("long").alias("surplus_rows"))
                            .select(F.lit(spec.feed).alias("feed"), "source_file",
                                    "surplus_rows"))
    return reduce(DataFrame.unionByName, parts)


def passing_files(catalog: DataFrame, feed: str) -> DataFrame:
    return catalog.filter((F.col("feed") == feed) & F.col("passed"))


def quarantine(catalog: DataFrame, landing, feed: str) -> DataFrame:
    """Rows of the rejected files of one feed, unchanged, tagged with the failing rule."""
    rejected = catalog.filter((F.col("feed") == feed) & ~F.col("passed") & F.col("known"))
    spec = BY_FEED[feed]
    return landing.feed(feed).join(
        rejected.select(F.col("file_path").alias("source_file"), "rule"), "source_file"
    ).select(*spec.columns, "source_file", "rule")


def quarantine_summary(catalog: DataFrame) -> DataFrame:
    """Rejected files with rows: file_path, feed, rule, quarantined_rows."""
    return catalog.filter(F.col("known") & ~F.col("passed") & (F.col("row_count") > 0)).select(
        "file_path", "feed", "rule", F.col("row_count").alias("quarantined_rows"))


def orphan_keys(catalog: DataFrame, landing) -> DataFrame:
    """Lines and orders pointing to an order, product, customer or store that no
    passing file delivered.  Columns: check_name, orderid, missing_id."""
    def delivered(feed, key):
        rows = landing.feed(feed).join(
            passing_files(catalog, feed).select(F.col("file_path").alias("source_file")),
            "source_file", "left_semi")
        return rows.select(key).distinct()

    lines = landing.feed("OrderDetails")
    orders = landing.feed("Orders").join(
        passing_files(catalog, "Orders").select(F.col("file_path").alias("source_file")),
        "source_file", "left_semi")
    checks = [
        ("line_order", lines, "orderid", delivered("Orders", "orderid")),
        ("line_product", lines, "productid", delivered("Products", "productid")),
        ("order_customer", orders, "customerid", delivered("Customers", "customerid")),
        ("order_store", orders, "storeid", delivered("Stores", "storeid")),
    ]
    parts = []
    for name, child, key, parent in checks:
        missing = child.filter(F.col(key).isNotNull()).join(parent, key, "left_anti")
        parts.append(missing.select(F.lit(name).alias("check_name"), "orderid",
                                    F.col(key).alias("missing_id")))
    return reduce(DataFrame.unionByName, parts).distinct()


def header_line_mismatch(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Headers whose totalprice differs from the sum of their distinct lines' totals."""
    per_order = lines.groupBy("orderid").agg(
        F.sum(line_total(F.col("quantity"), F.col("price"))).cast("decimal(28,2)")
         .alias("lines_total"))
    joined = headers.join(per_order, "orderid")
    return (joined.filter(F.col("lines_total").isNull()
                          | (F.col("totalprice") != F.col("lines_total")))
                  .select("orderid", "totalprice", "lines_total",
                          (F.col("totalprice") - F.col("lines_total")).cast("decimal(28,2)")
                          .alias("difference")))


def lines_before_order(catalog: DataFrame, landing) -> DataFrame:
    """(OrderDetails file, orderid) pairs whose file arrived before any passing
    header of the order, or whose order never arrived in a passing file."""
    orders = landing.feed("Orders").join(
        passing_files(catalog, "Orders").select(F.col("file_path").alias("source_file"),
                                                F.col("arrived_at").alias("_at")),
        "source_file")
    first_header = orders.groupBy("orderid").agg(F.min("_at").alias("first_header_at"))
    od = catalog.filter(F.col("feed") == "OrderDetails").select(
        F.col("file_path").alias("source_file"), F.col("arrived_at").alias("line_arrived_at"))
    pairs = (landing.feed("OrderDetails").filter(F.col("orderid").isNotNull())
             .select("source_file", "orderid").distinct()
             .join(od, "source_file"))
    joined = pairs.join(first_header, "orderid", "left")
    return (joined.filter(F.col("first_header_at").isNull()
                          | (F.col("first_header_at") > F.col("line_arrived_at")))
                  .select(F.col("source_file").alias("file_path"), "orderid",
                          "line_arrived_at", "first_header_at"))


def _content_columns(spec: FeedSpec, ignore) -> list:
    return [c for c in spec.columns if c not in ignore]


def _row_digest(spec: FeedSpec, ignore=()):
    """Two independent 64-bit digests of a row's columns.

    Hashing skips nulls, so which columns are null is hashed as well.
    """
    columns = [F.col(c) for c in _content_columns(spec, ignore)]
    nulls = F.array(*[c.isNull() for c in columns])
    return F.xxhash64(nulls, *columns), F.xxhash64(F.lit("second"), *columns, nulls)


def resent_files(landing, ignore=()) -> DataFrame:
    """Non-empty files whose bag of rows equals that of an earlier file in the same folder.

    ``ignore`` names columns left out of the comparison (``lastmodified``, say,
    which a re-send may stamp anew).

    Each file's content is summarised by its row count and two sums of 64-bit row
    digests (order-independent, repeats counted).  Only files with equal summaries
    in the same folder are read again, to be confirmed row bag for row bag.
    """
    from retail_star.operators.files import parent_folder
    arrivals = landing.files.select("file_path", "arrived_at",
                                    parent_folder(F.col("file_path")).alias("folder"))
    sigs = []
    for spec in FEEDS:
        rows = landing.feed(spec.feed)
        h1, h2 = _row_digest(spec, ignore)
        sigs.append(rows.groupBy("source_file").agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(h1.cast("decimal(38,0)")).alias("s1"),
            F.sum(h2.cast("decimal(38,0)")).alias("s2"))
            .withColumn("table", F.lit(spec.table)))
    sig = reduce(DataFrame.unionByName, sigs).withColumnRenamed("source_file", "file_path")
    sig = sig.join(arrivals, "file_path")
    first = sig.groupBy("folder", "table", "n", "s1", "s2").agg(
        F.min(F.struct("arrived_at", "file_path")).alias("_first"))
    candidates = materialize(sig.join(first, ["folder", "table", "n", "s1", "s2"])
                             .filter(F.col("file_path") != F.col("_first.file_path"))
                             .select("file_path", F.col("_first.file_path").alias("original_path"),
                                     "table", "n"), "candidates")
    compared = candidates.select(F.explode(F.array("file_path", "original_path")).alias("source_file")).distinct()
    bags = []
    for spec in FEEDS:
        content = F.to_json(F.struct(*_content_columns(spec, ignore))).alias("row")
        bags.append(landing.feed(spec.feed).join(compared, "source_file", "left_semi")
                    .groupBy("source_file", content).agg(F.count(F.lit(1)).alias("times"))
                    .withColumn("table", F.lit(spec.table)))
    # Confirm: every distinct row of the candidate occurs as often in the original.
    bag = reduce(DataFrame.unionByName, bags)
    mine = bag.withColumnRenamed("source_file", "file_path")
    theirs = bag.select(F.col("source_file").alias("original_path"), "table", "row",
                        F.col("times").alias("times_o"))
    matched = (candidates.join(mine, ["file_path", "table"])
                         .join(theirs, ["original_path", "table", "row"], "left")
                         .groupBy("file_path", "original_path")
                         .agg(F.count_if(F.col("times") == F.col("times_o")).alias("same"),
                              F.count(F.lit(1)).alias("distinct_rows"),
                              F.sum("times").alias("rows"), F.first("n").alias("n")))
    return matched.filter((F.col("same") == F.col("distinct_rows"))
                          & (F.col("rows") == F.col("n"))).select("file_path", "original_path")
