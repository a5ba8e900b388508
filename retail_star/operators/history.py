"""Type-2 history of the customer, product and store dimensions.

Applying dimension files one at a time in arrival order is expressed as one
set-based computation over all passing files at once:

* a version's surrogate key is its position in (file order, business key);
* its ``end_date`` is the ``start_date`` of the next version of the same key,
  else the open-ended ``9999-01-01``;
* with change detection a row only becomes a version when it differs from the
  previous passing row of its key, because an unchanged row leaves the open
  version equal to that previous row.

Stored versions keep ``file_seq`` (the arrival position of the file that
created them) so later steps can ask which versions existed when a given file
was applied.  ``end_date`` and ``active`` are derived from the version log and
never rewritten in place, which suits append-only Parquet storage.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retail_star.operators.files import passing_files, rows_of_files
from retail_star.operators.sequence import with_neighbours, with_sequence
from retail_star.functions.update import update_where
from retail_star.session import materialize
from retail_star.specs import OPEN_END_DATE, FeedSpec


def open_end() -> Column:
    """The end date of the open version."""
    return F.lit(OPEN_END_DATE).cast("date")


def staged_rows(catalog: DataFrame, feed_rows: DataFrame, spec: FeedSpec) -> DataFrame:
    """Rows of passing files of the feed, staged: key, attributes, start_date, file_seq."""
    rows = rows_of_files(feed_rows, passing_files(catalog, spec.feed))
    return rows.select(*spec.staged, F.col("effective_date").alias("start_date"), "file_seq")


def number_versions(rows: DataFrame, spec: FeedSpec, start: Column | int = 1) -> DataFrame:
    """Give each row a surrogate key in (file order, business key) order."""
    return with_sequence(rows, ["file_seq", spec.key], spec.skey, start=start)


def changed_rows(rows: DataFrame, spec: FeedSpec, prior_open: DataFrame | None = None) -> DataFrame:
    """Rows that differ from the previous passing row of their key (or have none).

    ``prior_open`` holds the open versions already stored (key, attributes,
    file_seq); the first new row of a key is compared with it.
    """
    marked = rows.withColumn("_new", F.lit(True))
    if prior_open is not None:
        marked = marked.unionByName(
            prior_open.select(*spec.staged, "file_seq",
                              F.lit(None).cast("date").alias("start_date"))
                      .withColumn("_new", F.lit(False)))
    with_prev = with_neighbours(marked, [spec.key], ["file_seq"], spec.attributes, ("prev",))
    same = reduce(lambda a, b: a & b,
                  [F.col(c).eqNullSafe(F.col(f"prev_{c}")) for c in spec.attributes])
    changed = ~F.col("has_prev") | ~same
    return (with_prev.filter(F.col("_new") & changed)
                     .select(*spec.staged, "start_date", "file_seq"))


def with_validity(versions: DataFrame, spec: FeedSpec) -> DataFrame:
    """Add end_date (next version's start, else 9999-01-01) and active.

    Also keeps ``has_prev`` (whether an earlier version of the key exists) and
    ``next_start_date``, which ``lookup_intervals`` reuses: versions numbered by
    this module follow file order, so within a key surrogate-key order is
    start-date order.
    """
    both = with_neighbours(versions, [spec.key], [spec.skey], ["start_date"], ("next", "prev"))
    end = F.coalesce(F.col("next_start_date"), open_end())
    return (both.withColumn("end_date", end)
                .withColumn("active", end == open_end())
                .drop("has_next", "prev_start_date"))


def history_columns(spec: FeedSpec) -> list[str]:
    return [spec.skey, *spec.staged, "active", "start_date", "end_date"]


def dimension_history(catalog: DataFrame, feed_rows: DataFrame, spec: FeedSpec,
                      changed_only: bool = False) -> DataFrame:
    """All versions of a dimension after every landed file, with file_seq kept.

    ``changed_only=False`` versions every row of every passing file, as the
    warehouse's load has always done; ``True`` versions only real changes.
    """
    rows = staged_rows(catalog, feed_rows, spec)
    if changed_only:
        rows = materialize(changed_rows(rows, spec), "changed-rows")
    # Stored once numbered, so the neighbour pass samples and joins a table, not a plan.
    return with_validity(materialize(number_versions(rows, spec), "versions"), spec)


def expire(dimension: DataFrame, batch: DataFrame, spec: FeedSpec, effective_date) -> DataFrame:
    """Close the open versions of keys present in ``batch``: end_date becomes the
    effective date and active false.  "Open" means end_date is the open-ended date.

    This is the step a physically stored type-2 table takes before inserting the
    batch's rows as new versions (see ``insert_versions``); the derived form in
    ``with_validity`` computes the same end dates for all files at once.
    """
    keys = batch.select(F.col(spec.key).alias("_exp_key")).distinct()
    flagged = dimension.join(keys, dimension[spec.key] == keys["_exp_key"], "left")
    when_open = (F.col("end_date") == open_end()) & F.col("_exp_key").isNotNull()
    closed = update_where(flagged, when_open,
                          {"end_date": F.lit(effective_date).cast("date"), "active": F.lit(False)})
    return closed.drop("_exp_key")


def insert_versions(dimension: DataFrame, batch: DataFrame, spec: FeedSpec, effective_date,
                    first_skey: int) -> DataFrame:
    """Append every batch row as an open version with surrogate keys from ``first_skey``."""
    rows = batch.select(*spec.staged).withColumn("file_seq", F.lit(0).cast("long"))
    numbered = with_sequence(rows, [spec.key], spec.skey, start=first_skey).drop("file_seq")
    new = numbered.select(*history_columns(spec)[:len(spec.staged) + 1]).withColumns({
        "active": F.lit(True), "start_date": F.lit(effective_date).cast("date"),
        "end_date": open_end()})
    return dimension.select(*history_columns(spec)).unionByName(new.select(*history_columns(spec)))


def open_versions(history: DataFrame) -> DataFrame:
    return history.filter(F.col("active"))


def as_of(history: DataFrame, spec: FeedSpec, when: Column) -> DataFrame:
    """Each key's version on date ``when``: latest start_date not after it, ties to
    the higher surrogate key.  Keys whose first version starts later are absent."""
    eligible = history.filter(F.col("start_date") <= when)
    best = eligible.groupBy(spec.key).agg(
        F.max(F.struct("start_date", spec.skey)).alias("_best"))
    return eligible.join(best, spec.key).filter(
        F.col(spec.skey) == F.col(f"_best.{spec.skey}")).drop("_best")


def lookup_intervals(history: DataFrame, spec: FeedSpec) -> DataFrame:
    """Half-open validity [valid_from, valid_to) used to bind a date to exactly one version.

    Versions of a key are ordered by (start_date, surrogate key); a version is
    valid from its start until the next version's start, and the first one is
    also valid for every earlier date.  Of several versions starting the same
    day only the last keeps a non-empty interval.  Histories from
    ``with_validity`` already carry their neighbours in that order.
    """
    if not {"has_prev", "next_start_date"} <= set(history.columns):
        history = with_neighbours(history, [spec.key], ["start_date", spec.skey], ["start_date"],
                                  ("next", "prev")).drop("has_next", "prev_start_date")
    valid_from = F.when(~F.col("has_prev"), F.lit("0001-01-01").cast("date")) \
                  .otherwise(F.col("start_date"))
    valid_to = F.coalesce(F.col("next_start_date"), F.lit("9999-12-31").cast("date"))
    return (history.withColumn("valid_from", valid_from)
                   .withColumn("valid_to", valid_to)
                   .drop("next_start_date", "has_prev"))
