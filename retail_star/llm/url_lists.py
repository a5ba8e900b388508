"""Decide for every captured URL whether a list entry covered it when it was fetched.

Lists change over time: an entry is added, removed, perhaps added again.  Its
dated changes become validity intervals, and a capture is held against the
intervals of its own fetch time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ENTRY_FIELDS = "array<struct<valid_from:timestamp,valid_to:timestamp,list:string>>"


def validity_intervals(changes: DataFrame) -> DataFrame:
    """``entry`` and its ``intervals``, ordered by start, from dated list changes.

    ``changes`` has ``entry`` (a domain, a domain with a path, or a URL), ``list``,
    ``changed_at`` and ``listed`` (false: removed).  An interval runs from a
    change that lists the entry up to, not including, that list's next change.
    Of changes at the same moment a removal wins; rows without entry or date
    are ignored.  An entry has as many intervals as its lists had editions.
    """
    history = Window.partitionBy("entry", "list").orderBy("changed_at")
    return (changes.where("entry is not null and changed_at is not null")
            .groupBy(entry_key(F.col("entry")).alias("entry"), "list", "changed_at").agg(F.min("listed").alias("listed"))
            .withColumn("valid_to", F.lead("changed_at").over(history))
            .where("listed")
            .groupBy("entry")
            .agg(F.sort_array(F.collect_list(F.struct(F.col("changed_at").alias("valid_from"), "valid_to", "list")))
                 .cast(ENTRY_FIELDS).alias("intervals")))


def url_keys(url: Column, depth: int) -> Column:
    """What list entries can name a URL: its host or a parent domain, alone or with any leading part of its path.

    The whole path with its query counts as a part, and the host with its port as a host.
    Parts have up to ``depth`` segments, the host included; longer ones are left out.
    """
    host = F.lower(F.try_parse_url(url, F.lit("HOST")))
    port = F.regexp_extract(F.try_parse_url(url, F.lit("AUTHORITY")), ":[0-9]+$", 0)
    path, query = (F.try_parse_url(url, F.lit(part)) for part in ("PATH", "QUERY"))
    labels, folders = F.split(host, "\\."), F.split(F.coalesce(path, F.lit("")), "/")
    hosts = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels) - i), "."))
    hosts = F.when(port != "", F.array_append(hosts, F.concat(host, port))).otherwise(hosts)
    paths = F.transform(F.slice(folders, 1, depth), lambda _, i: F.array_join(F.slice(folders, F.lit(1), i + 1), "/"))
    paths = F.when(query.isNotNull(), F.array_append(paths, F.concat(
        F.when(path != "", path).otherwise("/"), F.lit("?"), query))).otherwise(paths)
    keys = F.flatten(F.transform(hosts, lambda h: F.transform(paths, lambda p: F.concat(h, p))))
    return F.when(host.isNull(), F.array().cast("array<string>")).otherwise(keys)


def entry_key(entry: Column) -> Column:
    """A list entry as ``url_keys`` writes it: no scheme, fragment or closing slash, the host in lower case."""
    entry = F.regexp_replace(F.regexp_replace(F.trim(entry), "^[A-Za-z][A-Za-z0-9+.-]*://", ""), "#.*$|/+$|/+#.*$", "")
    host = F.regexp_extract(entry, "^[^/?]*", 0)
    rest = F.substring(entry, F.char_length(host) + 1, F.char_length(entry))
    return F.concat(F.lower(host), F.when(rest.startswith("?"), "/").otherwise(""), rest)


def listed_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Add ``host``, ``listed``, ``entry``, ``list`` and ``listed_since`` to every capture.

    ``captures`` has ``url`` and ``fetched_at``; the columns added here replace
    columns of the same name.  If several entries cover a capture the longest
    counts, then the one listed last.  A capture without a readable
    URL or fetch time is not listed.  Repeated rows are each decided.

    Entries are joined by key with one row per entry, so the join never
    multiplies captures beyond their few keys, and a host with most of the
    captures can be split freely.
    """
    added = ["host", "listed", "entry", "list", "listed_since"]
    captures = captures.drop(*added)
    row = F.struct(*[F.col(f"`{c}`") for c in captures.columns]).alias("capture")
    # No entry names more of a path than this, so a very long URL needs no more keys.
    depth = changes.agg(F.max(F.size(F.split(entry_key(F.col("entry")), "/")))).first()[0]
    keys = captures.select(F.monotonically_increasing_id().alias("row"), row).select(
        "row", "capture", F.explode_outer(url_keys(F.col("capture.url"), max(depth or 1, 1))).alias("key"))
    active = F.filter("intervals", lambda i: (i.valid_from <= F.col("capture.fetched_at"))
                      & (i.valid_to.isNull() | (i.valid_to > F.col("capture.fetched_at"))))
    entries = validity_intervals(changes)
    found = (keys.join(entries, keys.key == entries.entry, "left")
             .withColumn("hit", F.try_element_at(active, F.lit(-1))))
    best = F.max(F.when(F.col("hit").isNotNull(), F.struct(
        F.char_length("entry").alias("length"), "hit.valid_from", "hit.list", "entry")))
    return (found.groupBy("row").agg(F.first("capture").alias("capture"), best.alias("best"))
            .select("capture.*", F.lower(F.try_parse_url("capture.url", F.lit("HOST"))).alias("host"),
                    F.col("best").isNotNull().alias("listed"), F.col("best.entry").alias("entry"),
                    F.col("best.list").alias("list"), F.col("best.valid_from").alias("listed_since")))
