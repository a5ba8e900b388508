"""Mix sources to target shares by repeating and leaving out whole documents.

Sizes are summed per source, every source gets a target, and target / size is
the rate at which its documents are repeated: each document is taken
floor(rate) times, and once more with the remaining fraction as probability.
The extra copy is drawn from a hash of the document, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retail_star.session import materialize

#: Runs of anything but space, tab and the line breaks \x0A-\x0D.
WORD = "[^\\x20\\x09-\\x0D]+"


def source_targets(sources: DataFrame, weights: tuple[float, ...], max_repeat: float) -> DataFrame:
    """Targets that share the total size by weight, none above ``max_repeat`` x its source.

    ``sources`` has one row per source (``source``, ``source_size``).  Weights
    repeat over the sources in code point order, null last.  Capping a source
    and resharing the excess by weight ends where every other source gets the
    same amount per unit of weight; that level is found in one ordered pass, as
    sources reach their cap in order of cap / weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_need = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = by_need.rowsBetween(Window.unboundedPreceding, -1)
    from_here = by_need.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.col("total") - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(from_here)
    return (sources
            .withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))),
                                               (F.row_number().over(by_name) - 1) % len(weights) + 1))
            .withColumn("cap", F.col("source_size") * F.lit(float(max_repeat)))
            .withColumn("full_at", F.col("cap") / F.col("weight"))
            .withColumn("total", F.sum("source_size").over(everything).cast("double"))
            .withColumn("level", level)
            # It holds from the first source whose cap it does not fill; later levels are lower.
            .withColumn("level", F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything))
            .select("source", "source_size",
                    F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))).alias("target")))


def draw(seed: Column) -> Column:
    """A number in [0, 1) that depends on the document's key and the seed alone."""
    return F.shiftrightunsigned(F.xxhash64("mix_key", seed), 11) / F.lit(float(1 << 53))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_repeat: float = 3.0,
                seeds: int = 32, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source") -> DataFrame:
    """How often the mix takes each document.

    Returns one row per document row: ``id``, ``text_key`` (hash of the text),
    ``size`` (words), ``source_size``, ``target`` and ``copies``.  Of ``seeds``
    possible draws each source uses the one whose words come nearest to its
    target, which matters for sources of few documents.  Null texts have size 0;
    null is a source of its own; repeated rows are taken equally often.

    Only sizes are shuffled.  Sources are summed before they meet, so a source
    with most of the rows costs no more than others.  The targets need all
    sources in order: one small row each.
    """
    sizes = materialize(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), F.xxhash64(text_col).alias("text_key"),
        F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
        .withColumn("mix_key", F.xxhash64("id", "text_key")), "sizes")
    targets = materialize(source_targets(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_repeat)
        .withColumn("rate", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)))
        .withColumn("fraction", F.col("rate") - F.floor("rate")), "targets")

    same = sizes["source"].eqNullSafe(targets["source"])
    rated = sizes.join(targets, same).drop(targets["source"])
    taken = F.sum(F.when(draw(F.col("seed")) < F.col("fraction"), F.col("size")).otherwise(0))
    off = F.abs(taken - F.col("fraction") * F.col("source_size"))
    rates = ["source", "source_size", "target", "rate", "fraction"]
    chosen = materialize(rated.withColumn("seed", F.explode(F.sequence(F.lit(1), F.lit(seeds))))
                         .groupBy(*rates, "seed").agg(off.alias("off"))
                         .groupBy(*rates).agg(F.min_by("seed", F.struct("off", "seed")).alias("seed")), "draws")
    return (sizes.join(chosen, sizes["source"].eqNullSafe(chosen["source"]))
            .select("id", "text_key", "size", "source_size", "target",
                    (F.floor("rate") + (draw(F.col("seed")) < F.col("fraction")).cast("long")).alias("copies")))
