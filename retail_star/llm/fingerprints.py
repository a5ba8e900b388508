"""Fixed-size fingerprints of texts whose agreement estimates how much texts share.

One-permutation MinHash over runs of five words: every run is hashed once, the
upper bits of the hash choose one of ``BINS`` bins, and each bin keeps its
smallest hash.  A bin that stays empty takes the value of a filled bin, chosen by
a random order of its own (optimal densification): the filled bin whose random
number is nearest to the empty one's, by exclusive or.  Only the low
``BITS`` bits of each value are stored; the share of bins that agree by chance
is taken off the estimate.  Everything is built from SQL functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BINS, BITS = 128, 8
WORDS = 5
#: Hash bits below the bin number.
BELOW = 64 - (BINS - 1).bit_length()


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def fingerprint(text: Column) -> Column:
    """BINS bytes (-128 to 127) for a text; null counts as empty.

    Words are split at white space and lower-cased.  A text of fewer than five
    words is one run, an empty text a run of one empty word.
    """
    bin_of = lambda h: F.shiftrightunsigned(h, BELOW)
    low = lambda h: h.bitwiseAND((1 << BITS) - 1)

    def shingles(words: Column) -> Column:
        starts = F.slice(words, F.lit(1), F.greatest(F.size(words) - (WORDS - 1), F.lit(1)))
        return F.transform(starts, lambda w, i: F.xxhash64(w, *[F.get(words, i + k) for k in range(1, WORDS)]))

    def smallest(ordered: Column) -> Column:
        return F.filter(ordered, lambda h, i: ~bin_of(h).eqNullSafe(bin_of(F.get(ordered, i - 1))))

    # A random number per bin above the BITS that hold a value.
    random = lambda bin_: F.shiftleft(F.shiftrightunsigned(F.xxhash64(bin_), BITS + 1), BITS)

    def fill(found: Column) -> Column:
        every = F.sequence(F.lit(0).cast("long"), F.lit(BINS - 1).cast("long"))
        empty = F.array_except(every, F.transform(found, bin_of))
        coded = F.transform(found, lambda h: random(bin_of(h)).bitwiseOR(low(h)))
        nearest = lambda codes, own: F.array_min(F.transform(codes, lambda c: c.bitwiseXOR(own)))
        borrowed = let(coded, lambda codes: F.transform(empty, lambda b: F.shiftleft(b, BITS).bitwiseOR(
            low(let(random(b + BINS), lambda own: nearest(codes, own))))))
        kept = F.transform(found, lambda h: F.shiftleft(bin_of(h), BITS).bitwiseOR(low(h)))
        return F.sort_array(F.concat(kept, borrowed))

    words = F.split(F.btrim(F.lower(F.coalesce(text, F.lit(""))), F.lit(" \t\r\n")), "\\s+")
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    values = let(let(F.sort_array(let(hashes, shingles)), smallest), fill)
    return F.transform(values, lambda v: (low(v) - (1 << BITS - 1)).cast("byte"))


def as_hex(fingerprint_: Column) -> Column:
    """The packed fingerprint as lowercase hex, BITS bits per bin."""
    return F.lower(F.array_join(F.transform(
        fingerprint_, lambda v: F.lpad(F.hex(v.cast("long") + (1 << BITS - 1)), BITS // 4, "0")), ""))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of word runs that two texts have in common, from 0 to 1."""
    agree = F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same)) / F.lit(BINS)
    chance = 2.0 ** -BITS
    return F.greatest(F.lit(0.0), (agree - chance) / (1 - chance))


def with_next(docs: DataFrame, columns: list[str], id_col: str = "doc_id") -> DataFrame:
    """Add ``next_<column>`` from the row with the next smaller id; the smallest gets the largest's.

    Rows are cut into ranges of ids, each ordered on its own.  The largest row
    of a range is also copied to the end of the range above it, so every range
    knows its successor and text is shuffled once.  Rows of equal id follow
    each other in the order of ``columns``; null ids come last.
    """
    n = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    share = [F.lit(i / n) for i in range(1, n)]
    row = docs.agg(F.percentile_approx(id_col, F.array(*share), F.lit(20 * n)).alias("cuts"),
                   F.max(id_col).alias("top")).first()
    cuts = sorted({*(row.cuts or []), row.top} - {None})
    tops = F.array(*map(F.lit, cuts)).cast("array<long>")
    place = F.coalesce(F.size(F.filter(tops, lambda t: t < F.col(id_col))), F.lit(0))
    at = lambda range_, copy: F.struct(range_.alias("range"), F.lit(copy).alias("copy"))
    own = F.array(at(F.col("_place"), False))
    both = F.array(at(F.col("_place"), False), at((F.col("_place") + 1) % max(1, len(cuts)), True))
    order = Window.partitionBy("_at.range").orderBy("_at.copy", F.col(id_col).desc_nulls_last(), *columns)
    return (docs.withColumn("_place", place)
            .withColumn("_at", F.explode(F.when(F.array_contains(tops, F.col(id_col)), both).otherwise(own)))
            .select("*", *[F.lead(c).over(order).alias(f"next_{c}") for c in columns])
            .where("not _at.copy").drop("_place", "_at"))
