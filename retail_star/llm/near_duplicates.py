"""Group documents whose texts are nearly the same.

Texts are compared by weighted Jaccard similarity: runs of five words, weighted
by how often they occur in the text and how rare they are in the collection.
Consistent weighted sampling draws SAMPLES runs per text so that two texts draw
the same run with exactly that probability; texts that agree on a band of draws
are candidates, and candidates are verified on their whole texts.

Each text is first held against the leader of its most crowded band, then
against those of its other bands, which settles large groups of near copies.
Where texts of different groups still share a draw or one of their rarest runs,
all of them are compared if they are few.  A crowd is split by further draws:
texts with a common template part, while near copies among them also share runs
that the others lack.  In what is still a crowd then, texts are first held
against leaders, and at last every two texts that these left in different
groups are compared, in blocks, so no group is too large to be searched whole.
Most of these pairs are ruled out before their texts are read, by an upper bound
of what they can have in common.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_star.llm.text_blocks import BASE, Block, blocks, bound_batches, mix, prefix_hashes, runs, span_hashes
from retail_star.operators.components import connected_components
from retail_star.session import materialize

WORDS = 5
SAMPLES, BAND = 24, 3
PREFIXES = (3, 6)
#: Draws in a row that texts must share at each level, and how many texts are too many to compare all.
LEVELS, CROWD = (1, 4), 32
#: Texts of a crowd that one task holds against the others.
BLOCK = 1024
#: Parts of all runs by which the weight that two texts have in common is bounded.
PARTS = 32
#: Rarest runs of a text that near copies are sought by.
RAREST = 16
#: Counters for how many texts hold a run of words.  Rare runs that share a
#: counter stay far below COMMON, so only common runs are told apart by weight.
COUNTERS = 1 << 17
COMMON = 0.2

RNG = np.random.default_rng(11)
SCALES = RNG.gamma(2, 1, 1 << 16).astype(np.float32)
LOG_SIZES = np.log(RNG.gamma(2, 1, 1 << 16)).astype(np.float32)
MULTIPLIERS = RNG.integers(1 << 62, 1 << 63, SAMPLES, np.uint64) | np.uint64(1)

#: A-Z are lower-cased; anything up to the space separates words.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def shingles(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct runs of WORDS words: text number (ascending), hash, count in the text.

    A text of fewer words is one run; a text without words has one empty run.
    """
    data, n = LOWER[block.data], block.last - block.first
    starts, ends = runs(data > 32, block.bounds)
    words = span_hashes(prefix_hashes(data), starts, ends)
    cuts = np.searchsorted(starts, block.bounds)
    counts = np.diff(cuts)
    words = np.concatenate([words, np.zeros(WORDS, np.uint64)])
    of = np.repeat(np.arange(n), np.maximum(counts - WORDS + 1, 1))
    nth = np.arange(len(of)) - np.searchsorted(of, of)
    at, left = cuts[of] + nth, counts[of] - nth
    total = np.zeros(len(of), np.uint64)
    for k in range(WORDS):
        total = total * np.uint64(BASE) + np.where(k < left, words[at + k], 0).astype(np.uint64)
    total = mix(total)
    # Ordered by text, then hash: a batch has fewer texts than 20 bits can number.
    keys, tf = np.unique((of.astype(np.uint64) << np.uint64(44)) | (total >> np.uint64(20)), return_counts=True)
    return (keys >> np.uint64(44)).astype(np.int64), mix(keys & np.uint64((1 << 44) - 1)), tf


def run_weights(docs: DataFrame, text_col: str) -> tuple[np.ndarray, np.ndarray]:
    """For the runs of every counter, from all texts: inverse document frequency, never below 1, and how common
    they are as a power of two."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, texts = np.zeros(COUNTERS + 1, np.int64), 0
        for batch in batches:
            for block in blocks(batch.column(0)):
                seen += np.bincount((shingles(block)[1] % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS + 1)
                texts += block.last - block.first
        seen[-1] = texts
        found = np.flatnonzero(seen)
        yield pa.record_batch([pa.array(found), pa.array(seen[found])], names=["counter", "n"])

    counts = np.zeros(COUNTERS + 1)
    for row in (docs.select(text_col).mapInArrow(count, "counter long, n long")
                .groupBy("counter").agg(F.sum("n").alias("n")).toArrow().to_batches()):
        counts[row.column(0).to_numpy()] = row.column(1).to_numpy()
    share = counts[:-1] / max(1, counts[-1])
    return (1 - np.log(np.clip(share, COMMON, 1))).astype(np.float32), np.log2(counts[:-1] + 1).astype(np.uint8)


def weigh(hashes: np.ndarray, tf: np.ndarray, idf: np.ndarray) -> np.ndarray:
    return (1 + np.log(tf)).astype(np.float32) * idf[(hashes % np.uint64(COUNTERS)).astype(np.int64)]


def draws(of: np.ndarray, hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """SAMPLES consistent weighted samples of every text (improved scheme, gamma variates).

    For each run and draw, random numbers that depend on the run alone turn its
    weight into a size on a grid; the run with the smallest value is drawn,
    together with its grid step.
    """
    firsts = np.flatnonzero(np.diff(of, prepend=-1))
    logs = np.log(weights)
    out = np.empty((len(firsts), SAMPLES), np.int32)
    for k, multiplier in enumerate(MULTIPLIERS):
        bits = hashes * multiplier
        bits ^= bits >> np.uint64(29)
        scale = SCALES[bits >> np.uint64(48)]
        shift = (bits & np.uint64(0xFFFF)).astype(np.float32) / np.float32(65536)
        step = np.floor(logs / scale + shift)
        value = LOG_SIZES[(bits >> np.uint64(32)) & np.uint64(0xFFFF)] - scale * (step - shift + 1)
        order = value.view(np.int32)
        order = order ^ ((order >> 31) & 0x7FFFFFFF)
        name = ((bits >> np.uint64(16)) + step.astype(np.int64).view(np.uint64) * np.uint64(BASE)) & np.uint64(0xFFFFFFFF)
        least = np.minimum.reduceat((order.astype(np.int64) << 32) | name.view(np.int64), firsts)
        out[:, k] = (least & 0xFFFFFFFF).astype(np.uint32).view(np.int32)
    return out


def rarest(of: np.ndarray, hashes: np.ndarray, common: np.ndarray) -> pa.Array:
    """Up to RAREST runs of every text, the first in an order that is the same for all texts."""
    place = (common[(hashes % np.uint64(COUNTERS)).astype(np.int64)].astype(np.uint64) << np.uint64(58)) | (hashes >> np.uint64(6))
    order = np.lexsort((place, of))
    first = np.arange(len(of)) - np.searchsorted(of, of) < RAREST
    ends = np.searchsorted(of[first], np.arange(of[-1] + 2))
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(hashes[order][first].view(np.int64)))


def signatures(docs: DataFrame, idf: np.ndarray, common: np.ndarray, id_col: str, text_col: str) -> DataFrame:
    """``id``, ``text_key`` (hash of the text), ``sample``, ``rare`` runs and ``weight`` of all runs of every row."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(2)):
                of, hashes, tf = shingles(block)
                n = block.last - block.first
                weights = weigh(hashes, tf, idf)
                yield pa.record_batch([
                    batch.column(0).slice(block.first, n), batch.column(1).slice(block.first, n),
                    pa.array(list(draws(of, hashes, weights)), pa.list_(pa.int32())), rarest(of, hashes, common),
                    pa.array(np.bincount(of, weights, n).astype(np.float32))],
                    names=["id", "text_key", "sample", "rare", "weight"])

    return docs.select(F.col(id_col).cast("long"), text_key(text_col), text_col).mapInArrow(
        sign, "id long, text_key long, sample array<int>, rare array<long>, weight float")


def text_key(text_col: str):
    return F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))).alias("text_key")


def draws_key(start: int, length: int):
    """Equal for texts whose ``length`` draws from ``start`` on agree."""
    return F.xxhash64(F.lit(start * 100 + length), *[F.get("sample", F.lit((start + i) % SAMPLES)) for i in range(length)])


def low_bits():
    """Half of each draw's bits: enough to tell the draws of two texts apart, and half to shuffle."""
    return F.transform("sample", lambda x: (x.bitwiseAND(0xFFFF) - 0x8000).cast("short"))


def agreeing(pairs: DataFrame, texts: DataFrame, least_agreement: int) -> DataFrame:
    """The pairs ``a``, ``b`` of which enough draws agree, and how many do."""
    side = lambda c: texts.select(F.col("text_key").alias(c), low_bits().alias(f"sample_{c}"))
    same = F.size(F.filter(F.zip_with("sample_a", "sample_b", lambda x, y: x == y), lambda x: x))
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .select("a", "b", same.alias("agree")).where(F.col("agree") >= least_agreement))


def led_pairs(texts: DataFrame) -> DataFrame:
    """``a`` > ``b``: each text with the leader of every band it shares, and ``n``, how many texts share that."""
    keys = F.array(*[draws_key(start, n) for start in range(0, SAMPLES, BAND) for n in PREFIXES])
    keyed = texts.select("text_key", F.explode(keys).alias("key"))
    leaders = keyed.groupBy("key").agg(F.min("text_key").alias("b"), F.count("*").alias("n")).where("n > 1")
    return (keyed.join(leaders, "key").where("text_key > b")
            .groupBy(F.col("text_key").alias("a"), "b").agg(F.max("n").alias("n")))


def with_component(texts: DataFrame, groups: DataFrame) -> DataFrame:
    """Add the ``component`` of every ``text_key``; a text without links is its own."""
    return texts.join(groups.withColumnRenamed("id", "text_key"), "text_key", "left").withColumn(
        "component", F.coalesce("component", "text_key"))


def split_pairs(texts: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """``a`` > ``b``: texts of different ``component`` that share draws, or a rare run, with few other texts.

    Each level looks only at the crowds of the level before.  Texts that are
    still a crowd after the last one are held against a leader, another one for
    each crowd they are in.  Also returns the members of these crowds
    (``text_key``, ``key``, ``n`` and ``start``, the first of the draws they
    share), for ``crowd_pairs``, or None.
    """
    def meeting(keyed: DataFrame) -> DataFrame:
        """The keys that texts of different components share, with ``n`` texts and their ``leader``."""
        return materialize(keyed.groupBy("key").agg(
            F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high"),
            F.min_by("text_key", F.xxhash64("text_key", "key")).alias("leader")).where("low < high").drop("low", "high"), "shared")

    def among_few(keyed: DataFrame, shared: DataFrame) -> DataFrame:
        few = keyed.join(shared.where(F.col("n") <= CROWD), "key", "left_semi").groupBy("key").agg(
            F.collect_list(F.struct("text_key", "component")).alias("texts"))
        return (few.select("texts", F.explode("texts").alias("x")).select("x", F.explode("texts").alias("y"))
                .where("x.text_key > y.text_key and x.component != y.component")
                .select(F.col("x.text_key").alias("a"), F.col("y.text_key").alias("b")))

    rare = texts.select("text_key", "component", F.explode("rare").alias("key"))
    found, crowds, members = [among_few(rare, meeting(rare))], None, None
    for before, length in zip((0, *LEVELS), LEVELS):
        keys = F.array(*[F.struct(draws_key(k, length).alias("key"), (draws_key(k, before) if before else F.lit(0)).alias("wider"),
                                  F.lit(k).alias("start")) for k in range(SAMPLES)])
        keyed = texts.select("text_key", "component", F.explode(keys).alias("k")).select("text_key", "component", "k.*")
        if crowds is not None:
            keyed = materialize(keyed.join(crowds, keyed.wider == crowds.key, "left_semi").drop("wider"), "crowded")
        shared = meeting(keyed)
        found.append(among_few(keyed, shared))
        # Stored alone, the few crowds have a known size, by which Spark decides how to join them.
        crowds = materialize(shared.where(F.col("n") > CROWD).select("key", "leader", "n"), "crowds")
        if crowds.isEmpty():
            break
    else:
        members = materialize(keyed.join(crowds, "key").select("text_key", "key", "n", "start", "leader"), "members")
        found.append(members.where("text_key != leader").select(
            F.greatest("text_key", "leader").alias("a"), F.least("text_key", "leader").alias("b")))
    pairs = found[0]
    for more in found[1:]:
        pairs = pairs.union(more)
    return pairs.distinct(), members


def run_parts(texts: DataFrame, idf: np.ndarray) -> DataFrame:
    """``parts`` of each ``text_key``: the weight of its runs in each of PARTS parts of all runs.

    Runs that no other of ``texts`` has do not count, as they are never in common.
    """
    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                yield batch.column(0).slice(block.first, block.last - block.first), *shingles(block)

    def each_run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, of, hashes, tf in weighed(batches):
            yield pa.record_batch([keys.take(pa.array(of)), pa.array(hashes.view(np.int64)), pa.array(weigh(hashes, tf, idf))],
                                  names=["text_key", "run", "weight"])

    def each_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, of, hashes, tf in weighed(batches):
            part = of * PARTS + (hashes % np.uint64(PARTS)).astype(np.int64)
            parts = np.bincount(part, weigh(hashes, tf, idf), len(keys) * PARTS).astype(np.float32).reshape(-1, PARTS)
            yield pa.record_batch([keys, pa.array(list(parts), pa.list_(pa.float32()))], names=["text_key", "parts"])

    texts = materialize(texts.select("text_key", "text"), "texts")
    alone = texts.mapInArrow(each_run, "text_key long, run long, weight float").groupBy("run").agg(
        F.count("*").alias("n"), F.min("text_key").alias("text_key"), F.min("weight").alias("weight")).where("n = 1")
    alone = alone.groupBy("text_key").agg(F.array(*[
        F.sum(F.when(F.pmod("run", F.lit(PARTS)) == i, F.col("weight")).otherwise(0.0)) for i in range(PARTS)]).alias("alone"))
    left = F.zip_with("parts", "alone", lambda x, y: (x - y).cast("float"))
    return (texts.mapInArrow(each_text, "text_key long, parts array<float>").join(alone, "text_key", "left")
            .select("text_key", F.coalesce(left, "parts").alias("parts")))


def crowd_pairs(members: DataFrame, texts: DataFrame, whole_texts: Callable[[DataFrame], DataFrame], idf: np.ndarray,
                similarity: float, least_agreement: int) -> DataFrame:
    """``a`` > ``b``: all texts of different ``component`` that share a crowd, agree in enough draws and can be similar.

    Two texts have no more in common than the lesser of their weights in every
    part of the runs.  A crowd's texts are dealt into blocks, and every two
    blocks meet in a group of their own.  Texts alike share many crowds; a pair
    is returned only by that of the first draws it shares.
    """
    def divided(keyed: DataFrame) -> DataFrame:
        apart = keyed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
        return materialize(keyed.join(apart, "key", "left_semi"), "divided")

    def similar(common, weights):
        """Whether texts that weigh ``weights`` together can be similar, with room for rounding."""
        return common * (1 + similarity) >= (similarity - 1e-4) * weights

    def compare(met: pa.Table) -> pa.Table:
        column = lambda name: met.column(name).to_numpy()
        lists = lambda name, size: met.column(name).combine_chunks().flatten().to_numpy().reshape(-1, size)
        keys, component, weight, own = map(column, ("text_key", "component", "weight", "own"))
        sample, parts = lists("sample", SAMPLES), lists("parts", PARTS)
        a, b = (np.flatnonzero(own == column(side)) for side in ("low", "high"))
        agree = np.zeros((len(a), len(b)), np.int8)
        low = sample.astype(np.int16)  # As in low_bits().
        for k in range(SAMPLES):
            agree += low[a, k][:, None] == low[b, k]
        apart = component[a][:, None] != component[b]
        if met.column("low")[0] == met.column("high")[0]:
            apart = np.triu(apart)  # A block meets itself: every pair is there in both orders.
        i, j = np.nonzero((agree >= least_agreement) & apart)
        a, b = a[i], b[j]
        common = np.zeros(len(a), np.float32)
        for k in range(PARTS):
            common += np.minimum(parts[a, k], parts[b, k])
        keep = similar(common, weight[a] + weight[b])
        a, b = a[keep], b[keep]
        # Where earlier draws in a row agree, these two have met there, or were compared when few shared them.
        same = sample[a] == sample[b]
        in_a_row = np.logical_and.reduce([np.roll(same, -i, axis=1) for i in range(LEVELS[-1])])
        first = in_a_row.argmax(axis=1) == met.column("start")[0].as_py()
        a, b = keys[a[first]], keys[b[first]]
        return pa.table({"a": np.maximum(a, b), "b": np.minimum(a, b)})

    keyed = divided(members.join(texts.select("text_key", "component", "weight", "sample"), "text_key"))
    keyed = keyed.join(materialize(run_parts(whole_texts(keyed.select("text_key").distinct()), idf), "parts"), "text_key")
    shared = F.aggregate("parts", F.lit(0.0), lambda total, x: total + x)
    # The text most similar to another would consist of the shared runs alone.
    keyed = divided(keyed.where(similar(shared, F.col("weight") + shared)))
    n_blocks = F.ceil(F.col("n") / BLOCK)
    dealt = keyed.withColumn("own", F.pmod("text_key", n_blocks)).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), n_blocks - 1)))
    return (dealt.select("key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                         "start", "own", "text_key", "component", "weight", "sample", "parts")
            .groupBy("key", "low", "high").applyInArrow(compare, "a long, b long").distinct())


def verified(pairs: DataFrame, texts: DataFrame, idf: np.ndarray, similarity: float) -> DataFrame:
    """The pairs whose whole texts reach the weighted Jaccard similarity."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 200):
                part = batch.slice(start, 200)
                sides = []
                for column in (2, 3):
                    found = [(of + block.first, hashes, weigh(hashes, tf, idf))
                             for block in blocks(part.column(column)) for of, hashes, tf in [shingles(block)]]
                    sides.append([np.concatenate(x) for x in zip(*found)])
                (of_a, a, weight_a), (of_b, b, weight_b) = sides
                keys = [mix(h + of.astype(np.uint64) * np.uint64(BASE)) for of, h in ((of_a, a), (of_b, b))]
                _, in_a, in_b = np.intersect1d(*keys, return_indices=True)
                n = len(part)
                shared = np.bincount(of_a[in_a], np.minimum(weight_a[in_a], weight_b[in_b]), n)
                total = np.bincount(of_a, weight_a, n) + np.bincount(of_b, weight_b, n)
                keep = pa.array(shared >= similarity * (total - shared) - 1e-6)
                yield pa.record_batch([part.column(0), part.column(1)], names=["a", "b"]).filter(keep)

    side = lambda c: texts.select(F.col("text_key").alias(c), F.col("text").alias(f"text_{c}"))
    return (pairs.select("a", "b").join(side("a"), "a").join(side("b"), "b")
            .select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long"))


def near_duplicates(docs: DataFrame, similarity: float = 0.8, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """The group of every document: ``id``, ``text_key``, ``group`` and ``group_size``.

    ``group`` is the smallest id among the documents linked, directly or through
    others, by texts of at least ``similarity``.  A document like no other is a
    group of its own.  Equal texts are always together and are compared once;
    null counts as an empty text.  Rows without an id take part, but a group of
    such rows alone has a null name.  Repeated rows are all returned.
    """
    bound_batches(docs.sparkSession)
    idf, common = run_weights(docs, text_col)
    signed = materialize(signatures(docs, idf, common, id_col, text_col), "signatures")
    distinct = materialize(signed.groupBy("text_key").agg(
        F.first("sample").alias("sample"), F.first("rare").alias("rare"), F.first("weight").alias("weight")), "samples")

    def whole_texts(wanted: DataFrame) -> DataFrame:
        return docs.select(text_key(text_col), F.col(text_col).alias("text")).join(
            wanted, "text_key", "left_semi").dropDuplicates(["text_key"])

    def link(pairs: DataFrame) -> DataFrame:
        pairs = materialize(agreeing(pairs, distinct, SAMPLES // 2), "candidates")
        wanted = materialize(pairs.select(F.explode(F.array("a", "b")).alias("text_key")).distinct(), "wanted")
        return materialize(verified(pairs, materialize(whole_texts(wanted), "texts"), idf, similarity), "links")

    # One leader per text decides most links; the rest matter only between groups.
    pairs = materialize(led_pairs(distinct), "pairs")
    links = link(pairs.groupBy("a").agg(F.max_by("b", F.struct("n", -F.col("b"))).alias("b")))
    groups = materialize(connected_components(links), "groups")
    side = lambda c: with_component(pairs.select(F.col(c).alias("text_key"), "a", "b"), groups)
    apart = side("a").select("a", "b", F.col("component").alias("of_a")).join(
        side("b").select("a", "b", F.col("component").alias("of_b")), ["a", "b"]).where("of_a != of_b")
    crowded, members = split_pairs(materialize(with_component(distinct, groups), "grouped"))
    links = links.union(link(apart.select("a", "b").union(crowded).distinct()))
    groups = materialize(connected_components(links), "groups")
    if members is not None:
        links = links.union(link(crowd_pairs(members, with_component(distinct, groups), whole_texts, idf, similarity, SAMPLES // 2)))
        groups = materialize(connected_components(links), "groups")
    named = with_component(signed.select("id", "text_key"), groups)
    sizes = named.groupBy("component").agg(F.min("id").alias("group"), F.count("*").alias("group_size"))
    return named.join(sizes, "component").select("id", "text_key", "group", "group_size")
