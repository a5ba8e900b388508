"""Find benchmark passages in training documents with a positional inverted index.

The index is cut into segments of whole documents.  A segment is one row: for
each term the word numbers where it occurs.  Segments are built where the
documents are read, stored as Parquet, and searched independently, so no
posting list ever spans tasks and a frequent word is spread like the text.

A phrase is found by taking the postings of its rarest term, moved back by the
term's place in the phrase, and keeping the starts where every further term
(in order of rarity) also has a posting at its own place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_star.llm.text_blocks import Block, blocks, prefix_hashes, runs, span_hashes
from retail_star.session import materialize

#: Byte classes: digits, letters and everything outside ASCII make words; A-Z are lower-cased.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IN_WORD = np.zeros(256, bool)
IN_WORD[48:58] = IN_WORD[97:123] = IN_WORD[128:] = True

INDEX_SCHEMA = ("segment long, ids array<long>, firsts array<int>, n_words array<int>, "
                "terms array<long>, counts array<int>, places array<int>")


def word_hashes(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """A hash for every word of a block, and each text's first word as an index into them."""
    lower = LOWER[block.data]
    starts, ends = runs(IN_WORD[lower], block.bounds)
    hashes = span_hashes(prefix_hashes(lower), starts, ends).view(np.int64)
    return hashes, np.searchsorted(starts, block.bounds)


def build_index(docs: DataFrame, vocabulary: np.ndarray | None = None, gap: int = 32,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Postings of every text, as rows of ``INDEX_SCHEMA``.

    ``vocabulary`` (sorted term hashes) leaves out terms that nobody will ask
    for.  Texts are ``gap`` places apart, so no phrase or neighbourhood shorter
    than that runs from one text into the next.  Null texts have no words.
    """
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment = TaskContext.get().partitionId() << 32
        for batch in batches:
            for block in blocks(batch.column(1), 1 << 20):
                terms, cuts = word_hashes(block)
                n_words = np.diff(cuts)
                firsts = cuts[:-1] + gap * np.arange(len(n_words))
                places = np.arange(len(terms)) + gap * np.repeat(np.arange(len(n_words)), n_words)
                if vocabulary is not None:
                    asked = is_member(terms, vocabulary)
                    terms, places = terms[asked], places[asked]
                order = np.argsort(terms, kind="stable")
                terms, counts = np.unique(terms, return_counts=True)
                ids = batch.column(0).slice(block.first, block.last - block.first)
                row = [[segment], [ids.to_pylist()], [firsts], [n_words], [terms], [counts], [places[order]]]
                kinds = [pa.int64(), *map(pa.list_, (pa.int64(), pa.int32(), pa.int32(), pa.int64(),
                                                     pa.int32(), pa.int32()))]
                yield pa.record_batch([pa.array(x, t) for x, t in zip(row, kinds)],
                                      names=["segment", "ids", "firsts", "n_words", "terms", "counts", "places"])
                segment += 1

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(index, INDEX_SCHEMA)


def is_member(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Which values occur in a sorted array."""
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def phrases(texts: list[str | None], window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every run of ``window`` words of each text (a shorter text is one run).

    Returns the runs' term hashes (0 beyond a short run), lengths and text numbers.
    """
    terms, lengths, owners = [], [], []
    for block in blocks(pa.array(texts, pa.large_string())):
        hashes, cuts = word_hashes(block)
        for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
            if b == a:
                continue
            n = min(window, b - a)
            own = np.lib.stride_tricks.sliding_window_view(hashes[a:b], n)
            terms.append(np.pad(own, ((0, 0), (0, window - n))))
            lengths.append(np.full(len(own), n))
            owners.append(np.full(len(own), block.first + i))
    if not terms:
        return np.zeros((0, window), np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(terms), np.concatenate(lengths), np.concatenate(owners)


def search(index: DataFrame, texts: list[str | None], names: list[str], frequency: dict[int, int],
           window: int, slop: int) -> DataFrame:
    """Search one bounded list of benchmark texts in every segment.

    Returns per document its words inside an exact phrase (``hits``, word
    numbers), the names of the texts they came from (``items``) and of those
    whose three rarest terms lie within ``slop`` words of each other (``near``).
    """
    terms, lengths, owners = phrases(texts, window)
    common = np.array([[frequency.get(t, 0) for t in row] for row in terms.tolist()]).reshape(terms.shape)
    common[np.arange(window) >= lengths[:, None]] = np.iinfo(np.int64).max
    rarest = np.argsort(common, axis=1, kind="stable")

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                segment, ids, firsts, n_words, known, counts, places = (
                    c[row].as_py() if i == 0 else c[row].values for i, c in enumerate(batch.columns))
                firsts, n_words, known, counts, places = (
                    x.to_numpy() for x in (firsts, n_words, known, counts, places))
                edges = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
                postings = (np.repeat(np.arange(len(known)), counts) << 32) + places
                absent = len(known)
                rank = np.where(is_member(terms.ravel(), known), np.searchsorted(known, terms.ravel()),
                                absent).reshape(terms.shape)
                present = (rank < absent) | (np.arange(window) >= lengths[:, None])
                # Reworded copies may lack any word but the three rarest.
                possible = np.flatnonzero(np.take_along_axis(present, rarest[:, :3], axis=1).all(axis=1))
                lead = rarest[possible, 0]
                size = counts[rank[possible, lead]] if len(possible) else np.zeros(0, np.int64)
                phrase = np.repeat(possible, size)
                begin = np.repeat(edges[rank[possible, lead]] - np.cumsum(size) + size, size)
                lead_at = places[begin + np.arange(len(phrase))] if len(phrase) else np.zeros(0, np.int64)
                lead_at = lead_at.astype(np.int64)
                close, start = np.ones(len(phrase), bool), lead_at - np.repeat(lead, size)
                for step in (1, 2):
                    at = rarest[phrase, step] if window > step else np.zeros(len(phrase), np.int64)
                    wanted = rank[phrase, at] << 32
                    low = np.searchsorted(postings, wanted + np.maximum(lead_at - slop, 0))
                    found = low < len(postings)
                    found[found] = postings[low[found]] <= (wanted + lead_at + slop)[found]
                    close &= found | (step >= lengths[phrase])
                near, near_at = owners[phrase[close]], lead_at[close]
                whole = present.all(axis=1)[phrase]
                phrase, start = phrase[whole], start[whole]
                for step in range(1, window):
                    at = rarest[phrase, step]
                    fits = (step >= lengths[phrase]) | is_member((rank[phrase, at] << 32) + start + at, postings)
                    phrase, start = phrase[fits], start[fits]
                hit = np.zeros((int(firsts[-1]) + int(n_words[-1]) if len(firsts) else 0) + 1, np.int32)
                np.add.at(hit, start, 1)
                np.add.at(hit, start + lengths[phrase], -1)
                hit = np.flatnonzero(np.cumsum(hit) > 0)
                yield describe(segment, ids, firsts, n_words, hit, (start, owners[phrase]), (near_at, near), names)

    schema = ("segment long, ordinal int, id long, n_words long, hits array<int>, items array<string>, "
              "near array<string>")
    return index.mapInArrow(look, schema)


def describe(segment: int, ids: pa.Array, firsts: np.ndarray, n_words: np.ndarray, hit: np.ndarray,
             exact: tuple, near: tuple, names: list[str]) -> pa.RecordBatch:
    """One row per document of a segment from the places that matched."""
    n = len(firsts)
    of = lambda places: np.searchsorted(firsts, places, "right") - 1
    # An empty document shares no place with its successor: texts are apart by the gap.
    hits, items, close = ([[] for _ in range(n)] for _ in range(3))
    for doc, place in zip(of(hit).tolist(), hit.tolist()):
        hits[doc].append(place - int(firsts[doc]))
    for into, (places, texts) in ((items, exact), (close, near)):
        for doc, text in set(zip(of(places).tolist(), texts.tolist())):
            if names[text] is not None:
                into[doc].append(names[text])
    return pa.record_batch([
        pa.array(np.full(n, segment)), pa.array(np.arange(n, dtype=np.int32)), ids.cast(pa.int64()),
        pa.array(n_words.astype(np.int64)), pa.array(hits, pa.list_(pa.int32())),
        pa.array(items, pa.list_(pa.string())), pa.array(close, pa.list_(pa.string()))],
        names=["segment", "ordinal", "id", "n_words", "hits", "items", "near"])


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 20,
                      items_at_once: int = 50_000, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Where documents repeat passages of benchmark texts.

    A passage is ``window`` consecutive words of a benchmark text, or the whole
    text if it is shorter.  Words are runs of digits, letters and non-ASCII
    characters, A-Z lower-cased.  Returns one row per document row: ``id``,
    ``n_words``, ``hits`` (numbers of the words inside a passage), ``items``
    (ids of the benchmark texts they come from) and ``near`` (ids of texts whose
    rarest terms occur within ``slop`` words of each other, reworded copies
    among them).

    Null or wordless texts have no words and no hits; a benchmark text without
    an id marks words but is not listed; repeated rows are each reported.  The
    benchmark is searched in blocks of ``items_at_once`` texts, whatever its
    size; each task holds one block and one segment.
    """
    benchmark = materialize(benchmark.select(
        F.col("item_id").cast("string").alias("name"), F.col("text").alias("words"),
        F.pmod(F.xxhash64("text"), F.lit(1 << 20)).alias("part")), "benchmark")
    n_blocks = benchmark.count() // items_at_once + 1
    block = lambda i: benchmark.where(F.col("part") % n_blocks == i).orderBy("name", "words").collect()
    vocabulary = np.unique(np.concatenate(
        [np.unique(phrases([r.words for r in block(i)], 1)[0]) for i in range(n_blocks)]))
    index = materialize(build_index(docs, vocabulary, max(window, slop) + 1, id_col, text_col), "postings")
    frequency = {r.term: r.n for r in (
        index.select(F.explode(F.arrays_zip("terms", "counts")).alias("t"))
        .groupBy(F.col("t.terms").alias("term")).agg(F.sum("t.counts").alias("n")).collect())}
    found = None
    for i in range(n_blocks):
        rows = block(i)
        part = search(index, [r.words for r in rows], [r.name for r in rows], frequency, window, slop)
        found = part if found is None else found.union(part)
    union = lambda c: F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c)
    return (found.groupBy("segment", "ordinal")
            .agg(F.first("id").alias("id"), F.first("n_words").alias("n_words"),
                 union("hits"), union("items"), union("near"))
            .drop("segment", "ordinal"))
