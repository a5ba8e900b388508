"""Rank all documents for a set of query texts by the terms they share.

Scores weigh each term by its rarity and by how often a document holds it for
its length.  Documents become tiles of term impacts and queries tiles of term
counts, multiplied as dense matrices.  All impacts are whole numbers and no
partial sum reaches 2**53, so float64 products are exact and ties are real.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_star.llm.text_blocks import blocks, prefix_hashes, runs, span_hashes
from retail_star.operators.sequence import with_sequence
from retail_star.session import materialize

#: Queries sent to the tasks at once; each further set of them reads the documents again.
QUERIES_AT_ONCE = 1024
#: Sizes of a tile: queries that share a compact vocabulary, its terms, and documents.
TILE_QUERIES, TILE_TERMS, TILE_DOCS = 256, 1 << 14, 256

EXACT = 1 << 53
#: An impact is a term's weight times a share of this.
SCALE = 1_000_000

#: A-Z become lower-case; other bytes that end a term become 0.
TERM_BYTES = np.arange(256, dtype=np.uint8)
TERM_BYTES[65:91] += 32
TERM_BYTES[[*range(48), *range(58, 65), *range(91, 97), *range(123, 128)]] = 0


def terms(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """First and last row of a block, then the row in the block and the hash of each of its terms."""
    for block in blocks(column):
        data = TERM_BYTES[block.data]
        starts, ends = runs(data > 0, block.bounds)
        of = np.searchsorted(block.bounds, starts, "right") - 1
        yield block.first, block.last, of, span_hashes(prefix_hashes(data), starts, ends)


@dataclass
class Tile:
    """Queries ``first`` and following, counted over a vocabulary of their own.

    ``terms`` are its places in the whole vocabulary, and ``term_of`` names the
    one that each column of ``counts`` belongs to.  A slice of columns can be
    summed exactly.
    """

    first: int
    terms: np.ndarray
    term_of: np.ndarray
    counts: np.ndarray
    slices: list[slice]


def query_tile(first: int, of: np.ndarray, term: np.ndarray, n: int, weights: np.ndarray) -> Tile:
    """The tile of ``n`` queries; ``of`` and ``term`` name the query and place of each term."""
    places, at = np.unique(term, return_inverse=True)
    counts = np.zeros((n, len(places)), np.int64)
    np.add.at(counts, (of, at), 1)
    # A term repeated so often that it alone could pass the bound is spread over several columns.
    largest = weights[places] * SCALE
    parts = counts.max(axis=0, initial=0) * largest // (EXACT // 4) + 1
    nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    share, rest = np.divmod(np.repeat(counts, parts, axis=1), np.repeat(parts, parts))
    counts = share + (nth < rest)
    cuts, total = [0], 0
    for column, most in enumerate((counts.max(axis=0, initial=0) * np.repeat(largest, parts)).tolist()):
        if total + most >= EXACT or column - cuts[-1] == TILE_TERMS:
            cuts.append(column)
            total = 0
        total += most
    return Tile(first, places, np.repeat(np.arange(len(places)), parts), counts.astype(np.float64),
                [slice(a, b) for a, b in zip(cuts, [*cuts[1:], len(counts.T)])])


def query_tiles(of: np.ndarray, term: np.ndarray, n: int, weights: np.ndarray) -> list[Tile]:
    """Tiles of queries in order, each of few queries and, unless one query has more, few terms."""
    tiles, first, ends = [], 0, np.searchsorted(of, np.arange(n + 1))
    while first < n:
        last = int(np.searchsorted(ends, ends[first] + TILE_TERMS, "right")) - 1
        last = min(n, first + TILE_QUERIES, max(last, first + 1))
        inside = slice(ends[first], ends[last])
        tiles.append(query_tile(first, of[inside] - first, term[inside], last - first, weights))
        first = last
    return tiles


def scores(tile: Tile, term: np.ndarray, of: np.ndarray, impact: np.ndarray, n: int) -> np.ndarray:
    """Exact sums (queries x ``n`` documents) of the impacts of ``term`` in document ``of``."""
    out = np.zeros((len(tile.counts), n), np.int64)
    if not len(tile.terms):
        return out
    at = np.minimum(np.searchsorted(tile.terms, term), len(tile.terms) - 1)
    known = tile.terms[at] == term
    at, of, impact = at[known], of[known], impact[known]
    for part in tile.slices:
        terms = tile.term_of[part]
        inside = (at >= terms[0]) & (at <= terms[-1])
        dense = np.zeros((terms[-1] - terms[0] + 1, n))
        dense[at[inside] - terms[0], of[inside]] = impact[inside]
        if len(dense) < len(terms):
            dense = dense[terms - terms[0]]
        out += (tile.counts[:, part] @ dense).astype(np.int64)
    return out


def postings(docs: DataFrame, vocabulary: np.ndarray, id_col: str, text_col: str) -> DataFrame:
    """Of each document: ``id``, ``size`` (all its terms), and the places and counts of terms in ``vocabulary``."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, of, hashes in terms(batch.column(1)):
                n, size = last - first, np.bincount(of, minlength=last - first)
                at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                known = vocabulary[at] == hashes
                keys, tf = np.unique(of[known] * len(vocabulary) + at[known], return_counts=True)
                offsets = pa.array(np.searchsorted(keys, np.arange(n + 1) * len(vocabulary)).astype(np.int32))
                lists = [pa.ListArray.from_arrays(offsets, pa.array(x.astype(np.int32)))
                         for x in (keys % len(vocabulary), tf)]
                yield pa.record_batch([batch.column(0).slice(first, n), pa.array(size), *lists],
                                      names=["id", "size", "term", "tf"])

    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(
        find, "id long, size long, term array<int>, tf array<int>")


def document_counts(found: DataFrame, n_terms: int) -> np.ndarray:
    """How many documents hold each term of the vocabulary."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(n_terms, np.int64)
        for batch in batches:
            held += np.bincount(batch.column(0).flatten().to_numpy(), minlength=n_terms)
        at = np.flatnonzero(held)
        yield pa.record_batch([pa.array(at), pa.array(held[at])], names=["term", "n"])

    out = np.zeros(n_terms, np.int64)
    for row in found.select("term").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).toArrow().to_batches():
        out[row.column(0).to_numpy()] = row.column(1).to_numpy()
    return out


def best_of(pool: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` best rows (query, score, without id, id) per query: highest score, then smallest id."""
    pool = pool[:, np.lexsort((pool[3], pool[2], -pool[1], pool[0]))]
    place = np.arange(pool.shape[1]) - np.searchsorted(pool[0], pool[0])
    return pool[:, place < k]


def best_documents(found: DataFrame, tiles: list[Tile], weights: np.ndarray, n_queries: int,
                   n_docs: int, n_words: int, k: int) -> DataFrame:
    """The ``k`` best documents of every query in each partition: ``query``, ``id``, ``score``."""
    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pool, least = np.zeros((4, 0), np.int64), np.ones(n_queries, np.int64)
        for batch in batches:
            for start in range(0, len(batch), TILE_DOCS):
                part = batch.slice(start, TILE_DOCS)
                ids, size = part.column(0), part.column(1).to_numpy()
                term, tf = (part.column(c).flatten().to_numpy().astype(np.int64) for c in (2, 3))
                of = np.repeat(np.arange(len(part)), part.column(2).value_lengths().to_numpy())
                length = 75 + (25 * size * n_docs) // max(n_words, 1)
                impact = weights[term] * ((1000 * SCALE * tf) // (1000 * tf + 12 * length[of]))
                unnamed, ids = ids.is_null().to_numpy(zero_copy_only=False), ids.fill_null(0).to_numpy()
                new = [pool]
                for tile in tiles:
                    found = scores(tile, term, of, impact, len(part))
                    query, doc = np.nonzero(found >= least[tile.first:tile.first + len(found), None])
                    new.append(np.stack([query + tile.first, found[query, doc], unnamed[doc], ids[doc]]))
                pool = best_of(np.concatenate(new, axis=1), k)
                # A later document has to reach the last place, where a smaller id still wins a tie.
                query, count = np.unique(pool[0], return_counts=True)
                full = count == k
                least[query[full]] = pool[1][np.cumsum(count)[full] - 1]
        yield pa.record_batch([pa.array(pool[0]), pa.array(pool[3], mask=pool[2] > 0), pa.array(pool[1])],
                              names=["query", "id", "score"])

    return found.where("size(term) > 0").mapInArrow(rank, "query long, id long, score long")


def ranked_search(docs: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "doc_id",
                  text_col: str = "text", query_id: str = "item_id", query_text: str = "text") -> DataFrame:
    """The ``k`` best documents of each query row: ``query_id``, ``rank`` from 1, ``id`` and ``score``.

    Terms are runs of letters, digits and characters outside ASCII, with A-Z
    lower-cased.  Only documents that share a term of some weight are returned;
    equal scores are ranked by id, rows without an id last.  A null text has no
    terms.  Repeated rows, of queries or documents, each count.
    """
    asked = queries.select(F.col(query_id).alias("query_id"), F.col(query_text).alias("query_text"))
    asked = materialize(with_sequence(asked, ["query_id", "query_text"], "query", start=0), "queries")
    results = []
    for first in range(0, max(asked.count(), 1), QUERIES_AT_ONCE):
        texts = asked.where(F.col("query").between(first, first + QUERIES_AT_ONCE - 1)).orderBy("query")
        column = texts.select("query_text").toArrow().column(0).combine_chunks()
        found = [(of + start, hashes) for start, _, of, hashes in terms(column)]
        of = np.concatenate([np.zeros(0, np.int64), *[x for x, _ in found]])
        vocabulary, term = np.unique(np.concatenate([np.zeros(1, np.uint64), *[x for _, x in found]]), return_inverse=True)
        term = term[1:]
        held = materialize(postings(docs, vocabulary, id_col, text_col), "postings")
        n_docs, n_words = held.where("size > 0").agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
        holding = document_counts(held, len(vocabulary))
        weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * holding + 1))).astype(np.int64)
        tiles = query_tiles(of, term, len(column), weights)
        results.append(best_documents(held, tiles, weights, len(column), n_docs, n_words, k)
                       .withColumn("query", F.col("query") + first))
    best = results[0]
    for more in results[1:]:
        best = best.union(more)
    # Every task has sent at most k rows for a query, and Spark keeps k of them before the shuffle.
    order = Window.partitionBy("query").orderBy(F.col("score").desc(), F.col("id").asc_nulls_last())
    best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.join(asked.select("query", "query_id"), "query").select(
        F.col("query_id").alias(query_id), "rank", "id", "score")
