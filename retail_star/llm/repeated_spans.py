"""Remove passages that already occur earlier in a collection.

A passage is any string of LEAST bytes.  Anchors chosen by content decide which
places of the collection have to be compared: every passage contains the
smallest of its hashed ANCHOR-byte strings, and equal passages contain the same
one at the same place.  Anchors with equal surroundings are copies of each
other.  Where surroundings differ, a suffix array over them and its
Burrows-Wheeler transform tell which passages are still equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_star.llm.text_blocks import Block, blocks, prefix_hashes, span_hashes
from retail_star.session import materialize

LEAST, ANCHOR = 100, 32
#: Bytes beside an anchor that can share a passage with it.
REACH = LEAST - ANCHOR
#: Surroundings sorted together; an anchor's own are not separated, unless it has more than CROWD.
CHUNK_BYTES = 1 << 18
CROWD = 1 << 14


def anchors(block: Block) -> tuple[np.ndarray, ...]:
    """Offsets of a block's anchors, their hashes, and where their surroundings start and end.

    The anchor of a passage is its smallest hashed string, the leftmost of equal ones.
    """
    n = len(block.data)
    if n < LEAST:
        return (np.zeros(0, np.int64),) * 4
    prefix = prefix_hashes(block.data)
    at = np.arange(n - ANCHOR + 1)
    hashes = span_hashes(prefix, at, at + ANCHOR)
    # The low bits give way to the offset, so that the smallest value also says where it is.
    low = np.uint64((1 << int(n).bit_length()) - 1)
    least, width = (hashes & ~low) | at.astype(np.uint64), 1
    while width <= REACH:
        step = min(width, REACH + 1 - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    room = np.repeat(block.bounds[1:], np.diff(block.bounds))[:len(least)] - np.arange(len(least)) >= LEAST
    chosen = np.zeros(len(at), bool)
    chosen[(least[room] & low).astype(np.int64)] = True
    found = np.flatnonzero(chosen)
    of = np.searchsorted(block.bounds, found, "right") - 1
    start = np.maximum(found - REACH, block.bounds[of])
    end = np.minimum(found + LEAST, block.bounds[of + 1])
    return found, hashes[found].view(np.int64), start, end


def merged(doc: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join spans of the same document that overlap or touch."""
    order = np.lexsort((start, doc))
    doc, start, end = doc[order], start[order], end[order]
    if not len(doc):
        return doc, start, end
    # Spans of later documents lie beyond all earlier ones once shifted by document.
    shift = np.cumsum(np.concatenate([[0], doc[1:] != doc[:-1]])) * (int(end.max()) + 1)
    reach = np.maximum.accumulate(end + shift)
    new = np.concatenate([[True], (start + shift)[1:] > reach[:-1]])
    new[1:] |= doc[1:] != doc[:-1]
    firsts = np.flatnonzero(new)
    return doc[firsts], start[firsts], np.maximum.reduceat(end, firsts)


def sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Suffix array of ``text`` (small positive integers), ordered by at least LEAST symbols."""
    n, width = len(text), 7
    padded = np.concatenate([text, np.zeros(width, text.dtype)]).astype(np.int64)
    keys = np.zeros(n, np.int64)
    for i in range(width):
        keys = (keys << 9) | padded[i:i + n]
    while True:
        order = np.argsort(keys, kind="stable")
        new = np.concatenate([[0], np.cumsum(keys[order][1:] != keys[order][:-1])])
        if width >= LEAST or new[-1] == n - 1:
            return order
        rank = np.empty(n, np.int64)
        rank[order] = new + 1
        keys = rank * (n + 1)
        keys[:-width] += rank[width:]
        width *= 2


def equal_passages(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffix array, and where along it a new group of passages (equal in LEAST symbols) begins.

    Intervals of suffixes with a common prefix are extended backwards, all of
    one length at a time: a symbol before every suffix of an interval makes, by
    the transform's order, an interval of prefixes one longer.  Neighbours part
    at the length at which their extensions come from different intervals.  It
    ends at LEAST, so longer common prefixes cost nothing.
    """
    n = len(text)
    suffixes = sort_suffixes(text)
    transform = text[suffixes - 1]
    # Place of the suffix that follows each suffix's first symbol: the inverse of extending backwards.
    place = np.empty(n, np.int32)
    place[suffixes] = np.arange(n, dtype=np.int32)
    extended = place[suffixes - 1]
    source = np.empty(n, np.int32)
    source[extended] = np.arange(n, dtype=np.int32)
    symbol = np.empty(n, text.dtype)
    symbol[extended] = transform
    parted = np.concatenate([[True], symbol[1:] != symbol[:-1]])
    open_ = np.flatnonzero(~parted)
    for _ in range(LEAST - 1):
        interval = np.cumsum(parted, dtype=np.int32)
        apart = interval[source[open_ - 1]] != interval[source[open_]]
        if not apart.any():
            break
        parted[open_[apart]] = True
        open_ = open_[~apart]
    return suffixes, parted


def later_passages(texts: list[bytes], docs: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Spans (text, start, end) of ``texts`` covered by passages that occur earlier among them.

    Text i begins at byte ``starts[i]`` of document ``docs[i]``.
    """
    sizes = np.array([len(t) for t in texts])
    begins = np.concatenate([[0], np.cumsum(sizes + 1)])
    joined = np.zeros(begins[-1], np.int16)
    of = np.repeat(np.arange(len(texts)), sizes + 1)
    offset = np.arange(len(joined)) - begins[of]
    inside = offset < sizes[of]
    joined[inside] = np.frombuffer(b"".join(texts), np.uint8).astype(np.int16) + 1
    suffixes, parted = equal_passages(joined)
    order = (np.unique(docs, return_inverse=True)[1][of] << 32) | (starts[of] + offset)
    whole = offset + LEAST <= sizes[of]
    order = np.where(whole, order, np.iinfo(np.int64).max)
    groups = np.flatnonzero(parted)
    first = np.repeat(np.minimum.reduceat(order[suffixes], groups), np.diff(np.append(groups, len(suffixes))))
    later = np.zeros(len(joined), bool)
    later[suffixes] = whole[suffixes] & (order[suffixes] > first)
    found = np.flatnonzero(later)
    if not len(found):
        return
    breaks = np.flatnonzero(np.diff(found) > 1)
    for a, b in zip(found[np.concatenate([[0], breaks + 1])], found[np.append(breaks, len(found) - 1)]):
        yield of[a], int(offset[a]), int(offset[b]) + LEAST


def found_rows(doc: np.ndarray, start: np.ndarray, end: np.ndarray, anchor: np.ndarray | None = None) -> pa.Table:
    """Rows of ``doc, start, end, anchor``; spans to remove have no anchor."""
    return pa.table([pa.array(doc.astype(np.int64)), pa.array(start.astype(np.int32)), pa.array(end.astype(np.int32)),
                     pa.nulls(len(doc), pa.int64()) if anchor is None else pa.array(anchor)],
                    names=["doc", "start", "end", "anchor"])


FOUND = "doc long, start int, end int, anchor long"
#: Anchors of one block that share a part; a block's own copies carry anchor 0.
PLACES = {"anchor": np.int64, "around": np.int64, "doc": np.int64, "start": np.int32, "end": np.int32}
PLACES_SCHEMA = "part int, anchor array<long>, around array<long>, doc array<long>, start array<int>, end array<int>"


def anchor_places(docs: DataFrame, id_col: str, text_col: str, parts: int) -> DataFrame:
    """All anchors, dealt to ``parts`` by their hash, as rows of PLACES_SCHEMA.

    Of equal surroundings in a block of texts only the first is dealt; the
    others are known to be copies, so a passage that fills the collection
    reaches its part once per block.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for block in blocks(batch.column(1), 1 << 19):
                at, anchor, start, end = anchors(block)
                around = span_hashes(prefix_hashes(block.data), start, end).view(np.int64)
                of = np.searchsorted(block.bounds, at, "right") - 1
                doc, begin = ids[block.first + of], block.bounds[of]
                order = np.lexsort((start, doc, around, anchor))
                same = (np.diff(anchor[order]) == 0) & (np.diff(around[order]) == 0)
                copy = np.zeros(len(at), bool)
                copy[order[1:][same]] = True
                long_ = copy & (end - start >= LEAST)
                spans = merged(doc[long_], (start - begin)[long_], (end - begin)[long_])
                own = np.flatnonzero(~copy)
                none = np.zeros(len(spans[0]), np.int64)
                columns = [np.concatenate(x).astype(kind) for kind, x in zip(PLACES.values(), (
                    (anchor[own], none), (around[own], none), (doc[own], spans[0]),
                    ((start - begin)[own], spans[1]), ((end - begin)[own], spans[2])))]
                part = np.concatenate([(anchor[own] >> 7) % parts, spans[0] % parts])
                order = np.argsort(part, kind="stable")
                cuts = np.searchsorted(part[order], np.arange(parts + 1)).astype(np.int32)
                full = np.flatnonzero(np.diff(cuts))
                cuts = pa.array(np.append(cuts[full], cuts[-1]))
                yield pa.record_batch(
                    [pa.array(full.astype(np.int32)),
                     *(pa.ListArray.from_arrays(cuts, pa.array(c[order])) for c in columns)],
                    names=["part", *PLACES])

    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(find, PLACES_SCHEMA)


def compare_surroundings(places: pa.Table) -> pa.Table:
    """Copies among the anchors of one part, and the surroundings that need a closer look.

    Equal surroundings are copies of the first.  An anchor with different
    surroundings may still share passages: the first of each is returned with
    its anchor.
    """
    anchor, around, doc, start, end = (places.column(c).combine_chunks().flatten().to_numpy() for c in PLACES)
    known = anchor == 0
    order = np.lexsort((start, doc, around, anchor))
    order = order[~known[order]]
    anchor_, around_ = anchor[order], around[order]
    new_anchor = np.concatenate([[True], anchor_[1:] != anchor_[:-1]])[:len(order)]
    new = new_anchor | np.concatenate([[True], around_[1:] != around_[:-1]])[:len(order)]
    copy = order[~new]
    copy = np.concatenate([copy[end[copy] - start[copy] >= LEAST], np.flatnonzero(known)])
    kinds = np.bincount(np.cumsum(new_anchor) - 1, new) if len(order) else np.zeros(0)
    unsure = order[new & (np.repeat(kinds, np.diff(np.append(np.flatnonzero(new_anchor), len(order)))) > 1)]
    unsure = unsure[end[unsure] - start[unsure] >= LEAST]
    return pa.concat_tables([found_rows(*merged(doc[copy], start[copy], end[copy])),
                             found_rows(doc[unsure], start[unsure], end[unsure], anchor[unsure])])


def compare_passages(rows: pa.Table) -> pa.Table:
    """Repeated passages among surroundings (``anchor, doc, start, around``), whole anchors at a time."""
    rows = rows.sort_by("anchor")
    anchor, doc, start = (rows.column(c).to_numpy() for c in ("anchor", "doc", "start"))
    texts = rows.column("around").to_pylist()
    filled = np.cumsum([len(t) for t in texts])
    firsts = np.flatnonzero(np.diff(anchor, prepend=anchor[0] - 1)) if len(anchor) else np.zeros(0, int)
    chunks = firsts[np.flatnonzero(np.diff(filled[firsts] // CHUNK_BYTES, prepend=-1))]
    spans: list[tuple[int, int, int]] = []
    for a, b in zip(chunks, np.append(chunks[1:], len(texts))):
        spans += [(doc[a + i], start[a + i] + x, start[a + i] + y)
                  for i, x, y in later_passages(texts[a:b], doc[a:b], start[a:b])]
    columns = np.array(spans, np.int64).reshape(-1, 3).T
    return found_rows(*merged(*columns))


def crowded_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of the passages in surroundings (``anchor, doc, start, around``), and where each occurs first.

    A passage's further places in the same rows are known to be repeats; they
    are joined to spans and have no ``passage``.
    """
    for batch in batches:
        for block in blocks(batch.column(3), CHUNK_BYTES):
            doc, start = (batch.column(i).to_numpy()[block.first:block.last] for i in (1, 2))
            whole = np.maximum(np.diff(block.bounds) - LEAST + 1, 0)
            of = np.repeat(np.arange(len(whole)), whole)
            offset = np.arange(len(of)) - np.repeat(np.cumsum(whole) - whole, whole)
            at = block.bounds[of] + offset
            hashes = span_hashes(prefix_hashes(block.data), at, at + LEAST).view(np.int64)
            doc, start = doc[of], start[of] + offset
            order = np.lexsort((start, doc, hashes))
            changed = lambda x: np.diff(x[order], prepend=~x[order[:1]]) != 0
            new = changed(hashes)
            # A passage with two anchors is in the surroundings of both: one place, not two.
            first, later = order[new], order[~new & (changed(doc) | changed(start))]
            spans = merged(doc[later], start[later], start[later] + LEAST)
            none = pa.nulls(len(spans[0]), pa.int64())
            yield pa.record_batch([
                pa.concat_arrays([pa.array(hashes[first]), none]),
                pa.array(np.concatenate([doc[first], spans[0]]).astype(np.int64)),
                pa.array(np.concatenate([start[first], spans[1]]).astype(np.int32)),
                pa.array(np.concatenate([start[first] + LEAST, spans[2]]).astype(np.int32))],
                names=["passage", "doc", "start", "end"])


def compare_crowds(around: DataFrame) -> DataFrame:
    """Repeated passages among the surroundings of anchors that have too many for one task.

    Each batch of surroundings is reduced to its distinct passages, so a passage
    that all of them share has one place per batch to settle.
    """
    found = materialize(around.mapInArrow(crowded_passages, "passage long, doc long, start int, end int"), "passages")
    places = F.array_sort(F.collect_set(F.struct("doc", "start", "end")))
    later = (found.where("passage is not null").groupBy("passage").agg(places.alias("places"))
             .where(F.size("places") > 1).select(F.explode(F.slice("places", F.lit(2), F.size("places"))).alias("p")))
    return found.where("passage is null").select("doc", "start", "end").union(later.select("p.*"))


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``spans`` (start and end in UTF-8 bytes) of every document with repeats.

    Documents are ordered by id, which must be unique and not null here; see
    ``remove_repeats``.  Spans of one document may overlap.
    """
    parts = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    places = anchor_places(docs, id_col, text_col, parts)
    found = materialize(places.groupBy("part").applyInArrow(compare_surroundings, FOUND), "copies")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple] = []
            for doc, text, wanted in zip(*(batch.column(i) for i in range(3))):
                data = text.as_py().encode()
                out += [(w["anchor"], doc.as_py(), w["start"], data[w["start"]:w["end"]]) for w in wanted.as_py()]
            yield pa.record_batch([pa.array(x, t) for x, t in zip(
                zip(*out) if out else [[]] * 4, (pa.int64(), pa.int64(), pa.int32(), pa.binary()))],
                names=["anchor", "doc", "start", "around"])

    unsure = found.where("anchor is not null")
    # Stored first: once known to be few, the crowded anchors are sent to the surroundings.
    crowds = materialize(unsure.groupBy(F.col("anchor").alias("crowd")).count().where(F.col("count") > CROWD)
                         .select("crowd"), "crowds")
    wanted = (unsure.groupBy("doc")
              .agg(F.collect_list(F.struct("anchor", "start", "end")).alias("wanted")))
    around = (docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text")).join(wanted, "doc")
              .select("doc", "text", "wanted").mapInArrow(cut, "anchor long, doc long, start int, around binary"))
    crowded = None
    if not crowds.isEmpty():
        around = materialize(around, "surroundings")
        crowded = compare_crowds(around.join(crowds, around.anchor == crowds.crowd, "left_semi"))
        around = around.join(crowds, around.anchor == crowds.crowd, "left_anti")
    closer = (around.groupBy(F.pmod(F.shiftright("anchor", 9), F.lit(2 * parts)).alias("part"))
              .applyInArrow(compare_passages, FOUND))
    spans = found.where("anchor is null").union(closer).select("doc", "start", "end")
    return ((spans.union(crowded) if crowded else spans).groupBy(F.col("doc").alias("id"))
            .agg(F.collect_list(F.struct("start", "end")).alias("spans")))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   whole_characters: bool = False) -> DataFrame:
    """Add ``kept`` (bytes), ``n_bytes``, ``n_removed`` and ``n_spans`` to every row of ``docs``.

    Every byte is removed that lies in a string of LEAST bytes which also
    starts earlier: in a document of smaller id, or before in the same one.
    Strings are judged on the texts as given, and never run from one document
    into the next.  Null texts count as empty.  Documents without an id, or
    sharing it with others, have no place in the order: they are kept whole and
    do not count as earlier text.  With ``whole_characters``, a character of
    which some bytes are removed goes as a whole, so that ``kept`` stays UTF-8.
    """
    key = F.col(id_col)
    unplaced = materialize(docs.groupBy(key.alias("id")).count().where("id is null or count > 1").select("id"), "ids")
    placed = docs.where(key.isNotNull()).join(unplaced, key == unplaced.id, "left_anti")
    spans = materialize(repeated_spans(placed, id_col, text_col), "spans")

    def span_of(data: bytes, start: int, end: int) -> tuple[int, int]:
        inside = lambda at: whole_characters and at < len(data) and data[at] & 0xC0 == 0x80
        while inside(start):
            start -= 1
        while inside(end):
            end += 1
        return start, end

    def cut(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, spans_ in columns:
            kept, removed, counts = [], [], []
            for text, found in zip(texts.cast(pa.large_binary()), spans_):
                data, at, n, parts = text.as_py() or b"", 0, 0, []
                end = -1
                for span in sorted(span_of(data, s["start"], s["end"]) for s in found.as_py() or ()):
                    if span[0] > end:
                        parts.append(data[at:span[0]])
                        n += 1
                    end = at = max(end, span[1])
                parts.append(data[at:])
                kept.append(b"".join(parts))
                removed.append(len(data) - len(kept[-1]))
                counts.append(n)
            yield pa.StructArray.from_arrays(
                [pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(counts, pa.int64())],
                names=["kept", "n_removed", "n_spans"])

    cut.__annotations__ = {"columns": Iterator[tuple[pa.Array, pa.Array]], "return": Iterator[pa.Array]}
    # Called deterministic, it would run a second time for a filter on its result.
    shorten = F.arrow_udf(cut, "kept binary, n_removed long, n_spans long").asNondeterministic()
    # Longer than every column of the table, so none of them has this name.
    own = "_" * (1 + max(map(len, docs.columns)))
    found = spans.select(F.col("id").alias(own + "id"), F.col("spans").alias(own + "spans"))
    return (docs.join(found, key == F.col(own + "id"), "left")
            .withColumn(own, shorten(text_col, own + "spans"))
            .withColumns({"n_bytes": F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long"),
                          "kept": F.col(own + ".kept"), "n_removed": F.col(own + ".n_removed"),
                          "n_spans": F.col(own + ".n_spans")})
            .drop(own, own + "id", own + "spans"))
