"""Store the token ids of documents in entropy-coded files and read them back.

A file holds segments of whole documents in order of their ids.  Each segment
has one table of token frequencies and several blocks coded with it by a range
asymmetric numeral system.  A block is coded in many interleaved lanes at once;
their last states are the checkpoint from which the block is decoded without
any other, and a checksum of its ids is verified.  The container is Parquet,
so Spark splits, skips and recovers the files as any other table.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from string import punctuation
from struct import pack
from unicodedata import is_normalized
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Frequencies add up to 2**BITS; a lane's state stays from LOW to below LOW * 2**32.
BITS = 20
LOW = np.uint64(1 << 31)
HALF = np.uint64(32)
LANES = 1024
#: Tokens after which a block or a segment ends with the document it is in.
BLOCK_TOKENS, SEGMENT_TOKENS = 1 << 18, 1 << 21
#: A reader holds the segments of one file at a time.
SEGMENTS_PER_FILE = 8

#: Marks that, behind letters, are always tokens of their own; an apostrophe can begin an ending.
MARKS = punctuation.replace("'", "")

BLOCK_TYPE = pa.struct([("lengths", pa.list_(pa.int64())), ("checkpoint", pa.binary()), ("words", pa.binary()),
                        ("checksum", pa.int64())])
SEGMENT_SCHEMA = pa.schema([("part", pa.int64()), ("first_token", pa.int64()), ("n_tokens", pa.int64()),
                            ("ids", pa.list_(pa.int64())), ("tokens", pa.binary()), ("frequencies", pa.binary()),
                            ("blocks", pa.list_(BLOCK_TYPE))])
SEGMENT = ("part long, first_token long, n_tokens long, ids array<long>, tokens binary, frequencies binary, "
           "blocks array<struct<lengths: array<long>, checkpoint: binary, words: binary, checksum: long>>")


class WordIds(dict):
    """Token ids, as little-endian 32-bit integers, of stretches without spaces.

    For tokenizers that drop white space and never join letters with the mark
    behind them.  Each stretch is encoded when first met and remembered; when
    ``remember`` are held, those not met since the last time go.
    """

    def __init__(self, tokenizer: Tokenizer, remember: int = 250_000) -> None:
        super().__init__()
        self.tokenizer, self.model, self.remember = tokenizer, tokenizer.model, remember
        self.earlier: dict[str, bytes] = {}
        normal = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        self.lower = normal("Q") == "q"
        # Then the steps before the model leave a word of plain letters as it is.
        self.plain = normal("qz") == "qz" and [t for t, _ in tokenizer.pre_tokenizer.pre_tokenize_str("qz")] == ["qz"]
        self.normal, self.letters = normal, {}

    def __missing__(self, stretch: str) -> bytes:
        if len(self) >= self.remember:
            self.earlier = dict(self)
            self.clear()
        ids = self.earlier.get(stretch)
        if ids is None:
            ids = self.encoded(stretch)
        if len(stretch) <= 64:
            self[stretch] = ids
        return ids

    def letter(self, letter: str) -> str | None:
        """How the model is given a letter inside a word, or None if it would part the word."""
        if letter not in self.letters:
            pieces = self.tokenizer.pre_tokenizer.pre_tokenize_str(self.normal("q" + letter))
            self.letters[letter] = pieces[0][0][1:] if len(pieces) == 1 else None
        return self.letters[letter]

    def encoded(self, stretch: str) -> bytes:
        word = stretch.rstrip(MARKS)
        if len(word) < len(stretch) and word.isalpha() and self.letter(word[-1]) is not None:
            return self[word] + self[stretch[len(word):]]
        simple = stretch.isascii() and stretch.isalpha()
        if simple and self.lower and not stretch.islower():
            return self[stretch.lower()]
        if simple and self.plain:
            ids = [token.id for token in self.model.tokenize(stretch)]
        elif self.plain and stretch.isalpha() and is_normalized("NFKC", stretch) and None not in (
                letters := [self.letter(x) for x in stretch]):
            ids = [token.id for token in self.model.tokenize("".join(letters))]
        else:
            ids = self.tokenizer.encode(stretch, add_special_tokens=False).ids
        return pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=2)
def word_ids(tokenizer: str) -> WordIds:
    """One memory for all tasks of a Python worker."""
    return WordIds(Tokenizer.from_str(tokenizer))


def frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale counts above 0 to sum to 2**BITS, each at least 1."""
    out = 1 + counts * ((1 << BITS) - len(counts)) // max(1, counts.sum())
    out[np.argmax(out)] += (1 << BITS) - out.sum()
    return out


def encode_block(symbols: np.ndarray, freq: np.ndarray) -> tuple[bytes, bytes]:
    """Checkpoint (states) and words of places in the frequency table."""
    freq = freq.astype(np.uint64)
    below = np.cumsum(freq) - freq
    states = np.full(max(1, min(LANES, len(symbols) // 256)), LOW)
    words = []
    for start in reversed(range(0, len(symbols), len(states))):
        part = symbols[start:start + len(states)]
        f, x = freq[part], states[:len(part)]
        full = x >= f << np.uint64(63 - BITS)
        words.append(x[full].astype("<u4"))
        x = np.where(full, x >> HALF, x)
        times = x // f
        states[:len(part)] = (times << np.uint64(BITS)) + (x - times * f) + below[part]
    return states.astype("<u8").tobytes(), b"".join(reversed([w.tobytes() for w in words]))


def decode_block(checkpoint: bytes, words: bytes, n: int, freq: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """The ``n`` places in the frequency table; ``slots`` repeats each place as often as its frequency."""
    freq = freq.astype(np.uint64)
    below = np.cumsum(freq) - freq
    states, words = np.frombuffer(checkpoint, "<u8").copy(), np.frombuffer(words, "<u4")
    out, at = np.empty(n, np.int64), 0
    for start in range(0, n, len(states)):
        x = states[:min(len(states), n - start)]
        slot = x & np.uint64((1 << BITS) - 1)
        part = slots[slot]
        out[start:start + len(part)] = part
        x = freq[part] * (x >> np.uint64(BITS)) + slot - below[part]
        empty = np.flatnonzero(x < LOW)
        x[empty] = (x[empty] << HALF) | words[at:at + len(empty)]
        at += len(empty)
        states[:len(part)] = x
    return out


def encode_segment(ids: list, coded: list[bytes], part: int, first_token: int) -> dict:
    """A row of SEGMENT_SCHEMA for whole documents with their token ids."""
    lengths = np.array([len(x) // 4 for x in coded])
    tokens = np.frombuffer(b"".join(coded), "<u4")
    counts = np.bincount(tokens)
    used = np.flatnonzero(counts)
    freq = frequencies(counts[used])
    place = np.zeros(len(counts), np.int32)
    place[used] = np.arange(len(used))
    ends, blocks, first = np.cumsum(lengths), [], 0
    while first < len(ids):
        begin = ends[first] - lengths[first]
        last = min(len(ids), int(np.searchsorted(ends, begin + BLOCK_TOKENS)) + 1)
        own = tokens[begin:ends[last - 1]]
        checkpoint, words = encode_block(place[own], freq)
        blocks.append({"lengths": lengths[first:last], "checkpoint": checkpoint, "words": words, "checksum": crc32(own)})
        first = last
    return {"part": part, "first_token": first_token, "n_tokens": len(tokens), "ids": ids,
            "tokens": used.astype("<u4").tobytes(), "frequencies": freq.astype("<u4").tobytes(), "blocks": blocks}


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text") -> None:
    """Encode the whole texts of ``docs`` and write them to the new folder ``path`` in order of their ids.

    ``tokenizer`` is the content of a tokenizer's JSON file.  Every document ends
    with ``end_id``; null counts as an empty text.  Documents without an id come last.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end, part = word_ids(tokenizer), np.array([end_id], "<u4").tobytes(), TaskContext.get().partitionId()
        ids, coded, held, before = [], [], 0, 0

        def segment() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([encode_segment(ids, coded, part, before)], SEGMENT_SCHEMA)

        for batch in batches:
            for key, text in zip(batch.column(0), batch.column(1)):
                ids.append(key.as_py())
                coded.append(words.encode(text.as_py() or "") + end)
                held += len(coded[-1]) // 4
                if held >= SEGMENT_TOKENS:
                    yield segment()
                    ids, coded, held, before = [], [], 0, before + held
        if ids:
            yield segment()

    order = F.col(id_col).asc_nulls_last()
    (docs.select(F.col(id_col).cast("long"), text_col).repartitionByRange(order).sortWithinPartitions(order)
     .mapInArrow(encode, SEGMENT).write.option("maxRecordsPerFile", SEGMENTS_PER_FILE).parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Each document: ``id``, ``start`` (tokens of all documents before it) and ``tokens``, little-endian 32-bit ids.

    A block whose ids do not match its checksum fails the job.
    """
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                part, start, ids, tokens, freq, blocks = (column[row] for column in batch.columns)
                part, start, ids = part.as_py(), start.as_py(), ids.values
                tokens, freq = (np.frombuffer(x.as_py(), "<u4") for x in (tokens, freq))
                slots = np.repeat(np.arange(len(freq), dtype=np.int32), freq)
                first = 0
                for block in blocks:
                    lengths = block["lengths"].values.to_numpy()
                    places = decode_block(block["checkpoint"].as_py(), block["words"].as_py(), lengths.sum(), freq, slots)
                    found = tokens[places]
                    if crc32(found) != block["checksum"].as_py():
                        raise ValueError(f"damaged block of documents from token {start} of part {part} in {path}")
                    ends = np.cumsum(lengths)
                    offsets = pa.py_buffer(np.concatenate([[0], ends * 4]).astype(np.int64))
                    data = pa.Array.from_buffers(pa.large_binary(), len(lengths), [None, offsets, pa.py_buffer(found)])
                    yield pa.record_batch([pa.array(np.full(len(lengths), part)), pa.array(start + ends - lengths),
                                           ids.slice(first, len(lengths)), data.cast(pa.binary())],
                                          names=["part", "start", "id", "tokens"])
                    first, start = first + len(lengths), start + int(ends[-1])

    stored = spark.read.parquet(path)
    # One row per written partition, so a single running sum is enough.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = stored.groupBy("part").agg(F.sum("n_tokens").alias("size")).select(
        "part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("earlier"))
    found = stored.select("part", "first_token", "ids", "tokens", "frequencies", "blocks").mapInArrow(
        decode, "part long, start long, id long, tokens binary")
    return found.join(F.broadcast(parts), "part").select("id", (F.col("start") + F.col("earlier")).alias("start"), "tokens")
