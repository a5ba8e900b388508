"""Count the words of all documents."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Only A-Z are lower-cased.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
#: Distinct words that a task holds before it passes their counts on.
HELD = 200_000


def word_counts(docs: DataFrame, least_letters: int = 7, least_count: int = 2, text_col: str = "text") -> DataFrame:
    """``word`` and ``n`` of all words of at least ``least_letters`` that occur ``least_count`` times.

    A word is a whole run of Latin letters, accented ones included.  Null texts have none.
    """
    word = re.compile(f"[A-Za-z\u00C0-\u00FF]{{{least_letters},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()

        def passed_on() -> pa.RecordBatch:
            out = pa.record_batch([pa.array(list(held), pa.string()), pa.array(list(held.values()), pa.int64())], names=["word", "n"])
            held.clear()
            return out

        for batch in batches:
            for text in batch.column(0):
                if text.is_valid:
                    held.update(word.findall(text.as_py().encode().translate(LOWER).decode()))
                if len(held) >= HELD:
                    yield passed_on()
        yield passed_on()

    return (docs.select(text_col).mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count))
