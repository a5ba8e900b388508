"""Score how likely a text is to be of good quality, from labelled examples.

Texts are reduced to a few statistics (length, shares of kinds of characters,
repetition).  Random Fourier features turn a Gaussian kernel over them into a
linear problem, whose normal equations are summed over partitions and solved by
ridge regression; isotonic regression maps the result to probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_star.llm.text_blocks import blocks, mix, prefix_hashes, runs, span_hashes

#: Kinds of bytes whose share of a text is a statistic of it.
KINDS = {
    "upper": range(65, 91), "lower": range(97, 123), "digit": range(48, 58), "space": b" \t",
    "line": b"\r\n", "stop": b".,;:'\"-()", "mark": b"!?", "bar": b"|/\\_~", "symbol": b"#$%&*+<=>@[]^`{}",
    "wide": range(128, 256),
}
KIND_OF = np.full(256, len(KINDS))
for number, values in enumerate(KINDS.values()):
    KIND_OF[list(values)] = number
N_STATS = len(KINDS) + 5


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``stats`` (array of N_STATS numbers) of every whole text; null counts as empty."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                n, sizes = block.last - block.first, np.diff(block.bounds)
                owner = np.repeat(np.arange(n), sizes)
                kinds = np.bincount(owner * (len(KINDS) + 1) + KIND_OF[block.data], minlength=n * (len(KINDS) + 1))
                shares = kinds.reshape(n, -1)[:, :-1] / np.maximum(sizes, 1)[:, None]
                starts, ends = runs(block.data > 32, block.bounds)
                words = span_hashes(prefix_hashes(block.data), starts, ends)
                of = np.searchsorted(block.bounds, starts, "right") - 1
                n_words = np.bincount(of, minlength=n)
                different = lambda hashes, text: np.bincount(
                    text[np.unique(mix(hashes + text.astype(np.uint64)), return_index=True)[1]], minlength=n)
                pairs = mix(words[:-1]) + words[1:]
                stats = np.column_stack([
                    shares, np.log1p(sizes), np.log1p(n_words), sizes / np.maximum(n_words, 1) / 10,
                    different(words, of) / np.maximum(n_words, 1),
                    different(pairs, of[:-1]) / np.maximum(n_words, 1)])
                stats[:, -3] = np.minimum(stats[:, -3], 5)
                yield pa.record_batch([batch.column(0).slice(block.first, n),
                                       pa.array(list(stats), pa.list_(pa.float64()))], names=["id", "stats"])

    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(measure, "id long, stats array<double>")


@dataclass
class QualityModel:
    """Standardisation, random features, ridge weights and calibration steps."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    chance: np.ndarray

    def features(self, stats: np.ndarray) -> np.ndarray:
        waves = np.clip((stats - self.mean) / self.scale, -8, 8) @ self.directions + self.phases
        return np.column_stack([np.cos(waves) * np.sqrt(2 / len(self.phases)), np.ones(len(stats))])

    def score(self, stats: np.ndarray) -> np.ndarray:
        return np.interp(self.features(stats) @ self.weights, self.raw, self.chance)


def rising_means(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Isotonic regression: the nearest sequence to ``values`` that never falls."""
    pools: list[list[float]] = []
    for value, size in zip(values, sizes):
        pools.append([value, size, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            v, s, n = pools.pop()
            last = pools[-1]
            pools[-1] = [(last[0] * last[1] + v * s) / (last[1] + s), last[1] + s, last[2] + n]
    return np.repeat([p[0] for p in pools], [int(p[2]) for p in pools])


def stacked(batch: pa.RecordBatch, name: str) -> np.ndarray:
    column = batch.column(batch.schema.get_field_index(name))
    return column.flatten().to_numpy().reshape(len(column), -1)


def fit_quality_model(examples: DataFrame, n_features: int = 192, ridge: float = 1e-4,
                      steps: int = 500, seed: int = 7) -> QualityModel:
    """Fit on all rows of ``examples`` (``stats``, ``label`` 0 or 1); null labels are ignored.

    Each partition adds up its own normal equations, so what is shuffled has a
    fixed size per partition.  Without any example every score is 0.5.
    """
    examples = examples.where("label is not null").select("stats", F.col("label").cast("double").alias("label"))
    at = [F.get("stats", F.lit(i)) for i in range(N_STATS)]
    row = examples.agg(*[F.avg(c) for c in at], *[F.stddev_pop(c) for c in at], F.count("*")).first()
    rng = np.random.default_rng(seed)
    if not row[-1]:
        return QualityModel(np.zeros(N_STATS), np.ones(N_STATS), np.zeros((N_STATS, 1)), np.zeros(1),
                            np.zeros(2), np.array([0.0]), np.array([0.5]))
    model = QualityModel(np.array(row[:N_STATS]), np.maximum(np.array(row[N_STATS:-1]), 1e-3),
                         rng.normal(size=(N_STATS, n_features)) / np.sqrt(N_STATS),
                         rng.uniform(0, 2 * np.pi, n_features), np.zeros(n_features + 1), np.zeros(1), np.zeros(1))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((n_features + 1, n_features + 2))
        for batch in batches:
            x = model.features(stacked(batch, "stats"))
            total += x.T @ np.column_stack([x, batch.column(1).to_numpy()])
        if total.any():
            yield pa.record_batch([pa.array(np.arange(len(total))), pa.array(list(total), pa.list_(pa.float64()))],
                                  names=["line", "sums"])

    lines = (examples.mapInArrow(sums, "line long, sums array<double>")
             .groupBy("line").agg(vector_to_array(Summarizer.sum(array_to_vector("sums"))).alias("sums"))
             .orderBy("line").collect())
    total = np.array([r.sums for r in lines])
    model.weights = np.linalg.solve(total[:, :-1] + ridge * row[-1] * np.eye(len(total)), total[:, -1])

    def raw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bins = np.round(model.features(stacked(batch, "stats")) @ model.weights * steps)
            yield pa.record_batch([pa.array(bins.astype(np.int64)), batch.column(1)], names=["bin", "label"])

    steps_seen = (examples.mapInArrow(raw, "bin long, label double").groupBy("bin")
                  .agg(F.avg("label").alias("mean"), F.count("*").alias("n")).orderBy("bin").collect())
    model.raw = np.array([r.bin for r in steps_seen]) / steps
    model.chance = rising_means(np.array([r["mean"] for r in steps_seen]), np.array([r.n for r in steps_seen]))
    return model


def score_quality(statistics: DataFrame, model: QualityModel) -> DataFrame:
    """``id`` and ``score`` (0 to 1, higher: better) for every row of ``text_statistics``."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield pa.record_batch([batch.column(0), pa.array(model.score(stacked(batch, "stats")))],
                                      names=["id", "score"])

    return statistics.select("id", "stats").mapInArrow(score, "id long, score double")
