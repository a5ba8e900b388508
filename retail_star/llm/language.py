"""Identify a text's language: first its family, then the language within the family.

Both levels are decided by one-versus-one linear support vector machines over
the frequencies of letter trigrams, so closely related languages are told apart
by classifiers that see nothing else.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_star.llm.text_blocks import Block, blocks

#: Families of common languages by ISO 639-1 code; any other code is a family of its own.
FAMILIES = {
    "germanic": "da de en is nl no sv", "romance": "ca es fr gl it pt ro",
    "slavic": "bg cs hr pl ru sk sl sr uk", "uralic": "et fi hu", "turkic": "az kk tr uz",
    "semitic": "ar he mt", "indic": "bn gu hi mr ne pa ur",
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}
UNKNOWN = "und"
N_TRIGRAMS = 1 << 12

#: ASCII other than letters separates words; A-Z are already lower-cased.
LETTERS = np.full(256, 32, np.uint64)
LETTERS[97:123] = np.arange(97, 123)
LETTERS[128:] = np.arange(128, 256)


def trigrams(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Hashed trigrams around every letter byte, and the number of the text each is from."""
    letters = LETTERS[block.data]
    before, after = np.roll(letters, 1), np.roll(letters, -1)
    texts = np.diff(block.bounds) > 0
    before[block.bounds[:-1][texts]] = after[block.bounds[1:][texts] - 1] = 32
    codes = (before << np.uint64(16)) | (letters << np.uint64(8)) | after
    hashed = ((codes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(52)).astype(np.int64)
    inside = letters != 32
    owner = np.repeat(np.arange(block.last - block.first), np.diff(block.bounds))
    return hashed[inside], owner[inside]


def fit_svm(x: np.ndarray, y: np.ndarray, ridge: float = 1e-3, rounds: int = 30) -> np.ndarray:
    """Weights of a linear SVM with squared hinge loss; the last column of ``x`` is the constant 1.

    Newton steps: solve least squares on the rows inside the margin until these
    rows no longer change.  Solved over rows, which are fewer than columns.
    """
    kernel, active, weights = x @ x.T, np.ones(len(y), bool), np.zeros(x.shape[1])
    for _ in range(rounds):
        rows = np.flatnonzero(active)
        alpha = np.linalg.solve(kernel[np.ix_(rows, rows)] + ridge * len(y) * np.eye(len(rows)), y[rows])
        weights = alpha @ x[rows]
        now = y * (x @ weights) < 1
        if not now.any() or (now == active).all():
            break
        active = now
    return weights


@dataclass
class LanguageModel:
    """Pairs of class names at each level with one weight row per pair."""

    languages: dict[str, list[str]]
    pairs: list[tuple[str, str, str]]
    weights: np.ndarray

    def choose(self, group: str, names: list[str], margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The class that wins most duels for every text, and how surely (0 to 1)."""
        chance = np.zeros((len(margins), len(names)))
        for k, (own, a, b) in enumerate(self.pairs):
            if own == group:
                win = 1 / (1 + np.exp(-np.clip(4 * margins[:, k], -50, 50)))
                chance[:, names.index(a)] += win
                chance[:, names.index(b)] += 1 - win
        best = chance.argmax(axis=1)
        duels = max(1, len(names) - 1)
        return best, (chance.max(axis=1) / duels if len(names) > 1 else np.ones(len(margins)))

    def predict(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        families = sorted(self.languages)
        family, sure = self.choose("", families, margins)
        names, score = np.empty(len(margins), object), sure.copy()
        for i, group in enumerate(families):
            own = np.flatnonzero(family == i)
            best, within = self.choose(group, self.languages[group], margins[own])
            names[own] = np.array(self.languages[group], object)[best]
            score[own] *= within
        return names, score


def fit_language_model(labelled: DataFrame, per_language: int = 200, id_col: str = "doc_id",
                       text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Train on about ``per_language`` texts of each language, chosen by hash.

    The sample is bounded so that it can be solved in one place; texts are used
    whole, and only their trigram frequencies reach the driver.  Rows without
    text or language are not learned from.
    """
    labelled = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                               F.col(lang_col).alias("lang")).where("lang is not null and text is not null")
    counts = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel({}, [], np.zeros((0, N_TRIGRAMS + 1)))
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, per_language / n)])
    position = F.shiftrightunsigned(F.xxhash64("id", "text"), 11) / F.lit(float(1 << 53))

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(0)):
                grams, owner = trigrams(block)
                n = block.last - block.first
                for i in range(n):
                    own = np.bincount(grams[np.searchsorted(owner, i):np.searchsorted(owner, i + 1)],
                                      minlength=N_TRIGRAMS)
                    yield pa.record_batch([batch.column(1).slice(block.first + i, 1),
                                           pa.array([scaled(own).astype(np.float32).tobytes()])],
                                          names=["lang", "x"])

    sample = (labelled.where(position < share[F.col("lang")]).limit(2 * per_language * len(counts))
              .select(F.lower("text"), "lang").mapInArrow(frequencies, "lang string, x binary").toPandas())
    sample = sample.sort_values(["lang", "x"])
    x = np.hstack([np.frombuffer(b"".join(sample.x), np.float32).reshape(-1, N_TRIGRAMS),
                   np.ones((len(sample), 1), np.float32)])
    lang = sample.lang.to_numpy()
    languages: dict[str, list[str]] = {}
    for code in sorted(set(lang)):
        languages.setdefault(FAMILY_OF.get(code, code), []).append(code)
    family = np.array([FAMILY_OF.get(code, code) for code in lang])
    pairs, weights = [], [np.zeros((0, N_TRIGRAMS + 1))]
    for group, names, of in [("", sorted(languages), family), *((g, ls, lang) for g, ls in languages.items())]:
        for a, b in combinations(names, 2):
            own = (of == a) | (of == b)
            pairs.append((group, a, b))
            weights.append(fit_svm(x[own], np.where(of[own] == a, 1.0, -1.0))[None])
    return LanguageModel(languages, pairs, np.concatenate(weights))


def scaled(counts: np.ndarray) -> np.ndarray:
    """Trigram frequencies, enlarged so that usual texts have a length near one."""
    return 10 * counts / max(1, counts.sum())


def identify_language(docs: DataFrame, model: LanguageModel, text_col: str = "text",
                      lang_name: str = "lang_pred", score_name: str = "lang_score") -> DataFrame:
    """Add the predicted language and its score (0 to 1) to every row of ``docs``.

    Null texts, texts without a letter, and every text of an untrained model
    get ``und`` with score 0.  All other columns pass through untouched.
    """
    weights = np.ascontiguousarray(model.weights)

    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            names, scores = [], []
            for block in blocks(column):
                grams, owner = trigrams(block)
                n = block.last - block.first
                size = np.bincount(owner, minlength=n)
                margins = np.stack([10 * np.bincount(owner, w[grams], n) / np.maximum(size, 1) + w[-1]
                                    for w in weights], axis=1) if len(weights) else np.zeros((n, 0))
                if model.languages:
                    found, sure = model.predict(margins)
                    names += found.tolist()
                    scores.append(sure)
                else:
                    names += [UNKNOWN] * n
                    scores.append(np.zeros(n))
            yield pa.StructArray.from_arrays(
                [pa.array(names, pa.string()), pa.array(np.concatenate([*scores, []]), pa.float64())],
                names=["name", "score"])

    score.__annotations__ = {"columns": Iterator[pa.Array], "return": Iterator[pa.Array]}
    # Called deterministic, it would run a second time for a filter on its result.
    guess = F.arrow_udf(score, "name string, score double").asNondeterministic()
    readable = F.coalesce(F.col(text_col).rlike("\\p{L}"), F.lit(False))
    return (docs.withColumn("_language", guess(F.lower(text_col)))
            .withColumn(lang_name, F.when(readable, F.col("_language.name")).otherwise(UNKNOWN))
            .withColumn(score_name, F.when(readable, F.col("_language.score")).otherwise(0.0))
            .drop("_language"))
