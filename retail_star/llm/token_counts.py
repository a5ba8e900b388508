"""Count the tokens of texts under a unigram vocabulary without building the tokens.

The best segmentation is found by dynamic programming that keeps, for every
position, only the best score and the number of pieces that led there.  An
Aho-Corasick automaton lists the vocabulary pieces in a stretch of text.
Ties go to the longest piece, as in the tokenizers that use such vocabularies.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import pyarrow as pa
import sentencepiece.sentencepiece_model_pb2 as model_file
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
IMPOSSIBLE = float("-inf")


@dataclass
class Vocabulary:
    """Pieces with their scores; bytes stand in for unknown characters if it has them."""

    scores: dict[str, float]
    byte_fallback: bool
    #: Whether a piece may run over the start of a word, so that words can't be counted one by one.
    spans_words: bool = field(init=False)

    def __post_init__(self) -> None:
        self.spans_words = any(SPACE in piece.lstrip(SPACE) for piece in self.scores)


def read_vocabulary(path: str) -> Vocabulary:
    """Ordinary pieces of a sentencepiece model file, read where the job is planned."""
    model = model_file.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    return Vocabulary({p.piece: p.score for p in model.pieces if p.type == p.NORMAL},
                      any(p.type == p.BYTE for p in model.pieces))


class Counter(dict):
    """Token counts by stretch of text, each worked out when first asked for."""

    def __init__(self, vocabulary: Vocabulary, remember: int = 400_000) -> None:
        super().__init__()
        self.remember, self.vocabulary = remember, vocabulary
        self.pieces = ahocorasick.Automaton()
        for piece, score in vocabulary.scores.items():
            self.pieces.add_word(piece, (len(piece), score))
        if vocabulary.scores:
            self.pieces.make_automaton()
        self.characters = {piece for piece in vocabulary.scores if len(piece) == 1}
        self.unknown = min(vocabulary.scores.values(), default=0.0) - UNKNOWN_PENALTY

    def __missing__(self, stretch: str) -> int:
        if len(self) >= self.remember:
            self.clear()
        self[stretch] = found = self.best(SPACE + stretch)
        return found

    def best(self, text: str) -> int:
        """Number of tokens of the best segmentation of ``text``.

        Matches that end together arrive longest first and replace each other
        only by a better score, so of equal scores the longest piece stays.
        """
        if not self.characters.issuperset(text):
            return self.best_with_unknown(text)
        score, count = [0.0] + [IMPOSSIBLE] * len(text), [0] * (len(text) + 1)
        for last, (length, gain) in self.pieces.iter(text):
            begin = last + 1 - length
            total = score[begin] + gain
            if total > score[last + 1]:
                score[last + 1], count[last + 1] = total, count[begin] + 1
        return count[-1]

    def best_with_unknown(self, text: str) -> int:
        """The same where characters are missing from the vocabulary.

        Such a character is a piece of its own, worse than any other, and counts
        as its bytes, or together with unknown neighbours as one token.
        """
        score, count = [0.0] + [IMPOSSIBLE] * len(text), [0] * (len(text) + 1)
        unknown = [False] * (len(text) + 1)
        ending: list[list[tuple[int, float]]] = [[] for _ in text]
        for last, piece in self.pieces.iter(text) if self.vocabulary.scores else ():
            ending[last].append(piece)
        for at, pieces in enumerate(ending, 1):
            for length, gain in pieces:
                if score[at - length] + gain > score[at]:
                    score[at], count[at] = score[at - length] + gain, count[at - length] + 1
            if text[at - 1] not in self.characters and score[at - 1] + self.unknown > score[at]:
                size = len(text[at - 1].encode()) if self.vocabulary.byte_fallback else not unknown[at - 1]
                score[at], count[at], unknown[at] = score[at - 1] + self.unknown, count[at - 1] + size, True
        return count[-1]

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        if self.vocabulary.spans_words:
            return self.best(SPACE + text.replace(" ", SPACE))
        words = text.split(" ")
        if "" in words:
            # Spaces in a row belong to the word after them.
            parts, words, run = words, [], ""
            for i, part in enumerate(parts):
                if part or i == len(parts) - 1:
                    words.append(run + part)
                    run = ""
                else:
                    run += SPACE
        return sum(map(self.__getitem__, words))


def token_count(text: Column, vocabulary: Vocabulary) -> Column:
    """Tokens of each whole text; null and empty texts have none.

    As no piece runs over the start of a word, words are counted one by one and
    remembered, a bounded number at a time.
    """
    def count(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = Counter(vocabulary)
        for column in columns:
            yield pa.array([counter.count(x.as_py()) for x in column], pa.int64())

    count.__annotations__ = {"columns": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(count, "long")(text)
