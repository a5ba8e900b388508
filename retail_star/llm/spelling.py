"""Group spelling variants: words that differ by one letter.

Every word is a path through a trie of beginnings and one of endings.  Their
nodes are numbered, so a word without its i-th letter is a pair of integers,
the node before the letter and the node after it.  Words that share such a pair
differ only in that letter, and a word that is itself cut at that pair lacks
it.  A pair thus holds no more words than there are letters, and no candidate
has to be compared again.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_star.operators.sequence import with_sequence
from retail_star.session import materialize

#: Nodes of up to this many letters are numbered by the letters themselves, 21 bits each.
SHALLOW = 3
#: Deeper nodes have negative numbers: partition, then place in it.
NODE_BITS = 40


def with_nodes(words: DataFrame, text: str, out: str) -> DataFrame:
    """Add ``out``, the trie nodes of all beginnings of the column ``text``, the empty one first.

    Words with the same first letters are sorted in one task, in which each word
    takes over the nodes it shares with the word before.
    """
    fields = [(f.name, f.dataType.simpleString()) for f in words.schema if f.name != out]
    at = [name for name, _ in fields].index(text)

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fresh = count(-((TaskContext.get().partitionId() + 1) << NODE_BITS))
        before, nodes = "", [0]
        for batch in batches:
            found = []
            for word in batch.column(at).to_pylist():
                same, most = 0, min(len(before), len(word))
                while same < most and before[same] == word[same]:
                    same += 1
                nodes = nodes[:same + 1]
                for depth in range(same, min(SHALLOW, len(word))):
                    nodes.append(nodes[depth] << 21 | ord(word[depth]))
                nodes += [next(fresh) for _ in range(len(word) + 1 - len(nodes))]
                found.append(np.array(nodes))
                before = word
            yield pa.record_batch([*batch.columns, pa.array(found, pa.list_(pa.int64()))], names=[*batch.schema.names, out])

    dealt = words.repartition(F.substring(text, 1, SHALLOW)).sortWithinPartitions(text)
    return dealt.mapInArrow(number, ", ".join(f"`{n}` {t}" for n, t in [*fields, (out, "array<long>")]))


def node_pairs(words: DataFrame) -> DataFrame:
    """``before`` and ``after`` of every place in a word (``number``, ``n``, ``word``).

    ``cut`` rows leave out a letter, ``first`` where it does not repeat the letter
    before, as leaving out either gives the same word.  Other rows hold the whole word.
    """
    noded = with_nodes(with_nodes(words, "word", "starts").withColumn("back", F.reverse("word")), "back", "ends")

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, len(batch), 1000):
                part = batch.slice(begin, 1000)
                columns = []
                for i, word in enumerate(part.column(0).to_pylist()):
                    starts, ends = (part.column(c)[i].values.to_numpy() for c in (3, 4))
                    letters = np.frombuffer(word.encode("utf-32-le"), np.uint32)
                    size = len(letters)
                    columns.append((
                        np.concatenate([starts[:-1], starts]), np.concatenate([ends[-2::-1], ends[::-1]]),
                        np.arange(2 * size + 1) < size,
                        np.concatenate([np.diff(letters, prepend=np.uint32(0)) != 0, np.zeros(size + 1, bool)])))
                before, after, cut, first = (np.concatenate(x) for x in zip(*columns))
                of = np.repeat(np.arange(len(part)), [len(x[0]) for x in columns])
                yield pa.record_batch([pa.array(before), pa.array(after), pa.array(cut), pa.array(first),
                                       part.column(1).take(pa.array(of)), part.column(2).take(pa.array(of))],
                                      names=["before", "after", "cut", "first", "number", "n"])

    return noded.select("word", "number", "n", "starts", "ends").mapInArrow(
        pair, "before long, after long, cut boolean, first boolean, number long, n long")


def near_words(words: DataFrame) -> DataFrame:
    """For each ``number`` with near words: ``n_near`` and ``best`` (``n``, ``order``), its most frequent one.

    Two words meet at exactly one pair, so their numbers add up.
    """
    pair = Window.partitionBy("before", "after")
    own = F.struct("n", (-F.col("number")).alias("order"))
    strongest = lambda rows: F.max(F.when(rows, own)).over(pair)
    cut, first = F.col("cut"), F.col("first")
    counted = node_pairs(words).withColumns({
        "n_cut": F.count_if(cut).over(pair), "n_first": F.count_if(first).over(pair), "n_whole": F.count_if(~cut).over(pair),
        "top_first": strongest(first), "whole": strongest(~cut)}).where("n_cut + n_whole > 1")
    # The strongest other word with a letter left out is the strongest of all or, for that one, the next.
    side = Window.partitionBy("before", "after", "cut").orderBy(F.col("n").desc(), "number")
    other = F.coalesce(F.lag(own, 1).over(side), F.lead(own, 1).over(side))
    top = F.first(own).over(side)
    other = F.when(F.row_number().over(side) == 1, other).otherwise(top)
    found = counted.select(
        "number",
        F.when(cut, F.col("n_cut") - 1 + F.when(first, F.col("n_whole")).otherwise(0)).otherwise(F.col("n_first")).alias("near"),
        F.when(cut, F.greatest(other, F.when(first, F.col("whole")))).otherwise(F.col("top_first")).alias("strongest"))
    return found.where("near > 0").groupBy("number").agg(F.sum("near").alias("n_near"), F.max("strongest").alias("best"))


def spelling_groups(words: DataFrame, times: int = 10) -> DataFrame:
    """The common form of each word of ``words`` (``word``, ``n``: how often it occurs, both never null).

    Two words are near if one letter is inserted, deleted or replaced.  ``form``
    is the most frequent near word (of equals, the first in code-point order) if
    it occurs at least ``times`` as often, ``form_n`` its ``n``, ``root`` the end
    of the chain of forms and ``n_near`` the number of near words.  ``times``
    must be above 1.  Words must be distinct.
    """
    words = materialize(with_sequence(words.select("word", "n"), ["word"], "number"), "words")
    near = materialize(words.join(near_words(words), "number", "left"), "near-words")
    chosen = near.where(F.col("best.n") >= times * F.col("n"))
    forms = materialize(chosen.select("number", (-F.col("best.order")).alias("form"), F.col("best.n").alias("form_n")), "forms")
    # Each pass doubles the steps a link takes; forms grow more frequent, so chains are short and end.
    roots = forms.select("number", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("number").alias("root"), F.col("root").alias("beyond"))
        moved = materialize(roots.join(further, "root", "left"), "roots")
        roots = moved.select("number", F.coalesce("beyond", "root").alias("root"))
        if moved.where("beyond is not null").isEmpty():
            break
    name = lambda number, word: words.select(F.col("number").alias(number), F.col("word").alias(word))
    linked = (forms.join(roots, "number").join(name("form", "form_word"), "form").join(name("root", "root_word"), "root")
              .select("number", "form_word", "root_word", "form_n"))
    return near.join(linked, "number", "left").select(
        "word", F.col("form_word").alias("form"), F.coalesce("root_word", "word").alias("root"),
        "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n")
