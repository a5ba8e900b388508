"""Exact round trips of coded token files, over texts made up for these tests."""

import os
import random

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from retail_star.llm import token_files
from retail_star.llm.token_files import read_token_files, write_token_files
from retail_star.session import new_work_dir


@pytest.fixture(scope="module")
def tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def written(spark, tokenizer, rows, end_id=1):
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, part int, tokens string")
    path = new_work_dir(spark, "token-files")
    write_token_files(docs, path, tokenizer, end_id)
    return path


def by_hand(tokenizer, rows):
    encode, start, out = Tokenizer.from_str(tokenizer).encode, 0, []
    for i, text in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)):
        ids = encode(text or "", add_special_tokens=False).ids + [1]
        out.append((i, start, np.array(ids, "<u4").tobytes()))
        start += len(ids)
    return out


def test_texts_come_back_in_order(spark, tokenizer):
    rng = random.Random(1)
    marks = ["Word,", "it's", "ÉTÉ.", "x.)", "<|endoftext|>", "<|EndOfText|>", "漢字", "🙂", "\t", " ", "é", "İ", "ΣΑΣ", "a\r\nb", "12.5", "''"]
    texts = [" ".join(rng.choice([*marks, "w%d" % rng.randrange(99)]) + rng.choice(["", "\n", " "])
                      for _ in range(rng.randrange(60))) for _ in range(300)]
    rows = [*enumerate(texts), (300, None), (301, ""), (None, "no id"), (303, "many words " * 50_000), (304, "x" * 3000)]
    rng.shuffle(rows)
    found = read_token_files(spark, written(spark, tokenizer, rows)).orderBy("start").collect()
    assert [(r.id, r.start, bytes(r.tokens)) for r in found] == by_hand(tokenizer, rows)


def test_no_documents(spark, tokenizer):
    assert read_token_files(spark, written(spark, tokenizer, [])).count() == 0


def test_blocks_of_any_size_and_skew():
    rng = np.random.default_rng(2)
    for n in (1, 2, 255, 300, 70_000):
        for spread in (1, 3, 40_000):
            ids = np.minimum(rng.geometric(min(1, 5 / spread), n), spread).astype("<u4")
            row = token_files.encode_segment([7], [ids.tobytes()], 0, 0)
            freq = np.frombuffer(row["frequencies"], "<u4")
            assert freq.sum() == 1 << token_files.BITS
            slots = np.repeat(np.arange(len(freq), dtype=np.int32), freq)
            block = row["blocks"][0]
            places = token_files.decode_block(block["checkpoint"], block["words"], n, freq, slots)
            assert (np.frombuffer(row["tokens"], "<u4")[places] == ids).all()


def test_damage_is_noticed(spark, tokenizer):
    path = written(spark, tokenizer, [(i, "some words to store") for i in range(50)])
    # Stands for a damaged file: the checksums of all blocks are off by one.
    worse = F.transform("blocks", lambda b: b.withField("checksum", b["checksum"] + 1))
    damaged = new_work_dir(spark, "damaged")
    spark.read.parquet(path).withColumn("blocks", worse).write.parquet(damaged)
    with pytest.raises(PythonException, match="damaged block"):
        read_token_files(spark, damaged).count()


def test_words_before_marks_have_the_tokenizers_ids(tokenizer):
    """Letters whose normal form ends in a mark join the marks behind them."""
    words, encode = token_files.WordIds(Tokenizer.from_str(tokenizer)), Tokenizer.from_str(tokenizer).encode
    for text in ("word$$$", "Ärger.%%%", "cióntaie", "İİ.", "क़क़$%,", "it's", "o'clock!", "á.", "中文字,"):
        assert np.frombuffer(words.encode(text), "<u4").tolist() == encode(text, add_special_tokens=False).ids
