"""The operators applied to a folder of tables; each function takes (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_star.llm.benchmark_overlap import benchmark_overlap as find_overlap
from retail_star.llm.fingerprints import as_hex, fingerprint, likeness, with_next
from retail_star.llm.language import fit_language_model, identify_language
from retail_star.llm.mixing import mix_sources
from retail_star.llm.near_duplicates import near_duplicates as find_near_duplicates
from retail_star.llm.quality import fit_quality_model, score_quality, text_statistics
from retail_star.llm.ranked_search import ranked_search
from retail_star.llm.repeated_spans import remove_repeats
from retail_star.llm.token_counts import read_vocabulary, token_count
from retail_star.llm.token_files import read_token_files, write_token_files
from retail_star.llm.warc import read_archives, repeated_payloads, write_archives
from retail_star.session import materialize, new_work_dir


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def remainder(key: str, n: int):
    """Splits documents into ``n`` fixed parts by their id; a null id is in part 0."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % n, F.lit(0))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    return mix_sources(read(spark, folder, "documents")).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target",
        (F.col("size") * F.col("copies")).alias("taken"), "copies")


def language(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of each document; a third of them is held out from training."""
    docs = read(spark, folder, "documents")
    model = fit_language_model(docs.where(remainder("doc_id", 3) != 1))
    return identify_language(docs.select("doc_id", "text"), model, score_name="score").select(
        "doc_id", (remainder("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score")


def text_quality(spark: SparkSession, folder: str, threshold: float = 0.7) -> DataFrame:
    """Quality score of each document; a quarter of the labels is held out from training."""
    stats = materialize(text_statistics(read(spark, folder, "documents")), "statistics")
    labels = read(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    examples = stats.where(remainder("id", 4) != 2).join(labels, F.col("id") == F.col("doc_id"))
    return score_quality(stats, fit_quality_model(examples)).select(
        F.col("id").alias("doc_id"), (remainder("id", 4) == 2).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that repeat ten words or more of a benchmark item."""
    found = find_overlap(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    return found.select(
        F.col("id").alias("doc_id"), "n_words", F.size("hits").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"), F.size("near").cast("long").alias("n_near"))


def text_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of each document before and after an edit that replaces its last third.

    The new ending is the beginning of the document with the next smaller id.
    """
    docs = read(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = with_next(docs.withColumn("print", fingerprint(F.col("text"))), ["text", "print"])
    n = F.char_length("text")
    tail = F.floor(n / 3).cast("int")
    edited = docs.select("doc_id", n.cast("long").alias("n_chars"), "print", "next_print", F.concat(
        F.substring("text", F.lit(1), n - tail), F.substring("next_text", F.lit(1), tail)).alias("edited"))
    edited = edited.withColumn("edited_print", fingerprint(F.col("edited")))
    return edited.select(
        "doc_id", "n_chars", F.sha2(F.encode("edited", "UTF-8"), 256).alias("edited_sha256"),
        as_hex(F.col("print")).alias("fingerprint"), as_hex(F.col("edited_print")).alias("edited_fingerprint"),
        likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
        likeness(F.col("print"), F.col("next_print")).alias("near_next"))


def token_counts(spark: SparkSession, folder: str, model: str = "piece_bpe_32k.model") -> DataFrame:
    """Tokens of each document under the vocabulary ``model`` in the folder $TOKENIZER_DIR."""
    vocabulary = read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], model))
    return read(spark, folder, "documents").select(
        "doc_id", token_count(F.col("text"), vocabulary).alias("n_tokens"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as web archives, storing repeated payloads once, and read them back."""
    pages = read(spark, folder, "pages").select("page_id", "url", F.encode(
        F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    # Page ids can be missing or repeated, so a stored row number makes the record's id.
    pages = materialize(pages.select(
        F.concat(F.lit("urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(":"),
                 F.monotonically_increasing_id().cast("string")).alias("record_id"),
        "page_id", F.col("url").alias("uri"), F.sha2("payload", 256).alias("digest"),
        F.octet_length("payload").alias("payload_bytes"), "payload"), "payloads")
    path = new_work_dir(spark, "archives")
    write_archives(pages.join(materialize(repeated_payloads(pages), "repeats"), "record_id", "left"), path)
    page_id = lambda c: F.regexp_extract(c, "^urn:page:(.*):", 1).try_cast("long")
    found = materialize(read_archives(spark, path).select(
        "record_id", F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"), "record_type", F.col("refers_to").alias("first")), "records")
    known = found.where("first is null").select(
        F.col("record_id").alias("first_id"), F.col("payload_bytes").alias("first_bytes"),
        F.col("payload_digest").alias("first_digest"))
    later = F.col("first").isNotNull()
    return found.join(known, F.col("first") == F.col("first_id"), "left").select(
        page_id("record_id").alias("page_id"),
        F.when(later, F.col("first_bytes")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(later, F.col("first_digest")).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type", page_id("first").alias("refers_to"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of nearly equal texts that each document belongs to."""
    return find_near_duplicates(read(spark, folder, "documents")).select(
        F.col("id").alias("doc_id"), F.col("group").alias("class_id"), F.col("group_size").alias("class_size"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages that occur earlier."""
    return remove_repeats(read(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def token_files(spark: SparkSession, folder: str, tokenizer: str = "word_bpe_49k.json", end_id: int = 1) -> DataFrame:
    """Write the token ids of all documents to coded files; what each document has in them.

    ``tokenizer`` names a file in the folder $TOKENIZER_DIR.
    """
    with open(os.path.join(os.environ["TOKENIZER_DIR"], tokenizer), encoding="utf-8") as file:
        content = file.read()
    path = new_work_dir(spark, "token-files")
    write_token_files(read(spark, folder, "documents"), path, content, end_id)
    return read_token_files(spark, path).select(
        F.col("id").alias("doc_id"), "start", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        F.crc32("tokens").alias("ids_crc32"))


def best_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty documents that share most with each benchmark item."""
    return ranked_search(read(spark, folder, "documents"), read(spark, folder, "benchmark")).select(
        "item_id", "rank", F.col("id").alias("doc_id"), "score")
