"""Prepare a collection of documents for training, in stages that each keep or cut documents.

``run(spark, folder)`` applies the stages in order to the table ``documents``.
Each stage's result is written and read back before the next one starts, so a
lost executor repeats at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_star.llm.benchmark_overlap import benchmark_overlap
from retail_star.llm.language import UNKNOWN, fit_language_model, identify_language
from retail_star.llm.mixing import mix_sources
from retail_star.llm.near_duplicates import near_duplicates
from retail_star.llm.repeated_spans import remove_repeats
from retail_star.operators.sequence import with_sequence
from retail_star.session import materialize

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def in_order(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """The documents named in ``rows`` (``doc_id``, ``row``), with their ``place`` by id; without an id they come last.

    ``row`` tells documents of the same id apart.
    """
    places = with_sequence(rows, [F.col("doc_id").asc_nulls_last(), F.col("row")], "place").select("row", "place")
    return docs.join(materialize(places, "places"), "row").select(*COLUMNS, "place")


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a stored number for every ``row``, unless they have one."""
    if "row" in docs.columns:
        return docs
    return materialize(docs.select(*COLUMNS, F.monotonically_increasing_id().alias("row")), "numbered")


def identify_languages(spark: SparkSession, docs: DataFrame, folder: str, least_score: float = 0.5) -> DataFrame:
    """Drop texts without a recognisable language, set ``lang`` to what was found and number the rows."""
    found = identify_language(docs.select(*COLUMNS), fit_language_model(docs))
    kept = found.where((F.col("lang_pred") != UNKNOWN) & (F.col("lang_score") >= least_score))
    return kept.withColumn("lang", F.col("lang_pred")).select(
        *COLUMNS, F.monotonically_increasing_id().alias("row"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of nearly equal texts."""
    docs = numbered(docs)
    groups = near_duplicates(docs, id_col="row").select(F.col("id").alias("row"), "group")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")).alias("first")
    kept = groups.join(docs.select("row", "doc_id"), "row").groupBy("group").agg(first)
    return in_order(docs, kept.select("first.doc_id", "first.row"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that occur earlier; documents of which nothing is left go.

    A character that is cut in half goes as a whole.
    """
    if "place" not in docs.columns:
        docs = numbered(docs)
        docs = materialize(in_order(docs, docs.select("doc_id", "row")), "ordered")
    cut = remove_repeats(docs.select(*COLUMNS, "place"), id_col="place", whole_characters=True).withColumn(
        "text", F.when(F.col("n_removed") == 0, F.col("text")).otherwise(F.col("kept").cast("string")))
    return (cut.where("n_removed = 0 or n_removed < n_bytes")
            .withColumn("n_chars", F.char_length("text").cast("long")).select(*COLUMNS))


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a passage of a benchmark text."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    keyed = docs.select(F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key"), "text")
    hit = benchmark_overlap(keyed, benchmark, id_col="text_key").where(F.size("hits") > 0)
    hit = materialize(hit.select(F.col("id").alias("text_key")).distinct(), "dropped")
    return docs.select(*COLUMNS).join(
        hit, F.xxhash64(F.coalesce(docs.text, F.lit(""))) == hit.text_key, "left_anti")


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and leave out documents so that sources reach their target sizes; ``copy`` counts from 1."""
    taken = mix_sources(docs).where("copies > 0").groupBy("id", "text_key").agg(F.max("copies").alias("copies"))
    taken = materialize(taken, "copies")
    same = docs.doc_id.eqNullSafe(taken.id) & F.xxhash64(docs.text).eqNullSafe(taken.text_key)
    return docs.join(taken, same).select(*[docs[c] for c in COLUMNS],
                                         F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"))


STAGES = [
    ("language identification", identify_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("repeated passage removal", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_copies),
    ("source mixing", mix_to_weights),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The prepared collection from the tables in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
