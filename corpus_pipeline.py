"""From raw documents to training sequences: five stages, each over all that the one
before it kept."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch.llm.decontamination import find_leaks
from ledgermatch.llm.language_id import UNDECIDED, language_of, learn_languages
from ledgermatch.llm.pieces import encode_texts, read_model
from ledgermatch.llm.repeats import remove_repeats
from ledgermatch.llm.simhash import simhash_groups
from ledgermatch.sources.tables import read_table, run_folder, write_table


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in a language that the labelled ones teach; null texts and texts
    without a letter go."""
    language = language_of(spark, learn_languages(docs), F.col("text"))
    return docs.where(language["lang_pred"] != UNDECIDED)


def one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each SimHash group, once if its row
    is repeated. Documents without a doc_id go: no group can name them."""
    groups = simhash_groups(docs, words=4, radius=4)
    kept = groups.where("doc_id = component_id").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns)


def without_long_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out passages of 50 words or more, and strings of 400 bytes or more, that occur
    twice, with characters cut in part. Every document stays, if only with an empty text; a null text becomes empty."""
    other = [c for c in docs.columns if c not in ("doc_id", "text", "n_chars")]
    left = remove_repeats(docs.select("doc_id", "text", F.struct(*other).alias("rest")), "rest", width=400, words=50, as_text=True)
    left = left.select("doc_id", F.col("kept").alias("text"), "rest.*")
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, by their doc_id."""
    leaks = find_leaks(docs, read_table(spark, sf_dir, "benchmark")).select(F.col("doc_id").alias("leak")).distinct()
    return docs.join(leaks, F.col("doc_id").eqNullSafe(F.col("leak")), "left_anti")


def pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as ids of text pieces."""
    return encode_texts(docs, read_model())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", known_language),
    ("near_duplicates", one_of_similar),
    ("long_repeats", without_long_repeats),
    ("decontamination", without_benchmark_items),
    ("pieces", pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, writing what each keeps to the shared folder."""
    docs, folder = read_table(spark, sf_dir, "documents"), run_folder(spark, "corpus")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{folder}/{name}")
    return docs
