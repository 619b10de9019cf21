"""The corpus operators applied to the tables of a data folder, whole and with the
parameters used in production."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch.llm.decontamination import find_leaks
from ledgermatch.llm.language_id import identify_languages, learn_languages
from ledgermatch.llm.language_model import score_texts
from ledgermatch.llm.lattice import lattice_groups
from ledgermatch.llm.pieces import encode_texts, read_model
from ledgermatch.llm.repeats import remove_repeats
from ledgermatch.llm.simhash import simhash_groups
from ledgermatch.llm.toxicity import learn_toxicity, score_toxicity
from ledgermatch.llm.url_filter import ALLOW, BLOCK, UrlTrie, filter_urls
from ledgermatch.llm.whitening import whiten
from ledgermatch.llm.window_dedup import remove_repeated_windows
from ledgermatch.sources.tables import read_table

URL_RULES = [(ALLOW, "com/"), (BLOCK, "example.com/en/"), (ALLOW, "www.example.com/en/"), (BLOCK, "net/es/"), (BLOCK, "net/fr/")]


def _fold(folds: int):
    """A document's fold, fixed by its doc_id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by its url."""
    return filter_urls(read_table(spark, data_dir, "pages"), UrlTrie(URL_RULES))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    model = learn_languages(docs.where(_fold(5) != 0))
    return identify_languages(docs, model).withColumn("held_out", _fold(5) == 0).select("doc_id", "held_out", "lang_pred", "score")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of nearly equal documents by SimHash."""
    return simhash_groups(read_table(spark, data_dir, "documents"), words=4, radius=4)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document as ids of text pieces, with a tenth of the merges dropped."""
    return encode_texts(read_table(spark, data_dir, "documents"), read_model())


def new_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of earlier ones."""
    left = remove_repeated_windows(read_table(spark, data_dir, "documents"), words=13)
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def unrepeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without strings of 400 bytes that occur twice, and how
    many of its words lie in passages of 50 words that do, which stay if they are shorter."""
    left = remove_repeats(read_table(spark, data_dir, "documents"), width=400, words=50, cut_words=False)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"), "n_repeated_words")


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is under a language model of six sevenths of them."""
    docs = read_table(spark, data_dir, "documents").withColumn("learn", _fold(7) != 2)
    held_out = (_fold(7) == 2).alias("held_out")
    return score_texts(docs, "learn").select("doc_id", held_out, "n_tokens", "n_known", "train_tokens", "base_score", "score")


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of nearly parallel embeddings, whatever their labels."""
    return lattice_groups(read_table(spark, data_dir, "embeddings"), cosine=0.95)


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The embeddings on their 32 leading components, decorrelated and of unit variance."""
    return whiten(read_table(spark, data_dir, "embeddings"), components=32)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, learned from four fifths of the labelled ones."""
    docs, labels = (read_table(spark, data_dir, t) for t in ("documents", "labels"))
    scored = score_toxicity(docs, learn_toxicity(docs, labels.where(_fold(5) != 0)))
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
