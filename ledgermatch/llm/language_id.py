"""Language identification: multinomial naive Bayes over hashed character trigrams.

The trigram of a letter is the letter with its neighbours, lower-cased; anything but a
letter counts as one blank. So a text has as many trigrams as letters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch.llm.text import groups

BUCKETS = 1 << 16
UNDECIDED = "und"


@dataclass(frozen=True)
class LanguageModel:
    """Languages in order, and the log-probability of each trigram bucket in each."""

    languages: tuple[str, ...]
    log_probability: np.ndarray


@lru_cache(1)
def _letters() -> np.ndarray:
    """The lower-case letter of every code point that is a letter, else 0."""
    return np.array([ord(c.lower()[0]) if (c := chr(i)).isalpha() else 0 for i in range(0x110000)], np.uint32)


def letter_trigrams(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of each letter's trigram, and how many letters each text has."""
    at = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[at]
    text = np.zeros(at[-1] + 2, np.uint32)
    text[1:-1] = _letters()[np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)]
    before, after = text[:-2].copy(), text[2:].copy()
    inner = at[:-1][at[:-1] < at[1:]]
    before[inner] = 0
    after[inner[1:] - 1] = 0
    letter = text[1:-1]
    here = np.flatnonzero(letter)
    code = before[here] * np.uint32(0x9E3779B1) ^ letter[here] * np.uint32(0x85EBCA77) ^ after[here] * np.uint32(0xC2B2AE3D)
    code = (code ^ (code >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
    return code >> np.uint32(16), np.diff(np.searchsorted(here, at))


def _counts(batches):
    """Trigram counts of each language over one task's rows."""
    found: dict[str, np.ndarray] = {}
    for batch in batches:
        lang = batch.column(1).dictionary_encode()
        names, code = lang.dictionary.to_pylist(), lang.indices.to_numpy()
        for rows, data, at in groups(batch.column(0)):
            bucket, letters = letter_trigrams(data, at)
            of = np.repeat(code[rows].astype(np.int64), letters)
            for k in np.unique(code[rows]):
                found[names[k]] = found.get(names[k], 0) + np.bincount(bucket[of == k], minlength=BUCKETS)
    for name, counts in found.items():
        yield _row(name, counts)


def _row(name: str, counts: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([name]), pa.array([counts.astype(np.int64).tobytes()], pa.binary())], ["lang", "counts"])


def _sum(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for counts in batch.column("counts"):
            total += np.frombuffer(counts.as_py(), np.int64)
    yield _row(key[0].as_py(), total)


def learn_languages(docs: DataFrame) -> LanguageModel:
    """Count the trigrams of every row of ``docs`` with a text and a ``lang``; each
    task's counts are added up in two steps, so no task reads those of all others.

    The model holds 512 KB for each language; only these sums reach the Spark driver.
    """
    parts = docs.select("text", "lang").where("text is not null and lang is not null").mapInArrow(_counts, "lang string, counts binary")
    parts = parts.withColumn("share", F.pmod(F.spark_partition_id(), F.lit(64)))
    sums = parts.groupBy("lang", "share").applyInArrow(_sum, "lang string, counts binary")
    rows = sorted(sums.groupBy("lang").applyInArrow(_sum, "lang string, counts binary").collect())
    counts = np.array([np.frombuffer(r.counts, np.int64) for r in rows], float).reshape(-1, BUCKETS) + 0.5
    return LanguageModel(tuple(r.lang for r in rows), np.log(counts / counts.sum(1, keepdims=True)))


def language_of(spark: SparkSession, model: LanguageModel, text: Column) -> Column:
    """``lang_pred`` and ``score`` of a text, see ``identify_languages``."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        names, table = np.array([*shared.value.languages, UNDECIDED], object), shared.value.log_probability
        best, sure = np.full(len(texts), len(table)), np.zeros(len(texts))
        for rows, data, at in groups(texts) if len(table) else ():
            bucket, letters = letter_trigrams(data, at)
            has = np.flatnonzero(letters)
            if len(has):
                first = np.concatenate([[0], np.cumsum(letters)])[has]
                fit = np.stack([np.add.reduceat(of[bucket], first) for of in table])
                best[rows.start + has] = fit.argmax(0)
                sure[rows.start + has] = 1 / np.exp(fit - fit.max(0)).sum(0)
        return pa.StructArray.from_arrays([pa.array(names[best], pa.string()), pa.array(sure)], ["lang_pred", "score"])

    return predict(text)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (the language's posterior probability,
    0 to 1) for every row. A text that is null or has no letter gets ``und`` and 0, as
    every text does where no language was learned. Of equals the first name wins.
    """
    found = docs.select("doc_id", language_of(docs.sparkSession, model, F.col("text")).alias("found"))
    return found.select("doc_id", "found.lang_pred", "found.score")
