"""Resolve differently written counterparty names to one firm.

Names are compared by a key: letters upper-cased, accents removed, punctuation
dropped, white space collapsed and common legal-form words at the end removed.
Names with the same key denote one firm; its resolved name is its most frequent
spelling (upper-cased and trimmed). The key is computed only over the distinct
names of all inputs - the name vocabulary, not the trades - and the ledgers are
then joined to the small name table.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from ledgermatch.functions.parsing import null_token

# Trailing legal-form words dropped from name keys.
LEGAL_FORMS = [
    "AB", "AG", "APS", "AS", "ASA", "BV", "CO", "CORP", "GMBH", "INC", "LLC", "LIMITED", "LTD", "NV", "OY", "PLC",
    "SA", "SAS", "SE", "SPA", "SRL",
]
# Letters that Unicode decomposition leaves whole, written as their usual Latin spelling.
LETTER_SPELLINGS = {"Ø": "O", "Æ": "AE", "Œ": "OE", "ß": "SS", "Đ": "D", "Ł": "L", "Þ": "TH", "ẞ": "SS"}


def fold_accents(name: Column) -> Column:
    """Upper case without accents, for name keys (a vectorised UDF over the
    distinct names; it carries its own spelling table, so executors need only
    pandas)."""
    spellings = dict(LETTER_SPELLINGS)

    def fold(names: pd.Series) -> pd.Series:
        def one(text):
            if text is None:
                return None
            spelled = "".join(spellings.get(ch, ch) for ch in text.upper())
            decomposed = unicodedata.normalize("NFKD", spelled)
            return "".join(ch for ch in decomposed if not unicodedata.combining(ch))

        return names.map(one)

    return pandas_udf(fold, "string")(name)


def name_key(name: Column, drop_legal_forms: bool = True) -> Column:
    folded = fold_accents(name)
    words = F.trim(F.regexp_replace(F.regexp_replace(folded, r"[^\p{L}\p{N}]+", " "), r"\s+", " "))
    if drop_legal_forms:
        words = F.trim(F.regexp_replace(words, r"(\s(" + "|".join(LEGAL_FORMS) + r"))+$", ""))
    return F.when(words != "", words)


def counterparty_aliases(names: DataFrame, drop_legal_forms: bool = True) -> DataFrame:
    """From a one-column DataFrame of raw counterparty names (repeats count as use),
    each distinct name with its key and resolved name."""
    counted = names.where(F.col("name").isNotNull()).groupBy("name").agg(F.count(F.lit(1)).alias("uses"))
    keyed = counted.withColumn("name_key", name_key(F.col("name"), drop_legal_forms)).where(F.col("name_key").isNotNull())
    spelling = F.upper(F.trim(F.regexp_replace("name", r"\s+", " ")))
    per_spelling = keyed.groupBy("name_key", spelling.alias("spelling")).agg(F.sum("uses").alias("uses"))
    resolved = per_spelling.groupBy("name_key").agg(
        F.max_by("spelling", F.struct(F.col("uses"), F.lit(0) - F.length("spelling"), F.col("spelling"))).alias("resolved_name"),
        F.sum("uses").alias("key_uses"),
    )
    return keyed.join(resolved, "name_key").select("name", "name_key", "resolved_name", "uses", "key_uses")


def resolve_counterparty(df: DataFrame, aliases: DataFrame) -> DataFrame:
    """``df`` with ``counterparty`` replaced by its resolved name (NULL stays NULL)."""
    table = aliases.select(F.col("name").alias("_raw"), "resolved_name")
    joined = df.join(table, df["counterparty"] == table["_raw"], "left")
    return joined.withColumn("counterparty", F.coalesce("resolved_name", "counterparty")).drop("_raw", "resolved_name")


def names_of(*frames: DataFrame) -> DataFrame:
    """The counterparty column of several inputs as one ``name`` column; raw text
    fields have their missing-value tokens removed."""
    out = None
    for df in frames:
        part = df.select(null_token("counterparty").alias("name"))
        out = part if out is None else out.unionByName(part)
    return out
