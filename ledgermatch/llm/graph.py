"""Connected components of links between integer nodes, without collecting them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.sources.tables import shared_dir


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared folder, so that later steps start
    from files every executor can read."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace links by as few that join the same nodes: each node that is not the
    smallest of its component, and that smallest node."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = at[: len(a)], at[len(a) :]
    root = np.arange(len(nodes))
    while len(a):
        a, b = root[a], root[b]
        open_ = a != b
        a, b = a[open_], b[open_]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root != (up := root[root])).any():
            root = up
    other = root != np.arange(len(nodes))
    return nodes[other], nodes[root[other]]


def link_batch(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def _thin(batches):
    """Replace the links of a task by stars, holding a bounded number of them."""
    a = b = np.empty(0, np.int64)
    for batch in batches:
        a = np.concatenate([a, batch.column(0).to_numpy()])
        b = np.concatenate([b, batch.column(1).to_numpy()])
        if len(a) > 2_000_000:
            a, b = stars(a, b)
            if len(a) > 1_000_000:
                yield link_batch(a, b)
                a = b = np.empty(0, np.int64)
    yield link_batch(*stars(a, b))


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node with a link to another node, where the
    component is the smallest node that its links reach.

    ``links`` has long columns ``a`` and ``b``; repeated links, either order and
    links of a node to itself are fine, rows with a null are ignored. Rounds of two
    steps move links towards the smallest node of their neighbourhood until nothing
    changes; each uses only a minimum per node and a join, so a node with very many
    links is pre-aggregated and its join can be split.
    """
    links = links.select("a", "b").where("a != b").mapInArrow(_thin, "a long, b long")
    links, before = saved(links.distinct()), None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        links = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("low"))
        lower = links.join(least, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = saved(lower.union(least).distinct())
