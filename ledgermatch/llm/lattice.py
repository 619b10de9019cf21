"""Near-duplicate vectors by lattice hashing.

Several random projections map each unit vector to 16 dimensions, two points of which
are decoded to the nearest point of the E8 lattice. Vectors that share a cell, or one's
neighbouring cell, in any table are compared by cosine. That finds the components; all
direct links of a vector lie inside its component and are counted there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from ledgermatch.llm.graph import components, link_batch, saved, stars

TABLES = 6
#: The lattice's unit in the space of unit vectors.
UNIT = 0.25
#: At most about so many vectors of one cell or component are compared at once.
TILE = 1024


def nearest_even(x: np.ndarray) -> np.ndarray:
    """The nearest integer point with an even sum."""
    point = np.rint(x)
    rest = x - point
    worst = np.abs(rest).argmax(-1)[..., None]
    step = np.where(np.take_along_axis(rest, worst, -1) >= 0, 1, -1) * (point.sum(-1, keepdims=True) % 2)
    np.put_along_axis(point, worst, np.take_along_axis(point, worst, -1) + step, -1)
    return point


def nearest_e8(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest E8 point, and the nearest one of the lattice's other half."""
    whole, half = nearest_even(x), nearest_even(x - 0.5) + 0.5
    first = (((x - whole) ** 2).sum(-1) <= ((x - half) ** 2).sum(-1))[..., None]
    return np.where(first, whole, half), np.where(first, half, whole)


def cells(unit: np.ndarray, tables: int, seed: int = 0) -> np.ndarray:
    """Hashed cells of each unit vector: in every table its own and two neighbours."""
    size, found = unit.shape[1], []
    for table in range(tables):
        rng = np.random.default_rng([seed, table, size])
        axes = np.linalg.qr(rng.normal(size=(max(size, 16), 16)))[0][:size]
        home, near = nearest_e8((unit @ axes / UNIT).reshape(-1, 2, 8))
        codes = rng.integers(1, 2**62, (2, 8)) | 1
        home, near = ((2 * x).astype(np.int64) * codes for x in (home, near))
        home, near = home.sum(-1), near.sum(-1)
        found += [home[:, 0] + home[:, 1], near[:, 0] + home[:, 1], home[:, 0] + near[:, 1]]
    return np.stack(found, 1)


def _usable(vector: Column) -> Column:
    """The vector if it has a direction, else null."""
    known = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(known & F.exists(vector, lambda x: x != 0), vector)


def _by_length(column: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and vectors, by length."""
    sizes = column.value_lengths().to_numpy()
    start, values = np.cumsum(sizes) - sizes, column.flatten().to_numpy()
    rows = [np.flatnonzero(sizes == size) for size in np.unique(sizes)]
    return [(own, values[start[own][:, None] + np.arange(sizes[own[0]])]) for own in rows]


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(float)
    vectors /= np.abs(vectors).max(1, keepdims=True)  # else squares may overflow
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables of whole groups, from batches sorted by ``key``; holds a batch and a group."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column(key).to_numpy()
        if not len(keys):
            continue
        last = int(np.searchsorted(keys, keys[-1]))
        if held and (last or held[-1].column(key)[0].as_py() != keys[0]):
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held = []
        elif last:
            yield pa.Table.from_batches([batch.slice(0, last)])
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held)


def _within(rows: DataFrame, key: str, compare, schema: str, kind: type) -> DataFrame:
    """Call ``compare(ids, copies, vectors, other ids, other copies, other vectors)`` for
    all pairs of vectors with the same ``key``, in tiles. Every two tiles of a large group
    meet on their own, so a task holds two tiles at a time, however large the group."""
    sizes = rows.groupBy(key).agg(F.ceil(F.count("*") / TILE).alias("tiles"), F.count("*").alias("size")).where("size > 1")
    own, other = F.pmod(F.xxhash64("vec_id"), F.col("tiles")), F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    tiles = rows.join(sizes, key).select(key, "vec_id", "copies", "vector", own.alias("own"), other.alias("other"))
    pair = F.xxhash64(key, F.least("own", "other"), F.greatest("own", "other")).alias("pair")
    tiles = tiles.select(pair, "vec_id", "copies", "vector", (F.col("own") <= F.col("other")).alias("low"), (F.col("own") >= F.col("other")).alias("high"))

    def run(batches):
        for table in _whole_groups(batches, "pair"):
            pair, ids, copies, low, high = (table.column(c).to_numpy() for c in ("pair", "vec_id", "copies", "low", "high"))
            vectors, out = table.column("vector").to_pylist(), []
            for own in np.split(np.arange(len(pair)), np.flatnonzero(np.diff(pair)) + 1):
                unit = _unit(np.stack([np.frombuffer(vectors[i], kind) for i in own]))
                a, b = low[own], high[own]
                out.append(compare(ids[own][a], copies[own][a], unit[a], ids[own][b], copies[own][b], unit[b]))
            yield from pa.Table.from_batches(out).combine_chunks().to_batches()

    return tiles.repartition("pair").sortWithinPartitions("pair").mapInArrow(run, schema)


def lattice_groups(vectors: DataFrame, cosine: float = 0.95, tables: int = TABLES) -> DataFrame:
    """Links and components of vectors whose cosine is at least ``cosine``.

    Returns one row per ``vec_id``: ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest vec_id reachable, itself included) and ``kept`` (whether
    that is its own). Vectors that are null, empty, zero or hold a null or non-finite
    component link with nothing, nor do vectors of different lengths. Of rows with the
    same vec_id the largest vector counts; a null vec_id links with nothing. A component
    joined only through pairs that share no cell in any table stays in parts.

    Equal vectors are compared once, by the smallest of their vec_ids, and counted as
    often as they occur.
    """
    kind = np.float64 if isinstance(vectors.schema["embedding"].dataType.elementType, DoubleType) else np.float32
    vectors = vectors.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.max("embedding").alias("embedding"))
    # Two hashes stand for a vector, so that its copies are joined with their number by small rows.
    usable = F.when(F.col("vec_id").isNotNull(), _usable(F.col("embedding")))
    vectors = vectors.select("vec_id", usable.alias("embedding"))
    same = [F.when(F.col("embedding").isNotNull(), F.xxhash64(*x, "embedding")).alias(n) for n, x in (("h1", ()), ("h2", (F.lit(1),)))]
    vectors = vectors.select("vec_id", *same, "embedding")
    first = F.min(F.struct("vec_id", "embedding"))
    distinct = vectors.where("embedding is not null").groupBy("h1", "h2").agg(first.alias("first"), F.count("*").alias("copies"))
    distinct = saved(distinct.select("h1", "h2", "first.*", "copies"))

    def rows(with_cells: bool):
        def run(batches):
            for batch in batches:
                for own, found in _by_length(batch.column("embedding")):
                    keys = cells(_unit(found), tables) + found.shape[1] if with_cells else np.zeros((len(own), 1), np.int64)
                    data = pa.array([v.astype(kind).tobytes() for v in found], pa.binary())
                    ids, copies = (batch.column(c).take(pa.array(own)) for c in ("vec_id", "copies"))
                    for k in range(keys.shape[1]):
                        yield pa.RecordBatch.from_arrays([ids, copies, pa.array(keys[:, k]), data], ["vec_id", "copies", "cell", "vector"])

        return distinct.select("vec_id", "copies", "embedding").mapInArrow(run, "vec_id long, copies long, cell long, vector binary")

    def link(ids, _, unit, others, __, their):
        a, b = np.nonzero(unit @ their.T >= cosine)
        return link_batch(*stars(ids[a], others[b]))

    def count(ids, copies, unit, others, their_copies, their):
        near = (unit @ their.T >= cosine) & (ids[:, None] != others)
        found = [(ids, near @ their_copies)]
        if len(ids) != len(others) or (ids != others).any():
            found.append((others, copies @ near))
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x), pa.int64()) for x in zip(*found)], ["vec_id", "n"])

    # Equal pairs of a table's cells and of different tables' may meet; that does no harm.
    found = saved(components(_within(rows(True), "cell", link, "a long, b long", kind)).withColumnRenamed("node", "vec_id"))
    members = found.union(found.select("component", "component")).distinct()
    inside = rows(False).drop("cell").join(members, "vec_id")
    links = _within(inside, "component", count, "vec_id long, n long", kind).groupBy("vec_id").agg(F.sum("n").alias("others"))
    groups = distinct.select("h1", "h2", "vec_id", "copies").join(links, "vec_id", "left").join(found, "vec_id", "left")
    n_links = F.col("copies") - 1 + F.coalesce("others", F.lit(0))
    groups = groups.select("h1", "h2", n_links.alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
    component = F.coalesce("component_id", "vec_id")
    return vectors.drop("embedding").join(groups, ["h1", "h2"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept")
    )
