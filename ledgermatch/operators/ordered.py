"""Running totals and carried-forward values in key order, without sending a whole
key to one task.

A window partitioned by key sorts every row of a key in one task, so one hot key
holding a third of the data would be one task's work. Here the rows are first
range-partitioned on (key, order), which spreads a hot key over consecutive slices.
Windows work within (slice, key), and a small table of per-slice totals and last
values gives each slice its offset from the ones before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def scan_in_order(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str | None = None,
    carry: Sequence[str] = (),
    total_name: str = "running_total",
) -> DataFrame:
    """Add ``total_name`` (inclusive running total of the decimal column ``value``)
    and ``last_<c>`` (last non-NULL ``c`` at or before the row) per key, rows taken
    in ``order``. Rows of a key that tie in ``order`` must be equal.

    The sliced rows are checkpointed, since the offsets and the rows themselves must
    see the same slices."""
    sliced = df.repartitionByRange(*keys, *order).withColumn("_slice", F.spark_partition_id()).checkpoint()
    here = Window.partitionBy("_slice", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    latest = F.struct(*order)

    ends, offsets, added = [], [], []
    if value:
        total_type = f"decimal(38,{df.schema[value].dataType.scale})"
        ends.append(F.sum(value).alias("_total"))
        offsets.append(F.sum("_total").over(before).alias("_offset"))
        running = F.coalesce(F.sum(value).over(here), F.lit(0)) + F.coalesce("_offset", F.lit(0))
        added.append(running.cast(total_type).alias(total_name))
    for c in carry:
        ends.append(F.max_by(c, F.when(F.col(c).isNotNull(), latest)).alias(f"_end_{c}"))
        offsets.append(F.last(f"_end_{c}", ignorenulls=True).over(before).alias(f"_before_{c}"))
        added.append(F.coalesce(F.last(c, ignorenulls=True).over(here), f"_before_{c}").alias(f"last_{c}"))

    slices = sliced.groupBy("_slice", *keys).agg(*ends)
    slices = slices.select(*[F.col(k).alias(f"_of_{k}") for k in ["_slice", *keys]], *offsets)
    same = [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in ["_slice", *keys]]
    return sliced.join(slices, same, "left").select(*df.columns, *added)
