"""Gapless numbers inside groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PARTS = 1024


def number_rows(rows: DataFrame, keys: list[str], order: Column, name: str) -> DataFrame:
    """Number the rows of each group from 0 by the long ``order``, which should be a hash.

    A plain window would sort a whole group in one task.  Here each group is cut into
    1024 ranges of ``order``; a window numbers the rows inside each range, and the
    counts of the ranges before it, at most 1024 per group, are added.  Ties fall to the other columns,
    so only rows that are alike in all of them can swap numbers.
    """
    part = F.shiftright(order, 54).cast("int").alias("_part")
    ranged = rows.withColumn("_order", order).withColumn("_part", part)
    counts = ranged.groupBy(*keys, "_part").agg(F.count("*").alias("_count"))
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(
        *[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)],
        F.col("_part").alias("_part_of"),
        F.coalesce(F.sum("_count").over(before), F.lit(0)).alias("_before"),
    )
    inside = Window.partitionBy(*keys, "_part").orderBy("_order", *[c for c in rows.columns if c not in keys])
    numbered = ranged.withColumn("_inside", F.row_number().over(inside) - 1)
    same = F.col("_part") == F.col("_part_of")
    for i, k in enumerate(keys):
        same = same & F.col(k).eqNullSafe(F.col(f"_key{i}"))
    return numbered.join(counts, same).select(*rows.columns, (F.col("_before") + F.col("_inside")).cast("long").alias(name))
