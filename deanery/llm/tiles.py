"""Deals the rows of groups to pairs of bounded tiles, so that groups of any size can be compared in blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tile_pairs(rows: DataFrame, key: str, group: list[str], tile_rows: int) -> DataFrame:
    """``rows`` with columns tile_a, tile_b and in_a: all rows that one task compares have equal group and tiles.

    A group of up to ``tile_rows`` rows is one tile, met once with tile_a = tile_b. A larger group is
    cut by the hash of ``key`` into tiles of about that size, and each row goes to every pair that its
    tile is part of, so every two rows of a group meet in exactly one pair.
    """
    sizes = rows.groupBy(*group).agg(F.ceil(F.count("*") / F.lit(tile_rows)).cast("int").alias("tiles"))
    own = F.expr(f"CAST(pmod(xxhash64({key}, 7), tiles) AS int)")
    return (rows.join(sizes, group).withColumn("tile", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
            .withColumn("tile_a", F.least("tile", "other")).withColumn("tile_b", F.greatest("tile", "other"))
            .withColumn("in_a", F.expr("tile <= other")).drop("tile", "other", "tiles"))
