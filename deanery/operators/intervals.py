"""Overlap joins of weekly time slots without forming all pairs of a group.

Each slot (a day and a [start, end) range in minutes) is cut into the hour
buckets it touches, at most 24 per day. Two slots can only overlap when they
share a day and an hour bucket, so an equi-join on (group, day, bucket)
produces just the candidate pairs, which the exact overlap test then checks.
This is the usual bucketed range join: the work grows with the number of
real overlaps, not with the square of a group's size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKET_MINUTES = 60


def overlapping_pairs(slots: DataFrame, id_col: str, group_by: Sequence[str]) -> DataFrame:
    """Pairs (``<id>_a`` < ``<id>_b``) of rows in the same group whose slots overlap.

    ``slots`` has ``id_col``, the group columns and a ``slot`` struct of
    (days, start, end) as made by ``schedule_parts``; NULL slots never pair.
    """
    group_by = list(group_by)
    cut = (slots.where(F.col("slot").isNotNull())
           .select(id_col, *group_by,
                   F.explode("slot.days").alias("_day"),
                   F.col("slot.start").alias("_start"), F.col("slot.end").alias("_end"))
           .withColumn("_bucket", F.explode(F.sequence(
               F.floor(F.col("_start") / BUCKET_MINUTES).cast("int"),
               F.floor((F.col("_end") - 1) / BUCKET_MINUTES).cast("int")))))
    a = cut.select(F.col(id_col).alias(f"{id_col}_a"), *group_by, "_day", "_bucket",
                   F.col("_start").alias("_sa"), F.col("_end").alias("_ea"))
    b = cut.select(F.col(id_col).alias(f"{id_col}_b"), *group_by, "_day", "_bucket",
                   F.col("_start").alias("_sb"), F.col("_end").alias("_eb"))
    # An overlap starts at the later start, which lies in one bucket both slots touch; keeping only
    # that bucket reports each overlapping pair once per day instead of once per shared hour.
    first_shared = F.floor(F.greatest("_sa", "_sb") / BUCKET_MINUTES).cast("int")
    pairs = (a.join(b, [*group_by, "_day", "_bucket"])
             .where((F.col(f"{id_col}_a") < F.col(f"{id_col}_b"))
                    & (F.col("_sa") < F.col("_eb")) & (F.col("_sb") < F.col("_ea"))
                    & (F.col("_bucket") == first_shared)))
    return pairs.select(f"{id_col}_a", f"{id_col}_b", *group_by).distinct()
