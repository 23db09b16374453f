"""Skew-safe positions in a sort order, globally or within groups.

A window ``row_number().over(partitionBy(g).orderBy(o))`` sorts each whole
group in one task, and without a group it pulls the whole table into a
single partition. Here Spark first deals the rows into ranges of the sort
key, so a hot group is spread over many ranges. Each row's position is its
row number inside its (group, range) plus the number of the group's rows in
earlier ranges, which comes from a small count table with one row per
(group, range).

The dealt rows are kept in the shared checkpoint folder. So the input is
computed once, and a recomputed task reads the same ranges again. The result
is exact as long as the order columns are unique within a group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deanery.session import shared_dir

#: About how many rows a range holds; the number of ranges follows from the size of the table.
ROWS_PER_RANGE = 500_000


def with_range_bucket(df: DataFrame, cols: Sequence[str], out: str = "_bucket", buckets: int | None = None,
                      sized_by: DataFrame | None = None) -> DataFrame:
    """``df`` dealt into ranges of ``cols`` (lexicographic, NULL first), with the range's number in int ``out``.

    Equal keys share a range, and a range holds only keys below those of the next one. Without
    ``buckets``, their number grows with the rows of ``sized_by``, a cheaper table of about the same
    size (such as the raw input of a long plan), or else of ``df`` itself.
    """
    if buckets is None:
        rows = (df if sized_by is None else sized_by).count()
        buckets = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-rows // ROWS_PER_RANGE))
    shared_dir(df.sparkSession)
    return df.repartitionByRange(buckets, *cols).withColumn(out, F.spark_partition_id()).checkpoint()


def ordered_positions(df: DataFrame, order_by: Sequence[str], group_by: Sequence[str] = (),
                      out: str = "position", start: int | Column = 0,
                      sized_by: DataFrame | None = None) -> DataFrame:
    """Add ``out`` = start + 1, 2, 3, ... in ``order_by`` order, restarting per ``group_by``.

    Positions are dense. Rows equal in every order column are numbered in an
    arbitrary order, so callers pass a unique tie-breaker as the last order
    column when the result must be exact. ``start`` may be a column.
    ``sized_by`` is passed on to :func:`with_range_bucket`.
    """
    group_by, order_by = list(group_by), list(order_by)
    # The group travels as one struct column: struct equality treats NULL fields as equal, so a
    # plain equi-join on (_gk, _bucket) is NULL-safe and matches the window's partitioning, and
    # only the small offset table moves for the join.
    tagged = (with_range_bucket(df, [*group_by, *order_by], sized_by=sized_by)
              .withColumn("_gk", F.struct(*[F.col(g) for g in group_by])))
    local = Window.partitionBy("_gk", "_bucket").orderBy(*order_by)
    ranked = tagged.withColumn("_local", F.row_number().over(local))
    # Counted with a map-side partial aggregate: only one row per (group, bucket) per task moves.
    counts = tagged.groupBy("_gk", "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("_gk").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_gk", "_bucket",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    if not group_by:
        # One row per range, each standing for ROWS_PER_RANGE rows, so broadcasting it is safe.
        offsets = F.broadcast(offsets)
    start_col = start if isinstance(start, Column) else F.lit(start)
    joined = ranked.join(offsets, ["_gk", "_bucket"], "inner")
    return joined.withColumn(out, (start_col + F.col("_offset") + F.col("_local")).cast("long")) \
        .drop("_gk", "_bucket", "_local", "_offset")


def dense_ids(df: DataFrame, order_by: Sequence[str], out: str = "id",
              start: int | Column = 0, sized_by: DataFrame | None = None) -> DataFrame:
    """Gap-free ids start+1, start+2, ... over the whole table in ``order_by`` order."""
    return ordered_positions(df, order_by, (), out, start, sized_by)
