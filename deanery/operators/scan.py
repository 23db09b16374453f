"""Skew-safe looks at earlier rows of a group: the last non-NULL value so far, and the row just before.

A window ``last(v, ignorenulls).over(partitionBy(g).orderBy(o))`` sorts a
whole group in one task. Here rows are cut into range buckets of
(group, order) first, so a hot group spans many buckets: each bucket scans
its own slice of the group, and the value carried in from earlier slices
comes from a small table with one row per (bucket, group).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deanery.operators.ordering import with_range_bucket


def carry_forward(df: DataFrame, group_by: Sequence[str], order_by: str,
                  values: Sequence[str], inclusive: bool = True, suffix: str = "_last",
                  sized_by: DataFrame | None = None) -> DataFrame:
    """Add ``<value><suffix>``: the latest non-NULL ``value`` of the group up to this row.

    ``order_by`` must be unique within a group. With ``inclusive=False`` the
    row itself is excluded (the value as it stood just before the row).
    ``sized_by`` is passed on to :func:`with_range_bucket`.
    """
    group_by = list(group_by)
    base = with_range_bucket(df, [*group_by, order_by], out="_slice", sized_by=sized_by)
    end = 0 if inclusive else -1
    local = Window.partitionBy("_slice", *group_by).orderBy(order_by).rowsBetween(
        Window.unboundedPreceding, end)
    tagged = base
    for v in values:
        tagged = tagged.withColumn(f"_local_{v}", F.last(v, ignorenulls=True).over(local))
    # The last non-NULL value of each (slice, group), then the latest of those from earlier slices.
    seg = base.groupBy("_slice", *group_by).agg(
        *[F.max_by(v, F.when(F.col(v).isNotNull(), F.col(order_by))).alias(f"_seg_{v}") for v in values])
    earlier = Window.partitionBy(*group_by).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    seg = seg.select(F.col("_slice").alias("_seg_slice"), *[F.col(g).alias(f"_g_{g}") for g in group_by],
                     *[F.last(f"_seg_{v}", ignorenulls=True).over(earlier).alias(f"_carry_{v}")
                       for v in values])
    cond = tagged["_slice"] == seg["_seg_slice"]
    for g in group_by:
        cond = cond & tagged[g].eqNullSafe(seg[f"_g_{g}"])
    out = tagged.join(seg, cond, "inner").drop("_seg_slice")
    for v in values:
        out = out.withColumn(f"{v}{suffix}", F.coalesce(f"_local_{v}", f"_carry_{v}"))
    return out.drop("_slice", *[f"_g_{g}" for g in group_by],
                    *[f"_local_{v}" for v in values], *[f"_carry_{v}" for v in values])


def previous_values(df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], values: Sequence[str],
                    suffix: str = "_before", sized_by: DataFrame | None = None) -> DataFrame:
    """Add ``<value><suffix>``: ``value`` of the row just before this one in its group, NULL included.

    The first row of a group has NULL. ``order_by`` must be unique within a group. A range begins where the
    one before it ended, so all that a range needs from outside is the last row of that one: a table with
    one row per range, however large a group is. ``sized_by`` is passed on to :func:`with_range_bucket`.
    """
    keys = [*group_by, *order_by]
    base = with_range_bucket(df, keys, out="_slice", sized_by=sized_by)
    row = F.struct(F.struct(*group_by).alias("of"), F.struct(*values).alias("values"))
    last = base.groupBy("_slice").agg(F.max_by(row, F.struct(*keys)).alias("_row"))
    ended = last.select("_slice", F.lag("_row").over(Window.orderBy("_slice")).alias("_ended"))
    before = F.coalesce(F.lag(row).over(Window.partitionBy("_slice").orderBy(*keys)), F.col("_ended"))

    def value(name: str) -> Column:
        return F.when(F.col("_prior")["of"].eqNullSafe(F.struct(*group_by)), F.col("_prior")["values"][name])

    return (base.join(F.broadcast(ended), "_slice").withColumn("_prior", before)
            .select(*df.columns, *[value(v).alias(f"{v}{suffix}") for v in values]))
