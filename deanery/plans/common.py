"""Building blocks shared by many jobs: deduplicated tables and per-section counts.

Raw extracts may repeat a row identically; jobs that count rows work on
``distinct_rows``. Jobs that only count distinct ids need no dedup pass at
all, because ``count(DISTINCT id)`` already ignores repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deanery.functions.rules import canonical_mark

#: About how many rows :func:`dealt` puts in a partition.
ROWS_PER_PARTITION = 500_000


def distinct_rows(df: DataFrame, *cols: str) -> DataFrame:
    """Identical rows once (optionally of a projection)."""
    return (df.select(*cols) if cols else df).distinct()


def dealt(df: DataFrame, *cols: str, spread: int = 1) -> DataFrame:
    """``df`` with rows equal in ``cols`` in one partition, in more partitions the more rows it has.

    So a task that groups or joins by ``cols`` needs no more memory when the table grows.
    ``spread`` is how many rows such a task makes of each.
    """
    partitions = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-df.count() * spread // ROWS_PER_PARTITION))
    return df.repartition(partitions, *cols)


def section_seats(enrollment: DataFrame) -> DataFrame:
    """offering_id -> seats: distinct enrollment ids naming the offering, any status.

    Aggregated before any join, so the hot section becomes one row instead of
    a skewed join partition.
    """
    return (enrollment.where(F.col("offering_id").isNotNull())
            .groupBy("offering_id")
            .agg(F.countDistinct("enrollment_id").alias("seats")))


def accepted_marks(attendance: DataFrame, enrollment: DataFrame) -> DataFrame:
    """Attendance marks an ingest accepts: known enrollment, valid status, first arrival per day.

    Returns attendance_id, enrollment_id, date, status (canonical spelling).
    The first arrival per (enrollment_id, date) is taken with ``min_by`` in a
    grouped aggregate, which combines map-side, instead of a window that
    would sort every mark of an enrollment in one task.
    """
    known = enrollment.select("enrollment_id").where(F.col("enrollment_id").isNotNull()).distinct()
    marks = (attendance
             .select("attendance_id", "enrollment_id", "date",
                     canonical_mark(F.col("status")).alias("status"))
             .where(F.col("status").isNotNull())
             .join(known, "enrollment_id", "left_semi"))
    first = (marks.groupBy("enrollment_id", "date")
             .agg(F.min_by(F.struct("attendance_id", "status"), "attendance_id").alias("m")))
    return first.select(F.col("m.attendance_id").alias("attendance_id"), "enrollment_id", "date",
                        F.col("m.status").alias("status"))


def mark_counts(marks: DataFrame, *keys: str) -> DataFrame:
    """present, late, absent and marks per key over accepted marks."""
    return marks.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("marks"),
        F.count(F.when(F.col("status") == "Present", 1)).alias("present"),
        F.count(F.when(F.col("status") == "Late", 1)).alias("late"),
        F.count(F.when(F.col("status") == "Absent", 1)).alias("absent"),
    )
