"""Attendance and audit activity kept current as rows arrive, late rows included.

Attendance marks can arrive weeks after their class date, or before it, so
no event-time watermark can bound them. The stream instead keeps the
accepted (enrollment, day) keys as state: each micro-batch keeps its first
valid arrival per key, drops keys accepted earlier, appends the new marks
and folds their counts into the per-day table, which has one row per date.

Audit rows may be late by any time, too. Each micro-batch appends its own
counts per account, hour and action to the activity table, under the commit
that marks the micro-batch as done; readers add them up. So what a
micro-batch writes follows its own size, and no row is ever too late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deanery.functions.rules import canonical_mark
from deanery.functions.time import hour_start
from deanery.plans.common import mark_counts
from deanery.sources.store import TableStore, store_for
from deanery.sources.tables import SCHEMAS, table_path
from deanery.streaming.common import read_stream, run_stream

MARKS = T.StructType([T.StructField("attendance_id", T.LongType()), T.StructField("enrollment_id", T.StringType()),
                      T.StructField("date", T.DateType()), T.StructField("status", T.StringType())])
DAILY = T.StructType([T.StructField("date", T.DateType())] +
                     [T.StructField(c, T.LongType()) for c in ("marks", "present", "late", "absent")])
HOURLY = T.StructType([T.StructField("changed_by", T.StringType()), T.StructField("hour", T.TimestampNTZType()),
                       T.StructField("action_type", T.StringType()), T.StructField("entries", T.LongType())])
HOUR_KEYS = ["changed_by", "hour", "action_type"]


def process_marks(store: TableStore, batch: DataFrame, commit_id: str) -> None:
    """Accept one micro-batch of marks against the marks accepted before; update the daily counts."""
    spark = store.spark
    known = store.read("enrollment").select("enrollment_id").distinct()
    valid = (batch.select("attendance_id", "enrollment_id", "date", canonical_mark(F.col("status")).alias("status"))
             .where(F.col("status").isNotNull()).join(known, "enrollment_id", "left_semi"))
    first = (valid.groupBy("enrollment_id", "date")
             .agg(F.min_by(F.struct("attendance_id", "status"), "attendance_id").alias("m"))
             .select(F.col("m.attendance_id").alias("attendance_id"), "enrollment_id", "date",
                     F.col("m.status").alias("status")))
    if store.has("accepted_marks"):
        seen = store.read("accepted_marks", MARKS)
        # Only days present in this micro-batch can collide; files are sorted by date, so
        # Parquet row-group statistics skip the rest.
        bounds = first.agg(F.min("date"), F.max("date")).first()
        if bounds[0] is not None:
            seen = seen.where(F.col("date").between(bounds[0], bounds[1]))
        first = first.join(seen.select("enrollment_id", "date"), ["enrollment_id", "date"], "left_anti")
    marks_path = store.stage(commit_id, "accepted_marks", first.sortWithinPartitions("date"))
    added = spark.read.schema(MARKS).parquet(marks_path)
    delta = mark_counts(added, "date")
    old = store.read("daily_counts", DAILY) if store.has("daily_counts") else spark.createDataFrame([], DAILY)
    cols = ["marks", "present", "late", "absent"]
    merged = (old.alias("o").join(delta.alias("d"), "date", "full")
              .select("date", *[(F.coalesce(F.col(f"o.{c}"), F.lit(0)) + F.coalesce(F.col(f"d.{c}"), F.lit(0)))
                                .cast("long").alias(c) for c in cols]))
    daily_path = store.stage(commit_id, "daily_counts", merged)
    store.publish(commit_id, replace={"daily_counts": daily_path}, append={"accepted_marks": marks_path})


def start_attendance_stream(store: TableStore, marks_path: str, once: bool = True,
                            max_files_per_trigger: int | None = None):
    stream = read_stream(store.spark, marks_path, SCHEMAS["attendance"], max_files_per_trigger)
    return run_stream(stream, store, lambda b, cid: process_marks(store, b, cid), "attendance")


def daily_counts(store: TableStore) -> DataFrame:
    return store.read("daily_counts", DAILY)


def process_hourly(store: TableStore, batch: DataFrame, commit_id: str) -> None:
    """Append one micro-batch's number of audit rows per account, hour and action."""
    counts = (batch.select("changed_by", hour_start(F.col("action_date")).alias("hour"), "action_type")
              .groupBy(*HOUR_KEYS).agg(F.count("*").alias("entries")))
    store.publish(commit_id, append={"hourly_activity": store.stage(commit_id, "hourly_activity", counts)})


def start_audit_activity_stream(store: TableStore, audit_path: str, once: bool = True,
                                max_files_per_trigger: int | None = None):
    stream = read_stream(store.spark, audit_path, SCHEMAS["enrollment_audit"], max_files_per_trigger)
    return run_stream(stream, store, lambda b, cid: process_hourly(store, b, cid), "audit_activity", once)


def hourly_activity(store: TableStore) -> DataFrame:
    """Audit rows so far per account, hour and action."""
    return store.read("hourly_activity", HOURLY).groupBy(*HOUR_KEYS).agg(F.sum("entries").alias("entries"))


# -- jobs over a source folder --------------------------------------------

def attendance_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the folder's attendance feed to the end; marks per class date."""
    store = store_for(spark, "attendance_stream", folder, follows=True)
    start_attendance_stream(store, table_path(folder, "attendance"))
    return daily_counts(store)


def audit_activity_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the folder's audit log to the end; entries per account, hour and action."""
    store = store_for(spark, "audit_activity_stream", folder, follows=True)
    start_audit_activity_stream(store, table_path(folder, "enrollment_audit"))
    return hourly_activity(store)


AUDIT_ACTIVITY_HOURLY_SQL = """
SELECT changed_by, date_trunc('hour', action_date) AS hour, action_type, count(*)::BIGINT AS entries
FROM enrollment_audit GROUP BY 1, 2, 3
"""
