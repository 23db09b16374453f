"""Streams give the batch answers whatever the micro-batch boundaries, and survive restarts."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from deanery.plans import attendance, enrollment, grades
from deanery.sources.store import TableStore
from deanery.sources.tables import Tables
from deanery.streaming import activity, requests

from .conftest import data_root


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _texts(df):
    return sorted(str(tuple(r)) for r in df.collect())


def _split_files(df, order_col, parts, folder):
    """Write ``df`` as ``parts`` files in ``order_col`` order, one file per range (arrival order)."""
    bounds = df.approxQuantile(order_col, [i / parts for i in range(1, parts)], 0.0)
    edges = [None, *bounds, None]
    for i in range(parts):
        lo, hi = edges[i], edges[i + 1]
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col(order_col) > lo)
        if hi is not None:
            cond = cond & (F.col(order_col) <= hi)
        df.where(cond).coalesce(1).write.parquet(os.path.join(folder, f"part-{i:03d}"))
    return folder


def _setup(spark, table, order_col, parts):
    source = os.path.join(data_root(), "sf0.001")
    work = tempfile.mkdtemp(prefix="deanery-stream-")
    t = Tables(spark, source)
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    files = []
    staged = _split_files(t[table], order_col, parts, os.path.join(work, "staged"))
    for name in sorted(os.listdir(staged)):
        files.append(os.path.join(staged, name))
    return t, TableStore(spark, os.path.join(work, "store"), source), landing, files


def _land(files, landing, upto):
    for path in files[:upto]:
        target = os.path.join(landing, os.path.basename(path) + ".parquet")
        if not os.path.exists(target):
            for name in os.listdir(path):
                if name.endswith(".parquet"):
                    os.link(os.path.join(path, name), target)


def test_enroll_stream_matches_batch_across_restart(spark):
    t, store, landing, files = _setup(spark, "enroll_request", "request_seq", 4)
    _land(files, landing, 2)
    requests.start_enroll_stream(store, landing, max_files_per_trigger=1)
    _land(files, landing, 4)
    requests.start_enroll_stream(store, landing, max_files_per_trigger=1)
    assert _rows(requests.enroll_stream_outcomes(store)) == _rows(enrollment.enroll_outcomes(t))
    assert _texts(store.read("enrollment")) == _texts(enrollment.enroll_apply(t))
    assert _rows(store.read("enrollment_audit")) == _rows(
        t.enrollment_audit.unionByName(enrollment.audit_inserts(t)))
    assert _rows(requests.seat_table(store)) == _rows(enrollment.seat_availability(t))


def test_grade_stream_matches_batch(spark):
    t, store, landing, files = _setup(spark, "grade_request", "request_seq", 3)
    _land(files, landing, 3)
    requests.start_grade_stream(store, landing, max_files_per_trigger=1)
    assert _rows(store.read("grade_outcomes", None)) == _rows(grades.grade_outcomes(t))
    assert _texts(store.read("enrollment")) == _texts(grades.grade_apply(t))
    assert _rows(store.read("enrollment_audit")) == _rows(t.enrollment_audit.unionByName(grades.audit_updates(t)))


def test_attendance_stream_matches_batch(spark):
    t, store, landing, files = _setup(spark, "attendance", "attendance_id", 3)
    _land(files, landing, 3)
    activity.start_attendance_stream(store, landing, max_files_per_trigger=1)
    assert _rows(activity.daily_counts(store)) == _rows(attendance.attendance_daily_counts(t))


def test_audit_activity_stream_matches_batch(spark):
    t, store, landing, files = _setup(spark, "enrollment_audit", "audit_id", 3)
    _land(files, landing, 3)
    activity.start_audit_activity_stream(store, landing, max_files_per_trigger=1)
    got = _rows(activity.hourly_activity(store))
    hourly = (t.enrollment_audit.groupBy("changed_by", F.date_trunc("hour", "action_date").alias("hour"),
                                         "action_type").agg(F.count(F.lit(1)).alias("entries")))
    assert got == _rows(hourly)


def test_very_late_audit_rows_count(spark, tmp_path):
    rows = [(1, "2025-03-01 10:15:00"), (2, "2025-06-01 08:00:00"), (3, "2025-03-01 10:59:59"), (4, None)]
    table = spark.createDataFrame(rows, "audit_id long, at string").selectExpr(
        "audit_id", "CAST(at AS timestamp_ntz) AS action_date", "'clerk' AS changed_by", "'INSERT' AS action_type")
    store = TableStore(spark, str(tmp_path))
    for i in (1, 2, 3, 4):
        activity.process_hourly(store, table.where(f"audit_id = {i}"), f"audit_activity@{i}")
    assert sorted((str(r["hour"]), r["entries"]) for r in activity.hourly_activity(store).collect()) == [
        ("2025-03-01 10:00:00", 2), ("2025-06-01 08:00:00", 1), ("None", 1)]


def test_a_grade_batch_writes_only_its_own_grades(spark, tmp_path):
    """Grades arrive out of order; the newest request counts, and a second batch adds one row to the grade table."""
    source = os.path.join(data_root(), "sf0.001")
    ids = [r[0] for r in Tables(spark, source).enrollment.select("enrollment_id").distinct().orderBy("enrollment_id").limit(50).collect()]
    store = TableStore(spark, str(tmp_path), source)

    def requested(rows):
        return spark.createDataFrame(rows, "request_seq long, enrollment_id string, grade string")

    requests.process_grade_batch(store, requested([(100 + i, e, "B") for i, e in enumerate(ids)]), "grades@0")
    requests.process_grade_batch(store, requested([(5, ids[0], "F")]), "grades@1")
    requests.process_grade_batch(store, requested([(500, ids[1], "A")]), "grades@2")
    parts = [spark.read.parquet(p).count() for p in store.paths("grades")]
    assert parts == [50, 1, 1]
    graded = {r["enrollment_id"]: r["grade"] for r in requests.graded_enrollment(store).collect()}
    assert [graded[e] for e in ids[:3]] == ["B", "A", "B"]
