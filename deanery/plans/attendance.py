"""Attendance: accepted marks, rates per enrollment and section, absence streaks, daily counts.

The feed repeats marks and delivers some late; a mark counts when its
enrollment exists, its status is Present, Absent or Late (trimmed, any case)
and it is the first such arrival for its (enrollment, day). All reports start
from those accepted marks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deanery.functions.rules import is_active
from deanery.plans.common import accepted_marks, distinct_rows, mark_counts
from deanery.sources.tables import Tables


def attendance_ingest(t: Tables) -> DataFrame:
    """The marks an ingest of the attendance feed stores, in canonical spelling."""
    return accepted_marks(t.attendance, t.enrollment)


def _rate(df: DataFrame) -> DataFrame:
    return df.withColumn("attendance_rate", (F.col("present") + F.col("late")) / F.col("marks"))


def attendance_rate_enrollment(t: Tables) -> DataFrame:
    """Marks by status and attendance rate of each enrollment."""
    counts = mark_counts(accepted_marks(t.attendance, t.enrollment), "enrollment_id")
    return _rate(counts).select("enrollment_id", "marks", "present", "late", "absent", "attendance_rate")


def attendance_rate_offering(t: Tables) -> DataFrame:
    """Marks by status, enrollments with marks and attendance rate of each section."""
    per_enrollment = mark_counts(accepted_marks(t.attendance, t.enrollment), "enrollment_id")
    owner = (distinct_rows(t.enrollment, "enrollment_id", "offering_id")
             .join(t.course_offering.select("offering_id"), "offering_id", "left_semi"))
    per_section = (per_enrollment.join(owner, "enrollment_id")
                   .groupBy("offering_id").agg(
                       F.countDistinct("enrollment_id").alias("enrollments"),
                       *[F.sum(c).cast("long").alias(c) for c in ("marks", "present", "late", "absent")]))
    return _rate(per_section).select("offering_id", "enrollments", "marks", "present", "late", "absent",
                                     "attendance_rate")


def chronic_absence(t: Tables, min_marks: int = 5, threshold: float = 0.2) -> DataFrame:
    """Active enrollments absent from at least ``threshold`` of at least ``min_marks`` marks."""
    counts = mark_counts(accepted_marks(t.attendance, t.enrollment), "enrollment_id")
    active = (distinct_rows(t.enrollment, "enrollment_id", "student_id", "offering_id", "status")
              .where(is_active(F.col("status"))))
    return (active.join(counts, "enrollment_id")
            .where((F.col("marks") >= min_marks) & (F.col("absent") / F.col("marks") >= threshold))
            .select("enrollment_id", "student_id", "offering_id", "marks", "absent",
                    (F.col("absent") / F.col("marks")).alias("absence_rate")))


def longest_absence_streak(t: Tables) -> DataFrame:
    """Longest run of consecutive Absent marks per enrollment, and where the earliest such run starts.

    Runs are found with the gaps-and-islands trick: within an enrollment, the
    difference between a mark's position and its position among Absent marks
    is constant along a run of Absent marks.
    """
    marks = accepted_marks(t.attendance, t.enrollment)
    w = Window.partitionBy("enrollment_id").orderBy("date")
    wa = Window.partitionBy("enrollment_id", "is_absent").orderBy("date")
    runs = (marks.withColumn("is_absent", F.col("status") == "Absent")
            .withColumn("island", F.row_number().over(w) - F.row_number().over(wa)))
    streaks = (runs.where("is_absent").groupBy("enrollment_id", "island")
               .agg(F.count(F.lit(1)).alias("length"), F.min("date").alias("start")))
    best = streaks.groupBy("enrollment_id").agg(
        F.max_by(F.struct("length", "start"), F.struct(F.col("length"), F.datediff(F.lit("9999-12-31"), F.col("start"))))
        .alias("b"))
    totals = marks.groupBy("enrollment_id").agg(F.count(F.lit(1)).alias("marks"))
    return (totals.join(best, "enrollment_id", "left")
            .select("enrollment_id", "marks",
                    F.coalesce(F.col("b.length"), F.lit(0)).cast("long").alias("longest_streak"),
                    F.col("b.start").alias("streak_start")))


def attendance_daily_counts(t: Tables) -> DataFrame:
    """Present, late and absent marks per class date."""
    counts = mark_counts(accepted_marks(t.attendance, t.enrollment), "date")
    return counts.select("date", "marks", "present", "late", "absent")


def attendance_lateness_profile(t: Tables) -> DataFrame:
    """How many days after the class date marks arrive, with shares and the cumulative share."""
    lateness = F.datediff(F.to_date("recorded_at"), F.col("date")).alias("lateness_days")
    per_day = t.attendance.select(lateness).groupBy("lateness_days").agg(F.count(F.lit(1)).alias("marks"))
    # One row per distinct lateness value: a few hundred rows at most, so a global window is cheap.
    w = Window.orderBy("lateness_days").rowsBetween(Window.unboundedPreceding, 0)
    total = F.sum("marks").over(Window.partitionBy())
    return (per_day.withColumn("share", F.col("marks") / total)
            .withColumn("cumulative_share", F.sum("marks").over(w) / total)
            .select(F.col("lateness_days").cast("int").alias("lateness_days"), "marks", "share",
                    "cumulative_share"))


ACCEPTED_MARKS_SQL = """
SELECT attendance_id, enrollment_id, date, status FROM (
  SELECT attendance_id, enrollment_id, date,
         CASE lower(trim(status)) WHEN 'present' THEN 'Present' WHEN 'absent' THEN 'Absent'
              WHEN 'late' THEN 'Late' END AS status,
         row_number() OVER (PARTITION BY enrollment_id, date ORDER BY attendance_id) AS rn
  FROM attendance
  WHERE lower(trim(status)) IN ('present', 'absent', 'late')
    AND enrollment_id IN (SELECT enrollment_id FROM enrollment))
WHERE rn = 1
"""

ATTENDANCE_INGEST_SQL = ACCEPTED_MARKS_SQL

_COUNTS = ("count(*)::BIGINT AS marks, count(*) FILTER (WHERE status = 'Present')::BIGINT AS present, "
           "count(*) FILTER (WHERE status = 'Late')::BIGINT AS late, "
           "count(*) FILTER (WHERE status = 'Absent')::BIGINT AS absent")

ATTENDANCE_RATE_ENROLLMENT_SQL = f"""
SELECT *, (present + late) / marks AS attendance_rate FROM (
  SELECT enrollment_id, {_COUNTS} FROM ({ACCEPTED_MARKS_SQL}) GROUP BY enrollment_id)
"""

ATTENDANCE_RATE_OFFERING_SQL = f"""
SELECT *, (present + late) / marks AS attendance_rate FROM (
  SELECT e.offering_id, count(DISTINCT m.enrollment_id)::BIGINT AS enrollments,
         count(*)::BIGINT AS marks, count(*) FILTER (WHERE m.status = 'Present')::BIGINT AS present,
         count(*) FILTER (WHERE m.status = 'Late')::BIGINT AS late,
         count(*) FILTER (WHERE m.status = 'Absent')::BIGINT AS absent
  FROM ({ACCEPTED_MARKS_SQL}) m
  JOIN (SELECT DISTINCT enrollment_id, offering_id FROM enrollment) e ON m.enrollment_id = e.enrollment_id
  WHERE e.offering_id IN (SELECT offering_id FROM course_offering)
  GROUP BY e.offering_id)
"""

CHRONIC_ABSENCE_SQL = f"""
WITH c AS (SELECT enrollment_id, {_COUNTS} FROM ({ACCEPTED_MARKS_SQL}) GROUP BY enrollment_id)
SELECT e.enrollment_id, e.student_id, e.offering_id, c.marks, c.absent, c.absent / c.marks AS absence_rate
FROM (SELECT DISTINCT enrollment_id, student_id, offering_id, status FROM enrollment) e
JOIN c ON e.enrollment_id = c.enrollment_id
WHERE lower(e.status) = 'active' AND c.marks >= 5 AND c.absent / c.marks >= 0.2
"""

LONGEST_ABSENCE_STREAK_SQL = f"""
WITH m AS ({ACCEPTED_MARKS_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY enrollment_id ORDER BY date)
              - row_number() OVER (PARTITION BY enrollment_id, status = 'Absent' ORDER BY date) AS island
      FROM m),
s AS (SELECT enrollment_id, island, count(*) AS len, min(date) AS start FROM r WHERE status = 'Absent'
      GROUP BY enrollment_id, island),
b AS (SELECT enrollment_id, len, start FROM (
        SELECT *, row_number() OVER (PARTITION BY enrollment_id ORDER BY len DESC, start) AS rn FROM s) WHERE rn = 1),
t AS (SELECT enrollment_id, count(*) AS marks FROM m GROUP BY enrollment_id)
SELECT t.enrollment_id, t.marks::BIGINT AS marks, coalesce(b.len, 0)::BIGINT AS longest_streak, b.start AS streak_start
FROM t LEFT JOIN b ON t.enrollment_id = b.enrollment_id
"""

ATTENDANCE_DAILY_COUNTS_SQL = f"""
SELECT date, {_COUNTS} FROM ({ACCEPTED_MARKS_SQL}) GROUP BY date
"""

ATTENDANCE_LATENESS_PROFILE_SQL = """
WITH d AS (SELECT (CAST(recorded_at AS DATE) - date)::INTEGER AS lateness_days, count(*) AS marks
           FROM attendance GROUP BY 1)
SELECT lateness_days, marks::BIGINT AS marks, marks / sum(marks) OVER () AS share,
       sum(marks) OVER (ORDER BY lateness_days) / sum(marks) OVER () AS cumulative_share
FROM d
"""
