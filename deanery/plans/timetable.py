"""Timetable clashes: shared classrooms, teachers booked twice, students in two places at once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deanery.functions.rules import is_active
from deanery.functions.schedule import SCHEDULE_PATTERN, schedule_parts
from deanery.operators.intervals import overlapping_pairs
from deanery.sources.tables import Tables


def _sections(t: Tables) -> DataFrame:
    return t.course_offering.select("offering_id", "semester_id", "faculty_id", "classroom",
                                    schedule_parts(F.col("schedule")).alias("slot"))


def classroom_conflicts(t: Tables) -> DataFrame:
    """Pairs of sections booked into one classroom in one term at overlapping times."""
    s = _sections(t).where(F.col("classroom").isNotNull()).select("offering_id", "classroom", "semester_id", "slot")
    pairs = overlapping_pairs(s, "offering_id", ["classroom", "semester_id"])
    return pairs.select(F.col("offering_id_a").alias("offering_a"), F.col("offering_id_b").alias("offering_b"),
                        "classroom", "semester_id")


def faculty_timetable_clash(t: Tables) -> DataFrame:
    """Teachers booked to teach two sections of one term at overlapping times."""
    s = _sections(t).where(F.col("faculty_id").isNotNull()).select("offering_id", "faculty_id", "semester_id", "slot")
    pairs = overlapping_pairs(s, "offering_id", ["faculty_id", "semester_id"])
    return pairs.select("faculty_id", F.col("offering_id_a").alias("offering_a"),
                        F.col("offering_id_b").alias("offering_b"), "semester_id")


def student_timetable_clash(t: Tables) -> DataFrame:
    """Students whose active enrollments of one term meet at overlapping times."""
    active = (t.enrollment.where(is_active(F.col("status")) & F.col("student_id").isNotNull())
              .select("student_id", "offering_id").distinct())
    s = active.join(_sections(t).select("offering_id", "semester_id", "slot"), "offering_id")
    pairs = overlapping_pairs(s, "offering_id", ["student_id", "semester_id"])
    return pairs.select("student_id", F.col("offering_id_a").alias("offering_a"),
                        F.col("offering_id_b").alias("offering_b"), "semester_id")


_SLOTS_SQL = f"""
SELECT *, string_split(regexp_extract(n, '{SCHEDULE_PATTERN}', 1), '/') AS days,
       CAST(regexp_extract(n, '{SCHEDULE_PATTERN}', 2) AS INTEGER) * 60
         + CAST(regexp_extract(n, '{SCHEDULE_PATTERN}', 3) AS INTEGER) AS s,
       CAST(regexp_extract(n, '{SCHEDULE_PATTERN}', 4) AS INTEGER) * 60
         + CAST(regexp_extract(n, '{SCHEDULE_PATTERN}', 5) AS INTEGER) AS e
FROM (SELECT *, lower(trim(schedule)) AS n FROM course_offering) WHERE regexp_matches(n, '{SCHEDULE_PATTERN}')
"""

_CLASH = "a.s < b.e AND b.s < a.e AND a.s < a.e AND b.s < b.e AND len(list_intersect(a.days, b.days)) > 0"

CLASSROOM_CONFLICTS_SQL = f"""
WITH x AS ({_SLOTS_SQL})
SELECT DISTINCT a.offering_id AS offering_a, b.offering_id AS offering_b, a.classroom, a.semester_id
FROM x a JOIN x b ON a.classroom = b.classroom AND a.semester_id = b.semester_id AND a.offering_id < b.offering_id
WHERE {_CLASH}
"""

FACULTY_TIMETABLE_CLASH_SQL = f"""
WITH x AS ({_SLOTS_SQL})
SELECT DISTINCT a.faculty_id, a.offering_id AS offering_a, b.offering_id AS offering_b, a.semester_id
FROM x a JOIN x b ON a.faculty_id = b.faculty_id AND a.semester_id = b.semester_id AND a.offering_id < b.offering_id
WHERE {_CLASH}
"""

STUDENT_TIMETABLE_CLASH_SQL = f"""
WITH x AS ({_SLOTS_SQL}),
e AS (SELECT DISTINCT student_id, offering_id FROM enrollment WHERE lower(status) = 'active'),
y AS (SELECT e.student_id, x.* FROM e JOIN x ON e.offering_id = x.offering_id)
SELECT DISTINCT a.student_id, a.offering_id AS offering_a, b.offering_id AS offering_b, a.semester_id
FROM y a JOIN y b ON a.student_id = b.student_id AND a.semester_id = b.semester_id AND a.offering_id < b.offering_id
WHERE {_CLASH}
"""


def undersized_classrooms(t: Tables) -> DataFrame:
    """Sections that may hold more students than their classroom has seats, with the number of seats missing."""
    booked = t.course_offering.select("offering_id", "semester_id", "classroom", "max_capacity").join(t.classroom, "classroom")
    short = F.col("max_capacity").cast("long") - F.col("seats")
    return booked.where(short > 0).select("offering_id", "semester_id", "classroom", "max_capacity", "seats",
                                          short.alias("seats_short"))


UNDERSIZED_CLASSROOMS_SQL = """
SELECT o.offering_id, o.semester_id, o.classroom, o.max_capacity, r.seats, o.max_capacity::BIGINT - r.seats AS seats_short
FROM course_offering o JOIN classroom r ON o.classroom = r.classroom WHERE o.max_capacity > r.seats
"""
