"""Academic analytics: section fill, term and course trends, loads, retakes, cohorts and GPAs.

The fact table (enrollment) is reduced to per-section or per-student rows
before it meets the dimensions wherever the measure allows it, and ids are
counted with ``count(DISTINCT ...)`` so repeated extract rows never inflate a
number. Windows only ever run over dimension-sized groups (terms of one
course, courses of one department).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deanery.functions.rules import grade_points
from deanery.functions.time import hour_start
from deanery.plans.common import distinct_rows, section_seats
from deanery.plans.reports import course_enrollment_counts
from deanery.sources.tables import Tables


def offering_fill_rate(t: Tables) -> DataFrame:
    """Seats taken against capacity for every section, flagging overfilled ones."""
    seats = section_seats(t.enrollment)
    cap = F.col("max_capacity")
    return (t.course_offering.select("offering_id", "semester_id", "max_capacity")
            .join(seats, "offering_id", "left")
            .select("offering_id", "semester_id", "max_capacity",
                    F.coalesce("seats", F.lit(0)).cast("long").alias("seats_taken"))
            .withColumn("fill_ratio", F.when(cap > 0, F.col("seats_taken") / cap))
            .withColumn("over_capacity", F.coalesce(F.col("seats_taken") > cap, F.lit(False))))


OFFERING_FILL_RATE_SQL = """
SELECT co.offering_id, co.semester_id, co.max_capacity, count(DISTINCT e.enrollment_id)::BIGINT AS seats_taken,
       CASE WHEN co.max_capacity > 0 THEN count(DISTINCT e.enrollment_id) / co.max_capacity END AS fill_ratio,
       coalesce(count(DISTINCT e.enrollment_id) > co.max_capacity, false) AS over_capacity
FROM course_offering co LEFT JOIN enrollment e ON e.offering_id = co.offering_id
GROUP BY co.offering_id, co.semester_id, co.max_capacity
"""


def _sections(t: Tables) -> DataFrame:
    """Sections of existing courses: offering_id, course_id, semester_id, dept_id, credits."""
    return (t.course_offering.select("offering_id", "course_id", "semester_id", "faculty_id")
            .join(t.course.select("course_id", "dept_id", "credits"), "course_id"))


def enrollment_by_term(t: Tables) -> DataFrame:
    """Enrollments and distinct students per term and course department."""
    e = t.enrollment.select("enrollment_id", "student_id", "offering_id")
    return (e.join(_sections(t).select("offering_id", "semester_id", "dept_id"), "offering_id")
            .groupBy("semester_id", "dept_id")
            .agg(F.countDistinct("enrollment_id").alias("enrollments"),
                 F.countDistinct("student_id").alias("students")))


ENROLLMENT_BY_TERM_SQL = """
SELECT co.semester_id, c.dept_id, count(DISTINCT e.enrollment_id)::BIGINT AS enrollments,
       count(DISTINCT e.student_id)::BIGINT AS students
FROM enrollment e JOIN course_offering co ON e.offering_id = co.offering_id
JOIN course c ON co.course_id = c.course_id
GROUP BY co.semester_id, c.dept_id
"""


def course_term_trend(t: Tables) -> DataFrame:
    """Enrollments per course and term with the change from the course's previous term."""
    per_term = (t.course_offering.select("offering_id", "course_id", "semester_id")
                .join(t.course.select("course_id"), "course_id", "left_semi")
                .join(t.semester.select("semester_id", "start_date"), "semester_id")
                .join(section_seats(t.enrollment), "offering_id", "left")
                .groupBy("course_id", "semester_id", "start_date")
                .agg(F.coalesce(F.sum("seats"), F.lit(0)).cast("long").alias("enrollments")))
    w = Window.partitionBy("course_id").orderBy("start_date", "semester_id")
    return (per_term
            .withColumn("prev_semester_id", F.lag("semester_id").over(w))
            .withColumn("prev_enrollments", F.lag("enrollments").over(w))
            .withColumn("change", F.col("enrollments") - F.col("prev_enrollments"))
            .select("course_id", "semester_id", "enrollments", "prev_semester_id", "prev_enrollments",
                    "change"))


COURSE_TERM_TREND_SQL = """
WITH seats AS (SELECT offering_id, count(DISTINCT enrollment_id) AS n FROM enrollment GROUP BY offering_id),
pt AS (SELECT co.course_id, co.semester_id, s.start_date, coalesce(sum(x.n), 0)::BIGINT AS enrollments
       FROM course_offering co JOIN course c ON co.course_id = c.course_id
       JOIN semester s ON co.semester_id = s.semester_id
       LEFT JOIN seats x ON co.offering_id = x.offering_id
       GROUP BY co.course_id, co.semester_id, s.start_date)
SELECT course_id, semester_id, enrollments,
       lag(semester_id) OVER w AS prev_semester_id, lag(enrollments) OVER w AS prev_enrollments,
       enrollments - lag(enrollments) OVER w AS change
FROM pt WINDOW w AS (PARTITION BY course_id ORDER BY start_date, semester_id)
"""


# Hash slices per department for the first stage of the per-department top-k.
TOP_K_SLICES = 64


def top_courses_per_department(t: Tables, k: int = 3) -> DataFrame:
    """The k most enrolled courses of each department over all terms."""
    counts = course_enrollment_counts(t).where(F.col("enrollment_count") >= 1)
    order = [F.desc("enrollment_count"), F.asc("course_id")]
    # Two-stage top-k: a department's k best are among the k best of each of its hash slices, so a
    # department holding most courses is ranked in many tasks and only k rows per slice meet.
    sliced = counts.withColumn("_slice", F.pmod(F.xxhash64("course_id"), F.lit(TOP_K_SLICES)))
    first = Window.partitionBy("dept_id", "_slice").orderBy(*order)
    short = sliced.withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= k)
    w = Window.partitionBy("dept_id").orderBy(*order)
    return (short.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("dept_id", F.col("rank").cast("int").alias("rank"), "course_id", "enrollment_count"))


TOP_COURSES_PER_DEPARTMENT_SQL = """
WITH cc AS (SELECT c.course_id, c.dept_id, count(DISTINCT e.enrollment_id)::BIGINT AS enrollment_count
            FROM course c JOIN course_offering co ON co.course_id = c.course_id
            JOIN enrollment e ON e.offering_id = co.offering_id GROUP BY c.course_id, c.dept_id)
SELECT dept_id, rank::INTEGER AS rank, course_id, enrollment_count FROM (
  SELECT *, row_number() OVER (PARTITION BY dept_id ORDER BY enrollment_count DESC, course_id) AS rank FROM cc)
WHERE rank <= 3
"""


def course_retakes(t: Tables) -> DataFrame:
    """Students who took one course in two or more sections: attempts and the latest grade."""
    e = distinct_rows(t.enrollment, "enrollment_id", "student_id", "offering_id", "grade")
    sec = (t.course_offering.select("offering_id", "course_id", "semester_id")
           .join(t.semester.select("semester_id", "start_date"), "semester_id"))
    return (e.join(sec, "offering_id")
            .groupBy("student_id", "course_id")
            .agg(F.countDistinct("offering_id").alias("attempts"),
                 F.max_by("grade", F.struct("start_date", "enrollment_id")).alias("last_grade"))
            .where(F.col("attempts") >= 2))


COURSE_RETAKES_SQL = """
WITH x AS (SELECT DISTINCT e.enrollment_id, e.student_id, e.grade, e.offering_id, co.course_id, s.start_date
           FROM enrollment e JOIN course_offering co ON e.offering_id = co.offering_id
           JOIN semester s ON co.semester_id = s.semester_id)
SELECT student_id, course_id, attempts, last_grade FROM (
  SELECT student_id, course_id, count(DISTINCT offering_id) OVER (PARTITION BY student_id, course_id)::BIGINT AS attempts,
         grade AS last_grade,
         row_number() OVER (PARTITION BY student_id, course_id ORDER BY start_date DESC, enrollment_id DESC) AS rn
  FROM x)
WHERE rn = 1 AND attempts >= 2
"""


def student_term_load(t: Tables) -> DataFrame:
    """Enrollments, distinct courses and credits per student and term."""
    e = distinct_rows(t.enrollment, "enrollment_id", "student_id", "offering_id")
    return (e.join(_sections(t).select("offering_id", "course_id", "semester_id", "credits"), "offering_id")
            .groupBy("student_id", "semester_id")
            .agg(F.countDistinct("enrollment_id").alias("enrollments"),
                 F.countDistinct("course_id").alias("courses"),
                 F.sum("credits").cast("long").alias("credits")))


STUDENT_TERM_LOAD_SQL = """
WITH e AS (SELECT DISTINCT enrollment_id, student_id, offering_id FROM enrollment)
SELECT e.student_id, co.semester_id, count(DISTINCT e.enrollment_id)::BIGINT AS enrollments,
       count(DISTINCT co.course_id)::BIGINT AS courses, sum(c.credits)::BIGINT AS credits
FROM e JOIN course_offering co ON e.offering_id = co.offering_id JOIN course c ON co.course_id = c.course_id
GROUP BY e.student_id, co.semester_id
"""


def unoffered_courses(t: Tables) -> DataFrame:
    """Catalogue courses that no section names."""
    return (t.course.select("course_id", "course_title", "dept_id")
            .join(t.course_offering.select("course_id"), "course_id", "left_anti"))


UNOFFERED_COURSES_SQL = """
SELECT course_id, course_title, dept_id FROM course c
WHERE NOT EXISTS (SELECT 1 FROM course_offering co WHERE co.course_id = c.course_id)
"""


def idle_faculty(t: Tables, term: str = "FALL2025") -> DataFrame:
    """Teachers with no section in the given term."""
    busy = t.course_offering.where(F.col("semester_id") == term).select("faculty_id")
    return (t.faculty.select("faculty_id", "dept_id", "first_name", "last_name")
            .join(busy, "faculty_id", "left_anti"))


IDLE_FACULTY_SQL = """
SELECT faculty_id, dept_id, first_name, last_name FROM faculty f
WHERE NOT EXISTS (SELECT 1 FROM course_offering co WHERE co.faculty_id = f.faculty_id AND co.semester_id = 'FALL2025')
"""


def unenrolled_students(t: Tables) -> DataFrame:
    """Students with no enrollment at all."""
    return (distinct_rows(t.student, "student_id", "dept_id", "enrollment_date")
            .join(t.enrollment.select("student_id"), "student_id", "left_anti"))


UNENROLLED_STUDENTS_SQL = """
SELECT DISTINCT student_id, dept_id, enrollment_date FROM student s
WHERE NOT EXISTS (SELECT 1 FROM enrollment e WHERE e.student_id = s.student_id)
"""


def section_size_stats(t: Tables) -> DataFrame:
    """Sections and their smallest, largest and mean size per course and term."""
    sizes = (t.course_offering.select("offering_id", "course_id", "semester_id")
             .join(section_seats(t.enrollment), "offering_id", "left")
             .withColumn("size", F.coalesce("seats", F.lit(0)).cast("long")))
    return sizes.groupBy("course_id", "semester_id").agg(
        F.count(F.lit(1)).alias("sections"), F.sum("size").cast("long").alias("enrolled"),
        F.min("size").alias("min_size"), F.max("size").alias("max_size"),
        (F.sum("size") / F.count(F.lit(1))).alias("avg_size"))


SECTION_SIZE_STATS_SQL = """
WITH sz AS (SELECT co.offering_id, co.course_id, co.semester_id, count(DISTINCT e.enrollment_id) AS size
            FROM course_offering co LEFT JOIN enrollment e ON e.offering_id = co.offering_id
            GROUP BY co.offering_id, co.course_id, co.semester_id)
SELECT course_id, semester_id, count(*)::BIGINT AS sections, sum(size)::BIGINT AS enrolled,
       min(size)::BIGINT AS min_size, max(size)::BIGINT AS max_size, sum(size) / count(*) AS avg_size
FROM sz GROUP BY course_id, semester_id
"""


def cohort_retention(t: Tables) -> DataFrame:
    """Share of each admission-year cohort enrolled in each term."""
    students = (distinct_rows(t.student, "student_id", "enrollment_date")
                .where(F.col("enrollment_date").isNotNull())
                .select("student_id", F.year("enrollment_date").alias("cohort")))
    sizes = students.groupBy("cohort").agg(F.countDistinct("student_id").alias("cohort_size"))
    terms = (t.enrollment.select("student_id", "offering_id")
             .join(t.course_offering.select("offering_id", "semester_id"), "offering_id")
             .select("student_id", "semester_id").distinct())
    enrolled = (terms.join(students, "student_id")
                .groupBy("cohort", "semester_id").agg(F.countDistinct("student_id").alias("enrolled")))
    return (enrolled.join(sizes, "cohort")
            .select(F.col("cohort").cast("int").alias("cohort"), "semester_id", "cohort_size", "enrolled",
                    (F.col("enrolled") / F.col("cohort_size")).alias("share")))


COHORT_RETENTION_SQL = """
WITH s AS (SELECT DISTINCT student_id, year(enrollment_date) AS cohort FROM student WHERE enrollment_date IS NOT NULL),
sz AS (SELECT cohort, count(DISTINCT student_id) AS cohort_size FROM s GROUP BY cohort),
en AS (SELECT s.cohort, co.semester_id, count(DISTINCT s.student_id) AS enrolled
       FROM s JOIN enrollment e ON e.student_id = s.student_id
       JOIN course_offering co ON e.offering_id = co.offering_id GROUP BY s.cohort, co.semester_id)
SELECT en.cohort::INTEGER AS cohort, en.semester_id, sz.cohort_size::BIGINT AS cohort_size,
       en.enrolled::BIGINT AS enrolled, en.enrolled / sz.cohort_size AS share
FROM en JOIN sz ON en.cohort = sz.cohort
"""


def _graded(t: Tables, need_term: bool = False) -> DataFrame:
    """Distinct enrollments with grade points, in existing sections of existing courses."""
    e = (distinct_rows(t.enrollment, "enrollment_id", "student_id", "offering_id", "grade")
         .withColumn("points", grade_points(F.col("grade"))).where(F.col("points").isNotNull()))
    return e.join(_sections(t).select("offering_id", "course_id", "semester_id", "faculty_id", "credits"),
                  "offering_id")


def student_term_gpa(t: Tables) -> DataFrame:
    """Credit-weighted GPA of each student in each term (courses with credits above zero)."""
    g = _graded(t).where(F.col("credits") > 0)
    return g.groupBy("student_id", "semester_id").agg(
        (F.sum(F.col("points") * F.col("credits")) / F.sum("credits")).alias("gpa"),
        F.sum("credits").cast("long").alias("gpa_credits"))


def student_cumulative_gpa(t: Tables) -> DataFrame:
    """Credit-weighted GPA of each student over all terms, retakes included."""
    g = _graded(t).where(F.col("credits") > 0)
    return g.groupBy("student_id").agg(
        (F.sum(F.col("points") * F.col("credits")) / F.sum("credits")).alias("gpa"),
        F.sum("credits").cast("long").alias("gpa_credits"),
        F.countDistinct("semester_id").alias("terms"))


def student_transcript(t: Tables) -> DataFrame:
    """Each enrollment with its term, course, credits, grade and grade points."""
    e = distinct_rows(t.enrollment, "enrollment_id", "student_id", "offering_id", "grade", "status")
    sec = (t.course_offering.select("offering_id", "course_id", "semester_id")
           .join(t.course.select("course_id", "course_title", "credits"), "course_id")
           .join(t.semester.select("semester_id", F.col("start_date").alias("term_start")), "semester_id"))
    return (e.join(sec, "offering_id")
            .select("student_id", "enrollment_id", "semester_id", "term_start", "course_id", "course_title",
                    "credits", "grade", grade_points(F.col("grade")).alias("points"), "status"))


def credits_earned(t: Tables) -> DataFrame:
    """Distinct courses passed (D or better) and their credits, each course counted once."""
    passed = (_graded(t).where(F.col("points") >= 1.0)
              .select("student_id", "course_id", "credits").distinct())
    return passed.groupBy("student_id").agg(
        F.countDistinct("course_id").alias("courses_passed"),
        F.sum("credits").cast("long").alias("credits_earned"))


def faculty_grade_average(t: Tables) -> DataFrame:
    """Mean grade points each teacher awarded over graded enrollments."""
    g = (distinct_rows(t.enrollment, "enrollment_id", "offering_id", "grade")
         .withColumn("points", grade_points(F.col("grade"))).where(F.col("points").isNotNull())
         .join(t.course_offering.select("offering_id", "faculty_id"), "offering_id")
         .join(t.faculty.select("faculty_id").distinct(), "faculty_id"))
    return g.groupBy("faculty_id").agg(F.countDistinct("enrollment_id").alias("graded"),
                                       F.avg("points").alias("avg_points"))


_POINTS_SQL = ("CASE upper(grade) WHEN 'A' THEN 4.0 WHEN 'A-' THEN 3.7 WHEN 'B+' THEN 3.3 WHEN 'B' THEN 3.0 "
               "WHEN 'B-' THEN 2.7 WHEN 'C+' THEN 2.3 WHEN 'C' THEN 2.0 WHEN 'C-' THEN 1.7 WHEN 'D+' THEN 1.3 "
               "WHEN 'D' THEN 1.0 WHEN 'F' THEN 0.0 END")

_GRADED_SQL = f"""
SELECT e.*, co.course_id, co.semester_id, co.faculty_id, c.credits
FROM (SELECT DISTINCT enrollment_id, student_id, offering_id, grade, ({_POINTS_SQL})::DOUBLE AS points
      FROM enrollment) e
JOIN course_offering co ON e.offering_id = co.offering_id JOIN course c ON co.course_id = c.course_id
WHERE e.points IS NOT NULL
"""

STUDENT_TERM_GPA_SQL = f"""
SELECT student_id, semester_id, sum(points * credits) / sum(credits) AS gpa, sum(credits)::BIGINT AS gpa_credits
FROM ({_GRADED_SQL}) WHERE credits > 0 GROUP BY student_id, semester_id
"""

STUDENT_CUMULATIVE_GPA_SQL = f"""
SELECT student_id, sum(points * credits) / sum(credits) AS gpa, sum(credits)::BIGINT AS gpa_credits,
       count(DISTINCT semester_id)::BIGINT AS terms
FROM ({_GRADED_SQL}) WHERE credits > 0 GROUP BY student_id
"""

STUDENT_TRANSCRIPT_SQL = f"""
SELECT e.student_id, e.enrollment_id, co.semester_id, s.start_date AS term_start, co.course_id, c.course_title,
       c.credits, e.grade, ({_POINTS_SQL})::DOUBLE AS points, e.status
FROM (SELECT DISTINCT enrollment_id, student_id, offering_id, grade, status FROM enrollment) e
JOIN course_offering co ON e.offering_id = co.offering_id JOIN course c ON co.course_id = c.course_id
JOIN semester s ON co.semester_id = s.semester_id
"""

CREDITS_EARNED_SQL = f"""
WITH p AS (SELECT DISTINCT student_id, course_id, credits FROM ({_GRADED_SQL}) WHERE points >= 1.0)
SELECT student_id, count(DISTINCT course_id)::BIGINT AS courses_passed, sum(credits)::BIGINT AS credits_earned
FROM p GROUP BY student_id
"""

FACULTY_GRADE_AVERAGE_SQL = f"""
SELECT co.faculty_id, count(DISTINCT e.enrollment_id)::BIGINT AS graded, avg(e.points) AS avg_points
FROM (SELECT DISTINCT enrollment_id, offering_id, grade, ({_POINTS_SQL})::DOUBLE AS points FROM enrollment) e
JOIN course_offering co ON e.offering_id = co.offering_id
WHERE e.points IS NOT NULL AND co.faculty_id IN (SELECT faculty_id FROM faculty)
GROUP BY co.faculty_id
"""


def registration_rush_profile(t: Tables) -> DataFrame:
    """Requests per hour of registration, distinct students, and the share aimed at the top section."""
    r = t.enroll_request.select("student_id", "offering_id", hour_start(F.col("requested_at")).alias("hour"))
    top = (t.enroll_request.where(F.col("offering_id").isNotNull()).groupBy("offering_id")
           .agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.desc("n"), F.asc("offering_id")).limit(1)
           .select("offering_id", F.lit(1).alias("_top")))
    # The top section is a single row, so broadcasting it is always safe.
    marked = r.join(F.broadcast(top), "offering_id", "left")
    return marked.groupBy("hour").agg(
        F.count(F.lit(1)).alias("requests"),
        F.countDistinct("student_id").alias("students"),
        (F.count("_top") / F.count(F.lit(1))).alias("top_share"))


REGISTRATION_RUSH_PROFILE_SQL = """
WITH top AS (SELECT offering_id FROM enroll_request WHERE offering_id IS NOT NULL GROUP BY offering_id
             ORDER BY count(*) DESC, offering_id LIMIT 1)
SELECT date_trunc('hour', requested_at) AS hour, count(*)::BIGINT AS requests,
       count(DISTINCT student_id)::BIGINT AS students,
       count(*) FILTER (WHERE offering_id = (SELECT offering_id FROM top)) / count(*) AS top_share
FROM enroll_request GROUP BY 1
"""
