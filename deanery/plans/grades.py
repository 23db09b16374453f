"""Bulk grade updates: decide each request, overwrite grades, and log every applied update.

Grade requests do not affect each other: the enrollment must exist and the
grade must be one of the allowed letters (checked on its upper-case form,
blanks kept). The last successful request of an enrollment decides its new
grade, found with a grouped ``max_by`` that combines map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deanery.functions.rules import (GRADES, MSG_BAD_GRADE, MSG_GRADE_PREFIX,
                                     MSG_NO_ENROLLMENT, allowed_grade)
from deanery.plans.common import distinct_rows
from deanery.plans.enrollment import (BATCH_ACTOR, BATCH_TIME, ENROLLMENT_COLUMNS, audit_rows,
                                      max_audit_id)
from deanery.sources.tables import Tables


def decide_grades(requests: DataFrame, enrollment_keys: DataFrame) -> DataFrame:
    """request_seq, enrollment_id, grade, result for every request.

    ``enrollment_keys`` holds the known enrollment ids (one column).
    """
    known = (enrollment_keys.select("enrollment_id").where(F.col("enrollment_id").isNotNull())
             .distinct().withColumn("_known", F.lit(True)))
    looked = requests.select("request_seq", "enrollment_id", "grade").join(known, "enrollment_id", "left")
    result = (F.when(F.col("_known").isNull(), F.lit(MSG_NO_ENROLLMENT))
              .when(F.coalesce(allowed_grade(F.col("grade")), F.lit(False)),
                    F.concat(F.lit(MSG_GRADE_PREFIX), F.col("grade")))
              .otherwise(F.lit(MSG_BAD_GRADE)))
    return looked.select("request_seq", "enrollment_id", "grade", result.alias("result"))


def grade_outcomes(t: Tables) -> DataFrame:
    """The grade procedure's answer to every request of the request table."""
    return decide_grades(t.grade_request, t.enrollment)


def successful(outcomes: DataFrame) -> DataFrame:
    return outcomes.where(F.col("result").startswith(MSG_GRADE_PREFIX))


def latest_grades(outcomes: DataFrame) -> DataFrame:
    """enrollment_id -> new_grade (last successful request) and its request_seq."""
    return successful(outcomes).groupBy("enrollment_id").agg(
        F.max_by("grade", "request_seq").alias("new_grade"),
        F.max("request_seq").alias("grade_seq"))


def overlay_grades(enrollment: DataFrame, latest: DataFrame) -> DataFrame:
    """The enrollment rows with grades replaced where a new grade exists; nothing else changes."""
    return (enrollment.join(latest.select("enrollment_id", "new_grade"), "enrollment_id", "left")
            .withColumn("grade", F.coalesce("new_grade", "grade"))
            .select(*ENROLLMENT_COLUMNS))


def grade_apply(t: Tables, outcomes: DataFrame | None = None) -> DataFrame:
    """The enrollment table after the grade batch (stored rows once)."""
    outcomes = grade_outcomes(t) if outcomes is None else outcomes
    stored = distinct_rows(t.enrollment.select(*ENROLLMENT_COLUMNS))
    return overlay_grades(stored, latest_grades(outcomes))


def audit_updates(t: Tables, as_of: str = BATCH_TIME, actor: str = BATCH_ACTOR,
                  outcomes: DataFrame | None = None) -> DataFrame:
    """One UPDATE audit row per successful request, in request order, repeats included."""
    outcomes = grade_outcomes(t) if outcomes is None else outcomes
    ids = distinct_rows(t.enrollment, "enrollment_id", "student_id", "offering_id")
    changed = successful(outcomes).select("request_seq", "enrollment_id").join(ids, "enrollment_id")
    return audit_rows(changed, "UPDATE", "request_seq", max_audit_id(t.enrollment_audit), as_of, actor,
                      sized_by=t.grade_request.select("request_seq"))


def grade_distribution(t: Tables) -> DataFrame:
    """Enrollments per course and (upper-cased, allowed) grade."""
    e = (t.enrollment.select("enrollment_id", "offering_id", F.upper("grade").alias("grade"))
         .where(F.col("grade").isin(GRADES)))
    per_section = e.groupBy("offering_id", "grade").agg(F.countDistinct("enrollment_id").alias("n"))
    return (per_section.join(t.course_offering.select("offering_id", "course_id"), "offering_id")
            .groupBy("course_id", "grade").agg(F.sum("n").cast("long").alias("enrollments")))


_GRADE_LIST = ", ".join(repr(g) for g in GRADES)

_GRADE_DECIDE_SQL = f"""
SELECT r.request_seq, r.enrollment_id, r.grade,
  CASE WHEN k.enrollment_id IS NULL THEN 'Error: Enrollment record not found'
       WHEN r.grade IS NOT NULL AND upper(r.grade) IN ({_GRADE_LIST}) THEN 'Success: Grade updated to ' || r.grade
       ELSE 'Error: Invalid grade provided' END AS result
FROM grade_request r LEFT JOIN (SELECT DISTINCT enrollment_id FROM enrollment) k
  ON r.enrollment_id = k.enrollment_id
"""

GRADE_OUTCOMES_SQL = _GRADE_DECIDE_SQL

GRADE_APPLY_SQL = f"""
WITH o AS ({_GRADE_DECIDE_SQL}),
latest AS (SELECT enrollment_id, arg_max(grade, request_seq) AS g FROM o
           WHERE result LIKE 'Success:%' GROUP BY enrollment_id)
SELECT e.enrollment_id, e.student_id, e.offering_id, e.enrollment_date, coalesce(l.g, e.grade) AS grade, e.status
FROM (SELECT DISTINCT * FROM enrollment) e LEFT JOIN latest l ON e.enrollment_id = l.enrollment_id
"""

AUDIT_UPDATES_SQL = f"""
WITH o AS ({_GRADE_DECIDE_SQL}),
ids AS (SELECT DISTINCT enrollment_id, student_id, offering_id FROM enrollment),
ch AS (SELECT o.request_seq, o.enrollment_id, ids.student_id, ids.offering_id
       FROM o JOIN ids ON o.enrollment_id = ids.enrollment_id WHERE o.result LIKE 'Success:%')
SELECT (SELECT coalesce(max(audit_id), 0) FROM enrollment_audit) + row_number() OVER (ORDER BY request_seq) AS audit_id,
       enrollment_id, student_id, offering_id, 'UPDATE' AS action_type,
       TIMESTAMP '2025-10-15 00:00:00' AS action_date, 'registrar_batch@localhost' AS changed_by
FROM ch
"""

GRADE_DISTRIBUTION_SQL = f"""
SELECT co.course_id, upper(e.grade) AS grade, count(DISTINCT e.enrollment_id)::BIGINT AS enrollments
FROM enrollment e JOIN course_offering co ON e.offering_id = co.offering_id
WHERE upper(e.grade) IN ({_GRADE_LIST})
GROUP BY co.course_id, upper(e.grade)
"""
