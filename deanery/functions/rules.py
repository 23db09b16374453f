"""Column expressions for the registrar's value rules.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The thirteen grades a grade update may set, in the registrar's order.
GRADES = ["A", "A-", "B+", "B", "B-", "C+", "C", "C-", "D+", "D", "F", "I", "W"]

# Grade points of the graded letters; I, W and anything else carry none.
GRADE_POINTS = {"A": 4.0, "A-": 3.7, "B+": 3.3, "B": 3.0, "B-": 2.7, "C+": 2.3, "C": 2.0,
                "C-": 1.7, "D+": 1.3, "D": 1.0, "F": 0.0}

# Enrollment statuses and attendance marks, in their stored spelling.
ENROLLMENT_STATUSES = ["Active", "Completed", "Withdrawn", "Dropped"]
MARK_STATUSES = ["Present", "Absent", "Late"]

# Outcome messages of the enroll and grade procedures.
MSG_NO_STUDENT = "Error: Student does not exist"
MSG_NO_OFFERING = "Error: Course offering does not exist"
MSG_ALREADY = "Error: Student already enrolled in this course"
MSG_FULL = "Error: Course has reached maximum capacity"
MSG_ENROLLED = "Success: Student enrolled successfully"
MSG_NO_ENROLLMENT = "Error: Enrollment record not found"
MSG_BAD_GRADE = "Error: Invalid grade provided"
MSG_GRADE_PREFIX = "Success: Grade updated to "
MSG_BAD_EMAIL = "Invalid email format"


def allowed_grade(grade: Column) -> Column:
    """True when the upper-cased grade (blanks kept) is one of the thirteen grades; NULL stays NULL."""
    return F.upper(grade).isin(GRADES)


def grade_points(grade: Column) -> Column:
    """Grade points of a grade (upper-cased, blanks kept), NULL when it carries none."""
    mapping = F.create_map(*[item for g, p in GRADE_POINTS.items() for item in (F.lit(g), F.lit(p))])
    return F.element_at(mapping, F.upper(grade))


def email_fails(email: Column) -> Column:
    """True when a non-NULL email lacks the required shape."""
    return email.isNotNull() & ~email.like("%@%.%")


def full_name(first: Column, last: Column) -> Column:
    """First name, one space, last name, as stored; NULL if either part is NULL."""
    return F.concat(first, F.lit(" "), last)


def is_active(status: Column) -> Column:
    """Status equal to 'Active' ignoring case; surrounding blanks make it not match."""
    return F.coalesce(F.lower(status) == F.lit("active"), F.lit(False))


def is_dropped(status: Column) -> Column:
    """Status equal to 'Dropped' ignoring case; surrounding blanks make it not match."""
    return F.coalesce(F.lower(status) == F.lit("dropped"), F.lit(False))


def _canonical(value: Column, spellings: list[str]) -> Column:
    key = F.lower(F.trim(value))
    expr = None
    for word in spellings:
        cond = key == F.lit(word.lower())
        expr = F.when(cond, F.lit(word)) if expr is None else expr.when(cond, F.lit(word))
    return expr


def canonical_mark(status: Column) -> Column:
    """Attendance status as Present, Absent or Late after trimming and ignoring case, else NULL."""
    return _canonical(status, MARK_STATUSES)


def canonical_enrollment_status(status: Column) -> Column:
    """Known enrollment statuses in their stored spelling; other text as given; NULL stays NULL."""
    return F.coalesce(_canonical(status, ENROLLMENT_STATUSES), status)


def new_enrollment_id(request_seq: Column) -> Column:
    """Id of an enrollment added by a request: 'ENR' and the sequence padded to 12 digits."""
    return F.concat(F.lit("ENR"), F.lpad(request_seq.cast("string"), 12, "0"))
