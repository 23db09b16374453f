"""Validated loads of raw registrar extracts: accept or quarantine every row with the rule it broke.

Rows are judged in key order, and a repeated key, email or composite key goes to the row that comes
first (see ``deanery.operators.unique``). Every rejected row keeps its columns and gains ``rule``, the
first rule it broke. A full load runs the tables parents first. It writes each accepted table once, and
the children read it back, so a rejected parent also rejects its children.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deanery.functions.rules import allowed_grade, canonical_enrollment_status, canonical_mark, email_fails
from deanery.operators.unique import first_come
from deanery.plans.common import distinct_rows
from deanery.plans.enrollment import BATCH_ACTOR, BATCH_TIME, audit_rows, max_audit_id
from deanery.plans.quality import LENGTH_LIMITS, REQUIRED, UNIQUE
from deanery.sources.store import TableStore, input_version, store_for
from deanery.sources.tables import LOAD_ORDER, PRIMARY_KEYS, SCHEMAS, Tables, conform, table_path


@dataclass
class Loaded:
    accepted: DataFrame | None
    rejected: DataFrame | None
    #: Accepted rows that break a rule which only warns, with that rule.
    warned: DataFrame | None = None


def first_failure(checks: list[tuple[str, Column]]) -> Column:
    """The name of the first check whose condition is False (or NULL), else NULL."""
    return F.coalesce(*[F.when(~F.coalesce(ok, F.lit(False)), F.lit(name)) for name, ok in checks])


def with_parent(df: DataFrame, col: str, parent: DataFrame, key: str, flag: str) -> DataFrame:
    """``df`` with ``flag``: True where ``parent`` holds a row whose ``key`` equals ``col``, else NULL."""
    keys = parent.select(F.col(key).alias(col)).where(F.col(col).isNotNull()).distinct() \
        .withColumn(flag, F.lit(True))
    return df.join(keys, col, "left")


def _judged(rows: DataFrame, table: str, checks: list[tuple[str, Column]],
            unique: dict[str, Sequence[str | Column]]) -> Loaded:
    """Rows of ``table`` split by ``checks`` and then, in key order, by the keys that only one row may hold.

    Different rows with equal keys are taken in the order of their other columns.
    """
    cols = SCHEMAS[table].fieldNames()
    failed = rows.select(*cols, first_failure(checks).alias("_failed"))
    settled = first_come(failed, cols, {"primary_key": [PRIMARY_KEYS[table]], **unique}, F.col("_failed").isNull())
    judged = settled.select(*cols, F.coalesce("_failed", "lost").alias("rule"))
    return Loaded(judged.where("rule IS NULL").select(*cols), judged.where("rule IS NOT NULL"))


def _length_checks(table: str, only: list[str] | None = None) -> list[tuple[str, Column]]:
    out = []
    for col, limit in LENGTH_LIMITS.get(table, {}).items():
        if only is None or col in only:
            size = F.octet_length(col) if col in ("address", "description") else F.char_length(col)
            out.append((f"length:{col}", F.coalesce(size <= limit, F.lit(True))))
    return out


def _required_checks(table: str) -> list[tuple[str, Column]]:
    return [(f"not_null:{c}", F.col(c).isNotNull()) for c in REQUIRED[table]]


def load_offerings(offering: DataFrame, course: DataFrame, semester: DataFrame,
                   faculty: DataFrame) -> Loaded:
    """Sections whose course, term and teacher exist; one section per id and per (course, term, teacher)."""
    rows = distinct_rows(offering)
    rows = with_parent(rows, "course_id", course, "course_id", "_course")
    rows = with_parent(rows, "semester_id", semester, "semester_id", "_term")
    rows = with_parent(rows, "faculty_id", faculty, "faculty_id", "_teacher")
    return _judged(rows, "course_offering", [
        ("not_null:offering_id", F.col("offering_id").isNotNull()),
        ("length:offering_id", F.char_length("offering_id") <= 15),
        ("fk:course_id", F.col("_course")), ("fk:semester_id", F.col("_term")), ("fk:faculty_id", F.col("_teacher"))],
        {"unique_offering": ["course_id", "semester_id", "faculty_id"]})


def load_students(student: DataFrame, department: DataFrame) -> Loaded:
    """Students with required fields, lengths, a known department, a good and unique email."""
    rows = with_parent(distinct_rows(student), "dept_id", department, "dept_id", "_dept")
    return _judged(rows, "student", [
        *_required_checks("student"),
        *_length_checks("student", ["student_id", "first_name", "last_name", "email", "phone"]),
        ("fk:dept_id", F.col("_dept")), ("email_format", ~email_fails(F.col("email")))],
        {"unique:email": [F.lower("email")]})


def load_enrollments(enrollment: DataFrame, student: DataFrame, offering: DataFrame,
                     strict: bool = False) -> Loaded:
    """Enrollments of known students in known sections, one per id and per pair; status normalised.

    A grade outside the allowed list is only a warning (the declared check
    lets it through); with ``strict=True`` such rows are quarantined as well.
    """
    rows = with_parent(distinct_rows(enrollment), "student_id", student, "student_id", "_student")
    rows = with_parent(rows, "offering_id", offering, "offering_id", "_offering")
    checks = [("not_null:enrollment_id", F.col("enrollment_id").isNotNull()),
              ("length:enrollment_id", F.char_length("enrollment_id") <= 15),
              ("fk:student_id", F.col("_student")), ("fk:offering_id", F.col("_offering"))]
    if strict:
        checks.append(("valid_grade", F.col("grade").isNull() | allowed_grade(F.col("grade"))))
    loaded = _judged(rows, "enrollment", checks, {"unique_enrollment": ["student_id", "offering_id"]})
    loaded.accepted = loaded.accepted.withColumn("status", canonical_enrollment_status(F.col("status")))
    loaded.warned = bad_grades(loaded.accepted)
    return loaded


def bad_grades(enrollment: DataFrame) -> DataFrame:
    """Rows whose grade is outside the allowed list, with the rule that warns of them."""
    return enrollment.where(F.col("grade").isNotNull() & ~allowed_grade(F.col("grade"))) \
        .withColumn("rule", F.lit("valid_grade"))


def load_marks(attendance: DataFrame, enrollment: DataFrame, stored: DataFrame | None = None) -> Loaded:
    """Marks of known enrollments with a valid status; the first arrival per (enrollment, day) wins.

    Marks in ``stored`` arrived earlier.
    """
    rows = with_parent(attendance, "enrollment_id", enrollment, "enrollment_id", "_enr")
    checks = [("fk:enrollment_id", F.col("_enr")), ("enum:status", canonical_mark(F.col("status")).isNotNull())]
    if stored is not None:
        taken = stored.select(F.col("enrollment_id").alias("_id"), F.col("date").alias("_day"), F.lit(True).alias("_taken"))
        rows = rows.join(taken, (F.col("enrollment_id") == F.col("_id")) & F.col("date").eqNullSafe(F.col("_day")), "left")
        checks.append(("unique_attendance", F.col("_taken").isNull()))
    loaded = _judged(rows, "attendance", checks, {"unique_attendance": ["enrollment_id", "date"]})
    loaded.accepted = loaded.accepted.withColumn("status", canonical_mark(F.col("status")))
    return loaded


def load_simple(df: DataFrame, table: str, department: DataFrame | None = None,
                extra: list[tuple[str, Column]] | None = None) -> Loaded:
    """Rows of ``table`` that keep its declared rules and, if given, name a known ``department``."""
    rows, checks = distinct_rows(df), _required_checks(table) + _length_checks(table)
    if department is not None:
        rows = with_parent(rows, "dept_id", department, "dept_id", "_dept")
        checks.append(("fk:dept_id", F.col("_dept")))
    return _judged(rows, table, checks + (extra or []),
                   {f"unique:{col}": [F.lower(col)] for owner, col in UNIQUE if owner == table})


def load_all(t: Tables, keep: Callable[[str, Loaded], DataFrame], actor: str = BATCH_ACTOR, as_of: str = BATCH_TIME) -> None:
    """Load every extract parents first.

    ``keep`` stores what became of a table and gives back its accepted rows, against which the children are checked.
    """
    department = keep("department", load_simple(t.department, "department"))
    semester = keep("semester", load_simple(t.semester, "semester",
                                            extra=[("date_check", F.col("end_date") > F.col("start_date"))]))
    course = keep("course", load_simple(t.course, "course", department, [("credits_positive", F.col("credits") > 0)]))
    faculty = keep("faculty", load_simple(t.faculty, "faculty", department))
    student = keep("student", load_students(t.student, department))
    offering = keep("course_offering", load_offerings(t.course_offering, course, semester, faculty))
    enrollment = keep("enrollment", load_enrollments(t.enrollment, student, offering))
    keep("attendance", load_marks(t.attendance, enrollment))
    audit = audit_rows(enrollment, "INSERT", "enrollment_id", max_audit_id(t.enrollment_audit), as_of, actor)
    keep("enrollment_audit", Loaded(t.enrollment_audit.unionByName(audit), None))


OFFERING_LOAD_SQL = """
WITH v AS (SELECT DISTINCT * FROM course_offering
           WHERE offering_id IS NOT NULL AND length(offering_id) <= 15
             AND course_id IN (SELECT course_id FROM course) AND semester_id IN (SELECT semester_id FROM semester)
             AND faculty_id IN (SELECT faculty_id FROM faculty))
SELECT * FROM v WHERE offering_id = (SELECT min(offering_id) FROM v w WHERE w.course_id = v.course_id
                                      AND w.semester_id = v.semester_id AND w.faculty_id = v.faculty_id)
"""

STUDENT_INTAKE_SQL = """
WITH v AS (SELECT DISTINCT * FROM student
           WHERE student_id IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL
             AND dept_id IS NOT NULL AND email IS NOT NULL AND length(student_id) <= 10
             AND length(first_name) <= 50 AND length(last_name) <= 50 AND length(email) <= 100
             AND coalesce(length(phone) <= 15, true) AND dept_id IN (SELECT dept_id FROM department)
             AND email LIKE '%@%.%')
SELECT * FROM v WHERE student_id = (SELECT min(student_id) FROM v w WHERE lower(w.email) = lower(v.email))
"""

STAFF_LOAD_SQL = """
WITH d AS (SELECT DISTINCT * FROM department
           WHERE dept_name IS NOT NULL AND length(dept_id) <= 5 AND length(dept_name) <= 50
             AND coalesce(length(hod_name) <= 100, true) AND coalesce(length(office_location) <= 50, true)
             AND coalesce(length(contact_phone) <= 15, true)),
known AS (SELECT dept_id FROM d WHERE dept_id = (SELECT min(dept_id) FROM d w WHERE lower(w.dept_name) = lower(d.dept_name))),
f AS (SELECT DISTINCT * FROM faculty
      WHERE first_name IS NOT NULL AND last_name IS NOT NULL AND email IS NOT NULL AND dept_id IN (SELECT dept_id FROM known)
        AND length(faculty_id) <= 10 AND length(first_name) <= 50 AND length(last_name) <= 50 AND length(email) <= 100
        AND coalesce(length(phone) <= 15, true) AND coalesce(length(specialization) <= 100, true))
SELECT * FROM f WHERE faculty_id = (SELECT min(faculty_id) FROM f w WHERE lower(w.email) = lower(f.email))
"""

ENROLLMENT_LOAD_SQL = """
WITH v AS (SELECT DISTINCT * FROM enrollment
           WHERE enrollment_id IS NOT NULL AND length(enrollment_id) <= 15
             AND student_id IN (SELECT student_id FROM student)
             AND offering_id IN (SELECT offering_id FROM course_offering))
SELECT enrollment_id, student_id, offering_id, enrollment_date, grade,
       CASE lower(trim(status)) WHEN 'active' THEN 'Active' WHEN 'completed' THEN 'Completed'
            WHEN 'withdrawn' THEN 'Withdrawn' WHEN 'dropped' THEN 'Dropped' ELSE status END AS status
FROM v WHERE enrollment_id = (SELECT min(enrollment_id) FROM v w WHERE w.student_id = v.student_id
                              AND w.offering_id = v.offering_id)
"""


# -- jobs over a source folder --------------------------------------------

class LoadRejected(ValueError):
    """A load in mode "fail" met rows that break a rule; nothing was published."""


class Staging:
    """The parts of one load, written to fresh folders; nothing is visible until ``publish``.

    With ``mode="quarantine"`` bad rows are kept aside and the good ones are stored. With ``mode="fail"``
    the load publishes nothing when any row is rejected, as a database aborts a whole statement on one bad
    row. Warnings are stored beside the quarantine.
    """

    def __init__(self, store: TableStore, job: str, mode: str = "quarantine") -> None:
        if mode not in ("quarantine", "fail"):
            raise ValueError(f"unknown load mode {mode!r}")
        self.store, self.job, self.mode = store, job, mode
        self.accepted: dict[str, str] = {}
        self.aside: dict[str, str] = {}

    def keep(self, name: str, loaded: Loaded) -> DataFrame | None:
        """Write the parts of one table; returns its accepted rows, read back."""
        if loaded.rejected is not None:
            path = self.aside[f"quarantine.{name}"] = self.store.stage(self.job, f"quarantine_{name}", loaded.rejected)
            if self.mode == "fail" and not self.store.spark.read.parquet(path).isEmpty():
                raise LoadRejected(f"{self.job}: rows of {name} break a rule; nothing was loaded")
        if loaded.warned is not None:
            self.aside[f"warnings.{name}"] = self.store.stage(self.job, f"warnings_{name}", loaded.warned)
        if loaded.accepted is None:
            return None
        path = self.accepted[name] = self.store.stage(self.job, name, loaded.accepted)
        return self.store.spark.read.schema(loaded.accepted.schema).parquet(path)

    def publish(self, add: bool = False) -> None:
        """Make the parts visible together; ``add`` extends the stored tables instead of replacing them."""
        if add:
            self.store.publish(self.job, replace=self.aside, append=self.accepted)
        else:
            self.store.publish(self.job, replace={**self.aside, **self.accepted})


def _run_load(store: TableStore, job: str, mode: str, run: Callable[[Staging], None], add: bool = False) -> None:
    """Run a load unless it is already published; in mode "fail" an earlier run's quarantined rows still fail it."""
    staging = Staging(store, job, mode)
    if not store.committed(job):
        run(staging)
        staging.publish(add)
    elif mode == "fail":
        for name in (name for name in store.tables() if name.startswith("quarantine.")):
            if not store.read(name).isEmpty():
                raise LoadRejected(f"{job}: an earlier run of this load has rows in {name}")


def offering_load(spark: SparkSession, folder: str, mode: str = "quarantine") -> DataFrame:
    """Validate and store course offerings; rejected rows go to quarantine with their rule."""
    t, store = Tables(spark, folder), store_for(spark, "offering_load", folder)
    _run_load(store, "offering_load", mode, lambda s: s.keep(
        "course_offering", load_offerings(t.course_offering, t.course, t.semester, t.faculty)))
    return store.read("course_offering")


def student_intake(spark: SparkSession, folder: str, mode: str = "quarantine") -> DataFrame:
    """Validate and store student rows; rejected rows go to quarantine with their rule."""
    t, store = Tables(spark, folder), store_for(spark, "student_intake", folder)
    _run_load(store, "student_intake", mode, lambda s: s.keep("student", load_students(t.student, t.department)))
    return store.read("student")


def staff_load(spark: SparkSession, folder: str, mode: str = "quarantine") -> DataFrame:
    """Validate and store departments, then the teachers of the accepted ones; returns the accepted teachers.

    Department names and teacher emails are unique whatever their case. Rejected rows of both tables go
    to quarantine with their rule.
    """
    t, store = Tables(spark, folder), store_for(spark, "staff_load", folder)
    _run_load(store, "staff_load", mode, lambda s: s.keep("faculty", load_simple(
        t.faculty, "faculty", s.keep("department", load_simple(t.department, "department")))))
    return store.read("faculty")


def enrollment_load(spark: SparkSession, folder: str, mode: str = "quarantine",
                    strict: bool = False) -> DataFrame:
    """Validate and store an enrollment extract; bad grades are warnings unless ``strict``."""
    t, job = Tables(spark, folder), "enrollment_load_strict" if strict else "enrollment_load"
    store = store_for(spark, job, folder)
    _run_load(store, job, mode, lambda s: s.keep(
        "enrollment", load_enrollments(t.enrollment, t.student, t.course_offering, strict)))
    return store.read("enrollment")


def attendance_ingest(spark: SparkSession, folder: str, mode: str = "quarantine") -> DataFrame:
    """Append the accepted marks of the attendance feed; quarantine the rest with the reason.

    The stored marks outlive changes of the feed: a feed that has grown adds only marks that are new.
    Returns every stored mark.
    """
    t = Tables(spark, folder)
    store = store_for(spark, "attendance_ingest", folder, follows=True)
    stored = store.read("marks", SCHEMAS["attendance"])
    new = t.attendance.join(stored.select("attendance_id"), "attendance_id", "left_anti")
    _run_load(store, input_version(spark, folder), mode, lambda s: s.keep(
        "marks", load_marks(new, t.enrollment, stored)), add=True)
    return store.read("marks", SCHEMAS["attendance"]).select("attendance_id", "enrollment_id", "date", "status")


def load_records(spark: SparkSession, folder: str, mode: str = "quarantine") -> DataFrame:
    """Load every extract parents first; returns loaded and quarantined row counts per table.

    Extracts may hold dates and numbers as text. Rows with a value that does not convert are
    quarantined as they came, in a table of their own. An omitted column gets its declared default.
    """
    store = store_for(spark, "load_records", folder)

    def run(staging: Staging) -> None:
        typed = {}
        for name in LOAD_ORDER:
            typed[name], failed = conform(spark.read.parquet(table_path(folder, name)), name)
            if failed is not None:
                staging.keep(f"unreadable.{name}", Loaded(None, failed))
        load_all(Tables(spark, folder, typed), staging.keep)

    _run_load(store, "load_records", mode, run)
    counts = []
    for name in LOAD_ORDER:
        loaded = store.read(name).count()
        aside = sum(store.read(part).count() for part in (f"quarantine.{name}", f"quarantine.unreadable.{name}")
                    if store.has(part))
        if loaded + aside:
            counts.append((name, loaded, aside))
    return spark.createDataFrame(counts, "table_name string, loaded long, quarantined long")
