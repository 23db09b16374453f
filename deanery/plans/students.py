"""Student records: email gate, ordered change feed, merge, version history, likely duplicates.

Student emails must contain an '@' followed later by a '.'. A change is
applied on top of the last accepted state and is rejected when the row after
it would carry a bad email. Because only the email decides, acceptance needs
no sequential loop:

* a change that sends an email is accepted exactly when that email passes;
* a change that sends no email keeps the current email, which is good when
  the stored email was good (or NULL) or an earlier change sent a good one;
* a change for an unknown student inserts it when it sends names, department
  and a good email; earlier changes of that id are skipped, later ones are
  updates of the inserted row.

So each student needs only two grouped minimums (first good email, first
complete insert), and the state after any change is "the last accepted
non-NULL value of each field", computed with a skew-safe carry-forward.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deanery.functions.rules import MSG_BAD_EMAIL, email_fails
from deanery.operators.ordering import ordered_positions
from deanery.operators.scan import carry_forward
from deanery.plans.common import distinct_rows
from deanery.sources.tables import SCHEMAS, Tables

FIELDS = ["first_name", "last_name", "dept_id", "email", "phone", "address"]
STUDENT_COLUMNS = [f.name for f in SCHEMAS["student"].fields]


def student_insert_gate(t: Tables) -> DataFrame:
    """Each distinct student row with error 'Invalid email format' when its email has the wrong shape."""
    rows = distinct_rows(t.student)
    return rows.select("student_id", "email",
                       F.when(email_fails(F.col("email")), F.lit(MSG_BAD_EMAIL)).alias("error"))


def classify_changes(student: DataFrame, changes: DataFrame) -> DataFrame:
    """Every change with ``known`` (stored student), ``accepted``, ``inserts`` (a new student) and ``reason`` when skipped."""
    stored = (distinct_rows(student).groupBy("student_id")
              .agg(F.max(F.when(email_fails(F.col("email")), 1).otherwise(0)).alias("_bad0"))
              .withColumn("_known", F.lit(True)))
    ch = changes.join(stored, "student_id", "left")
    sends_email = F.col("email").isNotNull()
    good_email = sends_email & ~email_fails(F.col("email"))
    complete = (F.col("first_name").isNotNull() & F.col("last_name").isNotNull()
                & F.col("dept_id").isNotNull() & good_email)
    firsts = ch.groupBy("student_id").agg(
        F.min(F.when(good_email, F.col("change_seq"))).alias("_first_good"),
        F.min(F.when(complete, F.col("change_seq"))).alias("_insert_seq"))
    ch = ch.join(firsts, "student_id", "left")
    known = F.col("_known").isNotNull()
    email_ok_before = F.coalesce(
        F.when(known, (F.col("_bad0") == 0) | F.coalesce(F.col("_first_good") < F.col("change_seq"), F.lit(False)))
        .otherwise(F.col("_insert_seq") < F.col("change_seq")), F.lit(False))
    accepted = (F.when(~known & (F.col("_insert_seq").isNull() | (F.col("change_seq") < F.col("_insert_seq"))),
                       F.lit(False))
                .when(~known & (F.col("change_seq") == F.col("_insert_seq")), F.lit(True))
                .when(sends_email, good_email)
                .otherwise(email_ok_before))
    accepted = F.coalesce(accepted, F.lit(False))
    reason = (F.when(accepted, F.lit(None))
              .when(~known & (F.col("_insert_seq").isNull() | (F.col("change_seq") < F.col("_insert_seq"))),
                    F.lit("unknown student without a complete record"))
              .otherwise(F.lit(MSG_BAD_EMAIL)))
    inserts = accepted & ~known & (F.col("change_seq") == F.col("_insert_seq"))
    return ch.select(*changes.columns, known.alias("known"), accepted.alias("accepted"), inserts.alias("inserts"),
                     reason.alias("reason"))


def student_update_gate(t: Tables) -> DataFrame:
    """Changes of known students in order, with the email after each and an error when rejected."""
    ch = classify_changes(t.student, t.student_change).where("known")
    ch = ch.withColumn("_good_email", F.when(F.col("accepted"), F.col("email")))
    ch = carry_forward(ch, ["student_id"], "change_seq", ["_good_email"], inclusive=False,
                       suffix="_before", sized_by=t.student_change.select("student_id", "change_seq"))
    initial = distinct_rows(t.student, "student_id", F.col("email").alias("_email0"))
    ch = ch.join(initial, "student_id", "left")
    email_after = F.coalesce(F.col("email"), F.col("_good_email_before"), F.col("_email0"))
    return ch.select("change_seq", "student_id", email_after.alias("email"),
                     F.when(~F.col("accepted"), F.lit(MSG_BAD_EMAIL)).alias("error"))


def skipped_changes(t: Tables) -> DataFrame:
    """Changes the merge skips, with the reason."""
    return (classify_changes(t.student, t.student_change).where(~F.col("accepted"))
            .select("change_seq", "student_id", "reason"))


def student_upsert(t: Tables, changes: DataFrame | None = None) -> DataFrame:
    """The student table after merging the change feed (one row per student); ``changes`` are classified already."""
    ch = (classify_changes(t.student, t.student_change) if changes is None else changes).where("accepted")
    latest = ch.groupBy("student_id").agg(
        *[F.max_by(f, F.when(F.col(f).isNotNull(), F.col("change_seq"))).alias(f"_new_{f}")
          for f in FIELDS])
    base = distinct_rows(t.student.select(*STUDENT_COLUMNS))
    inserted = ch.where(~F.col("known")).select("student_id").distinct()
    full = base.unionByName(
        inserted.select("student_id", *[F.lit(None).cast(f.dataType).alias(f.name)
                                        for f in SCHEMAS["student"].fields[1:]]))
    merged = full.join(latest, "student_id", "left")
    return merged.select("student_id", *[
        F.coalesce(F.col(f"_new_{c}"), F.col(c)).alias(c) if c in FIELDS else F.col(c)
        for c in STUDENT_COLUMNS[1:]])


def student_versions(t: Tables) -> DataFrame:
    """Every accepted state of every student with its validity interval."""
    tracked = ["email", "dept_id", "phone", "address"]
    ch = classify_changes(t.student, t.student_change).where("accepted")
    ch = carry_forward(ch.select("student_id", "change_seq", "changed_at", *tracked),
                       ["student_id"], "change_seq", tracked, inclusive=True, suffix="_now",
                       sized_by=t.student_change.select("student_id", "change_seq"))
    ch = ordered_positions(ch, ["change_seq"], ["student_id"], out="version",
                           sized_by=t.student_change.select("student_id", "change_seq"))
    base = distinct_rows(t.student, "student_id", *[F.col(c).alias(f"_{c}0") for c in tracked])
    ch = ch.join(base, "student_id", "left")
    changed = ch.select("student_id", F.col("version").cast("int").alias("version"),
                        *[F.coalesce(F.col(f"{c}_now"), F.col(f"_{c}0")).alias(c) for c in tracked],
                        F.col("changed_at").alias("valid_from"))
    v0 = base.select("student_id", F.lit(0).cast("int").alias("version"),
                     *[F.col(f"_{c}0").alias(c) for c in tracked],
                     F.lit(None).cast("timestamp_ntz").alias("valid_from"))
    versions = v0.unionByName(changed)
    nxt = versions.select("student_id", (F.col("version") - 1).alias("version"),
                          F.col("valid_from").alias("valid_to"))
    return versions.join(nxt, ["student_id", "version"], "left")


def student_department_moves(t: Tables) -> DataFrame:
    """Accepted changes that give a student another department, with the student's details before and after."""
    ch = classify_changes(t.student, t.student_change).where("accepted")
    ch = carry_forward(ch.select("student_id", "change_seq", "changed_at", "inserts", *FIELDS), ["student_id"], "change_seq",
                       FIELDS, inclusive=False, suffix="_before", sized_by=t.student_change.select("student_id", "change_seq"))
    base = distinct_rows(t.student, "student_id", *[F.col(c).alias(f"_{c}0") for c in FIELDS])
    old = {c: F.coalesce(F.col(f"{c}_before"), F.col(f"_{c}0")) for c in FIELDS}
    moved = ~F.col("inserts") & F.col("dept_id").isNotNull() & ~F.col("dept_id").eqNullSafe(old["dept_id"])
    order = ["dept_id", *(c for c in FIELDS if c != "dept_id")]
    return ch.join(base, "student_id", "left").where(moved).select(
        "student_id", "change_seq", "changed_at", *[old[c].alias(f"old_{c}") for c in order],
        *[F.coalesce(F.col(c), old[c]).alias(f"new_{c}") for c in order])


def possible_duplicate_students(t: Tables) -> DataFrame:
    """Pairs of student ids with the same dob and the same trimmed, lower-cased names.

    Students are grouped on (dob, first, last) first, so pairs are only formed
    inside a group of look-alikes, never across the table.
    """
    s = (distinct_rows(t.student, "student_id", "dob", "first_name", "last_name")
         .where(F.col("dob").isNotNull() & F.col("student_id").isNotNull())
         .select("student_id", "dob", F.lower(F.trim("first_name")).alias("fn"),
                 F.lower(F.trim("last_name")).alias("ln"))
         .where(F.col("fn").isNotNull() & F.col("ln").isNotNull())
         .distinct())
    a = s.select(F.col("student_id").alias("student_id_a"), "dob", "fn", "ln")
    b = s.select(F.col("student_id").alias("student_id_b"), "dob", "fn", "ln")
    return (a.join(b, ["dob", "fn", "ln"]).where(F.col("student_id_a") < F.col("student_id_b"))
            .select("student_id_a", "student_id_b", "dob"))


STUDENT_INSERT_GATE_SQL = """
SELECT student_id, email,
       CASE WHEN email IS NOT NULL AND email NOT LIKE '%@%.%' THEN 'Invalid email format' END AS error
FROM (SELECT DISTINCT * FROM student)
"""

POSSIBLE_DUPLICATE_STUDENTS_SQL = """
WITH s AS (SELECT DISTINCT student_id, dob, lower(trim(first_name)) AS fn, lower(trim(last_name)) AS ln
           FROM student WHERE dob IS NOT NULL)
SELECT a.student_id AS student_id_a, b.student_id AS student_id_b, a.dob
FROM s a JOIN s b ON a.dob = b.dob AND a.fn = b.fn AND a.ln = b.ln AND a.student_id < b.student_id
"""
