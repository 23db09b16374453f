"""The enrollment audit log: activity, point-in-time state, reconciliation, update history.

The log is append-only and may be written late, so every question is
answered from ``action_date`` (ties by ``audit_id``), never from write order.
"Last action" lookups are grouped ``max_by`` aggregates, which combine
map-side instead of sorting one id's whole history in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deanery.operators.scan import previous_values
from deanery.sources.tables import Tables


def audit_activity(t: Tables) -> DataFrame:
    """Audit entries per account, calendar day and action."""
    a = t.enrollment_audit
    return (a.select("changed_by", F.to_date("action_date").alias("day"), "action_type")
            .groupBy("changed_by", "day", "action_type").agg(F.count(F.lit(1)).alias("entries")))


AUDIT_ACTIVITY_SQL = """
SELECT changed_by, CAST(action_date AS DATE) AS day, action_type, count(*)::BIGINT AS entries
FROM enrollment_audit GROUP BY 1, 2, 3
"""


def enrollment_state_as_of(t: Tables, as_of: str = "2024-01-01 00:00:00") -> DataFrame:
    """Enrollments that existed at ``as_of``, rebuilt from INSERT and DELETE entries."""
    a = (t.enrollment_audit.where(F.col("enrollment_id").isNotNull()
                                  & F.col("action_type").isin("INSERT", "DELETE")
                                  & (F.col("action_date") <= F.lit(as_of).cast("timestamp_ntz"))))
    last = a.groupBy("enrollment_id").agg(
        F.max_by(F.struct("action_type", "student_id", "offering_id", "action_date"),
                 F.struct("action_date", "audit_id")).alias("l"))
    return (last.where(F.col("l.action_type") == "INSERT")
            .select("enrollment_id", F.col("l.student_id").alias("student_id"),
                    F.col("l.offering_id").alias("offering_id"), F.col("l.action_date").alias("inserted_at")))


ENROLLMENT_STATE_AS_OF_SQL = """
SELECT enrollment_id, student_id, offering_id, action_date AS inserted_at FROM (
  SELECT *, row_number() OVER (PARTITION BY enrollment_id ORDER BY action_date DESC, audit_id DESC) AS rn
  FROM enrollment_audit
  WHERE enrollment_id IS NOT NULL AND action_type IN ('INSERT', 'DELETE')
    AND action_date <= TIMESTAMP '2024-01-01 00:00:00')
WHERE rn = 1 AND action_type = 'INSERT'
"""


def audit_reconcile(t: Tables) -> DataFrame:
    """Disagreements between stored enrollments and the audit log, one row per (id, issue)."""
    stored = t.enrollment.select("enrollment_id").where(F.col("enrollment_id").isNotNull()).distinct() \
        .withColumn("_stored", F.lit(True))
    log = (t.enrollment_audit.where(F.col("enrollment_id").isNotNull())
           .groupBy("enrollment_id")
           .agg(F.max_by("action_type", F.struct("action_date", "audit_id")).alias("last_action"),
                F.max(F.when(F.col("action_type") == "INSERT", 1)).alias("_has_insert")))
    both = stored.join(log, "enrollment_id", "full")
    issues = F.array_compact(F.array(
        F.when(F.col("_stored") & F.col("_has_insert").isNull(), F.lit("missing_insert")),
        F.when(F.col("_stored") & (F.col("last_action") == "DELETE"), F.lit("deleted_but_stored")),
        F.when(F.col("_stored").isNull() & F.col("last_action").isin("INSERT", "UPDATE"), F.lit("missing_row"))))
    return both.select("enrollment_id", F.explode(issues).alias("issue"))


AUDIT_RECONCILE_SQL = """
WITH s AS (SELECT DISTINCT enrollment_id FROM enrollment WHERE enrollment_id IS NOT NULL),
l AS (SELECT enrollment_id, arg_max(action_type, (action_date, audit_id)) AS last_action,
             bool_or(action_type = 'INSERT') AS has_insert
      FROM enrollment_audit WHERE enrollment_id IS NOT NULL GROUP BY enrollment_id)
SELECT s.enrollment_id, 'missing_insert' AS issue FROM s LEFT JOIN l USING (enrollment_id)
WHERE l.has_insert IS NULL OR NOT l.has_insert
UNION ALL
SELECT s.enrollment_id, 'deleted_but_stored' FROM s JOIN l USING (enrollment_id) WHERE l.last_action = 'DELETE'
UNION ALL
SELECT l.enrollment_id, 'missing_row' FROM l WHERE l.last_action IN ('INSERT', 'UPDATE')
  AND l.enrollment_id NOT IN (SELECT enrollment_id FROM s)
"""


def grade_change_history(t: Tables) -> DataFrame:
    """How often, when and by how many accounts each enrollment was updated."""
    u = t.enrollment_audit.where((F.col("action_type") == "UPDATE") & F.col("enrollment_id").isNotNull())
    return u.groupBy("enrollment_id").agg(
        F.count(F.lit(1)).alias("updates"), F.min("action_date").alias("first_update"),
        F.max("action_date").alias("last_update"), F.countDistinct("changed_by").alias("accounts"))


GRADE_CHANGE_HISTORY_SQL = """
SELECT enrollment_id, count(*)::BIGINT AS updates, min(action_date) AS first_update,
       max(action_date) AS last_update, count(DISTINCT changed_by)::BIGINT AS accounts
FROM enrollment_audit WHERE action_type = 'UPDATE' AND enrollment_id IS NOT NULL GROUP BY enrollment_id
"""


def grade_change_detail(t: Tables) -> DataFrame:
    """Every UPDATE entry with the grade request that caused it and the grade that the entry before it set.

    An entry without a request has no grade, and neither has the old grade of the entry after it.
    """
    posted = t.grade_posting.where(F.col("audit_id").isNotNull()).groupBy("audit_id").agg(
        F.max_by(F.struct("posting_id", "grade"), "posting_id").alias("p"))
    updates = (t.enrollment_audit.where(F.col("action_type") == "UPDATE").join(posted, "audit_id", "left")
               .select("audit_id", "enrollment_id", F.col("p.posting_id").alias("posting_id"),
                       F.col("p.grade").alias("new_grade"), "action_date", "changed_by"))
    found = previous_values(updates, ["enrollment_id"], ["action_date", "audit_id"], ["new_grade"],
                            sized_by=t.enrollment_audit.select("audit_id"))
    return found.select("audit_id", "enrollment_id", "posting_id", F.col("new_grade_before").alias("old_grade"),
                        "new_grade", "action_date", "changed_by")


GRADE_CHANGE_DETAIL_SQL = """
WITH p AS (SELECT audit_id, max(posting_id) AS posting_id, arg_max(struct_pack(g := grade), posting_id).g AS grade
           FROM grade_posting WHERE audit_id IS NOT NULL GROUP BY audit_id)
SELECT a.audit_id, a.enrollment_id, p.posting_id,
       lag(p.grade) OVER (PARTITION BY a.enrollment_id ORDER BY a.action_date, a.audit_id) AS old_grade,
       p.grade AS new_grade, a.action_date, a.changed_by
FROM enrollment_audit a LEFT JOIN p ON a.audit_id = p.audit_id WHERE a.action_type = 'UPDATE'
"""


def unexplained_grades(t: Tables) -> DataFrame:
    """Stored enrollments whose grade is not the one last set by a logged request, with the last account to change them."""
    moment = F.struct("action_date", "audit_id")
    last = grade_change_detail(t).where(F.col("enrollment_id").isNotNull()).groupBy("enrollment_id").agg(
        F.max_by("new_grade", F.when(F.col("new_grade").isNotNull(), moment)).alias("posted_grade"),
        F.max("action_date").alias("last_update"), F.max_by("changed_by", moment).alias("changed_by"))
    stored = t.enrollment.select("enrollment_id", F.col("grade").alias("stored_grade")).distinct()
    issue = (F.when(F.col("posted_grade").isNull(), F.lit("never posted"))
             .when(F.col("stored_grade").isNull(), F.lit("removed")).otherwise(F.lit("different")))
    return (stored.join(last, "enrollment_id", "left").where(~F.col("stored_grade").eqNullSafe(F.col("posted_grade")))
            .select("enrollment_id", "stored_grade", "posted_grade", issue.alias("issue"), "last_update", "changed_by"))


UNEXPLAINED_GRADES_SQL = f"""
WITH c AS ({GRADE_CHANGE_DETAIL_SQL}),
g AS (SELECT enrollment_id, arg_max(new_grade, (action_date, audit_id)) AS posted_grade
      FROM c WHERE new_grade IS NOT NULL GROUP BY enrollment_id),
u AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY enrollment_id ORDER BY action_date DESC, audit_id DESC) = 1)
SELECT e.enrollment_id, e.grade AS stored_grade, g.posted_grade,
       CASE WHEN g.posted_grade IS NULL THEN 'never posted' WHEN e.grade IS NULL THEN 'removed' ELSE 'different' END AS issue,
       u.action_date AS last_update, u.changed_by
FROM (SELECT DISTINCT enrollment_id, grade FROM enrollment) e
LEFT JOIN g ON e.enrollment_id = g.enrollment_id LEFT JOIN u ON e.enrollment_id = u.enrollment_id
WHERE e.grade IS DISTINCT FROM g.posted_grade
"""
